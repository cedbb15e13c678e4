"""Repeated byte strings across a corpus, by truncated suffixes sorted a bucket at a time."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import written
from cohortlens.llm.words import BLOCK_BYTES, SpanHash, blocks, mix

LENGTH = 200
GRAM = 24
#: Runs of suffixes that one bucket compares side by side; a fuller bucket is split by suffix.
BUCKET_RUNS = 20_000

_UPPER_HALF = np.uint64(0xFFFFFFFF00000000)


class Runs(NamedTuple):
    """Runs of neighbouring suffixes that share their cover sample."""

    text: np.ndarray  # which text
    start: np.ndarray  # first suffix, as a byte of that text
    n: np.ndarray  # suffixes in the run
    sample: np.ndarray  # hash of the shared sample
    whole: np.ndarray  # hash of all bytes that the run's suffixes reach


def _pieces(texts: list[bytes | None], length: int) -> Iterator[tuple[int, int, bytes]]:
    """Texts, long ones cut so that no suffix of ``length`` bytes is lost."""
    for i, text in enumerate(texts):
        for at in range(0, max(0, len(text or b"") - length + 1), BLOCK_BYTES):
            yield i, at, text[at : at + BLOCK_BYTES + length - 1]


def _running_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values."""
    least, done = values, 1
    while done < width:
        step = min(done, width - done)
        least, done = np.minimum(least[:-step], least[step:]), done + step
    return least


def suffix_runs(texts: list[bytes | None], length: int = LENGTH) -> Iterator[Runs]:
    """All suffixes of at least ``length`` bytes, grouped by cover sample.

    The cover sample of a suffix is the least of the hashed grams in its first
    ``length`` bytes. It depends on those bytes alone, so equal suffixes have it at
    the same distance, wherever they are; neighbours mostly share it.
    """
    gram = min(GRAM, length)
    pieces = list(_pieces(texts, length))
    for first, run in blocks([p for _, _, p in pieces]):
        own = pieces[first : first + len(run)]
        hashes = SpanHash(np.frombuffer(b"".join(run), np.uint8))
        end = np.cumsum([len(p) for p in run])
        begin = end - [len(p) for p in run]
        grams = hashes.windows(gram)
        place = np.arange(len(grams), dtype=np.uint64)
        least = _running_least((grams & _UPPER_HALF) | place, length - gram + 1)
        sample = (least & ~_UPPER_HALF).astype(np.int64)
        edges = np.concatenate((np.flatnonzero(sample[1:] != sample[:-1]) + 1, begin, end - length + 1))
        edges = np.unique(edges[edges <= len(sample)])
        a, b = edges, np.append(edges[1:], len(sample))
        which = np.searchsorted(begin, a, "right") - 1
        valid = (a + length <= end[which]) & (a < b)
        a, b, which = a[valid], b[valid], which[valid]
        text, base = (np.array([p[k] for p in own], np.int64)[which] for k in (0, 1))
        yield Runs(text, base + a - begin[which], b - a, grams[sample[a]].view(np.int64), hashes.spans(a, b - 1 + length).view(np.int64))


def _run_table(docs: DataFrame, length: int) -> DataFrame:
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs = batch["doc"].to_numpy()
            for r in suffix_runs(batch["text"].tolist(), length):
                yield pd.DataFrame({"doc": docs[r.text], "start": r.start, "n": r.n, "sample": r.sample, "whole": r.whole})

    return docs.mapInPandas(scan, "doc bigint, start bigint, n int, sample bigint, whole bigint")


def _rank_table(docs: DataFrame, length: int) -> DataFrame:
    """How often each rank occurs in each block of text, and the smallest document with it."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs = batch["doc"].to_numpy()
            for r in suffix_runs(batch["text"].tolist(), length):
                order = np.lexsort((docs[r.text], r.whole))
                _, first, copies = np.unique(r.whole[order], return_index=True, return_counts=True)
                own = order[first]
                yield pd.DataFrame({"sample": r.sample[own], "whole": r.whole[own], "copies": copies, "first": docs[r.text[own]]})

    return docs.mapInPandas(scan, "sample bigint, whole bigint, copies bigint, first bigint")


def _ranked(runs: DataFrame, ranks: DataFrame) -> DataFrame:
    """Runs whose cover sample is elsewhere too, with what is known from ranks alone.

    Runs of the same rank, equal in all of their bytes, are repeated (``again``) and
    need no comparison; one of them stands for all in the bucket, if the bucket has
    runs of other ranks (``shown``). Ranks are counted in each block before they are
    dealt out by sample, once for both sums and their join.
    """
    ranks = ranks.repartition("sample").groupBy("sample", "whole").agg(F.sum("copies").alias("copies"), F.min("first").alias("first"))
    buckets = ranks.groupBy("sample").agg(F.sum("copies").alias("runs"), F.count("*").alias("ranks")).where("runs > 1")
    known = ranks.join(buckets, "sample").select("sample", "whole", "copies", "first", "ranks")
    again = F.col("copies") > 1
    shown = (F.col("ranks") > 1) & (~again | (F.col("doc") == F.col("first")))
    joined = runs.join(known, ["sample", "whole"]).select("doc", "start", "n", "sample", again.alias("again"), shown.alias("shown"), "ranks")
    return joined.where("again or shown").distinct()  # equal texts share their runs


def _shown_runs(docs: DataFrame, ranked: DataFrame, length: int) -> DataFrame:
    """The bytes of the runs to compare, by bucket.

    The suffixes of a crowded bucket are sent to buckets of their own, as digests.
    """
    columns = ["start", "n", "sample", "again", "ranks"]
    wanted = ranked.where("shown").groupBy("doc").agg(*(F.collect_list(c).alias(c) for c in columns))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            rows: list[tuple] = []
            for doc, text, *own in batch[["doc", "text", *columns]].itertuples(index=False):
                if doc == before:  # the join leaves copies next to each other; one will do
                    continue
                before = doc
                for start, n, sample, again, ranks in zip(*own, strict=True):
                    data = text[start : start + n - 1 + length]
                    if ranks <= BUCKET_RUNS:
                        rows.append((sample, doc, start, again, data))
                        continue
                    for i in range(n):
                        digest = hashlib.blake2b(data[i : i + length], digest_size=16).digest()
                        rows.append((int.from_bytes(digest[:8], "little", signed=True), doc, start + i, again, digest))
            yield pd.DataFrame(rows, columns=["bucket", "doc", "start", "again", "data"])

    return docs.join(wanted, "doc").mapInPandas(read, "bucket bigint, doc bigint, start bigint, again boolean, data binary")


def _repeated_suffixes(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of repeated suffixes among the runs of whole buckets."""
    sizes = rows["data"].str.len().to_numpy(np.int64)
    reach = np.minimum(sizes, length)
    n = sizes - reach + 1
    run = np.repeat(np.arange(len(rows)), n)
    inside = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    at = np.repeat(np.cumsum(sizes) - sizes, n) + inside
    hashes = SpanHash(np.frombuffer(b"".join(rows["data"]), np.uint8)).spans(at, at + np.repeat(reach, n))
    keys = mix(hashes + mix(rows["bucket"].to_numpy(np.int64).view(np.uint64))[run])
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    repeated &= ~rows["again"].to_numpy(bool)[run]  # those are known already
    edge = np.flatnonzero(np.diff(np.concatenate(([0], np.where(repeated, run + 1, 0), [0]))))
    a, b = edge[:-1], edge[1:]
    a, b = a[repeated[a]], b[repeated[a]]
    return pd.DataFrame({"doc": rows["doc"].to_numpy()[run[a]], "start": rows["start"].to_numpy()[run[a]] + inside[a], "n": b - a})


def _compared(shown: DataFrame, length: int) -> DataFrame:
    """Sort the suffixes of each bucket and return the repeated ones as doc, start, n."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += int(batch["data"].str.len().sum())
            if size < BLOCK_BYTES:
                continue
            rows = pd.concat(held, ignore_index=True)
            last = rows["bucket"] == rows["bucket"].iloc[-1]  # may go on in the next batch
            if not last.all():
                yield _repeated_suffixes(rows[~last], length)
            held, size = [rows[last]], int(rows["data"][last].str.len().sum())
        if held:
            yield _repeated_suffixes(pd.concat(held, ignore_index=True), length)

    return shown.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(compare, "doc bigint, start bigint, n int")


def _cut(text: Column, start: Column, n: Column, length: int) -> Column:
    """Maximal spans that the repeated suffixes cover, and the text without them."""

    @F.pandas_udf("spans array<struct<start:bigint,end:bigint>>, kept binary")
    def of_batch(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts, counts in batches:
            out = []
            for text, start, n in zip(texts, starts, counts, strict=True):
                text = text or b""
                if start is None:
                    out.append(([], text))
                    continue
                order = np.argsort(start)
                a = start[order]
                b = np.maximum.accumulate(a + n[order] - 1 + length)
                new = np.flatnonzero(np.concatenate(([True], a[1:] > b[:-1])))
                first, last = a[new].tolist(), b[np.append(new[1:], len(a)) - 1].tolist()
                kept = b"".join(text[i:j] for i, j in zip([0, *last], [*first, len(text)], strict=True))
                out.append(([{"start": i, "end": j} for i, j in zip(first, last, strict=True)], kept))
            yield pd.DataFrame(out, columns=["spans", "kept"])

    return of_batch(text.cast("binary"), start, n)


def repeated_spans(docs: DataFrame, length: int = LENGTH, text_column: str = "text", into: str = "repeats") -> DataFrame:
    """Find every byte that lies in a string of ``length`` bytes which also starts elsewhere.

    Texts are UTF-8 bytes, a null one is empty, and strings never cross documents. A
    repeat may be in another document or the same one and may overlap. Adds the struct
    column ``into`` with ``spans`` (maximal, end excluded) and ``kept``, the other bytes.
    Rows stay as they are; rows that repeat each other are copies like any others.

    Every suffix belongs to the bucket of its cover sample. Ranks, which are hashes of
    all bytes that a run of suffixes reaches, settle long ties first: most suffixes are
    alone in their bucket or in a run that is elsewhere in full. Only the runs left are
    sorted, one bucket at a time, so no task holds more than a few buckets.
    """
    key = F.xxhash64(F.coalesce(F.col(text_column), F.lit("")))
    size = F.octet_length(text_column)
    # Rows with equal texts share a key; they are counted before one of them is read.
    texts = docs.where(size >= length).select(key.alias("doc"), F.col(text_column).cast("binary").alias("text"))
    ranked = written(_ranked(_run_table(texts, length), _rank_table(texts, length)))
    compared = _compared(_shown_runs(texts, ranked, length), length)
    found = ranked.where("again").select("doc", "start", "n").unionByName(compared)
    spans = found.groupBy(F.col("doc").alias("__doc")).agg(F.collect_list("start").alias("__start"), F.collect_list("n").alias("__n"))
    joined = docs.drop(*[into] if into != text_column else []).withColumn("__key", key).join(spans, F.col("__key") == F.col("__doc"), "left")
    return joined.withColumn(into, _cut(F.col(text_column), F.col("__start"), F.col("__n"), length)).drop("__key", "__doc", "__start", "__n")
