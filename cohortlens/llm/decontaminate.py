"""Find benchmark passages in training documents by a prefix-filtered set join."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.passes import bounded_parts
from cohortlens.llm.storage import checkpointed
from cohortlens.llm.words import Words, blocks, mix, separator_table, split_words

#: Letters, digits and everything beyond ASCII make words.
WORD_BYTES = bytes([*range(48, 58), *range(97, 123), *range(128, 256)])
SHINGLE_WORDS = 3
#: Bytes of benchmark text whose windows one pass over the documents looks for; the windows take about ten times that.
PASS_BYTES = 1 << 23

_TABLE = separator_table(WORD_BYTES)
_FILTER_BITS = 20
#: Windows of an item that are looked for together.
PART_WORDS = 50_000
_FOUND = "n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>"


class Windows(NamedTuple):
    """Every distinct window of the benchmark and the index of its rarest shingle."""

    texts: list[bytes]  # the words of each window, joined by spaces
    items: list[list[str]]  # the items it belongs to
    words: list[int]  # its length
    index: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]  # by shingle size: filter, shingles, windows, places


def _shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` word codes, by first word."""
    n = len(codes) - size + 1
    out = np.zeros(max(n, 0), np.uint64)
    for i in range(size if n > 0 else 0):
        out = mix(out + codes[i : i + n] * np.uint64(2 * i + 3))
    return out


def _maybe(shingles: np.ndarray) -> np.ndarray:
    """A table that is false where no shingle has the same upper bits."""
    table = np.zeros(1 << _FILTER_BITS, bool)
    table[shingles >> np.uint64(64 - _FILTER_BITS)] = True
    return table


def _present(found: np.ndarray, table: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``found`` that hold one of the sorted ``known``, and which."""
    place = np.flatnonzero(table[found >> np.uint64(64 - _FILTER_BITS)])
    which = np.minimum(np.searchsorted(known, found[place]), len(known) - 1)
    same = known[which] == found[place]
    return place[same], which[same]


def _window_words(items: list[tuple[str, bytes]], window: int) -> dict[bytes, set[str]]:
    """The items of each distinct window; a shorter item is one window."""
    owners: dict[bytes, set[str]] = {}
    for item, text in items:
        words = text.translate(_TABLE).split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(b" ".join(words[i : i + window]), set()).add(item)
    return owners


def _rarity(docs: DataFrame, text: Column, wanted: dict[int, np.ndarray]) -> dict[tuple[int, int], int]:
    """How often each wanted shingle occurs in all documents; one row for each travels at most."""
    tables = {size: (_maybe(known), known) for size, known in wanted.items()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {size: np.zeros(len(known), np.int64) for size, known in wanted.items()}
        for batch in batches:
            for _, run in blocks(batch["text"].tolist()):
                codes = split_words(run, _TABLE).code
                for size, (table, known) in tables.items():
                    totals[size] += np.bincount(_present(_shingles(codes, size), table, known)[1], minlength=len(known))
        for size, total in totals.items():
            some = np.flatnonzero(total)
            yield pd.DataFrame({"size": size, "place": some, "n": total[some]})

    rows = docs.select(text.cast("binary").alias("text")).mapInPandas(count, "size int, place bigint, n bigint")
    return {(r.size, r.place): r.n for r in rows.groupBy("size", "place").agg(F.sum("n").alias("n")).collect()}


def _index(docs: DataFrame, text: Column, items: list[tuple[str, bytes]], window: int) -> Windows:
    """Order each window's shingles by rarity in the corpus and index it under the rarest.

    A contained window has all of its shingles in the document, so the one-shingle
    prefix of that order is necessary and enough for finding it.
    """
    owners = _window_words(items, window)
    texts = sorted(owners)
    split = split_words(texts, _TABLE)
    own: dict[int, list[tuple[int, np.ndarray]]] = {}
    for i in range(len(texts)):
        codes = split.code[split.first[i] : split.first[i + 1]]
        size = min(SHINGLE_WORDS, len(codes))
        own.setdefault(size, []).append((i, _shingles(codes, size)))
    known = {size: np.unique(np.concatenate([s for _, s in rows])) for size, rows in own.items()}
    counts = _rarity(docs, text, known)
    index = {}
    for size, rows in own.items():
        often = np.array([counts.get((size, i), 0) for i in range(len(known[size]))])
        anchors = []
        for i, shingles in rows:
            which = np.searchsorted(known[size], shingles)
            place = int(np.lexsort((which, often[which]))[0])
            if often[which[place]]:  # a window with an absent shingle is nowhere
                anchors.append((int(shingles[place]), i, place))
        anchors.sort()
        if anchors:
            shingle = np.array([a[0] for a in anchors], np.uint64)
            index[size] = (_maybe(shingle), shingle, np.array([a[1] for a in anchors]), np.array([a[2] for a in anchors]))
    return Windows(texts, [sorted(owners[t]) for t in texts], [t.count(b" ") + 1 for t in texts], index)


def _candidates(split: Words, windows: Windows) -> Iterator[tuple[int, int]]:
    """Windows and the word at which each would start, from shared rarest shingles."""
    for size, (table, shingles, window, place) in windows.index.items():
        at, low = _present(_shingles(split.code, size), table, shingles)
        n = np.searchsorted(shingles, shingles[low], "right") - low
        each = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield from zip(window[each].tolist(), (np.repeat(at, n) - place[each]).tolist(), strict=True)


def _found_in(run: list[bytes], windows: Windows) -> Iterator[tuple[int, list[dict], list[str]]]:
    split = split_words(run, _TABLE)
    spans: dict[int, list[tuple[int, int]]] = {}
    items: dict[int, set[str]] = {}
    for window, start in _candidates(split, windows):
        end = start + windows.words[window]
        doc = int(np.searchsorted(split.first, start, "right")) - 1
        if start < 0 or end > split.first[doc + 1]:  # it would begin or end outside the document
            continue
        found = split.data[split.start[start] : split.end[end - 1]]
        if found == windows.texts[window] or b" ".join(found.split()) == windows.texts[window]:
            spans.setdefault(doc, []).append((start, end))
            items.setdefault(doc, set()).update(windows.items[window])
    for doc in range(len(run)):
        first = int(split.first[doc])
        merged: list[dict] = []
        for start, end in sorted(spans.get(doc, ())):
            if merged and start - first <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], end - first)
            else:
                merged.append({"start": start - first, "end": end - first})
        yield int(split.first[doc + 1]) - first, merged, sorted(items.get(doc, ()))


def find_passages(windows: Windows, text: Column) -> Column:
    """Struct of a text's word count, the word spans that are benchmark windows, and their items."""

    @F.pandas_udf(_FOUND)
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [row for _, run in blocks(texts.tolist()) for row in _found_in(run, windows)]
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return of_batch(text.cast("binary"))


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    into: str = "overlap",
) -> DataFrame:
    """Add to each document where it contains ``window`` consecutive words of a benchmark text.

    A-Z count as a-z; words are runs of digits, letters and non-ASCII characters. The
    new struct column ``into`` holds ``n_words``, the matched word ``spans`` (merged,
    end excluded) and the matching ``items``, ids as text in code-point order. Null
    texts have no words, an item without words matches nothing, a shorter item is
    one window, and rows that repeat an item id count as one item. Rows of ``docs``
    stay as they are.

    A pass looks for the windows of ``PASS_BYTES`` of benchmark text, which are sent to
    every task; a larger benchmark takes more passes, not more memory. Long items are cut
    into overlapping parts for this, so no item is too long either.
    """
    items = benchmark.where(F.col(item_column).isNotNull() & F.col(item_text_column).isNotNull()).select(
        F.col(item_column).cast("string").alias("item"), F.col(item_text_column).cast("binary").alias("text")
    )
    parts = checkpointed(_parts(items, window))
    text, found = F.col(text_column), []
    for own in bounded_parts(parts, "part", F.octet_length("text") + 16, PASS_BYTES):
        windows = _index(docs, text, [(r.item, bytes(r.text)) for r in own.toLocalIterator()], window)
        found.append(f"__{into}_{len(found)}")
        docs = checkpointed(docs.withColumn(found[-1], find_passages(windows, text))) if found[1:] else docs.withColumn(found[-1], find_passages(windows, text))
    return docs.withColumn(into, F.col(found[0])).drop(found[0]) if len(found) == 1 else _merge(docs, found, into)


def _parts(items: DataFrame, window: int) -> DataFrame:
    """Items as parts of ``PART_WORDS`` words; a part ends with the words that the next one's first windows share."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"], batch["text"], strict=True):
                words = text.translate(_TABLE).split()
                for at in range(0, max(1, len(words) - window + 1), PART_WORDS):
                    rows.append((item, f"{item} {at}", b" ".join(words[at : at + PART_WORDS + window - 1])))
            yield pd.DataFrame(rows, columns=["item", "part", "text"])

    return items.mapInPandas(cut, "item string, part string, text binary")


def _merge(docs: DataFrame, found: list[str], into: str) -> DataFrame:
    """One struct from those of several passes."""

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (span["start"] <= last["end"]), F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(
            F.concat(done, F.array(span))
        )

    every = F.array_sort(F.concat(*(F.col(f)["spans"] for f in found)))
    spans = F.aggregate(every, F.slice(every, 1, 0), add)
    items = F.array_sort(F.array_distinct(F.concat(*(F.col(f)["items"] for f in found))))
    merged = F.struct(F.col(found[0])["n_words"].alias("n_words"), spans.alias("spans"), items.alias("items"))
    return docs.withColumn(into, merged).drop(*found)

