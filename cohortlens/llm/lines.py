"""Remove lines that repeat, exactly or nearly, anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.storage import checkpointed, written
from cohortlens.llm.words import SpanHash, Words, blocks, mix, separator_table, split_words

#: Digits, letters and everything beyond ASCII count in a line; A-Z as a-z.
_TABLE = separator_table(bytes([*range(48, 58), *range(97, 123), *range(128, 256)]))
SIMILARITY = 0.8
#: Blocks of a line; two lines meet in one if both of its sampled words agree.
BLOCKS = 6
#: Lines whose SimHashes differ in at most this many of 64 bits are compared first; they are the likeliest to be similar.
NEAR_BITS = 20
#: A line of fewer words is not similar to any other.
LEAST_WORDS = 4
#: Lines of a block that are compared in one piece; a larger block is divided, and each part compared with each.
CROWD = 1 << 13
#: The lower bits of a place hold the line's number of words, so that lines of about the same length lie together.
_LENGTH_BITS = 20
_LENGTH = (1 << _LENGTH_BITS) - 1
#: A byte more makes a word twice as likely to be sampled, up to this length: long words are rare, and few lines share two.
_LONG = 8
_CHUNK_LINES = 1 << 18
_PARITIES = ["fingerprint_0", "fingerprint_1"]
_SALTS = np.random.default_rng(3).integers(0, 1 << 63, BLOCKS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _lines(texts: list[bytes]) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, and for each line with a word: its text, its number there, its first word and its code."""
    data = b"\n".join(texts) + b"\n"
    words = split_words([data], _TABLE)
    breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
    begin = np.concatenate(([0], breaks[:-1] + 1))
    first = np.searchsorted(words.start, begin)
    after = np.append(first[1:], len(words.start))
    line = np.flatnonzero(first < after)
    codes = SpanHash(words.code).spans(first[line], after[line])
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    text = np.searchsorted(ends, begin[line])
    before = np.searchsorted(breaks, np.concatenate(([-1], ends[:-1])), "right")
    return words, text, line - before[text], first[line], codes.view(np.int64)


#: For each byte, its eight bits in a byte each: sums of these count eight bits at once.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _majority(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SimHash over each run of words that starts at ``first`` and ends at the next one."""
    n = np.diff(np.append(first, len(codes)))
    parts = -(-n // 255)  # a byte counts to 255, so longer runs are summed in parts
    run = np.repeat(np.arange(len(first)), parts)
    head = np.cumsum(parts) - parts
    begin = first[run] + 255 * (np.arange(len(run)) - head[run])
    counts = np.add.reduceat(_SPREAD[codes.view(np.uint8).reshape(-1, 8)], begin, axis=0)
    ones = np.add.reduceat(counts.view(np.uint8), head, axis=0, dtype=np.int32)
    return np.packbits(ones * 2 > n[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _sketches(words: Words, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parity fingerprint of each line's distinct words, in two columns, and its place in each block, a column per block.

    Each distinct word flips one of the fingerprint's 128 bits. An edit removes a word and
    adds one at most, so it changes two bits at most, and fingerprints that differ in more
    prove that lines are not similar.

    A block hashes all words anew and takes the two of least hash, so an edit leaves the
    samples of most blocks as they are, wherever in the line it is. The upper bits of a
    place stand for these two words.
    """
    n = np.diff(np.append(first, len(words.code)))
    prints, places = np.zeros((len(first), len(_PARITIES)), np.uint64), np.zeros((len(first), BLOCKS), np.uint64)
    for at in range(0, len(first), _CHUNK_LINES):
        a, own = first[at : at + _CHUNK_LINES], n[at : at + _CHUNK_LINES]
        line = np.repeat(np.arange(len(a), dtype=np.uint64), own)
        each = np.sort(line << np.uint64(44) | words.code[a[0] : a[-1] + own[-1]] >> np.uint64(20))
        each = each[np.append(True, each[1:] != each[:-1])]
        begin = np.searchsorted(each >> np.uint64(44), np.arange(len(a), dtype=np.uint64))
        hashes = mix(each & np.uint64((1 << 44) - 1))
        bit, column = np.uint64(1) << (hashes & np.uint64(63)), hashes >> np.uint64(63)
        for i in range(len(_PARITIES)):
            prints[at : at + len(a), i] = np.bitwise_xor.reduceat(bit * (column == i), begin)

    weight = np.minimum(words.end - words.start, _LONG).astype(np.uint64)
    length = np.minimum(n, _LENGTH).astype(np.uint64)
    for block, salt in enumerate(_SALTS):
        hashes = words.code * salt >> weight
        least = np.minimum.reduceat(hashes, first)
        hashes[hashes == np.repeat(least, n)] = np.iinfo(np.uint64).max
        sample = mix(least + mix(np.minimum.reduceat(hashes, first)))
        places[:, block] = sample & ~np.uint64(_LENGTH) | length
    return prints, places


def _line_table(docs: DataFrame) -> DataFrame:
    """Distinct lines of each document with how often each is there.

    The first of equal lines in a run of texts also has its fingerprint and its places; lines
    too short for an edit have zeros there.
    """
    columns = [f"place_{i}" for i in range(BLOCKS)]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["doc"].to_numpy()
            for at, run in blocks(batch["text"].tolist()):
                words, text, _, first, codes = _lines(run)
                own = mix(codes.view(np.uint64) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                _, row, n = np.unique(own, return_index=True, return_counts=True)
                shown = np.zeros(len(codes), bool)
                shown[np.unique(codes, return_index=True)[1]] = True
                shown &= np.diff(np.append(first, len(words.code))) >= LEAST_WORDS
                found = pd.DataFrame({"doc": keys[at + text[row]], "code": codes[row], "n": n})
                prints, places = (x.view(np.int64) for x in _sketches(words, first))
                sketch = {c: np.where(shown, prints[:, i], 0) for i, c in enumerate(_PARITIES)}
                sketch |= {c: np.where(shown, places[:, i], 0) for i, c in enumerate(columns)}
                yield found.assign(**{c: values[row] for c, values in sketch.items()})

    schema = ", ".join(f"{c} bigint" for c in ("doc", "code", "n", *_PARITIES, *columns))
    return docs.select("doc", F.col("text").cast("binary").alias("text")).mapInPandas(parse, schema)


def edit_distance(a: list[bytes], b: list[bytes]) -> int:
    """Words to insert, delete or replace to turn ``a`` into ``b``.

    Holds a column of the comparison table in the bits of two integers (Myers, 1999),
    so lines of thousands of words can be compared.
    """
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    a, b = a[same:], b[same:]
    if not a or not b:
        return len(a) + len(b)
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = every, 0, len(a)
    for word in b:
        match = places.get(word, 0)
        level = (((match & up) + up) ^ up) | match | down
        more, less = down | ~(level | up) & every, up & level
        distance += bool(more & last) - bool(less & last)
        more, less = (more << 1 | 1) & every, less << 1 & every
        up, down = less | ~(level | more) & every, more & level
    return distance


def similar(a: bytes, b: bytes, least: float = SIMILARITY) -> bool:
    """Whether two lines share enough words in order: 1 less their edit distance over the longer one's words."""
    x, y = a.split(), b.split()
    longer = max(len(x), len(y))
    most = (1 - least) * longer + 1e-9
    if min(len(x), len(y)) < least * longer:
        return False
    # An edit removes and adds one word at most, so lines with more words of their own need no full comparison.
    return len(set(x).difference(y)) <= most and len(set(y).difference(x)) <= most and edit_distance(x, y) <= most


def _whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of a table sorted by ``place``, in pieces that never divide a block."""
    held: list[pd.DataFrame] = []
    for rows in batches:
        if not len(rows):
            continue
        held.append(rows)
        last = rows["place"].iloc[-1] >> _LENGTH_BITS
        if held[0]["place"].iloc[0] >> _LENGTH_BITS != last:
            rows = pd.concat(held, ignore_index=True)
            whole = int(np.searchsorted(rows["place"].to_numpy() >> _LENGTH_BITS, last))
            yield rows.iloc[:whole]
            held = [rows.iloc[whole:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def _differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _possible_pairs(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows that share a block, but for those whose lengths or fingerprints prove that they are not similar.

    Rows are sorted by place, so each is held against the one before it, the second one
    before it and so on, until the block ends or lines get too short.
    """
    place = rows["place"].to_numpy()
    prints = [rows[c].to_numpy() for c in rows.columns if c.startswith("fingerprint")]
    block, length = place >> _LENGTH_BITS, place & _LENGTH
    most = 2 * np.floor((1 - SIMILARITY) * length + 1e-9)
    at, back = np.arange(len(rows)), 0
    while len(at):
        back += 1
        at = at[np.searchsorted(at, back) :]
        at = at[(block[at] == block[at - back]) & (length[at - back] >= SIMILARITY * length[at])]
        changed = sum(_differing_bits(p[at], p[at - back]) for p in prints)
        possible = at[changed <= most[at]]
        yield possible, possible - back


def _met(placed: DataFrame) -> DataFrame:
    """The rows of lines that have another one to be compared with in the same block; all rows of a crowded block."""

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_blocks(batches):
            place, code = rows["place"].to_numpy(), rows["code"].to_numpy()
            rows = rows[np.append(True, (place[1:] != place[:-1]) | (code[1:] != code[:-1]))]
            _, block, n = np.unique(rows["place"].to_numpy() >> _LENGTH_BITS, return_inverse=True, return_counts=True)
            crowded = n[block] > CROWD
            quiet = rows[~crowded]
            met = np.zeros(len(quiet), bool)
            for a, b in _possible_pairs(quiet):
                met[a] = met[b] = True
            yield pd.concat([rows[crowded], quiet[met]])

    dealt = placed.repartition(F.shiftright("place", _LENGTH_BITS)).sortWithinPartitions("place", "code")
    return dealt.mapInPandas(meet, placed.schema)


def _candidates(table: DataFrame) -> DataFrame:
    """Lines to compare, with a row for each block in which they meet others: at most ``BLOCKS`` rows a line."""
    places = F.explode(F.array(*(f"place_{i}" for i in range(BLOCKS)))).alias("place")
    return written(_met(table.where("place_0 <> 0").select(places, "code", *_PARITIES)))


def _texts(docs: DataFrame, lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The words of each wanted line and their SimHash, read once from its first document."""
    owners = wanted.join(lines, "code").groupBy(F.col("owner").alias("doc")).agg(F.collect_set("code").alias("codes"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, run in blocks(batch["text"].tolist()):
                words, text, _, first, codes = _lines(run)
                end = np.append(first[1:], len(words.code))
                chosen = [set(c.tolist()) for c in batch["codes"].iloc[at : at + len(run)]]
                prints = _majority(mix(words.code), first).view(np.int64).tolist()
                found = {
                    code: (code, words.data[words.start[a] : words.end[b - 1]], simhash)
                    for t, code, a, b, simhash in zip(text, codes.tolist(), first, end, prints, strict=True)
                    if code in chosen[t]
                }
                yield pd.DataFrame(list(found.values()), columns=["code", "line", "simhash"])

    texts = docs.select("doc", F.col("text").cast("binary").alias("text")).join(owners, "doc")
    return written(texts.mapInPandas(read, "code bigint, line binary, simhash bigint").dropDuplicates(["code"]))


def _linked(met: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar lines that meet in a block.

    Lines that are connected already are not compared again, so a block has fewer links
    than lines; those with near SimHashes come first, so that few of the others are left
    to compare. Two lines that meet in several blocks are compared in one of them.
    A crowded block is dealt out in parts, and each two parts are compared by themselves.
    """
    block = F.shiftright("place", _LENGTH_BITS)
    crowded = met.groupBy(block.alias("block")).agg(F.ceil(F.count("*") / CROWD).alias("parts")).where("parts > 1")
    lines = met.groupBy("code").agg(*(F.first(c).alias(c) for c in _PARITIES), F.collect_set(block).alias("blocks"), F.first(F.col("place").bitwiseAND(_LENGTH)).alias("length"))
    rows = lines.join(texts, "code").withColumn("block", F.explode("blocks")).join(F.broadcast(crowded), "block", "left")
    part, other = F.expr("pmod(code, coalesce(parts, 1))"), F.col("other")
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0, coalesce(parts, 1) - 1)")))
    dealt = F.xxhash64("block", F.least(part, other), F.greatest(part, other))
    place = F.shiftleft(dealt, _LENGTH_BITS).bitwiseOR(F.col("length")).alias("place")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_blocks(batches):
            block, code, line = (rows[c].tolist() for c in ("block", "code", "line"))
            blocks = [frozenset(b.tolist()) for b in rows["blocks"]]
            prints = rows["simhash"].to_numpy()
            group, links = np.arange(len(rows)), []
            for near, (a, b) in ((near, pair) for near in (True, False) for pair in _possible_pairs(rows)):
                apart = (group[a] != group[b]) & ((_differing_bits(prints[a], prints[b]) <= NEAR_BITS) == near)
                for i, j in zip(a[apart].tolist(), b[apart].tolist(), strict=True):
                    if group[i] != group[j] and min(blocks[i] & blocks[j], default=None) == block[i] and similar(line[i], line[j]):
                        group[group == group[j]] = group[i]
                        links.append((code[i], code[j]))
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    rows = rows.select(place, *_PARITIES, "code", "block", "blocks", "line", "simhash")
    dealt = rows.repartition(F.shiftright("place", _LENGTH_BITS)).sortWithinPartitions("place", "code")
    return dealt.mapInPandas(compare, "a bigint, b bigint")


def _similar_lines(docs: DataFrame, table: DataFrame, lines: DataFrame) -> DataFrame:
    """Links between similar lines that connect nearly all of them, directly or through others."""
    met = _candidates(table)
    return _linked(met, _texts(docs, lines, met.select("code").distinct()))


def _without(text: Column, codes: Column, groups: Column) -> Column:
    """A text without its marked lines, but for the first one of each group that it owns (group not null)."""

    @F.pandas_udf("text string, removed int")
    def of_batch(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, codes, groups in batches:
            left, removed = texts.tolist(), np.zeros(len(texts), np.int32)
            marked = np.flatnonzero(codes.notna() & texts.notna())
            for at, run in blocks([left[i] for i in marked]):
                _, text, number, _, found = _lines(run)
                ends = np.searchsorted(text, np.arange(len(run) + 1))
                numbers, found = number.tolist(), found.tolist()
                for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)):
                    row = marked[at + i]
                    group, kept, gone = dict(zip(codes[row].tolist(), groups[row].tolist(), strict=True)), {0}, set()
                    for line, code in zip(numbers[a:b], found[a:b], strict=True):
                        if code in group:
                            if group[code] in kept:
                                gone.add(line)
                            kept.add(group[code])
                    if gone:
                        left[row] = b"\n".join(x for k, x in enumerate(run[i].split(b"\n")) if k not in gone)
                        removed[row] = len(gone)
            yield pd.DataFrame({"text": [t if t is None else t.decode(errors="replace") for t in left], "removed": removed})

    return of_batch(text.cast("binary"), codes, groups)


def drop_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", into: str = "removed_lines"
) -> DataFrame:
    """Keep one occurrence of each group of equal or nearly equal lines of a corpus.

    Lines are compared by their words, whatever their case and punctuation. Two lines are
    similar if 80 % of their words agree in order. To find such lines, six blocks of each
    one hold a sample of its words; all lines that share a block, however many, are
    compared, unless their numbers of words or their fingerprints prove that they are not
    similar. A group is what these links connect.
    Of lines that are only just similar, about three pairs in a hundred share no block
    and are missed.

    The group's first line in the document with the smallest id stays. Lines without a
    word always stay, and so do documents, even where no line is left. Rows with the same
    id are treated alike; a row without one is known by its text. ``into`` counts the
    lines taken out; other columns stay as they are, and a null text stays null.
    """
    doc = F.coalesce(F.col(id_column).cast("bigint"), F.xxhash64(text_column))
    texts = docs.select(doc.alias("doc"), F.col(text_column).alias("text"))
    table = written(_line_table(texts))
    lines = written(table.groupBy("code").agg(F.min("doc").alias("owner"), F.sum("n").alias("n")))
    roots = connected_components(_similar_lines(texts, table, lines))
    grouped = lines.join(roots.withColumnRenamed("node", "code"), "code", "left").where("n > 1 or root is not null")
    grouped = checkpointed(grouped.select("code", "owner", F.coalesce("root", "code").alias("root")))
    first = grouped.groupBy("root").agg(F.min("owner").alias("first"))
    marks = table.select("doc", "code").join(grouped.join(first, "root").select("code", "root", "first"), "code")
    marks = marks.groupBy("doc").agg(F.collect_list(F.struct("code", F.when(F.col("doc") == F.col("first"), F.col("root")).otherwise(0).alias("group"))).alias("marks"))
    marks = marks.select(F.col("doc").alias("__doc"), F.col("marks.code").alias("__codes"), F.col("marks.group").alias("__groups"))
    joined = docs.withColumn("__key", doc).join(marks, F.col("__key") == F.col("__doc"), "left")
    cleaned = joined.withColumn("__clean", _without(F.col(text_column), F.col("__codes"), F.col("__groups")))
    kept = [F.col("__clean.text").alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns if c != into]
    return cleaned.select(*kept, F.col("__clean.removed").alias(into))
