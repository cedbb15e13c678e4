"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.storage import checkpointed
from cohortlens.llm.words import separator_table

BITS = 64
#: Fingerprints that may share the value of one half and still be compared one by one.
CROWD = 8
_CHUNK = 1 << 15
_LOWER_WORDS = separator_table()


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of one UTF-8 text; 0 where it has no word.

    A bit is 1 if it is set in over half of the hashes (XXH64, seed 42) of the
    text's word shingles, repeats included. A text of fewer words is one shingle.
    """
    words = (text or b"").translate(_LOWER_WORDS).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False))
    counts, n = np.zeros(BITS, np.int64), 0
    while hashes := [xxhash.xxh64_intdigest(s, 42) for s in islice(shingles, _CHUNK)]:
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column, as bigint; see :func:`fingerprint_of`."""

    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return of_batch(text.cast("binary"))


def hex_fingerprint(fingerprint: Column) -> Column:
    """The fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at up to 2 differing bits.

    ``fingerprints`` has a distinct bigint column ``fingerprint``. Each one is cut
    into a lower and an upper half and entered in a table under the value of either.
    Of two fingerprints at up to 2 bits, the lower halves differ in 1 bit at most or
    the upper halves are equal. So a fingerprint looks up the Hamming ball of radius
    1 around its lower half, and its upper half as it is, and complete distances are
    verified. Of two lower halves that differ in one bit, the one that has it set
    looks up the other.

    A value that more than ``CROWD`` fingerprints share, as large groups of near
    copies do, is split by the other half: see :func:`_crowded_links`.
    """
    fingerprint = F.col("fingerprint")
    table = _by_half(fingerprints.withColumn("point", fingerprint))
    cleared = F.array(fingerprint, *(F.when(fingerprint.bitwiseAND(b) != 0, fingerprint.bitwiseXOR(b)) for b in _bits(0)))
    lower = fingerprints.select(fingerprint, F.explode(cleared).alias("point")).where("point is not null")
    lookups = lower.select("fingerprint", "point", *_half(0)).unionByName(table.where("half = 1"))

    crowded = table.groupBy("half", "value").count().where(F.col("count") > CROWD).select("half", "value")
    quiet = table.join(crowded, ["half", "value"], "left_anti").select("half", "value", fingerprint.alias("b"))
    found = lookups.withColumnRenamed("fingerprint", "a").join(quiet, ["half", "value"])
    found = found.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, 2)).select("a", "b")
    return found.unionByName(_crowded_links(table, lookups, crowded)).distinct()


def _crowded_links(table: DataFrame, lookups: DataFrame, crowded: DataFrame) -> DataFrame:
    """Links among the fingerprints that are entered under, or look up, a crowded value of a half.

    The value is joined by the other half to a point of 64 bits. An entry goes to all
    points in the ball of radius 1 around its other half, a lookup to its own. All
    that meet at a point are 1 bit from it at most, so they are 65 at most, and a
    chain with verified distances connects them without listing all pairs.
    """
    fingerprint = F.col("fingerprint")
    around = [F.array(fingerprint, *(fingerprint.bitwiseXOR(b) for b in _bits(1 - half))) for half in (0, 1)]
    entries = table.join(crowded, ["half", "value"], "left_semi")
    entries = entries.select("fingerprint", F.explode(F.when(F.col("half") == 0, around[0]).otherwise(around[1])).alias("point"))
    asked = lookups.where("point <> fingerprint").join(crowded, ["half", "value"], "left_semi").select("fingerprint", "point")
    before = F.lag("fingerprint").over(Window.partitionBy("point").orderBy("fingerprint"))
    links = entries.unionByName(asked).select(fingerprint.alias("a"), before.alias("b"))
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, 2))


def _half(half: int) -> list[Column]:
    """Number and value of one half of the column ``point``."""
    value = F.shiftrightunsigned("point", BITS // 2) if half else F.col("point").bitwiseAND(F.lit((1 << BITS // 2) - 1))
    return [F.lit(half).alias("half"), value.alias("value")]


def _by_half(points: DataFrame) -> DataFrame:
    return points.select("*", *_half(0)).unionByName(points.select("*", *_half(1)))


def _bits(half: int) -> list[Column]:
    """Each single bit of one half, as signed bigint."""
    width = BITS // 2
    return [F.lit(_signed(1 << i)) for i in range(half * width, (half + 1) * width)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked at ``max_bits`` (0 or 2) or fewer bits.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in its group, itself included. Null and empty
    texts have fingerprint 0 and are linked like any other. Rows with the same id
    are kept, each with its own fingerprint; a null id is never the smallest one
    unless its group has no other.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits is 0 or 2")
    marked = checkpointed(
        docs.select(F.col(id_column).alias("id"), simhash(F.col(text_column), shingle_words).alias("fingerprint"))
    )
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    if max_bits:
        roots = connected_components(near_fingerprints(distinct.select("fingerprint")))
        distinct = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        distinct = checkpointed(distinct.withColumn("root", F.coalesce("root", "fingerprint")))
        groups = distinct.groupBy("root").agg(F.min("first_id").alias("component_id"))
        groups = distinct.join(groups, "root").select("fingerprint", "component_id")
    else:
        groups = distinct.withColumnRenamed("first_id", "component_id")
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias(id_column), hex_fingerprint(F.col("fingerprint")).alias("fingerprint"), "component_id"
    )
