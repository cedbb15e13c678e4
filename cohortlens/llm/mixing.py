"""Mix the sources of a corpus to target weights, with DataFrame functions only."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import checkpointed
from cohortlens.operators.numbering import with_running_total

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block, and blocks in an output shard.
BLOCK_WORDS, SHARD_BLOCKS = 64, 1 << 16
#: Blocks of one source and shard that one task looks up at a time.
RUN_BLOCKS = 1 << 10
#: Rounds of the pseudorandom permutations; each moves about half of the indexes.
ROUNDS = 24
#: Sources that are sent to all tasks for a join; a longer list is shuffled.
FEW_SOURCES = 100_000


class Mixture(NamedTuple):
    """``documents``: row, doc_id, size, source, source_size and target of every document.

    ``pieces``: what the mix takes, as shard, slot (place in the shard), row, doc_id,
    start (the document's words before it) and words.
    """

    documents: DataFrame
    pieces: DataFrame


def permuted(index: Column, n: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0 to ``n - 1``, another one for each ``key``.

    Each round pairs the indexes at random and swaps a pair or leaves it, as a coin
    tells that both see alike (swap-or-not shuffle: Hoang, Morris and Rogaway, 2012).
    So any ``n`` works, and no index needs to know of another.
    """

    def swapped(x: Column, i: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, i), n) - x, n)
        return F.when(F.xxhash64(key, i, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("bigint"), swapped)


def source_targets(sources: DataFrame, weights: list[float], share: float, most_passes: int) -> DataFrame:
    """Add ``target`` to sources with their ``source_size`` and ``position``.

    What a source can't give is shared again by weight among those with words left.
    """
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    sources = checkpointed(sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_passes)))
    level, full = 0.0, -1
    while True:
        is_full = F.col("weight") * F.lit(level) >= F.col("most")
        sums = sources.agg(
            F.sum("source_size").alias("all"), F.count_if(is_full).alias("full"),
            F.sum(F.when(is_full, F.col("most"))).alias("given"), F.sum(F.when(~is_full, F.col("weight"))).alias("open"),
        ).first()
        if sums.full == full or not sums.open:
            return sources.withColumn("target", F.when(is_full, F.col("most")).otherwise(F.col("weight") * F.lit(level)))
        level, full = max(level, (share * sums["all"] - (sums.given or 0.0)) / sums.open), sums.full


def _drawn(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """How many blocks each shard takes of each source (``n``), and how many earlier shards took (``begin``).

    A shard takes the whole part of each source's expected number, and draws the rest
    of its blocks from a multinomial distribution over what is left of each.
    """
    whole = F.floor("expected")
    sources = with_running_total(sources.withColumn("rest", F.col("expected") - whole), [F.col("position")], F.col("rest"), into="upto")
    sources = checkpointed(sources)
    rest = float(sources.agg(F.sum("rest")).first()[0] or 0.0)
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    certain = sources.select("position", every_shard, whole.alias("n"))
    shard = F.col("id")
    draws = F.floor((shard + 1) * F.lit(rest) + 0.5) - F.floor(shard * F.lit(rest) + 0.5)
    chances = sources.sparkSession.range(shards).where(draws > 0).select(shard.alias("shard"), F.explode(F.sequence(F.lit(1), draws)).alias("draw"))
    even = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "shard", "draw"), 11) / float(1 << 53)
    chances = chances.withColumn("at", even * rest).withColumn("cell", F.floor("at"))
    # The sources' shares lie side by side; whole numbers cut them into cells, on which draws are joined.
    places = sources.where("rest > 0").select("position", "upto", "rest", F.explode(F.sequence(F.floor(F.col("upto") - F.col("rest")), F.floor("upto"))).alias("cell"))
    chosen = chances.join(places, "cell").where((F.col("at") < F.col("upto")) & (F.col("at") >= F.col("upto") - F.col("rest")))
    counts = certain.unionByName(chosen.select("position", F.col("shard").cast("int").alias("shard"), F.lit(1).cast("bigint").alias("n")))
    counts = counts.groupBy("position", "shard").agg(F.sum("n").alias("n")).where("n > 0")
    earlier = Window.partitionBy("position").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("begin", F.coalesce(F.sum("n").over(earlier), F.lit(0)))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most_passes: int = 2,
    seed: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mixture:
    """Choose passages so that each source gets its weight in a mix of ``share`` times all words.

    Sources in code-point order, null last, have the given weights in turn. A target is at
    most ``most_passes`` times its source. The words of a source, document after
    document, are cut into blocks of ``BLOCK_WORDS``. Shards draw how many blocks to take
    of each source; the blocks are those that a permutation of the source's blocks has
    next, and a new permutation begins when all were taken. No block is taken more than
    ``most_passes`` times: draws beyond that are left out.

    The same rows and seed give the same mix, in whatever order and partitions they
    come. Documents without words, or without a text, are listed and never taken;
    repeated rows are documents of their own, told apart by ``row``.
    """
    sizes = docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    )
    order = [F.asc_nulls_last("source"), F.asc_nulls_last("doc_id"), F.asc("size")]
    sizes = checkpointed(with_running_total(checkpointed(sizes), order, F.col("size"), into="upto").withColumn("row", F.monotonically_increasing_id()))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.min(F.col("upto") - F.col("size")).alias("first"))
    sources = source_targets(with_running_total(sources, [F.asc_nulls_last("source")]), weights, share, most_passes)
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    expected = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)) * blocks, F.lit(0.0))
    sources = checkpointed(sources.withColumn("blocks", blocks).withColumn("expected", expected))
    shards = max(1, round(float(sources.agg(F.sum("expected")).first()[0] or 0.0) / SHARD_BLOCKS))
    taken = _drawn(sources.withColumn("expected", F.col("expected") / shards), shards, seed)

    within = Window.partitionBy("shard")
    place = F.coalesce(F.sum("n").over(within.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = taken.withColumn("place", place).withColumn("shard_blocks", F.sum("n").over(within))
    taken = taken.join(sources.select("position", "blocks"), "position")
    # Runs of blocks are dealt out before they become a row per block.
    runs = taken.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1, F.lit(RUN_BLOCKS).cast("bigint"))).alias("from"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = F.least(F.col("from") + RUN_BLOCKS, F.col("n")) - 1
    each = runs.repartition(tasks, "position", "shard", "from").select("*", F.explode(F.sequence("from", last)).alias("i"))
    index = F.col("begin") + F.col("i")
    passed = F.floor(index / F.col("blocks"))
    slots = each.where(passed < most_passes).select(
        "shard", "position",
        permuted(F.col("place") + F.col("i"), F.col("shard_blocks"), F.xxhash64(F.lit(seed), F.lit("slot"), "shard")).alias("slot"),
        permuted(index % F.col("blocks"), F.col("blocks"), F.xxhash64(F.lit(seed), "position", passed)).alias("block"),
    )
    named = sources.select(F.col("source").alias("of"), "position", "source_size", "target", "first")
    named = F.broadcast(named) if named.count() <= FEW_SOURCES else named
    own = sizes.join(named, F.col("source").eqNullSafe(F.col("of")))
    documents = own.select("row", "doc_id", "size", "source", "source_size", "target")
    begin = F.col("upto") - F.col("size") - F.col("first")
    parts = own.where("size > 0").select("row", "doc_id", "position", "size", begin.alias("begin"))
    parts = parts.select("*", F.explode(F.sequence(F.floor(F.col("begin") / BLOCK_WORDS), F.floor((F.col("begin") + F.col("size") - 1) / BLOCK_WORDS))).alias("block"))
    start = F.greatest(F.col("block") * BLOCK_WORDS - F.col("begin"), F.lit(0))
    end = F.least((F.col("block") + 1) * BLOCK_WORDS - F.col("begin"), F.col("size"))
    parts = parts.select("row", "doc_id", "position", "block", start.alias("start"), (end - start).alias("words"))
    # Spark sizes both sides as they were before the explode, and would send one with all blocks to every task.
    return Mixture(documents, slots.hint("merge").join(parts, ["position", "block"]).select("shard", "slot", "row", "doc_id", "start", "words"))
