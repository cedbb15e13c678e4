"""Connected components of a graph that is held only in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links`` (columns ``a`` and ``b``, bigint).

    Returns ``node`` and ``root``, one row per node that has a link to another one;
    nulls and links of a node to itself are ignored. Alternates the large-star and
    small-star steps (Kiveris et al., 2014), which hang each node on the smallest
    node known near it, until nothing changes. A step aggregates before it joins,
    so a node with very many links is a skewed join side that Spark can split,
    never one group in one task.
    """
    stars = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    seen = None
    while (now := _signature(stars)) != seen:
        seen = now
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = (
            both.join(low, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        ).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        stars = checkpointed(small.unionByName(least.withColumnRenamed("low", "root")).distinct())
    roots = stars.select(F.col("root").alias("node"), "root").distinct()
    return stars.unionByName(roots)


def _signature(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first())
