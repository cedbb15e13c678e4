"""As-of join: what was known of a key at the time of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ROW_BITS = 33  # of Spark's increasing ids; the partition's number stands above them


def as_of_join(
    events: DataFrame, states: DataFrame, event_key: str, event_time: str, state_key: str, state_order: list[str], into: str = "state"
) -> DataFrame:
    """Add to each event the last state of its key at or before its time, as the struct ``into``.

    ``state_order`` are the columns that order a key's states, the time first. Events and
    states are sorted together by key and time, and each state is carried forward to the
    events behind it. The sorted table is dealt out by range, so a key with very many
    events lies in several partitions; the state that each partition begins with is the
    only thing that passes between them, one row per partition. Events stay as they are,
    repeated ones too; one without a key, a time or an earlier state gets null.
    """
    own = T.StructType(states.schema.fields)
    ordered = states.select(*state_order).schema
    # All states of a time come before its events.
    known = states.where(F.col(state_key).isNotNull() & F.col(state_order[0]).isNotNull()).select(
        F.col(state_key).alias("key"), F.col(state_order[0]).alias("time"), F.lit(0).alias("side"), F.struct(*state_order).alias("order"),
        F.lit(None).cast(events.schema).alias("event"), F.struct(*states.columns).alias("state"),
    )
    asked = events.select(
        F.col(event_key).alias("key"), F.col(event_time).alias("time"), F.lit(1).alias("side"), F.lit(None).cast(ordered).alias("order"),
        F.struct(*events.columns).alias("event"), F.lit(None).cast(own).alias("state"),
    )
    order = ["key", "time", "side", "order"]
    placed = known.unionByName(asked).repartitionByRange(*order).sortWithinPartitions(*order)
    # Computed again, rows could fall into other partitions.
    placed = placed.withColumn("at", F.monotonically_increasing_id()).checkpoint().withColumn("part", F.shiftright("at", _ROW_BITS))
    last_state = F.max_by(F.struct("key", "state"), F.when(F.col("state").isNotNull(), F.col("at"))).alias("last_state")
    ends = placed.groupBy("part").agg(F.min_by("key", "at").alias("first"), F.max_by("key", "at").alias("last"), last_state)
    held, begun = None, []
    for end in ends.orderBy("part").collect():
        if held and held.key == end.first:
            begun.append((end.part, held.key, held.state))
        if end.last_state and end.last_state.key == end.last:
            held = end.last_state
        elif held and held.key != end.last:
            held = None
    begun_type = T.StructType().add("part", T.LongType()).add("key", placed.schema["key"].dataType).add("begun", own)
    begun = F.broadcast(events.sparkSession.createDataFrame(begun, begun_type))
    earlier = Window.partitionBy("part", "key").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    carried = placed.withColumn("within", F.last("state", ignorenulls=True).over(earlier)).where("side = 1")
    return carried.join(begun, ["part", "key"], "left").select("event.*", F.coalesce("within", "begun").alias(into))
