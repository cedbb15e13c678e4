"""Streaming upkeep of each participant-week's highest completed session.

Gameplay sheet rows land as Parquet files. A stateful streaming aggregation
keeps ``max(session)`` per ``(id, reported week)`` across micro-batches (no
watermark: a row arriving days late still updates its week, and the state
is bounded by participants x weeks). Each micro-batch writes only the keys
it changed, into its own ``batch_id=N`` folder, overwriting that folder on a
replay, so a restart from the checkpoint neither loses nor double-counts:
the current table is the per-key maximum over batch folders, and a maximum is
unchanged by a replayed batch.

Batches lie in groups. The first batch of a group also merges all earlier groups
into one base table, so readers open the base and the folders of two groups at
most, however long the stream has run. Merging again after a stop gives the same base.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortlens.config import DEFAULT_PROTOCOL, StudyProtocol
from cohortlens.operators import gamified
from cohortlens.sources import versions
from cohortlens.sources.gameplay import normalize_gameplay

GAMEPLAY_SCHEMA = T.StructType(
    [
        T.StructField("referral_id", T.StringType()),
        T.StructField("date_of_event_utc", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("week_no", T.StringType()),
        T.StructField("session_no", T.StringType()),
        T.StructField("turns_completed", T.StringType()),
        T.StructField("sheet_row", T.LongType()),
    ]
)
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


#: Micro-batches in a group.
GROUP_BATCHES = 50


def _write_batch(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        group = batch_id // GROUP_BATCHES
        batch.select("id", "week", "sess_cnt").write.mode("overwrite").parquet(f"{sink_dir}/group={group}/batch_id={batch_id}")
        if group and batch_id % GROUP_BATCHES == 0:
            merge_groups(batch.sparkSession, sink_dir, group)

    return write


def merge_groups(spark: SparkSession, sink_dir: str, group: int) -> None:
    """Write the maxima of all groups before ``group`` as the new base table."""
    version, part = versions.new_version(), f"before={group:09d}"
    _maxima(spark, sink_dir, upto=group).write.parquet(f"{sink_dir}/base/version={version}/{part}")
    versions.switch(spark, f"{sink_dir}/base", version, [part])


def start_weekly_max_stream(
    spark: SparkSession,
    source: str,
    sink_dir: str,
    checkpoint_dir: str,
    protocol: StudyProtocol = DEFAULT_PROTOCOL,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    path_glob: str | None = None,
) -> StreamingQuery:
    """Start the stream over the gameplay files under ``source``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running. State lives in RocksDB so it can exceed memory.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    reader = spark.readStream.schema(GAMEPLAY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    events = normalize_gameplay(reader.parquet(source))
    counts = gamified.max_session_per_week(gamified.gameplay_rows(events, protocol), protocol)
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_write_batch(sink_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


SINK_SCHEMA = "id string, week double, sess_cnt double"


def _group(spark: SparkSession, sink_dir: str, group: int) -> DataFrame:
    try:
        return spark.read.schema(f"{SINK_SCHEMA}, batch_id long").parquet(f"{sink_dir}/group={group}").drop("batch_id")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], SINK_SCHEMA)


def _maxima(spark: SparkSession, sink_dir: str, upto: int | None = None) -> DataFrame:
    """The highest counts of the latest base and the groups behind it, those before ``upto`` if given."""
    bases = {int(part.split("=")[1]): folder for part, folder in versions.current_folders(spark, f"{sink_dir}/base").items()}
    first = max((b for b in bases if upto is None or b < upto), default=0)
    # A group is merged as soon as the next one begins, so only that one can have begun.
    parts = [_group(spark, sink_dir, g) for g in range(first, first + 2 if upto is None else upto)]
    parts += [spark.read.schema(SINK_SCHEMA).parquet(bases[first])] if first in bases else []
    return reduce(DataFrame.unionByName, parts).groupBy("id", "week").agg(F.max("sess_cnt").alias("sess_cnt"))


def read_weekly_max(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current ``id, week, sess_cnt`` table (empty before the first batch has written anything)."""
    return _maxima(spark, sink_dir)
