"""Streaming ingest of the audit log that drops entries already seen.

Landed audit-log exports overlap, so the same entry (same ``log_id``) can
arrive again in any later file. ``dropDuplicates(['log_id'])`` keeps every
seen key in the state store (RocksDB, so it can outgrow memory) with no
watermark, because a repeat may arrive arbitrarily late. The Parquet file
sink commits each micro-batch exactly once through its metadata log, so a
restart from the checkpoint resumes without loss or duplicates.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("record", T.StringType()),
    ]
)
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_audit_dedup_stream(
    spark: SparkSession,
    source: str,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    path_glob: str | None = None,
) -> StreamingQuery:
    """Start the de-duplicating stream from audit-log files under ``source``
    into a Parquet table at ``sink_dir``."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    reader = spark.readStream.schema(AUDIT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    deduped = reader.parquet(source).dropDuplicates(["log_id"])
    writer = (
        deduped.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_deduplicated(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The committed log table (only files recorded in the sink's log); empty
    before the first batch has committed."""
    try:
        return spark.read.schema(AUDIT_SCHEMA).parquet(sink_dir)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], AUDIT_SCHEMA)
