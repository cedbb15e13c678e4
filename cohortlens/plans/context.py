"""Session preparation and shared locations for report plans."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from cohortlens.config import StudyClock

# The reporting instant the dashboard is rebuilt for, unless a caller passes another.
REPORT_CLOCK = StudyClock.parse("2026-06-30 12:00:00")


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC so parsed times and printed dates read in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when
    the cluster names one; otherwise sets a ``_checkpoints`` folder under the
    session's warehouse location and uses that.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_checkpoints"
    sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work root for one run of ``purpose``."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
