"""Tables whose parts are replaced one at a time, by switching a manifest to new folders.

A part is a partition folder such as ``bucket=7``. Its rows are written under a new
``version=...`` folder first; one small manifest file then makes that version current.
A writer that fails before leaves the earlier version in place, readers never see half
a table, and parts that a writer does not touch keep their files. Earlier versions stay
until whoever owns the table removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST = "part string, version string"


def new_version() -> str:
    """The name of a new version; it sorts behind earlier ones."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def switch(spark: SparkSession, root: str, version: str, parts: Iterable[str]) -> None:
    """Make ``version`` the current one of ``parts``, in one step."""
    rows = spark.createDataFrame([(part, version) for part in parts], _MANIFEST)
    rows.coalesce(1).write.mode("append").parquet(f"{root}/_manifest")


def current_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Each part's current folder; none before the first switch."""
    try:
        manifest = spark.read.schema(_MANIFEST).parquet(f"{root}/_manifest")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return {}
    return {r.part: f"{root}/version={r.version}/{r.part}" for r in manifest.groupBy("part").agg(F.max("version").alias("version")).collect()}


def read_folders(spark: SparkSession, root: str, folders: Iterable[str], schema: T.StructType | None = None) -> DataFrame:
    """The rows of some parts, with the column that names the part; ``schema`` is needed where there may be none."""
    folders, reader = sorted(folders), spark.read.option("basePath", root)
    if not folders:
        return spark.createDataFrame([], schema)
    return (reader.schema(schema) if schema else reader).parquet(*folders).drop("version")
