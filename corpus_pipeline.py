"""From raw documents to packed training sequences, one written stage at a time.

``STAGES`` lists the stages in order. Each is a function of ``(spark, docs, data_dir)``
that returns a DataFrame; what one returns is written and read again as the next
one's ``docs``, so a lost executor costs a stage at most. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import classifier, decontaminate, lines, packing, simhash
from cohortlens.llm.storage import shared_folder, written
from cohortlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    scored = classifier.score_documents(docs, read_table(spark, data_dir, "labels"), into="__score")
    return scored.where(F.col("__score") >= classifier.ACCEPTED).drop("__score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that repeat, but for one occurrence."""
    cleaned = lines.drop_repeated_lines(docs, into="__removed").drop("__removed")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest id; one without an id only if all are.

    Rows have numbers of their own here, as ids can be missing or repeat.
    """
    numbered = written(docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(numbered, shingle_words=3, max_bits=2, id_column="__row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    first = groups.join(numbered.select("__row", "doc_id"), "__row").groupBy("component_id").agg(F.min(order).alias("first"))
    return numbered.join(first.select(F.col("first.__row").alias("__row")), "__row", "left_semi").select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that contain ten consecutive words of a benchmark text."""
    found = decontaminate.benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"), into="__overlap")
    return found.where(F.size("__overlap.items") == 0).drop("__overlap")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the landed documents and return the last one's table."""
    docs = read_table(spark, data_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
