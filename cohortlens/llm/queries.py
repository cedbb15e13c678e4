"""Corpus jobs over landed tables, each a function of ``(spark, data_dir)``.

They run the operators of this package with production settings over whole tables
and return a compact result: ids, counts and digests instead of texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import classifier, decontaminate, lines, mixing, packing, quality, ranking, repeats, simhash, urls, warc
from cohortlens.llm.storage import shared_folder
from cohortlens.sources.tables import read_table

#: Host, path and verdict of each curated URL rule.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), capacity=2048)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"), window=10)
    overlap = F.col("overlap")
    n_hit = F.aggregate(overlap["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        overlap["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(overlap["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(overlap["items"], ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was hidden from the model."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = classifier.score_documents(docs, read_table(spark, data_dir, "labels"))
    predicted = (F.col("score") >= classifier.ACCEPTED).cast("int")
    return scored.select("doc_id", classifier.held_out().alias("held_out"), "score", predicted.alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines taken out of each document because they repeat elsewhere, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_lines = F.size(F.split("text", "\n")).cast("bigint")
    cleaned = lines.drop_repeated_lines(docs)
    return cleaned.select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(n_lines).alias("n_lines_kept"),
        F.col("removed_lines").cast("bigint").alias("n_lines_removed"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page again, by curated and learnt URL rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records, read the archives back and report each record."""
    path = f"{shared_folder(spark)}/archive-{uuid.uuid4().hex}"
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path, with_data=False).where("last").select(
        F.col("record_id").alias("page_id"),
        F.col("size").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def documents_by_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality.apply_quality_rules(docs).select("doc_id", *columns, "character_distance", "word_distance")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document in strings of 200 bytes that also start elsewhere, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found, spans = repeats.repeated_spans(docs, length=200), F.col("repeats.spans")
    n_removed = F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size(spans).cast("bigint").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return ranking.rank_documents(docs, items, most=50)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, beside its source's target."""
    mixture = mixing.mix_sources(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, most_passes=2)
    taken = mixture.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return mixture.documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
    )
