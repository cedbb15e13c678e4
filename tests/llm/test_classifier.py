"""The classifier separates held-out documents; its solver finds the optimum of a tiny case."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cohortlens.llm import classifier


def made_up(rng: random.Random, good: bool) -> str:
    """Invented text: plain sentences, or words with trailing symbols."""
    words = ["".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(rng.randint(8, 60))]
    return " ".join(words).capitalize() + "." if good else " ".join(w + rng.choice(["$$$", "%%%", "!!"]) for w in words)


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    good = [rng.random() < 0.8 for _ in range(600)]
    docs = spark.createDataFrame([(i, made_up(rng, g)) for i, g in enumerate(good)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    scored = classifier.score_documents(docs, labels).where(classifier.held_out()).collect()
    assert len(scored) > 90
    assert sum((r.score >= classifier.ACCEPTED) == good[r.doc_id] for r in scored) >= 0.97 * len(scored)


def test_labels_of_held_out_documents_are_not_used(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, made_up(rng, i % 3 > 0)) for i in range(200)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    turned = labels.withColumn("quality", F.when(classifier.held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    one, other = (sorted(classifier.score_documents(docs, x).select("doc_id", "score").collect()) for x in (labels, turned))
    assert one == other


def test_odd_texts_and_labels_get_a_score(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, "é"), (None, "x"), (5, "word " * 300_000), (5, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (4, 1), (99, 0)], "doc_id long, quality int")
    scores = [r.score for r in classifier.score_documents(docs, labels).collect()]
    assert len(scores) == 7 and all(0 <= s <= 1 for s in scores)
    assert classifier.score_documents(docs, labels.limit(0)).first().score == 0.5
    assert classifier.score_documents(docs.limit(0), labels).count() == 0


def test_descent_reaches_the_largest_margin():
    # Two points at 1 and -1 on one axis: the bias is regularised too, so weight 1 and bias 0.
    weights, bias = classifier._descend([np.array([0]), np.array([1])], np.array([1, -1]), np.array([1.0, 1.0]))
    assert weights[0] * 1 + bias >= 0.99 and weights[1] + bias <= -0.99 and abs(bias) < 1e-6
