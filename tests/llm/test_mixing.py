"""Mixing keeps to targets and passes; its permutations and targets against plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import mixing
from cohortlens.llm.mixing import mix_sources, permuted

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, open_ = {}, share * sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= most * sizes[s]}
        if not full:
            return targets | {s: weight[s] * level for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left, open_ = share * sum(sizes.values()) - sum(targets.values()), open_ - full
    return targets


def made_rows() -> list[tuple]:
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.choice([1, 30, 200, 900])), rng.choice(["big"] * 6 + ["B", "a", "é", None, "c"]), "x") for i in range(400)]
    return rows + rows[:2] + [(None, "some words", "a", "x"), (500, None, "a", "x"), (501, " \n\t", None, "x"), (502, None, "empty", "x"), (503, "w " * 30_000, "long", "x")]


@pytest.mark.parametrize("shard_blocks", [mixing.SHARD_BLOCKS, 500])
def test_takes_each_source_near_its_target(spark, monkeypatch, shard_blocks):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", shard_blocks)
    rows = made_rows()
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    targets = plain_targets(sizes)
    results = []
    for parts in (3, 7):
        mixture = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(parts))
        documents, pieces = {r.row: r for r in mixture.documents.collect()}, mixture.pieces.collect()
        assert sorted(str((r.doc_id, r.size, r.source)) for r in documents.values()) == sorted(str((i, len((t or "").split()), s)) for i, t, s, _ in rows)
        assert all(r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) for r in documents.values())
        taken, times = Counter(), Counter()
        for p in pieces:
            taken[documents[p.row].source] += p.words
            times.update((p.row, k) for k in range(p.start, p.start + p.words))
        assert max(times.values()) <= 2 and all(0 <= k < documents[row].size for row, k in times)
        assert all(abs(taken[s] - targets[s]) <= 4 * mixing.BLOCK_WORDS + 0.03 * targets[s] for s in sizes)
        shards = defaultdict(set)
        for p in pieces:
            shards[p.shard].add(p.slot)
        assert len(shards) == (1 if shard_blocks > 500 else len(shards)) and all(max(s) < 1.1 * len(s) for s in shards.values())
        results.append(sorted(str((p.shard, p.slot, p.doc_id, p.start, p.words)) for p in pieces))
    assert results[0] == results[1]


def test_permutations(spark):
    for n in (1, 2, 7, 64, 1000):
        rows = spark.range(n).select("id", *(permuted(F.col("id"), F.lit(n), F.lit(k)).alias(f"p{k}") for k in range(3))).collect()
        for k in range(3):
            assert sorted(r[f"p{k}"] for r in rows) == list(range(n))
        if n == 1000:
            assert sum(r.p0 == r.p1 for r in rows) < 10 and 400 < sum(r.p0 < r.id for r in rows) < 600
            assert sum(abs(a.p0 - b.p0) < 10 for a, b in zip(rows, rows[1:], strict=False)) < 50


def test_no_documents_and_no_words(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).pieces.count() == 0
    mixture = mix_sources(spark.createDataFrame([(1, None, None, "x"), (2, "", "a", "x")], SCHEMA))
    assert mixture.pieces.count() == 0 and {r.target for r in mixture.documents.collect()} == {0.0}
