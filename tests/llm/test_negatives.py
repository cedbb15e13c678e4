"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import negatives
from cohortlens.llm.negatives import mine_hard_negatives, spanning_tree

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def by_all_pairs(rows: list[tuple], every: int) -> list[tuple]:
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, _ in rows
              if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    score, out = lambda v, w: sum(a * b for a, b in zip(v, w, strict=False)), []
    for anchor, vector, label in usable:
        if anchor % every:
            continue
        ranked = sorted((-score(vector, v), i, other) for i, v, other in usable if i != anchor)
        for minus, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fitting = [(i, -s) for s, i, other in ranked if other != label and 80 * -minus <= 100 * -s <= 100 * -minus]
            out += [(anchor, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(fitting[:5], 1)]
    return sorted(out)


def made_rows(n: int, dims: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(dims)] for _ in range(6)]
    rows = []
    for i in range(n):  # small steps, so that many scores are equal
        spread = rng.choice([0.0, 0.02, 0.3])
        rows.append((i, [round(c + rng.gauss(0, spread), 2) for c in rng.choice(centres)], rng.choice([0, 0, 1, 2]), "x"))
    return rows


@pytest.mark.parametrize("limit", [negatives.PASS_COMPONENTS, 200])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(negatives, "PASS_COMPONENTS", limit)
    rows = made_rows(400, 5, 1)
    rows += [(None, [1.0] * 5, 0, "x"), (1000, None, 0, "x"), (1010, [1.0] * 5, None, "x"), (1020, [1.0, float("nan")], 0, "x")]
    rows += [(1030, [1.0, None], 0, "x"), (1040, [float("inf")] * 5, 1, "x"), (1050, [], 1, "x"), (1060, [0.5, 0.25], 0, "x"), (1070, [0.1] * 9, 2, "x")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = by_all_pairs(rows, 10)
    assert len(expected) > 300 and sorted(map(tuple, found.collect())) == expected


def test_bounds_along_the_tree_save_scores():
    rng = np.random.default_rng(2)
    points = np.round(rng.normal(0, 40, (4, 1, 16)) + rng.normal(0, 1, (4, 50, 16))).reshape(-1, 16)
    tree = spanning_tree(points)
    seen = set()
    for node, parent, distance in tree:
        assert parent in seen or not seen
        assert not seen or np.isclose(distance, np.linalg.norm(points[node] - points[parent]))
        seen.add(node)
    assert seen == set(range(200)) and sum(d > 20 for *_, d in tree[1:]) == 3


def test_no_rows_and_no_anchors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(spark.createDataFrame(made_rows(9, 3, 3), SCHEMA), F.lit(False)).count() == 0
