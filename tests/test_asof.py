"""As-of join against a plain loop, with one key that holds most events."""

from __future__ import annotations

import random

import pytest

from cohortlens.operators.asof import as_of_join

EVENTS, STATES = "id long, who string, at int, state string", "who string, since int, place int, value string"


def joined(spark, events, states, parts):
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = as_of_join(spark.createDataFrame(events, EVENTS), spark.createDataFrame(states, STATES), "who", "at", "who", ["since", "place"], into="then")
        return sorted(((*r[:4], r.then and r.then.value) for r in found.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("parts", [1, 13])
def test_equals_a_plain_loop(spark, parts):
    rng = random.Random(parts)
    people = ["hot"] * 20 + ["a", "b", "B", "never", None]
    events = [(i, rng.choice(people), rng.choice([None, *range(200)]), "clash") for i in range(600)]
    events += events[:20]
    states = [("hot", 3, 0, "early"), ("hot", 3, 1, "early too"), ("hot", 190, 0, None), ("a", None, 0, "undated"), (None, 1, 0, "nobody")]
    states += [(rng.choice("abB"), rng.randrange(200), i, f"v{i}") for i in range(60)]
    expected = []
    for i, who, at, clash in events:
        known = [(since, place, value) for w, since, place, value in states if who is not None and w == who and at is not None and since is not None and since <= at]
        expected.append((i, who, at, clash, max(known, key=lambda s: s[:2])[2] if known else None))
    assert joined(spark, events, states, parts) == sorted(expected, key=str)


def test_no_events_or_no_states(spark):
    assert joined(spark, [], [("a", 1, 0, "x")], 3) == []
    assert joined(spark, [(1, "a", 5, None)], [], 3) == [(1, "a", 5, None, None)]
