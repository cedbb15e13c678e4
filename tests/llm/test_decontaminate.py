"""Benchmark passages found by the indexed join against a search of every window."""

from __future__ import annotations

import random
import re

from cohortlens.llm import decontaminate
from cohortlens.llm.decontaminate import benchmark_overlap


def words_of(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(text: str | None, items: list[tuple], window: int) -> tuple[int, set[int], list[str]]:
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(window, len(own))
        targets = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own and item is not None else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in targets:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), hit, sorted(found)


def cases() -> tuple[list[str | None], list[tuple]]:
    rng = random.Random(3)
    vocabulary = ["the", "The", "a", "of", "né", "漢", "x1", "rare"]
    make = lambda n: rng.choice([" ", ", ", "\n", "--"]).join(rng.choices(vocabulary, k=n))
    items = [(i, make(rng.choice([3, 5, 6, 12]))) for i in range(12)]
    items += [(20, None), (21, ""), (22, "unique"), (23, "two words"), (3, "repeated id of other text"), (None, "the a of")]
    texts: list[str | None] = [None, "", "...", "UNIQUE", "two", "two words two words", make(30_000)]
    for _ in range(60):
        texts.append(f"{make(rng.randint(0, 12))} {rng.choice(items)[1] or ''} {make(rng.randint(0, 12))}")
    return texts, items


def check(spark) -> None:
    texts, items = cases()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in benchmark_overlap(docs, benchmark, window=5).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n, hit, found = plain(text, items, 5)
        overlap = got[i].overlap
        assert overlap.n_words == n
        assert {w for s in overlap.spans for w in range(s.start, s.end)} == hit, text
        assert overlap["items"] == found


def test_every_window_is_found(spark):
    check(spark)


def test_a_large_benchmark_takes_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 150)
    monkeypatch.setattr(decontaminate, "PART_WORDS", 3)
    check(spark)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlap(docs, nothing).first().overlap.spans == []
    assert benchmark_overlap(docs.limit(0), docs.select(docs.doc_id.alias("item_id"), "text")).count() == 0
