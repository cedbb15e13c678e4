"""Ranked search against a plain version that scores every document for every item."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import ranking
from cohortlens.llm.ranking import rank_documents

DOCS, ITEMS = "doc_id long, text string, score string", "item_id long, text string"


def terms_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plainly_ranked(docs: list[tuple], items: list[tuple], most: int) -> list[tuple]:
    read = [(i, terms_of(text)) for i, text, _ in docs]
    n_documents, all_terms = sum(bool(t) for _, t in read), sum(len(t) for _, t in read)
    wanted, out = {}, []
    for item, text in items:
        wanted.setdefault(item, set()).update(terms_of(text))
    df = {t: sum(t in own for _, own in read) for terms in wanted.values() for t in terms}
    for item, terms in wanted.items():
        scored = []
        for doc, own in read:
            m, score = 50 + 50 * len(own) * n_documents // max(all_terms, 1), 0
            for term in terms:
                tf = own.count(term)
                score += math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df[term] + 1))) * (1000000000 * tf // (1000 * tf + 20 * m))
            scored += [(-score, doc is None, doc)] * (score > 0)
        out += [(item, rank, doc, -minus) for rank, (minus, _, doc) in enumerate(sorted(scored, key=lambda s: (s[:2], s[2] or 0))[:most], 1)]
    return sorted(out, key=str)


def made_text(rng: random.Random, n: int) -> str:
    words = ["The", "the", "fox", "Éa", "éa", "x1", "ß", "漢字", "a", "ab", "b", "I", "İ", "K", *(f"w{i}" for i in range(40))]
    return "".join(rng.choice(words) + rng.choice([" ", "-", "\n", "_", "\x7f", " ", ""]) for _ in range(n))


def made_rows() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(4)
    docs = [(i, made_text(rng, rng.choice([0, 1, 5, 30, 200])), "x") for i in range(150)]
    docs += [(i + 500, text, "x") for i, text, _ in docs[:40]] + docs[:3]  # copies score the same
    docs += [(None, docs[5][1], "x"), (900, None, "x"), (901, "", "x"), (902, "--- ...", "x"), (903, "fox " * 50_000, "x")]
    items = [(i, made_text(rng, rng.choice([1, 4, 20]))) for i in range(12)]
    return docs, [*items, (3, "fox"), (None, "the fox"), (20, None), (21, ""), (22, "nowhere")]


@pytest.mark.parametrize("pass_bytes", [ranking.PASS_BYTES, 300])
def test_equals_the_plain_version(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(ranking, "PASS_BYTES", pass_bytes)
    docs, items = made_rows()
    found = rank_documents(spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame(items, ITEMS), most=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plainly_ranked(docs, items, 20)


def test_a_task_that_holds_little_finds_the_same(monkeypatch):
    docs, items = made_rows()
    rows = pa.Table.from_pylist([{"item_id": i, "term": t} for i, text in items for t in set(terms_of(text))])
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array([d[0] for d in docs]), "text": pa.array([d[1] and d[1].encode() for d in docs], pa.binary())})
    results = []
    for held in (ranking.HELD, 50):
        monkeypatch.setattr(ranking, "HELD", held)
        known = ranking._items(rows)
        best = ranking._Best(len(known.ids), 20)
        for ids, found in ranking._matches(iter([batch]), known.terms):
            ranking._add_scores(best, known, np.full(len(known.terms), 7), ids, found, 190, 10_000)
        results.append(best.cut().tolist())
    assert results[0] == results[1] and len(results[0][0]) > 100


def test_no_documents_or_items(spark):
    docs, items = [(1, "a fox", "x")], [(1, "fox")]
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    assert rank_documents(frame([], DOCS), frame(items, ITEMS)).count() == 0
    assert rank_documents(frame(docs, DOCS), frame([], ITEMS)).count() == 0
    assert rank_documents(frame(docs, DOCS), frame(items, ITEMS)).count() == 1
