"""Repeated spans against a table of every string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cohortlens.llm import repeats


def plain(texts: list[str | None], length: int) -> list[tuple[list, bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        hit = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                hit[i : i + length] = [True] * length
        edges = [i for i in range(len(d) + 1) if (i < len(d) and hit[i]) != (i > 0 and hit[i - 1])]
        out.append((list(zip(edges[::2], edges[1::2], strict=True)), bytes(x for x, h in zip(d, hit, strict=True) if not h)))
    return out


def cases(rng: random.Random) -> list[str | None]:
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(rng.randint(5, 40)) for _ in range(6)]
    texts: list[str | None] = [None, "", "short", "x" * 90, "ab" * 70, "\n" * 45]
    for _ in range(60):
        texts.append(prose(rng.randint(0, 30)) + rng.choice(shared) + prose(rng.randint(0, 30)) + rng.choice([*shared, ""]))
    base = prose(150).split()
    for _ in range(25):  # copies with one word changed
        base[rng.randrange(len(base))] = word()
        texts.append(" ".join(base))
    return [*texts, texts[9], texts[9], prose(3000), prose(40)]


@pytest.mark.parametrize(("length", "bucket", "block"), [(40, 20_000, 1 << 21), (40, 3, 1 << 21), (40, 20_000, 500), (25, 2, 300)])
def test_every_repeat_is_found(spark, monkeypatch, length, bucket, block):
    monkeypatch.setattr(repeats, "BUCKET_RUNS", bucket)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    texts = cases(random.Random(length + bucket))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, repeats string").repartition(5)
    got = {r.doc_id: r.repeats for r in repeats.repeated_spans(docs, length).collect()}
    assert len(got) == len(texts)
    for i, (spans, kept) in enumerate(plain(texts, length)):
        assert [(s.start, s.end) for s in got[i].spans] == spans, texts[i]
        assert bytes(got[i].kept) == kept


def test_no_documents(spark):
    assert repeats.repeated_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
