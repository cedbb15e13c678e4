"""The compact results of the corpus jobs against plain versions, on made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from cohortlens.llm import queries


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(200)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, prose(rng.choice([4, 15, 40]))) for i in range(6)] + [(10, None), (2, "An item, again!"), (None, "no id")]
    shared = prose(70)
    texts = [None, "", " \n", "one", shared, shared, f"{prose(30)}\n{shared}\n{prose(20)}", prose(400)]
    texts += [f"{prose(20)} {rng.choice(items)[1] or ''} {prose(9)}" for _ in range(30)]
    folder, sources = str(tmp_path_factory.mktemp("corpus")), ["b", "a", None]
    docs = [(i, t, "en", sources[i % 3], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, items


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contaminated_documents(spark, tables):
    folder, texts, items = tables
    got = {r.doc_id: r for r in queries.contaminated_documents(spark, folder).collect()}
    for i, text in enumerate(texts):
        words, hit, found = words_of(text), set(), set()
        for item, own in ((item, words_of(t)) for item, t in items if item is not None):
            size = min(10, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(got[i])[1:] == (len(words), len(hit), len(found), digest, bool(hit))


def test_documents_without_repeated_passages(spark, tables):
    folder, texts, _ = tables
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + 200] for d in data for k in range(len(d) - 199))
    got = {r.doc_id: tuple(r)[1:] for r in queries.documents_without_repeated_passages(spark, folder).collect()}
    for i, d in enumerate(data):
        hit = bytearray(len(d))
        for k in range(len(d) - 199):
            if seen[d[k : k + 200]] > 1:
                hit[k : k + 200] = b"\1" * 200
        kept = bytes(x for x, h in zip(d, hit, strict=True) if not h)
        assert got[i] == (len(d), sum(hit), len(re.findall(b"\1+", bytes(hit))), hashlib.sha256(kept).hexdigest())


def test_documents_by_quality_rules(spark, tables):
    folder, texts, _ = tables
    got = {r.doc_id: r for r in queries.documents_by_quality_rules(spark, folder).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(often))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == expected
        assert got[i].base_failed == (len(words) < 50 or 100 * len(often) > 50 * len(words)) and not (got[i].base_failed and got[i].kept)


def test_mixed_documents(spark, tables):
    folder, texts, _ = tables
    rows = queries.mixed_documents(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len((t or "").split()) for i, t in enumerate(texts)}
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
