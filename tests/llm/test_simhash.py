"""Fingerprints against a plain restatement, groups against all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from cohortlens.llm.simhash import near_duplicates, near_fingerprints


def plain_fingerprint(text: str | None, k: int) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(values: list[int], reach: int) -> list[int]:
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(values):
            for j, y in enumerate(values):
                if (x ^ y).bit_count() <= reach and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_documents_match_a_plain_version(spark):
    rng = random.Random(5)
    vocabulary = ["Word", "and", "é", "naïve", "x y", "ÀB", "the", "42", "%"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 9))) for _ in range(40)]
    long = " ".join(rng.choices(vocabulary, k=40_000))
    texts += [None, "", " \n\t", "one", "One two", "a b c", "A\tB\nc", long, long + " end", texts[0], texts[0]]
    rows = [(i, t, "a clashing column") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    values = [plain_fingerprint(t, 3) for t in texts]
    assert [got[i][0] for i in range(len(texts))] == [f"{v:016x}" for v in values]
    assert [got[i][1] for i in range(len(texts))] == plain_groups(values, 2)


def test_links_connect_what_two_bits_connect(spark):
    rng = random.Random(6)
    values = {0, 1 << 63}
    for _ in range(6):
        centre = rng.getrandbits(64)
        for _ in range(40):  # crowds whose members are 0 to 4 bits from a centre
            x = centre
            for _ in range(rng.randint(0, 4)):
                x ^= 1 << rng.randrange(64)
            values.add(x)
    for half in (0, 32):  # a crowd that shares one half, and neighbours one bit outside it
        centre = rng.getrandbits(64)
        for _ in range(60):
            values.add(centre ^ 1 << half + rng.randrange(32) ^ 1 << half + rng.randrange(32) ^ rng.choice((0, 1 << (32 - half) + rng.randrange(32))))
    values |= {rng.getrandbits(64) for _ in range(50)}
    ordered = sorted(values)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in ordered]
    links = near_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()
    place = {v[0]: i for i, v in enumerate(signed)}
    root = list(range(len(ordered)))
    for _ in ordered:
        for r in links:
            a, b = place[r.a], place[r.b]
            root[a] = root[b] = min(root[a], root[b])
    assert root == plain_groups(ordered, 2)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "same text here"), (4, "same text here"), (4, "same text here"), (9, None)], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(-1, 4), (4, 4), (4, 4), (9, 9)]
