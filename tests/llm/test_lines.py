"""Line removal against a plain version, and the edit distance against the textbook table."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortlens.llm import lines
from cohortlens.llm.lines import drop_repeated_lines, edit_distance, similar


def textbook(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance():
    rng = random.Random(1)
    for _ in range(400):
        a, b = (rng.choices([b"a", b"b", b"c"], k=rng.randint(0, 12)) for _ in range(2))
        assert edit_distance(a, b) == textbook(a, b)
    assert similar(b"a b c d e", b"a b c d x") and not similar(b"a b c d", b"a b c x")


def cleaned(spark, rows, schema="doc_id long, text string"):
    return [(r.doc_id, r.text, r.removed_lines) for r in drop_repeated_lines(spark.createDataFrame(rows, schema)).collect()]


def test_exact_repeats_keep_their_first_place(spark):
    rows = [
        (3, "Shared line here.\nOwn line three\n\nOWN line, three"),
        (1, "first\nshared LINE here"),
        (2, "shared line here\n***\n***\n"),
        (4, None),
        (5, ""),
        (6, "first"),
    ]
    assert sorted(cleaned(spark, rows)) == [
        (1, "first\nshared LINE here", 0),
        (2, "***\n***\n", 1),
        (3, "Own line three\n", 2),
        (4, None, 0),
        (5, "", 0),
        (6, "", 1),
    ]


def test_near_repeats_share_a_group(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    base = [word() for _ in range(400)]
    rows = [(0, " ".join(base))]
    for i in range(1, 30):  # one word of 400 differs: the fingerprints stay within a bit or two
        other = list(base)
        other[rng.randrange(400)] = word()
        rows.append((i, " ".join(other)))
    rows += [(100 + i, " ".join(word() for _ in range(400))) for i in range(30)]
    got = {doc: removed for doc, _, removed in cleaned(spark, rows)}
    assert got[0] == 0 and all(got[100 + i] == 0 for i in range(30))
    assert sum(got[i] for i in range(1, 30)) >= 27


def test_short_lines_with_an_edited_word_are_repeats(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    rows, edits = [], ("replace", "insert", "delete")
    for i in range(300):
        line = [word() for _ in range(rng.randint(12, 40))]
        other, at = list(line), rng.randrange(len(line))
        other[at : at + (edits[i % 3] != "insert")] = [] if edits[i % 3] == "delete" else [word()]
        rows += [(2 * i, " ".join(line)), (2 * i + 1, " ".join(other))]
    got = {doc: removed for doc, _, removed in cleaned(spark, rows)}
    assert not any(got[2 * i] for i in range(300))
    found = [got[2 * i + 1] for i in range(300)]
    # A replaced word touches one quarter of a line; an inserted or deleted one can also move where quarters begin.
    assert sum(found[::3]) >= 95 and sum(found) >= 250


def test_lines_with_many_edits_in_two_quarters_are_repeats(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    rows = []
    for i in range(200):  # 8 of 40 words differ, all of them in the second half
        line = [word() for _ in range(40)]
        other = [word() if k in (23, 24, 25, 26, 33, 34, 35, 36) else w for k, w in enumerate(line)]
        rows += [(2 * i, " ".join(line)), (2 * i + 1, " ".join(other))]
    got = {doc: removed for doc, _, removed in cleaned(spark, rows)}
    # The rest has its quarters begin elsewhere, as the word of least hash near a bound was replaced.
    assert sum(got[2 * i + 1] for i in range(200)) >= 140


def test_similar_lines_meet_among_many_with_the_same_opening(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    opening, rows = [word() for _ in range(30)], []
    for i in range(300):  # one word differs in each of the last two quarters
        line = opening + [word() for _ in range(30)]
        other = [word() if k in (37, 52) else w for k, w in enumerate(line)]
        rows += [(2 * i, " ".join(line)), (2 * i + 1, " ".join(other))]
    got = {doc: removed for doc, _, removed in cleaned(spark, rows)}
    assert not any(got[2 * i] for i in range(300))
    assert sum(got[2 * i + 1] for i in range(300)) >= 295


def groups_by_all_pairs(texts: list[str]) -> list[int]:
    root = list(range(len(texts)))
    split = [t.encode() for t in texts]
    for i, a in enumerate(split):
        for j in range(i):
            if root[i] != root[j] and similar(a, split[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 6))) for _ in range(300)]
    texts = []
    for _ in range(250):
        line = rng.choices(words, k=rng.randint(3, 40))
        texts.append(line)
        for _ in range(rng.randint(0, 2)):  # up to a fifth of the words edited, anywhere in the line
            other = list(line)
            for _ in range(rng.randint(1, max(1, len(line) // 5))):
                at = rng.randrange(len(other))
                other[at : at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 1))
            texts.append(other)
    texts = sorted({" ".join(t) for t in texts if t})
    root = groups_by_all_pairs(texts)
    spare = {i for i in range(len(texts)) if root[i] != i}
    removed = {doc for doc, _, n in cleaned(spark, list(enumerate(texts))) if n}
    assert len(spare) > 150 and removed <= spare and len(removed) >= 0.95 * len(spare)


def test_pairs_grow_with_the_lines(spark):
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    base, pairs = [word() for _ in range(40)], []
    for n in (300, 1200):  # copies of one line that mostly aren't similar to each other
        rows = [(i, " ".join(word() if k in changed else w for k, w in enumerate(base))) for i in range(n) if (changed := rng.sample(range(40), 6))]
        table = lines._line_table(spark.createDataFrame(rows, "doc long, text string")).cache()
        pairs.append(lines._candidates(table).count())
    assert pairs[0] > 300 and pairs[1] < 5 * pairs[0]


def test_neighbours_in_different_partitions_are_compared(spark):
    rows = [((k // 2 << 20) + 9, k, 0) for k in range(40)]
    found = []
    for parts in (1, 7):
        placed = spark.createDataFrame(rows, "place long, code long, fingerprint long").coalesce(1).repartitionByRange(parts, "code")
        met = lines._met(placed).groupBy("place").agg(F.sort_array(F.collect_list("code")).alias("codes"))
        found.append(sorted(tuple(r.codes) for r in met.collect()))
    assert found[0] == found[1] == [(k, k + 1) for k in range(0, 40, 2)]


def loose_copies() -> tuple[list[str], set[int]]:
    """Made-up copies of one line, most of them similar to one or two others at most, and those that a similar one precedes."""
    rng = random.Random(13)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    base, texts = [word() for _ in range(40)], []
    for _ in range(400):
        changed = rng.sample(range(40), 6)
        texts.append(" ".join(word() if k in changed else w for k, w in enumerate(base)))
    return texts, {i for i, root in enumerate(groups_by_all_pairs(texts)) if root != i}


def test_similar_lines_meet_in_crowded_blocks(spark, monkeypatch):
    texts, spare = loose_copies()
    found = []
    for crowd in (lines.CROWD, 100):
        monkeypatch.setattr(lines, "CROWD", crowd)
        found.append({doc for doc, _, n in cleaned(spark, list(enumerate(texts))) if n})
    assert len(spare) > 100 and found[0] <= spare and len(found[0]) >= 0.9 * len(spare)
    assert found[0] <= found[1] <= spare  # a divided block loses no link


def test_all_similar_lines_of_a_block_are_linked(spark):
    texts, _ = loose_copies()
    words, _, _, first, codes = lines._lines([t.encode() for t in texts])
    blocks = [set(row) for row in (lines._sketches(words, first)[1] >> lines._LENGTH_BITS).tolist()]
    root = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if root[i] != root[j] and blocks[i] & blocks[j] and similar(a.encode(), texts[j].encode()):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    spare = {i for i, r in enumerate(root) if r != i}
    assert len(spare) > 100 and {doc for doc, _, n in cleaned(spark, list(enumerate(texts))) if n} == spare


def test_lines_with_near_fingerprints_but_other_words_stay(spark):
    assert sorted(cleaned(spark, [(1, "one"), (2, "two"), (3, "one two"), (4, "two one")])) == [
        (1, "one", 0), (2, "two", 0), (3, "one two", 0), (4, "two one", 0),
    ]


def test_odd_rows(spark):
    rows = [(None, "same\nalone", "x"), (None, "same", "x"), (7, "same", None), (7, "same", None), (8, "w " * 200_000, "x")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, removed_lines string"))
    assert got.columns == ["doc_id", "text", "removed_lines"] and got.count() == 5
    assert sum("same" in r.text.split("\n") for r in got.collect()) in (1, 2)  # rows that share an id are treated alike
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
