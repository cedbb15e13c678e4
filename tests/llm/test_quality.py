"""Document statistics against a plain version; the distance against its definition."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from cohortlens.llm.quality import apply_quality_rules, document_statistics, jensen_shannon


def plain(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i : i + 3]), []).append(i)
    hit = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(hit)


def test_statistics(spark):
    rng = random.Random(2)
    words = ["a", "b", "the", "né", "x|y", "##", "漢", "😀"]
    texts = [None, "", " ", "\n\n", "a", "a b", "a b c", "a b c a b c", "a a a a", " \x0b a\x0c\ta ", "a\n\na\n a\na"]
    texts += ["".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in rng.choices(words, k=rng.randint(1, 60))) for _ in range(150)]
    texts.append(" ".join(rng.choices([*words, *map(str, range(300))], k=60_000)))
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = document_statistics(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(texts[r.doc_id]), texts[r.doc_id]


def test_distance(spark):
    p, q = [0.5, 0.5, 0.0], [0.1, 0.4, 0.5]
    m = [(a + b) / 2 for a, b in zip(p, q, strict=True)]
    kl = lambda x: sum(a * math.log2(a / c) for a, c in zip(x, m, strict=True) if a)
    arrays = [F.array(*map(F.lit, x)) for x in (p, q, [1.0, 0.0, 0.0], [0.0, 1.0, 0.0])]
    r = spark.range(1).select(jensen_shannon(*arrays[:2]).alias("a"), jensen_shannon(*arrays[2:]).alias("b"), jensen_shannon(arrays[0], arrays[0]).alias("c")).first()
    assert math.isclose(r.a, math.sqrt((kl(p) + kl(q)) / 2)) and math.isclose(r.b, 1) and r.c == 0


def test_prose_is_kept_and_junk_is_not(spark):
    rng = random.Random(9)
    some = ["the", "of", "and", "to", "in", "a", "is", "that"]
    word = lambda: rng.choice(some) if rng.random() < 0.4 else "".join(rng.choices("aeinrst", k=rng.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n)).capitalize() + "."
    texts = [prose(200) for _ in range(50)] + [prose(60), prose(40), " ".join(f"{rng.random():.9f}" for _ in range(200)), "same again " * 100]
    rows = [(i, t, None if i % 7 == 0 else "en") for i, t in enumerate(texts)]
    kept = {r.doc_id for r in apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert kept == set(range(51))


def test_empty_and_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert apply_quality_rules(none).count() == 0
    odd = spark.createDataFrame([(None, None, None), (1, "a " * 80, "xx"), (1, "a " * 80, "xx")], none.schema)
    assert [r.kept for r in apply_quality_rules(odd).collect()] == [False] * 3
