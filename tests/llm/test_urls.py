"""URL parts, curated rules and learnt rules against plain versions."""

from __future__ import annotations

import random
from urllib.parse import quote

from pyspark.sql import functions as F

from cohortlens.llm import urls

RULES = [("org", "/", "allow"), ("bad.org", "/x/", "block"), ("com", "/de/", "block"), ("com", "/", "allow")]


def plain(url: str | None) -> tuple[str, str, str | None]:
    _, found, rest = (url or "").partition("://")
    cut = min([len(rest), *(rest.index(c) for c in "/?#" if c in rest)])
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut]) if found else ""
    path = rest[cut : min([len(rest), *(rest.index(c, cut) for c in "?#" if c in rest[cut:])])] if found else ""
    fitting = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fitting, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1]


def test_curated_rules(spark):
    cases = [None, "", "no scheme", "http://", "http://A.org", "https://É.Bad.ORG/x/1?q=/y#z", "http://notbad.org/x/", "s://bad.org/X/"]
    cases += ["a://b://c/d", "http://h.com?x/de/", "http://h.com/de/a", "http://com/de/", "http://h.net/de/a", "http://h.com#/de/"]
    rows = [(i, u, "clash") for i, u in enumerate(cases)]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, verdict string"), RULES).collect()
    assert len(got) == len(cases)
    for r in got:
        host, path, rule = plain(cases[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (dict((h + p, v) for h, p, v in RULES)[rule] if rule else r.verdict)
        assert r.verdict in ("allow", "block")


def test_learnt_rules_judge_the_rest(spark):
    pages = [f"http://{h}.com/de/{i}" for h in "abc" for i in range(30)] + [f"http://{h}.com/{quote('fr')}/{i}" for h in "abc" for i in range(30)]
    pages += ["http://x.net/de/77", "http://x.net/fr/8", "http://y.net/other"]
    got = {r.url: r for r in urls.judge_urls(spark.createDataFrame([(p,) for p in pages], "url string"), RULES).collect()}
    assert [got[p].verdict for p in pages[-3:]] == ["block", "allow", "allow"]
    assert all(got[p].rule is None for p in pages[-3:])


def test_rules_are_exact_counts(spark):
    rows = [(["a", "b"], "block")] * 6 + [(["a"], "allow")] * 3 + [(["b"], "block")] * 1
    rules = urls.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.1, 0.6).collect()
    assert {(tuple(r.antecedent), r.verdict, round(r.confidence, 3)) for r in rules} == {(("a",), "block", 0.667), (("b",), "block", 1.0)}
    assert urls.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string").where(F.lit(False))).count() == 0


def test_many_tokens_that_always_occur_together(spark):
    shared = [a + b for a in "pqrstu" for b in "abcde"]
    pages = [f"http://big.com/de/{'/'.join(shared)}/{i}" for i in range(40)] + [f"http://c.com/fr/{x}" for x in "abcdefgh" * 5]
    pages += ["http://x.net/pa", "http://x.net/ue/other", "http://x.net/a"]
    got = {r.url: r.verdict for r in urls.judge_urls(spark.createDataFrame([(p,) for p in pages], "url string"), RULES).collect()}
    assert [got[p] for p in pages[-3:]] == ["block", "block", "allow"]


def test_merging_tokens_changes_no_verdict(spark):
    rng = random.Random(3)
    together = {"a": ["a", "b", "c"], "d": ["d", "e"], "f": ["f"], "g": ["g"]}
    picks = [sorted(k for k in together if rng.random() < 0.5) for _ in range(60)]
    rows = [(sorted(t for k in ks for t in together[k]), "block" if "a" in ks and rng.random() < 0.9 else "allow") for ks in picks]
    labelled = spark.createDataFrame(rows, "tokens array<string>, verdict string")
    asked = [(sorted(rng.sample("abcdefgx", rng.randint(1, 5))),) for _ in range(40)]
    sets = spark.createDataFrame(asked, "tokens array<string>").distinct()
    as_it_is = {tuple(r.tokens): r.learnt for r in urls.match_rules(sets, urls.mine_rules(labelled)).collect()}

    inseparable = urls.inseparable_tokens(labelled)
    assert {(r.token, r.first) for r in inseparable.collect()} == {("b", "a"), ("c", "a"), ("e", "d")}
    known = urls.merged_tokens(labelled.select("tokens").distinct(), inseparable)
    mined = urls.mine_rules(labelled.join(known, "tokens").select(F.col("merged").alias("tokens"), "verdict"))
    merged = urls.merged_tokens(sets, inseparable)
    learnt = urls.match_rules(merged.select(F.col("merged").alias("tokens")).distinct(), mined).withColumnRenamed("tokens", "merged")
    assert {tuple(r.tokens): r.learnt for r in merged.join(learnt, "merged").collect()} == as_it_is


def test_no_pages(spark):
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
