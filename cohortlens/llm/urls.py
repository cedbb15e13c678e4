"""URL filters: a curated rule list, and association rules learnt from what it decides."""

from __future__ import annotations


from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import checkpointed
from cohortlens.llm.words import LOWER, UPPER

MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8
_VERDICT = "verdict="


def host_of(url: Column) -> Column:
    """What is between the first ``://`` and the path, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER.decode(), LOWER.decode())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(host: Column, path: Column) -> Column:
    """Distinct parts of a URL: its domain, other host labels and path parts, digits as ``0``."""
    plain = lambda x: F.regexp_replace(F.lower(x), r"\d+", "0")
    labels = F.split(host, r"\.")
    domain = F.array(F.concat(F.lit("domain="), F.substring_index(host, ".", -2)), F.concat(F.lit("top="), F.substring_index(host, ".", -1)))
    parts = F.concat(
        domain,
        F.transform(F.slice(labels, 1, F.greatest(F.size(labels) - 2, F.lit(0))), lambda x: F.concat(F.lit("host="), plain(x))),
        F.transform(F.filter(F.split(path, "/"), lambda x: x != ""), lambda x: F.concat(F.lit("path="), plain(x))),
    )
    return F.array_sort(F.array_distinct(parts))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct of the longest of (host, path, verdict) ``rules`` that fits, or null.

    A rule fits its host and all subdomains, where the url's path starts with its own.
    """
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = lambda h, p: ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
    rule = lambda h, p, v: F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))
    return F.coalesce(*(F.when(fits(h, p), rule(h, p, v)) for h, p, v in ordered), F.lit(None).cast("struct<rule:string,verdict:string>"))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that imply a verdict, from rows with ``tokens`` and ``verdict``.

    Rules come from FP-growth over all rows and are pruned by support and confidence. One
    that holds more tokens than another of the same verdict, without being surer, is
    dropped. Returns antecedent, verdict, confidence, support and ``anchor``, the
    antecedent's rarest token, under which an inverted index keeps the rule.
    """
    empty = "antecedent array<string>, verdict string, confidence double, support double, anchor string"
    rows = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(_VERDICT), "verdict"))).alias("items"))
    if rows.isEmpty():
        return labelled.sparkSession.createDataFrame([], empty)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(rows)
    implied = F.col("consequent")[0]
    rules = checkpointed(
        model.associationRules.where(implied.startswith(_VERDICT)).select(
            F.array_sort("antecedent").alias("antecedent"),
            F.substring(implied, len(_VERDICT) + 1, 1 << 20).alias("verdict"),
            "confidence",
            "support",
        )
    )
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    parts = rules.select("*", F.explode("antecedent").alias("token"))
    anchors = parts.join(single, "token").groupBy("antecedent", "verdict").agg(F.min_by("token", F.struct("freq", "token")).alias("anchor"))
    # A subset of an antecedent with one token less has the same verdict and is as sure: the longer rule adds nothing.
    shorter = rules.select(F.col("antecedent").alias("subset"), "verdict", F.col("confidence").alias("sure"))
    less = parts.where(F.size("antecedent") > 1).withColumn("subset", F.array_except("antecedent", F.array("token")))
    spare = less.join(shorter, ["subset", "verdict"]).where("sure >= confidence").select("antecedent", "verdict").distinct()
    return rules.join(spare, ["antecedent", "verdict"], "left_anti").join(anchors, ["antecedent", "verdict"])


def inseparable_tokens(labelled: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Frequent tokens that occur in exactly the same rows: ``token`` and ``first``, the one that stands for all.

    Their combinations all say the same, and 30 of them would make a billion. Rows are
    compared by sums of two hashes, so that a token in most rows is as small as any other.
    """
    sets = labelled.groupBy("tokens").agg(F.count("*").alias("n"))
    marks = [F.xxhash64("tokens").alias("mark"), F.xxhash64(F.lit(1), "tokens").alias("check")]
    seen = sets.select("n", *marks, F.explode("tokens").alias("token")).groupBy("token")
    seen = seen.agg(F.sum("n").alias("n"), F.bit_xor("mark").alias("mark"), F.bit_xor("check").alias("check"))
    frequent = checkpointed(seen.where(F.col("n") >= min_support * labelled.count()))
    firsts = frequent.groupBy("n", "mark", "check").agg(F.min("token").alias("first"))
    return frequent.join(firsts, ["n", "mark", "check"]).where("token <> first").select("token", "first")


def merged_tokens(sets: DataFrame, inseparable: DataFrame) -> DataFrame:
    """Add ``merged`` to distinct token sets: their tokens, each replaced by the one that stands for it."""
    named = sets.select("tokens", F.explode_outer("tokens").alias("token")).join(inseparable, "token", "left")
    return named.groupBy("tokens").agg(F.array_sort(F.collect_set(F.coalesce("first", "token"))).alias("merged"))


def match_rules(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest rule for each distinct token set (column ``tokens``) that contains one's antecedent."""
    index = rules.select(F.col("anchor").alias("token"), "antecedent", "verdict", "confidence", "support")
    met = sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    held = met.where(F.size(F.array_except("antecedent", "tokens")) == 0)
    order = F.struct("confidence", "support", F.size("antecedent"), "verdict")
    return held.groupBy("tokens").agg(F.max_by("verdict", order).alias("learnt"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row.

    Curated ``rules`` decide first. What they decide labels the URLs from which
    association rules are learnt, and those judge the rest; a URL that no rule of
    either kind fits gets ``default``. Tokens that always occur together where rules
    are learnt count as one, which any of them shows: that is what rules over each of
    their combinations would decide. Null and odd URLs have an empty host and path.
    Columns of these four names are replaced.
    """
    host, path = host_of(F.col(url_column)), path_of(F.col(url_column))
    kept = pages.drop("host", "path", "rule", "verdict") if url_column not in ("host", "path", "rule", "verdict") else pages
    named = pages.select(*kept.columns, host.alias("host"), path.alias("path"))
    fitting = longest_rule(F.col("host"), F.col("path"), rules)
    parts = named.select("*", fitting.alias("__fit"), tokens(F.col("host"), F.col("path")).alias("__tokens"))
    urls = pages.select(host.alias("host"), path.alias("path"))
    urls = urls.select(longest_rule(F.col("host"), F.col("path"), rules)["verdict"].alias("verdict"), tokens(F.col("host"), F.col("path")).alias("tokens"))
    labelled = urls.where("verdict is not null")
    inseparable = checkpointed(inseparable_tokens(labelled))
    known = merged_tokens(labelled.select("tokens").distinct(), inseparable)
    mined = mine_rules(labelled.join(known, "tokens").select(F.col("merged").alias("tokens"), "verdict"))
    sets = merged_tokens(urls.where("verdict is null").select("tokens").distinct(), inseparable)
    learnt = match_rules(sets.select(F.col("merged").alias("tokens")).distinct(), mined).withColumnRenamed("tokens", "merged")
    learnt = sets.join(learnt, "merged").select(F.col("tokens").alias("__tokens"), "learnt")
    return parts.join(learnt, "__tokens", "left").select(
        *kept.columns,
        "host",
        "path",
        F.col("__fit.rule").alias("rule"),
        F.coalesce("__fit.verdict", "learnt", F.lit(default)).alias("verdict"),
    )
