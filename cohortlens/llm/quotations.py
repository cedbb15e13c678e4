"""Conversations rebuilt from messages that quote each other, with DataFrame functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.storage import checkpointed

_MARKS = r"^[ \t]*((?:>[ \t]?)+)"
_ATTRIBUTION = r"^\s*On .+ wrote:\s*$"


def _normal(text: Column) -> Column:
    """Case, spacing and line ends don't tell passages apart: mail programs change them in quotes."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def passages(messages: DataFrame) -> DataFrame:
    """Runs of lines at the same quote level, in order: level 0 is the author's own text.

    ``messages`` has distinct ``message_id`` and ``text``. Returns message_id, passage,
    level, text without quote marks and ``digest`` of the normalised text. Lines that
    introduce a quote ("On ... wrote:") and passages without text are left out.
    """
    lines = messages.select("message_id", F.posexplode(F.split("text", r"\r?\n")).alias("line", "raw"))
    marks = F.regexp_extract("raw", _MARKS, 1)
    lines = lines.where(~F.regexp_replace("raw", _MARKS, "").rlike(_ATTRIBUTION)).select(
        "message_id", "line", F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), F.regexp_replace("raw", _MARKS, "").alias("said")
    )
    order = Window.partitionBy("message_id").orderBy("line")
    starts = lines.withColumn("starts", (F.lag("level").over(order) != F.col("level")).cast("int"))
    runs = starts.withColumn("passage", F.sum(F.coalesce("starts", F.lit(0))).over(order))
    said = F.transform(F.array_sort(F.collect_list(F.struct("line", "said"))), lambda x: x["said"])
    found = runs.groupBy("message_id", "passage", "level").agg(F.array_join(said, "\n").alias("text"))
    return found.withColumn("digest", F.sha2(_normal(F.col("text")), 256)).where(_normal(F.col("text")) != "")


def _conversation_roots(parents: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest message of each conversation for every linked message.

    Follows parents upwards, twice as far each time. The links to other ancestors mostly
    stay within such a tree; the few that join two trees are solved as a graph.
    """
    table = active = checkpointed(parents.select("message_id", F.col("parent_id").alias("top")))
    done = []
    while not active.isEmpty():
        above = table.select(F.col("message_id").alias("top"), F.col("top").alias("above"))
        higher = checkpointed(active.join(above, "top", "left"))
        done.append(higher.where("above is null").select("message_id", "top"))
        active = higher.where("above is not null").select("message_id", F.col("above").alias("top"))
        table = reduce(DataFrame.unionByName, done, active)
    up = table
    tops = up.unionByName(up.select(F.col("top").alias("message_id"), "top").distinct())
    ends = links.join(tops, "message_id").select("original", F.col("top").alias("a"))
    across = ends.join(tops.select(F.col("message_id").alias("original"), F.col("top").alias("b")), "original").where("a <> b")
    joined = connected_components(across.select("a", "b")).select(F.col("node").alias("top"), "root")
    trees = tops.join(joined, "top", "left").withColumn("tree", F.coalesce("root", "top"))
    least = trees.groupBy("tree").agg(F.min("message_id").alias("root"))
    return trees.select(F.col("message_id").alias("node"), "tree").join(least, "tree").select("node", "root")


def _keys(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What messages can be quoted by, and what they quote: message_id, key and, for quotes, level and kind.

    A message is known by its own text with the quotes below it, down to any level, as
    replies may leave out the deepest. A quote's key is its whole level with all below
    it (kind 0), or else a single passage (kind 1).
    """
    said = F.transform(F.array_sort(F.collect_list(F.struct("passage", "text"))), lambda x: x["text"])
    levels = found.groupBy("message_id", "level").agg(F.sha2(_normal(F.array_join(said, " ")), 256).alias("said"))
    whole = levels.groupBy("message_id").agg(F.array_sort(F.collect_list(F.struct("level", "said"))).alias("levels"))
    digest = lambda part: F.sha2(F.array_join(F.transform(part, lambda x: x["said"]), " "), 256)
    depths = F.sequence(F.lit(1), F.size("levels"))
    own = whole.where(F.col("levels")[0]["level"] == 0).select("message_id", F.explode(F.transform(depths, lambda n: digest(F.slice("levels", 1, n)))).alias("key"))
    below = F.transform(depths, lambda n: F.struct(F.element_at("levels", n)["level"].alias("level"), F.lit(0).alias("kind"), digest(F.slice("levels", n, F.size("levels"))).alias("key")))
    quotes = whole.select("message_id", F.inline(below)).where("level > 0")
    single = found.select("message_id", "level", F.lit(1).alias("kind"), F.concat(F.lit("passage "), "digest").alias("key")).distinct()
    own = own.unionByName(single.where("level = 0").select("message_id", "key"))
    return own, quotes.unionByName(single.where("level > 0"))


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """Link messages to those that they quote and return each conversation in reply order.

    ``messages`` has message_id (bigint), mailbox, sent (anything that sorts) and text. A
    quote belongs to the latest earlier message of the same mailbox that has its text and
    the deeper quotes below it, or, if there is none, to the latest one that has the quoted
    passage as its own text. Only the lowest level with such a message counts: that
    message's own quotes lead on. Returns per message: conversation_id (its smallest
    message_id), turn from 0, message_id, parent_id (the latest message that it quotes, or
    null) and its text without quotes. Rows without a message_id are left out, those
    that repeat one count once, and a message without text of its own has an empty one.
    Quotes find their message in sorted order, so a phrase that everybody writes makes
    one link per quote and no pairs.
    """
    once = messages.where("message_id is not null").groupBy("message_id").agg(F.min(F.struct("sent", "mailbox", "text")).alias("m"))
    once = checkpointed(once.select("message_id", "m.*"))
    found = checkpointed(passages(once))
    own, quotes = _keys(found)
    both = quotes.withColumn("own", F.lit(False)).unionByName(own.withColumn("own", F.lit(True)), allowMissingColumns=True)
    # A message's quotes sort before its own text, so none is linked to itself.
    earlier = Window.partitionBy("mailbox", "key").orderBy("sent", "message_id", "own").rowsBetween(Window.unboundedPreceding, -1)
    place = F.when(F.col("own"), F.struct("sent", "message_id"))
    matched = both.join(once.select("message_id", "mailbox", "sent"), "message_id").withColumn("original", F.last(place, ignorenulls=True).over(earlier))
    links = matched.where("not own and original is not null").groupBy("message_id", "level", "kind").agg(F.collect_set("original").alias("originals"))
    links = links.groupBy("message_id").agg(F.min_by("originals", F.struct("level", "kind")).alias("originals"))
    links = checkpointed(links)
    parents = links.select("message_id", F.array_max("originals")["message_id"].alias("parent_id"))
    roots = _conversation_roots(parents, links.select("message_id", F.explode("originals.message_id").alias("original")))
    own = F.transform(F.array_sort(F.collect_list(F.struct("passage", "text"))), lambda x: x["text"])
    texts = found.where("level = 0").groupBy("message_id").agg(F.array_join(own, "\n").alias("text"))
    joined = (
        once.select("message_id", "sent")
        .join(roots.withColumnRenamed("node", "message_id"), "message_id", "left")
        .join(parents, "message_id", "left")
        .join(texts, "message_id", "left")
        .withColumn("conversation_id", F.coalesce("root", "message_id"))
    )
    turn = F.row_number().over(Window.partitionBy("conversation_id").orderBy("sent", "message_id")) - 1
    return joined.select("conversation_id", turn.alias("turn"), "message_id", "parent_id", F.coalesce("text", F.lit("")).alias("text"))
