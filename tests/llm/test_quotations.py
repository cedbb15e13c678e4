"""Conversations from quotes, on invented messages."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.llm.quotations import passages, rebuild_conversations

SCHEMA = "message_id long, mailbox string, sent int, text string, parent_id string"


def rebuilt(spark, rows):
    out = rebuild_conversations(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA))
    return {r.message_id: (r.conversation_id, r.turn, r.parent_id, r.text) for r in out.collect()}


def test_replies_follow_what_they_quote(spark):
    rows = [
        (10, "m", 1, "Shall we meet\non Monday?"),
        (5, "m", 2, "On Friday, A wrote:\n> Shall we  meet\r\n> on monday?\nMonday is fine."),
        (7, "m", 3, "> > Shall we meet\n> > on Monday?\n>\n> Monday is fine.\n\nSee you then.\n"),
        (8, "m", 4, ">> Shall we meet\n>> on Monday?\nI cannot come."),
        (20, "m", 5, "Another matter > 3"),
        (30, "other", 6, "> Another matter > 3\nNot from this mailbox."),
    ]
    got = rebuilt(spark, rows)
    assert got[10] == (5, 0, None, "Shall we meet\non Monday?")
    assert got[5] == (5, 1, 10, "Monday is fine.")
    assert (got[7][:3], got[7][3].strip()) == ((5, 2, 5), "See you then.")
    assert got[8][:3] == (5, 3, 10)
    assert got[20] == (20, 0, None, "Another matter > 3")
    assert got[30] == (30, 0, None, "Not from this mailbox.")


def test_levels(spark):
    text = "own\n> one\n > > two\n>>two b\n> one again\nlast"
    rows = passages(spark.createDataFrame([(1, text)], "message_id long, text string")).orderBy("passage").collect()
    assert [(r.level, r.text) for r in rows] == [(0, "own"), (1, "one"), (2, "two\ntwo b"), (1, "one again"), (0, "last")]


def test_a_common_phrase_makes_no_pairs(spark):
    rows = [(i, "m", i, "thanks" if i % 2 == 0 else "> thanks\nthanks") for i in range(400)]
    got = rebuilt(spark, rows)
    assert all(got[k][0] == got[k][2] == k - 1 for k in got if k % 2)
    assert all(got[k][0] == k and got[k][2] is None for k in got if k % 2 == 0)


def test_short_replies_that_recur_keep_their_conversations(spark):
    rows = []
    for i in range(20):  # invented; all the questions come first, then all the thanks, then the answers to these
        rows += [(i, "m", i, f"question {i}"), (100 + i, "m", 100 + i, f"> question {i}\nthanks")]
        rows.append((200 + i, "m", 200 + i, f"> > question {i}\n> thanks\nwelcome"))
    got = rebuilt(spark, rows)
    assert all([got[k + i][:3] for k in (0, 100, 200)] == [(i, 0, None), (i, 1, i), (i, 2, 100 + i)] for i in range(20))


def test_odd_rows(spark):
    rows = [(None, "m", 1, "x"), (1, None, None, None), (2, None, 3, ""), (3, None, 1, "a"), (3, None, 1, "a"), (4, None, 2, "> a"), (5, "m", 9, ">" * 30 + "w " * 90_000)]
    got = rebuilt(spark, rows)
    assert sorted(got) == [1, 2, 3, 4, 5] and got[4] == (3, 1, 3, "") and got[1][3] == ""
    assert rebuild_conversations(spark.createDataFrame([], SCHEMA)).where(F.lit(True)).count() == 0
