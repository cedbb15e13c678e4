"""Rank documents for search items by the terms they share, straight from the texts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.passes import bounded_parts, written_in_turn
from cohortlens.llm.storage import checkpointed
from cohortlens.llm.words import LOWER, UPPER, blocks, separator_table

#: Terms are runs of digits, letters and everything beyond ASCII; A-Z count as a-z.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TABLE = separator_table(bytes([*range(48, 58), *range(97, 123), *range(128, 256)]))

#: Bytes of item terms that are sent to all tasks at once; more items take further passes.
PASS_BYTES = 1 << 22
#: Scores, and term matches, that a task holds at once.
HELD = 1 << 21
NO_ID = (1 << 63) - 1


class Items(NamedTuple):
    """Items of one pass; the items with term t are ``holders[first[t]:first[t + 1]]``."""

    ids: list[int | None]
    terms: list[str]
    first: np.ndarray
    holders: np.ndarray


class Matches(NamedTuple):
    """Terms of each document of a block, and how often each item term is in which document."""

    n_terms: np.ndarray
    document: np.ndarray
    term: np.ndarray
    tf: np.ndarray


def _items(rows: pa.Table) -> Items:
    ids, item = np.unique(pc.fill_null(rows["item_id"], NO_ID).to_numpy(), return_inverse=True)
    terms, term = np.unique(np.array(rows["term"].to_pylist(), dtype=object), return_inverse=True)
    order = np.lexsort((item, term))
    first = np.searchsorted(term[order], np.arange(len(terms) + 1))
    # Each byte becomes a character, so that texts need no decoding.
    return Items([None if i == NO_ID else i for i in ids.tolist()], [t.encode().decode("latin-1") for t in terms], first, item[order])


def _automaton(terms: list[str]) -> ahocorasick.Automaton:
    """Finds whole terms only: a space guards both ends of each."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term} ", number)
    automaton.make_automaton()
    return automaton


def _matches(batches: Iterator[pa.RecordBatch], terms: list[str]) -> Iterator[tuple[np.ndarray, Matches]]:
    """Ids and matches of the documents, in blocks of texts."""
    automaton = _automaton(terms)
    for batch in batches:
        ids = pc.fill_null(batch["doc_id"], NO_ID).to_numpy()
        for at, run in blocks(batch["text"].to_pylist()):
            data = (b" " + b" ".join(run) + b" ").translate(_TABLE)
            begin = np.cumsum([1, *(len(t) + 1 for t in run)])
            letters = np.frombuffer(data, np.uint8) != 32
            starts = np.flatnonzero(letters[1:] & ~letters[:-1]) + 1
            n_terms = np.diff(np.searchsorted(starts, begin))
            found, keys, counts = automaton.iter(data.decode("latin-1")) if terms else iter(()), [], []
            while len(part := np.fromiter(chain.from_iterable(islice(found, HELD)), np.int64)):
                key = (np.searchsorted(begin, part[::2], "right") - 1) * len(terms) + part[1::2]
                for held, new in zip((keys, counts), np.unique(key, return_counts=True), strict=True):
                    held.append(new)
            key, place = np.unique(np.concatenate([*keys, np.zeros(0, np.int64)]), return_inverse=True)
            tf = np.zeros(len(key), np.int64)
            np.add.at(tf, place, np.concatenate([*counts, np.zeros(0, np.int64)]))
            yield ids[at : at + len(run)], Matches(n_terms, key // max(len(terms), 1), key % max(len(terms), 1), tf)


class _Best:
    """The ``most`` best documents of each item so far."""

    def __init__(self, n_items: int, most: int):
        self.most, self.least = most, np.ones(n_items, np.int64)
        self.rows, self.held = [np.zeros((3, 0), np.int64)], 0  # item, score, document

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        document, item = np.nonzero(scores >= self.least)
        self.rows.append(np.stack([item, scores[document, item], ids[document]]))
        self.held += len(item)
        if self.held > HELD:
            self.cut()

    def cut(self) -> np.ndarray:
        item, score, document = rows = np.concatenate(self.rows, axis=1)
        order = np.lexsort((document, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        last = order[rank == self.most - 1]
        self.least[rows[0, last]] = rows[1, last]
        self.rows, self.held = [rows[:, order[rank < self.most]]], 0
        return self.rows[0]


def _add_scores(best: _Best, items: Items, weight: np.ndarray, ids: np.ndarray, found: Matches, n_documents: int, all_terms: int) -> None:
    length = 50 + 50 * found.n_terms * n_documents // max(all_terms, 1)
    gain = weight[found.term] * (1_000_000_000 * found.tf // (1000 * found.tf + 20 * length[found.document]))
    holders = np.diff(items.first)[found.term]
    ends = np.searchsorted(found.document, np.arange(len(ids)), "right")
    work = np.cumsum(np.append(0, holders))[ends] + np.arange(1, len(ids) + 1) * len(items.ids)
    a = 0
    while a < len(ids):  # as many documents at a time as memory allows
        b = max(a + 1, int(np.searchsorted(work, (work[a - 1] if a else 0) + HELD, "right")))
        own = slice(ends[a - 1] if a else 0, ends[b - 1])
        n = holders[own]
        place = np.arange(n.sum()) + np.repeat(items.first[found.term[own]] - np.cumsum(n) + n, n)
        scores = np.zeros((b - a, len(items.ids)), np.int64)
        np.add.at(scores.reshape(-1), np.repeat(found.document[own] - a, n) * len(items.ids) + items.holders[place], np.repeat(gain[own], n))
        best.add(ids[a:b], scores)
        a = b


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    most: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The ``most`` best documents of each item, by rarity and frequency of the item's terms in them.

    An Aho-Corasick automaton of all item terms, each between two guarding spaces, goes to
    every task and reads the texts twice: once to count the documents that hold each term,
    once to score. Tasks hand on counts and each item's best documents, never a
    document's terms. Items beyond ``PASS_BYTES`` of terms take further passes.

    A document scores, for each different term of the item, the term's weight
    ``floor(1000 ln((2N + 2) / (2df + 1)))`` times a share that grows with its frequency
    and is lower in documents longer than the average; whole numbers throughout. Equal
    scores come by ascending id, those without an id last. Rows that share an item id are
    one item; repeated documents count and rank as rows of their own. A null text has no
    terms; items without terms, and documents without a score, give no rows.
    Returns item_id, rank, doc_id and score.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    lowered = F.translate(item_text_column, UPPER.decode(), LOWER.decode())
    each = F.explode(F.array_distinct(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))))
    terms = checkpointed(items.select(F.col(item_column).cast("bigint").alias("item_id"), each.alias("term")).distinct())
    context = docs.sparkSession.sparkContext

    def ranked(part: DataFrame) -> DataFrame:
        held = _items(part.toArrow())
        shared = context.broadcast(held)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            terms = shared.value.terms
            totals = np.zeros(len(terms) + 2, np.int64)  # documents of each term, documents, terms
            for _, found in _matches(batches, terms):
                totals[:-2] += np.bincount(found.term, minlength=len(terms))
                totals[-2:] += np.count_nonzero(found.n_terms), found.n_terms.sum()
            own = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(totals[own])], ["place", "n"])

        totals = np.zeros(len(held.terms) + 2, np.int64)
        for place, n in texts.mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n")).toLocalIterator():
            totals[place] = n
        *df, n_documents, all_terms = totals.tolist()
        weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in df], np.int64)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = shared.value
            best = _Best(len(items.ids), most)
            for ids, found in _matches(batches, items.terms):
                _add_scores(best, items, weight, ids, found, n_documents, all_terms)
            item, scores, document = best.cut()
            names = pa.array(items.ids, pa.int64()).take(pa.array(item))
            yield pa.RecordBatch.from_arrays([names, pa.array(document), pa.array(scores)], ["item_id", "doc_id", "score"])

        first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        scored = texts.mapInArrow(score, "item_id bigint, doc_id bigint, score bigint")
        top = scored.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most)
        return top.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")

    return written_in_turn(docs.sparkSession, map(ranked, bounded_parts(terms, "item_id", F.octet_length("term") + 8, PASS_BYTES)))
