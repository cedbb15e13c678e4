"""Packing keeps every token, fills sequences without gaps and wastes little."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm.packing import best_fit, encoding, pack_documents, sequences, token_ids

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def reference():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def odd_texts() -> list[str | None]:
    rng = random.Random(1)
    letters = "aeiou tn\n\t   éß漢字😀'sll%1٣<|endoftext|>"
    made = ["".join(rng.choices(letters, k=rng.randint(1, 400))) for _ in range(60)]
    return [*made, None, "", " ", "<|endoftext|>", "word " * 5000, "a" * 3000, "x" * 50 + " " * 500]


def test_ids_equal_those_of_the_published_tokenizer():
    tokenizer = reference()
    for text in odd_texts():
        assert encoding(FOLDER).encode(text or "", allowed_special="all") == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_millions_of_blanks_in_a_row():
    tokenizer = reference()
    for text in ("a" + " " * 2_000_000 + "b c", "\n" * 2_000_000):
        assert token_ids(text, FOLDER).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_the_end_of_text_mark_is_one_token(spark):
    docs = spark.createDataFrame([(1, "a<|endoftext|>b")], "doc_id long, text string")
    assert pack_documents(docs, FOLDER, with_ids=True).first().ids[1] == 50256


@pytest.mark.parametrize("capacity", [64, 2048])
def test_round_trip(spark, capacity):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int").repartition(9)
    packed = pack_documents(docs, FOLDER, capacity=capacity, with_ids=True)
    tokenizer, by_doc, by_sequence = reference(), {}, {}
    for r in packed.collect():
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(by_doc) == list(range(len(texts)))
    for i, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.piece)
        assert [x for r in pieces for x in r.ids] == [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert [r.start for r in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert all(r.length == capacity for r in pieces[1:])
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert {len(r.input_ids) for r in sequences(packed).collect()} == {sum(n for _, n in p) for p in by_sequence.values()}
    total = sum(r.length for rows in by_doc.values() for r in rows)
    assert len(by_sequence) <= 1.1 * total / capacity + 2


def test_best_fit_prefers_the_fullest_bin():
    bins, offsets, count = best_fit(np.array([4, 6, 7, 3, 10]), 10)
    assert count == 3
    assert bins[1] == bins[0] and bins[2] == bins[3]
    assert offsets.tolist() == [6, 0, 0, 7, 0]


def test_best_fit_needs_few_more_bins_than_the_fewest_possible():
    rng = random.Random(2)
    for _ in range(60):
        sizes = [rng.randint(1, 10) for _ in range(8)]
        ways = {()}
        for size in sizes:  # every way to fill bins, as sorted fill levels
            ways = {tuple(sorted((*w[:i], w[i] + size, *w[i + 1 :]))) for w in ways for i in range(len(w)) if w[i] + size <= 10} | {tuple(sorted((*w, size))) for w in ways}
        fewest = min(map(len, ways))
        assert fewest <= best_fit(np.array(sizes), 10)[2] <= fewest + 1


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FOLDER).count() == 0
