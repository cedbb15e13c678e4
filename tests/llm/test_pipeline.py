"""The stages one after another on small invented documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tests.llm.test_lines import loose_copies

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def tables(spark, folder, docs, labels, benchmark) -> str:
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_line_stage_empties_loose_copies(spark):
    texts, spare = loose_copies()
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int")
    rows = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    emptied = {r.doc_id for r in rows if r.n_chars == 0}
    assert len(rows) == 400 and emptied <= spare and len(emptied) >= 0.9 * len(spare)


def test_every_decision_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    sentence = lambda n: " ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(n))
    item = sentence(20)
    texts = [sentence(60) for _ in range(200)]
    texts += [" ".join(w + "%%%" for w in sentence(60).split()) for _ in range(60)]
    texts += [texts[0], f"{sentence(30)}\n{item}\n{sentence(30)}", sentence(50)]
    docs = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    folder = tables(spark, tmp_path / "in", docs, [(i, int(i < 200), 0) for i in range(260)], [(1, item)])
    seen, now = [], spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, now, folder)
        assert after.columns == now.columns
        after.write.parquet(path := str(tmp_path / str(len(seen))))
        now = spark.read.parquet(path)
        seen.append({r.doc_id for r in now.select("doc_id").collect()})
    good, lines, groups, clean = seen
    assert not good & set(range(200, 260)) and len(good & set(range(200))) >= 195
    assert lines == good and clean == groups - {261}
    assert {0, 262} <= clean
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == clean


def test_empty_and_null_rows(spark, tmp_path):
    folder = tables(spark, tmp_path / "none", [], [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
    odd = [(1, None, None, None, None), (None, "a b", "en", "s", 3), (2, "", "en", "s", 0), (2, "", "en", "s", 0)]
    folder = tables(spark, tmp_path / "odd", odd, [(None, None, None), (1, 1, 0), (3, 1, 0)], [(None, "a b"), (1, None)])
    # One of the texts without a word stays, and what the benchmark holds goes.
    assert {(r.doc_id, r.length) for r in corpus_pipeline.run(spark, folder).collect()} <= {(1, 1), (2, 1)}


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rows = [(5, "one two three four", "en"), (3, "one two three four", "de"), (3, "one two three four", "fr"), (None, "one two three four", None)]
    rows += [(None, "other words are here", "en"), (None, "other words are here", "en"), (9, None, None), (8, "", None), (3, "quite another text now", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [(3, "one two three four"), (3, "quite another text now"), (8, ""), (None, "other words are here")]
