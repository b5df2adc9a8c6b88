"""The corpus pipeline on made-up documents."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import STAGES, keep_languages, pack_sequences, run
from tests.llm.rows import corpus

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_effect(spark, tmp_path):
    rows = [(d, t, "en" if i % 3 else None, "s", None) for i, (d, t, *_) in enumerate(corpus())]
    text = " ".join(f"word{i}" for i in range(80))
    rows += [(5000, text, "en", "s", 1), (5001, text + " more", "en", None, 1), (5002, text.upper(), "en", "s", 1), (5003, "12 34", "en", "s", 1)]
    rows += [(5000, None, "en", "s", 1), (None, text, "en", "s", 1)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        ids = [r.doc_id for r in docs.select("doc_id").collect()]
        assert len(ids) == len(set(ids))
        assert 5000 in ids and 5003 not in ids
    left = {r.doc_id: r.text for r in docs.collect()}
    assert 5001 not in left
    assert left[5002] == ""  # its only line is that of an earlier document
    assert run(spark, str(tmp_path)).select("doc_id").distinct().count() == len(ids)


def test_documents_without_any_label_stay(spark, tmp_path):
    rows = [(1, "A clean text.", None, "s", 13), (2, "日本語", None, "s", 3), (3, "12 34", None, "s", 5), (4, None, None, "s", None), (5, "", None, "s", 0)]
    docs = spark.createDataFrame(rows, COLUMNS)
    assert sorted(tuple(r) for r in keep_languages(spark, docs, str(tmp_path)).collect()) == rows[:2]


def test_sequences_hold_a_bounded_number_of_documents(spark, tmp_path):
    docs = spark.createDataFrame([(i, "" if i % 2 else "short", None, "s", None) for i in range(300)], COLUMNS)
    packed = pack_sequences(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == list(range(300))
    assert max(Counter(r.sequence_id for r in packed).values()) == 64


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).count() == 0


def test_columns_with_names_of_the_prediction_stay(spark):
    text = "some words of a text"
    docs = spark.createDataFrame([(1, text, "en", 0.25, "x", [7]), (2, text, None, 0.5, "y", [8])],
                                 "doc_id long, text string, lang string, score double, lang_pred string, languages array<int>")
    got = keep_languages(spark, docs, "").orderBy("doc_id")
    assert got.columns == docs.columns
    assert [tuple(r) for r in got.collect()] == [(1, text, "en", 0.25, "x", [7]), (2, text, "en", 0.5, "y", [8])]
