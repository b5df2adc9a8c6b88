"""Language identification on held-out documents, mixtures and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.llm.language import document_languages, held_out, identify, learn


def test_held_out_accuracy(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, tables).where("held_out").join(docs, "doc_id")
    right, total = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert total > 100
    assert right > 0.95


def test_mixture_and_odd_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    long = {r.lang: r.text for r in docs.where("length(text) > 1500").select("lang", "text").collect()}
    rows = [(1, long["en"][:1500] + " " + long["de"][:1000], "keep"), (2, None, ""), (3, "12 ½ ² Ⅳ ① _!?", ""), (4, "", ""), (5, long["fr"], ""), (5, long["fr"], "")]
    got = identify(spark.createDataFrame(rows, "doc_id long, text string, score string"), model).orderBy("doc_id").collect()
    assert set(got[0].languages) == {"en", "de"}
    assert got[0].lang_pred == "en" and 0.4 < got[0].score < 0.8
    assert [(r.lang_pred, r.score) for r in got[1:4]] == [("und", 0.0)] * 3
    assert [r.lang_pred for r in got[4:]] == ["fr", "fr"]
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert identify(spark.createDataFrame(rows, "doc_id long, text string, score string"), learn(empty)).where("lang_pred = 'und'").count() == 6
