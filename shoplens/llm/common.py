"""What the corpus operators share: their input rows and tables kept between steps."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import new_job_dir
from shoplens.sources.tables import table_path


def one_row_per_document(docs: DataFrame) -> DataFrame:
    """Return (doc_id long, text) with one row for each doc_id; a NULL text becomes empty.

    Rows without a doc_id can't be addressed by any result and take no part. Where rows share a
    doc_id, the greatest text stands for the document. Only the id column is read to find such rows.
    """
    ids = F.col("doc_id").cast("long")
    rows = docs.select(ids.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    repeated = docs.select(ids.alias("doc_id")).where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return rows
    return rows.groupBy("doc_id").agg(F.max("text").alias("text"))


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and return the stored table.

    Later steps read the files, so a lost executor costs no earlier step.
    """
    spark = df.sparkSession
    path = new_job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let_workers_import(spark: SparkSession) -> None:
    """Put this package's folder on the Python path of the workers that this session starts."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = spark.sparkContext.environment
    if root not in env.get("PYTHONPATH", "").split(os.pathsep):
        env["PYTHONPATH"] = os.pathsep.join(filter(None, [root, env.get("PYTHONPATH")]))


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The stored table ``name`` of the folder ``tables``."""
    return spark.read.parquet(table_path(tables, name))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Return whole rows of ``docs`` by the rule of one_row_per_document, a NULL text becoming empty."""
    named = docs.where("doc_id is not null").withColumn("text", F.coalesce("text", F.lit("")))
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return named
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return named.groupBy("doc_id").agg(F.max_by(whole, "text").alias("row")).select("row.*")
