"""Turn raw documents into packed training sequences, one stored stage after another.

Each stage takes (spark, docs, tables folder) and works on all that the stage before it kept. All but the last return
the columns of the documents. Rows without doc_id are left out; of rows that share one the greatest text stays; a NULL
text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import language
from shoplens.llm.bpe import vocabulary
from shoplens.llm.common import distinct_documents, kept, table
from shoplens.llm.lines import line_dedup
from shoplens.llm.neardup import near_duplicates
from shoplens.llm.packing import pack, token_pieces
from shoplens.llm.suffix import repeated_bytes


def _with_text(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Give ``docs`` the texts of ``texts`` (doc_id, text), and their new lengths where n_chars is a column."""
    new = texts.select("doc_id", F.col("text").alias("text"))
    joined = docs.drop("text").join(new, "doc_id")
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents in which no language can be found, and label those without a label.

    If no document has a label to learn from, those with a letter stay as they are.
    """
    docs = distinct_documents(docs)
    model = language.learn(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Under these names no column clashes with those of the prediction.
    names = [c if c == "text" else f"column {i}" for i, c in enumerate(docs.columns)]
    found = language.identify(docs.toDF(*names), model).where(F.col("lang_pred") != language.UNDETERMINED)
    own = names[docs.columns.index("lang")]
    return found.withColumn(own, F.coalesce(own, "lang_pred")).select(*names).toDF(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines that an earlier document has."""
    docs = distinct_documents(docs)
    return _with_text(docs, line_dedup(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity of 0.8 or more."""
    docs = distinct_documents(docs)
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut out strings of 100 bytes or more that an earlier document has."""
    docs = distinct_documents(docs)
    left = repeated_bytes(docs, whole_characters=True)
    return _with_text(docs, left.select("doc_id", F.col("kept").cast("string").alias("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 2048 tokens and 64 pieces, so that emptied documents don't fill sequences.

    The attention limit is that of one whole piece, the lowest at which no document has to be cut shorter.
    """
    return pack(token_pieces(docs, vocabulary()), documents=64, attention=2048**2, weight=(1.0, 0.5, 0.5))


STAGES = [
    ("language", keep_languages),
    ("lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("repeated strings", drop_repeated_strings),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply every stage to the stored documents; each is written as Parquet and read by the next."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
