"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents with the same
columns; the last one returns the pieces of the training sequences. ``run`` applies all stages
and writes each result as Parquet, so that a stage never repeats the work of earlier ones.

Rows are told apart by ``row_key``, which the first stage adds: a document may have landed twice
under one ``doc_id``, or without any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.llm import jaccard, packing, quality, word_repeats
from strainline.llm.jobs import table
from strainline.llm.storage import stored


def by_row(docs: DataFrame) -> DataFrame:
    """The texts with the row's key for an id."""
    return docs.select(F.col("row_key").alias("doc_id"), "text")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality score accepts, learning from all labels."""
    # Stored, because the keys would change if the rows were read in another order.
    docs = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "documents")
    labels = table(spark, folder, "labels").join(docs.select("doc_id", "row_key"), "doc_id").select(F.col("row_key").alias("doc_id"), "quality")
    scores = quality.scored(by_row(docs), labels).filter(F.col("score") >= quality.THRESHOLD)
    return docs.join(scores.select(F.col("doc_id").alias("row_key")), "row_key", "left_semi").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are near copies of each other, keep one row: the smallest id, nulls last."""
    groups = jaccard.near_documents(by_row(docs)).select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    first = docs.select("doc_id", "row_key").join(groups, "row_key").groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(first.select("first.row_key"), "row_key", "left_semi").select(*docs.columns)


def without_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once; every document stays.

    All copies go, the first one too: near copies of whole documents are gone by now, so what still
    repeats is boilerplate that no document needs. The layout of the rest doesn't change.
    """
    texts = word_repeats.without_repeats(by_row(docs), keep_blanks=True).select(F.col("doc_id").alias("row_key"), F.col("kept").alias("text"))
    found = docs.drop("text").join(texts, "row_key")
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts and pack them into sequences, with the token ids of every piece."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near copies", one_of_each_group),
    ("shared passages", without_shared_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
