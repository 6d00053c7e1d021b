"""The corpus operators applied to the tables of a folder.

Every job takes the session and the folder and returns one row per document, piece or vector.
Ids and texts are reduced to digests, so results of two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.llm import (
    bpe,
    byte_repeats,
    fingerprints,
    jaccard,
    language_model,
    licenses,
    packing,
    periodic,
    prefix_trie,
    quality,
    toxicity,
    vectors,
    word_repeats,
)
from strainline.llm.storage import stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int = 5) -> Column:
    """The fold of a document, 0 to ``folds`` - 1, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's pieces in training sequences of at most 1024 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"))
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.packed(pieces)


def first_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from every document what 50 bytes or more repeat of an earlier one."""
    found = byte_repeats.without_later_copies(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all copies of passages of 35 words or more that occur more than once."""
    found = word_repeats.without_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the lower-case vocabulary and decode it again."""
    found = bpe.encoded(table(spark, folder, "documents"), bpe.tokenizer_file("word_bpe_49k.json"))
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings by cosine similarity and keep the first of each group."""
    found = vectors.near_vectors(table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return jaccard.near_documents(table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with models learnt from four fifths of all documents."""
    found = language_model.scored(table(spark, folder, "documents"), fold(F.col("doc_id")) != 1)
    return found.select("doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, learning from four fifths of the labelled ones."""
    labels = table(spark, folder, "labels").filter(fold(F.col("doc_id")) != 0)
    found = quality.scored(table(spark, folder, "documents"), labels)
    return found.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and compare it with an edited copy and its neighbour."""
    found = fingerprints.compared_with_next(table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """List the license notices in every document."""
    return licenses.notices_found(table(spark, folder, "documents"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Count the periodic runs of every text, describe the one of most periods and digest all."""
    best = F.expr("array_max(transform(runs, r -> struct(r.length / r.period as periods, -r.start as start, -r.period as period, r.length as length)))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    found = periodic.without_repetition(docs).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, learning from three quarters of the labelled ones."""
    labels = table(spark, folder, "labels").filter(fold(F.col("doc_id"), 4) != 2)
    found = toxicity.scored(table(spark, folder, "documents"), labels)
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def conversation_nodes(turns: DataFrame, without_turns: DataFrame | None = None) -> DataFrame:
    """The trie of conversation prefixes, with what each subtree saves."""
    return prefix_trie.prefix_trie(turns, without_turns).withColumnRenamed("saved_bytes", "saved_tokens").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
