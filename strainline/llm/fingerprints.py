"""Document fingerprints: the threshold-scaled sketch of word shingles.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range, so its size
follows the document's. Fingerprints of two texts can be merged (the union of their hashes) and
compared whatever the lengths of the texts. The smallest hash is kept in any case, so that a
short text has a fingerprint too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.llm.text import flat, shingle_sets

#: The fraction of all shingle hashes that a fingerprint keeps.
FRACTION = 0.25
SHINGLE_WORDS = 5
#: Texts handled together in a task.
TOGETHER = 500
NEIGHBOUR_SCHEMA = (
    "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def sketches(texts: pa.Array, fraction: float = FRACTION) -> list[np.ndarray]:
    """Per text, the sorted 32-bit hashes that its fingerprint keeps."""
    limit = np.uint32(int(fraction * 2**32) - 1)
    out = []
    for found in shingle_sets(*flat(texts), SHINGLE_WORDS):
        found = (found >> np.uint64(32)).astype(np.uint32)  # stay sorted
        n = max(1, int(np.searchsorted(found, limit, "right")))
        found = found[:n]
        out.append(found[np.r_[True, found[1:] != found[:-1]]] if len(found) else found)
    return out


def as_text(sketch: np.ndarray) -> str:
    """Eight hexadecimal digits a hash, in ascending order; empty for a text without words."""
    return sketch.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles among all shingles of both texts, 0 to 1.

    Two texts without words are alike (1); one without words is unlike any other (0).
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second one has."""
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


def fingerprinted(docs: DataFrame, fraction: float = FRACTION) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; a null text is an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                found = [as_text(x) for x in sketches(part.column(1), fraction)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fingerprint string")


def mixed(text: str, other: str) -> str:
    """``text`` with its last third replaced by as much of the beginning of ``other``."""
    n = len(text) // 3
    return text[: len(text) - n] + other[:n]


def compared_with_next(docs: DataFrame, fraction: float = FRACTION) -> DataFrame:
    """Fingerprint every document, its neighbour and a mixture of both, and compare them.

    The neighbour is the next document by descending ``doc_id``, after the last the first.
    Documents are dealt into ranges of ids; the first document of each range also goes, last,
    to the range before, so texts move once and no range needs another one. Null texts are
    empty ones, other columns are ignored and ``doc_id`` is taken to be unique.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = 4 * parts
    borders = np.unique(np.array(docs.approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.25 / ranges), np.float64))

    @F.pandas_udf("int")
    def range_of(ids):
        import pandas as pd

        return pd.Series(np.searchsorted(borders, ids.to_numpy(), "right").astype(np.int32))

    dealt = docs.withColumn("range", range_of("doc_id"))
    firsts = sorted(dealt.select("doc_id", "range").groupBy("range").agg(F.max("doc_id")).collect(), reverse=True)
    guests = [(firsts[k][1], firsts[k - 1][0]) for k in range(len(firsts))]  # the first range's goes to the last
    guests = F.broadcast(spark.createDataFrame(guests, "doc_id long, guest_of int"))  # one row a range
    rows = (
        dealt.join(guests, "doc_id", "left")
        .select(
            "doc_id",
            "text",
            F.explode(
                F.when(F.col("guest_of").isNull(), F.array(F.struct("range", F.lit(False).alias("guest")))).otherwise(
                    F.array(F.struct("range", F.lit(False).alias("guest")), F.struct(F.col("guest_of").alias("range"), F.lit(True).alias("guest")))
                )
            ).alias("at"),
        )
        .select("at.range", "at.guest", "doc_id", "text")
        .repartition(parts, "range")
        .sortWithinPartitions("range", "guest", F.desc("doc_id"))
    )

    def results(part: pa.Table) -> pa.RecordBatch:
        """Results of all rows but the last, each compared with the row after it."""
        texts = part.column("text").to_pylist()
        edited = [mixed(a, b) for a, b in zip(texts, texts[1:], strict=False)]
        own, other = sketches(part.column("text"), fraction), sketches(pa.array(edited, pa.string()), fraction)
        keep = np.flatnonzero(~part.column("guest").to_numpy()[:-1])
        columns = [
            part.column("doc_id").to_numpy()[keep],
            [len(texts[k]) for k in keep],
            [edited[k] for k in keep],
            [as_text(own[k]) for k in keep],
            [as_text(other[k]) for k in keep],
            [likeness(own[k], other[k]) for k in keep],
            [likeness(own[k], own[k + 1]) for k in keep],
        ]
        types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = pa.Table.from_batches([batch.slice(at, TOGETHER)])
                part = part if waiting is None else pa.concat_tables([waiting, part])
                waiting = part.slice(part.num_rows - 1)
                if part.num_rows > 1:
                    yield results(part.combine_chunks())

    return rows.mapInArrow(run, NEIGHBOUR_SCHEMA)
