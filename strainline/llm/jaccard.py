"""Join documents by the Jaccard similarity of their word n-grams, under many global orders.

A global order ranks all shingles by a hash of its own, and the prefix of a document is its
first shingle in that order. Two similar documents share that prefix under most orders, others
under few. Candidates must share the prefixes of several orders at once; there are many such
combinations, so that a pair at the threshold is missed by all with a probability below 1e-7.
Candidates reachable from each other form a cluster. In a cluster all shingle sets are compared
exactly, large clusters by pairs of blocks. No pair is written out: each block returns for every
document the first one that it is linked with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.llm.components import smallest_reachable
from strainline.llm.storage import stored
from strainline.llm.text import flat, mix, shingle_sets, slices
from strainline.llm.vectors import tile_roots

SHINGLE_WORDS = 5
#: Linked from this share of common shingles on, in hundredths.
LEAST_PERCENT = 75
#: Orders that candidates must agree in at once, and how many such combinations there are.
AT_ONCE, COMBINATIONS = 4, 44
#: Documents compared at once; a cluster of more is split into blocks of about this size. A text is
#: sent once for each block of its cluster, so blocks are as large as a task's memory allows.
BLOCK = 2500
SHINGLES_AT_ONCE = 2048


def prefixes(sets: list[np.ndarray]) -> np.ndarray:
    """Per non-empty set and combination of orders, a hash of the first shingles."""
    everything = np.concatenate(sets)
    starts = np.cumsum([0, *[len(x) for x in sets[:-1]]])
    short = (everything >> np.uint64(32)).astype(np.uint32)
    random = np.random.Generator(np.random.PCG64(11)).integers(1, 2**31, AT_ONCE * COMBINATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    out = np.zeros((len(sets), COMBINATIONS), np.uint64)
    for k, factor in enumerate(random):
        value = short * factor
        value ^= value >> np.uint32(15)
        value *= np.uint32(0x2C1B3C6D)
        out[:, k // AT_ONCE] = mix(out[:, k // AT_ONCE] * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(value, starts) + np.uint64(k + 1))
    return out


def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, two checksums and prefix keys of every document's shingle set."""
    for batch in batches:
        data, borders = flat(batch.column(1))
        for a, b in slices(data, borders):
            sets = shingle_sets(data[borders[a] : borders[b]], borders[a : b + 1] - borders[a], SHINGLE_WORDS)
            full = [k for k, x in enumerate(sets) if len(x)]
            keys: list = [None] * len(sets)
            if full:
                for k, found in zip(full, prefixes([sets[k] for k in full]).view(np.int64), strict=True):
                    keys[k] = found
            sums = np.array([[mix(x).sum(), np.bitwise_xor.reduce(mix(~x))] for x in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[a:b], pa.array([len(x) for x in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "size", "one", "two", "keys"],
            )


def to_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For documents with the same key, a link from each to the smallest, every link once."""
    parts = [(b.column("key").to_numpy(), b.column("id").to_numpy()) for b in batches if b.num_rows]
    if parts:
        keys, ids = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        new = np.r_[True, keys[1:] != keys[:-1]]
        first = ids[np.flatnonzero(new)][np.cumsum(new) - 1]
        links = np.unique(np.stack([ids, first], 1)[first != ids], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["id", "first"])


def links_within(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one document of ``first`` and one of ``second`` that are similar enough."""
    sizes = np.array([len(x) for x in sets])
    doc = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(np.concatenate(sets), kind="stable")
    value, doc = np.concatenate(sets)[order], doc[order]
    new = np.r_[True, value[1:] != value[:-1]]
    term = np.cumsum(new) - 1
    shared = np.bincount(term)[term] > 1
    doc, term = doc[shared], term[shared]
    _, term = np.unique(term, return_inverse=True)
    common = np.zeros((len(first), len(second)), np.float32)
    cuts = np.searchsorted(term, np.arange(0, (term[-1] if len(term) else -1) + 1 + SHINGLES_AT_ONCE, SHINGLES_AT_ONCE))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        has = np.zeros((len(sets), SHINGLES_AT_ONCE), np.float32)
        has[doc[a:b], term[a:b] - k * SHINGLES_AT_ONCE] = 1
        common += has[first] @ has[second].T
    found = []
    for at in range(0, len(first), 256):  # a few rows at a time, as whole numbers take more room
        both = common[at : at + 256].astype(np.int64)
        union = sizes[first[at : at + 256]][:, None] + sizes[second][None] - both
        a, b = np.nonzero(100 * both >= percent * union)
        found.append((first[at + a], second[b]))
    a, b = zip(*found, strict=True) if found else ((first,), (second[:0],))
    return np.concatenate(a), np.concatenate(b)


def near_documents(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """Group documents that share at least ``percent`` hundredths of their shingles.

    A shingle is five words, lower-cased from A to Z; fewer words are one shingle. Returns
    ``doc_id, n_shingles`` and ``component_id``, the smallest id reachable by links. Documents
    without words, null texts among them, link with nothing. Equal sets are compared once.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = stored(docs.mapInArrow(sketched, "id long, size long, one long, two long, keys array<long>"), "sketches")
    same = ["size", "one", "two"]
    classes = sketches.filter("size > 0").groupBy(*same).agg(F.min("id").alias("class"))
    distinct = sketches.join(classes.select(F.col("class").alias("id")), "id", "left_semi")
    candidates = distinct.select("id", F.explode("keys").alias("key")).repartition("key").mapInArrow(to_first, "id long, first long")
    clusters = stored(smallest_reachable(candidates).toDF("id", "cluster"), "clusters")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    group = ["cluster", "lower", "upper"]
    dealt = (
        clusters.join(blocks, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .hint("merge")  # clusters grow with the corpus, so they are never broadcast
        .join(docs, "id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("block", "other").alias("lower"), F.greatest("block", "other").alias("upper"), "block", "id", "text")
    )

    def compared(part: pa.Table) -> pa.RecordBatch:
        ids, block = part.column("id").to_numpy(), part.column("block").to_numpy()
        sets, (data, borders) = [], flat(part.column("text"))
        for a, b in slices(data, borders):
            sets += shingle_sets(data[borders[a] : borders[b]], borders[a : b + 1] - borders[a], SHINGLE_WORDS)
        lower, upper = part.column("lower")[0].as_py(), part.column("upper")[0].as_py()
        a, b = links_within(sets, np.flatnonzero(block == lower), np.flatnonzero(block == upper), percent)
        root = tile_roots(len(ids), a, b)
        linked = np.flatnonzero(ids[root] != ids)
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["id", "first"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            part = pa.Table.from_batches([batch])
            part = part if waiting is None else pa.concat_tables([waiting, part])
            columns = [part.column(c).to_numpy() for c in group]
            new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
            for a, b in zip([0, *new], new, strict=False):
                if b - a > 1:
                    yield compared(part.slice(a, b - a))
            waiting = part.slice(new[-1] if len(new) else 0)
        if waiting is not None and waiting.num_rows > 1:
            yield compared(waiting)

    links = dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "id long, first long")
    reached = smallest_reachable(links).toDF("class", "component_id")
    known = classes.join(reached, "class", "left").select(*same, F.coalesce("component_id", "class").alias("component_id"))
    return sketches.join(known, same, "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
