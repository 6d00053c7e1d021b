"""The trie of conversation prefixes: which openings are shared, by how many, and what that saves.

Every conversation passes through one node for each of its first turns. A node is known by a
digest of the turns from the start on, so texts are read once and only digests travel.

Most prefixes belong to one conversation alone. A count-min sketch of all digests is made first. It
never counts too few: an estimate of one proves that no other conversation has the prefix, nor any
longer one. Such tails are written out where they are; only prefixes that may be shared are
shuffled and grouped exactly. The sketch has a fixed size. On very large tables its estimates grow
and more prefixes are shuffled, but the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strainline.llm.storage import stored
from strainline.llm.text import mix

#: Hash functions of the sketch and counters (a power of two) for each. Counters stop at two.
HASHES, COUNTER_BITS = 3, 20
SLAB = 1 << 14
NODE = ["one", "two"]
PARENT = ["up_one", "up_two"]
NOTHING = hashlib.sha256(b"").hexdigest()


def counters(digests: np.ndarray) -> list[np.ndarray]:
    """The counter of every digest under each hash function."""
    values = digests.view(np.uint64)
    return [(mix(values + np.uint64(k + 1)) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64) + (k << COUNTER_BITS) for k in range(HASHES)]


def more_than_one(digests: DataFrame) -> np.ndarray:
    """Whether each counter of the sketch over the only column of ``digests`` passes one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(HASHES << COUNTER_BITS, np.uint8)
        for batch in batches:
            for at in counters(batch.column(0).to_numpy()):
                at, times = np.unique(at, return_counts=True)
                sketch[at] = np.minimum(sketch[at] + np.minimum(times, 2), 2)
        yield from as_slabs({k: x for k, x in enumerate(sketch.reshape(-1, SLAB)) if x.any()})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slabs: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                slabs[k] = np.minimum(slabs.get(k, 0) + np.frombuffer(data, np.uint8), 2).astype(np.uint8)
        yield from as_slabs(slabs)

    def as_slabs(slabs: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(list(slabs), pa.int32()), pa.array([x.tobytes() for x in slabs.values()], pa.binary())], ["slab", "data"])

    schema = "slab int, data binary"
    merged = digests.mapInArrow(count, schema).repartition("slab").mapInArrow(merge, schema).toArrow()
    out = np.zeros((HASHES << COUNTER_BITS) // SLAB * SLAB, bool).reshape(-1, SLAB)
    for k, data in zip(merged.column(0).to_pylist(), merged.column(1).to_pylist(), strict=True):
        out[k] = np.frombuffer(data, np.uint8) > 1
    return out.ravel()


def prefixes(turns: DataFrame) -> DataFrame:
    """One row for every turn: its prefix, the prefix before it, its bytes and whether it is the last.

    Turns are ordered by ``turn``, the missing first, and then by role and text.
    """
    empty = F.lit("")
    turns = turns.filter("conv_id is not null").select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = turns.withColumn("depth", F.row_number().over(order)).withColumn("last", F.lead("conv_id").over(order).isNull())
    own = {"one": F.xxhash64("depth", "role", "text"), "two": F.xxhash64(F.lit("second"), "text", "depth", "role")}
    for name, digest in own.items():
        # Digests of different places are independent, so their exclusive or stands for the sequence.
        placed = placed.withColumn(f"own_{name}", digest).withColumn(name, F.bit_xor(f"own_{name}").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    before = [F.col(name).bitwiseXOR(F.col(f"own_{name}")).alias(f"up_{name}") for name in own]
    return placed.select("conv_id", F.col("depth").cast("long").alias("depth"), F.octet_length("text").cast("long").alias("bytes"), "last", *own, *before)


def ends(rows: DataFrame) -> DataFrame:
    """For every node, the SHA-256 of the ids of the conversations in ``rows``, joined by commas.

    Ids are hashed in ascending order as they stream by, so a node of any size takes no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            one, two, ids = (c.to_numpy() for c in batch.columns)
            new = np.flatnonzero((one[1:] != one[:-1]) | (two[1:] != two[:-1])) + 1
            for a, b in zip([0, *new], [*new, len(ids)], strict=True):
                if a == b:
                    continue
                text, here = ",".join(map(str, ids[a:b].tolist())).encode(), (int(one[a]), int(two[a]))
                if here == node:
                    state.update(b"," + text)
                    continue
                if node is not None:
                    yield result(node, state)
                node, state = here, hashlib.sha256(text)
        if node is not None:
            yield result(node, state)

    def result(node: tuple[int, int], state) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"one": node[0], "two": node[1], "ends_sha256": state.hexdigest()}])

    ordered = rows.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ordered.mapInArrow(run, "one long, two long, ends_sha256 string")


def prefix_trie(turns: DataFrame, without_turns: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (``conv_id, turn, role, text``), the root included.

    ``without_turns`` lists further conversations (``conv_id``) that have no turn and end at the root.
    Null roles and texts are empty. A repeated row is a turn of its own. Rows without ``conv_id``
    belong to no conversation and are left out; other columns are ignored. Without conversations
    there is no root either.

    Returns for every node ``conv_id`` (the smallest conversation through it), ``depth`` (its
    turns), ``parent_conv_id`` (null for the root), ``n_convs`` (conversations through it),
    ``n_children``, ``n_leaves`` (nodes without children below it, or itself), ``saved_bytes`` (of text that
    is stored once instead of for each conversation, below it and in it) and ``ends_sha256`` (the
    digest of the ids of all conversations that end there; see ``ends``).
    """
    rows = stored(prefixes(turns), "prefixes")
    shared = rows.sparkSession.sparkContext.broadcast(np.packbits(more_than_one(rows.select("one"))))

    def screened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Mark prefixes of one conversation, and those whose parent is already such a prefix."""
        known = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            alone = [~np.logical_and.reduce([known[at] for at in counters(batch.column(name).to_numpy())]) for name in ("one", "up_one")]
            alone[1] &= batch.column("depth").to_numpy() > 1  # all conversations share the root
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, alone)], [*batch.schema.names, "alone", "tail"])

    schema = ", ".join(f"{c} {t}" for c, t in rows.dtypes)
    marked = stored(rows.mapInArrow(screened, f"{schema}, alone boolean, tail boolean"), "screened")

    one = F.lit(1).cast("long")
    tails = marked.filter("tail").select(
        "conv_id",
        "depth",
        F.col("conv_id").alias("parent_conv_id"),
        one.alias("n_convs"),
        (~F.col("last")).cast("long").alias("n_children"),
        one.alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_bytes"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NOTHING).alias("ends_sha256"),
    )

    grouped = marked.filter("not tail").withColumn("goes_on", F.expr("alone and not last")).drop("alone", "tail")
    zero = F.lit(0).cast("long")
    root = {"depth": zero, "bytes": zero, **{c: zero for c in (*NODE, *PARENT)}, "goes_on": F.lit(False)}
    starts = marked.filter("depth = 1").select("conv_id", F.lit(False).alias("last"))
    if without_turns is not None:
        starts = starts.union(without_turns.select("conv_id", F.lit(True)))
    grouped = grouped.unionByName(starts.withColumns(root))

    nodes = grouped.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.count("*").alias("n_convs"),
        F.max("bytes").alias("bytes"),
        F.count_if("goes_on").alias("tails"),
        *(F.max(c).alias(c) for c in PARENT),
    )
    nodes = stored(nodes, "nodes")
    children = nodes.filter("depth > 0").groupBy(*(F.col(p).alias(c) for p, c in zip(PARENT, NODE, strict=True))).agg(F.count("*").alias("grouped"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("grouped", zero) + F.col("tails"))
    nodes = stored(nodes.drop("grouped"), "nodes")

    # Each node is counted by its smallest conversation, which hands it on to all its own prefixes.
    handed = (
        grouped.select("conv_id", "depth", *NODE, zero.alias("saved"), F.lit(0).alias("leaf"))
        .union(
            nodes.select(
                "conv_id", "depth", *[F.lit(None).cast("long")] * 2, (F.col("n_convs") - 1) * F.col("bytes"), F.expr("int(n_children = 0 or tails > 0)")
            )
        )
        .withColumns({c: f(c).over(Window.partitionBy("conv_id").orderBy(F.desc("depth"))) for c, f in (("saved", F.sum), ("leaf", F.max))})
    )
    below = handed.filter("one is not null").groupBy(*NODE).agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))
    parents = nodes.select(*(F.col(c).alias(p) for c, p in zip(NODE, PARENT, strict=True)), F.col("conv_id").alias("parent"), (F.col("depth") + 1).alias("depth"))
    found = nodes.join(below, NODE).join(ends(grouped.filter("last")), NODE, "left")
    # Many nodes can have the same parent; Spark splits such a key of the left side.
    found = found.join(parents, [*PARENT, "depth"], "left").select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_bytes",
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"),
    )
    return found.union(tails)
