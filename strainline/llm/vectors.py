"""Near-duplicate embeddings: p-stable hashing for the Euclidean distance, then exact cosines.

Normalised vectors are projected onto random Gaussian directions and the projections are
quantised. Vectors that agree in all directions of a table share a bucket there, and the more
tables, the surer close vectors meet. All vectors of a bucket are compared exactly. Large
buckets are split into blocks, and each pair of blocks is compared on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.llm.components import smallest_reachable
from strainline.llm.storage import stored
from strainline.llm.text import mix

LEAST_COSINE = 0.9
#: With these, a pair of cosine 0.9 meets in some table with probability 0.99, one of 0.95 with 0.9999.
TABLES, DIRECTIONS, WIDTH = 32, 10, 2.0
#: Vectors compared at once; a bucket of more is split into blocks of about this size.
BLOCK = 500


def bucket_keys(unit: np.ndarray, tables: int = TABLES, seed: int = 7) -> np.ndarray:
    """The bucket of every vector in every table, as 32-bit hashes of quantised projections."""
    random = np.random.Generator(np.random.PCG64(seed))
    directions = random.standard_normal((unit.shape[1], tables * DIRECTIONS))
    shifts = random.uniform(0, WIDTH, tables * DIRECTIONS)
    cells = np.floor((unit @ directions + shifts) / WIDTH).astype(np.int64).astype(np.uint64).reshape(len(unit), tables, DIRECTIONS)
    h = np.zeros(cells.shape[:2], np.uint64)
    for k in range(DIRECTIONS):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, k])
    return (h >> np.uint64(32)).astype(np.uint32).view(np.int32)


def linked(x: np.ndarray, y: np.ndarray, same: bool, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``x`` and ``y`` (unit vectors) of all pairs that are similar enough."""
    close = x @ y.T >= least
    return np.nonzero(np.triu(close, 1) if same else close)


def tile_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` rows and links between them, the first row that each can reach."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least: float = LEAST_COSINE, tables: int = TABLES
) -> DataFrame:
    """Link all vectors whose cosine is at least ``least`` and group them.

    Returns for every row ``id, n_links`` (other rows linked directly) and ``component_id``
    (the smallest id reachable by links, its own included). Vectors that are null, empty, zero
    or have a null or non-finite component link with nothing. Equal vectors are compared once.
    Vectors of different lengths never link. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = "vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    sound = rows.filter(finite)
    classes = sound.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector").to_pylist()
            for size in sorted({len(x) for x in lists}):
                at = [k for k, x in enumerate(lists) if len(x) == size]
                unit = np.array([lists[k] for k in at], np.float64)
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
                found = bucket_keys(unit, tables)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(at)),
                        batch.column("copies").take(pa.array(at)),
                        pa.array([x.tobytes() for x in unit], pa.binary()),
                        pa.array([x.tobytes() for x in found], pa.binary()),
                        pa.array(list(found), pa.list_(pa.int32())),
                    ],
                    ["id", "copies", "unit", "seen", "keys"],
                )

    keyed = stored(classes.select("id", "copies", "vector").mapInArrow(keys, "id long, copies long, unit binary, seen binary, keys array<int>"), "vectors")
    placed = keyed.select("id", "copies", "unit", "seen", F.posexplode("keys").alias("table", "key"))
    large = placed.groupBy("table", "key").count().filter(F.col("count") > BLOCK).withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    dealt = (
        placed.join(large.drop("count"), ["table", "key"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("table", "key", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "id", "copies", "unit", "seen")
    )
    group = ["table", "key", "one", "two"]

    def compared(bucket: pa.Table) -> pa.RecordBatch | None:
        """Links of one bucket or pair of blocks not found in an earlier table."""
        ids, copies = bucket.column("id").to_numpy(), bucket.column("copies").to_numpy()
        table, one, two = (bucket.column(c)[0].as_py() for c in ("table", "one", "two"))
        units = bucket.column("unit").to_pylist()
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for size in {len(x) for x in units}:
            at = np.array([k for k, x in enumerate(units) if len(x) == size])
            unit = np.frombuffer(b"".join([units[k] for k in at]), np.float64).reshape(len(at), -1)
            first = bucket.column("block").to_numpy()[at] == one
            x, y = (first, first) if one == two else (first, ~first)
            for start in range(0, int(x.sum()), 2 * BLOCK):
                some = np.flatnonzero(x)[start : start + 2 * BLOCK]
                rest = np.flatnonzero(y)[start if one == two else 0 :]
                for after in range(0, len(rest), 2 * BLOCK):
                    a, b = linked(unit[some], unit[rest[after : after + 2 * BLOCK]], one == two and after == 0, least)
                    found.append((at[some[a]], at[rest[after + b]]))
        a, b = (np.concatenate([x[k] for x in found]) if found else np.zeros(0, int) for k in (0, 1))
        if len(a) and table:
            seen = np.frombuffer(b"".join(bucket.column("seen").to_pylist()), np.int32).reshape(len(ids), -1)[:, :table]
            new = np.ones(len(a), bool)
            for k in range(table):
                new &= seen[a, k] != seen[b, k]
            a, b = a[new], b[new]
        if not len(a):
            return None
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        rows = np.flatnonzero(links)
        root = tile_roots(len(ids), a, b)
        return pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(links[rows].astype(np.int64)), pa.array(ids[root[rows]])], ["id", "links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            part = pa.Table.from_batches([batch])
            part = part if waiting is None else pa.concat_tables([waiting, part]).combine_chunks()
            columns = [part.column(c).to_numpy() for c in group]
            new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1 if part.num_rows > 1 else []
            borders = [0, *new]
            for a, b in zip(borders, borders[1:], strict=False):
                if b - a > 1 and (out := compared(part.slice(a, b - a))) is not None:
                    yield out
            waiting = part.slice(borders[-1])
        if waiting is not None and waiting.num_rows > 1 and (out := compared(waiting.combine_chunks())) is not None:
            yield out

    found = stored(dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "id long, links long, root long"), "links")
    degrees = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = smallest_reachable(found.select("id", "root"))
    known = classes.join(degrees, "id", "left").join(reached, "id", "left").select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    alone = rows.filter(f"not ({finite}) or ({finite}) is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return sound.join(known, "vector").select("id", "n_links", "component_id").union(alone)
