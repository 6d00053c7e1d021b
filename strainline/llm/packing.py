"""Training sequences filled as full as possible: minimum bin slack over piece lengths.

Pieces of equal length are interchangeable, so the search runs on the number of pieces of each
length (at most ``capacity`` numbers). For one sequence at a time it takes the longest piece
left and fills the rest with the fullest feasible combination of the lengths left, found by
subset sums in the bits of an integer. The combination is repeated as long as its pieces last.
Every piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strainline.llm.storage import stored
from strainline.llm.text import flat, slices

CAPACITY = 1024
END_OF_TEXT = "<|endoftext|>"
#: The pattern by which the vocabulary splits texts before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
#: About so many pieces of one length are ranked together.
RANKED_TOGETHER = 50_000


def byte_tokenizer(ranks_path: str, end_id: int):
    """The byte-level BPE encoding of a rank file (one line per token: base64 and rank)."""
    import base64

    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: end_id})


class Encoder:
    """Encodes texts by a rank file, and by the same vocabulary's full definition where that fails.

    The faster encoder gives up on a text with several hundred thousand blanks in a row.
    """

    def __init__(self, ranks_path: str, end_id: int) -> None:
        self.ranks, self.path, self.whole = byte_tokenizer(ranks_path, end_id), os.path.splitext(ranks_path)[0] + ".json", None

    def encode(self, text: str) -> list[int]:
        try:
            if END_OF_TEXT in text:
                return self.ranks.encode(text, allowed_special={END_OF_TEXT}, disallowed_special=())
            return self.ranks.encode_ordinary(text)
        except BaseException as error:  # one of its errors is no subclass of Exception
            if "stack" not in str(error).lower():
                raise
        if self.whole is None:
            from tokenizers import Tokenizer

            self.whole = Tokenizer.from_file(self.path)
        return self.whole.encode(text, add_special_tokens=False).ids


def token_pieces(
    docs: DataFrame,
    ranks_path: str | None = None,
    capacity: int = CAPACITY,
    last_id: int = 2,
    end_id: int = 50256,
) -> DataFrame:
    """Encode every text, add ``last_id`` and cut what is longer than ``capacity``.

    All pieces but the first of a document have ``capacity`` ids. Returns ``doc_id, piece,
    start, length, ids`` with the ids as little-endian unsigned 32-bit integers. A null or
    empty text has one piece, ``last_id`` alone. Other columns are ignored. The full definition of the
    vocabulary lies beside the rank file, as ``.json``.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks_path, end_id)
        for batch in batches:
            _, borders = flat(batch.column(1))
            for a, b in slices(np.zeros(0), borders):
                rows = []
                for doc_id, text in zip(batch.column(0)[a:b].to_pylist(), batch.column(1)[a:b].to_pylist(), strict=True):
                    ids, at = np.array([*encoder.encode(text or ""), last_id], "<u4"), 0
                    for piece, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                        rows.append((doc_id, piece, at, end - at, ids[at:end].tobytes()))
                        at = end
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES_SCHEMA)


def fullest(left: np.ndarray, room: int) -> dict[int, int]:
    """Lengths, with how often each, whose sum comes closest to ``room`` without passing it.

    Bit s of ``sums`` says that some choice of the lengths looked at has the sum s. Longer
    lengths come first and are preferred, as short ones fit later sequences more easily.
    """
    within, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in np.flatnonzero(left[: room + 1])[::-1].tolist():
        before = sums
        for _ in range(min(int(left[length]), room // length)):
            sums |= (sums << length) & within
        steps.append((length, before))
        if sums >> room:
            break
    target, chosen = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> target & 1:
            target -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def fill(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Each row (length, first rank, first sequence, pieces a sequence, offset) says where the
    pieces of that length from that rank on go: so many to each following sequence, side by
    side from that offset. Rows are ordered by length and rank.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    if left[0] or (left < 0).any():
        raise ValueError("lengths must lie between 1 and the capacity")
    placed, sequence, rows = np.zeros_like(left), 0, []
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        chosen = fullest(left, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(int(left[x]) // n for x, n in chosen.items()), 0
        for length, n in chosen.items():
            rows.append((length, int(placed[length]), sequence, n, offset))
            placed[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def packed(pieces: DataFrame, capacity: int = CAPACITY, key: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Give every row of ``pieces`` (column ``length``, 1 to ``capacity``) its place.

    Adds ``sequence_id`` and ``offset``; the pieces of a sequence follow each other without
    gaps. All other columns are kept. ``pieces`` is read several times: store it when it is
    costly. Only the number of pieces of each length reaches Spark's driver. Rows that are
    equal in ``key`` get different places. An empty table stays empty.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = fill(counts, capacity)
    parts = 1 + sum(counts.values()) // RANKED_TOGETHER
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*key), F.lit(parts)))
    before = dealt.groupBy("length", "_part").count().select(
        "length",
        "_part",
        (F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count")).alias("_before"),
    )
    ranked = (
        dealt.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_part").orderBy(*key)))
        .join(before, ["length", "_part"])
        .withColumn("_rank", F.col("_rank") + F.col("_before") - 1)
        .select(*pieces.columns, "_rank")
    )
    names = pieces.columns
    span = int(max(counts.values(), default=0)) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = places[:, 0] * span + places[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False).astype(np.int64)
            rank = batch.column("_rank").to_numpy(zero_copy_only=False)
            row = places[np.searchsorted(firsts, length * span + rank, "right") - 1] if len(rank) else places[:0]
            nth = rank - row[:, 1]
            columns = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(row[:, 2] + nth // np.maximum(row[:, 3], 1)), pa.array(row[:, 4] + nth % np.maximum(row[:, 3], 1) * length)],
                [*names, "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return ranked.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Encode, cut and pack ``docs``, keeping the ids of every piece."""
    return packed(stored(token_pieces(docs, capacity=capacity), "pieces"), capacity)
