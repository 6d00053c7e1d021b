"""Remove passages that an earlier document has already: longest previous factors.

Suffixes are sorted, and the previous and the next suffix from a smaller document are found in
that order. The longer of the two common prefixes is the longest previous factor, the longest
string at that position that an earlier document has too. Where it reaches the window length,
the window is a later copy; the first copy always stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strainline.llm.repeats import Windows, masks, window_starts, windows_found
from strainline.llm.text import flat

LENGTH = 50
GRAM = 22
SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def ranks(values: np.ndarray) -> np.ndarray:
    """The place of every value among the distinct ones in ascending order."""
    order = np.argsort(values)
    ordered = values[order]
    out = np.empty(len(values), np.uint64)
    out[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]]).astype(np.uint64) if len(values) else 0
    return out


def suffix_ranks(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the suffixes at ``starts`` by their first ``depth`` bytes (4 at least).

    Prefixes double from four bytes on; the last step joins two that overlap.
    """
    n = len(data)
    padded = np.r_[data, np.zeros(depth, np.uint8)].astype(np.uint64)
    rank, width = np.zeros(n + depth, np.uint64), 4
    for k in range(width):
        rank[:n] = (rank[:n] << np.uint64(8)) | padded[k : k + n]
    if 2 * width <= depth:  # eight bytes are compared as one number
        rank[:n] = (rank[:n] << np.uint64(32)) | rank[width : width + n]
        rank[:n], width = ranks(rank[:n]), 8
    while 2 * width <= depth:
        rank[:n], width = ranks((rank[:n] << np.uint64(32)) | rank[width : width + n]), 2 * width
    return ranks((rank[starts] << np.uint64(32)) | rank[starts + depth - width])


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For every place, the nearest place before it with a smaller value, or -1."""
    at = np.arange(-1, len(values) - 1)
    todo = np.arange(len(values))
    while len(todo):
        todo = todo[(at[todo] >= 0) & (values[at[todo]] >= values[todo])]
        at[todo] = at[at[todo]]
    return at


def has_previous_factor(rank: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Whether a smaller document has a suffix of the same rank, for every suffix."""
    order = np.argsort(rank, kind="stable")
    rank, document = rank[order], document[order]
    before = previous_smaller(document)
    after = len(document) - 1 - previous_smaller(document[::-1])[::-1]
    found = (before >= 0) & (rank[before] == rank)
    found |= (after < len(document)) & (rank[np.minimum(after, len(document) - 1)] == rank)
    out = np.empty(len(rank), bool)
    out[order] = found
    return out


def without_later_copies(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Remove each byte that a string of ``length`` bytes covers which an earlier document has.

    Documents are ordered by ``doc_id``; strings are judged on the input, may overlap and never
    cross documents. Returns ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs) and
    the remaining bytes ``kept``, which need not be valid UTF-8. Null and empty texts are empty
    results. Rows with the same ``doc_id`` are no copies of each other. Other columns are ignored.
    """

    def judge(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        data, borders = flat(pieces.column("text"))
        text, starts, nth = window_starts(borders, length)
        first = pieces.column("first").to_numpy()
        later = has_previous_factor(suffix_ranks(data, starts, length), first[text])
        return first, masks(text, nth, later, len(first))

    def rewrite(block: pa.Table, slices: list) -> pa.Table:
        rows = []
        for _, data, borders, covered in slices:
            kept, removed = data[~covered].tobytes(), np.r_[0, np.cumsum(covered)]
            begins = covered.copy()
            begins[1:] &= ~covered[:-1]
            inner = borders[:-1][np.diff(borders) > 0]
            begins[inner] = covered[inner]
            spans = np.r_[0, np.cumsum(begins)]
            left = borders - removed[borders]
            rows += zip(
                np.diff(borders).tolist(),
                np.diff(removed[borders]).tolist(),
                np.diff(spans[borders]).tolist(),
                [kept[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist(), strict=True)],
                strict=True,
            )
        names, types = ("n_bytes", "n_removed", "n_spans", "kept"), (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = zip(*rows, strict=True) if rows else ([], [], [], [])
        return pa.table({"doc_id": block.column("doc_id")} | {n: pa.array(c, t) for n, c, t in zip(names, columns, types, strict=True)})

    return windows_found(docs, Windows(False, length, gram), judge, rewrite, SCHEMA, all_copies=False)
