"""Find windows of a fixed length that occur more than once in a corpus.

Texts are sequences of symbols (bytes or words). In every window the run of ``gram`` symbols
with the smallest hash is the window's anchor, so equal windows have equal anchors and the
windows of one anchor lie side by side: they form a segment. The search has five steps:

1. documents are dealt into blocks of a few megabytes; each block lists its anchors once,
2. anchors that occur once in the corpus are dropped (most of them),
3. blocks cut out the segments of the other anchors, each distinct one once,
4. segments with the same anchor meet, and the caller's ``judge`` decides on their windows,
5. every block marks the windows found and rewrites its documents.

Texts are shuffled once, into blocks; all steps on texts use that shuffle. Segments overlap, so
together they are longer than the texts; they travel compressed, one row for each block and group.

Beside a passage that very many documents share, the anchor is the same but the text around it
is not. The segments of such an anchor are taken apart into single windows, which meet by the hash
of the whole window and need no text: equal windows still meet, and no task gets all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.llm.text import byte_values, flat, mix, ngram_hashes, powers, slices, word_hashes, word_spans

BLOCK_BYTES = 4_000_000
SLICE = 60_000
#: Anchors are compared in groups, one for so many bytes of text.
GROUP_BYTES = 16_000_000
#: Segments are judged in parts of about this size, which fit the processor's cache.
JUDGED_BYTES = 400_000
#: The windows of an anchor that occurs more often meet one by one.
MOST_TOGETHER = 10_000
NO_DOCUMENT = np.iinfo(np.int64).max
#: Stands for the anchor of segments that are not taken apart.
TOGETHER = np.int64(-1)
#: The numbers that travel with the text of a segment; ``size`` is its length.
SEGMENT = ("key", "name", "first", "n", "anchor", "size")
_LOW = np.uint64(2**24 - 1)
_TEXTS = pa.Codec("zstd", 1)


@dataclass(frozen=True)
class Windows:
    """What a window is: ``length`` symbols, of which ``gram`` make an anchor."""

    words: bool
    length: int
    gram: int

    def __post_init__(self) -> None:
        if not 0 < self.length - self.gram + 1 <= 64:
            raise ValueError("a window needs 1 to 64 places for its anchor")


@dataclass
class Segments:
    """Segments of a slice of texts: positions count the slice's symbols."""

    first: np.ndarray
    last: np.ndarray
    key: np.ndarray
    name: np.ndarray
    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def symbols(data: np.ndarray, borders: np.ndarray, words: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every symbol, where it begins and ends, and the borders between the texts."""
    if words:
        starts, ends, inner = word_spans(data, borders)
        return word_hashes(data, starts, lower=False), starts, ends, inner
    places = np.arange(len(data) + 1)
    return byte_values(data), places[:-1], places[1:], borders


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which is ascending."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def segments(data: np.ndarray, borders: np.ndarray, kind: Windows, apart: np.ndarray | None = None) -> Segments:
    """All segments of the texts between ``borders``; for anchors in ``apart``, every window is one."""
    values, begins, ends, inner = symbols(data, borders, kind.words)
    n, places = len(values) - kind.length + 1, kind.length - kind.gram + 1
    if n <= 0:
        return Segments(*[np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, np.int64, np.int64, np.int64)])
    grams = ngram_hashes(values, kind.gram)
    least = (grams & ~_LOW) | (np.arange(len(grams), dtype=np.uint64) & _LOW)
    width = 1
    while width * 2 <= places:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[places - width : places - width + n])
    long = np.flatnonzero(np.diff(inner) >= kind.length)
    edges = np.zeros(len(values) + 2, np.int8)
    edges[inner[:-1][long]] += 1
    edges[inner[1:][long] - kind.length + 1] -= 1
    whole = np.cumsum(edges[:n], dtype=np.int8) > 0
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (least[1:] != least[:-1])
    over = whole.copy()
    over[:-1] &= ~whole[1:] | new[1:]
    first, last = np.flatnonzero(new), np.flatnonzero(over)
    if apart is not None and len(apart):
        single = among(least[first] >> np.uint64(24), apart)
        windows = np.where(single, last - first + 1, 1)
        nth = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        first, last, single = (np.repeat(x, windows) for x in (first, last, single))
        first = first + nth
        last = np.where(single, first, last)
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    stop = last + kind.length
    name = mix((sums[stop] - sums[first]) * down[first] + (stop - first).astype(np.uint64))
    return Segments(first, last, least[first] >> np.uint64(24), name, np.searchsorted(inner, first, "right") - 1, begins[first], ends[stop - 1])


def in_slices(block: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts of a block by slices: number of the first text, bytes and borders."""
    data, borders = flat(block.column("text"))
    for a, b in slices(data, borders, SLICE):
        yield a, data[borders[a] : borders[b]], borders[a : b + 1] - borders[a]


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def as_bytes(values: np.ndarray) -> bytes:
    """The first byte of every value, then every second one and so on: what is alike lies together and compresses."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def grouped(blocks: np.ndarray, columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row per group number (``names[0]``) with its values of every column as bytes."""
    order = np.argsort(blocks, kind="stable")
    blocks = blocks[order]
    at = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]]) if len(blocks) else np.zeros(0, int)
    ends = [*at[1:].tolist(), len(blocks)]
    lists = [pa.array([as_bytes(c[a:b]) for a, b in zip(at.tolist(), ends, strict=False)], pa.binary()) for c in (c[order] for c in columns)]
    return pa.RecordBatch.from_arrays([pa.array(blocks[at], pa.int32()), *lists], names)


def joined_bytes(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The values of all rows that ``grouped`` wrote."""
    size = np.dtype(kind).itemsize
    rows = [np.frombuffer(x, np.uint8).reshape(size, -1).T for x in column.to_pylist() if x]
    return np.concatenate(rows).reshape(-1).view(kind) if rows else np.zeros(0, kind)


def packed_texts(groups: np.ndarray, texts: list[bytes]) -> pa.Array:
    """The texts of each group in a row, compressed; groups ascend as in ``grouped``."""
    order = np.argsort(groups, kind="stable")
    cuts = (np.flatnonzero(np.diff(groups[order])) + 1).tolist()
    parts = zip([0, *cuts], [*cuts, len(order)], strict=True) if len(order) else ()
    return pa.array([_TEXTS.compress(b"".join([texts[k] for k in order[a:b].tolist()]), asbytes=True) for a, b in parts], pa.binary())


def unpacked_texts(column: pa.ChunkedArray, sizes: pa.ChunkedArray) -> pa.Array:
    """The texts of all rows of ``packed_texts``, whose lengths ``grouped`` wrote as ``sizes``."""
    lengths = [joined_bytes(pa.chunked_array([[x]], pa.binary()), np.int64) for x in sizes.to_pylist()]
    data = b"".join([_TEXTS.decompress(x, int(n.sum()), asbytes=True) for x, n in zip(column.to_pylist(), lengths, strict=True)])
    borders = np.r_[0, np.cumsum(np.concatenate(lengths))].astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(borders) - 1, [None, pa.py_buffer(borders), pa.py_buffer(data)])


def by_anchor(pieces: pa.Table) -> Iterator[np.ndarray]:
    """Row numbers of ``pieces`` in parts of about ``JUDGED_BYTES``; no ``key`` is in two parts."""
    keys = pieces.column("key").to_numpy()
    order = np.argsort(keys, kind="stable")
    ends = np.cumsum(pc.binary_length(pieces.column("text")).to_numpy()[order], dtype=np.int64)
    borders = np.flatnonzero(np.diff(keys[order])) + 1
    part = ends[borders - 1] // JUDGED_BYTES
    cuts = borders[np.diff(part, prepend=0) > 0].tolist()
    for a, b in zip([0, *cuts], [*cuts, len(order)], strict=True):
        yield order[a:b]


Judge = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
Rewrite = Callable[[pa.Table, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]], pa.Table]


def windows_found(docs: DataFrame, kind: Windows, judge: Judge, rewrite: Rewrite, schema: str, all_copies: bool) -> DataFrame:
    """Run the five steps on ``docs`` (``doc_id``, ``text``); null texts count as empty.

    ``judge`` gets distinct segments (``key``, ``name``, ``text``, ``first`` document and
    number ``n`` of occurrences) and returns for each a document and a mask of windows: in
    later documents than that one all windows of the segment count as found, in the others
    those of the mask. ``all_copies`` says the same of windows that meet one by one: whether every
    copy counts as found or only those in later documents than the first. ``rewrite`` gets a block and, for each slice, the number of its first
    text, its bytes, borders and which symbols found windows cover, and returns the result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(1 + size // BLOCK_BYTES)).cast("int"))
    blocks, groups, most = dealt.groupBy("block"), 1 + size // GROUP_BYTES, MOST_TOGETHER

    def anchors(block: pa.Table) -> pa.Table:
        found = [segments(data, borders, kind).key for _, data, borders in in_slices(block)]
        keys, n = np.unique(np.concatenate(found), return_counts=True)
        rows = grouped((keys % np.uint64(groups)).astype(np.int32), [keys, np.minimum(n, 65535).astype(np.uint16)], ["part", "keys", "times"])
        return pa.Table.from_batches([rows]).append_column("block", pa.array(np.full(rows.num_rows, block.column("block")[0].as_py(), np.int32)))

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [pa.Table.from_batches([b]) for b in batches if b.num_rows]
        if parts:
            rows = pa.concat_tables(parts)
            keys, times = joined_bytes(rows.column("keys"), np.uint64), joined_bytes(rows.column("times"), np.uint16)
            numbers = np.repeat(rows.column("block").to_numpy(), pc.binary_length(rows.column("keys")).to_numpy() // 8)
            order = np.argsort(keys)
            keys, numbers, times = keys[order], numbers[order], times[order]
            at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            total = np.repeat(np.add.reduceat(times, at, dtype=np.int64), np.diff(at, append=len(keys)))
            keep = total > 1
            yield grouped(numbers[keep], [keys[keep], total[keep] > most], ["block", "keys", "apart"])

    def cut(block: pa.Table, wanted: pa.Table) -> pa.Table:
        keys = joined_bytes(wanted.column("keys"), np.uint64)
        apart, keys = np.sort(keys[joined_bytes(wanted.column("apart"), bool)]), np.sort(keys)
        out: dict[str, list] = {x: [] for x in ("key", "name", "text", "first", "n", "anchor")}
        singles = []
        if block.num_rows and len(keys):
            block = block.sort_by("doc_id")
            ids = block.column("doc_id").to_numpy()
            for a, data, borders in in_slices(block):
                found = segments(data, borders, kind, apart)
                some = np.flatnonzero(among(found.key, keys))
                name, first, n = np.unique(found.name[some], return_index=True, return_counts=True)
                some, everything = some[first], data.tobytes()
                single = among(found.key[some], apart)
                singles.append((name[single], found.key[some[single]], ids[a + found.text[some[single]]], n[single]))
                some, name, n = some[~single], name[~single], n[~single]
                out["key"].append(found.key[some])
                out["name"].append(name)
                out["first"].append(ids[a + found.text[some]])
                out["n"].append(n)
                out["anchor"].append(np.full(len(n), TOGETHER))
                out["text"] += [everything[x:y] for x, y in zip(found.begin[some].tolist(), found.end[some].tolist(), strict=True)]
            # Documents are in order, so the first of equal windows is in the smallest one.
            names, anchor, first, n = (np.concatenate(x) for x in zip(*singles, strict=True))
            name, at, place = np.unique(names, return_index=True, return_inverse=True)
            for column, values in (("key", name), ("name", name), ("first", first[at]), ("n", np.bincount(place, n, len(name)).astype(np.int64)), ("anchor", anchor[at].view(np.int64))):
                out[column].append(values)
            out["text"] += [b""] * len(name)
        merged = {k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in out.items() if k != "text"}
        merged["size"] = np.fromiter(map(len, out["text"]), np.int64, len(out["text"]))
        part = (merged["key"].view(np.uint64) % np.uint64(groups)).astype(np.int32)
        rows = grouped(part, [merged[x].view(np.int64) for x in SEGMENT], ["part", *SEGMENT])
        number = (block if block.num_rows else wanted).column("block")[0].as_py()
        found = pa.Table.from_batches([rows]).append_column("text", packed_texts(part, out["text"]))
        return found.append_column("block", pa.array(np.full(rows.num_rows, number, np.int32)))

    def judged(part: pa.Table) -> pa.Table:
        key, names, first, n, anchors = (joined_bytes(part.column(x), np.int64) for x in SEGMENT[:-1])
        numbers = np.repeat(part.column("block").to_numpy(), pc.binary_length(part.column("name")).to_numpy() // 8)
        # Of equal segments, one text is kept.
        order, at, place = np.unique(names, return_index=True, return_inverse=True)
        text = unpacked_texts(part.column("text"), part.column("size")).take(pa.array(at))
        distinct = pa.table({"name": order, "key": key[at], "text": text, "anchor": anchors[at]})
        earliest = np.full(len(order), NO_DOCUMENT)
        np.minimum.at(earliest, place, first)
        counts = np.bincount(place, n, len(order)).astype(np.int64)
        after, mask = np.zeros(len(order), np.int64), np.zeros(len(order), np.uint64)
        distinct = distinct.append_column("first", pa.array(earliest)).append_column("n", pa.array(counts))
        single = distinct.column("anchor").to_numpy() != TOGETHER
        after[single] = NO_DOCUMENT if all_copies else earliest[single]
        mask[single] = (counts[single] > 1) & all_copies
        together = np.flatnonzero(~single)
        for some in by_anchor(distinct.take(pa.array(together))) if len(together) else ():
            after[together[some]], mask[together[some]] = judge(distinct.take(pa.array(together[some])))
        hit = (mask[place] != 0) | (after[place] < first) | ((after[place] == first) & (n > 1))
        found = grouped(numbers[hit], [names[hit], after[place][hit], mask[place][hit], anchors[hit]], ["block", "names", "after", "masks", "anchors"])
        return pa.Table.from_batches([found])

    def mark(block: pa.Table, verdicts: pa.Table) -> pa.Table:
        names, after, masks = (joined_bytes(verdicts.column(c), t) for c, t in (("names", np.int64), ("after", np.int64), ("masks", np.uint64)))
        apart = np.unique(joined_bytes(verdicts.column("anchors"), np.int64))
        apart = apart[apart != TOGETHER].view(np.uint64)
        order = np.argsort(names)
        names, after, masks = names[order], after[order], masks[order]
        ids, covered = block.column("doc_id").to_numpy(), []
        for a, data, borders in in_slices(block):
            values = len(symbols(data, borders, True)[0]) if kind.words else len(data)
            edges = np.zeros(values + 1, np.int32)
            if len(names):
                found = segments(data, borders, kind, apart)
                name = found.name.view(np.int64)
                at = np.minimum(np.searchsorted(names, name), len(names) - 1)
                some = np.flatnonzero(names[at] == name)
                at = at[some]
                windows = found.last[some] - found.first[some] + 1
                full = ids[a + found.text[some]] > after[at]
                mask = np.where(full, np.uint64(2**64 - 1), masks[at])
                nth = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                marked = (np.repeat(mask, windows) >> nth.astype(np.uint64)) & np.uint64(1) > 0
                starts = (np.repeat(found.first[some], windows) + nth)[marked]
                edges += np.bincount(starts, minlength=values + 1).astype(np.int32)
                edges -= np.bincount(starts + kind.length, minlength=values + 1).astype(np.int32)
            covered.append((a, data, borders, np.cumsum(edges[:-1]) > 0))
        return rewrite(block, covered)

    wanted = blocks.applyInArrow(anchors, "part int, keys binary, times binary, block int").repartition("part").mapInArrow(repeated, "block int, keys binary, apart binary")
    columns = ", ".join(f"{x} binary" for x in SEGMENT)
    pieces = blocks.cogroup(wanted.groupBy("block")).applyInArrow(cut, f"part int, {columns}, text binary, block int")
    verdicts = pieces.groupBy("part").applyInArrow(judged, "block int, names binary, after binary, masks binary, anchors binary")
    return blocks.cogroup(verdicts.groupBy("block")).applyInArrow(mark, schema)


def window_starts(borders: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of texts with these borders: text, position and number within its text of every window."""
    windows = np.diff(borders) - length + 1
    text = np.repeat(np.arange(len(windows)), windows)
    nth = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    return text, borders[text] + nth, nth


def masks(text: np.ndarray, nth: np.ndarray, hit: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` texts, the bits of its windows that are hits."""
    out = np.zeros(n, np.uint64)
    np.bitwise_or.at(out, text[hit], np.uint64(1) << nth[hit].astype(np.uint64))
    return out
