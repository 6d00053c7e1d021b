"""Words, shingles and their hashes for Arrow batches of texts, computed with numpy.

A batch is handled in small slices, so the arrays stay in the processor's cache whatever the size
of the batch; a single longer text is one slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 300_000
#: Space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True

_random = np.random.Generator(np.random.PCG64(20240501))
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[SPACES] = 0
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES * 5 // 4)
        for name, base in (("up", _STEP), ("down", _BACK)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random odd 64-bit value for every byte, the same for the same byte."""
    return _BYTE_VALUES[data]


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the n + 1 borders between them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "" if not pa.types.is_binary(texts.type) else b"")
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[borders[0] : borders[-1]], borders - borders[0]


def slices(data: np.ndarray, borders: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs (first text, text after the last) of at most ``size`` bytes, one text at least."""
    first, n = 0, len(borders) - 1
    while first < n:
        after = max(first + 1, int(np.searchsorted(borders, borders[first] + size, "right")) - 1)
        yield first, min(after, n)
        first = min(after, n)


def word_spans(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the n + 1 borders between the texts' words."""
    inside = ~SPACES[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = np.diff(borders) > 0
    firsts, lasts = borders[:-1][full], borders[1:][full] - 1
    begins[firsts], ends[lasts] = inside[firsts], inside[lasts]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, borders)


def word_hashes(data: np.ndarray, starts: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of every word; with ``lower``, letters A to Z count as a to z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(len(data))
    sums = np.add.reduceat((_LOWER if lower else _BYTE)[data] * up, starts)
    return mix(sums * down[starts])


def lower_sums(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each start on; letters A to Z count as a to z."""
    up, _ = powers(size)
    out = np.zeros(len(starts), np.uint64)
    for k in range(size):
        out += _LOWER[data[starts + k]] * up[k]
    return out


def ngram_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` symbols, by its first position; empty when there are fewer."""
    if len(symbols) < n:
        return np.zeros(0, np.uint64)
    total, width, out, at = symbols, 1, None, 0
    while True:  # runs of 1, 2, 4, ... symbols, put together by the binary digits of n
        if n & width:
            part = total[at : at + len(symbols) - n + 1]
            out = part if out is None else mix(out * _STEP + part)
            at += width
        if width * 2 > n:
            return out if n > 1 else out.copy()
        total = mix(total[:-width] * _STEP + total[width:])
        width *= 2


def shingle_sets(data: np.ndarray, borders: np.ndarray, n: int = 5, lower: bool = True) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``n`` words.

    A text of fewer words has one shingle, its whole sequence; a text without words has none.
    """
    starts, _, words = word_spans(data, borders)
    hashes = word_hashes(data, starts, lower)
    grams = ngram_hashes(hashes, n)
    out = []
    for a, b in zip(words[:-1].tolist(), words[1:].tolist(), strict=True):
        if b - a >= n:
            found = np.sort(grams[a : b - n + 1])
            out.append(found[np.r_[True, found[1:] != found[:-1]]])
        elif b > a:
            out.append(mix(ngram_hashes(hashes[a:b], b - a) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
