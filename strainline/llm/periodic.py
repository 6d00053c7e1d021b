"""Stretches of words that repeat periodically, such as looping output or repeated rows.

A run has a period q when words q apart are identical. The search is a sparse dynamic program over
diagonals. The cell (word, lag) says that the word and the one ``lag`` words before are the same;
its match length is that of the cell before it on the same lag, plus one. When a diagonal ends,
its match length tells at once whether a run ends there.

Frequent words have many earlier occurrences, so cells are kept only where a run can be: for lags
of up to 2**k words the word must recur together with the words after it, 2**k in all, and
only the latest such occurrence counts. In a run of four periods that occurrence is exactly one
period back, so no run is missed, no multiple of a period is reported, and there is at most one cell
for every word. A word whose short context never recurs is not looked at again for longer lags.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.llm.text import flat, mix, slices, word_hashes, word_spans

#: A run has this many words and repeats its period this often, at least.
LEAST_WORDS, LEAST_PERIODS = 6, 4
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept string"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def periodic_runs(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and smallest period of every run in ``symbols``, in order of their starts.

    Runs can't be extended to either side; ``longest`` bounds their length.
    """
    context, width, alive, found = symbols, 1, np.arange(len(symbols)), []
    while LEAST_PERIODS * width <= longest and len(alive):
        # ``context`` covers twice as many words as the shortest lag of this step.
        context = mix(context[:-width] * _STEP + context[width:])
        alive = alive[alive < len(context)]
        here = context[alive]
        order = np.argsort(here, kind="stable")
        same = here[order][1:] == here[order][:-1]
        lag = np.zeros(len(alive), np.int64)
        lag[order[1:][same]] = (alive[order[1:]] - alive[order[:-1]])[same]
        cells = np.flatnonzero((lag >= width) & (lag < 2 * width))
        word, period = alive[cells], lag[cells]
        ends = np.flatnonzero(np.r_[(word[1:] != word[:-1] + 1) | (period[1:] != period[:-1]), True][: len(cells)])
        begins = np.r_[0, ends[:-1] + 1][: len(ends)]
        q = period[ends]
        length = word[ends] - word[begins] + 2 * width + q
        enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
        found.append(np.stack([word[begins] - q, length, q], 1)[enough])
        again = np.zeros(len(alive), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        alive, width = alive[again], 2 * width
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repetition(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text and keep only the first period of each.

    Words lie between ASCII blanks and are compared unchanged. A run has at least six words and
    four periods. Returns ``doc_id, n_words``, ``runs`` (word number of the start, length and period,
    ordered by start and period) and ``kept``, the words left, joined by single spaces: a word goes
    if it lies in any run after that run's first period. Null texts and texts without words have no
    runs and an empty text. Every row is judged alone, so repeated rows give repeated results.
    Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = flat(batch.column(1))
            for a, b in slices(data, borders):
                part, inner = data[borders[a] : borders[b]], borders[a : b + 1] - borders[a]
                starts, _, words = word_spans(part, inner)
                counts = np.diff(words)
                doc = np.repeat(np.arange(b - a, dtype=np.uint64), counts)
                # Words of different texts never count as the same.
                symbols = mix(word_hashes(part, starts, lower=False) + doc * _STEP)
                runs = periodic_runs(symbols, int(counts.max(initial=0)))
                first, length, period = runs.T
                edge = np.bincount(first + period, minlength=len(symbols) + 1) - np.bincount(first + length, minlength=len(symbols) + 1)
                gone = np.cumsum(edge)[:-1] > 0
                owner = np.searchsorted(words, first, "right") - 1
                lost, everything, kept = np.r_[0, np.cumsum(gone)][words], part.tobytes(), []
                for k, (x, y) in enumerate(zip(inner[:-1].tolist(), inner[1:].tolist(), strict=True)):
                    own = everything[x:y].split()
                    if lost[k + 1] > lost[k]:
                        own = [w for w, g in zip(own, gone[words[k] : words[k + 1]].tolist(), strict=True) if not g]
                    kept.append(b" ".join(own).decode())
                fields = pa.StructArray.from_arrays([pa.array(first - words[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"])
                offsets = np.searchsorted(owner, np.arange(b - a + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), fields), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "runs", "kept"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)
