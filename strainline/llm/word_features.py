"""Words as features of linear text models: hashed, counted over labelled texts and selected.

A word of letters counts with its whole form and with its first 4, 5 and 6 bytes, so that inflected
forms speak for each other. A text has a feature or not; how often doesn't matter, and a long
text has no more than a few of those that a model knows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.llm.text import lower_sums, mix, word_hashes, word_spans

FEATURES = 1 << 20
PREFIXES = (4, 5, 6)
#: Features that a model learns weights for, at most.
MOST_FEATURES = 4096
#: So many standard errors must lie between a feature's shares in the two classes of texts. With
#: hundreds of thousands of features, smaller gaps come about by chance.
LEAST_GAP = 4.0

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def word_features(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for every word, -1 where it is too short, and the texts' borders.

    The first column is the whole word, from A to Z in lower case.
    """
    letters = np.where(_LETTER[data], data, np.uint8(32))
    starts, ends, words = word_spans(letters, borders)
    out = np.full((len(starts), 1 + len(PREFIXES)), -1, np.int32)
    out[:, 0] = word_hashes(letters, starts) % np.uint64(FEATURES)
    for k, size in enumerate(PREFIXES):
        long = np.flatnonzero(ends - starts >= size)
        out[long, k + 1] = mix(lower_sums(letters, starts[long], size) + np.uint64(size)) % np.uint64(FEATURES)
    return out, words


def distinct_features(features: np.ndarray, words: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature of every feature that a text has, once; with ``wanted``, of those alone."""
    text = np.repeat(np.arange(len(words) - 1), np.diff(words))
    keep = features >= 0
    if wanted is not None:
        keep &= wanted[features]
    rows, columns = np.nonzero(keep)
    pairs = np.unique(text[rows] * FEATURES + features[rows, columns])
    return pairs // FEATURES, pairs % FEATURES


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``doc_id``, ``label`` (0 or 1) and ``text`` of every labelled document, once each.

    Labels may be as many as the documents, so they are never sent to every machine.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).filter(F.col("label").isin(0, 1)).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(known.hint("merge"), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def telling_features(examples: DataFrame, most: int = MOST_FEATURES) -> np.ndarray:
    """The features whose share of texts differs most surely between the labels, ascending.

    ``examples`` has a ``label`` and the distinct ``features`` of each text. Texts are counted by
    Spark; ``most`` numbers reach its driver.
    """
    totals = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("ones")).first()
    ones, zeros = max(totals["ones"], 1), max(totals["n"] - totals["ones"], 1)
    counts = examples.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(F.count("*").alias("n"), F.sum("label").alias("ones"))
    share, one = F.col("n") / float(ones + zeros), 1 / ones + 1 / zeros
    # One text more or less in either class must not decide, hence the correction by ``one``.
    gap = F.abs(F.col("ones") / float(ones) - (F.col("n") - F.col("ones")) / float(zeros)) - one
    errors = F.when(share < 1, gap / F.sqrt(share * (1 - share) * one)).otherwise(0.0)
    best = counts.select("feature", errors.alias("errors")).filter(F.col("errors") >= LEAST_GAP).orderBy(F.desc("errors"), "feature").limit(most)
    return np.sort(np.array([r["feature"] for r in best.select("feature").collect()], np.int64))


def places_among(known: np.ndarray, lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Of every list of features how many are in ``known`` (ascending), and their places there."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    edges = np.r_[0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))].astype(np.int64)
    if not len(known):
        return np.zeros(len(lists), np.int32), np.zeros(0, np.int32)
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    hit = known[place] == values
    return np.diff(np.r_[0, np.cumsum(hit)][edges]).astype(np.int32), place[hit].astype(np.int32)


def summed(blocks: DataFrame, part: Callable[[list[bytes]], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over the rows of ``blocks``, whose columns are all binary.

    Every task adds up its own rows and sends one vector to Spark's driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [part([x.as_py() for x in row]) for batch in batches for row in zip(*batch.columns, strict=True)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(found, axis=0).tobytes()])], ["total"])

    totals = blocks.mapInArrow(run, "total binary").toArrow().column("total").to_pylist()
    return np.sum([np.frombuffer(x) for x in totals], axis=0)


class Rows:
    """A sparse matrix: one value for each of some (row, column) pairs."""

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, shape: tuple[int, int]) -> None:
        self.row, self.column, self.value, self.shape = row, column, value, shape

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column] * self.value, self.shape[0])

    def back(self, rows: np.ndarray) -> np.ndarray:
        """The transposed matrix times a number for each row."""
        return np.bincount(self.column, rows[self.row] * self.value, self.shape[1])


def minimised(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int, steps: int = 200, memory: int = 10) -> np.ndarray:
    """Weights of the least ``loss`` (value and gradient), by limited-memory BFGS from zero."""
    weights, past = np.zeros(size), []
    value, gradient = loss(weights)
    for _ in range(steps):
        direction, used = gradient.copy(), []
        for moved, turned in reversed(past):
            share = moved @ direction / (moved @ turned)
            direction -= share * turned
            used.append(share)
        if past:
            moved, turned = past[-1]
            direction *= moved @ turned / (turned @ turned)
        for (moved, turned), share in zip(past, reversed(used), strict=True):
            direction += (share - turned @ direction / (moved @ turned)) * moved
        slope, step = direction @ gradient, 1.0
        while step > 1e-10:
            trial = weights - step * direction
            new_value, new_gradient = loss(trial)
            if new_value <= value - 1e-4 * step * slope:
                break
            step /= 2
        else:
            break
        moved, turned = trial - weights, new_gradient - gradient
        if moved @ turned > 1e-12:
            past = [*past[-memory + 1 :], (moved, turned)]
        done = value - new_value < 1e-8 * max(1.0, abs(value))
        weights, value, gradient = trial, new_value, new_gradient
        if done:
            break
    return weights
