"""A quality score learnt from preferences between documents (Bradley-Terry).

The probability that one document is preferred to another is the logistic function of the
difference of their strengths. A strength is a weighted sum of features of the text: the words
that tell good from bad labelled documents, and shares of some kinds of characters and words. The
weights minimise the logistic loss over pairs of a good and a bad document. Documents are then
judged by where their strength lies among those of the labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.llm.storage import stored
from strainline.llm.text import SPACES, flat, slices, word_hashes, word_spans
from strainline.llm.word_features import FEATURES as WORD_FEATURES
from strainline.llm.word_features import Rows, distinct_features, labelled_texts, minimised, places_among, summed, telling_features, word_features

PAIRS_EACH = 8
#: How finely Spark tells the ranks of the labelled documents' strengths apart.
RANKS = 100_000
RIDGE = 1e-4
#: Documents scoring at least this are kept.
THRESHOLD = 0.3

_UPPER, _LETTER, _DIGIT, _STOP, _MARK = (np.zeros(256, bool) for _ in range(5))
_UPPER[65:91] = True
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_DIGIT[48:58] = True
_STOP[[44, 46, 63]] = True  # comma, full stop, question mark
_MARK[33:127] = ~(_LETTER | _DIGIT | _STOP)[33:127]
SHARES = ("upper", "digits", "stops", "marks", "marked words", "shouted words", "repeated words", "old words", "word length", "long words", "short", "empty")


def text_features(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """One row per text: shares of characters and words of some kind, all between 0 and 1."""
    n = len(borders) - 1
    starts, ends, words = word_spans(data, borders)
    hashes, counts = word_hashes(data, starts), np.diff(words)
    doc = np.repeat(np.arange(n), counts)

    def per_text(mask: np.ndarray, edges: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(mask)]
        return sums[edges[1:]] - sums[edges[:-1]]

    filled = np.maximum(per_text(~SPACES[data], borders), 1)
    some = np.maximum(counts, 1)
    marks, upper = np.r_[0, np.cumsum(_MARK[data])], np.r_[0, np.cumsum(_UPPER[data])]
    length = ends - starts
    in_word = upper[ends] - upper[starts]
    again = np.r_[False, (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])]
    order = np.lexsort((hashes, doc))
    seen = np.r_[False, (hashes[order][1:] == hashes[order][:-1]) & (doc[order][1:] == doc[order][:-1])]
    old = np.zeros(len(hashes), bool)
    old[order] = seen
    shares = [
        per_text(_UPPER[data], borders) / filled,
        per_text(_DIGIT[data], borders) / filled,
        per_text(_STOP[data], borders) / filled,
        per_text(_MARK[data], borders) / filled,
        per_text(marks[ends] - marks[starts] > 0, words) / some,
        per_text((in_word > 1) & (2 * in_word > length), words) / some,
        per_text(again, words) / some,
        per_text(old, words) / some * np.minimum(1, some / 1000),
        np.minimum(filled / some, 20) / 20,
        per_text(length > 15, words) / some,
        1 / (1 + counts),
        (counts == 0).astype(float),
    ]
    return np.sqrt(np.stack(shares, 1))


def preferences(rows: Rows, label: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The loss of weights for which good rows should beat bad ones, the number of pairs and the gradient.

    Every row of either class meets ``PAIRS_EACH`` rows of the other, spread evenly.
    """
    good, bad = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
    n = PAIRS_EACH * max(len(good), len(bad))
    k = np.arange(n)
    winner, loser = good[k % len(good)], bad[(k + k // len(bad)) % len(bad)]
    strength = rows.times(weights)
    lead = strength[winner] - strength[loser]
    upset = 1 / (1 + np.exp(lead))
    pull = np.bincount(loser, upset, len(label)) - np.bincount(winner, upset, len(label))
    return np.r_[np.logaddexp(0, -lead).sum(), n, rows.back(pull)]


def quantile(values: DataFrame, n: int, share: float) -> float:
    """The quantile of the ``n`` numbers in the only column of ``values``, between two neighbours.

    Spark summarises them where they are; above ``RANKS`` numbers a rank may be off by n / ``RANKS``.
    """
    place = share * (n - 1)
    low = int(place)
    below, above = values.agg(F.percentile_approx(values.columns[0], [(low + 0.5) / n, (min(low + 1, n - 1) + 0.5) / n], RANKS)).first()[0]
    return below + (place - low) * (above - below)


def learnt(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights of the shares and of all word features, and the strength below which a text is bad.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are ignored). That limit
    is the quantile of the labelled documents' strengths at the share of bad ones. Without
    examples of both classes every text gets the same score. All labelled documents are used: they
    stay in blocks where Spark put them, and every step of the fit adds up the blocks' gradients.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = flat(batch.column(2))
            for a, b in slices(data, borders):
                part, inner = data[borders[a] : borders[b]], borders[a : b + 1] - borders[a]
                text, feature = distinct_features(*word_features(part, inner))
                edges = np.searchsorted(text, np.arange(b - a + 1)).astype(np.int32)
                words, shares = pa.ListArray.from_arrays(pa.array(edges), pa.array(feature.astype(np.int32))), text_features(part, inner)
                yield pa.RecordBatch.from_arrays([batch.column(1)[a:b], words, pa.array(list(shares), pa.list_(pa.float64()))], ["label", "features", "shares"])

    examples = stored(labelled_texts(docs, labels, "quality").mapInArrow(run, "label int, features array<int>, shares array<double>"), "quality")
    words, k = np.zeros(WORD_FEATURES), len(SHARES)
    some = [examples.filter(F.col("label") == c).limit(PAIRS_EACH).toArrow() for c in (0, 1)]
    if not all(x.num_rows for x in some):
        return np.zeros(k), words, -1.0
    known = telling_features(examples)

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every batch as one row of bytes, with only the word features that the model knows."""
        for batch in batches:
            if not batch.num_rows:
                continue
            # Rows of a block without one of the classes meet a few rows of that class from elsewhere.
            missing = [x for c, x in enumerate(some) if c not in batch.column(0).to_pylist()]
            rows = pa.concat_tables([pa.Table.from_batches([batch]), *(x.cast(batch.schema) for x in missing)]).combine_chunks()
            label, features, shares = (rows.column(c).combine_chunks() for c in range(3))
            counts, places = places_among(known, features)
            parts = np.array([batch.num_rows]), label.to_numpy(), counts, places, shares.flatten().to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]) for x in parts], ["own", "label", "counts", "places", "shares"])

    blocks = stored(examples.mapInArrow(blocks_of, "own binary, label binary, counts binary, places binary, shares binary"), "quality_blocks")

    def opened(block: list[bytes]) -> tuple[int, np.ndarray, Rows]:
        own, label, counts, places, shares = (np.frombuffer(x, t) for x, t in zip(block, (np.int64, np.int32, np.int32, np.int32, float), strict=True))
        n = len(label)
        row, column = np.r_[np.repeat(np.arange(n), k), np.repeat(np.arange(n), counts)], np.r_[np.tile(np.arange(k), n), places + k]
        return int(own[0]), label, Rows(row, column, np.r_[shares, np.ones(len(places))], (n, k + len(known)))

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        def part(block: list[bytes]) -> np.ndarray:
            _, label, rows = opened(block)
            return preferences(rows, label, weights)

        value, n, *gradient = summed(blocks, part)
        return float(value / n + RIDGE * (weights @ weights)), np.array(gradient) / n + 2 * RIDGE * weights

    weights = minimised(loss, k + len(known))
    words[known] = weights[k:]

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in zip(*batch.columns, strict=True):
                own, _, rows = opened([x.as_py() for x in block])
                yield pa.RecordBatch.from_arrays([pa.array(rows.times(weights)[:own])], ["strength"])

    n, good = examples.agg(F.count("*"), F.avg("label")).first()
    return weights[:k], words, quantile(blocks.mapInArrow(strengths, "strength double"), n, 1 - good)


def scored(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document of ``docs`` after learning from ``labels``.

    Returns ``doc_id, score``: between 0 and 1, and ``threshold`` for a document at the
    quantile that parts good from bad. Null and empty texts get a score too, and repeated rows one
    each. Without labelled documents of both classes all texts get the same score, which
    ``threshold`` accepts. Other columns are ignored. Only sums over the labelled documents reach
    Spark's driver.
    """
    shares, words, limit = learnt(docs, labels)
    known = np.flatnonzero(words).astype(np.int32)
    model = docs.sparkSession.sparkContext.broadcast((known, words[known]))
    at_limit = float(np.log(threshold / (1 - threshold)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = model.value
        weight = np.zeros(WORD_FEATURES)
        weight[known] = values
        wanted = weight != 0
        for batch in batches:
            data, borders = flat(batch.column(1))
            for a, b in slices(data, borders):
                part, inner = data[borders[a] : borders[b]], borders[a : b + 1] - borders[a]
                text, feature = distinct_features(*word_features(part, inner), wanted)
                strength = text_features(part, inner) @ shares + np.bincount(text, weight[feature], b - a)
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(1 / (1 + np.exp(limit - strength - at_limit)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
