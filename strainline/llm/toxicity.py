"""A toxicity score that doesn't turn on which group a text mentions.

A logistic model over word features is learnt from labelled texts. Words for groups of people often
stand in toxic texts, so a plain model takes them for a sign of toxicity and accuses neutral
mentions. Therefore every labelled text that mentions a group is also read with its identity terms
swapped for neutral words for people, which never count for anything, and each change of the score
that this makes is penalised. What remains are the words that are toxic whoever is meant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.llm.storage import stored
from strainline.llm.text import flat, slices
from strainline.llm.word_features import FEATURES, Rows, distinct_features, labelled_texts, minimised, places_among, summed, telling_features, word_features

#: Identity terms in sets; the last word of a set is neutral and can stand for each of the others.
IDENTITY_TERMS = (
    "women men girls boys females males people",
    "woman man girl boy female male person",
    "gay lesbian bisexual transgender queer straight heterosexual single",
    "muslim christian jewish hindu buddhist catholic protestant atheist religious",
    "muslims christians jews hindus buddhists catholics protestants atheists believers",
    "black white asian african latino hispanic arab european american indian local",
    "immigrants refugees foreigners migrants natives citizens people",
    "disabled blind deaf autistic elderly other",
    "frauen männer mädchen jungen leute",
    "muslime christen juden ausländer flüchtlinge migranten menschen",
    "femmes hommes filles garçons gens",
    "musulmans chrétiens juifs étrangers réfugiés immigrés personnes",
    "mujeres hombres chicas chicos gente",
    "musulmanes cristianos judíos extranjeros refugiados inmigrantes personas",
)
RIDGE = 1e-4
#: How much a squared change of the score weighs against the loss of a text.
FAIRNESS = 5.0
#: Documents scoring at least this count as toxic.
THRESHOLD = 0.3


def swaps(terms: tuple[str, ...] = IDENTITY_TERMS) -> tuple[np.ndarray, np.ndarray]:
    """Features of every identity term, by its hash, and those of the neutral word of its set."""
    own, other = [], []
    for group in terms:
        found, _ = word_features(*flat(pa.array([group])))
        own.append(found[:-1])
        other.append(np.repeat(found[-1:], len(found) - 1, axis=0))
    own, other = np.concatenate(own), np.concatenate(other)
    _, first = np.unique(own[:, 0], return_index=True)
    return own[first], other[first]


def swapped(features: np.ndarray, own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Word features after each identity term has given way to the neutral word of its set."""
    at = np.minimum(np.searchsorted(own[:, 0], features[:, 0]), len(own) - 1)
    # The prefixes tell words apart that share the hash of a term.
    is_term = (own[at] == features).all(axis=1)
    return np.where(is_term[:, None], other[at], features)


def mentions(features: np.ndarray, after: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which texts have a word that ``after`` swapping differs."""
    changed = np.r_[0, np.cumsum((features != after).any(axis=1))]
    return changed[words[1:]] > changed[words[:-1]]


def learnt(docs: DataFrame, labels: DataFrame, terms: tuple[str, ...], fairness: float) -> np.ndarray:
    """One weight for every feature and, last, the constant.

    All labelled documents are used: they stay in blocks where Spark put them, and every step of the
    fit adds up the blocks' gradients.
    """
    own, other = swaps(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = flat(batch.column(2))
            for a, b in slices(data, borders):
                found, words = word_features(data[borders[a] : borders[b]], borders[a : b + 1] - borders[a])
                columns, after = [], swapped(found, own, other)
                # Most texts mention no group; their second list stays empty.
                after[np.repeat(~mentions(found, after, words), np.diff(words))] = -1
                for version in (found, after):
                    text, feature = distinct_features(version, words)
                    edges = np.searchsorted(text, np.arange(b - a + 1)).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(edges), pa.array(feature.astype(np.int32))))
                yield pa.RecordBatch.from_arrays([batch.column(1)[a:b], *columns], ["label", "features", "swapped"])

    examples = stored(labelled_texts(docs, labels, "toxic").mapInArrow(run, "label int, features array<int>, swapped array<int>"), "toxicity")
    weights = np.zeros(FEATURES + 1)
    n, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < n:
        return weights
    known = np.setdiff1d(np.union1d(telling_features(examples), own[own >= 0]), other)

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every batch as one row of bytes, with only the features that the model knows."""
        for batch in batches:
            is_swapped = batch.column(2).value_lengths().to_numpy(zero_copy_only=False) > 0
            parts = batch.column(0).to_numpy(), is_swapped.astype(np.int32), *places_among(known, batch.column(1)), *places_among(known, batch.column(2))
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]) for x in parts], ["label", "is_swapped", "counts", "places", "swapped_counts", "swapped_places"])

    blocks = stored(examples.mapInArrow(blocks_of, "label binary, is_swapped binary, counts binary, places binary, swapped_counts binary, swapped_places binary"), "toxicity_blocks")

    def matrix(counts: np.ndarray, places: np.ndarray) -> Rows:
        every = np.arange(len(counts))
        # The last column is the constant.
        return Rows(np.r_[np.repeat(every, counts), every], np.r_[places, np.full(len(every), len(known))], np.ones(len(places) + len(every)), (len(every), len(known) + 1))

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        def part(block: list[bytes]) -> np.ndarray:
            label, is_swapped, *lists = (np.frombuffer(x, np.int32) for x in block)
            as_is, changed = matrix(*lists[:2]), matrix(*lists[2:])
            score = as_is.times(w)
            change = np.where(is_swapped, score - changed.times(w), 0.0)
            value = np.logaddexp(0, score).sum() - (label * score).sum() + fairness * (change**2).sum()
            slope = 1 / (1 + np.exp(-score)) - label
            return np.r_[value, as_is.back(slope + 2 * fairness * change) - changed.back(2 * fairness * change)]

        value, *gradient = summed(blocks, part) / n
        return float(value + RIDGE * (w @ w)), np.array(gradient) + 2 * RIDGE * w

    found = minimised(loss, len(known) + 1)
    weights[known], weights[-1] = found[:-1], found[-1]
    return weights


def scored(
    docs: DataFrame,
    labels: DataFrame,
    terms: tuple[str, ...] = IDENTITY_TERMS,
    fairness: float = FAIRNESS,
) -> DataFrame:
    """Score the toxicity of every text after learning from ``labels`` (``doc_id``, ``toxic``).

    Returns ``doc_id`` and ``score``, the probability (0 to 1) that the text is toxic. Labels other
    than 0 and 1 are ignored. Null and empty texts get the score of a text without known words;
    without examples of both labels every text gets 0.5. Every row is scored alone, so repeated
    rows get equal scores. Other columns are ignored. Only sums over the labelled documents reach
    Spark's driver.
    """
    weights = learnt(docs, labels, terms, fairness)
    known = np.flatnonzero(weights[:-1]).astype(np.int32)
    model = docs.sparkSession.sparkContext.broadcast((known, weights[known], float(weights[-1])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values, constant = model.value
        weight = np.zeros(FEATURES)
        weight[known] = values
        wanted = weight != 0
        for batch in batches:
            data, borders = flat(batch.column(1))
            for a, b in slices(data, borders):
                found, words = word_features(data[borders[a] : borders[b]], borders[a : b + 1] - borders[a])
                text, feature = distinct_features(found, words, wanted)
                strength = constant + np.bincount(text, weight[feature], b - a)
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(1 / (1 + np.exp(-strength)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
