"""The distributed context tree against a plain one, and the base score against plain counts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strainline.llm import language_model
from strainline.llm.language_model import DEPTH, LEAST_SEEN

SCHEMA = "doc_id long, text string, score string"


def lowered(text: str | None) -> bytes:
    return bytes(x + 32 if 65 <= x <= 90 else x for x in (text or "").encode())


def estimate(zeros: int, ones: int) -> float:
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)


class PlainTree:
    """Every context in dictionaries, weighed by recursion."""

    def __init__(self, texts: list[bytes]) -> None:
        self.counts: dict = defaultdict(lambda: [0, 0])
        seen, self.children, self.weights = Counter(), defaultdict(set), {}
        for text in texts:
            padded = b"\xff" * DEPTH + text + b"\xff"
            for i in range(DEPTH, len(padded)):
                for d in range(DEPTH + 1):
                    context = padded[i - d : i]
                    seen[context] += 1
                    for bit in range(8):
                        self.counts[context, (1 << bit) | (padded[i] >> (8 - bit))][padded[i] >> (7 - bit) & 1] += 1
        self.counts = {k: n for k, n in self.counts.items() if seen[k[0]] >= LEAST_SEEN}
        for context, node in self.counts:
            if context:
                self.children[context[1:], node].add((context, node))
        for node in [k for k in self.counts if not k[0]]:
            self.weigh(node)

    def weigh(self, node: tuple) -> float:
        zeros, ones = self.counts[node]
        own, below = estimate(zeros, ones), sorted(self.children[node])
        rest = [n - sum(self.counts[k][x] for k in below) for x, n in enumerate((zeros, ones))]
        deeper = sum(self.weigh(k) for k in below) + estimate(*rest)
        tree = float(np.logaddexp(own, deeper)) - math.log(2)
        self.weights[node] = math.exp(own - math.log(2) - tree)
        return tree

    def score(self, text: bytes) -> float:
        padded, total = b"\xff" * DEPTH + text + b"\xff", 0.0
        for i in range(DEPTH, len(padded)):
            for bit in range(8):
                mixed, left, last = 0.0, 1.0, 0.5
                for d in range(DEPTH + 1):
                    node = padded[i - d : i], (1 << bit) | (padded[i] >> (8 - bit))
                    if node not in self.counts:
                        break
                    zeros, ones = self.counts[node]
                    last, weight = (ones + 0.5) / (zeros + ones + 1), self.weights[node]
                    mixed, left = mixed + left * weight * last, left * (1 - weight)
                one = mixed + left * last
                total += math.log10(one if padded[i] >> (7 - bit) & 1 else 1 - one)
        return total


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts of few words, and odd ones."""
    rng = random.Random(4)
    words = ["the", "The", "cat", "hat", "bat,", "and", "sat", "hät", "on", "1", "mat.", "zebra"]
    out = [" ".join(rng.choices(words, range(12, 0, -1), k=rng.randint(1, 40))) for _ in range(120)]
    return [*out, None, "", " ", "\n\tnever seen: qqqq", "日本", out[0]]


def test_scores_agree_with_plain_models(spark, texts):
    rows = [(k // 2, t, "x") for k, t in enumerate(texts)]  # two rows for each id
    learnt = [t for k, t in enumerate(texts) if k // 2 % 5 != 1]
    tree, counts = PlainTree([lowered(t) for t in learnt]), Counter()
    for t in learnt:
        counts.update([*lowered(t).split(), None])
    n = sum(counts.values())
    expected = []
    for doc_id, text, _ in rows:
        own = [*lowered(text).split(), None]
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in own)
        expected.append((doc_id, len(own), sum(w in counts for w in own), n, base, tree.score(lowered(text))))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = [tuple(r) for r in language_model.scored(docs, F.col("doc_id") % 5 != 1).collect()]
    for a, b in zip(sorted(found), sorted(expected), strict=True):
        assert a == pytest.approx(b, rel=3e-5)


def test_without_texts_or_anything_to_learn_from(spark, texts):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA)
    assert language_model.scored(docs.limit(0)).collect() == []
    for r in language_model.scored(docs, False).collect():
        assert r.score == pytest.approx(-8 * math.log10(2) * (len((texts[r.doc_id] or "").encode()) + 1), rel=3e-5)
        assert (r.n_known, r.train_tokens) == (0, 0)


def test_long_text_and_many_blocks(spark, monkeypatch):
    # Small limits for what is planned here; the tasks keep theirs.
    monkeypatch.setattr(language_model, "MERGED_AT_ONCE", 2)
    monkeypatch.setattr(language_model, "BLOCK", 500_000)
    docs = spark.createDataFrame([(1, "many words " * 300_000), (2, "many words"), (3, "sdrow ynam")], "doc_id long, text string").repartition(8)
    found = {r.doc_id: r for r in language_model.scored(docs).collect()}
    assert found[1].n_tokens == 600_001
    assert found[1].score > -5000
    assert found[2].score > found[3].score
