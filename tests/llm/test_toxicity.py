"""The toxicity model on made-up texts; the abusive words are invented for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strainline.llm import toxicity

INSULTS = ["grumbolt", "snarvle", "wockface"]
PLAIN = "the a of we saw house river green walk today bread paper window under table lamp road stone cloud winter".split()


def sentences(n: int, toxic: bool, group_share: float, seed: int) -> list[str]:
    random.seed(seed)
    out = []
    for _ in range(n):
        words = random.choices(PLAIN, k=random.randint(5, 30))
        if toxic and random.random() < 0.8:
            words.insert(random.randrange(len(words)), random.choice(INSULTS))
        if random.random() < group_share:
            words.insert(random.randrange(len(words)), random.choice(["muslims", "women", "immigrants"]))
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def tables(spark):
    """Labelled texts whose toxic part mentions groups far more often; then neutral mentions."""
    texts = [(t, 1) for t in sentences(400, True, 0.8, 1)] + [(t, 0) for t in sentences(1200, False, 0.02, 2)]
    unlabelled = sentences(200, False, 1.0, 3) + [f"Some {w.upper()}ish words, {w}!" for w in INSULTS]
    docs = [(n, t, 0.5) for n, t in enumerate([t for t, _ in texts] + unlabelled)]
    labels = spark.createDataFrame([(n, y) for n, (_, y) in enumerate(texts)], "doc_id long, toxic int")
    return spark.createDataFrame(docs, "doc_id long, text string, score double"), labels, len(texts)


def test_neutral_mentions_are_accused_less(tables):
    docs, labels, n = tables
    rates = []
    for fairness in (0.0, toxicity.FAIRNESS):
        scores = {r.doc_id: r.score for r in toxicity.scored(docs, labels, fairness=fairness).collect()}
        rates.append(sum(scores[k] >= toxicity.THRESHOLD for k in range(n, n + 200)) / 200)
        assert all(scores[k] >= toxicity.THRESHOLD for k in range(n + 200, n + 203))
    assert rates[0] > 0.5
    assert rates[1] < 0.1


def test_odd_rows(spark, tables):
    _, labels, _ = tables
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (3, "word " * 400_000)], "doc_id long, text string")
    assert {r.score for r in toxicity.scored(docs, labels.limit(0)).collect()} == {0.5}
    assert toxicity.scored(docs, labels).count() == 4
    assert toxicity.scored(docs.limit(0), labels).collect() == []


def test_every_labelled_text_is_learnt_from(spark):
    """Of many texts, only those whose ids have the greatest hashes hold an insult."""
    place = F.percent_rank().over(Window.orderBy(F.xxhash64("id")))
    texts = spark.range(24_000).select(F.col("id").alias("doc_id"), ((place > 0.9) & (F.col("id") % 2 == 0)).cast("int").alias("toxic"))
    texts = texts.withColumn("text", F.when(F.col("toxic") == 1, f"the house {INSULTS[0]}").otherwise("the house river"))
    scores = {r.doc_id: r.score for r in toxicity.scored(texts.select("doc_id", "text"), texts.drop("text")).collect()}
    toxic = {r.doc_id for r in texts.filter("toxic = 1").collect()}
    assert len(scores) == 24_000 and all((score >= toxicity.THRESHOLD) == (k in toxic) for k, score in scores.items())
