"""Periodic runs against a plain search over all lags."""

from __future__ import annotations

import random
import re

from strainline.llm.periodic import without_repetition


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every stretch that can't be extended, by comparing all words at every lag."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            first = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            length = i - first + q
            if i > first and length >= max(6, 4 * q):
                found.setdefault((first - q, length), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_texts() -> list[str | None]:
    """Random words of small alphabets, with loops put in."""
    random.seed(5)
    texts: list[str | None] = [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", "a  b\na b a b a b c", "ab " * 3000, "A a A a a a", "é é é é é é é"]
    for n in range(300):
        words = [random.choice("abcdefgh"[: random.randint(1, 8)]) for _ in range(random.randint(0, 60))]
        if n % 3 == 0:
            at, period = random.randint(0, len(words)), [random.choice("abcxyz") for _ in range(random.randint(1, 25))]
            words[at:at] = (period * 9)[: random.randint(0, 8 * len(period))]
        texts.append(random.choice([" ", "\n", " \t"]).join(words))
    return texts


def test_runs_and_text_agree_with_a_plain_search(spark):
    texts = made_up_texts()
    rows = [(n, text, "x") for n, text in enumerate(texts)]
    found = without_repetition(spark.createDataFrame(rows, "doc_id long, text string, kept string")).collect()
    assert len(found) == len(texts)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        expected = plain_runs(words)
        assert [tuple(r) for r in row.runs] == expected, texts[row.doc_id]
        gone = {i for s, n, q in expected for i in range(s + q, s + n)}
        assert row.kept == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert row.n_words == len(words)


def test_long_text_repeated_rows_and_empty_table(spark):
    random.seed(6)
    text = " ".join(str(random.randint(0, 50)) for _ in range(200_000)) + " p q r" * 100_000
    docs = spark.createDataFrame([(1, text), (1, text), (None, "b b b b b b")], "doc_id long, text string")
    found = {(r.doc_id, r.runs[-1].length, r.runs[-1].period) for r in without_repetition(docs).collect()}
    assert found == {(1, 300_000, 3), (None, 6, 1)}
    assert without_repetition(docs.limit(0)).collect() == []
