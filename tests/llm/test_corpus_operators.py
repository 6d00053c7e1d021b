"""The corpus operators against plain Python on small made-up texts, odd rows included."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strainline.llm import bpe, byte_repeats, fingerprints, jaccard, licenses, packing, quality, repeats, vectors, word_repeats
from strainline.llm.components import smallest_reachable

# Clashing names of columns that the operators use themselves.
EXTRA = "doc_id long, text string, id string, key int, block string, n long, lang string"


def make_texts() -> dict[int, str | None]:
    """Made-up words: unique texts, copies, near copies, a shared passage and odd texts."""
    rng = random.Random(3)
    words = [a + b for a in ("ta", "re", "mi", "no", "é", "Su") for b in ("n", "lo", "va", "x.", "ry")]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = some(45), some(80).split(" ")
    texts: dict[int, str | None] = {k: some(60) for k in range(10)}
    texts |= {20: texts[3], 21: texts[3], 22: f"{some(9)}\n{passage} {some(9)}", 23: f"{some(4)} {passage}\t{some(30)}"}
    texts |= {30: " ".join(base), 31: " ".join([*base[:-2], "other", "end"]), 32: " ".join(["Start", *base[1:]])}
    texts |= {40: None, 41: "", 42: " \n ", 43: "one", 44: "ha " * 120, 45: "x" * 3000, 46: "naïve 日本語 ß I'm 12 <|endoftext|> ok", 47: some(4000)}
    return texts


TEXTS = make_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "a", k, "b", 1, None) for k, t in TEXTS.items()], EXTRA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], EXTRA)


def by_id(df) -> dict:
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r for r in rows}


def test_bytes_of_earlier_documents_go(docs, no_docs):
    found, first = by_id(byte_repeats.without_later_copies(docs)), {}
    for k in sorted(TEXTS):
        data = (TEXTS[k] or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], k) < k:
                gone[i : i + 50] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert tuple(found[k])[1:] == (len(data), int(gone.sum()), spans, kept), k
    assert byte_repeats.without_later_copies(no_docs).count() == 0


def test_all_copies_of_long_passages_go(docs, no_docs):
    found, words = by_id(word_repeats.without_repeats(docs)), {k: (t or "").encode().split() for k, t in TEXTS.items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    for k, own in words.items():
        gone = {j for i in range(len(own) - 34) if seen[tuple(own[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = b" ".join(w for j, w in enumerate(own) if j not in gone).decode()
        assert tuple(found[k])[1:] == (len(own), len(gone), kept), k
    assert found[44].n_removed == 120
    assert word_repeats.without_repeats(no_docs).count() == 0


def test_windows_of_common_anchors_meet_one_by_one(docs, spark, monkeypatch):
    """A passage between words that differ in every document, and all texts, give the same results."""
    passage = " ".join(f"shared{k}" for k in range(40))
    edges = spark.createDataFrame([(100 + k, " ".join([*[f"a{k}x{i}" for i in range(40)], passage, *[f"b{k}x{i}" for i in range(40)]])) for k in range(60)], "doc_id long, text string")
    every, judged = docs.select("doc_id", "text").union(edges), spark.sparkContext.accumulator(0)
    for module, find in ((byte_repeats, byte_repeats.without_later_copies), (word_repeats, word_repeats.without_repeats)):
        expected = by_id(find(every))
        found = repeats.windows_found

        def watched(docs, kind, judge, *rest, found=found, **more):
            def most(pieces):
                judged.add(int(np.unique(pieces.column("key").to_numpy(), return_counts=True)[1].max() > 40))
                return judge(pieces)

            return found(docs, kind, most, *rest, **more)

        with monkeypatch.context() as patch:
            patch.setattr(repeats, "MOST_TOGETHER", 20)
            patch.setattr(module, "windows_found", watched)
            assert by_id(find(every)) == expected
    assert judged.value == 0


def test_segments_travel_compressed():
    rng = random.Random(5)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=10)).encode() for _ in range(4000)] + [b""]
    part = np.arange(len(texts), dtype=np.int32) % 3
    keys = np.array([rng.getrandbits(40) for _ in texts])
    rows = repeats.grouped(part, [keys, np.array([len(x) for x in texts])], ["part", "key", "size"])
    packed = repeats.packed_texts(part, texts)
    order = np.argsort(part, kind="stable")
    assert repeats.joined_bytes(rows.column("key"), np.int64).tolist() == keys[order].tolist()
    assert repeats.unpacked_texts(packed, rows.column("size")).to_pylist() == [texts[k] for k in order]
    assert packed.nbytes < 0.5 * sum(map(len, texts))
    assert len(repeats.packed_texts(part[:0], [])) == 0


def test_encoding_agrees_with_the_library(docs, no_docs):
    from tokenizers import Tokenizer

    path = bpe.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for k, row in by_id(bpe.encoded(docs, path)).items():
        ids = library.encode(TEXTS[k] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encoded(no_docs, path).count() == 0


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """A lower bound: pieces over half the capacity need a sequence each, and the rest must fit."""
    bounds = []
    for small in range(capacity // 2 + 1):
        alone = sum(n > capacity - small for n in lengths)
        large = [n for n in lengths if capacity / 2 < n <= capacity - small]
        rest = sum(n for n in lengths if small <= n <= capacity / 2) - (len(large) * capacity - sum(large))
        bounds.append(alone + len(large) + max(0, math.ceil(rest / capacity)))
    return max(bounds)


def test_pieces_hold_all_ids_and_sequences_have_no_gaps(docs, no_docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(bpe.tokenizer_file("byte_bpe_50k.json"))
    rows = packing.packed_documents(docs, capacity=256).collect()
    for k, text in TEXTS.items():
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.length for r in own[1:]] == [256] * (len(own) - 1)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= fewest_sequences([r.length for r in rows], 256) + 1
    assert packing.packed_documents(no_docs).count() == 0


def test_millions_of_blanks_are_packed(spark):
    """Two texts that the faster encoder can't split, one of them with a special token."""
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {1: "a" + " " * 2_000_000 + "b", 2: "\n" * 1_500_000 + "<|endoftext|> end"}
    rows = packing.token_pieces(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    for k, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*whole.encode(text, add_special_tokens=False).ids, 2]


def test_fullest_combination():
    rng = np.random.default_rng(1)
    for _ in range(50):
        left = rng.integers(0, 3, 13) * (np.arange(13) > 0)
        best, sums = int(rng.integers(1, 30)), {0}
        for length, n in enumerate(left):
            for _ in range(n):
                sums |= {s + length for s in sums}
        chosen = packing.fullest(np.r_[left, np.zeros(30, int)], best)
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= best)
        assert all(n <= left[k] for k, n in chosen.items())


def test_near_documents_are_grouped(docs, no_docs):
    sets = {}
    for k, text in TEXTS.items():
        w = (text or "").encode().lower().split()
        sets[k] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[b] = min(root[a], root[b])
    found = by_id(jaccard.near_documents(docs))
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {k: (len(sets[k]), root[k]) for k in sets}
    assert root[21] == 3 and root[32] == 30
    assert jaccard.near_documents(no_docs).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 16))
    rows = [(k, (centres[k % 6] + 0.05 * rng.standard_normal(16)).tolist()) for k in range(60)]
    rows += [(60, rows[0][1]), (61, None), (62, [0.0] * 16), (63, [math.nan] * 16), (64, [None] * 16), (65, []), (66, [1.0])]
    unit = np.array([x for _, x in rows[:61]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    found = by_id(vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")))
    assert [found[k].n_links for k in range(67)] == [*(close.sum(1) - 1).tolist(), *[0] * 6]
    assert found[60].component_id == 0 and all(found[k].component_id == k for k in range(61, 67))


def test_components(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 90), (90, 100), (95, 100), (7, 7)]
    found = {r.id: r.component_id for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {90: 90, 95: 90, 100: 90}


def test_quality_on_unseen_documents(spark):
    rng = random.Random(1)
    rows = []
    for k in range(300):
        words = [rng.choice(["river", "stone", "and", "the", "light", "walks"]) for _ in range(rng.randint(20, 60))]
        bad = k % 4 == 0
        rows.append((k, " ".join(w.upper() + "!!" if bad else w for w in words), int(not bad)))
    rows += [(900, None, 1), (901, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = by_id(quality.scored(table.drop("quality"), table.filter("doc_id % 2 = 0").drop("text")))
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores.values())
    odd = [(q, scores[k].score >= quality.THRESHOLD) for k, _, q in rows if k % 2 and k < 900]
    assert sum(q == kept for q, kept in odd) >= 0.95 * len(odd)


def test_quality_without_labels_or_documents(spark, docs, no_docs):
    labels = spark.createDataFrame([(k, 1) for k in TEXTS], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):  # one class alone, and none
        scores = [r.score for r in quality.scored(docs, some).collect()]
        assert len(scores) == len(TEXTS) and len(set(scores)) == 1 and scores[0] >= quality.THRESHOLD
    assert quality.scored(no_docs, labels).collect() == []


def test_quality_learns_words(spark):
    """Good and bad texts, made up of the same kind of words, differ in a few words alone."""
    rng = random.Random(2)
    plain = [f"w{''.join(rng.choices('aeioulnrst', k=5))}" for _ in range(200)]
    rows = []
    for k in range(600):
        words = [*rng.choices(plain, k=30), *rng.choices(["zork", "blimp"] if k % 4 == 0 else ["river", "stone"], k=2)]
        rng.shuffle(words)
        rows.append((k, " ".join(words), int(k % 4 > 0), "x"))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, score string")
    scores = by_id(quality.scored(table, table.filter("doc_id % 3 > 0").select("doc_id", "quality")))
    assert sum(q == (scores[k].score >= quality.THRESHOLD) for k, _, q, _ in rows if k % 3 == 0) >= 190


def test_quality_learns_from_every_labelled_document(spark):
    """Of many made-up texts, only those whose ids have the greatest hashes hold the words that tell."""
    texts = spark.range(24_000).select(F.col("id").alias("doc_id"), (F.col("id") % 4 > 0).cast("int").alias("quality"), F.percent_rank().over(Window.orderBy(F.xxhash64("id"))).alias("place"))
    word = F.when(F.col("place") < 0.9, "river").when(F.col("quality") == 1, "stone").otherwise("zork")
    texts = texts.select("doc_id", "quality", F.concat(F.lit("the green walk "), word).alias("text"))
    new = spark.createDataFrame([(-1, "the green walk zork"), (-2, "the green walk stone")], "doc_id long, text string")
    scores = by_id(quality.scored(texts.select("doc_id", "text").union(new), texts.drop("text")))
    assert scores[-1].score < quality.THRESHOLD <= scores[-2].score
    assert scores[-1].score < 0.5 * scores[-2].score


def test_quantile_of_numbers(spark):
    numbers = [float((7 * k) % 101) ** 2 for k in range(101)]
    values = spark.createDataFrame([(x,) for x in numbers], "x double").repartition(5)
    for share in (0.0, 0.137, 0.5, 1.0):
        assert quality.quantile(values, len(numbers), share) == pytest.approx(np.quantile(numbers, share))


def test_fingerprints(docs, no_docs):
    found, order = by_id(fingerprints.compared_with_next(docs)), sorted(TEXTS, reverse=True)
    for k, after in zip(order, [*order[1:], order[0]], strict=True):
        own, other = TEXTS[k] or "", TEXTS[after] or ""
        edited = own[: len(own) - len(own) // 3] + other[: len(own) // 3]
        assert (found[k].n_chars, found[k].edited) == (len(own), edited)
        assert 0 <= found[k].near_next <= 1
    assert found[3].fingerprint == found[20].fingerprint == by_id(fingerprints.fingerprinted(docs))[21].fingerprint
    assert found[21].near_next == 1
    assert found[47].near_edited == pytest.approx(2 / 3, abs=0.05)  # the next document is short
    assert fingerprints.compared_with_next(no_docs).count() == 0


def test_license_notices(spark, no_docs):
    rows = [(1, "Some words. Released under the MIT License."), (2, "licensed under cc by-nc 4.0\nand more"), (3, None), (4, "the License, Version 2"), (5, "")]
    found = licenses.notices_found(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.license, r.first_word) for r in found.collect()} == {(1, "MIT", 2), (2, "CC-BY-NC-4.0", 0)}
    assert licenses.notices_found(no_docs).count() == 0


def test_edited_license_texts(spark):
    """Long templates with every 40th word changed, between other words, are found as what they are."""
    known = [*licenses.HEADERS, *licenses.full_texts()]
    around = " ".join(f"w{k}" for k in range(30))
    edited = [" ".join("changed" if k % 40 == 39 else w for k, w in enumerate(text.split())) for _, text in known]
    rows = [(k, f"{around} {text} {around}") for k, text in enumerate(edited)]
    # The same id twice: neither half has enough of the text.
    halves = dict(known)["MIT"].split()
    rows += [(900, " ".join(halves[:80])), (900, " ".join(halves[80:]))]
    found = licenses.notices_found(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(k, name) for k, (name, _) in enumerate(known)]
