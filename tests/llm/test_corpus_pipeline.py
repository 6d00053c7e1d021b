"""The pipeline on small made-up documents whose ids are repeated or missing."""

from __future__ import annotations

import random
from urllib.parse import urlparse

import corpus_pipeline
import pyarrow.parquet as pq
from strainline.llm.storage import stored


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(5)
    words = ["river", "stone", "walks", "under", "green", "light", "and", "the", "of", "market", "seven", "boats", "carry", "salt", "home"]
    return [" ".join(rng.choice(words) for _ in range(60)) + "." for _ in range(n)]


def test_repeated_and_missing_ids_lose_no_text(spark, tmp_path):
    texts = made_up_texts(6)
    # 1 landed twice; 2 names two different texts; two rows have no id, one of them a copy of 3.
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (3, texts[3]), (None, texts[3]), (None, texts[4]), (4, texts[5])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        kept[name] = docs
    once = sorted([(1, texts[0]), (2, texts[1]), (2, texts[2]), (3, texts[3]), (-1, texts[4]), (4, texts[5])])
    found = {name: sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in kept[name].collect()) for name in ("quality", "near copies", "shared passages")}
    assert len(found["quality"]) == len(rows)
    assert found["near copies"] == once
    assert found["shared passages"] == once
    assert kept["packing"].count() == len(once)


def test_layout_around_a_cut_passage_stays(spark, tmp_path):
    passage, *own = made_up_texts(5)
    texts = [f"Title\n\n  First line.\n\t{passage}\n\n  Last  line {own[0]}\n", f"{passage}\r\n{own[1]}", f" {own[2]} \n {own[3]} "]
    rows = [(k, "en", text, len(text)) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, kept string, text string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").selectExpr("*", "doc_id as row_key")
    found = {r.doc_id: r for r in corpus_pipeline.without_shared_passages(spark, docs, str(tmp_path)).collect()}
    assert {k: r.text for k, r in found.items()} == {k: text.replace(passage, "") for k, text in enumerate(texts)}
    assert found[0].kept == "en" and found[0].n_chars == len(texts[0]) - len(passage)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_stored_tables_are_small(spark):
    files = stored(spark.range(1000).selectExpr("id", "uuid() AS text"), "small").inputFiles()
    groups = [pq.ParquetFile(urlparse(f).path).metadata.row_group(0) for f in files]
    assert {g.column(1).compression for g in groups} == {"ZSTD"}
