"""Streaming merge of staged batches into the fact store.

Staged batches arrive whole, in ascending ``batch_id``. Each micro-batch is reduced and
checked exactly as the batch job does (one row per key, highest position winning;
series breaking the contract left out whole), and merged by key with ``batch_id`` as the
order key, so a later batch wins and a batch replayed after a restart rewrites the same
values. The batch report of each micro-batch is written to a folder named by the
micro-batch id, overwritten on a replay, so no report row is ever doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.operators import contract, merge
from strainline.schemas import STAGED_UPDATES
from strainline.sinks import store
from strainline.streaming.common import file_stream, run_batches

# Staged batches carry no delivery time; their order key is the batch id alone.
NO_TIME = "1970-01-01 00:00:00"


def staged_paths(work_dir: str) -> dict[str, str]:
    return {
        "facts": f"{work_dir}/facts",
        "report": f"{work_dir}/report",
        "checkpoint": f"{work_dir}/checkpoint",
    }


def merge_staged(spark: SparkSession, staged: DataFrame, store_path: str, batch_id: int) -> None:
    """Merge the loadable rows of the staged batches in ``staged`` into the store."""
    latest = merge.latest_per_key(
        contract.loadable_batch(staged).select(*merge.FACT_KEY, "metric_value", "batch_id"),
        ["batch_id"],
    )
    updates = latest.select(
        *merge.FACT_KEY,
        "metric_value",
        merge.stamp_literal(merge.utc_now()).alias("extracted_at_utc"),
        F.lit(NO_TIME).cast("timestamp").alias("src_ts"),
        F.col("batch_id").alias("src_id"),
        F.lit(0).cast("bigint").alias("src_pos"),
    )
    store.merge_into_store(spark, store_path, updates, batch_id, ordered=True)


def start_staged_merge(
    spark: SparkSession,
    staged_path: str,
    start_facts: DataFrame,
    work_dir: str,
    max_files: int | None = None,
    once: bool = True,
):
    paths = staged_paths(work_dir)
    store.init_store(start_facts, paths["facts"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            contract.batch_report(batch).write.mode("overwrite").parquet(
                f"{paths['report']}/micro_batch={batch_id}"
            )
            merge_staged(spark, batch, paths["facts"], batch_id)
        finally:
            batch.unpersist()

    stream = file_stream(spark, staged_path, STAGED_UPDATES, max_files)
    return run_batches(stream, apply, paths["checkpoint"], once=once)
