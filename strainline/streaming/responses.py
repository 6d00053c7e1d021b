"""Streaming ingest of fetch responses as they are recorded.

Responses arrive in request order. A (run, series) is decided by its first status-200
attempt within the attempt limit, or by reaching the limit; its attempts may arrive in
different micro-batches. Every micro-batch therefore:

1. takes its own attempts and those that the micro-batch before left undecided, of catalog series
   that no earlier micro-batch decided; bodies of decided pairs are never read again;
2. for the pairs now decided, parses and checks the decisive body exactly as the batch
   ingest does, writes their report rows to the micro-batch's report folder and merges
   the readings of ok series into the store;
3. leaves the attempts of the other pairs to the next micro-batch.

All three go to folders named by the micro-batch id, which a replay overwrites.

The merge's order key is the run's first request time, then the run id, so a later run
wins per key even when an earlier run's slow series is decided after it. Values written
are those of the batch ingest; the stamp is the run's first request time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strainline.operators import cleaning
from strainline.plans import fetching
from strainline.presets import MAX_ATTEMPTS
from strainline.schemas import API_RESPONSES, INGEST_REPORT
from strainline.session import new_work_dir
from strainline.sinks import store
from strainline.streaming.common import MICRO_BATCH, file_stream, init_parts, read_parts, run_batches, write_part

PAIR = fetching.PAIR
#: First requests of each run in a micro-batch.
REQUESTS = StructType([API_RESPONSES["run_id"], API_RESPONSES["requested_at"]])


def response_paths(work_dir: str) -> dict[str, str]:
    return {
        "facts": f"{work_dir}/facts",
        "open": f"{work_dir}/open",
        "requests": f"{work_dir}/requests",
        "report": f"{work_dir}/report",
        "checkpoint": f"{work_dir}/checkpoint",
    }


def decided_pairs(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """The (run, series) pairs whose outcome is settled by the attempts seen so far."""
    ok = (F.col("status_code") == 200) & (F.col("attempt") <= max_attempts)
    return (
        attempts.groupBy(*PAIR)
        .agg(F.bool_or(ok).alias("has_ok"), F.max("attempt").alias("last_attempt"))
        .filter(F.col("has_ok") | (F.col("last_attempt") >= max_attempts))
        .select(*PAIR)
    )


def ingest_responses(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    catalog: DataFrame,
    paths: dict[str, str],
    max_attempts: int = MAX_ATTEMPTS,
) -> None:
    """Apply one micro-batch of responses (see the module notes)."""
    write_part(batch.groupBy("run_id").agg(F.min("requested_at").alias("requested_at")), paths["requests"], batch_id)
    requests = read_parts(spark, paths["requests"], REQUESTS, batch_id)
    earlier = read_parts(spark, paths["report"], INGEST_REPORT, batch_id - 1)
    left = spark.read.schema(API_RESPONSES).parquet(f"{paths['open']}/{MICRO_BATCH}={batch_id - 1}")
    new = cleaning.restrict_to_catalog(batch, catalog).join(earlier.select(*PAIR), PAIR, "left_anti")
    attempts = left.unionByName(new).persist()
    try:
        settled = decided_pairs(attempts, max_attempts)
        write_part(attempts.join(settled, PAIR, "left_anti").select(*API_RESPONSES.names), paths["open"], batch_id)
        settled_attempts = attempts.join(settled, PAIR, "left_semi")
        runs = requests.join(settled.select("run_id").distinct(), "run_id", "left_semi")
        report, writes = fetching.fact_writes(
            spark, settled_attempts, catalog, max_attempts, runs, land=new_work_dir(spark, "decided_responses")
        )
        write_part(report.select(*fetching.REPORT_COLUMNS), paths["report"], batch_id)
        updates = fetching.latest_run_per_key(writes).select(
            "metric_id",
            "observation_date",
            "metric_value",
            F.col("stamp").alias("extracted_at_utc"),
            F.col("first_request").alias("src_ts"),
            F.col("run_id").alias("src_id"),
            F.lit(0).cast("bigint").alias("src_pos"),
        )
        store.merge_into_store(spark, paths["facts"], updates, batch_id, ordered=True)
    finally:
        attempts.unpersist()


def start_response_ingest(
    spark: SparkSession,
    responses_path: str,
    catalog: DataFrame,
    start_facts: DataFrame,
    work_dir: str,
    max_files: int | None = None,
    once: bool = True,
):
    paths = response_paths(work_dir)
    store.init_store(start_facts, paths["facts"])
    init_parts(spark, paths["open"], API_RESPONSES)
    init_parts(spark, paths["requests"], REQUESTS)
    init_parts(spark, paths["report"], INGEST_REPORT)
    ids = catalog.select("metric_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        ingest_responses(spark, batch, batch_id, ids, paths)

    stream = file_stream(spark, responses_path, API_RESPONSES, max_files)
    return run_batches(stream, apply, paths["checkpoint"], once=once)
