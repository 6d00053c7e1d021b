"""Dashboard extracts: the index, the pair and the whole fact table as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from strainline.plans.analysis import strain_index_of, strain_pair_of
from strainline.session import new_work_dir
from strainline.sinks.extracts import write_extract
from strainline.sources.tables import read_table

SUMMARY_SCHEMA = StructType([
    StructField("extract", StringType()),
    StructField("row_count", LongType()),
    StructField("first_date", DateType()),
    StructField("last_date", DateType()),
])


def write_dashboard_extracts(facts: DataFrame, out_dir: str) -> list[tuple]:
    """Write the three extracts below ``out_dir``; return one summary tuple per extract."""
    extracts = [
        ("zscore_data", strain_index_of(facts), ["observation_date"]),
        ("financial_strain_data", strain_pair_of(facts), ["observation_date"]),
        ("raw_indicators_data", facts, ["observation_date", "metric_id"]),
    ]
    out = []
    for name, df, order in extracts:
        s = write_extract(df, f"{out_dir}/{name}", order)
        out.append((name, s["row_count"], s["first_date"], s["last_date"]))
    return out


def dashboard_extracts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the index, pair and fact-table extracts and return one summary row each.

    The summary holds three rows, one per extract, so it is built on the driver from
    the values observed during the writes.
    """
    out_dir = out_dir or new_work_dir(spark, "extracts")
    facts = read_table(spark, data_dir, "indicator_facts")
    return spark.createDataFrame(write_dashboard_extracts(facts, out_dir), SUMMARY_SCHEMA)
