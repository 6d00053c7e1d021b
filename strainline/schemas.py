"""Explicit schemas of the stored and landed tables.

Every reader passes one of these, so a file with a drifted or missing column fails
loudly instead of being inferred differently from run to run.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

VALUE = DecimalType(12, 4)

INDICATOR_SERIES = StructType([
    StructField("metric_id", StringType()),
    StructField("series_name", StringType()),
    StructField("frequency", StringType()),
    StructField("units", StringType()),
    StructField("seasonal_adjustment", StringType()),
    StructField("is_active", BooleanType()),
    StructField("added_at", TimestampType()),
])

API_RESPONSES = StructType([
    StructField("response_id", LongType()),
    StructField("run_id", LongType()),
    StructField("metric_id", StringType()),
    StructField("attempt", IntegerType()),
    StructField("requested_at", TimestampType()),
    StructField("status_code", IntegerType()),
    StructField("latency_ms", IntegerType()),
    StructField("body", StringType()),
    StructField("error_text", StringType()),
])

OBSERVATION_ROWS = StructType([
    StructField("delivery_id", LongType()),
    StructField("delivered_at", TimestampType()),
    StructField("metric_id", StringType()),
    StructField("pos", LongType()),
    StructField("date", StringType()),
    StructField("value", StringType()),
    StructField("vintage", StringType()),
])

INDICATOR_FACTS = StructType([
    StructField("metric_id", StringType()),
    StructField("observation_date", DateType()),
    StructField("metric_value", VALUE),
    StructField("extracted_at_utc", TimestampNTZType()),
])

PANEL_FACTS = StructType([
    StructField("entity_id", LongType()),
    StructField("metric_id", StringType()),
    StructField("observation_date", DateType()),
    StructField("metric_value", VALUE),
    StructField("extracted_at_utc", TimestampNTZType()),
])

STAGED_UPDATES = StructType([
    StructField("batch_id", LongType()),
    StructField("pos", LongType()),
    StructField("metric_id", StringType()),
    StructField("observation_date", DateType()),
    StructField("metric_value", DoubleType()),
])

RUN_OBSERVATION_ROWS = StructType([
    StructField("delivery_id", LongType()),
    StructField("run_id", LongType()),
    StructField("delivered_at", TimestampType()),
    StructField("metric_id", StringType()),
    StructField("pos", LongType()),
    StructField("date", StringType()),
    StructField("value", StringType()),
])

# The per (run, series) report of the response ingest.
INGEST_REPORT = StructType([
    StructField("run_id", LongType()),
    StructField("metric_id", StringType()),
    StructField("attempts", IntegerType()),
    StructField("status", StringType()),
    StructField("rows_fetched", LongType()),
    StructField("rows_dropped", LongType()),
    StructField("rows_written", LongType()),
])

TABLES = {
    "indicator_series": INDICATOR_SERIES,
    "api_responses": API_RESPONSES,
    "observation_rows": OBSERVATION_ROWS,
    "indicator_facts": INDICATOR_FACTS,
    "panel_facts": PANEL_FACTS,
    "staged_updates": STAGED_UPDATES,
    "run_observation_rows": RUN_OBSERVATION_ROWS,
}

FACT_COLUMNS = [f.name for f in INDICATOR_FACTS.fields]
