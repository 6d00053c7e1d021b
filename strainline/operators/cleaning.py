"""Turn landed text observations into typed readings, and account for what is dropped.

All operators here are narrow (no shuffle) except the per-series and per-key
aggregates, which use partial (map-side) aggregation before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.functions.parsing import coerce_date, coerce_number, quantize

CLEAN_COLUMNS = ["metric_id", "delivery_id", "pos", "observation_date", "metric_value"]


def with_parsed(rows: DataFrame, date_col: str = "date", value_col: str = "value") -> DataFrame:
    """Add ``observation_date`` and ``number`` parsed from the date and value texts."""
    return rows.withColumns({
        "observation_date": coerce_date(date_col),
        "number": coerce_number(value_col),
    })


def clean_observations(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed readings of the landed rows whose date and value are both valid.

    Nothing is deduplicated: a row landed twice gives two readings. Ids are copied
    exactly. ``keep`` lists extra input columns to carry along (for example
    ``delivered_at``).
    """
    keep = keep or []
    parsed = with_parsed(rows)
    return (
        parsed
        .filter(F.col("observation_date").isNotNull() & F.col("number").isNotNull())
        .select(
            "metric_id", "delivery_id", "pos", "observation_date",
            F.col("number").alias("metric_value"), *keep,
        )
    )


def quarantine_reason(rows: DataFrame) -> DataFrame:
    """Add ``reason`` ('bad_date', 'bad_value', 'both' or NULL for a loadable row)."""
    parsed = with_parsed(rows)
    bad_date = F.col("observation_date").isNull()
    bad_value = F.col("number").isNull()
    reason = (
        F.when(bad_date & bad_value, "both")
        .when(bad_date, "bad_date")
        .when(bad_value, "bad_value")
    )
    return parsed.withColumn("reason", reason).drop("observation_date", "number")


def raw_quarantine(rows: DataFrame) -> DataFrame:
    """Every landed row that cannot load, with all input columns and its reason."""
    return (
        quarantine_reason(rows)
        .filter(F.col("reason").isNotNull())
        .select("delivery_id", "delivered_at", "metric_id", "pos", "date", "value", "reason")
    )


def reject_counts(rows: DataFrame) -> DataFrame:
    """Per series id: rows fetched, rows dropped as unusable and rows kept."""
    parsed = with_parsed(rows)
    bad = F.col("observation_date").isNull() | F.col("number").isNull()
    return (
        parsed.groupBy("metric_id")
        .agg(F.count(F.lit(1)).alias("fetched"), F.count_if(bad).alias("dropped"))
        .withColumn("kept", F.col("fetched") - F.col("dropped"))
    )


def dedupe_latest(clean: DataFrame) -> DataFrame:
    """One reading per (metric_id, observation_date): latest delivery, then highest pos.

    ``clean`` needs ``delivered_at``. The winner is taken with ``max_by`` over a struct
    ordering key, which aggregates partially on each partition before the shuffle;
    no window sort is needed. Exact repeated rows tie and give the same winner.
    """
    order = F.struct("delivered_at", "delivery_id", "pos")
    winner = F.struct("metric_value", "delivery_id", "pos")
    return (
        clean.groupBy("metric_id", "observation_date")
        .agg(F.max_by(winner, order).alias("w"))
        .select("metric_id", "observation_date", "w.metric_value", "w.delivery_id", "w.pos")
    )


def catalog_match(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per landed id text: row count and whether it is exactly a catalog id.

    The catalog side is distinct ids; Spark broadcasts it only when its measured size is
    under the broadcast threshold and uses a shuffle join otherwise.
    """
    ids = catalog.select("metric_id").distinct().withColumn("in_catalog", F.lit(True))
    counts = rows.groupBy("metric_id").agg(F.count(F.lit(1)).alias("rows"))
    return (
        counts.join(ids, "metric_id", "left")
        .select("metric_id", "rows", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))
    )


def restrict_to_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose ``metric_id`` equals a catalog id exactly (a left semi join)."""
    return df.join(catalog.select("metric_id"), "metric_id", "left_semi")


def delivery_outcomes(clean: DataFrame) -> DataFrame:
    """Per delivery (delivery_id, metric_id): whether a valid value overflows the store.

    Returns ``delivery_id, metric_id, rejected`` for deliveries with at least one valid
    row. A rejected delivery contributes nothing to the fact table.
    """
    overflow = quantize("metric_value").isNull()
    return (
        clean.groupBy("delivery_id", "metric_id")
        .agg(F.bool_or(overflow).alias("rejected"))
    )


def rejected_deliveries(clean: DataFrame) -> DataFrame:
    """``delivery_id, metric_id`` of the deliveries that hold an overflowing value."""
    return delivery_outcomes(clean).filter("rejected").select("delivery_id", "metric_id")


def loadable_readings(clean: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Valid readings of deliveries that are not rejected, with the stored value.

    The rejected deliveries are given or found by an aggregate, and removed by an anti
    join; the rejected set is small, so adaptive execution broadcasts it when it fits.
    """
    if rejected is None:
        rejected = rejected_deliveries(clean)
    return (
        clean.join(rejected, ["delivery_id", "metric_id"], "left_anti")
        .withColumn("stored_value", quantize("metric_value"))
    )
