"""The fact table's contract as data-quality jobs, and staged batches made loadable.

The stored table has required fields, ids of at most 20 characters, values that fit
``DECIMAL(12,4)`` and one row per (metric_id, observation_date). Plain Parquet enforces
none of this, so these operators find the breaking rows and keep them out of a merge.

Key-level checks aggregate on the key (partially, before the shuffle) and join the
result back. Rows with a NULL key part never match another row, so they are set apart
before the join instead of all hashing into one shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.functions.parsing import quantize
from strainline.presets import MAX_ID_LENGTH

FACT_KEY = ["metric_id", "observation_date"]


def id_too_long(metric_id: Column | str = "metric_id") -> Column:
    c = F.col(metric_id) if isinstance(metric_id, str) else metric_id
    return F.coalesce(F.length(c) > MAX_ID_LENGTH, F.lit(False))


def value_out_of_range(value: Column | str = "metric_value") -> Column:
    """True for a non-NULL value that is NaN, infinite or rounds to 10^8 or more."""
    c = F.col(value) if isinstance(value, str) else value
    return c.isNotNull() & quantize(c).isNull()


def flag_repeated_keys(
    df: DataFrame, keys: Sequence[str], distinct_on: str | None = None, name: str = "repeated"
) -> DataFrame:
    """Add ``name``: true when another row shares every (non-NULL) key column.

    With ``distinct_on`` the other row must also differ in that column, so exact
    repeats of one row (same batch and position) do not count as a conflict.
    """
    keys = list(keys)
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    if distinct_on is None:
        test = F.count(F.lit(1)) > 1
    else:
        test = F.min(distinct_on) != F.max(distinct_on)
    keyed = df.filter(complete)
    repeated = keyed.groupBy(*keys).agg(test.alias(name)).filter(F.col(name))
    flagged = keyed.join(repeated, keys, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))
    return flagged.unionByName(df.filter(~complete).withColumn(name, F.lit(False)))


def _explode_rules(df: DataFrame, rules: dict[str, Column], keep: Sequence[str]) -> DataFrame:
    """One output row per input row and broken rule (a row may break several)."""
    tagged = F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules.items()])
    return (
        df.select(*keep, F.explode(F.filter(tagged, lambda r: r.isNotNull())).alias("rule"))
    )


def fact_contract_check(facts: DataFrame) -> DataFrame:
    """Every fact row breaking a rule, once per rule: null_field, id_length, duplicate_key."""
    flagged = flag_repeated_keys(facts, FACT_KEY)
    rules = {
        "null_field": F.col("metric_id").isNull()
        | F.col("observation_date").isNull()
        | F.col("metric_value").isNull(),
        "id_length": id_too_long(),
        "duplicate_key": F.col("repeated"),
    }
    return _explode_rules(flagged, rules, ["metric_id", "observation_date", "metric_value"])


def validate_contract(staged: DataFrame) -> DataFrame:
    """Every staged row breaking a rule, once per rule.

    Rules: null_field, id_length, value_range (NaN, infinite or overflowing on rounding)
    and duplicate_key (another position of the same batch holds the same key).
    """
    flagged = flag_repeated_keys(staged, ["batch_id", *FACT_KEY], distinct_on="pos")
    rules = {
        "null_field": F.col("metric_id").isNull()
        | F.col("observation_date").isNull()
        | F.col("metric_value").isNull(),
        "id_length": id_too_long(),
        "value_range": value_out_of_range(),
        "duplicate_key": F.col("repeated"),
    }
    return _explode_rules(flagged, rules, ["batch_id", "pos", "metric_id", "observation_date"])


def quantize_values(staged: DataFrame) -> DataFrame:
    """Each staged value rounded to the stored type, with whether it fits."""
    stored = quantize("metric_value")
    return staged.select(
        "batch_id", "pos", "metric_value", stored.alias("stored"), stored.isNotNull().alias("fits")
    )


def batch_winners(staged: DataFrame) -> DataFrame:
    """Per (batch_id, metric_id, observation_date): the highest-position complete row.

    Rows with a NULL date or value are dropped first. ``max_by`` keeps one row per key
    and combines partially before the shuffle; exact repeats of a row tie harmlessly.
    """
    complete = staged.filter(
        F.col("observation_date").isNotNull() & F.col("metric_value").isNotNull()
    )
    return (
        complete.groupBy("batch_id", *FACT_KEY)
        .agg(F.max_by(F.struct("metric_value", "pos"), F.col("pos")).alias("w"))
        .select("batch_id", *FACT_KEY, "w.metric_value", "w.pos")
        .withColumn("stored", quantize("metric_value"))
    )


def series_verdicts(winners: DataFrame) -> DataFrame:
    """Per (batch_id, metric_id) of the winners: whether it fails and how many keys it has."""
    bad = id_too_long() | F.col("stored").isNull()
    return winners.groupBy("batch_id", "metric_id").agg(
        F.bool_or(bad).alias("failed"), F.count(F.lit(1)).alias("keys")
    )


def loadable_batch(staged: DataFrame) -> DataFrame:
    """Staged batches ready to merge: one row per key, failed series left out whole.

    A (batch_id, metric_id) fails when its id is too long or any winning value is NaN,
    infinite or overflows the stored type. Output values are the rounded decimals.
    """
    winners = batch_winners(staged)
    failed = series_verdicts(winners).filter("failed").select("batch_id", "metric_id")
    return winners.join(failed, ["batch_id", "metric_id"], "left_anti").select(
        "batch_id", *FACT_KEY, F.col("stored").alias("metric_value"), "pos"
    )


def batch_report(staged: DataFrame) -> DataFrame:
    """Per staged (batch_id, metric_id): rows staged, dropped and written, and its status."""
    counts = staged.groupBy("batch_id", "metric_id").agg(
        F.count(F.lit(1)).alias("rows_staged"),
        F.count_if(F.col("observation_date").isNull() | F.col("metric_value").isNull()).alias(
            "rows_dropped"
        ),
    )
    verdicts = series_verdicts(batch_winners(staged))
    failed = id_too_long() | F.coalesce(F.col("failed"), F.lit(False))
    return counts.join(verdicts, ["batch_id", "metric_id"], "left").select(
        "batch_id",
        "metric_id",
        "rows_staged",
        "rows_dropped",
        F.when(failed, "failed").otherwise("ok").alias("status"),
        F.when(failed, F.lit(0).cast("bigint"))
        .otherwise(F.coalesce(F.col("keys"), F.lit(0).cast("bigint")))
        .alias("rows_written"),
    )
