"""Put series onto a shared set of dates: the date spine, exact alignment, the forward
fill of a sparse series, and two series paired on the dates both report.

``by`` is an optional list of extra key columns (for example ``["entity_id"]`` for a
panel); every operator keeps the groups apart and an empty ``by`` treats the whole
table as one panel.

Windows here are partitioned by ``by`` and ordered by date. With an empty ``by`` the
spine is one window partition; it holds one row per reporting day (about 36,500 rows a
century), so it stays small however many series or observations the table holds. With
a ``by`` the work spreads over the groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strainline.functions.periods import reporting_quarter, reporting_year
from strainline.presets import BACKBONE_IDS, FILLED_ID

DATE = "observation_date"


def select_series(facts: DataFrame, ids: str | Sequence[str]) -> DataFrame:
    """Rows of one series (equality) or several (an IN list); ids match exactly."""
    if isinstance(ids, str):
        return facts.filter(F.col("metric_id") == ids)
    return facts.filter(F.col("metric_id").isin(*ids))


def date_spine(
    facts: DataFrame, backbone_ids: Sequence[str] = BACKBONE_IDS, by: Sequence[str] = ()
) -> DataFrame:
    """Distinct dates on which any backbone series reported: observed days, not a calendar."""
    return select_series(facts, backbone_ids).select(*by, DATE).distinct()


def spine_align(
    spine: DataFrame,
    facts: DataFrame,
    series_id: str = FILLED_ID,
    value_name: str = "delinquency_value",
    by: Sequence[str] = (),
) -> DataFrame:
    """Each spine date with the series' value dated exactly on it, else NULL.

    The series is filtered before the join, so a reading on a day off the spine finds no
    partner and is dropped, and unmatched spine dates survive as NULL.
    """
    readings = select_series(facts, series_id).select(
        *by, DATE, F.col("metric_value").alias(value_name)
    )
    return spine.join(readings, [*by, DATE], "left")


def _along_spine(by: Sequence[str]):
    return (
        Window.partitionBy(*by)
        .orderBy(DATE)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def reading_periods(
    aligned: DataFrame, value_name: str = "delinquency_value", by: Sequence[str] = ()
) -> DataFrame:
    """Running count of readings along the spine: 0 before the first, +1 on each reading."""
    return aligned.select(
        *by, DATE, F.count(value_name).over(_along_spine(by)).alias("period")
    )


def forward_fill(
    aligned: DataFrame,
    value_name: str = "delinquency_value",
    filled_name: str = "filled_value",
    by: Sequence[str] = (),
) -> DataFrame:
    """Carry each reading forward over later spine dates until the next reading.

    No age limit and no backward fill: dates before the first reading stay NULL. A
    single null-skipping ``last`` over a running frame does it in one window.
    """
    return aligned.select(
        *by,
        DATE,
        F.last(value_name, ignorenulls=True).over(_along_spine(by)).alias(filled_name),
    )


def spine_fill(
    facts: DataFrame,
    backbone_ids: Sequence[str] = BACKBONE_IDS,
    filled_id: str = FILLED_ID,
    by: Sequence[str] = (),
) -> DataFrame:
    """The filled series over the spine: ``*by, observation_date, filled_value``."""
    spine = date_spine(facts, backbone_ids, by)
    return forward_fill(spine_align(spine, facts, filled_id, by=by), by=by)


def score_set(
    facts: DataFrame,
    backbone_ids: Sequence[str] = BACKBONE_IDS,
    filled_id: str = FILLED_ID,
    by: Sequence[str] = (),
) -> DataFrame:
    """The long set the index standardises: filled values plus every backbone row.

    Only the sparse series is filled; a backbone series contributes nothing on a date it
    skipped. Values are doubles from here on.
    """
    filled = (
        spine_fill(facts, backbone_ids, filled_id, by)
        .filter(F.col("filled_value").isNotNull())
        .select(
            *by,
            F.lit(filled_id).alias("metric_id"),
            DATE,
            F.col("filled_value").cast("double").alias("value"),
        )
    )
    backbone = select_series(facts, backbone_ids).select(
        *by, "metric_id", DATE, F.col("metric_value").cast("double").alias("value")
    )
    return filled.unionByName(backbone)


def paired_series(
    facts: DataFrame,
    first_id: str,
    second_id: str,
    first_name: str = "first_value",
    second_name: str = "second_value",
    by: Sequence[str] = (),
) -> DataFrame:
    """Two series side by side on the exact dates both report, with year and quarter.

    An inner equi-join on (by, date); dates are unique within a series, so there is at
    most one row per date. No filling and no nearest-date matching.
    """
    a = select_series(facts, first_id).select(*by, DATE, F.col("metric_value").alias(first_name))
    b = select_series(facts, second_id).select(
        *by, DATE, F.col("metric_value").alias(second_name)
    )
    return a.join(b, [*by, DATE], "inner").select(
        *by,
        DATE,
        reporting_year(DATE).alias("reporting_year"),
        reporting_quarter(DATE).alias("reporting_quarter"),
        first_name,
        second_name,
    )


def with_periods(facts: DataFrame) -> DataFrame:
    """Every row labelled with the calendar year and quarter of its date."""
    return facts.withColumns({
        "reporting_year": reporting_year(DATE),
        "reporting_quarter": reporting_quarter(DATE),
    })
