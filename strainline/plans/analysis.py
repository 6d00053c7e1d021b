"""Analyses of the stored fact table: the date spine, the filled delinquency series,
whole-history z-scores, the composite strain index and series paired by date.

Every function takes ``(spark, data_dir)`` and returns a DataFrame over the
``indicator_facts`` table of that folder; parameters have the preset's defaults.
Each ``*_SQL`` constant states the same result as plain SQL over tables named like the
stored ones; tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.operators import alignment, scoring
from strainline.presets import (
    BACKBONE_IDS,
    FILLED_ID,
    GENERAL_PAIR_IDS,
    INDEX_VIEW,
    PAIR_FIRST_ID,
    PAIR_FIRST_NAME,
    PAIR_SECOND_ID,
    PAIR_SECOND_NAME,
    PAIR_VIEW,
)
from strainline.sources.tables import read_table, table_path

DATE = "observation_date"


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indicator_facts")


def date_spine(spark: SparkSession, data_dir: str, backbone_ids: Sequence[str] = BACKBONE_IDS) -> DataFrame:
    """Distinct dates on which a backbone series reported."""
    return alignment.date_spine(_facts(spark, data_dir), backbone_ids)


def spine_align(
    spark: SparkSession,
    data_dir: str,
    backbone_ids: Sequence[str] = BACKBONE_IDS,
    filled_id: str = FILLED_ID,
) -> DataFrame:
    """Each spine date with the delinquency reading dated exactly on it, else NULL."""
    facts = _facts(spark, data_dir)
    return alignment.spine_align(alignment.date_spine(facts, backbone_ids), facts, filled_id)


def spine_fill(
    spark: SparkSession,
    data_dir: str,
    backbone_ids: Sequence[str] = BACKBONE_IDS,
    filled_id: str = FILLED_ID,
) -> DataFrame:
    """The delinquency series carried forward over the spine."""
    return alignment.spine_fill(_facts(spark, data_dir), backbone_ids, filled_id)


def reading_periods(
    spark: SparkSession,
    data_dir: str,
    backbone_ids: Sequence[str] = BACKBONE_IDS,
    filled_id: str = FILLED_ID,
) -> DataFrame:
    """Running count of delinquency readings along the spine."""
    facts = _facts(spark, data_dir)
    aligned = alignment.spine_align(alignment.date_spine(facts, backbone_ids), facts, filled_id)
    return alignment.reading_periods(aligned)


def score_set(
    spark: SparkSession,
    data_dir: str,
    backbone_ids: Sequence[str] = BACKBONE_IDS,
    filled_id: str = FILLED_ID,
) -> DataFrame:
    """The filled delinquency series stacked on the unfilled backbone series."""
    return alignment.score_set(_facts(spark, data_dir), backbone_ids, filled_id)


def series_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history count, mean and sample deviation of every stored series."""
    return scoring.series_moments(_facts(spark, data_dir))


def series_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored reading standardised against its own series' whole history."""
    return scoring.zscores(_facts(spark, data_dir)).select("metric_id", DATE, "z")


def strain_components(
    spark: SparkSession,
    data_dir: str,
    backbone_ids: Sequence[str] = BACKBONE_IDS,
    filled_id: str = FILLED_ID,
) -> DataFrame:
    """The z terms of the composite index, one per scored series and spine date."""
    comps = scoring.strain_components(_facts(spark, data_dir), backbone_ids, filled_id)
    return comps.select("metric_id", DATE, "value", "z")


def strain_index_of(facts: DataFrame) -> DataFrame:
    """The composite strain index of a fact table with the preset's series."""
    return scoring.strain_index(facts, BACKBONE_IDS, FILLED_ID).select(
        DATE, "combined_strain_zscore"
    )


def strain_index(
    spark: SparkSession,
    data_dir: str,
    backbone_ids: Sequence[str] = BACKBONE_IDS,
    filled_id: str = FILLED_ID,
) -> DataFrame:
    """Composite strain index per spine date (the flagship analysis)."""
    return scoring.strain_index(_facts(spark, data_dir), backbone_ids, filled_id).select(
        DATE, "combined_strain_zscore"
    )


def strain_pair_of(facts: DataFrame) -> DataFrame:
    """Delinquency and prime rate on the dates both report, named as the preset view."""
    return alignment.paired_series(
        facts, PAIR_FIRST_ID, PAIR_SECOND_ID, PAIR_FIRST_NAME, PAIR_SECOND_NAME
    )


def strain_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delinquency rate and prime rate side by side on the exact dates both report."""
    return strain_pair_of(_facts(spark, data_dir))


def series_pair(
    spark: SparkSession,
    data_dir: str,
    first_id: str = GENERAL_PAIR_IDS[0],
    second_id: str = GENERAL_PAIR_IDS[1],
) -> DataFrame:
    """Any two stored series side by side on the exact dates both report."""
    return alignment.paired_series(
        _facts(spark, data_dir), first_id, second_id, "first_value", "second_value"
    )


def fact_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored reading with the calendar year and quarter of its date."""
    facts = _facts(spark, data_dir).select("metric_id", DATE, "metric_value")
    return alignment.with_periods(facts)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored series: readings, first and last date, and its catalog name.

    The aggregate runs before the join, so the join sees one row per series; the
    catalog side is one row per series too and is broadcast only when small.
    """
    facts = _facts(spark, data_dir)
    catalog = read_table(spark, data_dir, "indicator_series").select("metric_id", "series_name")
    cover = facts.groupBy("metric_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
    )
    return cover.join(catalog, "metric_id", "left").select(
        "metric_id", "row_count", "first_date", "last_date", "series_name"
    )


# The fact table as a view over its files, and the two published analyses as views over
# it, in Spark SQL. Views defined by SQL text are analysed again on every read, so each
# read lists the table's files as they are then: a rewritten table is picked up, and its
# scores are restated over the whole history. (A view made from a DataFrame would keep
# the file list of the moment it was made.)
FACTS_VIEW = "strainline_facts"

INDEX_VIEW_SQL = f"""
WITH spine AS (
  SELECT DISTINCT observation_date FROM {FACTS_VIEW}
  WHERE metric_id IN ('{BACKBONE_IDS[0]}', '{BACKBONE_IDS[1]}')
), aligned AS (
  SELECT s.observation_date, q.metric_value AS reading
  FROM spine s LEFT JOIN (
    SELECT observation_date, metric_value FROM {FACTS_VIEW} WHERE metric_id = '{FILLED_ID}'
  ) q ON q.observation_date = s.observation_date
), filled AS (
  SELECT observation_date,
         last(reading, true) OVER (ORDER BY observation_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
  FROM aligned
), scored AS (
  SELECT '{FILLED_ID}' AS metric_id, observation_date, CAST(filled AS DOUBLE) AS value
  FROM filled WHERE filled IS NOT NULL
  UNION ALL
  SELECT metric_id, observation_date, CAST(metric_value AS DOUBLE) AS value FROM {FACTS_VIEW}
  WHERE metric_id IN ('{BACKBONE_IDS[0]}', '{BACKBONE_IDS[1]}')
), moments AS (
  SELECT metric_id, avg(value) AS mean, stddev_samp(value) AS sd FROM scored GROUP BY metric_id
)
SELECT observation_date,
       sum(CASE WHEN sd <> 0 THEN (value - mean) / sd END) AS combined_strain_zscore
FROM scored JOIN moments USING (metric_id)
GROUP BY observation_date
"""

PAIR_VIEW_SQL = f"""
SELECT a.observation_date,
       CAST(year(a.observation_date) AS INT) AS reporting_year,
       CAST(quarter(a.observation_date) AS INT) AS reporting_quarter,
       a.metric_value AS {PAIR_FIRST_NAME},
       b.metric_value AS {PAIR_SECOND_NAME}
FROM {FACTS_VIEW} a JOIN {FACTS_VIEW} b ON a.observation_date = b.observation_date
WHERE a.metric_id = '{PAIR_FIRST_ID}' AND b.metric_id = '{PAIR_SECOND_ID}'
"""


def register_strain_views(spark: SparkSession, facts_path: str) -> None:
    """Publish the fact table at ``facts_path`` and the index and pair views over it."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {FACTS_VIEW} AS SELECT * FROM parquet.`{facts_path}`")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {INDEX_VIEW} AS {INDEX_VIEW_SQL}")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {PAIR_VIEW} AS {PAIR_VIEW_SQL}")


# Default date range of the published-view query.
VIEW_RANGE = ("2020-01-01", "2024-12-31")


def strain_views_sql(
    spark: SparkSession, data_dir: str, date_from: str = VIEW_RANGE[0], date_to: str = VIEW_RANGE[1]
) -> DataFrame:
    """Register both views, then answer a date-range query against the index view.

    The range filter applies to the view's output, after scoring over all history.
    """
    register_strain_views(spark, table_path(data_dir, "indicator_facts"))
    return spark.sql(
        f"SELECT observation_date, combined_strain_zscore FROM {INDEX_VIEW} "
        "WHERE observation_date BETWEEN CAST(:date_from AS DATE) AND CAST(:date_to AS DATE)",
        args={"date_from": date_from, "date_to": date_to},
    )


# Reference SQL. The spine, the on-spine readings and the fill are written as a
# correlated "latest reading at or before" lookup instead of a window.

SPINE_SQL = """
SELECT DISTINCT observation_date FROM indicator_facts
WHERE metric_id IN ('PRIME_D', 'FUND90_D')
"""

SPINE_ALIGN_SQL = f"""
WITH spine AS ({SPINE_SQL})
SELECT s.observation_date, f.metric_value AS delinquency_value
FROM spine s LEFT JOIN indicator_facts f
  ON f.observation_date = s.observation_date AND f.metric_id = 'CARDDLQ_Q'
"""

SPINE_FILL_SQL = f"""
WITH aligned AS ({SPINE_ALIGN_SQL})
SELECT a.observation_date,
       (SELECT b.delinquency_value FROM aligned b
        WHERE b.delinquency_value IS NOT NULL AND b.observation_date <= a.observation_date
        ORDER BY b.observation_date DESC LIMIT 1) AS filled_value
FROM aligned a
"""

READING_PERIODS_SQL = f"""
WITH aligned AS ({SPINE_ALIGN_SQL})
SELECT a.observation_date,
       CAST((SELECT count(*) FROM aligned b
             WHERE b.delinquency_value IS NOT NULL
               AND b.observation_date <= a.observation_date) AS BIGINT) AS period
FROM aligned a
"""

SCORE_SET_SQL = f"""
WITH filled AS ({SPINE_FILL_SQL})
SELECT 'CARDDLQ_Q' AS metric_id, observation_date, CAST(filled_value AS DOUBLE) AS value
FROM filled WHERE filled_value IS NOT NULL
UNION ALL
SELECT metric_id, observation_date, CAST(metric_value AS DOUBLE) AS value
FROM indicator_facts WHERE metric_id IN ('PRIME_D', 'FUND90_D')
"""

SERIES_MOMENTS_SQL = """
SELECT metric_id, count(*) AS n, avg(CAST(metric_value AS DOUBLE)) AS mean,
       stddev_samp(CAST(metric_value AS DOUBLE)) AS stddev
FROM indicator_facts GROUP BY metric_id
"""

SERIES_ZSCORES_SQL = f"""
WITH m AS ({SERIES_MOMENTS_SQL})
SELECT f.metric_id, f.observation_date,
       CASE WHEN m.stddev <> 0 THEN (CAST(f.metric_value AS DOUBLE) - m.mean) / m.stddev END AS z
FROM indicator_facts f JOIN m USING (metric_id)
"""

STRAIN_COMPONENTS_SQL = f"""
WITH s AS ({SCORE_SET_SQL}),
m AS (SELECT metric_id, avg(value) AS mean, stddev_samp(value) AS sd FROM s GROUP BY metric_id)
SELECT s.metric_id, s.observation_date, s.value,
       CASE WHEN m.sd <> 0 THEN (s.value - m.mean) / m.sd END AS z
FROM s JOIN m USING (metric_id)
"""

STRAIN_INDEX_SQL = f"""
WITH c AS ({STRAIN_COMPONENTS_SQL})
SELECT observation_date, sum(z) AS combined_strain_zscore FROM c GROUP BY observation_date
"""

STRAIN_PAIR_SQL = """
SELECT a.observation_date,
       CAST(extract(year FROM a.observation_date) AS INTEGER) AS reporting_year,
       CAST(extract(quarter FROM a.observation_date) AS INTEGER) AS reporting_quarter,
       a.metric_value AS credit_card_default_rate, b.metric_value AS bank_prime_rate
FROM indicator_facts a JOIN indicator_facts b ON a.observation_date = b.observation_date
WHERE a.metric_id = 'CARDDLQ_Q' AND b.metric_id = 'PRIME_D'
"""

SERIES_PAIR_SQL = """
SELECT a.observation_date,
       CAST(extract(year FROM a.observation_date) AS INTEGER) AS reporting_year,
       CAST(extract(quarter FROM a.observation_date) AS INTEGER) AS reporting_quarter,
       a.metric_value AS first_value, b.metric_value AS second_value
FROM indicator_facts a JOIN indicator_facts b ON a.observation_date = b.observation_date
WHERE a.metric_id = 'CPINDEX_M' AND b.metric_id = 'RGDP_Q'
"""

FACT_PERIODS_SQL = """
SELECT metric_id, observation_date, metric_value,
       CAST(extract(year FROM observation_date) AS INTEGER) AS reporting_year,
       CAST(extract(quarter FROM observation_date) AS INTEGER) AS reporting_quarter
FROM indicator_facts
"""

SERIES_COVERAGE_SQL = """
SELECT f.metric_id, count(*) AS row_count, min(f.observation_date) AS first_date,
       max(f.observation_date) AS last_date,
       (SELECT s.series_name FROM indicator_series s WHERE s.metric_id = f.metric_id) AS series_name
FROM indicator_facts f GROUP BY f.metric_id
"""

STRAIN_VIEWS_RANGE_SQL = f"""
WITH i AS ({STRAIN_INDEX_SQL})
SELECT * FROM i WHERE observation_date BETWEEN DATE '{VIEW_RANGE[0]}' AND DATE '{VIEW_RANGE[1]}'
"""


def fact_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored fact row breaking the table's contract, once per broken rule."""
    from strainline.operators.contract import fact_contract_check as check

    return check(_facts(spark, data_dir))


FACT_CONTRACT_CHECK_SQL = """
WITH f AS (
  SELECT *, count(*) OVER (PARTITION BY metric_id, observation_date) AS same_key FROM indicator_facts
)
SELECT metric_id, observation_date, metric_value, 'null_field' AS rule FROM f
 WHERE metric_id IS NULL OR observation_date IS NULL OR metric_value IS NULL
UNION ALL
SELECT metric_id, observation_date, metric_value, 'id_length' FROM f WHERE length(metric_id) > 20
UNION ALL
SELECT metric_id, observation_date, metric_value, 'duplicate_key' FROM f
 WHERE metric_id IS NOT NULL AND observation_date IS NOT NULL AND same_key > 1
"""
