"""The fact-table analyses computed per reporting entity over ``panel_facts``.

Every operator runs with ``by=["entity_id"]``: windows are partitioned by entity, the
moments are grouped by (entity, series) and joins carry the entity in their key, so
entities never mix and the work spreads over them. An entity's spine is at most one
row per calendar day, which bounds the largest window partition however many entities
the panel holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.operators import alignment, scoring
from strainline.presets import (
    BACKBONE_IDS,
    FILLED_ID,
    PAIR_FIRST_ID,
    PAIR_FIRST_NAME,
    PAIR_SECOND_ID,
    PAIR_SECOND_NAME,
)
from strainline.sources.tables import read_table

BY = ["entity_id"]
DATE = "observation_date"


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "panel_facts")


def panel_strain_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite strain index per entity and backbone date, from the entity's own series."""
    return scoring.strain_index(_panel(spark, data_dir), BACKBONE_IDS, FILLED_ID, BY).select(
        *BY, DATE, "combined_strain_zscore"
    )


def panel_strain_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity, delinquency and prime rate on the exact dates it reports both."""
    return alignment.paired_series(
        _panel(spark, data_dir), PAIR_FIRST_ID, PAIR_SECOND_ID, PAIR_FIRST_NAME, PAIR_SECOND_NAME, BY
    )


def panel_spine_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity, the delinquency series carried forward over its backbone dates."""
    return alignment.spine_fill(_panel(spark, data_dir), BACKBONE_IDS, FILLED_ID, BY)


def panel_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entity reading standardised within its (entity, series) history."""
    return scoring.zscores(_panel(spark, data_dir), keys=[*BY, "metric_id"]).select(
        *BY, "metric_id", DATE, "z"
    )


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (entity, series): readings and first and last reporting date."""
    return _panel(spark, data_dir).groupBy(*BY, "metric_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
    )


# Reference SQL over the table ``panel_facts``.

PANEL_SPINE_FILL_SQL = """
WITH spine AS (
  SELECT DISTINCT entity_id, observation_date FROM panel_facts
  WHERE metric_id IN ('PRIME_D', 'FUND90_D')
), aligned AS (
  SELECT s.entity_id, s.observation_date, f.metric_value AS v
  FROM spine s LEFT JOIN panel_facts f
    ON f.entity_id = s.entity_id AND f.observation_date = s.observation_date
   AND f.metric_id = 'CARDDLQ_Q'
)
SELECT a.entity_id, a.observation_date,
       (SELECT b.v FROM aligned b
        WHERE b.entity_id = a.entity_id AND b.v IS NOT NULL
          AND b.observation_date <= a.observation_date
        ORDER BY b.observation_date DESC LIMIT 1) AS filled_value
FROM aligned a
"""

PANEL_STRAIN_INDEX_SQL = f"""
WITH filled AS ({PANEL_SPINE_FILL_SQL}),
s AS (
  SELECT entity_id, 'CARDDLQ_Q' AS metric_id, observation_date,
         CAST(filled_value AS DOUBLE) AS value
  FROM filled WHERE filled_value IS NOT NULL
  UNION ALL
  SELECT entity_id, metric_id, observation_date, CAST(metric_value AS DOUBLE)
  FROM panel_facts WHERE metric_id IN ('PRIME_D', 'FUND90_D')
),
m AS (SELECT entity_id, metric_id, avg(value) AS mean, stddev_samp(value) AS sd
      FROM s GROUP BY entity_id, metric_id)
SELECT s.entity_id, s.observation_date,
       sum(CASE WHEN m.sd <> 0 THEN (s.value - m.mean) / m.sd END) AS combined_strain_zscore
FROM s JOIN m USING (entity_id, metric_id)
GROUP BY s.entity_id, s.observation_date
"""

PANEL_STRAIN_PAIR_SQL = """
SELECT a.entity_id, a.observation_date,
       CAST(extract(year FROM a.observation_date) AS INTEGER) AS reporting_year,
       CAST(extract(quarter FROM a.observation_date) AS INTEGER) AS reporting_quarter,
       a.metric_value AS credit_card_default_rate, b.metric_value AS bank_prime_rate
FROM panel_facts a JOIN panel_facts b
  ON a.entity_id = b.entity_id AND a.observation_date = b.observation_date
WHERE a.metric_id = 'CARDDLQ_Q' AND b.metric_id = 'PRIME_D'
"""

PANEL_ZSCORES_SQL = """
WITH m AS (
  SELECT entity_id, metric_id, avg(CAST(metric_value AS DOUBLE)) AS mean,
         stddev_samp(CAST(metric_value AS DOUBLE)) AS sd
  FROM panel_facts GROUP BY entity_id, metric_id
)
SELECT p.entity_id, p.metric_id, p.observation_date,
       CASE WHEN m.sd <> 0 THEN (CAST(p.metric_value AS DOUBLE) - m.mean) / m.sd END AS z
FROM panel_facts p JOIN m USING (entity_id, metric_id)
"""

PANEL_COVERAGE_SQL = """
SELECT entity_id, metric_id, count(*) AS row_count,
       min(observation_date) AS first_date, max(observation_date) AS last_date
FROM panel_facts GROUP BY entity_id, metric_id
"""
