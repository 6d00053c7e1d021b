"""Jobs over the typed staged batches (``staged_updates``): rounding, contract checks,
the loadable form of each batch, the merge into the fact table and its change log.

The merge is one left anti join of the fact table against the batch keys plus a
union; both sides are shuffled on the key (or the batch side is broadcast when adaptive
execution measures it small), and nothing is sorted globally.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strainline.operators import contract, merge
from strainline.session import new_work_dir
from strainline.sinks import store
from strainline.sources.tables import read_table


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_updates")


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indicator_facts")


def quantize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged value rounded to the stored four-decimal type, with whether it fits."""
    return contract.quantize_values(_staged(spark, data_dir))


def validate_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row breaking the fact table's contract, once per broken rule."""
    return contract.validate_contract(_staged(spark, data_dir))


def loadable_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged batches reduced to one row per key, failed series left out whole."""
    return contract.loadable_batch(_staged(spark, data_dir))


def batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged (batch, series): rows staged, dropped and written, and its status."""
    return contract.batch_report(_staged(spark, data_dir))


def upsert_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change log of applying the loadable batches in ascending batch order."""
    loadable = contract.loadable_batch(_staged(spark, data_dir))
    return merge.upsert_actions(_facts(spark, data_dir), loadable)


def merged_facts(facts: DataFrame, staged: DataFrame, stamp: dt.datetime | str) -> DataFrame:
    """The fact table after merging every loadable batch of ``staged`` with ``stamp``."""
    return merge.merge_batches(facts, contract.loadable_batch(staged), merge.stamp_literal(stamp))


def fact_upsert(
    spark: SparkSession, data_dir: str, stamp: dt.datetime | str | None = None
) -> DataFrame:
    """Merge the loadable staged batches into the fact table with one run stamp.

    The merged table is written as a store in a fresh work folder and read
    back; ``stamp`` defaults to the current UTC time. The same input and stamp always
    give the same table.
    """
    stamp = stamp if stamp is not None else merge.utc_now()
    path = f"{new_work_dir(spark, 'fact_upsert')}/facts"
    store.create_store(merged_facts(_facts(spark, data_dir), _staged(spark, data_dir), stamp), path)
    return store.read_facts(spark, path)


# Reference SQL over the table ``staged_updates`` (and ``indicator_facts``).
# Rounding uses DuckDB's decimal cast, which rounds halves away from zero.

QUANTIZE_VALUES_SQL = """
SELECT batch_id, pos, metric_value,
       CASE WHEN isfinite(metric_value)
             AND abs(round(TRY_CAST(CAST(metric_value AS VARCHAR) AS DECIMAL(38, 10)), 4)) < 100000000
            THEN CAST(round(TRY_CAST(CAST(metric_value AS VARCHAR) AS DECIMAL(38, 10)), 4) AS DECIMAL(12, 4))
       END AS stored,
       (isfinite(metric_value)
        AND abs(round(TRY_CAST(CAST(metric_value AS VARCHAR) AS DECIMAL(38, 10)), 4)) < 100000000)
        IS TRUE AS fits
FROM staged_updates
"""

LOADABLE_BATCH_SQL = """
WITH w AS (
  SELECT batch_id, metric_id, observation_date, arg_max(metric_value, pos) AS v, max(pos) AS pos
  FROM staged_updates
  WHERE observation_date IS NOT NULL AND metric_value IS NOT NULL
  GROUP BY batch_id, metric_id, observation_date
), r AS (
  SELECT *, CASE WHEN isfinite(v)
                  AND abs(round(TRY_CAST(CAST(v AS VARCHAR) AS DECIMAL(38, 10)), 4)) < 100000000
                 THEN CAST(round(TRY_CAST(CAST(v AS VARCHAR) AS DECIMAL(38, 10)), 4) AS DECIMAL(12, 4))
            END AS stored
  FROM w
), bad AS (
  SELECT DISTINCT batch_id, metric_id FROM r
  WHERE length(metric_id) > 20 OR stored IS NULL
)
SELECT batch_id, metric_id, observation_date, stored AS metric_value, pos
FROM r ANTI JOIN bad USING (batch_id, metric_id)
"""

# A staged double rounded to the stored type, NULL when NaN, infinite or overflowing.
STORED_SQL = """CASE WHEN isfinite({v})
     AND abs(round(TRY_CAST(CAST({v} AS VARCHAR) AS DECIMAL(38, 10)), 4)) < 100000000
    THEN CAST(round(TRY_CAST(CAST({v} AS VARCHAR) AS DECIMAL(38, 10)), 4) AS DECIMAL(12, 4)) END"""

VALIDATE_CONTRACT_SQL = f"""
WITH s AS (
  SELECT s.*,
         EXISTS (SELECT 1 FROM staged_updates o
                 WHERE o.batch_id = s.batch_id AND o.pos <> s.pos
                   AND o.metric_id = s.metric_id AND o.observation_date = s.observation_date)
           AS repeated
  FROM staged_updates s
)
SELECT batch_id, pos, metric_id, observation_date, 'null_field' AS rule FROM s
 WHERE metric_id IS NULL OR observation_date IS NULL OR metric_value IS NULL
UNION ALL
SELECT batch_id, pos, metric_id, observation_date, 'id_length' FROM s WHERE length(metric_id) > 20
UNION ALL
SELECT batch_id, pos, metric_id, observation_date, 'value_range' FROM s
 WHERE metric_value IS NOT NULL AND ({STORED_SQL.format(v="metric_value")}) IS NULL
UNION ALL
SELECT batch_id, pos, metric_id, observation_date, 'duplicate_key' FROM s WHERE repeated
"""

BATCH_REPORT_SQL = """
WITH counts AS (
  SELECT batch_id, metric_id, count(*) AS rows_staged,
         count(*) FILTER (WHERE observation_date IS NULL OR metric_value IS NULL) AS rows_dropped
  FROM staged_updates GROUP BY batch_id, metric_id
), loaded AS (
  SELECT batch_id, metric_id, count(DISTINCT observation_date) AS keys
  FROM (%s) GROUP BY batch_id, metric_id
), winners AS (
  SELECT batch_id, metric_id, observation_date, arg_max(metric_value, pos) AS v
  FROM staged_updates
  WHERE observation_date IS NOT NULL AND metric_value IS NOT NULL
  GROUP BY batch_id, metric_id, observation_date
), failed AS (
  SELECT DISTINCT batch_id, metric_id FROM winners WHERE (%s) IS NULL
)
SELECT c.batch_id, c.metric_id, c.rows_staged, c.rows_dropped,
       CASE WHEN length(c.metric_id) > 20 OR f.metric_id IS NOT NULL THEN 'failed' ELSE 'ok' END
         AS status,
       CASE WHEN length(c.metric_id) > 20 OR f.metric_id IS NOT NULL THEN 0
            ELSE coalesce(l.keys, 0) END AS rows_written
FROM counts c
LEFT JOIN failed f ON f.batch_id = c.batch_id AND f.metric_id = c.metric_id
LEFT JOIN loaded l ON l.batch_id = c.batch_id AND l.metric_id = c.metric_id
""" % (LOADABLE_BATCH_SQL, STORED_SQL.format(v="v"))

UPSERT_ACTIONS_SQL = """
WITH b AS (%s), log AS (
  SELECT metric_id, observation_date, NULL::BIGINT AS batch_id, metric_value FROM indicator_facts
  UNION ALL
  SELECT metric_id, observation_date, batch_id, metric_value FROM b
), ordered AS (
  SELECT *, lag(metric_value) OVER (PARTITION BY metric_id, observation_date
                                    ORDER BY batch_id NULLS FIRST) AS prior_value
  FROM log
)
SELECT batch_id, metric_id, observation_date, prior_value, metric_value AS new_value,
       CASE WHEN prior_value IS NULL THEN 'insert'
            WHEN prior_value = metric_value THEN 'same' ELSE 'update' END AS action
FROM ordered WHERE batch_id IS NOT NULL
""" % LOADABLE_BATCH_SQL

# The merged fact table for a run stamp given as text; fill in ``{stamp}``.
FACT_UPSERT_SQL_TEMPLATE = """
WITH b AS (%s), latest AS (
  SELECT metric_id, observation_date, arg_max(metric_value, batch_id) AS metric_value
  FROM b GROUP BY metric_id, observation_date
)
SELECT metric_id, observation_date, metric_value, CAST('{stamp}' AS TIMESTAMP) AS extracted_at_utc
FROM latest
UNION ALL
SELECT f.* FROM indicator_facts f ANTI JOIN latest USING (metric_id, observation_date)
""" % LOADABLE_BATCH_SQL.replace("{", "{{").replace("}", "}}")
