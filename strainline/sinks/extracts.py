"""Date-ordered CSV extracts with headers, summarised while they are written.

Each extract is one folder of CSV part files written with ``mode("overwrite")``, which
replaces an earlier copy. Rows are sorted globally by date, then series id where there
is one; Spark range-partitions the sort, so the extract is written by many tasks in
order. The summary (rows, first and last date) is gathered with ``observe`` during the
same write instead of a second pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

DATE = "observation_date"
# Timestamps are written to the microsecond (Spark's default keeps milliseconds).
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_extract(df: DataFrame, path: str, order: Sequence[str]) -> dict:
    """Write ``df`` sorted by ``order`` as CSV with a header; return its summary."""
    obs = Observation()
    # Observed above the sort: the sort's sampling pass over its input (for the range
    # boundaries) then does not count rows a second time.
    observed = df.orderBy(*order).observe(
        obs,
        F.count(F.lit(1)).alias("row_count"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
    )
    (
        observed.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)  # texts keep their blanks
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
    return obs.get
