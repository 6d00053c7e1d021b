"""The landed-load rules on small hand-built rows: latest delivery wins with ties broken by
delivery id then position, repeated rows count once, an overflowing value rejects its whole
delivery, ids must match the catalog exactly, and keys whose new text is invalid keep
their stored value. All rows here are made up for the test."""

from __future__ import annotations

import datetime as dt

from strainline.operators import cleaning
from strainline.schemas import OBSERVATION_ROWS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
T1 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _rows(spark, rows):
    return spark.createDataFrame(
        [(d, t, m, p, date, v, "2026-03-01") for d, t, m, p, date, v in rows], OBSERVATION_ROWS
    )


LANDED = [
    # delivery, delivered_at, id, pos, date, value
    (1, T0, "AAA_D", 0, "2026-01-05", "1.5"),
    (1, T0, "AAA_D", 1, "2026-01-06", "2.5"),
    (2, T1, "AAA_D", 0, "2026-01-05", "9.25"),      # later delivery restates 01-05
    (2, T1, "AAA_D", 0, "2026-01-05", "9.25"),      # the same row landed twice
    (3, T1, "AAA_D", 0, "2026-01-06", "3.0"),       # same time as delivery 2, higher id wins
    (3, T1, "AAA_D", 1, "2026-01-06", "4.0"),       # same key twice in one delivery: pos 1 wins
    (4, T1, "BBB_Q", 0, "2026-01-01", "1e9"),       # overflow: delivery 4 rejected whole
    (4, T1, "BBB_Q", 1, "2026-04-01", "7"),
    (5, T0, "BBB_Q", 0, "2026-07-01", "8.00005"),   # rounds half away from zero
    (6, T1, "aaa_d", 0, "2026-01-07", "5"),         # not a catalog id (case)
    (7, T1, "AAA_D ", 0, "2026-01-07", "5"),        # not a catalog id (trailing blank)
    (8, T1, "CCC_M", 0, "2026-02-30", "5"),         # impossible day: dropped
    (8, T1, "CCC_M", 1, "2026-01-01", "."),         # missing marker: dropped
]


def test_dedupe_latest_rules(spark):
    clean = cleaning.clean_observations(_rows(spark, LANDED), keep=["delivered_at"])
    got = {
        (r.metric_id, str(r.observation_date)): (r.metric_value, r.delivery_id, r.pos)
        for r in cleaning.dedupe_latest(clean).collect()
    }
    assert got[("AAA_D", "2026-01-05")] == (9.25, 2, 0)
    assert got[("AAA_D", "2026-01-06")] == (4.0, 3, 1)
    assert got[("BBB_Q", "2026-01-01")] == (1e9, 4, 0)
    assert ("CCC_M", "2026-01-01") not in got


def test_reject_and_catalog_counts(spark):
    rows = _rows(spark, LANDED)
    counts = {r.metric_id: (r.fetched, r.dropped, r.kept) for r in cleaning.reject_counts(rows).collect()}
    assert counts["AAA_D"] == (6, 0, 6)
    assert counts["CCC_M"] == (2, 2, 0)
    catalog = spark.createDataFrame([("AAA_D",), ("BBB_Q",), ("CCC_M",)], "metric_id string")
    match = {r.metric_id: r.in_catalog for r in cleaning.catalog_match(rows, catalog).collect()}
    assert match == {"AAA_D": True, "BBB_Q": True, "CCC_M": True, "aaa_d": False, "AAA_D ": False}
