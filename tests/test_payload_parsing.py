"""Strict parsing of response bodies, and stamps that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from strainline.session import utc_wall_clock

ROW = '{"observations":[{"date":"2026-01-01","value":"1"}]}'
# Made-up bodies, some of them broken on purpose.
BODIES = {
    ROW: "rows",
    "\n\t" + ROW + "\n": "rows",
    ROW + " junk": "corrupt",
    ROW + ROW: "corrupt",
    ROW + ',"more":1': "corrupt",
    "": "corrupt",
    "{}": "empty",
    '{"observations":null}': "null",
    "[1]": "not_object",
    ROW[:-4]: "corrupt",
    # Objects that repeat a name: the last value counts.
    '{"units":"a","units":"b",' + ROW[1:]: "rows",
    '{"observations":null,' + ROW[1:]: "rows",
    ROW[:-1] + ',"observations":null}': "null",
    ROW[:-1] + ',"observations":[]}': "empty",
    ROW[:-1] + ',"observations":{"date":"2026-01-01"}}': "corrupt",
    '{"count":1,"count":2}': "empty",
    '[{"count":1,"count":2}]': "not_object",
    '{"units":"a","units":"b",' + ROW[1:-4]: "corrupt",
    '{"units":"a","units":"b"} {}': "corrupt",
    '{"units":"a","units":"b"},"more":1': "corrupt",
}


def test_stamp_across_the_end_of_summer_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        seconds = [1792889400, 1792890600]  # 2026-10-25 00:50 and 01:10 UTC
        times = spark.createDataFrame([(s,) for s in seconds], "s long").select(utc_wall_clock(F.timestamp_seconds("s")).cast("string").alias("t"))
        assert sorted(r["t"] for r in times.collect()) == ["2026-10-25 00:50:00", "2026-10-25 01:10:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
