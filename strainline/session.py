"""Session-level helpers: the shared work folder and UTC time conversion."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables below it, so that every executor can read them and lineage
    is cut by a written table rather than a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the work root for one run of ``job``."""
    return f"{work_root(spark)}/strainline/{job}/{uuid.uuid4().hex}"


def utc_wall_clock(ts: Column) -> Column:
    """An instant (TIMESTAMP) as UTC wall-clock time without zone (TIMESTAMP_NTZ).

    Counted from the epoch, so the session's time zone and its changes don't matter.
    """
    seconds = (F.unix_micros(ts).cast("decimal(18,0)") * F.lit("0.000001").cast("decimal(7,6)")).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
