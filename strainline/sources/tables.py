"""Read the stored tables of a data folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strainline.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_stream_path(data_dir: str, name: str) -> str:
    """The path of table ``name`` as a file stream source.

    A file stream takes a plain path as its base folder, which fails when the table is
    one Parquet file; the same path written as a glob (one-letter class ``[t]``) names
    exactly the same file or folder and is accepted for both.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (one of ``strainline.schemas.TABLES``) from ``data_dir``.

    The schema is passed explicitly, so column pruning and filter pushdown reach the
    Parquet scan and no file footer is sampled for inference.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
