"""Calendar reporting periods of a date."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def reporting_year(d: Column | str) -> Column:
    return F.year(d).cast("int")


def reporting_quarter(d: Column | str) -> Column:
    """1 for January to March, 2 for April to June, 3 for July to September, else 4."""
    return F.quarter(d).cast("int")
