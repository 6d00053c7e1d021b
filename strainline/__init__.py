"""Spark-native analytics for indicator time series that report at mixed frequencies.

The package turns landed API payloads and text observations into a keyed fact table
(one latest value per series and date) and computes the analyses built on it: series
paired by date, a quarterly series carried forward over daily dates, whole-history
z-scores and the composite strain index that sums them.

Layout:
    functions/  column expressions (parsing, rounding, periods, redaction)
    sources/    table readers with explicit schemas, payload parsing, HTTP and JDBC
    operators/  DataFrame -> DataFrame building blocks
    sinks/      the fact store and CSV extracts
    plans/      jobs that read tables from a folder and return a result DataFrame
    streaming/  Structured Streaming refreshes that keep the fact table current
"""

__version__ = "0.1.0"
