"""Fetch each catalog series' whole history from the statistics service, in parallel by series.

The fetch is a source partitioned by series: the catalog ids are spread over a bounded
number of partitions (which bounds the request rate), and each task requests its series
one after the other with ``mapInPandas``. Every attempt becomes one row of the fetch log
(the ``api_responses`` layout), so what was fetched is landed once and every later step
(decision, parsing, cleaning, loading) is the same job that runs over a recorded log.
A retried task fetches again, so callers write the result before using it.

Retry rule: at most ``max_attempts`` attempts per series; an attempt fails on a transport
error, a timeout or any status other than 200; after failed attempt k the client waits
``base_delay ** k`` seconds, and there is no wait after the last attempt.
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.functions.redact import API_KEY_MASK
from strainline.presets import BASE_DELAY_SECONDS, MAX_ATTEMPTS
from strainline.schemas import API_RESPONSES

TIMEOUT_SECONDS = 10

# A getter takes a URL and a timeout and returns (status, body); it raises OSError (or a
# subclass such as a timeout) when the request does not complete.
Getter = Callable[[str, float], tuple[int, str]]


def urllib_get(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``; a non-200 answer is returned with its status, not raised."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def series_url(base_url: str, series_id: str, api_key: str) -> str:
    query = urllib.parse.urlencode({"series_id": series_id, "api_key": api_key, "file_type": "json"})
    return f"{base_url}?{query}"


def fetch_attempts(
    series_id: str,
    url: str,
    get: Getter,
    max_attempts: int = MAX_ATTEMPTS,
    base_delay: float = BASE_DELAY_SECONDS,
    timeout: float = TIMEOUT_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
) -> list[dict]:
    """The attempts made for one series under the retry rule, as fetch-log fields."""
    out = []
    for attempt in range(1, max_attempts + 1):
        requested = dt.datetime.now(dt.timezone.utc)
        start = time.monotonic()
        status, body, error = None, None, None
        try:
            status, body = get(url, timeout)
            if status != 200:
                error = f"HTTP {status} for url: {url}"
        except (OSError, http.client.HTTPException) as err:  # a cut-off download is a failed attempt
            error = f"{type(err).__name__}: {err} for url: {url}"
        out.append({
            "metric_id": series_id,
            "attempt": attempt,
            "requested_at": requested,
            "status_code": status,
            "latency_ms": int((time.monotonic() - start) * 1000),
            "body": body,
            "error_text": error,
        })
        if status == 200:
            break
        if attempt < max_attempts:
            sleep(base_delay ** attempt)
    return out


def fetch_histories(
    catalog: DataFrame,
    base_url: str,
    api_key: str,
    run_id: int,
    partitions: int = 8,
    get: Getter = urllib_get,
    max_attempts: int = MAX_ATTEMPTS,
    base_delay: float = BASE_DELAY_SECONDS,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """One fetch-log row per attempt for every series of ``catalog`` in run ``run_id``.

    ``response_id`` is a 64-bit hash of (run_id, metric_id, attempt), the triple that
    identifies an attempt, so it is the same whenever the rows are computed. Error texts
    keep the URL with its key masked, so the secret never reaches the log.
    """
    ids = catalog.select("metric_id").distinct().repartition(partitions, "metric_id")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for series_id in batch["metric_id"]:
                rows = []
                url = series_url(base_url, series_id, api_key)
                for row in fetch_attempts(series_id, url, get, max_attempts, base_delay, timeout):
                    if row["error_text"]:
                        row["error_text"] = row["error_text"].replace(
                            f"api_key={urllib.parse.quote_plus(api_key)}", API_KEY_MASK
                        )
                    rows.append(row)
                yield pd.DataFrame(rows, columns=[
                    "metric_id", "attempt", "requested_at", "status_code", "latency_ms",
                    "body", "error_text",
                ])

    schema = (
        "metric_id string, attempt int, requested_at timestamp, status_code int, "
        "latency_ms int, body string, error_text string"
    )
    return (
        ids.mapInPandas(fetch, schema)
        .withColumn("run_id", F.lit(run_id).cast("bigint"))
        .withColumn("response_id", F.xxhash64("run_id", "metric_id", "attempt"))
        .select(*[f.name for f in API_RESPONSES.fields])
    )
