"""The series fetch follows the retry rule and lands one fetch-log row per attempt.

No network is used: a stand-in getter answers from a table of canned replies, all made up
for the test (including the API key and the error texts).
"""

from __future__ import annotations
from strainline.sources import http

# Made-up replies per series: one entry per attempt, None for a timeout.
REPLIES = {
    "GOOD_D": [(200, '{"observations":[{"date":"2026-01-02","value":"5.5"}]}')],
    "FLAKY_M": [(503, "<html>busy</html>"), None, (200, '{"observations":[]}')],
    "DOWN_Q": [None, (500, "oops"), (404, "no such series")],
}
FAKE_KEY = "not-a-real-key-123"


def stand_in_service(replies: dict):
    """A getter answering each series' attempts in turn from ``replies``.

    It is built inside a function, so Spark ships it to the workers by value.
    """
    calls: dict[str, int] = {}

    def get(url: str, timeout: float):
        series = url.split("series_id=")[1].split("&")[0]
        n = calls.get(series, 0)
        calls[series] = n + 1
        reply = replies[series][n]
        if reply is None:
            raise TimeoutError("timed out")
        return reply

    return get


def test_retry_rule_and_waits():
    waits = []
    get = stand_in_service(REPLIES)
    rows = http.fetch_attempts("FLAKY_M", "u?series_id=FLAKY_M&api_key=k", get, sleep=waits.append)
    assert [r["attempt"] for r in rows] == [1, 2, 3]
    assert [r["status_code"] for r in rows] == [503, None, 200]
    assert waits == [2, 4]
    waits = []
    rows = http.fetch_attempts("GOOD_D", "u?series_id=GOOD_D&api_key=k", get, sleep=waits.append)
    assert len(rows) == 1 and rows[0]["error_text"] is None and waits == []
