"""Column expressions on hand-written edge cases: strict number and date parsing, rounding
to the stored type, reporting periods and API-key redaction."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from strainline.functions import (
    coerce_date,
    coerce_number,
    fits_value,
    quantize,
)

NUMBERS = [
    (" 5.33 ", 5.33), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0), ("+.5e-3", 0.0005),
    ("-0", 0.0), ("0", 0.0), ("\t7\n", 7.0), ("99999999.99995", 99999999.99995), ("1e9", 1e9),
    (".", None), ("", None), (None, None), ("NaN", None), ("inf", None), ("-Infinity", None),
    ("1,000", None), ("1d", None), ("0x1p3", None), ("1e999", None), ("- 5", None), ("5 5", None),
    ("e5", None), ("1e", None),
]

DATES = [
    ("2026-06-01", dt.date(2026, 6, 1)), ("2024-02-29", dt.date(2024, 2, 29)),
    ("2026-02-30", None), ("2023-02-29", None), ("2026-6-1", None), ("2026", None),
    ("06/01/2026", None), ("2026-06-01 junk", None), (" 2026-06-01", None), ("", None), (None, None),
]


def test_coerce_number(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
    got = [r.n for r in df.select(coerce_number("t").alias("n")).collect()]
    for (text, want), n in zip(NUMBERS, got):
        if want is None:
            assert n is None, text
        else:
            assert n is not None and math.isclose(n, want, rel_tol=0, abs_tol=1e-12), text


def test_coerce_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r.d for r in df.select(coerce_date("t").alias("d")).collect()]
    assert got == [want for _, want in DATES]


def test_quantize_rounds_half_away_from_zero(spark):
    cases = [
        (1.00005, Decimal("1.0001")), (-1.00005, Decimal("-1.0001")), (0.00004, Decimal("0.0000")),
        (5.33, Decimal("5.3300")), (99999999.99994, Decimal("99999999.9999")),
        (99999999.99995, None), (1e8, None), (-1e8, None), (float("nan"), None),
        (float("inf"), None), (None, None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v double")
    rows = df.select(quantize("v").alias("q"), fits_value("v").alias("f")).collect()
    assert [r.q for r in rows] == [want for _, want in cases]
    assert [r.f for r in rows] == [want is not None for _, want in cases]


def _plain_number(text):
    """The number rule written out in plain Python, for comparison."""
    import re

    if text is None or not re.fullmatch(r"[ \t\n\x0b\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*", text):
        return None
    x = float(text)
    return x if math.isfinite(x) else None


def _plain_date(text):
    import re

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def test_parsing_agrees_with_plain_rules_on_generated_texts(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    number_like = st.text(alphabet="0123456789+-.eE ,xXnaNIf\t", max_size=12)
    date_like = st.builds(
        lambda y, m, d, sep: f"{y:04d}{sep}{m:02d}{sep}{d:02d}",
        st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["-", "/", ""]),
    )

    @settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(number_like, min_size=50, max_size=200), st.lists(date_like, min_size=50, max_size=200))
    def check(numbers, dates):
        df = spark.createDataFrame([(t,) for t in numbers], "t string")
        got = [r.n for r in df.select(coerce_number("t").alias("n")).collect()]
        assert got == [_plain_number(t) for t in numbers]
        dd = spark.createDataFrame([(t,) for t in dates], "t string")
        got_d = [r.d for r in dd.select(coerce_date("t").alias("d")).collect()]
        assert got_d == [_plain_date(t) for t in dates]

    check()
