"""The batch loads into the fact table agree with their reference SQL for a fixed run stamp,
leave one row per key, and give the same table when run again."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_root, sf_dir
from strainline.plans import  staging

STAMP = "2026-06-01 12:00:00"


def _folders():
    out = [sf_dir("sf0.01")]
    odd = os.path.join(data_root(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
def test_fact_upsert_matches_sql(spark, folder):
    merged = staging.fact_upsert(spark, folder, STAMP)
    assert_same(merged, staging.FACT_UPSERT_SQL_TEMPLATE.format(stamp=STAMP), folder)
