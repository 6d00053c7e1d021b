"""Dashboard extracts read back equal to their sources, sorted, with a header, and the
summary counts what was written."""

from __future__ import annotations

import glob
import os
import tempfile

from conftest import rows_of, sf_dir
from strainline.plans import analysis, extracts
from strainline.sources.tables import read_table


def test_extracts_round_trip(spark):
    out = tempfile.mkdtemp(prefix="strainline-extracts-")
    summary = {r.extract: r for r in extracts.dashboard_extracts(spark, sf_dir(), out).collect()}
    facts = read_table(spark, sf_dir(), "indicator_facts")
    sources = {
        "zscore_data": analysis.strain_index_of(facts),
        "financial_strain_data": analysis.strain_pair_of(facts),
        "raw_indicators_data": facts,
    }
    assert set(summary) == set(sources)
    for name, source in sources.items():
        path = os.path.join(out, name)
        back = spark.read.schema(source.schema).option("header", True).csv(path)
        assert rows_of(back.collect()) == rows_of(source.collect())
        assert summary[name].row_count == source.count()
        low, high = source.selectExpr("min(observation_date)", "max(observation_date)").first()
        assert (summary[name].first_date, summary[name].last_date) == (low, high)
        # Part files hold consecutive date ranges in name order, each sorted inside.
        previous = None
        for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
            with open(part) as fh:
                header, *lines = fh.read().splitlines()
            assert header.startswith("observation_date") or "observation_date" in header.split(",")
            col = header.split(",").index("observation_date")
            keys = [line.split(",")[col] for line in lines]
            assert keys == sorted(keys)
            if keys:
                assert previous is None or previous <= keys[0]
                previous = keys[-1]
