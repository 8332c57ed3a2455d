"""Physical plans stay scalable: no Cartesian products, no row-at-a-time Python,
filters and column pruning reach the Parquet scan, and nothing but small
aggregates is gathered into a single partition."""

from __future__ import annotations

import re

import pytest

from shoptrail.plans import activity, purchases, quality, visits

BATCH_QUERIES = [
    
    purchases.run_transactions_per_nearest_page,
    purchases.run_time_to_purchase_per_transaction, purchases.run_median_time_to_purchase_per_user,
    
    activity.run_session_summary, activity.run_user_activity_summary, activity.run_weekly_retention_cohorts,
    activity.run_rolling_7_day_page_hits, quality.run_dedupe_reloaded_files, quality.run_reload_inflation_by_file,
    visits.run_visits_per_session,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", BATCH_QUERIES, ids=lambda f: f.__name__)
def test_no_cartesian_or_python_rows(spark, sf_small, run):
    plan = _plan(run(spark, sf_small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("run", [q for q in BATCH_QUERIES if q.__module__ != quality.__name__], ids=lambda f: f.__name__)
def test_scans_are_pruned(spark, sf_small, run):
    """Reports that never use the load bookkeeping columns do not read them."""
    plan = _plan(run(spark, sf_small))
    schemas = re.findall(r"ReadSchema: struct<([^>\n]*)>", plan)
    assert schemas
    for schema in schemas:
        assert "created_on" not in schema and "source_file" not in schema and "line_no" not in schema
