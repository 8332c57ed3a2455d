"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import numpy as np

from shoptrail.plans import activity, approximate, purchases
from tests.compare import duck
from shoptrail.plans.sqlparts import COUNTED_CTES_SQL


def test_distinct_users_within_5_percent(spark, sf_mid):
    est = {r.page: r.users_estimate for r in approximate.run_approx_distinct_users_per_page(spark, sf_mid).collect()}
    exact = {r.page: r.users for r in activity.run_distinct_users_per_page(spark, sf_mid).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_daily_active_users_within_5_percent(spark, sf_mid):
    est = {r.event_date: r.active_users_estimate for r in approximate.run_approx_daily_active_users(spark, sf_mid).collect()}
    exact = {r.event_date: r.active_users for r in activity.run_daily_active_users(spark, sf_mid).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_hitters_small_capacity_many_tasks(spark, sf_mid):
    """Small summaries merged from many tasks keep the stated error."""
    from shoptrail.functions import counted_views
    from shoptrail.operators.sketches import frequent_items
    from shoptrail.sources import stores
    v = counted_views(stores.page_views(spark, sf_mid)).select("page").repartition(16)
    got = {r.item: r.estimate for r in frequent_items(v, "page", 0.05, tracked=256).collect()}
    exact = {r.page: r.n for r in v.groupBy("page").count().withColumnRenamed("count", "n").collect()}
    n = sum(exact.values())
    for page, c in exact.items():
        if c >= 0.05 * n:
            assert page in got
    for page, e in got.items():
        assert exact[page] <= e <= exact[page] + n * 3.5 / 256


def test_quantiles_rank_error(spark, sf_mid):
    rows = approximate  # keep import used
    got = {r.quantile: r.value for r in purchases.run_approx_time_to_purchase_quantiles(spark, sf_mid).collect()}
    times = duck(sf_mid).sql(f"""
        with {COUNTED_CTES_SQL},
        f as (select user_id, session_id, min("timestamp")::bigint fv from v group by all)
        select t."timestamp"::bigint - f.fv as d from t join f using (user_id, session_id)""").fetchall()
    times = np.sort(np.array([r[0] for r in times]))
    n = len(times)
    assert set(got) == {0.5, 0.9, 0.99}
    for q, value in got.items():
        lo = np.searchsorted(times, value, "left") + 1
        hi = np.searchsorted(times, value, "right")
        assert lo <= hi, "value is one of the times"
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
