"""The audit of the published reports compares them with reports over clean rows."""

from __future__ import annotations

from shoptrail.plans import monitoring
from tests.fixtures import frames


def test_only_rows_per_user_are_repeated_for_the_subtotals(spark):
    # U1's first session goes on in the next week and sees two types of pages
    views, transactions = frames(spark, extra_views=[("U1", "S1", 100 + 7 * 86400, "Home")])
    catalogue = spark.createDataFrame([("Home", "start"), ("Item", "product")], "page string, page_type string")
    cube = monitoring.shop_dashboard_cube(views, transactions, catalogue)
    totals = {(str(r.week), r.page_type, r.purchased): (r.views, r.sessions, r.users) for r in cube.collect()}
    assert totals["None", None, None] == (13, 6, 4)
    assert totals["None", "start", None] == (5, 4, 2)
    assert totals["None", None, True] == (12, 5, 3)
    assert "session_id" not in cube._jdf.queryExecution().optimizedPlan().toString().split("Generate")[0]
