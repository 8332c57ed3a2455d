"""The history of the reports keeps no more rows than it needs."""

from __future__ import annotations

from shoptrail.plans import history
from tests.fixtures import TRANSACTIONS, frames


def test_only_views_of_sessions_with_purchases_are_kept_for_credits(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(history, "written_table", lambda df, name: kept.setdefault(name, df))
    history.report_history(*frames(spark))
    sessions = {(r.user_id, r.session_id) for r in kept["view-loads"].collect()}
    assert sessions == {row[:2] for row in TRANSACTIONS} - {("U4", "S5")}
