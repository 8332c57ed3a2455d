"""The four shop reports: hand-checked answers, DuckDB check SQL, and laws."""

from __future__ import annotations

import pytest
from tests.fixtures import frames


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_hand_fixture_companion_reports(spark):
    from shoptrail.plans import purchases
    v, t = frames(spark)
    assert as_dict(purchases.transactions_per_nearest_page(v, t), "page", "trans_per_page") == {
        "Home": 3, "Cart": 2, "Item": 1}
    assert as_dict(purchases.time_to_purchase_per_transaction(v, t), "user_id", "purchase_time_per_user") == {
        "U1": 25.0, "U2": 40.0, "U5": -50.0}
