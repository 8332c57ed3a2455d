"""Column functions: rounding, calendar helpers and the stored-table contract."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoptrail.functions import (
    enforce_contract, event_date, hour_of_day, utc_date_of_timestamp, week_start,
)
from tests.fixtures import frames


def test_calendar_independent_of_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.range(1).select(
            event_date(F.lit(1738540800)).alias("d"),       # 2025-02-03 00:00:00 UTC, a Monday
            event_date(F.lit(-1)).alias("neg"),
            hour_of_day(F.lit(1738540800 + 5 * 3600 + 59)).alias("h"),
            week_start(F.lit(1738540800 + 6 * 86400)).alias("w"),
            utc_date_of_timestamp(F.lit(dt.datetime(2025, 2, 3, 1, 0, tzinfo=dt.timezone.utc))).alias("u"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.d == dt.date(2025, 2, 3) and row.neg == dt.date(1969, 12, 31)
    assert row.h == 5 and row.w == dt.date(2025, 2, 3) and row.u == dt.date(2025, 2, 3)


def test_enforce_contract(spark):
    # made-up rows: one valid view and one failing each check
    v, _ = frames(spark, extra_views=[(None, "S", 1, "P"), ("U", None, 1, "P"), ("U", "S", None, "P"),
                                      ("U", "S", 1, None), ("U", "S", 1, "x" * 51), ("U" * 51, "S", 1, "P")])
    valid, rejected = enforce_contract(v, "views")
    assert valid.count() == 12
    assert sorted(r.reason for r in rejected.collect()) == sorted(
        ["user_id", "session_id", "timestamp", "page", "page", "user_id"])
    _, t = frames(spark, extra_transactions=[("U", "S", 1, "AB"), ("U", "S", 1, None)])
    valid_t, rejected_t = enforce_contract(t, "transactions")
    assert valid_t.count() == 7 and [r.reason for r in rejected_t.collect()] == ["transaction", "transaction"]
