"""Bucketed ordered scans equal the single-window forms, whatever the bucket width."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoptrail.functions.validity import counted_transactions, counted_views
from shoptrail.operators import sequence
from shoptrail.sources import stores
from tests.compare import assert_same_frames
from tests.fixtures import frames


def _grouped(steps):
    return steps.groupBy("from_page", "to_page").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize("bucket", [1, 7, 60, 3600])
def test_transitions_any_bucket(spark, sf_small, bucket):
    v = counted_views(stores.page_views(spark, sf_small))
    assert_same_frames(
        _grouped(sequence.page_transitions(v, bucket_seconds=bucket)),
        _grouped(sequence.page_transitions_single_window(v)),
    )


def _nearest_brute(views, transactions):
    """Pairwise form: every view of the session, ordered by distance, time, page."""
    t = transactions.withColumn("tid", F.monotonically_increasing_id())
    p = t.join(views.select("user_id", "session_id", F.col("timestamp").alias("vts"), "page"), ["user_id", "session_id"])
    p = p.withColumn("d", F.abs(F.col("timestamp").cast("long") - F.col("vts").cast("long")))
    w = Window.partitionBy("tid").orderBy("d", "vts", "page")
    best = p.withColumn("rn", F.row_number().over(w)).where("rn = 1")
    return best.select("user_id", "session_id", "timestamp", "transaction", "page")


@pytest.mark.parametrize("bucket", [1, 5, 100, 3600])
def test_nearest_view_any_bucket(spark, sf_small, bucket):
    v = counted_views(stores.page_views(spark, sf_small))
    t = counted_transactions(stores.shop_transactions(spark, sf_small))
    got = sequence.nearest_view(v, t, carry=("transaction",), bucket_seconds=bucket)
    assert_same_frames(got.select("user_id", "session_id", "timestamp", "transaction", "page"), _nearest_brute(v, t))


def test_nearest_view_hand_fixture(spark):
    v, t = frames(spark)
    got = sequence.nearest_view(counted_views(v), counted_transactions(t), bucket_seconds=10)
    credits = {}
    for r in got.collect():
        credits[r.page] = credits.get(r.page, 0) + 1
    assert credits == {"Home": 3, "Cart": 2, "Item": 1}
