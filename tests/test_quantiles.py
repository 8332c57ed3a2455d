"""Exact bucketed medians equal the plain median for any bucket width."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoptrail.operators.quantiles import median_by
from tests.compare import assert_same_frames


@pytest.mark.parametrize("width", [1, 7, 3600, 10**9])
def test_median_by_any_width(spark, width):
    # made-up groups: odd and even counts, repeated values, negatives, weights, a single value
    rows = [("a", v, 1) for v in [5, 1, 3, 3, 9]] + [("b", v, 1) for v in [-10, 4, 4, 100]] + \
           [("c", 7, 3), ("c", -2, 1)] + [("d", 2147483647, 1)] + [("e", v, 2) for v in range(-50, 50, 3)]
    df = spark.createDataFrame(rows, "k string, v long, w long")
    got = median_by(df, "k", "v", weight="w", bucket_width=width)
    want = df.groupBy("k").agg(F.sum("w").cast("long").alias("n"),
                               F.percentile(F.col("v"), F.lit(0.5), F.col("w")).alias("median"))
    assert_same_frames(got, want)
