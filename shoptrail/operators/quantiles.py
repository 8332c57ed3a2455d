"""Exact per-group medians without gathering a group's values in one task.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, so a group with a huge number of distinct values sits in one task.
Here the median is found in two bounded steps:

1. values are counted per (group, value bucket) and a window over each
   group's non-empty buckets (one row per bucket) finds the buckets that hold
   the two middle ranks;
2. a window over the distinct values of just those buckets (at most
   ``bucket_width`` values each) picks the exact values at those ranks.

For an even count the median is the mean of the two middle values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Width of the value buckets (for times in seconds: one hour).
BUCKET_WIDTH = 3600


def median_by(
    df: DataFrame, key: str, value: str, weight: str | Column | None = None, bucket_width: int = BUCKET_WIDTH
) -> DataFrame:
    """Per ``key``: ``n`` (total weight) and the exact weighted ``median`` of integer ``value``."""
    w = F.lit(1) if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    counts = df.groupBy(key, value).agg(F.sum(w).cast("long").alias("n"))
    counts = counts.withColumn("bkt", F.floor(F.col(value).cast("long") / bucket_width))
    buckets = counts.groupBy(key, "bkt").agg(F.sum("n").alias("bn"))
    by_key = Window.partitionBy(key)
    cum = buckets.select(
        key,
        "bkt",
        "bn",
        F.coalesce(
            F.sum("bn").over(by_key.orderBy("bkt").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("before"),
        F.sum("bn").over(by_key).alias("total"),
    ).withColumn("lo", F.floor((F.col("total") - 1) / 2)).withColumn("hi", F.floor(F.col("total") / 2))

    def holds(rank: str) -> Column:
        return (F.col("before") <= F.col(rank)) & (F.col(rank) < F.col("before") + F.col("bn"))

    chosen = cum.where(holds("lo") | holds("hi")).select(key, "bkt", "before", "total", "lo", "hi")
    inside = counts.join(chosen, [key, "bkt"])
    end = F.col("before") + F.sum("n").over(
        Window.partitionBy(key, "bkt").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = inside.withColumn("end", end).withColumn("start", F.col("end") - F.col("n"))

    def at(rank: str) -> Column:
        return F.max(F.when((F.col("start") <= F.col(rank)) & (F.col(rank) < F.col("end")), F.col(value)))

    picked = ranked.groupBy(key).agg(F.max("total").alias("n"), at("lo").alias("lo_v"), at("hi").alias("hi_v"))
    return picked.select(
        key, F.col("n").cast("long").alias("n"), ((F.col("lo_v") + F.col("hi_v")) / 2.0).alias("median")
    )
