"""Approximate reports for dashboards over the full history.

* distinct visitors per page use HyperLogLog sketches that count small groups
  exactly; active users per day use ``approx_count_distinct`` with a 1% relative
  standard deviation.  The state per group stays at a few kilobytes;
* heavy-hitter pages use Spark's frequent-items sketch.
Quantiles of time to purchase live with the other purchase reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.calendar import event_date
from shoptrail.functions.validity import counted_transactions, counted_views
from shoptrail.operators.sketches import frequent_items
from shoptrail.sources import stores

#: Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01


def approx_distinct_users_per_page(views: DataFrame, log2_cells: int = 14) -> DataFrame:
    """Estimated distinct users with a counted view, per page."""
    return counted_views(views).groupBy("page").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log2_cells))).cast("double").alias("users_estimate")
    )


def approx_daily_active_users(views: DataFrame, transactions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users per UTC day with a counted view or purchase."""
    v = counted_views(views).select("user_id", event_date().alias("event_date"))
    t = counted_transactions(transactions).select("user_id", event_date().alias("event_date"))
    return v.unionByName(t).groupBy("event_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users_estimate")
    )


#: Share of all counted views that makes a page a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def approx_top_pages(views: DataFrame, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Pages with at least ``min_share`` of all counted views, from one bounded-memory pass."""
    hits = frequent_items(counted_views(views), "page", min_share)
    return hits.select(F.col("item").alias("page"), F.col("estimate").alias("page_count_estimate"))


def run_approx_distinct_users_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_users_per_page(stores.page_views(spark, tables_dir))


def run_approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_active_users(stores.page_views(spark, tables_dir), stores.shop_transactions(spark, tables_dir))


def run_approx_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_pages(stores.page_views(spark, tables_dir))
