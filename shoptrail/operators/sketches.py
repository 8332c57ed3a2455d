"""Bounded-memory summaries: frequent items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items that a summary tracks by default; estimates are at most 3.5 / 4096 of all rows too high.
TRACKED = 4096


def frequent_items(df: DataFrame, item: str, min_share: float, tracked: int = TRACKED) -> DataFrame:
    """Items that make up at least ``min_share`` of all rows, as (``item``, ``estimate``), from one pass.

    Spark's frequent-items sketch never estimates a count too low, and at most
    ``3.5 / tracked`` of all rows too high.  So no item above the share is missed,
    and none further below it than that appears.
    """
    most = int(1 / min_share)
    found = df.agg(F.expr(f"approx_top_k(`{item}`, {most}, {tracked})").alias("top"), F.count(item).alias("n"))
    return found.select("n", F.inline("top")).where(F.col("count") >= min_share * F.col("n")).select("item", F.col("count").cast("double").alias("estimate"))
