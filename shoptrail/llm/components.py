"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.session import work_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) for every id in ``links`` (``a``, ``b``).

    Each round ties the neighbours of a node to the smallest of them, first the
    larger ones, then the smaller ones.  Only minima are aggregated, so a node
    with very many links needs no more room than any other.  Rounds end when no
    link changes; their number grows with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    folder = work_folder(spark, "components")
    forward = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    seen, step = None, 0
    while True:
        both = forward.unionAll(forward.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        larger = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest, "u")
        forward = smaller.select(F.col("v").alias("u"), F.col("low").alias("v")).unionAll(lowest.select("u", F.col("low").alias("v")))
        forward.where("u <> v").distinct().write.parquet(f"{folder}/{step}")
        forward = spark.read.parquet(f"{folder}/{step}")
        state = forward.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, step = state, step + 1
    roots = forward.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return forward.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(roots)
