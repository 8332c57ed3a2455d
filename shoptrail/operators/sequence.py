"""Ordered scans within a session that stay parallel when one session is huge.

A plain window ``partitionBy(user_id, session_id)`` sends every row of a
session to one task; a monitoring account or a bot can own a large share of all
rows, so that task would sort a large slice of the data alone.  The operators
here split each session into fixed time buckets (an hour by default):

1. a window per (session, bucket) finds neighbours inside the bucket;
2. a per-bucket summary (first and last row of the bucket, one row per
   non-empty bucket) is scanned with a window per session to find the
   neighbour in the nearest non-empty bucket before or after;
3. rows without a neighbour inside their bucket take it from that summary.

Step 2 sees one row per non-empty hour of a session, so its size is bounded by
the session's time span, not by its row count.  The result is the same as the
single-window form, which tests check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.validity import SESSION

#: Width of the time buckets that split a session, in seconds.
BUCKET_SECONDS = 3600


def _bucket(ts: str, seconds: int) -> Column:
    return F.floor(F.col(ts).cast("long") / seconds)


def consecutive_views(views: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every pair of consecutive views of a session: ``from_ts, from_page, to_ts, to_page``.

    Views are ordered by (timestamp, page); rows equal in both are
    interchangeable, so repeats give steps between equal pages.  ``views``
    must already hold only counted rows.  Returns the session columns and the
    four step columns, one row per step.
    """
    keys = [*SESSION, "b"]
    v = views.select(*SESSION, "timestamp", "page").withColumn("b", _bucket("timestamp", bucket_seconds))

    w = Window.partitionBy(*keys).orderBy("timestamp", "page")
    in_bucket = v.select(
        *SESSION, F.lag("timestamp").over(w).alias("from_ts"), F.lag("page").over(w).alias("from_page"),
        F.col("timestamp").alias("to_ts"), F.col("page").alias("to_page"),
    )
    inner = in_bucket.where(F.col("from_ts").isNotNull())

    ends = v.groupBy(*keys).agg(
        F.min(F.struct("timestamp", "page")).alias("first"), F.max(F.struct("timestamp", "page")).alias("last")
    )
    across = ends.withColumn("prev_last", F.lag("last").over(Window.partitionBy(*SESSION).orderBy("b")))
    cross = across.where(F.col("prev_last").isNotNull()).select(
        *SESSION,
        F.col("prev_last.timestamp").alias("from_ts"), F.col("prev_last.page").alias("from_page"),
        F.col("first.timestamp").alias("to_ts"), F.col("first.page").alias("to_page"),
    )
    return inner.unionByName(cross)


def page_transitions(views: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """All consecutive (from_page, to_page) steps of each session, with multiplicity.

    Returns ``from_page, to_page, n`` where ``n`` rows with equal pages may be
    summed.  ``views`` must already hold only counted rows.
    """
    steps = consecutive_views(views, bucket_seconds)
    return steps.select("from_page", "to_page", F.lit(1).cast("long").alias("n"))


def page_transitions_single_window(views: DataFrame) -> DataFrame:
    """Plain form of :func:`page_transitions` with one window per session, for checks."""
    w = Window.partitionBy(*SESSION).orderBy("timestamp", "page")
    lagged = views.withColumn("from_page", F.lag("page").over(w))
    return lagged.where(F.col("from_page").isNotNull()).select(
        "from_page", F.col("page").alias("to_page"), F.lit(1).cast("long").alias("n")
    )


def nearest_view(
    views: DataFrame,
    transactions: DataFrame,
    carry: tuple[str, ...] = (),
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Attach to each transaction the view of its session nearest in time.

    The nearest view has the smallest absolute time difference; ties go to the
    earlier view, then to the page first in code-point order.  Transactions of
    sessions without a view are dropped.  Returns the session, the
    transaction's ``timestamp``, the ``carry`` columns of the transaction, and
    ``page`` / ``view_timestamp`` of the chosen view.  Both inputs must already
    hold only counted rows.
    """
    keys = [*SESSION, "b"]
    # Only sessions with a transaction matter; drop the other views before sorting.
    views = views.join(transactions.select(*SESSION).distinct(), list(SESSION), "left_semi")
    vs = views.select(
        *SESSION,
        "timestamp",
        F.lit(1).alias("is_view"),
        F.struct(F.col("timestamp").alias("ts"), F.col("page").alias("page")).alias("view"),
        *[F.lit(None).cast("string").alias(c) for c in carry],
    )
    ts = transactions.select(
        *SESSION,
        "timestamp",
        F.lit(0).alias("is_view"),
        F.lit(None).cast("struct<ts:int,page:string>").alias("view"),
        *[F.col(c) for c in carry],
    )
    rows = vs.unionByName(ts).withColumn("b", _bucket("timestamp", bucket_seconds))

    # Inside a bucket: views sort before transactions of the same second, so the
    # previous view may share the transaction's second (distance 0).  Views of
    # one second are ordered by page descending for the look-back (the last one
    # seen is the smallest page) and ascending for the look-ahead.
    back = Window.partitionBy(*keys).orderBy(
        "timestamp", F.desc("is_view"), F.desc("view.page")
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = Window.partitionBy(*keys).orderBy(
        "timestamp", F.desc("is_view"), F.asc("view.page")
    ).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    scanned = rows.withColumn("prev_in", F.last("view", ignorenulls=True).over(back)).withColumn(
        "next_in", F.first("view", ignorenulls=True).over(ahead)
    )
    trans = scanned.where(F.col("is_view") == 0)

    # Per bucket: the last view (latest second, smallest page) and the first
    # view (earliest second, smallest page); then the nearest non-empty bucket
    # before and after each bucket.
    per_bucket = rows.groupBy(*keys).agg(
        F.min(F.when(F.col("is_view") == 1, F.struct((-F.col("timestamp").cast("long")).alias("nts"), F.col("view.page").alias("page")))).alias("last_v"),
        F.min("view").alias("first_v"),
    )
    w_prev = Window.partitionBy(*SESSION).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    w_next = Window.partitionBy(*SESSION).orderBy("b").rowsBetween(1, Window.unboundedFollowing)
    linked = per_bucket.select(
        *keys,
        F.last("last_v", ignorenulls=True).over(w_prev).alias("prev_b"),
        F.first("first_v", ignorenulls=True).over(w_next).alias("next_b"),
    )
    j = trans.join(linked, keys, "left")
    prev_ts = F.coalesce(F.col("prev_in.ts").cast("long"), -F.col("prev_b.nts"))
    prev_page = F.coalesce(F.col("prev_in.page"), F.col("prev_b.page"))
    next_ts = F.coalesce(F.col("next_in.ts"), F.col("next_b.ts")).cast("long")
    next_page = F.coalesce(F.col("next_in.page"), F.col("next_b.page"))
    t = F.col("timestamp").cast("long")
    take_prev = prev_ts.isNotNull() & (next_ts.isNull() | ((t - prev_ts) <= (next_ts - t)))
    chosen = j.select(
        *SESSION,
        "timestamp",
        *carry,
        F.when(take_prev, prev_page).otherwise(next_page).alias("page"),
        F.when(take_prev, prev_ts).otherwise(next_ts).alias("view_timestamp"),
    )
    return chosen.where(F.col("page").isNotNull())
