"""Reports kept current as page views and transactions stream in.

* :func:`start_users_per_page` - distinct sessions per page.  Spark's streaming
  deduplication keeps the (session, page) pairs seen so far in the checkpointed
  state store, and a streaming aggregation counts them per page; the result
  table is replaced after each micro-batch.
* :func:`start_hourly_page_hits` - views per page and UTC hour.  A view counts
  unless its load time (``created_on``) is more than the allowed lateness after
  the end of its hour.  The rule depends only on the row, so the outcome does not
  depend on how rows fall into micro-batches.  Partial counts and the number of
  dropped rows are written per micro-batch; a window is published as final once
  the stream's load time has passed its deadline.

Everything a micro-batch writes is a replaceable batch partition, so a replay
after a failure neither loses nor double counts rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.validity import SESSION, counted_views
from shoptrail.streaming.batches import BATCH_ID, read_batches, write_batch

#: How long after the end of its hour a view may still be loaded and counted.
ALLOWED_LATENESS = _dt.timedelta(hours=48)


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool, mode: str = "append"):
    w = df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# --------------------------------------------------------------------------- visitors per page
def start_users_per_page(views: DataFrame, result_path: str, checkpoint: str, available_now: bool = True):
    """Keep ``result_path`` equal to distinct sessions per page over all views streamed so far."""
    pairs = counted_views(views).select(*SESSION, "page").dropDuplicates([*SESSION, "page"])
    counts = pairs.groupBy("page").agg(F.count(F.lit(1)).alias("user_per_page_count"))

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(result_path)

    return _start(counts, publish, checkpoint, available_now, mode="complete")


# --------------------------------------------------------------------------- hourly page hits
def _hour_start(seconds: str) -> F.Column:
    return F.timestamp_seconds(F.floor(F.col(seconds).cast("long") / 3600) * 3600)


_PARTIALS = "window_start timestamp, page string, n long, window_day date"


def _window_day() -> F.Column:
    """UTC day of the window, a partition column of the partial counts."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("window_start") / 86400).cast("int")).alias("window_day")


def hourly_partials(views: DataFrame, lateness: _dt.timedelta = ALLOWED_LATENESS) -> DataFrame:
    """Counted views of a frame split into accepted counts per (hour, page) and dropped rows."""
    v = counted_views(views).select(_hour_start("timestamp").alias("window_start"), "page", "created_on")
    deadline = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + F.lit(lateness)
    return v.withColumn("accepted", F.col("created_on") <= deadline).groupBy("window_start", "page", "accepted").agg(
        F.count(F.lit(1)).alias("n")
    )


def start_hourly_page_hits(
    views: DataFrame, root: str, checkpoint: str, available_now: bool = True, lateness: _dt.timedelta = ALLOWED_LATENESS
):
    """Stream hourly page views into ``root``: partial counts, drops and final windows."""
    partials_path, final_path, progress_path = f"{root}/partials", f"{root}/final", f"{root}/progress"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = hourly_partials(batch, lateness).cache()
        write_batch(
            parts.where("accepted").select("window_start", "page", "n", _window_day()), partials_path, batch_id, ("window_day",)
        )
        stats = batch.agg(F.max("created_on").alias("max_created_on")).withColumn(
            "dropped", F.lit(parts.where(~F.col("accepted")).agg(F.sum("n")).first()[0] or 0).cast("long")
        )
        write_batch(stats, progress_path, batch_id)
        parts.unpersist()
        progress = read_batches(spark, progress_path, "max_created_on timestamp, dropped long")
        before = progress.where(F.col(BATCH_ID) < batch_id).agg(F.max("max_created_on")).first()[0]
        now = progress.agg(F.max("max_created_on")).first()[0]
        if now is None:
            return
        deadline = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + F.lit(lateness)
        closing = deadline < F.lit(now)
        totals = read_batches(spark, partials_path, _PARTIALS)
        if before is not None:
            closing = closing & (deadline >= F.lit(before))
            # Only windows whose deadline fell in [before, now) close now: read just their days.
            # (one extra day of margin: collected timestamps are in the Python process's zone)
            first_day = (before - lateness - _dt.timedelta(hours=1)).date() - _dt.timedelta(days=1)
            totals = totals.where(F.col("window_day") >= F.lit(first_day))
        final = totals.where(closing).groupBy("window_start", "page").agg(F.sum("n").cast("long").alias("page_count"))
        write_batch(final, final_path, batch_id)

    return _start(views, step, checkpoint, available_now)


def hourly_page_hits_result(spark: SparkSession, root: str) -> DataFrame:
    """All accepted views per (hour, page) so far, final or not."""
    totals = read_batches(spark, f"{root}/partials", _PARTIALS)
    return totals.groupBy("window_start", "page").agg(F.sum("n").cast("long").alias("page_count"))


def hourly_dropped_rows(spark: SparkSession, root: str) -> int:
    """Number of views dropped for arriving too late, over the whole stream."""
    progress = read_batches(spark, f"{root}/progress", "max_created_on timestamp, dropped long")
    return int(progress.agg(F.sum("dropped")).first()[0] or 0)
