"""Data-quality reports on the raw stores: reloads, late rows, dirty values.

These read every stored row, valid or not, unless stated otherwise.  Both
stores are handled by one plan by stacking them with a ``kind`` column.
"""

from __future__ import annotations

import datetime as _dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from shoptrail.functions.calendar import event_date, utc_date_of_timestamp
from shoptrail.functions.validity import SESSION, counted_views
from shoptrail.plans.sqlparts import COUNTED_VIEWS_SQL, utc_date_sql
from shoptrail.sources import stores

#: Known time span of the logs: [2025-01-01T00:00:00Z, 2025-04-01T00:00:00Z).
LOG_SPAN_FROM = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)
LOG_SPAN_TO = _dt.datetime(2025, 4, 1, tzinfo=_dt.timezone.utc)

def _n():
    return F.count(F.lit(1))


def stacked_stores(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Both raw stores as one frame: ``kind`` plus the union of their columns."""
    v = views.select(
        F.lit("views").alias("kind"), *SESSION, "timestamp", "page", F.lit(None).cast("string").alias("transaction"),
        "source_file", "line_no", "created_on",
    )
    t = transactions.select(
        F.lit("transactions").alias("kind"), *SESSION, "timestamp", F.lit(None).cast("string").alias("page"), "transaction",
        "source_file", "line_no", "created_on",
    )
    return v.unionByName(t)


# --------------------------------------------------------------------------- reloads
def latest_load_only(store: DataFrame) -> DataFrame:
    """Rows of each file's latest load (largest ``created_on`` among the file's rows).

    The latest stamp per file is a small aggregate; the semi-join on
    (file, stamp) is planned by adaptive execution as a broadcast when that
    aggregate is small, and split if one load is skewed.
    """
    latest = store.groupBy("source_file").agg(F.max("created_on").alias("created_on"))
    return store.join(latest, ["source_file", "created_on"], "left_semi")


def _loaded_shape(stacked: DataFrame) -> DataFrame:
    return stacked.select(
        "kind", *SESSION, "timestamp", "page", "transaction", "source_file",
        F.lit(None).cast("timestamp").alias("delivered_at"), "line_no", "created_on",
    )


def dedupe_reloaded_files(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Both stores with retried-load copies removed: one copy of every file, its latest load."""
    return _loaded_shape(latest_load_only(stacked_stores(views, transactions)))


def rewrite_stores_without_reloads(views: DataFrame, transactions: DataFrame, store_root: str) -> None:
    """Write both raw stores again, each file's latest load only, below ``store_root``.

    The repaired stores go to new folders (``page_views`` and
    ``shop_transactions`` under ``store_root``); readers switch to them once the
    write has committed, so a failed rewrite never leaves a half-repaired store.
    """
    root = store_root.rstrip("/")
    latest_load_only(views).write.mode("overwrite").parquet(f"{root}/page_views")
    latest_load_only(transactions).write.mode("overwrite").parquet(f"{root}/shop_transactions")


DEDUPE_RELOADED_FILES_SQL = """
with s as (select 'views' as kind, user_id, session_id, "timestamp", page, null::varchar as "transaction",
                  source_file, line_no, created_on from page_views
           union all
           select 'transactions', user_id, session_id, "timestamp", null, "transaction", source_file, line_no, created_on
           from shop_transactions),
l as (select source_file, max(created_on) m from s group by 1)
select kind, user_id, session_id, "timestamp", page, "transaction", source_file, null::timestamptz as delivered_at,
       line_no, created_on
from s join l using (source_file) where s.created_on = l.m
"""


def repaired_page_popularity(views: DataFrame) -> DataFrame:
    """Page popularity after dropping retried-load copies; real repeat hits still count."""
    from shoptrail.plans.reports import page_popularity

    return page_popularity(latest_load_only(views))


REPAIRED_PAGE_POPULARITY_SQL = f"""
with l as (select source_file, max(created_on) m from page_views group by 1),
v as (select * from ({COUNTED_VIEWS_SQL}) x where created_on = (select m from l where l.source_file = x.source_file))
select page, count(*)::bigint as page_count, (rank() over (order by count(*) desc))::int as "rank"
from v group by page
"""


def reload_inflation_by_file(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Files appended more than once: loads, rows, distinct lines and the extra rows."""
    s = stacked_stores(views, transactions).select("source_file", "created_on", "line_no")
    # Two plain aggregations instead of two distinct counts (which Spark plans by
    # doubling every row): rows per load, then distinct lines per file, only of
    # the files that were loaded again.
    per_load = s.groupBy("source_file", "created_on").agg(_n().alias("rows"))
    loads = per_load.groupBy("source_file").agg(_n().alias("loads"), F.sum("rows").alias("rows")).where(
        F.col("loads") >= 2
    )
    again = s.select("source_file", "line_no").join(F.broadcast(loads.select("source_file")), "source_file", "left_semi")
    lines = again.distinct().groupBy("source_file").agg(_n().alias("lines"))
    return loads.join(lines, "source_file").select(
        "source_file", "loads", F.col("rows").cast("long").alias("rows"), "lines",
        (F.col("rows") - F.col("lines")).cast("long").alias("extra_rows"),
    )


RELOAD_INFLATION_BY_FILE_SQL = """
with s as (select source_file, line_no, created_on from page_views
           union all select source_file, line_no, created_on from shop_transactions)
select source_file, count(distinct created_on)::bigint as loads, count(*)::bigint as rows,
       count(distinct line_no)::bigint as lines, (count(*) - count(distinct line_no))::bigint as extra_rows
from s group by 1 having count(distinct created_on) >= 2
"""


def late_arriving_rows(views: DataFrame) -> DataFrame:
    """Per event day: rows, rows loaded after the following day, and the largest delay."""
    v = views.where(F.col("timestamp").isNotNull()).select(
        event_date().alias("event_date"), utc_date_of_timestamp("created_on").alias("load_date")
    )
    delay = (F.datediff("load_date", "event_date") - 1).alias("delay_days")
    return (
        v.select("event_date", delay)
        .groupBy("event_date")
        .agg(
            _n().alias("rows"),
            F.sum(F.when(F.col("delay_days") > 0, 1).otherwise(0)).cast("long").alias("late_rows"),
            F.max("delay_days").cast("int").alias("max_delay_days"),
        )
    )


LATE_ARRIVING_ROWS_SQL = f"""
with v as (select {utc_date_sql('"timestamp"')} as event_date,
                  cast(timezone('UTC', created_on) as date) - {utc_date_sql('"timestamp"')} - 1 as d
           from page_views where "timestamp" is not null)
select event_date, count(*)::bigint as rows, count(*) filter (where d > 0)::bigint as late_rows, max(d)::int as max_delay_days
from v group by 1
"""


def sessions_spanning_files(views: DataFrame, rows_per_task: int = 500_000) -> DataFrame:
    """Sessions whose counted views came in two or more files.

    The number of tasks follows the number of views, so the groups that one task
    holds stay as few however long the log is.  A session's views are first counted
    per file, each file's apart from the others'.
    """
    tasks = 1 + views.count() // rows_per_task
    v = counted_views(views).select(*SESSION, "source_file").repartition(tasks, *SESSION, "source_file")
    per_file = v.groupBy(*SESSION, "source_file").agg(_n().alias("n")).repartition(tasks, *SESSION)
    per = per_file.groupBy(*SESSION).agg(F.count("source_file").alias("files"), F.sum("n").alias("views"))
    return per.where(F.col("files") >= 2)


SESSIONS_SPANNING_FILES_SQL = f"""
with v as ({COUNTED_VIEWS_SQL})
select user_id, session_id, count(distinct source_file)::bigint as files, count(*)::bigint as views
from v group by all having count(distinct source_file) >= 2
"""


# --------------------------------------------------------------------------- dirty values
def session_id_shared_by_users(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Session ids used by two or more users, over all rows of both stores."""
    s = stacked_stores(views, transactions).where(F.col("session_id").isNotNull())
    per_user = s.groupBy("session_id", "user_id").agg(_n().alias("n"))
    per_id = per_user.groupBy("session_id").agg(_n().alias("users"), F.sum("n").cast("long").alias("rows"))
    return per_id.where(F.col("users") >= 2)


SESSION_ID_SHARED_BY_USERS_SQL = """
with s as (select session_id, user_id from page_views where session_id is not null
           union all select session_id, user_id from shop_transactions where session_id is not null)
select session_id, count(distinct user_id)::bigint as users, count(*)::bigint as rows
from s group by 1 having count(distinct user_id) >= 2
"""


def out_of_range_timestamps(
    views: DataFrame, transactions: DataFrame, span_from=LOG_SPAN_FROM, span_to=LOG_SPAN_TO
) -> DataFrame:
    """Rows whose event time lies before ``span_from`` or at/after ``span_to``."""
    lo, hi = int(span_from.timestamp()), int(span_to.timestamp())
    s = stacked_stores(views, transactions)
    ts = F.col("timestamp").cast("long")
    return s.where(ts.isNotNull() & ((ts < lo) | (ts >= hi))).select(
        "kind", "source_file", "line_no", "created_on", "user_id", "timestamp"
    )


OUT_OF_RANGE_TIMESTAMPS_SQL = """
with s as (select 'views' as kind, source_file, line_no, created_on, user_id, "timestamp" from page_views
           union all select 'transactions', source_file, line_no, created_on, user_id, "timestamp" from shop_transactions)
select * from s where "timestamp" < 1735689600 or "timestamp" >= 1743465600
"""


def normal_page_name(name: str | None) -> str | None:
    """Unicode NFKC form, surrounding white space removed, lower case."""
    if name is None:
        return None
    return unicodedata.normalize("NFKC", name).strip().lower()


def _normal_form_udf():
    """A vectorised UDF computing :func:`normal_page_name`; self-contained for the workers."""

    def normal_forms(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        return names.map(lambda s: None if s is None else ud.normalize("NFKC", s).strip().lower())

    return pandas_udf(normal_forms, T.StringType())


def page_name_variants(views: DataFrame) -> DataFrame:
    """Stored page values that collide with another value after normalisation.

    Spark has no NFKC function, so normalisation is a vectorised pandas UDF;
    it runs on the distinct page values after the count, not on every row.
    """
    per_value = views.where(F.col("page").isNotNull()).groupBy("page").agg(_n().alias("views"))
    named = per_value.withColumn("normal_form", _normal_form_udf()("page"))
    shared = named.groupBy("normal_form").agg(_n().alias("values")).where(F.col("values") >= 2)
    return named.join(shared.select("normal_form"), "normal_form", "left_semi").select("page", "normal_form", "views")


# --------------------------------------------------------------------------- runners
def _vt(spark, d):
    return stores.page_views(spark, d), stores.shop_transactions(spark, d)


def run_dedupe_reloaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite both stores without reload copies into a fresh folder and return their rows."""
    from shoptrail.session import work_folder

    root = work_folder(spark, "repaired-stores")
    rewrite_stores_without_reloads(*_vt(spark, tables_dir), root)
    return _loaded_shape(
        stacked_stores(spark.read.parquet(f"{root}/page_views"), spark.read.parquet(f"{root}/shop_transactions"))
    )


def run_repaired_page_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repaired_page_popularity(stores.page_views(spark, tables_dir))


def run_reload_inflation_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reload_inflation_by_file(*_vt(spark, tables_dir))


def run_late_arriving_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arriving_rows(stores.page_views(spark, tables_dir))


def run_sessions_spanning_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions_spanning_files(stores.page_views(spark, tables_dir))


def run_session_id_shared_by_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_id_shared_by_users(*_vt(spark, tables_dir))


def run_out_of_range_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return out_of_range_timestamps(*_vt(spark, tables_dir))


def run_page_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_name_variants(stores.page_views(spark, tables_dir))

