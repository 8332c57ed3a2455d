"""Visit-level reports built on consecutive views within a session.

Logged sessions can span long pauses, and the time between two views says how
long a visitor stayed on a page.  Both come from the consecutive steps of
:func:`shoptrail.operators.sequence.consecutive_views`, which is skew-safe for
very long sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.calendar import event_date
from shoptrail.functions.validity import SESSION, counted_transactions, counted_views
from shoptrail.operators.sequence import consecutive_views
from shoptrail.plans.sqlparts import COUNTED_CTES_SQL, COUNTED_VIEWS_SQL, utc_date_sql
from shoptrail.sources import stores

#: A pause longer than this (seconds) between two views starts a new visit.
INACTIVITY_SECONDS = 1800


def visits_per_session(views: DataFrame, gap_seconds: int = INACTIVITY_SECONDS) -> DataFrame:
    """Per session: views, visits after splitting at pauses over ``gap_seconds``, and the longest pause."""
    gaps = consecutive_views(counted_views(views)).select(
        *SESSION, (F.col("to_ts").cast("long") - F.col("from_ts").cast("long")).alias("gap")
    )
    per_gap = gaps.groupBy(*SESSION).agg(
        F.sum(F.when(F.col("gap") > gap_seconds, 1).otherwise(0)).alias("breaks"), F.max("gap").alias("longest_gap")
    )
    sessions = counted_views(views).groupBy(*SESSION).agg(F.count(F.lit(1)).alias("views"))
    out = sessions.join(per_gap, list(SESSION), "left")
    return out.select(
        *SESSION,
        "views",
        (F.coalesce("breaks", F.lit(0)) + 1).cast("long").alias("visits"),
        F.coalesce("longest_gap", F.lit(0)).cast("long").alias("longest_gap"),
    )


VISITS_PER_SESSION_SQL = f"""
with v as ({COUNTED_VIEWS_SQL}),
g as (select user_id, session_id,
             "timestamp"::bigint - lag("timestamp"::bigint) over (partition by user_id, session_id order by "timestamp", page) as gap
      from v)
select user_id, session_id, count(*)::bigint as views, (1 + count(*) filter (where gap > 1800))::bigint as visits,
       coalesce(max(gap), 0)::bigint as longest_gap
from g group by all
"""


def page_dwell_time(views: DataFrame) -> DataFrame:
    """Per page: views followed by another view of the session, and the mean seconds until it."""
    steps = consecutive_views(counted_views(views))
    return steps.groupBy(F.col("from_page").alias("page")).agg(
        F.count(F.lit(1)).alias("views_with_next"),
        F.avg(F.col("to_ts").cast("long") - F.col("from_ts").cast("long")).alias("mean_seconds_to_next"),
    )


PAGE_DWELL_TIME_SQL = f"""
with v as ({COUNTED_VIEWS_SQL}),
s as (select page, lead("timestamp"::bigint) over (partition by user_id, session_id order by "timestamp", page) - "timestamp"::bigint as d
      from v)
select page, count(*)::bigint as views_with_next, avg(d)::double as mean_seconds_to_next from s where d is not null group by page
"""


def purchase_funnel_by_day(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per UTC day of session start: sessions, sessions with two or more views, sessions with a purchase, rates."""
    s = counted_views(views).groupBy(*SESSION).agg(F.min("timestamp").alias("first_view"), F.count(F.lit(1)).alias("views"))
    bought = counted_transactions(transactions).select(*SESSION).distinct().withColumn("bought", F.lit(1))
    j = s.join(bought, list(SESSION), "left")
    per_day = j.groupBy(event_date("first_view").alias("event_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("views") >= 2, 1)).alias("engaged_sessions"),
        F.count("bought").alias("purchasing_sessions"),
    )
    return per_day.select(
        "event_date",
        "sessions",
        "engaged_sessions",
        "purchasing_sessions",
        (F.col("engaged_sessions") / F.col("sessions")).alias("engaged_rate"),
        (F.col("purchasing_sessions") / F.col("sessions")).alias("purchase_rate"),
    )


PURCHASE_FUNNEL_BY_DAY_SQL = f"""
with {COUNTED_CTES_SQL},
s as (select user_id, session_id, min("timestamp") first_view, count(*) views from v group by all),
b as (select distinct user_id, session_id from t),
j as (select s.*, b.user_id as bought from s left join b using (user_id, session_id))
select {utc_date_sql("first_view")} as event_date, count(*)::bigint as sessions,
       count(*) filter (where views >= 2)::bigint as engaged_sessions, count(bought)::bigint as purchasing_sessions,
       (count(*) filter (where views >= 2)) / count(*)::double as engaged_rate, count(bought) / count(*)::double as purchase_rate
from j group by 1
"""


def run_visits_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits_per_session(stores.page_views(spark, tables_dir))


def run_page_dwell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_dwell_time(stores.page_views(spark, tables_dir))


def run_purchase_funnel_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_funnel_by_day(stores.page_views(spark, tables_dir), stores.shop_transactions(spark, tables_dir))
