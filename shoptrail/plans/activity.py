"""Activity reports: sessions, users, days, hours, weeks and page trends.

Every report aggregates in stages, with the finest grouping first (for example
per session and page, then per page), so partial aggregation collapses a hot
user or session before its rows are shuffled, and no stage collects a user's
or session's raw rows into one task.  Windows only run over small aggregates
(one row per page and day, or per session and page).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.calendar import event_date, hour_of_day, week_start
from shoptrail.functions.validity import SESSION, counted_transactions, counted_views
from shoptrail.plans.sqlparts import COUNTED_CTES_SQL, COUNTED_TRANSACTIONS_SQL, COUNTED_VIEWS_SQL, utc_date_sql
from shoptrail.sources import stores


def _n():
    return F.count(F.lit(1))


#: Upper ends of session-length buckets in seconds; a session falls in the
#: bucket of the largest bound not above its duration.
DURATION_BOUNDS = (0, 10, 60, 300, 900, 1800, 3600, 7200, 86400)


def _views(spark, d):
    return stores.page_views(spark, d)


def _trans(spark, d):
    return stores.shop_transactions(spark, d)


# --------------------------------------------------------------------------- sessions
def session_summary(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per session with a counted view: span, views, distinct pages, purchases."""
    v = (
        counted_views(views)
        .groupBy(*SESSION)
        .agg(
            F.min("timestamp").alias("first_view"),
            F.max("timestamp").alias("last_view"),
            _n().alias("views"),
            F.countDistinct("page").alias("distinct_pages"),
        )
    )
    t = counted_transactions(transactions).groupBy(*SESSION).agg(_n().alias("transactions"))
    out = v.join(t, list(SESSION), "left").withColumn("transactions", F.coalesce("transactions", F.lit(0)).cast("long"))
    return out.select(
        *SESSION,
        "first_view",
        "last_view",
        (F.col("last_view").cast("long") - F.col("first_view").cast("long")).alias("duration"),
        "views",
        "distinct_pages",
        "transactions",
        (F.col("transactions") > 0).alias("purchased"),
    )


SESSION_SUMMARY_SQL = f"""
with {COUNTED_CTES_SQL},
s as (select user_id, session_id, min("timestamp") first_view, max("timestamp") last_view,
             count(*) views, count(distinct page) distinct_pages from v group by all),
tt as (select user_id, session_id, count(*) n from t group by all)
select s.user_id, s.session_id, first_view, last_view, last_view::bigint - first_view::bigint as duration,
       views::bigint as views, distinct_pages::bigint as distinct_pages, coalesce(n, 0)::bigint as transactions,
       coalesce(n, 0) > 0 as purchased
from s left join tt on s.user_id = tt.user_id and s.session_id = tt.session_id
"""


def _session_span(views: DataFrame) -> DataFrame:
    return counted_views(views).groupBy(*SESSION).agg(
        _n().alias("views"), (F.max("timestamp").cast("long") - F.min("timestamp").cast("long")).alias("duration")
    )


def session_duration_histogram(views: DataFrame, bounds=DURATION_BOUNDS) -> DataFrame:
    """Sessions per duration bucket (largest bound not above the session's duration)."""
    d = F.col("duration")
    bucket = F.lit(bounds[0]).cast("long")
    for b in bounds[1:]:
        bucket = F.when(d >= b, F.lit(b).cast("long")).otherwise(bucket)
    return _session_span(views).groupBy(bucket.alias("bucket_start")).agg(_n().alias("sessions"))


SESSION_DURATION_HISTOGRAM_SQL = f"""
with v as ({COUNTED_VIEWS_SQL}),
s as (select max("timestamp")::bigint - min("timestamp")::bigint d from v group by user_id, session_id)
select (case when d >= 86400 then 86400 when d >= 7200 then 7200 when d >= 3600 then 3600 when d >= 1800 then 1800
             when d >= 900 then 900 when d >= 300 then 300 when d >= 60 then 60 when d >= 10 then 10 else 0 end)::bigint
       as bucket_start, count(*)::bigint as sessions
from s group by 1
"""


def high_volume_sessions(views: DataFrame, min_views: int = 200, fast_min_views: int = 20, seconds_per_view: int = 2) -> DataFrame:
    """Sessions with very many views, or sustained clicking of at least one view per two seconds."""
    s = _session_span(views)
    flagged = s.where(
        (F.col("views") >= min_views)
        | ((F.col("views") >= fast_min_views) & (F.col("views") * seconds_per_view >= F.col("duration")))
    )
    return flagged.select(
        *SESSION,
        "views",
        "duration",
        (F.col("views") * 60.0 / F.greatest(F.col("duration"), F.lit(1))).alias("views_per_minute"),
    )


HIGH_VOLUME_SESSIONS_SQL = f"""
with v as ({COUNTED_VIEWS_SQL}),
s as (select user_id, session_id, count(*)::bigint views, max("timestamp")::bigint - min("timestamp")::bigint duration
      from v group by all)
select user_id, session_id, views, duration, views * 60.0 / greatest(duration, 1) as views_per_minute
from s where views >= 200 or (views >= 20 and views * 2 >= duration)
"""


# --------------------------------------------------------------------------- users
def user_activity_summary(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per user: sessions with activity, views, purchases, first and last activity."""
    v = counted_views(views).select(*SESSION, "timestamp", F.lit(1).alias("is_view"))
    t = counted_transactions(transactions).select(*SESSION, "timestamp", F.lit(0).alias("is_view"))
    per_session = v.unionByName(t).groupBy(*SESSION).agg(
        F.sum("is_view").alias("views"),
        F.sum(1 - F.col("is_view")).alias("transactions"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return per_session.groupBy("user_id").agg(
        _n().alias("sessions"),
        F.sum("views").cast("long").alias("views"),
        F.sum("transactions").cast("long").alias("transactions"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


USER_ACTIVITY_SUMMARY_SQL = f"""
with {COUNTED_CTES_SQL},
a as (select user_id, session_id, "timestamp", 1 as is_view from v
      union all select user_id, session_id, "timestamp", 0 from t)
select user_id, count(distinct (session_id))::bigint as sessions, sum(is_view)::bigint as views,
       sum(1 - is_view)::bigint as transactions, min("timestamp") as first_seen, max("timestamp") as last_seen
from a group by user_id
"""


def repeat_buyers(transactions: DataFrame) -> DataFrame:
    """Users whose counted purchases fall in at least two sessions."""
    per_session = counted_transactions(transactions).groupBy(*SESSION).agg(_n().alias("n"))
    per_user = per_session.groupBy("user_id").agg(
        _n().alias("purchase_sessions"), F.sum("n").cast("long").alias("transactions")
    )
    return per_user.where(F.col("purchase_sessions") >= 2)


REPEAT_BUYERS_SQL = f"""
with t as ({COUNTED_TRANSACTIONS_SQL})
select user_id, count(distinct session_id)::bigint as purchase_sessions, count(*)::bigint as transactions
from t group by user_id having count(distinct session_id) >= 2
"""


def time_between_purchases(transactions: DataFrame) -> DataFrame:
    """Users with two or more purchases: count, first, last and mean gap in seconds."""
    per_user = counted_transactions(transactions).groupBy("user_id").agg(
        _n().alias("purchases"), F.min("timestamp").alias("first_purchase"), F.max("timestamp").alias("last_purchase")
    )
    return per_user.where(F.col("purchases") >= 2).select(
        "user_id",
        "purchases",
        "first_purchase",
        "last_purchase",
        ((F.col("last_purchase").cast("long") - F.col("first_purchase").cast("long")) / (F.col("purchases") - 1)).alias(
            "mean_gap"
        ),
    )


TIME_BETWEEN_PURCHASES_SQL = f"""
with t as ({COUNTED_TRANSACTIONS_SQL})
select user_id, count(*)::bigint as purchases, min("timestamp") as first_purchase, max("timestamp") as last_purchase,
       (max("timestamp")::bigint - min("timestamp")::bigint) / (count(*) - 1)::double as mean_gap
from t group by user_id having count(*) >= 2
"""


def weekly_retention_cohorts(views: DataFrame) -> DataFrame:
    """Per first-seen week, how many of its users return in each later week (Monday weeks, UTC)."""
    user_weeks = counted_views(views).select("user_id", week_start("timestamp").alias("week")).distinct()
    cohort = user_weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    joined = user_weeks.join(cohort, "user_id")
    counts = joined.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(_n().alias("users"))
    sizes = cohort.groupBy("cohort_week").agg(_n().alias("cohort_size"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_offset", "users", "cohort_size")


WEEKLY_RETENTION_COHORTS_SQL = f"""
with v as ({COUNTED_VIEWS_SQL}),
uw as (select distinct user_id, {utc_date_sql('"timestamp"')} - cast(((floor("timestamp"::bigint / 86400) + 3) % 7 + 7) % 7 as integer) as week from v),
c as (select user_id, min(week) cohort_week from uw group by user_id),
sz as (select cohort_week, count(*)::bigint cohort_size from c group by 1)
select c.cohort_week, ((uw.week - c.cohort_week) // 7)::int as week_offset, count(*)::bigint as users, any_value(sz.cohort_size) as cohort_size
from uw join c using (user_id) join sz using (cohort_week) group by 1, 2
"""


def distinct_users_per_page(views: DataFrame) -> DataFrame:
    """Distinct users with a counted view, per page (a user once however many sessions)."""
    return counted_views(views).select("page", "user_id").distinct().groupBy("page").agg(_n().alias("users"))


DISTINCT_USERS_PER_PAGE_SQL = f"""
with v as ({COUNTED_VIEWS_SQL})
select page, count(distinct user_id)::bigint as users from v group by page
"""


# --------------------------------------------------------------------------- days and hours
def daily_active_users(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Distinct users per UTC day with a view or a purchase, and viewers and buyers separately."""
    v = counted_views(views).select("user_id", event_date().alias("event_date"), F.lit(1).alias("v"), F.lit(0).alias("t"))
    t = counted_transactions(transactions).select(
        "user_id", event_date().alias("event_date"), F.lit(0).alias("v"), F.lit(1).alias("t")
    )
    per_user_day = v.unionByName(t).groupBy("event_date", "user_id").agg(F.max("v").alias("v"), F.max("t").alias("t"))
    return per_user_day.groupBy("event_date").agg(
        _n().alias("active_users"), F.sum("v").cast("long").alias("viewers"), F.sum("t").cast("long").alias("buyers")
    )


DAILY_ACTIVE_USERS_SQL = f"""
with {COUNTED_CTES_SQL},
a as (select user_id, {utc_date_sql('"timestamp"')} as event_date, 1 as v, 0 as t from v
      union all select user_id, {utc_date_sql('"timestamp"')}, 0, 1 from t)
select event_date, count(distinct user_id)::bigint as active_users,
       count(distinct user_id) filter (where v = 1)::bigint as viewers,
       count(distinct user_id) filter (where t = 1)::bigint as buyers
from a group by event_date
"""


def new_vs_returning_users_by_day(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per UTC day: active users, those active for the first time, and those seen on an earlier day."""
    v = counted_views(views).select("user_id", event_date().alias("event_date"))
    t = counted_transactions(transactions).select("user_id", event_date().alias("event_date"))
    days = v.unionByName(t).distinct()
    first = days.groupBy("user_id").agg(F.min("event_date").alias("first_day"))
    j = days.join(first, "user_id")
    return j.groupBy("event_date").agg(
        _n().alias("active_users"),
        F.count(F.when(F.col("event_date") == F.col("first_day"), 1)).alias("new_users"),
        F.count(F.when(F.col("event_date") > F.col("first_day"), 1)).alias("returning_users"),
    )


NEW_VS_RETURNING_USERS_BY_DAY_SQL = f"""
with {COUNTED_CTES_SQL},
d as (select distinct user_id, event_date from (
        select user_id, {utc_date_sql('"timestamp"')} as event_date from v
        union all select user_id, {utc_date_sql('"timestamp"')} from t)),
f as (select user_id, min(event_date) first_day from d group by 1)
select event_date, count(*)::bigint as active_users, count(*) filter (where event_date = first_day)::bigint as new_users,
       count(*) filter (where event_date > first_day)::bigint as returning_users
from d join f using (user_id) group by 1
"""


def traffic_by_hour_of_day(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Views, purchases and distinct users per UTC hour of day over all days."""
    v = counted_views(views).select("user_id", hour_of_day().alias("hour"), F.lit(1).alias("v"), F.lit(0).alias("t"))
    t = counted_transactions(transactions).select("user_id", hour_of_day().alias("hour"), F.lit(0).alias("v"), F.lit(1).alias("t"))
    per_user = v.unionByName(t).groupBy("hour", "user_id").agg(F.sum("v").alias("v"), F.sum("t").alias("t"))
    return per_user.groupBy("hour").agg(
        F.sum("v").cast("long").alias("views"), F.sum("t").cast("long").alias("transactions"), _n().alias("users")
    )


TRAFFIC_BY_HOUR_OF_DAY_SQL = f"""
with {COUNTED_CTES_SQL},
a as (select user_id, (("timestamp"::bigint % 86400 + 86400) % 86400) // 3600 as hour, 1 as v, 0 as t from v
      union all select user_id, (("timestamp"::bigint % 86400 + 86400) % 86400) // 3600, 0, 1 from t)
select hour::int as hour, sum(v)::bigint as views, sum(t)::bigint as transactions, count(distinct user_id)::bigint as users
from a group by 1
"""


def page_popularity_daily(views: DataFrame) -> DataFrame:
    """Counted views per page and UTC event day."""
    return counted_views(views).groupBy(event_date().alias("event_date"), "page").agg(_n().alias("page_count"))


PAGE_POPULARITY_DAILY_SQL = f"""
with v as ({COUNTED_VIEWS_SQL})
select {utc_date_sql('"timestamp"')} as event_date, page, count(*)::bigint as page_count from v group by 1, 2
"""


def page_rank_by_day(views: DataFrame) -> DataFrame:
    """Per day, each page's rank by views and its move since the previous calendar day."""
    daily = page_popularity_daily(views)
    ranked = daily.withColumn(
        "rank", F.rank().over(Window.partitionBy("event_date").orderBy(F.desc("page_count"))).cast("int")
    )
    prev = ranked.select(F.date_add("event_date", 1).alias("event_date"), "page", F.col("rank").alias("prev_rank"))
    return ranked.join(prev, ["event_date", "page"], "left").select(
        "event_date", "page", "page_count", "rank", (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change")
    )


PAGE_RANK_BY_DAY_SQL = f"""
with v as ({COUNTED_VIEWS_SQL}),
d as (select {utc_date_sql('"timestamp"')} as event_date, page, count(*)::bigint as page_count from v group by 1, 2),
r as (select *, (rank() over (partition by event_date order by page_count desc))::int as "rank" from d)
select r.event_date, r.page, r.page_count, r."rank", (p."rank" - r."rank")::int as rank_change
from r left join r p on p.page = r.page and p.event_date = r.event_date - 1
"""


def rolling_7_day_page_hits(views: DataFrame, days: int = 7) -> DataFrame:
    """Per page and day with views, the views of that day and the six before it."""
    daily = page_popularity_daily(views).withColumn("day", F.unix_date("event_date"))
    w = Window.partitionBy("page").orderBy("day").rangeBetween(-(days - 1), 0)
    return daily.select("event_date", "page", F.sum("page_count").over(w).cast("long").alias("hits_7d"))


ROLLING_7_DAY_PAGE_HITS_SQL = f"""
with v as ({COUNTED_VIEWS_SQL}),
d as (select {utc_date_sql('"timestamp"')} as event_date, page, count(*)::bigint as n from v group by 1, 2)
select a.event_date, a.page, sum(b.n)::bigint as hits_7d
from d a join d b on a.page = b.page and b.event_date between a.event_date - 6 and a.event_date
group by 1, 2
"""


# --------------------------------------------------------------------------- runners
def run_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_summary(_views(spark, tables_dir), _trans(spark, tables_dir))


def run_session_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_duration_histogram(_views(spark, tables_dir))


def run_high_volume_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_volume_sessions(_views(spark, tables_dir))


def run_user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_activity_summary(_views(spark, tables_dir), _trans(spark, tables_dir))


def run_repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_buyers(_trans(spark, tables_dir))


def run_time_between_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_between_purchases(_trans(spark, tables_dir))


def run_weekly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_retention_cohorts(_views(spark, tables_dir))


def run_distinct_users_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_users_per_page(_views(spark, tables_dir))


def run_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_active_users(_views(spark, tables_dir), _trans(spark, tables_dir))


def run_new_vs_returning_users_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_vs_returning_users_by_day(_views(spark, tables_dir), _trans(spark, tables_dir))


def run_traffic_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic_by_hour_of_day(_views(spark, tables_dir), _trans(spark, tables_dir))


def run_page_popularity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_popularity_daily(_views(spark, tables_dir))


def run_page_rank_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_rank_by_day(_views(spark, tables_dir))


def run_rolling_7_day_page_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_7_day_page_hits(_views(spark, tables_dir))

