"""Figures that the shop's staff watch: the dashboard's totals, unusual traffic, and how far reports are off."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoptrail.functions.calendar import event_date, utc_date_of_timestamp, week_start
from shoptrail.functions.validity import SESSION, counted_transactions, counted_views
from shoptrail.plans import curation, loads
from shoptrail.plans.sqlparts import COUNTED_CTES_SQL, COUNTED_VIEWS_SQL, utc_date_sql
from shoptrail.sources import stores

# --------------------------------------------------------------------------- dashboard totals
SIDES = ("week", "page_type", "purchased")


def shop_dashboard_cube(views: DataFrame, transactions: DataFrame, catalogue: DataFrame, rows_per_task: int = 500_000) -> DataFrame:
    """Views, sessions and visitors by week, page type and purchase, with every subtotal (null: all values).

    A session has one row for each week and page type.  The first of them within its
    week, its page type and the session are marked, so sums of the marks count distinct
    sessions.  Then a user has one row for each combination of values, and only those
    rows are repeated for the subtotals.  No task sees the sessions of a total or of a
    user together, and the number of tasks follows the number of views.
    """
    tasks = 1 + views.count() // rows_per_task
    types = catalogue.where("page is not null and page_type is not null").groupBy("page").agg(F.min("page_type").alias("page_type"))
    seen = counted_views(views).select(*SESSION, week_start("timestamp").alias("week"), "page").join(types, "page", "left").select(
        *SESSION, "week", F.coalesce("page_type", F.lit("other")).alias("page_type"), F.lit(1).alias("views"), F.lit(False).alias("purchased")
    )
    none = [F.lit(None).cast(seen.schema[c].dataType).alias(c) for c in ("week", "page_type")]
    bought = counted_transactions(transactions).select(*SESSION, *none, F.lit(0).alias("views"), F.lit(True).alias("purchased"))
    rows = seen.unionAll(bought).groupBy(*SESSION, "week", "page_type").agg(F.sum("views").alias("views"), F.max("purchased").alias("purchased"))

    first = lambda by, order: (F.row_number().over(Window.partitionBy(*SESSION, *by).orderBy(*order)) == 1).cast("long")
    marked = rows.repartition(tasks, *SESSION).withColumn("purchased", F.max("purchased").over(Window.partitionBy(*SESSION))).where("views > 0").select(
        "user_id", *SIDES, "views", F.lit(1).alias("of_both"), first(["week"], ["page_type"]).alias("of_week"),
        first(["page_type"], ["week"]).alias("of_type"), first([], ["week", "page_type"]).alias("of_all"),
    )
    per_user = marked.groupBy("user_id", *SIDES).agg(*[F.sum(c).alias(c) for c in ("views", "of_both", "of_week", "of_type", "of_all")])

    sessions = {(True, True): "of_both", (True, False): "of_week", (False, True): "of_type", (False, False): "of_all"}
    kept = lambda flags: F.struct(
        *[(F.col(c) if flag else F.lit(None).cast(per_user.schema[c].dataType)).alias(c) for c, flag in zip(SIDES, flags)],
        F.col(sessions[flags[:2]]).alias("sessions"),
    )
    totals = per_user.repartition(tasks, "user_id").select("user_id", "views", F.explode(F.array(*[kept(flags) for flags in product((True, False), repeat=3)])).alias("total"))
    return (
        totals.select("user_id", "views", "total.*")
        .groupBy("user_id", *SIDES).agg(F.sum("views").alias("views"), F.sum("sessions").alias("sessions"))
        .groupBy(*SIDES).agg(F.sum("views").alias("views"), F.sum("sessions").alias("sessions"), F.count(F.lit(1)).alias("users"))
    )


SHOP_DASHBOARD_CUBE_SQL = f"""
with {COUNTED_CTES_SQL},
c as (select page, min(page_type) as page_type from page_catalogue where page_type is not null group by page),
r as (select user_id, session_id, date_trunc('week', {utc_date_sql('v."timestamp"')})::date as week, coalesce(page_type, 'other') as page_type,
             exists (select 1 from t where t.user_id = v.user_id and t.session_id = v.session_id) as purchased
      from v left join c using (page))
select week, page_type, purchased, count(*)::bigint as views, count(distinct (user_id, session_id))::bigint as sessions, count(distinct user_id)::bigint as users
from r group by cube (week, page_type, purchased) having count(*) > 0
"""


# --------------------------------------------------------------------------- unusual traffic
NORM_DAYS, TOLERANCE = 28, 5


def _median(values: Column) -> Column:
    """The median of an array of even length."""
    ordered = F.array_sort(values)
    half = F.size(values) / 2
    return (F.get(ordered, (half - 1).cast("int")) + F.get(ordered, half.cast("int"))) / 2.0


def page_traffic_alerts(views: DataFrame, days: int = NORM_DAYS, tolerance: int = TOLERANCE) -> DataFrame:
    """Days on which a page's views are more than ``tolerance`` times the usual spread away from their median of ``days`` (an even number) before.

    Copies of reloaded files do not count, nor do the days before and after those
    that the loads cover.  A page's row holds one number per day.
    """
    latest = views.groupBy("source_file").agg(F.max("created_on").alias("created_on"))
    loaded = utc_date_of_timestamp("created_on")
    span = views.agg(F.date_sub(F.min(loaded), 1).alias("first"), F.date_sub(F.max(loaded), 1).alias("last")).first()
    if span["first"] is None:
        return views.sparkSession.createDataFrame([], "event_date date, page string, views long, norm double, spread double")
    first, last = F.lit(span["first"]), F.lit(span["last"])
    counted = counted_views(views.join(latest, ["source_file", "created_on"], "left_semi")).withColumn("event_date", event_date("timestamp"))
    daily = counted.where(F.col("event_date").between(first, last)).groupBy("page", "event_date").agg(F.count(F.lit(1)).alias("views"))
    by_day = daily.groupBy("page").agg(F.map_from_entries(F.collect_list(F.struct("event_date", "views"))).alias("known"))
    series = by_day.select("page", F.transform(F.sequence(first, last), lambda day: F.coalesce(F.col("known")[day], F.lit(0))).alias("series"))
    places = F.sequence(F.lit(days), F.size("series") - 1)
    judged = series.where(F.size("series") > days).select("page", "series", F.explode(places).alias("place")).select(
        F.date_add(first, F.col("place")).alias("event_date"), "page", F.get("series", F.col("place")).alias("views"),
        F.slice("series", F.col("place") - days + 1, F.lit(days)).alias("before"),
    )
    normed = judged.withColumn("norm", _median(F.col("before")))
    spread = F.greatest(_median(F.transform("before", lambda n: F.abs(n - F.col("norm")))), F.lit(1.0))
    return (
        normed.withColumn("spread", spread).where(F.abs(F.col("views") - F.col("norm")) > tolerance * F.col("spread"))
        .select("event_date", "page", "views", "norm", "spread")
    )


PAGE_TRAFFIC_ALERTS_SQL = f"""
with s as (select min(created_on::date) - 1 as first, max(created_on::date) - 1 as last from page_views),
v as (select page, {utc_date_sql('"timestamp"')} as event_date from ({COUNTED_VIEWS_SQL}) x
      where created_on = (select max(created_on) from page_views y where y.source_file = x.source_file)),
d as (select unnest(generate_series(first, last, interval 1 day))::date as event_date from s),
n as (select page, d.event_date, count(v.event_date) as views
      from (select distinct page from v, s where event_date between first and last) p cross join d left join v using (page, event_date) group by all),
m as (select a.page, a.event_date, a.views, median(b.views) as norm, list(b.views) as before
      from n a join n b on a.page = b.page and b.event_date between a.event_date - {NORM_DAYS} and a.event_date - 1
      group by a.page, a.event_date, a.views having count(*) = {NORM_DAYS}),
r as (select *, greatest((select median(abs(x - norm)) from unnest(before) u(x)), 1) as spread from m)
select event_date, page, views::bigint as views, norm::double as norm, spread::double as spread from r where abs(views - norm) > {TOLERANCE} * spread
"""


# --------------------------------------------------------------------------- errors of the published reports
def clean_transactions(transactions: DataFrame, days: tuple[str, str] = curation.LOG_DAYS) -> DataFrame:
    """Purchases of each file's latest load, within the days that the log covers."""
    latest = transactions.groupBy("source_file").agg(F.max("created_on").alias("created_on"))
    current = transactions.join(F.broadcast(latest), ["source_file", "created_on"], "left_semi")
    return current.where(event_date("timestamp").between(*[F.lit(day).cast("date") for day in days]))


def report_error_audit(views: DataFrame, transactions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every figure of the four reports that differs from its value on clean history, or that only one of them has."""
    clean_views = curation.checked_page_views(views, catalogue).where("reason is null")
    sides = []
    for name, data in (("published_value", (views, transactions)), ("clean_value", (clean_views, clean_transactions(transactions)))):
        tables = {table: frame.withColumn("created_on", F.lit(None)) for table, frame in loads.compute_reports(*data).items()}
        sides.append(loads.stack_reports(tables).select("report", "key", F.col("value").alias(name)))
    both = sides[0].join(sides[1], ["report", "key"], "full_outer")
    return both.where(~F.col("published_value").eqNullSafe(F.col("clean_value")))


# --------------------------------------------------------------------------- runners
def run_shop_dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_dashboard_cube(stores.page_views(spark, tables_dir), stores.shop_transactions(spark, tables_dir), stores.page_catalogue(spark, tables_dir))


def run_page_traffic_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_traffic_alerts(stores.page_views(spark, tables_dir))


def run_report_error_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_error_audit(stores.page_views(spark, tables_dir), stores.shop_transactions(spark, tables_dir), stores.page_catalogue(spark, tables_dir))
