"""What the published reports said after every daily load, and for how long.

A run belongs to each UTC date on which either raw store received rows.  It sees
all rows loaded up to that date.  Recomputing the reports for every run would read
the history once per run; here each store is read once.  Every row is turned into
what it *changes*, on the date it was loaded, and running sums over the dates give
the state after each run:

* a view adds one hit to its page, a session's first view of a page one visitor;
* purchases are credited through the ends of sessions.  A session's latest views
  are in force until a later view is loaded, its earliest purchases until an
  earlier one is.  Each pair of the two counts while both are in force, so it adds
  its credit on one date and takes it back on another.  Views of sessions without
  purchases are left out of this step.

A rank can change although its page's count doesn't, so pages are ranked anew on
each date with new views, over one row per page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoptrail.functions.calendar import utc_date_of_timestamp
from shoptrail.functions.rounding import round_ratio_half_up
from shoptrail.functions.validity import SESSION, counted_transactions, counted_views
from shoptrail.operators.relational import in_sessions_of, rank_by_value
from shoptrail.plans.sqlparts import COUNTED_TRANSACTIONS_SQL, COUNTED_VIEWS_SQL, round_ratio_sql
from shoptrail.session import written_table
from shoptrail.sources import stores

HISTORY_COLUMNS = ["report", "key", "value", "rank", "valid_from", "valid_to"]


def _per_load(rows: DataFrame, *by: str) -> DataFrame:
    """Per session (and ``by``) and load date: rows, first and last time, and how many rows share each."""
    keys = [*SESSION, *by]
    per_second = rows.groupBy(*keys, utc_date_of_timestamp("created_on").alias("day"), "timestamp").agg(F.count(F.lit(1)).alias("n"))
    return per_second.groupBy(*keys, "day").agg(
        F.sum("n").alias("n"),
        F.min("timestamp").cast("long").alias("first_ts"), F.min_by("n", "timestamp").alias("first_n"),
        F.max("timestamp").cast("long").alias("last_ts"), F.max_by("n", "timestamp").alias("last_n"),
    )


def in_force(loads: DataFrame, end: str) -> DataFrame:
    """Rows that were at a session's ``first`` or ``last`` second when loaded: ``ts``, ``n``, and ``day`` until ``until`` (null: still).

    The running extreme of a session is taken over one row per load date.
    """
    order = F.col("ts") if end == "last" else -F.col("ts")
    rows = loads.withColumn("ts", F.col(f"{end}_ts")).withColumn("n", F.col(f"{end}_n"))
    by_day = Window.partitionBy(*SESSION).orderBy("day")
    extremes = (
        rows.groupBy(*SESSION, "day").agg(F.max(order).alias("extreme"))
        .withColumn("extreme", F.max("extreme").over(by_day))
        .groupBy(*SESSION, "extreme").agg(F.min("day").alias("reached"))
        .withColumn("until", F.lead("reached").over(Window.partitionBy(*SESSION).orderBy("reached")))
        .drop("reached")
    )
    kept = rows.withColumn("extreme", order).join(extremes, [*SESSION, "extreme"])
    return kept.where("until is null or day < until").select(*rows.columns, "until")


def _pairs_in_force(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every pair of a session's views and purchases that were in force together: ``sign`` 1 when it begins, -1 when it ends."""
    right = purchases.select(*SESSION, F.col("ts").alias("t_ts"), F.col("n").alias("t_n"), F.col("day").alias("t_day"), F.col("until").alias("t_until"))
    starts, ends = F.greatest("day", "t_day"), F.least("until", "t_until")
    pairs = views.join(right, list(SESSION)).withColumn("starts", starts).withColumn("ends", ends).where("ends is null or starts < ends")
    change = F.struct(F.col("starts").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("ends").alias("day"), F.lit(-1).alias("sign"))
    return pairs.withColumn("change", F.explode(F.array(*change))).where("change.day is not null").drop("day").select("*", "change.*")


def _running(changes: DataFrame, key: str, *sums: str) -> DataFrame:
    """Running totals of ``sums`` per key after each date with changes."""
    per_day = changes.groupBy(F.col(key).alias("key"), "day").agg(*[F.sum(c).alias(c) for c in sums])
    until_now = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("key", "day", *[F.sum(c).over(until_now).alias(c) for c in sums])


def _stretches(states: DataFrame, report: str, value: Column, rank: Column | None = None) -> DataFrame:
    """Successive dates with equal value and rank merged; a null value means that the report lacks the key."""
    by_day = Window.partitionBy("key").orderBy("day")
    state = F.struct(value.cast("double").alias("value"), (F.lit(None) if rank is None else rank).cast("int").alias("rank"))
    state = F.when(value.isNotNull(), state)
    changed = states.select("key", "day", state.alias("state")).withColumn("before", F.lag("state").over(by_day)).where(~F.col("state").eqNullSafe(F.col("before")))
    return (
        changed.withColumn("valid_to", F.lead("day").over(by_day)).where("state is not null")
        .select(F.lit(report).alias("report"), "key", "state.value", "state.rank", F.col("day").alias("valid_from"), "valid_to")
    )


def _ranked_hits(hits: DataFrame) -> DataFrame:
    """The count of every page on every date with new views, and its rank on that date."""
    days = hits.select("day").distinct().withColumn("place", F.row_number().over(Window.orderBy("day")))
    days = days.withColumn("last", F.max("place").over(Window.partitionBy()))
    following = F.lead("place").over(Window.partitionBy("key").orderBy("place"))
    spans = hits.join(days, "day").select("key", "n", "place", F.coalesce(following - 1, "last").alias("to"))
    every = spans.select("key", "n", F.explode(F.sequence("place", "to")).alias("place"))
    return rank_by_value(every.join(days, "place").select("key", "day", "n"), "n", within=["day"])


def report_history(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per report, key and longest stretch of runs with the same value and rank; ``valid_to`` is null for what still holds."""
    seen = counted_views(views).select(*SESSION, "timestamp", "page", "created_on")
    t = written_table(_per_load(counted_transactions(transactions)), "purchase-loads")
    v = written_table(_per_load(in_sessions_of(seen, t), "page"), "view-loads")

    dated = seen.select(*SESSION, "page", utc_date_of_timestamp("created_on").alias("day"), F.lit(1).alias("n"))
    hits = written_table(_running(dated, "page", "n"), "page-hits")
    first_seen = dated.groupBy(*SESSION, "page").agg(F.min("day").alias("day")).withColumn("n", F.lit(1))
    page_pairs = _pairs_in_force(in_force(v, "last"), in_force(t, "first"))
    credits = page_pairs.withColumn("credit", F.col("sign") * F.col("n") * F.col("t_n"))

    starts = v.groupBy(*SESSION, "day", "first_ts").agg(F.sum("first_n").alias("first_n"))
    weight = (F.col("sign") * F.col("n") * F.col("t_n")).cast("decimal(38,0)")
    gap = (F.col("t_ts") - F.col("ts")).cast("decimal(38,0)")
    user_pairs = _pairs_in_force(in_force(starts, "first"), in_force(t, "last")).select("user_id", "day", weight.alias("pairs"), (gap * weight).alias("total"))

    present = lambda count: F.when(F.col(count) > 0, F.col(count))
    ranked = _ranked_hits(hits)
    return (
        _stretches(ranked, "page_hits", F.col("n"), F.col("rank"))
        .unionAll(_stretches(_running(first_seen, "page", "n"), "page_users", F.col("n")))
        .unionAll(_stretches(_running(credits, "page", "credit"), "page_trans", present("credit")))
        .unionAll(
            _stretches(_running(user_pairs, "user_id", "pairs", "total"), "user_purchasing_time", F.when(F.col("pairs") > 0, round_ratio_half_up("total", "pairs")))
        )
    )


#: The reports of every run over all that it saw, then successive equal states merged.
REPORT_HISTORY_SQL = f"""
with runs as (select day, row_number() over (order by day) as run from
              (select created_on::date as day from page_views union select created_on::date from shop_transactions)),
v as (select run, x.* from ({COUNTED_VIEWS_SQL}) x join runs on created_on::date <= day),
t as (select run, x.* from ({COUNTED_TRANSACTIONS_SQL}) x join runs on created_on::date <= day),
g as (select v.run, user_id, v.page, t."timestamp"::bigint - v."timestamp"::bigint as d,
             min(d) over s as least_gap, max(d) over s as largest_gap
      from v join t using (run, user_id, session_id) window s as (partition by v.run, user_id, session_id)),
r as (select run, 'page_hits' as report, page as key, count(*)::double as value, (rank() over (partition by run order by count(*) desc))::int as "rank" from v group by run, page
      union all select run, 'page_users', page, count(distinct (user_id, session_id)), null from v group by run, page
      union all select run, 'page_trans', page, count(*), null from g where d = least_gap group by run, page
      union all select run, 'user_purchasing_time', user_id, {round_ratio_sql("sum(d)", "count(*)")}, null from g where d = largest_gap group by run, user_id),
i as (select *, run - row_number() over (partition by report, key, value, "rank" order by run) as island from r)
select report, key, value, "rank", min(a.day) as valid_from, min(b.day) as valid_to
from (select report, key, value, "rank", min(run) as run, max(run) + 1 as after from i group by report, key, value, "rank", island) i
join runs a on a.run = i.run left join runs b on b.run = i.after
group by report, key, value, "rank", i.run
"""


def run_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reports of every past run over the raw stores."""
    return report_history(stores.page_views(spark, tables_dir), stores.shop_transactions(spark, tables_dir))
