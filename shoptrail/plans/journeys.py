"""Reports that follow sessions through the kinds of pages of the shop's catalogue.

* ``cart_abandonment_rate`` - per entry page, sessions that saw a cart or checkout page but bought nothing
* ``checkout_funnel``       - per week, how many sessions get from product to cart, checkout and purchase
* ``purchase_paths``        - the sequences of page types that lead to a first purchase

The catalogue may list a page once per delivered copy; repeats change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.calendar import SECONDS_PER_HOUR, week_start
from shoptrail.functions.validity import SESSION, counted_transactions, counted_views
from shoptrail.plans.sqlparts import COUNTED_CTES_SQL, utc_date_sql
from shoptrail.sources import stores

PAID_PAGES = ("cart", "checkout")
#: Kinds of pages on the way to a purchase, in order.
FUNNEL_PAGES = ("product", "cart", "checkout")
PURCHASE = "purchase"


def cart_abandonment_rate(views: DataFrame, transactions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per entry page: sessions that reached a cart or checkout page, and the share of them without a purchase."""
    cart_pages = catalogue.where(F.col("page_type").isin(*PAID_PAGES)).select("page", F.lit(1).alias("is_cart")).distinct()
    sessions = (
        counted_views(views)
        .join(cart_pages, "page", "left")
        .groupBy(*SESSION)
        .agg(F.min(F.struct("timestamp", "page"))["page"].alias("page"), F.max("is_cart").alias("reached"))
        .where("reached = 1")
    )
    buyers = counted_transactions(transactions).select(*SESSION, F.lit(1).alias("bought")).distinct()
    counts = sessions.join(buyers, list(SESSION), "left").groupBy("page").agg(
        F.count(F.lit(1)).alias("cart_sessions"), F.count_if(F.col("bought").isNull()).alias("abandoned")
    )
    return counts.withColumn("abandonment_rate", F.col("abandoned") / F.col("cart_sessions"))


CART_ABANDONMENT_RATE_SQL = f"""
with {COUNTED_CTES_SQL},
e as (select user_id, session_id, arg_min(page, ("timestamp", page)) as page,
             bool_or(page in (select page from page_catalogue where page_type in ('cart', 'checkout'))) as reached
      from v group by all),
s as (select e.page, (e.user_id, e.session_id) in (select (user_id, session_id) from t) as bought from e where reached)
select page, count(*)::bigint as cart_sessions, count(*) filter (not bought)::bigint as abandoned,
       count(*) filter (not bought) / count(*) as abandonment_rate
from s group by page
"""


def checkout_funnel(views: DataFrame, transactions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per week of session start and stage, the sessions that reached it and their share of the stage before.

    A stage is reached at its first event at or after the time the stage before was
    reached.  Each step joins one time per session with that stage's events.
    """
    v = counted_views(views)
    types = catalogue.where(F.col("page_type").isin(*FUNNEL_PAGES)).select("page", "page_type").distinct()
    seen = v.join(types, "page").select(*SESSION, "timestamp", "page_type").distinct()
    events = {stage: seen.where(F.col("page_type") == stage) for stage in FUNNEL_PAGES} | {PURCHASE: counted_transactions(transactions)}

    reached = v.groupBy(*SESSION).agg(F.min("timestamp").alias("started"))
    before = ["started"]
    for stage, rows in events.items():
        in_time = F.when(F.col("at") >= F.col(before[-1]), F.col("at"))
        reached = (
            reached.join(rows.select(*SESSION, F.col("timestamp").alias("at")).distinct(), list(SESSION), "left")
            .groupBy(*SESSION, *before)
            .agg(F.min(in_time).alias(stage))
        )
        before.append(stage)
    weeks = reached.groupBy(week_start("started").alias("week")).agg(*[F.count(c).alias(c) for c in before])
    stages = [
        F.struct(F.lit(stage).alias("stage"), F.col(stage).alias("sessions"), F.try_divide(F.col(stage), F.col(previous)).alias("stage_rate"))
        for previous, stage in zip(before, before[1:])
    ]
    return weeks.select("week", F.inline(F.array(*stages)))


CHECKOUT_FUNNEL_SQL = f"""
with {COUNTED_CTES_SQL},
w as (select v.*, page in (select page from page_catalogue where page_type = 'product') as is_product,
             page in (select page from page_catalogue where page_type = 'cart') as is_cart,
             page in (select page from page_catalogue where page_type = 'checkout') as is_checkout from v),
s as (select user_id, session_id, min("timestamp") as started, min("timestamp") filter (is_product) as a from w group by all),
c as (select s.*, (select min("timestamp") from w where w.user_id = s.user_id and w.session_id = s.session_id and is_cart and "timestamp" >= a) as b from s),
k as (select c.*, (select min("timestamp") from w where w.user_id = c.user_id and w.session_id = c.session_id and is_checkout and "timestamp" >= b) as d from c),
p as (select k.*, (select min("timestamp") from t where t.user_id = k.user_id and t.session_id = k.session_id and "timestamp" >= d) as e from k),
n as (select date_trunc('week', {utc_date_sql("started")})::date as week, count(*) as z, count(a) as a, count(b) as b, count(d) as d, count(e) as e from p group by 1)
select week, 'product' as stage, a::bigint as sessions, a / nullif(z, 0) as stage_rate from n
union all select week, 'cart', b, b / nullif(a, 0) from n
union all select week, 'checkout', d, d / nullif(b, 0) from n
union all select week, 'purchase', e, e / nullif(d, 0) from n
"""


def purchase_paths(views: DataFrame, transactions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Sequences of page types up to a session's first purchase, with sessions and mean seconds to it.

    Repeats of a type are folded within each hour of a session first, so only the
    changes of a very long session meet in one place.
    """
    types = catalogue.where("page_type is not null").groupBy("page").agg(F.min("page_type").alias("page_type"))
    bought = counted_transactions(transactions).groupBy(*SESSION).agg(F.min("timestamp").alias("bought_at"))
    steps = (
        counted_views(views).select(*SESSION, "timestamp", "page")
        .join(bought, list(SESSION))
        .where("timestamp <= bought_at")
        .join(types, "page", "left")
        .withColumn("type", F.coalesce("page_type", F.lit("other")))
        .withColumn("hour", F.floor(F.col("timestamp") / SECONDS_PER_HOUR))
    )
    within_hour = Window.partitionBy(*SESSION, "hour").orderBy("timestamp", "page")
    changes = steps.withColumn("previous", F.lag("type").over(within_hour)).where("previous is null or previous <> type")
    sessions = changes.groupBy(*SESSION).agg(
        F.array_sort(F.collect_list(F.struct("timestamp", "page", "type"))).alias("steps"),
        (F.min("bought_at").cast("long") - F.min("timestamp")).alias("seconds"),
    )
    types_in_order = F.col("steps.type")
    folded = F.filter(types_in_order, lambda kind, place: (place == 0) | (kind != F.get(types_in_order, place - 1)))
    return sessions.groupBy(F.array_join(folded, " > ").alias("path")).agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("seconds").alias("mean_seconds")
    )


PURCHASE_PATHS_SQL = f"""
with {COUNTED_CTES_SQL},
c as (select page, min(page_type) as page_type from page_catalogue where page_type is not null group by page),
b as (select user_id, session_id, min("timestamp") as bought_at from t group by all),
s as (select v.user_id, v.session_id, v."timestamp", v.page, bought_at, coalesce(page_type, 'other') as kind
      from v join b using (user_id, session_id) left join c using (page) where v."timestamp" <= bought_at),
l as (select *, lag(kind) over (partition by user_id, session_id order by "timestamp", page) as previous from s),
p as (select user_id, session_id, string_agg(kind, ' > ' order by "timestamp", page) filter (previous is distinct from kind) as path,
             min(bought_at)::bigint - min("timestamp") as seconds from l group by all)
select path, count(*)::bigint as sessions, avg(seconds)::double as mean_seconds from p group by path
"""


# --------------------------------------------------------------------------- runners
def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return stores.page_views(spark, tables_dir), stores.shop_transactions(spark, tables_dir), stores.page_catalogue(spark, tables_dir)


def run_cart_abandonment_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cart_abandonment_rate(*_tables(spark, tables_dir))


def run_checkout_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkout_funnel(*_tables(spark, tables_dir))


def run_purchase_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_paths(*_tables(spark, tables_dir))
