"""Purchase reports: attribution to pages, time to purchase, and purchase anomalies.

Transactions are small next to page views, but a session or user can still be
hot.  Per-session figures are computed with aggregations (partial aggregation
first), and joins match one row per session on the smaller side, so adaptive
execution can split a skewed partition of the larger side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.rounding import round_ratio_half_up
from shoptrail.functions.validity import SESSION, counted_transactions, counted_views
from shoptrail.operators.quantiles import median_by
from shoptrail.operators.sequence import nearest_view
from shoptrail.plans.sqlparts import COUNTED_CTES_SQL, round_ratio_sql
from shoptrail.sources import stores


def _n():
    return F.count(F.lit(1))


def _first_view(views: DataFrame) -> DataFrame:
    return counted_views(views).groupBy(*SESSION).agg(F.min("timestamp").alias("first_view"))


# --------------------------------------------------------------------------- nearest-page attribution
def transactions_per_nearest_page(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each counted purchase credited once, to the view nearest in time in its session."""
    credited = nearest_view(counted_views(views), counted_transactions(transactions))
    return credited.groupBy("page").agg(_n().alias("trans_per_page"))


_NEAREST_SQL = f"""
with {COUNTED_CTES_SQL},
tt as (select row_number() over () as tid, * from t),
p as (select tt.tid, tt."transaction", v.page, v."timestamp" as vts,
             abs(tt."timestamp"::bigint - v."timestamp"::bigint) as dist
      from tt join v on tt.user_id = v.user_id and tt.session_id = v.session_id),
r as (select *, row_number() over (partition by tid order by dist, vts, page) as rn from p)
"""

TRANSACTIONS_PER_NEAREST_PAGE_SQL = _NEAREST_SQL + """
select page, count(*)::bigint as trans_per_page from r where rn = 1 group by page
"""


def transaction_kind_mix_per_page(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Nearest-page credits split by transaction kind as written (case kept)."""
    credited = nearest_view(counted_views(views), counted_transactions(transactions), carry=("transaction",))
    return credited.groupBy("page", "transaction").agg(_n().alias("trans_per_page"))


TRANSACTION_KIND_MIX_PER_PAGE_SQL = _NEAREST_SQL + """
select page, "transaction", count(*)::bigint as trans_per_page from r where rn = 1 group by all
"""


# --------------------------------------------------------------------------- time to purchase per transaction
def time_to_purchase_per_transaction(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per user, the mean over purchases of (purchase time - session's first view), rounded half up.

    Purchases are summed per session before the join, so the join matches one
    row per session on each side.
    """
    t = counted_transactions(transactions).groupBy(*SESSION).agg(
        F.sum(F.col("timestamp").cast("long")).alias("t_sum"), _n().alias("n")
    )
    s = t.join(_first_view(views), list(SESSION), "inner")
    total = (F.col("t_sum").cast("decimal(38,0)") - F.col("n").cast("decimal(38,0)") * F.col("first_view").cast("decimal(38,0)"))
    per_user = s.groupBy("user_id").agg(F.sum(total).alias("total"), F.sum("n").alias("n"))
    return per_user.select("user_id", round_ratio_half_up("total", "n").alias("purchase_time_per_user"))


TIME_TO_PURCHASE_PER_TRANSACTION_SQL = f"""
with {COUNTED_CTES_SQL},
f as (select user_id, session_id, min("timestamp")::bigint as first_view from v group by all),
d as (select t.user_id, t."timestamp"::bigint - f.first_view as d from t join f using (user_id, session_id))
select user_id, {round_ratio_sql("sum(d)", "count(*)")} as purchase_time_per_user from d group by user_id
"""


def _purchase_times(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Purchase time minus the session's first view, per distinct (session, second), with a count."""
    t = counted_transactions(transactions).groupBy(*SESSION, "timestamp").agg(_n().alias("n"))
    s = t.join(_first_view(views), list(SESSION), "inner")
    return s.select(
        "user_id", (F.col("timestamp").cast("long") - F.col("first_view").cast("long")).alias("seconds"), "n"
    )


def median_time_to_purchase_per_user(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per user, the exact median of purchase times (even counts: mean of the two middle values).

    Found with :func:`~shoptrail.operators.quantiles.median_by`, which never
    holds all of one user's distinct times in one task.
    """
    times = _purchase_times(views, transactions)
    med = median_by(times, "user_id", "seconds", weight="n")
    return med.select("user_id", F.col("n").alias("purchases"), F.col("median").cast("double").alias("median_time"))


MEDIAN_TIME_TO_PURCHASE_PER_USER_SQL = f"""
with {COUNTED_CTES_SQL},
f as (select user_id, session_id, min("timestamp")::bigint as first_view from v group by all),
d as (select t.user_id, t."timestamp"::bigint - f.first_view as d from t join f using (user_id, session_id))
select user_id, count(*)::bigint as purchases, median(d)::double as median_time from d group by user_id
"""


#: Quantiles published by the approximate time-to-purchase report.
PURCHASE_TIME_QUANTILES = (0.5, 0.9, 0.99)


def approx_time_to_purchase_quantiles(
    views: DataFrame, transactions: DataFrame, quantiles=PURCHASE_TIME_QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Quantiles of purchase time over all purchases, rank error at most ``1/accuracy`` of n.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so
    one pass with bounded memory answers all quantiles at once.
    """
    t = counted_transactions(transactions).select(*SESSION, "timestamp")
    times = t.join(_first_view(views), list(SESSION), "inner").select(
        (F.col("timestamp").cast("long") - F.col("first_view").cast("long")).alias("seconds")
    )
    qs = times.agg(F.percentile_approx("seconds", list(quantiles), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("v").alias("value"))
    return qs.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.value").cast("double").alias("value")
    )


def time_to_first_purchase(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per user with both, first counted view, first counted purchase and the signed gap."""
    fv = counted_views(views).groupBy("user_id").agg(F.min("timestamp").alias("first_view"))
    fp = counted_transactions(transactions).groupBy("user_id").agg(F.min("timestamp").alias("first_purchase"))
    return fv.join(fp, "user_id").select(
        "user_id",
        "first_view",
        "first_purchase",
        (F.col("first_purchase").cast("long") - F.col("first_view").cast("long")).alias("seconds"),
    )


TIME_TO_FIRST_PURCHASE_SQL = f"""
with {COUNTED_CTES_SQL},
fv as (select user_id, min("timestamp") first_view from v group by 1),
fp as (select user_id, min("timestamp") first_purchase from t group by 1)
select user_id, first_view, first_purchase, first_purchase::bigint - first_view::bigint as seconds
from fv join fp using (user_id)
"""


# --------------------------------------------------------------------------- anomalies
def purchases_before_first_view(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Sessions whose first purchase is logged before their first view, with the lead in seconds."""
    fp = counted_transactions(transactions).groupBy(*SESSION).agg(F.min("timestamp").alias("first_purchase"))
    s = _first_view(views).join(fp, list(SESSION)).where(F.col("first_purchase") < F.col("first_view"))
    return s.select(
        *SESSION,
        "first_view",
        "first_purchase",
        (F.col("first_view").cast("long") - F.col("first_purchase").cast("long")).alias("lead_seconds"),
    )


PURCHASES_BEFORE_FIRST_VIEW_SQL = f"""
with {COUNTED_CTES_SQL},
fv as (select user_id, session_id, min("timestamp") first_view from v group by all),
fp as (select user_id, session_id, min("timestamp") first_purchase from t group by all)
select user_id, session_id, first_view, first_purchase, first_view::bigint - first_purchase::bigint as lead_seconds
from fv join fp using (user_id, session_id) where first_purchase < first_view
"""


def orphan_transactions(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Counted purchase rows whose session has no counted view, unchanged."""
    sessions = counted_views(views).select(*SESSION).distinct()
    cols = ["user_id", "session_id", "timestamp", "transaction", "source_file", "line_no", "created_on"]
    return counted_transactions(transactions).join(sessions, list(SESSION), "left_anti").select(*cols)


ORPHAN_TRANSACTIONS_SQL = f"""
with {COUNTED_CTES_SQL}
select user_id, session_id, "timestamp", "transaction", source_file, line_no, created_on from t
where not exists (select 1 from v where v.user_id = t.user_id and v.session_id = t.session_id)
"""


def views_after_last_purchase(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per page, counted views later than their session's last counted purchase."""
    last = counted_transactions(transactions).groupBy(*SESSION).agg(F.max("timestamp").alias("last_purchase"))
    v = counted_views(views).select(*SESSION, "timestamp", "page")
    after = v.join(last, list(SESSION)).where(F.col("timestamp") > F.col("last_purchase"))
    return after.groupBy("page").agg(_n().alias("views"))


VIEWS_AFTER_LAST_PURCHASE_SQL = f"""
with {COUNTED_CTES_SQL},
lp as (select user_id, session_id, max("timestamp") lp from t group by all)
select page, count(*)::bigint as views from v join lp using (user_id, session_id) where v."timestamp" > lp.lp group by page
"""


def session_conversion_rate_per_page(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per page, sessions that viewed it, how many of them bought anything, and the share."""
    seen = counted_views(views).select(*SESSION, "page").distinct()
    bought = counted_transactions(transactions).select(*SESSION).distinct().withColumn("bought", F.lit(1))
    s = seen.join(bought, list(SESSION), "left")
    per_page = s.groupBy("page").agg(_n().alias("sessions"), F.count("bought").alias("converted"))
    return per_page.withColumn("conversion_rate", F.col("converted") / F.col("sessions"))


SESSION_CONVERSION_RATE_PER_PAGE_SQL = f"""
with {COUNTED_CTES_SQL},
s as (select distinct user_id, session_id, page from v),
b as (select distinct user_id, session_id from t)
select page, count(*)::bigint as sessions, count(b.user_id)::bigint as converted,
       count(b.user_id) / count(*)::double as conversion_rate
from s left join b using (user_id, session_id) group by page
"""


# --------------------------------------------------------------------------- runners
def _vt(spark, d):
    return stores.page_views(spark, d), stores.shop_transactions(spark, d)


def run_transactions_per_nearest_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions_per_nearest_page(*_vt(spark, tables_dir))


def run_transaction_kind_mix_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transaction_kind_mix_per_page(*_vt(spark, tables_dir))


def run_time_to_purchase_per_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_to_purchase_per_transaction(*_vt(spark, tables_dir))


def run_median_time_to_purchase_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return median_time_to_purchase_per_user(*_vt(spark, tables_dir))


def run_approx_time_to_purchase_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_time_to_purchase_quantiles(*_vt(spark, tables_dir))


def run_time_to_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_to_first_purchase(*_vt(spark, tables_dir))


def run_purchases_before_first_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases_before_first_view(*_vt(spark, tables_dir))


def run_orphan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_transactions(*_vt(spark, tables_dir))


def run_views_after_last_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views_after_last_purchase(*_vt(spark, tables_dir))


def run_session_conversion_rate_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_conversion_rate_per_page(*_vt(spark, tables_dir))
