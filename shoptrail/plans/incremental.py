"""Keeping the time-to-purchase report current without recomputing all history.

The report only depends on each session's *endpoints*: the first view time and
how many views share it, and the last purchase time and how many purchases
share it.  Endpoints merge associatively (keep the earlier first view, adding
counts on a tie; the same for the later last purchase), so new rows update a
session without reading its old rows.

Every load adds its own endpoints to the state, as one partition, and the new
report rows of the users it touched to the report.  Repeating a load replaces
its partitions, so nothing is counted twice.  A reader takes each user's row of
the latest load; rows of other users are never rewritten.  :func:`build_state`
starts again from full history and folds all loads into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.rounding import round_ratio_half_up
from shoptrail.functions.validity import SESSION, counted_transactions, counted_views

STATE = "session_endpoints"
REPORT = "user_purchasing_time"
#: Columns of both tables; ``load`` is their partition.
COLUMNS = {
    STATE: "user_id string, session_id string, v_ts int, v_n long, t_ts int, t_n long, load int",
    REPORT: "user_id string, purchase_time_per_user double, load int",
}


def _ends(rows: DataFrame, ts: str, n: str, last: bool, prefix: str) -> DataFrame:
    """Per session, the earliest (or latest) ``ts`` and the summed ``n`` at it."""
    pick, pick_by = (F.max, F.max_by) if last else (F.min, F.min_by)
    per_time = rows.where(F.col(ts).isNotNull()).groupBy(*SESSION, F.col(ts).alias("t")).agg(F.sum(n).alias("n"))
    e = per_time.groupBy(*SESSION).agg(pick("t").alias(f"{prefix}_ts"), pick_by("n", "t").alias(f"{prefix}_n"))
    return e.withColumn(f"{prefix}_n", F.col(f"{prefix}_n").cast("long"))


def session_endpoints(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """Endpoint state of every session with a counted view or purchase."""
    v = counted_views(views).select(*SESSION, "timestamp", F.lit(1).alias("one"))
    t = counted_transactions(transactions).select(*SESSION, "timestamp", F.lit(1).alias("one"))
    return merge_endpoints(
        _ends(v, "timestamp", "one", False, "v").join(_ends(t, "timestamp", "one", True, "t"), list(SESSION), "full_outer")
    )


def merge_endpoints(*states: DataFrame) -> DataFrame:
    """Combine endpoint states of the same sessions (any number of partial states)."""
    rows = states[0]
    for s in states[1:]:
        rows = rows.unionByName(s)
    v = _ends(rows, "v_ts", "v_n", False, "v")
    t = _ends(rows, "t_ts", "t_n", True, "t")
    return v.join(t, list(SESSION), "full_outer")


def report_from_endpoints(state: DataFrame) -> DataFrame:
    """Per user: mean largest view-to-purchase gap over kept pairs, rounded half up."""
    s = state.where(F.col("v_ts").isNotNull() & F.col("t_ts").isNotNull())
    weight = (F.col("v_n") * F.col("t_n")).cast("decimal(38,0)")
    gap = (F.col("t_ts").cast("long") - F.col("v_ts").cast("long")).cast("decimal(38,0)")
    per_user = s.groupBy("user_id").agg(F.sum(gap * weight).alias("total"), F.sum(weight).alias("pairs"))
    return per_user.select("user_id", round_ratio_half_up("total", "pairs").alias("purchase_time_per_user"))


def _write_load(df: DataFrame, path: str, load: int) -> None:
    df.withColumn("load", F.lit(load)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(path)


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(COLUMNS[table]).parquet(f"{root}/{table}")


def build_state(views: DataFrame, transactions: DataFrame, root: str) -> None:
    """Compute endpoint state and report from full history, as load 0 of a new folder."""
    spark = views.sparkSession
    _write_load(session_endpoints(views, transactions), f"{root}/{STATE}", 0)
    _write_load(report_from_endpoints(_read(spark, root, STATE)), f"{root}/{REPORT}", 0)


def apply_new_rows(spark: SparkSession, root: str, new_views: DataFrame, new_transactions: DataFrame, load: int) -> None:
    """Merge the rows of load number ``load`` (1, 2, ...); a retry under the same number changes nothing."""
    if load < 1:
        raise ValueError("loads are numbered from 1")
    _write_load(session_endpoints(new_views, new_transactions), f"{root}/{STATE}", load)
    state = _read(spark, root, STATE)
    users = state.where(F.col("load") == load).select("user_id").distinct()
    merged = merge_endpoints(state.join(users, "user_id", "left_semi").drop("load"))
    # Users who no longer qualify get a row without a value.
    _write_load(users.join(report_from_endpoints(merged), "user_id", "left"), f"{root}/{REPORT}", load)


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The stored time-to-purchase report (user_id, purchase_time_per_user)."""
    latest = _read(spark, root, REPORT).groupBy("user_id").agg(F.max_by("purchase_time_per_user", "load").alias("purchase_time_per_user"))
    return latest.where("purchase_time_per_user is not null")
