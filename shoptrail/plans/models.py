"""Learned reports with Spark MLlib: purchase propensity and behaviour segments.

Features are built with DataFrame aggregations (one row per session or per
user); the models are MLlib pipelines, trained and applied as distributed jobs.

* Purchase propensity learns from *past* sessions: sessions whose first view is
  before a time cut (by default the 80th percentile of session start times)
  train a logistic regression; every session is scored.  Features describe the
  browsing of the session only, never its purchases.
* Behaviour segments cluster users with k-means on standardised browsing and
  buying features; the segment ids are ordered by mean purchases per session so
  they read the same way from run to run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.calendar import hour_of_day
from shoptrail.functions.validity import SESSION, counted_transactions, counted_views
from shoptrail.session import written_table
from shoptrail.sources import stores

SESSION_FEATURES = [
    "log_views", "distinct_pages", "log_duration", "repeat_share", "start_hour_sin", "start_hour_cos", "log_prior_sessions",
]


def prior_sessions(sessions: DataFrame) -> DataFrame:
    """Per session, how many sessions its user started before it (by first view, then id).

    A window over all sessions of a user would sort a heavy user's sessions in
    one task.  Instead: sessions per (user, hour), a running total over the
    user's active hours (one row each), plus the rank within the hour.
    """
    hour = F.floor(F.col("first_view").cast("long") / 3600)
    s = sessions.select(*SESSION, "first_view", hour.alias("hour"))
    per_hour = s.groupBy("user_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    before = per_hour.select(
        "user_id",
        "hour",
        F.coalesce(
            F.sum("n").over(Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("before"),
    )
    within = s.withColumn(
        "within", F.row_number().over(Window.partitionBy("user_id", "hour").orderBy("first_view", "session_id")) - 1
    )
    return within.join(before, ["user_id", "hour"]).select(
        *SESSION, (F.col("before") + F.col("within")).cast("long").alias("prior_sessions")
    )


def session_features(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per session with a counted view: browsing features and the purchase label."""
    v = counted_views(views)
    s = v.groupBy(*SESSION).agg(
        F.count(F.lit(1)).alias("views"),
        F.countDistinct("page").alias("distinct_pages"),
        F.min("timestamp").alias("first_view"),
        F.max("timestamp").alias("last_view"),
    )
    bought = counted_transactions(transactions).select(*SESSION).distinct().withColumn("purchased", F.lit(1.0))
    s = s.join(bought, list(SESSION), "left").withColumn("purchased", F.coalesce("purchased", F.lit(0.0)))
    s = s.join(prior_sessions(s), list(SESSION))
    hour = hour_of_day("first_view").cast("double")
    angle = hour * (2.0 * 3.141592653589793 / 24.0)
    return s.select(
        *SESSION,
        "first_view",
        "purchased",
        F.log1p("views").alias("log_views"),
        F.col("distinct_pages").cast("double").alias("distinct_pages"),
        F.log1p(F.col("last_view").cast("long") - F.col("first_view").cast("long")).alias("log_duration"),
        (1.0 - F.col("distinct_pages") / F.col("views")).alias("repeat_share"),
        F.sin(angle).alias("start_hour_sin"),
        F.cos(angle).alias("start_hour_cos"),
        F.log1p("prior_sessions").alias("log_prior_sessions"),
    )


def purchase_propensity_model(
    views: DataFrame, transactions: DataFrame, train_share: float = 0.8, reg: float = 0.01
) -> DataFrame:
    """Score every session with the probability of a purchase, learned from earlier sessions.

    Returns the session, its start, the ``split`` it belongs to (``train`` or
    ``holdout``), the observed label and the predicted probability.  The scores
    are written while the features are still kept, so these are built only once.
    """
    features = session_features(views, transactions).cache()
    cuts = features.approxQuantile("first_view", [train_share], 0.001)
    if not cuts:
        return features.select(*SESSION, "first_view", F.lit("train").alias("split"), F.col("purchased").cast("boolean"), F.lit(0.0).alias("purchase_probability"))
    cut = cuts[0]
    feats = features.withColumn("split", F.when(F.col("first_view") <= cut, "train").otherwise("holdout"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SESSION_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="purchased", regParam=reg, maxIter=50),
        ]
    )
    model = pipeline.fit(feats.where(F.col("split") == "train"))
    scored = model.transform(feats).select(
        *SESSION,
        "first_view",
        "split",
        F.col("purchased").cast("boolean").alias("purchased"),
        vector_to_array("probability")[1].alias("purchase_probability"),
    )
    result = written_table(scored, "purchase-scores")
    features.unpersist()
    return result


USER_FEATURES = ["log_sessions", "log_views_per_session", "pages_per_session", "purchases_per_session", "log_mean_duration"]


def user_features(views: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per user with a counted view: browsing and buying habits."""
    per_session = counted_views(views).groupBy(*SESSION).agg(
        F.count(F.lit(1)).alias("views"),
        F.countDistinct("page").alias("pages"),
        (F.max("timestamp").cast("long") - F.min("timestamp").cast("long")).alias("duration"),
    )
    buys = counted_transactions(transactions).groupBy(*SESSION).agg(F.count(F.lit(1)).alias("purchases"))
    s = per_session.join(buys, list(SESSION), "left").fillna(0, ["purchases"])
    u = s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("views").alias("views_per_session"),
        F.avg("pages").alias("pages_per_session"),
        F.avg("purchases").alias("purchases_per_session"),
        F.avg("duration").alias("mean_duration"),
    )
    return u.select(
        "user_id",
        "sessions",
        "views_per_session",
        "purchases_per_session",
        F.log1p("sessions").alias("log_sessions"),
        F.log1p("views_per_session").alias("log_views_per_session"),
        F.col("pages_per_session").cast("double").alias("pages_per_session"),
        F.log1p("mean_duration").alias("log_mean_duration"),
    )


def user_behavior_segments(views: DataFrame, transactions: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Assign every user with a view to one of ``k`` behaviour segments (k-means, fixed seed)."""
    feats = user_features(views, transactions).cache()
    if feats.isEmpty():
        return feats.select("user_id", F.lit(0).alias("segment"), "sessions", "views_per_session", "purchases_per_session")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=USER_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=40),
        ]
    )
    fitted = pipeline.fit(feats)
    feats.unpersist()
    clustered = fitted.transform(feats)
    # Number segments by their mean purchases per session (segment 0 buys least).
    order = clustered.groupBy("cluster").agg(F.avg("purchases_per_session").alias("m"))
    order = order.withColumn("segment", (F.rank().over(Window.orderBy("m", "cluster")) - 1).cast("int"))
    return clustered.join(order.select("cluster", "segment"), "cluster").select(
        "user_id", "segment", "sessions", "views_per_session", "purchases_per_session"
    )


def run_purchase_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_propensity_model(stores.page_views(spark, tables_dir), stores.shop_transactions(spark, tables_dir))


def run_user_behavior_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_behavior_segments(stores.page_views(spark, tables_dir), stores.shop_transactions(spark, tables_dir))
