"""Learned reports: held-out quality of the propensity model, soundness of segments."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shoptrail.plans import activity, models


def test_propensity_beats_chance_on_later_sessions(spark, sf_mid):
    out = models.run_purchase_propensity_model(spark, sf_mid).cache()
    summary = activity.run_session_summary(spark, sf_mid)
    assert out.count() == summary.count()
    assert out.select("user_id", "session_id").distinct().count() == out.count()
    last_train = out.where("split = 'train'").agg(F.max("first_view")).first()[0]
    first_hold = out.where("split = 'holdout'").agg(F.min("first_view")).first()[0]
    assert last_train < first_hold
    assert out.where("purchase_probability < 0 or purchase_probability > 1").count() == 0
    held = out.where("split = 'holdout'").select(
        F.col("purchased").cast("double").alias("label"), F.col("purchase_probability").alias("score"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
    assert auc > 0.6


def test_segments_cover_users_once(spark, sf_mid):
    seg = models.run_user_behavior_segments(spark, sf_mid).cache()
    users = activity.run_user_activity_summary(spark, sf_mid).where("views > 0")
    assert seg.count() == users.count() == seg.select("user_id").distinct().count()
    stats = seg.groupBy("segment").agg(F.avg("purchases_per_session").alias("m")).orderBy("segment").collect()
    assert [r.segment for r in stats] == [0, 1, 2, 3]
    assert [r.m for r in stats] == sorted(r.m for r in stats)
    again = models.run_user_behavior_segments(spark, sf_mid)
    assert seg.join(again.withColumnRenamed("segment", "s2"), "user_id").where("segment != s2").count() == 0


def test_prior_sessions_match_single_window(spark, sf_mid):
    from pyspark.sql import Window

    from shoptrail.functions import counted_views
    from shoptrail.sources import stores
    s = counted_views(stores.page_views(spark, sf_mid)).groupBy("user_id", "session_id").agg(
        F.min("timestamp").alias("first_view"))
    got = models.prior_sessions(s)
    want = s.select("user_id", "session_id", (F.row_number().over(
        Window.partitionBy("user_id").orderBy("first_view", "session_id")) - 1).cast("long").alias("prior_sessions"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_scores_do_not_build_the_features_again(spark, sf_small):
    scored = models.run_purchase_propensity_model(spark, sf_small)
    assert scored.inputFiles() and not any("page_views" in name for name in scored.inputFiles())
