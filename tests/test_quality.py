"""Data-quality reports that have no SQL form, against direct computations."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd

from pyspark.sql import functions as F

from shoptrail.plans import quality
from tests.compare import duck
from tests.fixtures import frames


def test_page_name_variants(spark, odd_dir):
    got = {(r.page, r.normal_form, r.views) for r in quality.run_page_name_variants(spark, odd_dir).collect()}
    pages = duck(odd_dir).sql("select page, count(*) n from page_views where page is not null group by 1").df()
    pages["nf"] = [unicodedata.normalize("NFKC", p).strip().lower() for p in pages.page]
    shared = pages.groupby("nf").page.transform("count") >= 2
    want = {(r.page, r.nf, r.n) for r in pages[shared].itertuples()}
    assert got == want
    assert len(want) > 0


def test_rewritten_stores_hold_each_line_once(spark, odd_dir, scratch):
    from shoptrail.sources import stores
    v, t = stores.page_views(spark, odd_dir), stores.shop_transactions(spark, odd_dir)
    quality.rewrite_stores_without_reloads(v, t, scratch)
    for name, original in (("page_views", v), ("shop_transactions", t)):
        back = spark.read.parquet(f"{scratch}/{name}")
        assert back.groupBy("source_file", "line_no").count().where("count > 1").count() == 0
        assert back.select("source_file", "line_no").distinct().count() == \
            original.select("source_file", "line_no").distinct().count()


def test_lines_are_told_apart_only_in_files_loaded_again(spark):
    views, transactions = frames(spark, copies=2)
    other = views.limit(5).withColumn("source_file", F.lit("once.csv")).withColumn("created_on", F.lit("2025-01-05").cast("timestamp"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = quality.reload_inflation_by_file(views.unionByName(other), transactions)
        assert "once.csv" not in {r.source_file for r in found.collect()}
        assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sessions_of_several_files_are_found_in_tasks_that_follow_the_number_of_views(spark):
    views, _ = frames(spark)
    other = views.where("user_id = 'U1' and session_id = 'S2'").withColumn("source_file", F.lit("other.csv"))
    found = quality.sessions_spanning_files(views.unionByName(other), rows_per_task=3)
    assert [tuple(r) for r in found.collect()] == [("U1", "S2", 2, 6)]
    assert found.rdd.getNumPartitions() == 1 + (views.count() + 3) // 3
