"""The clean view store on a few rows and a catalogue made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoptrail.plans import curation
from tests.fixtures import VIEW_SCHEMA

OLD, NEW = dt.datetime(2025, 2, 1, 3), dt.datetime(2025, 2, 1, 4)
DAY = 1738400000


def test_clean_rows_and_quarantine(spark, scratch):
    pages = ["Page1", " PAGE1 ", "Раge1?utm=" + "x" * 60, "page2", "Page9", "y" * 51, None]
    rows = [("U", "S", DAY, page, "f", k, NEW) for k, page in enumerate(pages)]
    rows += [("U", "S", DAY, "Page1", "f", 0, OLD), ("U", "S", 0, "Page1", "f", 90, NEW), (None, "S", DAY, "Page1", "f", 91, NEW)]
    catalogue = spark.createDataFrame([("Page1", "a"), ("Page1", "b"), ("page2", "a"), ("Page2", "a")], "page string, source_file string")
    curation.curate_page_views(spark.createDataFrame(rows, VIEW_SCHEMA), catalogue, f"{scratch}/clean")
    stored = {r.line_no: r for r in spark.read.parquet(f"{scratch}/clean").collect()}
    clean = {k: (r.page, r.in_catalogue) for k, r in stored.items() if r.status == "clean"}
    assert clean == {0: ("Page1", True), 1: ("Page1", True), 2: ("Page1", True), 3: ("page2", True), 4: ("Page9", False)}
    assert {k: r.reason for k, r in stored.items() if r.status == "dropped"} == {5: "page", 6: "page", 90: "timestamp", 91: "user_id"}


def test_views_of_one_page_stay_spread_over_tasks(spark):
    views = spark.createDataFrame([("U", "S", DAY, "page1", "f", k, NEW) for k in range(400)], VIEW_SCHEMA).repartition(4)
    catalogue = spark.createDataFrame([("Page1", "a")], "page string, source_file string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = curation.checked_page_views(views, catalogue).groupBy("page", F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {r.page for r in tasks} == {"Page1"} and len(tasks) == 4
