"""Streaming jobs: restarts, replays and multi-batch feeds give the batch answers."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shoptrail.plans import purchases
from shoptrail.sources import stores
from shoptrail.streaming import attribution, file_load, live_reports
from tests.compare import assert_same_frames


def _feed(df, folder, parts_col, cuts):
    """Write ``df`` into ``folder`` as one Parquet file per slice of ``parts_col`` (a growing landing folder)."""
    paths = []
    lo = None
    for i, cut in enumerate(list(cuts) + [None]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(parts_col) >= F.lit(lo))
        if cut is not None:
            cond = cond & (F.col(parts_col) < F.lit(cut))
        path = os.path.join(folder, f"part-{i:03d}")
        df.where(cond).coalesce(1).write.parquet(path)
        paths.append(path)
        lo = cut
    return paths


def _stream_dir(spark, folder, schema):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def _copy_into(spark, src_path, landing_dir, name):
    spark.read.parquet(src_path).coalesce(1).write.parquet(os.path.join(landing_dir, name))


def _split_store(spark, tables, name, scratch, cuts):
    df = stores.read_table(spark, tables, name)
    folder = os.path.join(scratch, name)
    _feed(df, folder, "created_on", cuts)
    return folder, df


def test_live_hourly_hits_rule(spark, sf_mid, scratch):
    cuts = [dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)]
    folder, views = _split_store(spark, sf_mid, "page_views", scratch, cuts)
    root = os.path.join(scratch, "hourly")
    s = spark.readStream.schema(views.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(folder)
    live_reports.start_hourly_page_hits(s, root, os.path.join(scratch, "ck")).awaitTermination()
    got = live_reports.hourly_page_hits_result(spark, root)
    parts = live_reports.hourly_partials(views)
    want = parts.where("accepted").groupBy("window_start", "page").agg(F.sum("n").cast("long").alias("page_count"))
    assert_same_frames(got, want)
    dropped = parts.where("not accepted").agg(F.sum("n")).first()[0] or 0
    assert live_reports.hourly_dropped_rows(spark, root) == dropped > 0
    final = spark.read.parquet(os.path.join(root, "final"))
    assert final.groupBy("window_start", "page").count().where("count > 1").count() == 0
    assert final.count() > 0


def test_live_nearest_attribution_moves_credits(spark, sf_mid, scratch):
    # transactions arrive first, views later, so credits must move as views come in
    vfolder, views = _split_store(spark, sf_mid, "page_views", scratch, [dt.datetime(2025, 2, 15)])
    tfolder, trans = _split_store(spark, sf_mid, "shop_transactions", scratch, [dt.datetime(2025, 2, 1)])
    root = os.path.join(scratch, "nearest")
    sv = spark.readStream.schema(views.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(vfolder)
    st = spark.readStream.schema(trans.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(tfolder)
    attribution.start_nearest_page_attribution(sv, st, root, os.path.join(scratch, "ck")).awaitTermination()
    got = attribution.nearest_page_attribution_result(spark, root)
    assert_same_frames(got, purchases.transactions_per_nearest_page(views, trans))


def test_csv_folder_stream_loads_each_file_once(spark, scratch):
    landing_dir = os.path.join(scratch, "landing")
    os.makedirs(landing_dir)
    store, ck = os.path.join(scratch, "store"), os.path.join(scratch, "ck")
    # made-up delivery files; the header names differ on purpose, fields bind by position
    files = {
        "a.csv": "user,session_id,timestamp,page\nU1,S1,100,Home\nU1,S1,abc,Item\n",
        "b.csv": "a,b,c,d\nU2,S2,200,Cart\nU2,,210,Cart\n",
    }
    for name, text in files.items():
        with open(os.path.join(landing_dir, name), "w") as fh:
            fh.write(text)
    file_load.start_csv_folder_load(spark, landing_dir, "views", store, ck).awaitTermination()
    with open(os.path.join(landing_dir, "c.csv"), "w") as fh:
        fh.write("user,session_id,timestamp,page\nU3,S3,300,Help\n")
    file_load.start_csv_folder_load(spark, landing_dir, "views", store, ck).awaitTermination()
    file_load.start_csv_folder_load(spark, landing_dir, "views", store, ck).awaitTermination()
    got = spark.read.parquet(os.path.join(store, "page_views"))
    assert sorted((r.user_id, r.timestamp, r.page) for r in got.collect()) == [
        ("U1", 100, "Home"), ("U2", 200, "Cart"), ("U3", 300, "Help")]
    rejected = spark.read.parquet(os.path.join(store, "quarantine_views"))
    assert sorted(r.reason for r in rejected.collect()) == ["session_id", "timestamp"]


def test_final_hourly_windows_never_change_afterwards(spark, sf_mid, scratch):
    cuts = [dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)]
    folder, views = _split_store(spark, sf_mid, "page_views", scratch, cuts)
    root = os.path.join(scratch, "hourly")
    s = spark.readStream.schema(views.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(folder)
    live_reports.start_hourly_page_hits(s, root, os.path.join(scratch, "ck")).awaitTermination()
    final = spark.read.parquet(os.path.join(root, "final")).select("window_start", "page", "page_count")
    result = live_reports.hourly_page_hits_result(spark, root)
    assert final.count() > 0
    # a window published as final already had every view it will ever count
    assert final.exceptAll(result).count() == 0
