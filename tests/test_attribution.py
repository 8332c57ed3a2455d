"""Live nearest-page credits equal the batch report, whatever the order of arrival, and read little state."""

from __future__ import annotations

import os
import random

from pyspark.sql import Row

from shoptrail.plans import purchases
from shoptrail.streaming import attribution
from tests.compare import assert_same_frames
from tests.fixtures import LOADED, TRANSACTION_SCHEMA, VIEW_SCHEMA


def test_credits_move_with_rows_in_any_order_and_after_restarts(spark, scratch):
    # made-up sessions of up to ten hours; some hours have only purchases, and seconds repeat
    rng = random.Random(3)
    keys = [("U1", "S1"), ("U1", "S2"), ("U2", "S1"), ("U3", "S3")]
    events = [(*rng.choice(keys), rng.choice([0, -7200, 3600 * rng.randrange(10)]) + rng.randrange(0, 3600, 400)) for _ in range(260)]
    views = spark.createDataFrame([(*e, rng.choice("abcé"), "v", i, LOADED) for i, e in enumerate(events[:90])], VIEW_SCHEMA)
    bought = spark.createDataFrame([(*e, "A", "t", i, LOADED) for i, e in enumerate(events[90:])], TRANSACTION_SCHEMA)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    folders = {name: os.path.join(scratch, name) for name in ("views", "bought")}
    for part in range(4):
        for (name, folder), rows in zip(folders.items(), (views, bought)):
            rows.where(f"line_no % 4 = {part}").coalesce(1).write.mode("append").parquet(folder)
        if part % 2:  # two files of each log are waiting at every start
            streams = [
                spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(folder)
                for folder, rows in zip(folders.values(), (views, bought))
            ]
            attribution.start_nearest_page_attribution(*streams, scratch, os.path.join(scratch, "ck")).awaitTermination()
            want = purchases.transactions_per_nearest_page(*(spark.read.parquet(folder) for folder in folders.values()))
            assert_same_frames(attribution.nearest_page_attribution_result(spark, scratch), want)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)


class _CountedMap(dict):
    """Stands in for Spark's map state and counts the values read."""

    reads = 0

    def getValue(self, key):
        self.reads += 1
        return self[key]

    updateValue = dict.__setitem__


def test_a_late_view_reads_only_the_hours_around_it():
    gaps = attribution.SessionGaps()
    gaps.summaries = _CountedMap({(h,): ([h * 3600 + 60], ["old"], [h * 3600 + 3000], [1]) for h in range(5000) if h != 2500})
    late = Row(view_seconds=[2500 * 3600], view_pages=["new"], buy_seconds=[], buy_counts=[], hour=2500, pages=[], changes=[])
    credits = {row.page: row.delta for row in gaps.handleInputRows(("U1", "S1"), iter([late]), None)}
    assert credits == {"old": -1, "new": 1}
    assert gaps.summaries.reads == 2
