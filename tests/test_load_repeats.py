"""Loads that arrive in parts, again, or without usable rows. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from shoptrail.streaming import file_load

SCHEMA = "source_file string, delivered_at timestamp, line_no int, kind string, line string"
MONDAY, TUESDAY = dt.datetime(2025, 1, 6), dt.datetime(2025, 1, 7)


def _lines(spark, delivered, lines, first=1, name="views/a.csv"):
    return spark.createDataFrame([(name, delivered, first + k, "views", x) for k, x in enumerate(lines)], SCHEMA)


def test_second_part_of_a_delivery_is_loaded(spark, scratch):
    file_load.load_micro_batch(_lines(spark, MONDAY, ["user,session_id,timestamp,page", "U1,S1,100,A", "U1,S1,101,B"]), 0, scratch)
    file_load.load_micro_batch(_lines(spark, MONDAY, ["U1,S1,102,C"], first=4), 1, scratch)
    file_load.load_micro_batch(_lines(spark, TUESDAY, ["h", "U1,S1,103,D"]), 2, scratch)
    assert sorted(r.page for r in file_load.streamed_views(spark, scratch).collect()) == ["A", "B", "C"]
