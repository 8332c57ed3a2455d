"""Small hand-built logs with known answers.

The users, sessions and pages are made up for the tests.  They exercise repeat
views, a returning user, a view after the purchase, tied times, a session with
two purchases, sessions with only one side and a negative time to purchase.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

VIEW_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("timestamp", T.IntegerType()),
        T.StructField("page", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("created_on", T.TimestampType()),
    ]
)
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("timestamp", T.IntegerType()),
        T.StructField("transaction", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("created_on", T.TimestampType()),
    ]
)

LOADED = dt.datetime(2025, 1, 2, 3, 0, 0)

VIEWS = [
    ("U1", "S1", 100, "Home"), ("U1", "S1", 110, "Item"), ("U1", "S1", 120, "Item"), ("U1", "S1", 130, "Cart"),
    ("U1", "S2", 200, "Home"), ("U1", "S2", 210, "Item"), ("U1", "S2", 290, "Cart"),
    ("U2", "S1", 300, "Home"), ("U2", "S1", 300, "Item"),
    ("U2", "S3", 400, "Home"),
    ("U3", "S4", 500, "Help"),
    ("U5", "S6", 700, "Cart"),
]
TRANSACTIONS = [
    ("U1", "S1", 135, "A"),
    ("U1", "S2", 215, "B"),
    ("U2", "S1", 340, "A"),
    ("U2", "S3", 410, "A"), ("U2", "S3", 470, "B"),
    ("U4", "S5", 600, "A"),
    ("U5", "S6", 650, "B"),
]


def frames(spark, copies: int = 1, extra_views=(), extra_transactions=()):
    """The hand logs as raw-store frames, appended ``copies`` times (one load each)."""
    vrows, trows = [], []
    for load in range(copies):
        stamp = LOADED + dt.timedelta(minutes=load)
        for i, r in enumerate(list(VIEWS) + list(extra_views)):
            vrows.append((*r, "views/2025-01-01/a.csv", i + 2, stamp))
        for i, r in enumerate(list(TRANSACTIONS) + list(extra_transactions)):
            trows.append((*r, "transactions/2025-01-01/a.csv", i + 2, stamp))
    return spark.createDataFrame(vrows, VIEW_SCHEMA), spark.createDataFrame(trows, TRANSACTION_SCHEMA)
