"""Keeping the raw stores in few large files although every load adds small ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.session import work_folder
from shoptrail.sources import stores, versioned

#: Columns of the raw stores; the place holder is the page or the kind of purchase.
ROWS = "user_id string, session_id string, timestamp int, {} string, source_file string, line_no int, created_on timestamp"
MEASURES = {"views": "page", "transactions": "transaction"}


def store_loads(rows: DataFrame, path: str) -> None:
    """Store each load (the rows that share file and load time) as a batch of its own."""
    load = F.concat_ws("@", "source_file", F.unix_micros("created_on").cast("string"))
    versioned.load_batches(rows.withColumn("batch", load), path)


def compact_raw_stores(spark: SparkSession, root: str) -> None:
    """Merge the small files of both stores; reports and loads may go on meanwhile."""
    for kind, measure in MEASURES.items():
        versioned.merge_folders(spark, f"{root}/{kind}", ROWS.format(measure))


def read_raw_stores(spark: SparkSession, root: str) -> DataFrame:
    """Both stores as one frame; ``page`` is null for purchases, ``transaction`` for views."""
    parts = []
    for kind, measure in MEASURES.items():
        rows = versioned.read_store(spark, f"{root}/{kind}", ROWS.format(measure))
        text = {m: F.col(m) if m == measure else F.lit(None).cast("string") for m in MEASURES.values()}
        parts.append(rows.select(
            F.lit(kind).alias("kind"), "user_id", "session_id", "timestamp", text["page"].alias("page"), text["transaction"].alias("transaction"),
            "source_file", "line_no", "created_on",
        ))
    return parts[0].unionAll(parts[1])


COMPACT_RAW_STORES_SQL = """
select 'views' as kind, user_id, session_id, "timestamp", page, null::varchar as "transaction", source_file, line_no, created_on from page_views
union all
select 'transactions', user_id, session_id, "timestamp", null, "transaction", source_file, line_no, created_on from shop_transactions
"""


def run_compact_raw_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every past load by itself, merge the files, and return both stores."""
    root = work_folder(spark, "raw-stores")
    store_loads(stores.page_views(spark, tables_dir), f"{root}/views")
    store_loads(stores.shop_transactions(spark, tables_dir), f"{root}/transactions")
    compact_raw_stores(spark, root)
    return read_raw_stores(spark, root)
