"""Incremental loading of delivered files with Structured Streaming.

Delivered lines arrive as a stream.  Each micro-batch loads the files it
sees for the first time, at their earliest delivery in the batch, and further lines
of deliveries that an earlier micro-batch began; other deliveries are ignored.  The set of loaded paths is
itself a table written by the job, and so is a bit for each line that was loaded, so a micro-batch never
reads the stores that it adds to.  Every output of a micro-batch is a
replaceable batch partition (see :mod:`shoptrail.streaming.batches`), so the
checkpoint plus those partitions make a stop and restart load every file once:
none twice, none skipped.  The streaming stores live in their own folder,
apart from stores that batch jobs append to.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.stamps import stamp_column
from shoptrail.functions.validity import SESSION
from shoptrail.sources import landing, stores
from shoptrail.sources.sinks import table_exists
from shoptrail.streaming.batches import BATCH_ID, read_batches, write_batch

VIEW_STORE = "page_views"
TRANSACTION_STORE = "shop_transactions"
QUARANTINE = "quarantine"
LOADED_FILES = "loaded_files"
#: The loaded lines of each delivery: one bit a line, in chunks.
LOADED_LINES = "loaded_lines"


def _paths(root: str) -> dict[str, str]:
    r = root.rstrip("/")
    return {k: f"{r}/{k}" for k in (VIEW_STORE, TRANSACTION_STORE, QUARANTINE, LOADED_FILES, LOADED_LINES)}


def _loaded_lines(lines: DataFrame) -> DataFrame:
    """The places of ``lines`` as bits."""
    chunk = F.bitmap_bucket_number("line_no").alias("chunk")
    return lines.groupBy("source_file", "delivered_at", chunk).agg(F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("bits"))


def _not_loaded(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """``lines`` whose bit is not set in ``loaded``."""
    chunks = loaded.groupBy("source_file", "delivered_at", "chunk").agg(F.bitmap_or_agg("bits").alias("bits"))
    position = F.bitmap_bit_position("line_no")
    byte = F.conv(F.hex(F.substring("bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = lines.withColumn("chunk", F.bitmap_bucket_number("line_no")).join(chunks, ["source_file", "delivered_at", "chunk"], "left")
    return marked.where(F.col("bits").isNull() | (F.getbit(byte, position % 8) == 0)).select(lines.columns)


def load_micro_batch(batch: DataFrame, batch_id: int, store_root: str) -> None:
    """Load the files of one micro-batch that no earlier micro-batch loaded."""
    spark = batch.sparkSession
    p = _paths(store_root)
    stamp = _dt.datetime.now(_dt.timezone.utc)
    seen = read_batches(spark, p[LOADED_FILES], "source_file string, delivered_at timestamp", before=batch_id)
    earliest = batch.groupBy("source_file").agg(F.min("delivered_at").alias("delivered_at"))
    fresh = earliest.join(seen.select("source_file"), "source_file", "left_anti")
    delivery = ["source_file", "delivered_at"]
    begun = batch.join(seen.select(delivery), delivery, "left_semi")
    loaded = read_batches(spark, p[LOADED_LINES], "source_file string, delivered_at timestamp, chunk long, bits binary", before=batch_id)
    lines = batch.join(fresh, delivery, "left_semi").unionByName(_not_loaded(begun, loaded))
    parsed = landing.parse_landing_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = landing.valid_rows(parsed).withColumn("created_on", stamp_column(stamp))
        write_batch(
            valid.where(F.col("kind") == landing.VIEWS).select(
                *SESSION, "timestamp", "page", "source_file", "delivered_at", "line_no", "created_on"
            ),
            p[VIEW_STORE],
            batch_id,
        )
        write_batch(
            valid.where(F.col("kind") == landing.TRANSACTIONS).select(
                *SESSION, "timestamp", "transaction", "source_file", "delivered_at", "line_no", "created_on"
            ),
            p[TRANSACTION_STORE],
            batch_id,
        )
        write_batch(
            parsed.where(F.col("reason").isNotNull()).select(
                "source_file", "delivered_at", "line_no", "kind", "line", "reason"
            ),
            p[QUARANTINE],
            batch_id,
        )
        write_batch(_loaded_lines(lines), p[LOADED_LINES], batch_id)
        write_batch(fresh, p[LOADED_FILES], batch_id)
    finally:
        parsed.unpersist()


def start_incremental_file_load(lines: DataFrame, store_root: str, checkpoint: str, available_now: bool = True):
    """Start the streaming load of ``lines`` (a streaming frame of delivered lines).

    With ``available_now`` the query processes what has arrived and stops, as a
    scheduled run does; otherwise it keeps running.  Returns the query handle.
    """
    writer = (
        lines.writeStream.foreachBatch(lambda df, bid: load_micro_batch(df, bid, store_root))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_streamed_stores(spark: SparkSession, store_root: str) -> DataFrame:
    """Rows loaded by the streaming job, both kinds stacked, without the batch column."""
    p = _paths(store_root)
    empty_v = "user_id string, session_id string, timestamp int, page string, source_file string, delivered_at timestamp, line_no int, created_on timestamp"
    empty_t = empty_v.replace("page string", "transaction string")
    v = spark.read.schema(empty_v).parquet(p[VIEW_STORE]) if table_exists(spark, p[VIEW_STORE]) else spark.createDataFrame([], empty_v)
    t = (
        spark.read.schema(empty_t).parquet(p[TRANSACTION_STORE])
        if table_exists(spark, p[TRANSACTION_STORE])
        else spark.createDataFrame([], empty_t)
    )
    vs = v.select(
        F.lit(landing.VIEWS).alias("kind"), *SESSION, "timestamp", "page",
        F.lit(None).cast("string").alias("transaction"), "source_file", "delivered_at", "line_no", "created_on",
    )
    ts = t.select(
        F.lit(landing.TRANSACTIONS).alias("kind"), *SESSION, "timestamp", F.lit(None).cast("string").alias("page"),
        "transaction", "source_file", "delivered_at", "line_no", "created_on",
    )
    return vs.unionByName(ts)


def streamed_views(spark: SparkSession, store_root: str) -> DataFrame:
    """Loaded views in the raw-store shape (as the view store keeps them)."""
    return read_streamed_stores(spark, store_root).where(F.col("kind") == landing.VIEWS).select(
        *SESSION, "timestamp", "page", "source_file", "line_no", "created_on"
    )


def streamed_transactions(spark: SparkSession, store_root: str) -> DataFrame:
    """Loaded transactions in the raw-store shape."""
    return read_streamed_stores(spark, store_root).where(F.col("kind") == landing.TRANSACTIONS).select(
        *SESSION, "timestamp", "transaction", "source_file", "line_no", "created_on"
    )


__all__ = ["load_micro_batch", "read_streamed_stores", "start_incremental_file_load"]


# --------------------------------------------------------------------------- CSV files in a landing folder
def start_csv_folder_load(
    spark: SparkSession,
    landing_dir: str,
    kind: str,
    store_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Stream delivered CSV files of one ``kind`` from a landing folder into the raw store.

    Spark's file source lists the folder and remembers every file it has
    processed in the checkpoint, so each file is loaded once across stops and
    restarts.  Lines are parsed and checked like those of the landing table,
    stamped per micro-batch, and written as replaceable batch partitions: valid
    rows to the raw store of the kind, rejected lines with their reason to the
    quarantine of the kind.  The store must not be one that batch jobs append to.
    """
    reader = spark.readStream.option("lineSep", "\n").option("maxFileAge", stores.ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.text(landing_dir).select("value", "_metadata")
    store = _paths(store_root)[VIEW_STORE if kind == landing.VIEWS else TRANSACTION_STORE]
    quarantine = f"{_paths(store_root)[QUARANTINE]}_{kind}"
    if table_exists(spark, store) and BATCH_ID not in spark.read.parquet(store).columns:
        raise ValueError(f"{store} is written by batch jobs; streamed rows need a folder of their own")

    def step(batch: DataFrame, batch_id: int) -> None:
        stamp = _dt.datetime.now(_dt.timezone.utc)
        parsed = landing.parse_landing_lines(landing.number_lines(batch, kind))
        valid = landing.valid_rows(parsed).withColumn("created_on", stamp_column(stamp))
        write_batch(valid.select(*SESSION, "timestamp", landing.MEASURE[kind], "source_file", "delivered_at", "line_no", "created_on"), store, batch_id)
        rejected = parsed.where(F.col("reason").isNotNull())
        write_batch(rejected.select("source_file", "delivered_at", "line_no", "kind", "line", "reason"), quarantine, batch_id)

    writer = rows.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
