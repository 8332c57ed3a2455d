"""Raw stores whose small daily files can be merged while loads and reports go on.

A store is a folder with three parts::

    data/folder=<name>/   rows; every load writes a folder of its own and never changes another
    lists/<name>/         one row (``folder``, ``batch``) for each batch that counts, and where its rows are
    versions/<n>          the name of the list that is in force since change ``n``

Readers take the newest version, so what a load or a merge writes counts from the
moment its version appears, all at once.  A version is published by a rename that
fails if the number is taken; the job then applies its change to the list that came
first.  An interrupted job leaves files that no list names.  No file is ever
changed or deleted, so a reader that began earlier still finds every row; remove
folders that old lists alone name when no such reader is left.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY = "folder string, batch string"
#: Folders with less data than this are merged.
LARGE_BYTES = 128 << 20


def _files(spark: SparkSession, path: str):
    """The JVM's file classes, a path object, and its file system."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    at = hadoop.Path(path)
    return hadoop, at, at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, path: str) -> int:
    """The number of the newest version, 0 for a store without any."""
    _, at, files = _files(spark, f"{path}/versions")
    names = [status.getPath().getName() for status in files.listStatus(at)] if files.exists(at) else []
    return max((int(name) for name in names if name.isdigit()), default=0)


def listed_batches(spark: SparkSession, path: str, version: int) -> DataFrame:
    """The batches that count in a version, and their folders."""
    if not version:
        return spark.createDataFrame([], ENTRY)
    name = spark.read.text(f"{path}/versions/{version}").first()[0]
    return spark.read.schema(ENTRY).parquet(f"{path}/lists/{name}")


def _publish(spark: SparkSession, path: str, version: int, name: str) -> bool:
    """Make list ``name`` the store's ``version``; False if that number is taken."""
    hadoop, draft, files = _files(spark, f"{path}/drafts/{name}")
    out = files.create(draft, False)
    out.write(name.encode())
    out.close()
    _, target, _ = _files(spark, f"{path}/versions/{version}")
    files.mkdirs(target.getParent())
    context = hadoop.FileContext.getFileContext(files.makeQualified(target).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    unforced = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(files.makeQualified(draft), files.makeQualified(target), unforced)
    except Exception:
        if files.exists(target):
            return False
        raise
    return True


def change_list(spark: SparkSession, path: str, change: Callable[[DataFrame], DataFrame]) -> int:
    """Publish ``change`` of the newest list as the next version; another job's version that comes first is changed instead."""
    while True:
        version, name = latest_version(spark, path), uuid.uuid4().hex
        change(listed_batches(spark, path, version)).coalesce(1).write.parquet(f"{path}/lists/{name}")
        if _publish(spark, path, version + 1, name):
            return version + 1


def load_batches(rows: DataFrame, path: str, batch: str = "batch") -> int:
    """Store ``rows``, each value of their column ``batch`` in a folder of its own; batches that the store has already are replaced."""
    spark, load = rows.sparkSession, uuid.uuid4().hex
    named, folder = rows.withColumnRenamed(batch, "batch"), F.concat(F.lit(f"{load}-"), F.sha2("batch", 256))
    named.hint("rebalance", "batch").withColumn("folder", folder).write.mode("append").partitionBy("folder").parquet(f"{path}/data")
    new = named.select("batch").distinct().select(folder.alias("folder"), "batch")
    return change_list(spark, path, lambda old: old.join(new, "batch", "left_anti").select("folder", "batch").unionAll(new))


def _rows(spark: SparkSession, path: str, columns: str, batches: DataFrame) -> DataFrame:
    folders = [f"{path}/data/folder={r.folder}" for r in batches.select("folder").distinct().collect()]
    schema = f"{columns}, batch string, folder string"
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*folders).join(batches, ["folder", "batch"], "left_semi")


def read_store(spark: SparkSession, path: str, columns: str, version: int | None = None) -> DataFrame:
    """The rows (``columns`` is their schema) of the newest version or of an earlier one."""
    found = listed_batches(spark, path, latest_version(spark, path) if version is None else version)
    return _rows(spark, path, columns, found).drop("folder", "batch")


def merge_folders(spark: SparkSession, path: str, columns: str, large_bytes: int = LARGE_BYTES) -> int:
    """Rewrite the rows of all small folders into a few large files; returns how many folders were merged.

    Each batch keeps its name, so it can still be replaced.  Batches that were
    replaced while the merge ran keep their new rows.
    """
    listed = listed_batches(spark, path, latest_version(spark, path))
    rows = _rows(spark, path, columns, listed)
    if rows.isEmpty():
        return 0
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{path}/data").select("path", "length")
    sizes = files.groupBy(F.regexp_extract("path", "/folder=([^/]+)/", 1).alias("folder")).agg(F.sum("length").alias("bytes"))
    sizes = sizes.where(F.col("bytes") < large_bytes).join(listed, "folder", "left_semi")
    merged, total = sizes.agg(F.count(F.lit(1)), F.sum("bytes")).first()
    if merged < 2:
        return 0
    small, into = listed.join(sizes, "folder", "left_semi").select("folder", "batch"), uuid.uuid4().hex
    # each task reads whole files one after the other, so no row is shuffled
    _rows(spark, path, columns, small).drop("folder").coalesce(-(-total // large_bytes)).write.parquet(f"{path}/data/folder={into}")
    moved = small.withColumn("into", F.lit(into))
    change_list(spark, path, lambda old: old.join(moved, ["folder", "batch"], "left").select(F.coalesce("into", "folder").alias("folder"), "batch"))
    return merged
