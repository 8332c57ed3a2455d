"""Reading the stored tables: the raw stores and the landing area.

Tables are Parquet, one folder or file per table, read with their stored schema
so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAGE_VIEWS = "page_views"
SHOP_TRANSACTIONS = "shop_transactions"
LANDING_LINES = "landing_lines"
PAGE_CATALOGUE = "page_catalogue"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table: ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table with its Parquet schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw page-view store: one row per loaded line, per load."""
    return read_table(spark, tables_dir, PAGE_VIEWS)


def shop_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw transaction store: one row per loaded line, per load."""
    return read_table(spark, tables_dir, SHOP_TRANSACTIONS)


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered but not yet loaded files, one row per text line per delivery."""
    return read_table(spark, tables_dir, LANDING_LINES)


def page_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kind of each page, one row per page in each delivered copy of the catalogue."""
    return read_table(spark, tables_dir, PAGE_CATALOGUE)


#: File streams load files of any modification time, also those much older than the newest.
ANY_AGE = "36500d"


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of its files, with the stored schema.

    A table kept as a folder is streamed file by file as files arrive.  A
    table kept as a single file is streamed through a glob that matches only
    that file, because a file-stream source needs a folder or a pattern.
    """
    import os

    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    return reader.option("basePath", tables_dir.rstrip("/")).parquet(path[:-1] + "[" + path[-1] + "]")
