"""The clean page-view store: one copy of each file, valid rows, page names of the catalogue.

Page names differ from the catalogue by case, outer white space, compatibility
characters, look-alike letters or tracking parameters.  Two names with the same
*form* (see :func:`page_form`) mean the same page.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.calendar import event_date
from shoptrail.functions.validity import rejection_reason
from shoptrail.session import work_folder
from shoptrail.sources import stores

#: First and last day (UTC) of plausible event times.
LOG_DAYS = ("2025-01-01", "2025-03-31")
#: Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: Cyrillic letters and the Latin ones they look like.
LOOK_ALIKES = str.maketrans("аеорсух", "aeopcyx")


def page_form(name: str) -> str:
    """NFKC, without parameters and outer white space, in lower case, look-alike letters as Latin ones."""
    return unicodedata.normalize("NFKC", name).split("?", 1)[0].strip(WHITE_SPACE).lower().translate(LOOK_ALIKES)


def _form(name: str) -> Column:
    """:func:`page_form` of a column, once for each distinct name of a batch; Spark has no NFKC function."""

    @F.pandas_udf("string")
    def forms(names: pd.Series) -> pd.Series:
        known = {name: page_form(name) for name in names.dropna().unique()}
        return pd.Series([known.get(name) for name in names], dtype=object)

    return forms(F.col(name))


#: Columns of the written store; ``status`` is its partition.
CLEAN_STORE = (
    "user_id string, session_id string, timestamp int, page string, in_catalogue boolean, logged_page string, "
    "source_file string, line_no int, created_on timestamp, reason string, status string"
)


def with_catalogue_names(views: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``views`` and the catalogue page ``match`` that their ``logged_page`` means, if any.

    Of several catalogue pages with one form, that equal to the logged text counts,
    else the first in code-point order.  Only the catalogue is sent around: a join that
    deals out the views by page would leave all views of a popular page to one task.
    """
    listed = catalogue.select("page").where("page is not null").distinct()
    first = listed.withColumn("form", _form("page")).groupBy("form").agg(F.min("page").alias("first_page"))
    same = listed.select(F.col("page").alias("logged_page"), F.col("page").alias("same_page"))
    named = views.withColumn("form", _form("logged_page")).join(F.broadcast(first), "form", "left").join(F.broadcast(same), "logged_page", "left")
    return named.withColumn("match", F.coalesce("same_page", "first_page")).drop("form", "first_page", "same_page")


def checked_page_views(views: DataFrame, catalogue: DataFrame, days: tuple[str, str] = LOG_DAYS) -> DataFrame:
    """Rows of each file's latest load under catalogue names, with the ``reason`` to drop them (null for clean rows)."""
    latest = views.groupBy("source_file").agg(F.max("created_on").alias("created_on"))
    current = views.join(F.broadcast(latest), ["source_file", "created_on"], "left_semi").withColumnRenamed("page", "logged_page")
    named = with_catalogue_names(current, catalogue).select(
        "user_id", "session_id", "timestamp", F.coalesce("match", "logged_page").alias("page"), F.col("match").isNotNull().alias("in_catalogue"),
        "logged_page", "source_file", "line_no", "created_on",
    )
    plausible = event_date("timestamp").between(*[F.lit(day).cast("date") for day in days])
    return named.withColumn("reason", F.coalesce(rejection_reason("views"), F.when(~plausible, F.lit("timestamp"))))


def curate_page_views(views: DataFrame, catalogue: DataFrame, path: str, days: tuple[str, str] = LOG_DAYS) -> None:
    """Write the clean store (partition ``status=clean``) and its quarantine (``status=dropped``).

    Each is written by itself, since a write to several partitions sorts a task's rows first.
    """
    checked = checked_page_views(views, catalogue, days)
    checked.where("reason is not null").write.parquet(f"{path}/status=dropped")
    checked.where("reason is null").write.parquet(f"{path}/status=clean")


def read_clean_views(spark: SparkSession, path: str) -> DataFrame:
    """The clean store that :func:`curate_page_views` wrote."""
    return spark.read.schema(CLEAN_STORE).parquet(path).where("status = 'clean'").drop("status", "reason")


def run_curate_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_folder(spark, "clean-views")
    curate_page_views(stores.page_views(spark, tables_dir), stores.page_catalogue(spark, tables_dir), path)
    return read_clean_views(spark, path)
