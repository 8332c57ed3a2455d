"""Exact copies found by splitting texts on successive bytes.

Texts are dealt into groups by their length and their first bytes, as a
most-significant-digit radix sort does.  A group of one text is settled at once.
The others are split again on a longer run of bytes, until every group holds
one text or has no bytes left; what remains together is equal byte by byte, so
no digest decides.  Each step sees only the texts that still share everything
read so far, and equal keys collapse to one row before they are shuffled.

Defined results for odd input: a null text counts as an empty one; rows without
an id take part, and a group of them keeps all its rows; rows that repeat id
and text are each reported, all with the same decision.  Further columns pass
through unchanged, whatever their names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.tables import read_table
from shoptrail.session import work_folder

FIRST_BYTES = 64
GROWTH = 16


def _bytes(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def equal_text_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row as ``row`` (without its text) and ``text``, with ``keep_id`` (largest id of its group), ``group_size`` and ``kept``.

    The table of shared beginnings grows with the corpus, so it is always merged
    with the rows and never sent to every executor.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "equal-texts")
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != text_column]).alias("row"), docs[f"`{text_column}`"].alias("text"))
    text, row_id = F.col("text"), F.col("row").getField(id_column)
    width, step, settled = FIRST_BYTES, 0, []
    while True:
        digits = rows.select("row", "text", F.octet_length(_bytes(text)).alias("size"), F.substring(_bytes(text), 1, width).alias("digits"))
        shared = f"{folder}/shared-{step}"
        (
            digits.groupBy("size", "digits")
            .agg(F.max(row_id).alias("keep_id"), F.count("*").alias("group_size"))
            .where("group_size > 1")
            .write.parquet(shared)
        )
        groups = spark.read.parquet(shared)
        marked = digits.join(groups.hint("merge"), ["size", "digits"], "left")
        alone = F.col("group_size").isNull()
        settled.append(
            marked.where(alone | (F.col("size") <= width)).select(
                "row",
                "text",
                F.when(alone, row_id).otherwise(F.col("keep_id")).alias("keep_id"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
            )
        )
        open_groups = groups.where(F.col("size") > width)
        if open_groups.isEmpty():
            break
        undecided = f"{folder}/undecided-{step}"
        digits.where(F.col("size") > width).join(open_groups.hint("merge"), ["size", "digits"]).select("row", "text").write.parquet(undecided)
        rows = spark.read.parquet(undecided)
        width, step = width * GROWTH, step + 1
    found = reduce(DataFrame.unionAll, settled)
    return found.withColumn("kept", row_id.eqNullSafe(F.col("keep_id")))


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each text, that with the largest id; among rows that tie on it, any one."""
    kept = equal_text_groups(docs, id_column, text_column).where("kept")
    chosen = kept.where("group_size > 1").withColumn("text_key", F.coalesce("text", F.lit(""))).dropDuplicates(["text_key"]).drop("text_key")
    columns = [F.col("text").alias(c) if c == text_column else F.col("row").getField(c).alias(c) for c in docs.columns]
    return kept.where("group_size = 1").unionAll(chosen).select(columns)


def run_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, and the SHA-256 of the text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(_bytes(F.col("text")), 256))
    return equal_text_groups(docs).select("row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")
