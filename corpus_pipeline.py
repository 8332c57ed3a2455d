"""From raw documents to token ids: reject, remove copies, decontaminate, encode.

Each stage takes the documents that its predecessor kept and decides on all of
them.  Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import bpe, decontaminate, exact_copies, near_copies, toxicity
from shoptrail.llm.tables import read_table
from shoptrail.session import work_folder


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not call toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_copies.drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word n-grams."""
    return near_copies.drop_near_copies(docs, words=5, percent=80)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no ten-word phrase of a benchmark item occurs."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, its token ids and the text that they decode to."""
    tokens = bpe.encode_texts(docs, bpe.byte_vocabulary_file(), decode=True)
    return tokens.select(F.col("id").alias("doc_id"), F.size("ids").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("benchmark text", remove_benchmark_text),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again."""
    folder = work_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
