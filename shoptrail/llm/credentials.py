"""Credentials in texts, judged by who else publishes the same value.

Patterns find assignments (``password = ...``), access keys and long hexadecimal
strings; a wider pattern finds other long strings that mix letters and digits.
The values' hashes are counted over the whole corpus by distinct repository and
owner.  A value that several owners publish, or that was copied into many
repositories, is an example; one that stays with its owner looks live.  The wide
pattern's finds are only reported when they look live.  All steps are DataFrame operations.

Defined results for odd input: a null text counts as empty; rows that share an id
count as one document, with the spans of all of them; a null owner or repository
counts as one owner or repository of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.tables import read_table
from shoptrail.session import work_folder

#: Kind, pattern, the group whose length counts, its least length; kinds stand in the order in which equal starts are listed.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("token", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}", 0, 24),
)
BASE_KINDS = ("assign", "access", "hex")
#: A value that so many owners publish, or that stands in so many repositories, is a copied example.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 3, 20


def _spans(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches of one pattern as an array of (start, order, kind, end, value), in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,value:string>>")

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.char_length(pair["before"])
        end = start + F.char_length(pair["match"])
        value = F.regexp_extract(pair["match"], pattern, group) if group else pair["match"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("before"), found.alias("match"))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda done: done["spans"])
    plausible = lambda value: F.char_length(value) >= least
    if kind == "token":  # words and numbers alone are no tokens
        plausible = lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: plausible(s["value"]))).otherwise(empty)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", owner_column: str = "source", repository_column: str = "doc_id") -> DataFrame:
    """Per document: ``spans`` (start, kind, end, owners, repositories, live), ordered by start and kind."""
    spark = docs.sparkSession
    folder = work_folder(spark, "secret-spans")
    text = F.coalesce(docs[f"`{text_column}`"], F.lit(""))
    (
        docs.select(
            docs[f"`{id_column}`"].alias("doc_id"),
            F.coalesce(docs[f"`{owner_column}`"].cast("string"), F.lit("")).alias("owner"),
            F.coalesce(docs[f"`{repository_column}`"].cast("string"), F.lit("")).alias("repository"),
            F.explode_outer(F.concat(*[_spans(text, k, *p) for k, p in enumerate(PATTERNS)])).alias("span"),
        )
        .select("doc_id", "owner", "repository", "span.start", "span.order", "span.kind", "span.end", F.sha2("span.value", 256).alias("value_key"))
        .write.parquet(folder)
    )
    spans = spark.read.parquet(folder)
    spread = (
        spans.where("value_key is not null")
        .groupBy("value_key", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("value_key", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value_key").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    live = (F.col("owners") < EXAMPLE_OWNERS) & (F.col("repositories") < EXAMPLE_REPOSITORIES)
    shown = F.col("kind").isin(*BASE_KINDS) | live
    span = F.struct("start", "order", "kind", "end", "owners", "repositories", live.alias("live"))
    # Documents without finds have no key; their ids keep them apart.
    keyed = spans.withColumn("value_key", F.coalesce("value_key", F.col("doc_id").cast("string")))
    return (
        keyed.join(spread, "value_key", "left")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.when(shown, span))).alias("spans"))
    )


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials of every document, with the share that looks live."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )
