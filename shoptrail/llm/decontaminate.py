"""Benchmark phrases found in a corpus through a positional inverted index.

A benchmark item is cut into windows of ``WINDOW_WORDS`` words.  How often each of
their terms occurs in the corpus decides which terms of a window are its rarest; the
index stores one posting (term, document, position) for every occurrence of those,
and an end marker that holds each document's length.  The postings of a window's
rarest terms are shifted by the terms' offsets and intersected; only starts on
which all of them agree are compared word by word.  :func:`proximity_matches` lets
the starts differ by a few words, which also finds passages with words added or
left out.  All steps are DataFrame operations.

Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z count
as lower case.  Defined results for odd input: a null or empty text has no words;
rows that share an id count as one document; an item without words is ignored;
rows without an id are never reported as contaminated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoptrail.llm.tables import read_table
from shoptrail.session import work_folder, written_table

WINDOW_WORDS = 10
#: How many of a window's rarest terms are intersected before words are compared.
PROBES = 2
#: A vocabulary of at most so many distinct words is sent to every executor; a larger one is joined by shuffling.
BROADCAST_WORDS = 200_000
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def item_windows(items: DataFrame, id_column: str = "item_id", text_column: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """``item_id`` and ``phrase`` for each window of consecutive item words, joined by spaces."""
    split = items.select(items[f"`{id_column}`"].alias("item_id"), words(lower_ascii(items[f"`{text_column}`"])).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        split.where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda k: F.array_join(F.slice("words", k, F.lit(size)), " "))).alias("phrase"))
        .distinct()
    )


def occurrences(docs: DataFrame, vocabulary: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc_id``, ``position`` and ``term`` of every word that is a ``term`` of the vocabulary.

    Words are lower-cased one by one: a letter's lower case can depend on its neighbours.
    """
    if vocabulary.count() <= BROADCAST_WORDS:
        vocabulary = F.broadcast(vocabulary)
    listed = F.concat(words(docs[f"`{text_column}`"]), F.array(F.lit("")))
    found = docs.select(docs[f"`{id_column}`"].alias("doc_id"), F.posexplode(listed).alias("position", "word"))
    return found.select("doc_id", "position", F.lower("word").alias("term")).join(vocabulary, "term")


class PhraseIndex:
    """Postings of the rarest terms of distinct ``phrase`` values.

    Has ``phrases`` with the number of each, ``postings``, ``probes`` (the terms looked up
    for each numbered phrase) and the ``lengths`` of documents.
    """

    def __init__(self, docs: DataFrame, phrases: DataFrame, id_column: str = "doc_id", text_column: str = "text"):
        spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "phrase-index")
        # numbers are written once; postings, of which there are many, then carry no phrase texts
        self.phrases = written_table(phrases.select("phrase", F.monotonically_increasing_id().alias("phrase_id")), "phrases")
        terms = self.phrases.select("phrase_id", F.posexplode(F.split("phrase", " ")).alias("offset", "word")).withColumn("term", F.lower("word"))
        frequency = occurrences(docs, terms.select("term").distinct(), id_column, text_column).groupBy("term").agg(F.count("*").alias("postings"))
        rarest = Window.partitionBy("phrase_id").orderBy("postings", "offset")
        (
            terms.join(frequency, "term", "left")
            .withColumn("postings", F.coalesce("postings", F.lit(0)))
            .withColumn("place", F.row_number().over(rarest))
            .where(F.col("place") <= PROBES)
            .select("term", "phrase_id", "offset", "place", F.count("*").over(Window.partitionBy("phrase_id")).alias("needed"))
            .write.parquet(f"{folder}/probes")
        )
        self.folder, self.probes = folder, spark.read.parquet(f"{folder}/probes")
        looked_up = self.probes.select("term").distinct().unionAll(spark.createDataFrame([("",)], "term string"))
        occurrences(docs, looked_up, id_column, text_column).write.parquet(f"{folder}/postings")
        stored = spark.read.parquet(f"{folder}/postings")
        self.postings = stored.where("term != ''")
        self.lengths = stored.where("term = ''").groupBy("doc_id").agg(F.max("position").cast("long").alias("n_words"))

    def starts(self) -> DataFrame:
        """Where a phrase would start for each posting of one of its rarest terms."""
        return self.postings.join(self.probes, "term").withColumn("start", F.col("position") - F.col("offset"))


def proximity_matches(docs: DataFrame, items: DataFrame, slack: int = 3) -> DataFrame:
    """``doc_id``, ``item_id`` and ``start`` where a window's two rarest terms stand up to ``slack`` words nearer or farther than in the item."""
    windows = item_windows(items)
    index = PhraseIndex(docs, windows.select("phrase").distinct())
    starts = index.starts().withColumn("cell", F.floor(F.col("start") / (slack + 1)))
    first = starts.where("place = 1").select("doc_id", "phrase_id", "start", F.explode(F.array(*[F.col("cell") + k for k in (-1, 0, 1)])).alias("cell"))
    second = starts.where("place = 2").select("doc_id", "phrase_id", F.col("start").alias("other"), "cell")
    near = first.join(second, ["doc_id", "phrase_id", "cell"]).where(F.abs(F.col("start") - F.col("other")) <= slack)
    return near.join(index.phrases, "phrase_id").join(windows, "phrase").select("doc_id", "item_id", F.greatest("start", F.lit(0)).alias("start")).distinct()


def phrase_matches(docs: DataFrame, phrases: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Occurrences (``doc_id``, ``start``, ``n_words``, ``phrase``) of distinct ``phrase`` values, and the documents' lengths."""
    spark, index = docs.sparkSession, PhraseIndex(docs, phrases, id_column, text_column)
    agreed = (
        index.starts()
        .where("start >= 0")
        .groupBy("doc_id", "phrase_id", "start")
        .agg(F.bit_or(F.expr("shiftleft(1, place)")).alias("found"), F.first("needed").alias("needed"))
        .where("bit_count(found) = needed")
        .join(index.phrases, "phrase_id")
    )
    agreed.groupBy("doc_id").agg(F.collect_list(F.struct("start", "phrase")).alias("candidates")).write.parquet(f"{index.folder}/candidates")
    candidates = spark.read.parquet(f"{index.folder}/candidates")

    texts = docs.select(docs[f"`{id_column}`"].alias("doc_id"), docs[f"`{text_column}`"].alias("text"))
    size = lambda phrase: F.size(F.split(phrase, " "))
    same = lambda c: lower_ascii(F.array_join(F.slice("words", c["start"] + 1, size(c["phrase"])), " ")) == c["phrase"]
    matches = (
        texts.join(candidates, "doc_id")
        .select("doc_id", words(F.col("text")).alias("words"), "candidates")
        .select("doc_id", F.explode(F.filter("candidates", same)).alias("match"))
        .select("doc_id", "match.start", size(F.col("match.phrase")).alias("n_words"), "match.phrase")
    )
    return matches, index.lengths


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items they come from."""
    windows = item_windows(items)
    matches, lengths = phrase_matches(docs, windows.select("phrase").distinct())
    found = (
        matches.join(windows, "phrase")
        .groupBy("doc_id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence(F.col("start"), F.col("start") + F.col("n_words") - 1))))).cast("long").alias("n_hit"),
            F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        )
    )
    return lengths.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs."""
    matches, _ = phrase_matches(docs, item_windows(items).select("phrase").distinct())
    # Once written, a short list has a known size, and Spark need not shuffle the texts to join it.
    contaminated = written_table(matches.select("doc_id").distinct(), "contaminated")
    return docs.join(contaminated, "doc_id", "left_anti").select(docs.columns)


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark phrases of ten words in every document."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
