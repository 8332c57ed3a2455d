"""Near copies: a Jaccard join of documents on word n-grams.

The join is a product of the sparse document-by-n-gram matrix with itself, done
only where it can matter.  Every document orders its n-grams from rare to
frequent.  Two documents that are similar enough must share an n-gram among the
first few of both, so only those columns are multiplied.  A pair is dropped when
its sizes, its places in the shared column, or its overlap bound summed over
blocks of columns cannot reach the threshold; the full overlap is counted for
the pairs that remain.

Documents with equal n-gram sets enter once.  Within a column, documents are first
compared with the one that starts the column; documents that this already
connects are not compared again, so a large group of near copies costs about one
comparison for each member.  A second pass compares all remaining pairs of
different components, so no link between components is lost.

Defined results for odd input: texts that are null or have no words have no
n-grams and are linked with nothing; shorter texts have their whole word
sequence as one n-gram; rows that share an id count as linked; rows without an id
are reported with an empty component and are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.components import connected_components
from shoptrail.llm.tables import read_table
from shoptrail.llm.textscan import mix, scan_words
from shoptrail.session import work_folder

#: Cells of the frequency table that orders n-grams; the table has this size for any corpus.
FREQUENCY_CELLS = 1 << 19
#: Sections in which the tasks' counts are added up.
FREQUENCY_SECTIONS = 64
#: Column blocks for which a document's n-grams are counted.
BLOCKS = 128
_STEP = 0xD6E8FEB86659FD93


def text_grams(column: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, number of rows, then row, hash and bytes of the words (without white space) of each n-gram occurrence."""
    for w in scan_words(column):
        total = len(w.text)
        count = np.bincount(w.text, minlength=w.n_texts)
        first = np.cumsum(count) - count
        place = np.arange(total) - first[w.text]
        start = np.flatnonzero(place <= np.maximum(count[w.text] - words, 0))
        have = np.minimum(count[w.text[start]], words)
        grams, factor = np.zeros(len(start), np.uint64), 1
        for k in range(words):
            grams += np.where(k < have, w.hash[np.minimum(start + k, total - 1)] * np.uint64(factor), np.uint64(0))
            factor = factor * _STEP % (1 << 64)
        word_bytes = np.concatenate([[0], np.cumsum(w.end - w.start)])
        yield w.first_text, w.n_texts, w.text[start], mix(grams + have.astype(np.uint64)), word_bytes[start + have] - word_bytes[start]


def _count_cells(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's counts, as the bytes of one row for each section of the table."""
    counts = np.zeros(FREQUENCY_CELLS, np.int64)
    for batch in batches:
        for _, _, _, grams, _ in text_grams(batch["text"], words):
            counts += np.bincount((grams % np.uint64(FREQUENCY_CELLS)).astype(np.int64), minlength=FREQUENCY_CELLS)
    if counts.any():
        yield _sections(dict(enumerate(counts.reshape(FREQUENCY_SECTIONS, -1))))


def _add_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all rows of each section."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for section, counts in zip(batch["section"].to_pylist(), batch["counts"].to_pylist()):
            sums[section] = sums.get(section, 0) + np.frombuffer(counts, np.int64)
    if sums:
        yield _sections(sums)


def _sections(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array([c.tobytes() for c in counts.values()], pa.binary())], ["section", "counts"])


def frequency_levels(texts: DataFrame, words: int) -> np.ndarray:
    """For each cell of n-gram hashes, how far its count stands above what chance gives (as a power of two)."""
    kind = "section int, counts binary"
    counted = texts.select("text").mapInArrow(partial(_count_cells, words), kind).repartition("section").mapInArrow(_add_sections, kind)
    counts = np.zeros((FREQUENCY_SECTIONS, FREQUENCY_CELLS // FREQUENCY_SECTIONS))
    for row in counted.collect():
        counts[row.section] = np.frombuffer(row.counts, np.int64)
    mean = counts.mean()
    return np.log2(1 + np.maximum(0, counts.ravel() - mean - 4 * np.sqrt(mean))).astype(np.uint8)


def ordered_sets(column: pa.Array, words: int, levels: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, offsets and distinct n-gram keys of each text: frequent n-grams last, longer ones first among equals."""
    for first, n, rows, grams, length in text_grams(column, words):
        level = levels[(grams % np.uint64(FREQUENCY_CELLS)).astype(np.int64)].astype(np.uint64)
        short = np.uint64(63) - np.minimum(length // 4, 63).astype(np.uint64)
        keys = (level << np.uint64(57)) | (short << np.uint64(51)) | (grams >> np.uint64(13))
        order = np.lexsort((keys, rows))
        rows, keys = rows[order], keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
        rows, keys = rows[new], keys[new]
        yield first, np.searchsorted(rows, np.arange(n + 1)), rows, keys.astype(np.int64)


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _profiles(words: int, percent: int, shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, cuts, rows, keys in ordered_sets(batch["text"], words, shared.value):
            size, n = np.diff(cuts), len(cuts) - 1
            filled = np.flatnonzero(size)
            sums = np.zeros((2, n), np.uint64)
            for k, salt in enumerate((0x1F123BB5, 0x5851F42D4C957F2D)):
                if len(filled):
                    sums[k, filled] = np.add.reduceat(mix(keys.astype(np.uint64) ^ np.uint64(salt)), cuts[:-1][filled])
            blocks = np.bincount(rows * BLOCKS + keys % BLOCKS, minlength=n * BLOCKS).astype(np.int32)
            ahead = np.where(size, size - (percent * size + 99) // 100 + 1, 0)
            leading = np.arange(len(keys)) - cuts[rows] < ahead[rows]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].slice(first, n), pa.array(size.astype(np.int32)), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                    _lists(keys[leading], np.concatenate([[0], np.cumsum(ahead)])), _lists(blocks, np.arange(n + 1) * BLOCKS),
                ],
                ["id", "size", "key_1", "key_2", "leading", "blocks"],
            )


def _full_sets(words: int, shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, cuts, _, keys in ordered_sets(batch["text"], words, shared.value):
            yield pa.RecordBatch.from_arrays([batch["id"].slice(first, len(cuts) - 1), _lists(keys, cuts)], ["id", "grams"])


def _reaches(overlap: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether an overlap gives the least similarity: 100 * overlap >= percent * union."""
    return overlap * (100 + percent) >= (size_a + size_b) * percent


class _Join:
    """One run of the join: its texts, parameters and work folder."""

    def __init__(self, texts: DataFrame, words: int, percent: int):
        self.spark, self.texts, self.words, self.percent = texts.sparkSession, texts, words, percent
        self.folder = work_folder(self.spark, "near-copies")
        self.levels = self.spark.sparkContext.broadcast(frequency_levels(texts, words))
        self.id_type = texts.schema["id"].dataType.simpleString()

    def save(self, frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def verified(self, pairs: DataFrame, sets: DataFrame, name: str) -> DataFrame:
        """The pairs (``a``, ``b``) whose n-gram sets are similar enough."""
        blocks = sets.select("id", "size", "blocks")
        a, b = (blocks.select(F.col("id").alias(x), F.col("size").alias(f"size_{x}"), F.col("blocks").alias(f"blocks_{x}")) for x in "ab")
        bound = F.aggregate(F.zip_with("blocks_a", "blocks_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, least: total + least)
        near = self.save(pairs.join(a, "a").join(b, "b").where(_reaches(bound, F.col("size_a"), F.col("size_b"), self.percent)).select("a", "b"), f"{name}-pairs")
        ids = self.save(near.select(F.explode(F.array("a", "b")).alias("id")).distinct(), f"{name}-ids")
        grams = self.save(
            self.texts.join(ids, "id").mapInArrow(partial(_full_sets, self.words, self.levels), f"id {self.id_type}, grams array<long>").dropDuplicates(["id"]), f"{name}-sets"
        )
        a, b = (grams.select(F.col("id").alias(x), F.col("grams").alias(f"grams_{x}")) for x in "ab")
        overlap = F.size(F.array_intersect("grams_a", "grams_b"))
        return self.save(near.join(a, "a").join(b, "b").where(_reaches(overlap, F.size("grams_a"), F.size("grams_b"), self.percent)).select("a", "b"), f"{name}-links")


def near_copy_components(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable by links) for every row."""
    texts = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text_column}`"].alias("text"))
    job = _Join(texts, words, percent)
    profiles = job.save(
        texts.mapInArrow(partial(_profiles, words, percent, job.levels), f"id {job.id_type}, size int, key_1 long, key_2 long, leading array<long>, blocks array<int>"), "profiles"
    )
    sets = job.save(
        profiles.where("size > 0 and id is not null").groupBy("key_1", "key_2")
        .agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("leading").alias("leading"), F.first("blocks").alias("blocks")), "sets"
    )

    listed = F.transform("leading", lambda gram, place: F.struct(gram.alias("gram"), F.get("leading", place - 1).alias("before")))
    entries = sets.select("id", "size", F.posexplode(listed).alias("place", "entry")).select("id", "size", "place", "entry.gram", "entry.before")
    columns = entries.groupBy("gram").agg(F.count("*").alias("entries"), F.min(F.struct("place", "id", "size")).alias("head")).where("entries > 1")
    entries = job.save(entries.join(columns, "gram").select("gram", "before", "id", "size", "place", "head"), "entries")

    def possible(size_a: Column, place_a: Column, size_b: Column, place_b: Column) -> Column:
        """Whether two documents can be similar whose first shared n-gram stands at these places."""
        return _reaches(F.least(size_a - place_a, size_b - place_b), size_a, size_b, percent)

    stars = entries.where(F.col("id") != F.col("head.id")).where(possible(F.col("size"), F.col("place"), F.col("head.size"), F.col("head.place")))
    links = job.verified(stars.select(F.least("id", "head.id").alias("a"), F.greatest("id", "head.id").alias("b")).distinct(), sets, "first")
    labels = connected_components(links)

    label = labels.select("id", F.col("component").alias("label"))
    head = labels.select(F.col("id").alias("head_id"), F.col("component").alias("head_label"))
    labelled = job.save(
        entries.withColumn("head_id", F.col("head.id")).join(label, "id", "left").join(head, "head_id", "left")
        .select("gram", "before", "id", "size", "place", "head_id", F.coalesce("label", "id").alias("label"), F.coalesce("head_label", "head_id").alias("head_label")), "labelled"
    )
    apart = labelled.where("label <> head_label and id <> head_id").select("gram", F.col("before").alias("before_a"), F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("place").alias("place_a"), F.col("label").alias("label_a"))
    other = labelled.where("id <> head_id").select("gram", F.col("before").alias("before_b"), F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("place").alias("place_b"), F.col("label").alias("label_b"))
    # two documents that also share the n-gram before this one meet in that one's column
    rest = apart.join(other, "gram").where("label_a <> label_b and not coalesce(before_a = before_b, false)").where(possible(F.col("size_a"), F.col("place_a"), F.col("size_b"), F.col("place_b")))
    more = job.verified(rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), sets, "second")
    if not more.isEmpty():
        labels = connected_components(links.unionAll(more))

    members = profiles.select("id", "size", "key_1", "key_2").join(sets.select("key_1", "key_2", F.col("id").alias("first_id")), ["key_1", "key_2"], "left")
    return members.join(labels.select(F.col("id").alias("first_id"), "component"), "first_id", "left").select(
        F.col("id").alias("doc_id"), F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "first_id", "id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    copies = near_copy_components(docs, words, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def run_near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word n-grams."""
    return near_copy_components(read_table(spark, tables_dir, "documents"), words=3, percent=90)
