"""Ranked retrieval of whole documents through successive owners of terms.

Every term of the search items has one of ``OWNERS`` owners; the first owns the
rarest terms, the last the most frequent ones, all with about as many postings.
The items travel in bundles from owner to owner.  A bundle carries a sparse
accumulator for each document that it has met; each owner cogroups the bundle
with its postings, adds its whole-number contributions and sends the bundle on.

After an owner's turn, an accumulator stays unless even the highest possible
contributions of all later owners leave it below the k-th best score that the
item has already reached, so no document of the final ranking is ever lost.
Bundles and postings meet in shards of ``SHARD_DOCS`` documents, so no task holds
an item's whole list.

A term's weight falls with the number of documents that hold it, and its count in
a document counts the less the longer the document is; :func:`term_weights` and
:func:`contributions` state both.  Terms are runs of ASCII letters, digits and
characters beyond ASCII; A-Z count as lower case.

Defined results for odd input: null and empty texts have no terms and are never
found; rows that share a document's id are ranked each on their own; items that
share an id are one item with the terms of all; items without terms find nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoptrail.llm.tables import read_table
from shoptrail.llm.textscan import text_runs, utf8_buffers
from shoptrail.session import work_folder

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
OWNERS = 4
#: Documents whose accumulators meet in one task, and items of one bundle.
SHARD_DOCS, BUNDLE_ITEMS = 1024, 512
#: Contributions that a task spreads over items at a time.
SPREAD = 1 << 22
RESULTS = 50
ACCUMULATORS = "shard int, row long, doc_id {}, item int, score long"


@dataclass
class Bundle:
    """Items that travel together: their ids, and the places of the terms of each."""

    ids: list
    terms: pa.Array
    item: np.ndarray
    term: np.ndarray


@dataclass
class Turn:
    """What one owner needs: weights of its terms (0 for others), and what each item can still gain and has reached."""

    weights: np.ndarray
    documents: int
    all_terms: int
    item: np.ndarray
    term: np.ndarray
    later: np.ndarray
    reached: np.ndarray


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Every term of the texts in order, and the place of the text that it comes from."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS)
    terms = lists.flatten()
    text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    filled = pc.greater(pc.binary_length(terms), 0)
    return text[filled.to_numpy(zero_copy_only=False)], terms.filter(filled)


def gather_bundle(rows: list) -> Bundle:
    """A bundle of (id, text) rows."""
    ids = list(dict.fromkeys(r[0] for r in rows))
    place = {item_id: k for k, item_id in enumerate(ids)}
    text, terms = split_terms(pa.array([r[1] or "" for r in rows], pa.string()))
    coded = terms.dictionary_encode()
    item = np.array([place[r[0]] for r in rows], np.int64)[text]
    pairs = np.unique(np.stack([item, coded.indices.to_numpy().astype(np.int64)]), axis=1)
    return Bundle(ids, coded.dictionary, *pairs)


def _count_terms(vocabulary: pa.Array):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_runs(utf8_buffers(batch["text"])[1]):
                part = batch.slice(first, last - first)
                text, terms = split_terms(part["text"])
                length = np.bincount(text, minlength=part.num_rows)
                code = pc.index_in(terms, vocabulary)
                known = code.is_valid().to_numpy(zero_copy_only=False)
                postings, counts = np.unique(text[known] * len(vocabulary) + code.drop_null().to_numpy(), return_counts=True)
                ends = np.searchsorted(postings, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (postings % max(1, len(vocabulary)), counts)]
                yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], pa.array(length), *lists], ["row", "doc_id", "length", "terms", "counts"])

    return run


def count_terms(docs: DataFrame, vocabulary: pa.Array, folder: str, id_column: str, text_column: str) -> DataFrame:
    """Write and read, for every document with terms, its length and its counts of the vocabulary's terms."""
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), docs[f"`{id_column}`"].alias("doc_id"), F.coalesce(docs[f"`{text_column}`"], F.lit("")).alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {id_type}, length long, terms array<int>, counts array<int>"
    texts.mapInArrow(_count_terms(vocabulary), schema).where("length > 0").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """Weights of terms that ``holding`` of all ``documents`` hold."""
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)


def contributions(counts: np.ndarray, lengths: np.ndarray, weights: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What terms add to the scores of documents that hold them ``counts`` times."""
    spread = 50 + 50 * lengths * documents // all_terms
    return weights * (1_000_000_000 * counts // (1000 * counts + 20 * spread))


def kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th highest of each column, 0 where there are fewer."""
    return np.partition(scores, -k, axis=0)[-k] if len(scores) >= k else np.zeros(scores.shape[1], scores.dtype)


def _postings_of(weights: np.ndarray):
    """The postings of terms that have a weight here; documents without any are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = (batch[c].flatten().to_numpy() for c in ("terms", "counts"))
            owned = weights[terms] > 0
            offsets = batch["terms"].offsets.to_numpy()
            ends = np.append(0, np.cumsum(owned))[offsets - offsets[0]].astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(v[owned])) for v in (terms, counts)]
            part = pa.RecordBatch.from_arrays([*(batch[c] for c in ("shard", "row", "doc_id", "length")), *lists], batch.schema.names)
            yield part.filter(pa.array(np.diff(ends) > 0))

    return run


def _take_turn(turn: Turn, k: int):
    """Add one owner's contributions to the accumulators of one shard."""
    by_term = np.argsort(turn.term, kind="stable")
    items_of = turn.item[by_term]
    first = np.searchsorted(turn.term[by_term], np.arange(len(turn.weights) + 1))
    n_items = len(turn.later)

    def run(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        known, place = np.unique(np.concatenate([bundle["row"].to_numpy(), postings["row"].to_numpy()]), return_index=True)
        doc_ids = pa.concat_arrays([*bundle["doc_id"].chunks, *postings["doc_id"].chunks]).take(pa.array(place))
        scores = np.zeros((len(known), n_items), np.int64)
        scores[np.searchsorted(known, bundle["row"].to_numpy()), bundle["item"].to_numpy()] = bundle["score"].to_numpy()

        lists = postings["terms"].combine_chunks()
        doc = np.repeat(np.searchsorted(known, postings["row"].to_numpy()), pc.list_value_length(lists).to_numpy())
        length = np.repeat(postings["length"].to_numpy(), pc.list_value_length(lists).to_numpy())
        term, counts = lists.flatten().to_numpy(), postings["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        gains = contributions(counts, length, turn.weights[term], turn.documents, turn.all_terms)
        users = first[term + 1] - first[term]
        total = np.append(0, np.cumsum(users))
        at = 0
        while at < len(term):
            end = max(at + 1, int(np.searchsorted(total, total[at] + SPREAD, "right")) - 1)
            n = users[at:end]
            item = items_of[np.repeat(first[term[at:end]] - (total[at:end] - total[at]), n) + np.arange(n.sum())]
            np.add.at(scores, (np.repeat(doc[at:end], n), item), np.repeat(gains[at:end], n))
            at = end

        lowest = np.maximum(turn.reached, kth_best(scores, k))
        row, item = np.nonzero((scores > 0) & (scores + turn.later >= lowest))
        shard = (bundle if bundle.num_rows else postings)["shard"][0].as_py()
        return pa.table({
            "shard": pa.array(np.full(len(row), shard, np.int32)),
            "row": known[row],
            "doc_id": doc_ids.take(pa.array(row)),
            "item": item.astype(np.int32),
            "score": scores[row, item],
        })

    return run


def _best(accumulators: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest accumulators of every item, ranked; ties by document id."""
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id", "row"))
    return accumulators.withColumn("rank", place).where(F.col("rank") <= k)


def search_bundle(docs: DataFrame, bundle: Bundle, k: int, id_column: str, text_column: str) -> DataFrame:
    """``item`` (its place in the bundle), ``rank``, ``doc_id`` and ``score`` of the bundle's results."""
    spark = docs.sparkSession
    folder = work_folder(spark, "ranked-search")
    index = count_terms(docs, bundle.terms, f"{folder}/terms", id_column, text_column)
    documents, all_terms = index.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding, most = np.zeros(len(bundle.terms), np.int64), np.zeros(len(bundle.terms), np.int64)
    posting = F.explode(F.arrays_zip("terms", "counts")).alias("p")
    for term, n, count in index.select(posting).groupBy("p.terms").agg(F.count("*"), F.max("p.counts")).collect():
        holding[term], most[term] = n, count

    weights = term_weights(documents, holding)
    rising = np.argsort(holding, kind="stable")
    owner = np.empty(len(rising), np.int64)
    owner[rising] = np.minimum(np.cumsum(holding[rising]) * OWNERS // max(1, holding.sum()), OWNERS - 1)
    highest = contributions(most, np.zeros(1, np.int64), weights, documents, max(1, all_terms))

    accumulators = ACCUMULATORS.format(index.schema["doc_id"].dataType.simpleString())
    travelling = spark.createDataFrame([], accumulators)
    shards = -(-documents // SHARD_DOCS) or 1
    sharded = index.select(F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"), "row", "doc_id", "length", "terms", "counts")
    reached = np.zeros(len(bundle.ids), np.int64)
    for turn in range(OWNERS):
        later = np.bincount(bundle.item, (highest * (owner > turn))[bundle.term], len(bundle.ids)).astype(np.int64)
        own = np.where(owner == turn, weights, 0)
        task = _take_turn(Turn(own, documents, all_terms, bundle.item, bundle.term, later, reached), k)
        postings = sharded.mapInArrow(_postings_of(own), sharded.schema)
        travelling.groupBy("shard").cogroup(postings.groupBy("shard")).applyInArrow(task, accumulators).write.parquet(f"{folder}/turn-{turn}")
        travelling = spark.read.parquet(f"{folder}/turn-{turn}")
        if turn < OWNERS - 1:
            reached = reached.copy()
            for item, score in _best(travelling, k).where(F.col("rank") == k).select("item", "score").collect():
                reached[item] = score
    return _best(travelling, k).select("item", "rank", "doc_id", "score")


def ranked_search(
    docs: DataFrame, items: DataFrame, k: int = RESULTS, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: the ``k`` best documents for the ``text`` of each item."""
    spark = docs.sparkSession
    texts = items.select(items[f"`{item_column}`"].alias("item_id"), items["text"].alias("text"))
    bundles = -(-texts.count() // BUNDLE_ITEMS) or 1
    item_type, id_type = texts.schema["item_id"].dataType.simpleString(), docs.schema[id_column].dataType.simpleString()
    results = [spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id {id_type}, score long")]
    for part in range(bundles):
        bundle = gather_bundle(texts.where(F.pmod(F.xxhash64("item_id"), F.lit(bundles)) == part).collect())
        if len(bundle.terms):
            ids = spark.createDataFrame(list(enumerate(bundle.ids)), f"item int, item_id {item_type}")
            found = search_bundle(docs, bundle, k, id_column, text_column)
            results.append(found.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, results)


def run_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty best documents for every benchmark item."""
    return ranked_search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
