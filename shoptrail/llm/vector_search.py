"""Exact nearest vectors by inner product, through sorted lists of each dimension.

Candidates are dealt into blocks and queries into groups; each pair of the two is
one task's work of bounded size.  A block keeps, for every dimension, its vectors
in order of that component.  A query reads these lists from the end that raises
its score, a stretch at a time.  Each vector met in any list is scored in full.
Whatever is still unread scores at most the sum of the next entries of all lists;
once that bound is below the k-th best score so far, the query is done with the
block.  The best of all blocks are then merged.

Components are turned into whole numbers (``floor(scale * x)``), so scores are
exact and ties are real; they are settled by the smaller id.

Defined results for odd input: rows without an id take no part, nor do vectors
that are null or hold null or non-finite components.  Rows that share an id count
once, with the smallest of their vectors.  Vectors of unequal length are compared
as if zeros followed the shorter one.  Scores beyond 64 bits are not supported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoptrail.llm.tables import read_table

#: Candidates and queries that meet in one task.
BLOCK_ROWS, GROUP_ROWS = 8192, 8192
#: List entries read before the first look at the bound, and how fast stretches grow.
FIRST_STRETCH, GROWTH = 16, 4
NEAREST, SCALE, QUERY_STEP = 10, 1024, 100


def whole_numbers(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of all components, one row a vector, short vectors filled up with zeros."""
    lists = vectors.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    table = np.zeros((len(sizes), int(sizes.max(initial=0))))
    table[np.arange(table.shape[1]) < sizes[:, None]] = values
    return table


def exact_type(queries: np.ndarray, candidates: np.ndarray) -> type:
    """The smallest number type in which no sum of products of the two is rounded."""
    largest = np.linalg.norm(queries, axis=1).max(initial=0) * np.linalg.norm(candidates, axis=1).max(initial=0)
    return np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else np.int64


def best_of(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal ones, the first places."""
    if len(scores) <= k:
        return np.arange(len(scores))
    lowest = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > lowest)
    return np.concatenate([above, np.flatnonzero(scores == lowest)[: k - len(above)]])


def threshold_search(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the places and scores of its ``k`` best candidates; ``own`` is the place to leave out, or -1."""
    number = exact_type(queries, candidates)
    if number is np.int64:
        queries, candidates = queries.astype(number), candidates.astype(number)
    n, dimensions = candidates.shape
    rising = np.argsort(candidates, axis=0, kind="stable").T.astype(np.int32)
    depths = [0]
    while depths[-1] < n:
        depths.append(min(n, max(FIRST_STRETCH, depths[-1] * GROWTH)))
    each = np.arange(dimensions)[:, None]
    unread = np.minimum(depths[1:], n - 1)
    high, low = candidates[rising[:, n - 1 - unread], each], candidates[rising[:, unread], each]
    bounds = np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low
    queries, candidates = queries.astype(number), candidates.astype(number)
    for query, place, bound in zip(queries, own, bounds):
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        met = np.zeros(n, bool)
        places, scores = np.zeros(0, np.int64), np.zeros(0, number)
        for start, end, limit in zip(depths, depths[1:], bound):
            new = np.zeros(n, bool)
            new[rising[up, n - end : n - start]] = True
            new[rising[down, start:end]] = True
            if end == n:
                new[:] = True
            new &= ~met
            met |= new
            if place >= 0:
                new[place] = False
            found = np.flatnonzero(new)
            places, scores = np.concatenate([places, found]), np.concatenate([scores, candidates[found] @ query])
            order = np.argsort(places)
            kept = order[best_of(scores[order], k)]
            places, scores = places[kept], scores[kept]
            if met.all() or (len(scores) == k and scores.min() > limit):
                break
        yield places, scores


def _search_block(k: int, scale: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        columns = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and candidates.num_rows:
            candidates = candidates.sort_by("vec_id")
            ids, query_ids = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            left, right = whole_numbers(queries["vector"], scale), whole_numbers(candidates["vector"], scale)
            shared = min(left.shape[1], right.shape[1])
            at = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
            own = np.where(ids[at] == query_ids, at, -1)
            for query_id, (places, scores) in zip(query_ids, threshold_search(left[:, :shared], right[:, :shared], own, k)):
                columns["query_id"].append(np.full(len(places), query_id))
                columns["vec_id"].append(ids[places])
                columns["score"].append(scores.astype(np.int64))
        return pa.table({name: np.concatenate([np.zeros(0, np.int64), *parts]) for name, parts in columns.items()})

    return run


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = NEAREST, scale: int = SCALE, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` best other rows for each row that ``is_query`` (over ``vec_id``) selects."""
    given = vectors.select(vectors[f"`{id_column}`"].cast("long").alias("vec_id"), vectors[f"`{vector_column}`"].alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = given.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n, n_queries = given.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, groups = -(-n // BLOCK_ROWS) or 1, -(-n_queries // GROUP_ROWS) or 1
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    queries = usable.where(is_query).select("vec_id", "vector", dealt(groups).alias("group"), every(blocks).alias("block"))
    candidates = usable.select("vec_id", "vector", dealt(blocks).alias("block"), every(groups).alias("group"))
    found = (
        queries.groupBy("group", "block")
        .cogroup(candidates.groupBy("group", "block"))
        .applyInArrow(_search_block(k, scale), "query_id long, vec_id long, score long")
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth id."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
