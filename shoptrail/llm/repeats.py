"""Passages that occur more than once, removed byte by byte.

A byte goes when a string of ``REPEAT_BYTES`` bytes that covers it also starts
anywhere else in the corpus.  Each such window belongs to the place of its least
hashed ``ANCHOR_BYTES`` bytes, which is the same wherever the window occurs.
Neighbouring windows of one anchor form a snippet.  An anchor that occurs once has no
repeated window; one whose snippets are all equal has no other.  The rest are sorted:
equal snippets collapse, and all snippets of an anchor meet in one part.  The snippets of an anchor with too many different surroundings are
first cut into pieces that share more bytes than the anchor, up to whole windows, so
every part has a size bound.  Parts are sorted in memory by induction
(:mod:`shoptrail.llm.suffix_sort`), so equal windows become neighbours, and the
ranges found go back to the documents.

Defined results for odd input: a null text counts as empty; matches never cross
texts; rows that share an id all lose the ranges found in any of them; rows
without an id are compared with nothing and stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.suffix_sort import sort_suffixes
from shoptrail.llm.tables import read_table
from shoptrail.llm.textscan import mix, range_hash, running_hash, text_runs, utf8_buffers
from shoptrail.session import work_folder

REPEAT_BYTES, ANCHOR_BYTES = 200, 40
#: A shard is sorted in parts of about so many bytes, cut between anchors.
SORT_BYTES = 3 << 20
#: An anchor with more distinct snippets (of up to 360 bytes) is split by the bytes around it.
PART_SNIPPETS = 1 << 13
#: Neighbouring windows that stay together in each round of splitting; they share all but so many bytes, less one.
PIECE_WINDOWS = (32, 6, 1)


def _least_before(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every run of ``width`` neighbours."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def snippets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, bytes, their running hash, then text, first window, windows, anchor, place in the text and bytes before the anchor of each snippet."""
    data, offsets = utf8_buffers(column)
    for first, last in text_runs(offsets):
        part, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        if len(part) < REPEAT_BYTES:
            continue
        sums = running_hash(part)
        at = np.arange(len(part) - ANCHOR_BYTES + 1)
        hashed = mix(range_hash(sums, at, at + ANCHOR_BYTES))
        least = _least_before((hashed & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), REPEAT_BYTES - ANCHOR_BYTES + 1)
        text = np.repeat(np.arange(last - first), np.diff(bounds))[: len(least)]
        whole = np.arange(len(least)) + REPEAT_BYTES <= bounds[text + 1]
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = whole.copy()
        new[1:] &= (anchor[1:] != anchor[:-1]) | ~whole[:-1]
        start = np.flatnonzero(new)
        windows = np.add.reduceat(whole, start, dtype=np.int64) if len(start) else start
        yield first, part, sums, text[start], start, windows, hashed[anchor[start]].view(np.int64), start - bounds[text[start]], anchor[start] - start


def _listing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each snippet starts, its windows, and the hashes of its anchor and of all its bytes."""
    for batch in batches:
        for first, _, sums, text, start, windows, anchor, place, _ in snippets(batch["text"]):
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(first + text)), pa.array(anchor), pa.array(_keys(sums, start, windows)), pa.array(place.astype(np.int32)), pa.array(windows.astype(np.int32))],
                ["id", "anchor", "key", "place", "windows"],
            )


def _keys(sums: np.ndarray, start: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return mix(range_hash(sums, start, start + windows + REPEAT_BYTES - 1) ^ windows.astype(np.uint64)).view(np.int64)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the snippets whose place is listed in ``places``."""
    for batch in batches:
        places = batch["places"]
        listed = np.repeat(np.arange(len(places)), np.diff(places.offsets.to_numpy())) << 32 | places.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        for first, part, sums, text, start, windows, anchor, place, lead in snippets(batch["text"]):
            k = np.flatnonzero(np.isin((first + text) << 32 | place, listed))
            key, own, copies = np.unique(_keys(sums, start[k], windows[k]), return_index=True, return_counts=True)
            k = k[own]
            texts = [part[a : a + n + REPEAT_BYTES - 1].tobytes() for a, n in zip(start[k], windows[k])]
            yield pa.RecordBatch.from_arrays([pa.array(anchor[k]), pa.array(key), pa.array(texts, pa.binary()), pa.array(copies), pa.array(lead[k].astype(np.int32))], ["anchor", "key", "snippet", "copies", "lead"])


def _split(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of snippets: windows whose distance to the anchor falls into the same ``width`` bytes, under the hash of all bytes these share.

    Equal windows have the same distance to their anchor, so they meet under the same hash.
    """
    for batch in (b.slice(first, last - first) for b in batches for first, last in text_runs(utf8_buffers(b["snippet"])[1])):
        data, offsets = utf8_buffers(batch["snippet"])
        sums, lead, windows = running_hash(data), batch["lead"].to_numpy().astype(np.int64), np.diff(offsets) - REPEAT_BYTES + 1
        least = (lead - windows + 1) // width
        pieces = lead // width - least + 1
        own = np.repeat(np.arange(len(lead)), pieces)
        group = np.arange(len(own)) - (np.cumsum(pieces) - pieces)[own] + least[own]
        nearest, farthest = lead[own] - group * width, lead[own] - (group + 1) * width + 1
        first, end = np.maximum(farthest, 0), np.minimum(nearest + 1, windows[own])
        base = offsets[own]
        shared = mix(mix(range_hash(sums, base + nearest, base + farthest + REPEAT_BYTES)) ^ (group << 8 | width).astype(np.uint64))
        start, stop = base + first, base + end + REPEAT_BYTES - 1
        key = mix(mix(range_hash(sums, start, stop)) ^ ((end - first) << 8 | width).astype(np.uint64))
        texts = [data[a:b].tobytes() for a, b in zip(start, stop)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(shared.view(np.int64)), pa.array(key.view(np.int64)), pa.array(texts, pa.binary()), batch["copies"].take(pa.array(own)),
                pa.array((lead[own] - first).astype(np.int32)), batch["key"].take(pa.array(own)), pa.array(first.astype(np.int32)),
            ],
            ["anchor", "key", "snippet", "copies", "lead", "whole", "shift"],
        )


def _distinct(cut: DataFrame) -> DataFrame:
    return cut.groupBy("anchor", "key").agg(F.first("snippet").alias("snippet"), F.sum("copies").alias("copies"), F.first("lead").alias("lead"))


def bounded_parts(cut: DataFrame, folder: str) -> tuple[DataFrame, list[DataFrame]]:
    """Distinct snippets with at most ``PART_SNIPPETS`` for each anchor, and for each round of splitting the pieces (``key``) of each snippet (``whole``)."""
    spark, links = cut.sparkSession, []
    _distinct(cut).write.parquet(f"{folder}/snippets")
    parts = spark.read.parquet(f"{folder}/snippets")
    newest = parts
    for width in PIECE_WINDOWS:
        newest.groupBy("anchor").count().where(F.col("count") > PART_SNIPPETS).select("anchor").write.parquet(f"{folder}/large-{width}")
        large = spark.read.parquet(f"{folder}/large-{width}")
        if large.isEmpty():
            break
        newest.join(large, "anchor", "left_semi").mapInArrow(
            partial(_split, width), "anchor long, key long, snippet binary, copies long, lead int, whole long, shift int"
        ).write.parquet(f"{folder}/pieces-{width}")
        pieces = spark.read.parquet(f"{folder}/pieces-{width}")
        links.append(pieces.select("whole", "key", "shift"))
        _distinct(pieces).write.parquet(f"{folder}/snippets-{width}")
        newest = spark.read.parquet(f"{folder}/snippets-{width}")
        parts = parts.join(large, "anchor", "left_anti").unionByName(newest)
    return parts, links


def _window_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The hash of the window at each byte, run by run of snippets; windows that cross the end of a run have none."""
    hashes = np.zeros(len(data), np.uint64)
    for first, last in text_runs(starts):
        sums = running_hash(data[starts[first] : starts[last]])
        at = np.arange(max(0, len(sums) - REPEAT_BYTES))
        hashes[starts[first] + at] = range_hash(sums, at, at + REPEAT_BYTES)
    return hashes


def repeated_windows(texts: list[bytes], copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Snippet, first and end of each run of windows that occur more than once among snippets."""
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    symbols = np.zeros(starts[-1] + 1, np.int16)
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    symbols[: len(data)] = data.astype(np.int16) + 2
    symbols[starts[1:] - 1] = 1
    own = np.repeat(np.arange(len(texts)), sizes + 1)
    whole = np.arange(len(own)) + REPEAT_BYTES <= starts[own + 1] - 1
    order = sort_suffixes(symbols, 258)
    order = order[order < len(own)]
    order = order[whole[order]]
    window = _window_hashes(data, starts)[order]
    equal = window[1:] == window[:-1]
    repeated = np.zeros(len(own) + 2, bool)
    repeated[1 + order[1:][equal]] = repeated[1 + order[:-1][equal]] = True
    repeated[1:-1] |= whole & (copies[own] > 1)
    first, end = np.flatnonzero(repeated[1:] & ~repeated[:-1]), np.flatnonzero(repeated[:-1] & ~repeated[1:])
    return own[first], first - starts[own[first]], end - starts[own[first]]


def _sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of the snippets of one shard, which come sorted by anchor."""
    keys, texts, copies, held, last = [], [], [], 0, None

    def found() -> pa.RecordBatch:
        own, first, end = repeated_windows(texts, np.array(copies))
        return pa.RecordBatch.from_arrays([pa.array(np.array(keys)[own]), pa.array(first.astype(np.int32)), pa.array(end.astype(np.int32))], ["key", "first", "end"])

    for batch in batches:
        for anchor, key, text, n in zip(*(batch[c].to_pylist() for c in ("anchor", "key", "snippet", "copies"))):
            if held >= SORT_BYTES and anchor != last:
                yield found()
                keys, texts, copies, held = [], [], [], 0
            keys.append(key)
            texts.append(text)
            copies.append(n)
            held, last = held + len(text), anchor
    if texts:
        yield found()


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, ranges in zip(batch["text"], batch["ranges"]):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            if not len(ranges.values):
                kept.append(data.tobytes())
                removed.append(0)
                spans.append([])
                continue
            change = np.zeros(len(data) + 1, np.int64)
            for name, step in (("first", 1), ("end", -1)):
                np.add.at(change, np.minimum(ranges.values.field(name).to_numpy(), len(data)), step)
            gone = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
            first, end = np.flatnonzero(gone[1:] & ~gone[:-1]), np.flatnonzero(gone[:-1] & ~gone[1:])
            kept.append(data[~gone[1:-1]].tobytes())
            removed.append(int(gone.sum()))
            spans.append([{"first": int(a), "end": int(b)} for a, b in zip(first, end)])
        kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, kind)], ["id", "kept", "n_removed", "spans"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``kept`` (remaining bytes), ``n_removed`` and ``spans`` (byte ranges removed) of every row."""
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "repeats")
    texts = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text_column}`"].alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    texts.where("id is not null").mapInArrow(_listing, f"id {kind}, anchor long, key long, place int, windows int").write.parquet(f"{folder}/listing")
    listing = spark.read.parquet(f"{folder}/listing")
    # an anchor that always has the same surroundings needs no sorting: all its windows are repeated
    anchors = listing.groupBy("anchor").agg(F.count("*").alias("places"), (F.min("key") != F.max("key")).alias("varies")).where("places > 1").select("anchor", "varies")
    listing.join(anchors.hint("merge"), "anchor").select("id", "key", "place", "windows", "varies").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    varied = shared.where("varies").groupBy("id").agg(F.collect_set("place").alias("places"))
    cut = texts.join(varied.hint("merge"), "id").select("text", "places").mapInArrow(_cut, "anchor long, key long, snippet binary, copies long, lead int")
    parts, links = bounded_parts(cut, folder)
    parts.repartition("anchor").sortWithinPartitions("anchor", "key").mapInArrow(_sort_shard, "key long, first int, end int").write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    for pieces in reversed(links):
        found = pieces.join(windows, "key").select(F.col("whole").alias("key"), (F.col("first") + F.col("shift")).alias("first"), (F.col("end") + F.col("shift")).alias("end"))
        windows = windows.unionAll(found)

    def span(first: Column, end: Column) -> Column:
        return F.struct((F.col("place") + first).alias("first"), (F.col("place") + end + REPEAT_BYTES - 1).alias("end")).alias("span")

    same = shared.where("not varies").select("id", span(F.lit(0), F.col("windows")))
    partly = shared.where("varies").join(windows.hint("merge"), "key").select("id", span(F.col("first"), F.col("end")))
    same.unionAll(partly).groupBy("id").agg(F.collect_list("span").alias("ranges")).write.parquet(f"{folder}/ranges")
    ranged = texts.join(spark.read.parquet(f"{folder}/ranges").hint("merge"), "id", "left")
    none = F.array().cast("array<struct<first:int,end:int>>")
    return ranged.select("id", "text", F.coalesce("ranges", none).alias("ranges")).mapInArrow(
        _remove, f"id {kind}, kept binary, n_removed long, spans array<struct<first:int,end:int>>"
    )


def run_repeat_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that occur more than once."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
