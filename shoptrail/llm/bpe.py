"""Byte-pair encoding of whole texts, long ones in parallel pieces.

A text of more than ``PIECE_CHARS`` characters is cut into pieces that are encoded
in parallel tasks.  The token lists are then joined pairwise, as a tree: a
window around each join is encoded again, and it grows until it gives the same
tokens as the left piece at its start and as the right piece at its end.  A
token list whose neighbours are all compatible is the encoding of its text, so
the result equals that of the unsplit text.

Defined results for odd input: a null text counts as empty and has no tokens;
special tokens that a text spells out become their own ids; rows that repeat id
and text are each reported.  Other columns are ignored.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.tables import read_table
from shoptrail.llm.textscan import text_runs

PIECE_CHARS = 32_768
FIRST_WINDOW = 16
#: The split pattern of byte-level vocabularies: contractions, then words, numbers and signs with one leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encoders: dict[str, tiktoken.Encoding] = {}


def read_vocabulary(tokenizer_file: str) -> dict:
    """Token bytes with their ranks, and the special tokens, of a byte-level BPE file."""
    with open(tokenizer_file, encoding="utf-8") as f:
        described = json.load(f)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in piece): rank for piece, rank in described["model"]["vocab"].items() if piece not in special}
    return {"name": os.path.basename(tokenizer_file), "ranks": ranks, "special": special}


def encoder(vocabulary: dict) -> tiktoken.Encoding:
    """The encoder of a vocabulary, built once per process."""
    name = f"{vocabulary['name']}-{len(vocabulary['ranks'])}"
    if name not in _encoders:
        _encoders[name] = tiktoken.Encoding(
            name, pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary["ranks"], special_tokens=vocabulary["special"]
        )
    return _encoders[name]


def encode(bpe: tiktoken.Encoding, text: str) -> np.ndarray:
    return np.asarray(bpe.encode_to_numpy(text, allowed_special="all"), np.int32)


def join_tokens(bpe: tiktoken.Encoding, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The tokens of two adjoining texts, from the tokens of each."""
    if not len(left) or not len(right):
        return np.concatenate([left, right])
    inside = lambda token: bpe.decode_single_token_bytes(int(token))[0] & 0xC0 == 0x80  # starts within a character
    size = FIRST_WINDOW
    while True:
        first, last = max(0, len(left) - size), min(len(right), size)
        while first > 0 and inside(left[first]):
            first -= 1
        while last < len(right) and inside(right[last]):
            last += 1
        before, after = left[first:], right[:last]
        window = encode(bpe, bpe.decode_bytes([*before.tolist(), *after.tolist()]).decode("utf-8"))
        guard = min(FIRST_WINDOW // 4, len(window))
        starts = first == 0 or np.array_equal(window[:guard], before[:guard])
        ends = last == len(right) or np.array_equal(window[-guard:], after[-guard:])
        if starts and ends:
            return np.concatenate([left[:first], window, right[last:]])
        size *= 2


def join_tree(bpe: tiktoken.Encoding, pieces: list[np.ndarray]) -> np.ndarray:
    """Neighbouring token lists joined level by level."""
    while len(pieces) > 1:
        pieces = [join_tokens(bpe, *pieces[k : k + 2]) if k + 1 < len(pieces) else pieces[k] for k in range(0, len(pieces), 2)]
    return pieces[0]


def _token_lists(lists: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*lists, np.zeros(0, np.int32)]).astype(np.int32)))


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    sizes = np.asarray(pc.binary_length(batch[column]).fill_null(0), np.int64)
    for first, last in text_runs(np.concatenate([[0], np.cumsum(sizes)])):
        yield batch.slice(first, last - first)


def _decoded(bpe: tiktoken.Encoding, lists: list[np.ndarray]) -> pa.Array:
    return pa.array((bpe.decode_bytes(ids.tolist()).decode("utf-8", "replace") for ids in lists), pa.string())


def _encode_column(shared, column: str, decode: bool = False):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(shared.value)
        for batch in batches:
            for part in _slices(batch, column):
                lists = [encode(bpe, text) for text in part[column].to_pylist()]
                columns = {c: part[c] for c in part.schema.names if c != column} | {"ids": _token_lists(lists)}
                if decode:
                    columns["decoded"] = _decoded(bpe, lists)
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _join_pieces(shared, decode: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(shared.value)
        for batch in batches:
            for k in range(batch.num_rows):
                pieces = batch["pieces"][k].values.field("ids")
                ids = join_tree(bpe, [np.asarray(p.values, np.int32) for p in pieces])
                columns = {"id": batch["id"].slice(k, 1), "ids": _token_lists([ids])}
                if decode:
                    columns["decoded"] = _decoded(bpe, [ids])
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _decode(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = _decoded(bpe, [np.asarray(ids.values) for ids in part["ids"]])
                yield pa.RecordBatch.from_arrays([part["id"], part["ids"], texts], ["id", "ids", "decoded"])

    return run


def encode_texts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", decode: bool = False) -> DataFrame:
    """``id`` and ``ids``, the token ids of the whole text, for every row.

    With ``decode``, the task that found the ids also adds ``decoded``, the text that they spell.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    texts = docs.select(docs[f"`{id_column}`"].alias("id"), F.coalesce(docs[f"`{text_column}`"], F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    length = F.char_length("text")
    encoded = f"id {id_type}, ids array<int>" + ", decoded string" * decode
    short = texts.where(length <= PIECE_CHARS).mapInArrow(_encode_column(shared, "text", decode), encoded)
    cut = F.transform(F.sequence(F.lit(0), ((length - 1) / PIECE_CHARS).cast("int")), lambda k: F.substring("text", k * PIECE_CHARS + 1, F.lit(PIECE_CHARS)))
    pieces = (
        texts.where(length > PIECE_CHARS)
        .select("id", F.xxhash64("text").alias("text_key"), F.posexplode(cut).alias("piece_no", "piece"))
        .repartition("id", "text_key", "piece_no")
        .mapInArrow(_encode_column(shared, "piece"), f"id {id_type}, text_key long, piece_no int, ids array<int>")
    )
    long = (
        pieces.groupBy("id", "text_key")
        .agg(F.array_sort(F.collect_set(F.struct("piece_no", "ids"))).alias("pieces"), F.count_if(F.col("piece_no") == 0).alias("copies"))
        .select("id", "pieces", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
        .select("id", "pieces")
        .mapInArrow(_join_pieces(shared, decode), encoded)
    )
    return short.unionAll(long)


def decode_tokens(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``id``, ``ids`` and ``decoded``, the text that the ids spell."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    id_type = encoded.schema["id"].dataType.simpleString()
    return encoded.mapInArrow(_decode(shared), f"id {id_type}, ids array<int>, decoded string")


def byte_vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoding_report(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    return encode_texts(docs, tokenizer_file, decode=True).select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def run_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded with the 50k byte-level vocabulary."""
    return encoding_report(read_table(spark, tables_dir, "documents"), byte_vocabulary_file())
