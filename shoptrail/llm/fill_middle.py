"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two places into prefix, middle and suffix.  Marks are inserted
at the cuts in one buffer, and neighbouring blocks of it change places by three
reversals: each block by itself, then both together.  The same reversals bring
the text back, so nothing but the output and its form is needed to restore it.

===== ==========================================================
form  output
===== ==========================================================
plain the text as it is
psm   ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
spm   ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
===== ==========================================================

Form and cuts follow from a seed and the document's id alone, so a repeated run
gives the same rows.  Cuts lie between code points.

Defined results for odd input: null and empty texts are plain and empty; a text
that holds one of the marks stays plain; rows that repeat an id are cut at the
same draws; a null id is drawn like an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.tables import read_table

PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK)
#: Percentage of texts that are rearranged, and of those that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Rows that leave a task together.
ROWS = 500


def draws(seed: int, doc_id: object) -> list[int]:
    """Four numbers below 2**32 that depend on seed and id."""
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digits[k : k + 8], 16) for k in (0, 8, 16, 24)]


def exchange(buffer: bytearray, start: int, border: int, end: int) -> None:
    """Swap the neighbouring blocks ``start:border`` and ``border:end`` within the buffer."""
    view = np.frombuffer(buffer, np.uint8)
    for a, b in ((start, border), (border, end), (start, end)):
        view[a:b] = view[a:b][::-1]


def rearrange(text: bytes, seed: int, doc_id: object) -> tuple[int, str, int | None, int | None, bytes]:
    """Code points, form, code points of prefix and middle, and the output of one text."""
    starts = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    n = len(starts)
    first, second, form_draw, order_draw = draws(seed, doc_id)
    if not text or any(mark in text for mark in MARKS) or form_draw % 100 >= REARRANGED:
        return n, "plain", None, None, text
    low, high = sorted((first % (n + 1), second % (n + 1)))
    cuts = [int(starts[k]) if k < n else len(text) for k in (low, high)]
    buffer = bytearray(text)
    buffer[cuts[1] : cuts[1]] = SUFFIX_MARK
    buffer[cuts[0] : cuts[0]] = MIDDLE_MARK
    buffer[:0] = PREFIX_MARK
    middle, suffix = cuts[0] + len(PREFIX_MARK), cuts[1] + len(PREFIX_MARK) + len(MIDDLE_MARK)
    suffix_first = order_draw % 100 < SUFFIX_FIRST
    exchange(buffer, 0 if suffix_first else middle, suffix, len(buffer))
    return n, "spm" if suffix_first else "psm", low, high - low, bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that :func:`rearrange` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    if form == "spm":
        exchange(buffer, 0, buffer.index(PREFIX_MARK), len(buffer))
    else:
        exchange(buffer, buffer.index(SUFFIX_MARK), buffer.index(MIDDLE_MARK), len(buffer))
    middle = buffer.index(MIDDLE_MARK)
    suffix = buffer.index(SUFFIX_MARK, middle)
    del buffer[suffix : suffix + len(SUFFIX_MARK)], buffer[middle : middle + len(MIDDLE_MARK)], buffer[: len(PREFIX_MARK)]
    return bytes(buffer)


def _strings(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary()).cast(pa.string())


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            yield batch.slice(first, ROWS)


def fill_middle(docs: DataFrame, seed: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_chars``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            rows = [rearrange(text or b"", seed, k) for k, text in zip(part["id"].to_pylist(), part["text"].to_pylist())]
            n, form, prefix, middle, output = (list(c) for c in zip(*rows))
            arrays = [part["id"], pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), _strings(output)]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "n_chars", "form", "prefix_chars", "middle_chars", "output"])

    texts = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text_column}`"].cast("binary").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {id_type}, n_chars long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """The rows of :func:`fill_middle` with ``text``, rebuilt from output and form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            outputs = part["output"].cast(pa.binary()).to_pylist()
            yield part.append_column("text", _strings([restore(o, f) for o, f in zip(outputs, part["form"].to_pylist())]))

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rearranged.schema)
    return rearranged.mapInArrow(run, f"{columns}, text string")


def run_fill_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged and restored, with digests of both texts."""
    return restore_texts(fill_middle(read_table(spark, tables_dir, "documents"))).select(
        F.col("id").alias("doc_id"),
        F.col("n_chars").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("restored_sha256"),
    )
