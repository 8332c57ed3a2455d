"""Toxicity scores from a logistic regression over hashed word sequences.

Features are words, word pairs, pairs with one word left out (skip-grams) and the
first letters of words, hashed into ``BUCKETS`` cells; a text has a feature or has
it not.  FTRL-proximal gives every weight its own learning rate and sets most of
them to zero, so the model is a short list that is sent to every executor.

The fit reads at most about ``TRAINING_ROWS`` labelled texts, chosen by the hash of
their id.  Defined results for odd input: a null or empty text gets the score of
the constant term alone; rows without a label or an id are not learnt from; without
any labelled text every score is 0.5 or below the threshold of the constant term.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.tables import read_table
from shoptrail.llm.textscan import mix, scan_words

BUCKETS = 1 << 20
TRAINING_ROWS = 12_000
STEM_BYTES = 4
ALPHA, BETA, L1, L2, PASSES = 0.3, 1.0, 2.0, 1.0, 3
THRESHOLD = 0.3

#: Bytes between words: ASCII without letters.  Bytes of other characters belong to words.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


@dataclass
class Model:
    """The features that count, in order, their weights, and the constant term."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows, then the row and the hashed feature of each occurrence."""
    for w in scan_words(column, NOT_LETTERS):
        stem_end = np.minimum(w.end, w.start + STEM_BYTES)
        stems = np.zeros(len(w.start), np.uint64)
        for k in range(STEM_BYTES):
            stems = stems * np.uint64(257) + np.where(w.start + k < stem_end, w.data[np.minimum(w.start + k, len(w.data) - 1)], 0).astype(np.uint64)
        rows, keys = [w.text, w.text], [w.hash, stems * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)]
        for gap in (1, 2):
            together = w.text[gap:] == w.text[:-gap]
            rows.append(w.text[gap:][together])
            keys.append((w.hash[:-gap] * np.uint64(2 * gap + 1) + w.hash[gap:] * np.uint64(0x100000001B3))[together])
        cells = (mix(np.concatenate(keys)) % np.uint64(BUCKETS)).astype(np.int64)
        yield w.first_text, w.n_texts, np.concatenate(rows), cells


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Learn from all rows (``text``, ``label``) of one task."""
    examples = []
    for batch in batches:
        labels = batch["label"].to_numpy(zero_copy_only=False)
        for first, n, rows, cells in text_features(batch["text"]):
            own = np.unique(rows * BUCKETS + cells)
            cuts = np.searchsorted(own, np.arange(n + 1) * BUCKETS)
            examples += [((own[a:b] % BUCKETS).astype(np.int32), labels[first + k]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        l1 = np.where(at == BUCKETS, 0.0, L1)
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(PASSES):
        for features, label in examples:
            at = np.append(features, BUCKETS)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope * slope
    seen = np.flatnonzero(n)
    learnt = weights(seen)
    yield pa.RecordBatch.from_arrays([pa.array(seen[learnt != 0]), pa.array(learnt[learnt != 0])], ["feature", "weight"])


#: The sum of weights behind a score of practically 0.
UNTRAINED = -35.0


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn ``labels.toxic`` from the texts of ``docs``, matched by ``doc_id``; without any labelled text, nothing counts as toxic."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.xxhash64("doc_id").alias("order"), "text", "label")
    learnt = texts.repartition(1).sortWithinPartitions("order").select("text", "label").mapInArrow(_fit, "feature long, weight double").toPandas()
    if learnt.empty:
        return Model(np.zeros(0, np.int64), np.zeros(0), UNTRAINED)
    learnt = learnt.sort_values("feature")
    constant = learnt.feature == BUCKETS
    return Model(learnt.feature[~constant].to_numpy(), learnt.weight[~constant].to_numpy(), float(learnt.weight[constant].sum()))


def toxicity(model: Model, text: Column) -> Column:
    """The score of a text column, from 0 to 1."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        total = np.full(len(column), model.bias)
        if len(model.features):
            table = np.zeros(BUCKETS)
            table[model.features] = model.weights
            for first, n, rows, cells in text_features(column):
                counts = np.flatnonzero(table[cells])
                own = np.unique(rows[counts] * BUCKETS + cells[counts])
                total[first : first + n] += np.bincount(own // BUCKETS, table[own % BUCKETS], n)
        return pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))

    return score(text)


def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    return docs.where(toxicity(model, docs["text"]) < threshold)


def fold(doc_id: Column, folds: int) -> Column:
    """The part of a split by id that a document belongs to."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; labels of a quarter of them are held out from the fit."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(model, docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
