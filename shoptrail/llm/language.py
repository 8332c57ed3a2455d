"""Language identification with segmentation-marginalised unigrams.

Every language has a probability for each piece of a fixed public vocabulary.  The
probability of a word is the sum over all ways to cut it into pieces, which a
forward pass computes; a text is scored by all its words.  Piece probabilities
are learnt by expectation maximisation over the same segmentations.

The fit reads at most about ``TEXTS_PER_LANGUAGE`` texts of each language, chosen by
the hash of their id.  Words are runs of letters, ASCII letters lower-cased; one
of more than ``PART_BYTES`` bytes is scored in parts.  Defined results for odd input:
a text that is null or has no letter is ``und`` with score 0; rows without a language
or an id are not learnt from; with no labelled text everything is ``und``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.bpe import read_vocabulary
from shoptrail.llm.tables import read_table
from shoptrail.llm.textscan import range_hash, running_hash, scan_words
from shoptrail.llm.toxicity import NOT_LETTERS, fold

TEXTS_PER_LANGUAGE = 1000
PIECE_BYTES, PART_BYTES, ROUNDS = 10, 40, 4
LEAST = 1e-7
REMEMBERED = 1 << 18


def vocabulary_pieces(tokenizer_file: str) -> np.ndarray:
    """Sorted hashes of the vocabulary's letter pieces, without leading spaces, and of all single bytes."""
    pieces = {p.lstrip(b" ").lower() for p in read_vocabulary(tokenizer_file)["ranks"]} | {bytes([b]) for b in range(256)}
    pieces = [p for p in pieces if len(p) == 1 or 1 < len(p) <= PIECE_BYTES and not NOT_LETTERS[list(p)].any()]
    data, ends = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([0, *map(len, pieces)])
    return np.unique(range_hash(running_hash(data), ends[:-1], ends[1:]))


@dataclass
class Lattice:
    """All pieces inside words: ``steps`` lists (end, length, words, pieces), words sorted from long to short."""

    order: np.ndarray
    sizes: np.ndarray
    steps: list = field(default_factory=list)


def word_lattice(pieces: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Lattice:
    order = np.argsort(start - end, kind="stable")
    start, sizes = start[order], (end - start)[order]
    sums, lattice = running_hash(data), Lattice(order, sizes)
    for at in range(1, int(sizes.max(initial=0)) + 1):
        words = int(np.searchsorted(-sizes, -at, "right"))
        for length in range(1, min(at, PIECE_BYTES) + 1):
            found = range_hash(sums, start[:words] + at - length, start[:words] + at)
            place = np.minimum(np.searchsorted(pieces, found), len(pieces) - 1)
            known = np.flatnonzero(pieces[place] == found)
            if len(known):
                lattice.steps.append((at, length, known, place[known]))
    return lattice


def forward(lattice: Lattice, chances: np.ndarray) -> list[np.ndarray]:
    """Summed probability of all segmentations of each word's first ``at`` bytes; ``chances`` is piece by language."""
    reach = [np.zeros((len(lattice.sizes), chances.shape[1])) for _ in range(int(lattice.sizes.max(initial=0)) + 1)]
    reach[0][:] = 1
    for at, length, words, pieces in lattice.steps:
        reach[at][words] += reach[at - length][words] * chances[pieces]
    return reach


def word_scores(lattice: Lattice, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word under each language, in the words' original order."""
    reach = forward(lattice, chances)
    scores = np.empty((len(lattice.sizes), chances.shape[1]))
    if len(scores):
        scores[lattice.order] = np.log(np.maximum(np.stack(reach)[lattice.sizes, np.arange(len(lattice.sizes))], 1e-300))
    return scores


def _parts(w) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, end and hash of words, long ones cut into parts."""
    count = (w.end - w.start + PART_BYTES - 1) // PART_BYTES
    if not len(count) or count.max() == 1:
        return w.text, w.start, w.end, w.hash
    own = np.repeat(np.arange(len(count)), count)
    start = w.start[own] + PART_BYTES * (np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count))
    end = np.minimum(w.end[own], start + PART_BYTES)
    return w.text[own], start, end, range_hash(running_hash(w.data), start, end)


def _learn(pieces: np.ndarray):
    """Piece probabilities of one language from its texts."""

    def fit(texts: pd.DataFrame) -> pd.DataFrame:
        data, counts = {}, {}
        for w in scan_words(pa.array(texts["text"], pa.string()), NOT_LETTERS):
            _, start, end, hashes = _parts(w)
            unique, first, n = np.unique(hashes, return_index=True, return_counts=True)
            for h, k, c in zip(unique.tolist(), first, n):
                if h not in counts:
                    data[h] = w.data[start[k] : end[k]].tobytes()
                counts[h] = counts.get(h, 0) + int(c)
        ends = np.cumsum([0, *map(len, data.values())])
        lattice = word_lattice(pieces, np.frombuffer(b"".join(data.values()), np.uint8), ends[:-1], ends[1:])
        weight = np.array([counts[h] for h in data], float)[lattice.order]
        chances = np.full((len(pieces), 1), 1 / len(pieces))
        for _ in range(ROUNDS):
            reach = forward(lattice, chances)
            rows = np.arange(len(lattice.sizes))
            rest = [np.zeros(len(rows)) for _ in reach]
            total = np.stack(reach)[lattice.sizes, rows, 0]
            for at in range(len(rest)):
                rest[at][lattice.sizes == at] = 1
            expected = np.zeros(len(pieces))
            for at, length, words, found in reversed(lattice.steps):
                after = rest[at][words] * chances[found, 0]
                rest[at - length][words] += after
                expected += np.bincount(found, weight[words] * reach[at - length][words, 0] * after / np.maximum(total[words], 1e-300), len(pieces))
            chances = np.maximum(expected / max(expected.sum(), 1e-300), LEAST)[:, None]
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "chances": [chances[:, 0].tolist()]})

    return fit


@dataclass
class Model:
    languages: list[str]
    pieces: np.ndarray
    chances: np.ndarray


def fit_languages(docs: DataFrame, tokenizer_file: str, texts: int = TEXTS_PER_LANGUAGE) -> Model:
    """Learn from ``text`` and ``lang`` of ``docs``; ``doc_id`` only chooses the sample."""
    known = docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang", "text")
    share = known.groupBy("lang").agg((F.lit(float(texts)) / F.count("*")).alias("share"))
    chosen = known.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    pieces = vocabulary_pieces(tokenizer_file)
    learnt = chosen.select("lang", "text").groupBy("lang").applyInPandas(_learn(pieces), "lang string, chances array<double>").toPandas().sort_values("lang")
    return Model(learnt.lang.tolist(), pieces, np.array(learnt.chances.tolist()).reshape(-1, len(pieces)).T.copy())


def language(model: Model, text: Column) -> Column:
    """``lang_pred`` and ``score`` (its share of the probability of all languages) of a text column."""
    remembered: dict[str, np.ndarray] = {}

    def scores(w) -> np.ndarray:
        if not remembered:
            remembered.update(hash=np.zeros(REMEMBERED, np.uint64), scores=np.zeros((REMEMBERED, len(model.languages))))
        text_no, start, end, hashes = _parts(w)
        unique, first, own = np.unique(hashes, return_index=True, return_inverse=True)
        slot = ((unique >> np.uint64(20)) % np.uint64(REMEMBERED)).astype(np.int64)
        result = remembered["scores"][slot]
        new = np.flatnonzero(remembered["hash"][slot] != unique)
        result[new] = word_scores(word_lattice(model.pieces, w.data, start[first[new]], end[first[new]]), model.chances)
        remembered["hash"][slot[new]], remembered["scores"][slot[new]] = unique[new], result[new]
        return np.stack([np.bincount(text_no, result[own, k], w.n_texts) for k in range(len(model.languages))], 1)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        total = np.zeros((len(column), len(model.languages)))
        for w in scan_words(column, NOT_LETTERS):
            total[w.first_text : w.first_text + w.n_texts] = scores(w)
        best = total.argmax(1)
        score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        return pa.StructArray.from_arrays([pa.array(np.array(model.languages, object)[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    undecided = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(undecided) if model.languages else undecided


def run_language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents; a fifth of them are held out from the fit."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_languages(docs.where(~held_out), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    predicted = docs.select("doc_id", held_out.alias("held_out"), language(model, docs["text"]).alias("found"))
    return predicted.select("doc_id", "held_out", "found.lang_pred", "found.score")
