"""Vector search, ranked search and texts with a movable middle, against brute force. All texts and vectors are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import fill_middle, ranked_search, vector_search

WORDS = "amber birch cedar delta ember fjord grove hazel inlet jetty knoll larch maple ΟΔΟΣ Été n0rth".split()
ODD_TEXTS = [None, "", " .,\n", "One", "ONE one-one", "É É a\u0000b \U0001F600 zero", "x" * 5000, "ΟΔΟΣ.amber <P> <M", "ends with <S", "ü," * 3000]


def _texts():
    draw = random.Random(5)
    common = [" ".join(draw.choices(WORDS, range(len(WORDS), 0, -1), k=draw.randint(1, 90))) for _ in range(150)]
    return ODD_TEXTS + common + common[:20]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, k, "x", None, 1) for k, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[30]], "doc_id long, text string, row int, item string, score string, shard int").repartition(3)


def _brute_search(texts, items, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counted = [(doc_id, Counter(terms(t))) for doc_id, t in texts if terms(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    for item_id, wanted in items.items():
        scores = []
        for doc_id, c in counted:
            m = 100 - 50 + (50 * sum(c.values()) * n) // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in other for _, other in counted) + 1)))
            scores.append((-sum(weight(t) * (1000000000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(wanted)) & set(c)), doc_id))
        yield from ((item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(x for x in scores if x[0])[:k], 1))


def test_ranked_search_finds_the_best_of_all_documents(spark, docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", 16)
    monkeypatch.setattr(ranked_search, "SPREAD", 50)
    rows = [(1, "Amber ember, amber"), (2, None), (3, "n0rth οδος"), (3, "ΟΔΟΣ É"), (4, "absent"), (5, " ".join(WORDS)), (None, "one")]
    items = spark.createDataFrame(rows, "item_id long, text string")
    texts = [*enumerate(_texts()), (30, _texts()[30])]
    want = sorted(_brute_search(texts, {1: rows[0][1], 3: "n0rth οδος ΟΔΟΣ É", 5: rows[5][1], None: "one"}, 7), key=str)
    for bundle_items in (512, 2):
        monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", bundle_items)
        assert sorted(map(tuple, ranked_search.ranked_search(docs, items, 7).collect()), key=str) == want


def test_ranked_search_over_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "amber")], "item_id long, text string")
    assert ranked_search.ranked_search(docs.where("false"), items).isEmpty()
    assert ranked_search.ranked_search(docs, items.where("false")).isEmpty()


@pytest.mark.parametrize("size", [1, 900, 10**5, 5 * 10**7])
def test_nearest_vectors_match_all_scores(spark, monkeypatch, size):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 60)
    monkeypatch.setattr(vector_search, "GROUP_ROWS", 7)
    draw = np.random.default_rng(2)
    vectors = {k: (draw.normal(size=6) * (1, 3, 1, 9, 1, 1) * size / 1024).tolist() for k in range(300)}
    vectors |= {k: vectors[0] for k in range(40, 160)} | {20: [0.0] * 6, 30: [], 31: vectors[5][:4]}
    odd = [(500, None), (510, [1.0, None]), (520, [float("nan")]), (530, [float("inf"), 1.0]), (None, [1.0]), (0, vectors[0])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").withColumn("score", F.lit("x")).withColumn("block", F.lit(1))
    got = vector_search.nearest_vectors(frame, F.col("vec_id") % 10 == 0, k=5)
    whole = {k: [math.floor(1024 * x) for x in v] for k, v in vectors.items()}
    want = set()
    for q in range(0, 300, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), k) for k, v in whole.items() if k != q)[:5]
        want |= {(q, rank, k, -s) for rank, (s, k) in enumerate(best, 1)}
    assert set(map(tuple, got.collect())) == want
    assert vector_search.nearest_vectors(frame.where("false"), F.col("vec_id") % 10 == 0).isEmpty()


def test_the_search_stops_before_it_has_read_the_lists(monkeypatch):
    draw = np.random.default_rng(4)
    candidates = np.floor(draw.exponential(size=(4000, 3)) * 100)
    scored, real = [], vector_search.best_of
    monkeypatch.setattr(vector_search, "best_of", lambda scores, k: scored.append(len(scores)) or real(scores, k))
    (places, scores), = vector_search.threshold_search(np.array([[5.0, 1.0, 0.0]]), candidates, np.array([-1]), 10)
    assert sorted(scores) == sorted(candidates @ [5, 1, 0])[-10:] and sum(scored) < 1000


def test_texts_with_a_movable_middle(docs):
    texts = _texts()
    rows = fill_middle.restore_texts(fill_middle.fill_middle(docs, seed=1)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = texts[r.id] or ""
        assert (r.text, r.n_chars) == (text, len(text))
        first, second, form, order = fill_middle.draws(1, r.id)
        low, high = sorted((first % (len(text) + 1), second % (len(text) + 1)))
        prefix, middle, suffix = text[:low], text[low:high], text[high:]
        if not text or "<P>" in text or form % 100 >= 90:
            assert (r.form, r.output, r.prefix_chars, r.middle_chars) == ("plain", text, None, None)
        else:
            want = {"spm": f"<S>{suffix}<P>{prefix}<M>{middle}", "psm": f"<P>{prefix}<S>{suffix}<M>{middle}"}
            assert (r.form, r.output) == (("spm" if order % 100 < 20 else "psm"), want[r.form])
            assert (r.prefix_chars, r.middle_chars) == (low, high - low)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_middle.restore_texts(fill_middle.fill_middle(docs.where("false"))).isEmpty()
