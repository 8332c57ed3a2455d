"""A store keeps its rows while files are merged, batches are replaced and jobs fail or meet."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from shoptrail.sources import versioned

COLUMNS = "n int, text string"


def _frame(spark, *rows):
    return spark.createDataFrame(rows, f"{COLUMNS}, batch string")


def _read(frame):
    """Rows in order, without those of the batch with an odd name."""
    return sorted((r.n, r.text) for r in frame.where("text is not null").collect())


def test_merge_keeps_rows_batches_and_earlier_readers(spark, scratch, monkeypatch):
    assert versioned.read_store(spark, scratch, COLUMNS).isEmpty() and versioned.merge_folders(spark, scratch, COLUMNS) == 0
    for k in range(3):
        versioned.load_batches(_frame(spark, (k, "a", f"b{k}"), (k, "a", f"b{k}"), (k, None, "c/d e=f@%")), scratch)
    rows = [(0, "a"), (0, "a"), (1, "a"), (1, "a"), (2, "a"), (2, "a")]
    early = versioned.read_store(spark, scratch, COLUMNS)
    assert _read(early) == rows and [r.n for r in early.where("text is null").collect()] == [2]

    real = versioned.change_list

    def meanwhile(*given):  # another load replaces one batch and adds one, just before the merge is published
        monkeypatch.setattr(versioned, "change_list", real)
        versioned.load_batches(_frame(spark, (10, "new", "b0"), (11, "new", "b9")), scratch)
        return real(*given)

    monkeypatch.setattr(versioned, "change_list", meanwhile)
    assert versioned.merge_folders(spark, scratch, COLUMNS) == 4
    want = [(1, "a"), (1, "a"), (2, "a"), (2, "a"), (10, "new"), (11, "new")]
    assert _read(versioned.read_store(spark, scratch, COLUMNS)) == want
    assert _read(early) == rows

    versioned.load_batches(_frame(spark, (20, "again", "b1")), scratch)
    versioned.merge_folders(spark, scratch, COLUMNS)
    assert _read(versioned.read_store(spark, scratch, COLUMNS)) == [(2, "a"), (2, "a"), (10, "new"), (11, "new"), (20, "again")]
    assert versioned.listed_batches(spark, scratch, versioned.latest_version(spark, scratch)).select("folder").distinct().count() == 1


def test_a_merge_shuffles_no_rows(spark, scratch, monkeypatch):
    for k in range(3):
        versioned.load_batches(_frame(spark, (k, "a", f"b{k}")), scratch)
    plans, write = {}, DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: plans.update({path: self._df._jdf.queryExecution().toString()}) or write(self, path))
    assert versioned.merge_folders(spark, scratch, COLUMNS) == 3
    [merge] = [plan for path, plan in plans.items() if "/data/folder=" in path]
    assert "RebalancePartitions" not in merge and "Coalesce 1" in merge


def test_a_version_is_published_once(spark, scratch):
    versioned.load_batches(_frame(spark, (1, "a", "b")), scratch)
    assert not versioned._publish(spark, scratch, 1, "late")
    assert versioned._publish(spark, scratch, 2, os.listdir(f"{scratch}/lists")[0])
    assert _read(versioned.read_store(spark, scratch, COLUMNS)) == [(1, "a")]


def test_an_interrupted_merge_changes_nothing(spark, scratch, monkeypatch):
    for k in range(2):
        versioned.load_batches(_frame(spark, (k, "a", f"b{k}")), scratch)
    monkeypatch.setattr(versioned, "_publish", lambda *given: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        versioned.merge_folders(spark, scratch, COLUMNS)
    monkeypatch.undo()
    assert _read(versioned.read_store(spark, scratch, COLUMNS)) == [(0, "a"), (1, "a")]
    assert versioned.merge_folders(spark, scratch, COLUMNS) == 2
    assert _read(versioned.read_store(spark, scratch, COLUMNS)) == [(0, "a"), (1, "a")]
