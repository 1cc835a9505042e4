"""What the corpus jobs keep on disk, deal out and send to tasks, on small made-up texts."""

from __future__ import annotations

import time
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from marketforge.llm import near_duplicates
from marketforge.llm.marks import is_marked, packed, unpacked
from marketforge.sources.stored import materialize


def shuffle_files(spark) -> set[str]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {str(file) for folder in folders for file in Path(folder.getPath()).glob("*/shuffle_*.data")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = materialize(spark.range(20_000).groupBy((F.col("id") % 5000).alias("key")).count(), "test_counts")
    assert counts.count() == 5000
    last = time.monotonic() + 20  # files are removed in the background
    while len(left := shuffle_files(spark) - before) > 1 and time.monotonic() < last:
        time.sleep(0.2)
    # The count above is not stored, so one task's file of it may stay.
    assert len(left) <= 1


def test_a_list_goes_once_its_members_have_met(spark, monkeypatch):
    # Each text shares half of its words with each of two others, which is not enough to link them.
    parts = [" ".join(f"{name}{k}" for k in range(60)) for name in "abc"]
    rows = [(1, f"{parts[0]} {parts[1]}"), (2, f"{parts[0]} {parts[2]}"), (3, f"{parts[1]} {parts[2]}")]
    sizes = []

    def stored(df, name):
        table = materialize(df, name)
        if name == "jaccard_lists":
            sizes.append(table.count())
        return table

    monkeypatch.setattr(near_duplicates, "materialize", stored)
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.doc_id: row.component_id for row in found.collect()} == {1: 1, 2: 2, 3: 3}
    assert sizes[0] > 0 and sizes[1:] == [0]


def test_sparse_bitmaps_are_sent_small_and_lose_no_key():
    keys = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63, 20_000)
    spots = np.unique(keys & (2 ** 26 - 1))
    bitmap = np.zeros(2 ** 23, np.uint8)
    np.bitwise_or.at(bitmap, spots >> 3, np.left_shift(1, spots & 7).astype(np.uint8))
    sent = unpacked(packed(bitmap))
    assert len(sent) < len(bitmap) / 32
    assert is_marked(sent, keys).all()
    assert is_marked(sent, keys * 3 + 1).mean() < 0.05
