"""Benchmark decontamination by greedy string tiling.

A document shares seeds (runs of a few words) with a benchmark item.  The
longest common runs are marked first, each word at most once, until no run is
left; an item is leaked when the tiles cover enough of it.  Tiles may lie in
any order, so passages put together anew are found too.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketforge.llm.text import filter_rows, map_rows, window_hashes, with_id

_PLAIN_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class TilingRules:
    """Shortest tile in words, share of an item that makes a leak, bytes of items sent at once."""

    min_match: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 16_000_000


def plain_words(text: bytes | None) -> list[bytes]:
    """Letters and digits in lower case: changed punctuation or capitals don't hide a passage."""
    return " ".join(_PLAIN_WORD.findall(text.decode().lower())).encode().split() if text else []


def greedy_tiles(item: np.ndarray, text: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Tiles ``(item start, text start, words)`` of two sequences of seed hashes.

    ``item[i]`` is the hash of the words ``i`` to ``i + min_match``.  Equal
    hashes that follow one another on a diagonal make one common run.
    """
    order = np.argsort(item, kind="stable")
    first = np.searchsorted(item[order], text, "left")
    count = np.searchsorted(item[order], text, "right") - first
    t = np.repeat(np.arange(len(text)), count)
    within = np.arange(len(t)) - np.repeat(np.cumsum(count) - count, count)
    p = order[np.repeat(first, count) + within]
    tiles = []
    while len(p):
        by = np.lexsort((p, t - p))
        p, t = p[by], t[by]
        heads = np.flatnonzero(np.concatenate(
            ([True], (np.diff(t - p) != 0) | (np.diff(p) != 1))))
        seeds = np.diff(np.concatenate((heads, [len(p)])))
        best = min(heads[seeds == seeds.max()], key=lambda h: (p[h], t[h]))
        i, j, words = int(p[best]), int(t[best]), int(seeds.max()) + min_match - 1
        tiles.append((i, j, words))
        free = (((p + min_match <= i) | (p >= i + words))
                & ((t + min_match <= j) | (t >= j + words)))
        p, t = p[free], t[free]
    return tiles


class Benchmark:
    """Seeds of a block of benchmark items, searchable by hash."""

    def __init__(self, items: list[tuple[int, bytes | None]], rules: TilingRules):
        self.rules = rules
        width = rules.min_match
        listed = [(item_id, plain_words(text)) for item_id, text in items]
        listed = [(item_id, words) for item_id, words in listed if len(words) >= width]
        self.ids = [item_id for item_id, _ in listed]
        self.words = np.array([len(words) for _, words in listed], np.int64)
        self.seeds = [window_hashes(words, width) for _, words in listed]
        flat = np.concatenate(self.seeds) if listed else np.empty(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.hashes = flat[order]
        #: Item and position of each seed, in the order of the hashes.
        self.item = np.repeat(np.arange(len(listed)), self.words - width + 1)[order]
        self.at = np.concatenate([np.arange(len(s)) for s in self.seeds] or [np.empty(0, int)])[order]
        self.distinct = np.unique(self.hashes)

    def leaks(self, text: bytes | None) -> list[tuple[int, int, int, float]]:
        """``(item_id, tiles, covered words, coverage)`` of each item that the text leaks."""
        width = self.rules.min_match
        seeds = window_hashes(plain_words(text), width)
        if not len(seeds) or not len(self.distinct):
            return []
        slot = np.minimum(np.searchsorted(self.distinct, seeds), len(self.distinct) - 1)
        shared = np.unique(seeds[self.distinct[slot] == seeds])
        if not len(shared):
            return []
        low, high = np.searchsorted(self.hashes, shared), np.searchsorted(self.hashes, shared, "right")
        rows = np.concatenate([np.arange(a, b) for a, b in zip(low, high)])
        found = []
        for k in np.flatnonzero(np.bincount(self.item[rows]) * width
                                >= self.rules.min_coverage * self.words[:self.item[rows].max() + 1]):
            # Words under any shared seed bound what tiles can cover.
            at = self.at[rows[self.item[rows] == k]]
            under = len(np.unique(at[:, None] + np.arange(width)))
            if under < self.rules.min_coverage * self.words[k]:
                continue
            tiles = greedy_tiles(self.seeds[k], seeds, width)
            covered = sum(words for _, _, words in tiles)
            if covered >= self.rules.min_coverage * self.words[k]:
                found.append((self.ids[k], len(tiles), covered, covered / float(self.words[k])))
        return found


def benchmark_blocks(benchmark: DataFrame, rules: TilingRules) -> list[Benchmark]:
    """The items as blocks of bounded size, each small enough to send to every task."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"),
                             F.col("text").cast("binary").alias("body")).where("body is not null")
    total = items.agg(F.sum(F.length("body"))).first()[0] or 0
    blocks = max(1, math.ceil(total / rules.block_bytes))
    part = F.pmod(F.xxhash64("item_id", "body"), F.lit(blocks))
    return [Benchmark([(row.item_id, bytes(row.body)) for row in items.where(part == k).collect()], rules)
            for k in range(blocks)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, rules: TilingRules = TilingRules()) -> DataFrame:
    """One row for each document and benchmark item that it leaks.

    Null and empty texts leak nothing, and items with fewer than ``min_match``
    words cannot be leaked.  Repeated documents and items give repeated rows.
    """
    schema = "doc_id long, item_id long, n_tiles long, covered_words long, coverage double"
    found = None
    for block in benchmark_blocks(benchmark, rules):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def batches(source, sent=sent):
            for batch in source:
                rows = [(doc_id, *leak) for doc_id, text in zip(batch["doc_id"], batch["body"])
                        for leak in sent.value.leaks(text)]
                if rows:
                    yield list(zip(*rows))

        part = map_rows(with_id(docs), schema, batches)
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, rules: TilingRules = TilingRules()) -> DataFrame:
    """The rows of ``docs`` that leak no benchmark item, with their columns unchanged."""
    for block in benchmark_blocks(benchmark, rules):
        sent = docs.sparkSession.sparkContext.broadcast(block)
        docs = filter_rows(docs, lambda texts, sent=sent: [not sent.value.leaks(text) for text in texts])
    return docs
