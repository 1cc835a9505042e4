"""Score texts with a probabilistic suffix tree learned from the corpus.

A text is its words in lower case and one end.  The tree predicts each of them
from the longest retained suffix of the words before it.  A context is retained
if it occurs a fixed number of times and its next words diverge from what the
shorter context predicts, so the tree grows with the corpus.

What a text gains from each context is a sum over its word n-grams.  The tree is
therefore a table of keys and values: frequent keys are sent to every task, all
others are joined, and no task ever holds the whole tree.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketforge.llm.marks import is_marked, mark, packed, unpacked
from marketforge.llm.near_duplicates import PART, SHARED_BITS, gram_spots, spot_offsets, spot_parts
from marketforge.llm.text import RollingHash, map_rows, split_words, with_id, word_bounds
from marketforge.sources.stored import materialize

END = b"\n"
#: The bitmap of the keys of the tree has 2 to this power bits.
KEY_BITS = 29


@dataclass(frozen=True)
class TreeParams:
    """Size and smoothing of the tree.

    A context has at most ``depth`` words and occurs ``min_context`` times or more.
    It knows the next words seen ``min_count`` times after it; the others leave
    their share to the shorter context.  ``min_gain`` is what a context must tell
    about each next word, in nats.
    """

    depth: int = 2
    min_context: int = 4
    min_count: int = 2
    min_gain: float = 1.0
    smoothing: float = 1.0
    #: Keys with at least this share of all tokens are sent to every task; others are joined.
    common_share: float = 3e-7


def pieces(batch: dict[str, list], limit: int = 1_000_000) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Ids and tokens of the rows of a batch, in pieces of about ``limit`` bytes of text."""
    ids, texts, size = [], [], 0
    for doc_id, body in zip(batch["doc_id"], batch["body"]):
        ids.append(doc_id)
        texts.append([*split_words(body), END])
        size += len(body or b"")
        if size >= limit:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def word_hashes(texts: list[list[bytes]]) -> np.ndarray:
    """Hash of every token of every text, one after the other."""
    joined, starts, ends = word_bounds([word for words in texts for word in words])
    return RollingHash(joined).spans(starts, ends)


class Tally:
    """Counts of 64-bit keys, merged in sorted arrays."""

    def __init__(self):
        self.keys, self.counts, self._new = np.empty(0, np.uint64), np.empty(0, np.int64), []

    def add(self, keys: np.ndarray) -> None:
        self._new.append(np.unique(keys, return_counts=True))
        if sum(len(k) for k, _ in self._new) > max(2_000_000, len(self.keys)):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self._new)])
        counts = np.concatenate([self.counts, *(c for _, c in self._new)])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else []
        self.keys, self.counts, self._new = keys[heads], np.add.reduceat(counts, heads) if len(keys) else counts, []


def joined_key(context: np.ndarray, parent: np.ndarray, size: int) -> np.ndarray:
    """Key of an n-gram of ``size`` words from those of all but its last and all but its first word."""
    turn = np.uint64(11 * size)
    return context ^ (parent << turn | parent >> (np.uint64(64) - turn))


def joined_key_column(size: int) -> Column:
    """The same over the columns ``context`` and ``parent``."""
    turned = F.shiftleft("parent", 11 * size).bitwiseOR(F.shiftrightunsigned("parent", 64 - 11 * size))
    return F.col("context").bitwiseXOR(turned)


def word_grams(texts: list[list[bytes]], depth: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each size from 1 word on: size, place of the last words, and keys of context, parent and n-gram.

    Places count the tokens of all texts; no n-gram crosses from one text to the next.
    """
    keys = word_hashes(texts)
    sizes = np.array([len(text) for text in texts])
    number = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    yield 1, np.arange(len(keys)), keys, keys, keys
    for size in range(2, depth + 2):
        longer = np.zeros(len(keys), np.uint64)
        longer[1:] = joined_key(keys[:-1], keys[1:], size)
        at = np.flatnonzero(number >= size - 1)
        yield size, at, keys[at - 1], keys[at], longer[at]
        keys = longer


def count_words(docs: DataFrame, params: TreeParams) -> DataFrame:
    """``key, count`` of the words, in parts; rows with a ``part`` hold the spots of longer n-grams.

    Every task adds up its own counts before they are shuffled.
    """
    def spot_rows(spots):
        parts, offsets = spot_parts(spots)
        return [[None] * len(parts), [None] * len(parts), parts, offsets]

    def word_rows(tally):
        tally.merge()
        for lo in range(0, len(tally.keys), 500_000):
            keys = tally.keys[lo:lo + 500_000].view(np.int64)
            yield [keys, tally.counts[lo:lo + 500_000], [None] * len(keys), [None] * len(keys)]

    def batches(source):
        words, spots, size = Tally(), [], 0
        for batch in source:
            for _, texts in pieces(batch):
                for length, _, _, _, keys in word_grams(texts, params.depth):
                    if length == 1:
                        words.add(keys)
                    else:
                        spots.append(gram_spots(keys))
                        size += len(keys)
                if size > 8_000_000:
                    yield spot_rows(spots)
                    spots, size = [], 0
                if len(words.keys) > 4_000_000:
                    yield from word_rows(words)
                    words = Tally()
        if size:
            yield spot_rows(spots)
        yield from word_rows(words)

    return map_rows(with_id(docs), "key long, count long, part long, spots binary", batches)


def frequent_spots(described: DataFrame, least: tuple[int, ...]) -> list[np.ndarray]:
    """For each number in ``least``, a bitmap of the n-grams that may occur that often.

    The bitmaps have a fixed size.  N-grams that share a bit are counted without need, which costs time only.
    """
    def add_up(source):
        seen = {}
        for batch in source:
            for part, spots in zip(batch["part"], batch["spots"]):
                counts = np.bincount(spot_offsets(spots), minlength=PART) + seen.get(part, 0)
                seen[part] = np.minimum(counts, max(least)).astype(np.uint8)
        for part, counts in seen.items():
            yield [[part], [zlib.compress(np.concatenate([np.packbits(counts >= n, bitorder="little") for n in least]), 1)]]

    bitmaps = np.zeros((len(least), (1 << SHARED_BITS) // PART, PART // 8), np.uint8)
    rows = described.select("part", "spots").repartition(64, "part")
    for row in map_rows(rows, "part long, bits binary", add_up).collect():
        bitmaps[:, row.part] = np.frombuffer(zlib.decompress(row.bits), np.uint8).reshape(len(least), -1)
    return [bitmap.ravel() for bitmap in bitmaps]


def count_grams(docs: DataFrame, described: DataFrame, params: TreeParams) -> DataFrame:
    """``size, context, parent, count`` of the n-grams of two words or more that occur ``min_count`` times."""
    spots = frequent_spots(described, (params.min_count, params.min_context))
    sent = docs.sparkSession.sparkContext.broadcast([packed(bitmap) for bitmap in spots])

    def add_up(held):
        for size, rows in held.items():
            contexts, parents, keys = (np.concatenate(column) for column in zip(*rows))
            _, first, counts = np.unique(keys, return_index=True, return_counts=True)
            for lo in range(0, len(first), 500_000):
                part = first[lo:lo + 500_000]
                yield [np.full(len(part), size, np.int32), contexts[part].view(np.int64), parents[part].view(np.int64),
                       counts[lo:lo + 500_000]]

    def batches(source):
        repeated, frequent = map(unpacked, sent.value)
        held, total = {}, 0
        for batch in source:
            for _, texts in pieces(batch):
                for size, _, contexts, parents, keys in word_grams(texts, params.depth):
                    if size > 1:
                        often = is_marked(repeated, gram_spots(keys))
                        if size > 2:
                            often &= is_marked(frequent, gram_spots(contexts))
                        held.setdefault(size, []).append((contexts[often], parents[often], keys[often]))
                        total += np.count_nonzero(often)
                if total > 6_000_000:
                    yield from add_up(held)
                    held, total = {}, 0
        yield from add_up(held)

    parts = map_rows(with_id(docs), "size int, context long, parent long, count long", batches)
    grams = materialize(parts.groupBy("size", "context", "parent").agg(F.sum("count").alias("count"))
                        .where(F.col("count") >= params.min_count), "suffix_tree_grams")
    sent.destroy()
    return grams


class KeyIndex:
    """Places of sorted 64-bit hashes, found by their first bits and a few steps from there."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, np.uint64(0xFFFFFFFFFFFFFFFF))
        bits = max(8, len(keys).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the ``wanted`` keys are there, and the place of each of those."""
        at = self.starts[(wanted >> self.shift).astype(np.int64)]
        ahead = np.flatnonzero(self.keys[at] < wanted)
        while len(ahead):
            at[ahead] += 1
            ahead = ahead[self.keys[at[ahead]] < wanted[ahead]]
        known = (self.keys[at] == wanted) & (at < len(self.keys) - 1)
        return known, at[known]


def learn_tree(docs: DataFrame, params: TreeParams) -> tuple[DataFrame, int, int]:
    """The tree as a table ``key, count, is_word, value``, the number of tokens, and that of different ones.

    The value of a word is the log10 of its count plus one.  The value of a context
    (its inverted key) is the log10 share that it leaves to the shorter context.  That of
    an n-gram is what its last word gains over that share.
    """
    described = materialize(count_words(docs, params), "suffix_tree_words")
    words = materialize(described.where("part is null").groupBy("key").agg(F.sum("count").alias("count")), "suffix_tree_counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    grams = count_grams(docs, described.where("part is not null"), params)

    table = words.select("key", "count", F.lit(True).alias("is_word"), F.log10(F.col("count") + 1.0).alias("value"))
    shorter = words.select("key", "count", ((F.col("count") + 1.0) / (tokens + distinct + 1.0)).alias("chance"))
    for size in range(2, params.depth + 2):
        contexts = shorter.where(F.col("count") >= params.min_context).select(
            F.col("key").alias("context"), F.col("count").alias("total"))
        found = (grams.where(F.col("size") == size).drop("size")
                 .join(shorter.select(F.col("key").alias("parent"), "chance"), "parent").join(contexts, "context"))
        gain = F.sum(F.col("count") * F.log(F.col("count") / F.col("total") / F.col("chance")))
        smooth = F.lit(params.smoothing) * F.count("*")
        # Dealt out by context already, so neither this nor the join below moves the rows again.
        kept = (found.groupBy("context").agg(
                    gain.alias("gain"), F.count("*").alias("next"), (F.first("total") + smooth).alias("whole"),
                    (F.first("total") - F.sum("count") + smooth).alias("left"))
                .where(F.col("gain") > params.min_gain * F.col("next"))
                .select("context", "whole", (F.col("left") / F.col("whole")).alias("rest")))
        # Without a retained context the chance is that of the shorter one.
        smoothed = F.coalesce(F.col("count") / F.col("whole") + F.col("rest") * F.col("chance"), "chance")
        shorter = materialize(
            found.join(kept, "context", "left")
            .select(joined_key_column(size).alias("key"), "count", smoothed.alias("chance"), "context", "total", "rest",
                    F.log10(smoothed / F.col("chance") / F.col("rest")).alias("value")), "suffix_tree_level")
        states = shorter.where("rest is not null").groupBy("context").agg(F.first("total").alias("count"), F.first("rest").alias("rest"))
        table = (table.unionByName(shorter.where("rest is not null").select("key", "count", F.lit(False).alias("is_word"), "value"))
                 .unionByName(states.select(F.bitwise_not("context").alias("key"), "count", F.lit(False).alias("is_word"),
                                            F.log10("rest").alias("value"))))
    return table, tokens, distinct


def score_texts(docs: DataFrame, training: DataFrame, params: TreeParams = TreeParams()) -> DataFrame:
    """Score every row of ``docs`` by what ``training`` (rows with a ``text``) teaches.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: tokens
    (words and one end), those seen in training, training tokens, and the log10
    probabilities under single-word counts and under the suffix tree.  All unseen
    words count as one.  Null and empty texts are a single end.  Repeated rows are
    scored each for itself.
    """
    tree, tokens, distinct = learn_tree(training, params)
    common = tree.where(F.col("count") >= params.common_share * tokens).drop("count").toArrow()
    keys = common.column("key").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    sent = docs.sparkSession.sparkContext.broadcast(
        (keys[order], common.column("is_word").to_numpy()[order], common.column("value").to_numpy()[order],
         packed(mark(tree.select("key"), KEY_BITS))))

    def batches(source):
        keys, is_word, value, marked = sent.value
        marked, index = unpacked(marked), KeyIndex(keys)
        # Numbered within its task, a row has nearly the same id as the row before it, which takes little space.
        next_row = TaskContext.get().partitionId() << 40
        for batch in source:
            for ids, texts in pieces(batch):
                sizes = np.array([len(text) for text in texts])
                owner = np.repeat(np.arange(len(texts)), sizes)
                wanted, owners = [], []
                for size, at, contexts, _, grams in word_grams(texts, params.depth):
                    for part in ([grams] if size == 1 else [grams, ~contexts]):
                        in_tree = is_marked(marked, part)
                        wanted.append(part[in_tree])
                        owners.append(owner[at[in_tree]])
                wanted, owners = np.concatenate(wanted), np.concatenate(owners)
                known, at = index.find(wanted)
                mine = owners[known]
                word = is_word[at]
                rare = np.flatnonzero(~known)
                rare = rare[np.argsort(owners[rare], kind="stable")]
                lists = np.split(wanted[rare].view(np.int64), np.cumsum(np.bincount(owners[rare], minlength=len(texts)))[:-1])
                rows = np.arange(next_row, next_row + len(ids))
                next_row += len(ids)
                yield [rows, ids, sizes,
                       np.bincount(mine[word], minlength=len(texts)),
                       np.bincount(mine[word], value[at[word]], len(texts)),
                       np.bincount(mine[~word], value[at[~word]], len(texts)), lists]

    passed = materialize(map_rows(
        with_id(docs), "row_id long, doc_id long, n_tokens long, n_common long, common_logs double, "
        "common_gains double, rare array<long>", batches), "suffix_tree_scores")
    sent.destroy()
    rare = (passed.select("row_id", F.explode("rare").alias("key"))
            .join(tree.where(F.col("count") < params.common_share * tokens), "key").groupBy("row_id")
            .agg(F.count_if("is_word").alias("n_rare"), F.sum(F.when(F.col("is_word"), F.col("value"))).alias("rare_logs"),
                 F.sum(F.when(~F.col("is_word"), F.col("value"))).alias("rare_gains")))
    zero = F.lit(0.0)
    base = (F.col("common_logs") + F.coalesce("rare_logs", zero)
            - F.col("n_tokens") * float(np.log10(tokens + distinct + 1)))
    return (passed.drop("rare").join(rare, "row_id", "left")
            .select("doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
                    (base + F.col("common_gains") + F.coalesce("rare_gains", zero)).alias("score")))
