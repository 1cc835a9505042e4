"""Near-duplicate documents: a size-aware Jaccard join on word n-grams.

Two documents link when their sets of word n-grams are similar enough.  Linked
sets share grams among their rarest ones.  For a small set all pairs of its
rarest grams are listed, and linked sets have a pair in common.  For a large
set that would be too many, so inverted lists of single grams are scanned.  The
size at which lists become cheaper is computed from the corpus.

Most grams occur in one document only.  They rank before all others and are left
out of the lists, so a document that shares little with others lists nothing.

Copies of one set are one node.  Within an inverted list, members are compared
with a few centres first, and only members of different groups with one
another, so a large group of near copies doesn't cost all its pairs.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketforge.llm.components import connected_components
from marketforge.llm.marks import is_marked, mark, packed, unpacked
from marketforge.llm.text import as_columns, map_rows, mix, shingle_set, split_words, with_id
from marketforge.sources.stored import materialize

#: Buckets in which grams are counted to tell frequent from rare ones.
BUCKETS = 1 << 22
CHUNK = 1 << 16
#: The bitmap of grams found in several documents has 2 to this power bits, in parts of ``PART`` bits.
SHARED_BITS = 29
PART = 1 << 16
#: The bitmap of documents whose sets are compared has 2 to this power bits.
ID_BITS = 26


@dataclass(frozen=True)
class JaccardParams:
    """Words per gram, least similarity in percent, and rounds of comparison with centres."""

    width: int = 5
    percent: int = 80
    centre_rounds: int = 2


def gram_spots(grams: np.ndarray) -> np.ndarray:
    """The bit that stands for each gram in the bitmap of shared grams."""
    return (grams >> np.uint64(64 - SHARED_BITS)).astype(np.int64)


def spot_parts(spots: list[np.ndarray]) -> tuple[np.ndarray, list[bytes]]:
    """Spots by part of the bitmap, packed for :func:`spot_offsets`.

    Sorted offsets lie close together, so their steps shrink to about half.
    """
    ordered = np.sort(np.concatenate(spots).astype(np.uint32))
    parts, first = np.unique(ordered // PART, return_index=True)
    offsets = (ordered % PART).astype(np.uint16)
    return parts, [zlib.compress(np.diff(offsets[a:b], prepend=np.uint16(0)), 1)
                   for a, b in zip(first, [*first[1:], len(offsets)])]


def spot_offsets(data: bytes) -> np.ndarray:
    """Sorted offsets of the spots of one part."""
    return np.cumsum(np.frombuffer(zlib.decompress(data), np.uint16), dtype=np.int64)


def describe_sets(docs: DataFrame, params: JaccardParams) -> DataFrame:
    """``doc_id, n_shingles`` and a digest of each set.

    Rows with a ``chunk`` hold gram counts by bucket, rows with a ``part`` the spots of grams.
    """
    def spot_rows(spots):
        parts, offsets = spot_parts(spots)
        return [*[[None] * len(parts)] * 6, parts, offsets]

    def describe(source):
        counts = np.zeros(BUCKETS, np.int64)
        spots, size = [], 0
        for batch in source:
            for lo in range(0, len(batch["body"]), 500):
                sets = [shingle_set(split_words(body), params.width) for body in batch["body"][lo:lo + 500]]
                grams = np.concatenate(sets)
                np.add.at(counts, (grams % np.uint64(BUCKETS)).astype(np.int64), 1)
                spots.append(gram_spots(grams))
                size += len(grams)
                if size > 4_000_000:
                    yield spot_rows(spots)
                    spots, size = [], 0
                digests = [np.frombuffer(blake2b(grams.tobytes(), digest_size=16).digest(), np.int64) for grams in sets]
                none = [None] * len(sets)
                yield [batch["doc_id"][lo:lo + 500], list(map(len, sets)), *zip(*digests), none, none, none, none]
        if size:
            yield spot_rows(spots)
        for k in range(0, BUCKETS, CHUNK):
            if counts[k:k + CHUNK].any():
                yield [[None], [None], [None], [None], [k], [zlib.compress(counts[k:k + CHUNK].tobytes(), 1)], [None], [None]]

    return map_rows(with_id(docs), "doc_id long, n_shingles long, digest1 long, digest2 long, "
                    "chunk long, counts binary, part long, spots binary", describe)


def shared_grams(described: DataFrame) -> np.ndarray:
    """Bitmap of the grams that occur in two documents or more.

    Its size is fixed.  Grams that share a bit are listed without need, which costs time, never a link.
    """
    def add_up(source):
        seen = {}  # per spot: bit 0 if seen once, bit 1 if seen again
        for batch in source:
            for part, spots in zip(batch["part"], batch["spots"]):
                spots = spot_offsets(spots)
                state = seen.setdefault(part, np.zeros(PART, np.uint8))
                state[spots] = state[spots] << 1 | 1
                state[spots[1:][spots[1:] == spots[:-1]]] = 3
                state &= 3
        for part, state in seen.items():
            yield [[part], [zlib.compress(np.packbits(state == 3, bitorder="little"), 1)]]

    shared = np.zeros((1 << SHARED_BITS) // 8, np.uint8)
    rows = described.where("part is not null").select("part", "spots").repartition(64, "part")
    for row in map_rows(rows, "part long, bits binary", add_up).collect():
        shared[row.part * PART // 8:(row.part + 1) * PART // 8] = np.frombuffer(zlib.decompress(row.bits), np.uint8)
    return shared


def gram_frequencies(chunks: DataFrame) -> tuple[np.ndarray, float]:
    """Magnitude (log2) of the count of each bucket of grams, and the mean count of those in use.

    The table has a fixed size.  It only ranks grams: a collision costs time, never a link.
    """
    def add_up(source):
        sums = {}
        for batch in source:
            for chunk, counts in zip(batch["chunk"], batch["counts"]):
                part = np.frombuffer(zlib.decompress(counts), np.int64)
                sums[chunk] = sums[chunk] + part if chunk in sums else part
        yield as_columns([(chunk, zlib.compress(part.tobytes(), 1)) for chunk, part in sums.items()], 2)

    total = np.zeros(BUCKETS, np.int64)
    summed = map_rows(chunks.select("chunk", "counts").repartition(16, "chunk"), "chunk long, counts binary", add_up)
    for row in summed.collect():
        total[row.chunk:row.chunk + CHUNK] = np.frombuffer(zlib.decompress(row.counts), np.int64)
    used = np.count_nonzero(total)
    return np.ceil(np.log2(total + 1)).astype(np.uint8), float(total.sum() / used) if used else 0.0


def small_set_limit(mean_list: float, params: JaccardParams) -> int:
    """Largest set for which listing pairs of grams costs no more than scanning inverted lists."""
    def cheaper(n: int) -> bool:
        rare = n - -(-params.percent * n // 100)
        return (rare + 2) * (rare + 1) / 2 <= (rare + 1) * (1 + mean_list)
    n = 1
    while n < 1000 and cheaper(n + 1):
        n += 1
    return n


def join_keys(grams: np.ndarray, magnitudes: np.ndarray, shared: np.ndarray, limit: int,
              params: JaccardParams) -> tuple[np.ndarray, np.ndarray]:
    """Keys of one set, at least one of which it shares with each linked set, and their ranks.

    Grams are ranked from rare to frequent, those of one document first; keys
    with such a gram are left out.  Sets near the size limit get keys of both
    kinds, as their partners may lie on either side.
    """
    n = len(grams)
    spare = n - -(-params.percent * n // 100)
    listed = is_marked(shared, gram_spots(grams))
    single = n - np.count_nonzero(listed)
    if not n or single > spare:  # too few grams are left for any link
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    ranked = grams[np.lexsort((grams, magnitudes[(grams % np.uint64(BUCKETS)).astype(np.int64)], listed))]
    keys, ranks = [], []
    if 2 <= n <= limit:
        rare = ranked[:spare + 2]
        i, j = np.triu_indices(len(rare) - single, 1)
        i, j = i + single, j + single
        keys.append(mix(mix(rare[i]) + rare[j]))
        ranks.append(i)
    if n == 1 or 100 * n >= params.percent * (limit + 1) or n > limit:
        keys.append(ranked[single:spare + 1])
        ranks.append(np.arange(single, spare + 1))
    return np.concatenate(keys), np.concatenate(ranks)


def inverted_lists(docs: DataFrame, firsts: DataFrame, described: DataFrame,
                   params: JaccardParams) -> tuple[DataFrame, Broadcast]:
    """``key, id, n, rank``: the join keys of the documents ``firsts``, dealt out by key; and what its tasks were sent."""
    magnitudes, mean_list = gram_frequencies(described.where("chunk is not null"))
    limit = small_set_limit(mean_list, params)
    sent = docs.sparkSession.sparkContext.broadcast((magnitudes, packed(shared_grams(described)), packed(mark(firsts, ID_BITS))))

    def batches(source):
        magnitudes, shared, marked = sent.value
        shared, marked = unpacked(shared), unpacked(marked)
        for batch in source:
            ids = np.array([-1 if doc_id is None else doc_id for doc_id in batch["doc_id"]], np.int64)
            for k in np.flatnonzero(is_marked(marked, ids)):
                grams = shingle_set(split_words(batch["body"][k]), params.width)
                if len(grams) and batch["doc_id"][k] is not None:
                    keys, ranks = join_keys(grams, magnitudes, shared, limit, params)
                    yield [keys.view(np.int64), np.full(len(keys), ids[k]), np.full(len(keys), len(grams), np.int32),
                           ranks.astype(np.int32)]

    return map_rows(with_id(docs), "key long, id long, n int, rank int", batches).repartition("key"), sent


def shared_lists(listed: DataFrame) -> DataFrame:
    """``key, x, y``: members ``x`` of each list with two ids or more, and its centre ``y``.

    The centre has the smallest id.  One sorted pass holds back only the rows of
    the centre's own id until another id shows that the list is shared.
    """
    names = ["key", "id", "n", "rank"]

    def run(source):
        held, sent = None, False  # the last list: its centre if it is known to be shared, else all rows so far
        for batch in source:
            rows = [batch.column(name).to_numpy(zero_copy_only=False) for name in names]
            if held is not None:
                rows = [np.concatenate(pair) for pair in zip(held, rows)]
            keys, ids = rows[:2]
            if not len(keys):
                continue
            heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            tails = np.append(heads[1:], len(keys)) - 1
            shared = ids[tails] > ids[heads]
            sizes = tails - heads + 1
            wanted = np.repeat(shared, sizes)
            wanted[0] &= not sent
            centre = np.repeat(heads, sizes)[wanted]
            if sent and heads[-1] == 0:
                shared[-1] = True
            sent = bool(shared[-1])
            held = [column[heads[-1]:heads[-1] + 1 if sent else None].copy() for column in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[wanted]) for c in rows] + [pa.array(c[centre]) for c in rows[1:]],
                names=[*names, "y_id", "y_n", "y_rank"])

    found = (listed.sortWithinPartitions(*names)
             .mapInArrow(run, "key long, id long, n int, rank int, y_id long, y_n int, y_rank int"))
    return found.select("key", F.struct("id", "n", "rank").alias("x"),
                        F.struct(F.col("y_id").alias("id"), F.col("y_n").alias("n"), F.col("y_rank").alias("rank")).alias("y"))


def gram_sets(docs: DataFrame, ids: DataFrame, params: JaccardParams) -> DataFrame:
    """``id, grams`` of the documents in ``ids``, without moving any text.

    Sets of a few other documents may come with them; joins on ``id`` drop those.
    """
    sent = docs.sparkSession.sparkContext.broadcast(packed(mark(ids, ID_BITS)))

    def batches(source):
        marked = unpacked(sent.value)
        for batch in source:
            ids = np.array([-1 if doc_id is None else doc_id for doc_id in batch["doc_id"]], np.int64)
            needed = np.flatnonzero(is_marked(marked, ids))
            for lo in range(0, len(needed), 1000):
                part = needed[lo:lo + 1000]
                yield [ids[part], [shingle_set(split_words(batch["body"][k]), params.width).tobytes() for k in part]]

    return map_rows(with_id(docs), "id long, grams binary", batches)


def linked(pairs: DataFrame, docs: DataFrame, params: JaccardParams) -> DataFrame:
    """The ``pairs`` (``a, b``) whose sets are similar enough, stored."""
    pairs = materialize(pairs, "jaccard_pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = gram_sets(docs, ids, params).repartition("id")
    joined = (pairs.join(sets.withColumnsRenamed({"id": "b", "grams": "grams_b"}), "b")
              .join(sets.withColumnsRenamed({"id": "a", "grams": "grams_a"}), "a"))

    def batches(source):
        for batch in source:
            keep = []
            for k, (x, y) in enumerate(zip(batch["grams_a"], batch["grams_b"])):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                merged = np.sort(np.concatenate((x, y)), kind="stable")
                shared = int(np.count_nonzero(merged[1:] == merged[:-1]))
                if 100 * shared >= params.percent * (len(x) + len(y) - shared):
                    keep.append(k)
            yield [[batch[name][k] for k in keep] for name in ("a", "b")]

    return materialize(map_rows(joined.select("a", "b", "grams_a", "grams_b"), "a long, b long", batches), "jaccard_links")


def _candidates(pairs: DataFrame, params: JaccardParams) -> DataFrame:
    """Distinct ``a, b`` of list members ``x`` and ``y`` that can be similar enough.

    Set sizes limit the similarity, and so does the rank of the shared key:
    grams before the first shared one are not shared.
    """
    size_x, size_y = F.col("x.n"), F.col("y.n")
    most = F.least(size_x - F.col("x.rank"), size_y - F.col("y.rank"))
    possible = ((100 * F.least(size_x, size_y) >= params.percent * F.greatest(size_x, size_y))
                & ((100 + params.percent) * most >= params.percent * (size_x + size_y)))
    return pairs.where(possible).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _may_be_smaller(member: str, params: JaccardParams) -> Column:
    """Whether a list member can be similar enough to a set of its own size or a larger one."""
    size, rank = F.col(f"{member}.n"), F.col(f"{member}.rank")
    return (100 + params.percent) * (size - rank) >= 2 * params.percent * size


def group_near_duplicates(docs: DataFrame, params: JaccardParams = JaccardParams()) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row; a component is named by its smallest id.

    A null or empty text has no grams and links with nothing.  Fewer words than a
    gram make one gram.  Rows that repeat an id count as one document whose
    links add up.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    described = materialize(describe_sets(docs, params), "jaccard_sets")
    signed = described.where("chunk is null and part is null").drop("chunk", "counts", "part", "spots")
    digest = ["n_shingles", "digest1", "digest2"]
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(filled.groupBy(*digest).agg(F.min("doc_id").alias("first")), "jaccard_classes")
    members = filled.join(classes, digest).select("doc_id", "first")

    listed, sent = inverted_lists(docs, classes.select("first"), described, params)
    # Every member of a list is first compared with the one that has the smallest id.
    lists = materialize(shared_lists(listed), "jaccard_lists")
    sent.destroy()
    links = linked(_candidates(lists.where("x.id <> y.id"), params), docs, params)

    # A centre has met all members of its list, so it leaves the list.
    lists = lists.where("x <> y").select("key", "x")
    for k in range(1, params.centre_rounds + 2):
        groups = connected_components(links)
        grouped = (lists.select("key", "x").join(groups, F.col("x.id") == F.col("id"), "left")
                   .select("key", "x", F.coalesce("component", "x.id").alias("component")))
        # Only lists whose members are in different groups can still add a link that matters, and
        # only if the shared gram is among the rarest of a member, as it is for the smaller of two linked sets.
        mixed = (grouped.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                            F.bool_or(_may_be_smaller("x", params)).alias("open")).where("lo < hi and open"))
        lists = materialize(grouped.join(mixed.select("key"), "key", "left_semi"), "jaccard_lists")
        if lists.isEmpty():
            break
        if k <= params.centre_rounds:
            # Another centre for each list, picked by a hash.
            others = lists.groupBy("key").agg(F.min(F.struct(F.xxhash64(F.lit(k), "key", "x.id"), "component", "x")).alias("c"))
            others = others.select("key", F.col("c.component").alias("other"), F.col("c.x").alias("y"))
            met = lists.join(others, "key")
            pairs, lists = met.where("component <> other"), met.where("x <> y").select("key", "x")
        else:
            pairs = lists.join(lists.select("key", F.col("component").alias("other"), F.col("x").alias("y")), "key")
            pairs = pairs.where("component < other")
        links = links.unionByName(linked(_candidates(pairs, params), docs, params))
    else:
        groups = connected_components(links)
    groups = groups.select(F.col("id").alias("first"), "component")

    # Rows that repeat an id can tie classes together, so members are links too.
    result = members.join(groups, "first", "left").select(
        "doc_id", F.coalesce("component", "first").alias("component_id")).groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles").join(result, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, params: JaccardParams = JaccardParams()) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Documents without words and rows without an id stay.  Of rows that repeat id and
    text one stays.  Different texts with one id stay or go together.
    """
    grouped = group_near_duplicates(docs, params)
    copies = grouped.where("component_id <> doc_id").select("doc_id").distinct()
    known = docs.where(F.col("doc_id").isNotNull())
    kept = known.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))
