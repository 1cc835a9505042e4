"""Remove passages that occur earlier in the corpus, found in suffix order.

A byte goes if a string of ``length`` bytes that covers it also starts earlier,
in a document with a smaller id or further up in the same one.  Every such
string holds an anchor: the byte n-gram with the smallest hash in it.  Equal
strings have equal anchors, so only text around anchors that occur more than
once is brought together.  There the strings are ranked by a suffix array, and
for each one the previous smaller position in suffix order tells whether an
earlier match is long enough.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketforge.llm.marks import is_marked, mark
from marketforge.llm.text import RollingHash, as_columns, map_rows, with_id
from marketforge.sources.stored import materialize


@dataclass(frozen=True)
class RepeatParams:
    """Bytes of a repeated string, bytes of an anchor, and sizes of the bitmaps as powers of 2."""

    length: int = 100
    anchor: int = 28
    anchor_bits: int = 28
    id_bits: int = 26
    #: Bytes of text that are ranked at once.
    block_bytes: int = 1_000_000


def digest(body: bytes | None) -> int:
    """A 64-bit digest that tells texts with the same id apart."""
    return int.from_bytes(blake2b(body or b"", digest_size=8).digest(), "little", signed=True)


def anchors(body: bytes, params: RepeatParams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor, the first string start that it serves, and how many starts."""
    none = np.empty(0, np.int64)
    if len(body) < params.length:
        return none, none, none
    span = params.length - params.anchor + 1
    count = len(body) - params.anchor + 1
    at = np.arange(count)
    hashes = RollingHash(body).spans(at, at + params.anchor)
    # Smallest hash in each run of ``span`` anchors, the leftmost on a tie:
    # minima from the left and from the right within blocks of that length.
    order = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    blocks = np.full(-(-count // span) * span, np.uint64(0xFFFFFFFFFFFFFFFF))
    blocks[:count] = order
    blocks = blocks.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(body) - params.length + 1
    chosen = (np.minimum(behind[:starts], ahead[span - 1:span - 1 + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    return hashes[chosen[first]].view(np.int64), first, np.diff(np.concatenate((first, [starts])))


def suffix_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """Rank of the ``length`` bytes at each position, by prefix doubling; equal bytes, equal rank."""
    ranks, known = text.astype(np.uint64), 1
    while known < length:
        step = min(known, length - known)
        after = np.zeros(len(ranks), np.uint64)
        after[:-step] = ranks[step:]
        pairs = (ranks << np.uint64(32)) | after
        known += step
        if known < 4:
            ranks = (ranks << np.uint64(8 * step)) | (after & np.uint64((1 << 8 * step) - 1))
        else:
            ranks = np.unique(pairs, return_inverse=True)[1].astype(np.uint64)
    return ranks


def has_earlier_match(text: np.ndarray, starts: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes at each start also begin at an earlier place.

    ``place`` numbers the starts in corpus order.  In suffix order with ties by place, an earlier match of full length is
    the previous smaller place among neighbours of equal rank.
    """
    ranks = suffix_ranks(text, length)[starts]
    order = np.lexsort((place, ranks))
    new = np.concatenate(([True], ranks[order][1:] != ranks[order][:-1]))
    least = place[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    found = np.empty(len(starts), bool)
    found[order] = least < place[order]
    return found


def _is_first(bodies: list, ids: list, marked: np.ndarray) -> np.ndarray:
    """Rows to examine: texts long enough whose id may be the first of its copies."""
    keys = np.array([0 if doc_id is None else doc_id for doc_id in ids], np.int64)
    return np.flatnonzero(is_marked(marked, keys) & np.array([body is not None for body in bodies], bool))


def repeated_runs(docs: DataFrame, firsts: DataFrame, params: RepeatParams) -> DataFrame:
    """``doc_id, digest, start, end`` of repeated bytes in the documents ``firsts``; runs may overlap."""
    context = docs.sparkSession.sparkContext
    ids = context.broadcast(mark(firsts, params.id_bits))

    def list_anchors(source):
        for batch in source:
            found = [anchors(batch["body"][k], params)[0] for k in _is_first(batch["body"], batch["doc_id"], ids.value)]
            hashes, counts = np.unique(np.concatenate([np.empty(0, np.int64), *found]), return_counts=True)
            yield [hashes, counts]

    repeated = (map_rows(with_id(docs), "anchor long, count long", list_anchors)
                .groupBy("anchor").agg(F.sum("count").alias("count")).where("count > 1").select("anchor"))
    wanted = context.broadcast(mark(repeated, params.anchor_bits))

    def cut(source):
        for batch in source:
            for k in _is_first(batch["body"], batch["doc_id"], ids.value):
                body = batch["body"][k]
                hashes, first, count = anchors(body, params)
                keep = np.flatnonzero(is_marked(wanted.value, hashes))
                if len(keep):
                    yield [hashes[keep], np.full(len(keep), batch["doc_id"][k]), np.full(len(keep), digest(body)), first[keep],
                           [body[a:a + n + params.length - 1] for a, n in zip(first[keep], count[keep])]]

    pieces = map_rows(with_id(docs), "anchor long, doc_id long, digest long, start long, piece binary", cut)
    together = pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "digest", "start")

    def judge(source):
        held, size = [], 0  # rows (anchor, doc_id, digest, start, piece, already judged) still to rank
        anchor, seen, begin = None, {}, 0  # pieces of the current anchor, and where its rows begin
        for batch in source:
            copies = []
            for row in zip(batch["anchor"], batch["doc_id"], batch["digest"], batch["start"], batch["piece"]):
                if row[0] != anchor:
                    if len(held) - begin == 1:  # a single text around an anchor has nothing to match
                        size -= len(held.pop()[4])
                    anchor, seen, begin = row[0], {}, len(held)
                if size > params.block_bytes and (begin == len(held) or size > 4 * params.block_bytes):
                    result, fresh = _judge(held, params)
                    yield result
                    # Of an anchor that goes on, only pieces with a string not seen before matter.
                    held = [(*held[k][:5], True) for k in fresh if k >= begin]
                    size, begin = 0, 0
                first = seen.setdefault(row[4], row[1:4])
                if first != row[1:4]:
                    copies.append((row[1], row[2], row[3], row[3] + len(row[4])))
                elif not held or held[-1][:4] != row[:4]:
                    held.append((*row, False))
                    size += len(row[4])
            yield as_columns(copies, 4)
        if held:
            yield _judge(held, params)[0]

    return map_rows(together, "doc_id long, digest long, start long, end long", judge)


def _judge(rows: list[tuple], params: RepeatParams) -> tuple[list, list[int]]:
    """Runs of repeated bytes in rows sorted by corpus order, and the rows with a first occurrence."""
    sizes = np.array([len(row[4]) for row in rows])
    counts = sizes - params.length + 1
    offsets = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(rows)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    text = np.frombuffer(b"".join(row[4] for row in rows), np.uint8)
    place = np.arange(len(owner))
    found = has_earlier_match(text, offsets[owner] + within, place, params.length)
    fresh = np.unique(owner[~found]).tolist()
    found &= ~np.array([row[5] for row in rows])[owner]
    heads = np.flatnonzero(found & np.concatenate(([True], ~found[:-1] | (owner[1:] != owner[:-1]))))
    tails = np.flatnonzero(found & np.concatenate((~found[1:] | (owner[1:] != owner[:-1]), [True])))
    mine = [rows[k] for k in owner[heads]]
    begin = np.array([row[3] for row in mine], np.int64)
    return [[row[1] for row in mine], [row[2] for row in mine], begin + within[heads],
            begin + within[tails] + params.length], fresh


def cut_runs(body: bytes, starts: list[int], ends: list[int]) -> tuple[list[tuple[int, int]], bytes]:
    """Overlapping or touching runs merged, and the text without them."""
    merged: list[list[int]] = []
    for start, end in sorted(zip(starts, ends)):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    edges = [0, *(x for run in merged for x in run), len(body)]
    return [tuple(run) for run in merged], b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, params: RepeatParams = RepeatParams()) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: what stays of each text, as bytes.

    A null text is empty; texts shorter than ``length`` stay whole.  Rows equal in
    id and text are one document.  Cuts may fall inside a character.
    """
    def describe(source):
        for batch in source:
            yield [batch["doc_id"], [digest(body) for body in batch["body"]],
                   [len(body or b"") for body in batch["body"]]]

    described = materialize(map_rows(with_id(docs), "doc_id long, digest long, n_bytes long", describe), "repeat_texts")
    copies = described.groupBy("digest", "n_bytes").agg(F.min("doc_id").alias("first"))
    copies = materialize(described.join(copies, ["digest", "n_bytes"]).distinct(), "repeat_copies")
    runs = repeated_runs(docs, copies.select("first").distinct(), params)
    # The first of equal texts decides for itself; later ones go whole.
    whole = (copies.where((F.col("doc_id") > F.col("first")) & (F.col("n_bytes") >= params.length))
             .select("doc_id", "digest", F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    by_text = (runs.unionByName(whole).groupBy("doc_id", "digest")
               .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
               .groupBy("doc_id").agg(F.collect_list(F.struct("digest", "starts", "ends")).alias("runs")))

    def cut(source):
        for batch in source:
            for lo in range(0, len(batch["body"]), 1000):
                bodies = [body or b"" for body in batch["body"][lo:lo + 1000]]
                rows = []
                for body, runs in zip(bodies, batch["runs"][lo:lo + 1000]):
                    mine = next((r for r in runs or [] if r["digest"] == digest(body)), None)
                    merged, kept = cut_runs(body, mine["starts"], mine["ends"]) if mine else ([], body)
                    rows.append((len(body), len(body) - len(kept), len(merged), kept))
                yield [batch["doc_id"][lo:lo + 1000], *zip(*rows)]

    joined = with_id(docs).join(by_text.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"), "left")
    return map_rows(joined.select("doc_id", "body", "runs"),
                    "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", cut)
