"""Remove lines that repeat or nearly repeat an earlier line of the corpus.

Equal lines are found whatever their length, near ones from a few words on.
Lines within ``edits`` edits of each other share at least one of ``edits + 1``
segments, at nearly the same place.  Segments of the shorter line are indexed
by length and place; the longer line looks up its substrings there.  Candidates
are verified with a bit-parallel edit distance in a band around the diagonal.

Only the first of equal lines takes part.  Bitmaps of fixed size tell each task
which lines those are and which substrings can be in the index, so few of them
are shuffled.  Lines that share a segment are first compared with the earliest
of them.  A changed word can be many edits: longer lines that are one word apart
are found by the text before and after that word.  Only lines that neither step
reports are compared with the others of their segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketforge.llm.marks import is_marked, mark, packed, unpacked
from marketforge.llm.text import LOWER_ASCII, WORD_PATTERN, RollingHash, as_columns, map_rows, mix, with_id
from marketforge.sources.stored import materialize


#: Each of the bitmaps of lines and of segments has 2 to this power bits.
MARK_BITS = 28
#: Bits that place a line of a document in a bitmap.
_ID_RANGE, _LINE_STEP = 1 << 40, 1021


#: One of 64 bits for every two bytes in a row.
_PAIR_BITS = np.uint64(1) << (mix(np.arange(1, 65537)) >> np.uint64(58))

#: Lower case, and a space for every white space.
_PLAIN = LOWER_ASCII.translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))


@dataclass(frozen=True)
class LineParams:
    """Most edits between two lines, and the least words of a line that is compared by edits.

    Under ``min_words`` words two edits can change what a line says, so shorter
    lines repeat only a line that is equal.  Of lines with ``one_word_from`` words
    or more, one word may be another, be missing or be added, however long it is.
    """

    edits: int = 2
    min_words: int = 5
    one_word_from: int = 8


def normal_line(line: bytes) -> bytes:
    """A line as it is compared: A-Z in lower case, single spaces."""
    line = line.translate(_PLAIN).strip(b" ")
    return b" ".join(line.split()) if b"  " in line else line


def segment_bounds(size: int, parts: int) -> list[tuple[int, int]]:
    """Start and length of each of ``parts`` nearly equal segments; the longer ones come last."""
    short, longer = divmod(size, parts)
    sizes = [short + (k >= parts - longer) for k in range(parts)]
    return [(sum(sizes[:k]), sizes[k]) for k in range(parts)]


@lru_cache(maxsize=20_000)
def lookup_places(n: int, edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Substrings by which a line of ``n`` bytes looks for others: start, end and salt.

    A key stands for a line length, a segment number and the segment's bytes.
    A line looks for segments of shorter or equal lines, but for its own ones.  Of
    the places where a segment may lie, only those are tried that leave enough
    edits for the text before and after it.
    """
    parts, rows = edits + 1, []
    for size in range(n, max(parts, n - edits) - 1, -1):
        shift = n - size
        for number, (at, length) in enumerate(segment_bounds(size, parts)):
            low = max(0, at - number, at + shift - (edits - number))
            high = min(n - length, at + number, at + shift + (edits - number))
            rows += [(place, place + length, size * parts + number)
                     for place in range(low, high + 1) if size < n or place != at]
    starts, ends, tags = (np.array(column, np.int64) for column in as_columns(rows, 3))
    return starts, ends, mix(tags.astype(np.uint64))


class LineBlock:
    """Some normal lines, their place in the corpus, and the hashes of their parts."""

    def __init__(self, doc_ids: list[int], numbers: list[int], lines: list[bytes]):
        self.doc_ids, self.numbers = np.array(doc_ids, np.int64), np.array(numbers, np.int64)
        self.data = b"".join(lines)
        self.sizes = np.array(list(map(len, lines)), np.int64)
        self.words = np.array([line.count(b" ") + 1 for line in lines], np.int64)
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.hashes = RollingHash(self.data)

    def text_keys(self) -> np.ndarray:
        return self.hashes.spans(self.offsets, self.offsets + self.sizes).view(np.int64)

    def signatures(self) -> np.ndarray:
        """Parity of the number of bytes of each of 64 classes; an edit changes at most two bits."""
        bits = np.uint64(1) << (np.frombuffer(self.data, np.uint8) & 63).astype(np.uint64)
        return np.bitwise_xor.reduceat(bits, self.offsets).view(np.int64)

    def pair_signatures(self) -> np.ndarray:
        """The same for two bytes in a row; an edit changes at most four bits."""
        codes = np.frombuffer(self.data, np.uint8).astype(np.uint16)
        codes[:-1] = codes[:-1] << 8 | codes[1:]
        bits = _PAIR_BITS[codes]
        bits[self.offsets + self.sizes - 1] = 0  # what follows is another line
        return np.bitwise_xor.reduceat(bits, self.offsets).view(np.int64)

    def segments(self, edits: int) -> np.ndarray:
        """Keys by which each line is indexed, one row per line."""
        parts = edits + 1
        number = np.arange(parts + 1)
        short, longer = np.divmod(self.sizes, parts)
        edges = (self.offsets[:, None] + number * short[:, None]
                 + np.maximum(0, number - (parts - longer[:, None])))
        tags = self.sizes[:, None] * parts + number[:-1]
        return mix(self.hashes.spans(edges[:, :-1], edges[:, 1:]) + mix(tags.astype(np.uint64))).view(np.int64)

    def lookups(self, edits: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys that the lines look for, and the line that each belongs to."""
        places = [lookup_places(size, edits) for size in self.sizes.tolist()]
        owner = np.repeat(np.arange(len(places)), [len(starts) for starts, *_ in places])
        starts, ends, salts = (np.concatenate(column) for column in zip(*places))
        at = self.offsets[owner]
        return mix(self.hashes.spans(starts + at, ends + at) + salts).view(np.int64), owner

    def word_edges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the number of each line's first word."""
        spaces = np.flatnonzero(np.frombuffer(self.data, np.uint8) == 32)
        return (np.sort(np.concatenate((self.offsets, spaces + 1))),
                np.sort(np.concatenate((self.offsets + self.sizes, spaces))), np.cumsum(self.words) - self.words)

    def halves(self) -> np.ndarray:
        """Four keys per line; lines of two words or more that are one word apart share at least one.

        A key stands for the number of words of the shorter line and its first or second half.
        """
        starts, ends, first = self.word_edges()
        keys = []
        for size in (self.words, self.words - 1):
            left = self.hashes.spans(self.offsets, np.where(size > 1, ends[first + np.maximum(size // 2, 1) - 1], self.offsets))
            right = self.hashes.spans(starts[first + self.words - np.maximum(size - size // 2, 1)], self.offsets + self.sizes)
            keys += [mix(half + mix((2 * size + side).astype(np.uint64))) for side, half in enumerate((left, right))]
        return np.stack(keys, axis=1).view(np.int64)

    def gaps(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the text around words and spaces, and the line of each key.

        Two lines share a key exactly if they are at most one word apart.  ``shared``
        says which of its :meth:`halves` a line shares with another line.  The word that
        differs lies in the other half, so only places there are taken.
        """
        starts, ends, first = self.word_edges()
        chosen = np.flatnonzero(shared.any(axis=1))
        words, left, right = self.words[chosen], shared[chosen, ::2].any(axis=1), shared[chosen, 1::2].any(axis=1)
        low = np.where(right, 0, (words - 1) // 2)
        high = np.where(left, words, np.minimum(words // 2 + 2, words))
        places = high - low + 1
        owner = np.repeat(chosen, places)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(places) - places - low, places)
        begin, end, last = self.offsets[owner], self.offsets[owner] + self.sizes[owner], number == self.words[owner]
        before = self.hashes.spans(begin, np.where(number > 0, ends[first[owner] + np.maximum(number, 1) - 1], begin))
        after = mix(self.hashes.spans(np.where(last, end, starts[first[owner] + number - last]), end) + np.uint64(1))
        word = np.flatnonzero(number < np.repeat(high, places))
        keys = np.concatenate((before + after, before[word] + after[word + 1]))
        return mix(keys).view(np.int64), np.concatenate((owner, owner[word]))


def lists_of(keys: np.ndarray, chosen: np.ndarray) -> pa.ListArray:
    """A list for each row of ``keys``, which is empty unless the row is chosen."""
    ends = np.cumsum(chosen * keys.shape[1])
    return pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), keys[chosen].ravel())


def line_spots(doc_ids: np.ndarray | int, numbers: np.ndarray) -> np.ndarray:
    """Bits that stand for lines in a bitmap; :func:`mark_lines` sets the same ones."""
    return doc_ids % _ID_RANGE * _LINE_STEP + numbers


def mark_lines(lines: DataFrame) -> np.ndarray:
    """Bitmap of the lines (``doc_id, line``)."""
    return mark(lines.select((F.pmod("doc_id", F.lit(_ID_RANGE)) * _LINE_STEP + F.col("line")).alias("spot")), MARK_BITS)


def line_blocks(source: Iterator[dict[str, list]], min_words: int, marked: np.ndarray | None = None,
                limit: int = 200_000) -> Iterator[LineBlock]:
    """The lines of the rows with enough words, and marked if there is a bitmap, in blocks of ``limit`` bytes."""
    rows, size = [], 0
    for batch in source:
        for doc_id, body in zip(batch["doc_id"], batch["body"]):
            if doc_id is None or not body:
                continue
            lines = body.split(b"\n")
            wanted = range(len(lines))
            if marked is not None:
                wanted = np.flatnonzero(is_marked(marked, line_spots(doc_id, np.arange(len(lines))))).tolist()
            for number in wanted:
                line = normal_line(lines[number])
                if line.count(b" ") >= min_words - 1 and line:
                    rows.append((doc_id, number, line))
                    size += len(line)
            if size >= limit:
                yield LineBlock(*zip(*rows))
                rows, size = [], 0
    if rows:
        yield LineBlock(*zip(*rows))


def shared_start(a: bytes, b: bytes) -> int:
    """Number of equal bytes at the start of both lines."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within_edits(a: bytes, b: bytes, edits: int) -> bool:
    """Whether two lines are at most ``edits`` edits apart.

    Each state is a bit mask over the diagonals of the band that ``k`` edits
    can reach at this character; a shift, an AND and an OR advance them all.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    same = shared_start(a, b)
    a, b = a[same:], b[same:]
    width = 2 * edits + 1
    full = (1 << width) - 1
    # Bit d: the first i characters of a match the first i + d - edits of b.
    states = [0] * (edits + 1)
    states[0] = 1 << edits
    for k in range(1, edits + 1):
        states[k] = states[k - 1] | (states[k - 1] << 1) & full
    padded = b"\n" * edits + b + b"\n" * (edits + 1)
    for i, char in enumerate(a):
        band = padded[i:i + width]
        equal = 0
        at = band.find(char)
        while at >= 0:
            equal |= 1 << at
            at = band.find(char, at + 1)
        before = states[0]
        states[0] &= equal
        for k in range(1, edits + 1):
            now = states[k]
            # Match, replace, delete from a (one diagonal down), insert from b (one up).
            states[k] = (now & equal) | before | before >> 1 | (states[k - 1] << 1) & full
            before = now
        if not states[edits]:
            return False
    return bool(states[edits] >> (len(b) - len(a) + edits) & 1)


def near_lines(pairs: DataFrame, docs: DataFrame, params: LineParams) -> DataFrame:
    """``doc_id, line`` of the later line ``b`` of each pair that is close enough to the earlier one ``a``."""
    pairs = materialize(pairs, "line_pairs")
    wanted = pairs.select(F.inline(F.array("a", "b"))).distinct()
    marked = docs.sparkSession.sparkContext.broadcast(packed(mark_lines(wanted)))

    def fetch(source):
        for block in line_blocks(source, params.min_words, unpacked(marked.value)):
            yield [block.doc_ids, block.numbers,
                   [block.data[at:at + size] for at, size in zip(block.offsets.tolist(), block.sizes.tolist())]]

    texts = (map_rows(with_id(docs), "doc_id long, line long, content binary", fetch)
             .join(wanted, ["doc_id", "line"], "left_semi"))
    texts = materialize(texts.select(F.struct("doc_id", "line").alias("at"), "content"), "line_texts")
    marked.destroy()
    compared = (pairs.join(texts.withColumnsRenamed({"at": "a", "content": "x"}), "a")
                .join(texts.withColumnsRenamed({"at": "b", "content": "y"}), "b"))

    def verify(source):
        for batch in source:
            yield as_columns([(doc_id, line) for doc_id, line, x, y in
                              zip(batch["doc_id"], batch["line"], batch["x"], batch["y"])
                              if within_edits(x, y, params.edits)], 2)

    close = map_rows(compared.select("b.doc_id", "b.line", "x", "y"), "doc_id long, line long", verify)
    return materialize(close.distinct(), "near_lines")


def one_word_apart(around: DataFrame) -> DataFrame:
    """``doc_id, line`` of the lines that are one word apart from an earlier one, by their gaps (``key, doc_id, line``).

    Lines around the same gap are all one word apart, so the first of them stands
    for the others and none are compared in pairs.
    """
    first = around.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first")).select("key", "first.*")
    return around.join(first, ["key", "doc_id", "line"], "left_anti").select("doc_id", "line").distinct()


def may_be_near(one: str, other: str, edits: int) -> Column:
    """Whether the signatures of two lines (columns or structs of that name) allow so few edits."""
    def changed(field: str) -> Column:
        return F.bit_count(F.col(f"{one}.{field}").bitwiseXOR(F.col(f"{other}.{field}")))

    return (changed("letters") <= 2 * edits) & (changed("pairs") <= 4 * edits)


def repeated_lines(docs: DataFrame, params: LineParams = LineParams()) -> DataFrame:
    """``doc_id, line`` (numbered from 0) of each line that repeats or nearly repeats an earlier one.

    Earlier means a smaller id, or further up in the same text.  Lines are judged
    on the input, not on what is left.  Lines under ``min_words`` words are reported
    if they equal an earlier one; lines without a word, null texts and rows without
    an id never are.
    """
    context = docs.sparkSession.sparkContext

    def describe(source):
        for block in line_blocks(source, 1):
            yield [block.doc_ids, block.numbers, block.text_keys(), block.signatures(), block.pair_signatures(),
                   lists_of(block.segments(params.edits), block.words >= params.min_words),
                   lists_of(block.halves(), block.words >= params.one_word_from)]

    described = ["letters", "pairs", "segments", "halves"]
    lines = materialize(map_rows(with_id(docs), "doc_id long, line long, text_key long, letters long, pairs long, "
                                 "segments array<long>, halves array<long>", describe), "lines")
    firsts = materialize(lines.groupBy("text_key").agg(F.min(F.struct("doc_id", "line", *described)).alias("first"))
                         .select("text_key", "first.*"), "line_firsts")
    place = ["doc_id", "line"]
    exact = lines.join(firsts, ["text_key", *place], "left_anti").select(*place)

    at, signature = F.struct(*place).alias("at"), F.struct("letters", "pairs").alias("signature")
    indexed = firsts.select(F.explode("segments").alias("key"), at, signature)
    shared_halves = (firsts.select(F.explode("halves").alias("key")).groupBy("key").count()
                     .where("count > 1").select("key"))
    compared = firsts.where((F.size("segments") > 0) | (F.size("halves") > 0))
    sent = context.broadcast([packed(mark_lines(compared)), packed(mark(indexed.select("key"), MARK_BITS)),
                              packed(mark(shared_halves, MARK_BITS))])

    def look_up(source):
        marked_lines, marked_keys, marked_halves = map(unpacked, sent.value)
        for block in line_blocks(source, min(params.min_words, params.one_word_from), marked_lines):
            keys, owner = block.lookups(params.edits)
            found = np.flatnonzero(is_marked(marked_keys, keys) & (block.words[owner] >= params.min_words))
            owner = owner[found]
            yield [keys[found], block.doc_ids[owner], block.numbers[owner], block.signatures()[owner],
                   block.pair_signatures()[owner], np.zeros(len(owner), bool)]
            long_enough = (block.words >= params.one_word_from)[:, None]
            keys, owner = block.gaps(is_marked(marked_halves, block.halves()) & long_enough)
            none = np.zeros(len(owner), np.int64)
            yield [keys, block.doc_ids[owner], block.numbers[owner], none, none, np.ones(len(owner), bool)]

    found = materialize(map_rows(with_id(docs), "key long, doc_id long, line long, letters long, pairs long, gap boolean",
                                 look_up), "line_keys")
    sent.destroy()
    looking = found.where("not gap").select("key", at, signature, F.lit(False).alias("own"))
    # Dealt out once, for both the summary of each key and the join with it.
    listed = looking.unionByName(indexed.withColumn("own", F.lit(True))).repartition("key")
    # Keys of a single line have nothing to compare.
    shared = (listed.groupBy("key").agg(F.min(F.when(F.col("own"), F.struct("at", "signature"))).alias("first"),
                                        F.min("at").alias("lo"), F.max("at").alias("hi"))
              .where("first is not null and lo < hi"))
    members = materialize(listed.join(shared.select("key", "first"), "key"), "line_members")

    def candidates(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()

    to_first = members.where((F.col("at") != F.col("first.at")) & may_be_near("signature", "first.signature", params.edits))
    near = near_lines(candidates(to_first.select(F.col("at").alias("x"), F.col("first.at").alias("y"))), docs, params)

    # A line that is known to repeat needs no other partner, but may be the partner of a later line.
    near = near.unionByName(materialize(one_word_apart(found.where("gap").select("key", *place)), "line_words"))
    known = near.distinct().select(at, F.lit(True).alias("known"))
    members = members.drop("first").join(known, "at", "left").fillna(False, ["known"])
    own = members.where("own").select("key", F.col("at").alias("y"), F.col("signature").alias("signature_y"),
                                      F.col("known").alias("known_y"))
    later_is_open = F.when(F.col("at") > F.col("y"), ~F.col("known")).otherwise(~F.col("known_y"))
    others = members.join(own, (members["key"] == own["key"]) & (F.col("at") != F.col("y"))
                          & may_be_near("signature", "signature_y", params.edits) & later_is_open)
    rest = near_lines(candidates(others.select(F.col("at").alias("x"), "y")), docs, params)
    # Copies of a line that nearly repeats an earlier one are reported as copies.
    return exact.unionByName(near).unionByName(rest).distinct()


def drop_repeated_lines(docs: DataFrame, params: LineParams = LineParams(), least_words: int = 1) -> DataFrame:
    """``docs`` without repeated lines; documents that are left with under ``least_words`` words go.

    Such a rest of a copy no longer resembles its original, so no later comparison
    of documents would find it.  Documents without repeated lines may be shorter.
    Null texts and rows without an id stay as they are, and so do all other columns.
    """
    gone = repeated_lines(docs, params).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("line").alias("_gone"))
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("_key"), "text")
    joined = rows.join(gone, F.col("_key") == F.col("_id"), "left")
    kept = F.filter(F.split("text", "\n", -1), lambda line, k: ~F.array_contains("_gone", k.cast("long")))
    joined = joined.withColumn("_text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
    joined = joined.where(F.col("_gone").isNull() | (F.regexp_count("_text", F.lit(WORD_PATTERN)) >= least_words))
    return joined.select(*[F.col("_text").alias("text") if name == "text" else F.col("_row")[name].alias(name)
                           for name in docs.columns])
