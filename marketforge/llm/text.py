"""Words, rolling hashes and Arrow passes shared by the text operators.

Texts travel as UTF-8 bytes.  A word is a run of bytes other than space and
the five control characters tab to carriage return, which is exactly what
``bytes.split()`` yields.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

_STEP = 0xD6E8FEB86659FD93
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix finaliser); a bijection."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < length:
        size = 1 << (length - 1).bit_length()
        for name, factor in (("up", _STEP), ("down", _STEP_INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class RollingHash:
    """64-bit hashes of any substrings of one byte string, after one linear pass."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8)
        up, self._down = _power_tables(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.take(_BYTE_VALUES, codes, out=self._sums[1:], mode="clip")
        self._sums[1:] *= up[:len(codes)]
        np.cumsum(self._sums, out=self._sums)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]``; equal substrings have equal hashes."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def split_words(text: bytes | None, lower: bool = True) -> list[bytes]:
    """The words of a text, with A-Z in lower case unless ``lower`` is false."""
    if not text:
        return []
    return (text.translate(LOWER_ASCII) if lower else text).split()


def word_bounds(words: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Words joined by single spaces, with the start and end of each."""
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    return joined, np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(joined)]))


def window_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, in order; none if there are fewer words."""
    if len(words) < width:
        return np.empty(0, np.uint64)
    joined, starts, ends = word_bounds(words)
    return RollingHash(joined).spans(starts[:len(words) - width + 1], ends[width - 1:])


def shingle_set(words: list[bytes], width: int) -> np.ndarray:
    """Sorted distinct hashes of the word runs; a shorter text is one run, none is empty."""
    return np.unique(window_hashes(words, min(width, len(words)))) if words else np.empty(0, np.uint64)


ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
               "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def map_rows(df: DataFrame, schema: str,
             batches: Callable[[Iterator[dict[str, list]]], Iterator[tuple]]) -> DataFrame:
    """Run ``batches`` over Arrow batches given as lists by column name.

    ``schema`` names the result columns, as ``"doc_id long, size long"``.  Each
    item that ``batches`` yields holds one list or numpy array per column.
    """
    arrow = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in
                       (field.split() for field in schema.split(", "))])

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ({name: batch.column(i).to_pylist() for i, name in enumerate(batch.schema.names)}
                   for batch in source)
        held, rows, size = [], 0, 0
        for out in batches(columns):
            held.append(pa.RecordBatch.from_arrays(
                [pa.array(values, type=field.type) for field, values in zip(arrow, out)], schema=arrow))
            rows, size = rows + held[-1].num_rows, size + held[-1].nbytes
            if rows >= 10_000 or size >= 16_000_000:  # small results travel together
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows, size = [], 0, 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return df.mapInArrow(run, schema)


def as_columns(rows: list[tuple], width: int) -> list[tuple]:
    """Rows turned into ``width`` columns; also right for no rows."""
    return list(zip(*rows)) if rows else [()] * width


def with_id(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id`` as a long, the ``keep`` columns and the text as UTF-8 bytes (``body``)."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *keep,
                       F.col("text").cast("binary").alias("body"))


def filter_rows(docs: DataFrame, verdicts: Callable[[list[bytes | None]], list[bool]]) -> DataFrame:
    """The rows whose text (as bytes) gets a true verdict; all columns are kept as they are."""
    position = docs.columns.index("text")

    def run(source):
        for batch in source:
            texts = batch.column(position).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array(verdicts(texts), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
