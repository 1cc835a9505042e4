"""Bitmaps of fixed size over 64-bit keys, small enough to send to every task.

A marked bit says that a key may be in the set; a clear bit that it is not.
When a set outgrows its bitmap more keys pass, which later exact steps drop.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of one of the bitmaps that Spark's bitmap functions build.
_PART = 4096
#: A folded bitmap has at least this many bits for each that is set.
_SPARSE = 32


def mark(keys: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of ``2 ** bits`` bits with the low bits of each value in the only column of ``keys``."""
    spot = F.col(keys.columns[0]).bitwiseAND(F.lit((1 << bits) - 1)) + 1
    parts = (keys.where(F.col(keys.columns[0]).isNotNull()).groupBy(F.bitmap_bucket_number(spot).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits")))
    marked = np.zeros(max(_PART, 1 << bits >> 3), np.uint8)
    # One job for all parts; together they are no larger than the bitmap.
    for part, found in zip(*parts.toArrow().to_pydict().values()):
        marked[(part - 1) * _PART:part * _PART] = np.frombuffer(found, np.uint8)
    return marked


def packed(bitmap: np.ndarray) -> bytes:
    """A bitmap as it is sent to every task.

    While few of its bits are set it is folded in half, as if it had been made with one bit less,
    so it takes little memory in the tasks.
    """
    count = int(np.bitwise_count(bitmap).sum(dtype=np.int64))
    while len(bitmap) > _PART and count * _SPARSE <= len(bitmap) * 4:
        bitmap = bitmap[:len(bitmap) // 2] | bitmap[len(bitmap) // 2:]
    return zlib.compress(bitmap, 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8)


def is_marked(marked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key (64-bit integers of either sign) may be in the set."""
    spots = keys.astype(np.int64, copy=False) & (len(marked) * 8 - 1)
    return (marked[spots >> 3] >> (spots & 7).astype(np.uint8)) & 1 == 1
