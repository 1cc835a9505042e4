"""Embedding whitening: uncorrelated components of unit variance.

Entries become whole numbers, so the mean and every deviation from it are
exact.  The covariance of the distinct vectors is added up on the executors,
taken apart on the driver (a matrix as wide as one vector) and sent back to
whiten every row where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketforge.llm.spectral import eigen_pairs
from marketforge.llm.text import map_rows
from marketforge.sources.stored import materialize

SCALE, OFFSET = 64, 1_000_000
LARGEST = float(1 << 40)
ROWS_AT_ONCE = 1024

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


@dataclass(frozen=True)
class Whitening:
    """What the rows are whitened with: exact sums and the scaled components, one per column."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean; whole parts are subtracted as whole numbers."""
        whole = np.array([total // self.n for total in self.sums], np.int64)
        return (x - whole) - np.array([total % self.n / self.n for total in self.sums])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of ``(n * x - sum) ** 2`` of each row, exact; null where a long can't hold it.

        Products wrap around, which leaves a total that fits in a long unchanged.
        """
        estimate = np.square(self.centred(x) * self.n).sum(axis=1)
        sums = np.array([total & (1 << 64) - 1 for total in self.sums], np.uint64).astype(np.int64)
        exact = np.square(x * np.int64(self.n) - sums).sum(axis=1)
        return [int(value) if near < 2.0 ** 63 * (1 - 1e-9) else None for value, near in zip(exact, estimate)]


def scaled_entries(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole-number entries of all vectors, the bounds of each vector, and which vectors are usable."""
    present = vectors.is_valid().to_numpy(zero_copy_only=False)
    bounds = np.concatenate(([0], np.cumsum(vectors.value_lengths().fill_null(0).to_numpy())))
    entries = vectors.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy()
    bad = np.concatenate(([0], np.cumsum(~np.isfinite(entries))))
    scaled = np.clip(np.floor(np.nan_to_num(entries) * SCALE), -LARGEST, LARGEST).astype(np.int64) + OFFSET
    return scaled, bounds, present & (bad[bounds[1:]] == bad[bounds[:-1]])


def as_integers(embeddings: DataFrame) -> DataFrame:
    """``vec_id, x``: the usable vectors, their entries as packed 64-bit whole numbers."""
    schema = pa.schema([("vec_id", pa.int64()), ("x", pa.binary())])

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for lo in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(lo, ROWS_AT_ONCE)
                scaled, bounds, usable = scaled_entries(part.column(1))
                packed = pa.Array.from_buffers(pa.binary(), part.num_rows, [
                    None, pa.py_buffer((bounds * 8).astype(np.int32)), pa.py_buffer(scaled)])
                yield pa.RecordBatch.from_arrays([part.column(0), packed], schema=schema).filter(pa.array(usable))

    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
            .mapInArrow(run, "vec_id long, x binary"))


def _matrices(source: Iterator[dict[str, list]], column: str = "x") -> Iterator[tuple[dict[str, list], np.ndarray]]:
    """Batches of vectors of one length with their entries as a matrix, some rows at a time."""
    for batch in source:
        for lo in range(0, len(batch[column]), ROWS_AT_ONCE):
            part = {name: values[lo:lo + ROWS_AT_ONCE] for name, values in batch.items()}
            yield part, np.frombuffer(b"".join(part[column]), np.int64).reshape(len(part[column]), -1)


def exact_sums(fit: DataFrame) -> tuple[int, ...]:
    """Sum of each entry over all vectors, without rounding or overflow."""
    def add_up(source):
        total = 0
        for _, x in _matrices(source):
            total = total + x.sum(axis=0).astype(object)
        if isinstance(total, np.ndarray):
            yield np.arange(len(total)), [int(value) >> 32 for value in total], [int(value) & 0xFFFFFFFF for value in total]

    parts = map_rows(fit, "entry long, high long, low long", add_up)
    summed = parts.groupBy("entry").agg(*[F.sum(F.col(name).cast("decimal(20,0)")).alias(name) for name in ("high", "low")])
    return tuple((int(row.high) << 32) + int(row.low) for row in sorted(summed.collect()))


def covariance(fit: DataFrame, n: int, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of ``values`` of all vectors, which have mean 0; its rows are added up in parallel."""
    def multiply(source):
        total = 0
        for _, x in _matrices(source):
            z = values(x)
            total = total + z.T @ z
        if isinstance(total, np.ndarray):
            yield np.arange(len(total)), [row.tobytes() for row in total]

    def add_up(source):
        totals: dict[int, np.ndarray] = {}
        for batch in source:
            for row, products in zip(batch["row"], batch["products"]):
                totals[row] = totals.get(row, 0) + np.frombuffer(products)
        yield list(totals), [total.tobytes() for total in totals.values()]

    parts = map_rows(fit, "row long, products binary", multiply).repartition("row")
    rows = sorted(map_rows(parts, "row long, products binary", add_up).collect())
    return np.array([np.frombuffer(row.products) for row in rows]) / n


def fit_whitening(fit: DataFrame, most: int) -> Whitening | None:
    """The first ``most`` components of distinct vectors of one length; None if there are no vectors."""
    n = fit.count()
    if not n:
        return None
    base = Whitening(n, exact_sums(fit), np.empty(0), np.empty(0))
    spread = covariance(fit, n, base.centred)
    values, vectors = eigen_pairs((spread + spread.T) / 2)
    # A direction in which nothing varies has rounding errors only and can't be scaled.
    kept = np.flatnonzero(values > len(values) * np.finfo(float).eps * max(values[0], 0))[:most]
    return Whitening(n, base.sums, vectors[:, kept] / np.sqrt(values[kept]), values[kept] / np.trace(spread))


def whiten(embeddings: DataFrame, most: int = 16) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    ``deviation`` is the exact squared distance from the mean times ``n`` squared,
    with ``n`` the number of distinct vectors; ``explained`` the component's share of
    the variance; ``identity_error`` how far the whitened distinct vectors are from
    being uncorrelated with variance 1.

    Vectors that are null, or hold a null or an infinite or undefined entry, are left
    out, and so are vectors of another length than most distinct ones have (on a tie,
    than the longer ones).  Repeated rows and ids each get their rows.  Components
    without variance are left out: equal vectors alone give an empty result, as does
    an empty table.  Entries are held to +-2 ** 40 after scaling.
    """
    spark = embeddings.sparkSession
    rows = as_integers(embeddings)
    distinct = materialize(rows.select("x").distinct(), "whitening_fit")
    length = F.octet_length("x")
    common = distinct.groupBy(length.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    fit = distinct.where(length == (common["size"] if common else 0))
    model = fit_whitening(fit, most) if common and common["size"] else None
    if model is None or not len(model.explained):
        return spark.createDataFrame([], RESULT)
    measured = covariance(fit, model.n, model.whiten)
    error = float(np.abs(measured - np.eye(len(measured))).max())
    sent = spark.sparkContext.broadcast(model)

    def batches(source):
        known = sent.value
        width = len(known.explained)
        for part, x in _matrices(source):
            ids, deviations = (np.repeat(np.array(column, object), width)
                               for column in (part["vec_id"], known.deviations(x)))
            yield [ids, np.tile(np.arange(1, width + 1), len(x)), np.full(len(ids), known.n), deviations,
                   known.whiten(x).ravel(), np.tile(known.explained, len(x)), np.full(len(ids), error)]

    return map_rows(rows.where(length == common["size"]), RESULT, batches)
