"""Mix sources to target weights by weighted sampling without replacement.

Each document gets an exponential key scaled by its quality weight
(Efraimidis and Spirakis).  A source is taken in whole epochs first; the rest
of its word budget goes to the documents with the smallest keys.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from marketforge.sources.stored import materialize

#: About this many documents share one range of keys when keys are summed in order.
DOCS_PER_RANGE = 20_000

_NOISE = b"#*$%&|<>{}[]\\^~=+_@0123456789"


@F.pandas_udf(StructType().add("size", LongType()).add("weight", DoubleType()))
def words_and_weight(texts: pd.Series) -> pd.DataFrame:
    """Number of words, and the share of characters that are not symbols or digits (0.1 to 1)."""
    sizes, weights = np.zeros(len(texts), np.int64), np.ones(len(texts))
    for i, text in enumerate(texts):
        if text:
            body = text.encode()
            sizes[i] = len(body.split())
            weights[i] = max(0.1, len(body.translate(None, _NOISE)) / len(body))
    return pd.DataFrame({"size": sizes, "weight": weights})


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> Column:
    """Weights given in turn to the sources in code-point order, a null source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))


def source_targets(totals: DataFrame, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Word target of each source, from ``source, source_size, source_weight``.

    The targets sum to ``share`` of all words, in proportion to the weights.
    None exceeds ``max_epochs`` times its source; the excess goes to the others.
    Works on one row per source, in one sorted pass.
    """
    cap = max_epochs * F.col("source_size")
    by_fill = Window.orderBy(cap / F.col("source_weight"), F.col("source").asc_nulls_first())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Sources fill up in the order of cap / weight.  The level is what each unit
    # of weight gets once the sources before it are full.
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / F.sum("source_weight").over(onward))
    full = cap <= F.col("level") * F.col("source_weight")
    open_level = F.max(F.when(~full, F.col("level"))).over(everything)
    return (totals.withColumn("level", level).withColumn("open_level", open_level)
            .withColumn("target", F.when(full, cap).otherwise(F.col("open_level") * F.col("source_weight")))
            .drop("level", "open_level"))


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with ``size``, ``weight`` and the sampling key of each row."""
    uniform = ((F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 1).cast("double")
               / float((1 << 53) + 1))
    return (docs.withColumn("_measured", words_and_weight("text"))
            .withColumn("_size", F.col("_measured.size"))
            .withColumn("_key", -F.log(uniform) / F.col("_measured.weight"))
            .drop("_measured"))


def plan_sources(sizes: DataFrame, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Per source: target, whole epochs, and the largest key taken once more.

    ``sizes`` holds ``source, _size, _key``.  Keys are cut into ranges whose
    sums are small; only the range in which a source's budget ends is sorted.
    """
    totals = sizes.groupBy("source").agg(F.sum("_size").cast("double").alias("source_size"))
    totals = totals.withColumn("source_weight", repeating_weights(totals))
    targets = source_targets(totals, share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (targets.withColumn("epochs", epochs)
            .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))

    ranges = max(1, sizes.count() // DOCS_PER_RANGE)
    ranged = sizes.withColumn("range", F.floor(ranges * (1 - F.exp(-F.col("_key")))))
    sums = ranged.groupBy("source", "range").agg(F.sum("_size").alias("range_size"))
    upto = F.sum("range_size").over(Window.partitionBy("source").orderBy("range"))
    last = (sums.withColumn("upto", upto)
            .join(plan.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
            .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("range_size") < F.col("rest")))
            .select("s", F.col("range").alias("r"), "rest", (F.col("upto") - F.col("range_size")).alias("before")))
    inside = F.sum("_size").over(Window.partitionBy("source", "range").orderBy("_key"))
    # The document on which the budget ends is taken if that comes nearer to the target.
    cutoffs = (ranged.join(last, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
               .withColumn("upto", F.col("before") + inside)
               .withColumn("fits", F.col("upto") - F.col("_size") / 2 <= F.col("rest"))
               .groupBy("source").agg(F.max(F.when(F.col("fits"), F.col("_key"))).alias("in_range"),
                                      F.min("range").alias("range")))
    # If not even the first document of the range fits, the keys below the range are taken.
    below = -F.log(1 - F.least(F.col("range") / F.lit(float(ranges)), F.lit(1 - 2.0 ** -53)))
    cutoffs = cutoffs.select(F.col("source").alias("s"), F.coalesce("in_range", below).alias("cutoff"))
    return (plan.join(cutoffs, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "rest")
            .withColumn("cutoff", F.coalesce("cutoff", F.lit(-1.0))))


def mix_sources(docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """How many times each document is taken: ``doc_id, source, size, copies`` and its source's figures.

    A null or empty text has size 0.  Null sources form one source.  Rows equal
    in ``doc_id`` and text share one key and are taken together.
    """
    sizes = materialize(_keyed(docs.select("doc_id", "source", "text"), seed).drop("text"), "mixing_sizes")
    plan = materialize(plan_sources(sizes, share, max_epochs), "mixing_plan")
    return _with_copies(sizes, plan).withColumnRenamed("_size", "size")


def _with_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the stored plan, one small row per source; its size on disk lets Spark broadcast it."""
    plan = plan.withColumnRenamed("source", "_source")
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", (F.col("epochs") + (F.col("_key") <= F.col("cutoff")).cast("int")).cast("int"))
            .drop("_source", "_key", "epochs", "cutoff"))


def mixed_documents(docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, numbered by ``epoch`` from 1.

    Only sizes and keys are shuffled; texts stay where they are.  An ``epoch``
    column that ``docs`` already has is replaced.
    """
    keep = F.struct(*[name for name in docs.columns if name != "epoch"]).alias("_row")
    keyed = _keyed(docs.select("doc_id", "source", "text", keep), seed)
    sizes = materialize(keyed.select("source", "_size", "_key"), "mixing_sizes")
    plan = materialize(plan_sources(sizes, share, max_epochs), "mixing_plan")
    taken = _with_copies(keyed, plan).where("copies > 0")
    return taken.select("_row.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("epoch"))
