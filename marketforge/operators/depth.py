"""Trading against the orders in a book: what a quantity costs or earns, order by order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NO_LIMIT = float("inf")


def depth_curve(orders: DataFrame) -> DataFrame:
    """``Side, Ticker, price, units, before, value_before``: price levels, the best one first.

    ``before`` and ``value_before`` are the units at better prices and their value.
    An order without a count has no limit, so nothing behind it is ever reached.
    Orders of equal price are summed first, which keeps a busy book small.
    """
    units = F.coalesce(F.col("ItemCount").cast("double"), F.lit(NO_LIMIT))
    levels = (orders.where(units >= 1).groupBy("Side", F.col("MaterialTicker").alias("Ticker"), F.col("ItemCost").alias("price"))
              .agg(F.sum(units).alias("units")))
    best_first = F.when(F.col("Side") == "ask", F.col("price")).otherwise(-F.col("price"))
    better = Window.partitionBy("Side", "Ticker").orderBy(best_first).rowsBetween(Window.unboundedPreceding, -1)
    return (levels.withColumn("before", F.coalesce(F.sum("units").over(better), F.lit(0.0)))
            .withColumn("value_before", F.coalesce(F.sum(F.col("units") * F.col("price")).over(better), F.lit(0.0)))
            .where(F.col("before") < NO_LIMIT))


def trade_at_once(wanted: DataFrame, curve: DataFrame) -> DataFrame:
    """Add ``traded`` and ``value`` to rows of ``Side, Ticker, quantity``, each traded alone against the curve.

    A quantity ends in exactly one price level, the last that begins below it.  It
    is found in one sorted pass over quantities and levels together, not by joining
    every quantity with every level.
    """
    level = F.struct("price", "units", "before", "value_before")
    rows = (wanted.select("*", F.col("quantity").alias("_at"), F.lit(None).cast(curve.select(level.alias("l")).schema["l"].dataType)
                          .alias("_level"))
            .unionByName(curve.select("Side", "Ticker", F.col("before").alias("_at"), level.alias("_level")), allowMissingColumns=True))
    # At equal places the quantity comes first: it does not need the level that begins there.
    upto = (Window.partitionBy("Side", "Ticker").orderBy("_at", F.col("_level").isNotNull())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.col("_last")
    traded = F.greatest(F.lit(0.0), F.least("quantity", last["before"] + last["units"]))
    return (rows.withColumn("_last", F.last("_level", ignorenulls=True).over(upto)).where("_level is null")
            .withColumn("traded", F.when(last.isNull(), 0.0).otherwise(traded))
            .withColumn("value", F.when(last.isNull(), 0.0)
                        .otherwise(last["value_before"] + (F.col("traded") - last["before"]) * last["price"]))
            .select(*wanted.columns, "traded", "value"))


def newest_orders(book: DataFrame, cx: str) -> DataFrame:
    """Each side's orders on one exchange at that side's newest capture there."""
    here = book.where(F.col("ExchangeCode") == cx)
    newest = here.groupBy("Side").agg(F.max("captured_at").alias("captured_at"))
    return here.join(F.broadcast(newest), ["Side", "captured_at"], "left_semi")
