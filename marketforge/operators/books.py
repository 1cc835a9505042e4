"""Order-book snapshots: stamping, cleaning and market microstructure.

Asks and bids are hourly captures of resting orders, one row per order per
capture.  Books are skewed (one good may hold a large share of all rows and
one market maker sits on many books), so every statistic here is a
grouped aggregate that Spark combines map-side before the shuffle, or a
window keyed by a single order, whose length is bounded by the number of
captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from marketforge.functions.columns import utc_date, utc_ntz

BOOK_COLUMNS = ["OrderId", "MaterialTicker", "ExchangeCode", "CompanyId", "CompanyName",
                "CompanyCode", "ItemCount", "ItemCost", "captured_at", "landed_at"]
SNAPSHOT_COLUMNS = ["Side", "OrderId", "MaterialTicker", "ExchangeCode", "CompanyId",
                    "CompanyName", "CompanyCode", "ItemCount", "ItemCost", "CXTicker",
                    "timestamp", "landed_at"]
DEDUP_KEY = ["Side"] + [c for c in BOOK_COLUMNS if c != "landed_at"]
#: One capture of one good's book on one exchange.
CAPTURE_KEY = ["MaterialTicker", "ExchangeCode", "captured_at"]
ORDER_KEY = ["Side", "OrderId"]


def with_side(book: DataFrame, side: str) -> DataFrame:
    """Tag a book table with its side and fix the column types."""
    return book.select(
        F.lit(side).alias("Side"),
        "OrderId", "MaterialTicker", "ExchangeCode", "CompanyId", "CompanyName", "CompanyCode",
        F.col("ItemCount").cast("bigint").alias("ItemCount"),
        F.col("ItemCost").cast("double").alias("ItemCost"),
        "captured_at", "landed_at")


def both_sides(asks: DataFrame, bids: DataFrame) -> DataFrame:
    """Asks and bids as one frame with a Side column."""
    return with_side(asks, "ask").unionByName(with_side(bids, "bid"))


def book_label() -> Column:
    """The ticker-exchange label of a book."""
    return F.concat(F.col("MaterialTicker"), F.lit("."), F.col("ExchangeCode"))


def stamp(book_rows: DataFrame) -> DataFrame:
    """Add the ticker-exchange label and the capture time as a UTC zoneless timestamp."""
    return book_rows.select(
        "Side", "OrderId", "MaterialTicker", "ExchangeCode", "CompanyId", "CompanyName",
        "CompanyCode", "ItemCount", "ItemCost",
        book_label().alias("CXTicker"),
        utc_ntz("captured_at").alias("timestamp"),
        "landed_at")


def dedup(book_rows: DataFrame, *dealt_by: str) -> DataFrame:
    """Count repeated deliveries and repeated rows once, keeping the earliest arrival.

    ``min`` is a partial aggregate: copies of a hot row collapse in each map
    task before the shuffle.  Pass the columns that later groups or windows
    share to deal out the rows by them instead: then those need no shuffle of
    their own, and no map task holds a table of all rows it reads.
    """
    if dealt_by:
        book_rows = book_rows.repartition(*dealt_by)
    return (book_rows.groupBy(*DEDUP_KEY)
            .agg(F.min("landed_at").alias("landed_at"))
            .select(*DEDUP_KEY, "landed_at"))


def _failed_checks(rows: DataFrame, materials: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Attach the array of failed checks to each row."""
    known_x = exchanges.select(F.col("ExchangeCode"), F.lit(True).alias("x_ok")).distinct()
    known_t = materials.select(F.col("Ticker").alias("MaterialTicker"),
                               F.lit(True).alias("t_ok")).distinct()
    joined = (rows.join(F.broadcast(known_x), "ExchangeCode", "left")
              .join(known_t, "MaterialTicker", "left"))
    cost, count = F.col("ItemCost"), F.col("ItemCount")
    reasons = F.array(
        F.when(F.col("ExchangeCode").isNull(), F.lit("null_exchange")),
        F.when(F.col("ExchangeCode").isNotNull() & F.col("x_ok").isNull(), F.lit("unknown_exchange")),
        F.when(F.col("t_ok").isNull(), F.lit("unknown_ticker")),
        F.when(cost.isNull() | ~(cost > 0), F.lit("bad_price")),
        F.when(count.isNotNull() & (count <= 0), F.lit("bad_count")),
    )
    return joined.select(*rows.columns, F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))


def validation(book_rows: DataFrame, materials: DataFrame,
               exchanges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check landed book rows; returns ``(passing rows, quarantine)``.

    Passing rows are filtered row by row, keeping their multiplicity, with no
    shuffle of the book.  Quarantine holds one row per distinct failing row
    and check with Reason and Occurrences; copies are counted by a partial
    aggregate.
    """
    key = ["Side"] + BOOK_COLUMNS
    checked = _failed_checks(book_rows.select(*key), materials, exchanges)
    passing = checked.where(F.size("reasons") == 0).drop("reasons")
    failing = checked.where(F.size("reasons") > 0)
    quarantine = (failing.groupBy(*key, "reasons").agg(F.count(F.lit(1)).alias("Occurrences"))
                  .select(*key, F.explode("reasons").alias("Reason"), "Occurrences"))
    return passing, quarantine


def latest_book_snapshot(deduped: DataFrame) -> DataFrame:
    """Orders in each book's most recent capture.

    The latest capture per book is a small aggregate; joining it back on the
    full key (including the capture time) spreads a hot book's rows across
    many shuffle partitions instead of one window partition.
    """
    rows = deduped.where(F.col("ExchangeCode").isNotNull())
    book = ["Side", "MaterialTicker", "ExchangeCode"]
    latest = rows.groupBy(*book).agg(F.max("captured_at").alias("captured_at"))
    return (rows.join(latest, book + ["captured_at"], "left_semi")
            .select("Side", "MaterialTicker", "ExchangeCode", "captured_at", "OrderId",
                    "CompanyId", "CompanyCode", "ItemCount", "ItemCost"))


def _on_side(side: str, value: Column) -> Column:
    return F.when(F.col("Side") == side, value)


def top_of_book(deduped: DataFrame) -> DataFrame:
    """Best prices, depth and imbalance of every book at every capture.

    Rows dealt out by ``CAPTURE_KEY`` are not shuffled again.
    """
    orders = (deduped.where(F.col("ExchangeCode").isNotNull())
              .groupBy(*CAPTURE_KEY, *ORDER_KEY)
              .agg(F.min("ItemCost").alias("low"), F.max("ItemCost").alias("high"), F.sum("ItemCount").alias("units")))
    agg = (orders.groupBy(*CAPTURE_KEY)
           .agg(F.min(_on_side("ask", F.col("low"))).alias("BestAsk"),
                F.max(_on_side("bid", F.col("high"))).alias("BestBid"),
                F.count(_on_side("ask", F.col("OrderId"))).alias("AskOrders"),
                F.count(_on_side("bid", F.col("OrderId"))).alias("BidOrders"),
                F.coalesce(F.sum(_on_side("ask", F.col("units"))), F.lit(0)).alias("AskUnits"),
                F.coalesce(F.sum(_on_side("bid", F.col("units"))), F.lit(0)).alias("BidUnits")))
    return agg.select(
        "MaterialTicker", "ExchangeCode", "captured_at", "BestAsk", "BestBid",
        (F.col("BestAsk") - F.col("BestBid")).alias("Spread"),
        "AskOrders", "BidOrders",
        F.col("AskUnits").cast("bigint").alias("AskUnits"),
        F.col("BidUnits").cast("bigint").alias("BidUnits"),
        F.try_divide((F.col("BidUnits") - F.col("AskUnits")).cast("double"),
                     (F.col("BidUnits") + F.col("AskUnits")).cast("double")).alias("Imbalance"))


def daily_book_summary(top: DataFrame) -> DataFrame:
    """Per book and UTC day: captures, mean spread, extreme best prices, mean imbalance."""
    return (top.groupBy("MaterialTicker", "ExchangeCode", utc_date("captured_at").alias("Day"))
            .agg(F.count(F.lit(1)).alias("Captures"), F.avg("Spread").alias("AvgSpread"),
                 F.min("BestAsk").alias("MinBestAsk"), F.max("BestBid").alias("MaxBestBid"),
                 F.avg("Imbalance").alias("AvgImbalance")))


def seller_market_share(deduped: DataFrame) -> DataFrame:
    """Each company's share of the value offered for sale per exchange.

    Exchange totals are a tiny aggregate joined back, not a window, so a
    busy exchange is never funnelled through one task.
    """
    asks = deduped.where((F.col("Side") == "ask") & F.col("ExchangeCode").isNotNull())
    per_company = (asks.groupBy("ExchangeCode", "CompanyId")
                   .agg(F.coalesce(F.sum(F.col("ItemCount") * F.col("ItemCost")), F.lit(0.0))
                        .alias("ValueOffered"),
                        F.count_distinct("OrderId").alias("Orders"),
                        F.count_distinct("captured_at").alias("Captures")))
    totals = per_company.groupBy("ExchangeCode").agg(F.sum("ValueOffered").alias("total"))
    return (per_company.join(totals, "ExchangeCode")
            .select("ExchangeCode", "CompanyId", "ValueOffered",
                    F.try_divide(F.col("ValueOffered"), F.col("total")).alias("Share"),
                    "Orders", "Captures"))


def order_life() -> WindowSpec:
    """The rows of each order from its first capture on.

    Equal capture times: larger count first, then earliest arrival, then the
    row's exchange and good (nulls first) and price, so the order is total.
    """
    return Window.partitionBy(*ORDER_KEY).orderBy(
        F.col("captured_at"), F.col("ItemCount").desc(), F.col("landed_at"),
        F.col("ExchangeCode").asc_nulls_first(), F.col("MaterialTicker").asc_nulls_first(),
        F.col("ItemCost"))


def inferred_fill_pairs(deduped: DataFrame) -> DataFrame:
    """Consecutive captures of each order with the units filled between them.

    The window is keyed by a single order (Side, OrderId), so its partition
    never holds more rows than there are captures of that order.
    """
    rows = deduped.where(F.col("ItemCount").isNotNull())
    return fill_pairs(rows.withColumn("prev", F.lag("ItemCount").over(order_life())))


def fill_pairs(rows: DataFrame) -> DataFrame:
    """The same from rows that hold the order's count before them as ``prev``."""
    return (rows.where(F.col("prev").isNotNull())
            .select("Side", "OrderId", "MaterialTicker", "ExchangeCode",
                    utc_date("captured_at").alias("Day"),
                    F.greatest(F.col("prev") - F.col("ItemCount"), F.lit(0)).alias("Filled"),
                    "ItemCost"))


def inferred_fills(pairs: DataFrame) -> DataFrame:
    """Filled units, value and orders per side, good, exchange and UTC day."""
    return (pairs.groupBy("Side", "MaterialTicker", "ExchangeCode", "Day")
            .agg(F.sum("Filled").cast("bigint").alias("FilledUnits"),
                 F.sum(F.col("Filled") * F.col("ItemCost")).alias("FilledValue"),
                 F.count_distinct("OrderId").alias("Orders")))


def _best_level(rows: DataFrame, side: str) -> DataFrame:
    """Best price per capture, good and exchange, with the units resting at it.

    Units at a level are null (unlimited) when any order there has a null
    count.  Levels are aggregated first, then the best level is picked with a
    struct ``min``/``max``, both partial aggregates.
    """
    levels = (rows.where(F.col("Side") == side)
              .groupBy("captured_at", "MaterialTicker", "ExchangeCode", "ItemCost")
              .agg(F.sum("ItemCount").alias("units"),
                   F.max(F.col("ItemCount").isNull()).alias("unlimited")))
    level = F.struct("ItemCost", F.when(~F.col("unlimited"), F.col("units")).alias("units"))
    pick = F.min(level) if side == "ask" else F.max(level)
    return (levels.groupBy("captured_at", "MaterialTicker", "ExchangeCode")
            .agg(pick.alias("best"))
            .select("captured_at", "MaterialTicker", "ExchangeCode",
                    F.col("best.ItemCost").alias("price"), F.col("best.units").alias("units")))


def cross_exchange_arbitrage(deduped: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Captures where a good's best ask on one exchange is below its best bid on
    another exchange of the same currency.

    Both sides are reduced to one best level per capture, good and exchange
    before the pairing join, so each join key holds at most one row per
    exchange of the currency.
    """
    rows = deduped.where(F.col("ExchangeCode").isNotNull())
    cur = exchanges.select("ExchangeCode", "Currency")
    asks = _best_level(rows, "ask").join(F.broadcast(cur), "ExchangeCode") \
        .select("captured_at", "MaterialTicker", "Currency", F.col("ExchangeCode").alias("BuyCX"),
                F.col("price").alias("BestAsk"), F.col("units").alias("ask_units"))
    bids = _best_level(rows, "bid").join(F.broadcast(cur), "ExchangeCode") \
        .select("captured_at", "MaterialTicker", "Currency", F.col("ExchangeCode").alias("SellCX"),
                F.col("price").alias("BestBid"), F.col("units").alias("bid_units"))
    paired = asks.join(bids, ["captured_at", "MaterialTicker", "Currency"])
    return (paired.where((F.col("BuyCX") != F.col("SellCX")) & (F.col("BestAsk") < F.col("BestBid")))
            .select("captured_at", "MaterialTicker", "BuyCX", "SellCX", "BestAsk", "BestBid",
                    (F.col("BestBid") - F.col("BestAsk")).alias("MarginPerUnit"),
                    F.least("ask_units", "bid_units").cast("bigint").alias("Units")))


def approx_book_price_quantiles(deduped: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile ask per good and exchange.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    hot book costs memory proportional to ``accuracy``, not to its rows.
    """
    asks = deduped.where((F.col("Side") == "ask") & F.col("ExchangeCode").isNotNull()
                         & F.col("ItemCost").isNotNull())
    q = F.percentile_approx("ItemCost", [0.5, 0.9], accuracy)
    return (asks.groupBy("MaterialTicker", "ExchangeCode")
            .agg(F.count(F.lit(1)).alias("Rows"), q.alias("q"))
            .select("MaterialTicker", "ExchangeCode", "Rows",
                    F.col("q")[0].alias("P50"), F.col("q")[1].alias("P90")))


def approx_distinct_sellers(asks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct companies selling each good on each exchange."""
    rows = asks.where(F.col("ExchangeCode").isNotNull())
    return (rows.groupBy("MaterialTicker", "ExchangeCode")
            .agg(F.count(F.lit(1)).alias("Rows"),
                 F.approx_count_distinct("CompanyId", rsd).alias("Sellers")))


def approx_distinct_orders_per_day(book_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct resting orders per exchange and UTC day."""
    rows = book_rows.where(F.col("ExchangeCode").isNotNull())
    return (rows.groupBy("ExchangeCode", utc_date("captured_at").alias("Day"))
            .agg(F.count(F.lit(1)).alias("Rows"),
                 F.approx_count_distinct("OrderId", rsd).alias("Orders")))
