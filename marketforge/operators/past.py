"""Past prices: override versions, each day's price table, and boards compared with books."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketforge.functions.columns import MILLIS_PER_DAY, utc_date
from marketforge.operators.candles import DAY_INTERVAL, typed_raw_candles
from marketforge.operators.pricing import OVERRIDE_TYPES
from marketforge.operators.screen import TIE_BREAKERS

OVERRIDE_KEY = ["Ticker", "CX", "OverrideType"]


def settled_edits(edits: DataFrame) -> DataFrame:
    """The edit that counts of those made to one override at the same time: the last to arrive."""
    return (edits.groupBy(*OVERRIDE_KEY, "entered_at")
            .agg(F.max(F.struct("EditId", "OverridePrice")).alias("last"))
            .select(*OVERRIDE_KEY, "entered_at", "last.EditId", "last.OverridePrice"))


def override_versions(edits: DataFrame) -> DataFrame:
    """One row per stretch of time in which an override had one price.

    A null price withdraws an override; withdrawn stretches give no rows.  The
    windows hold the edits of a single override.
    """
    by_time = Window.partitionBy(*OVERRIDE_KEY).orderBy("entered_at")
    changes = (settled_edits(edits)
               .withColumn("before", F.lag("OverridePrice").over(by_time))
               .where(~F.col("OverridePrice").eqNullSafe(F.col("before"))))
    return (changes.withColumn("ValidTo", F.lead("entered_at").over(by_time))
            .where(F.col("OverridePrice").isNotNull())
            .select(*OVERRIDE_KEY, "OverridePrice", F.col("entered_at").alias("ValidFrom"), "ValidTo"))


def daily_prices(boards: DataFrame, versions: DataFrame, cx: str = "CI1") -> DataFrame:
    """``Day, Ticker, AveragePrice, AskPrice, BidPrice`` of one exchange for each day with a board.

    Quotes come from the day's last board, overrides are those valid as the day
    ends.  Days without a board get no prices.
    """
    none = F.lit(None).cast("double")
    quotes = (boards.where(F.col("CX") == cx)
              .groupBy(utc_date("captured_at").alias("Day"), "Ticker")
              .agg(F.max(F.struct("captured_at", "AveragePrice", "AskPrice", "BidPrice")).alias("q"))
              .select("Day", "Ticker", "q.AveragePrice", "q.AskPrice", "q.BidPrice",
                      none.alias("buy"), none.alias("sell")))
    days = boards.where(F.col("CX") == cx).select(utc_date("captured_at").alias("Day")).distinct()
    newest: dt.date | None = days.agg(F.max("Day")).first()[0]
    start, end = utc_date("ValidFrom"), F.coalesce(F.date_sub(utc_date("ValidTo"), 1), F.lit(newest).cast("date"))
    valid = (versions.where((F.col("CX") == cx) & F.col("OverrideType").isin(*OVERRIDE_TYPES) & (start <= end))
             .select(F.explode(F.sequence(start, end)).alias("Day"), "Ticker", none.alias("AveragePrice"),
                     none.alias("AskPrice"), none.alias("BidPrice"),
                     F.when(F.col("OverrideType") == "BUY", F.col("OverridePrice")).alias("buy"),
                     F.when(F.col("OverrideType") == "SELL", F.col("OverridePrice")).alias("sell"))
             .join(days, "Day", "left_semi"))
    return (quotes.unionByName(valid).groupBy("Day", "Ticker")
            .agg(F.max("AveragePrice").alias("AveragePrice"),
                 F.coalesce(F.max("buy"), F.max("AskPrice")).alias("AskPrice"),
                 F.coalesce(F.max("sell"), F.max("BidPrice")).alias("BidPrice")))


def board_book_gap(boards: DataFrame, asks: DataFrame, bids: DataFrame) -> DataFrame:
    """Each board quote beside the best orders of the newest book captured by then.

    Book times are matched on the distinct times of each exchange, a few per
    hour, so only best prices are joined with the boards.
    """
    def best(book: DataFrame, least: bool, name: str) -> DataFrame:
        return (book.where(F.col("ExchangeCode").isNotNull())
                .groupBy(F.col("MaterialTicker").alias("Ticker"), F.col("ExchangeCode").alias("CX"),
                         F.col("captured_at").alias("BookTime"))
                .agg((F.min if least else F.max)("ItemCost").alias(name)))

    captures = (asks.select("ExchangeCode", "captured_at").distinct()
                .unionByName(bids.select("ExchangeCode", "captured_at").distinct()).distinct()
                .where(F.col("ExchangeCode").isNotNull())
                .select(F.col("ExchangeCode").alias("CX"), "captured_at", F.col("captured_at").alias("book")))
    times = boards.select("CX", "captured_at").distinct().withColumn("book", F.lit(None).cast("timestamp"))
    # The default frame includes rows of equal time, so a book captured with the board counts.
    so_far = Window.partitionBy("CX").orderBy("captured_at")
    matched = (captures.unionByName(times).withColumn("BookTime", F.max("book").over(so_far))
               .where("book is null").select("CX", "captured_at", "BookTime"))
    key = ["Ticker", "CX", "BookTime"]
    return (boards.join(matched, ["CX", "captured_at"])
            .join(best(asks, True, "BestAsk"), key, "left").join(best(bids, False, "BestBid"), key, "left")
            .select("Ticker", "CX", "captured_at", "AskPrice", "BidPrice", "BookTime", "BestAsk", "BestBid",
                    (F.try_divide("AskPrice", "BestAsk") - 1).alias("AskGap"),
                    (F.try_divide("BidPrice", "BestBid") - 1).alias("BidGap")))


def volumes_as_known(raw: DataFrame, days: DataFrame, cx: str = "CI1") -> DataFrame:
    """``Day, Ticker, Volume``: latest seven-day mean volume from the candles fetched until the end of each day.

    A good's figure changes only on days with a fetch, so it is worked out for
    those and holds until the next.  Each candle meets only the fetch days whose
    seven-day window it lies in.
    """
    fetched = (typed_raw_candles(raw).where((F.col("CX") == cx) & (F.col("Interval") == DAY_INTERVAL))
               .select("Ticker", "TimeEpochMs", utc_date("fetched_at").alias("Fetched"),
                       F.struct("fetched_at", "Volume", "Close").alias("version")))
    so_far = Window.partitionBy("Ticker").orderBy("Fetched")
    states = (fetched.groupBy("Ticker", "Fetched").agg(F.max("TimeEpochMs").alias("newest"))
              .select("Ticker", F.col("Fetched").alias("Known"), F.max("newest").over(so_far).alias("newest"),
                      F.lead("Fetched").over(so_far).alias("next")))

    def day_of(millis: str) -> Column:
        return F.floor(F.col(millis) / MILLIS_PER_DAY)

    span = states.withColumn("slot", F.explode(F.sequence(day_of("newest") - 7, day_of("newest"))))
    inside = ((F.col("Fetched") <= F.col("Known")) & (F.col("TimeEpochMs") <= F.col("newest"))
              & (F.col("TimeEpochMs") > F.col("newest") - 7 * MILLIS_PER_DAY))
    means = (span.join(fetched.withColumn("slot", day_of("TimeEpochMs")), ["Ticker", "slot"]).where(inside)
             .groupBy("Ticker", "Known", "next", "TimeEpochMs").agg(F.max("version").alias("version"))
             .groupBy("Ticker", "Known", "next").agg(F.avg(F.col("version.Volume").cast("bigint")).alias("Volume")))
    last: dt.date | None = days.agg(F.max("Day")).first()[0]
    until = F.coalesce(F.date_sub("next", 1), F.greatest("Known", F.lit(last).cast("date")))
    return (means.select(F.explode(F.sequence("Known", until)).alias("Day"), "Ticker", "Volume")
            .join(days, "Day", "left_semi"))


def ranked_by_day(screened: DataFrame, k: int) -> DataFrame:
    """The ``k`` most profitable rows of each day with their rank; null profits last, ties broken by key."""
    best = Window.partitionBy("Day").orderBy(F.col("ProfitPerDay").desc_nulls_last(), *TIE_BREAKERS)
    return screened.withColumn("Rank", F.row_number().over(best).cast("bigint")).where(F.col("Rank") <= k)
