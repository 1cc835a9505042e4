"""Exchange quotes, user price overrides and the evaluated price table.

Every cost and revenue figure is priced from ``evaluated_prices``: one
exchange's average, ask and bid taken from the wide price board, with the
user's overrides applied (a BUY override replaces the ask, a SELL override
the bid; the average never changes).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exchange codes in the order the price board lays out its column groups.
EXCHANGES = ("CI1", "CI2", "NC1", "NC2", "AI1", "IC1")

# Price bases a buy or sell side can use, and the evaluated column each reads.
PRICE_BASIS_COLUMNS = {"BID": "BidPrice", "ASK": "AskPrice", "AVERAGE": "AveragePrice"}

OVERRIDE_TYPES = ("BUY", "SELL")


def basis_column(basis: str) -> str:
    """The evaluated price column for a price basis (BID, ASK or AVERAGE)."""
    try:
        return PRICE_BASIS_COLUMNS[basis.upper()]
    except (KeyError, AttributeError):
        raise ValueError(f"price basis must be one of {sorted(PRICE_BASIS_COLUMNS)}, "
                         f"not {basis!r}") from None


def board_column(board: DataFrame, cx: str, field: str) -> Column:
    """The board column ``<cx>_<field>`` as a double."""
    name = f"{cx}_{field}"
    if name not in board.columns:
        raise ValueError(f"price board has no column {name!r} for exchange {cx!r}")
    return F.col(name).cast("double")


def exchange_quotes(board: DataFrame, cx: str = "CI1") -> DataFrame:
    """Project the wide board to one exchange's average, ask and bid.

    One row per board row, nulls kept; amount, availability, market-maker and
    other exchanges' columns are pruned before the scan.
    """
    return board.select(
        F.col("Ticker"),
        F.lit(cx).alias("CX"),
        board_column(board, cx, "Average").alias("AveragePrice"),
        board_column(board, cx, "AskPrice").alias("AskPrice"),
        board_column(board, cx, "BidPrice").alias("BidPrice"),
    )


def _conflict_checked(lo: str, hi: str, side: str) -> Column:
    message = F.concat(F.lit(f"conflicting {side} overrides on "), F.col("CX"),
                       F.lit(" for ticker '"), F.col("Ticker"), F.lit("'"))
    return F.when(F.col(lo) != F.col(hi), F.raise_error(message)).otherwise(F.col(lo))


class ConflictingOverrides(ValueError):
    """Two different prices were given for one ticker, exchange and side."""


def check_override_conflicts(overrides: DataFrame, exchanges=None) -> None:
    """Fail before pricing when overrides contradict each other.

    One small aggregate over the override table; at most one offending
    (ticker, exchange, side) is brought back to report it.
    """
    rows = overrides.where(F.col("OverridePrice").isNotNull())
    if exchanges is not None:
        rows = rows.where(F.col("CX").isin(*exchanges))
    clash = (rows.groupBy("Ticker", "CX", "OverrideType")
             .agg(F.min("OverridePrice").alias("lo"), F.max("OverridePrice").alias("hi"))
             .where(F.col("lo") != F.col("hi"))
             .limit(1).collect())
    if clash:
        c = clash[0]
        raise ConflictingOverrides(
            f"conflicting {c.OverrideType} overrides on {c.CX} for ticker {c.Ticker!r}: {c.lo} and {c.hi}")


def market_prices(board: DataFrame, overrides: DataFrame | None,
                  exchanges: list[str] | tuple[str, ...] = ("CI1",)) -> DataFrame:
    """Evaluated prices of several exchanges at once, keyed by (CX, Ticker).

    Board quotes (unpivoted to one row per exchange) and the exchanges'
    overrides are stacked and reduced by a single aggregation per exchange
    and ticker, so no outer join and only one shuffle is needed.  Columns:
    CX, Ticker, AveragePrice, AskPrice, BidPrice, AskOverridden, BidOverridden.
    Null-price overrides replace nothing; equal repeats collapse; two
    different prices for one ticker, exchange and side stop the job.
    """
    cxs = list(exchanges)
    null = F.lit(None).cast("double")
    quotes = board.select(
        "Ticker",
        F.inline(F.array(*[
            F.struct(F.lit(cx).alias("CX"),
                     board_column(board, cx, "Average").alias("AveragePrice"),
                     board_column(board, cx, "AskPrice").alias("AskPrice"),
                     board_column(board, cx, "BidPrice").alias("BidPrice"),
                     null.alias("buy"), null.alias("sell"))
            for cx in cxs])))
    stacked = quotes
    if overrides is not None:
        price = F.col("OverridePrice").cast("double")
        stacked = stacked.unionByName(
            overrides.where(F.col("CX").isin(*cxs)).select(
                "Ticker", "CX", null.alias("AveragePrice"), null.alias("AskPrice"),
                null.alias("BidPrice"),
                F.when(F.col("OverrideType") == "BUY", price).alias("buy"),
                F.when(F.col("OverrideType") == "SELL", price).alias("sell")))
    reduced = stacked.groupBy("CX", "Ticker").agg(
        F.max("AveragePrice").alias("AveragePrice"), F.max("AskPrice").alias("board_ask"),
        F.max("BidPrice").alias("board_bid"),
        F.min("buy").alias("buy_lo"), F.max("buy").alias("buy_hi"),
        F.min("sell").alias("sell_lo"), F.max("sell").alias("sell_hi"))
    ask_override = _conflict_checked("buy_lo", "buy_hi", "BUY").cast("double")
    bid_override = _conflict_checked("sell_lo", "sell_hi", "SELL").cast("double")
    return reduced.select(
        "CX", "Ticker", "AveragePrice",
        F.coalesce(ask_override, F.col("board_ask")).alias("AskPrice"),
        F.coalesce(bid_override, F.col("board_bid")).alias("BidPrice"),
        F.col("buy_lo").isNotNull().alias("AskOverridden"),
        F.col("sell_lo").isNotNull().alias("BidOverridden"))


def price_overrides(board: DataFrame, overrides: DataFrame | None, cx: str = "CI1") -> DataFrame:
    """Apply overrides to one exchange's quotes and flag the overridden sides.

    Tickers known only from overrides are kept with a null average and a null
    price on the side not overridden.
    """
    return market_prices(board, overrides, [cx]).select(
        "Ticker", "CX", "AveragePrice", "AskPrice", "BidPrice", "AskOverridden", "BidOverridden")


def evaluated_prices(board: DataFrame, overrides: DataFrame | None, cx: str = "CI1") -> DataFrame:
    """The price table of one exchange after overrides.

    Columns: Ticker, CX, AveragePrice, AskPrice, BidPrice; one row per board
    ticker or ticker of an override for ``cx``.
    """
    return price_overrides(board, overrides, cx).drop("AskOverridden", "BidOverridden")


def exchange_codes(exchanges: DataFrame) -> tuple[str, ...]:
    """The codes in the table of exchanges, a handful of rows."""
    return tuple(sorted(row[0] for row in exchanges.select("ExchangeCode").distinct().collect()))


def exchange_currency(board: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Long form of the board: a row per board ticker and exchange.

    Each quote carries its exchange's currency; nothing is converted.  The
    unpivot is one projection over the board (no join fan-out), and the small
    exchange table is broadcast.  An exchange whose column
    group is missing from the board gets null quotes.
    """
    def quote(cx: str, field: str) -> Column:
        name = f"{cx}_{field}"
        return (F.col(name).cast("double") if name in board.columns
                else F.lit(None).cast("double"))

    stacked = board.select(
        "Ticker",
        F.inline(F.array(*[
            F.struct(F.lit(cx).alias("CX"),
                     quote(cx, "Average").alias("AveragePrice"),
                     quote(cx, "AskPrice").alias("AskPrice"),
                     quote(cx, "BidPrice").alias("BidPrice"))
            for cx in exchange_codes(exchanges)])))
    ex = exchanges.select(F.col("ExchangeCode").alias("CX"), "Currency")
    return (stacked.join(F.broadcast(ex), "CX")
            .select("Ticker", "CX", "Currency", "AveragePrice", "AskPrice", "BidPrice"))


def override_validation(overrides: DataFrame, board: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Report every unusable or contradictory override row with a reason.

    One row per distinct override row and failed check: null_price,
    bad_type, unknown_exchange, unknown_ticker and conflict (another row of
    the same ticker, exchange and type has a different non-null price).
    Occurrences counts the exact row in the input.
    """
    keys = ["Ticker", "CX", "OverridePrice", "OverrideType"]
    distinct_rows = overrides.select(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("Occurrences"))
    side_prices = (overrides.where(F.col("OverridePrice").isNotNull())
                   .groupBy("Ticker", "CX", "OverrideType")
                   .agg(F.min("OverridePrice").alias("lo"), F.max("OverridePrice").alias("hi")))
    conflicted = side_prices.where(F.col("lo") != F.col("hi")).select(
        "Ticker", "CX", "OverrideType", F.lit(True).alias("has_conflict"))
    known_cx = exchanges.select(F.col("ExchangeCode").alias("CX"), F.lit(True).alias("cx_known")).distinct()
    known_ticker = board.select("Ticker", F.lit(True).alias("ticker_known")).distinct()
    # Null-safe joins: a null key never matches a catalog value.
    rows = (distinct_rows
            .join(F.broadcast(known_cx), "CX", "left")
            .join(known_ticker, "Ticker", "left")
            .join(conflicted, ["Ticker", "CX", "OverrideType"], "left"))
    price = F.col("OverridePrice")
    reasons = F.array(
        F.when(price.isNull() | ~(price > 0), F.lit("null_price")),
        F.when(~F.coalesce(F.col("OverrideType").isin(*OVERRIDE_TYPES), F.lit(False)), F.lit("bad_type")),
        F.when(F.col("cx_known").isNull(), F.lit("unknown_exchange")),
        F.when(F.col("ticker_known").isNull(), F.lit("unknown_ticker")),
        F.when(F.col("has_conflict") & price.isNotNull(), F.lit("conflict")),
    )
    return (rows
            .select(*keys, "Occurrences",
                    F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("Reason"))
            .select(*keys, "Reason", "Occurrences"))


def stack_frames(frames: list[DataFrame]) -> DataFrame:
    """Union frames with the same columns by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
