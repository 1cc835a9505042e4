"""Order-book jobs over a data folder: capture, history upkeep and statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketforge.operators import books as bk
from marketforge.session import job_dir, unique_table_name
from marketforge.sources import history as hs
from marketforge.sources.stored import write_and_read
from marketforge.sources.tables import Tables

DEFAULT_CLOCK = "2024-03-15 00:00:00"


def _deduped(spark: SparkSession, data_dir: str, *dealt_by: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bk.dedup(bk.both_sides(t.asks, t.bids), *dealt_by)


def book_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed ask and bid row stamped with its label and capture time."""
    t = Tables(spark, data_dir)
    return bk.stamp(bk.both_sides(t.asks, t.bids))


def book_snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots with repeated deliveries and repeated rows counted once."""
    return _deduped(spark, data_dir)


def book_snapshot_validation(spark: SparkSession, data_dir: str, passing_path: str | None = None,
                             quarantine_path: str | None = None) -> DataFrame:
    """Check landed book rows; write passing rows and the quarantine; return the quarantine."""
    t = Tables(spark, data_dir)
    passing, quarantine = bk.validation(bk.both_sides(t.asks, t.bids), t.materials, t.exchanges)
    write_and_read(spark, passing, passing_path, "book_rows_passing")
    return write_and_read(spark, quarantine, quarantine_path, "book_rows_quarantine")


def latest_book_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders of each book's most recent capture."""
    return bk.latest_book_snapshot(_deduped(spark, data_dir))


def top_of_book_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best prices, spread, depth and imbalance of every book at every capture."""
    return bk.top_of_book(_deduped(spark, data_dir, *bk.CAPTURE_KEY))


def daily_book_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily captures, mean spread, extreme best prices and mean imbalance per book."""
    return bk.daily_book_summary(top_of_book_history(spark, data_dir))


def seller_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's share of the value offered for sale per exchange."""
    return bk.seller_market_share(_deduped(spark, data_dir))


def book_inferred_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and value traded per good, exchange and day, inferred from falling counts."""
    return bk.inferred_fills(bk.inferred_fill_pairs(_deduped(spark, data_dir, *bk.ORDER_KEY)))


def cross_exchange_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures where a good could be bought on one exchange and sold higher on another."""
    t = Tables(spark, data_dir)
    return bk.cross_exchange_arbitrage(_deduped(spark, data_dir), t.exchanges)


def approx_book_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile ask per good and exchange."""
    return bk.approx_book_price_quantiles(_deduped(spark, data_dir, *bk.ORDER_KEY))


def approx_distinct_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct selling companies per good and exchange."""
    return bk.approx_distinct_sellers(Tables(spark, data_dir).asks)


def approx_distinct_orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct resting orders per exchange and day, both sides."""
    t = Tables(spark, data_dir)
    rows = t.asks.select("OrderId", "ExchangeCode", "captured_at").unionByName(
        t.bids.select("OrderId", "ExchangeCode", "captured_at"))
    return bk.approx_distinct_orders_per_day(rows)


# Histories ------------------------------------------------------------------

def history_tables(spark: SparkSession, name: str) -> tuple[str, str]:
    """Create a database below the shared folder and two empty book histories in it."""
    database = unique_table_name(f"mf_{name}")
    hs.create_database(spark, database, job_dir(spark, name) + "/db")
    asks_table, bids_table = f"{database}.ask_history", f"{database}.bid_history"
    hs.create_book_history(spark, asks_table)
    hs.create_book_history(spark, bids_table)
    return asks_table, bids_table


def read_histories(spark: SparkSession, asks_table: str, bids_table: str) -> DataFrame:
    """Both histories as one set of rows."""
    return hs.read_book_history(spark, asks_table).unionByName(hs.read_book_history(spark, bids_table))


def capture_books(spark: SparkSession, asks: DataFrame, bids: DataFrame, asks_table: str,
                  bids_table: str, as_of: str | dt.datetime, batch_id: int | None = None) -> None:
    """Stamp landed asks and bids, append them to the histories and apply retention.

    Every run is a batch of its own; pass the ``batch_id`` of a failed run to replace what it wrote.
    """
    batch_id = hs.new_batch_id() if batch_id is None else batch_id
    for side, landed, table in (("ask", asks, asks_table), ("bid", bids, bids_table)):
        stamped = bk.stamp(bk.with_side(landed, side))
        hs.append_book_history(spark, hs.unexpired(stamped, as_of), table, batch_id)
        hs.apply_book_retention(spark, table, as_of)


def book_capture(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_CLOCK,
                 asks_table: str | None = None, bids_table: str | None = None) -> DataFrame:
    """The whole capture job from empty histories; returns both histories afterwards."""
    if asks_table is None or bids_table is None:
        asks_table, bids_table = history_tables(spark, "book_capture")
    else:
        hs.create_book_history(spark, asks_table)
        hs.create_book_history(spark, bids_table)
    t = Tables(spark, data_dir)
    capture_books(spark, t.asks, t.bids, asks_table, bids_table, as_of)
    return read_histories(spark, asks_table, bids_table)


def append_to_histories(spark: SparkSession, stamped: DataFrame, asks_table: str,
                        bids_table: str, batch_id: int) -> DataFrame:
    """Append a stamped batch (both sides) to the histories and return them read back."""
    hs.append_book_history(spark, stamped.where(F.col("Side") == "ask"), asks_table, batch_id)
    hs.append_book_history(spark, stamped.where(F.col("Side") == "bid"), bids_table, batch_id)
    return read_histories(spark, asks_table, bids_table)


def retain_histories(spark: SparkSession, asks_table: str, bids_table: str,
                     as_of: str = DEFAULT_CLOCK) -> DataFrame:
    """Apply seven-day retention to both histories and return what remains."""
    hs.apply_book_retention(spark, asks_table, as_of)
    hs.apply_book_retention(spark, bids_table, as_of)
    return read_histories(spark, asks_table, bids_table)
