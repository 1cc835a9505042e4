"""Continuous capture of landed CSV feeds: order books and price boards.

A file stream's checkpoint is the ledger of what has been loaded: running a job
again takes only files that are new.  Times and sides stand in the file names,
written as ``20240301T180000.123456Z``.  Files are bound by their headers, so the
order of columns and further columns don't matter.  A file whose header lacks a
required column is not loaded; its name goes to the table of rejected files.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketforge.functions.columns import utc_ntz
from marketforge.sources import history as hs
from marketforge.sources.csv_text import FILE, Layout, placed, read_layout, read_records
from marketforge.streaming.books import capture_batch_handler

TIME_IN_NAME = r"([0-9]{8}T[0-9]{6}\.[0-9]{6}Z)"
BOARD_COLUMNS = ("Ticker", "CX", "captured_at", "AveragePrice", "AskPrice", "BidPrice")
BOARD_QUOTES = {"Average": "AveragePrice", "AskPrice": "AskPrice", "BidPrice": "BidPrice"}
BOOK_TEXTS = ("OrderId", "MaterialTicker", "ExchangeCode", "CompanyId", "CompanyName", "CompanyCode")


def time_in_name(place: int = 1) -> Column:
    """The ``place``-th time in a record's file name."""
    name = F.substring_index(FILE, "/", -1)
    text = F.regexp_extract(name, rf"{TIME_IN_NAME}.*?" * (place - 1) + TIME_IN_NAME, place)
    return F.to_timestamp(text, "yyyyMMdd'T'HHmmss.SSSSSSX")


def accepted(lines: DataFrame, required: tuple[str, ...], rejected_path: str, batch_id: int) -> tuple[DataFrame, Layout]:
    """Lines of the files that have all required columns; the others' names are stored."""
    layout = read_layout(lines)
    bad = sorted(file for file, names in layout.names.items() if not set(required) <= set(names))
    if bad:
        spark = lines.sparkSession
        rows = [(file, ", ".join(sorted(set(required) - set(layout.names[file])))) for file in bad]
        spark.createDataFrame(rows, "file string, missing string").write.mode("overwrite").parquet(f"{rejected_path}/batch={batch_id}")
        lines = lines.where(~F.col("file").isin(bad))
        layout = Layout({file: names for file, names in layout.names.items() if file not in bad},
                        frozenset((file, start) for file, start in layout.opened if file not in bad))
    return lines, layout


def read_rejected(spark: SparkSession, rejected_path: str) -> DataFrame:
    """``file, missing`` of the files that were not loaded."""
    return spark.read.parquet(rejected_path).select("file", "missing")


def _start(spark: SparkSession, folder: str, pattern: str, checkpoint: str,
           handle: Callable[[DataFrame, int], None]) -> StreamingQuery:
    lines = spark.readStream.option("lineSep", "\n").option("pathGlobFilter", pattern).text(folder)
    return (placed(lines).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# Order books ----------------------------------------------------------------------

def start_book_feed_capture(spark: SparkSession, folder: str, asks_table: str, bids_table: str, checkpoint_dir: str,
                            clock: str | dt.datetime) -> list[StreamingQuery]:
    """Add the new files ``asks_<captured>_<landed>.csv`` and ``bids_...`` of a folder to the book histories.

    Each file is one snapshot.  Every row is kept, repeats included; rows older than
    the histories' retention at ``clock`` go.
    """
    hs.create_book_history(spark, asks_table)
    hs.create_book_history(spark, bids_table)

    def handler(side: str, table: str) -> Callable[[DataFrame, int], None]:
        capture = capture_batch_handler(spark, side, table, clock)

        def handle(lines: DataFrame, batch_id: int) -> None:
            lines, layout = accepted(lines, ("MaterialTicker", "ExchangeCode"), f"{checkpoint_dir}/rejected_{side}", batch_id)
            records = read_records(lines, layout, [*BOOK_TEXTS, "ItemCount", "ItemCost"])
            # Text that is empty and text that is missing look the same in these feeds.
            capture(records.select(*[F.nullif(name, F.lit("")).alias(name) for name in BOOK_TEXTS],
                                   F.col("ItemCount").cast("bigint"), F.col("ItemCost").cast("double"),
                                   time_in_name(1).alias("captured_at"), time_in_name(2).alias("landed_at")), batch_id)
        return handle

    return [_start(spark, folder, f"{side}s_*.csv", f"{checkpoint_dir}/{side}", handler(side, table))
            for side, table in (("ask", asks_table), ("bid", bids_table))]


# Price boards ---------------------------------------------------------------------

def board_quotes(records: DataFrame) -> DataFrame:
    """Wide board records as one row per good, exchange and capture that has a quote.

    The exchanges are those that the header names.
    """
    found: dict[str, dict[str, str]] = {}
    for name in records.columns:
        if match := re.fullmatch(rf"(.+)[-_]({'|'.join(BOARD_QUOTES)})", name):
            found.setdefault(match[1], {})[BOARD_QUOTES[match[2]]] = name
    if not found:
        return records.sparkSession.createDataFrame([], "Ticker string, CX string, captured_at timestamp, "
                                                        "AveragePrice double, AskPrice double, BidPrice double")
    rows = [F.struct(F.lit(cx).alias("CX"), *[
        (F.col(f"`{columns[quote]}`") if quote in columns else F.lit(None)).cast("double").alias(quote)
        for quote in BOARD_QUOTES.values()]) for cx, columns in found.items()]
    return (records.select("Ticker", time_in_name().alias("captured_at"), F.inline(F.array(*rows)))
            .where(F.coalesce(*BOARD_QUOTES.values()).isNotNull()).select(*BOARD_COLUMNS))


def start_board_capture(spark: SparkSession, folder: str, history_path: str, checkpoint_dir: str) -> StreamingQuery:
    """Add the new board files ``<captured>.csv`` of a folder to the stored board history.

    Every capture is a partition of its own, so a board that is loaded again, also
    from another folder or without the old checkpoint, replaces itself.
    """
    def handle(lines: DataFrame, batch_id: int) -> None:
        lines, layout = accepted(lines, ("Ticker",), f"{checkpoint_dir}/rejected", batch_id)
        if layout.names:
            (board_quotes(read_records(lines, layout))
             .withColumn("capture", F.date_format(utc_ntz("captured_at"), "yyyyMMdd'T'HHmmss.SSSSSS"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("capture").parquet(history_path))

    return _start(spark, folder, "*.csv", f"{checkpoint_dir}/boards", handle)


def read_board_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Every stored quote of every captured board."""
    return spark.read.parquet(history_path).select(*BOARD_COLUMNS)
