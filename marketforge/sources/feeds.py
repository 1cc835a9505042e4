"""Readers for landed CSV feeds.

Feeds carry a header row.  Known columns are typed by *name* after the read
(never by position), so a feed whose columns arrive reordered, or with
columns added, is still read correctly.  Text columns are kept exactly:
no trimming, quoting per RFC 4180, multi-line quoted fields allowed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketforge.operators.pricing import EXCHANGES
from marketforge.sources.csv_text import FILE, infer_types, read_records, text_lines

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

# Numeric columns of the catalog feeds, typed by name.
CATALOG_INTEGER_COLUMNS = {
    "buildings": ("Area",),
    "building_costs": ("Amount",),
    "recipes": ("Duration",),
    "workforces": ("Capacity",),
}

# Declared types of the candle feed columns.
CANDLE_FEED_TYPES = {
    "Interval": "string", "TimeEpochMs": "bigint", "Open": "double", "Close": "double",
    "High": "double", "Low": "double", "Volume": "double", "Traded": "bigint",
    "fetched_at": "timestamp",
}

BOARD_FIELDS = (("Average", "double"), ("AskAmt", "bigint"), ("AskPrice", "double"),
                ("AskAvail", "bigint"), ("BidAmt", "bigint"), ("BidPrice", "double"),
                ("BidAvail", "bigint"))


def read_csv_feed(spark: SparkSession, path: str) -> DataFrame:
    """A CSV feed with a header row and inferred column types; empty fields are null."""
    return infer_types(read_text_feed(spark, path))


def read_text_feed(spark: SparkSession, path: str) -> DataFrame:
    """A CSV feed with every column read as text; large files are read by many tasks."""
    return read_records(text_lines(spark, path)).drop(FILE)


def _typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) if c in types else F.col(f"`{c}`")
                       for c in df.columns])


def read_catalog_feed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One building catalog feed with its numeric columns typed as BIGINT by name."""
    df = read_text_feed(spark, path)
    return _typed(df, {c: "bigint" for c in CATALOG_INTEGER_COLUMNS[table]})


def read_building_catalog(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Load buildings, construction costs, recipes and workforces feeds."""
    return {table: read_catalog_feed(spark, paths[table], table) for table in CATALOG_INTEGER_COLUMNS}


def board_types(columns: list[str]) -> dict[str, str]:
    """Column types of a price board header, decided by column name."""
    types = {}
    for c in columns:
        if c in ("MMBuy", "MMSell") or c.endswith(("_Average", "_AskPrice", "_BidPrice")):
            types[c] = "double"
        elif c.endswith(("Amt", "Avail")):
            types[c] = "bigint"
    return types


def board_column_order(columns: list[str]) -> list[str]:
    """Canonical board order: Ticker, market-maker prices, then each exchange's group."""
    canonical = ["Ticker", "MMBuy", "MMSell"] + [f"{cx}_{f}" for cx in EXCHANGES for f, _ in BOARD_FIELDS]
    present = [c for c in canonical if c in columns]
    return present + [c for c in columns if c not in present]


def read_price_board(spark: SparkSession, path: str) -> DataFrame:
    """The all-exchange price board feed, bound by header names and typed by name.

    Exchange columns may be spelt ``CI1-AskPrice`` or ``CI1_AskPrice``; the result
    has underscores.  A file whose header lacks ``Ticker`` is rejected.
    """
    df = read_text_feed(spark, path)
    if "Ticker" not in df.columns:
        raise ValueError(f"price board feed {path!r} has no Ticker column in its header")
    fields = "|".join(field for field, _ in BOARD_FIELDS)
    df = df.toDF(*[re.sub(rf"-({fields})$", r"_\1", name) for name in df.columns])
    typed = _typed(df, board_types(df.columns))
    return typed.select(*[F.col(f"`{c}`") for c in board_column_order(df.columns)])


def _file_name_parts(name: Column) -> tuple[Column, Column]:
    ticker = F.substring_index(name, ".", 1)
    rest = F.expr("substring(_metadata.file_name, length(substring_index(_metadata.file_name, '.', 1)) + 2)")
    cx = F.regexp_replace(rest, r"\.csv$", "")
    return ticker, cx


def read_candle_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """All landed per-instrument candle files ``<Ticker>.<CX>.csv`` in one scan.

    Ticker and CX come from each file's name via the hidden ``_metadata``
    column, so no per-file loop runs on the driver.
    """
    df = spark.read.options(**CSV_OPTIONS).option("pathGlobFilter", "*.csv").csv(folder)
    ticker, cx = _file_name_parts(F.col("_metadata.file_name"))
    typed = [F.col(c).cast(t).alias(c) for c, t in CANDLE_FEED_TYPES.items()]
    return df.select(ticker.alias("Ticker"), cx.alias("CX"), *typed)
