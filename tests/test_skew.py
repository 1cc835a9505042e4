"""Hot keys: one good holding a third of the book, one row copied thousands of times.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import duckdb
import pytest

from marketforge.plans import books
from marketforge.plans.sql_equivalents import ALL_QUERIES
from tests.compare import diff_rows, spark_rows, sql_rows

SCHEMA = ("OrderId string, MaterialTicker string, ExchangeCode string, CompanyId string, CompanyName string, "
          "CompanyCode string, ItemCount bigint, ItemCost double, captured_at timestamp, landed_at timestamp")


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(5)
    utc = dt.timezone.utc
    start = dt.datetime(2024, 3, 1, tzinfo=utc)
    rows = {"asks": [], "bids": []}
    for side in rows:
        for i in range(3000):
            hot = i % 3 == 0
            ticker = "WTR" if hot else f"G{rng.randrange(40)}"
            order = f"{side}-{rng.randrange(600)}"
            hour = rng.randrange(72)
            captured = start + dt.timedelta(hours=hour, seconds=2)
            count = None if order.endswith("7") else rng.randrange(1, 50)
            rows[side].append((order, ticker, rng.choice(["CI1", "CI2", "NC1", None]), "co", "Co", None,
                               count, round(rng.uniform(5, 15), 2), captured,
                               captured + dt.timedelta(minutes=rng.randrange(1, 3000))))
        # One row delivered 4000 times: a single group of copies larger than the rest.
        copy = ("hot-order", "WTR", "CI1", "mm", "Market Maker", None, 10, 9.5,
                start + dt.timedelta(hours=5, seconds=2), start + dt.timedelta(hours=5, seconds=40))
        rows[side].extend([copy] * 4000)
    folder = tempfile.mkdtemp(prefix="marketforge-skew-")
    for side, data in rows.items():
        spark.createDataFrame(data, SCHEMA).repartition(8).write.parquet(f"{folder}/{side}.parquet")
    spark.createDataFrame([("CI1", "CIS", "a"), ("CI2", "CIS", "b"), ("NC1", "NCC", "c")],
                          "ExchangeCode string, Currency string, Name string") \
        .write.parquet(f"{folder}/exchanges.parquet")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("asks", "bids", "exchanges"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    return folder, con


@pytest.mark.parametrize("name", ["book_snapshot_dedup", "top_of_book_history", "book_inferred_fills",
                                  "seller_market_share", "latest_book_snapshot", "cross_exchange_arbitrage",
                                  "daily_book_summary"])
def test_hot_keys_give_exact_results(spark, skewed, name):
    folder, con = skewed
    job = getattr(books, name)
    assert diff_rows(spark_rows(job(spark, folder)), sql_rows(con, ALL_QUERIES[name])) is None
