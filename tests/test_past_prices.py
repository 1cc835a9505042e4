"""Override versions, past profitability, quote gaps and candle retention."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketforge.operators import candles as cn
from marketforge.operators import past
from marketforge.plans import past as plans
from marketforge.session import job_dir, unique_table_name
from marketforge.sources import history as hs
from marketforge.sources.tables import Tables
from tests.compare import diff_rows, duckdb_over, spark_rows, sql_rows

EDITS = "EditId long, Ticker string, CX string, OverrideType string, OverridePrice double, entered_at timestamp"

BOARD_BOOK_GAP = """
WITH books AS (
  SELECT ExchangeCode AS CX, captured_at FROM asks UNION SELECT ExchangeCode, captured_at FROM bids
), timed AS (
  SELECT h.*, (SELECT max(k.captured_at) FROM books k WHERE k.CX = h.CX AND k.captured_at <= h.captured_at) AS BookTime
  FROM board_history h
), a AS (SELECT MaterialTicker t, ExchangeCode x, captured_at c, min(ItemCost) p FROM asks GROUP BY ALL),
b AS (SELECT MaterialTicker t, ExchangeCode x, captured_at c, max(ItemCost) p FROM bids GROUP BY ALL)
SELECT Ticker, CX, captured_at, AskPrice, BidPrice, BookTime, a.p AS BestAsk, b.p AS BestBid,
  AskPrice / nullif(a.p, 0) - 1 AS AskGap, BidPrice / nullif(b.p, 0) - 1 AS BidGap
FROM timed LEFT JOIN a ON a.t = Ticker AND a.x = CX AND a.c = BookTime
LEFT JOIN b ON b.t = Ticker AND b.x = CX AND b.c = BookTime
"""


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour)


def test_late_edits_split_versions(spark):
    # Edits made up for the test: a price entered twice, a late change between, a withdrawal.
    rows = [(1, "H", "CI1", "BUY", 5.0, at(1)), (2, "H", "CI1", "BUY", 5.0, at(3)), (3, "H", "CI1", "BUY", None, at(5)),
            (4, "H", "CI1", "BUY", 7.0, at(2)), (5, "H", "CI1", "BUY", 8.0, at(2)), (6, "O", "CI1", "SELL", None, at(1))]
    path = job_dir(spark, "override_test")
    logged: set[str] = set()
    for batch in (rows[:3], rows[3:], rows[1:4]):
        stored = hs.merge_override_edits(spark, spark.createDataFrame(batch, EDITS), path)
        files = set(spark.read.parquet(f"{path}/edits").inputFiles())
        assert logged <= files  # earlier edits stay where they are
        logged = files
    got = sorted((r.OverridePrice, r.ValidFrom, r.ValidTo) for r in stored.collect())
    assert got == [(5.0, at(1), at(2)), (5.0, at(3), at(5)), (8.0, at(2), at(3))]


def test_prices_of_a_day_use_its_last_board_and_standing_overrides(spark):
    boards = spark.createDataFrame(
        [("H", "CI1", at(1, 9), 1.0, 2.0, 1.0), ("H", "CI1", at(1, 20), 1.5, None, 1.2), ("H", "CI1", at(3), 1.0, 3.0, 1.0)],
        "Ticker string, CX string, captured_at timestamp, AveragePrice double, AskPrice double, BidPrice double")
    edits = spark.createDataFrame(
        [(1, "H", "CI1", "BUY", 9.0, at(1, 23)), (2, "H", "CI1", "BUY", None, at(3, 1)), (3, "X", "CI1", "SELL", 4.0, at(2))], EDITS)
    got = {(r.Day.day, r.Ticker): (r.AveragePrice, r.AskPrice, r.BidPrice)
           for r in past.daily_prices(boards, past.override_versions(edits)).collect()}
    assert got == {(1, "H"): (1.5, 9.0, 1.2), (3, "H"): (1.0, 3.0, 1.0), (3, "X"): (None, None, 4.0)}


def test_board_book_gap_matches_sql(spark, odd):
    assert diff_rows(spark_rows(plans.board_book_gap(spark, odd)), sql_rows(duckdb_over(odd), BOARD_BOOK_GAP)) is None


def test_profitability_history_has_each_board_day(spark, odd):
    rows = plans.profitability_history(spark, odd)
    days = Tables(spark, odd).board_history.where("CX = 'CI1'").select(F.to_date("captured_at")).distinct().count()
    assert rows.select("Day").distinct().count() == days
    assert rows.groupBy("Day", "Building", "Recipe", "Duration", "OutputMaterial").count().where("count > 1").isEmpty()


def test_candle_retention_drops_only_expired_days(spark, odd):
    database = unique_table_name("candle_test")
    hs.create_database(spark, database, job_dir(spark, "candle_test"))
    candles = cn.daily_candles(Tables(spark, odd).candles_raw)
    hs.store_candle_days(spark, candles, f"{database}.candles")
    with pytest.raises(ValueError):
        hs.apply_candle_retention(spark, f"{database}.candles", days=0)
    for _ in range(2):
        left = hs.apply_candle_retention(spark, f"{database}.candles", "2024-03-15", 30)
        assert diff_rows(spark_rows(left), spark_rows(candles.where("ts >= '2024-02-14'"))) is None
