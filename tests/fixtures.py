"""A small hand-worked market, landed as Parquet tables in a fresh folder.

All rows below are made up for the tests; the expected figures in the tests
follow from the formulas by hand.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

# The five worker tiers' daily provisions per 100 workers.
BASKETS = [
    ("PIONEER", "COF", 0.5), ("PIONEER", "DW", 4.0), ("PIONEER", "RAT", 4.0), ("PIONEER", "OVE", 0.5),
    ("PIONEER", "PWO", 0.2),
    ("SETTLER", "KOM", 1.0), ("SETTLER", "DW", 5.0), ("SETTLER", "RAT", 6.0), ("SETTLER", "EXO", 0.5),
    ("SETTLER", "REP", 0.2), ("SETTLER", "PT", 0.5),
    ("TECHNICIAN", "ALE", 1.0), ("TECHNICIAN", "DW", 7.5), ("TECHNICIAN", "RAT", 7.0),
    ("TECHNICIAN", "MED", 0.5), ("TECHNICIAN", "SC", 0.1), ("TECHNICIAN", "HMS", 0.5),
    ("TECHNICIAN", "SCN", 0.1),
    ("ENGINEER", "DW", 10.0), ("ENGINEER", "MED", 0.5), ("ENGINEER", "GIN", 1.0), ("ENGINEER", "FIM", 7.0),
    ("ENGINEER", "VG", 0.2), ("ENGINEER", "HSS", 0.2), ("ENGINEER", "PDA", 0.1),
    ("SCIENTIST", "DW", 10.0), ("SCIENTIST", "MED", 0.5), ("SCIENTIST", "WIN", 1.0), ("SCIENTIST", "MEA", 7.0),
    ("SCIENTIST", "NST", 0.1), ("SCIENTIST", "LC", 0.2), ("SCIENTIST", "WS", 0.05),
]

BOARD = [  # Ticker, CI1 average, ask, bid
    ("COF", 750.0, 800.0, 700.0), ("DW", 75.0, 80.0, 70.0), ("RAT", 110.0, 120.0, 100.0),
    ("OVE", 130.0, 140.0, 120.0), ("PWO", 380.0, 400.0, 360.0), ("AMM", 45.0, 50.0, 40.0),
    ("H", 18.0, 20.0, 16.0), ("SF", 11.0, 12.0, 10.0), ("O", 55.0, 60.0, 50.0), ("AR", 25.0, None, None),
]

BUILDINGS = [("REF", "refinery", 25, "REFINING"), ("FAB", "factory", 12, "MANUFACTURING"),
             ("SPF", "excluded plant", 30, "MANUFACTURING"), ("HUT", "unstaffed hut", 5, None)]

WORKFORCES = [("REF-PIONEER", "REF", "PIONEER", 60), ("REF-SETTLER", "REF", "SETTLER", 20),
              ("FAB-PIONEER", "FAB", "PIONEER", 100), ("SPF-PIONEER", "SPF", "PIONEER", 10)]

RECIPES = [
    ("REF:1xAMM-2xH=>100xSF", "REF", 43200), ("FAB:2xDW=>40xH-20xO", "FAB", 21600),
    ("FAB:3xAR-1xZZZ=>10xO", "FAB", 86400), ("FAB:=>5xO", "FAB", 86400), ("HUT:1xH=>1xO", "HUT", 86400),
    ("SPF:1xH=>50xO", "SPF", 86400),
    # A repeated row counts once.
    ("REF:1xAMM-2xH=>100xSF", "REF", 43200),
]

CANDLES = [  # Ticker, CX, Interval, TimeEpochMs, Open, Close, Volume, Traded
    ("O", "CI1", "DAY_ONE", 1704067200000, 55.0, 56.0, 700000.9, 100),
    ("O", "CI1", "DAY_ONE", 1704153600000, 56.0, 57.0, 800000.9, 100),
    ("O", "CI1", "OTHER", 1704157200000, 56.0, 57.0, 5.0, 1),
    ("O", "CI1", "DAY_ONE", 1704672000000, 57.0, 58.0, 1000000.5, 100),
    ("H", "CI1", "DAY_ONE", 1704240000000, 18.0, 19.0, 750000.9, 100),
    ("SF", "CI1", "DAY_ONE", 1704067200000, 11.0, 12.0, 2000000.0, 100),
]

EXCHANGES = [("CI1", "CIS", "one"), ("CI2", "CIS", "two"), ("NC1", "NCC", "three"), ("NC2", "NCC", "four"),
             ("AI1", "AIC", "five"), ("IC1", "ICA", "six")]

FETCHED = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def land_market(spark: SparkSession, overrides: list[tuple] | None = None) -> str:
    """Write the hand-worked tables to a fresh folder and return it."""
    folder = tempfile.mkdtemp(prefix="marketforge-market-")

    def write(name: str, rows, schema: str) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    write("provision_baskets", BASKETS, "EmployeeType string, Provision string, RatePer100 double")
    board = [(t, None, None, avg, 1, ask, 1, 1, bid, 1, avg + 5, ask and ask + 8, bid and bid + 1)
             for t, avg, ask, bid in BOARD]
    write("price_board", board,
          "Ticker string, MMBuy double, MMSell double, CI1_Average double, CI1_AskAmt bigint, "
          "CI1_AskPrice double, CI1_AskAvail bigint, CI1_BidAmt bigint, CI1_BidPrice double, "
          "CI1_BidAvail bigint, NC1_Average double, NC1_AskPrice double, NC1_BidPrice double")
    write("price_overrides", overrides or [],
          "Ticker string, CX string, OverridePrice double, OverrideType string")
    write("buildings", BUILDINGS, "Ticker string, Name string, Area bigint, Expertise string")
    write("workforces", WORKFORCES, "Key string, Building string, Level string, Capacity bigint")
    write("recipes", RECIPES, "Key string, Building string, Duration bigint")
    write("materials", [(t, t.lower(), None, 1.0, 1.0) for t, *_ in BOARD],
          "Ticker string, Name string, CategoryName string, Weight double, Volume double")
    write("building_costs", [("FAB-DW", "FAB", "DW", 10), ("FAB-AR", "FAB", "AR", 4)],
          "Key string, Building string, Material string, Amount bigint")
    write("exchanges", EXCHANGES, "ExchangeCode string, Currency string, Name string")
    candles = [(t, cx, i, ms, o, c, None, None, v, n, FETCHED) for t, cx, i, ms, o, c, v, n in CANDLES]
    write("candles_raw", candles,
          "Ticker string, CX string, Interval string, TimeEpochMs bigint, Open double, Close double, "
          "High double, Low double, Volume double, Traded bigint, fetched_at timestamp")
    return folder
