"""Recipe checks and model inputs on small made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketforge.operators import models, recipes


def test_malformed_recipes_report_every_failed_check(spark):
    catalog = spark.createDataFrame(
        [("FAB:1xAAA", "FAB", 60), ("FAB:zxAAA=>1xBBB-2xBBB=>1xAAA", "FAB", 60), ("FAB:1xAAA=>1xBBB", "FAB", 60)],
        "Key string, Building string, Duration bigint")
    buildings = spark.createDataFrame([("FAB",)], "Ticker string")
    materials = spark.createDataFrame([("AAA",), ("BBB",)], "Ticker string")
    clean, quarantine = recipes.recipe_quarantine_checks(catalog, buildings, materials)
    assert [r.Key for r in clean.collect()] == ["FAB:1xAAA=>1xBBB"]
    assert {(r.Key, r.Reason) for r in quarantine.collect()} == {
        ("FAB:1xAAA", "bad_format"), ("FAB:1xAAA", "no_outputs"),
        *(("FAB:zxAAA=>1xBBB-2xBBB=>1xAAA", reason) for reason in ("bad_format", "bad_quantity", "repeated_output"))}


def test_good_features_ignore_the_currency_of_an_exchange(spark):
    rows = [(ticker, cx, day, 10.0 * k + day % 3, 100.0 * k * (1 + day))
            for k, ticker in enumerate(("AAA", "BBB", "CCC"), 1) for cx in ("X1", "X2") for day in range(5)
            if (ticker, cx) != ("CCC", "X2")]
    candles = spark.createDataFrame(rows, "Ticker string, CX string, TimeEpochMs bigint, Close double, Volume double")
    factor = F.when(F.col("CX") == "X2", 50.0).otherwise(1.0)
    dearer = candles.withColumns({name: F.col(name) * factor for name in ("Close", "Volume")})
    goods = candles.select("Ticker").distinct()
    plain, scaled = ({r.Ticker: tuple(r)[1:] for r in models.ticker_features(frame, goods).collect()}
                     for frame in (candles, dearer))
    assert set(plain) == {"AAA", "BBB", "CCC"}
    for ticker, values in plain.items():
        assert scaled[ticker] == pytest.approx(values)


def test_asks_without_a_known_outcome_are_not_labelled(spark):
    start = datetime(2024, 3, 1)
    counts = {"falls": {0: 5, 10: 3}, "stays": {0: 5, 30: 5}, "vanishes": {0: 5, 10: 5}, "late": {20: 5, 30: 4}}
    rows = [(order, "AAA", "X1", start + timedelta(hours=hour), 2.0, count)
            for order, seen in counts.items() for hour, count in seen.items()]
    asks = spark.createDataFrame(rows, "OrderId string, MaterialTicker string, ExchangeCode string, "
                                       "captured_at timestamp, ItemCost double, ItemCount bigint")
    labels = {(r.OrderId, r.Filled) for r in models.ask_fill_labels(asks).collect()}
    assert labels == {("falls", 1.0), ("stays", 0.0)}


def test_fill_model_labels_asks_once(spark):
    """Made-up asks of 60 orders at two prices; the dearer ones stay unsold."""
    labelled = spark.range(60).selectExpr(
        "CAST(id AS STRING) AS OrderId", "'AAA' AS MaterialTicker", "'X1' AS ExchangeCode",
        "TIMESTAMP'2024-03-01 00:00:00' AS captured_at", "CAST(id % 2 AS DOUBLE) AS Premium",
        "CAST((id + 1) % 2 AS DOUBLE) * row_number() OVER (PARTITION BY id ORDER BY id) AS Filled")
    predictions, auc = models.fill_probability_model(labelled)
    assert auc == 1.0
    assert "Window" not in predictions._jdf.queryExecution().executedPlan().toString()
