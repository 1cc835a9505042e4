"""The report from landed CSV feeds, and bills of raw materials."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketforge.operators import graph
from marketforge.operators.pricing import ConflictingOverrides
from marketforge.plans import economics as econ
from marketforge.plans.landed import landed_feed_report
from marketforge.sources.tables import Tables
from tests.compare import diff_rows, spark_rows

WIDE_OPEN = {"k": 100_000, "min_volume": 0, "max_cost": 1e12}


@pytest.fixture(scope="module")
def landed(spark, sf0001, tmp_path_factory):
    """The catalog tables as CSV files, with hyphens in the board's header."""
    tables, folder, paths = Tables(spark, sf0001), tmp_path_factory.mktemp("feeds"), {}
    for name in ("recipes", "buildings", "workforces", "materials", "price_board"):
        table = getattr(tables, name)
        if name == "price_board":
            table = table.toDF(*[column.replace("_", "-") for column in table.columns])
        paths[name] = str(folder / name)
        table.coalesce(1).write.option("header", "true").option("escape", '"').csv(paths[name])
    return paths, tables, str(folder / "candles")


def test_report_from_feeds_equals_report_from_tables(spark, sf0001, landed):
    paths, tables, candle_table = landed
    got = landed_feed_report(spark, paths, tables.provision_baskets, tables.candles_raw, candle_table,
                             tables.price_overrides, **WIDE_OPEN)
    listed = tables.materials.select(F.col("Ticker").alias("OutputMaterial"))
    expected = econ.top_opportunities(spark, sf0001, **WIDE_OPEN).join(listed, "OutputMaterial", "left_semi")
    rows = spark_rows(got)
    assert rows
    assert diff_rows(rows, spark_rows(expected.select(*got.columns))) is None


def test_conflicting_overrides_of_the_caller_fail(spark, landed):
    paths, tables, candle_table = landed
    overrides = spark.createDataFrame([("WTR", "CI1", 1.0, "BUY"), ("WTR", "CI1", 2.0, "BUY")],
                                      "Ticker string, CX string, OverridePrice double, OverrideType string")
    with pytest.raises(ConflictingOverrides):
        landed_feed_report(spark, paths, tables.provision_baskets, tables.candles_raw, candle_table, overrides)


def brute_bill(ins, outs):
    """Bills by plain recursion over ``{recipe: {ticker: quantity}}``."""
    tier = {t: 0 for items in [*ins.values(), *outs.values()] for t in items}
    made_by = defaultdict(list)
    for recipe, items in outs.items():
        for ticker in items:
            made_by[ticker].append(recipe)
    tier = {t: 0 for t in tier if t not in made_by or any(not ins.get(r) for r in made_by[t])}
    maker, level = {}, 0
    while True:
        level += 1
        new = {}
        for ticker, recipes in made_by.items():
            ready = [r for r in recipes if ticker not in tier and all(t in tier for t in ins[r])]
            if ready:
                new[ticker] = min(ready)
        if not new:
            break
        maker |= new
        tier |= {t: level for t in new}
    bills = {t: {t: 1.0} for t, n in tier.items() if n == 0}
    for ticker in sorted(maker, key=tier.get):
        recipe, bill = maker[ticker], defaultdict(float)
        for part, quantity in ins[recipe].items():
            for raw, units in bills[part].items():
                bill[raw] += quantity / outs[recipe][ticker] * units
        bills[ticker] = bill
    return {(t, raw): units for t in maker for raw, units in bills[t].items()}


def _sides(frame, quantity, ticker):
    found = defaultdict(lambda: defaultdict(int))
    for row in frame.collect():
        if row[ticker] is not None and row[quantity] >= 1:
            found[(row.Key, row.Building, row.Duration)][row[ticker]] += row[quantity]
    return found


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_raw_material_bill_brute_force(spark, folder, request):
    folder = request.getfixturevalue(folder)
    expected = brute_bill(_sides(econ.recipe_inputs(spark, folder), "InputQuantity", "InputMaterial"),
                          _sides(econ.recipe_outputs(spark, folder), "OutputQuantity", "OutputMaterial"))
    listed = {row.Ticker for row in Tables(spark, folder).materials.select("Ticker").collect()}
    expected = {pair: units for pair, units in expected.items() if pair[0] in listed}
    rows = econ.raw_material_bill(spark, folder).collect()
    assert len(rows) == len(expected) > 0
    assert {(r.Ticker, r.RawMaterial): r.UnitsPerUnit for r in rows} == pytest.approx(expected)


def test_raw_material_bill_of_a_chain(spark):
    schema = "Key string, Building string, Duration long, Ticker string, Quantity long"
    ins = spark.createDataFrame([("a", "B", 1, "ORE", 4), ("b", "B", 1, "BAR", 3), ("b", "B", 1, "ORE", 1),
                                 ("c", "B", 1, "LOOP", 1)], schema)
    outs = spark.createDataFrame([("a", "B", 1, "BAR", 2), ("b", "B", 1, "CAR", 1), ("c", "B", 1, "LOOP", 2)], schema)
    goods = spark.createDataFrame([("ORE",), ("CAR",), ("LOOP",)], "Ticker string")
    assert [tuple(r) for r in graph.raw_material_bill(ins, outs, goods).collect()] == [("CAR", "ORE", 7.0)]
