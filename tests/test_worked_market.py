"""The hand-worked market: prices, labor, profitability, rolling volume and the screen."""

from __future__ import annotations

import datetime as dt

import pytest

from marketforge.plans import economics as econ
from marketforge.plans import market
from tests.fixtures import land_market


def approx(v):
    return pytest.approx(v, rel=1e-9, abs=1e-9)


@pytest.fixture(scope="module")
def worked(spark):
    return land_market(spark)


def by(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


def test_tier_costs(spark, worked):
    tiers = {r.EmployeeType: r.TotalCostPerDayPer100
             for r in econ.labor_cost_per_tier(spark, worked).collect()}
    assert tiers == {"PIONEER": approx(1350), "SETTLER": approx(1120), "TECHNICIAN": approx(1440),
                     "ENGINEER": approx(800), "SCIENTIST": approx(800)}


def test_building_labor(spark, worked):
    labor = {r.Building: r.TotalLaborCostPerDay for r in econ.building_labor_cost(spark, worked).collect()}
    assert labor == {"REF": approx(1034), "FAB": approx(1350), "SPF": approx(135)}


def test_profitability_table(spark, worked):
    rows = by(econ.recipe_profitability(spark, worked).collect(), "Recipe", "OutputMaterial")
    expected = {
        ("1xAMM-2xH=>100xSF", "SF"): (72, 200, 2400, 1178, 5.89, 1222),
        ("2xDW=>40xH-20xO", "H"): (140, 160, 3200, 1910, 11.9375, 1290),
        ("2xDW=>40xH-20xO", "O"): (140, 80, 4800, 1910, 23.875, 2890),
        ("3xAR-1xZZZ=>10xO", "O"): (0, 10, 600, 1350, 135, -750),
        ("1xH=>50xO", "O"): (16, 50, 3000, 151, 3.02, 2849),
    }
    assert set(rows) == set(expected)
    for key, (cost, units, revenue, total, per_unit, profit) in expected.items():
        r = rows[key]
        assert (r.InputCostPerRun, r.UnitsPerDay, r.RevenuePerDay, r.TotalCostPerDay, r.CostPerUnit,
                r.ProfitPerDay) == (approx(cost), approx(units), approx(revenue), approx(total),
                                    approx(per_unit), approx(profit))
        assert isinstance(r.Duration, float)


def test_rescale_at_125(spark, worked):
    rows = by(econ.efficiency_rescale(spark, worked, efficiency=1.25).collect(), "Recipe", "OutputMaterial")
    r = rows[("1xAMM-2xH=>100xSF", "SF")]
    assert (r.Duration, r.UnitsPerDay, r.RevenuePerDay, r.TotalCostPerDay, r.CostPerUnit, r.ProfitPerDay) == (
        approx(34560), approx(250), approx(3000), approx(1214), approx(4.856), approx(1786))


@pytest.mark.parametrize("bad", [0, -1.0, None])
def test_rescale_rejects_bad_efficiency(spark, worked, bad):
    with pytest.raises(ValueError):
        econ.efficiency_rescale(spark, worked, efficiency=bad)


def test_rolling_volume_frame_excludes_the_row_seven_days_old(spark, worked):
    rows = market.rolling_avg_volume(spark, worked).where("Ticker = 'O'").orderBy("ts").collect()
    assert [r["7DayAvgVolume"] for r in rows] == [approx(700000), approx(750000), approx(900000)]
    assert [r.Volume for r in rows] == [700000, 800000, 1000000]
    latest = by(market.latest_avg_volume(spark, worked).collect(), "Ticker")
    assert {t: latest[t].Volume for t in latest} == {"O": approx(900000), "H": approx(750000),
                                                     "SF": approx(2000000)}
    assert latest["O"].latest_ts == dt.datetime(2024, 1, 8)


def test_flagship_screen(spark, worked):
    rows = econ.top_opportunities(spark, worked).collect()
    assert [(r.Building, r.OutputMaterial) for r in rows] == [("FAB", "O"), ("FAB", "O")]
    assert [r.ProfitPerDay for r in rows] == [approx(4586), approx(-510)]


def test_buy_override_replaces_the_ask_only_on_its_exchange(spark):
    with_ci1 = land_market(spark, [("SF", "CI1", 15.0, "BUY"), ("SF", "CI1", 15.0, "BUY")])
    rows = econ.price_overrides(spark, with_ci1).where("Ticker = 'SF'").collect()
    assert len(rows) == 1
    assert (rows[0].AskPrice, rows[0].BidPrice, rows[0].AveragePrice) == (15.0, 10.0, 11.0)
    assert rows[0].AskOverridden and not rows[0].BidOverridden
    on_nc1 = land_market(spark, [("SF", "NC1", 15.0, "BUY")])
    rows = econ.evaluated_prices(spark, on_nc1).where("Ticker = 'SF'").collect()
    assert (rows[0].AskPrice, rows[0].BidPrice) == (12.0, 10.0)


def test_override_only_ticker_and_null_price(spark):
    folder = land_market(spark, [("NEW", "CI1", 3.0, "SELL"), ("DW", "CI1", None, "BUY")])
    rows = by(econ.evaluated_prices(spark, folder).collect(), "Ticker")
    assert (rows["NEW"].AveragePrice, rows["NEW"].AskPrice, rows["NEW"].BidPrice) == (None, None, 3.0)
    assert rows["DW"].AskPrice == 80.0


def test_conflicting_overrides_fail_the_job(spark):
    folder = land_market(spark, [("SF", "CI1", 15.0, "BUY"), ("SF", "CI1", 16.0, "BUY")])
    with pytest.raises(Exception, match="conflicting"):
        econ.top_opportunities(spark, folder).collect()


def test_construction_cost_and_payback(spark, worked):
    cost = by(econ.building_construction_cost(spark, worked).collect(), "Building")
    assert (cost["FAB"].CostLines, cost["FAB"].UnpricedLines, cost["FAB"].ConstructionCost) == (2, 1, 700.0)
    assert (cost["HUT"].CostLines, cost["HUT"].ConstructionCost) == (0, 0.0)
    payback = by(econ.building_payback_days(spark, worked).collect(), "Building")
    assert payback["FAB"].BestProfitPerDay == approx(2890)
    assert payback["FAB"].PaybackDays == approx(700 / 2890)
    assert payback["HUT"].BestProfitPerDay is None and payback["HUT"].PaybackDays is None


def test_breakeven_gives_zero_profit(spark, worked):
    for r in econ.breakeven_efficiency(spark, worked).collect():
        if r.BreakevenEfficiency is None:
            continue
        rescaled = econ.efficiency_rescale(spark, worked, efficiency=r.BreakevenEfficiency)
        row = [x for x in rescaled.collect() if (x.Recipe, x.OutputMaterial) == (r.Recipe, r.OutputMaterial)]
        assert row[0].ProfitPerDay == pytest.approx(0.0, abs=1e-6)


def test_all_exchanges_match_single_exchange_runs(spark, odd):
    everything = econ.all_exchange_profitability(spark, odd)
    for cx in ("CI1", "NC1"):
        single = econ.recipe_profitability(spark, odd, cx=cx)
        mine = everything.where(everything.CX == cx).drop("CX", "Currency")
        assert sorted(map(tuple, mine.collect())) == sorted(map(tuple, single.collect()))
    currencies = {(r.CX, r.Currency) for r in everything.select("CX", "Currency").distinct().collect()}
    assert currencies <= {("CI1", "CIS"), ("CI2", "CIS"), ("NC1", "NCC"), ("NC2", "NCC"), ("AI1", "AIC"),
                          ("IC1", "ICA")}


@pytest.mark.parametrize("buy,sell", [("BID", "ASK"), ("ASK", "AVERAGE"), ("AVERAGE", "BID")])
def test_basis_matrix_matches_each_pricing(spark, odd, buy, sell):
    matrix = econ.price_basis_matrix(spark, odd)
    cols = ["Building", "Duration", "Recipe", "OutputMaterial", "InputCostPerRun", "RevenuePerRun",
            "ProfitPerDay"]
    mine = matrix.where((matrix.BuyBasis == buy) & (matrix.SellBasis == sell)).select(*cols)
    single = econ.recipe_profitability(spark, odd, buy=buy, sell=sell).select(*cols)
    assert sorted(map(tuple, mine.collect())) == sorted(map(tuple, single.collect()))


def test_override_impact_matches_two_runs(spark, odd):
    impact = {(r.Building, r.Recipe, r.Duration, r.OutputMaterial): r
              for r in econ.override_impact(spark, odd).collect()}
    with_o = econ.recipe_profitability(spark, odd).collect()
    without = econ.recipe_profitability(spark, odd, overrides=False).collect()
    for rows, field in ((with_o, "ProfitWith"), (without, "ProfitWithout")):
        for r in rows:
            assert impact[(r.Building, r.Recipe, r.Duration, r.OutputMaterial)][field] == r.ProfitPerDay


def test_efficiency_laws(spark, odd):
    def key(r, factor=1.0):
        return (r.Building, r.Recipe, r.OutputMaterial, round(r.Duration * factor, 6))

    base_rows = econ.recipe_profitability(spark, odd).collect()
    base = {key(r): r for r in base_rows}
    assert len(base) == len(base_rows)
    same = econ.efficiency_rescale(spark, odd, efficiency=1.0).collect()
    assert sorted(map(tuple, same)) == sorted(map(tuple, base_rows))
    fast = econ.efficiency_rescale(spark, odd, efficiency=1.75).collect()
    assert len(fast) == len(base_rows)
    for r in fast:
        b = base[key(r, 1.75)]
        if b.UnitsPerDay is not None:
            assert r.UnitsPerDay == approx(1.75 * b.UnitsPerDay)
            assert r.ProfitPerDay + r.TotalLaborCostPerDay == pytest.approx(
                1.75 * (b.ProfitPerDay + b.TotalLaborCostPerDay), rel=1e-9, abs=1e-6)
    sweep = econ.efficiency_sweep(spark, odd).collect()
    assert len(sweep) == 8 * len(base_rows)


def test_conflict_on_an_unused_ticker_still_fails(spark):
    # Made-up overrides: the conflicting ticker feeds no recipe.
    folder = land_market(spark, [("NEW", "CI1", 1.0, "SELL"), ("NEW", "CI1", 2.0, "SELL")])
    from marketforge.operators.pricing import ConflictingOverrides
    with pytest.raises(ConflictingOverrides):
        econ.top_opportunities(spark, folder).collect()
    assert econ.top_opportunities(spark, folder, overrides=False).count() == 2
