"""The past replay against reports made from what was known then, and book depth against a walk over the orders."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from marketforge.operators import candles as cn
from marketforge.operators import depth, past
from marketforge.operators import screen as sc
from marketforge.plans import economics, past as jobs
from marketforge.sources.tables import Tables


def walk(orders: list[tuple[float, int | None]], quantity: float) -> tuple[float, float]:
    """Units traded and their value, taking the orders one by one."""
    traded = value = 0.0
    for price, count in orders:
        take = min(quantity - traded, math.inf if count is None else count if count >= 1 else 0)
        traded, value = traded + take, value + take * price
    return traded, value


def test_depth_equals_a_walk_over_the_orders(spark):
    rng = random.Random(3)
    orders, wanted = [], []
    for ticker in ("RAT", "DW", "OVE"):
        for side in ("ask", "bid"):
            # Made-up orders with equal prices, empty counts and one without a limit.
            mine = [(side, ticker, rng.choice([1.0, 1.5, 2.0, 3.25, 7.0]), rng.choice([-1, 0, 1, 2, 5, 40])) for _ in range(12)]
            orders += mine + ([(side, ticker, 5.0, None)] if ticker == "DW" else [])
            wanted += [(side, ticker, quantity) for quantity in (0.0, 0.5, 1.0, 7.0, 45.0, 200.0, 1e6)]
    wanted.append(("ask", "none", 3.0))
    frame = spark.createDataFrame(orders, "Side string, MaterialTicker string, ItemCost double, ItemCount long")
    found = depth.trade_at_once(spark.createDataFrame(wanted, "Side string, Ticker string, quantity double"), depth.depth_curve(frame))
    rows = {tuple(row[:3]): tuple(row[3:]) for row in found.collect()}
    assert len(rows) == len(wanted)
    for side, ticker, quantity in wanted:
        book = sorted(((price, count) for s, t, price, count in orders if (s, t) == (side, ticker)),
                      key=lambda order: order[0] if side == "ask" else -order[0])
        traded, value = walk(book, quantity)
        assert math.isclose(rows[side, ticker, quantity][0], traded) and math.isclose(rows[side, ticker, quantity][1], value)


def test_recipes_are_charged_what_their_orders_cost(spark, odd):
    rows = economics.book_depth_profit(spark, odd).collect()
    assert rows and len({(row.Building, row.Recipe, row.Duration) for row in rows}) == len(rows)
    t = Tables(spark, odd)
    books = {}
    for side, book in (("ask", t.asks), ("bid", t.bids)):
        here = book.where("ExchangeCode = 'CI1'")
        newest = here.where(F.col("captured_at") == here.agg(F.max("captured_at")).first()[0]).drop("landed_at").distinct()
        for row in newest.orderBy("ItemCost" if side == "ask" else F.desc("ItemCost")).collect():
            books.setdefault((side, row.MaterialTicker), []).append((row.ItemCost, row.ItemCount))
    for row in rows:
        sides = [{}, {}]
        for side, text in zip(sides, row.Recipe.split("=>")):
            for item in text.split("-"):
                number, _, ticker = item.partition("x")
                if number.lstrip("+").isdigit() and ticker:
                    side[ticker.split("x")[0]] = side.get(ticker.split("x")[0], 0) + int(number)
        runs = 86400 / row.Duration
        bought = [(walk(books.get(("ask", ticker), []), count * runs), count * runs) for ticker, count in sides[0].items()]
        sold = [(walk(books.get(("bid", ticker), []), count * runs), count * runs) for ticker, count in sides[1].items()]
        if any(traded < quantity for (traded, _), quantity in bought):
            assert row.InputCostPerDay is None and row.ProfitPerDay is None
        else:
            assert math.isclose(row.InputCostPerDay, sum(value for (_, value), _ in bought), rel_tol=1e-9)
        assert math.isclose(row.RevenuePerDay, sum(value for (_, value), _ in sold), rel_tol=1e-9)
        assert math.isclose(row.UnsoldUnits, sum(quantity - traded for (traded, _), quantity in sold), rel_tol=1e-9, abs_tol=1e-6)


def test_replay_sees_only_what_was_known(spark, sf001):
    t = Tables(spark, sf001)
    picks = jobs.opportunity_replay(spark, sf001).toPandas()
    profits = jobs.profitability_history(spark, sf001)
    chosen = [picks.Day.min(), picks.Day.iloc[len(picks) // 2], picks.Day.max()]
    days = spark.createDataFrame([(day,) for day in chosen], "Day date")
    volumes = {(row.Day, row.Ticker): row.Volume for row in past.volumes_as_known(t.candles_raw, days).collect()}
    for day in chosen:
        end = dt.datetime.combine(day + dt.timedelta(1), dt.time(), dt.timezone.utc)
        known = t.candles_raw.where(F.col("fetched_at") < F.lit(end))
        latest = cn.latest_avg_volume(cn.rolling_avg_volume(cn.daily_candles_keyed(known))).where("CX = 'CI1'")
        expected = {row.Ticker: row.Volume for row in latest.collect()}
        assert {ticker: volume for (at, ticker), volume in volumes.items() if at == day} == expected
        priced = economics.pf.efficiency_rescale(profits.where(F.col("Day") == F.lit(day)), 1.4)
        report = sc.top_opportunities(sc.opportunity_screen(sc.liquidity_enrichment(
            sc.building_enrichment(priced, t.buildings), latest))).collect()
        mine = picks[picks.Day == day].sort_values("Rank")
        assert [(r.Building, r.Recipe, r.OutputMaterial) for r in report] == list(mine[["Building", "Recipe", "OutputMaterial"]].itertuples(index=False, name=None))
        assert list(mine.Rank) == list(range(1, len(report) + 1))
        assert all(math.isclose(a.ProfitPerDay, b) for a, b in zip(report, mine.ProfitPerDay))
    later = {(row.Day, row.Building, row.Recipe, row.OutputMaterial): row.ProfitPerDay for row in picks.itertuples()}
    for row in picks.itertuples():
        after = later.get((row.Day + dt.timedelta(7), row.Building, row.Recipe, row.OutputMaterial))
        assert after is None or math.isclose(after, row.ProfitWeekLater)
