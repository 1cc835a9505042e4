"""Queries without a SQL statement, checked against brute-force versions on the tables."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from marketforge.operators import graph as gr
from marketforge.plans import books, economics as econ, market
from tests.compare import duckdb_over


def _edges_and_items(con):
    """Parse recipes in plain Python, the slow obvious way."""
    recipes = con.execute("SELECT DISTINCT Key, Building, Duration FROM recipes").fetchall()
    parsed = []
    for key, building, duration in recipes:
        recipe = key.split(":")[-1]
        parts = recipe.split("=>")
        ins_text = parts[0]
        outs_text = parts[1] if len(parts) > 1 else None

        def items(text):
            if text is None:
                return []
            got = []
            for item in text.split("-"):
                pieces = item.split("x")
                qty, ticker = pieces[0], (pieces[1] if len(pieces) > 1 else None)
                body = qty[1:] if qty[:1] in "+-" and qty else qty
                if body.isdigit() and body.isascii() and ticker is not None:
                    got.append((int(qty), ticker))
            return got
        parsed.append(((key, building, duration), items(ins_text), items(outs_text)))
    return parsed


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_production_tier_brute_force(spark, folder):
    con = duckdb_over(folder)
    parsed = _edges_and_items(con)
    materials = [r[0] for r in con.execute("SELECT Ticker FROM materials").fetchall()]
    produced = {t for _, _, outs in parsed for _, t in outs}
    universe = set(materials) | {t for _, ins, outs in parsed for _, t in ins + outs}
    tier = {t: 0 for t in universe if t not in produced}
    for _, ins, outs in parsed:
        if not ins:
            for _, t in outs:
                tier[t] = 0
    changed, level = True, 0
    while changed:
        level += 1
        changed = False
        new = {}
        for _, ins, outs in parsed:
            if ins and all(t in tier for _, t in ins):
                for _, t in outs:
                    if t not in tier and t not in new:
                        new[t] = level
        if new:
            tier.update(new)
            changed = True
    producers = defaultdict(set)
    for rid, _, outs in parsed:
        for _, t in outs:
            producers[t].add(rid)
    got = {r.Ticker: (r.Tier, r.Producers) for r in econ.production_tier(spark, folder).collect()}
    assert got == {m: (tier.get(m), len(producers[m])) for m in materials}


def test_upstream_materials_brute_force(spark, folder):
    con = duckdb_over(folder)
    parsed = _edges_and_items(con)
    into = defaultdict(set)
    for _, ins, outs in parsed:
        for _, u in ins:
            for _, v in outs:
                into[v].add(u)
    expected = {}
    for m in {r[0] for r in con.execute("SELECT Ticker FROM materials").fetchall()}:
        frontier, depth, seen = {m}, 0, {}
        while frontier:
            depth += 1
            nxt = set()
            for v in frontier:
                for u in into[v]:
                    if u not in seen:
                        seen[u] = depth
                        nxt.add(u)
            frontier = nxt
        for u, d in seen.items():
            expected[(m, u)] = d
    got = {(r.Ticker, r.Upstream): r.Depth for r in econ.upstream_materials(spark, folder).collect()}
    assert got == expected


def test_rounds_of_the_recipe_graph_are_never_broadcast(spark, capsys):
    pairs = spark.createDataFrame([("AAA", "BBB"), ("BBB", "CCC")], "Ticker string, Upstream string")
    later = gr.materialize(pairs, "rounds").select(F.col("Upstream").alias("Ticker"), F.lit(2).alias("Depth"))
    joined = pairs.join(later, "Ticker")
    assert joined.count() == 1
    joined.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_make_or_buy_brute_force(spark, folder):
    con = duckdb_over(folder)
    prices = {r.Ticker: r.BidPrice for r in econ.evaluated_prices(spark, folder).collect()}
    labor = {r.Building: r.TotalLaborCostPerDay for r in econ.building_labor_cost(spark, folder).collect()}
    parsed = [(rid, ins, outs) for rid, ins, outs in _edges_and_items(con)
              if rid[2] is not None and rid[2] > 0 and rid[1] in labor and outs]
    c0 = {t: p for t, p in prices.items() if p is not None}
    cost = dict(c0)
    for _ in range(100):
        best = {}
        for (key, building, duration), ins, outs in parsed:
            if not all(t in cost for _, t in ins):
                continue
            run = sum(q * cost[t] for q, t in ins) + labor[building] * duration / 86400
            qty = defaultdict(int)
            for q, t in outs:
                qty[t] += q
            for t, q in qty.items():
                if q == 0:
                    continue
                cand = (run / q, key)
                if t not in best or cand < best[t]:
                    best[t] = cand
        nxt = {}
        for t in set(c0) | set(best):
            options = [v for v in (c0.get(t), best.get(t, (None,))[0]) if v is not None]
            nxt[t] = min(options)
        moved = any(t not in cost or abs(nxt[t] - cost[t]) > 1e-9 * max(abs(cost[t]), 1e-300) for t in nxt)
        cost = nxt
        if not moved:
            break
    got = {r.Ticker: (r.UnitCost, r.MadeBy) for r in econ.make_or_buy_cost(spark, folder).collect()}
    assert set(got) == set(cost)
    for t, value in cost.items():
        assert got[t][0] == pytest.approx(value, rel=1e-6)
        made = best.get(t)
        expected_by = made[1] if made is not None and (t not in c0 or made[0] < c0[t]) else None
        assert got[t][1] == expected_by


def test_close_return_correlation_brute_force(spark, folder):
    con = duckdb_over(folder)
    daily = con.execute("""
        SELECT Ticker, CX, CAST(epoch_ms(TimeEpochMs) AS DATE) AS d, Close FROM (
          SELECT *, row_number() OVER (PARTITION BY Ticker, CX, TimeEpochMs
                                       ORDER BY fetched_at DESC, Volume DESC, Close DESC) rn
          FROM candles_raw WHERE "Interval" = 'DAY_ONE') WHERE rn = 1""").fetchall()
    closes = defaultdict(dict)
    for t, cx, d, c in daily:
        closes[(cx, t)][d] = c
    returns = defaultdict(dict)
    for (cx, t), series in closes.items():
        for d, c in series.items():
            prev = series.get(d - __import__("datetime").timedelta(days=1))
            if prev is not None and prev > 0 and c > 0:
                returns[(cx, t)][d] = math.log(c / prev)
    expected = {}
    keys = sorted(returns)
    for i, (cx, a) in enumerate(keys):
        for cx2, b in keys[i + 1:]:
            if cx2 != cx:
                continue
            common = sorted(set(returns[(cx, a)]) & set(returns[(cx, b)]))
            if len(common) < 20:
                continue
            x = np.array([returns[(cx, a)][d] for d in common])
            y = np.array([returns[(cx, b)][d] for d in common])
            if np.ptp(x) == 0 or np.ptp(y) == 0:
                continue
            lo, hi = sorted([a, b])
            expected[(cx, lo, hi)] = (len(common), float(np.corrcoef(x, y)[0, 1]))
    got = {(r.CX, r.TickerA, r.TickerB): (r.N, r.Correlation)
           for r in market.close_return_correlation(spark, folder).collect()}
    assert set(got) == set(expected)
    for k, (n, corr) in expected.items():
        assert got[k][0] == n
        assert got[k][1] == pytest.approx(corr, rel=1e-7, abs=1e-9)


def test_volume_forecast_brute_force(spark, folder):
    con = duckdb_over(folder)
    rows = con.execute("""
        WITH dk AS (SELECT Ticker, CX, CAST(epoch_ms(TimeEpochMs) AS DATE) AS d, Volume FROM (
          SELECT *, row_number() OVER (PARTITION BY Ticker, CX, TimeEpochMs
                                       ORDER BY fetched_at DESC, Volume DESC, Close DESC) rn
          FROM candles_raw WHERE "Interval" = 'DAY_ONE') WHERE rn = 1)
        SELECT Ticker, CX, date_diff('day', (SELECT max(d) FROM dk) - 27, d) AS x, Volume,
               (SELECT max(d) FROM dk) AS last
        FROM dk WHERE d >= (SELECT max(d) FROM dk) - 27""").fetchall()
    series = defaultdict(list)
    last = None
    for t, cx, x, v, l in rows:
        series[(t, cx)].append((x, v))
        last = l
    expected = {}
    for key, pts in series.items():
        if len(pts) < 7:
            continue
        x = np.array([p[0] for p in pts], float)
        y = np.array([p[1] for p in pts], float)
        b, a = np.polyfit(x, y, 1)
        for h in range(1, 8):
            expected[(key[0], key[1], last + __import__("datetime").timedelta(days=h))] = (
                max(0.0, a + b * (27 + h)), len(pts))
    got = {(r.Ticker, r.CX, r.Day): (r.Forecast, r.Points)
           for r in market.volume_trend_forecast(spark, folder).collect()}
    assert set(got) == set(expected)
    for k, (f, n) in expected.items():
        assert got[k][1] == n
        assert got[k][0] == pytest.approx(f, rel=1e-6, abs=1e-3)


def test_approximate_book_statistics_within_bounds(spark, folder):
    con = duckdb_over(folder)
    exact = {(t, x): (rows, sellers) for t, x, rows, sellers in con.execute(
        "SELECT MaterialTicker, ExchangeCode, count(*), count(DISTINCT CompanyId) FROM asks "
        "WHERE ExchangeCode IS NOT NULL GROUP BY ALL").fetchall()}
    got = {(r.MaterialTicker, r.ExchangeCode): (r.Rows, r.Sellers)
           for r in books.approx_distinct_sellers(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, (rows, sellers) in exact.items():
        assert got[k][0] == rows
        assert abs(got[k][1] - sellers) <= 0.05 * sellers + 1
    orders = {(x, d): (rows, n) for x, d, rows, n in con.execute("""
        SELECT ExchangeCode, CAST(timezone('UTC', captured_at) AS DATE), count(*), count(DISTINCT OrderId)
        FROM (SELECT OrderId, ExchangeCode, captured_at FROM asks UNION ALL
              SELECT OrderId, ExchangeCode, captured_at FROM bids)
        WHERE ExchangeCode IS NOT NULL GROUP BY ALL""").fetchall()}
    got = {(r.ExchangeCode, r.Day): (r.Rows, r.Orders)
           for r in books.approx_distinct_orders_per_day(spark, folder).collect()}
    assert set(got) == set(orders)
    for k, (rows, n) in orders.items():
        assert got[k][0] == rows and abs(got[k][1] - n) <= 0.05 * n + 1


def test_approximate_quantiles_within_rank_bounds(spark, folder):
    con = duckdb_over(folder)
    values = defaultdict(list)
    for t, x, c in con.execute("""
        SELECT MaterialTicker, ExchangeCode, ItemCost FROM (
          SELECT DISTINCT OrderId, MaterialTicker, ExchangeCode, CompanyId, CompanyName, CompanyCode,
                 ItemCount, ItemCost, captured_at FROM asks)
        WHERE ExchangeCode IS NOT NULL AND ItemCost IS NOT NULL""").fetchall():
        values[(t, x)].append(c)
    got = {(r.MaterialTicker, r.ExchangeCode): r for r in books.approx_book_price_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for k, vs in values.items():
        r = got[k]
        assert r.Rows == len(vs)
        for q, v in ((0.5, r.P50), (0.9, r.P90)):
            assert v in vs
            # With repeated prices the rank of v is the whole range of its ties.
            below = sum(1 for x in vs if x < v)
            at_or_below = sum(1 for x in vs if x <= v)
            target, slack = math.ceil(q * len(vs)), 0.01 * len(vs) + 1
            assert below - slack <= target <= at_or_below + slack


def test_fill_model_beats_chance_on_held_out_orders(spark, folder):
    from marketforge.operators import books as bk
    from marketforge.operators import models
    from marketforge.sources.tables import Tables
    t = Tables(spark, folder)
    labelled = models.ask_fill_labels(bk.dedup(bk.with_side(t.asks, "ask")))
    predictions, auc = models.fill_probability_model(labelled)
    assert predictions.count() > 0
    assert auc > 0.5
    probs = [r.FillProbability for r in predictions.select("FillProbability").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_ticker_clusters_cover_traded_catalog_goods(spark, folder):
    rows = market.ticker_clustering(spark, folder, k=3).collect()
    tickers = [r.Ticker for r in rows]
    assert len(tickers) == len(set(tickers)) and tickers
    assert {r.Cluster for r in rows} <= set(range(3))
    con = duckdb.connect()
    catalog = {r[0] for r in con.execute(f"SELECT Ticker FROM read_parquet('{folder}/materials.parquet')").fetchall()}
    assert set(tickers) <= catalog
