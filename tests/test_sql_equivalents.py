"""Every job with a SQL statement of its result agrees with DuckDB on the landed tables."""

from __future__ import annotations

import pytest

from marketforge.plans import books, economics as econ, market
from marketforge.plans.sql_equivalents import ALL_QUERIES
from tests.compare import diff_rows, duckdb_over, spark_rows, sql_rows

JOBS = {
    "exchange_quotes": econ.exchange_quotes,
    "evaluated_prices": econ.evaluated_prices,
    "price_overrides": econ.price_overrides,
    "exchange_currency": econ.exchange_currency,
    "override_validation": econ.override_validation,
    "consumption_baskets": econ.consumption_baskets,
    "provision_costs": econ.provision_costs,
    "labor_cost_per_tier": econ.labor_cost_per_tier,
    "workforce_costs": econ.workforce_costs,
    "building_labor_cost": econ.building_labor_cost,
    "building_provision_needs": econ.building_provision_needs,
    "recipe_sides": econ.recipe_sides,
    "recipe_inputs": econ.recipe_inputs,
    "recipe_outputs": econ.recipe_outputs,
    "recipe_throughput": econ.recipe_throughput,
    "priced_inputs": econ.priced_inputs,
    "priced_outputs": econ.priced_outputs,
    "recipe_input_cost": econ.recipe_input_cost,
    "recipe_output_revenue": econ.recipe_output_revenue,
    "recipe_labor": econ.recipe_labor,
    "recipe_profitability": econ.recipe_profitability,
    "efficiency_rescale": econ.efficiency_rescale,
    "recipe_search": econ.recipe_search,
    "building_enrichment": econ.building_enrichment,
    "liquidity_enrichment": econ.liquidity_enrichment,
    "opportunity_screen": econ.opportunity_screen,
    "top_opportunities": econ.top_opportunities,
    "breakeven_efficiency": econ.breakeven_efficiency,
    "building_best_recipe": econ.building_best_recipe,
    "cheapest_producer": econ.cheapest_producer,
    "building_construction_cost": econ.building_construction_cost,
    "daily_candles": market.daily_candles,
    "rolling_avg_volume": market.rolling_avg_volume,
    "latest_avg_volume": market.latest_avg_volume,
    "recent_volume_history": market.recent_volume_history,
    "candle_consolidation": market.candle_consolidation,
    "candle_gap_report": market.candle_gap_report,
    "daily_average_price": market.daily_average_price,
    "price_volatility": market.price_volatility,
    "price_anomaly_scores": market.price_anomaly_scores,
    "stale_volume_report": market.stale_volume_report,
    "tier_cost_history": market.tier_cost_history,
    "material_catalog_scan": market.material_catalog_scan,
    "candle_refresh": market.candle_refresh,
    "candle_history_upsert": market.candle_history_upsert,
    "book_snapshot": books.book_snapshot,
    "book_snapshot_dedup": books.book_snapshot_dedup,
    "book_capture": books.book_capture,
    "latest_book_snapshot": books.latest_book_snapshot,
    "top_of_book_history": books.top_of_book_history,
    "daily_book_summary": books.daily_book_summary,
    "seller_market_share": books.seller_market_share,
    "book_inferred_fills": books.book_inferred_fills,
    "cross_exchange_arbitrage": books.cross_exchange_arbitrage,
    "book_snapshot_validation": books.book_snapshot_validation,
    "candle_feed_validation": market.candle_feed_validation,
    "recipe_quarantine": econ.recipe_quarantine,
}


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duckdb_over(odd)


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duckdb_over(sf001)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name):
    difference = diff_rows(spark_rows(JOBS[name](spark, odd)), sql_rows(duck_odd, ALL_QUERIES[name]))
    assert difference is None, difference


HEADLINE = ["top_opportunities", "recipe_profitability",
            "rolling_avg_volume", "top_of_book_history", "book_inferred_fills", "cross_exchange_arbitrage",
            "price_anomaly_scores", "seller_market_share"]


@pytest.mark.parametrize("name", [n for n in HEADLINE if n in JOBS])
def test_matches_sql_at_sf001(spark, sf001, duck_sf001, name):
    difference = diff_rows(spark_rows(JOBS[name](spark, sf001)), sql_rows(duck_sf001, ALL_QUERIES[name]))
    assert difference is None, difference
