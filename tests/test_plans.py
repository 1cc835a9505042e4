"""Plan shape: no Cartesian products, nested-loop joins, row-at-a-time Python or global windows."""

from __future__ import annotations

import re

import pytest

from marketforge.plans import books, economics as econ, market
from tests.test_sql_equivalents import JOBS

EAGER = {"book_capture", "candle_refresh", "candle_history_upsert", "book_snapshot_validation",
         "candle_feed_validation", "recipe_quarantine"}
MORE = {
    "all_exchange_profitability": econ.all_exchange_profitability,
    "price_basis_matrix": econ.price_basis_matrix,
    "override_impact": econ.override_impact,
    "efficiency_sweep": econ.efficiency_sweep,
    "recipe_search_report": econ.recipe_search_report,
    "building_payback_days": econ.building_payback_days,
    "volume_trend_forecast": market.volume_trend_forecast,
    "close_return_correlation": market.close_return_correlation,
    "approx_distinct_sellers": books.approx_distinct_sellers,
    "approx_distinct_orders_per_day": books.approx_distinct_orders_per_day,
    "approx_book_price_quantiles": books.approx_book_price_quantiles,
}
LAZY = {**{k: v for k, v in JOBS.items() if k not in EAGER}, **MORE}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", sorted(LAZY))
def test_plan_shape(spark, odd, name):
    plan = LAZY[name](spark, odd)._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"
    assert not re.search(r"Window \[.*\], \[\],", plan), f"{name} has a window without partition keys"


def _full_plan(spark, df) -> str:
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_book_scans_read_only_needed_columns(spark, odd):
    plan = _full_plan(spark, books.approx_distinct_sellers(spark, odd))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "CompanyName" not in schema and "ItemCost" not in schema
    assert "PushedFilters: [IsNotNull(ExchangeCode)]" in plan


def test_candle_filter_reaches_the_scan(spark, odd):
    plan = _full_plan(spark, market.recent_volume_history(spark, odd))
    assert "EqualTo(Ticker,WTR)" in plan and "EqualTo(Interval,DAY_ONE)" in plan


def test_top_of_book_shuffles_the_books_once(spark, odd):
    plan = books.top_of_book_history(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_price_quantiles_keep_no_table_of_rows_in_map_tasks(spark, odd):
    plan = books.approx_book_price_quantiles(spark, odd)._jdf.queryExecution().executedPlan().toString()
    first_shuffle = plan.rindex("Exchange hashpartitioning")
    assert "Aggregate" not in plan[first_shuffle:]
