"""Jobs over past prices: stored override versions, profitability by day, and quote checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketforge.functions.columns import utc_date
from marketforge.operators import labor as lb
from marketforge.operators import past
from marketforge.operators import profitability as pf
from marketforge.operators import recipes as rc
from marketforge.operators import screen as sc
from marketforge.session import job_dir
from marketforge.sources import history as hs
from marketforge.sources.tables import Tables


def override_history(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Merge landed override edits into the stored history; return every version.

    ``history`` is the folder of the stored tables (default: a new one).
    """
    return hs.merge_override_edits(spark, Tables(spark, data_dir).override_edits,
                                   history or job_dir(spark, "override_history"))


def profitability_history(spark: SparkSession, data_dir: str, cx: str = "CI1", buy: str = "BID",
                          sell: str = "ASK") -> DataFrame:
    """Recipe profitability on every past day, at the quotes and overrides in force then.

    The day is a key of the whole chain, so all days are one plan.
    """
    t, keys = Tables(spark, data_dir), ("Day",)
    prices = past.daily_prices(t.board_history, past.override_versions(t.override_edits), cx)
    tiers = lb.labor_cost_per_tier(t.provision_baskets, prices, keys)
    labor = lb.building_labor_cost(lb.workforce_costs(t.buildings, t.workforces, tiers, keys), keys)
    sides = rc.recipe_sides(t.recipes)
    costs = pf.input_costs(rc.recipe_inputs(sides, extra=("RecipeOutputs",)), prices, (buy,), keys)
    revenues = pf.output_revenues(rc.recipe_outputs(sides), prices, (sell,), keys)
    costed = pf.with_labor(pf.costed_outputs(costs, revenues, keys), labor, keys)
    return pf.recipe_profitability(pf.choose_basis(costed, buy, sell), keep=keys)


def board_book_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap between every past board quote and the best orders in the book at that time."""
    t = Tables(spark, data_dir)
    return past.board_book_gap(t.board_history, t.asks, t.bids)


def opportunity_replay(spark: SparkSession, data_dir: str, efficiency: float = 1.40, cx: str = "CI1", buy: str = "BID",
                       sell: str = "ASK", k: int = 20, expertise: str = "MANUFACTURING", excluded=("SPF",),
                       min_volume: float = 750000, max_cost: float = 60000) -> DataFrame:
    """What the daily report would have picked on every past day, and what each pick earned a week later.

    Each day sees only the boards, candle fetches and override edits made by its end.
    """
    t = Tables(spark, data_dir)
    profit = pf.efficiency_rescale(profitability_history(spark, data_dir, cx, buy, sell), efficiency, keep=("Day",))
    same = Window.partitionBy("Building", "Recipe", "Duration", "OutputMaterial").orderBy(F.unix_date("Day"))
    profit = profit.withColumn("ProfitWeekLater", F.max("ProfitPerDay").over(same.rangeBetween(7, 7)))
    days = t.board_history.where(F.col("CX") == cx).select(utc_date("captured_at").alias("Day")).distinct()
    volumes = past.volumes_as_known(t.candles_raw, days, cx).withColumnRenamed("Ticker", "OutputMaterial")
    liquid = sc.building_enrichment(profit, t.buildings).join(volumes, ["Day", "OutputMaterial"])
    picks = past.ranked_by_day(sc.opportunity_screen(liquid, expertise, excluded, min_volume, max_cost), k)
    return picks.select("Day", "Rank", "Building", "Recipe", "Duration", "OutputMaterial", "Volume", "TotalCostPerDay",
                        "ProfitPerDay", "ProfitWeekLater")
