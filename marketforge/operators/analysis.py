"""What-if analyses built on recipe profitability.

Each function takes already-computed profitability or price frames; the
per-parameter variants (several efficiencies, bases or exchanges) are unions
of the same lazy plan with different literals, which Catalyst plans as one
job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketforge.functions.columns import money_sum
from marketforge.operators.pricing import basis_column
from marketforge.operators.profitability import check_efficiency

KEY = ["Building", "Recipe", "Duration", "OutputMaterial"]


def efficiency_sweep(profit: DataFrame, efficiencies: list[float]) -> DataFrame:
    """Profitability of every recipe output at each efficiency.

    The base rows are computed once; each efficiency is a projection of them,
    and the efficiencies are joined as a tiny literal table via ``explode``.
    """
    effs = F.array(*[F.lit(check_efficiency(e)) for e in efficiencies])
    base = profit.select("*", F.col("Duration").alias("BaseDuration"),
                         F.explode(effs).alias("Efficiency"))
    duration = F.col("BaseDuration") / F.col("Efficiency")
    runs = F.try_divide(F.lit(86400.0), duration)
    units = runs * F.col("OutputQuantity")
    total = F.col("InputCostPerRun") * runs + F.col("TotalLaborCostPerDay")
    return base.select("Efficiency", "Building", "Recipe", "BaseDuration", "OutputMaterial",
                       units.alias("UnitsPerDay"), total.alias("TotalCostPerDay"),
                       (F.col("RevenuePerRun") * runs - total).alias("ProfitPerDay"))


def breakeven_efficiency(profit: DataFrame) -> DataFrame:
    """Efficiency at which each recipe output stops losing money.

    Profit at efficiency e is e x (RevenuePerDay - InputCostPerDay) - labor,
    so the break-even point is labor / margin when the margin is positive.
    """
    margin = F.col("RevenuePerDay") - F.col("InputCostPerDay")
    return profit.select(
        "Building", "Recipe", "Duration", "OutputMaterial", margin.alias("MarginPerDay"),
        "TotalLaborCostPerDay",
        F.when(margin > 0, F.col("TotalLaborCostPerDay") / margin).alias("BreakevenEfficiency"))


def building_best_recipe(profit: DataFrame) -> DataFrame:
    """Most profitable recipe output per building, with the number considered.

    ``min`` over a struct of (-profit, Recipe, OutputMaterial, Duration) picks
    the best row with its tie-breakers as one partial aggregate per building.
    """
    rows = profit.where(F.col("ProfitPerDay").isNotNull())
    best = F.min(F.struct((-F.col("ProfitPerDay")).alias("neg"), "Recipe", "OutputMaterial",
                          "Duration", "ProfitPerDay"))
    return (rows.groupBy("Building")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("RecipesConsidered"))
            .select("Building", F.col("b.Recipe").alias("Recipe"),
                    F.col("b.Duration").alias("Duration"),
                    F.col("b.OutputMaterial").alias("OutputMaterial"),
                    F.col("b.ProfitPerDay").alias("ProfitPerDay"), "RecipesConsidered"))


def cheapest_producer(profit: DataFrame, prices: DataFrame) -> DataFrame:
    """Lowest full cost per unit of each good over all recipes, against its market ask."""
    rows = profit.where(F.col("CostPerUnit").isNotNull())
    best = F.min(F.struct("CostPerUnit", "Building", "Recipe", "Duration"))
    ask = prices.select(F.col("Ticker").alias("OutputMaterial"), F.col("AskPrice").alias("MarketAsk"))
    return (rows.groupBy("OutputMaterial").agg(best.alias("b"))
            .join(ask, "OutputMaterial", "left")
            .select("OutputMaterial", F.col("b.Building").alias("Building"),
                    F.col("b.Recipe").alias("Recipe"), F.col("b.Duration").alias("Duration"),
                    F.col("b.CostPerUnit").alias("CostPerUnit"), "MarketAsk",
                    (F.col("b.CostPerUnit") < F.col("MarketAsk")).alias("CheaperToMake")))


def building_construction_cost(buildings: DataFrame, costs: DataFrame, prices: DataFrame,
                               buy: str = "BID") -> DataFrame:
    """Cost of each building's construction materials at the buy basis."""
    price = prices.select(F.col("Ticker").alias("Material"), F.col(basis_column(buy)).alias("p"))
    lines = (costs.select("Building", "Material", "Amount")
             .join(price, "Material", "left")
             .select("Building", (F.col("Amount") * F.col("p")).alias("line")))
    per_building = lines.groupBy("Building").agg(
        F.count(F.lit(1)).alias("CostLines"),
        F.count(F.when(F.col("line").isNull(), 1)).alias("UnpricedLines"),
        money_sum("line").alias("cost"))
    return (buildings.select(F.col("Ticker").alias("Building"))
            .join(per_building, "Building", "left")
            .select("Building",
                    F.coalesce("CostLines", F.lit(0)).cast("bigint").alias("CostLines"),
                    F.coalesce("UnpricedLines", F.lit(0)).cast("bigint").alias("UnpricedLines"),
                    F.coalesce("cost", F.lit(0.0)).alias("ConstructionCost")))


def building_payback_days(construction: DataFrame, best: DataFrame) -> DataFrame:
    """Days of running each building's best recipe to repay its construction."""
    profit = best.select("Building", F.col("ProfitPerDay").alias("BestProfitPerDay"))
    return (construction.select("Building", "ConstructionCost")
            .join(profit, "Building", "left")
            .select("Building", "ConstructionCost", "BestProfitPerDay",
                    F.when(F.col("BestProfitPerDay") > 0,
                           F.col("ConstructionCost") / F.col("BestProfitPerDay"))
                    .alias("PaybackDays")))


def override_impact(with_overrides: DataFrame, without: DataFrame) -> DataFrame:
    """Change in daily profit of each recipe output caused by the overrides."""
    w = with_overrides.select(*KEY, F.col("ProfitPerDay").alias("ProfitWith"))
    wo = without.select(*KEY, F.col("ProfitPerDay").alias("ProfitWithout"))
    return (w.join(wo, KEY, "full")
            .select(*KEY, "ProfitWith", "ProfitWithout",
                    (F.col("ProfitWith") - F.col("ProfitWithout")).alias("Delta")))
