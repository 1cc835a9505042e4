"""Worker provisions, tier costs and building labor cost.

A building needs workers of several tiers; 100 workers of a tier consume a
fixed basket of provisions per day.  Labor cost prices each basket line at
the exchange's ask (whatever basis inputs are bought at, so BUY overrides
count) and scales it by each building's staffed capacity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketforge.functions.columns import money_sum


def consumption_baskets(baskets: DataFrame) -> DataFrame:
    """The tiers' provision baskets, one row per distinct line."""
    return baskets.select("EmployeeType", "Provision", F.col("RatePer100").cast("double")).distinct()


MARKET_KEYS = ("CX",)


def provision_costs(baskets: DataFrame, prices: DataFrame, keys=MARKET_KEYS) -> DataFrame:
    """Each basket line priced at the ask: TotalCost = RatePer100 x AskPrice.

    The basket table is small and fixed, so it is broadcast against the price
    table; lines whose provision has no price row drop out.  ``keys`` are the
    price table's market columns (the exchange, and any scenario) carried along.
    """
    lines = consumption_baskets(baskets)
    priced = prices.select(*keys, F.col("Ticker").alias("Provision"), "AskPrice")
    return (priced.join(F.broadcast(lines), "Provision")
            .select(*keys, "EmployeeType", "Provision", "RatePer100", "AskPrice",
                    (F.col("RatePer100") * F.col("AskPrice")).alias("TotalCost")))


def labor_cost_per_tier(baskets: DataFrame, prices: DataFrame, keys=MARKET_KEYS) -> DataFrame:
    """Daily provision cost of 100 workers of each tier.

    A null ask adds 0; a tier with no priced line has no row.
    """
    return (provision_costs(baskets, prices, keys)
            .groupBy(*keys, "EmployeeType")
            .agg(F.coalesce(money_sum("TotalCost"), F.lit(0.0)).alias("TotalCostPerDayPer100")))


def workforce_costs(buildings: DataFrame, workforces: DataFrame, tier_costs: DataFrame,
                    keys=MARKET_KEYS) -> DataFrame:
    """Daily labor cost of each staffed tier of each listed building.

    Tier costs hold one row per market and tier (bounded by the basket table
    times the markets priced), so they are broadcast.
    """
    listed = buildings.select(F.col("Ticker").alias("Building")).distinct()
    tiers = tier_costs.select(*keys, F.col("EmployeeType").alias("Level"), "TotalCostPerDayPer100")
    return (workforces.select("Building", "Level", F.col("Capacity").cast("bigint"))
            .join(listed, "Building", "left_semi")
            .join(F.broadcast(tiers), "Level")
            .select(*keys, "Building", "Level", "Capacity", "TotalCostPerDayPer100",
                    (F.col("Capacity") / F.lit(100.0) * F.col("TotalCostPerDayPer100"))
                    .alias("LaborCostPerDay")))


def building_labor_cost(workforce_cost_rows: DataFrame, keys=MARKET_KEYS) -> DataFrame:
    """Total daily labor cost per staffed building."""
    return (workforce_cost_rows.groupBy(*keys, "Building")
            .agg(money_sum("LaborCostPerDay").alias("TotalLaborCostPerDay")))


def building_provision_needs(buildings: DataFrame, workforces: DataFrame, baskets: DataFrame) -> DataFrame:
    """Units of each provision a fully staffed building consumes per day."""
    listed = buildings.select(F.col("Ticker").alias("Building")).distinct()
    lines = consumption_baskets(baskets).withColumnRenamed("EmployeeType", "Level")
    return (workforces.select("Building", "Level", "Capacity")
            .join(listed, "Building", "left_semi")
            .join(F.broadcast(lines), "Level")
            .groupBy("Building", "Provision")
            .agg(F.sum(F.col("Capacity") / F.lit(100.0) * F.col("RatePer100")).alias("UnitsPerDay")))


def tier_cost_history(baskets: DataFrame, candles: DataFrame) -> DataFrame:
    """Daily cost of each tier's basket at that day's closing prices, per exchange.

    Every daily candle of a provision contributes RatePer100 x Close to its
    tiers on that exchange and day.  The fixed basket table is broadcast, so
    the candles are read once and grouped by exchange, tier and day.
    PricedProvisions counts the basket lines that had a candle that day.
    """
    lines = consumption_baskets(baskets).withColumnRenamed("Provision", "Ticker")
    return (candles.select("Ticker", "CX", F.to_date("ts").alias("Day"), "Close")
            .join(F.broadcast(lines), "Ticker")
            .groupBy("CX", "EmployeeType", "Day")
            .agg(money_sum(F.col("RatePer100") * F.col("Close")).alias("CostPer100"),
                 F.count(F.lit(1)).alias("PricedProvisions")))
