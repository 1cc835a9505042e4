"""Opportunity screening: expertise, liquidity, thresholds and the top-k report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCREEN_DROPPED = ("RevenuePerRun", "TotalLaborCostPerDay", "InputCostPerRun")
TIE_BREAKERS = ("Building", "Recipe", "OutputMaterial", "Duration")


def building_enrichment(profit: DataFrame, buildings: DataFrame) -> DataFrame:
    """Attach each listed building's expertise (null kept) to its recipe rows."""
    expertise = buildings.select(F.col("Ticker").alias("Building"), "Expertise")
    return profit.join(expertise, "Building").select(*profit.columns, "Expertise")


def liquidity_enrichment(enriched: DataFrame, latest_volume: DataFrame, cx: str = "CI1") -> DataFrame:
    """Attach the output's latest rolling mean volume on ``cx``; untraded outputs drop out."""
    vol = (latest_volume.where(F.col("CX") == cx)
           .select(F.col("Ticker").alias("OutputMaterial"), "Volume", "latest_ts"))
    return enriched.join(vol, "OutputMaterial").select(*enriched.columns, "Volume", "latest_ts")


def opportunity_screen(liquid: DataFrame, expertise: str = "MANUFACTURING",
                       excluded: tuple[str, ...] | list[str] = ("SPF",),
                       min_volume: float = 750000, max_cost: float = 60000) -> DataFrame:
    """Keep liquid, affordable outputs of one expertise; a null fails its test."""
    keep = ((F.col("Expertise") == F.lit(expertise))
            & (F.col("Volume") > F.lit(min_volume))
            & (F.col("TotalCostPerDay") < F.lit(max_cost)))
    if excluded:
        keep = keep & ~F.col("Building").isin(*excluded)
    return liquid.where(F.coalesce(keep, F.lit(False))).drop(*SCREEN_DROPPED)


def top_opportunities(screened: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most profitable rows; null profits last, ties broken by key.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    small merge, never a full sort.
    """
    return (screened.orderBy(F.col("ProfitPerDay").desc_nulls_last(), *TIE_BREAKERS)
            .limit(k))
