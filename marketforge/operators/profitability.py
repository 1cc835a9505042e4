"""Recipe cost, revenue and daily profit.

The chain prices input lines, sums them per run *before* fanning out to
outputs (otherwise totals multiply), values each output, attaches the
building's labor cost and derives the daily figures.  A multi-output recipe
gives one row per output, each carrying the whole input and labor cost; never
sum profit across those rows.

The chain is keyed by market columns (the exchange, and optionally a
scenario): pricing several exchanges or scenarios is one plan with the market
as a join key, not one plan per market.  Costs and revenues for several price
bases are computed side by side in the same aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketforge.functions.columns import money_sum
from marketforge.operators.labor import MARKET_KEYS
from marketforge.operators.pricing import PRICE_BASIS_COLUMNS, basis_column
from marketforge.operators.recipes import runs_per_day

PROFIT_COLUMNS = [
    "Building", "Duration", "InputCostPerRun", "Recipe", "RunsPerDay", "UnitsPerDay",
    "OutputMaterial", "RevenuePerRun", "OutputQuantity", "RevenuePerDay", "InputCostPerDay",
    "TotalLaborCostPerDay", "TotalCostPerDay", "CostPerUnit", "ProfitPerDay",
]

RECIPE_OUTPUT_KEY = ["Building", "Duration", "Recipe", "OutputMaterial"]
RUN_KEY = ["Building", "Duration", "Recipe"]


def priced_inputs(inputs: DataFrame, prices: DataFrame, buy: str = "BID", keys=MARKET_KEYS) -> DataFrame:
    """Each input line valued at the buy basis; unpriced tickers drop out."""
    price = prices.select(*keys, F.col("Ticker").alias("InputMaterial"),
                          F.col(basis_column(buy)).alias("BuyPrice"))
    return (inputs.join(price, "InputMaterial")
            .select(*keys, "Key", "Building", "Duration", "Recipe", "InputMaterial", "InputQuantity",
                    "BuyPrice", (F.col("InputQuantity") * F.col("BuyPrice")).alias("LineCost")))


def priced_outputs(throughput: DataFrame, prices: DataFrame, sell: str = "ASK", keys=MARKET_KEYS) -> DataFrame:
    """Each recipe output valued at the sell basis; a null price earns 0."""
    price = prices.select(*keys, F.col("Ticker").alias("OutputMaterial"),
                          F.col(basis_column(sell)).alias("SellPrice"))
    return (throughput.join(price, "OutputMaterial")
            .select(*keys, "Key", "Building", "Duration", "Recipe", "OutputMaterial", "OutputQuantity",
                    "SellPrice",
                    F.coalesce(F.col("OutputQuantity") * F.col("SellPrice"), F.lit(0.0))
                    .alias("RevenuePerRun")))


def _basis_suffix(basis: str) -> str:
    return basis.upper()


def input_costs(inputs: DataFrame, prices: DataFrame, bases=("BID",), keys=MARKET_KEYS) -> DataFrame:
    """Input cost of one run per market, building, duration and recipe, per buy basis.

    Columns: keys, Building, Duration (double), Recipe, RecipeOutputs and
    ``InputCostPerRun_<BASIS>`` for each basis.  Null line costs add 0; a
    recipe needs at least one priced input line to get a row.
    """
    cols = {b: basis_column(b) for b in bases}
    price = prices.select(*keys, F.col("Ticker").alias("InputMaterial"), *set(cols.values()))
    return (inputs.join(price, "InputMaterial")
            .groupBy(*keys, *RUN_KEY, "RecipeOutputs")
            .agg(*[F.coalesce(money_sum(F.col("InputQuantity") * F.col(c)), F.lit(0.0))
                   .alias(f"InputCostPerRun_{_basis_suffix(b)}") for b, c in cols.items()])
            .withColumn("Duration", F.col("Duration").cast("double")))


def output_revenues(outputs: DataFrame, prices: DataFrame, bases=("ASK",), keys=MARKET_KEYS) -> DataFrame:
    """Quantity and revenue per run of each priced output ticker, per sell basis.

    An output listed twice is summed first.  Columns: keys, Building,
    Duration (double), Recipe, OutputMaterial, OutputQuantity and
    ``RevenuePerRun_<BASIS>`` for each basis (0 for a null price).
    """
    cols = {b: basis_column(b) for b in bases}
    quantities = (outputs.where(F.col("OutputMaterial").isNotNull())
                  .groupBy(*RUN_KEY, "OutputMaterial")
                  .agg(F.sum("OutputQuantity").alias("OutputQuantity")))
    price = prices.select(*keys, F.col("Ticker").alias("OutputMaterial"), *set(cols.values()))
    return (quantities.join(price, "OutputMaterial")
            .select(*keys, *RUN_KEY, "OutputMaterial", "OutputQuantity",
                    *[F.coalesce(F.col("OutputQuantity") * F.col(c), F.lit(0.0))
                      .alias(f"RevenuePerRun_{_basis_suffix(b)}") for b, c in cols.items()])
            .withColumn("Duration", F.col("Duration").cast("double")))


def costed_outputs(costs: DataFrame, revenues: DataFrame, keys=MARKET_KEYS) -> DataFrame:
    """Each priced output of each costed recipe, with runs and units per day."""
    return (costs.drop("RecipeOutputs").join(revenues, [*keys, *RUN_KEY])
            .withColumn("RunsPerDay", runs_per_day(F.col("Duration")))
            .withColumn("UnitsPerDay", F.col("RunsPerDay") * F.col("OutputQuantity")))


def with_labor(costed: DataFrame, labor: DataFrame, keys=MARKET_KEYS) -> DataFrame:
    """Keep outputs of staffed buildings and attach their daily labor cost."""
    return costed.join(labor.select(*keys, "Building", "TotalLaborCostPerDay"), [*keys, "Building"])


def choose_basis(df: DataFrame, buy: str | Column = "BID", sell: str | Column = "ASK") -> DataFrame:
    """Name one buy and one sell basis InputCostPerRun and RevenuePerRun.

    ``buy`` and ``sell`` are basis names or columns holding basis names.
    """
    def pick(prefix: str, basis) -> Column:
        if isinstance(basis, str):
            return F.col(f"{prefix}_{_basis_suffix(basis)}")
        options = [b for b in PRICE_BASIS_COLUMNS if f"{prefix}_{b}" in df.columns]
        expr = None
        for b in options:
            expr = (F.when(basis == b, F.col(f"{prefix}_{b}")) if expr is None
                    else expr.when(basis == b, F.col(f"{prefix}_{b}")))
        return expr
    return df.withColumn("InputCostPerRun", pick("InputCostPerRun", buy)) \
        .withColumn("RevenuePerRun", pick("RevenuePerRun", sell))


def _daily_figures(df: DataFrame, duration: Column, keep=()) -> DataFrame:
    """Recompute every duration-dependent column from ``duration``.

    Each step reads the columns written by the step before, so the new
    duration is applied exactly once.
    """
    return (df.withColumn("Duration", duration)
            .withColumn("RunsPerDay", runs_per_day(F.col("Duration")))
            .withColumn("UnitsPerDay", F.col("RunsPerDay") * F.col("OutputQuantity"))
            .withColumn("RevenuePerDay", F.col("RevenuePerRun") * F.col("RunsPerDay"))
            .withColumn("InputCostPerDay", F.col("InputCostPerRun") * F.col("RunsPerDay"))
            .withColumn("TotalCostPerDay", F.col("InputCostPerDay") + F.col("TotalLaborCostPerDay"))
            .withColumn("CostPerUnit", F.try_divide(F.col("TotalCostPerDay"), F.col("UnitsPerDay")))
            .withColumn("ProfitPerDay", F.col("RevenuePerDay") - F.col("TotalCostPerDay"))
            .select(*keep, *PROFIT_COLUMNS))


def recipe_profitability(labelled: DataFrame, keep=()) -> DataFrame:
    """Daily revenue, cost and profit of each recipe output at full efficiency."""
    return _daily_figures(labelled, F.col("Duration").cast("double"), keep)


def check_efficiency(efficiency: float | None) -> float:
    """Reject a missing, non-numeric or non-positive efficiency."""
    if efficiency is None or isinstance(efficiency, bool):
        raise ValueError("efficiency must be a number above 0")
    value = float(efficiency)
    if not value > 0:
        raise ValueError(f"efficiency must be above 0, not {efficiency!r}")
    return value


def efficiency_rescale(profit: DataFrame, efficiency: float = 1.0, keep=()) -> DataFrame:
    """Profitability at another production efficiency.

    Duration shrinks by the factor; labor and per-run values stay fixed, so
    ProfitPerDay + TotalLaborCostPerDay and UnitsPerDay scale with it.
    """
    value = check_efficiency(efficiency)
    return _daily_figures(profit, F.col("Duration") / F.lit(value), keep)
