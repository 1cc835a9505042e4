"""The recipe graph: production tiers, upstream goods and make-or-buy costs.

Each recipe is a hyper-edge from its input tickers to its output tickers.
The three analyses are fixed-point iterations expressed as a few joins and
aggregates per round.  The driver only loops over rounds and reads one
count per round; every round's result is checkpointed to the shared folder
(written once and read back) so lineage stays short and a lost executor
recomputes one round at most.
"""

from __future__ import annotations

import logging
from itertools import count as count_up

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketforge.functions.columns import SECONDS_PER_DAY
from marketforge.sources import stored

log = logging.getLogger(__name__)

RECIPE_ID = ["Key", "Building", "Duration"]
MAX_ROUNDS = 100


def shuffled(df: DataFrame) -> DataFrame:
    """Join this table by shuffling it: tables that grow with the catalog are never collected to be broadcast."""
    return df.hint("merge")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Store a round's result and read it back, to be joined by shuffling."""
    return shuffled(stored.materialize(df, name))


def recipe_lines(inputs: DataFrame, outputs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid input and output items of each distinct recipe, null tickers dropped."""
    ins = (inputs.where(F.col("InputMaterial").isNotNull())
           .select(*RECIPE_ID, F.col("InputMaterial").alias("Ticker"),
                   F.col("InputQuantity").alias("Quantity")))
    outs = (outputs.where(F.col("OutputMaterial").isNotNull())
            .select(*RECIPE_ID, F.col("OutputMaterial").alias("Ticker"),
                    F.col("OutputQuantity").alias("Quantity")))
    return ins, outs


def goods_tiers(ins: DataFrame, outs: DataFrame, materials: DataFrame) -> DataFrame:
    """``Ticker, Tier`` of every good that has a tier (least fixed point, round by round).

    Round 0 gives tier 0 to every ticker that no recipe outputs and to every
    output of a recipe without valid inputs.  Round k gives tier k to the
    untiered outputs of recipes whose inputs all got a tier; this assigns
    each ticker the least ``1 + max(input tiers)`` over its producers.
    """
    recipe_inputs = materialize(ins.select(*RECIPE_ID, "Ticker").distinct(), "tier_inputs")
    recipe_outputs = materialize(outs.select(*RECIPE_ID, "Ticker").distinct(), "tier_outputs")
    universe = shuffled(materials.select("Ticker").unionByName(recipe_inputs.select("Ticker"))
                        .unionByName(recipe_outputs.select("Ticker")).distinct())
    produced = recipe_outputs.select("Ticker").distinct()
    input_free = recipe_outputs.join(recipe_inputs.select(*RECIPE_ID).distinct(), RECIPE_ID, "left_anti")
    seeds = (universe.join(produced, "Ticker", "left_anti")
             .unionByName(input_free.select("Ticker")).distinct()
             .select("Ticker", F.lit(0).cast("bigint").alias("Tier")))
    tiers = materialize(seeds, "tiers")
    input_counts = materialize(recipe_inputs.groupBy(*RECIPE_ID).agg(F.count(F.lit(1)).alias("needed")),
                               "tier_input_counts")
    for round_no in count_up(1):
        ready = (recipe_inputs.join(tiers, "Ticker")
                 .groupBy(*RECIPE_ID).agg(F.count(F.lit(1)).alias("have"))
                 .join(input_counts, RECIPE_ID)
                 .where(F.col("have") == F.col("needed")))
        new = (recipe_outputs.join(ready.select(*RECIPE_ID), RECIPE_ID, "left_semi")
               .select("Ticker").distinct()
               .join(tiers, "Ticker", "left_anti")
               .select("Ticker", F.lit(round_no).cast("bigint").alias("Tier")))
        new = materialize(new, "tiers_new")
        if new.isEmpty():
            break
        # A union of file-backed rounds: later rounds re-read files, never replay plans.
        tiers = shuffled(tiers.unionByName(new))
    return tiers


def production_tier(ins: DataFrame, outs: DataFrame, materials: DataFrame) -> DataFrame:
    """Production depth and number of producing recipes of every catalog good."""
    producers = (outs.select(*RECIPE_ID, "Ticker").distinct()
                 .groupBy("Ticker").agg(F.count(F.lit(1)).alias("Producers")))
    return (shuffled(materials).select("Ticker")
            .join(goods_tiers(ins, outs, materials), "Ticker", "left")
            .join(shuffled(producers), "Ticker", "left")
            .select("Ticker", "Tier", F.coalesce("Producers", F.lit(0)).cast("bigint").alias("Producers")))


def raw_material_bill(ins: DataFrame, outs: DataFrame, materials: DataFrame) -> DataFrame:
    """Units of each raw good in one unit of each catalog good, through its whole chain.

    A good is made by the recipe that gives it its tier (the smallest recipe on
    a tie), so its inputs all have lower tiers.  One pass per tier, from the
    bottom up, adds up the finished bills of the inputs; no bill is made twice.
    """
    def amounts(lines: DataFrame) -> DataFrame:
        return (lines.where(F.col("Quantity") >= 1).groupBy(*RECIPE_ID, "Ticker")
                .agg(F.sum("Quantity").alias("Quantity")))

    needed = materialize(amounts(ins), "bill_inputs")
    made = materialize(amounts(outs), "bill_outputs")
    tiers = materialize(goods_tiers(needed, made, materials), "bill_tiers")
    reached = (needed.join(tiers, "Ticker", "left").groupBy(*RECIPE_ID)
               .agg(F.max("Tier").alias("highest"), F.bool_or(F.col("Tier").isNull()).alias("open"))
               .where(~F.col("open")).select(*RECIPE_ID, (F.col("highest") + 1).alias("Tier")))
    makers = (made.join(reached, RECIPE_ID).join(tiers, ["Ticker", "Tier"])
              .groupBy("Ticker", "Tier").agg(F.min(F.struct(*RECIPE_ID, F.col("Quantity").alias("Made"))).alias("recipe"))
              .select("Ticker", "Tier", "recipe.*"))
    parts = materialize(makers.join(needed.withColumnRenamed("Ticker", "Input"), RECIPE_ID)
                        .select("Ticker", "Tier", "Input", (F.col("Quantity") / F.col("Made")).alias("PerUnit")),
                        "bill_parts")
    bills = tiers.where(F.col("Tier") == 0).select(
        "Ticker", F.col("Ticker").alias("RawMaterial"), F.lit(1.0).alias("UnitsPerUnit"))
    for tier in range(1, (parts.agg(F.max("Tier")).first()[0] or 0) + 1):
        new = (parts.where(F.col("Tier") == tier).join(bills.withColumnRenamed("Ticker", "Input"), "Input")
               .groupBy("Ticker", "RawMaterial")
               .agg(F.sum(F.col("PerUnit") * F.col("UnitsPerUnit")).alias("UnitsPerUnit")))
        bills = shuffled(bills.unionByName(materialize(new, "bill_tier")))
    produced = tiers.where(F.col("Tier") > 0).join(materials.select("Ticker"), "Ticker", "left_semi")
    return bills.join(produced, "Ticker", "left_semi")


def upstream_materials(ins: DataFrame, outs: DataFrame, materials: DataFrame) -> DataFrame:
    """Every ticker from which each catalog good is reachable, with the fewest steps.

    Breadth-first search over all targets at once: round d extends every
    path found in round d-1 by one edge and keeps only (good, upstream)
    pairs not seen before, so the first depth found is the least.
    """
    edges = (shuffled(ins).select(*RECIPE_ID, F.col("Ticker").alias("Upstream"))
             .join(outs.select(*RECIPE_ID, F.col("Ticker").alias("Via")), RECIPE_ID)
             .select("Upstream", "Via").distinct())
    edges = materialize(edges, "recipe_edges")
    targets = materials.select(F.col("Ticker").alias("Via")).distinct()
    frontier = materialize(edges.join(targets, "Via", "left_semi")
                           .select(F.col("Via").alias("Ticker"), "Upstream",
                                   F.lit(1).cast("bigint").alias("Depth")), "upstream_frontier")
    found = frontier
    for depth in count_up(2):
        step = (frontier.select("Ticker", F.col("Upstream").alias("Via"))
                .join(edges, "Via")
                .select("Ticker", "Upstream").distinct()
                .join(found.select("Ticker", "Upstream"), ["Ticker", "Upstream"], "left_anti")
                .select("Ticker", "Upstream", F.lit(depth).cast("bigint").alias("Depth")))
        step = materialize(step, "upstream_frontier")
        if step.isEmpty():
            break
        found = shuffled(found.unionByName(step))
        frontier = step
    return found


def make_or_buy_cost(ins: DataFrame, outs: DataFrame, prices: DataFrame, labor: DataFrame,
                     buy_column: str = "BidPrice", tolerance: float = 1e-9,
                     max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Cheapest unit cost of every good: buy it, or make it from cheapest-sourced inputs.

    Round k+1 costs each usable recipe from the round-k input costs and takes,
    per output, the least of the buy price and the recipe costs.  Iteration
    stops when no cost moves by more than ``tolerance`` (relative).
    """
    usable = shuffled(outs.select(*RECIPE_ID).distinct()
                      .where(F.col("Duration") > 0)
                      .join(labor.select("Building", "TotalLaborCostPerDay"), "Building"))
    recipe_labor = usable.select(
        *RECIPE_ID,
        (F.col("TotalLaborCostPerDay") * F.col("Duration") / F.lit(float(SECONDS_PER_DAY))).alias("L"))
    out_q = materialize(outs.join(usable.select(*RECIPE_ID), RECIPE_ID, "left_semi")
                        .groupBy(*RECIPE_ID, "Ticker").agg(F.sum("Quantity").alias("Q")), "recipe_yields")
    in_lines = materialize(ins.join(usable.select(*RECIPE_ID), RECIPE_ID, "left_semi"), "recipe_inputs")
    needed = in_lines.groupBy(*RECIPE_ID).agg(F.count(F.lit(1)).alias("needed"))
    recipe_labor = materialize(recipe_labor.join(needed, RECIPE_ID, "left")
                               .withColumn("needed", F.coalesce("needed", F.lit(0))), "recipe_labor")
    buy = materialize(prices.where(F.col(buy_column).isNotNull())
                      .select("Ticker", F.col(buy_column).alias("C0")), "buy_prices")

    def best_recipe_costs(costs: DataFrame) -> DataFrame:
        priced = (in_lines.join(costs.select("Ticker", "Cost"), "Ticker")
                  .groupBy(*RECIPE_ID)
                  .agg(F.count(F.lit(1)).alias("have"),
                       F.sum(F.col("Quantity") * F.col("Cost")).alias("input_cost")))
        complete = (recipe_labor.join(priced, RECIPE_ID, "left")
                    .where(F.coalesce("have", F.lit(0)) == F.col("needed"))
                    .select(*RECIPE_ID, (F.coalesce("input_cost", F.lit(0.0)) + F.col("L")).alias("run")))
        per_unit = (out_q.join(complete, RECIPE_ID)
                    .select("Ticker", "Key", F.try_divide(F.col("run"), F.col("Q").cast("double"))
                            .alias("unit"))
                    .where(F.col("unit").isNotNull()))
        return (per_unit.groupBy("Ticker")
                .agg(F.min(F.struct("unit", "Key")).alias("b"))
                .select("Ticker", F.col("b.unit").alias("made"), F.col("b.Key").alias("MadeBy")))

    def next_costs(costs: DataFrame) -> DataFrame:
        best = best_recipe_costs(costs)
        return (buy.join(best, "Ticker", "full")
                .select("Ticker", F.least("C0", "made").alias("Cost"), "C0", "made", "MadeBy"))

    costs = buy.select("Ticker", F.col("C0").alias("Cost"))
    final = buy.select("Ticker", F.col("C0").alias("Cost"), "C0", F.lit(None).cast("double").alias("made"),
                       F.lit(None).cast("string").alias("MadeBy"))
    for round_no in range(1, max_rounds + 1):
        step = (next_costs(costs)
                .join(costs.select("Ticker", F.col("Cost").alias("prev")), "Ticker", "full")
                .select("Ticker", "Cost", "C0", "made", "MadeBy",
                        (F.col("prev").isNull() | F.col("Cost").isNull()
                         | (F.abs(F.col("Cost") - F.col("prev"))
                            > F.lit(tolerance) * F.greatest(F.abs("prev"), F.lit(1e-300))))
                        .alias("moved")))
        step = materialize(step, "make_or_buy_round")
        nxt = step.where(F.col("Cost").isNotNull()).select("Ticker", "Cost")
        changed = not step.where("moved").isEmpty()
        log.info("make-or-buy round %d: costs still moving: %s", round_no, changed)
        costs, final = nxt, step.where(F.col("Cost").isNotNull())
        if not changed:
            break
    return final.select(
        "Ticker", F.col("Cost").alias("UnitCost"),
        F.when(F.col("C0").isNull() | (F.col("made") < F.col("C0")), F.col("MadeBy")).alias("MadeBy"))
