"""Whole production-economics jobs over a data folder.

Each job takes a session, the folder holding the landed tables and its
parameters, and returns one lazy DataFrame.  Defaults follow the usual
analysis: exchange CI1, inputs bought at the bid, outputs sold at the ask,
every user override applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketforge.operators import analysis as an
from marketforge.operators import books as bk
from marketforge.operators import candles as cn
from marketforge.operators import depth as dp
from marketforge.operators import graph as gr
from marketforge.operators import labor as lb
from marketforge.operators import pricing as pr
from marketforge.operators import profitability as pf
from marketforge.operators import recipes as rc
from marketforge.operators import screen as sc
from marketforge.sources.tables import Tables


@dataclass
class Market:
    """Parameters of one pricing of the recipe catalog."""

    cx: str = "CI1"
    buy: str = "BID"
    sell: str = "ASK"
    overrides: bool = True


class Economics:
    """The priced recipe model, built lazily from the tables.

    ``source`` is a data folder, or an object with one frame per table it reads.
    Every frame is keyed by exchange (CX).  ``exchanges`` prices several
    exchanges in one plan; by default only the market's exchange is priced.
    """

    def __init__(self, spark: SparkSession, source, market: Market | None = None,
                 exchanges: tuple[str, ...] | None = None):
        self.t = Tables(spark, source) if isinstance(source, str) else source
        self.m = market or Market()
        self.exchanges = tuple(exchanges or (self.m.cx,))
        pr.basis_column(self.m.buy)
        pr.basis_column(self.m.sell)
        if self.m.overrides:
            pr.check_override_conflicts(self.t.price_overrides, self.exchanges)

    def prices(self) -> DataFrame:
        overrides = self.t.price_overrides if self.m.overrides else None
        return pr.market_prices(self.t.price_board, overrides, self.exchanges)

    def tier_costs(self) -> DataFrame:
        return lb.labor_cost_per_tier(self.t.provision_baskets, self.prices())

    def workforce_costs(self) -> DataFrame:
        return lb.workforce_costs(self.t.buildings, self.t.workforces, self.tier_costs())

    def building_labor(self) -> DataFrame:
        return lb.building_labor_cost(self.workforce_costs())

    def sides(self) -> DataFrame:
        return rc.recipe_sides(self.t.recipes)

    def inputs(self) -> DataFrame:
        return rc.recipe_inputs(self.sides(), extra=("RecipeOutputs",))

    def outputs(self) -> DataFrame:
        return rc.recipe_outputs(self.sides())

    def input_costs(self, bases=None) -> DataFrame:
        return pf.input_costs(self.inputs(), self.prices(), bases or (self.m.buy,))

    def output_revenues(self, bases=None) -> DataFrame:
        return pf.output_revenues(self.outputs(), self.prices(), bases or (self.m.sell,))

    def costed(self, buys=None, sells=None) -> DataFrame:
        """Costed outputs with labor, for the given buy and sell bases."""
        outputs = pf.costed_outputs(self.input_costs(buys), self.output_revenues(sells))
        return pf.with_labor(outputs, self.building_labor())

    def profitability(self, keep=()) -> DataFrame:
        chosen = pf.choose_basis(self.costed(), self.m.buy, self.m.sell)
        return pf.recipe_profitability(chosen, keep)

    def rescaled(self, efficiency: float = 1.0) -> DataFrame:
        return pf.efficiency_rescale(self.profitability(), efficiency)

    def enriched(self, efficiency: float) -> DataFrame:
        return sc.building_enrichment(self.rescaled(efficiency), self.t.buildings)

    def liquid(self, efficiency: float) -> DataFrame:
        rolling = cn.rolling_avg_volume(cn.daily_candles_keyed(self.t.candles_raw))
        return sc.liquidity_enrichment(self.enriched(efficiency), cn.latest_avg_volume(rolling),
                                       self.m.cx)

    def search_report(self, pattern: str, building: str, efficiencies: tuple[float, ...]) -> DataFrame:
        """One building's recipes whose text matches ``pattern``, at each efficiency."""
        found = self.profitability().where((F.col("Building") == building) & F.col("Recipe").rlike(pattern))
        return pr.stack_frames([pf.efficiency_rescale(found, efficiency).select(F.lit(float(efficiency)).alias("Efficiency"), "*")
                                for efficiency in efficiencies])


def _econ(spark, data_dir, cx="CI1", buy="BID", sell="ASK", overrides=True) -> Economics:
    return Economics(spark, data_dir, Market(cx, buy, sell, overrides))


# Prices -------------------------------------------------------------------

def exchange_quotes(spark: SparkSession, data_dir: str, cx: str = "CI1") -> DataFrame:
    """One exchange's average, ask and bid for every board ticker."""
    return pr.exchange_quotes(Tables(spark, data_dir).price_board, cx)


def evaluated_prices(spark: SparkSession, data_dir: str, cx: str = "CI1") -> DataFrame:
    """One exchange's quotes after every user override."""
    return _econ(spark, data_dir, cx).prices().select(
        "Ticker", "CX", "AveragePrice", "AskPrice", "BidPrice")


def price_overrides(spark: SparkSession, data_dir: str, cx: str = "CI1") -> DataFrame:
    """Evaluated quotes with flags marking the overridden sides."""
    t = Tables(spark, data_dir)
    pr.check_override_conflicts(t.price_overrides, [cx])
    return pr.price_overrides(t.price_board, t.price_overrides, cx)


def override_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unusable or contradictory override row, with its reason."""
    t = Tables(spark, data_dir)
    return pr.override_validation(t.price_overrides, t.price_board, t.exchanges)


def exchange_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board in long form over all exchanges, tagged with currencies."""
    t = Tables(spark, data_dir)
    return pr.exchange_currency(t.price_board, t.exchanges)


# Labor --------------------------------------------------------------------

def consumption_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision rates per 100 workers per day for every tier."""
    return lb.consumption_baskets(Tables(spark, data_dir).provision_baskets)


def provision_costs(spark: SparkSession, data_dir: str, cx: str = "CI1") -> DataFrame:
    """Basket lines priced at the exchange's ask."""
    e = _econ(spark, data_dir, cx)
    return lb.provision_costs(e.t.provision_baskets, e.prices()).drop("CX")


def labor_cost_per_tier(spark: SparkSession, data_dir: str, cx: str = "CI1") -> DataFrame:
    """Daily provision cost of 100 workers per tier."""
    return _econ(spark, data_dir, cx).tier_costs().drop("CX")


def workforce_costs(spark: SparkSession, data_dir: str, cx: str = "CI1") -> DataFrame:
    """Daily labor cost of each staffed tier of each building."""
    return _econ(spark, data_dir, cx).workforce_costs().drop("CX")


def building_labor_cost(spark: SparkSession, data_dir: str, cx: str = "CI1") -> DataFrame:
    """Total daily labor cost per staffed building."""
    return _econ(spark, data_dir, cx).building_labor().drop("CX")


def building_provision_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each provision a fully staffed building uses per day."""
    t = Tables(spark, data_dir)
    return lb.building_provision_needs(t.buildings, t.workforces, t.provision_baskets)


# Recipes ------------------------------------------------------------------

def recipe_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipe text and its input and output sides per distinct recipe row."""
    return rc.recipe_sides(Tables(spark, data_dir).recipes)


def recipe_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per well-formed input item."""
    return rc.recipe_inputs(rc.recipe_sides(Tables(spark, data_dir).recipes))


def recipe_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per well-formed output item."""
    return rc.recipe_outputs(rc.recipe_sides(Tables(spark, data_dir).recipes))


def recipe_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and units per day of each recipe output at full efficiency."""
    return rc.recipe_throughput(recipe_outputs(spark, data_dir))


def priced_inputs(spark: SparkSession, data_dir: str, cx: str = "CI1", buy: str = "BID") -> DataFrame:
    """Input lines valued at the buy basis."""
    e = _econ(spark, data_dir, cx, buy=buy)
    return pf.priced_inputs(rc.recipe_inputs(e.sides()), e.prices(), buy).drop("CX")


def priced_outputs(spark: SparkSession, data_dir: str, cx: str = "CI1", sell: str = "ASK") -> DataFrame:
    """Recipe outputs valued at the sell basis."""
    e = _econ(spark, data_dir, cx, sell=sell)
    return pf.priced_outputs(rc.recipe_throughput(e.outputs()), e.prices(), sell).drop("CX")


def recipe_input_cost(spark: SparkSession, data_dir: str, cx: str = "CI1", buy: str = "BID") -> DataFrame:
    """Input cost of one run of each recipe."""
    e = _econ(spark, data_dir, cx, buy=buy)
    return e.input_costs().select("Building", "Duration", "Recipe", "RecipeOutputs",
                                  F.col(f"InputCostPerRun_{buy.upper()}").alias("InputCostPerRun"))


def recipe_output_revenue(spark: SparkSession, data_dir: str, cx: str = "CI1", buy: str = "BID",
                          sell: str = "ASK") -> DataFrame:
    """Revenue per run and throughput of each output of each costed recipe."""
    e = _econ(spark, data_dir, cx, buy, sell)
    costed = pf.choose_basis(pf.costed_outputs(e.input_costs(), e.output_revenues()), buy, sell)
    return costed.select("Building", "Duration", "Recipe", "InputCostPerRun", "OutputMaterial",
                         "OutputQuantity", "RunsPerDay", "UnitsPerDay", "RevenuePerRun")


def recipe_labor(spark: SparkSession, data_dir: str, cx: str = "CI1", buy: str = "BID",
                 sell: str = "ASK") -> DataFrame:
    """Costed recipe outputs with their building's daily labor cost."""
    return (_econ(spark, data_dir, cx, buy, sell).costed()
            .select("Building", "Duration", "Recipe", "OutputMaterial", "RunsPerDay",
                    "TotalLaborCostPerDay"))


def recipe_profitability(spark: SparkSession, data_dir: str, cx: str = "CI1", buy: str = "BID",
                         sell: str = "ASK", overrides: bool = True) -> DataFrame:
    """Daily revenue, cost and profit of every recipe output at full efficiency."""
    return _econ(spark, data_dir, cx, buy, sell, overrides).profitability()


def efficiency_rescale(spark: SparkSession, data_dir: str, efficiency: float = 1.0, cx: str = "CI1",
                       buy: str = "BID", sell: str = "ASK") -> DataFrame:
    """Recipe profitability at a production efficiency other than 100%."""
    return _econ(spark, data_dir, cx, buy, sell).rescaled(efficiency)


def recipe_search(spark: SparkSession, data_dir: str, pattern: str = "FUE", building: str = "RFY",
                  efficiency: float = 1.0, cx: str = "CI1", buy: str = "BID",
                  sell: str = "ASK") -> DataFrame:
    """One building's recipes whose text matches a regular expression."""
    rows = _econ(spark, data_dir, cx, buy, sell).rescaled(efficiency)
    return rows.where((F.col("Building") == building) & F.col("Recipe").rlike(pattern))


def recipe_search_report(spark: SparkSession, data_dir: str, pattern: str = "FUE",
                         building: str = "RFY", efficiencies: tuple[float, ...] = (1.0, 1.25),
                         cx: str = "CI1", buy: str = "BID", sell: str = "ASK") -> DataFrame:
    """Matching recipes of one building at several efficiencies side by side."""
    return _econ(spark, data_dir, cx, buy, sell).search_report(pattern, building, efficiencies)


# Screen -------------------------------------------------------------------

def building_enrichment(spark: SparkSession, data_dir: str, efficiency: float = 1.40,
                        cx: str = "CI1", buy: str = "BID", sell: str = "ASK") -> DataFrame:
    """Rescaled recipe profitability with building expertise."""
    return _econ(spark, data_dir, cx, buy, sell).enriched(efficiency)


def liquidity_enrichment(spark: SparkSession, data_dir: str, efficiency: float = 1.40,
                         cx: str = "CI1", buy: str = "BID", sell: str = "ASK") -> DataFrame:
    """Enriched rows with the output's latest seven-day mean volume on the exchange."""
    return _econ(spark, data_dir, cx, buy, sell).liquid(efficiency)


def opportunity_screen(spark: SparkSession, data_dir: str, efficiency: float = 1.40,
                       cx: str = "CI1", buy: str = "BID", sell: str = "ASK",
                       expertise: str = "MANUFACTURING", excluded=("SPF",),
                       min_volume: float = 750000, max_cost: float = 60000,
                       overrides: bool = True) -> DataFrame:
    """Liquid, affordable manufacturing opportunities."""
    liquid = _econ(spark, data_dir, cx, buy, sell, overrides).liquid(efficiency)
    return sc.opportunity_screen(liquid, expertise, excluded, min_volume, max_cost)


def top_opportunities(spark: SparkSession, data_dir: str, efficiency: float = 1.40,
                      cx: str = "CI1", buy: str = "BID", sell: str = "ASK", k: int = 20,
                      expertise: str = "MANUFACTURING", excluded=("SPF",),
                      min_volume: float = 750000, max_cost: float = 60000,
                      overrides: bool = True) -> DataFrame:
    """The k most profitable screened recipe outputs (the flagship report).

    ``overrides=False`` prices from the board alone, ignoring the user's overrides.
    """
    screened = opportunity_screen(spark, data_dir, efficiency, cx, buy, sell, expertise,
                                  excluded, min_volume, max_cost, overrides)
    return sc.top_opportunities(screened, k)


def recipe_quarantine(spark: SparkSession, data_dir: str, clean_path: str | None = None,
                      quarantine_path: str | None = None) -> DataFrame:
    """Validate the recipe catalog; write clean and quarantined rows; return the quarantine."""
    from marketforge.sources.stored import write_and_read
    t = Tables(spark, data_dir)
    clean, quarantine = rc.recipe_quarantine_checks(t.recipes, t.buildings, t.materials)
    write_and_read(spark, clean, clean_path, "recipes_clean")
    return write_and_read(spark, quarantine, quarantine_path, "recipes_quarantine")


# What-if analyses -----------------------------------------------------------

def efficiency_sweep(spark: SparkSession, data_dir: str,
                     efficiencies: tuple[float, ...] = (0.5, 0.75, 1.0, 1.25, 1.4, 1.5, 1.75, 2.0),
                     cx: str = "CI1", buy: str = "BID", sell: str = "ASK") -> DataFrame:
    """Profitability of every recipe output across a range of efficiencies."""
    return an.efficiency_sweep(_econ(spark, data_dir, cx, buy, sell).profitability(), list(efficiencies))


def breakeven_efficiency(spark: SparkSession, data_dir: str, cx: str = "CI1", buy: str = "BID",
                         sell: str = "ASK") -> DataFrame:
    """Efficiency at which each recipe output stops losing money."""
    return an.breakeven_efficiency(_econ(spark, data_dir, cx, buy, sell).profitability())


def building_best_recipe(spark: SparkSession, data_dir: str, efficiency: float = 1.0,
                         cx: str = "CI1", buy: str = "BID", sell: str = "ASK") -> DataFrame:
    """The most profitable recipe output of each building."""
    return an.building_best_recipe(_econ(spark, data_dir, cx, buy, sell).rescaled(efficiency))


def cheapest_producer(spark: SparkSession, data_dir: str, cx: str = "CI1", buy: str = "BID",
                      sell: str = "ASK") -> DataFrame:
    """The cheapest recipe for each good, compared with buying it."""
    e = _econ(spark, data_dir, cx, buy, sell)
    return an.cheapest_producer(e.profitability(), e.prices().drop("CX"))


def building_construction_cost(spark: SparkSession, data_dir: str, cx: str = "CI1",
                               buy: str = "BID") -> DataFrame:
    """Construction material cost of each building at current prices."""
    e = _econ(spark, data_dir, cx, buy=buy)
    return an.building_construction_cost(e.t.buildings, e.t.building_costs, e.prices(), buy)


def building_payback_days(spark: SparkSession, data_dir: str, cx: str = "CI1", buy: str = "BID",
                          sell: str = "ASK", efficiency: float = 1.0) -> DataFrame:
    """Days of running each building's best recipe to repay its construction."""
    e = _econ(spark, data_dir, cx, buy, sell)
    construction = an.building_construction_cost(e.t.buildings, e.t.building_costs, e.prices(), buy)
    return an.building_payback_days(construction, an.building_best_recipe(e.rescaled(efficiency)))


def override_impact(spark: SparkSession, data_dir: str, cx: str = "CI1", buy: str = "BID",
                    sell: str = "ASK") -> DataFrame:
    """Change in each recipe output's daily profit caused by the user's overrides.

    Prices with and without overrides are stacked under a Scenario key, so
    the recipe chain runs once for both.
    """
    e = _econ(spark, data_dir, cx, buy, sell, overrides=True)
    keys = ("Scenario", "CX")
    prices = (pr.market_prices(e.t.price_board, e.t.price_overrides, [cx])
              .withColumn("Scenario", F.lit("with"))
              .unionByName(pr.market_prices(e.t.price_board, None, [cx])
                           .withColumn("Scenario", F.lit("without"))))
    tiers = lb.labor_cost_per_tier(e.t.provision_baskets, prices, keys)
    labor = lb.building_labor_cost(lb.workforce_costs(e.t.buildings, e.t.workforces, tiers, keys), keys)
    costed = pf.costed_outputs(pf.input_costs(e.inputs(), prices, (buy,), keys),
                               pf.output_revenues(e.outputs(), prices, (sell,), keys), keys)
    profit = pf.recipe_profitability(pf.choose_basis(pf.with_labor(costed, labor, keys), buy, sell),
                                     keep=("Scenario",))
    return an.override_impact(profit.where(F.col("Scenario") == "with"),
                              profit.where(F.col("Scenario") == "without"))


def price_basis_matrix(spark: SparkSession, data_dir: str, cx: str = "CI1") -> DataFrame:
    """Recipe profit under every pair of buy and sell price basis.

    Costs and revenues of all three bases come out of one aggregation each;
    the nine pairs are a literal array exploded over the costed rows.
    """
    bases = ("BID", "ASK", "AVERAGE")
    e = _econ(spark, data_dir, cx)
    pairs = F.array(*[F.struct(F.lit(b).alias("BuyBasis"), F.lit(s).alias("SellBasis"))
                      for b in bases for s in bases])
    costed = e.costed(bases, bases).select("*", F.inline(pairs))
    chosen = pf.choose_basis(costed, F.col("BuyBasis"), F.col("SellBasis"))
    return (pf.recipe_profitability(chosen, keep=("BuyBasis", "SellBasis"))
            .select("BuyBasis", "SellBasis", "Building", "Duration", "Recipe", "OutputMaterial",
                    "InputCostPerRun", "RevenuePerRun", "ProfitPerDay"))


def all_exchange_profitability(spark: SparkSession, data_dir: str, buy: str = "BID",
                               sell: str = "ASK") -> DataFrame:
    """Recipe profitability on every exchange, each in its own currency.

    One plan prices all exchanges, with the exchange as a key of every join.
    """
    e = Economics(spark, data_dir, Market("CI1", buy, sell, True), exchanges=pr.exchange_codes(Tables(spark, data_dir).exchanges))
    currencies = e.t.exchanges.select(F.col("ExchangeCode").alias("CX"), "Currency")
    return (e.profitability(keep=("CX",)).join(F.broadcast(currencies), "CX")
            .select("CX", "Currency", *pf.PROFIT_COLUMNS))


# Recipe graph -----------------------------------------------------------------

def _lines(tables: Tables):
    sides = rc.recipe_sides(tables.recipes)
    return gr.recipe_lines(rc.recipe_inputs(sides), rc.recipe_outputs(sides))


def production_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production depth of every catalog good."""
    tables = Tables(spark, data_dir)
    return gr.production_tier(*_lines(tables), tables.materials)


def upstream_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every good needed, directly or indirectly, to make each catalog good."""
    tables = Tables(spark, data_dir)
    return gr.upstream_materials(*_lines(tables), tables.materials)


def raw_material_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of every raw good needed to make one unit of each catalog good."""
    tables = Tables(spark, data_dir)
    return gr.raw_material_bill(*_lines(tables), tables.materials)


def make_or_buy_cost(spark: SparkSession, data_dir: str, cx: str = "CI1", buy: str = "BID") -> DataFrame:
    """Cheapest unit cost of every good, bought or made through any chain of recipes."""
    e = _econ(spark, data_dir, cx, buy=buy)
    ins, outs = _lines(e.t)
    return gr.make_or_buy_cost(ins, outs, e.prices().drop("CX"), e.building_labor().drop("CX"),
                               pr.basis_column(buy))


# Against the books ----------------------------------------------------------

def book_depth_profit(spark: SparkSession, data_dir: str, cx: str = "CI1") -> DataFrame:
    """Daily profit of every recipe if a day's goods were traded at once against the orders in the books.

    Unlike a price times a quantity this counts how thin a market is: inputs are
    bought from the cheapest asks upward, outputs sold to the highest bids downward.
    """
    model = _econ(spark, data_dir, cx)
    key = ["Building", "Duration", "Recipe"]
    sides = model.sides().where("Duration > 0").dropDuplicates(key)

    def daily(items: DataFrame, side: str, kind: str) -> DataFrame:
        return (items.where(F.col(f"{kind}Material").isNotNull())
                .groupBy(*key, F.lit(side).alias("Side"), F.col(f"{kind}Material").alias("Ticker"))
                .agg((F.sum(f"{kind}Quantity") * rc.runs_per_day(F.first("Duration"))).alias("quantity")))

    wanted = daily(rc.recipe_inputs(sides), "ask", "Input").unionByName(daily(rc.recipe_outputs(sides), "bid", "Output"))
    orders = dp.newest_orders(bk.dedup(bk.both_sides(model.t.asks, model.t.bids)), cx)
    traded = dp.trade_at_once(wanted, dp.depth_curve(orders))
    bought, sold = F.col("Side") == "ask", F.col("Side") == "bid"
    short = F.coalesce(F.max(F.when(bought, F.col("traded") < F.col("quantity"))), F.lit(True))
    totals = (traded.groupBy(*key)
              .agg(F.when(~short, F.sum(F.when(bought, F.col("value")))).alias("InputCostPerDay"),
                   F.sum(F.when(sold, F.col("value"))).alias("RevenuePerDay"),
                   F.sum(F.when(sold, F.col("quantity") - F.col("traded"))).alias("UnsoldUnits"),
                   F.count_if(bought).alias("inputs"), F.count_if(sold).alias("outputs"))
              .where("inputs > 0 and outputs > 0"))
    return (totals.join(model.building_labor().drop("CX"), "Building")
            .select("Building", F.col("Duration").cast("double").alias("Duration"), "Recipe", "InputCostPerDay", "RevenuePerDay",
                    "UnsoldUnits", "TotalLaborCostPerDay",
                    (F.col("RevenuePerDay") - F.col("InputCostPerDay") - F.col("TotalLaborCostPerDay")).alias("ProfitPerDay")))
