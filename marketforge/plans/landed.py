"""The daily report straight from landed feeds and the stored candle table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketforge.functions.columns import MILLIS_PER_DAY
from marketforge.operators import candles as cn
from marketforge.operators import screen as sc
from marketforge.plans.economics import Economics, Market
from marketforge.plans.market import refresh_candles
from marketforge.sources import feeds


@dataclass
class LandedTables:
    """The frames that the pricing model reads."""

    recipes: DataFrame
    buildings: DataFrame
    workforces: DataFrame
    price_board: DataFrame
    provision_baskets: DataFrame
    price_overrides: DataFrame | None = None


def landed_model(spark: SparkSession, paths: dict[str, str], baskets: DataFrame, overrides: DataFrame | None,
                 cx: str, buy: str, sell: str) -> Economics:
    """The pricing model over the CSV files of recipes, buildings, workforces and price_board."""
    catalog = {name: feeds.read_catalog_feed(spark, paths[name], name)
               for name in ("recipes", "buildings", "workforces")}
    tables = LandedTables(**catalog, price_board=feeds.read_price_board(spark, paths["price_board"]),
                          provision_baskets=baskets, price_overrides=overrides)
    return Economics(spark, tables, Market(cx, buy, sell, overrides is not None))


def landed_feed_analyses(spark: SparkSession, paths: dict[str, str], baskets: DataFrame, store: str,
                         overrides: DataFrame | None = None, cx: str = "CI1", buy: str = "BID", sell: str = "ASK",
                         pattern: str = "FUE", building: str = "RFY",
                         efficiencies: tuple[float, ...] = (1.0, 1.25)) -> DataFrame:
    """Price, labor and recipe analyses from today's files; returns one building's matching recipes.

    Prices, labor costs and the profitability of all recipes are stored below the
    folder ``store``, each in place of the last run's.  ``overrides`` are the caller's
    own; two different prices for the same side fail the job before anything is stored.
    """
    model = landed_model(spark, paths, baskets, overrides, cx, buy, sell)
    results = {"evaluated_prices": model.prices().select("Ticker", "CX", "AveragePrice", "AskPrice", "BidPrice"),
               "labor_cost_per_tier": model.tier_costs().drop("CX"),
               "building_labor_cost": model.building_labor().drop("CX"), "recipe_profitability": model.profitability()}
    for name, rows in results.items():
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{store}/{name}")
    return model.search_report(pattern, building, efficiencies)


def stored_volumes(candles: DataFrame) -> DataFrame:
    """Latest seven-day mean volume of each good in a stored daily candle table."""
    ts = F.col("ts")
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts)
    # Taken from the calendar fields, so the session's time zone plays no part.
    millis = F.unix_date(ts.cast("date")).cast("bigint") * MILLIS_PER_DAY + (seconds * 1000).cast("bigint")
    return cn.latest_avg_volume(cn.rolling_avg_volume(candles.withColumn("TimeEpochMs", millis)))


def landed_feed_report(spark: SparkSession, paths: dict[str, str], baskets: DataFrame, raw_candles: DataFrame,
                       candle_table: str, overrides: DataFrame | None = None, efficiency: float = 1.40,
                       cx: str = "CI1", buy: str = "BID", sell: str = "ASK", k: int = 20,
                       expertise: str = "MANUFACTURING", excluded=("SPF",), min_volume: float = 750000,
                       max_cost: float = 60000) -> DataFrame:
    """The k most profitable screened recipe outputs, from today's files.

    ``paths`` names the CSV files of recipes, buildings, workforces, materials
    and price_board.  The stored candle table is replaced by the catalog goods'
    candles first, and volumes come from it.  ``overrides`` are the caller's own
    price overrides; two different prices for the same side fail the job.
    """
    materials = feeds.read_text_feed(spark, paths["materials"])
    candles = refresh_candles(spark, raw_candles, materials, candle_table, cx)
    model = landed_model(spark, paths, baskets, overrides, cx, buy, sell)
    liquid = sc.liquidity_enrichment(model.enriched(efficiency), stored_volumes(candles), cx)
    return sc.top_opportunities(sc.opportunity_screen(liquid, expertise, excluded, min_volume, max_cost), k)
