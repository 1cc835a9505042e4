"""Candle-based market statistics over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketforge.operators import candles as cn
from marketforge.session import job_dir
from marketforge.sources import history as hs
from marketforge.sources.stored import write_and_read
from marketforge.sources.tables import Tables


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cn.daily_candles_keyed(Tables(spark, data_dir).candles_raw)


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily candle per ticker, exchange and day (latest fetch wins)."""
    return cn.daily_candles(Tables(spark, data_dir).candles_raw)


def rolling_avg_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling mean of integer daily volume per ticker and exchange."""
    return cn.rolling_avg_volume(_keyed(spark, data_dir))


def latest_avg_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest seven-day mean volume per ticker and exchange, with its candle time."""
    return cn.latest_avg_volume(rolling_avg_volume(spark, data_dir)) \
        .select("Ticker", "CX", "Volume", "latest_ts")


def recent_volume_history(spark: SparkSession, data_dir: str, ticker: str = "WTR", cx: str = "CI1",
                          n: int = 14) -> DataFrame:
    """The newest daily candles of one ticker with their rolling mean volumes."""
    return cn.recent_volume_history(rolling_avg_volume(spark, data_dir), ticker, cx, n)


def candle_consolidation(spark: SparkSession, data_dir: str, cx: str = "CI1") -> DataFrame:
    """Daily candles of every catalog good on one exchange."""
    t = Tables(spark, data_dir)
    catalog = t.materials.select("Ticker").distinct()
    return (cn.daily_candles(t.candles_raw.where(F.col("CX") == cx))
            .join(catalog, "Ticker", "left_semi"))


def candle_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing trading days per ticker and exchange."""
    return cn.candle_gap_report(daily_candles(spark, data_dir))


def daily_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average traded price per day and its seven-day volume-weighted mean."""
    return cn.daily_average_price(_keyed(spark, data_dir))


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and volatility of daily log returns per ticker and exchange."""
    return cn.price_volatility(_keyed(spark, data_dir))


def price_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volumes scored against the previous month of the same book."""
    return cn.price_anomaly_scores(_keyed(spark, data_dir))


def volume_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day linear volume forecast per ticker and exchange."""
    return cn.volume_trend_forecast(_keyed(spark, data_dir))


def stale_volume_report(spark: SparkSession, data_dir: str, as_of: str = "2024-03-15 00:00:00",
                        max_age_days: float = 3.0) -> DataFrame:
    """Latest volume figures flagged when their candle is old."""
    return cn.stale_volume_report(latest_avg_volume(spark, data_dir), as_of, max_age_days)


# Stored candle tables ---------------------------------------------------------

def material_catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The goods catalog's tickers, exactly as stored."""
    return Tables(spark, data_dir).materials.select("Ticker")


def refresh_candles(spark: SparkSession, raw: DataFrame, materials: DataFrame, path: str,
                    cx: str = "CI1") -> DataFrame:
    """Replace the stored daily candle table with the catalog goods' candles on ``cx``."""
    catalog = materials.select("Ticker").distinct()
    fresh = cn.daily_candles(raw.where(F.col("CX") == cx)).join(catalog, "Ticker", "left_semi")
    return hs.replace_candle_table(spark, fresh, path)


def candle_refresh(spark: SparkSession, data_dir: str, cx: str = "CI1",
                   path: str | None = None) -> DataFrame:
    """The whole candle refresh job; returns the stored table after the run."""
    t = Tables(spark, data_dir)
    return refresh_candles(spark, t.candles_raw, t.materials, path or job_dir(spark, "candles"), cx)


def candle_history_upsert(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge every landed candle row into a candle history; returns the history."""
    target = path or job_dir(spark, "candle_history")
    hs.merge_candle_history(spark, Tables(spark, data_dir).candles_raw, target)
    return hs.read_candle_history(spark, target)


def candle_feed_validation(spark: SparkSession, data_dir: str, clean_path: str | None = None,
                           quarantine_path: str | None = None) -> DataFrame:
    """Check landed candle rows; write the clean feed and the quarantine; return the quarantine."""
    t = Tables(spark, data_dir)
    clean, quarantine = cn.candle_feed_validation(t.candles_raw, t.materials, t.exchanges)
    write_and_read(spark, clean, clean_path, "candles_clean")
    return write_and_read(spark, quarantine, quarantine_path, "candles_quarantine")


# Cross-sectional analyses -------------------------------------------------------

def close_return_correlation(spark: SparkSession, data_dir: str, min_points: int = 20,
                             blocks: int | None = None) -> DataFrame:
    """Correlation of daily returns for every pair of goods on the same exchange."""
    return cn.close_return_correlation(_keyed(spark, data_dir), min_points, blocks)


def ticker_clustering(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Clusters of goods with similar price level, volatility and liquidity."""
    from marketforge.operators import models
    t = Tables(spark, data_dir)
    return models.ticker_clustering(models.ticker_features(_keyed(spark, data_dir), t.materials), k)


def fill_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out fill probabilities of resting asks from a model of premium, good and exchange."""
    from marketforge.operators import books as bk
    from marketforge.operators import models
    t = Tables(spark, data_dir)
    deduped = bk.dedup(bk.with_side(t.asks, "ask"), "OrderId")
    predictions, _ = models.fill_probability_model(models.ask_fill_labels(deduped))
    return predictions


def tier_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily basket cost per exchange and worker tier at closing prices."""
    from marketforge.operators import labor
    t = Tables(spark, data_dir)
    return labor.tier_cost_history(t.provision_baskets, daily_candles(spark, data_dir))
