"""Daily price candles: normalisation, rolling volume and market statistics.

Landed candle rows may repeat, be fetched again with revised figures, or come
in other intervals.  ``daily_candles`` keeps one row per ticker, exchange and
day (latest fetch wins).  Every per-ticker window below partitions by
``(Ticker, CX)``; the candle span is fixed in time, so each window partition
holds at most one row per day whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketforge.functions.columns import MILLIS_PER_DAY, epoch_millis_to_ntz

CANDLE_COLUMNS = ["Ticker", "CX", "ts", "Open", "Close", "High", "Low", "Volume", "Traded"]
RAW_CANDLE_COLUMNS = ["Ticker", "CX", "Interval", "TimeEpochMs", "Open", "Close", "High", "Low",
                      "Volume", "Traded", "fetched_at"]
CANDLE_HISTORY_KEY = ["Ticker", "CX", "Interval", "TimeEpochMs"]

DAY_INTERVAL = "DAY_ONE"


def _latest_fetch(raw: DataFrame, key: list[str]) -> DataFrame:
    """One row per key: latest fetched_at, then largest Volume, then Close.

    ``max`` over a struct orders by its fields in turn and is a partial
    aggregate, so repeated copies collapse map-side before the shuffle.
    """
    payload = [c for c in raw.columns if c not in key]
    ordered = ["fetched_at", "Volume", "Close"] + [c for c in payload
                                                   if c not in ("fetched_at", "Volume", "Close")]
    return (raw.groupBy(*key)
            .agg(F.max(F.struct(*ordered)).alias("w"))
            .select(*key, *[F.col(f"w.{c}").alias(c) for c in payload]))


def typed_raw_candles(raw: DataFrame) -> DataFrame:
    """Raw candle rows with the feed's declared column types."""
    return raw.select(
        "Ticker", "CX", "Interval",
        F.col("TimeEpochMs").cast("bigint").alias("TimeEpochMs"),
        *[F.col(c).cast("double").alias(c) for c in ("Open", "Close", "High", "Low", "Volume")],
        F.col("Traded").cast("bigint").alias("Traded"),
        "fetched_at")


def daily_candles_keyed(raw: DataFrame) -> DataFrame:
    """Daily candles keeping TimeEpochMs for exact millisecond range frames."""
    day = typed_raw_candles(raw).where(F.col("Interval") == F.lit(DAY_INTERVAL)).drop("Interval")
    latest = _latest_fetch(day, ["Ticker", "CX", "TimeEpochMs"])
    return latest.select("*", epoch_millis_to_ntz("TimeEpochMs").alias("ts"))


def daily_candles(raw: DataFrame) -> DataFrame:
    """One daily candle per ticker, exchange and day; ts is UTC without zone."""
    return daily_candles_keyed(raw).select(*CANDLE_COLUMNS)


def upsert_candles(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge candle rows of any interval into a history, one row per key."""
    return _latest_fetch(history.select(*RAW_CANDLE_COLUMNS).unionByName(
        typed_raw_candles(batch)), CANDLE_HISTORY_KEY).select(*RAW_CANDLE_COLUMNS)


def _per_ticker(order: str = "TimeEpochMs") -> Window:
    return Window.partitionBy("Ticker", "CX").orderBy(order)


def _trailing_millis(days: int) -> Window:
    """Frame (t - days, t] over TimeEpochMs: a row exactly ``days`` old is out."""
    return _per_ticker().rangeBetween(-(days * MILLIS_PER_DAY - 1), 0)


def rolling_avg_volume(keyed: DataFrame) -> DataFrame:
    """Seven-day rolling mean of the integer daily volume per ticker and exchange."""
    volume = F.col("Volume").cast("bigint")
    return keyed.select(
        "Ticker", "CX", "ts", "Open", "Close", volume.alias("Volume"), "Traded",
        F.avg(volume).over(_trailing_millis(7)).alias("7DayAvgVolume"))


def latest_avg_volume(rolling: DataFrame) -> DataFrame:
    """Latest rolling mean volume and newest candle time per ticker and exchange."""
    return (rolling.groupBy("Ticker", "CX")
            .agg(F.max_by("7DayAvgVolume", "ts").alias("Volume"), F.max("ts").alias("latest_ts")))


def recent_volume_history(rolling: DataFrame, ticker: str = "WTR", cx: str = "CI1",
                          n: int = 14) -> DataFrame:
    """The ``n`` newest rolling-volume rows of one ticker on one exchange.

    The filter is on the window's partition keys, so Catalyst pushes it below
    the window to the scan and every kept row still sees all earlier candles.
    """
    return (rolling.where((F.col("Ticker") == ticker) & (F.col("CX") == cx))
            .orderBy(F.col("ts").desc()).limit(n))


def candle_gap_report(candles: DataFrame) -> DataFrame:
    """Missing trading days per ticker and exchange between first and last candle."""
    day = F.to_date("ts")
    return (candles.groupBy("Ticker", "CX")
            .agg(F.min(day).alias("FirstDay"), F.max(day).alias("LastDay"),
                 F.count_distinct(day).alias("DaysPresent"))
            .withColumn("DaysMissing",
                        (F.datediff("LastDay", "FirstDay") + 1 - F.col("DaysPresent")).cast("bigint")))


def daily_average_price(keyed: DataFrame) -> DataFrame:
    """Average traded price per day and its seven-day volume-weighted average."""
    w = _trailing_millis(7)
    return keyed.select(
        "Ticker", "CX", "ts",
        F.try_divide(F.col("Volume"), F.col("Traded").cast("double")).alias("AvgPrice"),
        F.try_divide(F.sum("Volume").over(w), F.sum("Traded").over(w).cast("double")).alias("Vwap7d"))


def price_volatility(keyed: DataFrame) -> DataFrame:
    """Mean and sample volatility of log close-to-close returns."""
    prev = F.lag("Close").over(_per_ticker())
    ret = F.when((F.col("Close") > 0) & (prev > 0), F.log(F.col("Close") / prev))
    returns = keyed.select("Ticker", "CX", ret.alias("r"))
    return (returns.groupBy("Ticker", "CX")
            .agg(F.count("r").alias("Returns"), F.avg("r").alias("MeanReturn"),
                 F.stddev_samp("r").alias("sd"))
            .select("Ticker", "CX", "Returns", "MeanReturn",
                    F.when(F.col("Returns") >= 2, F.col("sd")).alias("Volatility")))


def daily_returns(keyed: DataFrame) -> DataFrame:
    """Log return of each candle over the candle of the previous calendar day."""
    w = _per_ticker()
    day = F.to_date("ts")
    prev_close = F.lag("Close").over(w)
    prev_day = F.lag(day).over(w)
    return (keyed.select("Ticker", "CX", day.alias("Day"), "Close",
                         prev_close.alias("prev_close"), prev_day.alias("prev_day"))
            .where((F.datediff("Day", "prev_day") == 1)
                   & (F.col("Close") > 0) & (F.col("prev_close") > 0))
            .select("Ticker", "CX", "Day", F.log(F.col("Close") / F.col("prev_close")).alias("r")))


def price_anomaly_scores(keyed: DataFrame, lookback_days: int = 30, min_points: int = 10,
                         threshold: float = 3.0) -> DataFrame:
    """Z-score of each day's volume against the previous month of the same book."""
    w = _per_ticker().rangeBetween(-lookback_days * MILLIS_PER_DAY, -1)
    n = F.count("Volume").over(w)
    mean = F.avg("Volume").over(w)
    sd = F.stddev_samp("Volume").over(w)
    scored = keyed.select("Ticker", "CX", "ts", "Volume", n.alias("n"), mean.alias("m"), sd.alias("sd"))
    z = F.when((F.col("n") >= min_points) & (F.col("sd") != 0),
               (F.col("Volume") - F.col("m")) / F.col("sd"))
    return (scored.select("Ticker", "CX", "ts", "Volume", z.alias("Z"))
            .withColumn("Anomaly", F.abs("Z") > F.lit(threshold)))


def volume_trend_forecast(keyed: DataFrame, fit_days: int = 28, horizon: int = 7,
                          min_points: int = 7) -> DataFrame:
    """Least-squares daily volume trend over the last ``fit_days`` days, projected ahead.

    LAST, the newest candle date in the whole table, is a scalar subquery that
    Spark evaluates once and broadcasts into the filter.
    """
    day = F.to_date("ts")
    last = keyed.select(F.max(day)).scalar()
    start = F.date_sub(last, fit_days - 1)
    x = F.datediff(day, start).cast("double")
    fitted = (keyed.where((day >= start) & (day <= last))
              .groupBy("Ticker", "CX")
              .agg(F.count(F.lit(1)).alias("Points"),
                   F.regr_intercept(F.col("Volume"), x).alias("a"),
                   F.regr_slope(F.col("Volume"), x).alias("b"))
              .where(F.col("Points") >= min_points))
    steps = F.sequence(F.lit(1), F.lit(horizon))
    return (fitted.select("Ticker", "CX", "Points", "a", "b", F.explode(steps).alias("h"))
            .select("Ticker", "CX", F.date_add(last, F.col("h")).alias("Day"),
                    F.greatest(F.lit(0.0),
                               F.col("a") + F.col("b") * (F.lit(fit_days - 1) + F.col("h")))
                    .alias("Forecast"),
                    "Points"))


def stale_volume_report(latest: DataFrame, as_of: str = "2024-03-15 00:00:00",
                        max_age_days: float = 3.0) -> DataFrame:
    """Age in days of each latest volume figure, flagged when older than the limit."""
    clock = F.lit(as_of).cast("timestamp_ntz")
    age = F.timestamp_diff("MICROSECOND", F.col("latest_ts"), clock) / F.lit(86_400_000_000.0)
    return (latest.select("Ticker", "CX", "Volume", "latest_ts", age.alias("AgeDays"))
            .withColumn("Stale", F.col("AgeDays") > F.lit(float(max_age_days))))


def candle_feed_validation(raw: DataFrame, materials: DataFrame,
                           exchanges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check landed candle rows; returns ``(clean, quarantine)``.

    Quarantine has one row per distinct raw row and failed check with Reason
    and Occurrences; clean holds distinct rows that fail nothing but repetition.
    """
    counted = raw.select(*RAW_CANDLE_COLUMNS).groupBy(*RAW_CANDLE_COLUMNS) \
        .agg(F.count(F.lit(1)).alias("Occurrences"))
    known_t = materials.select("Ticker", F.lit(True).alias("t_ok")).distinct()
    known_x = exchanges.select(F.col("ExchangeCode").alias("CX"), F.lit(True).alias("x_ok")).distinct()
    rows = counted.join(known_t, "Ticker", "left").join(F.broadcast(known_x), "CX", "left")
    o, c, h, lo = F.col("Open"), F.col("Close"), F.col("High"), F.col("Low")
    bad_price = (o.isNull() | c.isNull() | ~(o > 0) | ~(c > 0)
                 | (h.isNotNull() & (h < F.greatest(o, c)))
                 | (lo.isNotNull() & (lo > F.least(o, c))))
    v, t = F.col("Volume"), F.col("Traded")
    bad_volume = v.isNull() | t.isNull() | (v < 0) | (t < 0)
    reasons = F.array(
        F.when(F.coalesce(bad_price, F.lit(True)), F.lit("bad_price")),
        F.when(F.coalesce(bad_volume, F.lit(True)), F.lit("bad_volume")),
        F.when(F.col("t_ok").isNull(), F.lit("unknown_ticker")),
        F.when(F.col("x_ok").isNull(), F.lit("unknown_exchange")),
        F.when(F.col("Occurrences") > 1, F.lit("repeated_row")),
    )
    flagged = rows.select(*RAW_CANDLE_COLUMNS, "Occurrences",
                          F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))
    quarantine = flagged.select(*RAW_CANDLE_COLUMNS, F.explode("reasons").alias("Reason"), "Occurrences")
    clean = (flagged.where(F.size(F.array_remove("reasons", "repeated_row")) == 0)
             .select(*RAW_CANDLE_COLUMNS))
    return clean, quarantine


CORRELATION_SCHEMA = "CX string, TickerA string, TickerB string, N long, Correlation double"


def _pair_statistics(min_points: int):
    """Pearson correlation of every ticker pair of two blocks, by masked matrix products."""
    import numpy as np
    import pandas as pd

    def compute(key, pdf):
        cx, lo, hi = key
        wide = pdf.pivot_table(index="Day", columns="Ticker", values="r", aggfunc="first")
        blocks = pdf.drop_duplicates("Ticker").set_index("Ticker")["block"]
        a_names = sorted(t for t in wide.columns if blocks[t] == lo)
        b_names = sorted(t for t in wide.columns if blocks[t] == hi)
        if not a_names or not b_names:
            return pd.DataFrame(columns=["CX", "TickerA", "TickerB", "N", "Correlation"])
        xa, xb = wide[a_names].to_numpy(float), wide[b_names].to_numpy(float)
        ma, mb = ~np.isnan(xa), ~np.isnan(xb)
        # Centre each series on its own mean to keep the sums well conditioned.
        xa = np.where(ma, xa - np.nanmean(xa, axis=0), 0.0)
        xb = np.where(mb, xb - np.nanmean(xb, axis=0), 0.0)
        fa, fb = ma.astype(float), mb.astype(float)
        n = fa.T @ fb
        sx, sy = xa.T @ fb, fa.T @ xb
        sxx, syy = (xa * xa).T @ fb, fa.T @ (xb * xb)
        sxy = xa.T @ xb
        with np.errstate(divide="ignore", invalid="ignore"):
            vx = sxx - sx * sx / n
            vy = syy - sy * sy / n
            cov = sxy - sx * sy / n
            corr = cov / np.sqrt(vx * vy)
        scale_x = np.maximum(sxx, 1e-300)
        scale_y = np.maximum(syy, 1e-300)
        ok = (n >= min_points) & (vx > 1e-12 * scale_x) & (vy > 1e-12 * scale_y)
        ia, ib = np.nonzero(ok)
        first = np.array(a_names, dtype=object)[ia]
        second = np.array(b_names, dtype=object)[ib]
        if lo == hi:
            keep = first < second
        else:
            keep = first != second
        first, second, ia, ib = first[keep], second[keep], ia[keep], ib[keep]
        swap = first > second
        return pd.DataFrame({
            "CX": cx,
            "TickerA": np.where(swap, second, first),
            "TickerB": np.where(swap, first, second),
            "N": n[ia, ib].astype("int64"),
            "Correlation": np.clip(corr[ia, ib], -1.0, 1.0),
        })

    return compute


def correlation_blocks(returns: DataFrame, block_size: int = 256) -> int:
    """Blocks per exchange so that a block holds about ``block_size`` tickers.

    One small aggregate (the largest number of tickers on any exchange) is
    read back to size the plan.
    """
    widest = (returns.groupBy("CX").agg(F.count_distinct("Ticker").alias("n"))
              .agg(F.max("n")).first()[0]) or 0
    return max(1, -(-int(widest) // block_size))


def close_return_correlation(keyed: DataFrame, min_points: int = 20, blocks: int | None = None) -> DataFrame:
    """Correlation of daily log returns for every pair of tickers on the same exchange.

    Tickers are hashed into ``blocks`` groups per exchange.  Each ticker's
    return series is sent to the ``blocks`` block pairs it belongs to, and
    every block pair computes all its ticker pairs at once with masked matrix
    products, so no row per ticker pair and day is ever materialised.  Work
    per task is bounded by two blocks of series of at most one value per day.
    Without ``blocks``, the count is sized from the data (about 256 tickers
    per block), so the number of tasks grows with the square of the tickers
    while each task stays the same size.
    """
    if blocks is None:
        blocks = correlation_blocks(daily_returns(keyed))
    returns = daily_returns(keyed).withColumn(
        "block", F.pmod(F.xxhash64("Ticker"), F.lit(blocks)).cast("int"))
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    routed = returns.select("*", F.explode(others).alias("other")).select(
        "CX", "Ticker", "Day", "r", "block",
        F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"))
    return routed.groupBy("CX", "lo", "hi").applyInPandas(_pair_statistics(min_points),
                                                          CORRELATION_SCHEMA)
