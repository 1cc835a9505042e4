"""Learned market models on Spark MLlib.

Both models are fitted with distributed MLlib estimators on features built
by DataFrame operations; nothing is collected to the driver except the
fitted coefficients and cluster centres.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketforge.operators.candles import MILLIS_PER_DAY
from marketforge.sources.stored import materialize


def ticker_features(keyed: DataFrame, materials: DataFrame) -> DataFrame:
    """Price level, volatility and liquidity of each catalog good across exchanges.

    Per ticker and exchange: log mean close, standard deviation of daily log
    returns and log mean traded volume; then averaged over the exchanges the
    good trades on.  Price and volume are taken relative to the mean good of the
    exchange, so its currency doesn't matter.
    """
    prev = F.lag("Close").over(Window.partitionBy("Ticker", "CX").orderBy("TimeEpochMs"))
    ret = F.when((F.col("Close") > 0) & (prev > 0), F.log(F.col("Close") / prev))
    per_book = (keyed.select("Ticker", "CX", "Close", "Volume", ret.alias("r"))
                .groupBy("Ticker", "CX")
                .agg(F.log(F.avg("Close")).alias("price_level"),
                     F.coalesce(F.stddev_samp("r"), F.lit(0.0)).alias("volatility"),
                     F.log(F.avg("Volume")).alias("liquidity")))
    usual = per_book.groupBy("CX").agg(F.avg("price_level").alias("usual_price"), F.avg("liquidity").alias("usual_liquidity"),
                                       F.min("liquidity").alias("least_liquidity"))
    # A good without any volume counts as the least traded one.
    liquidity = F.coalesce("liquidity", "least_liquidity") - F.col("usual_liquidity")
    per_good = (per_book.join(usual, per_book["CX"].eqNullSafe(usual["CX"])).groupBy("Ticker")
                .agg(F.avg(F.col("price_level") - F.col("usual_price")).alias("PriceLevel"),
                     F.avg("volatility").alias("Volatility"), F.avg(liquidity).alias("Liquidity"),
                     F.count(F.lit(1)).alias("Exchanges")))
    return per_good.join(materials.select("Ticker").distinct(), "Ticker", "left_semi")


def ticker_clustering(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means clusters of goods on standardised price, volatility and liquidity."""
    cols = ["PriceLevel", "Volatility", "Liquidity"]
    assembled = VectorAssembler(inputCols=cols, outputCol="raw", handleInvalid="skip")
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="Cluster")
    model = Pipeline(stages=[assembled, scaled, kmeans]).fit(features)
    out = model.transform(features)
    centres = model.stages[-1].clusterCenters()
    return out.select("Ticker", F.col("Cluster").cast("int").alias("Cluster"), *cols, "Exchanges",
                      F.lit(len(centres)).alias("Clusters"))


def ask_fill_labels(deduped_asks: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Ask rows labelled 1 when the order's count falls within the next ``horizon_hours``.

    Features: premium over the book's best ask at the same capture, good and
    exchange.  Market-maker rows with unlimited (null) counts are excluded.
    So are rows whose outcome is unknown: captures less than ``horizon_hours``
    before the last one, and orders that vanish within that time without a lower
    count, as they may have sold out or been withdrawn.
    Both windows hold the captures of one order, and rows dealt out by order
    are not shuffled for them.
    """
    asks = deduped_asks.where(F.col("ExchangeCode").isNotNull() & F.col("ItemCount").isNotNull()
                              & (F.col("ItemCost") > 0))
    best = (asks.groupBy("MaterialTicker", "ExchangeCode", "captured_at")
            .agg(F.min("ItemCost").alias("BestAsk")))
    secs = F.unix_seconds(F.col("captured_at"))
    horizon = horizon_hours * MILLIS_PER_DAY // 24 // 1000
    later = Window.partitionBy("OrderId").orderBy(secs).rangeBetween(1, horizon)
    newest = deduped_asks.agg(F.max(secs)).scalar()
    labelled = asks.select("OrderId", "MaterialTicker", "ExchangeCode", "captured_at", "ItemCost", "ItemCount",
                           F.min("ItemCount").over(later).alias("next_min"),
                           F.max(secs).over(Window.partitionBy("OrderId")).alias("last_seen"))
    fell = F.coalesce(F.col("next_min") < F.col("ItemCount"), F.lit(False))
    labelled = labelled.where((secs + horizon <= newest) & (fell | (F.col("last_seen") >= secs + horizon)))
    return (labelled.withColumn("Filled", fell.cast("double")).drop("ItemCount", "next_min", "last_seen")
            .join(best, ["MaterialTicker", "ExchangeCode", "captured_at"])
            .select("OrderId", "MaterialTicker", "ExchangeCode", "captured_at",
                    (F.col("ItemCost") / F.col("BestAsk") - 1.0).alias("Premium"), "Filled"))


def fill_probability_model(labelled: DataFrame, test_share: int = 20, seed: int = 11):
    """Logistic model of fill probability; returns ``(held-out predictions, test AUC)``.

    Orders are split into training and held-out sets by a hash of OrderId,
    so all captures of one order fall on the same side.  The labelled rows are
    stored once, as every step of fitting and scoring reads them again.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    split = F.pmod(F.xxhash64("OrderId", F.lit(seed)), F.lit(100)) < test_share
    data = materialize(labelled, "ask_fill_labels").withColumn("log_premium", F.log1p(F.greatest(F.col("Premium"), F.lit(0.0))))
    train, test = data.where(~split), data.where(split)
    stages = [
        StringIndexer(inputCols=["MaterialTicker", "ExchangeCode"], outputCols=["t_idx", "x_idx"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["t_idx", "x_idx"], outputCols=["t_vec", "x_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["Premium", "log_premium", "t_vec", "x_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="Filled", maxIter=50, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="Filled", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    predictions = scored.select(
        "OrderId", "MaterialTicker", "ExchangeCode", "captured_at", "Premium", "Filled",
        vector_to_array("probability")[1].alias("FillProbability"))
    return predictions, auc
