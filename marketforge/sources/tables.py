"""Load the landed Parquet tables of a data folder.

Every table is one Parquet file or folder named ``<table>.parquet`` below the
data folder.  Readers select only the columns a job needs, so Parquet column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "exchanges", "provision_baskets", "materials", "buildings", "workforces",
    "building_costs", "recipes", "price_board", "price_overrides",
    "candles_raw", "asks", "bids", "board_history", "override_edits",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table by name."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
