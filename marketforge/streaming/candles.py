"""Continuous candle history upkeep on Structured Streaming.

Each micro-batch of landed candle rows is merged into the stored history with
the batch merge rule (latest fetch wins, then largest Volume, then Close).
The rule is idempotent, so a batch replayed after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketforge.sources import history as hs


def candle_stream(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of landed candle files in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def start_candle_upsert(spark: SparkSession, folder: str, schema, history_path: str,
                        checkpoint_dir: str, max_files: int | None = None) -> StreamingQuery:
    """Merge every landed candle batch into the history at ``history_path``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        hs.merge_candle_history(spark, batch, history_path)

    return (candle_stream(spark, folder, schema, max_files).writeStream
            .queryName(f"candle_upsert_{abs(hash(history_path))}")
            .foreachBatch(handle)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())
