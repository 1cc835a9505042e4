"""Kept histories: order-book snapshot tables and the daily candle table.

Order-book histories are catalog tables partitioned by UTC capture hour and
by the batch that wrote them.  Appending a batch overwrites only its own
partitions, so a batch replayed after a failure replaces itself instead of
adding copies.  Retention drops all expired hours with one statement, which
also removes the files of a managed table.  Books are captured once an hour, so
rows are rewritten only if captures lie on both sides of a cutoff in one hour.

Candle tables are Parquet folders partitioned by exchange.  A replacement is
fully computed and checkpointed before the old table is overwritten, so a job
that fails before writing leaves the previous table intact.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketforge.operators.books import SNAPSHOT_COLUMNS, book_label
from marketforge.operators.candles import CANDLE_COLUMNS, RAW_CANDLE_COLUMNS, upsert_candles
from marketforge.operators.past import OVERRIDE_KEY, override_versions, settled_edits
from marketforge.session import dynamic_partition_overwrite
from marketforge.sources.stored import materialize

BOOK_HISTORY_DDL = (
    "Side STRING, OrderId STRING, MaterialTicker STRING, ExchangeCode STRING, CompanyId STRING, "
    "CompanyName STRING, CompanyCode STRING, ItemCount BIGINT, ItemCost DOUBLE, "
    "CXTicker STRING, timestamp TIMESTAMP_NTZ, landed_at TIMESTAMP, "
    "snapshot_date DATE, snapshot_hour INT, batch_id BIGINT")

RETENTION_DAYS = 7

#: How the catalog spells the partition of rows without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def new_batch_id(*parts: object) -> int:
    """A batch id that no other run uses; equal ``parts`` give the same id again."""
    name = repr(parts) if parts else uuid.uuid4().hex
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "big") >> 1


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a database, placing its managed tables below ``location`` when given."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def create_book_history(spark: SparkSession, table: str) -> None:
    """Create an empty managed book history partitioned by capture hour and batch."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({BOOK_HISTORY_DDL}) USING parquet "
              "OPTIONS (compression 'zstd') PARTITIONED BY (snapshot_date, snapshot_hour, batch_id)")


def read_book_history(spark: SparkSession, table: str) -> DataFrame:
    """The stored snapshot rows of a history, without partition columns."""
    return spark.table(table).select(*SNAPSHOT_COLUMNS)


def append_book_history(spark: SparkSession, stamped: DataFrame, table: str, batch_id: int) -> None:
    """Append stamped snapshot rows as batch ``batch_id``, without deduplication.

    Re-running the same batch id replaces that batch's partitions, so a
    replayed batch never adds copies; rows repeated inside a batch are kept.
    """
    hours = {"snapshot_date": F.to_date("timestamp"), "snapshot_hour": F.hour("timestamp")}
    # What follows from other columns is added after the shuffle.
    rows = (stamped.drop("CXTicker").withColumns(hours).hint("rebalance", *hours)
            .withColumns({"CXTicker": book_label(), "batch_id": F.lit(int(batch_id)).cast("bigint")})
            .select(*SNAPSHOT_COLUMNS, *hours, "batch_id"))
    _replace_partitions(rows, table)


def _replace_partitions(rows: DataFrame, table: str) -> None:
    """Write rows with their partition columns; other partitions of the table stay."""
    # Inside a stream's batch the rows belong to the stream's own session, whose
    # settings decide how the write treats other partitions.
    with dynamic_partition_overwrite(rows.sparkSession):
        rows.write.insertInto(table, overwrite=True)


def _partitions(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """Partition specs of a table (one small row per day and batch)."""
    specs = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = dict(part.split("=", 1) for part in row[0].split("/"))
        specs.append(spec)
    return specs


def _spec_sql(spec: dict[str, str]) -> str:
    return ", ".join(f"{k}='{v}'" for k, v in spec.items())


def _drop_partitions(spark: SparkSession, table: str, specs: list[dict[str, str]]) -> None:
    """Drop partitions with one statement."""
    if specs:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS "
                  + ", ".join(f"PARTITION ({_spec_sql(spec)})" for spec in specs))


def _cutoff(as_of: dt.datetime | str, days: int) -> dt.datetime:
    clock = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    return clock - dt.timedelta(days=days)


def unexpired(stamped: DataFrame, as_of: dt.datetime | str, days: int = RETENTION_DAYS) -> DataFrame:
    """Rows that retention would keep, so that no others are written only to be deleted."""
    return stamped.where(F.col("timestamp") >= F.lit(_cutoff(as_of, days).isoformat(sep=" ")).cast("timestamp_ntz"))


def apply_book_retention(spark: SparkSession, table: str, as_of: dt.datetime | str,
                         days: int = RETENTION_DAYS) -> None:
    """Delete rows whose timestamp is strictly before ``as_of - days``.

    Expired hours are dropped as partitions.  If the cutoff lies inside an hour,
    only batches of that hour with captures on both sides of it are rewritten.
    Running it again with the same clock changes nothing.
    """
    cutoff = _cutoff(as_of, days)
    boundary = (cutoff.date().isoformat(), cutoff.hour)
    specs = [spec for spec in _partitions(spark, table) if spec["snapshot_date"] != NO_VALUE]
    by_hour = [((spec["snapshot_date"], int(spec["snapshot_hour"])), spec) for spec in specs]
    expired = [spec for hour, spec in by_hour if hour < boundary]
    if cutoff.minute or cutoff.second or cutoff.microsecond:
        gone = _trim_hour(spark, table, boundary, cutoff)
        expired += [spec for hour, spec in by_hour if hour == boundary and int(spec["batch_id"]) in gone]
    _drop_partitions(spark, table, expired)


def _trim_hour(spark: SparkSession, table: str, hour: tuple[str, int], cutoff: dt.datetime) -> set[int]:
    """Rewrite the batches of an hour that hold rows on both sides of the cutoff; return those wholly before it."""
    border = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    rows = spark.table(table).where((F.col("snapshot_date") == F.lit(hour[0]).cast("date"))
                                    & (F.col("snapshot_hour") == hour[1]))
    batches = rows.groupBy("batch_id").agg((F.min("timestamp") >= border).alias("stays"),
                                           (F.max("timestamp") < border).alias("goes")).collect()
    mixed = [row.batch_id for row in batches if not row.stays and not row.goes]
    if mixed:
        # New files replace the old ones only when all are written.
        _replace_partitions(rows.where(F.col("batch_id").isin(mixed) & (F.col("timestamp") >= border)), table)
    return {row.batch_id for row in batches if row.goes}


# Candle tables ------------------------------------------------------------

def replace_candle_table(spark: SparkSession, candles: DataFrame, path: str) -> DataFrame:
    """Replace the stored daily candle table, partitioned by exchange.

    The new content is staged in the shared folder first: if computing it
    fails, the old table is untouched, and the overwrite never reads the path
    it replaces.
    """
    fresh = materialize(candles.select(*CANDLE_COLUMNS), "candles_staged")
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy("CX").parquet(path)
    return read_candle_table(spark, path)


def read_candle_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily candle table with its columns in feed order."""
    return spark.read.parquet(path).select(*CANDLE_COLUMNS)


def read_candle_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored candle history of all intervals."""
    return spark.read.parquet(path).select(*RAW_CANDLE_COLUMNS)


def merge_candle_history(spark: SparkSession, batch: DataFrame, path: str,
                         exists: bool | None = None) -> None:
    """Merge landed candle rows into the stored history, one row per key.

    Only the exchanges present in the batch are rewritten (dynamic partition
    overwrite).  The merged rows are staged in the shared folder before the
    write because they are read from the partitions being replaced.
    """
    typed = batch.select(*RAW_CANDLE_COLUMNS)
    if exists is None:
        exists = _path_exists(spark, path)
    if exists:
        touched = typed.select("CX").distinct()
        current = read_candle_history(spark, path).join(touched, "CX", "left_semi")
        merged = upsert_candles(current, typed)
    else:
        merged = upsert_candles(typed.limit(0), typed)
    merged = materialize(merged, "candle_history_staged")
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("CX").parquet(path))


def store_candle_days(spark: SparkSession, candles: DataFrame, table: str) -> None:
    """Keep daily candles in a new managed table with one partition per exchange and UTC day."""
    (candles.select(*CANDLE_COLUMNS, F.to_date("ts").alias("Day")).repartition("CX", "Day")
     .write.partitionBy("CX", "Day").saveAsTable(table))


def apply_candle_retention(spark: SparkSession, table: str, as_of: dt.date | str = "2024-03-15",
                           days: int = 90) -> DataFrame:
    """Drop the partitions of days before ``as_of - days`` and return the remaining candles.

    Partitions that stay are not touched.  Fewer days than 1 are rejected first.
    """
    if days is None or days < 1:
        raise ValueError(f"days must be at least 1, not {days!r}")
    oldest = dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=days)
    _drop_partitions(spark, table, [spec for spec in _partitions(spark, table)
                                    if dt.date.fromisoformat(spec["Day"]) < oldest])
    return spark.table(table).select(*CANDLE_COLUMNS)


def merge_override_edits(spark: SparkSession, edits: DataFrame, path: str) -> DataFrame:
    """Merge override edits into the history stored at ``path``; return the stored versions.

    The edits are kept beside the versions: a late edit can split a version in
    which the same price was entered twice.  New edits are added to the log and
    nothing in it is ever rewritten, so a job that dies loses no earlier edit; the
    versions can always be made again from it.
    """
    log, fresh = f"{path}/edits", settled_edits(edits)
    if _path_exists(spark, log):
        fresh = fresh.join(spark.read.parquet(log), [*OVERRIDE_KEY, "entered_at", "EditId"], "left_anti")
    fresh.write.mode("append").parquet(log)
    override_versions(spark.read.parquet(log)).write.mode("overwrite").parquet(f"{path}/versions")
    return spark.read.parquet(f"{path}/versions")


def _path_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table is already stored at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
