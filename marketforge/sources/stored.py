"""Stored tables: written results, kept histories and their maintenance.

Tables live on storage every executor can reach.  Jobs that must not lose
work on an executor failure write their result and read it back, which also
cuts the lineage of long plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketforge.session import job_dir, shuffles_freed


def write_and_read(spark: SparkSession, df: DataFrame, path: str | None, name: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (overwriting ``path``) and return the stored rows.

    Without a path, a fresh folder below the shared checkpoint folder is used.
    """
    target = path or job_dir(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    stored = spark.read.parquet(target)
    return stored.select(*df.columns)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder below the shared folder and read it back.

    Used to cut the lineage of iterative jobs: unlike an eager ``checkpoint``
    of an unpersisted frame, the plan runs once, and a lost executor only
    re-reads files instead of replaying earlier rounds.  Nothing that was shuffled
    for it stays on disk.
    """
    spark = df.sparkSession
    target = job_dir(spark, name)
    with shuffles_freed(spark):
        df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
