"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for date and frame arithmetic,
# adaptive execution so joins against small catalogs become broadcasts only
# after their runtime size is known, and skew splitting for hot order books.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "marketforge",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep intermediate tables and stored histories below it, so that
    any executor can read them after another one is lost.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage every "
            "executor can reach before running jobs that keep tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/marketforge/{name}/{uuid.uuid4().hex}"


def unique_table_name(prefix: str) -> str:
    """A catalog table name that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    """Within the block, a session setting has this value."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwriting write replaces only the partitions it writes."""
    return _setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")


def shuffles_freed(spark: SparkSession):
    """Within the block, what a query has shuffled leaves the disks as soon as the query ends."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
