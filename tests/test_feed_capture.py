"""Capture of landed CSV boards and books, on small made-up files."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

from marketforge.plans import books, economics, landed
from marketforge.plans.economics import recipe_profitability, recipe_search_report
from marketforge.sources.tables import Tables
from marketforge.streaming import feeds
from tests.compare import diff_rows, spark_rows


def land(folder: str, name: str, rows: list[list]) -> None:
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)


def fresh_folder() -> str:
    return tempfile.mkdtemp(prefix="marketforge-feeds-")


def at(day: int, hour: int = 18) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour)


def test_analyses_from_files_equal_those_from_tables(spark, sf001):
    base, t = fresh_folder(), Tables(spark, sf001)
    paths = {name: f"{base}/{name}" for name in ("recipes", "buildings", "workforces", "price_board")}
    for name, path in paths.items():
        getattr(t, name).coalesce(1).write.options(header=True, escape='"', emptyValue="").csv(path)
    chosen = {"pattern": "=>", "building": recipe_profitability(spark, sf001).first().Building}
    found = landed.landed_feed_analyses(spark, paths, t.provision_baskets, f"{base}/store", t.price_overrides, **chosen)
    expected = recipe_search_report(spark, sf001, **chosen)
    assert not expected.isEmpty() and diff_rows(spark_rows(found), spark_rows(expected)) is None
    for name in ("evaluated_prices", "labor_cost_per_tier", "building_labor_cost", "recipe_profitability"):
        stored = spark.read.parquet(f"{base}/store/{name}")
        assert diff_rows(spark_rows(stored), spark_rows(getattr(economics, name)(spark, sf001))) is None
