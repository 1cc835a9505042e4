"""Stored histories, retention, candle tables, feed readers and the streaming jobs.

Every stored table and stream lives in a fresh folder made for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketforge.operators import books as bk
from marketforge.operators import candles as cn
from marketforge.plans import books
from marketforge.sources import feeds
from marketforge.sources import history as hs
from marketforge.sources.tables import Tables
from tests.compare import diff_rows, spark_rows


def bag(df):
    return sorted(spark_rows(df), key=lambda r: tuple((v is None, str(v)) for v in r))


def fresh_folder() -> str:
    return tempfile.mkdtemp(prefix="marketforge-store-")


def stamped_rows(spark, rows):
    schema = ("OrderId string, MaterialTicker string, ExchangeCode string, CompanyId string, "
              "CompanyName string, CompanyCode string, ItemCount bigint, ItemCost double, "
              "captured_at timestamp, landed_at timestamp")
    return bk.stamp(bk.with_side(spark.createDataFrame(rows, schema), "ask"))


def test_retention_boundary_and_idempotence(spark):
    utc = dt.timezone.utc
    # Made-up snapshot rows one second either side of the seven-day cutoff.
    rows = [("a", "SF", "CI1", "c", "n", "C", 1, 1.0, dt.datetime(2024, 1, 1, 11, 59, 59, tzinfo=utc),
             dt.datetime(2024, 1, 1, 12, tzinfo=utc)),
            ("b", "SF", "CI1", "c", "n", "C", 1, 1.0, dt.datetime(2024, 1, 1, 12, 0, 0, tzinfo=utc),
             dt.datetime(2024, 1, 1, 12, tzinfo=utc)),
            ("c", "SF", None, "c", "n", None, None, 2.0, dt.datetime(2023, 12, 30, tzinfo=utc),
             dt.datetime(2024, 1, 1, tzinfo=utc))]
    hs.create_database(spark, "retention_test", fresh_folder())
    table = "retention_test.asks"
    hs.create_book_history(spark, table)
    hs.append_book_history(spark, stamped_rows(spark, rows), table, batch_id=0)
    hs.apply_book_retention(spark, table, "2024-01-08 12:00:00")
    kept = [r.OrderId for r in hs.read_book_history(spark, table).collect()]
    assert kept == ["b"]
    hs.apply_book_retention(spark, table, "2024-01-08 12:00:00")
    assert [r.OrderId for r in hs.read_book_history(spark, table).collect()] == ["b"]


def test_retention_rewrites_only_mixed_batches(spark):
    """Made-up captures: one batch before, one after and one on both sides of a cutoff inside an hour."""
    utc = dt.timezone.utc

    def row(name, *time):
        at = dt.datetime(2024, 1, *time, tzinfo=utc)
        return name, "SF", "CI1", "c", "n", "C", 1, 1.0, at, at

    hs.create_database(spark, "mixed_test", fresh_folder())
    table = "mixed_test.asks"
    hs.create_book_history(spark, table)
    batches = [[row("old", 1, 12, 10)], [row("new", 1, 12, 50)], [row("out", 1, 12, 20), row("in", 1, 12, 30), row("day", 2, 0)],
               [row("gone", 1, 11, 59), row("past", 1, 0)]]
    for number, rows in enumerate(batches):
        hs.append_book_history(spark, stamped_rows(spark, rows), table, number)

    def files():
        return {r.name: r.file for r in spark.table(table).select(F.col("OrderId").alias("name"), F.input_file_name().alias("file")).collect()}

    before = files()
    for _ in range(2):
        hs.apply_book_retention(spark, table, "2024-01-08 12:30:00")
        after = files()
        assert set(after) == {"new", "in", "day"}
        assert after["new"] == before["new"] and after["day"] == before["day"]
    assert {(spec["snapshot_hour"], spec["batch_id"]) for spec in hs._partitions(spark, table)} == {("12", "1"), ("12", "2"), ("0", "2")}
    # The rewritten batch keeps its id, so it still replaces itself when it is replayed.
    hs.append_book_history(spark, stamped_rows(spark, batches[2]), table, 2)
    hs.apply_book_retention(spark, table, "2024-01-08 12:30:00")
    assert set(files()) == {"new", "in", "day"}


def test_book_histories_are_stored_with_strong_compression(spark, odd):
    asks_table, _ = books.history_tables(spark, "compression_test")
    hs.append_book_history(spark, bk.stamp(bk.with_side(Tables(spark, odd).asks, "ask")), asks_table, batch_id=0)
    files = spark.table(asks_table).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_replayed_append_adds_nothing(spark, odd):
    hs.create_database(spark, "replay_test", fresh_folder())
    table = "replay_test.asks"
    hs.create_book_history(spark, table)
    batch = bk.stamp(bk.with_side(Tables(spark, odd).asks, "ask"))
    hs.append_book_history(spark, batch, table, batch_id=3)
    once = bag(hs.read_book_history(spark, table))
    hs.append_book_history(spark, batch, table, batch_id=3)
    assert bag(hs.read_book_history(spark, table)) == once
    assert len(once) == Tables(spark, odd).asks.count()


def test_history_append_keeps_repeats(spark, odd):
    asks_table, bids_table = books.history_tables(spark, "append_test")
    stamped = books.book_snapshot(spark, odd)
    split = F.col("timestamp") < F.lit("2024-03-08 00:00:00").cast("timestamp_ntz")
    books.append_to_histories(spark, stamped.where(split), asks_table, bids_table, 0)
    result = books.append_to_histories(spark, stamped.where(~split), asks_table, bids_table, 1)
    assert bag(result) == bag(stamped)


def test_capture_job_equals_stamped_rows_after_cutoff(spark, odd):
    result = books.book_capture(spark, odd)
    expected = books.book_snapshot(spark, odd).where(
        F.col("timestamp") >= F.lit("2024-03-08 00:00:00").cast("timestamp_ntz"))
    assert bag(result) == bag(expected)


def test_candle_upsert_in_any_split_equals_one_batch(spark, odd):
    raw = Tables(spark, odd).candles_raw
    one = fresh_folder() + "/history"
    hs.merge_candle_history(spark, raw, one)
    split = fresh_folder() + "/history"
    for part in (F.col("fetched_at") >= F.lit("2024-03-10").cast("timestamp"),
                 F.col("fetched_at") < F.lit("2024-03-10").cast("timestamp")):
        hs.merge_candle_history(spark, raw.where(part), split)
    hs.merge_candle_history(spark, raw, split)
    assert diff_rows(spark_rows(hs.read_candle_history(spark, one)),
                     spark_rows(hs.read_candle_history(spark, split))) is None
    keys = hs.read_candle_history(spark, split).groupBy(*cn.CANDLE_HISTORY_KEY).count()
    assert keys.where("count > 1").isEmpty()


def test_candle_replace_drops_earlier_content(spark, odd):
    path = fresh_folder() + "/candles"
    fresh = cn.daily_candles(Tables(spark, odd).candles_raw)
    stale = fresh.withColumn("ts", F.col("ts") - F.expr("INTERVAL 400 DAYS"))
    stale.write.partitionBy("CX").parquet(path)
    stored = hs.replace_candle_table(spark, fresh, path)
    assert bag(stored) == bag(fresh)
    assert bag(hs.replace_candle_table(spark, fresh, path)) == bag(fresh)


def _land_csv(df, path):
    df.coalesce(1).write.option("header", "true").option("escape", '"').option("nullValue", "") \
        .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").csv(path)
    return path


def test_csv_feed_round_trip_keeps_text_exactly(spark, odd):
    materials = Tables(spark, odd).materials
    read = feeds.read_csv_feed(spark, _land_csv(materials, fresh_folder() + "/materials"))
    assert dict(read.dtypes)["Weight"] == "double"
    assert bag(read.select(*materials.columns)) == bag(materials)


def test_price_board_binds_columns_by_name(spark, odd):
    board = Tables(spark, odd).price_board
    shuffled = board.select(*reversed(board.columns))
    read = feeds.read_price_board(spark, _land_csv(shuffled, fresh_folder() + "/board"))
    assert read.columns == board.columns
    assert read.dtypes == board.dtypes
    assert bag(read) == bag(board)
    no_ticker = _land_csv(board.drop("Ticker"), fresh_folder() + "/bad")
    with pytest.raises(ValueError):
        feeds.read_price_board(spark, no_ticker)


def test_building_catalog_types_by_name(spark, odd):
    t = Tables(spark, odd)
    base = fresh_folder()
    paths = {n: _land_csv(getattr(t, n), f"{base}/{n}")
             for n in ("buildings", "building_costs", "recipes", "workforces")}
    loaded = feeds.read_building_catalog(spark, paths)
    for name, df in loaded.items():
        source = getattr(t, name)
        assert df.dtypes == source.dtypes
        assert bag(df) == bag(source)


def test_candle_files_named_by_instrument(spark):
    folder = fresh_folder()
    # Made-up landed feed files named <Ticker>.<CX>.csv.
    with open(os.path.join(folder, "SF.CI1.csv"), "w") as f:
        f.write("Interval,TimeEpochMs,Open,Close,High,Low,Volume,Traded,fetched_at\n"
                "DAY_ONE,1704067200000,11,12,,,2000000.5,100,2024-01-02T00:00:00Z\n")
    with open(os.path.join(folder, "H.NC1.csv"), "w") as f:
        f.write("Interval,TimeEpochMs,Open,Close,High,Low,Volume,Traded,fetched_at\n"
                "DAY_ONE,1704240000000,18,19,20,17,750000.9,100,2024-01-04T00:00:00Z\n")
    rows = {(r.Ticker, r.CX): r for r in feeds.read_candle_feeds(spark, folder).collect()}
    assert set(rows) == {("SF", "CI1"), ("H", "NC1")}
    assert rows[("SF", "CI1")].High is None and rows[("SF", "CI1")].Traded == 100
    assert rows[("H", "NC1")].fetched_at == dt.datetime(2024, 1, 4)


def _land_waves(df, folder, order_col, waves=2, per_wave=3):
    lo, hi = df.select(F.min(order_col).cast("double"), F.max(order_col).cast("double")).first()
    pieces = waves * per_wave
    piece = F.least(F.floor((F.col(order_col).cast("double") - lo) / ((hi - lo) or 1.0) * pieces),
                    F.lit(pieces - 1))
    for wave in range(waves):
        for p in range(wave * per_wave, (wave + 1) * per_wave):
            df.where(piece == p).coalesce(1).write.mode("append").parquet(folder)
        yield wave


def _book_rows(spark, ids, hour):
    """Made-up ask rows of one capture, in the columns of the landed feed."""
    return spark.sql(f"""
        SELECT CAST(id AS STRING) AS OrderId, 'RAT' AS MaterialTicker, 'CI1' AS ExchangeCode, 'c' AS CompanyId,
               'Made-up Co' AS CompanyName, 'MUC' AS CompanyCode, 5L AS ItemCount, 2.0D AS ItemCost,
               TIMESTAMP'2024-03-14 {hour:02d}:00:05' AS captured_at, TIMESTAMP'2024-03-14 {hour:02d}:01:00' AS landed_at
        FROM range({ids})""")


def test_two_captures_on_one_day_are_both_kept(spark):
    from marketforge.plans import books as plans

    tables = plans.history_tables(spark, "two_captures")
    for hour in (1, 2):
        rows = _book_rows(spark, 2, hour)
        plans.capture_books(spark, rows, rows, *tables, "2024-03-15 00:00:00")
    assert spark.table(tables[0]).count() == 4
