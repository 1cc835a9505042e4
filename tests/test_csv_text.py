"""Splittable CSV reading against Python's csv module, on made-up files cut at every place."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest

from marketforge.sources import csv_text


def write_csv(folder: str, name: str, header: list[str], rows: list[list[str]], end: str = "\n") -> None:
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=end).writerows([header, *rows])


@pytest.mark.parametrize("split_bytes", [40, 1000, 1 << 27])
def test_records_in_splits_of_any_size(spark, split_bytes):
    rng = random.Random(split_bytes)
    folder = tempfile.mkdtemp(prefix="marketforge-csv-")

    def text() -> str:
        return "".join(rng.choices(['a', 'é', ' ', ',', '"', "\n", "1", "\n\n", "x" * 30], k=rng.randint(1, 6)))

    ordered = [[str(k), text(), text()] for k in range(60)] + [["60", "line\n" * 40, '"'], ["61", " padded ", ""]]
    write_csv(folder, "a.csv", ["id", "name", "note"], ordered)
    write_csv(folder, "b.csv", ["note", "more", "id"], [[text(), "m", str(k)] for k in range(100, 120)], "\r\n")
    write_csv(folder, "c.csv", ["id"], [])
    expected = []
    for name in ("a.csv", "b.csv"):
        with open(os.path.join(folder, name), newline="", encoding="utf-8") as file:
            expected += [(name, *(row.get(column) or None for column in ("id", "name", "note", "more"))) for row in csv.DictReader(file)]
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(split_bytes))
    try:
        lines = csv_text.text_lines(spark, folder)
        found = csv_text.read_records(lines)
        assert found.columns == ["_file", "id", "name", "note", "more"]
        rows = [(os.path.basename(row[0]), *row[1:]) for row in found.collect()]
        assert split_bytes > 1000 or lines.rdd.getNumPartitions() > 3
    finally:
        spark.conf.set(setting, before)
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_types_follow_all_values(spark):
    rows = [("1", "1", "2024-01-01T00:00:00Z", "a", None), ("-2", "1.5e3", "2024-01-01 00:00:00.5", "1", None)]
    frame = spark.createDataFrame(rows, "`a.b` string, b string, c string, d string, e string")
    typed = csv_text.infer_types(frame)
    assert [kind for _, kind in typed.dtypes] == ["bigint", "double", "timestamp", "string", "string"]
    assert typed.first()[:2] == (1, 1.0)


def test_broken_files_are_refused(spark):
    folder = tempfile.mkdtemp(prefix="marketforge-csv-")
    with open(os.path.join(folder, "open.csv"), "w", encoding="utf-8") as file:
        file.write('id,name\n1,"never closed\n2,b\n')
    with pytest.raises(ValueError, match="never closed"):
        csv_text.read_records(csv_text.text_lines(spark, folder))
