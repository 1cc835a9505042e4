"""CSV files read by many tasks at once, quoted line breaks included.

Spark's own CSV source reads a file in one task as soon as fields may hold line
breaks.  Here files are read as lines, which Spark can split anywhere.  The number
of quotes in each split tells whether the next one starts inside a field; the few
records that cross a border are put together afterwards.

Every file has its own header, so files whose columns differ in order or number
are read together, with fields bound by name.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The path of the file that a record comes from.
FILE = "_file"


@dataclass(frozen=True)
class Layout:
    """What has to be known of the files before their lines can be taken apart; small, one entry per file."""

    names: dict[str, list[str]]
    opened: frozenset[tuple[str, int]]

    def columns(self) -> list[str]:
        """All column names, each once, in the order of the first files that have them."""
        return list(dict.fromkeys(name for file in sorted(self.names) for name in self.names[file]))


def text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files, with the file and the start of the split that each comes from."""
    return placed(spark.read.option("lineSep", "\n").text(paths))


def placed(lines: DataFrame) -> DataFrame:
    """Lines of a text source, in a batch or of a stream, with their file and split."""
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                        F.col("value").alias("line"))


def read_layout(lines: DataFrame) -> Layout:
    """Headers of all files, and the splits that start inside a quoted field."""
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    splits = (lines.withColumn("place", F.monotonically_increasing_id()).groupBy("file", "start")
              .agg(F.sum(quotes).alias("quotes"), F.min_by("line", "place").alias("first")))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("start")) - F.col("quotes")
    odd = splits.select("file", "start", "first", (before % 2 == 1).alias("opened"), ((before + F.col("quotes")) % 2 == 1).alias("open"))
    files = odd.groupBy("file").agg(F.min_by("first", "start").alias("header"), F.max_by("open", "start").alias("unclosed"),
                                    F.collect_list(F.when(F.col("opened"), F.col("start"))).alias("opened")).collect()
    broken = [row.file for row in files if row.unclosed]
    if broken:
        raise ValueError(f"a quoted field is never closed in {broken[0]!r} ({len(broken)} such files)")
    names = {row.file: next(csv.reader([row.header.lstrip("\ufeff").rstrip("\r")]), []) for row in files}
    return Layout(names, frozenset((row.file, start) for row in files for start in row.opened))


def cut_splits(source: Iterator[pa.RecordBatch], layout: Layout) -> Iterator[tuple[str, int, str, str]]:
    """``file, start, kind, text`` with the whole records of each split, and the pieces that belong to other splits.

    A ``head`` ends a record of an earlier split; a ``tail`` begins one that ends later.
    """
    split, inside, heading, rest = None, 0, False, []

    def border():
        return [(*split, "head" if heading else "tail", "\n".join(rest))] if split and rest else []

    for batch in source:
        starts = batch.column(1).to_numpy()
        files = batch.column(0).dictionary_encode().indices.to_numpy()
        changes = [0, *(((starts[1:] != starts[:-1]) | (files[1:] != files[:-1])).nonzero()[0] + 1), len(starts)]
        for lo, hi in zip(changes[:-1], changes[1:]):
            if lo == hi:
                continue
            lines, now = batch.column(2).slice(lo, hi - lo), (batch.column(0)[int(lo)].as_py(), int(starts[lo]))
            fresh = now != split
            if fresh:
                yield from border()
                split, inside, rest, heading = now, int(now in layout.opened), [], now in layout.opened
            open_after = (pc.bit_wise_and(pc.count_substring(lines, '"'), 1).to_numpy().cumsum() + inside) % 2
            inside, texts = int(open_after[-1]), lines.to_pylist()
            if fresh and now[1] == 0:
                texts[0] = ""  # the header; empty lines are skipped
            ends = (open_after == 0).nonzero()[0] + 1
            begin = 0
            if heading and len(ends):
                begin = int(ends[0])
                yield *now, "head", "\n".join(rest + texts[:begin])
                rest, heading = [], False
            end = int(ends[-1]) if len(ends) else begin
            if end > begin:
                yield *now, "whole", "\n".join(rest + texts[begin:end])
                rest = []
            rest += texts[max(begin, end):]
    yield from border()


def parse(text: str, names: list[str], columns: list[str]) -> pa.Table:
    """Whole records as text columns; an empty field is null, a quoted empty one is empty text."""
    body = text.encode()
    if not body.strip(b"\r\n"):
        return pa.table({name: pa.array([], pa.string()) for name in columns})
    return pacsv.read_csv(
        io.BytesIO(body), pacsv.ReadOptions(column_names=names, use_threads=False, block_size=len(body) + 1),
        pacsv.ParseOptions(newlines_in_values=True),
        pacsv.ConvertOptions(column_types=dict.fromkeys(columns, pa.string()), strings_can_be_null=True, null_values=[""],
                             quoted_strings_can_be_null=False, include_columns=columns, include_missing_columns=True))


def read_records(lines: DataFrame, layout: Layout | None = None, columns: list[str] | None = None) -> DataFrame:
    """One row per record: the file's path (``_file``) and every column as text.

    ``lines`` come from :func:`text_lines` or :func:`placed`.  A column that a file
    lacks is null there.  A record with too few or too many fields fails the job, and
    so does a quoted field that never ends.  Rows have no order.
    """
    layout = layout or read_layout(lines)
    columns = columns or layout.columns()
    schema = pa.schema([(FILE, pa.string()), *((name, pa.string()) for name in columns)])
    ddl = ", ".join(f"`{name.replace('`', '``')}` string" for name in schema.names)

    def table(file: str, text: str) -> Iterator[pa.RecordBatch]:
        found = parse(text, layout.names[file], columns)
        path = pa.array([file], pa.string()).take(pa.array([0] * found.num_rows, pa.int32()))
        yield from pa.Table.from_arrays([path, *found.columns], schema=schema).to_batches()

    def whole(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, _, kind, text in cut_splits(source, layout):
            if kind == "whole":
                yield from table(file, text)

    records = lines.mapInArrow(whole, ddl)
    if not layout.opened:
        return records

    def pieces(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start, kind, text in cut_splits(source, layout):
            if kind != "whole":
                yield pa.RecordBatch.from_pylist([{"file": file, "start": start, "tail": int(kind == "tail"), "text": text}])

    def joined(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for row in batch.to_pylist():
                yield from table(row["file"], row["text"])

    crossing = lines.where(F.col("file").isin(sorted({file for file, _ in layout.opened})))
    order = Window.partitionBy("file").orderBy("start", "tail")
    stitched = (crossing.mapInArrow(pieces, "file string, start long, tail long, text string")
                .withColumn("record", F.sum("tail").over(order)).groupBy("file", "record")
                .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "tail", "text"))),
                                              lambda piece: piece["text"]), "\n").alias("text")))
    return records.unionByName(stitched.select("file", "text").mapInArrow(joined, ddl))


def infer_types(records: DataFrame) -> DataFrame:
    """Columns whose every value is a whole number, a number or a time, cast to BIGINT, DOUBLE or TIMESTAMP.

    All rows are looked at, so a late value of another kind never fails the job.
    Columns without any value stay text.
    """
    patterns = {"bigint": r"\A[+-]?[0-9]{1,18}\z", "double": r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
                "timestamp": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"}
    quoted = {name: F.col(f"`{name}`") for name in records.columns}
    fits = records.agg(*[F.every(column.rlike(pattern)).alias(f"{place}_{kind}") for place, column in enumerate(quoted.values())
                         for kind, pattern in patterns.items()]).first()
    kinds = [next((kind for kind in patterns if fits[f"{place}_{kind}"]), "string") for place in range(len(quoted))]
    return records.select(*[column.cast(kind).alias(name) for (name, column), kind in zip(quoted.items(), kinds)])
