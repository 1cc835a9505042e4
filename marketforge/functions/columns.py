"""Small column helpers that keep work inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MILLIS_PER_DAY = 86_400_000


def utc_ntz(col: str | Column) -> Column:
    """A zoned timestamp as its UTC wall-clock time without zone.

    Independent of the session time zone: the cast to a zoneless value uses
    the session zone, and ``convert_timezone`` moves it back to UTC.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                              c.cast("timestamp_ntz"))


def utc_date(col: str | Column) -> Column:
    """UTC calendar date of a zoned timestamp."""
    return F.to_date(utc_ntz(col))


def epoch_millis_to_ntz(col: str | Column) -> Column:
    """Milliseconds after 1970-01-01 00:00:00 UTC as a zoneless timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MILLISECOND", c,
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def money_sum(col: str | Column) -> Column:
    """Sum of currency amounts, exact and independent of row order.

    Terms are summed as decimals with six places and the total is returned
    as a double, so the result does not depend on how rows are partitioned.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(28,6)")).cast("double")


def integer_text(col: str | Column) -> Column:
    """True when the text is an optional sign followed only by digits."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"\A[+-]?[0-9]+\z")
