"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from recolytics import settings

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_WEEK = 7 * MICROS_PER_DAY


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binary_code(c: str | Column, value: str = settings.FEMALE) -> Column:
    """0 when the text equals `value` exactly, 1 otherwise (null included)."""
    return F.when(col(c) == F.lit(value), F.lit(0)).otherwise(F.lit(1))


def grade(score: str | Column, thresholds: Sequence[float] = settings.GRADE_THRESHOLDS) -> Column:
    """Map a continuous score to grades 0..len(thresholds); null or NaN gives null.

    Grade g is given to scores in [thresholds[g-1], thresholds[g]).
    """
    s = col(score)
    expr = F.when(s.isNull() | F.isnan(s), F.lit(None).cast("int"))
    for g, bound in enumerate(thresholds):
        expr = expr.when(s < F.lit(bound), F.lit(g))
    return expr.otherwise(F.lit(len(thresholds)))


_DATETIME_TEXT = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):([0-5]\d)\z"
_DATE_TEXT = r"^(\d{4})/(\d{1,2})/(\d{1,2})\z"


def parse_local_time(text: str | Column) -> Column:
    """Parse `Y-M-D H:M:S` (padding optional) or `Y/M/D` (midnight) into timestamp_ntz.

    Anything else, an impossible date included, gives null. Parts are taken
    apart with regular expressions and rebuilt with `try_make_timestamp_ntz`, so
    no session time zone is involved.
    """
    t = col(text)

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i).try_cast("int")

    full = F.try_make_timestamp_ntz(
        part(_DATETIME_TEXT, 1), part(_DATETIME_TEXT, 2), part(_DATETIME_TEXT, 3),
        part(_DATETIME_TEXT, 4), part(_DATETIME_TEXT, 5), part(_DATETIME_TEXT, 6),
    )
    day_only = F.try_make_timestamp_ntz(
        part(_DATE_TEXT, 1), part(_DATE_TEXT, 2), part(_DATE_TEXT, 3),
        F.lit(0), F.lit(0), F.lit(0),
    )
    return (
        F.when(t.rlike(_DATETIME_TEXT), full)
        .when(t.rlike(_DATE_TEXT), day_only)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def floor_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from `start` to `end`, rounded down: -2 hours is -1."""
    return F.floor(elapsed_micros(start, end) / F.lit(MICROS_PER_DAY)).cast("bigint")


def floor_weeks(start: str | Column, end: str | Column) -> Column:
    """Whole weeks from `start` to `end`, rounded down."""
    return F.floor(elapsed_micros(start, end) / F.lit(MICROS_PER_WEEK)).cast("bigint")


def weekday_name(ts: str | Column) -> Column:
    """English full weekday name, such as Monday."""
    return F.date_format(col(ts), "EEEE")


def number_text(x: str | Column) -> Column:
    """Shortest decimal text of a number without a trailing .0: 30.0 gives 30, 37.5 gives 37.5."""
    return F.regexp_replace(col(x).cast("string"), r"\.0$", "")


def dot(p: str | Column, q: str | Column) -> Column:
    """Dot product of two equally long double arrays; null when either is null."""
    return F.aggregate(F.zip_with(col(p), col(q), lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def type_count(c: str | Column, value: int) -> Column:
    """Number of rows whose action type equals `value`."""
    return F.count_if(col(c) == F.lit(value))


def weight_sum(c: str | Column) -> Column:
    """Sum of the non-null action types, 0 when there are none."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast("bigint")


def at_time(text: str) -> Column:
    """A timestamp_ntz literal."""
    return F.lit(text).cast("timestamp_ntz")
