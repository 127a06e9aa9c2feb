"""Data profiles: equal-width histograms, value ranges, and missing, distinct and unmatched values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recolytics.operators.common import scalars


def histogram(values: DataFrame, column: str, bins: int, name: str, weight: str | None = None) -> DataFrame:
    """Equal-width counts of the non-null values, empty bins included.

    With lo, hi the smallest and largest value (lo − 0.5, hi + 0.5 when equal)
    and width w = (hi − lo) / bins, bin b covers [lo + (b−1)w, lo + bw); the
    last bin also holds hi. Values are counted per task before the shuffle, and
    the result has exactly `bins` rows. With `weight`, a row counts as many
    times as that column says.
    """
    times = F.lit(1) if weight is None else F.col(weight)
    x = values.select(F.col(column).cast("double").alias("x"), times.alias("times")).where(F.col("x").isNotNull())
    bounds = x.agg(F.min("x").alias("_lo0"), F.max("x").alias("_hi0")).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    )
    b = scalars(bounds.select(F.col("_lo").alias("lo"), ((F.col("_hi") - F.col("_lo")) / F.lit(float(bins))).alias("w")))
    lo, w, x_ = b["lo"], b["w"], F.col("x")
    guess = F.least(F.greatest(F.floor((x_ - lo) / w) + 1, F.lit(1)), F.lit(bins)).cast("int")

    def lower(b):
        return lo + (b - 1) * w

    def upper(b):
        return lo + b * w

    # The quotient can land one bin off at an edge; compare with the edges the
    # result reports, so every value sits in the bin whose bounds hold it.
    fixed = (
        F.when((guess > 1) & (x_ < lower(guess)), guess - 1)
        .when((guess < bins) & (x_ >= upper(guess)), guess + 1)
        .otherwise(guess)
    )
    counted = (
        x.select(fixed.alias("bin"), "times")
        .groupBy("bin")
        .agg(F.sum("times").alias("count"))
    )
    spark = values.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counted, "bin", "left").select(
        F.lit(name).alias("histogram"),
        "bin",
        (lo + (F.col("bin") - 1) * w).alias("lower"),
        (lo + F.col("bin") * w).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def value_ranges(sets: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Smallest and largest value of each (name, frame, column), as doubles; nulls ignored."""
    parts = [
        df.agg(F.min(F.col(c).cast("double")).alias("min_value"), F.max(F.col(c).cast("double")).alias("max_value"))
        .select(F.lit(name).alias("column_name"), "min_value", "max_value")
        for name, df, c in sets
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_quality(table: DataFrame) -> DataFrame:
    """Rows, nulls and distinct values of every column, in one pass: column_name, rows, nulls, distinct_values.

    The values of all columns are counted together under (column, value), so a
    value that fills most of a column leaves one partial count per task. Long
    texts are compared by their SHA-256 digest.
    """

    def text(name: str, kind: str) -> Column:
        c = F.col(name)
        if kind == "string":
            return F.when(F.length(c) > 64, F.sha2(c, 256)).otherwise(c)
        return (c + F.lit(0.0) if kind in ("double", "float") else c).cast("string")  # -0.0 equals 0.0

    cells = F.array(*(F.struct(F.lit(n).alias("column_name"), text(n, kind).alias("value")) for n, kind in table.dtypes))
    values = table.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
    names = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
    zero = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "distinct_values")]
    return names.join(found, "column_name", "left").select("column_name", *zero)


def unmatched_rows(table: DataFrame, key: str, target: DataFrame) -> DataFrame:
    """One row with the number of rows (`unmatched`) whose non-null key is not in the column `key` of `target`."""
    counts = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(target.select(key), key, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("unmatched"))
