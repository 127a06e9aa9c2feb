"""Top-k lists, discounted cumulative gain and its normalized form.

Per-group rankings are windows partitioned by the group, so each group is
ranked where it lives and Spark keeps only the first k rows per group
(a window group limit) before anything else happens. Rankings over one
global list take the first k rows with a distributed top-k (partial top-k per
task, then a k-row merge) and never sort the whole table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolytics import settings

LINEAR = "linear"
EXPONENTIAL = "exponential"


def _orders(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order]


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], k: int = settings.TOP_K,
          name: str = "rank") -> DataFrame:
    """Rows ranked 1..k without gaps within each group of `by`; the rest dropped."""
    w = Window.partitionBy(*by).orderBy(*_orders(order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def first_k(df: DataFrame, order: Sequence[str | Column], k: int = settings.TOP_K, name: str = "rank") -> DataFrame:
    """The first k rows of one global ordering, numbered 1..k."""
    head = df.orderBy(*_orders(order)).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*_orders(order))))


def preview_rows(df: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """The first n rows in key order, for a look at a large table without sorting it in one task."""
    return df.orderBy(*keys).limit(n)


def concat_results(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack result frames with the same columns (matched by name)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def gain(label: str | Column, form: str) -> Column:
    y = F.col(label) if isinstance(label, str) else label
    if form == EXPONENTIAL:
        return F.pow(F.lit(2.0), y.cast("double")) - F.lit(1.0)
    return y.cast("double")


def discount(rank: str | Column, form: str) -> Column:
    r = (F.col(rank) if isinstance(rank, str) else rank).cast("double")
    if form == EXPONENTIAL:
        return F.log2(r + F.lit(1.0))
    return F.greatest(F.lit(1.0), F.log2(r))


def dcg_terms(ranked: DataFrame, label: str, form: str, rank: str = "rank") -> Column:
    """Σ gain / discount over already ranked rows."""
    return F.coalesce(F.sum(gain(label, form) / discount(rank, form)), F.lit(0.0))


def dcg(
    df: DataFrame,
    label: str,
    order: Sequence[str | Column],
    k: int = settings.TOP_K,
    forms: Sequence[str] = (LINEAR, EXPONENTIAL),
    by: Sequence[str] = (),
) -> DataFrame:
    """DCG of the first k rows in the given order, one column per form (`dcg_<form>`)."""
    ranked = top_k(df, by, order, k) if by else first_k(df, order, k)
    aggs = [dcg_terms(ranked, label, form).alias(f"dcg_{form}") for form in forms]
    return ranked.groupBy(*by).agg(*aggs) if by else ranked.agg(*aggs)


def ndcg(
    df: DataFrame,
    label: str,
    order: Sequence[str | Column],
    k: int = settings.TOP_K,
    form: str = EXPONENTIAL,
    by: Sequence[str] = (),
    name: str = "ndcg",
    labels: DataFrame | None = None,
) -> DataFrame:
    """DCG of the given ranking divided by the DCG of the ideal one (labels descending).

    Both use the first k rows, or all rows if fewer. Null when the ideal DCG is 0.
    The ideal order is by label alone, so it needs no score; equal labels give
    equal gains, so the sum does not depend on how ties are broken. Where `df`
    has only the rows that the ranking begins with, `labels` has those that the
    ideal order begins with.
    """
    model = dcg(df, label, order, k, [form], by).withColumnRenamed(f"dcg_{form}", "_model")
    ideal = dcg((labels or df).select(*by, label), label, [F.col(label).desc()], k, [form], by)
    ideal = ideal.withColumnRenamed(f"dcg_{form}", "_ideal")
    if by:
        joined = model.join(ideal, list(by), "outer")
    else:
        joined = model.withColumn("_ideal", ideal.select("_ideal").scalar())
    return joined.select(
        *by,
        F.when(F.col("_ideal") != 0, F.col("_model") / F.col("_ideal")).alias(name),
    )


def compare_rankings(
    df: DataFrame,
    label: str,
    score: str,
    order: Sequence[str | Column],
    k: int = settings.TOP_K,
    labels: DataFrame | None = None,
) -> DataFrame:
    """For ranks 1..min(k, n): the ideal label, and the label and score the ranking placed there.

    `labels` is as in `ndcg`.
    """
    ideal = first_k((labels or df).select(label), [F.col(label).desc()], k).select(
        "rank", F.col(label).alias("ideal_label")
    )
    model = first_k(df, order, k).select("rank", F.col(label).alias("model_label"), F.col(score).alias("model_score"))
    return ideal.join(model, "rank").select(F.col("rank").cast("int"), "ideal_label", "model_label", "model_score")


def rank_weights(spark: SparkSession, features: Sequence[str], weights: Sequence[float]) -> DataFrame:
    """A model's features ranked by signed and by absolute weight, ties by name."""
    table = spark.createDataFrame([(f, float(w)) for f, w in zip(features, weights)], "feature string, weight double")
    return table.select(
        "feature",
        "weight",
        F.abs("weight").alias("abs_weight"),
        F.row_number().over(Window.orderBy(F.col("weight").desc(), "feature")).cast("int").alias("rank_signed"),
        F.row_number().over(Window.orderBy(F.abs("weight").desc(), "feature")).cast("int").alias("rank_abs"),
    )
