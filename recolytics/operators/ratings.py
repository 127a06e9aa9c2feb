"""Observed ratings (a pair's strongest action), labels on a grid, and wide/long reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recolytics.operators.cohorts import cohort_actions, pair_rows_with


def strongest_action(actions: DataFrame) -> DataFrame:
    """Per (member, event): the largest non-null action type and the number of rows."""
    return (
        actions.where(F.col("event_id").isNotNull())
        .groupBy("user_id", "event_id")
        .agg(F.max("action_type").alias("strongest"), F.count(F.lit(1)).alias("actions"))
    )


def attach_labels(users: DataFrame, items: DataFrame, label_actions: DataFrame, name: str = "label") -> DataFrame:
    """Every pair of users × items with its strongest action in `label_actions`; 0 when unobserved.

    The log is first reduced to these members and events, then to one row per
    pair, before it meets the grid.
    """
    members, events = users.select("user_id").distinct(), items.select("event_id").distinct()
    return pair_rows_with(members, events, acted_labels(users, items, label_actions, "_best")).select(
        "user_id", "event_id", F.coalesce("_best", F.lit(0)).cast("int").alias(name)
    )


def acted_labels(users: DataFrame, items: DataFrame, label_actions: DataFrame, name: str = "label") -> DataFrame:
    """The pairs of users × items with actions in `label_actions`, each with its strongest one; 0 if no type is known."""
    return (
        cohort_actions(label_actions, users, items)
        .groupBy("user_id", "event_id")
        .agg(F.coalesce(F.max("action_type"), F.lit(0)).cast("int").alias(name))
    )


def observed_ratings(actions: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Sparse ratings: the strongest action of each acted-on pair of the two cohorts.

    Pairs without a known action type give no row, so every rating is positive
    for action types 1..3.
    """
    return (
        cohort_actions(actions.where(F.col("action_type").isNotNull()), users, items)
        .groupBy("user_id", "event_id")
        .agg(F.max("action_type").alias("rating"))
    )


def rating_mean(ratings: DataFrame, rating: str = "rating", nonzero_only: bool = False) -> DataFrame:
    """One row: the number of ratings and their mean (null when there are none).

    With `nonzero_only`, cells holding 0 (the dense matrix's mark for "not
    observed") are left out first.
    """
    rows = ratings.where(F.col(rating) != 0) if nonzero_only else ratings
    return rows.agg(F.count(rating).alias("ratings"), F.avg(rating).cast("double").alias("global_mean"))


def pivot_ratings(ratings: DataFrame, items: Sequence[int] | None = None, rating: str = "rating") -> DataFrame:
    """One row per member and one column per event, 0 for unobserved cells.

    For bounded event lists only: the width is the number of events. When
    `items` is not given, the rated events are listed first. The ratings are
    hashed by member while they are still narrow, so that a wide row is made in
    one place and never shuffled.
    """
    if items is None:
        items = [r.event_id for r in ratings.select("event_id").distinct().sort("event_id").collect()]
    n = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ratings.repartition(n, "user_id").groupBy("user_id").pivot("event_id", list(items)).agg(F.max(rating)).fillna(0)


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str, value: str) -> DataFrame:
    """Wide columns to long rows (id..., name, value), nulls kept."""
    return df.unpivot(list(ids), list(columns), name, value)
