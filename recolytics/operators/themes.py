"""Event themes with their spelling variants merged, and the demand for each."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recolytics.operators.common import join_dimension, materialize

WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")  # the four separators are not white space in Unicode


def plain_theme(label: str) -> str | None:
    """One spelling for a label whatever its character width, case and spacing; None if nothing is left."""
    return WHITE_SPACE.sub(" ", unicodedata.normalize("NFKC", label).lower()).strip(" ") or None


def _plain_themes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for labels in batches:
        yield labels.assign(theme=[plain_theme(x) for x in labels["interest"]])


def event_themes(events: DataFrame) -> DataFrame:
    """event_id and theme of every event. Each distinct label is rewritten once, outside the JVM, which lacks NFKC in SQL."""
    labels = events.where("interest IS NOT NULL").select("interest").distinct()
    themes = materialize(labels.mapInPandas(_plain_themes, "interest string, theme string"), "themes")
    return join_dimension(events.select("event_id", "interest"), themes, "interest").select("event_id", "theme")


def theme_demand(events: DataFrame, actions: DataFrame) -> DataFrame:
    """Per theme: its events, and the actions, applications and distinct members of their log rows.

    The log is summed per event and member first, so a festival's rows do not
    travel one by one. Events without a theme form the null theme.
    """
    themes = materialize(event_themes(events), "event-themes")
    per_member = actions.where("event_id IS NOT NULL").groupBy("event_id", "user_id").agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(F.col("action_type") == 3).alias("applications")
    )
    members = join_dimension(per_member, themes, "event_id", "inner").groupBy("theme", "user_id").agg(
        F.sum("actions").alias("actions"), F.sum("applications").alias("applications")
    )
    demand = members.groupBy("theme").agg(
        F.sum("actions").alias("actions"), F.sum("applications").alias("applications"), F.count("user_id").alias("distinct_members")
    )
    sizes = themes.groupBy("theme").agg(F.count(F.lit(1)).alias("events"))
    columns = [F.coalesce(F.col(f"d.{c}"), F.lit(0)).alias(c) for c in ("actions", "applications", "distinct_members")]
    return sizes.alias("s").join(demand.alias("d"), F.expr("s.theme <=> d.theme"), "left").select("s.theme", "events", *columns)
