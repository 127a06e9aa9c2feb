"""Cleaning and imputation of members, events and the action log, and their denormalized join.

Statistics (medians, the latest sign-up, the gender mode) are one-row global
aggregates read as scalar subqueries, so filling never joins or shuffles the
tables being cleaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recolytics import settings
from recolytics.functions.columns import binary_code, parse_local_time
from recolytics.operators.common import broadcast_if_bounded, join_dimension, scalars

AGE_LIMITS = ("female_age_lower", "female_age_upper", "male_age_lower", "male_age_upper")
UPPER_LIMITS = ("female_age_upper", "male_age_upper")
PRICES = ("female_price", "male_price")


def known_users(actions: DataFrame, members: DataFrame, targets: DataFrame) -> DataFrame:
    """Distinct user ids of the profiles, the log and the target list (a three-way key union)."""
    return (
        members.select("user_id")
        .unionByName(actions.select("user_id"))
        .unionByName(targets.select("user_id"))
        .where(F.col("user_id").isNotNull())
        .distinct()
    )


def clean_members(
    members: DataFrame,
    actions: DataFrame,
    targets: DataFrame,
    female: str = settings.FEMALE,
    default_residence: str = settings.DEFAULT_RESIDENCE,
) -> DataFrame:
    """One complete profile for every user known from profiles, log or target list.

    Gender is encoded before imputation (0 for `female`, 1 for anything else,
    null included); users without a profile get the commoner code, 0 on a tie.
    Age takes the median profile age, residence `default_residence`, and
    sign-up time the latest sign-up.
    """
    profiles = members.select(
        "user_id",
        "age",
        binary_code("gender", female).alias("gender"),
        F.col("prefecture").alias("residence"),
        "created_on",
    )
    stats = scalars(
        profiles.agg(
            F.median("age").alias("age"),
            F.when(F.count_if(F.col("gender") == 0) >= F.count_if(F.col("gender") == 1), F.lit(0))
            .otherwise(F.lit(1))
            .alias("gender"),
            F.max("created_on").alias("created_on"),
        )
    )
    return (
        known_users(actions, members, targets)
        .join(profiles, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("age", stats["age"]).cast("double").alias("age"),
            F.coalesce("gender", stats["gender"]).cast("int").alias("gender"),
            F.coalesce("residence", F.lit(default_residence)).alias("residence"),
            F.coalesce("created_on", stats["created_on"]).alias("created_on"),
        )
    )


def parse_publication_times(events: DataFrame) -> DataFrame:
    """The raw announcement text of every event next to its parsed timestamp_ntz."""
    return events.select(
        "event_id",
        F.col("first_published_at").alias("raw_text"),
        parse_local_time("first_published_at").alias("first_published_at"),
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Impute the catalogue: zero age limits, missing upper limits and missing prices.

    Step 1 replaces a 0 age limit by the median of its column, zeros counted.
    Step 2 fills missing upper limits with the median after step 1; missing
    lower limits stay missing. Missing prices take the median price (0 is a real
    price). The publication text is parsed and the free-text description dropped.
    """
    first = scalars(events.agg(*[F.median(c).alias(c) for c in AGE_LIMITS + PRICES]))
    step1 = events.select(
        "event_id",
        *[
            F.when(F.col(c) == 0, first[c]).otherwise(F.col(c)).alias(c)
            for c in AGE_LIMITS
        ],
        "event_start_at",
        parse_local_time("first_published_at").alias("first_published_at"),
        "prefecture",
        *[F.coalesce(F.col(c), first[c]).alias(c) for c in PRICES],
        "interest",
    )
    second = scalars(step1.agg(*[F.median(c).alias(c) for c in UPPER_LIMITS]))
    return step1.select(
        "event_id",
        *[
            F.coalesce(F.col(c), second[c]).alias(c) if c in UPPER_LIMITS else F.col(c)
            for c in AGE_LIMITS
        ],
        "event_start_at",
        "first_published_at",
        "prefecture",
        *PRICES,
        "interest",
    )


def clean_actions(actions: DataFrame) -> DataFrame:
    """Party size and amount of non-applications are missing; they become 0."""
    return actions.select(
        "user_id",
        "event_id",
        "time_stamp",
        "action_type",
        F.coalesce("num_of_people", F.lit(0)).cast("bigint").alias("num_of_people"),
        F.coalesce("total_price", F.lit(0.0)).alias("total_price"),
    )


def enrich_actions(
    actions: DataFrame,
    clean_event_table: DataFrame,
    clean_member_table: DataFrame,
    max_broadcast_rows: int = settings.MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Every action with its cleaned event attributes and its actor's cleaned profile.

    Left joins on explicit keys: a null or unknown event id keeps the action with
    null event columns. The event's prefecture and the member's residence stay
    separate columns. The festival event and the most active members make both
    joins skewed, so each dimension is broadcast when its size allows and
    otherwise joined with its hot keys split off (`join_dimension`). Members are
    far more than events and the likelier to need a shuffle, so they are joined
    first, while the log's rows are still narrow.
    """
    event_cols = clean_event_table.drop("first_published_at")
    with_members = join_dimension(clean_actions(actions), clean_member_table, "user_id", max_rows=max_broadcast_rows)
    return (
        join_dimension(with_members, event_cols, "event_id", max_rows=max_broadcast_rows)
        .select(
            "user_id", "event_id", "time_stamp", "action_type", "num_of_people", "total_price",
            *AGE_LIMITS, "event_start_at", "prefecture", *PRICES, "interest",
            "age", "gender", "residence", "created_on",
        )
    )


def map_regions(
    df: DataFrame,
    prefecture_col: str,
    lookup: DataFrame,
    region_col: str = "region",
    default_region: str = settings.DEFAULT_REGION,
) -> DataFrame:
    """Add the region of `prefecture_col` from the lookup; unlisted or null gives `default_region`.

    Text must match exactly. The lookup is broadcast after its size is checked.
    """
    table = broadcast_if_bounded(
        lookup.select(F.col("prefecture").alias("_pref"), F.col("region").alias("_region"))
    )
    return (
        df.join(table, df[prefecture_col] == table["_pref"], "left")
        .withColumn(region_col, F.coalesce(F.col("_region"), F.lit(default_region)))
        .drop("_pref", "_region")
    )


def member_regions(clean_member_table: DataFrame, lookup: DataFrame,
                   default_region: str = settings.DEFAULT_REGION) -> DataFrame:
    """Each member's cleaned residence and the region it lies in."""
    return map_regions(
        clean_member_table.select("user_id", "residence"), "residence", lookup, "region", default_region
    ).select("user_id", "residence", "region")
