"""Declared schemas of the five inputs and readers for them.

Inputs are read with a declared schema, never inferred, so a malformed file
fails fast instead of silently changing a column type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACTION_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("time_stamp", T.TimestampNTZType()),
    T.StructField("action_type", T.IntegerType()),
    T.StructField("num_of_people", T.LongType()),
    T.StructField("total_price", T.DoubleType()),
])

EVENT_CATALOG = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("female_age_lower", T.DoubleType()),
    T.StructField("female_age_upper", T.DoubleType()),
    T.StructField("male_age_lower", T.DoubleType()),
    T.StructField("male_age_upper", T.DoubleType()),
    T.StructField("event_start_at", T.TimestampNTZType()),
    T.StructField("first_published_at", T.StringType()),
    T.StructField("prefecture", T.StringType()),
    T.StructField("female_price", T.DoubleType()),
    T.StructField("male_price", T.DoubleType()),
    T.StructField("interest", T.StringType()),
    T.StructField("description", T.StringType()),
])

MEMBER_PROFILES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("gender", T.StringType()),
    T.StructField("prefecture", T.StringType()),
    T.StructField("created_on", T.TimestampNTZType()),
])

TARGET_MEMBERS = T.StructType([T.StructField("user_id", T.LongType())])

PREFECTURE_REGIONS = T.StructType([
    T.StructField("prefecture", T.StringType()),
    T.StructField("region", T.StringType()),
])

SCHEMAS = {
    "action_log": ACTION_LOG,
    "event_catalog": EVENT_CATALOG,
    "member_profiles": MEMBER_PROFILES,
    "target_members": TARGET_MEMBERS,
    "prefecture_regions": PREFECTURE_REGIONS,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table `name` stored as `<path>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The raw inputs of the recommender, as lazy DataFrames."""

    actions: DataFrame
    events: DataFrame
    members: DataFrame
    targets: DataFrame
    regions: DataFrame | None = None


def load_inputs(spark: SparkSession, path: str) -> Inputs:
    """Read all five inputs from one folder of parquet tables."""
    return Inputs(
        actions=read_table(spark, path, "action_log"),
        events=read_table(spark, path, "event_catalog"),
        members=read_table(spark, path, "member_profiles"),
        targets=read_table(spark, path, "target_members"),
        regions=read_table(spark, path, "prefecture_regions"),
    )
