"""Each target member's top upcoming events by popularity, kept current as the log streams in.

The stream is reduced to rows on upcoming events (a stream–static semi join)
and summed per (member, event) in an update-mode aggregation. After every
micro-batch the new version of those pair totals is turned into event totals
and target pairs, and the top lists are ranked exactly as the batch job
ranks them, then published as a new version of the top-list table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolytics import settings
from recolytics.plans.popularity import rank_from_totals
from recolytics.streaming.totals import VersionedTable, action_stream, run_to_end

PAIR_SCHEMA = "user_id bigint, event_id bigint, pair_weight bigint"
TOP_SCHEMA = "user_id bigint, event_id bigint, rank int, pair_weight bigint, event_weight bigint"


def run_popularity(
    spark: SparkSession,
    source: str,
    root: str,
    candidates: DataFrame,
    targets: DataFrame,
    k: int = settings.TOP_K,
    files_per_trigger: int | None = None,
    file_glob: str | None = None,
    every: str | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Stream the log from `source`, keep the top-k lists under `root`, and return the latest lists."""
    cand = candidates.select("event_id").distinct()
    members = targets.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    stream = action_stream(spark, source, files_per_trigger, file_glob).join(cand, "event_id", "left_semi")
    pairs = stream.groupBy("user_id", "event_id").agg(
        F.coalesce(F.sum("action_type"), F.lit(0)).cast("bigint").alias("pair_weight")
    )
    totals = VersionedTable(spark, f"{root}/pairs", ["user_id", "event_id"], PAIR_SCHEMA)
    tops = VersionedTable(spark, f"{root}/top", ["user_id", "event_id"], TOP_SCHEMA)

    def publish_top(snapshot: DataFrame, batch_id: int) -> None:
        tops.publish(top_lists(snapshot, cand, members, k), batch_id)

    run_to_end(pairs, totals, f"{root}/checkpoint", publish_top, every=every, timeout=timeout)
    if tops.latest_version() is None:
        empty = spark.createDataFrame([], PAIR_SCHEMA)
        return top_lists(empty, cand, members, k)
    return tops.read()


def top_lists(pair_snapshot: DataFrame, candidates: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Rank from a snapshot of all members' pair totals on candidate events."""
    sums = pair_snapshot.groupBy("event_id").agg(F.sum("pair_weight").alias("event_weight"))
    events = candidates.join(sums, "event_id", "left").select(
        "event_id", F.coalesce("event_weight", F.lit(0)).cast("bigint").alias("event_weight")
    )
    target_pairs = pair_snapshot.join(targets, "user_id", "left_semi")
    return rank_from_totals(target_pairs, events, targets, k)
