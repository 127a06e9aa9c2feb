"""Model-free recommendations: a member's own past weight on an event first, then its overall weight.

Ranking every member against every upcoming event would build the whole
member × event grid. It is not needed: for member u the order is
(pair weight desc, event weight desc, event id). Events u never acted on have
pair weight 0 and keep the global order among themselves, so when all action
types are non-negative the top k of u lies within u's own acted-on events
plus the global top k. Negative pair weights rank below those zeros, so the
global list is lengthened by the largest number of negative-weight events
any member has (0 for grades 1..3). Each member thus meets at most
k + extra global rows and their own acted-on rows, all built by joins and
aggregates with partial sums before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recolytics import settings
from recolytics.functions.columns import weight_sum
from recolytics.operators import ranking


def rank_order() -> list:
    """Pair weight descending, event weight descending, event id ascending."""
    return [F.col("pair_weight").desc(), F.col("event_weight").desc(), F.col("event_id").asc()]


def event_totals(actions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Summed action type of every candidate event over all members' rows (0 if none)."""
    sums = (
        actions.join(candidates, "event_id", "left_semi")
        .groupBy("event_id")
        .agg(weight_sum("action_type").alias("event_weight"))
    )
    return candidates.join(sums, "event_id", "left").select(
        "event_id", F.coalesce("event_weight", F.lit(0)).cast("bigint").alias("event_weight")
    )


def pair_totals(actions: DataFrame, targets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Summed action type of every acted-on (target, candidate) pair."""
    return (
        actions.join(targets, "user_id", "left_semi")
        .join(candidates, "event_id", "left_semi")
        .groupBy("user_id", "event_id")
        .agg(weight_sum("action_type").alias("pair_weight"))
    )


def rank_from_totals(
    pairs: DataFrame,
    events: DataFrame,
    targets: DataFrame,
    k: int = settings.TOP_K,
) -> DataFrame:
    """Top k per target from pair totals (user_id, event_id, pair_weight) and event totals."""
    negatives = pairs.where(F.col("pair_weight") < 0).groupBy("user_id").count().agg(F.max("count")).first()[0]
    depth = k + int(negatives or 0)
    head = ranking.first_k(events, [F.col("event_weight").desc(), F.col("event_id").asc()], depth).select(
        "event_id", "event_weight"
    )
    acted = pairs.join(events, "event_id")
    fill = (
        targets.crossJoin(F.broadcast(head) if depth <= settings.MAX_BROADCAST_ROWS else head)
        .join(acted.select("user_id", "event_id"), ["user_id", "event_id"], "left_anti")
        .select("user_id", "event_id", F.lit(0).cast("bigint").alias("pair_weight"), "event_weight")
    )
    candidates = acted.select("user_id", "event_id", "pair_weight", "event_weight").unionByName(fill)
    top = ranking.top_k(candidates, ["user_id"], rank_order(), k)
    return top.select("user_id", "event_id", F.col("rank").cast("int"), "pair_weight", "event_weight")


def popularity_top_k(actions: DataFrame, candidates: DataFrame, targets: DataFrame,
                     k: int = settings.TOP_K) -> DataFrame:
    """For every distinct target: the k candidates with most own weight, then most overall weight."""
    cand = candidates.select("event_id").distinct()
    members = targets.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return rank_from_totals(pair_totals(actions, members, cand), event_totals(actions, cand), members, k)
