"""Work on grids of members and events: the pairs stay where they are made, and short lists do without them.

Every member, event and action in this module is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recolytics.operators import cohorts, factorization, ranking, ratings, regression
from recolytics.plans import jobs, pipeline
from recolytics.sources.tables import ACTION_LOG, EVENT_CATALOG, TARGET_MEMBERS, Inputs, load_inputs


@pytest.fixture
def cohort(spark):
    users = spark.range(6).select(F.col("id").alias("user_id"))
    items = spark.range(50, 55).select(F.col("id").alias("event_id"))
    return users, items


def steps_above_pairing(df) -> str:
    """The part of the plan that runs on the pairs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" in plan
    return plan.split("BroadcastNestedLoopJoin")[0]


def test_filling_in_the_matrix_moves_no_pair(spark, cohort):
    users, items = cohort
    sides = [ids.select(F.col(key).alias("id"), (F.col(key) / 10).alias("bias"), F.array(F.lit(2.0), F.lit(1.0)).alias("factors"))
             for ids, key in ((users, "user_id"), (items, "event_id"))]
    filled = factorization.complete_matrix(users, items, factorization.FactorModel(*sides, 1.5, 2))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # factor tables of any size
    try:
        above = steps_above_pairing(filled)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in above and "Join" not in above
    assert {(r.user_id, r.event_id): round(r.prediction, 9) for r in filled.collect()} == {
        (u, e): round(1.5 + u / 10 + e / 10 + 5.0, 9) for u in range(6) for e in range(50, 55)
    }


def test_few_members_are_spread_over_all_partitions(spark, cohort):
    grid = cohorts.pair_grid(*cohort)
    assert grid.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_members_that_were_just_hashed_are_spread_too(spark, cohort):
    users, items = cohort
    grid = cohorts.pair_grid(users.repartition(3).unionByName(users), items)  # finding the distinct ones shuffles them
    made_in = grid.select("user_id", F.spark_partition_id().alias("part")).distinct().collect()
    assert len(made_in) == 6
    assert len({r.part for r in made_in}) > 1


def test_known_pairs_meet_the_grid_without_a_shuffle_of_it(spark, cohort):
    known = spark.createDataFrame([(1, 50, 7, None), (1, 52, 8, 1), (5, 54, None, 2)], "user_id bigint, event_id bigint, a int, b int")
    grid = cohorts.pair_rows_with(*cohort, known)
    assert "Exchange" not in steps_above_pairing(grid)
    rows = {(r.user_id, r.event_id): (r.a, r.b) for r in grid.collect()}
    assert len(rows) == 30
    assert {k: v for k, v in rows.items() if v != (None, None)} == {(1, 50): (7, None), (1, 52): (8, 1), (5, 54): (None, 2)}


def test_popularity_lists_hold_k_events_for_each_member_and_rank_as_all_pairs_do(spark):
    day = dt.datetime(2017, 9, 19)
    none = dict.fromkeys(f.name for f in EVENT_CATALOG.fields)
    events = spark.createDataFrame([tuple({**none, "event_id": e, "event_start_at": day}.values()) for e in range(9)], EVENT_CATALOG)
    acts = [(u, (u * u) % 9, dt.datetime(2017, 9, 10 + u), 1 + u % 3, None, None) for u in range(15)]
    inputs = Inputs(spark.createDataFrame(acts, ACTION_LOG), events, None, spark.createDataFrame([(u,) for u in range(15)], TARGET_MEMBERS))
    ranked, labels = jobs._popularity_lists(inputs, 3)
    assert ranked.count() == 15 * 3
    later = cohorts.actions_from(inputs.actions, "2017-09-18 00:00:00")
    weights = cohorts.history_before(inputs.actions, "2017-09-18 00:00:00").groupBy("event_id").agg(F.sum("action_type").alias("score"))
    pairs = ratings.attach_labels(inputs.targets, events, later).join(weights, "event_id", "left").fillna(0, ["score"])
    for by in ([], ["user_id"]):
        expected = ranking.ndcg(pairs, "label", jobs.popularity_order(), 3, by=by).collect()
        assert sorted(ranking.ndcg(ranked, "label", jobs.popularity_order(), 3, by=by, labels=labels).collect()) == sorted(expected)


def test_scores_from_sides_equal_those_of_the_wide_rows(spark, sf0001):
    build = pipeline.dataset_builders(pipeline.prepare(load_inputs(spark, sf0001)), mf={"passes": 1}, skip_applied=True)
    for name in ("validation", "target"):
        ds = build[name]()
        weights = [(-1) ** i / (i + 2) for i in range(len(ds.feature_cols))]
        wide = ds.matrix.withColumn("expected", regression.linear_score(ds.feature_cols, weights, 0.5))
        narrow = pipeline.score(ds, weights, 0.5)
        assert len(narrow.columns) < 5
        both = narrow.select("user_id", "event_id", "score").join(wide, ["user_id", "event_id"], "full")
        far = F.coalesce(F.abs(F.col("score") - F.col("expected")) > 1e-6, F.lit(True))
        assert both.count() == wide.count() > 0 and both.where(far).count() == 0
