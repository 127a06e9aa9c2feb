"""Hand-worked cases for the operators, on small frames built here (odd rows included).

Every member, event and action row in this module is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from recolytics.functions.columns import grade, parse_local_time
from recolytics.operators import cleaning, cohorts, factorization, features, profiling, ranking, regression
from recolytics.sources.tables import ACTION_LOG, EVENT_CATALOG, MEMBER_PROFILES, TARGET_MEMBERS

T = dt.datetime


def actions(spark, rows):
    full = [tuple(list(r) + [None] * (6 - len(r))) for r in rows]
    return spark.createDataFrame(full, ACTION_LOG)


def event_rows(spark, rows):
    cols = [f.name for f in EVENT_CATALOG.fields]
    out = []
    for r in rows:
        d = dict.fromkeys(cols)
        d.update(r)
        out.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(out, EVENT_CATALOG)


def test_gender_code_and_mode(spark):
    members = spark.createDataFrame(
        [(1, 30.0, "女性", "東京都", None), (2, None, "女性", None, None), (3, 40.0, "女性 ", "a", None),
         (4, 20.0, "男性", "a", None), (5, 10.0, None, "a", None)],
        MEMBER_PROFILES,
    )
    log = actions(spark, [(9, 1, T(2017, 9, 1), 1)])
    targets = spark.createDataFrame([(1,), (1,)], TARGET_MEMBERS)
    out = {r.user_id: r for r in cleaning.clean_members(members, log, targets).collect()}
    assert [out[u].gender for u in (1, 2, 3, 4, 5)] == [0, 0, 1, 1, 1]
    assert out[9].gender == 1  # ones outnumber zeros here
    assert out[2].age == 25.0  # median of 30, 40, 20, 10
    assert out[2].residence == "東京都" and out[9].residence == "東京都"
    assert len(out) == 6


def test_gender_mode_tie_goes_to_zero(spark):
    members = spark.createDataFrame(
        [(1, 30.0, "女性", "x", None), (2, 30.0, "男性", "x", None)], MEMBER_PROFILES
    )
    log = actions(spark, [(7, 1, T(2017, 9, 1), 1)])
    targets = spark.createDataFrame([], TARGET_MEMBERS)
    out = {r.user_id: r.gender for r in cleaning.clean_members(members, log, targets).collect()}
    assert out[7] == 0


def test_median_and_percentile(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    row = df.agg(F.median("x").alias("m"), F.percentile("x", 0.9).alias("p")).first()
    assert row.m == 2.5 and math.isclose(row.p, 7.9)


def test_age_limit_imputation(spark):
    events = event_rows(spark, [
        {"event_id": i, "female_age_lower": v, "female_age_upper": v, "event_start_at": T(2017, 9, 1)}
        for i, v in enumerate([0.0, 0.0, 30.0, 40.0, None])
    ])
    out = sorted(cleaning.clean_events(events).collect(), key=lambda r: r.event_id)
    assert [r.female_age_upper for r in out] == [15.0, 15.0, 30.0, 40.0, 22.5]
    assert [r.female_age_lower for r in out] == [15.0, 15.0, 30.0, 40.0, None]


def test_region_lookup(spark):
    members = spark.createDataFrame(
        [(1, "東京都"), (2, "三重県"), (3, "沖縄県"), (4, None), (5, "東京都 ")], "user_id long, residence string"
    )
    lookup = spark.createDataFrame([("東京都", "関東"), ("三重県", "近畿")], "prefecture string, region string")
    out = {r.user_id: r.region for r in cleaning.member_regions(members, lookup).collect()}
    assert out == {1: "関東", 2: "近畿", 3: "九州", 4: "九州", 5: "九州"}


def test_grades(spark):
    df = spark.createDataFrame([(-1.0,), (0.49,), (0.5,), (1.5,), (2.5,), (9.0,), (float("nan"),), (None,)], "s double")
    assert [r.g for r in df.select(grade("s").alias("g")).collect()] == [0, 0, 1, 2, 3, 3, None, None]


def test_parse_publication_text(spark):
    df = spark.createDataFrame(
        [("2017-08-05 09:03:11",), ("2017-8-5 9:03:11",), ("2017/08/05",), ("2017/8/5",), ("",), (None,),
         ("junk",), ("2017-02-30 10:00:00",), (" 2017-08-05 09:03:11",)],
        "s string",
    )
    got = [r.t for r in df.select(parse_local_time("s").alias("t")).collect()]
    assert got == [T(2017, 8, 5, 9, 3, 11), T(2017, 8, 5, 9, 3, 11), T(2017, 8, 5), T(2017, 8, 5), None, None, None, None, None]


def test_window_bounds(spark):
    events = event_rows(spark, [
        {"event_id": 1, "event_start_at": T(2017, 9, 24)},
        {"event_id": 2, "event_start_at": T(2017, 9, 23, 23, 59)},
        {"event_id": 3, "event_start_at": T(2017, 9, 18)},
        {"event_id": 4, "event_start_at": T(2017, 9, 17, 23, 59)},
    ])
    assert {r.event_id for r in cohorts.upcoming_events(events).collect()} == {1}
    assert {r.event_id for r in cohorts.validation_events(events).collect()} == {2, 3}


def test_split_by_ratio(spark):
    log = actions(spark, [(i, 1, T(2017, 9, 1, 0, i), 1) for i in range(10)] + [(99, 1, None, 1)])
    out = sorted(cohorts.split_by_ratio(log).collect(), key=lambda r: r.position)
    assert [r.split for r in out] == ["history"] * 8 + ["labels"] * 2
    assert [r.user_id for r in out] == list(range(10))
    lap = cohorts.split_by_ratio(log, overlap=True).collect()
    assert sorted(r.user_id for r in lap if r.split == "labels") == list(range(1, 10))
    assert sorted(r.user_id for r in lap if r.split == "history") == list(range(8))


def test_split_keeps_repeated_rows(spark):
    row = (1, 5, T(2017, 9, 1), 2, None, None)
    log = actions(spark, [row, row, row, (2, 5, T(2017, 9, 2), 1)])
    out = sorted(cohorts.split_by_ratio(log).collect(), key=lambda r: r.position)
    assert [r.position for r in out] == [1, 2, 3, 4]
    assert [r.split for r in out] == ["history", "history", "history", "labels"]


def test_active_members(spark):
    log = actions(spark, [
        (1, 1, T(2017, 9, 1), 1),
        (2, 1, T(2017, 9, 5), 1), (2, 1, T(2017, 9, 6), 2),
        (3, 1, T(2017, 9, 7), 1), (3, 1, T(2017, 9, 8), 1), (3, 1, T(2017, 9, 20), 3),
        (4, 1, None, None), (4, 1, T(2017, 9, 9), None),
    ])
    out = {r.user_id: (r.action_count, r.span_weeks) for r in cohorts.active_members(log).collect()}
    assert out == {2: (2, 2), 3: (3, 2)}


def test_action_counts_per_type_and_totals(spark):
    log = actions(spark, [(1, 1, T(2017, 9, 1), 1), (1, 2, T(2017, 9, 1), 1), (1, 3, T(2017, 9, 1), 3), (1, 3, None, None)])
    per = features.action_stats(log, ["user_id"]).first()
    assert (per.count_type_1, per.count_type_2, per.count_type_3, per.action_sum) == (2, 0, 1, 5)
    tot = features.action_stats(log, ["user_id"], per_type=False).first()
    assert (tot.count_type_1, tot.count_type_3, tot.action_sum) == (3, 3, 5)


def test_tenure_rounds_down(spark):
    members = spark.createDataFrame(
        [(1, T(2017, 1, 1, 23), "a"), (2, T(2017, 1, 2, 3), "b")], "user_id long, created_on timestamp_ntz, residence string"
    )
    events = event_rows(spark, [{"event_id": 7, "event_start_at": T(2017, 1, 2, 1), "prefecture": "a"}])
    log = actions(spark, [])
    pairs = features.pair_features(members, events, members, events, log).collect()
    out = {r.user_id: (r.tenure_days, r.same_location) for r in pairs}
    assert out == {1: (0, 1), 2: (-1, 0)}


def test_home_prefecture(spark):
    members = spark.createDataFrame([(1, "a"), (2, "a"), (3, "z")], "user_id long, residence string")
    events = event_rows(spark, [
        {"event_id": e, "event_start_at": T(2017, 9, 1), "prefecture": p}
        for e, p in [(1, "b"), (2, "a"), (3, "b"), (4, "a"), (5, None)]
    ])
    log = actions(spark, [(1, e, T(2017, 9, 1), 1) for e in (1, 2, 3, 4)] + [(2, 5, T(2017, 9, 1), 1), (2, 99, T(2017, 9, 1), 1)])
    out = {r.user_id: (r.home_prefecture, r.affinity) for r in features.home_affinity(members, log, events).collect()}
    assert out == {1: ("a", 1), 2: (None, 0), 3: (None, 0)}


def test_histogram(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (10.0,), (None,)], "x double")
    out = sorted(profiling.histogram(df, "x", 5, "h").collect(), key=lambda r: r.bin)
    assert [r["count"] for r in out] == [1, 1, 0, 0, 1]
    one = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    single = profiling.histogram(one, "x", 2, "h").collect()
    assert sum(r["count"] for r in single) == 2 and min(r.lower for r in single) == 2.5


def test_top_k_ties_by_id(spark):
    df = spark.createDataFrame([(1, 7, 1.0), (1, 3, 1.0), (1, 5, 2.0), (2, 9, 0.0)], "user_id long, event_id long, score double")
    out = ranking.top_k(df, ["user_id"], [F.col("score").desc(), "event_id"], 2).collect()
    assert sorted((r.user_id, r.rank, r.event_id) for r in out) == [(1, 1, 5), (1, 2, 3), (2, 1, 9)]


def test_factor_prediction(spark):
    users = spark.createDataFrame([(1, 0.1, [1.0, 2.0])], factorization.FACTOR_SCHEMA)
    items = spark.createDataFrame([(5, -0.2, [0.5, 0.25])], factorization.FACTOR_SCHEMA)
    model = factorization.FactorModel(users, items, 2.0, 2)
    pairs = spark.createDataFrame([(1, 5), (8, 5)], "user_id long, event_id long")
    out = {r.user_id: r.prediction for r in factorization.predict(pairs, model).collect()}
    assert math.isclose(out[1], 2.9) and math.isclose(out[8], 1.8)


def test_reconstruction_error(spark):
    model = factorization.FactorModel(
        spark.createDataFrame([], factorization.FACTOR_SCHEMA), spark.createDataFrame([], factorization.FACTOR_SCHEMA), 0.0, 2
    )
    ratings = spark.createDataFrame([(1, 1, 3.0), (2, 2, 4.0)], "user_id long, event_id long, rating double")
    row = factorization.reconstruction_error(ratings, model).first()
    assert row.ratings == 2 and math.isclose(row.root_sse, 5.0) and math.isclose(row.rmse, 3.5355339, rel_tol=1e-6)


def test_ridge_single_feature(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "x double, y double")
    _, w = regression.ridge_solution(regression.moments(df, ["x"], "y")[None], 7.0)
    assert math.isclose(w[0], 28 / 21)


def ndcg_value(spark, labels, scores, form, k=3):
    df = spark.createDataFrame(
        [(i, float(y), float(s)) for i, (y, s) in enumerate(zip(labels, scores))], "id long, label double, score double"
    )
    return ranking.ndcg(df, "label", [F.col("score").desc(), "id"], k, form).first()["ndcg"]


def test_ndcg_forms(spark):
    assert math.isclose(ndcg_value(spark, [3, 2, 0, 1], [0.1, 0.4, 0.3, 0.2], ranking.LINEAR), 0.467228, rel_tol=1e-5)
    assert math.isclose(ndcg_value(spark, [3, 2, 0, 1], [0.1, 0.4, 0.3, 0.2], ranking.EXPONENTIAL), 0.372626, rel_tol=1e-5)
    assert ndcg_value(spark, [0, 0], [0.1, 0.2], ranking.EXPONENTIAL) is None
    assert math.isclose(ndcg_value(spark, [3, 2, 1], [3.0, 2.0, 1.0], ranking.EXPONENTIAL, k=20), 1.0)


def test_ndcg_per_group(spark):
    df = spark.createDataFrame(
        [(1, 1, 3.0, 0.1), (1, 2, 0.0, 0.9), (2, 1, 0.0, 0.5)], "user_id long, event_id long, label double, score double"
    )
    out = {r.user_id: r.ndcg for r in ranking.ndcg(df, "label", [F.col("score").desc(), "event_id"], 20, by=["user_id"]).collect()}
    assert math.isclose(out[1], 1 / math.log2(3)) and out[2] is None


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_positions_match_a_sort(spark, partitions):
    from recolytics.operators.common import with_position

    rows = [(i % 7, (i * 37) % 11, i) for i in range(200)]
    df = spark.createDataFrame(rows, "a long, b long, c long").repartition(5)
    out = with_position(df, ["a", "b", "c"], partitions=partitions).collect()
    expected = sorted(rows)
    assert [(r.a, r.b, r.c) for r in sorted(out, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in out) == list(range(1, 201))


def test_dimension_join_splits_hot_keys(spark):
    from recolytics.operators.common import join_dimension

    # Made-up rows: key 1 holds most of the fact table, and some keys are null or unknown.
    fact = spark.createDataFrame([(1, i) for i in range(60)] + [(2, 0), (3, 0), (None, 0), (9, 0)], "k long, v long")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "k long, name string")
    split = join_dimension(fact, dim, "k", "left", max_rows=0)
    whole = join_dimension(fact, dim, "k", "left")
    plain = fact.join(dim, "k", "left")
    assert sorted(split.collect(), key=str) == sorted(plain.collect(), key=str) == sorted(whole.collect(), key=str)
    inner = join_dimension(fact, dim, "k", "inner", max_rows=0)
    assert inner.count() == 62
