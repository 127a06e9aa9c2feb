"""Physical plans: built-in expressions only on the row paths, filters in the scan, no all-pairs products."""

from __future__ import annotations

import contextlib
import io

import pytest

from recolytics.operators import cleaning, ratings
from recolytics.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

ROW_PATH_JOBS = [
    "clean_member_profiles", "clean_event_catalog", "parse_publication_times", "enrich_actions", "member_features",
    "event_numeric_features", "event_onehot_features", "pair_features", "home_prefecture_affinity", "member_regions",
    "strongest_action", "attach_validation_labels", "observed_ratings", "split_history_by_time", "active_members",
    "popular_training_events", "candidate_grid", "dcg_at_20", "ndcg_per_member", "top_events_per_member",
    "quantize_relevance", "profile_histograms", "region_flow_counts", "popularity_top20", "event_conversion_rates",
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ROW_PATH_JOBS)
def test_no_python_on_row_paths(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in text]
    assert "CartesianProduct" not in text


def test_time_filter_reaches_the_scan(spark, sf0001):
    text = plan(jobs.attach_validation_labels(spark, sf0001))
    assert "PushedFilters: [IsNotNull(time_stamp), GreaterThanOrEqual(time_stamp" in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan(jobs.strongest_action(spark, sf0001))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("time_stamp" not in s and "total_price" not in s for s in scans)


def test_per_member_top_k_limits_before_the_shuffle(spark, sf0001):
    text = plan(jobs.top_events_per_member(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_group_statistics_aggregate_partially(spark, sf0001):
    text = plan(jobs.member_features(spark, sf0001))
    assert "partial_count" in text and "partial_sum" in text


@pytest.mark.parametrize("name", ["pair_features", "assemble_feature_matrix", "attach_validation_labels"])
def test_the_grid_is_built_once(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    tree = text.split("\n(1) ")[0]
    assert tree.count("BroadcastNestedLoopJoin") == 1


def shuffled_columns(df) -> list[str]:
    """The columns that each shuffle of the plan moves."""
    nodes = plan(df).split("\n\n")
    return [n for n in nodes if ") Exchange\n" in n]


def test_enrichment_shuffles_the_log_before_it_has_event_columns(spark):
    actions = spark.createDataFrame(
        [(u, u % 2, None, 1, None, None) for u in range(6)],
        "user_id long, event_id long, time_stamp timestamp_ntz, action_type int, num_of_people long, total_price double",
    )
    limits = ", ".join(f"{c} double" for c in cleaning.AGE_LIMITS + cleaning.PRICES)
    events = spark.createDataFrame(
        [(e, *[1.0] * 6, None, None, "東京都", "wine") for e in range(2)],
        f"event_id long, {limits}, event_start_at timestamp_ntz, first_published_at timestamp_ntz, prefecture string, interest string",
    )
    members = spark.createDataFrame(
        [(u, 30.0, 0, "東京都", None) for u in range(6)], "user_id long, age double, gender int, residence string, created_on timestamp_ntz"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = cleaning.enrich_actions(actions, events, members, max_broadcast_rows=3)
        moved = shuffled_columns(out)
        assert any("action_type" in m for m in moved)
        assert not [m for m in moved if "interest" in m]
        assert out.where("interest = 'wine' AND age = 30").count() == 6
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_pivot_moves_narrow_ratings_only(spark):
    rated = spark.createDataFrame([(1, 7, 3), (1, 8, 1), (2, 8, 2)], "user_id long, event_id long, rating int")
    wide = ratings.pivot_ratings(rated, [7, 8])
    moved = shuffled_columns(wide)
    assert len(moved) == 1 and "rating" in moved[0]
    assert {tuple(r) for r in wide.collect()} == {(1, 3, 1), (2, 0, 2)}
