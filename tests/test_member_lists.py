"""Recommendations without events applied to before, and how well the model serves each member."""

from __future__ import annotations

from math import log2

import pytest
from pyspark.sql import functions as F

from recolytics.plans import jobs, pipeline
from recolytics.sources.tables import load_inputs


def test_members_get_every_upcoming_event_but_those_applied_to(spark, odd):
    inputs = load_inputs(spark, odd)
    build = pipeline.dataset_builders(pipeline.prepare(inputs), skip_applied=True)
    found = {tuple(r) for r in build["target"]().matrix.select("user_id", "event_id").collect()}
    upcoming = [r[0] for r in inputs.events.where("event_start_at >= '2017-09-24'").select("event_id").collect()]
    targets = {r[0] for r in inputs.targets.collect()}
    applied = {tuple(r) for r in inputs.actions.where("action_type = 3").select("user_id", "event_id").collect()}
    everything = {(u, e) for u in targets for e in upcoming}
    assert everything & applied
    assert found == everything - applied


def test_applications_need_counts_per_type(spark, sf0001):
    with pytest.raises(ValueError):
        pipeline.dataset_builders(pipeline.prepare(load_inputs(spark, sf0001)), skip_applied=True, per_type=False)


def test_member_ndcg_by_hand(spark):
    rows = [(1, 1, 0.2, 3.0), (1, 2, 1.1, 2.0), (1, 3, 9.0, 1.0), (2, 1, 0.4, 1.0), (4, 7, 1.0, 1.0), (4, 5, 2.0, 1.0)]
    matrix = spark.createDataFrame(rows, "user_id long, event_id long, label double, x double")
    users = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "user_id long")
    data = pipeline.Dataset("validation", matrix, ["x"], True, users=users)
    found = {r.user_id: r.ndcg for r in pipeline.member_ndcg(data, [1.0]).collect()}
    assert found == {
        1: pytest.approx((1 / log2(3) + 7 / 2) / (7 + 1 / log2(3))),  # grades 0, 1, 3 against 3, 1, 0
        2: None,
        3: None,
        4: pytest.approx(1.0),  # equal scores: the smaller event comes first, with grade 2
    }


def test_every_target_has_a_row_without_events_in_the_window(spark, sf0001, tmp_path):
    for name in ("action_log", "member_profiles", "target_members", "prefecture_regions"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    events = spark.read.parquet(f"{sf0001}/event_catalog.parquet").withColumn("event_start_at", F.expr("TIMESTAMP_NTZ '2017-01-01'"))
    events.write.parquet(str(tmp_path / "event_catalog.parquet"))
    rows = jobs.ndcg_per_member(spark, str(tmp_path)).collect()
    targets = spark.read.parquet(f"{sf0001}/target_members.parquet").distinct().count()
    assert len(rows) == targets and all(r.ndcg is None for r in rows)
