"""Jobs give the same result however the log is stored, and hand-worked cases of two event reports."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from recolytics.functions.columns import parse_local_time
from recolytics.plans import jobs
from tests.compare import normalized


@pytest.fixture(scope="module")
def folder_log(spark, sf0001, tmp_path_factory):
    """The smallest tables with the log as a folder of part files."""
    out = tmp_path_factory.mktemp("tables")
    for name in os.listdir(sf0001):
        if name != "action_log.parquet":
            shutil.copy(os.path.join(sf0001, name), out / name)
    spark.read.parquet(f"{sf0001}/action_log.parquet").repartition(3).write.parquet(str(out / "action_log.parquet"))
    return str(out)


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_event_action_totals,
        jobs.stream_member_action_totals,
        jobs.stream_pair_strongest_action,
        jobs.stream_daily_action_counts,
        jobs.stream_popularity_top20,
    ],
)
def test_streams_read_a_log_stored_as_a_folder(spark, sf0001, folder_log, job):
    expected = normalized(tuple(r) for r in job(spark, sf0001).collect())
    assert expected
    assert normalized(tuple(r) for r in job(spark, folder_log).collect()) == expected


def test_trailing_newline_and_second_60_are_no_times(spark):
    texts = ["2017/08/05\n", "2017-08-05 09:03:60", "2017-08-05 09:03:59"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_local_time("t").isNull()).collect()
    assert [r[0] for r in rows] == [True, True, False]


def test_a_bookmarker_who_never_viewed_is_in_no_rate(spark, tmp_path, monkeypatch):
    actions = spark.createDataFrame([(1, 7, 1), (1, 7, 2), (2, 7, 1), (3, 7, 2)], "user_id long, event_id long, action_type int")
    events = spark.createDataFrame([(7,)], "event_id long")
    monkeypatch.setattr(jobs, "_inputs", lambda *_: type("Inputs", (), {"actions": actions, "events": events}))
    row = jobs.event_conversion_rates(spark, "").first()
    assert (row.viewers, row.bookmarkers, row.bookmark_rate, row.apply_rate) == (2, 2, 0.5, 0.0)


def test_events_without_limits_refuse_nobody(spark, sf001):
    grid = jobs.eligible_candidate_grid(spark, sf001)
    assert grid.where(F.col("age_lower").isNull() & F.col("age_upper").isNull() & (F.col("eligible") == 0)).count() == 0
    assert grid.where("age_lower = 0 OR age_upper = 0").count() == 0
