"""Similar events, theme demand, input quality, closed days and the backtest on small rows made up for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from recolytics.operators import profiling, themes
from recolytics.plans import jobs
from recolytics.sources.tables import ACTION_LOG, load_inputs
from recolytics.streaming.closed_days import run_closed_days


def test_themes_merge_width_case_and_spacing(spark):
    labels = ["Wine", " ｗｉｎｅ　", "ﾜｲﾝ", "ワイン", "board  Games", "board\tgames", None, "", "　"]
    events = spark.createDataFrame([(i, x) for i, x in enumerate(labels)], "event_id long, interest string")
    log = [(1, 0, 3), (1, 1, 1), (2, 1, None), (2, 1, None), (5, 8, 3), (5, 99, 3), (5, None, 3)]
    actions = spark.createDataFrame(log, "user_id long, event_id long, action_type int")
    found = {tuple(r) for r in themes.theme_demand(events, actions).collect()}
    assert found == {("wine", 2, 4, 1, 2), ("ワイン", 2, 0, 0, 0), ("board games", 2, 0, 0, 0), (None, 3, 1, 1, 1)}


def test_column_quality_counts_values_exactly(spark):
    rows = [(1, "a", 0.0), (1, "A", -0.0), (None, "", float("nan")), (2, "x" * 99, None), (2, "x" * 99, float("nan"))]
    table = spark.createDataFrame(rows, "id long, text string, number double")
    found = {tuple(r) for r in profiling.column_quality(table).collect()}
    assert found == {("id", 5, 1, 2), ("text", 5, 0, 4), ("number", 5, 1, 2)}
    assert {tuple(r)[1:] for r in profiling.column_quality(table.limit(0)).collect()} == {(0, 0, 0)}
    unmatched = profiling.unmatched_rows(table, "id", spark.createDataFrame([(1,), (None,)], "id long"))
    assert unmatched.first()["unmatched"] == 2


def test_quality_report_counts_like_plain_sql(spark, odd):
    for row in jobs.input_quality_report(spark, odd).where("table_name = 'event_catalog'").collect():
        table = load_inputs(spark, odd).events
        c = f"`{row.column_name}`"
        assert table.selectExpr("count(*)", f"count_if({c} IS NULL)", f"count(DISTINCT {c})").first() == tuple(row)[2:5]
        assert row.unmatched is None


def test_days_are_published_once_across_a_restart(spark, tmp_path):
    start = datetime(2017, 9, 1, 12)

    def write(name: str, days: list[int]) -> None:
        rows = [(1, 5, start + timedelta(d), 3, None, None) for d in days]
        spark.createDataFrame(rows, ACTION_LOG).coalesce(1).write.parquet(str(tmp_path / "log" / name))

    def published() -> list[tuple]:
        found = run_closed_days(spark, str(tmp_path / "log" / "*"), str(tmp_path / "out"), "2 days", files_per_trigger=1)
        return sorted((r.day, r.rows, r.action_sum) for r in found.collect())

    write("a", [0, 0, 1, 3])
    assert published() == [(date(2017, 9, 1), 2, 6)]
    write("b", [1, 2, 6])
    assert published() == [(date(2017, 9, 1), 2, 6), (date(2017, 9, 2), 2, 6), (date(2017, 9, 3), 1, 3), (date(2017, 9, 4), 1, 3)]
    assert len(published()) == 4
