"""Popularity top lists against a brute-force grid ranking, and the streaming jobs against batch results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from recolytics.operators import ratings
from recolytics.operators.common import work_path
from recolytics.plans import jobs
from recolytics.plans.popularity import popularity_top_k
from recolytics.sources.tables import ACTION_LOG
from recolytics.streaming.popularity import run_popularity
from tests.compare import normalized

T = dt.datetime


def brute_force(actions, candidates, targets, k):
    grid = targets.select("user_id").distinct().crossJoin(candidates.select("event_id").distinct())
    pw = actions.groupBy("user_id", "event_id").agg(F.coalesce(F.sum("action_type"), F.lit(0)).alias("pair_weight"))
    ew = actions.groupBy("event_id").agg(F.coalesce(F.sum("action_type"), F.lit(0)).alias("event_weight"))
    scored = grid.join(pw, ["user_id", "event_id"], "left").join(ew, "event_id", "left").fillna(0)
    w = Window.partitionBy("user_id").orderBy(F.col("pair_weight").desc(), F.col("event_weight").desc(), "event_id")
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "user_id", "event_id", F.col("rank").cast("int"), F.col("pair_weight").cast("bigint"), F.col("event_weight").cast("bigint")
    )


def test_popularity_matches_brute_force_with_odd_weights(spark):
    # Made-up rows: repeated rows, null types and a negative type that the sparse method must still rank exactly.
    rows = [(u, e, T(2017, 9, 1), t) for u in range(1, 6) for e in range(10, 40) if (u * e) % 7 == 0 for t in (1, 3)]
    rows += [(1, 11, T(2017, 9, 2), -5), (1, 12, T(2017, 9, 2), -1), (2, 13, T(2017, 9, 2), None), (2, 13, T(2017, 9, 2), None)]
    rows += [(9, e, T(2017, 9, 3), 2) for e in range(10, 30)]
    acts = spark.createDataFrame([r + (None, None) for r in rows], ACTION_LOG)
    candidates = spark.createDataFrame([(e,) for e in range(10, 45)], "event_id long")
    targets = spark.createDataFrame([(1,), (2,), (2,), (3,), (77,)], "user_id long")
    for k in (3, 20):
        got = popularity_top_k(acts, candidates, targets, k)
        want = brute_force(acts, candidates, targets, k)
        assert normalized(got.collect()) == normalized(want.collect())


def split_log(source: str, parts: int) -> list:
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


@pytest.fixture()
def stream_dir(sf0001):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    pieces = split_log(os.path.join(sf0001, "action_log.parquet"), 4)
    return folder, pieces


def write_piece(folder, pieces, i):
    pq.write_table(pieces[i], os.path.join(folder, f"part-{i:03d}.parquet"))


def test_stream_popularity_equals_batch(spark, sf0001, stream_dir):
    folder, pieces = stream_dir
    for i in range(4):
        write_piece(folder, pieces, i)
    i = jobs._inputs(spark, sf0001)
    from recolytics.operators import cohorts

    got = run_popularity(spark, folder, work_path(spark, "test-pop"), cohorts.upcoming_events(i.events), i.targets, 20,
                         files_per_trigger=2)
    want = jobs.popularity_top20(spark, sf0001)
    assert normalized(got.collect()) == normalized(want.collect())
