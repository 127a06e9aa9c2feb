"""Jobs whose values are not fixed (sampling, sketches, fitted models) checked by the laws they must keep."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from recolytics.plans import jobs
from tests.compare import duck_rows


def sql(folder, text):
    return duck_rows(folder, text)[1]


def test_sample_validation_members(spark, sf001):
    got = [r.user_id for r in jobs.sample_validation_members(spark, sf001).collect()]
    population = {r[0] for r in sql(sf001, "SELECT DISTINCT user_id FROM action_log WHERE time_stamp >= TIMESTAMP '2017-09-18'")}
    n = sql(sf001, "SELECT count(DISTINCT user_id) FROM target_members")[0][0]
    assert len(got) == len(set(got)) == min(n, len(population))
    assert set(got) <= population
    again = [r.user_id for r in jobs.sample_validation_members(spark, sf001).collect()]
    assert sorted(again) == sorted(got)


def sorted_weights(folder):
    return [r[0] for r in sql(folder, """
        SELECT coalesce(sum(action_type), 0) AS w FROM action_log WHERE event_id IS NOT NULL GROUP BY event_id ORDER BY w""")]


def test_approx_event_weight_p90(spark, sf001):
    row = jobs.approx_event_weight_p90(spark, sf001).first()
    w = sorted_weights(sf001)
    m = len(w)
    assert row.events == m
    lo, hi = w[max(1, math.floor(0.89 * m)) - 1], w[min(m, math.ceil(0.91 * m)) - 1]
    assert lo <= row.p90 <= hi


def test_approx_distinct_members(spark, sf001):
    exact = dict(sql(sf001, "SELECT event_id, count(DISTINCT user_id) FROM action_log WHERE event_id IS NOT NULL GROUP BY 1"))
    got = {r.event_id: r.distinct_members for r in jobs.approx_distinct_members_per_event(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[e] - exact[e]) <= 0.05 * exact[e] for e in exact)


def test_approx_medians(spark, sf001):
    got = {r.column_name: r.median for r in jobs.approx_imputation_medians(spark, sf001).collect()}
    for name, value in got.items():
        table, column = name.split(".")
        vals = [r[0] for r in sql(sf001, f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL ORDER BY 1")]
        n = len(vals)
        assert vals[max(1, math.floor(0.49 * n)) - 1] <= value <= vals[max(1, math.ceil(0.51 * n)) - 1]
    assert len(got) == 5


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_heavy_events(spark, request, folder):
    path = request.getfixturevalue(folder)
    n = sql(path, "SELECT count(*) FROM action_log")[0][0]
    counts = dict(sql(path, "SELECT event_id, count(*) FROM action_log WHERE event_id IS NOT NULL GROUP BY 1"))
    got = {r.event_id: r.rows for r in jobs.approx_heavy_events(spark, path).collect()}
    assert {e for e, c in counts.items() if c >= 0.01 * n} <= got.keys()
    assert all(counts[e] >= 0.005 * n and abs(got[e] - counts[e]) <= 0.001 * n for e in got)


def test_factorize_and_impute(spark, sf0001):
    factors = jobs.factorize_ratings(spark, sf0001).collect()
    assert {r.side for r in factors} == {"user", "event"}
    assert all(len(r.factors) == 2 and all(math.isfinite(v) for v in r.factors) for r in factors)
    users = sum(r.side == "user" for r in factors)
    events = sum(r.side == "event" for r in factors)
    labels = jobs.impute_labels(spark, sf0001).collect()
    assert len(labels) == users * events
    assert all(math.isfinite(r.label) for r in labels)


def test_training_curve(spark, sf0001):
    rows = sorted(jobs.training_curve(spark, sf0001).collect())
    assert [r.iteration for r in rows] == list(range(10))
    assert all(r.root_sse >= 0 and math.isfinite(r.root_sse) for r in rows)


def test_forest_fit(spark, sf0001):
    rows = jobs.forest_fit(spark, sf0001).collect()
    ys = sql(sf0001, """SELECT min(m), max(m), count(*) FROM (
        SELECT max(action_type) m FROM action_log WHERE action_type IS NOT NULL AND event_id IS NOT NULL GROUP BY user_id, event_id)""")[0]
    assert len(rows) == ys[2]
    assert all(ys[0] <= r.prediction <= ys[1] for r in rows)


def test_pivot_ratings(spark, sf0001):
    wide = jobs.pivot_ratings(spark, sf0001)
    long = jobs.observed_ratings(spark, sf0001).collect()
    assert wide.count() == len({r.user_id for r in long})
    assert len(wide.columns) - 1 == len({r.event_id for r in long})
    total = sum(sum(v for k, v in r.asDict().items() if k != "user_id") for r in wide.collect())
    assert total == sum(r.rating for r in long)


def test_feature_matrix_fills_the_grid(spark, sf0001):
    matrix = jobs.assemble_feature_matrix(spark, sf0001)
    grid = jobs.candidate_grid(spark, sf0001).count()
    rows = matrix.collect()
    assert len(rows) == grid
    assert all(v is not None for r in rows for v in r)


def test_recommendations(spark, sf0001):
    recs = jobs.recommend_upcoming_events(spark, sf0001).collect()
    targets = sql(sf0001, "SELECT count(DISTINCT user_id) FROM target_members")[0][0]
    candidates = sql(sf0001, "SELECT count(*) FROM event_catalog WHERE event_start_at >= TIMESTAMP '2017-09-24'")[0][0]
    k = min(20, candidates)
    assert len(recs) == targets * k
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, k + 1))
        assert len({r.event_id for r in rows}) == k
        grades = [r.grade for r in rows]
        assert all(g is None or 0 <= g <= 3 for g in grades)
        known = [g for g in grades if g is not None]
        assert known == sorted(known, reverse=True)


@pytest.mark.parametrize("job, grid", [("tune_ridge_alpha", (5.0, 6.0, 7.0, 8.0, 9.0)),
                                       ("validate_with_graded_labels", (3.0, 3.5, 4.0, 4.5, 5.0))])
def test_tuning(spark, sf0001, job, grid):
    row = getattr(jobs, job)(spark, sf0001).first()
    assert row.best_alpha in grid
    if job == "validate_with_graded_labels" and row.ndcg_at_20 is not None:
        assert 0.0 <= row.ndcg_at_20 <= 1.0 + 1e-12


def test_build_training_sets(spark, sf0001):
    sets = jobs.build_training_sets(spark, sf0001)
    names = {r.dataset for r in sets.select("dataset").distinct().collect()}
    assert names == {"tuning", "validation", "training", "target"}
    assert sets.where("dataset = 'target' AND label IS NOT NULL").count() == 0
    assert sets.where("dataset <> 'target' AND label IS NULL").count() == 0


def test_duckdb_is_available():
    assert duckdb.__version__
    assert os.environ.get("TEST_DATA_DIR")


def test_observed_labels_skip_the_factorization(spark, sf0001):
    from recolytics.plans import pipeline
    from recolytics.sources.tables import load_inputs

    prep = pipeline.prepare(load_inputs(spark, sf0001))
    sets = pipeline.build_datasets(prep, only=("validation",), label_source="observed")
    labels = {r.label for r in sets["validation"].matrix.select("label").distinct().collect()}
    assert labels <= {0.0, 1.0, 2.0, 3.0}


def test_preview_and_concat(spark, sf0001):
    from recolytics.operators import ranking

    top = jobs.strongest_action(spark, sf0001)
    head = ranking.preview_rows(top, ["user_id", "event_id"], 5).collect()
    assert len(head) == 5 and head == sorted(head, key=lambda r: (r.user_id, r.event_id))
    assert ranking.concat_results([top, top]).count() == 2 * top.count()


def test_pipeline_writes_the_file_and_its_report(spark, sf0001):
    import glob
    import json
    import tempfile

    from recolytics.plans import pipeline
    from recolytics.sources.tables import load_inputs

    out = tempfile.mkdtemp(prefix="pipeline-out-") + "/submission"
    recs = pipeline.run(load_inputs(spark, sf0001), output_path=out).collect()
    lines = [line for path in glob.glob(out + "/part-*") for line in open(path, encoding="utf-8") if line.strip()]
    assert len(lines) == len(recs)
    report = [json.loads(line) for path in glob.glob(out + "_report/part-*") for line in open(path, encoding="utf-8")]
    assert len(report) == 1 and report[0]["best_alpha"] in (5.0, 6.0, 7.0, 8.0, 9.0)


def test_datasets_follow_other_dates_and_counting(spark, sf0001):
    from recolytics.plans import pipeline
    from recolytics.sources.tables import load_inputs

    prep = pipeline.prepare(load_inputs(spark, sf0001))
    sets = pipeline.build_datasets(
        prep, only=("validation", "target"), validation_cutoff="2017-09-10 00:00:00", test_cutoff="2017-09-20 00:00:00",
        label_source="observed", per_type=False,
    )
    starts = {r.event_id: str(r.event_start_at) for r in prep.events.select("event_id", "event_start_at").collect()}
    validation = [starts[r.event_id] for r in sets["validation"].matrix.select("event_id").distinct().collect()]
    target = [starts[r.event_id] for r in sets["target"].matrix.select("event_id").distinct().collect()]
    assert validation and all("2017-09-10" <= s < "2017-09-20" for s in validation)
    assert target and all(s >= "2017-09-20" for s in target)
    assert sets["target"].matrix.where("m_count_type_1 != m_count_type_3").count() == 0
