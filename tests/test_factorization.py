"""Laws of the matrix factorization: it lowers its objective, restarts from its passes and finds planted structure."""

from __future__ import annotations

import math

import numpy as np
import pytest

from recolytics.operators import factorization
from recolytics.operators.common import work_path


@pytest.fixture(scope="module")
def planted(spark):
    """Ratings from a planted rank-2 matrix plus noise, with a third of the cells missing."""
    rng = np.random.default_rng(3)
    p, q = rng.normal(size=(40, 2)), rng.normal(size=(25, 2))
    full = 2.0 + 0.5 * (p @ q.T) + rng.normal(scale=0.05, size=(40, 25))
    rows = [(u, 1000 + e, float(full[u, e])) for u in range(40) for e in range(25) if rng.random() < 0.66]
    return spark.createDataFrame(rows, "user_id long, event_id long, rating double")


def zero_model(spark, mean):
    empty = spark.createDataFrame([], factorization.FACTOR_SCHEMA)
    return factorization.FactorModel(empty, empty, mean, 2)


def test_fit_lowers_the_objective(spark, planted):
    model = factorization.fit_factors(planted, passes=5)
    fitted = factorization.objective(planted, model)
    baseline = factorization.objective(planted, zero_model(spark, model.mean))
    assert fitted < 0.2 * baseline
    rows = model.users.collect() + model.items.collect()
    assert all(len(r.factors) == 2 and all(math.isfinite(v) for v in r.factors) and math.isfinite(r.bias) for r in rows)


def test_unrated_entities_get_zero_factors(spark, planted):
    extra_users = spark.createDataFrame([(0,), (9999,)], "user_id long")
    model = factorization.fit_factors(planted, users=extra_users, passes=1)
    out = {r.id: r for r in model.users.collect()}
    assert set(out) == {0, 9999}
    assert out[9999].bias == 0.0 and out[9999].factors == [0.0, 0.0]


def test_restart_continues_from_the_last_pass(spark, planted):
    store = work_path(spark, "test-restart")
    factorization.fit_factors(planted, passes=2, store=store, seed=11)
    resumed = factorization.fit_factors(planted, passes=4, store=store, seed=11)
    straight = factorization.fit_factors(planted, passes=4, seed=11)
    a = {r.id: (r.bias, tuple(r.factors)) for r in resumed.users.collect()}
    b = {r.id: (r.bias, tuple(r.factors)) for r in straight.users.collect()}
    assert a.keys() == b.keys()
    assert all(np.allclose(a[k][1], b[k][1]) and np.isclose(a[k][0], b[k][0]) for k in a)


def test_training_curve_has_one_row_per_pass(spark, planted):
    curve = factorization.training_curve(planted, passes=4)
    assert [k for k, _ in curve] == [0, 1, 2, 3]
    assert all(v >= 0 and math.isfinite(v) for _, v in curve)
    assert curve[-1][1] <= curve[0][1] + 1e-9


def test_larger_rank_uses_the_batched_solver(spark, planted):
    model = factorization.fit_factors(planted, rank=3, passes=2)
    assert factorization.objective(planted, model) < factorization.objective(planted, zero_model(spark, model.mean))
    assert all(len(r.factors) == 3 for r in model.items.collect())


def test_held_out_ratings_beat_the_mean(spark):
    """Cells left out of the fit are predicted better than by the mean rating."""
    rng = np.random.default_rng(5)
    p, q = rng.normal(size=(60, 2)), rng.normal(size=(30, 2))
    full = 2.0 + 0.6 * (p @ q.T) + rng.normal(scale=0.05, size=(60, 30))
    cells = [(u, 500 + e, float(full[u, e])) for u in range(60) for e in range(30)]
    held = set(rng.choice(len(cells), size=len(cells) // 5, replace=False).tolist())
    train = spark.createDataFrame([c for i, c in enumerate(cells) if i not in held], "user_id long, event_id long, rating double")
    test = spark.createDataFrame([c for i, c in enumerate(cells) if i in held], "user_id long, event_id long, rating double")
    model = factorization.fit_factors(train, passes=10)
    fitted = factorization.reconstruction_error(test, model).first().rmse
    flat = factorization.reconstruction_error(test, zero_model(spark, model.mean)).first().rmse
    assert fitted < 0.5 * flat


def test_training_curve_reads_its_ratings_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    pairs = spark.createDataFrame([(u, e, 1 + (u + e) % 3) for u in range(5) for e in range(4)], "user_id long, event_id long, rating int")
    curve = factorization.training_curve(pairs.mapInPandas(counted, pairs.schema), passes=3)
    assert len(curve) == 3
    assert read.value == 20
