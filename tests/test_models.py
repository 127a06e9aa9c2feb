"""Linear models against NumPy closed forms and brute-force cross-validation."""

from __future__ import annotations

import numpy as np
import pytest

from recolytics.operators import regression
from recolytics.operators.common import with_position


def frame(spark, x, y):
    cols = [f"x{i}" for i in range(x.shape[1])]
    rows = [tuple(float(v) for v in xi) + (float(yi), i) for i, (xi, yi) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", y double, id long")
    return df, cols


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 4))
    x[:, 3] = 1.0  # a constant column, as one-hot blocks produce
    y = x @ np.array([0.5, -1.0, 2.0, 0.3]) + rng.normal(scale=0.1, size=300)
    return x, y


@pytest.mark.parametrize("alpha", [0.0, 1.0, 7.0])
def test_ridge_without_intercept_matches_closed_form(spark, data, alpha):
    x, y = data
    df, cols = frame(spark, x, y)
    _, w = regression.ridge_solution(regression.moments(df, cols, "y")[None], alpha)
    expected = np.linalg.solve(x.T @ x + alpha * np.eye(4), x.T @ y)
    assert np.allclose(w, expected, atol=1e-9)


def test_ridge_with_intercept_matches_centred_form(spark, data):
    x, y = data
    x = x[:, :3]
    df, cols = frame(spark, x, y)
    b, w = regression.ridge_solution(regression.moments(df, cols, "y")[None], 2.0, intercept=True)
    xc, yc = x - x.mean(0), y - y.mean()
    expected_w = np.linalg.solve(xc.T @ xc + 2.0 * np.eye(3), xc.T @ yc)
    assert np.allclose(w, expected_w, atol=1e-9)
    assert np.isclose(b, y.mean() - x.mean(0) @ expected_w)


def test_wide_sums_match_narrow_sums(spark, data):
    x, y = data
    wide = np.hstack([x] * 4)
    df, cols = frame(spark, wide, y)
    arrow = regression.moments(df, cols, "y")
    sql = regression._moments_sql(df, cols[:8], "y", None)
    assert len(cols) > regression.SQL_SUMS_MAX_FEATURES
    assert np.allclose(arrow[None].matrix[:9, :9], sql[None].matrix[:9, :9])
    assert np.isclose(arrow[None].matrix[-1, -1], float(y @ y))


def test_grid_search_matches_brute_force(spark, data):
    x, y = data
    df, cols = frame(spark, x[:, :2], y)
    n = len(y)
    sizes = regression.contiguous_folds(n, 3)
    numbered = with_position(df, ["id"], name="_pos")
    per_fold = regression.moments(numbered.withColumn("_fold", regression.fold_column("_pos", sizes)), cols, "y", "_fold")
    got = regression.grid_search(per_fold, [5.0, 6.0, 7.0])
    bounds = np.cumsum([0] + sizes)
    for alpha, mean_r2, _ in got:
        scores = []
        for f in range(3):
            test = np.arange(bounds[f], bounds[f + 1])
            train = np.setdiff1d(np.arange(n), test)
            xt, yt = x[train, :2], y[train]
            w = np.linalg.solve(xt.T @ xt + alpha * np.eye(2), xt.T @ yt)
            pred = x[test, :2] @ w
            scores.append(1 - ((y[test] - pred) ** 2).sum() / ((y[test] - y[test].mean()) ** 2).sum())
        assert np.isclose(mean_r2, np.average(scores, weights=sizes))
    assert sum(best for *_, best in got) == 1


def test_fold_sizes():
    assert regression.contiguous_folds(10, 3) == [4, 3, 3]
    assert regression.contiguous_folds(11, 3) == [4, 4, 3]
    assert regression.contiguous_folds(2, 3) == [1, 1, 0]


def test_unit_rows_and_standardize(spark):
    df = spark.createDataFrame([(1, 3.0, 4.0), (2, 0.0, 0.0), (3, 1.0, 4.0)], "id long, a double, b double")
    unit = {r.id: (r.a, r.b) for r in regression.unit_rows(df, ["a", "b"]).collect()}
    assert unit[1] == (0.6, 0.8) and unit[2] == (0.0, 0.0)
    z = {r.id: (r.a, r.b) for r in regression.standardize(df, ["a", "b"]).collect()}
    a = np.array([3.0, 0.0, 1.0])
    assert np.isclose(z[1][0], (3.0 - a.mean()) / a.std())
    assert z[2][1] == (0.0 - 8 / 3) / np.array([4.0, 0.0, 4.0]).std()


def test_forest_predictions_stay_within_labels(spark, data):
    x, y = data
    df, cols = frame(spark, x[:, :2], np.round(np.clip(y, 1, 3)))
    out = regression.forest_predictions(df, cols, "y", trees=5).collect()
    assert len(out) == len(y)
    assert all(1.0 <= r.prediction <= 3.0 for r in out)


def test_fit_predict_scores_another_frame(spark, data):
    x, y = data
    df, cols = frame(spark, x[:, :2], y)
    out = regression.fit_predict(df, df.limit(5), cols, "y", 1.0).collect()
    w = np.linalg.solve(x[:, :2].T @ x[:, :2] + np.eye(2), x[:, :2].T @ y)
    assert all(np.isclose(r.prediction, r.x0 * w[0] + r.x1 * w[1]) for r in out)
