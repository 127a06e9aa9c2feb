"""Sums over a grid taken from its sides, model comparison, and the damped factorization."""

from __future__ import annotations

import numpy as np
import pytest

from recolytics.operators import factorization, ratings, regression
from recolytics.plans import pipeline
from recolytics.sources.tables import load_inputs


@pytest.fixture(scope="module")
def tuning(spark, sf001):
    inputs = load_inputs(spark, sf001)
    return pipeline.dataset_builders(pipeline.prepare(inputs), mf={"passes": 2})["tuning"]()


def test_columns_that_determine_each_other_still_give_a_fit():
    rng = np.random.default_rng(1)
    flag = rng.integers(0, 2, 50)
    x = np.c_[np.ones(50), flag, 1 - flag, rng.normal(size=50)]
    y = 2 * flag + x[:, 3]
    rows = np.c_[x, y]
    b, w = regression.ridge_solution(regression.Moments(rows.T @ rows), 0.0, intercept=True)
    np.testing.assert_allclose(b + x[:, 1:] @ w, y, atol=1e-8)
