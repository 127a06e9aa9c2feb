"""Linear models fitted from distributed sufficient statistics, and feature scalers.

A linear least-squares fit with d features needs only the (d+2)-square matrix
of sums over rows of a aᵀ with a = (1, x, y): n, Σx, Σy, XᵀX, Xᵀy and yᵀy.
Spark computes it in one pass with partial sums per task, grouped by fold
when cross-validating; only these d²-sized sums reach the driver, where every
penalty, every fold's fit and every R² follow from small linear solves. Rows
are never collected, whatever the size of the training set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recolytics.operators.common import scalars, with_position

# Above this many features the sums are built per task with NumPy instead of
# one Spark aggregate expression per matrix entry.
SQL_SUMS_MAX_FEATURES = 12


@dataclass
class Moments:
    """Sums over rows of a aᵀ for a = (1, x_1..x_d, y)."""

    matrix: np.ndarray

    @property
    def n(self) -> float:
        return float(self.matrix[0, 0])

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.matrix + other.matrix)

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.matrix - other.matrix)


def moments(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    group: str | None = None,
) -> dict[object, Moments]:
    """Sufficient statistics of a linear fit, per value of `group` (or one entry keyed None)."""
    d = len(features)
    if d <= SQL_SUMS_MAX_FEATURES:
        return _moments_sql(df, features, label, group)
    return _moments_arrow(df, features, label, group)


def _moments_sql(df: DataFrame, features: Sequence[str], label: str, group: str | None) -> dict[object, Moments]:
    cols = [F.lit(1.0)] + [F.col(c).cast("double") for c in features] + [F.col(label).cast("double")]
    size = len(cols)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = [F.sum(cols[i] * cols[j]).alias(f"s{i}_{j}") for i, j in pairs]
    rows = (df.groupBy(group).agg(*sums) if group else df.agg(*sums)).collect()
    out: dict[object, Moments] = {}
    for r in rows:
        m = np.zeros((size, size))
        for i, j in pairs:
            m[i, j] = m[j, i] = r[f"s{i}_{j}"] or 0.0
        out[r[group] if group else None] = Moments(m)
    return out


def _moments_arrow(df: DataFrame, features: Sequence[str], label: str, group: str | None) -> dict[object, Moments]:
    feats = list(features)
    size = len(feats) + 2
    key = group

    def partial(batches):
        import numpy as np
        import pandas as pd

        acc: dict[object, np.ndarray] = {}
        for pdf in batches:
            parts = pdf.groupby(key, sort=False) if key else [(None, pdf)]
            for g, sub in parts:
                a = np.empty((len(sub), size))
                a[:, 0] = 1.0
                a[:, 1:-1] = sub[feats].to_numpy(dtype=float)
                a[:, -1] = sub[label].to_numpy(dtype=float)
                acc[g] = acc.get(g, 0.0) + a.T @ a
        for g, m in acc.items():
            yield pd.DataFrame({"grp": [g] * m.size, "slot": np.arange(m.size), "value": m.ravel()})

    grp_type = dict(df.dtypes)[group] if group else "int"
    schema = f"grp {grp_type}, slot int, value double"
    selected = df.select(*([group] if group else []), *feats, label)
    sums = selected.mapInPandas(partial, schema).groupBy("grp", "slot").agg(F.sum("value").alias("value"))
    out: dict[object, np.ndarray] = {}
    for r in sums.collect():
        m = out.setdefault(r["grp"], np.zeros(size * size))
        m[r["slot"]] = r["value"]
    return {g: Moments(m.reshape(size, size)) for g, m in out.items()}


def _solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solve normal equations; of many solutions (columns that determine each other) the shortest, columns brought to one scale."""
    scale = np.sqrt(np.diag(a))
    scale[scale == 0] = 1.0
    scaled = a / np.outer(scale, scale)
    if np.linalg.cond(scaled) < 1e12:
        return np.linalg.solve(a, b)
    return np.linalg.lstsq(scaled, b / scale, rcond=1e-10)[0] / scale


def ridge_solution(stats: Moments, alpha: float, intercept: bool = False) -> tuple[float, np.ndarray]:
    """Minimize ‖y − b − Xw‖² + α‖w‖² (b = 0 without intercept, never penalized): (b, w)."""
    m = stats.matrix
    d = m.shape[0] - 2
    if intercept:
        a = m[:-1, :-1].copy()
        a[1:, 1:] += alpha * np.eye(d)
        theta = _solve(a, m[:-1, -1])
        return float(theta[0]), theta[1:]
    a = m[1:-1, 1:-1] + alpha * np.eye(d)
    return 0.0, _solve(a, m[1:-1, -1])


def sse(stats: Moments, b: float, w: np.ndarray) -> float:
    """Σ (y − b − Xw)² over the rows summarized by `stats`."""
    m = stats.matrix
    theta = np.concatenate([[b], w])
    g = m[:-1, :-1]
    c = m[:-1, -1]
    return float(m[-1, -1] - 2 * theta @ c + theta @ g @ theta)


def r_squared(stats: Moments, b: float, w: np.ndarray) -> float | None:
    """1 − SSE / Σ (y − ȳ)² over the rows summarized by `stats`; None when y is constant."""
    m = stats.matrix
    n = m[0, 0]
    if n == 0:
        return None
    sst = m[-1, -1] - m[0, -1] ** 2 / n
    if sst <= 0:
        return None
    return 1.0 - sse(stats, b, w) / sst


def contiguous_folds(n: int, k: int) -> list[int]:
    """Sizes of k contiguous folds of n rows: ⌊n/k⌋ each, the first n mod k one more."""
    return [n // k + (1 if f < n % k else 0) for f in range(k)]


def fold_column(position: str | Column, sizes: Sequence[int]) -> Column:
    """Fold index (0-based) of a 1-based row position, for contiguous folds of the given sizes."""
    pos = F.col(position) if isinstance(position, str) else position
    expr = None
    bound = 0
    for f, size in enumerate(sizes[:-1]):
        bound += size
        expr = (F.when(pos <= F.lit(bound), F.lit(f)) if expr is None else expr.when(pos <= F.lit(bound), F.lit(f)))
    last = F.lit(len(sizes) - 1)
    return last if expr is None else expr.otherwise(last)


def fold_by_keys(rows: DataFrame, keys: Sequence[str], folds: int):
    """Fold index (0-based) of each row for contiguous folds in key order, as a column expression.

    The keys must be unique. Only the key columns are numbered; the last key
    of every fold but the last (at most `folds` − 1 rows) is brought to the
    driver and the folds follow from key comparisons.
    """
    numbered = with_position(rows.select(*keys), list(keys), name="_pos")
    n = numbered.count()
    sizes = contiguous_folds(n, folds)
    ends = [sum(sizes[: f + 1]) for f in range(folds - 1)]
    last = {r["_pos"]: tuple(r[k] for k in keys) for r in numbered.where(F.col("_pos").isin(ends)).collect()}
    expr = None
    for f, end in enumerate(ends):
        if end not in last:
            continue
        cond = at_or_before(keys, last[end])
        expr = F.when(cond, F.lit(f)) if expr is None else expr.when(cond, F.lit(f))
    return F.lit(folds - 1) if expr is None else expr.otherwise(F.lit(folds - 1))


def at_or_before(keys: Sequence[str], bound: tuple):
    """Lexicographic (keys) <= bound for non-null keys."""
    cond = F.col(keys[-1]) <= F.lit(bound[-1])
    for k, v in zip(reversed(keys[:-1]), reversed(bound[:-1])):
        cond = (F.col(k) < F.lit(v)) | ((F.col(k) == F.lit(v)) & cond)
    return cond


def grid_search(
    per_fold: dict[object, Moments],
    alphas: Sequence[float],
    intercept: bool = False,
) -> list[tuple[float, float | None, bool]]:
    """Cross-validated R² per alpha: (alpha, mean R² weighted by fold size, best).

    Each fold is scored by the model fitted on the other folds. The best alpha
    has the highest mean R², the smallest alpha winning a tie.
    """
    folds = sorted(per_fold)
    total = sum((per_fold[f] for f in folds), Moments(np.zeros_like(per_fold[folds[0]].matrix)))
    results = []
    for alpha in alphas:
        scores, weights = [], []
        for f in folds:
            b, w = ridge_solution(total - per_fold[f], alpha, intercept)
            r2 = r_squared(per_fold[f], b, w)
            if r2 is not None:
                scores.append(r2)
                weights.append(per_fold[f].n)
        mean = float(np.average(scores, weights=weights)) if scores else None
        results.append((float(alpha), mean))
    best_alpha = None
    best_score = None
    for alpha, score in results:
        if score is not None and (best_score is None or score > best_score):
            best_alpha, best_score = alpha, score
    if best_alpha is None and results:
        best_alpha = results[0][0]
    return [(a, s, a == best_alpha) for a, s in results]


def linear_score(features: Sequence[str], weights: Sequence[float], intercept: float = 0.0) -> Column:
    """b + Σ w_i x_i as one Spark expression (scoring stays inside generated code)."""
    expr = F.lit(float(intercept))
    for c, w in zip(features, weights):
        expr = expr + F.lit(float(w)) * F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return expr


def fit_predict(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    label: str,
    alpha: float,
    intercept: bool = False,
    name: str = "prediction",
) -> DataFrame:
    """Fit ridge on `train` (one pass of sums) and add its predictions to every row of `test`."""
    b, w = ridge_solution(moments(train.where(F.col(label).isNotNull()), features, label)[None], alpha, intercept)
    return test.withColumn(name, linear_score(features, w, b))


def unit_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Divide each row's vector of `columns` by its Euclidean norm; an all-zero row stays zero."""
    norm = F.sqrt(sum((F.col(c).cast("double") * F.col(c).cast("double") for c in columns), F.lit(0.0)))
    return df.withColumn("_norm", norm).select(
        *[c for c in df.columns if c not in columns],
        *[F.when(F.col("_norm") > 0, F.col(c) / F.col("_norm")).otherwise(F.lit(0.0)).alias(c) for c in columns],
    )


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Z-score each column with its mean and population standard deviation; sd 0 gives 0."""
    stats = scalars(
        df.agg(
            *[F.avg(c).alias(f"mu_{i}") for i, c in enumerate(columns)],
            *[F.stddev_pop(c).alias(f"sd_{i}") for i, c in enumerate(columns)],
        )
    )
    return df.select(
        *[c for c in df.columns if c not in columns],
        *[
            F.when(stats[f"sd_{i}"] > 0, (F.col(c) - stats[f"mu_{i}"]) / stats[f"sd_{i}"])
            .otherwise(F.lit(0.0))
            .alias(c)
            for i, c in enumerate(columns)
        ],
    )


def forest_predictions(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    max_depth: int = 10,
    trees: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Fit a random forest of regression trees (depth ≤ max_depth) and predict the same rows."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(df)
    forest = RandomForestRegressor(
        featuresCol="_features",
        labelCol=label,
        predictionCol="prediction",
        maxDepth=max_depth,
        numTrees=trees,
        seed=seed,
    )
    return forest.fit(assembled).transform(assembled).drop("_features")
