"""Biased matrix factorization of sparse ratings, fitted by alternating least squares on Spark.

Model: r̂(u, e) = μ + b_u + b_e + p_u · q_e, with μ the mean observed rating,
held fixed. Fitting lowers

    Σ over observed (u, e) of (r − r̂)² + β (b_u² + b_e² + ‖p_u‖² + ‖q_e‖²)

where the penalty is counted once per rating, as in per-rating gradient
descent. Each pass solves every member's (b_u, p_u) exactly with the event
side fixed, then every event's (b_e, q_e) with the member side fixed. A
half-pass is one join of the ratings with the fixed side's factors, one
grouped sum of z zᵀ and z·(r − μ − b) per entity with z = (1, q), and a small
(K+1)-square solve per entity. Only the ratings table and the factor tables
move through the cluster; nothing is collected but the mean.

Each pass's factor tables are written under the shared checkpoint folder, so
the lineage stays one pass deep and a failed fit resumes from the last
completed pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException
from pyspark.storagelevel import StorageLevel

from recolytics import settings
from recolytics.functions.columns import dot
from recolytics.operators.best_events import best_events, factor_value
from recolytics.operators.cohorts import pair_rows
from recolytics.operators.common import materialize, work_path

FACTOR_SCHEMA = "id bigint, bias double, factors array<double>"


@dataclass
class FactorModel:
    """Factor tables (id, bias, factors) for members and events, and the fixed mean."""

    users: DataFrame
    items: DataFrame
    mean: float | None
    rank: int


def factor_table(ids: DataFrame, id_col: str, bias: Column, factors: Column) -> DataFrame:
    """Build a factor table from an id column and expressions for bias and factors."""
    return ids.select(
        F.col(id_col).cast("bigint").alias("id"), bias.cast("double").alias("bias"), factors.alias("factors")
    )


def predict(pairs: DataFrame, model: FactorModel, name: str = "prediction") -> DataFrame:
    """Add r̂ = μ + b_u + b_e + p_u · q_e to each (user_id, event_id) row, unclipped.

    An entity missing from its factor table adds bias 0 and a zero vector.
    """
    return with_event_factors(with_member_factors(pairs, model), model).withColumn(name, prediction(model)).drop(*FACTOR_COLUMNS)


FACTOR_COLUMNS = ("_bu", "_p", "_be", "_q")


def with_member_factors(rows: DataFrame, model: FactorModel) -> DataFrame:
    """Add the bias and factors of each row's member, null if it has none."""
    users = model.users.select(F.col("id").alias("user_id"), F.col("bias").alias("_bu"), F.col("factors").alias("_p"))
    return rows.join(users, "user_id", "left")


def with_event_factors(rows: DataFrame, model: FactorModel) -> DataFrame:
    """Add the bias and factors of each row's event, null if it has none."""
    items = model.items.select(F.col("id").alias("event_id"), F.col("bias").alias("_be"), F.col("factors").alias("_q"))
    return rows.join(items, "event_id", "left")


def prediction(model: FactorModel) -> Column:
    """r̂ of a row that has the factors of its member and its event."""
    # Written out for each factor: a loop over arrays costs several times as much for each pair of a grid.
    product = sum((F.get("_p", F.lit(k)) * F.get("_q", F.lit(k)) for k in range(model.rank)), F.lit(0.0))
    return (
        F.lit(model.mean).cast("double")
        + F.coalesce("_bu", F.lit(0.0))
        + F.coalesce("_be", F.lit(0.0))
        + F.coalesce(product, F.lit(0.0))
    )


def complete_matrix(users: DataFrame, items: DataFrame, model: FactorModel, name: str = "prediction") -> DataFrame:
    """r̂ for every pairing of the given members and events, observed or not.

    The factors are joined to members and events before these are paired, so no join moves the pairs.
    """
    members = with_member_factors(users.select("user_id").distinct(), model)
    events = with_event_factors(items.select("event_id").distinct(), model)
    return pair_rows(members, events).select("user_id", "event_id", prediction(model).alias(name))


def highest_labels(users: DataFrame, items: DataFrame, model: FactorModel, k: int, name: str = "label") -> DataFrame:
    """The k rows of `complete_matrix` with the highest r̂ of each member, without a row for every pairing."""
    def side(ids: DataFrame, key: str, factors: DataFrame) -> DataFrame:
        columns = [F.get("factors", F.lit(r)).alias(f"f{r}") for r in range(model.rank)]
        return ids.select(F.col(key).cast("bigint").alias("id")).distinct().join(factors, "id", "left").select(F.col("id").alias(key), "bias", *columns)

    best = best_events(side(users, "user_id", model.users), side(items, "event_id", model.items), factor_value(model.rank), k)
    return predict(best.select("user_id", "event_id"), model, name)


def reconstruction_error(ratings: DataFrame, model: FactorModel, rating: str = "rating") -> DataFrame:
    """One row: number of ratings, √Σ residual² (root_sse) and √(Σ residual² / n) (rmse)."""
    resid = predict(ratings, model).select((F.col(rating) - F.col("prediction")).alias("_e"))
    sums = resid.agg(F.count("_e").alias("ratings"), F.sum(F.col("_e") * F.col("_e")).alias("_sse"))
    return sums.select(
        "ratings",
        F.sqrt("_sse").alias("root_sse"),
        F.when(F.col("ratings") > 0, F.sqrt(F.col("_sse") / F.col("ratings"))).alias("rmse"),
    )


def objective(ratings: DataFrame, model: FactorModel, penalty: float = settings.MF_PENALTY,
              rating: str = "rating") -> float:
    """The penalized loss the fit lowers, as a number on the driver."""
    users = model.users.select(F.col("id").alias("user_id"), F.col("bias").alias("_bu"), F.col("factors").alias("_p"))
    items = model.items.select(F.col("id").alias("event_id"), F.col("bias").alias("_be"), F.col("factors").alias("_q"))

    def sq(c: str) -> Column:
        return F.coalesce(dot(c, c), F.lit(0.0))

    terms = predict(ratings, model).join(users, "user_id", "left").join(items, "event_id", "left").select(
        F.pow(F.col(rating) - F.col("prediction"), 2).alias("_l"),
        (F.pow(F.coalesce("_bu", F.lit(0.0)), 2) + F.pow(F.coalesce("_be", F.lit(0.0)), 2) + sq("_p") + sq("_q")).alias("_r"),
    )
    row = terms.agg(F.sum("_l").alias("l"), F.sum("_r").alias("r")).first()
    return float((row["l"] or 0.0) + penalty * (row["r"] or 0.0))


def hashed_normal(seed: int, key: Column, index: int, scale: float) -> Column:
    """A reproducible N(0, scale²) draw from a hash of (seed, key, index), by Box–Muller."""
    mask = (1 << 52) - 1

    def uniform(salt: int) -> Column:
        h = F.xxhash64(F.lit(seed), key, F.lit(salt)).bitwiseAND(F.lit(mask))
        return (h.cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))

    u1, u2 = uniform(2 * index), uniform(2 * index + 1)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2) * F.lit(scale)


def random_factors(ids: DataFrame, id_col: str, rank: int, seed: int) -> DataFrame:
    """Bias 0 and factors drawn normal with standard deviation 1 / rank."""
    key = F.col(id_col)
    return factor_table(
        ids, id_col, F.lit(0.0), F.array(*[hashed_normal(seed, key, k, 1.0 / rank) for k in range(rank)])
    )


def _solver(rank: int):
    """A vectorized pandas UDF solving one (rank+1)-square system per row.

    Defined inside a function so that it is shipped to workers by value.
    """
    import numpy as np
    import pandas as pd

    size = rank + 1
    iu = np.triu_indices(size)

    def solve(gram, rhs, diag):
        m = len(gram)
        if m == 0:
            return pd.Series([], dtype=object)
        a = np.zeros((m, size, size))
        packed = np.stack(gram.to_numpy())
        a[:, iu[0], iu[1]] = packed
        a[:, iu[1], iu[0]] = packed
        a[:, np.arange(size), np.arange(size)] += diag.to_numpy(dtype=float)[:, None]
        b = np.stack(rhs.to_numpy())
        x = np.linalg.solve(a, b[:, :, None])[:, :, 0]
        return pd.Series(list(x))

    solve.__annotations__ = {"gram": pd.Series, "rhs": pd.Series, "diag": pd.Series, "return": pd.Series}
    return F.pandas_udf(solve, T.ArrayType(T.DoubleType()))


def solve_side(
    ratings: DataFrame,
    fixed: DataFrame,
    key: str,
    other: str,
    mean: float,
    rank: int,
    penalty: float,
    damping: float,
    rating: str = "rating",
) -> DataFrame:
    """Exact least-squares update of every `key` entity's bias and factors with the other side fixed."""
    side = fixed.select(F.col("id").alias(other), F.col("bias").alias("_ob"), F.col("factors").alias("_of"))
    z = [F.lit(1.0)] + [F.col("_of")[k] for k in range(rank)]
    target = F.col(rating) - F.lit(mean) - F.col("_ob")
    size = rank + 1
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    joined = ratings.join(side, other).select(
        key,
        *[(z[i] * z[j]).alias(f"_g{i}_{j}") for i, j in pairs],
        *[(z[i] * target).alias(f"_r{i}") for i in range(size)],
    )
    sums = joined.groupBy(key).agg(
        *[F.sum(f"_g{i}_{j}").alias(f"_g{i}_{j}") for i, j in pairs],
        *[F.sum(f"_r{i}").alias(f"_r{i}") for i in range(size)],
        F.count(F.lit(1)).alias("_n"),
    )
    diag = f"({float(penalty)!r} * _n + {float(damping)!r})"
    if size <= CLOSED_FORM_MAX_SIZE:
        x = F.expr(symmetric_solve_sql(lambda i, j: f"_g{min(i, j)}_{max(i, j)}", [f"_r{i}" for i in range(size)], diag))
    else:
        x = _solver(rank)(
            F.array(*[F.col(f"_g{i}_{j}") for i, j in pairs]),
            F.array(*[F.col(f"_r{i}") for i in range(size)]),
            F.expr(diag).cast("double"),
        )
    return sums.select(
        F.col(key).alias("id"), x[0].alias("bias"), F.slice(x, 2, rank).alias("factors")
    )


# Systems up to this size are solved in closed form inside one Spark SQL
# expression; larger ones by a batched NumPy solve in a pandas UDF.
CLOSED_FORM_MAX_SIZE = 3


def symmetric_solve_sql(g, r: list[str], diag: str) -> str:
    """SQL for the solution x of (G + diag·I) x = r, G symmetric of size 1, 2 or 3, as an array.

    `g(i, j)` names the column holding G[i][j]. The inverse is written with
    cofactors, so the expression stays small and is built in one call.
    """
    n = len(r)

    def a(i: int, j: int) -> str:
        return f"({g(i, j)} + {diag})" if i == j else g(i, j)

    if n == 1:
        return f"array({r[0]} / {a(0, 0)})"
    if n == 2:
        det = f"({a(0, 0)} * {a(1, 1)} - {a(0, 1)} * {a(0, 1)})"
        x0 = f"({a(1, 1)} * {r[0]} - {a(0, 1)} * {r[1]}) / {det}"
        x1 = f"({a(0, 0)} * {r[1]} - {a(0, 1)} * {r[0]}) / {det}"
        return f"array({x0}, {x1})"
    c00 = f"({a(1, 1)} * {a(2, 2)} - {a(1, 2)} * {a(1, 2)})"
    c01 = f"({a(0, 2)} * {a(1, 2)} - {a(0, 1)} * {a(2, 2)})"
    c02 = f"({a(0, 1)} * {a(1, 2)} - {a(0, 2)} * {a(1, 1)})"
    c11 = f"({a(0, 0)} * {a(2, 2)} - {a(0, 2)} * {a(0, 2)})"
    c12 = f"({a(0, 1)} * {a(0, 2)} - {a(0, 0)} * {a(1, 2)})"
    c22 = f"({a(0, 0)} * {a(1, 1)} - {a(0, 1)} * {a(0, 1)})"
    det = f"({a(0, 0)} * {c00} + {a(0, 1)} * {c01} + {a(0, 2)} * {c02})"
    rows = [(c00, c01, c02), (c01, c11, c12), (c02, c12, c22)]
    xs = [f"(({ci[0]}) * {r[0]} + ({ci[1]}) * {r[1]} + ({ci[2]}) * {r[2]}) / {det}" for ci in rows]
    return f"array({', '.join(xs)})"


class PassStore:
    """Event factors of each completed pass, kept as parquet under one folder.

    A pass is fully described by its event factors, since the next pass
    starts by solving every member from them; the member side is written once,
    after the last pass. A pass counts as complete once its marker is written
    after its table, so a restarted fit never reads a half-written pass.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dir(self, k: int) -> str:
        return f"{self.root}/pass={k:04d}"

    def _write(self, table: DataFrame, path: str) -> DataFrame:
        table.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(FACTOR_SCHEMA).parquet(path)

    def save_items(self, k: int, table: DataFrame) -> DataFrame:
        """Write the event factors of pass k and read them back."""
        return self._write(table, f"{self._dir(k)}/items")

    def load_items(self, k: int) -> DataFrame:
        return self.spark.read.schema(FACTOR_SCHEMA).parquet(f"{self._dir(k)}/items")

    def save_users(self, table: DataFrame) -> DataFrame:
        """Write the member factors of the final pass and read them back."""
        return self._write(table, f"{self.root}/users")

    def complete(self, k: int) -> None:
        self.spark.range(1).select(F.lit(k).cast("int").alias("pass")).write.mode("overwrite").parquet(
            self._dir(k) + "/complete"
        )

    def ratings(self, ratings: DataFrame) -> DataFrame:
        """The ratings of this fit, written once under the store so every pass reads the same rows."""
        path = f"{self.root}/ratings"
        if self.latest() is None:
            ratings.write.mode("overwrite").parquet(path)
        return self.spark.read.schema("user_id bigint, event_id bigint, rating double").parquet(path)

    def latest(self) -> int | None:
        try:
            row = self.spark.read.schema("pass int").parquet(f"{self.root}/pass=*/complete").agg(F.max("pass")).first()
        except AnalysisException:
            return None
        return None if row is None else row[0]


def fit_factors(
    ratings: DataFrame,
    users: DataFrame | None = None,
    items: DataFrame | None = None,
    rank: int = settings.MF_RANK,
    passes: int = settings.MF_PASSES,
    penalty: float = settings.MF_PENALTY,
    damping: float = 0.0,
    seed: int = settings.SEED,
    store: str | None = None,
    on_pass: Callable[[int, FactorModel], None] | None = None,
    rating: str = "rating",
) -> FactorModel:
    """Fit the biased factorization to (user_id, event_id, rating) rows.

    `users` and `items` (frames with user_id / event_id) list every entity that
    needs a row in the result; those without a rating get bias 0 and zero
    factors. Event factors start normal with standard deviation 1 / rank, so the
    fit is reproducible for a given `seed`. `damping` adds a constant to the
    diagonal of every solve on top of the per-rating penalty; 0 keeps the
    plain objective. Pass `store` to choose where passes are kept; a fit given
    the folder of an interrupted fit continues after its last completed pass.
    Each pass is one Spark job: the member solve feeds the event solve
    directly, and only the event factors are written.
    """
    spark = ratings.sparkSession
    ratings = ratings.select("user_id", "event_id", F.col(rating).cast("double").alias("rating")).where(
        F.col("rating").isNotNull()
    )
    passes_dir = PassStore(spark, store or work_path(spark, "factorization"))
    written = passes_dir.ratings(ratings)
    mean_row = written.agg(F.avg("rating")).first()
    mean = None if mean_row is None else mean_row[0]
    # Ratings are hashed by member once and kept: the member solve then groups
    # without a shuffle, and the event solve joins them with the member factors
    # (hashed the same way by that grouping) without moving either side. Only
    # the small per-event partial sums cross the network in a pass. A lost
    # cached block is rebuilt from the written ratings.
    ratings = written.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "user_id").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    if mean is None or passes <= 0:
        user_f = spark.createDataFrame([], FACTOR_SCHEMA)
        item_f = spark.createDataFrame([], FACTOR_SCHEMA)
    else:

        def start_items(k: int) -> DataFrame:
            """Event factors a pass k starts from."""
            if k == 0:
                return random_factors(ratings.select("event_id").distinct(), "event_id", rank, seed)
            return passes_dir.load_items(k - 1)

        def solve_users(from_items: DataFrame) -> DataFrame:
            return solve_side(ratings, from_items, "user_id", "event_id", mean, rank, penalty, damping)

        done = passes_dir.latest()
        start = 0 if done is None else done + 1
        item_f = start_items(start)
        user_f = None
        for k in range(start, passes):
            user_f = solve_users(item_f)
            item_f = passes_dir.save_items(
                k, solve_side(ratings, user_f, "event_id", "user_id", mean, rank, penalty, damping)
            )
            passes_dir.complete(k)
            if on_pass is not None:
                on_pass(k, FactorModel(user_f, item_f, mean, rank))
        if user_f is None:
            item_f = passes_dir.load_items(passes - 1)
            user_f = solve_users(start_items(passes - 1))
        user_f = passes_dir.save_users(user_f)
    ratings.unpersist()
    return FactorModel(
        _complete_side(user_f, users, "user_id", rank),
        _complete_side(item_f, items, "event_id", rank),
        mean,
        rank,
    )


def _complete_side(fitted: DataFrame, wanted: DataFrame | None, id_col: str, rank: int) -> DataFrame:
    """Give every wanted entity a row; those without a fit get bias 0 and zero factors."""
    if wanted is None:
        return fitted
    ids = wanted.select(F.col(id_col).cast("bigint").alias("id")).distinct()
    return ids.join(fitted, "id", "left").select(
        "id",
        F.coalesce("bias", F.lit(0.0)).alias("bias"),
        F.coalesce("factors", F.array_repeat(F.lit(0.0), rank)).alias("factors"),
    )


def training_curve(
    ratings: DataFrame,
    rank: int = settings.MF_RANK,
    passes: int = settings.MF_PASSES,
    penalty: float = settings.MF_PENALTY,
    seed: int = settings.SEED,
    store: str | None = None,
) -> list[tuple[int, float]]:
    """Fit and measure √Σ residual² over the ratings after every pass: [(pass, root_sse)].

    The ratings are written once, since every pass measures all of them again.
    """
    ratings = materialize(ratings, "curve-ratings")
    curve: list[tuple[int, float]] = []

    def measure(k: int, model: FactorModel) -> None:
        row = reconstruction_error(ratings, model).first()
        curve.append((k, float(row["root_sse"])))

    fit_factors(ratings, rank=rank, passes=passes, penalty=penalty, seed=seed, store=store, on_pass=measure)
    return curve
