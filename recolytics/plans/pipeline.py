"""The recommendation pipeline: cleaned inputs → four feature sets → tuned ridge → top 20 per member.

Datasets (all keyed by user_id, event_id):

| name      | purpose       | feature history              | label log                  | members                       | events                      |
|-----------|---------------|------------------------------|----------------------------|-------------------------------|-----------------------------|
| tuning    | choose alpha  | first 80% of rows before cut | last 20% of rows before cut| active in the label log       | popular in the label log    |
| validation| report NDCG   | rows before the cut-off      | rows from the cut-off      | random sample, as many as targets | events in the validation window |
| training  | final fit     | first 80% of all rows        | last 20% of all rows       | active in the label log       | popular in the label log    |
| target    | recommend     | all rows                     | none                       | target list                   | upcoming events             |

Labels of the first three come from a factorization fitted to the label
log's observed ratings on the dataset's grid. The cohorts and factor tables are
written to the shared work folder; the wide feature matrices are not, since each
is read by one or two passes and would take far more disk than its inputs.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recolytics import settings
from recolytics.functions.columns import at_time, grade
from recolytics.operators import cleaning, cohorts, damping, features, factorization, grid_sums, ranking, ratings, regression
from recolytics.operators.common import materialize
from recolytics.sources.tables import Inputs

log = logging.getLogger(__name__)

DATASETS = ("tuning", "validation", "training", "target")


@dataclass
class Prepared:
    """Cleaned inputs shared by every dataset."""

    log: DataFrame
    members: DataFrame
    events: DataFrame
    targets: DataFrame
    vocab: list[tuple[str, str, str]]


@dataclass
class Dataset:
    name: str
    matrix: DataFrame
    feature_cols: list[str]
    has_label: bool
    # column with the fold of each row, for so many contiguous folds in key order
    fold: Callable[[int], Column] | None = None
    # sums of the labelled matrix for so many folds, where they can be had without building it
    sums: Callable[[int], dict[object, regression.Moments]] | None = None
    # smallest and largest filled-in label, where labels are kept within bounds
    label_range: tuple[float, float] | None = None
    # user_id, event_id, label and score of each row for given weights, where they can be had without the wide rows
    scored: Callable[[dict[str, float], float], DataFrame] | None = None
    # the same rows, only the so many of highest score for each member, where they can be had without all pairs
    best: Callable[[dict[str, float], float, int], DataFrame] | None = None
    # so many highest labels of each member, where they can be had without all pairs
    highest: Callable[[int], DataFrame] | None = None
    # the members of a labelled grid, also where it has no events
    users: DataFrame | None = None


def prepare(inputs: Inputs) -> Prepared:
    """Clean members, events and the log, and fit the one-hot vocabulary on the catalogue."""
    members = materialize(cleaning.clean_members(inputs.members, inputs.actions, inputs.targets), "clean", "members")
    events = materialize(cleaning.clean_events(inputs.events), "clean", "events")
    actions = cleaning.clean_actions(inputs.actions)
    vocab = features.fit_event_vocabulary(events)
    targets = inputs.targets.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return Prepared(actions, members, events, targets, vocab)


def _labelled(
    prep: Prepared,
    name: str,
    history: DataFrame,
    label_log: DataFrame,
    users: DataFrame,
    items: DataFrame,
    mf: dict,
    label_source: str = "factorized",
    per_type: bool = True,
    label_bounds: tuple[float, float] | None = None,
) -> Dataset:
    """A labelled dataset: the features of users × items, labelled by a factorization of the label log.

    With `label_source="observed"` the label is instead each pair's strongest
    action in the label log, 0 when unobserved, and no factorization runs.

    The cohorts are written once, since the ratings, the factorization and the
    grid all read them. Members and events get their features and factors
    before they are paired, so the grid is not joined with anything.
    The matrix stays lazy: each later step reads it in a single pass.
    """
    users = materialize(users.select("user_id"), "cohorts", name, "users")
    items = materialize(items.select("event_id"), "cohorts", name, "items")
    sides = features.grid_sides(users, items, prep.members, prep.events, history, prep.vocab, per_type).written()
    scored = best = highest = None
    if label_source == "observed":
        labelled = ratings.attach_labels(users, items, label_log).withColumn("label", F.col("label").cast("double"))
        matrix = features.join_sides(labelled, sides, carry=["label"])
        sums = label_range = None
    else:
        observed = ratings.observed_ratings(label_log, users, items)
        if label_bounds:
            model, label_range = damping.fit_damped_factors(observed, users, items, label_bounds, **mf)
            log.info("filled-in labels of the %s set: %s", name, label_range)
        else:
            model, label_range = factorization.fit_factors(observed, users, items, **mf), None
        paired = factorization.with_member_factors(users.distinct(), model), factorization.with_event_factors(items.distinct(), model), sides
        label = [factorization.prediction(model).alias("label")]
        matrix = features.pair_sides(*paired, carry=label)
        scored = partial(features.score_sides, *paired, carry=label)
        best = lambda *found: factorization.predict(features.best_sides(users.distinct(), items.distinct(), sides, *found), model, "label")
        highest = partial(factorization.highest_labels, users, items, model)
        sums = partial(grid_sums.grid_moments, users, items, sides, model) if model.mean is not None else None
    fold = lambda folds: grid_sums.fold_ends(users, items, folds).of_pair()
    return Dataset(name, matrix, features.feature_columns(matrix), True, fold, sums, label_range, scored, best, highest, users)


def build_datasets(prep: Prepared, only: Sequence[str] = DATASETS, **options) -> dict[str, Dataset]:
    """Build the requested feature sets (and label sets); `options` are those of `dataset_builders`.

    The datasets do not depend on each other, so their Spark jobs are
    submitted from one thread each and share the cluster; each factorization
    is a chain of small jobs that would otherwise leave most cores idle.
    """
    builders = dataset_builders(prep, **options)
    wanted = [name for name in DATASETS if name in only]
    with ThreadPoolExecutor(max_workers=max(1, len(wanted))) as pool:
        futures = {name: pool.submit(builders[name]) for name in wanted}
        return {name: futures[name].result() for name in wanted}


def dataset_builders(
    prep: Prepared,
    validation_cutoff: str = settings.VALIDATION_CUTOFF,
    test_cutoff: str = settings.TEST_CUTOFF,
    ratio: float = settings.HISTORY_RATIO,
    seed: int = settings.SEED,
    mf: dict | None = None,
    label_source: str = "factorized",
    per_type: bool = True,
    overlap: bool = False,
    label_bounds: tuple[float, float] | None = None,
    until: str | None = None,
    skip_applied: bool = False,
) -> dict[str, Callable[[], Dataset]]:
    """One function per dataset that builds it; they share nothing and may run concurrently.

    `mf` holds settings of the factorization. With `per_type=False` the action
    counts ignore the action's type; with `overlap=True` the history and label
    parts of a split by ratio have the same size and overlap. With `label_bounds`
    the factorization is damped until all its labels lie within them. The target
    set's events start before `until`, if it is given. With `skip_applied` it has
    no event that the member has applied to; this needs counts per type.
    """
    if skip_applied and not per_type:
        raise ValueError("skip_applied needs action counts per type")
    mf = dict(mf or {})
    mf.setdefault("seed", seed)
    before = cohorts.history_before(prep.log, validation_cutoff)

    def labelled(name: str, history: DataFrame, label_log: DataFrame, users: DataFrame, items: DataFrame) -> Dataset:
        return _labelled(prep, name, history, label_log, users, items, mf, label_source, per_type, label_bounds)

    def tuning() -> Dataset:
        hist, lab = _parts(cohorts.split_by_ratio(before, ratio, overlap))
        users = cohorts.active_members(lab)
        return labelled("tuning", hist, lab, users, cohorts.popular_events(lab, users))

    def validation() -> Dataset:
        lab = cohorts.actions_from(prep.log, validation_cutoff)
        users = cohorts.sample_members(lab, cohorts.distinct_count(prep.targets), seed)
        items = cohorts.validation_events(prep.events, validation_cutoff, test_cutoff)
        return labelled("validation", before, lab, users, items)

    def training() -> Dataset:
        hist, lab = _parts(cohorts.split_by_ratio(prep.log, ratio, overlap))
        users = cohorts.active_members(lab)
        return labelled("training", hist, lab, users, cohorts.popular_events(lab, users))

    def target() -> Dataset:
        items = cohorts.upcoming_events(prep.events, test_cutoff)
        items = (items.where(F.col("event_start_at") < at_time(until)) if until else items).select("event_id")
        sides = features.grid_sides(prep.targets, items, prep.members, prep.events, prep.log, prep.vocab, per_type).written()
        paired = prep.targets, items.distinct(), sides
        matrix, scored, allowed = features.pair_sides(*paired), partial(features.score_sides, *paired), None
        if skip_applied:
            applied = f"p_count_type_{settings.APPLICATION}"
            allowed = F.col(applied) == 0
            matrix = matrix.where(allowed)
            scored = lambda weights, intercept: features.score_sides(*paired, weights, intercept, [F.col(applied)]).where(
                F.coalesce(applied, F.lit(0)) == 0
            )
        best = partial(features.best_sides, *paired, allowed=allowed)
        return Dataset("target", matrix, features.feature_columns(matrix), False, scored=scored, best=best)

    return {"tuning": tuning, "validation": validation, "training": training, "target": target}


def _parts(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    cols = ["user_id", "event_id", "time_stamp", "action_type", "num_of_people", "total_price"]
    hist = split.where(F.col("split") == "history").select(*cols)
    lab = split.where(F.col("split") == "labels").select(*cols)
    return hist, lab


def datasets_long(sets: dict[str, Dataset]) -> DataFrame:
    """All datasets as one frame with a `dataset` column; the target set has a null label."""
    frames = []
    for name in DATASETS:
        if name not in sets:
            continue
        ds = sets[name]
        label = F.col("label") if ds.has_label else F.lit(None).cast("double")
        frames.append(ds.matrix.select(F.lit(name).alias("dataset"), "user_id", "event_id", label.alias("label"), *ds.feature_cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass
class Tuning:
    best_alpha: float
    scores: list[tuple[float, float | None, bool]]
    intercept: float
    weights: list[float]


def fold_moments(ds: Dataset, folds: int = settings.CV_FOLDS) -> dict[object, regression.Moments]:
    """Per-fold sums of a labelled dataset for contiguous folds in (user_id, event_id) order.

    They come from sums over members and over events where the labels are
    factorized, otherwise from one pass over the wide rows.
    """
    if ds.sums:
        return ds.sums(folds)
    rows = ds.matrix.where(F.col("label").isNotNull())
    return regression.moments(rows.withColumn("_fold", ds.fold(folds)), ds.feature_cols, "label", "_fold")


def choose_alpha(per_fold: dict[object, regression.Moments], alphas: Sequence[float] = settings.ALPHA_GRID) -> Tuning:
    """Best alpha by mean cross-validated R², refitted on all folds together (no Spark work)."""
    scores = regression.grid_search(per_fold, alphas)
    best = next(a for a, _, is_best in scores if is_best)
    total = sum(per_fold.values(), regression.Moments(0 * next(iter(per_fold.values())).matrix))
    b, w = regression.ridge_solution(total, best)
    return Tuning(best, scores, b, list(w))


def tune(ds: Dataset, alphas: Sequence[float] = settings.ALPHA_GRID, folds: int = settings.CV_FOLDS) -> Tuning:
    """Pick alpha by contiguous-fold cross-validated R², then refit it on the whole set."""
    return choose_alpha(fold_moments(ds, folds), alphas)


def training_moments(ds: Dataset) -> regression.Moments:
    """Sums of a whole labelled dataset; a ridge fit for any alpha follows from them."""
    if ds.sums:
        return next(iter(ds.sums(1).values()))
    return regression.moments(ds.matrix.where(F.col("label").isNotNull()), ds.feature_cols, "label")[None]


def refit(ds: Dataset, alpha: float) -> tuple[float, list[float]]:
    """Ridge without intercept fitted on a whole labelled dataset."""
    b, w = regression.ridge_solution(training_moments(ds), alpha)
    return b, list(w)


def score(ds: Dataset, weights: Sequence[float], intercept: float = 0.0) -> DataFrame:
    """The rows of a dataset with their `score`; without the feature columns where it does not need them."""
    if ds.scored:
        return ds.scored(dict(zip(ds.feature_cols, weights, strict=True)), intercept)
    return ds.matrix.withColumn("score", regression.linear_score(ds.feature_cols, weights, intercept))


def best_of_members(ds: Dataset, weights: Sequence[float], k: int = settings.TOP_K) -> DataFrame:
    """The rows that any first k of a ranking by score can hold: at least the k of highest score of each member."""
    return ds.best(dict(zip(ds.feature_cols, weights, strict=True)), 0.0, k) if ds.best else score(ds, weights)


def validation_ndcg(
    validation: Dataset,
    weights: Sequence[float],
    graded: bool = False,
    k: int = settings.TOP_K,
) -> float | None:
    """Exponential NDCG@k of the validation pairs ranked as one list by model score."""
    labels = validation.highest(k) if validation.highest else None
    return scored_ndcg(best_of_members(validation, weights, k), graded, k, labels)


def scored_ndcg(scored: DataFrame, graded: bool = False, k: int = settings.TOP_K, labels: DataFrame | None = None) -> float | None:
    """Exponential NDCG@k of labelled pairs ranked as one list by `score`; `labels` is as in `ranking.ndcg`."""
    if graded:
        scored, labels = (df if df is None else df.withColumn("label", grade("label")) for df in (scored, labels))
    result = ranking.ndcg(
        scored, "label", [F.col("score").desc(), "user_id", "event_id"], k, ranking.EXPONENTIAL, labels=labels
    ).first()
    return None if result is None else result["ndcg"]


def member_ndcg(validation: Dataset, weights: Sequence[float], k: int = settings.TOP_K) -> DataFrame:
    """Exponential NDCG@k of each validation member's own events ranked by model score, with graded labels.

    Null for members without an event or without a grade above 0.
    """
    scored = best_of_members(validation, weights, k).select("user_id", "event_id", "score", grade("label").alias("label"))
    labels = validation.highest(k).select("user_id", grade("label").alias("label")) if validation.highest else None
    order = [F.col("score").desc(), "event_id"]
    found = ranking.ndcg(scored, "label", order, k, ranking.EXPONENTIAL, by=["user_id"], labels=labels)
    return validation.users.select("user_id").join(found, "user_id", "left")


def recommend(target: Dataset, weights: Sequence[float], k: int = settings.TOP_K) -> DataFrame:
    """Score the target grid, keep the best k per member and grade each score 0..3."""
    return best_scored(best_of_members(target, weights, k), k)


def best_scored(scored: DataFrame, k: int = settings.TOP_K) -> DataFrame:
    """The k pairs of highest `score` of each member, ranked, each score graded 0..3."""
    top = ranking.top_k(scored, ["user_id"], [F.col("score").desc(), "event_id"], k)
    return top.select("user_id", "event_id", F.col("rank").cast("int"), "score", grade("score").alias("grade"))


def tuned_recommendations(build: dict[str, Callable[[], Dataset]], k: int = settings.TOP_K) -> DataFrame:
    """Tune the ridge, refit it on the training set and recommend, without a validation."""
    with ThreadPoolExecutor(max_workers=3) as pool:
        per_fold = pool.submit(lambda: fold_moments(build["tuning"]()))
        training = pool.submit(lambda: training_moments(build["training"]()))
        target = pool.submit(build["target"])
        tuned = choose_alpha(per_fold.result())
        _, weights = regression.ridge_solution(training.result(), tuned.best_alpha)
        return recommend(target.result(), list(weights), k)


def run(
    inputs: Inputs,
    output_path: str | None = None,
    alphas: Sequence[float] = settings.ALPHA_GRID,
    **options,
) -> DataFrame:
    """End-to-end: raw inputs to graded top-k recommendations per target member.

    `options` are those of `dataset_builders`: the cut-off dates, the history
    ratio, the seed, the factorization settings and how actions are counted.
    With `output_path`, writes the headerless TSV there and the chosen alpha
    with the validation NDCG@20 as one JSON line to `<output_path>_report`, along
    with the range of the labels if they are bounded; all are also logged.
    """
    from recolytics.sources.tsv import write_recommendations

    prep = prepare(inputs)
    build = dataset_builders(prep, **options)
    # Each thread builds one dataset and immediately takes the one pass over it
    # that the model needs, so the factorizations, feature joins and sums of
    # the four datasets overlap on the cluster.
    with ThreadPoolExecutor(max_workers=4) as pool:
        tuning = pool.submit(lambda: (ds := build["tuning"](), fold_moments(ds)))
        training = pool.submit(lambda: (ds := build["training"](), training_moments(ds)))
        validation = pool.submit(build["validation"])
        target = pool.submit(build["target"])
        tuned = choose_alpha(tuning.result()[1], alphas)
        _, weights = regression.ridge_solution(training.result()[1], tuned.best_alpha)
        ndcg = pool.submit(validation_ndcg, validation.result(), tuned.weights)
        recs = materialize(recommend(target.result(), list(weights)), "recommendations")
        report = {"best_alpha": tuned.best_alpha, f"ndcg_at_{settings.TOP_K}": ndcg.result()}
    for ds in (tuning.result()[0], validation.result(), training.result()[0]):
        if ds.label_range:
            report[f"{ds.name}_lowest_label"], report[f"{ds.name}_highest_label"] = ds.label_range
    log.info("report: %s", report)
    if output_path is not None:
        write_recommendations(recs, output_path)
        schema = ", ".join(f"{name} double" for name in report)
        recs.sparkSession.createDataFrame([tuple(report.values())], schema).coalesce(1).write.mode("overwrite").json(
            output_path.rstrip("/") + "_report"
        )
    return recs.select("user_id", "event_id", "rank", "grade")
