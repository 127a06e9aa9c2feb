"""Named jobs: each reads the input tables from a folder and returns one result DataFrame.

Every job takes `(spark, path)`, where `path` holds `action_log.parquet`,
`event_catalog.parquet`, `member_profiles.parquet`, `target_members.parquet`
and `prefecture_regions.parquet`. The jobs compose the operators of
`recolytics.operators`; the docstring of each says what it returns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolytics import settings
from recolytics.functions.columns import grade, weight_sum
from recolytics.operators import (
    approx,
    cleaning,
    cohorts,
    factorization,
    features,
    profiling,
    ranking,
    ratings,
    regression,
    similarity,
    themes,
)
from recolytics.operators.common import join_dimension, materialize, scalars
from recolytics.plans import pipeline
from recolytics.sources.tables import Inputs, load_inputs


log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, path: str) -> Inputs:
    return load_inputs(spark, path)


def _clean_members(i: Inputs) -> DataFrame:
    return cleaning.clean_members(i.members, i.actions, i.targets)


# ---------------------------------------------------------------- cleaning

def clean_member_profiles(spark: SparkSession, path: str) -> DataFrame:
    """One imputed profile per user known from profiles, log or target list."""
    return _clean_members(_inputs(spark, path))


def clean_event_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue with zero and missing age limits and missing prices imputed, times parsed."""
    return cleaning.clean_events(_inputs(spark, path).events)


def parse_publication_times(spark: SparkSession, path: str) -> DataFrame:
    """Raw announcement text of each event and its parsed timestamp."""
    return cleaning.parse_publication_times(_inputs(spark, path).events)


def enrich_actions(spark: SparkSession, path: str) -> DataFrame:
    """Every action with its cleaned event attributes and its actor's cleaned profile."""
    i = _inputs(spark, path)
    return cleaning.enrich_actions(i.actions, cleaning.clean_events(i.events), _clean_members(i))


def member_regions(spark: SparkSession, path: str) -> DataFrame:
    """Each member's cleaned residence and its region, a default region when unlisted."""
    i = _inputs(spark, path)
    return cleaning.member_regions(_clean_members(i), i.regions)


# ---------------------------------------------------------------- features

def member_features(spark: SparkSession, path: str) -> DataFrame:
    """Imputed age, encoded gender, action counts by type and action weight per member."""
    i = _inputs(spark, path)
    return features.member_features(_clean_members(i), i.actions)


def member_residence_onehot(spark: SparkSession, path: str) -> DataFrame:
    """Residence one-hot encoding in long form (member, 'from <residence>', flag)."""
    return features.member_residence_onehot(_clean_members(_inputs(spark, path)))


def event_numeric_features(spark: SparkSession, path: str) -> DataFrame:
    """Imputed prices, action counts by type and action weight per catalogue event."""
    i = _inputs(spark, path)
    return features.event_numeric_features(cleaning.clean_events(i.events), i.actions)


def event_onehot_features(spark: SparkSession, path: str) -> DataFrame:
    """Event one-hot encodings (age limits, weekday, theme, venue) in long form."""
    return features.event_onehot(cleaning.clean_events(_inputs(spark, path).events))


def _target_grid(i: Inputs) -> DataFrame:
    return cohorts.pair_grid(i.targets, cohorts.upcoming_events(i.events))


def pair_features(spark: SparkSession, path: str) -> DataFrame:
    """Tenure, same prefecture and pair action statistics for each target × upcoming event."""
    i = _inputs(spark, path)
    return features.pair_features(
        i.targets, cohorts.upcoming_events(i.events), _clean_members(i), cleaning.clean_events(i.events), i.actions
    )


def home_prefecture_affinity(spark: SparkSession, path: str) -> DataFrame:
    """Each member's commonest event prefecture and whether it is where they live."""
    i = _inputs(spark, path)
    return features.home_affinity(_clean_members(i), i.actions, cleaning.clean_events(i.events))


def assemble_feature_matrix(spark: SparkSession, path: str) -> DataFrame:
    """The wide numeric feature matrix of the target grid (targets × upcoming events), full history."""
    i = _inputs(spark, path)
    events = cleaning.clean_events(i.events)
    vocab = features.fit_event_vocabulary(events)
    upcoming = cohorts.upcoming_events(i.events)
    return features.assemble_feature_matrix(
        i.targets.select("user_id"), upcoming.select("event_id"),
        _clean_members(i), events, cleaning.clean_actions(i.actions), vocab,
    )


def region_flow_counts(spark: SparkSession, path: str) -> DataFrame:
    """Actions, applications and distinct members by home region and event region."""
    i = _inputs(spark, path)
    regions = cleaning.member_regions(_clean_members(i), i.regions).select(
        "user_id", F.col("region").alias("member_region")
    )
    events = cleaning.map_regions(i.events.select("event_id", "prefecture"), "prefecture", i.regions, "event_region")
    located = join_dimension(i.actions.select("user_id", "event_id", "action_type"),
                             events.select("event_id", "event_region"), "event_id", "inner")
    return (
        join_dimension(located, regions, "user_id")
        .groupBy("member_region", "event_region")
        .agg(
            F.count(F.lit(1)).alias("actions"),
            F.count_if(F.col("action_type") == 3).alias("applications"),
            F.count_distinct("user_id").alias("distinct_members"),
        )
    )


def event_conversion_rates(spark: SparkSession, path: str) -> DataFrame:
    """Per catalogue event: distinct viewers, bookmarkers and applicants, and the shares of viewers who go on.

    The log is first reduced to one row of three flags per event and member,
    so the festival event's many rows shrink in every task before they move.
    A member who bookmarked without ever viewing counts in no share.
    """
    i = _inputs(spark, path)
    did = {"viewed": 1, "bookmarked": 2, "applied": 3}
    per_member = (
        i.actions.where(F.col("event_id").isNotNull() & F.col("action_type").isin(1, 2, 3))
        .groupBy("event_id", "user_id")
        .agg(*[F.bool_or(F.col("action_type") == t).alias(n) for n, t in did.items()])
    )
    went_on = {"viewers": "viewed", "bookmarkers": "bookmarked", "applicants": "applied",
               "then_bookmarked": "viewed AND bookmarked", "then_applied": "viewed AND applied"}
    counts = per_member.groupBy("event_id").agg(*[F.count_if(F.expr(e)).alias(n) for n, e in went_on.items()])
    out = i.events.select("event_id").join(counts, "event_id", "left").fillna(0, list(went_on))
    share = lambda n: F.when(F.col("viewers") > 0, F.col(n) / F.col("viewers"))
    return out.select(
        "event_id", "viewers", "bookmarkers", "applicants",
        share("then_bookmarked").alias("bookmark_rate"), share("then_applied").alias("apply_rate"),
    )


def eligible_candidate_grid(spark: SparkSession, path: str) -> DataFrame:
    """Target × upcoming event pairs flagged by whether the member's age fits the event's limits for their gender.

    Gender code 0 reads the women's limits, 1 the men's. The limits are those of
    the raw catalogue: 0 and null mean that none was given, which restricts
    nobody. The flag lets callers drop pairs the event would refuse.
    """
    i = _inputs(spark, path)
    members = _clean_members(i).select("user_id", "age", "gender")
    limits = ("female_age_lower", "female_age_upper", "male_age_lower", "male_age_upper")
    events = i.events.select("event_id", *[F.nullif(F.col(c), F.lit(0.0)).alias(c) for c in limits])
    pairs = _target_grid(i).join(members, "user_id", "left").join(events, "event_id", "left")
    female = F.col("gender") == 0
    lower = F.when(female, F.col("female_age_lower")).otherwise(F.col("male_age_lower"))
    upper = F.when(female, F.col("female_age_upper")).otherwise(F.col("male_age_upper"))
    fits = (lower.isNull() | (F.col("age") >= lower)) & (upper.isNull() | (F.col("age") <= upper))
    return pairs.select(
        "user_id", "event_id", lower.alias("age_lower"), upper.alias("age_upper"),
        F.when(fits, F.lit(1)).otherwise(F.lit(0)).alias("eligible"),
    )


# ---------------------------------------------------------------- splits and cohorts

def split_history_by_ratio(spark: SparkSession, path: str) -> DataFrame:
    """Timed actions numbered in time order; the first 80% history, the rest labels."""
    return cohorts.split_by_ratio(_inputs(spark, path).actions)


def split_history_by_time(spark: SparkSession, path: str) -> DataFrame:
    """Timed actions marked history before the validation cut-off, labels from it on."""
    return cohorts.split_by_time(_inputs(spark, path).actions)


def log_span_weeks(spark: SparkSession, path: str) -> DataFrame:
    """First and last action time and the whole weeks between them."""
    return cohorts.log_span(_inputs(spark, path).actions)


def active_members(spark: SparkSession, path: str) -> DataFrame:
    """Members acting at least once per whole week of the log, on average."""
    return cohorts.active_members(_inputs(spark, path).actions)


def sample_validation_members(spark: SparkSession, path: str) -> DataFrame:
    """A seeded uniform sample of members acting from the validation cut-off, as many as targets."""
    i = _inputs(spark, path)
    population = cohorts.actions_from(i.actions, settings.VALIDATION_CUTOFF)
    return cohorts.sample_members(population, cohorts.distinct_count(i.targets))


def popular_training_events(spark: SparkSession, path: str) -> DataFrame:
    """Events reaching the 90th percentile of action weight from active members."""
    actions = _inputs(spark, path).actions
    return cohorts.popular_events(actions, cohorts.active_members(actions))


def validation_window_events(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue events starting in the validation window."""
    return cohorts.validation_events(_inputs(spark, path).events)


def upcoming_events(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue events starting on or after the test cut-off."""
    return cohorts.upcoming_events(_inputs(spark, path).events)


def candidate_grid(spark: SparkSession, path: str) -> DataFrame:
    """Every distinct target member paired with every upcoming event."""
    return _target_grid(_inputs(spark, path))


def event_weight_p90(spark: SparkSession, path: str) -> DataFrame:
    """Exact, linearly interpolated 90th percentile of per-event action weight."""
    weights = cohorts.event_weights(_inputs(spark, path).actions)
    return weights.agg(
        F.count(F.lit(1)).alias("events"), F.percentile("weight", settings.POPULAR_PERCENTILE).alias("p90")
    )


# ---------------------------------------------------------------- ratings and labels

def strongest_action(spark: SparkSession, path: str) -> DataFrame:
    """Each member and event pair's strongest action type and number of rows."""
    return ratings.strongest_action(_inputs(spark, path).actions)


def _validation_labels(i: Inputs) -> DataFrame:
    later = cohorts.actions_from(i.actions, settings.VALIDATION_CUTOFF)
    return ratings.attach_labels(i.targets, cohorts.validation_events(i.events), later)


def attach_validation_labels(spark: SparkSession, path: str) -> DataFrame:
    """Target × validation-window events labelled with the strongest action from the cut-off on."""
    return _validation_labels(_inputs(spark, path))


def _training_cohorts(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Active members and popular events, written once because several steps read them."""
    users = materialize(cohorts.active_members(actions).select("user_id"), "cohorts", "users")
    items = materialize(cohorts.popular_events(actions, users).select("event_id"), "cohorts", "items")
    return users, items


def _observed(actions: DataFrame) -> DataFrame:
    users, items = _training_cohorts(actions)
    return ratings.observed_ratings(actions, users, items)


def observed_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Strongest observed action of active members on popular events (sparse ratings)."""
    return _observed(_inputs(spark, path).actions)


def rating_global_mean(spark: SparkSession, path: str) -> DataFrame:
    """Number of observed ratings and their mean."""
    return ratings.rating_mean(_observed(_inputs(spark, path).actions))


def pivot_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Observed ratings as one row per active member and one column per popular event, 0 if unobserved."""
    return ratings.pivot_ratings(_observed(_inputs(spark, path).actions))


def unpivot_age_limits(spark: SparkSession, path: str) -> DataFrame:
    """The four raw age-limit columns as one row per event and limit."""
    events = _inputs(spark, path).events
    return ratings.unpivot_columns(
        events, ["event_id"], list(cleaning.AGE_LIMITS), "limit_name", "value"
    )


# ---------------------------------------------------------------- factorization

def _fit(actions: DataFrame, **kw) -> tuple[factorization.FactorModel, DataFrame, DataFrame, DataFrame]:
    users, items = _training_cohorts(actions)
    observed = ratings.observed_ratings(actions, users, items)
    model = factorization.fit_factors(observed, users, items, **kw)
    return model, users, items, observed


def factorize_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Fitted rank-2 biased factors of every active member and popular event."""
    model, *_ = _fit(_inputs(spark, path).actions)
    return model.users.select(F.lit("user").alias("side"), "id", "bias", "factors").unionByName(
        model.items.select(F.lit("event").alias("side"), "id", "bias", "factors")
    )


def impute_labels(spark: SparkSession, path: str) -> DataFrame:
    """Factorization-filled labels of every active member × popular event pair."""
    model, users, items, _ = _fit(_inputs(spark, path).actions)
    return factorization.complete_matrix(users, items, model, "label").select("user_id", "event_id", "label")


def training_curve(spark: SparkSession, path: str) -> DataFrame:
    """Root of the summed squared error on the observed ratings after each pass of the fit."""
    observed = _observed(_inputs(spark, path).actions)
    curve = factorization.training_curve(observed)
    return spark.createDataFrame(curve, "iteration int, root_sse double")


# ---------------------------------------------------------------- ranking metrics on the validation window

def _popularity_lists(i: Inputs, k: int = settings.TOP_K) -> tuple[DataFrame, DataFrame]:
    """What the first k ranks of the validation pairs follow from, overall and for each member, without all the pairs.

    A pair's score is its event's weight in the history before the cut-off, so
    every member's list begins with the same k events: the first table has these
    for each member, with label and score. The second has the labels that the
    ideal order may begin with: those of all pairs with actions, and up to k
    zeros for each member's other pairs.
    """
    users = i.targets.select("user_id").distinct()
    window = materialize(cohorts.validation_events(i.events).select("event_id").distinct(), "cohorts", "window")
    later = cohorts.actions_from(i.actions, settings.VALIDATION_CUTOFF)
    acted = materialize(ratings.acted_labels(users, window, later), "acted-labels")
    history = cohorts.history_before(i.actions, settings.VALIDATION_CUTOFF)
    weights = join_dimension(history, window, "event_id", "left_semi").groupBy("event_id").agg(weight_sum("action_type").alias("score"))
    scores = window.join(weights, "event_id", "left").select("event_id", F.coalesce("score", F.lit(0)).cast("bigint").alias("score"))
    first = ranking.first_k(scores, [F.col("score").desc(), "event_id"], k).select("event_id", "score")
    ranked = cohorts.pair_rows(users, first).join(acted, ["user_id", "event_id"], "left").select(
        "user_id", "event_id", F.coalesce("label", F.lit(0)).alias("label"), "score"
    )
    others = F.lit(window.count()) - F.coalesce("count", F.lit(0))
    zeros = users.join(acted.groupBy("user_id").count(), "user_id", "left").select(
        "user_id", F.explode(F.array_repeat(F.lit(0), F.least(others, F.lit(k)).cast("int"))).alias("label")
    )
    return ranked, acted.select("user_id", "label").unionByName(zeros)


def popularity_order() -> list:
    """Score descending, then user_id and event_id ascending."""
    return [F.col("score").desc(), F.col("user_id").asc(), F.col("event_id").asc()]


def dcg_at_20(spark: SparkSession, path: str) -> DataFrame:
    """Linear and exponential DCG@20 of the validation pairs ranked by past event popularity."""
    ranked, _ = _popularity_lists(_inputs(spark, path))
    return ranking.dcg(ranked, "label", popularity_order(), settings.TOP_K)


def ndcg_linear(spark: SparkSession, path: str) -> DataFrame:
    """NDCG@20 with linear gain and discount max(1, log2 rank) of the popularity ranking."""
    ranked, labels = _popularity_lists(_inputs(spark, path))
    return ranking.ndcg(ranked, "label", popularity_order(), settings.TOP_K, ranking.LINEAR, labels=labels)


def ndcg_exponential(spark: SparkSession, path: str) -> DataFrame:
    """NDCG@20 with gain 2^label − 1 and discount log2(rank + 1) of the popularity ranking."""
    ranked, labels = _popularity_lists(_inputs(spark, path))
    return ranking.ndcg(ranked, "label", popularity_order(), settings.TOP_K, ranking.EXPONENTIAL, labels=labels)


def ndcg_per_member(spark: SparkSession, path: str) -> DataFrame:
    """Exponential NDCG@20 of each target member's validation events ranked by popularity.

    Null for members without a label above 0, and for all if no event starts in the window.
    """
    inputs = _inputs(spark, path)
    ranked, labels = _popularity_lists(inputs)
    order = [F.col("score").desc(), F.col("event_id").asc()]
    found = ranking.ndcg(ranked, "label", order, settings.TOP_K, ranking.EXPONENTIAL, by=["user_id"], labels=labels)
    return inputs.targets.select("user_id").distinct().join(found, "user_id", "left")


def ranking_comparison(spark: SparkSession, path: str) -> DataFrame:
    """Ranks 1..20: ideal label, and the label and score the popularity ranking put there."""
    ranked, labels = _popularity_lists(_inputs(spark, path))
    return ranking.compare_rankings(ranked, "label", "score", popularity_order(), settings.TOP_K, labels)


def quantize_relevance(spark: SparkSession, path: str) -> DataFrame:
    """Each event's mean action strength and its 0..3 relevance grade."""
    means = (
        _inputs(spark, path).actions.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.avg("action_type").cast("double").alias("mean_action"))
    )
    return means.select("event_id", "mean_action", grade("mean_action").alias("grade"))


def top_events_per_member(spark: SparkSession, path: str) -> DataFrame:
    """Each member's 20 events with the most action weight in their own history."""
    weights = (
        _inputs(spark, path).actions.where(F.col("event_id").isNotNull())
        .groupBy("user_id", "event_id")
        .agg(weight_sum("action_type").alias("weight"))
    )
    top = ranking.top_k(weights, ["user_id"], [F.col("weight").desc(), F.col("event_id").asc()], settings.TOP_K)
    return top.select("user_id", "event_id", "weight", F.col("rank").cast("int"))


def popularity_top20(spark: SparkSession, path: str) -> DataFrame:
    """Model-free top 20 upcoming events per target: own past weight first, then overall weight."""
    from recolytics.plans.popularity import popularity_top_k

    i = _inputs(spark, path)
    return popularity_top_k(i.actions, cohorts.upcoming_events(i.events), i.targets, settings.TOP_K)


# ---------------------------------------------------------------- profiling

def _profile_sets(i: Inputs) -> list[tuple[str, DataFrame, str, int, str | None]]:
    """(name, rows, column, bins, weight); an age counts once per action, from one row per member."""
    per_member = i.actions.groupBy("user_id").agg(F.count(F.lit(1)).alias("actions"))
    ages = per_member.join(_clean_members(i).select("user_id", "age"), "user_id")
    return [
        ("member_age", i.members, "age", 30, None),
        ("action_age", ages, "age", 30, "actions"),
        ("action_user_id", i.actions, "user_id", 1000, None),
        ("action_event_id", i.actions, "event_id", 1000, None),
    ]


def profile_histograms(spark: SparkSession, path: str) -> DataFrame:
    """Equal-width histograms of member age, age per action, and actions by user id and by event id."""
    parts = [profiling.histogram(df, c, bins, name, times) for name, df, c, bins, times in _profile_sets(_inputs(spark, path))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Smallest and largest value of each profiled column."""
    return profiling.value_ranges([(n, df, c) for n, df, c, *_ in _profile_sets(_inputs(spark, path))])


# ---------------------------------------------------------------- approximate summaries

def approx_event_weight_p90(spark: SparkSession, path: str) -> DataFrame:
    """Approximate 90th percentile of per-event action weight, with the exact event count."""
    weights = cohorts.event_weights(_inputs(spark, path).actions)
    return weights.agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx(F.col("weight").cast("double"), 0.9, approx.QUANTILE_ACCURACY).alias("p90"),
    )


def approx_distinct_members_per_event(spark: SparkSession, path: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct members per event."""
    est = approx.approx_distinct(_inputs(spark, path).actions, "event_id", "user_id")
    return est.withColumnRenamed("distinct_user_id", "distinct_members")


def approx_imputation_medians(spark: SparkSession, path: str) -> DataFrame:
    """Approximate medians of the columns the cleaning jobs impute."""
    i = _inputs(spark, path)
    return approx.approx_medians([
        ("member_profiles.age", i.members, "age"),
        ("event_catalog.female_age_upper", i.events, "female_age_upper"),
        ("event_catalog.male_age_upper", i.events, "male_age_upper"),
        ("event_catalog.female_price", i.events, "female_price"),
        ("event_catalog.male_price", i.events, "male_price"),
    ])


def approx_heavy_events(spark: SparkSession, path: str) -> DataFrame:
    """Events drawing at least 1% of all actions, with their action counts."""
    return approx.heavy_hitters(_inputs(spark, path).actions, "event_id", 0.01)


# ---------------------------------------------------------------- models on activity features

def _activity_rows(actions: DataFrame) -> DataFrame:
    """Training pairs: strongest action y and ln(1 + activity) of the member and of the event."""
    typed = actions.where(F.col("action_type").isNotNull())
    member = typed.groupBy("user_id").agg(F.log1p(F.count(F.lit(1)).cast("double")).alias("member_activity"))
    event = (
        typed.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.log1p(F.count(F.lit(1)).cast("double")).alias("event_activity"))
    )
    pairs = (
        typed.where(F.col("event_id").isNotNull())
        .groupBy("user_id", "event_id")
        .agg(F.max("action_type").cast("double").alias("y"))
    )
    return pairs.join(member, "user_id").join(event, "event_id").select(
        "user_id", "event_id", "y", "member_activity", "event_activity"
    )


ACTIVITY = ["member_activity", "event_activity"]


def ridge_fit(spark: SparkSession, path: str) -> DataFrame:
    """Ridge weights without intercept for every alpha of the tuning grid."""
    stats = regression.moments(_activity_rows(_inputs(spark, path).actions), ACTIVITY, "y")[None]
    rows = []
    for alpha in settings.ALPHA_GRID:
        _, w = regression.ridge_solution(stats, alpha)
        rows += [(float(alpha), f, float(v)) for f, v in zip(ACTIVITY, w)]
    return spark.createDataFrame(rows, "alpha double, feature string, weight double")


def _activity_search(actions: DataFrame) -> pipeline.Tuning:
    rows = materialize(_activity_rows(actions), "activity_rows")
    folds = regression.fold_by_keys(rows, ["user_id", "event_id"], settings.CV_FOLDS)
    return pipeline.choose_alpha(regression.moments(rows.withColumn("_fold", folds), ACTIVITY, "y", "_fold"))


def ridge_grid_search(spark: SparkSession, path: str) -> DataFrame:
    """Mean 3-fold cross-validated R² of each alpha over contiguous folds, and the best alpha.

    The best alpha is refitted on all rows; its weights are logged.
    """
    tuned = _activity_search(_inputs(spark, path).actions)
    log.info("alpha %s refitted on all rows: %s", tuned.best_alpha, dict(zip(ACTIVITY, tuned.weights)))
    return spark.createDataFrame(tuned.scores, "alpha double, mean_r2 double, best boolean")


def ridge_rank_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Top 20 upcoming events per target by the tuned activity ridge, refitted on all pairs.

    A member's own term is the same for all events, so everyone's best events
    are the ones with the highest event term, and only those are paired.
    """
    i = _inputs(spark, path)
    w = _activity_search(i.actions).weights
    typed = i.actions.where(F.col("action_type").isNotNull())
    member = typed.groupBy("user_id").agg(F.log1p(F.count(F.lit(1)).cast("double")).alias("member_activity"))
    event = typed.groupBy("event_id").agg(F.log1p(F.count(F.lit(1)).cast("double")).alias("event_activity"))
    upcoming = cohorts.upcoming_events(i.events).select("event_id").distinct().join(event, "event_id", "left")
    event_term = F.coalesce("event_activity", F.lit(0.0)) * F.lit(w[1])
    best = materialize(ranking.first_k(upcoming, [event_term.desc(), "event_id"], settings.TOP_K), "best_events")
    scored = (
        cohorts.pair_grid(i.targets, best)
        .join(member, "user_id", "left")
        .join(F.broadcast(best.select("event_id", "event_activity")), "event_id", "left")
        .withColumn("score", regression.linear_score(ACTIVITY, w))
    )
    top = ranking.top_k(scored, ["user_id"], [F.col("score").desc(), F.col("event_id").asc()], settings.TOP_K)
    return top.select("user_id", "event_id", "score", F.col("rank").cast("int"))


def _normalized_fit(actions: DataFrame) -> tuple[float, list[float]]:
    rows = regression.unit_rows(_activity_rows(actions), ACTIVITY)
    stats = regression.moments(rows, ACTIVITY, "y")[None]
    b, w = regression.ridge_solution(stats, 1.0, intercept=True)
    return b, list(w)


def normalized_ridge_model(spark: SparkSession, path: str) -> DataFrame:
    """Ridge (alpha 1, with intercept) on unit-length activity vectors: one row per term."""
    b, w = _normalized_fit(_inputs(spark, path).actions)
    rows = [("intercept", b)] + [(f, float(v)) for f, v in zip(ACTIVITY, w)]
    return spark.createDataFrame(rows, "term string, weight double")


def feature_weights(spark: SparkSession, path: str) -> DataFrame:
    """Features of the normalized ridge model ranked by signed and by absolute weight."""
    _, w = _normalized_fit(_inputs(spark, path).actions)
    return ranking.rank_weights(spark, ACTIVITY, w)


def ols_fit(spark: SparkSession, path: str) -> DataFrame:
    """Least squares with intercept on the activity features: one row per term."""
    stats = regression.moments(_activity_rows(_inputs(spark, path).actions), ACTIVITY, "y")[None]
    b, w = regression.ridge_solution(stats, 0.0, intercept=True)
    rows = [("intercept", b)] + [(f, float(v)) for f, v in zip(ACTIVITY, w)]
    return spark.createDataFrame(rows, "term string, weight double")


def forest_fit(spark: SparkSession, path: str) -> DataFrame:
    """Random-forest predictions (depth ≤ 10) of every training pair's strongest action."""
    rows = _activity_rows(_inputs(spark, path).actions)
    return regression.forest_predictions(rows, ACTIVITY, "y").select("user_id", "event_id", "prediction")


def _event_vectors(i: Inputs) -> DataFrame:
    typed = i.actions.where(F.col("action_type").isNotNull() & F.col("event_id").isNotNull())
    stats = typed.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("action_count"), F.sum("action_type").alias("action_sum")
    )
    return cleaning.clean_events(i.events).select("event_id", "female_price", "male_price").join(
        stats, "event_id", "left"
    ).select(
        "event_id",
        F.col("female_price").cast("double"),
        F.col("male_price").cast("double"),
        F.coalesce("action_count", F.lit(0)).cast("double").alias("action_count"),
        F.coalesce("action_sum", F.lit(0)).cast("double").alias("action_sum"),
    )


EVENT_VECTOR = ["female_price", "male_price", "action_count", "action_sum"]


def normalize_event_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Each event's (prices, action count, action sum) vector scaled to unit length."""
    return regression.unit_rows(_event_vectors(_inputs(spark, path)), EVENT_VECTOR).select("event_id", *EVENT_VECTOR)


def standardize_event_columns(spark: SparkSession, path: str) -> DataFrame:
    """Each event vector column z-scored with the population standard deviation."""
    return regression.standardize(_event_vectors(_inputs(spark, path)), EVENT_VECTOR).select("event_id", *EVENT_VECTOR)


# ---------------------------------------------------------------- the pipeline

def build_training_sets(spark: SparkSession, path: str) -> DataFrame:
    """The tuning, validation, training and target feature sets (and labels) in one frame."""
    prep = pipeline.prepare(_inputs(spark, path))
    return pipeline.datasets_long(pipeline.build_datasets(prep))


def _tuned_on_past(spark: SparkSession, path: str, alphas) -> tuple[pipeline.Tuning, pipeline.Dataset]:
    """The ridge tuned on the actions before the validation window, and the validation set."""
    from concurrent.futures import ThreadPoolExecutor

    prep = pipeline.prepare(_inputs(spark, path))
    build = pipeline.dataset_builders(prep)
    with ThreadPoolExecutor(max_workers=2) as pool:
        per_fold = pool.submit(lambda: pipeline.fold_moments(build["tuning"]()))
        validation = pool.submit(build["validation"])
        return pipeline.choose_alpha(per_fold.result(), alphas), validation.result()


def _tuned_validation(spark: SparkSession, path: str, alphas, graded: bool) -> DataFrame:
    tuned, validation = _tuned_on_past(spark, path, alphas)
    ndcg = pipeline.validation_ndcg(validation, tuned.weights, graded=graded)
    return spark.createDataFrame([(tuned.best_alpha, ndcg)], "best_alpha double, ndcg_at_20 double")


def tune_ridge_alpha(spark: SparkSession, path: str) -> DataFrame:
    """Best ridge alpha by 3-fold cross-validation, and NDCG@20 of the validation scores."""
    return _tuned_validation(spark, path, settings.ALPHA_GRID, graded=False)


def validate_with_graded_labels(spark: SparkSession, path: str) -> DataFrame:
    """As tune_ridge_alpha over alphas 3..5, with validation labels graded 0..3 before NDCG@20."""
    return _tuned_validation(spark, path, settings.GRADED_ALPHA_GRID, graded=True)


def ndcg_of_tuned_model_per_member(spark: SparkSession, path: str) -> DataFrame:
    """NDCG@20 of the tuned ridge for each validation member, to see whom it serves well or badly."""
    tuned, validation = _tuned_on_past(spark, path, settings.ALPHA_GRID)
    return pipeline.member_ndcg(validation, tuned.weights)


def refit_and_recommend(spark: SparkSession, path: str) -> DataFrame:
    """Refit the tuned ridge on the training set; top 20 graded events per target member."""
    return pipeline.tuned_recommendations(pipeline.dataset_builders(pipeline.prepare(_inputs(spark, path))))


def recommend_upcoming_events(spark: SparkSession, path: str) -> DataFrame:
    """End to end: the 20 best upcoming events per target member, graded 0..3.

    The TSV file is written to a fresh folder under the shared work area.
    """
    from recolytics.operators.common import work_path

    out = work_path(spark, "submissions")
    return pipeline.run(_inputs(spark, path), output_path=out)


def recommend_with_damped_factorization(spark: SparkSession, path: str) -> DataFrame:
    """As recommend_upcoming_events, trained on labels that stay near the range of the ratings without clipping."""
    from recolytics.operators.common import work_path

    out = work_path(spark, "submissions")
    return pipeline.run(_inputs(spark, path), output_path=out, label_bounds=settings.LABEL_BOUNDS)


def recommend_unapplied_events(spark: SparkSession, path: str) -> DataFrame:
    """As recommend_upcoming_events, without the events that a member has already applied to."""
    from recolytics.operators.common import work_path

    out = work_path(spark, "submissions")
    return pipeline.run(_inputs(spark, path), output_path=out, skip_applied=True)


# ---------------------------------------------------------------- streaming

def _log_source(path: str) -> str:
    """The log as a stream source, stored as one file or as a folder of part files.

    A stream reads a single file only through a pattern.
    """
    return f"{path.rstrip('/')}/action_log.parque[t]"


def _stream_totals(spark: SparkSession, path: str, name: str, build) -> DataFrame:
    from recolytics.operators.common import work_path
    from recolytics.streaming.totals import run_totals

    return run_totals(spark, _log_source(path), work_path(spark, "streams", name), build)


def stream_event_action_totals(spark: SparkSession, path: str) -> DataFrame:
    """Per-event action totals maintained over the log read as a stream."""
    from recolytics.streaming.totals import event_totals

    return _stream_totals(spark, path, "event_totals", event_totals)


def stream_member_action_totals(spark: SparkSession, path: str) -> DataFrame:
    """Per-member action totals maintained over the log read as a stream."""
    from recolytics.streaming.totals import member_totals

    return _stream_totals(spark, path, "member_totals", member_totals)


def stream_pair_strongest_action(spark: SparkSession, path: str) -> DataFrame:
    """Each pair's strongest action and row count maintained over the streamed log."""
    from recolytics.streaming.totals import pair_strongest

    return _stream_totals(spark, path, "pair_strongest", pair_strongest)


def stream_daily_action_counts(spark: SparkSession, path: str) -> DataFrame:
    """Actions per day of occurrence and action type over the streamed log, late rows included."""
    from recolytics.streaming.totals import daily_counts

    return _stream_totals(spark, path, "daily_counts", daily_counts)


def stream_popularity_top20(spark: SparkSession, path: str) -> DataFrame:
    """Top 20 upcoming events per target by own then overall weight, kept current over the stream."""
    from recolytics.operators.common import work_path
    from recolytics.streaming.popularity import run_popularity

    i = _inputs(spark, path)
    return run_popularity(
        spark,
        _log_source(path),
        work_path(spark, "streams", "popularity"),
        cohorts.upcoming_events(i.events),
        i.targets,
        settings.TOP_K,
    )


def stream_daily_event_totals_final(spark: SparkSession, path: str) -> DataFrame:
    """Totals per day and event of the streamed log, for days that closed a week after their end."""
    from recolytics.operators.common import work_path
    from recolytics.streaming.closed_days import run_closed_days

    return run_closed_days(spark, _log_source(path), work_path(spark, "streams", "closed_days"))


def similar_events_by_applicants(spark: SparkSession, path: str) -> DataFrame:
    """For every event the 20 events most alike by who applied to them: 'members also applied to'."""
    applied = _inputs(spark, path).actions.where("action_type = 3")
    alike = similarity.similar_items(applied.select("user_id", F.col("event_id").alias("item")))
    return alike.select(
        F.col("item").alias("event_id"), F.col("similar").alias("similar_event_id"),
        F.col("shared").alias("shared_applicants"), "similarity", "rank",
    )


def theme_demand(spark: SparkSession, path: str) -> DataFrame:
    """Events, actions, applications and members per theme, spelling variants of a theme merged."""
    i = _inputs(spark, path)
    return themes.theme_demand(i.events, i.actions)


def input_quality_report(spark: SparkSession, path: str) -> DataFrame:
    """Missing values, distinct values and broken references of every column of the four input tables."""
    i = _inputs(spark, path)
    tables = {"action_log": i.actions, "event_catalog": i.events, "member_profiles": i.members, "target_members": i.targets}
    references = {
        ("action_log", "user_id"): i.members, ("action_log", "event_id"): i.events, ("target_members", "user_id"): i.members,
    }
    parts = []
    for name, table in tables.items():
        checks = {key: scalars(profiling.unmatched_rows(table, key, target))["unmatched"]
                  for (owner, key), target in references.items() if owner == name}
        unmatched = F.coalesce(*(F.when(F.col("column_name") == key, n) for key, n in checks.items()), F.lit(None).cast("bigint"))
        parts.append(profiling.column_quality(table).select(F.lit(name).alias("table_name"), "*", unmatched.alias("unmatched")))
    return ranking.concat_results(parts)
