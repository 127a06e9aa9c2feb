"""Member, event and pair features, and their assembly into one numeric matrix.

Action statistics are aggregated once per grain (member, event, pair) with
partial aggregation before the shuffle, so a member or event holding a large
share of the log only adds a few partial rows per task. One-hot encodings use
vocabularies fitted on the whole catalogue.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recolytics import settings
from recolytics.functions.columns import elapsed_micros, floor_days, number_text, type_count, weekday_name, weight_sum
from recolytics.operators.best_events import best_events, linear_value
from recolytics.operators.cohorts import cohort_actions, pair_rows_with
from recolytics.operators.common import broadcast_if_bounded, join_dimension, materialize
from recolytics.operators.ranking import top_k
from recolytics.operators.regression import linear_score

ACTION_TYPES = (1, 2, 3)
COUNT_COLUMNS = tuple(f"count_type_{t}" for t in ACTION_TYPES)
ACTION_COLUMNS = COUNT_COLUMNS + ("action_sum",)


def action_stats(actions: DataFrame, keys: Sequence[str], per_type: bool = True) -> DataFrame:
    """Per key: rows of each action type and the summed action type.

    With `per_type=False` every count column holds the key's number of rows
    with a known action type, whatever the type.
    """
    keyed = actions.where(F.col(keys[-1]).isNotNull()) if "event_id" in keys else actions
    if per_type:
        counts = [type_count("action_type", t).alias(f"count_type_{t}") for t in ACTION_TYPES]
    else:
        counts = [F.count("action_type").alias(f"count_type_{t}") for t in ACTION_TYPES]
    return keyed.groupBy(*keys).agg(*counts, weight_sum("action_type").alias("action_sum"))


def _fill_actions(df: DataFrame) -> DataFrame:
    return df.fillna(0, subset=list(ACTION_COLUMNS))


def member_features(clean_member_table: DataFrame, history: DataFrame, per_type: bool = True) -> DataFrame:
    """Age, encoded gender, action counts by type and action weight of every member."""
    return _fill_actions(
        clean_member_table.select("user_id", "age", "gender").join(
            action_stats(history, ["user_id"], per_type), "user_id", "left"
        )
    )


def event_numeric_features(clean_event_table: DataFrame, history: DataFrame, per_type: bool = True) -> DataFrame:
    """Imputed prices, action counts by type and action weight of every catalogue event."""
    return _fill_actions(
        clean_event_table.select("event_id", "female_price", "male_price").join(
            action_stats(history, ["event_id"], per_type), "event_id", "left"
        )
    )


# Families of the event one-hot encoding and the cleaned value each encodes.
EVENT_FAMILIES = (
    ("fl", "female_age_lower"),
    ("fu", "female_age_upper"),
    ("ml", "male_age_lower"),
    ("mu", "male_age_upper"),
    ("on", "weekday"),
    ("interest", "interest"),
    ("at", "prefecture"),
)


def event_categories(clean_event_table: DataFrame, families: Sequence[str] | None = None) -> DataFrame:
    """Long form (event_id, family, value) of every categorical event attribute."""
    chosen = [f for f in EVENT_FAMILIES if families is None or f[0] in families]
    values = {
        "female_age_lower": number_text("female_age_lower"),
        "female_age_upper": number_text("female_age_upper"),
        "male_age_lower": number_text("male_age_lower"),
        "male_age_upper": number_text("male_age_upper"),
        "weekday": weekday_name("event_start_at"),
        "interest": F.col("interest"),
        "prefecture": F.col("prefecture"),
    }
    pairs = F.array(*[F.struct(F.lit(fam).alias("family"), values[src].alias("value")) for fam, src in chosen])
    return clean_event_table.select("event_id", F.inline(pairs))


def vocabulary(categories: DataFrame) -> DataFrame:
    """Distinct non-null (family, category) values, compared exactly."""
    return (
        categories.where(F.col("value").isNotNull())
        .select("family", F.col("value").alias("category"))
        .distinct()
    )


def event_onehot(clean_event_table: DataFrame, families: Sequence[str] | None = None) -> DataFrame:
    """One-hot encoding in long form: one row per event and (family, category) of the vocabularies.

    Each event row meets its family's vocabulary through an equi-join on the
    family; the vocabulary is broadcast once its size is checked.
    """
    cats = event_categories(clean_event_table, families)
    vocab = broadcast_if_bounded(vocabulary(cats))
    return cats.join(vocab, "family").select(
        "event_id",
        "family",
        "category",
        F.when(F.col("value") == F.col("category"), F.lit(1)).otherwise(F.lit(0)).alias("flag"),
    )


def member_residence_onehot(clean_member_table: DataFrame, prefix: str = "from ") -> DataFrame:
    """One-hot residence in long form: one row per member and residence of the vocabulary."""
    members = clean_member_table.select("user_id", "residence")
    vocab = broadcast_if_bounded(members.select(F.col("residence").alias("_value")).distinct())
    return members.crossJoin(vocab).select(
        "user_id",
        F.concat(F.lit(prefix), F.col("_value")).alias("feature"),
        F.when(F.col("residence") == F.col("_value"), F.lit(1)).otherwise(F.lit(0)).alias("flag"),
    )


def home_prefecture(history: DataFrame, clean_event_table: DataFrame) -> DataFrame:
    """Per member: the commonest non-null prefecture of the catalogue events acted on.

    Counted per (member, prefecture) first, then the best pair per member by
    count, smallest prefecture on ties. Both steps aggregate partially, so a
    very active member does not load one task.
    """
    prefs = clean_event_table.select("event_id", "prefecture").where(F.col("prefecture").isNotNull())
    per_pref = join_dimension(history.select("user_id", "event_id"), prefs, "event_id", "inner").groupBy("user_id", "prefecture").agg(
        F.count(F.lit(1)).alias("_n")
    )
    best = per_pref.groupBy("user_id").agg(F.min(F.struct((-F.col("_n")).alias("neg"), "prefecture")).alias("_b"))
    return best.select("user_id", F.col("_b.prefecture").alias("home_prefecture"))


def home_affinity(clean_member_table: DataFrame, history: DataFrame, clean_event_table: DataFrame) -> DataFrame:
    """Each member's home prefecture and whether it equals their residence (0 without history)."""
    return (
        clean_member_table.select("user_id", "residence")
        .join(home_prefecture(history, clean_event_table), "user_id", "left")
        .select(
            "user_id",
            "home_prefecture",
            F.when(F.col("home_prefecture") == F.col("residence"), F.lit(1)).otherwise(F.lit(0)).alias("affinity"),
        )
    )


def pair_features(
    users: DataFrame,
    items: DataFrame,
    clean_member_table: DataFrame,
    clean_event_table: DataFrame,
    history: DataFrame,
    per_type: bool = True,
) -> DataFrame:
    """For users × items: tenure in days at the event start, same prefecture, and the pair's actions.

    Only log rows of these members and events are aggregated: both semi joins
    run before the pair aggregate.
    """
    stats = action_stats(cohort_actions(history, users, items), ["user_id", "event_id"], per_type)
    events = clean_event_table.join(items, "event_id", "left_semi").select("event_id", "event_start_at", "prefecture")
    members = users.select("user_id").distinct().join(
        clean_member_table.select("user_id", "created_on", "residence"), "user_id", "left"
    )
    return _fill_actions(
        pair_rows_with(members, items.select("event_id").distinct().join(events, "event_id", "left"), stats)
        .select(
            "user_id",
            "event_id",
            floor_days("created_on", "event_start_at").alias("tenure_days"),
            F.when(F.col("residence") == F.col("prefecture"), F.lit(1)).otherwise(F.lit(0)).alias("same_location"),
            *ACTION_COLUMNS,
        )
    )


def safe_name(family: str, category: str, taken: set[str]) -> str:
    """A column name for a one-hot category: word characters only, unique ignoring case.

    Spark resolves column names without regard to case, so Wine and wine need
    different names.
    """
    base = f"{family}_{re.sub(r'[^0-9A-Za-z_぀-ヿ㐀-鿿]', '_', category)}"
    name, i = base, 1
    while name.lower() in taken:
        i += 1
        name = f"{base}__{i}"
    taken.add(name.lower())
    return name


def event_onehot_columns(vocab_rows: Sequence[tuple[str, str]], families: Sequence[str]) -> list[tuple[str, str, str]]:
    """(family, category, column name) for each vocabulary entry, in a stable order."""
    taken: set[str] = set()
    out = []
    for fam in families:
        for f, cat in sorted(r for r in vocab_rows if r[0] == fam):
            out.append((f, cat, safe_name(f, cat, taken)))
    return out


MATRIX_FAMILIES = ("fl", "fu", "ml", "mu", "on", "interest")


def fit_event_vocabulary(clean_event_table: DataFrame, families: Sequence[str] = MATRIX_FAMILIES) -> list[tuple[str, str, str]]:
    """Fit the one-hot vocabulary on the whole catalogue; the result is small and lives on the driver.

    Its size is the number of distinct category values, which is what sets the
    width of the feature matrix.
    """
    rows = vocabulary(event_categories(clean_event_table, families)).collect()
    return event_onehot_columns([(r["family"], r["category"]) for r in rows], families)


def wide_event_onehot(clean_event_table: DataFrame, columns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One 0/1 column per vocabulary entry, one row per event."""
    values = {
        "fl": number_text("female_age_lower"),
        "fu": number_text("female_age_upper"),
        "ml": number_text("male_age_lower"),
        "mu": number_text("male_age_upper"),
        "on": weekday_name("event_start_at"),
        "interest": F.col("interest"),
        "at": F.col("prefecture"),
    }
    flags: list[Column] = [
        F.when(values[fam] == F.lit(cat), F.lit(1)).otherwise(F.lit(0)).alias(name) for fam, cat, name in columns
    ]
    return clean_event_table.select("event_id", *flags)


def prefixed(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    return df.select(*keys, *[F.col(c).alias(prefix + c) for c in df.columns if c not in keys])


@dataclass(frozen=True)
class GridSides:
    """What a feature matrix over users × items is put together from: one table per grain.

    `members` and `events` have a row for each user and item of the grid that is
    known, `pairs` one for each pair with actions.
    """

    members: DataFrame
    events: DataFrame
    pairs: DataFrame

    def written(self) -> GridSides:
        """The same tables, written once for all steps that read them."""
        return GridSides(*(materialize(getattr(self, n), "grid", n) for n in ("members", "events", "pairs")))

    @property
    def member_columns(self) -> list[str]:
        return [c for c in self.members.columns if c.startswith("m_")]

    @property
    def event_columns(self) -> list[str]:
        return [c for c in self.events.columns if c not in ("event_id", "event_start_at", "_venue")]


PAIR_COLUMNS = ("p_tenure_days", "p_same_location", *(f"p_{c}" for c in ACTION_COLUMNS), "p_home_affinity")


def grid_sides(
    users: DataFrame,
    items: DataFrame,
    clean_member_table: DataFrame,
    clean_event_table: DataFrame,
    history: DataFrame,
    vocab_columns: Sequence[tuple[str, str, str]],
    per_type: bool = True,
) -> GridSides:
    """Member features (with what pair features need of the member), event features, and sparse pair statistics."""
    cohort = clean_member_table.join(users, "user_id", "left_semi")
    members = (
        prefixed(member_features(cohort, history, per_type), ["user_id"], "m_")
        .join(clean_member_table.select("user_id", "created_on", "residence"), "user_id")
        .join(
            home_affinity(cohort, history, clean_event_table).select("user_id", F.col("affinity").alias("p_home_affinity")),
            "user_id",
        )
    )
    events = (
        prefixed(event_numeric_features(clean_event_table.join(items, "event_id", "left_semi"), history, per_type),
                 ["event_id"], "e_")
        .join(wide_event_onehot(clean_event_table, vocab_columns), "event_id")
        .join(clean_event_table.select("event_id", "event_start_at", F.col("prefecture").alias("_venue")), "event_id")
    )
    relevant = cohort_actions(history, users, items)
    pairs = prefixed(action_stats(relevant, ["user_id", "event_id"], per_type), ["user_id", "event_id"], "p_")
    return GridSides(members, events, pairs)


def join_sides(grid: DataFrame, sides: GridSides, carry: Sequence[str] = ()) -> DataFrame:
    """One wide numeric row for each (user_id, event_id) of `grid`; missing values become 0.

    Member features come first, then event, then pair features, then the columns
    of the grid named in `carry`, unchanged. For the pairs of a whole grid,
    `pair_sides` gives the same rows without moving them.
    """
    joined = (
        grid.select("user_id", "event_id", *carry)
        .join(sides.members, "user_id", "left")
        .join(sides.events, "event_id", "left")
        .join(sides.pairs, ["user_id", "event_id"], "left")
    )
    return _numeric_rows(joined, sides, carry)


def pair_sides(users: DataFrame, items: DataFrame, sides: GridSides, carry: Sequence[Column] = ()) -> DataFrame:
    """The rows of `join_sides` for every row of `users` paired with every row of `items`.

    Members and events get their features before they are paired. `carry` may
    use all columns of `users` and `items`, whose keys must be unique.
    """
    joined = pair_rows_with(
        users.join(sides.members, "user_id", "left"), items.join(sides.events, "event_id", "left"), sides.pairs
    )
    return _numeric_rows(joined, sides, carry)


def _summed_sides(users: DataFrame, items: DataFrame, sides: GridSides, weights: Mapping[str, float]) -> tuple[DataFrame, DataFrame]:
    """Members and events with the weighted sums of their own features, `_member_part` and `_event_part`, in their place."""
    def part(columns: Sequence[str]) -> Column:
        return linear_score(columns, [weights[c] for c in columns])

    of_member = [*sides.member_columns, "p_home_affinity"]
    members = users.join(sides.members, "user_id", "left").withColumn("_member_part", part(of_member)).drop(*of_member)
    events = items.join(sides.events, "event_id", "left").withColumn("_event_part", part(sides.event_columns)).drop(*sides.event_columns)
    return members, events


def _pair_score(weights: Mapping[str, float], intercept: float) -> Column:
    """The score of a row with both sums and the features of the pair."""
    own = [c for c in PAIR_COLUMNS if c != "p_home_affinity"]
    return F.col("_member_part") + F.col("_event_part") + linear_score(own, [weights[c] for c in own]) + F.lit(float(intercept))


def score_sides(
    users: DataFrame, items: DataFrame, sides: GridSides, weights: Mapping[str, float], intercept: float = 0.0,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """user_id, event_id, `score` and `carry` of every pair: the weighted sum of the columns that `pair_sides` gives it.

    Members and events are summed up before they are paired, so a pair only adds
    its own few columns to two numbers instead of being built in full width.
    """
    joined = pair_rows_with(*_summed_sides(users, items, sides, weights), sides.pairs).withColumns(_both_sided())
    return joined.select("user_id", "event_id", _pair_score(weights, intercept).alias("score"), *carry)


def best_sides(
    users: DataFrame, items: DataFrame, sides: GridSides, weights: Mapping[str, float], intercept: float = 0.0,
    k: int = settings.TOP_K, allowed: Column | None = None,
) -> DataFrame:
    """The k rows of `score_sides` with the highest score of each member, ties to the smaller event_id.

    Pairs with actions are scored one by one and, with `allowed`, only kept where
    it holds. All others differ in few numbers and never become rows.
    """
    members, events = _summed_sides(users, items, sides, weights)
    acted = sides.pairs.join(members, "user_id").join(events, "event_id").withColumns(_both_sided())
    scored = (acted if allowed is None else acted.where(allowed)).select("user_id", "event_id", _pair_score(weights, intercept).alias("score"))

    def side(key: str, time: str, place: str, part: str) -> list[Column]:
        since = elapsed_micros(F.lit("2017-01-01 00:00:00").cast("timestamp_ntz"), time)
        return [F.col(key).cast("bigint").alias(key), since.alias("micros"), F.col(place).alias("place"), F.col(part).alias("part")]

    without = sides.pairs.groupBy("user_id").agg(F.collect_list(F.col("event_id").cast("bigint")).alias("without"))
    others = best_events(
        members.join(without, "user_id", "left").select(*side("user_id", "created_on", "residence", "_member_part"), "without"),
        events.select(*side("event_id", "event_start_at", "_venue", "_event_part")),
        linear_value(weights["p_tenure_days"], weights["p_same_location"], float(intercept)), k,
    ).select("user_id", "event_id", F.col("value").alias("score"))
    return top_k(others.union(scored), ["user_id"], [F.col("score").desc(), "event_id"], k).drop("rank")


def _both_sided() -> dict[str, Column]:
    """The features that come from a member and an event together."""
    return {
        "p_tenure_days": floor_days("created_on", "event_start_at"),
        "p_same_location": F.when(F.col("residence") == F.col("_venue"), F.lit(1)).otherwise(F.lit(0)),
    }


def _numeric_rows(joined: DataFrame, sides: GridSides, carry: Sequence[str | Column]) -> DataFrame:
    """The feature columns of joined rows, with tenure and same-prefecture computed from both sides."""
    computed = _both_sided()
    feature_cols = [*sides.member_columns, *sides.event_columns, *PAIR_COLUMNS]
    values = [F.coalesce(computed.get(c, F.col(c)).cast("double"), F.lit(0.0)).alias(c) for c in feature_cols]
    return joined.select("user_id", "event_id", *values, *carry)


def assemble_feature_matrix(
    users: DataFrame,
    items: DataFrame,
    clean_member_table: DataFrame,
    clean_event_table: DataFrame,
    history: DataFrame,
    vocab_columns: Sequence[tuple[str, str, str]],
    per_type: bool = True,
) -> DataFrame:
    """Member, event and pair features of every pairing of users and items as one wide numeric matrix.

    Every dataset built with the same vocabulary has the same columns.
    """
    sides = grid_sides(users, items, clean_member_table, clean_event_table, history, vocab_columns, per_type)
    return pair_sides(users.select("user_id").distinct(), items.select("event_id").distinct(), sides)


def feature_columns(matrix: DataFrame) -> list[str]:
    """The numeric feature columns of an assembled matrix, in their fixed order."""
    return [c for c in matrix.columns if c not in ("user_id", "event_id", "label")]
