"""Splits of the log in time, and the member and event cohorts each dataset is built on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recolytics import settings
from recolytics.functions.columns import at_time, floor_weeks, weight_sum
from recolytics.operators.common import broadcast_if_bounded, join_dimension, materialize, scalars, with_position

LOG_ORDER = ("time_stamp", "user_id", "event_id", "action_type", "num_of_people", "total_price")


def split_by_time(actions: DataFrame, cutoff: str = settings.VALIDATION_CUTOFF) -> DataFrame:
    """Label each timed action 'history' (before `cutoff`) or 'labels' (from it on).

    Rows without a time stamp belong to neither side and are left out. A plain
    filter on the time column, so it is pushed into the scan.
    """
    return actions.where(F.col("time_stamp").isNotNull()).withColumn(
        "split",
        F.when(F.col("time_stamp") < at_time(cutoff), F.lit("history")).otherwise(F.lit("labels")),
    )


def history_before(actions: DataFrame, cutoff: str | None) -> DataFrame:
    """Actions strictly before `cutoff`; the whole log when `cutoff` is None."""
    if cutoff is None:
        return actions
    return actions.where(F.col("time_stamp") < at_time(cutoff))


def actions_from(actions: DataFrame, cutoff: str) -> DataFrame:
    """Actions at or after `cutoff`."""
    return actions.where(F.col("time_stamp") >= at_time(cutoff))


def split_by_ratio(
    actions: DataFrame,
    ratio: float = settings.HISTORY_RATIO,
    overlap: bool = False,
    order: tuple[str, ...] = LOG_ORDER,
) -> DataFrame:
    """Number timed actions in time order and mark the first ⌊ratio·n⌋ 'history', the rest 'labels'.

    Ties are broken by every other column, so fully identical rows are the only
    interchangeable ones. With `overlap=True` the label part starts at position
    n − h instead of h + 1, so the two slices overlap; rows in both parts
    then appear twice.
    """
    timed = actions.where(F.col("time_stamp").isNotNull())
    numbered = with_position(timed, [F.col(c).asc_nulls_first() for c in order])
    n = scalars(numbered.agg(F.count(F.lit(1)).alias("n")))["n"]
    bounded = numbered.withColumn("_n", n).withColumn("_h", F.floor(F.col("_n") * F.lit(ratio)))
    history = F.col("position") <= F.col("_h")
    if not overlap:
        out = bounded.withColumn("split", F.when(history, F.lit("history")).otherwise(F.lit("labels")))
    else:
        labels = F.col("position") >= F.col("_n") - F.col("_h")
        out = bounded.withColumn(
            "split",
            F.explode(
                F.filter(
                    F.array(
                        F.when(history, F.lit("history")),
                        F.when(labels, F.lit("labels")),
                    ),
                    lambda x: x.isNotNull(),
                )
            ),
        )
    return out.select("position", *[c for c in actions.columns if c in order], "split")


def log_span(actions: DataFrame) -> DataFrame:
    """First and last action time and the whole weeks between them, as one row."""
    bounds = actions.where(F.col("time_stamp").isNotNull()).agg(
        F.min("time_stamp").alias("first_action"), F.max("time_stamp").alias("last_action")
    )
    return bounds.select(
        "first_action", "last_action", floor_weeks("first_action", "last_action").alias("span_weeks")
    )


def active_members(actions: DataFrame) -> DataFrame:
    """Members with at least as many actions as the log spans whole weeks.

    Counts rows with a known action type; the week span comes from the same log.
    One aggregate per member (partially aggregated before the shuffle) and the
    span as a scalar subquery.
    """
    span = scalars(log_span(actions).select("span_weeks"))["span_weeks"]
    counts = actions.groupBy("user_id").agg(F.count("action_type").alias("action_count"))
    return (
        counts.withColumn("span_weeks", span.cast("bigint"))
        .where(F.col("action_count") >= F.col("span_weeks"))
        .select("user_id", "action_count", "span_weeks")
    )


def sample_members(
    actions: DataFrame,
    size: DataFrame,
    seed: int = settings.SEED,
) -> DataFrame:
    """Draw min(n, population) distinct members of `actions` uniformly without replacement.

    `size` is a one-row frame with column `n`. Members are ordered by a seeded
    64-bit hash of their id (ties by id), which is a uniformly random permutation
    for a given seed, and the first n are kept. Positions are computed in
    parallel, so n may be as large as the population.
    """
    population = actions.select("user_id").distinct()
    keyed = population.withColumn("_key", F.xxhash64(F.lit(seed), F.col("user_id")))
    numbered = with_position(keyed, ["_key", "user_id"], name="_pos")
    return numbered.where(F.col("_pos") <= scalars(size.select("n"))["n"]).select("user_id")


def distinct_count(df: DataFrame, key: str = "user_id") -> DataFrame:
    """One row with column n: the number of distinct non-null `key` values."""
    return df.agg(F.count_distinct(key).alias("n"))


def event_weights(actions: DataFrame) -> DataFrame:
    """Summed action type per event over rows with a known event."""
    return (
        actions.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(weight_sum("action_type").alias("weight"))
    )


def popular_events(
    actions: DataFrame,
    cohort: DataFrame,
    percentile: float = settings.POPULAR_PERCENTILE,
) -> DataFrame:
    """Events whose summed action weight from the cohort reaches the given percentile.

    The percentile interpolates linearly, as NumPy does. It is exact, so its
    memory grows with the number of distinct weights, which stays small since
    weights are per-event sums.
    """
    weights = event_weights(actions.join(cohort.select("user_id"), "user_id", "left_semi"))
    threshold = scalars(weights.agg(F.percentile("weight", percentile).alias("threshold")))["threshold"]
    return (
        weights.withColumn("threshold", threshold)
        .where(F.col("weight") >= F.col("threshold"))
        .select("event_id", "weight", "threshold")
    )


def events_in_window(events: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """Events starting in [start, end); with no end, every event from `start` on."""
    cond = F.col("event_start_at") >= at_time(start)
    if end is not None:
        cond = cond & (F.col("event_start_at") < at_time(end))
    return events.where(cond)


def validation_events(events: DataFrame, start: str = settings.VALIDATION_CUTOFF,
                      end: str = settings.TEST_CUTOFF) -> DataFrame:
    return events_in_window(events, start, end).select("event_id", "event_start_at")


def upcoming_events(events: DataFrame, start: str = settings.TEST_CUTOFF) -> DataFrame:
    return events_in_window(events, start).select("event_id", "event_start_at")


def cohort_actions(actions: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """The log rows of the given members on the given events; very active members and busy events are split."""
    by_member = join_dimension(actions, users.select("user_id").distinct(), "user_id", "left_semi")
    return join_dimension(by_member, items.select("event_id").distinct(), "event_id", "left_semi")


def pair_rows(members: DataFrame, events: DataFrame) -> DataFrame:
    """Every row of `members` next to every row of `events`; user_id and event_id must be unique.

    The members are dealt in turn to a fixed number of partitions, since a few
    hundred of them, too small for Spark to keep apart, already make millions of
    pairs. Dealing them by user_id would not do: members that were just hashed
    by it, as distinct ones are, count as dealt, and Spark then merges their
    small partitions into one, which would make the whole grid in one task.
    The event side is written out once, counted from its files, and broadcast
    when it is small enough, so the pairs of a member are made in one place and
    the grid is never shuffled. Above the bound Spark pairs the two sides
    partition by partition instead.
    """
    n = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    written = materialize(events, "grid_items")
    rows = min(settings.MAX_BROADCAST_ROWS, settings.MAX_BROADCAST_CELLS // len(written.columns))
    return members.repartition(n).crossJoin(broadcast_if_bounded(written, rows))


def pair_grid(users: DataFrame, items: DataFrame) -> DataFrame:
    """Every pairing of the distinct users with the distinct items."""
    return pair_rows(users.select("user_id").distinct(), items.select("event_id").distinct())


def pair_rows_with(members: DataFrame, events: DataFrame, known: DataFrame) -> DataFrame:
    """As `pair_rows`, with the columns of `known` for the pairs that have a row there, else null.

    `known` has one row at most for each user_id and event_id. Its rows travel
    with their member as a map, so that the grid need not be shuffled to meet them.
    """
    values = [c for c in known.columns if c not in ("user_id", "event_id")]
    entry = F.struct(F.col("event_id").cast("bigint"), F.struct(*values))
    of_member = known.groupBy("user_id").agg(F.map_from_entries(F.collect_list(entry)).alias("_known"))
    grid = pair_rows(members.join(of_member, "user_id", "left"), events)
    found = F.try_element_at("_known", F.col("event_id").cast("bigint"))
    return grid.select(*[c for c in grid.columns if c != "_known"], *[found[c].alias(c) for c in values])
