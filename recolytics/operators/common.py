"""Plumbing shared by the operators: shared work folders, bounded broadcasts and row positions."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolytics import settings


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Lineage cuts, factor tables between passes and stream progress live there,
    so every executor can read them back after a failure.
    """
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None  # sessions without a local SparkContext (Spark Connect) expose only the setting
    root = root or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return "/".join([checkpoint_root(spark), "recolytics", *parts, uuid.uuid4().hex])


FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_freeing = {"writers": 0, "before": "false"}
_freeing_lock = threading.Lock()


@contextmanager
def _shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that begin in here drop their shuffle files when they end.

    Several threads may write at a time; the setting from before comes back with the last of them.
    """
    with _freeing_lock:
        if not _freeing["writers"]:
            _freeing["before"] = spark.conf.get(FREE_SHUFFLE_FILES, "false")
        _freeing["writers"] += 1
        spark.conf.set(FREE_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        with _freeing_lock:
            _freeing["writers"] -= 1
            if not _freeing["writers"]:
                spark.conf.set(FREE_SHUFFLE_FILES, _freeing["before"])


def materialize(df: DataFrame, *parts: str) -> DataFrame:
    """Write `df` once to a fresh folder under the shared work area and read it back.

    Cuts the lineage (a lost executor recomputes from these files, not from
    the raw log) and lets later steps reuse the rows without recomputing them.
    The shuffle files that made the rows are dropped at once; otherwise those of
    every step stay on the executors' disks until the whole job ends.
    """
    spark = df.sparkSession
    path = work_path(spark, *(parts or ("table",)))
    with _shuffle_files_freed(spark):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_bounded(df: DataFrame, max_rows: int = settings.MAX_BROADCAST_ROWS) -> bool:
    """True when `df` has at most `max_rows` rows.

    A plain distributed count (one partial count per task), not a limit: a
    limit would funnel up to max_rows rows from every task into one.
    """
    return df.count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = settings.MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the row count; otherwise leave the choice to Spark."""
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def hot_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Values of `key` that may hold at least `share` of the rows: at most 2 / share of them.

    One pass of Spark's frequent-items summary with support share / 2; it never
    misses a value above the support, and what it returns is bounded.
    """
    items = df.where(F.col(key).isNotNull()).freqItems([key], support=share / 2.0)
    return items.select(F.explode(f"{key}_freqItems").alias(key))


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    max_rows: int = settings.MAX_BROADCAST_ROWS,
    hot_share: float = 0.01,
) -> DataFrame:
    """Join a large fact table to a dimension on `key`, safe against a key holding much of the fact.

    A dimension with at most `max_rows` rows is broadcast whole. A larger one is
    joined in two parts: fact rows of the few hot keys (found by a
    frequent-items pass) meet a broadcast of just those keys' dimension rows,
    and the remaining rows take an ordinary shuffle join, where no key is hot.
    Null keys take the ordinary path and match nothing.
    """
    if is_bounded(dim, max_rows):
        return fact.join(F.broadcast(dim), key, how)
    hot = F.broadcast(hot_keys(fact, key, hot_share))
    hot_dim = F.broadcast(dim.join(hot, key, "left_semi"))
    hot_part = fact.join(hot, key, "left_semi").join(hot_dim, key, how)
    rest = fact.join(hot, key, "left_anti").join(dim, key, how)
    return hot_part.unionByName(rest)


def scalars(aggregate: DataFrame) -> Column:
    """The single row of a global aggregate as a struct-valued scalar subquery.

    Spark runs the aggregate once, before the query that uses it, and inlines
    the values; every field read from the struct shares that one run. No join
    is needed to put a statistic next to the rows it fills.
    """
    return aggregate.select(F.struct(*aggregate.columns).alias("_s")).scalar()


def with_position(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows 1..n in the given order without sending them all to one task.

    The rows are range-partitioned and sorted on the order keys, and each row
    gets its partition number and its index within the partition; these are
    written out with the rows, so they stay fixed. A running sum over the per-partition counts
    (one small row per partition, broadcast) then turns local indices into
    global positions. Range partitioning splits a heavy key range across many
    partitions, so a hot day or user does not end up in one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    local = materialize(
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_index",
            F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33),
        ),
        "positions",
    )
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset")
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_index") + F.lit(1)).cast("bigint"))
        .drop("_part", "_index", "_offset")
    )
