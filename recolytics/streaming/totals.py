"""Running totals over the action log read as a stream.

Each job is a Structured Streaming aggregation in update mode: Spark keeps
the per-key state in its state store under the query's checkpoint folder,
and every micro-batch emits the keys whose totals changed. A foreachBatch
sink folds those changes into a versioned snapshot table: version N is
version N−1 with the changed keys replaced, written to its own folder and
then marked complete. Replaying batch N after a crash rewrites version N
from the same inputs, so a restart neither loses nor double-counts rows.
No watermark is set: a row counts however late it arrives, and state is one
row per key, which is the size of the result itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from recolytics.functions.columns import type_count
from recolytics.sources.tables import ACTION_LOG


def action_stream(
    spark: SparkSession,
    source: str,
    files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """The action log as a stream of the parquet files arriving in folder `source`.

    `file_glob` restricts the stream to matching file names when the folder
    also holds other tables.
    """
    reader = spark.readStream.schema(ACTION_LOG)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


class VersionedTable:
    """A keyed table published as immutable versions, one per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def _version_dir(self, v: int) -> str:
        return f"{self.path}/data/v={v:08d}"

    def latest_version(self) -> int | None:
        try:
            row = self.spark.read.schema("version bigint").parquet(f"{self.path}/versions").agg(F.max("version")).first()
        except AnalysisException:
            return None
        return None if row is None else row[0]

    def read(self, version: int | None = None) -> DataFrame:
        v = self.latest_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._version_dir(v))

    def publish(self, table: DataFrame, version: int) -> None:
        table.write.mode("overwrite").parquet(self._version_dir(version))
        self.spark.createDataFrame([(version,)], "version bigint").write.mode("overwrite").parquet(
            f"{self.path}/versions/v={version:08d}"
        )

    def apply_changes(self, changes: DataFrame, version: int) -> DataFrame:
        """Version `version` = version − 1 with the changed keys replaced; returns it."""
        previous = self.read(version - 1) if version > 0 else self.spark.createDataFrame([], self.schema)
        cols = [f.split()[0] for f in self.schema.split(",")]
        merged = previous.join(changes.select(*self.keys), self.keys, "left_anti").unionByName(changes.select(*cols))
        self.publish(merged, version)
        return self.read(version)


def run_to_end(
    aggregated: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    after_batch: Callable[[DataFrame, int], None] | None = None,
    every: str | None = None,
    timeout: float | None = None,
) -> None:
    """Run an update-mode aggregation and fold each micro-batch into the snapshot table.

    By default the query processes everything available and stops. With
    `every` (such as "1 minute") it keeps running on that interval, for
    `timeout` seconds or until stopped. `after_batch(snapshot, batch_id)` may
    publish derived tables from the new version of the totals.
    """

    def fold(changes: DataFrame, batch_id: int) -> None:
        snapshot = table.apply_changes(changes, batch_id)
        if after_batch is not None:
            after_batch(snapshot, batch_id)

    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(fold)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    query = writer.start()
    if every and timeout is not None:
        query.awaitTermination(timeout)
        query.stop()
    else:
        query.awaitTermination()


def totals_columns() -> list[Column]:
    """Rows, rows of each action type and summed action type."""
    return [
        F.count(F.lit(1)).alias("rows"),
        *[type_count("action_type", t).alias(f"count_type_{t}") for t in (1, 2, 3)],
        F.coalesce(F.sum("action_type"), F.lit(0)).cast("bigint").alias("action_sum"),
    ]


TOTALS_SCHEMA = "rows bigint, count_type_1 bigint, count_type_2 bigint, count_type_3 bigint, action_sum bigint"


def event_totals(stream: DataFrame) -> tuple[DataFrame, list[str], str]:
    """Per event: rows, rows of each action type and summed action type."""
    agg = stream.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(*totals_columns())
    return agg, ["event_id"], "event_id bigint, " + TOTALS_SCHEMA


def member_totals(stream: DataFrame) -> tuple[DataFrame, list[str], str]:
    """Per member: rows, rows of each action type and summed action type."""
    agg = stream.groupBy("user_id").agg(*totals_columns())
    return agg, ["user_id"], "user_id bigint, " + TOTALS_SCHEMA


def pair_strongest(stream: DataFrame) -> tuple[DataFrame, list[str], str]:
    """Per (member, event): the strongest action type and the number of rows."""
    agg = (
        stream.where(F.col("event_id").isNotNull())
        .groupBy("user_id", "event_id")
        .agg(F.max("action_type").alias("strongest"), F.count(F.lit(1)).alias("actions"))
    )
    return agg, ["user_id", "event_id"], "user_id bigint, event_id bigint, strongest int, actions bigint"


def daily_counts(stream: DataFrame) -> tuple[DataFrame, list[str], str]:
    """Actions per calendar day of their own time stamp and action type, late rows included."""
    agg = (
        stream.where(F.col("time_stamp").isNotNull() & F.col("action_type").isNotNull())
        .groupBy(F.to_date("time_stamp").alias("day"), "action_type")
        .agg(F.count(F.lit(1)).alias("actions"))
    )
    return agg, ["day", "action_type"], "day date, action_type int, actions bigint"


def run_totals(
    spark: SparkSession,
    source: str,
    root: str,
    build: Callable[[DataFrame], tuple[DataFrame, list[str], str]],
    files_per_trigger: int | None = None,
    file_glob: str | None = None,
    every: str | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Run one of the total jobs from `source` with state and output under `root`; return the totals.

    Calling it again with the same `root` continues from the saved progress.
    """
    aggregated, keys, schema = build(action_stream(spark, source, files_per_trigger, file_glob))
    table = VersionedTable(spark, f"{root}/table", keys, schema)
    run_to_end(aggregated, table, f"{root}/checkpoint", every=every, timeout=timeout)
    return table.read()
