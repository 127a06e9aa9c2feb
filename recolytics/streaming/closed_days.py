"""Daily totals per event that are published once, when the day can no longer change.

The watermark follows the latest time read, less the lateness allowed. When it
passes the end of a day, Spark appends that day's totals to the result, drops
their state, and ignores rows of the day that come later. The result is a
folder of parquet files with a commit log, so a restart neither repeats nor
loses a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolytics.streaming.totals import TOTALS_SCHEMA, action_stream, totals_columns

LATENESS = "7 days"
SCHEMA = f"day date, event_id bigint, {TOTALS_SCHEMA}"


def closed_day_totals(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Totals per day and event of a streamed log, each emitted once after the day has closed."""
    # Watermarks need an instant. The zone-less times are read as UTC, so every day has 24 hours.
    instant = F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("time_stamp")))
    return (
        stream.where("time_stamp IS NOT NULL AND event_id IS NOT NULL")
        .withColumn("instant", instant)
        .withWatermark("instant", lateness)
        .groupBy(F.window("instant", "1 day"), "event_id")
        .agg(*totals_columns())
        .withColumn("day", F.date_from_unix_date((F.unix_micros("window.start") / F.lit(86_400_000_000)).cast("int")))
        .select("day", "event_id", "rows", "count_type_1", "count_type_2", "count_type_3", "action_sum")
    )


def run_closed_days(
    spark: SparkSession,
    source: str,
    root: str,
    lateness: str = LATENESS,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Publish the days that the log in folder `source` has closed so far, and return all published ones.

    Progress and result are kept under `root`; calling this again with the same
    folder goes on where it stopped.
    """
    query = (
        closed_day_totals(action_stream(spark, source, files_per_trigger), lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/days")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(SCHEMA).parquet(f"{root}/days")
