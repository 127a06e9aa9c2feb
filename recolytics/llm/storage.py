"""Written tables between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from recolytics.operators.common import materialize

FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, *parts: str) -> DataFrame:
    """Write `df` to the shared folder, read it back and let go of the shuffle files that made it.

    Without this, the shuffle files of every step stay on the executors' disks
    until the whole job ends.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLE_FILES, "false")
    conf.set(FREE_SHUFFLE_FILES, "true")
    try:
        return materialize(df, *parts)
    finally:
        conf.set(FREE_SHUFFLE_FILES, before)
