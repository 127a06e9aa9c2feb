"""Tables that a job writes between its steps."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from recolytics.operators.common import materialize


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_a_written_table_leaves_no_shuffle_files(spark):
    earlier = shuffle_files(spark)
    table = materialize(spark.range(1000).groupBy((F.col("id") % 10).alias("digit")).count())
    until = time.time() + 10
    while shuffle_files(spark) - earlier and time.time() < until:
        time.sleep(0.1)  # they are removed in the background
    assert not shuffle_files(spark) - earlier
    assert {tuple(r) for r in table.collect()} == {(d, 100) for d in range(10)}
