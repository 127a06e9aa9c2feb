"""Weighted shards by rendezvous hashing of a stable record key.

Every (key, shard) pair has a fixed pseudo-random score and a record goes to
the shard with the best one. Adding a shard only adds a contender: a record
either stays where it is or moves to the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolytics.operators.common import materialize

SHARDS = 16


def _bid(key: Column, shard: int, weight: float) -> Column:
    """The shard's bid for a key, as (waiting time, shard): exponential with the weight as rate."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard"))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) that wins the key; a shard's share follows its weight.

    Null keys all go to one shard. The bids of equal shards never change, so
    appending a weight moves records only into the appended shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    bids = [_bid(key, s, w) for s, w in enumerate(weights)]
    return (F.least(*bids) if len(bids) > 1 else bids[0])["shard"]


def with_slots(placed: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    Rows are numbered within (task, shard) and shifted by what earlier tasks
    put into the same shard, so no task ever holds a whole shard. The rows are
    written first: a recomputed task would otherwise number them differently.
    """
    local = materialize(
        placed.withColumns({"_task": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()}), "shards"
    )
    before = Window.partitionBy(shard).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        local.groupBy(shard, "_task")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(shard, "_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    within = F.row_number().over(Window.partitionBy(shard, "_task").orderBy("_seq")) - F.lit(1)
    return (
        local.withColumn("_within", within)
        .join(offsets, [shard, "_task"])
        .withColumn(slot, (F.col("_before") + F.col("_within")).cast("bigint"))
        .drop("_task", "_seq", "_within", "_before")
    )


def assign_shards(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """Shard and slot of every document, and the shard it would have with one more shard.

    Reads doc_id and text only; other columns are ignored. Returns doc_id,
    size (UTF-8 bytes plus 1; null text has none), text_crc32, law, shard,
    slot and grown_shard. Repeated rows get the same shard and slots of their
    own; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, 1.0]).alias("grown_shard"),
    )
    return with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float] = (1.0,) * SHARDS, key: str = "doc_id") -> None:
    """Write the records as one folder per shard (shard=0, shard=1, ...)."""
    docs.withColumn("shard", rendezvous_shard(F.col(key), weights)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of the documents table."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
