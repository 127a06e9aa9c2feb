"""Exact deduplication through an extendible-hash index kept on shared files.

A directory maps the leading bits of a text's hash to a bucket. A bucket that
holds too many bytes is split by its next bit, and the directory doubles when
the bucket was as deep as the directory. Every bucket is one key range, owned
by one task, which chains texts of equal hash, compares their bytes and writes
the bucket's file.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolytics.operators.common import materialize

# Bytes of text that a bucket holds before it is split.
BUCKET_BYTES = 32 << 20


class Directory:
    """Leading hash bits -> bucket number."""

    def __init__(self) -> None:
        self.depth = 0
        self.slots = np.zeros(1, np.int32)
        self.buckets = [(0, 0)]  # prefix and how many bits of it count

    def split(self, bucket: int) -> None:
        """Give the half of the bucket whose next bit is 1 to a new bucket, doubling the directory if needed."""
        prefix, bits = self.buckets[bucket]
        if bits == self.depth:
            self.slots = np.repeat(self.slots, 2)
            self.depth += 1
        span = 1 << (self.depth - bits - 1)
        start = (2 * prefix + 1) * span
        self.slots[start : start + span] = len(self.buckets)
        self.buckets[bucket] = (2 * prefix, bits + 1)
        self.buckets.append((2 * prefix + 1, bits + 1))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Bucket of each signed 64-bit hash."""
        if not self.depth:
            return np.zeros(len(hashes), np.int32)
        return self.slots[hashes.view(np.uint64) >> np.uint64(64 - self.depth)]


def build_directory(keys: DataFrame, bucket_bytes: int) -> Directory:
    """Split buckets until none is overfull, from the bytes below each hash prefix.

    Only sums per prefix reach this process, about two for each bucket. The
    prefixes are one bit longer than evenly filled buckets need: what is still
    overfull there holds a few texts with very many copies, which no split separates.
    """
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    deepest = max(1, math.ceil(math.log2(max(1, total / bucket_bytes))) + 1)
    load = np.zeros(1 << deepest, np.int64)
    for prefix, size in keys.groupBy(F.shiftrightunsigned("hash", 64 - deepest)).agg(F.sum("size")).collect():
        load[prefix] = size
    below = np.concatenate([[0], load.cumsum()])
    directory, unchecked = Directory(), [0]
    while unchecked:
        bucket = unchecked.pop()
        prefix, bits = directory.buckets[bucket]
        span = 1 << (deepest - bits)
        if bits < deepest and below[(prefix + 1) * span] - below[prefix * span] > bucket_bytes:
            directory.split(bucket)
            unchecked += [bucket, len(directory.buckets) - 1]
    return directory


def _entries(directory: Directory):
    """One entry for the equal texts of a batch, with their ids, addressed to a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            merged = pa.Table.from_batches([batch]).group_by("text").aggregate([("doc_id", "list"), ("hash", "min")])
            hashes = merged["hash_min"].combine_chunks()
            yield from pa.table({
                "bucket": pa.array(directory.find(hashes.to_numpy(zero_copy_only=False)), pa.int32()),
                "hash": hashes,
                "text": merged["text"],
                "ids": merged["doc_id_list"],
            }).to_batches()

    return run


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place in its chain and digest of every entry; entries arrive sorted by hash."""
    current, chain = None, {}
    for batch in batches:
        places, digests = [], []
        for h, text in zip(batch["hash"].to_pylist(), batch["text"].to_pylist(), strict=True):
            if h != current:
                current, chain = h, {}
            if text not in chain:  # texts of equal hash are told apart by their bytes
                chain[text] = (len(chain), hashlib.sha256(text.encode()).hexdigest())
            place, digest = chain[text]
            places.append(place)
            digests.append(digest)
        yield pa.record_batch({
            "hash": batch["hash"],
            "place": pa.array(places, pa.int32()),
            "text_sha256": pa.array(digests, pa.string()),
            "ids": batch["ids"],
        })


def build_index(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The written index: hash, place in the hash's chain, digest and ids; entries of one text repeat."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("hash"))
    keys = materialize(rows.select("hash", (F.octet_length("text") + F.lit(1)).cast("bigint").alias("size")), "text-hashes")
    directory = build_directory(keys, bucket_bytes)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    entries = rows.mapInArrow(_entries(directory), f"bucket int, hash bigint, text string, ids array<{id_type}>")
    owned = entries.repartitionById(len(directory.buckets), "bucket").sortWithinPartitions("hash")
    return materialize(
        owned.mapInArrow(_chain, f"hash bigint, place int, text_sha256 string, ids array<{id_type}>"), "text-index"
    )


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """For every row of `docs`, which row with the same text stays: the one with the largest doc_id.

    Reads doc_id and text only. Null text counts as empty. Rows that repeat an
    id with the same text share its verdict; ids that are null lose to any
    other. Returns doc_id, keep_id, group_size, kept and text_sha256; an empty
    table gives no rows.
    """
    index = build_index(docs, bucket_bytes)
    groups = index.groupBy("hash", "place").agg(
        F.max(F.array_max("ids")).alias("keep_id"), F.sum(F.size("ids")).cast("bigint").alias("group_size")
    )
    return (
        index.join(groups, ["hash", "place"])
        .select(F.explode("ids").alias("doc_id"), "keep_id", "group_size", "text_sha256")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates of the documents table."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
