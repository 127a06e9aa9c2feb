"""Exact Jaccard join of documents on their word n-grams, with prefix filters under two token orders.

If two sets are similar, then under any order of all tokens that both follow,
their first tokens overlap. The first order is by hash, which needs no
statistics, so it can thin out all documents; the second is by rarity among
those left, which keeps tokens of widespread passages out of the prefixes. Only
documents that share a prefix token under both orders are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recolytics.llm.components import connected_components
from recolytics.llm.storage import written

# Percent of a set, beyond what two similar sets may differ in, that the hash-order prefix also covers.
# Similar documents share that many prefix tokens, so one that shares fewer with all others has no similar one.
EXTRA_PERCENT = 15
# Rarest tokens of a document that travel with each of its prefix tokens, to count most pairs only once.
HEAD_TOKENS = 16


@dataclass(frozen=True)
class Similarity:
    """Shingle width in words and the least Jaccard similarity of a link, in percent."""

    words: int = 5
    percent: int = 80

    def differing(self, size: Column) -> Column:
        """Most tokens of a set of this size that a similar set may lack."""
        return F.floor(size * (100 - self.percent) / 100)

    def linked(self, common: Column, size_a: Column, size_b: Column) -> Column:
        return 100 * common >= self.percent * (size_a + size_b - common)


_rng = np.random.default_rng(20)
_BYTE_CODES = _rng.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles, A-Z lower-cased.

    Words are runs without ASCII white space. A text with fewer words than
    `width` has its whole word sequence as its only shingle, one without words none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.concatenate([[0], lengths.cumsum()[:-1]])
    raw = np.frombuffer(b"".join(words), np.uint8)
    place = (np.arange(len(raw)) - np.repeat(starts, lengths)).astype(np.uint64)
    hashes = _mix(np.add.reduceat(_mix(_BYTE_CODES[raw] + place * _STEP), starts))
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = _mix(total * np.uint64(3) + hashes[i : i + len(total)] + _STEP)
    return np.unique(total.view(np.int64))


def _prefixes(rule: Similarity):
    """Set size, signature and hash-order prefix; only the first of a batch's equal sets keeps its prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, signatures, prefixes, seen = [], [], [], set()
            for text in batch["text"].to_pylist():
                tokens = shingle_set(text, rule.words)
                n = len(tokens)
                signature = (n, int(_mix(tokens.view(np.uint64)).sum().view(np.int64)))
                long = n * (100 - rule.percent) // 100 + n * EXTRA_PERCENT // 100 + 1
                prefixes.append(None if signature in seen or not n else tokens[:long])
                seen.add(signature)
                sizes.append(n)
                signatures.append(signature[1])
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "size": pa.array(sizes, pa.int64()),
                "signature": pa.array(signatures, pa.int64()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            })

    return run


def _sets(rule: Similarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                tokens = [shingle_set(text, rule.words) for text in part["text"].to_pylist()]
                yield pa.record_batch({"doc_id": part["doc_id"], "tokens": pa.array(tokens, pa.list_(pa.int64()))})

    return run


def _sharing_documents(heads: DataFrame, rule: Similarity) -> DataFrame:
    """Documents that share enough hash-order prefix tokens with other documents to have a similar one."""
    tokens = heads.where("prefix IS NOT NULL").select("doc_id", "size", F.explode("prefix").alias("token"))
    repeated = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("token")
    # two prefixes share what the smaller set's covers beyond the possible differences
    least = F.floor(F.col("size") * (rule.percent * EXTRA_PERCENT) / 10_000) + 1
    return (
        tokens.join(repeated, "token")
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("shared"), F.first("size").alias("size"))
        .where(F.col("shared") >= least)
        .select("doc_id")
    )


def _rare_prefixes(sets: DataFrame, rule: Similarity) -> DataFrame:
    """(token, spread, doc_id, size, low, high, own) for the rarest shared tokens of every set.

    Tokens that no other set has are certain differences. They use up prefix
    places, and they bound the sizes (low to high) that a similar set can have.
    """
    size = F.size("tokens").cast("bigint")
    tokens = sets.select("doc_id", size.alias("size"), F.explode("tokens").alias("token"))
    repeated = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("spread")).where("spread > 1")
    shared = tokens.join(repeated, "token")
    by_doc = Window.partitionBy("doc_id")
    own = F.col("size") - F.count(F.lit(1)).over(by_doc)
    t = rule.percent
    return (
        shared.withColumn("own", own)
        .withColumn("nth", F.row_number().over(by_doc.orderBy("spread", "token")))
        .where(F.col("nth") <= rule.differing(F.col("size")) + 1 - F.col("own"))
        .withColumn("low", F.ceil(F.col("size") * t / 100))
        .withColumn("high", F.floor((F.col("size") - F.col("own")) * (100 + t) / t - F.col("size")))
        .where("low <= high")
        .select("token", "spread", "doc_id", "size", "low", "high", "own")
    )


def _similar(pairs: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs (a, b) whose sets are similar, by comparing the whole sets."""
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("tokens").alias(f"{x}_tokens")) for x in "ab")
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return pairs.join(b, "b").join(a, "a").where(rule.linked(common, F.size("a_tokens"), F.size("b_tokens"))).select("a", "b")


def similar_groups(docs: DataFrame, rule: Similarity | None = None) -> DataFrame:
    """Set size and group of every document: the smallest id it reaches over similar documents.

    Reads doc_id and text only. Null and empty texts have no shingles and are
    linked with nothing; rows that repeat an id count as copies of it. Returns
    doc_id, n_shingles and component_id, one row for each row of `docs`.

    Every token names hubs, the documents with the fewest tokens of their own;
    the others are first compared with their hubs, which joins most groups with
    few comparisons. Then only documents that share a token but are not yet in
    one group are compared with each other, so no possible link is left out.
    """
    rule = rule or Similarity()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    heads = written(
        rows.mapInArrow(_prefixes(rule), f"doc_id {id_type}, size bigint, signature bigint, prefix array<bigint>"),
        "ngram-heads",
    )
    equal = heads.where("size > 0").groupBy("size", "signature").agg(F.min("doc_id").alias("first"))
    copies = heads.join(equal, ["size", "signature"]).select("doc_id", "first")

    chosen = _sharing_documents(heads, rule).join(copies, "doc_id").select(F.col("first").alias("doc_id")).distinct()
    chosen = written(chosen, "ngram-chosen")
    texts = rows.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = written(texts.mapInArrow(_sets(rule), f"doc_id {id_type}, tokens array<bigint>"), "ngram-sets")
    rare = written(_rare_prefixes(sets, rule), "ngram-prefixes")

    # similar sets lie in the same or in neighbouring bands of sizes, so each band of a token has its hub
    banded = rare.withColumn("band", F.floor(F.log("size") / F.lit(math.log(100 / rule.percent))))
    hubs = banded.groupBy("token", "band").agg(F.min(F.struct("own", "doc_id", "size", "low", "high")).alias("hub"))
    sizes_fit = F.expr("size BETWEEN hub.low AND hub.high AND hub.size BETWEEN low AND high")
    stars = banded.withColumn("band", F.explode(F.array("band", F.col("band") + 1))).join(hubs, ["token", "band"])
    stars = stars.where(sizes_fit & (F.col("doc_id") != F.col("hub.doc_id")))
    stars = written(stars.select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct(), "ngram-stars")
    links = written(_similar(stars, sets, rule), "ngram-links")

    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    grouped = rare.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    # a token whose documents are all in one group has no pairs left to compare
    spans = grouped.groupBy("token").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    grouped = written(grouped.join(spans.where("least != most").select("token"), "token"), "ngram-open")
    by_rarity = F.sort_array(F.collect_list(F.struct("spread", "token")))["token"]
    heads_of = grouped.groupBy("doc_id").agg(F.slice(by_rarity, 1, HEAD_TOKENS).alias("head"))
    placed = written(grouped.join(heads_of, "doc_id"), "ngram-placed")
    first_hubs = hubs.groupBy("token").agg(F.min("hub").alias("hub")).select("token", F.col("hub.doc_id").alias("doc_id"))
    hub_group = placed.join(first_hubs, ["token", "doc_id"]).select("token", F.col("component").alias("main"))
    # of documents that share a token, those outside the hub's group meet all that are not in their own
    outside = placed.join(hub_group, "token").where("component != main").alias("x")
    others = placed.join(hub_group, "token").alias("y")
    apart = F.expr(
        "x.token = y.token AND x.component != y.component AND (y.component = y.main OR x.doc_id < y.doc_id)"
        " AND x.size BETWEEN y.low AND y.high AND y.size BETWEEN x.low AND x.high"
    )
    ids = (F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    # a pair counts at its rarest common token; if that is not in both heads, `distinct` removes the repeats
    common = F.array_intersect("x.head", "y.head")
    once = (F.size(common) == 0) | (F.get(common, F.lit(0)) == F.col("x.token"))
    rest = outside.join(others, apart & once).select(*ids).distinct()
    tested = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = _similar(rest.join(tested, ["a", "b"], "left_anti"), sets, rule)

    same = copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    final = connected_components(links.union(more).union(same))
    return heads.join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the documents table by four-word shingles at 85 percent."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), Similarity(words=4, percent=85))
