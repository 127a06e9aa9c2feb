"""Near-duplicate vectors through small-world graphs, one for each shard of a label's vectors.

Every vector queries every shard of its label. A sample of the queries is
answered by brute force as well, and the beams are widened until the graph
finds what that finds. Cosines are verified in double precision.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolytics.llm.components import connected_components
from recolytics.llm.storage import written
from recolytics.llm.vector_graph import VectorGraph

MIN_COSINE = 0.98
# Vectors in one graph, and vectors that query a graph in one task.
SHARD_ROWS = 20_000
QUERY_ROWS = 5_000
FIRST_BEAM = 24
# Queries of each task that are also answered by brute force, and the share of a query's links to other
# vectors that must be found, on average over these queries.
AUDITED = 64
AUDIT_RECALL = 0.98
# Single precision may lose a link this close to the threshold; it is verified in double precision.
MARGIN = 1e-5


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors, each scaled by a power of two so that its norm neither overflows nor vanishes."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    rows = np.asarray(flat, np.float64).reshape(len(column), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _build(shard: pa.Table) -> pa.Table:
    graph = VectorGraph(_unit(_matrix(shard["vector"])))
    content = pickle.dumps((graph, _matrix(shard["vector"]), shard["id"].to_numpy(), shard["copies"].to_numpy()))
    return pa.table({"family": shard["family"][:1], "shard": shard["shard"][:1], "graph": pa.array([content], pa.large_binary()).cast(pa.binary())})


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every node to the smallest id it reaches over the pairs (a, b); at most one for each node."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y, low = place[: len(a)], place[len(a) :], np.arange(len(nodes))
    while True:
        new = low.copy()
        np.minimum.at(new, x, low[y])
        np.minimum.at(new, y, low[x])
        new = new[new]
        if (new == low).all():
            return nodes[low != np.arange(len(nodes))], nodes[low[low != np.arange(len(nodes))]]
        low = new


def _recall(graph: VectorGraph, asked: np.ndarray, near: np.ndarray, least: float, width: int) -> float:
    """Mean share of each query's links, marked in `near`, that beams of `width` find."""
    found = np.zeros_like(near)
    found[graph.within(asked, least, width)] = True
    return float(np.mean((found & near).sum(axis=1) / near.sum(axis=1)))


def _query(least: float):
    """Count every query's links in one shard, and return a forest that connects what they connect."""

    def run(queries: pa.Table, shards: pa.Table) -> pa.Table:
        graph, vectors, ids, copies = pickle.loads(shards["graph"][0].as_py())
        asked, own = _matrix(queries["vector"]), queries["id"].to_numpy()
        unit, width = _unit(asked), FIRST_BEAM
        audit = np.random.default_rng(3).permutation(len(own))[:AUDITED]
        near = (unit[audit] @ graph.vectors.T >= least + MARGIN) & (own[audit][:, None] != ids)
        audit, near = audit[near.any(axis=1)], near[near.any(axis=1)]
        while len(audit) and width < len(ids) and _recall(graph, unit[audit], near, least - MARGIN, width) < AUDIT_RECALL:
            width *= 2
        q, v = graph.within(unit, least - MARGIN, width)
        cosine = np.einsum("nd,nd->n", asked[q], vectors[v]) / (
            np.linalg.norm(asked, axis=1)[q] * np.linalg.norm(vectors, axis=1)[v]
        )
        linked = (cosine >= least) & (own[q] != ids[v])
        q, v = q[linked], v[linked]
        links = np.bincount(q, copies[v], len(own)).astype(np.int64)
        a, b = _forest(own[q], ids[v])
        return pa.table({
            "a": np.concatenate([own, a]),
            "b": np.concatenate([own, b]),
            "links": np.concatenate([links, np.zeros(len(a), np.int64)]),
        })

    return run


def near_duplicate_vectors(embeddings: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """Links and component of every vector among those of its label with a cosine of at least `least`.

    Reads vec_id, embedding and label only; vec_id must be a whole number.
    Equal vectors are compared once. Vectors without a label, and null, zero or
    not finite ones, are linked with nothing, as are vectors of different
    lengths. Returns vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reached) and kept (it is the smallest).
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.struct("label", F.size("embedding").alias("length")).alias("family"),
        F.when(F.col("label").isNotNull() & finite & F.exists(vector, lambda x: x != 0), vector).alias("vector"),
    )
    grouped = rows.where("vector IS NOT NULL AND vec_id IS NOT NULL").groupBy("family", "vector")
    distinct = written(grouped.agg(F.min("vec_id").alias("id"), F.count("vec_id").alias("copies")), "distinct-vectors")

    families = distinct.groupBy("family").agg(F.count("id").alias("n")).select(
        "family", F.ceil(F.col("n") / SHARD_ROWS).cast("int").alias("shards"), F.ceil(F.col("n") / QUERY_ROWS).cast("int").alias("blocks")
    )
    dealt = distinct.join(families, "family")
    family = distinct.schema["family"].dataType.simpleString()
    shards = dealt.withColumn("shard", F.pmod(F.xxhash64("id"), "shards").cast("int"))
    graphs = written(
        shards.select("family", "shard", "id", "copies", "vector")
        .groupBy("family", "shard")
        .applyInArrow(_build, f"family {family}, shard int, graph binary"),
        "vector-graphs",
    )
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    queries = dealt.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), "blocks").cast("int")).withColumn("shard", spread("shards"))
    asked = graphs.join(families, "family").select("family", "shard", spread("blocks").alias("block"), "graph")
    keys = ("family", "shard", "block")
    found = written(
        queries.select(*keys, "id", "vector")
        .groupBy(*keys)
        .cogroup(asked.groupBy(*keys))
        .applyInArrow(_query(least), "a bigint, b bigint, links bigint"),
        "vector-links",
    )
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "id")
    known = distinct.join(links, "id").join(groups, "id", "left").select(
        "family", "vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, ["family", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of the embeddings table."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
