"""Turn raw documents into packed training sequences.

Each stage gets what the stage before kept, written as Parquet and read again.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolytics.llm import exact_dedup, language_id, ngram_join, packing
from recolytics.operators.common import materialize


def _matching(docs: DataFrame, chosen: DataFrame, *keys: str) -> DataFrame:
    """Rows of `docs` whose keys are in `chosen`; null is a key like any other."""
    chosen = chosen.select(*(F.col(k).alias(f"_{k}") for k in keys))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return docs.join(chosen, same, "left_semi")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be identified: those without a letter.

    The others stay even if no document is labelled and so none gets a language.
    """
    return _matching(docs, language_id.identify_languages(docs).where("has_letter"), "doc_id")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest id."""
    kept = exact_dedup.exact_duplicates(docs).where("kept")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)  # tells rows without an id apart
    return _matching(docs.withColumn("text_sha256", digest), kept, "doc_id", "text_sha256").drop("text_sha256")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents, keep the one with the smallest id."""
    groups = ngram_join.similar_groups(docs)
    return _matching(docs, groups.where("doc_id <=> component_id"), "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), "corpus", name)
    return STAGES[-1][1](spark, docs, sf_dir)
