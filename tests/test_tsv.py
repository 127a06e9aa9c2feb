"""Tab-separated input with null tokens, and the recommendation file."""

from __future__ import annotations

import glob
import os
import tempfile

from recolytics.sources.tables import SCHEMAS
from pyspark.sql import types as T


def test_declared_schemas_match_the_tables(spark, sf0001):
    for name, schema in SCHEMAS.items():
        stored = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).schema
        assert [(f.name, f.dataType) for f in stored] == [(f.name, f.dataType) for f in schema]
