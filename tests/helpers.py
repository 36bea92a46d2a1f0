"""Build small DataFrames with the declared source schemas from partial rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def frame(spark: SparkSession, schema: T.StructType, rows: list[dict]) -> DataFrame:
    """Rows given as dicts; absent columns are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
