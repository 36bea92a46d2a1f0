"""Storage plans that write a model and return what a reader sees afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_root
from ..sinks.tables import read_by_key, write_by_key, write_columns
from ..sources.files import read_source
from .inputs import Inputs

# Columns kept by the column-subset write of payments, in output order.
PAYMENT_SUBSET = ["payment_value", "order_id", "payment_type"]


def sink_column_subset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments written with only the listed columns, in the listed order; read back."""
    target = new_run_root(spark, "subset") + "/payments_subset"
    write_columns(read_source(spark, source_dir, "order_payments"), PAYMENT_SUBSET, target)
    return spark.read.parquet(target)


def sink_parquet_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension stored under its asset key and read back from that path."""
    root = new_run_root(spark, "by-key")
    key = ["warehouse", "gold", "dim_product"]
    write_by_key(Inputs(spark, source_dir).dim_product, root, key)
    return read_by_key(spark, root, key)
