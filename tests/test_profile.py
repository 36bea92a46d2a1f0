"""Column profiles against counts of the stored rows."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marketlake.operators.profile import profile_columns
from marketlake.plans import jobs, landing


def test_profile_of_stored_tables(spark, odd):
    found = landing.profile_stored_warehouse(spark, odd).collect()
    assert len({r.table_name for r in found}) == 14
    by_column = {(r.table_name, r.column_name): r for r in found}
    assert by_column["silver_order_items", "price"].data_type == "decimal(10,2)"
    states = by_column["silver_customers", "customer_state"]
    assert 1 < states.distinct_values < 100 and states.rows > states.nulls > 0


def test_profile_counts(spark):
    table = spark.range(5000).select(
        F.col("id").alias("a b"), (F.col("id") % 99).cast("string").alias("few"), F.when(F.col("id") < 10, "").alias("rare"), F.lit(None).cast("int").alias("none")
    )
    whole, few, rare, none = profile_columns(table)
    assert whole[:5] == (1, "a b", "bigint", 5000, 0) and abs(whole[5] - 5000) <= 250
    assert few[3:] == (5000, 0, 99) and rare[3:] == (5000, 4990, 1) and none[2:] == ("int", 5000, 5000, 0)
    assert profile_columns(table.limit(0))[0][3:] == (0, 0, 0)


def test_missing_table_fails(spark, tmp_path):
    with pytest.raises(AnalysisException):
        jobs.profile_warehouse(spark, str(tmp_path))
