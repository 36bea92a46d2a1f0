"""Column profiles of stored tables: rows, missing and distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Relative error of the distinct-count sketches, and below which estimate values are counted exactly.
SKETCH_ERROR = 0.01
COUNT_EXACTLY = 200

PROFILE_COLUMNS = "position int, column_name string, data_type string, rows bigint, nulls bigint, distinct_values bigint"


def profile_columns(table: DataFrame) -> list[tuple]:
    """One tuple of PROFILE_COLUMNS per column, in stored order.

    One pass sketches all columns. Those with few distinct values are then counted exactly in
    a second pass, which keeps a few hundred values per column at most.
    """
    names = [f"c{k}" for k in range(len(table.columns))]
    plain = table.toDF(*names)
    found = plain.agg(
        F.count("*").alias("rows"), *[F.count(c).alias(f"{c} known") for c in names],
        *[F.approx_count_distinct(c, SKETCH_ERROR).alias(f"{c} distinct") for c in names],
    ).first()
    few = [c for c in names if 0 < found[f"{c} distinct"] < COUNT_EXACTLY]
    exact = plain.agg(*[F.size(F.collect_set(c)).alias(c) for c in few]).first().asDict() if few else {}
    return [
        (k + 1, name, kind, found["rows"], found["rows"] - found[f"c{k} known"], exact.get(f"c{k}", found[f"c{k} distinct"]))
        for k, (name, kind) in enumerate(table.dtypes)
    ]
