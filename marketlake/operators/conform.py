"""Give a loosely typed extract the declared source columns and types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import strict_cast

AUDIT_COLUMNS = ("created_at", "updated_at")


def conform_source_schema(df: DataFrame, schema: T.StructType, load_time: str) -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types.

    Columns are matched by name whatever their order. Absent audit columns are filled
    with `load_time`; any other absent column is an error. A value that does not
    convert fails the job instead of becoming NULL.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in AUDIT_COLUMNS]
    if missing:
        raise ValueError(f"extract lacks declared columns {missing}")
    loaded = F.lit(load_time).cast("timestamp_ntz")
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(strict_cast(F.col(f.name), f.dataType, f.name).alias(f.name))
        else:
            cols.append(loaded.cast(f.dataType).alias(f.name))
    return df.select(*cols)
