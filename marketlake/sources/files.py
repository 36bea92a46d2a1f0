"""File sources: raw extracts, warehouse tables, CSV exports and partitioned folders.

Readers always apply a declared schema, so a file whose columns or types drift from
the declaration is an error instead of a silently NULL column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ..schemas import PLACE_SOURCES, SOURCES, WEATHER_SOURCE, Source
from ..sinks.tables import readable_path


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise unless `found` has exactly the declared column names, order and types."""
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{what}: expected columns {want}, found {got}")


def read_declared_parquet(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read Parquet after checking that its stored columns and types are the declared ones.

    Only file metadata is read on the driver; the rows are read by the executors with
    column pruning and filter push-down. A drift in names, order or types raises.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, what)
    return df


def source_path(source_dir: str, source: Source) -> str:
    return f"{source_dir.rstrip('/')}/{source.file}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table (`customers`, `orders`, `weather`, ...) with its declared schema."""
    source = {**SOURCES, **PLACE_SOURCES, "weather": WEATHER_SOURCE}[name]
    return read_declared_parquet(spark, source_path(source_dir, source), source.schema, source.file)


def _is_missing_path(err: AnalysisException) -> bool:
    cond = (err.getCondition() or "") if hasattr(err, "getCondition") else ""
    return cond == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored Parquet table; an absent table gives zero rows with the declared schema.

    Only a missing path falls back to the empty table. Unreadable or corrupt files,
    and a table whose schema differs from the declaration, raise.
    """
    try:
        return read_declared_parquet(spark, readable_path(spark, path), schema, path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a headed UTF-8 CSV export into a declared schema.

    The byte-order mark is dropped from the header, quoted fields may hold line breaks
    and doubled quotes, an unquoted empty field is NULL and a quoted empty field is ''.
    Spark reads a quoted empty field as NULL too unless the NULL marker is something
    else, so the marker is the bulk-export convention `\\N` (which also reads as NULL).
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("nullValue", "\\N")
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )


def read_partition(spark: SparkSession, folder: str, schema: T.StructType, column: str, key: str) -> DataFrame:
    """Read one `column=key` partition of a partitioned Parquet folder, key kept as text.

    The partition column is declared as a string so keys like '2018-02' or '02' are never
    turned into numbers, and the equality on it prunes every other partition directory.
    A key with no directory gives zero rows with the same schema.
    """
    from pyspark.sql import functions as F

    full = T.StructType(list(schema.fields) + [T.StructField(column, T.StringType(), True)])
    return spark.read.schema(full).parquet(folder).where(F.col(column) == F.lit(key))


def warehouse_path(root: str, name: str) -> str:
    """Folder of a warehouse table by name: bronze_* and silver_* in their layers, the
    dimensions and facts in gold."""
    layer = name.split("_", 1)[0] if name.startswith(("bronze_", "silver_")) else "gold"
    return f"{root.rstrip('/')}/{layer}/{name}"


def declared_bronze_schema(name: str) -> T.StructType:
    """Declared schema of a bronze table (`bronze_orders`, `bronze_weather`, ...)."""
    for source in list(SOURCES.values()) + [WEATHER_SOURCE]:
        if source.bronze == name:
            return source.schema
    raise KeyError(f"no declared schema for {name}")


def read_warehouse_table(spark: SparkSession, root: str, name: str,
                         schema: T.StructType | None = None) -> DataFrame:
    """Read a warehouse table by name; when it does not exist, zero rows with its
    declared schema. Other read errors raise."""
    return read_table_or_empty(spark, warehouse_path(root, name), schema or declared_bronze_schema(name))
