"""Parquet table writes that never expose half-written data.

A table is a Parquet directory. Every replacement is staged: the batch is written in
full to a uniquely named sibling directory first, and only a completed stage is moved
into place. A failed write removes its own stage and leaves the old rows readable.

The swap is two directory renames on the cluster's file system (atomic on HDFS and
local disks; a copy on object stores). Between them the old rows lie under a fixed name,
`_replaced-<table>`: readers look there when the table is absent, and the next write
first finishes a swap that a stop interrupted. The replaced directory then moves to
`_superseded/` next to the table rather than being deleted, so old contents stay
recoverable; clearing those is left to the storage retention policy. One writer per
table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


BATCH = "batch"
#: Folder names of complete sets of new partitions.
READY = "_ready-"


@dataclass(frozen=True)
class WriteResult:
    """What a write did: the table path and the number of rows written to it."""

    path: str
    rows: int


class _Files:
    """The cluster file system behind a path (HDFS, object store or local)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._jvm = jvm
        self.fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def mkdirs(self, p: str) -> None:
        self.fs.mkdirs(self.path(p))

    def rename(self, src: str, dst: str) -> None:
        if not self.fs.rename(self.path(src), self.path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def children(self, p: str) -> list[str]:
        """Names of the entries directly inside a directory."""
        return [status.getPath().getName() for status in self.fs.listStatus(self.path(p))]

    def remove_own(self, p: str) -> None:
        """Remove a directory this process created in the current write (a stage)."""
        if self.exists(p):
            self.fs.delete(self.path(p), True)


# Table and partition directories this process has published. When one of them is
# replaced again in the same run (as a stream's micro-batches do), the replaced copy
# is this run's own output and is removed instead of kept aside.
_PUBLISHED_THIS_RUN: set[str] = set()


def _split(path: str) -> tuple[str, str]:
    path = path.rstrip("/")
    parent, _, name = path.rpartition("/")
    return parent, name


def _replaced(target: str) -> str:
    """Where old rows wait; a partition's name loses its `=` there, or Spark would read it."""
    parent, name = _split(target)
    return f"{parent}/_replaced-{name.replace('=', '@', 1)}"


def readable_path(spark: SparkSession, path: str) -> str:
    """Where the table's rows are: `path`, or the old rows' place while they are replaced."""
    files = _Files(spark, path)
    return _replaced(path) if not files.exists(path) and files.exists(_replaced(path)) else path


def table_exists(spark: SparkSession, path: str) -> bool:
    files = _Files(spark, path)
    return files.exists(path) or files.exists(_replaced(path))


def _finish_swap(target: str, files: _Files) -> None:
    """Complete a swap that stopped between its renames: the old rows return if the new
    ones are not in place, else they are put aside."""
    waiting = _replaced(target)
    if not files.exists(waiting):
        return
    if files.exists(target):
        parent, name = _split(target)
        files.mkdirs(f"{parent}/_superseded")
        files.rename(waiting, f"{parent}/_superseded/{name}-{uuid.uuid4().hex[:12]}")
    else:
        files.rename(waiting, target)


def finish_partition_swaps(spark: SparkSession, folder: str) -> None:
    """Complete interrupted replacements of a table's partitions; call before reading to merge.

    A partition whose new rows are not in place gets its old ones back, and a complete
    set of new partitions that a stop left half moved is moved in whole.
    """
    files, folder = _Files(spark, folder), folder.rstrip("/")
    if not files.exists(folder):
        return
    for name in files.children(folder):
        if name.startswith("_replaced-"):
            target = f"{folder}/{name.removeprefix('_replaced-').replace('@', '=', 1)}"
            if "=" in name.partition("@")[0]:  # rows waiting under the partition's own name
                target = f"{folder}/{name.removeprefix('_replaced-')}"
                files.rename(f"{folder}/{name}", _replaced(target))
            _finish_swap(target, files)
    for name in files.children(folder):
        if name.startswith(READY):
            _swap_in_set(f"{folder}/{name}", folder, files)
            parent, table = _split(folder)
            files.mkdirs(f"{parent}/_superseded")
            files.rename(f"{folder}/{name}", f"{parent}/_superseded/{table}{name}")


def _swap_in_set(ready: str, folder: str, files: _Files) -> list[str]:
    """Move all partitions of a complete set into place; what is left of it after a stop stays
    for `finish_partition_swaps`."""
    names = [name for name in files.children(ready) if "=" in name]
    for name in names:
        _swap_in(f"{ready}/{name}", f"{folder}/{name}", files, keep_stage=True)
    return names


@contextmanager
def stored_batch(batch: DataFrame, beside: str) -> Iterator[DataFrame]:
    """The batch as written once next to a table, for work that reads it several times.

    A live source may change between reads; the stored rows do not.
    """
    parent, name = _split(beside)
    files = _Files(batch.sparkSession, beside)
    files.mkdirs(parent)
    stage = f"{parent}/_batch-{name}-{uuid.uuid4().hex}"
    try:
        _write_stage(batch, stage, None, files)
        yield batch.sparkSession.read.schema(batch.schema).parquet(stage)
    finally:
        files.remove_own(stage)


def _write_stage(df: DataFrame, stage: str, partition_by: list[str] | None, files: _Files) -> int:
    """Write the whole batch to `stage`, counting rows as they are written."""
    observation = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    try:
        writer = counted.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(stage)
    except BaseException:
        files.remove_own(stage)
        raise
    return int(observation.get["rows"])


def _swap_in(stage: str, target: str, files: _Files, keep_stage: bool = False) -> None:
    """Move a completed stage into place, moving any current contents aside first.

    Contents this run published itself are removed once replaced; anything older is
    kept under `_superseded/`.
    """
    key = target.rstrip("/")
    _finish_swap(target, files)
    if files.exists(target):
        files.rename(target, _replaced(target))
    try:
        files.rename(stage, target)
    except BaseException:
        _finish_swap(target, files)
        if not keep_stage:
            files.remove_own(stage)
        raise
    if key in _PUBLISHED_THIS_RUN:
        files.remove_own(_replaced(target))
    _finish_swap(target, files)
    _PUBLISHED_THIS_RUN.add(key)


def publish(df: DataFrame, target: str, partition_by: list[str] | None = None) -> WriteResult:
    """Replace the table at `target` with `df`, all or nothing, through a unique stage.

    The batch may itself read from `target`: the stage is complete before the old
    directory is touched, so no data is lost. A reader that opens `readable_path` sees
    the old rows or the new, never a mix.
    """
    spark = df.sparkSession
    files = _Files(spark, target)
    parent, name = _split(target)
    files.mkdirs(parent)
    stage = f"{parent}/_stage-{name}-{uuid.uuid4().hex}"
    rows = _write_stage(df, stage, partition_by, files)
    _swap_in(stage, target, files)
    return WriteResult(target, rows)


class ColumnMismatch(ValueError):
    """A batch's columns or types differ from the target's."""


def _require_same_columns(target: DataFrame, batch: DataFrame) -> None:
    t = {f.name: f.dataType.simpleString() for f in target.schema.fields}
    b = {f.name: f.dataType.simpleString() for f in batch.schema.fields}
    if t != b:
        raise ColumnMismatch(f"batch columns {b} do not match target columns {t}")


def upsert(spark: SparkSession, target: str, batch: DataFrame, keys: list[str]) -> WriteResult:
    """Delete every target row whose key is in the batch, then insert the whole batch.

    Keys match exactly and a key with a NULL part never matches, so such rows are
    kept and batch rows with NULL keys are added again on every rerun. Columns are
    matched by name; a batch whose columns differ is an error. The result is staged
    and published as one replacement, so a failure leaves the old target.
    """
    current = spark.read.parquet(readable_path(spark, target))
    _require_same_columns(current, batch)
    batch = batch.select(*current.columns)
    return publish(without_keys(current, batch, keys).unionByName(batch), target)


def without_keys(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key matches no batch row on all key columns; NULL never matches.

    The batch keys are deduplicated before the anti-join, so a key repeated in the
    batch costs one row in the shuffle."""
    return target.join(batch.select(*keys).distinct(), keys, "left_anti")


def append(spark: SparkSession, folder: str, batch: DataFrame) -> WriteResult:
    """Add the batch to a table kept as batches, repeats kept, all or nothing.

    Only new files are written. Columns are matched by name; a batch whose columns differ
    is an error, and so is a folder that `add_batch` did not start."""
    if not batches(spark, folder):
        raise FileNotFoundError(f"no table kept as batches in {folder}")
    current = read_batches(spark, folder)
    _require_same_columns(current, batch)
    return add_batch(batch.select(*current.columns), folder)


def overwrite_partition(spark: SparkSession, folder: str, column: str, key: str, batch: DataFrame) -> WriteResult:
    """Replace the rows of one `column=key` partition of a partitioned table.

    The batch (without the partition column) is staged and moved into the partition's
    directory; every other partition is left as it was. An empty batch empties the
    partition.
    """
    finish_partition_swaps(spark, folder)
    rows = batch.drop(column) if column in batch.columns else batch
    target = f"{folder.rstrip('/')}/{column}={key}"
    files = _Files(spark, target)
    stage = f"{folder.rstrip('/')}/_stage-{column}-{uuid.uuid4().hex}"
    count = _write_stage(rows, stage, None, files)
    _swap_in(stage, target, files)
    return WriteResult(target, count)


def publish_partitions(df: DataFrame, folder: str, column: str, values: list[str] | None = None) -> list[str]:
    """Replace only the partitions of `folder` that `df` has rows for.

    The rows are written, partitioned by `column`, into one stage in a single job;
    each staged `column=value` directory is then moved into place, the partition it
    replaces moved aside. Partitions without rows in `df` are left untouched, so the
    cost follows the partitions a batch touches, not the size of the table. They are moved
    one by one, but as a set: after a stop part-way, `finish_partition_swaps` moves in the
    rest. Partitions named in `values` that get no rows are replaced by empty ones. Returns
    the replaced partition names.
    """
    spark = df.sparkSession
    files, folder = _Files(spark, folder), folder.rstrip("/")
    files.mkdirs(folder)
    finish_partition_swaps(spark, folder)
    name = f"{column}-{uuid.uuid4().hex}"
    stage, ready = f"{folder}/_stage-{name}", f"{folder}/{READY}{name}"
    try:
        _write_stage(df, stage, [column], files)
        staged = files.children(stage)
        for value in values or []:
            if f"{column}={value}" not in staged:
                _write_stage(df.where(F.lit(False)).drop(column), f"{stage}/{column}={value}", None, files)
        files.rename(stage, ready)
    except BaseException:
        files.remove_own(stage)
        raise
    names = _swap_in_set(ready, folder, files)
    files.remove_own(ready)
    return names


def add_batch(df: DataFrame, folder: str) -> WriteResult:
    """Add the rows to a table kept as batches: one new `batch=` directory, moved into place
    by one rename. Readers see all of the batch or none of it; other files are not touched."""
    files = _Files(df.sparkSession, folder)
    files.mkdirs(folder)
    name = uuid.uuid4().hex
    stage = f"{folder.rstrip('/')}/_stage-{name}"
    rows = _write_stage(df, stage, None, files)
    files.rename(stage, f"{folder.rstrip('/')}/{BATCH}=b{name}")
    return WriteResult(folder, rows)


def batches(spark: SparkSession, folder: str) -> list[str]:
    """Names of the batches of a table."""
    files = _Files(spark, folder)
    return [n for n in files.children(folder) if n.startswith(f"{BATCH}=")] if files.exists(folder) else []


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of a table kept as batches."""
    return spark.read.parquet(folder).drop(BATCH)


def put_batches_aside(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Move batches out of the table to `_superseded/` next to it."""
    files = _Files(spark, folder)
    parent, table = _split(folder)
    files.mkdirs(f"{parent}/_superseded")
    for name in names:
        files.rename(f"{folder.rstrip('/')}/{name}", f"{parent}/_superseded/{table}-{name}")


def write_columns(df: DataFrame, columns: list[str], target: str) -> WriteResult:
    """Write only `columns`, in that order; naming a missing column writes nothing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ColumnMismatch(f"columns not in the frame: {missing}")
    return publish(df.select(*columns), target)


def key_path(root: str, key: list[str]) -> str:
    """Path of a table stored under a multi-part asset key: <root>/<part>/<part>/<name>."""
    if not key or any(not part or "/" in part for part in key):
        raise ValueError(f"invalid asset key {key}")
    return "/".join([root.rstrip("/"), *key])


def write_by_key(df: DataFrame, root: str, key: list[str]) -> WriteResult:
    """Overwrite the table stored under `key`; missing folders are created."""
    return publish(df, key_path(root, key))


def read_by_key(spark: SparkSession, root: str, key: list[str]) -> DataFrame:
    """Read the table stored under `key`; a key whose path does not exist raises."""
    path = key_path(root, key)
    if not table_exists(spark, path):
        raise FileNotFoundError(f"no table stored under {key} ({path})")
    return spark.read.parquet(readable_path(spark, path))


def landing_type(dt: T.DataType) -> T.DataType:
    """Column type a landing table gets for a frame type; anything unmapped is text."""
    if isinstance(dt, (T.StringType, T.LongType, T.DoubleType, T.BooleanType, T.TimestampNTZType)):
        return dt
    if isinstance(dt, T.TimestampType):
        return T.TimestampNTZType()
    return T.StringType()


def _landing_column(field: T.StructField):
    target = landing_type(field.dataType)
    if target == field.dataType:
        return F.col(field.name)
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(F.col(field.name)).alias(field.name)
    return F.col(field.name).cast(target).alias(field.name)


def create_if_missing(spark: SparkSession, root: str, namespace: str, table: str, df: DataFrame) -> str:
    """Create `<root>/<namespace>/<table>` as an empty table typed from `df`, if absent.

    The namespace folder is created when missing. An existing table keeps its schema
    and rows. Returns the table path.
    """
    path = f"{root.rstrip('/')}/{namespace}/{table}"
    files = _Files(spark, path)
    files.mkdirs(f"{root.rstrip('/')}/{namespace}")
    if files.exists(path):
        return path
    typed = df.select(*[_landing_column(f) for f in df.schema.fields]).limit(0)
    publish(typed, path)
    return path


def describe_columns(df: DataFrame) -> DataFrame:
    """One row per column: position from 1, name and Spark type name."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
