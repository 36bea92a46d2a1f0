"""Staged publishing, upsert, partition overwrite and the other writers."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from marketlake.sinks import tables
from marketlake.sources.files import read_table_or_empty


def _keys(spark, values):
    return spark.createDataFrame([(v, i) for i, v in enumerate(values)], "k string, v bigint")


def _stages(folder):
    return glob.glob(os.path.join(folder, "**", "_stage-*"), recursive=True)


def test_upsert_deletes_matching_keys_and_inserts_whole_batch(spark, scratch):
    target = f"{scratch}/upsert/t"
    tables.publish(_keys(spark, ["1", "1", "2", None]), target)
    tables.upsert(spark, target, _keys(spark, ["1", "3", "3", None]), ["k"])
    got = sorted((r.k or "") for r in spark.read.parquet(target).collect())
    assert got == ["", "", "1", "2", "3", "3"]


def test_upsert_empty_batch_changes_nothing_and_mismatch_fails(spark, scratch):
    target = f"{scratch}/upsert2/t"
    tables.publish(_keys(spark, ["1", "2"]), target)
    tables.upsert(spark, target, _keys(spark, []), ["k"])
    assert spark.read.parquet(target).count() == 2
    with pytest.raises(tables.ColumnMismatch):
        tables.upsert(spark, target, spark.createDataFrame([("1",)], "k string"), ["k"])


def test_failed_publish_keeps_old_rows_and_leaves_no_stage(spark, scratch):
    target = f"{scratch}/failing/t"
    tables.publish(_keys(spark, ["old"]), target)
    bad = _keys(spark, ["a", "b", "c"]).withColumn(
        "v", F.when(F.col("k") == "c", F.raise_error(F.lit("boom"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        tables.publish(bad, target)
    assert [r.k for r in spark.read.parquet(target).collect()] == ["old"]
    assert _stages(f"{scratch}/failing") == []


def test_publish_may_read_its_own_target(spark, scratch):
    target = f"{scratch}/self/t"
    tables.publish(_keys(spark, ["a", "b"]), target)
    current = spark.read.parquet(target)
    tables.publish(current.unionByName(current), target)
    assert spark.read.parquet(target).count() == 4


def test_publish_reports_rows_written(spark, scratch):
    assert tables.publish(_keys(spark, ["a", "b", "c"]), f"{scratch}/count/a").rows == 3
    assert tables.publish(_keys(spark, []), f"{scratch}/count/b").rows == 0


def test_partition_overwrite_with_empty_batch(spark, scratch):
    folder = f"{scratch}/parts/t"
    df = spark.createDataFrame([("a", "02"), ("b", "03")], "k string, m string")
    tables.publish(df, folder, partition_by=["m"])
    tables.overwrite_partition(spark, folder, "m", "02", df.where("false"))
    got = spark.read.schema("k string, m string").parquet(folder).collect()
    assert [(r.k, r.m) for r in got] == [("b", "03")]


def test_missing_table_reads_empty_with_schema_and_corrupt_raises(spark, scratch):
    schema = "a string, b bigint"
    empty = read_table_or_empty(spark, f"{scratch}/nowhere/t", spark.createDataFrame([], schema).schema)
    assert empty.count() == 0 and empty.columns == ["a", "b"]
    corrupt = f"{scratch}/corrupt/t"
    os.makedirs(corrupt, exist_ok=True)
    # Deliberately corrupted file, made up for the test.
    with open(f"{corrupt}/part-00000.parquet", "wb") as fh:
        fh.write(b"not parquet at all")
    with pytest.raises(Exception):
        read_table_or_empty(spark, corrupt, spark.createDataFrame([], schema).schema).collect()


def test_column_subset_checks_names_before_writing(spark, scratch):
    df = _keys(spark, ["a"])
    with pytest.raises(tables.ColumnMismatch):
        tables.write_columns(df, ["v", "missing"], f"{scratch}/subset/t")
    assert not os.path.exists(f"{scratch}/subset/t")
    tables.write_columns(df, ["v", "k"], f"{scratch}/subset/t")
    assert spark.read.parquet(f"{scratch}/subset/t").columns == ["v", "k"]


def test_create_if_missing_leaves_existing_table(spark, scratch):
    df = spark.createDataFrame([("a", [1])], "k string, xs array<int>")
    path = tables.create_if_missing(spark, f"{scratch}/create", "bronze", "t", df)
    stored = spark.read.parquet(path)
    assert stored.count() == 0 and stored.dtypes == [("k", "string"), ("xs", "string")]
    tables.create_if_missing(spark, f"{scratch}/create", "bronze", "t", spark.createDataFrame([(1,)], "z int"))
    assert spark.read.parquet(path).dtypes == [("k", "string"), ("xs", "string")]


def test_key_paths(spark, scratch):
    assert tables.key_path("/r", ["warehouse", "gold", "dim"]) == "/r/warehouse/gold/dim"
    with pytest.raises(FileNotFoundError):
        tables.read_by_key(spark, scratch, ["warehouse", "gold", "absent"])
    tables.write_by_key(_keys(spark, ["a"]), scratch, ["warehouse", "gold", "dim"])
    tables.write_by_key(_keys(spark, ["a"]), scratch, ["warehouse", "gold", "dim"])
    assert tables.read_by_key(spark, scratch, ["warehouse", "gold", "dim"]).count() == 1


def test_replacing_own_output_keeps_no_copy_but_older_contents_are_kept(spark, scratch):
    folder = f"{scratch}/retention"
    # A table written outside this run's publishes, made up for the test.
    _keys(spark, ["old"]).write.parquet(f"{folder}/t")
    tables.publish(_keys(spark, ["x"]), f"{folder}/t")
    tables.publish(_keys(spark, ["y"]), f"{folder}/t")
    tables.publish(_keys(spark, ["z"]), f"{folder}/t")
    assert len(os.listdir(f"{folder}/_superseded")) == 1
    assert [r.k for r in spark.read.parquet(f"{folder}/t").collect()] == ["z"]


def test_rows_survive_a_stop_between_the_renames_of_a_swap(spark, tmp_path):
    """After the old table moved away and before the new one arrived, readers find the
    old rows, and the next write continues from them."""
    target = f"{tmp_path}/t"
    old = spark.range(5)
    tables.publish(old, target)
    os.rename(target, f"{tmp_path}/_replaced-t")
    assert read_table_or_empty(spark, target, old.schema).count() == 5
    tables.upsert(spark, target, spark.range(5, 7), ["id"])
    assert spark.read.parquet(target).count() == 7


def test_partition_lost_by_a_stop_returns_before_the_next_write(spark, tmp_path):
    folder = f"{tmp_path}/by-month"
    rows = spark.range(20).selectExpr("id", "concat('m', id % 4) as month")
    tables.publish_partitions(rows, folder, "month")
    os.rename(f"{folder}/month=m1", f"{folder}/_replaced-month=m1")
    tables.publish_partitions(rows.where("month = 'm2'"), folder, "month")
    assert spark.read.parquet(folder).count() == 20


def test_append_adds_files_only_and_checks_columns(spark, tmp_path):
    folder = f"{tmp_path}/grown"
    with pytest.raises(FileNotFoundError):
        tables.append(spark, folder, spark.range(3))
    tables.add_batch(spark.range(3), folder)
    before = {p: p.stat().st_mtime_ns for p in tmp_path.glob("grown/**/*.parquet")}
    tables.append(spark, folder, spark.range(2, 4))
    assert before.items() <= {p: p.stat().st_mtime_ns for p in tmp_path.glob("grown/**/*.parquet")}.items()
    assert sorted(r.id for r in tables.read_batches(spark, folder).collect()) == [0, 1, 2, 2, 3]
    with pytest.raises(tables.ColumnMismatch):
        tables.append(spark, folder, spark.range(1).withColumnRenamed("id", "other"))


def test_small_merge_leaves_existing_files_and_compaction_keeps_the_rows(spark, tmp_path):
    from marketlake.operators.incremental import compact, merge_latest_into, read_latest

    def rows(lo, hi, day):
        return spark.range(lo, hi).selectExpr("id", f"timestamp_ntz'2024-01-0{day} 00:00:00' as updated_at")

    def stored():
        return {p: p.stat().st_mtime_ns for p in tmp_path.glob("items/**/*.parquet")}

    folder = f"{tmp_path}/items"
    merge_latest_into(rows(0, 200, 2), folder, ["id"])
    before = stored()
    merge_latest_into(rows(7, 8, 3), folder, ["id"])
    merge_latest_into(rows(190, 210, 1), folder, ["id"])
    assert before.items() <= stored().items()
    days = lambda: {r.id: r.updated_at.day for r in read_latest(spark, folder, ["id"]).collect()}
    expected = {i: 2 for i in range(200)} | {7: 3} | {i: 1 for i in range(200, 210)}
    assert days() == expected
    old = tables.batches(spark, folder)
    compact(spark, folder, ["id"])
    assert days() == expected and len(tables.batches(spark, folder)) == 1
    # A stop before the old batches left: they are back beside the compacted one.
    for name in old:
        os.rename(f"{tmp_path}/_superseded/items-{name}", f"{folder}/{name}")
    assert days() == expected


@pytest.mark.parametrize("last_rename", range(6))
def test_stop_between_any_two_renames_loses_no_partition(spark, tmp_path, monkeypatch, last_rename):
    """After a stop the table still reads, and the next merge finds all old or all new rows."""
    folder = str(tmp_path / "t")
    old = spark.createDataFrame([("m1", 1), ("m2", 2), ("m3", 3)], "month string, v int")
    tables.publish_partitions(old, folder, "month")
    monkeypatch.setattr(tables, "_PUBLISHED_THIS_RUN", set())
    done, rename = [], tables._Files.rename

    def stopping(self, src, dst):
        if len(done) == last_rename:
            raise KeyboardInterrupt
        done.append(src)
        rename(self, src, dst)

    with monkeypatch.context() as stopped:
        stopped.setattr(tables._Files, "rename", stopping)
        stopped.setattr(tables._Files, "remove_own", lambda self, p: None)
        try:
            tables.publish_partitions(old.where("month < 'm3'").withColumn("v", F.col("v") + 10), folder, "month")
        except KeyboardInterrupt:
            pass
    spark.read.parquet(folder).collect()
    tables.finish_partition_swaps(spark, folder)
    found = sorted(r.v for r in spark.read.parquet(folder).collect())
    assert found == ([1, 2, 3] if last_rename == 0 else [3, 11, 12])


def test_sync_makes_the_table_equal_and_then_finds_nothing(spark, scratch):
    from marketlake.operators.sync import sync_from_extract

    columns, target = "k string, a string, b bigint", f"{scratch}/sync/t"
    tables.publish(spark.createDataFrame([("1", None, 1), ("2", "", 2), ("3", "x", None), ("4", "y", 4)], columns), target)
    extract = spark.createDataFrame([("2", None, 2), ("3", "X", 3), ("4", "y", 4), ("5", None, None)], columns)
    changes = {r.k: (r.change, r.changed_columns) for r in sync_from_extract(spark, target, extract, "k").collect()}
    assert changes == {"1": ("deleted", []), "2": ("changed", ["a"]), "3": ("changed", ["a", "b"]), "5": ("inserted", [])}
    assert sorted(map(str, spark.read.parquet(target).collect())) == sorted(map(str, extract.collect()))
    assert sync_from_extract(spark, target, extract, "k").count() == 0
