"""A rerun of the full refresh replaces every table with the same contents."""

from __future__ import annotations

import os
from collections import Counter

from marketlake.plans import jobs


def _contents(spark, root):
    out = {}
    for layer in ("bronze", "silver", "gold"):
        for table in sorted(os.listdir(f"{root}/{layer}")):
            if not table.startswith("_"):
                df = spark.read.parquet(f"{root}/{layer}/{table}")
                out[(layer, table)] = Counter(tuple(r) for r in df.collect())
    return out


def test_rerun_gives_the_same_tables(spark, scratch):
    source = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.001"
    first = jobs.full_refresh(spark, source, f"{scratch}/rerun-a")
    jobs.full_refresh(spark, source, f"{scratch}/rerun-a")
    again = jobs.full_refresh(spark, source, f"{scratch}/rerun-a")
    fresh = jobs.full_refresh(spark, source, f"{scratch}/rerun-b")
    assert first.written == again.written == fresh.written and len(first.written) == 23
    assert _contents(spark, f"{scratch}/rerun-a") == _contents(spark, f"{scratch}/rerun-b")


def test_weather_failure_is_reported_and_the_warehouse_still_built(spark, scratch):
    from pyspark.sql import functions as F

    from marketlake.sources.files import read_source

    source = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.001"
    feed = read_source(spark, source, "weather")
    # A feed made up for the test whose every read fails.
    broken = feed.withColumn("station_name", F.raise_error(F.lit("feed unavailable")).cast("string"))
    report = jobs.full_refresh(spark, source, f"{scratch}/no-weather", weather_feed=broken)
    tables = [t for _layer, t, _rows in report.written]
    assert "bronze_weather" not in tables and len(tables) == 22
    assert "feed unavailable" in report.failures["bronze_weather"]
