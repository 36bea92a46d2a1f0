"""The warehouse refreshed from a database and published to one, in an in-process database."""

from __future__ import annotations

import os
import uuid

import pytest

from marketlake.plans import jobs
from marketlake.schemas import SOURCES
from marketlake.sources.files import read_source


@pytest.fixture(scope="module")
def extracts() -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.001"


def _database() -> str:
    return f"jdbc:derby:memory:jobs{uuid.uuid4().hex[:10]};create=true"


def _contents(spark, root):
    return {t: sorted(map(str, jobs.read_model(spark, root, "silver", t).collect())) for t in jobs.WAREHOUSE_TABLES["silver"]}


def test_refresh_survives_a_failing_feed_and_stops_before_silver_without_a_table(spark, extracts, scratch):
    url, root = _database(), f"{scratch}/from-database-{uuid.uuid4().hex}"
    for name, source in SOURCES.items():
        read_source(spark, extracts, name).write.jdbc(url, source.file)
    read_source(spark, extracts, "weather").write.json(f"{root}-responses")

    report = jobs.refresh_from_database(spark, url, f"{root}-responses", root)
    assert len(report.written) == 23 and not report.failures
    expected = jobs.full_refresh(spark, extracts, f"{root}-files")
    assert sorted(report.written) == sorted(expected.written)
    before = _contents(spark, root)
    assert before == _contents(spark, f"{root}-files")

    without_feed = jobs.refresh_from_database(spark, url, f"{root}-missing", root)
    assert len(without_feed.written) == 22 and list(without_feed.failures) == ["bronze_weather"]

    partial = _database()
    for name in ("customers", "sellers"):
        read_source(spark, extracts, name).limit(1).write.jdbc(partial, SOURCES[name].file)
    with pytest.raises(Exception, match="(?i)does not exist"):
        jobs.refresh_from_database(spark, partial, f"{root}-responses", root)
    assert _contents(spark, root) == before
