"""The command line runs jobs and reports failed checks through its exit status."""

from __future__ import annotations

import os

from marketlake.__main__ import main


def test_quality_suite_fails_on_dirty_extract(spark):
    source = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.001"
    assert main(["quality-suite", "--source-dir", source, "--shuffle-partitions", "4"]) == 1


def test_full_refresh_writes_all_tables(spark, scratch):
    source = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.001"
    root = f"{scratch}/cli-root"
    assert main(["full-refresh", "--source-dir", source, "--root", root, "--shuffle-partitions", "4"]) == 0
    assert sorted(os.listdir(f"{root}/gold")) == sorted(
        ["dim_customer", "dim_seller", "dim_product", "dim_payment", "dim_time", "fact_orders"])
