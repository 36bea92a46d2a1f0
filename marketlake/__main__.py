"""Command line: run a warehouse job.

    python -m marketlake full-refresh --source-dir /data/extracts --root /data/warehouse/marketplace
    python -m marketlake build-warehouse --source-dir /data/bronze-extracts --root /data/warehouse/marketplace
    python -m marketlake quality-suite --source-dir /data/extracts
    python -m marketlake refresh-from-database --database-url jdbc:... --feed https://... --root /data/warehouse/marketplace
    python -m marketlake publish-to-database --database-url jdbc:... --root /data/warehouse/marketplace

The database's password is read from the environment variable DATABASE_PASSWORD, if set.
Under spark-submit the cluster's master and settings apply; `--master` is for local runs.
`quality-suite` exits with status 1 when an error-severity check fails.
"""

from __future__ import annotations

import argparse
import os
import sys

from .operators import quality
from .plans import checks, jobs
from .schemas import SOURCES
from .session import build_session
from .sources.files import read_source


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlake")
    parser.add_argument("job", choices=["full-refresh", "build-warehouse", "quality-suite", "refresh-from-database", "publish-to-database"])
    parser.add_argument("--source-dir", help="folder holding <table>.parquet extracts")
    parser.add_argument("--database-url", help="JDBC address of the source or target database")
    parser.add_argument("--database-user")
    parser.add_argument("--feed", help="address of the weather records service, or a folder of its saved responses")
    parser.add_argument("--slice-bounds", default="", help="key values, comma-separated, that cut tables into slices read in parallel")
    parser.add_argument("--root", help="warehouse folder the job writes under")
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    needed = {"refresh-from-database": ["database_url", "feed"], "publish-to-database": ["database_url"]}.get(args.job, ["source_dir"])
    for name in needed if args.job == "quality-suite" else [*needed, "root"]:
        if not getattr(args, name):
            parser.error(f"--{name.replace('_', '-')} is required for this job")
    login = {"user": args.database_user, "password": os.environ.get("DATABASE_PASSWORD")}
    login = {k: v for k, v in login.items() if v}

    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    if args.job == "quality-suite":
        graded = checks.quality_suite(spark, args.source_dir)
        graded.show(60, truncate=False)
        try:
            quality.raise_if_failed(graded)
        except quality.QualitySuiteFailed as err:
            print(err, file=sys.stderr)
            return 1
        return 0
    if args.job == "full-refresh":
        report = jobs.full_refresh(spark, args.source_dir, args.root)
    elif args.job == "refresh-from-database":
        bounds = [b for b in args.slice_bounds.split(",") if b]
        report = jobs.refresh_from_database(spark, args.database_url, args.feed, args.root, bounds, login)
    elif args.job == "publish-to-database":
        report = jobs.publish_to_database(spark, args.root, args.database_url, login)
    else:
        bronze = {name: read_source(spark, args.source_dir, name) for name in SOURCES}
        report = jobs.build_warehouse(spark, bronze, args.root)
    report.to_frame(spark).show(30, truncate=False)
    for table, error in report.failures.items():
        print(f"{table} failed: {error}", file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main())
