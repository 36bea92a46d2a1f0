"""Batch jobs: land raw sources into bronze, rebuild silver and gold, full refresh.

Each landing reads a source with its declared schema (a drift is an error), stages
the rows and publishes them as the bronze table, reporting the rows actually written.
The warehouse build stores every silver table and then builds gold from the stored
silver tables, so each model's lineage starts at a written table and a lost executor
only recomputes from there.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import checked, gold, silver, weather
from ..operators.profile import PROFILE_COLUMNS, profile_columns
from ..schemas import SOURCES, WEATHER_SOURCE
from ..sinks.jdbc import copy_table, create_schema_if_missing
from ..sinks.tables import WriteResult, publish, readable_path, stored_batch
from ..sources.files import read_declared_parquet, read_source, source_path
from ..sources.jdbc import read_declared_table
from ..sources.records_feed import read_records

log = logging.getLogger(__name__)

# Default station and time window of the weather landing, and the row cap that the plans in `landing` set.
WEATHER_STATION = "North Pier Weather Station 000"
WEATHER_START = "2016-09-03T07:00:00"
WEATHER_END = "2018-11-13T12:00:00"
WEATHER_CAP = 1_000_000

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


@dataclass
class Report:
    """Rows written per table, in write order, plus any landing that failed."""

    written: list[tuple[str, str, int]] = field(default_factory=list)
    failures: dict[str, str] = field(default_factory=dict)

    def add(self, layer: str, table: str, result: WriteResult) -> None:
        self.written.append((layer, table, result.rows))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.written, REPORT_SCHEMA)


# Independent tables published at once. Small tables leave most executor cores idle
# in a single job; concurrent jobs share the cluster under Spark's scheduler.
PARALLEL_WRITES = 4


def run_writes(
    tasks: list[tuple[str, str, Callable[[], WriteResult]]],
    report: Report,
    parallel: int = PARALLEL_WRITES,
) -> Report:
    """Run independent table writes concurrently; report them in task order.

    Every task runs to its end; the first error is then raised, and tables already
    replaced stay replaced.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [(layer, table, pool.submit(write)) for layer, table, write in tasks]
        errors = []
        for layer, table, future in futures:
            try:
                report.add(layer, table, future.result())
            except Exception as err:
                errors.append(err)
    if errors:
        raise errors[0]
    return report


def bronze_path(root: str, table: str) -> str:
    """Folder of a bronze table under a warehouse root."""
    return f"{root.rstrip('/')}/bronze/{table}"


def land_frame(raw: DataFrame, name: str, root: str) -> WriteResult:
    """Copy one raw commerce table, already read with its declared schema, into bronze."""
    result = publish(raw, bronze_path(root, SOURCES[name].bronze))
    log.info("%s: %d rows written", SOURCES[name].bronze, result.rows)
    return result


def land_source(spark: SparkSession, source_dir: str, name: str, root: str) -> WriteResult:
    """Copy one raw commerce extract unchanged into bronze by full refresh."""
    return land_frame(read_source(spark, source_dir, name), name, root)


def read_bronze(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A bronze table, checked against its declared schema."""
    source = WEATHER_SOURCE if name == "weather" else SOURCES[name]
    return read_declared_parquet(spark, bronze_path(root, source.bronze), source.schema, source.bronze)


def _read_written(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    """Read back a table this job has just written from `df`: its schema is known, so
    no file footers need inspecting."""
    return spark.read.schema(df.schema).parquet(path)


def land_weather(
    spark: SparkSession,
    feed: DataFrame,
    root: str,
    station: str = WEATHER_STATION,
    start: str = WEATHER_START,
    end: str = WEATHER_END,
    cap: int | None = None,
) -> WriteResult:
    """Land one station's readings in [start, end] from the records feed.

    `feed` is the feed's records as text columns; a feed reader fetches the window in
    slices, and the exact window is applied again here. With a `cap`, only
    the earliest `cap` readings (by time, then measurement_id) land, and a warning says how
    many were left out. The feed is read once and the table is replaced once.
    """
    target = bronze_path(root, WEATHER_SOURCE.bronze)
    window = weather.station_window(feed, station, start, end).select(*WEATHER_SOURCE.schema.names)
    if cap is None:
        return publish(window, target)
    with stored_batch(window, target) as batch:
        left_out = batch.count() - cap
        if left_out <= 0:
            return publish(batch, target)
        log.warning("%s: %d readings beyond the cap of %d left out", WEATHER_SOURCE.bronze, left_out, cap)
        return publish(weather.cap_earliest(batch, cap), target)


def _silver_path(base: str, name: str) -> str:
    return f"{base}/silver/silver_{name}"


def _build_gold(
    spark: SparkSession, stored: dict[str, DataFrame], base: str, report: Report, parallel: int
) -> Report:
    """Build the five dimensions and the fact from stored silver tables."""
    models = {
        "dim_customer": lambda: gold.dim_customer(stored["customers"]),
        "dim_seller": lambda: gold.dim_seller(stored["sellers"]),
        "dim_product": lambda: gold.dim_product(stored["products"], stored["categories"]),
        "dim_payment": lambda: gold.dim_payment(stored["order_payments"]),
        "dim_time": lambda: gold.dim_time(stored["orders"]),
        "fact_orders": lambda: gold.fact_orders(
            stored["orders"], stored["order_items"], stored["order_payments"], stored["order_reviews"]
        ),
    }

    def gold_write(table: str) -> Callable[[], WriteResult]:
        return lambda: publish(models[table](), f"{base}/gold/{table}")

    return run_writes([("gold", t, gold_write(t)) for t in models], report, parallel)


def build_warehouse(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    root: str,
    report: Report | None = None,
    parallel: int = PARALLEL_WRITES,
) -> Report:
    """Rebuild the eight silver and six gold tables from the eight commerce bronze tables.

    Tables are stored under `<root>/silver/<name>` and `<root>/gold/<name>`; gold is
    built from the stored silver tables. To refresh the fact between builds, keep a copy
    by purchase month with `operators.incremental.store_fact`. Any model error raises; tables already replaced stay replaced.
    No checks run here.
    """
    report = report or Report()
    base = root.rstrip("/")
    models_of = {name: silver.SILVER_MODELS[name](bronze[name]) for name in silver.SILVER_MODELS}

    def silver_write(name: str) -> Callable[[], WriteResult]:
        return lambda: publish(models_of[name], _silver_path(base, name))

    run_writes([("silver", f"silver_{n}", silver_write(n)) for n in silver.SILVER_MODELS], report, parallel)
    stored = {name: _read_written(spark, _silver_path(base, name), df) for name, df in models_of.items()}
    return _build_gold(spark, stored, base, report, parallel)


#: The tables of a built warehouse by layer.
WAREHOUSE_TABLES = {
    "silver": [f"silver_{name}" for name in silver.SILVER_MODELS],
    "gold": ["dim_customer", "dim_seller", "dim_product", "dim_payment", "dim_time", "fact_orders"],
}


def read_model(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """A stored table of the warehouse under `root`, found by layer and name; it must exist."""
    return spark.read.parquet(readable_path(spark, f"{root.rstrip('/')}/{layer}/{table}"))


def profile_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """One row per column of every stored silver and gold table: its type, rows, NULLs and
    distinct values, exact below 100 and within 5 % above. Nothing is recomputed from the
    raw tables, and a missing table fails."""
    rows = [
        (layer, table, *column)
        for layer, tables in WAREHOUSE_TABLES.items() for table in tables
        for column in profile_columns(read_model(spark, root, layer, table))
    ]
    return spark.createDataFrame(rows, f"layer string, table_name string, {PROFILE_COLUMNS}")


def build_checked_warehouse(spark: SparkSession, bronze: dict[str, DataFrame], root: str, parallel: int = PARALLEL_WRITES) -> DataFrame:
    """Rebuild silver and gold from the rows that pass the declared row checks.

    Rows that break a check, or whose parent row does, are stored under
    `<root>/set_aside/<silver table>` with the names of all checks they broke. Parents are
    built before the tables that refer to them. Returns one row per stored table: layer,
    table_name, rows and set_aside, which for silver add up to the raw rows.
    """
    report, base, counts = Report(), root.rstrip("/"), []
    stored: dict[str, DataFrame] = {}
    for name in checked.BUILD_ORDER:
        model = silver.SILVER_MODELS[name](bronze[name])
        path, aside = _silver_path(base, name), f"{base}/set_aside/silver_{name}"
        with stored_batch(checked.with_broken_checks(name, model, stored), path) as rows:
            good = F.size(checked.REASONS) == 0
            kept = publish(rows.where(good).select(*model.columns), path)
            counts.append(("silver", f"silver_{name}", kept.rows, publish(rows.where(~good), aside).rows))
        stored[name] = _read_written(spark, path, model)
    _build_gold(spark, stored, base, report, parallel)
    counts += [(layer, table, rows, 0) for layer, table, rows in report.written]
    return spark.createDataFrame(counts, "layer string, table_name string, rows bigint, set_aside bigint")


def full_refresh(
    spark: SparkSession,
    source_dir: str | None,
    root: str,
    weather_feed: DataFrame | None = None,
    parallel: int = PARALLEL_WRITES,
    raw: dict[str, DataFrame] | None = None,
    weather_cap: int | None = None,
) -> Report:
    """Land all nine sources into bronze, then rebuild silver and gold from bronze.

    Sources are the extracts in `source_dir`, or the frames in `raw` (for example
    tables read from the source database with `sources.jdbc.read_declared_table`).
    Each commerce table's silver model is built from its stored bronze table as soon
    as that table has landed; gold waits for all of silver. A weather landing failure
    is recorded in the report and logged; it does not stop the warehouse build. Any
    other failure raises. Every table is replaced, so a rerun gives the same contents.
    """
    report = Report()
    base = root.rstrip("/")

    def land_and_clean(name: str) -> tuple[WriteResult, WriteResult, T.StructType]:
        landed = land_frame(raw[name], name, root) if raw is not None else land_source(spark, source_dir, name, root)
        stored_bronze = spark.read.schema(SOURCES[name].schema).parquet(bronze_path(root, SOURCES[name].bronze))
        model = silver.SILVER_MODELS[name](stored_bronze)
        return landed, publish(model, _silver_path(base, name)), model.schema

    def weather_landing() -> WriteResult:
        feed = weather_feed
        if feed is None:
            feed = read_declared_parquet(
                spark, source_path(source_dir, WEATHER_SOURCE), WEATHER_SOURCE.schema, WEATHER_SOURCE.file
            )
        return land_weather(spark, feed, root, cap=weather_cap)

    with ThreadPoolExecutor(max_workers=1) as side, ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        weather_future = side.submit(weather_landing)
        chains = {name: pool.submit(land_and_clean, name) for name in SOURCES}
        done, errors = {}, []
        for name, future in chains.items():
            try:
                done[name] = future.result()
            except Exception as err:
                errors.append(err)
        try:
            weather_result = weather_future.result()
        except Exception as err:
            log.error("weather landing failed: %s", err)
            report.failures[WEATHER_SOURCE.bronze] = str(err)
            weather_result = None
    if errors:
        raise errors[0]
    for name, source in SOURCES.items():
        report.add("bronze", source.bronze, done[name][0])
    if weather_result is not None:
        report.add("bronze", WEATHER_SOURCE.bronze, weather_result)
    for name in SOURCES:
        report.add("silver", f"silver_{name}", done[name][1])
    stored = {name: spark.read.schema(done[name][2]).parquet(_silver_path(base, name)) for name in SOURCES}
    return _build_gold(spark, stored, base, report, parallel)


def refresh_from_database(
    spark: SparkSession,
    url: str,
    feed: str,
    root: str,
    bounds: list[str] | None = None,
    options: dict[str, str] | None = None,
    token: str | None = None,
    station: str = WEATHER_STATION,
    start: str = WEATHER_START,
    end: str = WEATHER_END,
    parallel: int = PARALLEL_WRITES,
) -> Report:
    """Land the source database's eight tables and a station's readings, then rebuild silver and gold.

    `feed` is the records service's address or a folder of its saved responses. `bounds` cut each
    table's first key column into slices read in parallel; `options` go to the database driver.
    Silver and gold are replaced only after all eight tables have landed: one that cannot be
    read fails the job before. A failing feed is reported and does not stop the build.
    """
    report = Report()

    def landing(name: str) -> Callable[[], WriteResult]:
        source = SOURCES[name]
        return lambda: land_frame(
            read_declared_table(spark, url, source.file, source.schema, source.key[0] if bounds else None, bounds, options), name, root
        )

    def readings() -> WriteResult:
        return land_weather(spark, read_records(spark, feed, station, start, end, token=token), root, station, start, end)

    with ThreadPoolExecutor(max_workers=1) as side:
        weather_future = side.submit(readings)
        run_writes([("bronze", SOURCES[name].bronze, landing(name)) for name in SOURCES], report, parallel)
    try:
        report.add("bronze", WEATHER_SOURCE.bronze, weather_future.result())
    except Exception as err:
        log.error("weather landing failed: %s", err)
        report.failures[WEATHER_SOURCE.bronze] = str(err)
    return build_warehouse(spark, {name: read_bronze(spark, root, name) for name in SOURCES}, root, report, parallel)


def publish_to_database(spark: SparkSession, root: str, url: str, options: dict[str, str] | None = None) -> Report:
    """Copy the stored silver and gold tables into the database schemas `silver` and `gold`.

    Tables are copied as stored, each all-or-nothing; missing schemas and tables are created.
    The report counts the rows that each database table holds afterwards.
    """
    report = Report()
    for layer, tables in WAREHOUSE_TABLES.items():
        create_schema_if_missing(spark, url, layer, options)
        for table in tables:
            rows = copy_table(read_model(spark, root, layer, table), url, f"{layer}.{table}", options)
            report.written.append((layer, table, rows))
    return report
