"""Structured Streaming jobs over arriving extract files.

Progress is kept in a checkpoint folder, so a stopped job restarts where it left off:
files already committed are not read again and nothing is lost. Sinks are either
Spark's exactly-once file sink or an idempotent keyed merge inside `foreachBatch`,
so a micro-batch replayed after a failure cannot double any row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.incremental import compact, merge_latest_into, rebalanced
from ..functions.columns import month_text
from ..operators.weather import parse_measured_at, parse_number
from ..schemas import ORDER_ITEMS, WEATHER
from ..sinks.tables import finish_partition_swaps, publish_partitions, table_exists


def stream_source(spark: SparkSession, input_dir: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def start_stream(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def land_item_files(
    spark: SparkSession,
    input_dir: str,
    bronze: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append arriving item files to the bronze Parquet table, exactly once.

    The stream reads with the declared item schema. The file sink records each
    committed batch in the table's metadata log, so readers of `bronze` see every
    input row exactly as often as it arrived, even across restarts.
    """
    stream = stream_source(spark, input_dir, ORDER_ITEMS, files_per_batch)
    return start_stream(stream.writeStream.format("parquet").option("path", bronze).outputMode("append"),
                  checkpoint, available_now)


def keep_current_items(
    spark: SparkSession,
    input_dir: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    compact_every: int = 500,
) -> StreamingQuery:
    """Keep the current-items table at `target` up to date from arriving item files.

    Each micro-batch is merged by item key, newest `updated_at` winning, so versions
    arriving late never replace newer ones and a replayed batch changes nothing. A batch
    only adds files, and every `compact_every` batches they are merged into one; read the
    table with `operators.incremental.read_latest`.
    """
    stream = stream_source(spark, input_dir, ORDER_ITEMS, files_per_batch)

    def merge_batch(batch: DataFrame, epoch: int) -> None:
        merge_latest_into(batch.select(*ORDER_ITEMS.names), target)
        if epoch % compact_every == compact_every - 1:
            compact(spark, target)

    return start_stream(stream.writeStream.foreachBatch(merge_batch), checkpoint, available_now)


MONTH = "month"


def _typed_readings(df: DataFrame) -> DataFrame:
    return df.select(
        "measurement_id",
        "station_name",
        parse_measured_at().alias("measured_at"),
        parse_number("air_temperature", "double").alias("air_temperature"),
    ).withColumn(MONTH, month_text("measured_at"))


def daily_counts(readings: DataFrame) -> DataFrame:
    """Per station and calendar day: distinct readings and temperature range."""
    return readings.groupBy("station_name", F.to_date("measured_at").alias("day"), MONTH).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("air_temperature").alias("min_temp"),
        F.max("air_temperature").alias("max_temp"),
    )


def daily_weather(
    spark: SparkSession,
    input_dir: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    readings_store: str | None = None,
) -> StreamingQuery:
    """Daily reading counts and temperature range per station from arriving readings.

    Each micro-batch is merged into a store of distinct readings partitioned by month
    (`readings_store`, default `<target>_readings`); the months it touches are
    deduplicated by measurement_id and their day rows recomputed and republished.
    A late reading therefore still counts in its own day whatever its delay, repeats
    count once, and no in-memory state grows with the stream: the work per batch
    follows the months it touches. A replayed batch recomputes the same rows. Read the
    result with `read_daily`.
    """
    store = readings_store or f"{target.rstrip('/')}_readings"
    stream = stream_source(spark, input_dir, WEATHER, files_per_batch)

    def merge_batch(batch: DataFrame, _epoch: int) -> None:
        typed = _typed_readings(batch)
        months = [r[0] for r in typed.select(MONTH).distinct().collect() if r[0] is not None]
        if not months:
            return
        finish_partition_swaps(spark, store)
        if table_exists(spark, store):
            stored = spark.read.parquet(store).where(F.col(MONTH).isin(months))
            merged = stored.select(*typed.columns).unionByName(typed)
        else:
            merged = typed
        publish_partitions(rebalanced(merged.dropDuplicates(["measurement_id"]), MONTH), store, MONTH, months)
        touched = spark.read.parquet(store).where(F.col(MONTH).isin(months))
        publish_partitions(rebalanced(daily_counts(touched), MONTH), target, MONTH, months)

    return start_stream(stream.writeStream.foreachBatch(merge_batch), checkpoint, available_now)


def read_daily(spark: SparkSession, target: str) -> DataFrame:
    """The daily weather table without its month partition column."""
    return spark.read.parquet(target).drop(MONTH)
