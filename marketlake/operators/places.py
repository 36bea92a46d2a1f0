"""Weather at the buyers' places: the nearest station, then its latest reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import late_days

EARTH_RADIUS_KM = 6371.0


def _located(places: DataFrame) -> DataFrame:
    """Places with a valid latitude and longitude."""
    return places.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def great_circle_km(a: str, b: str) -> F.Column:
    """Distance on a sphere between the positions in the columns `a` and `b`."""
    half = lambda part: F.sin((F.radians(f"{b}.{part}") - F.radians(f"{a}.{part}")) / 2)
    h = half("latitude") ** 2 + F.cos(F.radians(f"{a}.latitude")) * F.cos(F.radians(f"{b}.latitude")) * half("longitude") ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_stations(areas: DataFrame, stations: DataFrame, readings: DataFrame) -> DataFrame:
    """zip_area, station_name and distance_km: the nearest station that has any readings.

    An area is the start of a zip code, so there are 1,000 at most, and they alone meet all
    stations; deliveries and readings never do. Ties go to the smallest station name.
    """
    reporting = _located(stations).join(readings.select("station_name").distinct(), "station_name", "left_semi")
    position = F.struct("latitude", "longitude")
    pairs = reporting.select("station_name", position.alias("station")).join(
        F.broadcast(_located(areas).select("zip_area", position.alias("area"))), F.lit(True)
    )
    nearest = F.min(F.struct(great_circle_km("area", "station").alias("distance_km"), "station_name")).alias("nearest")
    return pairs.groupBy("zip_area").agg(nearest).select("zip_area", "nearest.station_name", "nearest.distance_km")


def latest_readings(events: DataFrame, readings: DataFrame, at: str) -> DataFrame:
    """Each event with `reading`: its station's latest reading at or before the time `at`.

    Events and readings meet per station and day, so a busy station is spread over tasks. An
    event before the day's first reading takes the last one of the days before, which are
    carried over day by day. Of readings at one time, the smallest measurement_id counts.
    """
    reading = F.struct("measured_at", "air_temperature", "rain_intensity")
    per_time = readings.groupBy("station_name", "measured_at").agg(F.min_by(reading, "measurement_id").alias("reading"))
    per_time = per_time.withColumn("day", F.to_date("measured_at"))
    columns = events.columns
    timed = events.select("station_name", F.to_date(at).alias("day"), F.col(at).alias("time"), F.lit(1).alias("is_event"), F.struct(*columns).alias("event"))
    timed = timed.unionByName(per_time.select("station_name", "day", F.col("measured_at").alias("time"), F.lit(0).alias("is_event"), "reading"), allowMissingColumns=True)
    so_far = Window.partitionBy("station_name", "day").orderBy("time", "is_event").rowsBetween(Window.unboundedPreceding, 0)
    same_day = timed.withColumn("same_day", F.last("reading", ignorenulls=True).over(so_far)).where("is_event = 1")

    days = per_time.groupBy("station_name", "day").agg(F.max_by("reading", "measured_at").alias("last"))
    days = days.unionByName(timed.where("is_event = 1").select("station_name", "day").distinct(), allowMissingColumns=True)
    days = days.groupBy("station_name", "day").agg(F.any_value("last", True).alias("last"))
    before = Window.partitionBy("station_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("station_name", "day", F.last("last", ignorenulls=True).over(before).alias("carried"))
    return same_day.join(carried, ["station_name", "day"], "left").select("event.*", F.coalesce("same_day", "carried").alias("reading"))


def deliveries_with_local_weather(
    orders: DataFrame, customers: DataFrame, areas: DataFrame, stations: DataFrame, readings: DataFrame
) -> DataFrame:
    """One row per delivered order with the weather where and when it arrived.

    orders: silver orders; customers: raw buyers, whose zip prefix gives the area; readings:
    typed readings. Without a known area the station is NULL, and without an earlier reading
    the weather is. days_late is negative for early deliveries.
    """
    zip_code = F.col("customer_zip_code_prefix")
    lived = customers.select("customer_id", F.when(zip_code != "", F.substring(F.lpad(zip_code, 5, "0"), 1, 3)).alias("zip_area"))
    delivered = orders.where(F.col("order_delivered_customer_date").isNotNull())
    placed = delivered.select(
        "order_id", "customer_id", F.col("order_delivered_customer_date").alias("delivered_at"),
        late_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("days_late"),
    ).join(lived, "customer_id", "left").join(nearest_stations(areas, stations, readings), "zip_area", "left")
    placed = placed.select("order_id", "station_name", "distance_km", "delivered_at", "days_late")
    known = latest_readings(placed.where(F.col("station_name").isNotNull()), readings, "delivered_at")
    return known.unionByName(placed.where(F.col("station_name").isNull()), allowMissingColumns=True).select(
        "order_id", "station_name", "distance_km", "reading.measured_at", "reading.air_temperature", "reading.rain_intensity", "days_late"
    )
