"""Figures as they stood on past days: waiting orders per day, revenue as known at month ends.

Both turn each row into the few days or months at which a figure changes, add up the changes
and run a total over the calendar, so no row is repeated for every day that it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import to_cents
from ..schemas import ITEM_KEY
from .current import latest_per_key

CLOSED = ("canceled", "unavailable")


def daily_order_backlog(orders: DataFrame) -> DataFrame:
    """Per calendar day from the first to the last purchase day, the orders that at its end
    awaited approval, awaited hand-over to the carrier or were in transit, and those of them
    whose estimated delivery day had come.

    orders: the silver table. Cancelled and unavailable orders and those without a purchase
    time are left out. An order's stage is the furthest milestone reached by that day, even if
    an earlier one is missing or dated later.
    """
    day = lambda column: F.to_date(F.col(column))
    is_open = F.col("order_purchase_timestamp").isNotNull() & ~F.coalesce(F.col("order_status").isin(*CLOSED), F.lit(False))
    placed = orders.where(is_open).select(
        day("order_purchase_timestamp").alias("bought"),
        day("order_approved_at").alias("approved"),
        day("order_delivered_carrier_date").alias("handed"),
        day("order_delivered_customer_date").alias("delivered"),
        day("order_estimated_delivery_date").alias("estimated"),
    )
    spans = {
        "awaiting_approval": (F.col("bought"), F.least("approved", "handed", "delivered")),
        "awaiting_handover": (F.greatest("bought", "approved"), F.least("handed", "delivered")),
        "in_transit": (F.greatest("bought", "handed"), F.col("delivered")),
        "overdue": (F.greatest("bought", "estimated"), F.col("delivered")),
    }
    needs = {"awaiting_handover": "approved", "in_transit": "handed", "overdue": "estimated"}
    changes = []
    for name, (begin, end) in spans.items():
        holds = F.coalesce(end > begin, F.lit(True))
        if name in needs:
            holds = holds & F.col(needs[name]).isNotNull()
        for at, by in ((begin, 1), (end, -1)):
            changes.append(F.struct(F.when(holds, at).alias("day"), F.lit(name).alias("stage"), F.lit(by).alias("by")))
    per_day = (
        placed.select(F.inline(F.array(*changes))).where(F.col("day").isNotNull())
        .groupBy("day").agg(*[F.sum(F.when(F.col("stage") == name, F.col("by")).otherwise(0)).alias(name) for name in spans])
    )
    span = placed.agg(F.min("bought").alias("first"), F.max("bought").alias("last")).where(F.col("first").isNotNull())
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row a day: the running total's single task holds a calendar, not orders.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(per_day, "day", "left").select(
        "day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(name) for name in spans]
    )


def revenue_restatements(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month and each month end since, up to the last item update: the items known
    by then and their revenue, each item from its latest version of that time.

    orders: the silver table; items: all raw item versions. An item version without an update
    time is the oldest and always known; items of unknown orders or without a purchase time are
    left out, and a missing price adds nothing.
    """
    month = lambda time: F.trunc(F.to_date(time), "month")
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull()).select("order_id", month("order_purchase_timestamp").alias("month"))
    versions = items.select(*ITEM_KEY, "updated_at", to_cents("price", "order_items.price").alias("price")).join(bought, "order_id")
    known = versions.withColumn("known", F.greatest("month", month("updated_at")))
    # Within a month only its last version shows at the month's end.
    shown = latest_per_key(known, (*ITEM_KEY, "known"), "updated_at")
    of_item = Window.partitionBy(*ITEM_KEY).orderBy("known")
    price = F.coalesce(F.col("price"), F.lit(0).cast("decimal(10,2)"))
    changes = shown.select(
        "month", "known",
        F.when(F.row_number().over(of_item) == 1, 1).otherwise(0).alias("items"),
        (price - F.coalesce(F.lag(price).over(of_item), F.lit(0).cast("decimal(10,2)"))).alias("revenue"),
    ).groupBy("month", "known").agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))
    last = items.agg(month(F.max("updated_at")).alias("last"))
    ends = (
        changes.select("month").distinct().join(F.broadcast(last), F.col("month") <= F.col("last"))
        .select("month", F.explode(F.sequence("month", "last", F.expr("interval 1 month"))).alias("known"))
    )
    so_far = Window.partitionBy("month").orderBy("known").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda column: F.coalesce(F.sum(column).over(so_far), F.lit(0))
    return ends.join(changes, ["month", "known"], "left").select(
        F.date_format("month", "yyyy-MM").alias("month"),
        F.date_format("known", "yyyy-MM").alias("reported_month"),
        total("items").cast("bigint").alias("items"),
        total("revenue").cast("decimal(20,2)").alias("revenue"),
    )
