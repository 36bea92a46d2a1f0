"""Business reports over the silver tables and current items.

Inputs are silver DataFrames (orders, customers, sellers, reviews, payments), current
items with silver typing, and the product dimension. Item facts are first reduced to
one row per order (or per order and product or seller) with partial aggregation, so
joins move per-order totals rather than item rows and a hot order, seller or product
is collapsed map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import days_between, epoch_micros, late_days, month_text, strip_spaces

MONEY_TOTAL = "decimal(20,2)"


def _late() -> F.Column:
    """Delivered on a calendar day after the estimated day; NULL estimate is not late."""
    return F.coalesce(late_days("order_delivered_customer_date", "order_estimated_delivery_date") > 0, F.lit(False))


def item_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items with `category`: the English category of the product whose id equals the
    item's space-stripped product id; NULL when not found, uncategorised or untranslated."""
    names = products.select(
        F.col("product_id").alias("_product"), F.col("product_category_name_english").alias("category")
    )
    keyed = items.withColumn("_product", strip_spaces("product_id"))
    return keyed.join(names, "_product", "left").drop("_product")


def items_per_order(items: DataFrame) -> DataFrame:
    """Per order: item rows, price total, freight total and price + freight total."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
        F.sum(F.col("price") + F.col("freight_value")).alias("amount"),
    )


def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, items, revenue and freight per purchase month ('YYYY-MM')."""
    per_order = items_per_order(items)
    months = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", month_text("order_purchase_timestamp").alias("month")
    )
    return (
        per_order.join(months, "order_id", "inner")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("items").alias("items"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
            F.sum("freight").cast(MONEY_TOTAL).alias("freight"),
        )
    )


def category_revenue_by_month(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Item rows and revenue per purchase month and English category (NULL is a group)."""
    per_order_product = (
        items.withColumn("product_id", strip_spaces("product_id"))
        .groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    )
    months = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", month_text("order_purchase_timestamp").alias("month")
    )
    with_month = per_order_product.join(months, "order_id", "inner")
    return (
        item_categories(with_month, products)
        .groupBy("month", "category")
        .agg(F.sum("items").alias("items"), F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"))
    )


def category_seasonality(orders: DataFrame, items: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per calendar month of the year (1-12) and English category (NULL a group): item rows,
    revenue over every year covered, and that month's share of the category's revenue
    (NULL when the category's total is zero or unknown), to plan stock by season.

    Built on the revenue per purchase month and category, so items are reduced per order
    and product before any join; the share is a window over at most twelve rows per
    category.
    """
    monthly = category_revenue_by_month(orders, items, dim_product)
    per_month = monthly.groupBy(F.substring("month", 6, 2).cast("int").alias("month_of_year"), "category").agg(
        F.sum("items").alias("items"), F.sum("revenue").cast(MONEY_TOTAL).alias("revenue")
    )
    total = F.sum("revenue").over(Window.partitionBy("category")).cast("double")
    return per_month.withColumn(
        "revenue_share", F.when(total != 0, F.col("revenue").cast("double") / total)
    )


def seller_totals(items: DataFrame) -> DataFrame:
    """Per stripped, non-empty seller id: revenue, distinct orders and item rows."""
    per_order = (
        items.withColumn("seller_id", strip_spaces("seller_id"))
        .where(F.col("seller_id") != "")
        .groupBy("seller_id", "order_id")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    )
    return per_order.groupBy("seller_id").agg(
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").alias("items"),
    )


def top_sellers_by_revenue(items: DataFrame, n: int = 10) -> DataFrame:
    """The n sellers with the highest revenue, ties by seller id, ranked 1..n.

    The cut is a top-k (each task keeps its best n), so no global sort is needed.
    """
    best = seller_totals(items).orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id")))
    return best.select(rank.alias("rank"), "seller_id", "revenue", "orders", "items")


def seller_rank_by_state(items: DataFrame, sellers: DataFrame, n: int = 3) -> DataFrame:
    """The n highest-revenue sellers within each cleaned seller state (NULL is a state)."""
    states = sellers.select("seller_id", "seller_state")
    ranked = seller_totals(items).join(states, "seller_id", "left")
    w = Window.partitionBy("seller_state").orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id"))
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("seller_state", "rank", "seller_id", "revenue")
    )


def delivery_performance_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, mean delivery days and late orders per buyer state."""
    delivered = orders.where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "customer_id",
        days_between("order_delivered_customer_date", "order_purchase_timestamp").alias("days"),
        _late().alias("late"),
    )
    states = customers.select("customer_id", "customer_state")
    return (
        delivered.join(states, "customer_id", "left")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.avg("days").alias("avg_delivery_days"),
            F.count_if("late").alias("late_orders"),
        )
    )


def late_deliveries(orders: DataFrame) -> DataFrame:
    """Orders delivered on a calendar day after the estimated day, with days late."""
    days = late_days("order_delivered_customer_date", "order_estimated_delivery_date")
    return orders.where(days > 0).select(
        "order_id",
        "customer_id",
        "order_estimated_delivery_date",
        "order_delivered_customer_date",
        days.cast("int").alias("days_late"),
    )


def review_score_by_category(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Review count, mean score and low scores per English category of the order's items.

    A review counts once for each distinct category among its order's items.
    """
    order_categories = item_categories(items.select("order_id", "product_id"), products).select(
        "order_id", "category"
    ).distinct()
    scored = reviews.where(F.col("review_score").between(1, 5)).select("order_id", "review_score")
    return (
        scored.join(order_categories, "order_id", "inner")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("review_score").alias("avg_score"),
            F.count_if(F.col("review_score") <= 2).alias("low_scores"),
        )
    )


def payment_mix(payments: DataFrame) -> DataFrame:
    """Payments, orders, value and mean instalments per payment type; exact repeats once."""
    unique_rows = payments.distinct()
    per_order = unique_rows.groupBy("payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").alias("value"),
        F.sum("payment_installments").alias("installments"),
        F.count("payment_installments").alias("installment_rows"),
    )
    return per_order.groupBy("payment_type").agg(
        F.sum("payments").alias("payments"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("value").cast(MONEY_TOTAL).alias("total_value"),
        (F.sum("installments") / F.sum("installment_rows")).cast("double").alias("avg_installments"),
    )


def orders_by_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with their buyer's person id; orders of missing buyers or NULL persons drop."""
    persons = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    return orders.join(persons, "customer_id", "inner")


def repeat_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons with at least two orders, with first and last purchase times."""
    return (
        orders_by_person(orders, customers)
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
        .where(F.col("orders") >= 2)
    )


def buyer_value(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Per person: orders, current items of those orders, and spend including freight."""
    per_order = items_per_order(items).select("order_id", "items", "amount")
    person_orders = orders_by_person(orders, customers).select("order_id", "customer_unique_id")
    return (
        person_orders.join(per_order, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(21,2)").alias("spend"),
        )
    )


def _month_index(month_start: F.Column) -> F.Column:
    return F.year(month_start) * 12 + F.month(month_start)


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Active persons per first-purchase month and months since that month.

    Orders are first reduced to distinct (person, month) pairs with partial
    aggregation, so each person keeps at most one row per calendar month; the
    person's first month is then a window over those few rows, and a cohort's size is
    its count at month 0 (every person is active in their own cohort month).
    """
    active = (
        orders_by_person(orders, customers)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .select("customer_unique_id", _month_index(F.col("order_purchase_timestamp")).alias("m"))
        .distinct()
    )
    cohort = F.min("m").over(Window.partitionBy("customer_unique_id"))
    counted = (
        active.withColumn("cohort", cohort)
        .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort"))
    year = F.floor((F.col("cohort") - 1) / 12)
    month = F.col("cohort") - year * 12
    return counted.select(
        F.format_string("%04d-%02d", year.cast("int"), month.cast("int")).alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "buyers",
        size.alias("cohort_size"),
    )


def seller_customer_state_flows(
    items: DataFrame, sellers: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Item rows and distinct orders from each seller state to each buyer state."""
    per_order_seller = (
        items.withColumn("seller_id", strip_spaces("seller_id"))
        .groupBy("order_id", "seller_id")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    seller_states = sellers.select("seller_id", "seller_state")
    buyer_states = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_state"), "customer_id", "left"
    ).select("order_id", "customer_state")
    per_order_pair = (
        per_order_seller.join(seller_states, "seller_id", "left")
        .join(buyer_states, "order_id", "left")
        .groupBy("seller_state", "customer_state", "order_id")
        .agg(F.sum("items").alias("items"))
    )
    return per_order_pair.groupBy("seller_state", "customer_state").agg(
        F.sum("items").alias("items"), F.count(F.lit(1)).alias("orders")
    )


def freight_by_state_lane(
    items: DataFrame, sellers: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Per seller state and buyer state: item rows, freight total, items whose product has a
    positive weight, their weight in kilograms and freight per kilogram over them (NULL
    without weight), to compare what shipping costs on each lane.

    Item rows are first reduced to one row per order, seller and product (partial sums
    map-side), so a hot order, seller or product is collapsed before the lookups; weights
    are multiplied by the item count of each reduced row.
    """
    per_row = (
        items.withColumn("seller_id", strip_spaces("seller_id"))
        .withColumn("product_id", strip_spaces("product_id"))
        .groupBy("order_id", "seller_id", "product_id")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("freight_value").alias("freight"))
    )
    buyer_states = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_state"), "customer_id", "left"
    ).select("order_id", "customer_state")
    weighed = F.col("product_weight_g") > 0
    lanes = (
        per_row.join(products.select("product_id", "product_weight_g"), "product_id", "left")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .join(buyer_states, "order_id", "left")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("items").alias("items"),
            F.sum("freight").cast(MONEY_TOTAL).alias("freight_total"),
            F.coalesce(F.sum(F.when(weighed, F.col("items"))), F.lit(0)).alias("weighed_items"),
            (F.sum(F.when(weighed, F.col("product_weight_g") * F.col("items"))).cast("double") / 1000.0).alias(
                "weight_kg"
            ),
            F.sum(F.when(weighed, F.col("freight"))).cast("double").alias("_weighed_freight"),
        )
    )
    return lanes.select(
        "seller_state",
        "customer_state",
        "items",
        "freight_total",
        F.col("weighed_items").cast("bigint").alias("weighed_items"),
        "weight_kg",
        F.when(F.col("weight_kg") > 0, F.col("_weighed_freight") / F.col("weight_kg")).alias("freight_per_kg"),
    )


def freight_share_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Price total, freight total and freight share of what was paid, per category."""
    per_product = (
        items.withColumn("product_id", strip_spaces("product_id"))
        .groupBy("product_id")
        .agg(F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
    )
    totals = (
        item_categories(per_product, products)
        .groupBy("category")
        .agg(
            F.sum("price").cast(MONEY_TOTAL).alias("price_total"),
            F.sum("freight").cast(MONEY_TOTAL).alias("freight_total"),
        )
    )
    paid = F.col("price_total") + F.col("freight_total")
    return totals.select(
        "category",
        "price_total",
        "freight_total",
        F.when(paid != 0, (F.col("freight_total") / paid).cast("double")).alias("freight_share"),
    )


def seller_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: items, orders, revenue, reviews of their orders and late deliveries."""
    per_seller_order = (
        items.withColumn("seller_id", strip_spaces("seller_id"))
        .where(F.col("seller_id") != "")
        .groupBy("seller_id", "order_id")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    )
    review_stats = (
        reviews.where(F.col("review_score").between(1, 5))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("review_count"), F.sum("review_score").alias("score_sum"))
    )
    late = orders.select("order_id", _late().alias("late"))
    joined = per_seller_order.join(review_stats, "order_id", "left").join(late, "order_id", "left")
    review_count = F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint")
    return joined.groupBy("seller_id").agg(
        F.sum("items").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        review_count.alias("review_count"),
        (F.sum("score_sum") / F.sum("review_count")).cast("double").alias("avg_review_score"),
        F.count_if(F.coalesce(F.col("late"), F.lit(False))).alias("late_orders"),
    )


def buyer_profile_by_person(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per person: the buyer record of the most recent purchase, and the record count.

    Records without an order or purchase time rank last; ties go to the smallest
    customer_id. `min_by` is a partial aggregate, so a person with a huge number of
    records is reduced map-side instead of being gathered into one task.
    """
    latest = orders.groupBy("customer_id").agg(F.max("order_purchase_timestamp").alias("latest"))
    records = customers.where(F.col("customer_unique_id").isNotNull()).join(latest, "customer_id", "left")
    rank = F.struct(
        F.col("latest").isNull().alias("no_purchase"),
        (-epoch_micros("latest")).alias("newest_first"),
        F.col("customer_id").alias("id"),
    )
    record = F.struct("customer_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    chosen = records.groupBy("customer_unique_id").agg(
        F.min_by(record, rank).alias("r"), F.count(F.lit(1)).alias("records")
    )
    return chosen.select("customer_unique_id", "r.*", "records")


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Orders per purchase month and status, status compared exactly (NULL a group)."""
    return orders.groupBy(month_text("order_purchase_timestamp").alias("month"), "order_status").agg(
        F.count(F.lit(1)).alias("orders")
    )


def distinct_buyers_by_month_approx(orders: DataFrame, customers: DataFrame, precision: int = 14) -> DataFrame:
    """Orders and estimated distinct persons per purchase month.

    Each task adds its persons to one HyperLogLog sketch per month, and only sketches are
    shuffled. A sketch lists its values while they are few, so small months are exact;
    with 2 ** 14 registers larger ones are off by about 1 %.
    """
    return (
        orders_by_person(orders, customers)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(month_text("order_purchase_timestamp").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", precision)).alias("buyers"),
        )
    )


def order_value_quantiles_approx(
    orders: DataFrame, customers: DataFrame, items: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Order count and approximate 50th, 90th and 99th percentile order value per buyer state.

    An order's value is its current items' price + freight; orders without items are
    left out, and so are items of unknown orders. A missing buyer gives state NULL.
    """
    values = items_per_order(items).select("order_id", F.col("amount").cast("double").alias("value"))
    states = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_state"), "customer_id", "left"
    )
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        values.join(states, "order_id", "inner")
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select("customer_state", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def delivery_days_quantiles_approx(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Delivered orders and approximate median and 90th percentile delivery days per month."""
    delivered = orders.where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        month_text("order_purchase_timestamp").alias("month"),
        days_between("order_delivered_customer_date", "order_purchase_timestamp").alias("days"),
    )
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return (
        delivered.groupBy("month")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), q.alias("q"))
        .select("month", "delivered_orders", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days"))
    )


def review_answer_delay(reviews: DataFrame) -> DataFrame:
    """Per review score (as given, NULL a group): reviews, answered reviews and the mean
    hours from review creation to answer over answered reviews."""
    hours = days_between("review_answer_timestamp", "review_creation_date") * F.lit(24.0)
    return reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_answer_timestamp").alias("answered"),
        F.avg(hours).alias("avg_answer_hours"),
    )


def seller_dispatch_delay(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller (stripped, non-empty id): orders handed to the carrier, mean hours from
    approval to carrier hand-over over those orders, and items whose order reached the
    carrier after the item's shipping limit."""
    per_seller_order = (
        items.withColumn("seller_id", strip_spaces("seller_id"))
        .where(F.col("seller_id") != "")
        .select("seller_id", "order_id", "shipping_limit_date")
        .join(orders.select("order_id", "order_approved_at", "order_delivered_carrier_date"), "order_id", "inner")
        .groupBy("seller_id", "order_id")
        .agg(
            F.count_if(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")).alias("late_items"),
            F.first("order_approved_at").alias("approved"),
            F.first("order_delivered_carrier_date").alias("carrier"),
        )
    )
    handed = F.col("carrier").isNotNull() & F.col("approved").isNotNull()
    hours = F.when(handed, days_between("carrier", "approved") * F.lit(24.0))
    return per_seller_order.groupBy("seller_id").agg(
        F.count_if(handed).alias("dispatched_orders"),
        F.avg(hours).alias("avg_dispatch_hours"),
        F.sum("late_items").alias("late_items"),
    )


def payment_mismatch_by_month(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchase month (NULL a group): orders with both items and payments, those whose
    totals differ by more than one cent, and that share. Totals follow the payment
    reconciliation check: every silver item row, exact cents."""
    from .quality import order_totals

    totals = order_totals(items, payments)
    months = orders.select("order_id", month_text("order_purchase_timestamp").alias("month"))
    mismatch = F.abs(F.col("total_amount") - F.col("total_payment")) > F.lit(0.01).cast("decimal(3,2)")
    return (
        totals.join(months, "order_id", "inner")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("compared_orders"), F.count_if(mismatch).alias("mismatched_orders"))
        .withColumn("mismatch_share", (F.col("mismatched_orders") / F.col("compared_orders")).cast("double"))
    )


def payment_installment_profile(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per payment type and instalment count (as given, NULL a group): payment rows, orders
    (non-NULL ids), value total, orders compared by the payment reconciliation, those
    whose totals differ by more than one cent, and that share (NULL when none compared).

    Payment rows are first reduced to one row per type, instalments and order, so a hot
    order or a dominant payment type is collapsed map-side; only that reduced set meets
    the per-order reconciliation on `order_id`.
    """
    from .quality import order_totals

    per_order = payments.groupBy("payment_type", "payment_installments", "order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("value")
    )
    limit = F.lit(0.01).cast("decimal(3,2)")
    verdict = order_totals(items, payments).select(
        "order_id",
        F.lit(True).alias("compared"),
        (F.abs(F.col("total_amount") - F.col("total_payment")) > limit).alias("mismatched"),
    )
    return (
        per_order.join(verdict, "order_id", "left")
        .groupBy("payment_type", "payment_installments")
        .agg(
            F.sum("payments").alias("payments"),
            F.count("order_id").alias("orders"),
            F.sum("value").cast(MONEY_TOTAL).alias("total_value"),
            F.count("compared").alias("compared_orders"),
            F.count_if(F.col("mismatched")).alias("mismatched_orders"),
        )
        .withColumn(
            "mismatch_share",
            F.when(
                F.col("compared_orders") > 0, (F.col("mismatched_orders") / F.col("compared_orders")).cast("double")
            ),
        )
    )


def weather_delivery_impact(orders: DataFrame, readings: DataFrame) -> DataFrame:
    """Per delivery day: orders delivered, those delivered after their estimated day and
    that share, beside the day's weather over all stations: stations reporting, rainy
    station-hours (typed readings with rain) and rainy hours per reporting station.

    Stations carry no link to buyers' places, so deliveries meet the weather by calendar
    day only. A day without readings reports zero stations and zero rainy hours. Both
    sides are reduced to one row per day (per station and day for readings) before the
    join, so a hot day is collapsed map-side and the join moves only day rows.
    """
    delivered = F.col("order_delivered_customer_date")
    deliveries = (
        orders.where(delivered.isNotNull())
        .groupBy(F.to_date(delivered).alias("day"))
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if(_late()).alias("late_orders"))
    )
    per_station = (
        readings.where(F.col("measured_at").isNotNull())
        .groupBy(F.to_date("measured_at").alias("day"), "station_name")
        .agg(F.count_if(F.col("rain_intensity") > 0).alias("rainy"))
    )
    weather = per_station.groupBy("day").agg(
        F.count("station_name").alias("stations"), F.sum("rainy").alias("rainy_station_hours")
    )
    stations = F.coalesce(F.col("stations"), F.lit(0))
    return deliveries.join(weather, "day", "left").select(
        "day",
        "delivered_orders",
        "late_orders",
        (F.col("late_orders") / F.col("delivered_orders")).cast("double").alias("late_share"),
        stations.alias("stations"),
        F.coalesce(F.col("rainy_station_hours"), F.lit(0)).alias("rainy_station_hours"),
        F.when(stations > 0, (F.col("rainy_station_hours") / stations).cast("double")).alias(
            "rainy_hours_per_station"
        ),
    )


def review_score_by_lateness(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Per calendar days from the estimated to the actual delivery day (negative when early,
    NULL when not delivered or without an estimate): reviews, mean score over scored
    reviews and low scores (two or less), to see how lateness moves review scores.

    Reviews are first reduced to one row per order (partial sums map-side), so an order
    with many reviews is collapsed before the join on `order_id`; the mean is rebuilt
    from sums and counts, so it equals the mean over every matched review row.
    """
    per_order = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("scored"),
        F.count_if(F.col("review_score") <= 2).alias("low_scores"),
    )
    lateness = orders.select(
        "order_id", late_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("days_late")
    )
    return (
        per_order.join(lateness, "order_id", "inner")
        .groupBy("days_late")
        .agg(
            F.sum("reviews").alias("reviews"),
            (F.sum("score_sum") / F.sum("scored")).cast("double").alias("avg_score"),
            F.sum("low_scores").alias("low_scores"),
        )
    )


def delivery_stage_times_by_month(orders: DataFrame) -> DataFrame:
    """Per purchase month: orders, and mean hours of each delivery stage (purchase to
    approval, approval to carrier hand-over, hand-over to delivery), each over the
    orders that reached both ends of the stage; out-of-order times count as negative."""
    def hours(later: str, earlier: str) -> F.Column:
        return days_between(later, earlier) * F.lit(24.0)

    return (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(month_text("order_purchase_timestamp").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg(hours("order_approved_at", "order_purchase_timestamp")).alias("avg_approval_hours"),
            F.avg(hours("order_delivered_carrier_date", "order_approved_at")).alias("avg_handover_hours"),
            F.avg(hours("order_delivered_customer_date", "order_delivered_carrier_date")).alias("avg_transit_hours"),
        )
    )


def untranslated_categories(products: DataFrame, categories: DataFrame, items: DataFrame) -> DataFrame:
    """Product categories with no English name in the translation list, with the number
    of products in each and of current item rows selling them."""
    per_product = (
        items.withColumn("product_id", strip_spaces("product_id"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    missing = products.where(F.col("product_category_name").isNotNull()).join(
        categories.select("product_category_name"), "product_category_name", "left_anti"
    )
    return (
        missing.join(per_product, "product_id", "left")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("products"), F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"))
    )
