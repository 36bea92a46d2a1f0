"""Which new orders will arrive late: a logistic regression over what is known at approval."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import days_between, late_days, strip_spaces
from ..session import new_run_root

#: Orders bought before this time teach the model, those bought since are scored.
SPLIT_TIME = "2018-07-01 00:00:00"
#: A seller's or lane's own late share counts as much as the overall one after this many orders.
PRIOR_ORDERS = 20
#: Promised delivery times, in days, from which a further day may weigh more or less.
KNOTS = (7, 14, 21, 28, 35)


def _stored(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `frame` once, so that the steps after it do not compute it again."""
    frame.write.parquet(f"{folder}/{name}")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/{name}")


def _with_late_share(lines: DataFrame, keys: list[str], overall: float, name: str) -> DataFrame:
    """`lines` with the late share of the learned orders that have the same keys.

    An order's own outcome is left out of its share, so that learned rows look like new ones.
    """
    totals = lines.groupBy(*keys).agg(F.sum("late").alias("late_sum"), F.count("late").alias("late_count"))
    or_zero = lambda column: F.coalesce(F.col(column), F.lit(0))
    others = or_zero("late_count") - F.col("late").isNotNull().cast("int")
    share = (or_zero("late_sum") - or_zero("late") + overall * PRIOR_ORDERS) / (others + PRIOR_ORDERS)
    return lines.join(totals, keys, "left").withColumn(name, share).drop("late_sum", "late_count")


def _features(
    outcomes: DataFrame, items: DataFrame, sellers: DataFrame, products: DataFrame, overall: float, folder: str
) -> tuple[DataFrame, list[str]]:
    """One row per order with the names of its feature columns, none of them NULL."""
    lines = items.select(
        "order_id", strip_spaces("seller_id").alias("seller_id"), strip_spaces("product_id").alias("product_id"), "price", "freight_value", "shipping_limit_date"
    ).join(products.select("product_id", "product_weight_g"), "product_id", "left")
    # Dealt by order alone, lines need no second shuffle to meet their orders.
    lines = lines.repartition("order_id").groupBy("order_id", "seller_id").agg(
        F.count("*").alias("items"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"),
        F.sum("product_weight_g").alias("weight"), F.max("shipping_limit_date").alias("hand_over_by"),
    )
    lines = lines.join(outcomes.select("order_id", "customer_state", "late"), "order_id").join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    lines = _stored(lines, folder, "lines")
    lines = _with_late_share(lines, ["seller_id"], overall, "seller_late")
    lines = _with_late_share(lines, ["seller_state", "customer_state"], overall, "lane_late")
    sold = lines.groupBy("order_id").agg(
        *[F.sum(c).alias(c) for c in ("items", "price", "freight", "weight")], F.max("hand_over_by").alias("hand_over_by"),
        F.max("seller_late").alias("seller_late"), F.max("lane_late").alias("lane_late"),
        F.max((F.col("seller_state") != F.col("customer_state")).cast("double")).alias("other_state"),
    )
    days = lambda column, most: F.greatest(F.least(days_between(column, "order_purchase_timestamp"), F.lit(float(most))), F.lit(0.0))
    promised = F.col("promised")
    size = lambda column: F.log1p(F.greatest(F.coalesce(F.col(column).cast("double"), F.lit(0.0)), F.lit(0.0)))
    features = {
        "promised": promised,
        **{f"promised_over_{k}": F.greatest(promised - k, F.lit(0.0)) for k in KNOTS},
        "no_promise": F.col("order_estimated_delivery_date").isNull().cast("double"),
        "approval": F.coalesce(days("order_approved_at", 30), F.lit(0.0)),
        "handling": F.coalesce(days("hand_over_by", 60), F.lit(7.0)),
        **{f"{c}_size": size(c) for c in ("items", "price", "freight", "weight")},
        "seller_history": F.coalesce(F.col("seller_late"), F.lit(overall)),
        "lane_history": F.coalesce(F.col("lane_late"), F.lit(overall)),
        "leaves_state": F.coalesce(F.col("other_state"), F.lit(0.5)),
    }
    rows = outcomes.join(sold, "order_id", "left").withColumn("promised", F.coalesce(days("order_estimated_delivery_date", 60), F.lit(21.0)))
    rows = rows.select("order_id", "late", "is_new", *[c.alias(name) for name, c in features.items()])
    return _stored(rows, folder, "features"), list(features)


def predict_late_deliveries(
    orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame, products: DataFrame, split_time: str = SPLIT_TIME
) -> DataFrame:
    """order_id and late_probability of every order bought at or after `split_time`.

    All but items (current items) are silver tables. The model learns from all orders bought
    and delivered before that time; late means delivered after the estimated day. Status,
    hand-over and delivery of a scored order are never read, and missing buyers, items or times
    take neutral values. If the learned orders were all late, all punctual or there are none,
    every order gets their smoothed late share.
    """
    split = F.lit(split_time).cast("timestamp_ntz")
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    is_late = F.coalesce(late_days(delivered, "order_estimated_delivery_date") > 0, F.lit(False))
    outcomes = orders.where(bought.isNotNull()).join(customers.select("customer_id", "customer_state"), "customer_id", "left").select(
        "order_id", "customer_state", "order_purchase_timestamp", "order_approved_at", "order_estimated_delivery_date",
        F.when((bought < split) & (delivered < split), is_late.cast("double")).alias("late"), (bought >= split).alias("is_new"),
    )
    folder = new_run_root(orders.sparkSession, "late-deliveries")
    outcomes = _stored(outcomes, folder, "orders")
    late, learned = outcomes.agg(F.coalesce(F.sum("late"), F.lit(0.0)), F.count("late")).first()
    overall = (late + 1) / (learned + 2)
    if late in (0, learned):
        return outcomes.where("is_new").select("order_id", F.lit(overall).alias("late_probability"))
    rows, names = _features(outcomes, items, sellers, products, overall, folder)
    known = VectorAssembler(inputCols=names, outputCol="features").transform(rows.where(F.col("late").isNotNull()))
    model = LogisticRegression(labelCol="late", regParam=1e-4, maxIter=50).fit(known.select("late", "features"))
    # The model's formula in plain columns: its own transform would add functions that Spark has to ship to each task.
    log_odds = sum((F.col(name) * float(weight) for name, weight in zip(names, model.coefficients, strict=True)), F.lit(model.intercept))
    return rows.where("is_new").select("order_id", (1 / (1 + F.exp(-log_odds))).alias("late_probability"))
