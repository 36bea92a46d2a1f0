"""Declared source schemas, keys, text limits and accepted values.

Everything a job needs to know about the eight commerce source tables and the
weather feed lives here, so readers, models and checks agree on one definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = _struct(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_zip_code_prefix", S),
    ("customer_city", S),
    ("customer_state", S),
)

SELLERS = _struct(
    ("seller_id", S),
    ("seller_zip_code_prefix", S),
    ("seller_city", S),
    ("seller_state", S),
)

CATEGORIES = _struct(
    ("product_category_name", S),
    ("product_category_name_english", S),
)

# The two "lenght" names are misspelt at the source and kept in bronze.
PRODUCTS = _struct(
    ("product_id", S),
    ("product_category_name", S),
    ("product_name_lenght", L),
    ("product_description_lenght", L),
    ("product_photos_qty", L),
    ("product_weight_g", L),
    ("product_length_cm", L),
    ("product_height_cm", L),
    ("product_width_cm", L),
)

ORDERS = _struct(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", S),
    ("order_approved_at", S),
    ("order_delivered_carrier_date", S),
    ("order_delivered_customer_date", S),
    ("order_estimated_delivery_date", S),
)

ORDER_ITEMS = _struct(
    ("order_id", S),
    ("order_item_id", L),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", S),
    ("price", D),
    ("freight_value", D),
    ("created_at", TS),
    ("updated_at", TS),
)

ORDER_PAYMENTS = _struct(
    ("order_id", S),
    ("payment_sequential", L),
    ("payment_type", S),
    ("payment_installments", L),
    ("payment_value", D),
)

ORDER_REVIEWS = _struct(
    ("review_id", S),
    ("order_id", S),
    ("review_score", L),
    ("review_comment_title", S),
    ("review_comment_message", S),
    ("review_creation_date", S),
    ("review_answer_timestamp", S),
)

# The records feed delivers every field as text.
WEATHER = _struct(
    ("station_name", S),
    ("measurement_timestamp", S),
    ("air_temperature", S),
    ("humidity", S),
    ("rain_intensity", S),
    ("total_rain", S),
    ("wind_direction", S),
    ("wind_speed", S),
    ("barometric_pressure", S),
    ("battery_life", S),
    ("measurement_id", S),
)

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

ITEM_KEY = ("order_id", "order_item_id", "product_id", "seller_id")


class Source:
    """One raw commerce table: its extract file name, bronze name and schema."""

    def __init__(self, name: str, file: str, bronze: str, schema: T.StructType, key: tuple[str, ...]):
        self.name = name
        self.file = file
        self.bronze = bronze
        self.schema = schema
        self.key = key


# Short name, extract file, bronze table, schema and primary key of each raw table.
SOURCES: dict[str, Source] = {
    s.name: s
    for s in (
        Source("customers", "customers", "bronze_customers", CUSTOMERS, ("customer_id",)),
        Source("sellers", "sellers", "bronze_sellers", SELLERS, ("seller_id",)),
        Source("products", "products", "bronze_products", PRODUCTS, ("product_id",)),
        Source("categories", "category_names", "bronze_categories", CATEGORIES, ("product_category_name",)),
        Source("orders", "market_orders", "bronze_orders", ORDERS, ("order_id",)),
        Source("order_items", "order_items", "bronze_order_items", ORDER_ITEMS, ITEM_KEY),
        Source("order_payments", "order_payments", "bronze_order_payments", ORDER_PAYMENTS,
               ("order_id", "payment_sequential")),
        Source("order_reviews", "order_reviews", "bronze_order_reviews", ORDER_REVIEWS, ("review_id",)),
    )
}

WEATHER_SOURCE = Source("weather", "weather_readings", "bronze_weather", WEATHER, ())

# Where weather stations and zip areas lie, and readings of further stations.
PLACE_SOURCES: dict[str, Source] = {
    s.name: s
    for s in (
        Source("weather_stations", "weather_stations", "bronze_weather_stations",
               _struct(("station_name", S), ("latitude", D), ("longitude", D)), ("station_name",)),
        Source("zip_areas", "zip_areas", "bronze_zip_areas",
               _struct(("zip_area", S), ("latitude", D), ("longitude", D)), ("zip_area",)),
        Source("regional_weather", "regional_weather_readings", "bronze_regional_weather", WEATHER, ()),
    )
}

# Declared source text limits in characters (varchar(n) of the source database).
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "customers": {c: 32 for c in CUSTOMERS.names},
    "sellers": {c: 32 for c in SELLERS.names},
    "products": {"product_id": 32, "product_category_name": 64},
    "categories": {"product_category_name": 64, "product_category_name_english": 64},
    "orders": {**{c: 32 for c in ORDERS.names}, "order_status": 16},
    "order_items": {"order_id": 32, "product_id": 32, "seller_id": 32, "shipping_limit_date": 32},
    "order_payments": {"order_id": 32, "payment_type": 16},
    "order_reviews": {
        "review_id": 32,
        "order_id": 32,
        "review_comment_title": 64,
        "review_comment_message": 256,
        "review_creation_date": 32,
        "review_answer_timestamp": 32,
    },
}

# Accepted Brazilian state codes for buyers.
BRAZIL_STATES = (
    "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO"
).split()

# Accepted values per silver column: buyer state, seller state (codes plus two spelled-out
# names), order status, payment type and review score.
ACCEPTED_VALUES: list[tuple[str, str, list]] = [
    ("customers", "customer_state", BRAZIL_STATES),
    ("sellers", "seller_state", BRAZIL_STATES + ["RIO DE JANEIRO", "RIO GRANDE DO SUL"]),
    ("orders", "order_status",
     ["approved", "canceled", "created", "delivered", "invoiced", "processing", "shipped", "unavailable"]),
    ("order_payments", "payment_type", ["boleto", "credit_card", "debit_card", "not_defined", "voucher"]),
    ("order_reviews", "review_score", [1, 2, 3, 4, 5]),
]

# Columns declared not-null on the silver tables (29 checks).
NOT_NULL: list[tuple[str, str]] = (
    [("customers", c) for c in CUSTOMERS.names]
    + [("sellers", c) for c in SELLERS.names]
    + [("products", "product_id"), ("products", "product_category_name")]
    + [("categories", c) for c in CATEGORIES.names]
    + [("orders", c) for c in ("order_id", "customer_id", "order_status", "order_purchase_timestamp")]
    + [("order_items", c) for c in ("order_id", "order_item_id", "product_id", "seller_id",
                                    "shipping_limit_date", "price", "freight_value")]
    + [("order_payments", "order_id"), ("order_payments", "payment_type")]
    + [("order_reviews", c) for c in ("review_id", "order_id", "review_score")]
)

# Columns declared unique on the silver tables (7 checks).
UNIQUE: list[tuple[str, str]] = [
    ("customers", "customer_id"),
    ("sellers", "seller_id"),
    ("products", "product_id"),
    ("categories", "product_category_name"),
    ("categories", "product_category_name_english"),
    ("orders", "order_id"),
    ("order_reviews", "review_id"),
]

# Declared relationships (child table, child column, parent table, parent column, severity).
RELATIONSHIPS: list[tuple[str, str, str, str, str]] = [
    ("orders", "customer_id", "customers", "customer_id", "error"),
    ("order_items", "order_id", "orders", "order_id", "error"),
    ("order_items", "product_id", "products", "product_id", "error"),
    ("order_items", "seller_id", "sellers", "seller_id", "error"),
    ("order_payments", "order_id", "orders", "order_id", "error"),
    ("order_reviews", "order_id", "orders", "order_id", "error"),
    ("products", "product_category_name", "categories", "product_category_name", "warn"),
]
