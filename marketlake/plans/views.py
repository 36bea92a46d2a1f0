"""The warehouse as Spark SQL views, for analysts who query tables by name.

`register_views(spark, source_dir)` defines temporary views over the extracts:
bronze_* (raw copies), silver_* (cleaned), dim_* and fact_orders (gold) and
current_order_items. They are lazy plans, so a query over a view is optimised with
the model's own filters and projections; nothing is computed until a query runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..operators import gold
from ..schemas import SOURCES
from .inputs import Inputs


def register_views(spark: SparkSession, source_dir: str) -> list[str]:
    """Define the warehouse views in the session; returns their names."""
    i = Inputs(spark, source_dir)
    views = {source.bronze: i.raw(name) for name, source in SOURCES.items()}
    views["bronze_weather"] = i.raw("weather")
    views.update({f"silver_{name}": df for name, df in i.silver_tables().items()})
    views.update(
        {
            "dim_customer": gold.dim_customer(i.customers),
            "dim_seller": gold.dim_seller(i.sellers),
            "dim_product": i.dim_product,
            "dim_payment": gold.dim_payment(i.order_payments),
            "dim_time": gold.dim_time(i.orders),
            "fact_orders": gold.fact_orders(i.orders, i.order_items, i.order_payments, i.order_reviews),
            "current_order_items": i.current_items,
        }
    )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
