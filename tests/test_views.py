"""SQL over the registered warehouse views gives the models' rows."""

from __future__ import annotations

import os

from marketlake.plans import models
from marketlake.plans.views import register_views


def test_views_answer_sql(spark):
    source = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.01"
    names = register_views(spark, source)
    assert {"bronze_orders", "silver_orders", "dim_time", "fact_orders", "current_order_items"} <= set(names)
    by_status = spark.sql(
        "select order_status, count(*) as n from fact_orders group by order_status").collect()
    assert sum(r.n for r in by_status) == models.fact_orders(spark, source).count()
    joined = spark.sql("""
        select count(*) as n from fact_orders f join dim_time t on t.timestamp = f.order_purchase_timestamp
    """).first().n
    assert joined == models.fact_orders(spark, source).count()
