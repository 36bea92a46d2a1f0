"""Split silver tables into rows that pass the declared row checks and rows set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import ACCEPTED_VALUES, NOT_NULL, RELATIONSHIPS
from .quality import chronology_violated

#: Parents before the tables that refer to them.
BUILD_ORDER = ["customers", "sellers", "products", "categories", "orders", "order_items", "order_payments", "order_reviews"]
REASONS = "broken_checks"


def parent_links(table: str) -> list[tuple[str, str, str]]:
    """(column, parent table, parent column) of the table's relationships that are errors."""
    return [(column, parent, key) for child, column, parent, key, severity in RELATIONSHIPS if child == table and severity == "error"]


def row_rules(table: str) -> dict[str, F.Column]:
    """What each row check of a silver table finds wrong, by the check's name."""
    rules = {f"not_null:{c}": F.col(c).isNull() for t, c in NOT_NULL if t == table}
    rules |= {f"accepted_values:{c}": ~F.col(c).isin(values) for t, c, values in ACCEPTED_VALUES if t == table}
    if table == "order_items":
        rules["price_non_negative"] = F.col("price") < 0
    if table == "orders":
        rules["order_chronology"] = chronology_violated()
    return rules


def with_broken_checks(table: str, rows: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """The rows with `broken_checks`: names of the row checks they break, empty if none.

    kept: the parent tables without the rows set aside, so that a row goes with its parent.
    A missing key breaks no relationship. Every row is returned once.
    """
    found = [F.when(F.coalesce(wrong, F.lit(False)), F.lit(name)) for name, wrong in row_rules(table).items()]
    for column, parent, key in parent_links(table):
        known = kept[parent].select(F.col(key).alias(column), F.lit(True).alias(f"has {column}")).where(F.col(column).isNotNull()).distinct()
        rows = rows.join(known, column, "left")
        found.append(F.when(F.col(column).isNotNull() & F.col(f"has {column}").isNull(), F.lit(f"relationships:{column}")))
    flags = [f"has {column}" for column, _, _ in parent_links(table)]
    return rows.withColumn(REASONS, F.array_compact(F.array(*found))).drop(*flags)
