"""Data-quality checks as violation DataFrames, and a suite that grades them.

A check returns what is wrong (offending rows, repeated values, unknown values) and
an empty result means it passes. Row rules on one table are fused into a single
aggregation per table; keyed checks aggregate before they shuffle, so a hot value
is counted map-side instead of being sent whole to one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import ACCEPTED_VALUES, MAX_LENGTHS, NOT_NULL, RELATIONSHIPS, SOURCES, UNIQUE


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _by_table(pairs):
    grouped: dict[str, list[str]] = {}
    for table, column in pairs:
        grouped.setdefault(table, []).append(column)
    return grouped


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of each declared not-null column; one scan per table. '' is not NULL."""
    frames = []
    for table, columns in _by_table(NOT_NULL).items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        frames.append(
            counts.unpivot([], columns, "column_name", "failures").select(
                F.lit(table).alias("table_name"), "column_name", F.col("failures").cast("bigint")
            )
        )
    return _union(frames)


def _column_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) pairs of several columns in one scan, NULL values dropped."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Each non-NULL value held by more than one row of a declared unique column.

    All unique columns of a table are checked in one scan and one aggregation.
    """
    frames = []
    for table, columns in _by_table(UNIQUE).items():
        frames.append(
            _column_values(tables[table], columns)
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), "column_name", "value", "occurrences")
        )
    return _union(frames)


def check_accepted_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Each distinct non-NULL value outside its accepted list, case-sensitive, with its rows."""
    frames = []
    for table, column, values in ACCEPTED_VALUES:
        c = F.col(column)
        frames.append(
            tables[table]
            .where(c.isNotNull() & ~c.isin(values))
            .groupBy(c.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")
        )
    return _union(frames)


def check_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """Child values with no parent across the declared relationships; NULL passes.

    All foreign-key columns of a child table are read in one scan and counted per
    (column, value) before one anti-join against the matching parent keys.
    """
    frames = []
    children: dict[str, list[tuple[str, str, str]]] = {}
    for child, column, parent, parent_column, _severity in RELATIONSHIPS:
        children.setdefault(child, []).append((column, parent, parent_column))
    for child, links in children.items():
        counts = (
            _column_values(tables[child], [c for c, _p, _pc in links])
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parents = _union(
            [
                tables[parent].select(
                    F.lit(column).alias("column_name"), F.col(parent_column).cast("string").alias("value")
                ).where(F.col("value").isNotNull())
                for column, parent, parent_column in links
            ]
        )
        frames.append(
            counts.join(parents, ["column_name", "value"], "left_anti").select(
                F.lit(child).alias("table_name"), "column_name", "value", "rows"
            )
        )
    return _union(frames)


def check_price_non_negative(items: DataFrame) -> DataFrame:
    """Silver item rows with a negative price; zero and NULL pass."""
    return items.where(F.col("price") < F.lit(0).cast("decimal(10,2)"))


def order_totals(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order present on both sides: item total (price + freight) and payment total.

    Both sides are summed per order before the join (partial sums map-side), in exact
    decimals. An item with a NULL amount adds nothing.
    """
    amount = items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("total_amount"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("total_payment"))
    return amount.join(paid, "order_id", "inner")


def check_payments_match_items(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose item and payment totals differ by more than one cent."""
    totals = order_totals(items, payments)
    diff = F.abs(F.col("total_amount") - F.col("total_payment"))
    return totals.where(diff > F.lit(0.01).cast("decimal(3,2)")).select("order_id", "total_amount", "total_payment")


def chronology_violated() -> F.Column:
    """A milestone before an earlier one; a NULL side or a tie never fails."""
    purchase = F.col("order_purchase_timestamp")
    approved = F.col("order_approved_at")
    carrier = F.col("order_delivered_carrier_date")
    delivered = F.col("order_delivered_customer_date")
    rules = [delivered < purchase, carrier < purchase, approved < purchase, carrier < approved, delivered < carrier]
    return reduce(lambda a, b: a | b, [F.coalesce(r, F.lit(False)) for r in rules])


def check_order_chronology(orders: DataFrame) -> DataFrame:
    """Orders whose delivery milestones are out of order, once each."""
    return orders.where(chronology_violated())


def check_primary_key(raw: dict[str, DataFrame]) -> DataFrame:
    """Source key values held by more than one row or with a NULL part, per raw table."""
    frames = []
    for name, source in SOURCES.items():
        key = [F.col(c) for c in source.key]
        any_null = reduce(lambda a, b: a | b, [c.isNull() for c in key])
        counted = (
            raw[name]
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias("rows"))
            .where((F.col("rows") > 1) | any_null)
        )
        frames.append(
            counted.select(
                F.lit(source.file).alias("table_name"),
                F.array(*[F.col(c).cast("string") for c in source.key]).alias("key_values"),
                "rows",
            )
        )
    return _union(frames)


def check_max_length(raw: dict[str, DataFrame]) -> DataFrame:
    """Per text column with values over its declared limit: limit, rows over it, longest.

    Length counts Unicode code points. One aggregation per table covers all its columns.
    """
    frames = []
    for name, limits in MAX_LENGTHS.items():
        table = SOURCES[name].file
        aggs = []
        for column, limit in limits.items():
            n = F.length(F.col(column))
            aggs += [F.count_if(n > limit).alias(f"{column}__failures"), F.max(n).alias(f"{column}__longest")]
        stats = raw[name].agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.lit(limit).alias("max_chars"),
                    F.col(f"{column}__failures").cast("bigint").alias("failures"),
                    F.col(f"{column}__longest").cast("int").alias("longest"),
                )
                for column, limit in limits.items()
            ]
        )
        frames.append(
            stats.select(F.inline(rows))
            .where(F.col("failures") > 0)
            .select(F.lit(table).alias("table_name"), "column_name", "max_chars", "failures", "longest")
        )
    return _union(frames)


SUITE_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("severity", T.StringType()),
    ]
)


def declared_checks() -> list[tuple[str, str, str, str]]:
    """The 51 declared checks as (check, table, column, severity)."""
    rows = [("not_null", t, c, "error") for t, c in NOT_NULL]
    rows += [("unique", t, c, "error") for t, c in UNIQUE]
    rows += [("accepted_values", t, c, "error") for t, c, _ in ACCEPTED_VALUES]
    rows += [("relationships", child, c, sev) for child, c, _p, _pc, sev in RELATIONSHIPS]
    rows += [
        ("price_non_negative", "order_items", "", "error"),
        ("payments_match_items", "order_items", "", "error"),
        ("order_chronology", "orders", "", "error"),
    ]
    return rows


def _row_rule_counts(table: str, df: DataFrame) -> DataFrame | None:
    """Failures of every row rule on one table from a single aggregation: not-null
    counts, distinct values outside the accepted list, negative prices and
    out-of-order milestones."""
    rules: list[tuple[str, str, F.Column]] = []
    rules += [("not_null", c, F.count_if(F.col(c).isNull())) for t, c in NOT_NULL if t == table]
    for t, c, values in ACCEPTED_VALUES:
        if t == table:
            col = F.col(c)
            rules.append(("accepted_values", c, F.count_distinct(F.when(col.isNotNull() & ~col.isin(values), col))))
    if table == "order_items":
        rules.append(("price_non_negative", "", F.count_if(F.col("price") < F.lit(0).cast("decimal(10,2)"))))
    if table == "orders":
        rules.append(("order_chronology", "", F.count_if(chronology_violated())))
    if not rules:
        return None
    stats = df.agg(*[expr.alias(f"r{i}") for i, (_c, _col, expr) in enumerate(rules)])
    rows = F.array(
        *[
            F.struct(
                F.lit(check).alias("check"),
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(f"r{i}").cast("bigint").alias("failures"),
            )
            for i, (check, column, _e) in enumerate(rules)
        ]
    )
    return stats.select(F.inline(rows))


def quality_suite(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Grade every declared check pass, warn or fail.

    failures counts what each check returns: offending rows for not-null, relationships,
    price and chronology; distinct repeated values for unique; distinct bad values for
    accepted values; orders for the payment reconciliation. Row rules of a table share
    one scan; unique and relationship checks share one scan per table.
    """
    row_rules = [f for f in (_row_rule_counts(t, df) for t, df in tables.items()) if f is not None]
    counts = _union(
        row_rules
        + [
            check_unique(tables)
            .groupBy("table_name", "column_name")
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit("unique").alias("check"), "table_name", "column_name", "failures"),
            check_relationships(tables)
            .groupBy("table_name", "column_name")
            .agg(F.sum("rows").alias("failures"))
            .select(F.lit("relationships").alias("check"), "table_name", "column_name", "failures"),
            check_payments_match_items(tables["order_items"], tables["order_payments"])
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(
                F.lit("payments_match_items").alias("check"),
                F.lit("order_items").alias("table_name"),
                F.lit("").alias("column_name"),
                "failures",
            ),
        ]
    ).select("check", "table_name", "column_name", F.col("failures").cast("bigint"))
    declared = spark.createDataFrame(declared_checks(), SUITE_SCHEMA)
    failures = F.coalesce(F.col("failures"), F.lit(0).cast("bigint"))
    return declared.join(counts, ["check", "table_name", "column_name"], "left").select(
        "check",
        "table_name",
        "column_name",
        "severity",
        failures.alias("failures"),
        F.when(failures == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail").alias("status"),
    )


class QualitySuiteFailed(RuntimeError):
    """At least one error-severity check found failures."""


def raise_if_failed(graded: DataFrame) -> DataFrame:
    """Raise when any check's status is 'fail'; warnings do not fail the suite."""
    failed = [r["check"] + ":" + r["table_name"] + "." + r["column_name"]
              for r in graded.where(F.col("status") == "fail").select("check", "table_name", "column_name").collect()]
    if failed:
        raise QualitySuiteFailed("failed checks: " + ", ".join(sorted(failed)))
    return graded
