"""Index of the reference SQL statements, keyed by the query each one states."""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the raw tables registered under their extract names."""
    from ..plans import landing_sql, operations_sql
    from . import baskets_sql, gold_sql, history_sql, quality_sql, reports_sql, silver_sql

    out: dict[str, str] = {}
    for module in (silver_sql, gold_sql, quality_sql, reports_sql, baskets_sql, history_sql, landing_sql, operations_sql):
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out
