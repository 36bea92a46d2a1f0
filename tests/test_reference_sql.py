"""Every query with reference SQL returns the same rows as that SQL run in DuckDB,
on the regular extract and on the extract with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from marketlake.operators.reference import reference_sql
from marketlake.plans import checks, landing, models, operations, reports, storage

from .conftest import assert_same_rows, duck

PLAN_MODULES = (models, checks, reports, landing, storage, operations)
STATEMENTS = reference_sql()


def plan(name):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, name, folder):
    import os

    source_dir = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{folder}"
    df = plan(name)(spark, source_dir)
    got = df.collect()
    con = duck(source_dir)
    rel = con.sql(STATEMENTS[name])
    want = rel.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert_same_rows(got, want, df.columns)
