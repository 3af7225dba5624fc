"""Each query with a DuckDB statement returns the statement's rows.

The statements restate the results in plain SQL over the same tables; they
run on the smallest scale and on the small tables with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from gridflow import jobs, duckdb_sql
from tests import compare

CHECKED = sorted(n for n in duckdb_sql.all_sql() if hasattr(jobs, n))


def test_every_statement_has_a_job():
    assert set(CHECKED) == set(duckdb_sql.all_sql())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_matches_sql(spark, data_dir, name, folder):
    tables = str(data_dir / folder)
    result = getattr(jobs, name)(spark, tables)
    assert compare.diff(result, tables, duckdb_sql.all_sql()[name]) == []
