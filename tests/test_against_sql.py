"""Every report with result SQL equals that SQL run by DuckDB over the same Parquet tables."""

import pytest

from compare import diff
from salesmart import runs, sql

NAMES = [n for n in sql.available() if hasattr(runs, n)]


@pytest.mark.parametrize("name", NAMES)
def test_matches_result_sql(spark, tables, name):
    assert diff(getattr(runs, name)(spark, tables), tables, sql.result_sql(name)) is None


@pytest.mark.parametrize("name", NAMES)
def test_matches_result_sql_on_odd_rows(spark, odd_tables, name):
    assert diff(getattr(runs, name)(spark, odd_tables), odd_tables, sql.result_sql(name)) is None
