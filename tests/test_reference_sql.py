"""Every query with a fixed answer agrees with its reference SQL on the small and odd tables."""

import pytest

from ledgerlake.plans import inbox_jobs, ledger_jobs, reference_sql, rule_jobs, statement_jobs
from ledgerlake.testing import diff, duckdb_rows

MODULES = (statement_jobs, ledger_jobs, rule_jobs, inbox_jobs)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_small_tables(spark, small_tables, name):
    got = [tuple(r) for r in job(name)(spark, small_tables).collect()]
    assert diff(got, duckdb_rows(small_tables, reference_sql.ALL[name])) == ""


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_odd_tables(spark, odd_tables, name):
    got = [tuple(r) for r in job(name)(spark, odd_tables).collect()]
    assert diff(got, duckdb_rows(odd_tables, reference_sql.ALL[name])) == ""
