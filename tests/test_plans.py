"""Physical plans: no Python in the hot path, pruned scans, narrow rule matching."""

import pytest

from ledgerlake.operators import dedup
from ledgerlake.plans import ledger_jobs, statement_jobs
from ledgerlake.sources import tables
from ledgerlake.streaming import statement_stream


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_stays_in_the_jvm(spark, small_tables):
    p = plan(statement_jobs.normalize_statements(spark, small_tables))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_rule_matching_is_narrow(spark, small_tables):
    p = plan(ledger_jobs.match_longest_rule(spark, small_tables))
    assert "hashpartitioning" not in p and "NestedLoopJoin" not in p and "SortMergeJoin" not in p


def test_ledger_side_reads_only_key_columns(spark, small_tables):
    df = statement_jobs.dedup_against_ledger(spark, small_tables)
    text = df._jdf.queryExecution().executedPlan().toString()
    ledger_scans = [line for line in text.splitlines() if "ledger_entries" in line and "ReadSchema" in line]
    assert ledger_scans
    for line in ledger_scans:
        schema = line[line.index("ReadSchema"):]
        assert "bank" not in schema and "owner" not in schema and "category" not in schema


@pytest.fixture
def no_small_tables(spark):
    """Tables as small as these are joined like large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_ledger_keys_are_shuffled_once(spark, small_tables, no_small_tables):
    ledger = tables.ledger_entries(spark, small_tables)
    p = plan(dedup.dedup_against_ledger(statement_jobs.normalize_statements(spark, small_tables), ledger, max_broadcast_keys=0))
    assert p.count("Exchange hashpartitioning") == 2  # the batch and the ledger


def test_micro_batch_is_shuffled_once(spark, small_tables, no_small_tables):
    lines, ledger = tables.statement_rows(spark, small_tables), tables.ledger_entries(spark, small_tables)
    earlier = statement_jobs.normalize_statements(spark, small_tables)
    p = plan(statement_stream.new_rows_of_batch(lines, ledger, earlier))
    assert p.count("Exchange hashpartitioning") == 2  # the batch, and the earlier rows it could repeat
