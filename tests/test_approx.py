"""Approximate reports stay inside their stated error bounds (checked against exact values)."""

import math
from collections import Counter, defaultdict

from ledgerlake.operators import classify
from ledgerlake.operators import ledger as ledger_ops
from ledgerlake.plans import ledger_jobs
from ledgerlake.sources import tables


def test_distinct_descriptions_within_five_percent(spark, small_tables, odd_tables):
    for folder in (small_tables, odd_tables):
        led = tables.ledger_entries(spark, folder)
        exact = defaultdict(set)
        rows = Counter()
        for r in led.select("settlement_period", "description").collect():
            exact[r[0]].add(r[1])
            rows[r[0]] += 1
        for r in ledger_ops.approx_distinct_descriptions_by_period(led).collect():
            true = len(exact[r["settlement_period"]])
            assert r["rows"] == rows[r["settlement_period"]]
            assert abs(r["distinct_descriptions"] - true) <= 0.05 * true


def test_quantiles_within_one_percent_of_rank(spark, small_tables, odd_tables):
    for folder in (small_tables, odd_tables):
        led = tables.ledger_entries(spark, folder)
        values = defaultdict(list)
        for r in led.select("category", "value").collect():
            values[r[0]].append(r[1])
        for r in ledger_ops.approx_value_quantiles_by_category(led).collect():
            vals = sorted(values[r["category"]])
            n = len(vals)
            assert r["rows"] == n
            for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
                target = math.ceil(q * n)
                slack = max(1, 0.01 * n)
                positions = [i + 1 for i, v in enumerate(vals) if v == got]
                assert positions and min(abs(p - target) for p in positions) <= slack


def test_frequent_unmatched_descriptions(spark, small_tables, odd_tables):
    for folder in (small_tables, odd_tables):
        led = tables.ledger_entries(spark, folder)
        matcher = classify.RuleMatcher(tables.category_rules(spark, folder))
        freq = Counter(r[0] for r in classify.unmatched_transactions(led, matcher).select("description").collect())
        n = sum(freq.values())
        got = {r["description"]: r["estimated_rows"] for r in ledger_jobs.approx_top_unmatched_descriptions(spark, folder).collect()}
        for d, f in freq.items():
            if f >= 0.01 * n:
                assert d in got
        for d, est in got.items():
            assert freq[d] >= 0.005 * n
            assert abs(est - freq[d]) <= 0.005 * n
