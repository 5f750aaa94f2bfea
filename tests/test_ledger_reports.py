"""Ledger reports on small made-up ledgers with answers worked out by hand."""

from decimal import Decimal

from ledgerlake.operators import classify, ledger
from ledgerlake.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA, RULE_SCHEMA


def rows(spark, *found):
    return spark.createDataFrame([tuple((dict.fromkeys(LEDGER_COLUMNS) | r)[c] for c in LEDGER_COLUMNS) for r in found], LEDGER_SCHEMA)


def spend(month, value, category="Food", owner="Eva"):
    return {"owner": owner, "category": category, "settlement_period": month, "value": value}


def test_budget_drift(spark):
    table = rows(
        spark,
        *[spend(f"{m:02d}-2023", -10.0) for m in range(1, 7)],
        spend("07-2023", -15.0),  # exactly 1.5 times the average
        spend("08-2023", -20.0),
        spend("08-2023", 500.0),
        spend("08-2023", -1.0, category=None),
        spend("13-2023", -900.0),
        spend("05-2023", -900.0, owner="Rui"),
        spend("06-2023", -9000.0, owner="Rui"),
    )
    found = {(r["owner"], r["category"], r["settlement_period"]): (r["spend"], round(r["trailing_average"], 6)) for r in ledger.category_budget_drift(table).collect()}
    assert found == {("Eva", "Food", "08-2023"): (Decimal("20.00"), round(65 / 6, 6)), ("Eva", None, "08-2023"): (Decimal("1.00"), 0.0)}


def test_rule_coverage(spark):
    rules = spark.createDataFrame([("1", "bus", "Travel", None), ("2", "BUS ticket", "Travel", None), ("3", "", "x", None), ("4", None, "x", None)], RULE_SCHEMA)
    table = rows(spark, *[{"settlement_period": p, "description": d} for p, d in [("01-2023", "Bus Ticket 1"), ("01-2023", "rent"), ("02-2023", "rent"), (None, "bus"), (None, None)]])
    found = {r["settlement_period"]: (r["rows"], r["matched"], r["share"]) for r in classify.rule_coverage_by_period(table, classify.RuleMatcher(rules)).collect()}
    assert found == {"01-2023": (2, 1, 0.5), "02-2023": (1, 0, 0.0), None: (2, 1, 0.5)}
