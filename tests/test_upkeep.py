"""Repairs, migrations, gaps and corrections of a stored ledger, with expected rows."""

from decimal import Decimal

import pytest

from ledgerlake.operators import ledger as ledger_ops
from ledgerlake.operators.classify import RuleMatcher
from ledgerlake.operators.dedup import ledger_key_collisions
from ledgerlake.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA

CARD = "cartão de crédito"


@pytest.fixture
def ledger_of(spark):
    def make(*rows):
        base = dict.fromkeys(LEDGER_COLUMNS) | {"value": -10.0, "date": "2024-01-15", "description": "SHOP", "installment": "1/1", "bank": "B", "doc_type": "conta corrente", "owner": "Ana"}
        full = [base | {"txn_id": f"t{i}"} | row for i, row in enumerate(rows)]
        return spark.createDataFrame([tuple(r[c] for c in LEDGER_COLUMNS) for r in full], LEDGER_SCHEMA)

    return make


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_a_far_too_long_installment_number_is_ignored(ledger_of):
    ledger = ledger_of({"doc_type": CARD, "installment": "9" * 40 + "/3"}, {"doc_type": CARD, "installment": "2/2"})
    assert rows(ledger_ops.installment_schedule(ledger), "txn_id", "installment_no") == [("t1", 2)]
