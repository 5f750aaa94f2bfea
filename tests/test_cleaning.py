"""Field cleaning on hand-made lines, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.constants import HOMOGLYPHS_FROM, HOMOGLYPHS_TO
from ledgerlake.operators import cleaning
from ledgerlake.schemas import STATEMENT_ROW_SCHEMA

T0 = dt.datetime(2024, 5, 1)

# Names, banks, amounts and descriptions in these lines are made up for the test.


def line(spark, **cells):
    base = {
        "amount": "10.00",
        "date": "2024-03-10",
        "description": "Corner bakery",
        "installments": "1/1",
        "category": "",
        "bank": "banco azul",
        "doc_type": "bank statement",
        "owner": "ANA LIMA",
        "extraction_date": "2024-03-11",
        "payment_date": "2024-03-10",
    }
    base.update(cells)
    return ("inbox/a.csv", 2, *[base[c] for c in STATEMENT_ROW_SCHEMA.fieldNames()[2:12]], T0)


def frame(spark, lines):
    return spark.createDataFrame(lines, STATEMENT_ROW_SCHEMA)


@pytest.mark.parametrize(
    "date,inst,doc,expected",
    [
        ("2023-08-31", "12/12", "credit card statement", "07-2024"),
        ("2023-12-01", "2/2", "credit card statement", "01-2024"),
        ("31-08-2023", "+6/10", "credit card statement", "01-2024"),
        ("2023-08-31", "14/24", "voucher", "08-2023"),
        ("2023-08-31", "100000000000000000/2", "credit card statement", "11-8333333333335356"),
        ("2024-03-10", "3", "credit card statement", "03-2024"),
        ("2024-03-10", "1/2/3", "credit card statement", "03-2024"),
        ("2024-03-10", "", "credit card statement", "03-2024"),
        ("2024-03-10", "3/x", "credit card statement", "05-2024"),
        ("2024-01-10", "0/5", "credit card statement", "12-2023"),
        ("2024-13-01", "1/1", "credit card statement", "01-2025"),
        ("2024-03-10", "3/5", "Cartão de Crédito", "03-2024"),
        ("10/03/2024", "1/1", "bank statement", None),
        ("", "1/1", "bank statement", None),
        ("2024-ab-01", "1/1", "bank statement", None),
    ],
)
def test_settlement_periods(spark, date, inst, doc, expected):
    df = frame(spark, [line(spark, date=date, installments=inst, doc_type=doc)])
    assert cleaning.settlement_periods(df).first()["settlement_period"] == expected


@pytest.mark.parametrize(
    "raw,value",
    [
        ("R$ 12,50", 12.5),
        ("-R$ 3", -3.0),
        ("1 200,5", 1200.5),
        ("1,234", 1.234),
        ("  45,10\t", 45.1),
        ("1e3", 1000.0),
        ("1.234,56", None),
        ("r$ 5", None),
        ("nan", None),
        ("inf", None),
        ("n/a", None),
        ("--", None),
        ("", None),
        ("1e999", None),
        ("1d", None),
    ],
)
def test_parse_amounts(spark, raw, value):
    df = frame(spark, [line(spark, amount=raw)])
    assert cleaning.parse_amounts(df).first()["value"] == value


@pytest.mark.parametrize(
    "raw,bank",
    [("c6bank", "C6Bank"), ("ITAÚ", "Itaú"), ("x9 pay", "X9 Pay"), ("PÊRA BANK", "Pêra Bank"), ("banco do vale", "Banco Do Vale"), ("", "")],
)
def test_titlecase_banks(spark, raw, bank):
    df = frame(spark, [line(spark, bank=raw)])
    assert cleaning.titlecase_banks(df).first()["bank"] == bank


@pytest.mark.parametrize(
    "raw,owner",
    [("ANA LIMA", "Ana"), ("ana-maria SOUZA", "Ana-Maria"), ("LUÍSA  reis", "Luísa"), ("bia m. prado", "Bia"), ("   ", ""), (None, "")],
)
def test_owner_names(spark, raw, owner):
    df = frame(spark, [line(spark, owner=raw)])
    assert cleaning.extract_owner_names(df).first()["owner"] == owner


def test_reformat_dates(spark):
    cases = [("2024-1-5", "5-1-2024"), ("05-01-2024", "05-01-2024"), ("2024/01/05", "2024/01/05"), ("date", "date")]
    for raw, want in cases:
        df = frame(spark, [line(spark, extraction_date=raw, payment_date=" ")])
        got = cleaning.reformat_dates(df).first()
        assert got["extraction_date"] == want
        assert got["payment_date"] is None


def test_map_doc_types(spark):
    cases = [("Bank Statement", "conta corrente"), ("CREDIT CARD STATEMENT", "cartão de crédito"), ("Cartão de Crédito", "Cartão de Crédito"), ("voucher", "voucher"), (None, "")]
    for raw, want in cases:
        assert cleaning.map_doc_types(frame(spark, [line(spark, doc_type=raw)])).first()["doc_type"] == want


def test_fold_homoglyphs_is_position_by_position_and_idempotent(spark):
    text = HOMOGLYPHS_FROM + " ação ΩЖ"
    df = frame(spark, [line(spark, description="\t" + text + " ")])
    folded = cleaning.fold_descriptions(df).first()["description"]
    assert folded == HOMOGLYPHS_TO + " ação ΩЖ"
    again = cleaning.fold_descriptions(df.withColumn("description", F.lit(folded))).first()["description"]
    assert again == folded


def test_trim_fields_strips_unicode_space_and_fills_absent(spark):
    df = frame(spark, [line(spark, description="  a  b \t", category=None)])
    out = cleaning.trim_fields(df).first()
    assert out["description"] == "a  b"
    assert out["category"] == ""


def test_outcomes_in_order(spark):
    df = frame(
        spark,
        [
            line(spark, amount=None),
            line(spark, amount="oops", description="ajuste reconciliation_difference"),
            # look-alike letters in the marker, spelled with Greek capitals (made up for the test)
            line(spark, description="RΕCΟNCILIATIΟN_DIFFERENCE"),
            line(spark, amount="1.234,56"),
            line(spark, amount="5"),
        ],
    )
    outcomes = [r["_outcome"] for r in cleaning.with_outcome(df).collect()]
    assert outcomes == ["short_row", "reconciliation", "reconciliation", "bad_amount", "accepted"]
    rejects = cleaning.reject_malformed_rows(df).collect()
    assert sorted(r["reason"] for r in rejects) == ["bad_amount", "short_row"]
    assert cleaning.normalize_statements(df).count() == 1
    assert cleaning.drop_reconciliation_rows(df).count() == 3


def test_normalized_row(spark):
    dirty = line(spark, amount=" R$ 1 950,75 ", date="5-11-2023", description="\tSchool fees\u00a0", installments="10/11",
                 category="", bank="norte sul", doc_type="Credit Card Statement", owner="  EVA-LU melo", extraction_date="2023-11-9",
                 payment_date="")
    r = cleaning.normalize_statements(frame(spark, [dirty])).first().asDict()
    assert (r["value"], r["date"], r["description"], r["installment"]) == (1950.75, "5-11-2023", "School fees", "10/11")
    assert (r["bank"], r["owner"], r["doc_type"]) == ("Norte Sul", "Eva-Lu", "cartão de crédito")
    assert (r["extraction_date"], r["payment_date"], r["settlement_period"]) == ("9-11-2023", None, "08-2024")
