"""Origins of labels, changes of rules, near misses, forecasts and retractions, with expected rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import cleaning, dedup, label_history, near_misses
from ledgerlake.operators.classify import RuleMatcher
from ledgerlake.operators.forecast import committed_spend
from ledgerlake.operators.rules import rule_versions, rules_as_of
from ledgerlake.plans import retraction
from ledgerlake.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA, RULE_SCHEMA
from ledgerlake.session import new_work_dir
from ledgerlake.sources import tables
from ledgerlake.sources.ledger_store import LedgerStore

CARD = "cartão de crédito"
EDITS = "edit_id long, at long, txn_id string, set_fields array<string>, category string"
REQUESTS = "request_id long, at long, action string, rule_id string, set_fields array<string>, description string, manual_category string, manual_subcategory string"


@pytest.fixture
def ledger_of(spark):
    def make(*rows):
        base = dict.fromkeys(LEDGER_COLUMNS) | {"value": -10.0, "date": "2024-11-15", "description": "SHOP", "installment": "", "bank": "B", "doc_type": CARD, "owner": "Ana"}
        full = [base | {"txn_id": f"t{i}", "classification_review_status": "reviewed"} | row for i, row in enumerate(rows)]
        return spark.createDataFrame([tuple(r[c] for c in LEDGER_COLUMNS) for r in full], LEDGER_SCHEMA)

    return make


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or ["*"])).collect()), key=str)


def at(seconds):
    return dt.datetime.fromtimestamp(seconds)


def test_versions_hold_exactly_what_the_table_as_of_a_moment_holds(spark, small_tables):
    rules, requests = tables.category_rules(spark, small_tables), tables.rule_requests(spark, small_tables)
    versions = rule_versions(rules, requests, bucket_seconds=7 * 86_400).cache()
    times = [r[0] for r in requests.select("requested_at").distinct().orderBy("requested_at").collect()]
    for moment in (times[0], times[len(times) // 2], times[-1]):
        t = F.lit(moment)
        held = versions.where((F.col("valid_from").isNull() | (F.col("valid_from") <= t)) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
        assert rows(held.drop("valid_from", "valid_to")) == rows(rules_as_of(rules, requests, moment))


def test_origins_of_labels(spark, ledger_of):
    rules = spark.createDataFrame([("r1", "shop", "Casa", None), ("r2", "cafe", None, None)], RULE_SCHEMA)
    log = [(1, 100, "update", "r1", ["manual_category"], None, "Lazer", None), (2, 200, "delete", "r1", None, None, None, None), (3, 300, "add", "r3", None, "Shop", "Pets", None)]
    requests = spark.createDataFrame(log, REQUESTS).withColumn("requested_at", F.timestamp_seconds("at"))
    moments = [(50, "Casa"), (100, "Lazer"), (100, "Casa"), (250, "Lazer"), (300, "Pets"), (None, "Pets")]
    ledger = ledger_of(
        *[{"ingested_at": t and at(t), "category": c} for t, c in moments],
        {"txn_id": "cafe", "description": "Cafe", "ingested_at": at(50)},
        {"txn_id": "edited", "category": "Casa", "ingested_at": at(50)},
        {"txn_id": "pending", "classification_review_status": "pending"},
    )
    edits = spark.createDataFrame([(1, 5, "edited", ["category"], "X"), (2, 5, "edited", ["category"], None), (3, 9, "edited", ["owner"], "Y")], EDITS)
    edits = edits.withColumn("edited_at", F.timestamp_seconds("at"))
    assert rows(label_history.explain_labels(ledger, edits, rule_versions(rules, requests))) == sorted([
        ("cafe", None, "unknown", None, None, None),
        ("edited", None, "edit", 2, None, None),
        ("t0", "Casa", "rule", None, "r1", "shop"),
        ("t1", "Lazer", "rule", None, "r1", "shop"),
        ("t2", "Casa", "unknown", None, None, None),
        ("t3", "Lazer", "unknown", None, None, None),
        ("t4", "Pets", "rule", None, "r3", "Shop"),
        ("t5", "Pets", "unknown", None, None, None),
    ], key=str)


def test_changed_rules_relabel_all_but_rows_labelled_by_hand(spark, ledger_of):
    old = spark.createDataFrame([("a", "shop", "Casa", ""), ("b", "gone", "Casa", None), ("c", "same", "Casa", "")], RULE_SCHEMA)
    new = spark.createDataFrame([("a", "shop", "Lazer", None), ("c", "same", "Casa", None), ("d", "fresh", "Pets", "Dog")], RULE_SCHEMA)
    texts = ["Shop", "Shop", "gone", "same", "fresh", "fresh", "nothing"]
    ledger = ledger_of(*[{"description": d, "category": "old", "subcategory": "old"} for d in texts]).withColumn(
        "classification_review_status", F.when(F.col("txn_id") == "t5", "Reviewed").otherwise("reviewed")
    )
    edits = spark.createDataFrame([(1, 1, "t1", ["subcategory"], None), (2, 1, "t0", ["owner"], None), (3, 1, "t4", None, None)], EDITS)
    after = label_history.relabel_after_rule_changes(ledger, edits, RuleMatcher(old), RuleMatcher(new))
    assert rows(after, "txn_id", "category", "subcategory", "outcome") == [
        ("t0", "Lazer", "old", "relabelled"),
        ("t1", "old", "old", "protected"),
        ("t2", "old", "old", "kept"),
        ("t3", "old", "old", "kept"),
        ("t4", "Pets", "Dog", "relabelled"),
        ("t5", "old", "old", "kept"),
        ("t6", "old", "old", "kept"),
    ]
    assert after.columns == [*LEDGER_COLUMNS, "outcome", "rule_id"]
    unchanged = label_history.relabel_after_rule_changes(ledger, edits, RuleMatcher(old), RuleMatcher(old))
    assert unchanged.where("outcome <> 'kept'").isEmpty()


def one_edit_away(pattern, text):
    """Whether ``pattern`` stands in ``text`` once one character is replaced, removed or added."""
    letters = set(text)
    changed = {pattern[:i] + pattern[i + 1 :] for i in range(len(pattern))}
    changed |= {pattern[:i] + c + pattern[i + 1 :] for i in range(len(pattern)) for c in letters}
    changed |= {pattern[:i] + c + pattern[i:] for i in range(len(pattern) + 1) for c in letters}
    return any(p in text for p in changed)


@pytest.mark.parametrize("min_length", [2, 5, 8])
def test_near_misses_equal_trying_every_change(spark, ledger_of, min_length):
    patterns = ["Padaria Sol", "padaria", "netflix.com", "NETFLIXX", "açougue ", "ab", "aaaaaaaa", "aaaaaaab", None, ""]
    texts = ["PADARIA SOL", "PADRIA SOL 12", "x padaria  sol", "pad4ria sol", "netflixcom", "netflix", "etflix.com", "açougue", "acougue 3", "aaaaaaa", "aaaacaaab", "adaria so", "a", "", "zzzzzzzzz", "PADRIA SOL 12"]
    rules = spark.createDataFrame([(f"r{i}", p, "X", None) for i, p in enumerate(patterns)], RULE_SCHEMA)
    listed = [(f"r{i}", p) for i, p in enumerate(patterns) if p]
    expected = []
    for i, text in enumerate(texts):
        if not any(p.lower() in text.lower() for _, p in listed):
            near = [(-len(p), r, p) for r, p in listed if len(p) >= min_length and one_edit_away(p.lower(), text.lower())]
            expected += [(f"t{i}", text, *min(near)[1:])] if near else []
    ledger = ledger_of(*[{"description": t} for t in texts])
    assert rows(near_misses.near_miss_rules(ledger, rules, RuleMatcher(rules), min_length)) == sorted(expected, key=str)


def test_forecast(ledger_of):
    months = ["10-2024", "11-2024", "12-2024"]
    ledger = ledger_of(
        {"installment": "1/4", "value": -33.335},  # bought in November: due from December to February
        {"installment": "1/99999999999", "owner": "Rui", "date": "2025-11-01"},
        *[{"description": "gym", "settlement_period": m, "value": v} for m, v in zip(months, [-1.0, -2.0, -3.0])],
        {"description": "gym", "settlement_period": "12-2024", "value": -3.0},
        *[{"description": "twice", "settlement_period": m} for m in months[1:]],
        *[{"description": "paid off", "installment": f"{i}/3", "settlement_period": m} for i, m in enumerate(months, 1)],
    )
    found = rows(committed_spend(ledger, "01-2025"))
    gym = Decimal("-6.00")
    ana = [("Ana", f"{m:02d}-2025", Decimal("-33.34") if m <= 2 else Decimal("0.00"), gym) for m in range(1, 13)]
    assert found == [(*r, r[2] + r[3]) for r in ana] + [("Rui", "12-2025", Decimal("-10.00"), Decimal("0.00"), Decimal("-10.00"))]


def test_retracting_files_equals_never_importing_them(spark, small_tables):
    landed = tables.statement_rows(spark, small_tables)
    lines = cleaning.normalize_statements(landed)
    paths = sorted(r[0] for r in landed.select("source_path").distinct().collect())
    # every file was uploaded twice; of some, both copies are taken back
    lines = lines.unionByName(lines.withColumn("source_path", F.concat("source_path", F.lit(".copy"))))
    taken_back = F.col("source_path").isin(paths[::2] + [f"{p}.copy" for p in paths[::4]])
    root = new_work_dir(spark, "retraction-test")
    store = LedgerStore(spark, f"{root}/ledger", tables.table_path(small_tables, "ledger_entries"))
    inserted = retraction.InsertedLines(spark, f"{root}/inserted")
    before = store.read()
    retraction.import_lines(store, inserted, lines)
    left = retraction.retract_files(store, inserted, lines, taken_back, f"{root}/first")
    assert {r[0] for r in left.select("outcome").distinct().collect()} == {"replaced", "removed"}

    content = [c for c in LEDGER_COLUMNS if c not in ("txn_id", "ingested_at")]
    added = store.read().join(before, "txn_id", "left_anti")
    assert rows(added, *content) == rows(dedup.new_transactions(lines.where(~taken_back), before), *content)
    assert before.exceptAll(store.read()).isEmpty()
    ids = rows(store.read(), "txn_id")
    assert len(set(ids)) == len(ids)
    assert retraction.retract_files(store, inserted, lines, taken_back, f"{root}/again").isEmpty()
    assert rows(store.read(), "txn_id") == ids
