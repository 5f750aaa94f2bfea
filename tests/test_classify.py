"""Longest-pattern rule matching and classification."""

import pytest

from ledgerlake.operators import classify
from ledgerlake.schemas import LEDGER_SCHEMA, RULE_SCHEMA


def ledger(spark, rows):
    full = []
    for i, (desc, status, cat, sub) in enumerate(rows):
        full.append((f"t{i}", 1.0, "2024-01-01", desc, "1/1", "B", "conta corrente", "Ana", "", None, "01-2024", cat, sub, status, "f.csv", None))
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def rules(spark, rows):
    return spark.createDataFrame(rows, RULE_SCHEMA)


# Rules and descriptions below are made up for the test.
RULES = [
    ("r1", "shop", "Compras", "Loja"),
    ("r2", "bookshop", "Educação", "Livros"),
    ("r3", "TAXI", "Transporte", None),
    ("r4", "", "Nada", "Nada"),
    ("r5", None, "Nada", "Nada"),
    ("r6", "gear", "A", ""),
    ("r0", "blue", "B", "b"),
    ("r7", "cold", "C", "c"),
]

ROWS = [
    ("Bookshop order", "pending", "Old", "old"),
    ("Taxi home", "pending", "Old", "keep"),
    ("clinic visit", "pending", "Old", None),
    ("blue gear", "pending", None, None),
    ("Cold bolt", "reviewed", "X", "x"),
    ("Tyre shop", None, "Y", None),
    ("Tyre shop", "Pending", "Y", None),
]


@pytest.fixture(params=[classify.MAX_LISTED_RULES, 0], ids=["rule-list", "gram-index"])
def matcher(request, spark):
    return classify.RuleMatcher(rules(spark, RULES), max_listed_rules=request.param)


def test_winners(spark, matcher):
    got = {r["txn_id"]: r["rule_id"] for r in classify.match_longest_rule(ledger(spark, ROWS), matcher).collect()}
    assert got == {"t0": "r2", "t1": "r3", "t2": None, "t3": "r0", "t4": "r7", "t5": "r1", "t6": "r1"}


def test_reclassify_pending(spark, matcher):
    out = {r["txn_id"]: r for r in classify.reclassify_pending(ledger(spark, ROWS), matcher).collect()}
    assert (out["t0"]["category"], out["t0"]["subcategory"]) == ("Educação", "Livros")
    assert (out["t1"]["category"], out["t1"]["subcategory"]) == ("Transporte", "keep")
    assert (out["t2"]["category"], out["t2"]["classification_review_status"]) == ("Old", "reviewed")
    assert (out["t3"]["category"], out["t3"]["subcategory"]) == ("B", "b")
    assert out["t4"]["category"] == "X" and out["t4"]["classification_review_status"] == "reviewed"
    assert out["t5"]["classification_review_status"] is None and out["t5"]["category"] == "Y"
    assert out["t6"]["classification_review_status"] == "Pending"
    assert all(r["classification_review_status"] != "pending" for r in out.values())


def test_reclassify_twice_changes_nothing(spark, matcher):
    once = classify.reclassify_pending(ledger(spark, ROWS), matcher)
    twice = classify.reclassify_pending(once, matcher)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_no_rules(spark):
    m = classify.RuleMatcher(rules(spark, []))
    out = classify.reclassify_pending(ledger(spark, ROWS[:1]), m).first()
    assert out["category"] == "Old" and out["classification_review_status"] == "reviewed"


def test_hit_counts_and_shadowed(spark, matcher):
    r = rules(spark, RULES)
    hits = {x["rule_id"]: (x["matches"], x["wins"]) for x in classify.rule_hit_counts(ledger(spark, ROWS), r, matcher).collect()}
    assert hits["r1"] == (3, 2) and hits["r2"] == (1, 1) and hits["r4"] == (0, 0) and hits["r5"] == (0, 0)
    assert hits["r6"] == (1, 0) and hits["r0"] == (1, 1)
    shadowed = {x["rule_id"] for x in classify.shadowed_rules(classify.rule_hit_counts(ledger(spark, ROWS), r, matcher), r).collect()}
    assert shadowed == {"r6"}


def test_listed_and_indexed_plans_agree_on_tables(spark, small_tables):
    from ledgerlake.sources import tables

    led = tables.ledger_entries(spark, small_tables)
    r = tables.category_rules(spark, small_tables)
    a = classify.match_longest_rule(led, classify.RuleMatcher(r)).collect()
    b = classify.match_longest_rule(led, classify.RuleMatcher(r, max_listed_rules=0)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_per_text_matching_agrees(spark, small_tables):
    from ledgerlake.sources import tables

    led = tables.ledger_entries(spark, small_tables).select("txn_id", "description")
    m = classify.RuleMatcher(tables.category_rules(spark, small_tables))
    rows = m.with_winner(led, per_text=False).select("txn_id", "_rule.rule_id").collect()
    texts = m.with_winner(led, per_text=True).select("txn_id", "_rule.rule_id").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, texts), key=str)


def test_short_and_accented_patterns_agree_across_plans(spark):
    # Patterns and descriptions made up for the test: one- and two-letter
    # patterns, accents, a pattern longer than any description, repeated text.
    short_rules = rules(
        spark,
        [
            ("s1", "x", "A", None),
            ("s2", "ão", "B", "b"),
            ("s3", "PÃO", "C", "c"),
            ("s4", "pão de queijo quente e muito longo demais", "D", None),
            ("s5", "ÃO", "E", "e"),
            ("s6", "zz", "F", None),
        ],
    )
    texts = ["Pão de queijo", "caixa", "ação", "zz", "z", "", "PÃO PÃO", "nothing"]
    led = ledger(spark, [(t, "pending", None, None) for t in texts])
    listed = classify.match_longest_rule(led, classify.RuleMatcher(short_rules)).collect()
    indexed = classify.match_longest_rule(led, classify.RuleMatcher(short_rules, max_listed_rules=0)).collect()
    assert sorted(map(tuple, listed), key=str) == sorted(map(tuple, indexed), key=str)
    winners = {r["txn_id"]: r["rule_id"] for r in listed}
    assert winners == {"t0": "s3", "t1": "s1", "t2": "s2", "t3": "s6", "t4": None, "t5": None, "t6": "s3", "t7": None}


def test_matches_are_looked_up_and_not_tried_one_by_one(spark):
    rule_table = rules(spark, RULES)
    hits = classify.rule_hit_counts(ledger(spark, ROWS), rule_table, classify.RuleMatcher(rule_table))
    assert "NestedLoop" not in hits._jdf.queryExecution().toString()


def test_ranks_run_on_across_ranges(spark):
    rows = [(f"r{i:03}", "x" * (i % 7), None, None) for i in range(300)] + [("none", None, None, None)]
    ranked = classify.rank_rules(rules(spark, rows))
    got = [(r.rank, r.rule_id, r.pattern_length) for r in ranked.collect()]
    expected = sorted(((r[0], len(r[1])) for r in rows[:-1]), key=lambda r: (-r[1], r[0]))
    assert sorted(got) == [(i + 1, *r) for i, r in enumerate(expected)]
    assert classify.rank_rules(rules(spark, [])).count() == 0
