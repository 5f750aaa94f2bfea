"""Replaying the rule request log."""

import datetime as dt

from ledgerlake.operators import rules as rule_ops
from ledgerlake.schemas import RULE_SCHEMA

REQ = (
    "request_id bigint, requested_at timestamp, action string, rule_id string, set_fields array<string>, "
    "description string, manual_category string, manual_subcategory string"
)


def t(day):
    return dt.datetime(2024, 1, day)


def setup(spark):
    # Rule ids, patterns and requests are made up for the test.
    rules = spark.createDataFrame([("a", "posto", "Transporte", "Combustível"), ("b", "farm", "Saúde", None)], RULE_SCHEMA)
    reqs = spark.createDataFrame(
        [
            (1, t(1), "add", "c", None, "hotel", "Viagem", "Hospedagem"),
            (1, t(1), "add", "c", None, "hotel", "Viagem", "Hospedagem"),  # delivered twice
            (2, t(2), "add", "a", None, "x", "y", None),  # id exists
            (3, t(3), "add", "d", None, None, "y", None),  # no pattern
            (4, t(4), "update", "a", [], None, None, None),  # empty patch
            (5, t(5), "update", "zz", ["description"], "q", None, None),  # unknown id
            (6, t(6), "update", "b", ["manual_category"], None, None, None),  # clears a required field
            (7, t(7), "update", "b", ["manual_subcategory", "description"], "farmacia", None, None),
            (8, t(8), "delete", "a", None, None, None, None),
            (9, t(9), "update", "a", ["description"], "late", None, None),  # deleted earlier
            (10, t(10), "delete", "nope", None, None, None, None),
            (11, t(11), "add", "a", None, "posto novo", "Transporte", None),  # re-added after delete
            (13, t(12), "update", "c", ["manual_subcategory"], None, None, "Hotel"),
            (12, t(12), "update", "c", ["manual_subcategory"], None, None, "Pousada"),  # same time, lower id first
        ],
        REQ,
    )
    return rules, reqs


def test_final_table(spark):
    rules, reqs = setup(spark)
    got = {r["rule_id"]: tuple(r)[1:] for r in rule_ops.apply_rule_requests(rules, reqs).collect()}
    assert got == {
        "a": ("posto novo", "Transporte", None),
        "b": ("farmacia", "Saúde", None),
        "c": ("hotel", "Viagem", "Hotel"),
    }


def test_refusals(spark):
    rules, reqs = setup(spark)
    got = {r["request_id"]: r["reason"] for r in rule_ops.refused_rule_requests(rules, reqs).collect()}
    assert got == {2: "duplicate_id", 3: "missing_field", 4: "empty_patch", 5: "unknown_rule", 6: "null_required", 9: "unknown_rule"}


def test_as_of_bounds(spark):
    rules, reqs = setup(spark)
    before = sorted(map(tuple, rule_ops.rules_as_of(rules, reqs, "2023-01-01").collect()), key=str)
    assert before == sorted(map(tuple, rules.collect()), key=str)
    after = sorted(map(tuple, rule_ops.rules_as_of(rules, reqs, "2030-01-01").collect()), key=str)
    assert after == sorted(map(tuple, rule_ops.apply_rule_requests(rules, reqs).collect()), key=str)


def test_relabel_laws(spark):
    rules = spark.createDataFrame(
        [("1", "p", "A", "others"), ("2", "p", "A", " Others "), ("3", "p", "A", "OTHERS\t"), ("4", "p", "A", None), ("5", "p", "A", "")],
        RULE_SCHEMA,
    )
    exact = {r["rule_id"]: r["manual_subcategory"] for r in rule_ops.relabel_exact(rules).collect()}
    assert exact == {"1": "Outros", "2": " Others ", "3": "OTHERS\t", "4": None, "5": ""}
    loose = sorted(map(tuple, rule_ops.relabel_loose(rules).drop("changed").collect()), key=str)
    chained = sorted(map(tuple, rule_ops.relabel_loose(rule_ops.relabel_exact(rules).drop("changed")).drop("changed").collect()), key=str)
    assert loose == chained


def test_remap_first_entry_wins_once(spark):
    rules = spark.createDataFrame(
        [("1", "p", "Mercado", "Supermercado"), ("2", "p", "Viagem", None), ("3", "p", "Compras", "Supermercado"), ("4", "p", "mercado", "Supermercado")],
        RULE_SCHEMA,
    )
    got = {r["rule_id"]: (r["manual_category"], r["manual_subcategory"], r["changed"]) for r in rule_ops.remap_taxonomy(rules).collect()}
    assert got == {
        "1": ("Compras", "Supermercado", True),
        "2": ("Entretenimento", "Viagem", True),
        "3": ("Compras", "Supermercado", False),
        "4": ("mercado", "Supermercado", False),
    }


def test_bucket_width_does_not_change_the_replay(spark):
    rules, reqs = setup(spark)
    wide = sorted(map(tuple, rule_ops.replay_requests(rules, reqs, bucket_seconds=10**9).select("request_id", "reason").collect()), key=str)
    for width in (1, 3600, 86_400 * 3):
        narrow = rule_ops.replay_requests(rules, reqs, bucket_seconds=width).select("request_id", "reason").collect()
        assert sorted(map(tuple, narrow), key=str) == wide
