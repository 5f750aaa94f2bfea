"""Where stored labels came from, and what a change of the rules does to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.constants import REVIEWED
from ledgerlake.operators.classify import RuleMatcher, apply_winner, pattern_pairs, usable_rules
from ledgerlake.operators.joins import join_small
from ledgerlake.session import checkpointed

EDIT, RULE, UNKNOWN = "edit", "rule", "unknown"
PROTECTED, RELABELLED, KEPT = "protected", "relabelled", "kept"


def _held(since: Column, until: Column) -> Column:
    """Whether a rule version held from ``since`` until after ``until``."""
    return (F.col("valid_from").isNull() | (F.col("valid_from") <= since)) & (F.col("valid_to").isNull() | (F.col("valid_to") > until))


def contenders_by_month(versions: DataFrame, months: DataFrame) -> DataFrame:
    """For each pattern and month, the rule versions that can win at some moment of the month.

    Many rules may share a pattern. One that holds all month beats every lower-ranked version
    of its pattern at each moment, so those are left out.
    """
    month, following = F.col("month"), F.col("month") + F.expr("INTERVAL 1 MONTH")
    holding = versions.join(F.broadcast(months), _held(following, month))
    best_all_month = F.min(F.when(_held(month, following), F.col("rank"))).over(Window.partitionBy("p_lower", "month"))
    return holding.withColumn("_best", best_all_month).where("_best IS NULL OR rank <= _best").drop("_best")


def explain_labels(ledger: DataFrame, edits: DataFrame, versions: DataFrame) -> DataFrame:
    """For each reviewed row: the manual edit or the rule its category came from.

    ``versions`` are the rules with the time each state held (``rule_versions``). A rule
    explains a category if it would have won at the row's ``ingested_at`` and gives exactly
    that category. Each distinct text is looked up once among the distinct patterns; the
    moments of its imports then pick the versions of those patterns that held.
    """
    chosen = F.struct("edit_id", "category")
    latest = edits.where(F.array_contains("set_fields", "category")).groupBy("txn_id").agg(F.max_by(chosen, F.struct("edited_at", "edit_id")).alias("edit"))
    reviewed = ledger.where(F.col("classification_review_status") == REVIEWED)
    reviewed = reviewed.select("txn_id", "category", F.lower("description").alias("_d_lower"), "ingested_at")

    month = F.date_trunc("month", "ingested_at").alias("month")
    moments = reviewed.select("_d_lower", "ingested_at", month).where("ingested_at IS NOT NULL").distinct()
    rank = F.struct((-F.col("p_len")).alias("shortness"), "rule_id").alias("rank")
    usable = checkpointed(usable_rules(versions, keep=("valid_from", "valid_to")).select("*", rank))
    pairs = pattern_pairs(moments.select("_d_lower").distinct(), usable.select("p_lower").distinct())
    contenders = contenders_by_month(usable, moments.select("month").distinct())
    at = F.col("ingested_at")
    found = moments.join(pairs.hint("merge"), "_d_lower").join(contenders, ["p_lower", "month"]).where(_held(at, at))
    winners = found.groupBy("_d_lower", "ingested_at").agg(F.min(F.struct("rank", "rule_id", "pattern", "manual_category")).alias("winner"))

    rows = join_small(reviewed, latest, "txn_id").join(winners.hint("merge"), ["_d_lower", "ingested_at"], "left")
    edited = F.col("edit").isNotNull()
    ruled = ~edited & F.coalesce(F.col("winner.manual_category") == F.col("category"), F.lit(False))
    return rows.select(
        "txn_id",
        F.when(edited, F.col("edit.category")).otherwise(F.col("category")).alias("category"),
        F.when(edited, EDIT).when(ruled, RULE).otherwise(UNKNOWN).alias("origin"),
        F.col("edit.edit_id").alias("edit_id"),
        *[F.when(ruled, F.col(f"winner.{c}")).alias(c) for c in ("rule_id", "pattern")],
    )


def _labels(rule: str) -> Column:
    return F.struct(F.col(f"{rule}.manual_category"), F.nullif(F.col(f"{rule}.manual_subcategory"), F.lit("")))


def relabel_after_rule_changes(ledger: DataFrame, edits: DataFrame, old: RuleMatcher, new: RuleMatcher) -> DataFrame:
    """The ledger with the labels of changed rules, plus ``outcome`` and the winning ``rule_id``.

    A reviewed row is affected when a rule matches it now and none did before, or one with
    other labels. Affected rows are ``relabelled``, unless a person ever set one of their
    labels (``protected``). All others are ``kept``, also those only an old rule matched.
    """
    by_hand = edits.where(F.array_contains("set_fields", "category") | F.array_contains("set_fields", "subcategory"))
    by_hand = by_hand.select("txn_id").distinct().withColumn("_by_hand", F.lit(True))
    matched = old.with_winner(ledger, per_text=None).withColumnRenamed("_rule", "_old")
    matched = join_small(new.with_winner(matched, per_text=None), by_hand, "txn_id")
    differs = F.col("_old").isNull() | ~_labels("_old").eqNullSafe(_labels("_rule"))
    affected = (F.col("classification_review_status") == REVIEWED) & F.col("_rule").isNotNull() & differs
    outcome = F.when(affected & F.col("_by_hand").isNotNull(), PROTECTED).when(affected, RELABELLED).otherwise(KEPT)
    relabelled = apply_winner(matched.withColumn("outcome", outcome), F.col("outcome") == RELABELLED)
    return relabelled.select(*ledger.columns, "outcome", F.col("_rule.rule_id").alias("rule_id"))
