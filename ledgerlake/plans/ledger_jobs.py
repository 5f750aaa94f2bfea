"""Jobs over the ledger: edits, classification and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import cents
from ledgerlake.operators import classify
from ledgerlake.operators import ledger as ledger_ops
from ledgerlake.session import checkpointed, new_work_dir
from ledgerlake.sources import tables
from ledgerlake.sources.ledger_store import LedgerStore
from ledgerlake.sources.sinks import write_metrics

# Rows of the registered top-k report.
TOP_K = 20
# Support of the one-pass frequent-description report, as a share of all rows.
FREQUENT_SHARE = 0.01


def _ledger(spark, tables_dir):
    return tables.ledger_entries(spark, tables_dir)


def _matcher(spark, tables_dir):
    return classify.RuleMatcher(tables.category_rules(spark, tables_dir))


def apply_ledger_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with the manual edit log merged in, written as a new version.

    Edits naming unknown transactions are written beside it for review.
    """
    ledger, edits = _ledger(spark, tables_dir), tables.ledger_edits(spark, tables_dir)
    root = new_work_dir(spark, "ledger-edited")
    ledger_ops.unknown_edits(ledger, edits).write.parquet(f"{root}/unknown_edits")
    store = LedgerStore(spark, f"{root}/ledger")
    store.replace(ledger_ops.apply_ledger_edits(ledger, edits))
    return store.read()


def patch_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_ops.patch_transactions(_ledger(spark, tables_dir), tables.ledger_edits(spark, tables_dir))


def pending_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.pending_transactions(_ledger(spark, tables_dir))


def match_longest_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.match_longest_rule(_ledger(spark, tables_dir), _matcher(spark, tables_dir))


def rank_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.rank_rules(tables.category_rules(spark, tables_dir))


def unmatched_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.unmatched_transactions(_ledger(spark, tables_dir), _matcher(spark, tables_dir))


def reclassify_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending rows classified and marked reviewed; written as a new ledger version.

    The number of pending rows a rule matched is written beside it.
    """
    ledger, matcher = _ledger(spark, tables_dir), _matcher(spark, tables_dir)
    root = new_work_dir(spark, "ledger-classified")
    store = LedgerStore(spark, f"{root}/ledger")
    seen = Observation("reclassify")
    store.replace(classify.reclassify_pending(ledger, matcher, seen))
    write_metrics(spark, f"{root}/metrics", seen.get)
    return store.read()


def reclassify_all_whatif(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.reclassify_all_whatif(_ledger(spark, tables_dir), _matcher(spark, tables_dir))


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = tables.category_rules(spark, tables_dir)
    return classify.rule_hit_counts(_ledger(spark, tables_dir), rules, classify.RuleMatcher(rules))


def shadowed_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = tables.category_rules(spark, tables_dir)
    hits = classify.rule_hit_counts(_ledger(spark, tables_dir), rules, classify.RuleMatcher(rules))
    return classify.shadowed_rules(hits, rules)


def top_unmatched_descriptions(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most frequent descriptions among unmatched pending rows (a top-k report)."""
    unmatched = classify.unmatched_transactions(_ledger(spark, tables_dir), _matcher(spark, tables_dir))
    grouped = unmatched.groupBy("description").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(cents(F.col("value"))).cast("decimal(38,2)").alias("total")
    )
    top = grouped.orderBy(F.col("rows").desc(), F.col("description").asc()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("description").asc())
    return top.withColumn("rank", F.row_number().over(w)).select("rank", "description", "rows", "total")


def approx_top_unmatched_descriptions(spark: SparkSession, tables_dir: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Descriptions holding at least ``share`` of the unmatched pending rows.

    One aggregation pass counts rows per description (combined map-side, so a
    popular merchant costs one row per partition); the total comes from the
    per-description counts, and only descriptions above the support remain.
    The counts are exact, well inside the allowed error.
    """
    unmatched = classify.unmatched_transactions(_ledger(spark, tables_dir), _matcher(spark, tables_dir))
    counts = checkpointed(unmatched.groupBy("description").agg(F.count(F.lit(1)).alias("estimated_rows")))
    total = counts.agg(F.sum("estimated_rows")).first()[0] or 0
    return counts.filter(F.col("estimated_rows") >= F.lit(share * total))


def category_spend_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_ops.category_spend_by_period(_ledger(spark, tables_dir))


def monthly_cash_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money in, money out and the balance of each owner's settlement month."""
    return ledger_ops.monthly_cash_flow(_ledger(spark, tables_dir))


def card_bill_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_ops.card_bill_totals(_ledger(spark, tables_dir))


def installment_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_ops.installment_schedule(_ledger(spark, tables_dir))


def detect_recurring_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_ops.detect_recurring_charges(_ledger(spark, tables_dir))


def approx_distinct_descriptions_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_ops.approx_distinct_descriptions_by_period(_ledger(spark, tables_dir))


def approx_value_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_ops.approx_value_quantiles_by_category(_ledger(spark, tables_dir))


def unusual_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_ops.unusual_charges(_ledger(spark, tables_dir))


def ledger_quality_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_ops.ledger_quality_violations(_ledger(spark, tables_dir))


def category_budget_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_ops.category_budget_drift(_ledger(spark, tables_dir))


def rule_coverage_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.rule_coverage_by_period(_ledger(spark, tables_dir), _matcher(spark, tables_dir))
