"""Ledger updates from the manual edit log, and reports over the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.constants import CARD_DOC_TYPE, EDITABLE_LEDGER_FIELDS
from ledgerlake.functions.amounts import cents
from ledgerlake.functions.dates import (
    period_month_index,
    period_of_index,
    period_of_month_index,
    purchase_month_index,
    settlement_period,
)
from ledgerlake.functions.text import is_untrimmed, strip_white_space, trim_cell
from ledgerlake.operators.cleaning import map_doc_type
from ledgerlake.operators.joins import join_small
from ledgerlake.schemas import LEDGER_COLUMNS


def _edit_order():
    return F.struct("edited_at", "edit_id")


def apply_ledger_edits(ledger: DataFrame, edits: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """Each edited field takes the value of the latest edit that lists it.

    Per transaction and field, ``max_by`` over (edited_at, edit_id) picks the
    value; this aggregation combines map-side, so a much-edited row is no hot spot.
    """
    listed = F.coalesce(F.col("set_fields"), F.array().cast("array<string>"))
    aggs = []
    for f in EDITABLE_LEDGER_FIELDS:
        sets = F.array_contains(listed, f)
        aggs.append(F.max_by(F.struct(F.col(f).alias("v")), F.when(sets, _edit_order())).alias(f"_e_{f}"))
    latest = edits.filter(F.size(listed) > 0).groupBy("txn_id").agg(*aggs)
    joined = join_small(ledger, latest, "txn_id", "left", max_broadcast_rows)
    return joined.select(
        *[
            F.when(F.col(f"_e_{c}").isNotNull(), F.col(f"_e_{c}.v")).otherwise(F.col(c)).alias(c)
            if c in EDITABLE_LEDGER_FIELDS
            else F.col(c)
            for c in LEDGER_COLUMNS
        ]
    )


def patch_transactions(ledger: DataFrame, edits: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """Only the latest edit of each transaction counts; it sets the fields it lists."""
    row = F.struct(F.coalesce(F.col("set_fields"), F.array().cast("array<string>")).alias("set_fields"), *EDITABLE_LEDGER_FIELDS)
    latest = edits.groupBy("txn_id").agg(F.max_by(row, _edit_order()).alias("_p"))
    joined = join_small(ledger, latest, "txn_id", "left", max_broadcast_rows)
    return joined.select(
        *[
            F.when(F.coalesce(F.array_contains(F.col("_p.set_fields"), c), F.lit(False)), F.col(f"_p.{c}")).otherwise(F.col(c)).alias(c)
            if c in EDITABLE_LEDGER_FIELDS
            else F.col(c)
            for c in LEDGER_COLUMNS
        ]
    )


def unknown_edits(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits naming a transaction the ledger does not hold."""
    return edits.join(ledger.select("txn_id"), "txn_id", "left_anti")


def category_spend_by_period(ledger: DataFrame) -> DataFrame:
    """Total (two-decimal sums) and row count per owner, settlement month and category."""
    return ledger.groupBy("owner", "settlement_period", "category").agg(
        F.sum(cents(F.col("value"))).cast("decimal(38,2)").alias("total"),
        F.count(F.lit(1)).alias("rows"),
    )


def monthly_cash_flow(ledger: DataFrame) -> DataFrame:
    """Credits, debits and net amount (two-decimal sums) per owner and settlement month."""
    v = cents(F.col("value"))
    return ledger.groupBy("owner", "settlement_period").agg(
        F.coalesce(F.sum(F.when(F.col("value") > 0, v)), F.lit(0)).cast("decimal(38,2)").alias("credits"),
        F.coalesce(F.sum(F.when(F.col("value") < 0, v)), F.lit(0)).cast("decimal(38,2)").alias("debits"),
        F.sum(v).cast("decimal(38,2)").alias("net"),
        F.count(F.lit(1)).alias("rows"),
    )


def card_bill_totals(ledger: DataFrame, card_doc_type: str = CARD_DOC_TYPE) -> DataFrame:
    """Card transactions per owner, bank and settlement month: total, lines, debits."""
    return (
        ledger.filter((F.col("doc_type") == card_doc_type) & F.col("settlement_period").isNotNull())
        .groupBy("owner", "bank", "settlement_period")
        .agg(
            F.sum(cents(F.col("value"))).cast("decimal(38,2)").alias("total"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("value") < 0).alias("debits"),
        )
    )


SCHEDULE_BLOCK = 1000


def installment_schedule(ledger: DataFrame, card_doc_type: str = CARD_DOC_TYPE) -> DataFrame:
    """Settlement months of installments k..n of every card installment line k/n.

    Long schedules are laid out in blocks, so no row ever holds a whole one. A line whose
    n is beyond the integer range of ``installment_no`` stops the job.
    """
    inst = strip_white_space(F.col("installment"))
    k = F.regexp_extract(inst, r"^([0-9]+)/([0-9]+)$", 1)
    n = F.regexp_extract(inst, r"^([0-9]+)/([0-9]+)$", 2)
    base = purchase_month_index(strip_white_space(F.col("date")))
    rows = ledger.select(
        "txn_id",
        "value",
        F.when(k != "", k.try_cast("decimal(38,0)")).alias("_k"),
        F.when(n != "", n.try_cast("decimal(38,0)")).alias("_n"),
        base.alias("_base"),
        F.col("doc_type"),
    ).filter(
        (F.col("doc_type") == card_doc_type)
        & F.col("_k").isNotNull()
        & F.col("_n").isNotNull()
        & (F.col("_k") >= 1)
        & (F.col("_k") <= F.col("_n"))
        & F.col("_base").isNotNull()
    )
    first, last = F.col("_k").cast("int").cast("long"), F.col("_n").cast("int").cast("long")
    blocks = rows.select("txn_id", "value", "_base", last.alias("_n"), F.explode(F.sequence(first, last, F.lit(SCHEDULE_BLOCK).cast("long"))).alias("_from"))
    block = F.sequence(F.col("_from"), F.least(F.col("_from") + SCHEDULE_BLOCK - 1, F.col("_n")))
    return blocks.select("txn_id", "value", "_base", F.explode(block).alias("installment_no")).select(
        "txn_id",
        F.col("installment_no").cast("int").alias("installment_no"),
        period_of_index(F.col("_base") + F.col("installment_no") - 1).alias("settlement_period"),
        "value",
    )


def detect_recurring_charges(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """(owner, description) pairs charged in at least ``min_months`` consecutive months.

    Months are counted per pair first, so the islands window sees at most one row
    per month of a pair, however many charges a merchant has.
    """
    idx = period_month_index(F.col("settlement_period"))
    monthly = (
        ledger.filter((F.col("value") < 0) & idx.isNotNull())
        .groupBy("owner", "description", idx.alias("m"))
        .agg(F.count(F.lit(1)).alias("charges"))
    )
    w = Window.partitionBy("owner", "description").orderBy("m")
    runs = (
        monthly.withColumn("_island", F.col("m") - F.row_number().over(w))
        .groupBy("owner", "description", "_island")
        .agg(
            F.min("m").alias("_first"),
            F.max("m").alias("_last"),
            F.count(F.lit(1)).alias("months"),
            F.sum("charges").alias("charges"),
        )
    )
    best = runs.groupBy("owner", "description").agg(
        F.min(F.struct((-F.col("months")).alias("neg"), "_first", "_last", "months", "charges")).alias("b")
    )
    return best.filter(F.col("b.months") >= min_months).select(
        "owner",
        "description",
        period_of_month_index(F.col("b._first")).alias("first_period"),
        period_of_month_index(F.col("b._last")).alias("last_period"),
        F.col("b.months").cast("int").alias("months"),
        F.col("b.charges").cast("long").alias("charges"),
    )


def approx_distinct_descriptions_by_period(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ estimate of distinct descriptions per settlement month."""
    return ledger.groupBy("settlement_period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("description", rsd).cast("double").alias("distinct_descriptions"),
    )


def approx_value_quantiles_by_category(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Rows and approximate p50/p90 of value per category (rank error at most n/accuracy)."""
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (
        ledger.groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("category", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def unusual_charges(ledger: DataFrame, factor: float = 3.0, min_debits: int = 5) -> DataFrame:
    """Debits above ``factor`` times the lower median of their description's debits.

    The exact lower median comes from counts per (description, amount), so the
    ordered window sees distinct amounts, not every row of a popular merchant.
    """
    debits = ledger.filter(F.col("value") < 0).select("txn_id", "description", "value", F.abs("value").alias("_a"))
    counts = debits.groupBy("description", "_a").agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy("description").orderBy("_a").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("description")
    ranked = counts.withColumn("_cum", F.sum("_c").over(w_run)).withColumn("_n", F.sum("_c").over(w_all))
    typical = (
        ranked.filter((F.col("_n") >= min_debits) & (F.col("_cum") >= F.ceil(F.col("_n") / 2)))
        .groupBy("description")
        .agg(F.min("_a").alias("typical"))
    )
    return (
        debits.join(typical, "description")
        .filter(F.col("_a") > F.lit(factor) * F.col("typical"))
        .select("txn_id", "description", "value", "typical")
    )


def category_budget_drift(ledger: DataFrame, factor: float = 1.5) -> DataFrame:
    """Months in which an owner's spend in a category exceeds ``factor`` times its usual level.

    The usual level is the average of the six calendar months before, months without
    spend included. A month counts once the owner's first spend is six months old.
    """
    month = F.col("settlement_period").rlike("^(0[1-9]|1[0-2])-[0-9]{4}$")
    debits = ledger.filter((F.col("value") < 0) & month).withColumn("_m", period_month_index(F.col("settlement_period")))
    monthly = debits.groupBy("owner", "category", "settlement_period", "_m").agg((-F.sum(cents(F.col("value")))).cast("decimal(38,2)").alias("spend"))
    before = Window.partitionBy("owner", "category").orderBy("_m").rangeBetween(-6, -1)
    earlier = F.coalesce(F.sum("spend").over(before), F.lit(0)).cast("decimal(30,2)")
    judged = monthly.withColumn("_earlier", earlier).withColumn("_first", F.min("_m").over(Window.partitionBy("owner")))
    exceeds = F.col("spend").cast("decimal(30,2)") * 6 > F.col("_earlier") * F.lit(str(factor)).cast("decimal(8,4)")
    average = (F.col("_earlier").cast("double") / 6).alias("trailing_average")
    return judged.filter((F.col("_m") - F.col("_first") >= 6) & exceeds).select("owner", "category", "settlement_period", "spend", average)


def derived_period() -> Column:
    """The settlement month that a ledger row's date, installment and statement type give."""
    return settlement_period(trim_cell(F.col("date")), trim_cell(F.col("installment")), map_doc_type(trim_cell(F.col("doc_type"))))


def ledger_quality_violations(ledger: DataFrame) -> DataFrame:
    """One row per ledger row and failed check of the transaction model."""
    status = F.col("classification_review_status")
    period = F.col("settlement_period")
    checks = F.array(
        F.when(status.isNotNull() & ~status.isin("pending", "reviewed"), F.lit("bad_status")),
        F.when(period.isNull() & F.col("_expected").isNotNull(), F.lit("missing_period")),
        F.when(period.isNotNull() & F.col("_expected").isNotNull() & (period != F.col("_expected")), F.lit("wrong_period")),
        F.when(F.col("source_file").isNull(), F.lit("missing_source")),
        F.when(is_untrimmed(F.col("description")), F.lit("untrimmed")),
    )
    return (
        ledger.withColumn("_expected", derived_period())
        .select("txn_id", F.explode(F.array_compact(checks)).alias("check"))
    )


def late_files_report(normalized: DataFrame, min_lag_months: int = 3) -> DataFrame:
    """Files that landed ``min_lag_months`` or more after the latest month they settle."""
    per_file = normalized.groupBy("source_path").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.max(period_month_index(F.col("settlement_period"), strict=False)).alias("_latest"),
    )
    # Calendar fields of the landing instant in UTC, whatever the session's zone.
    zone = normalized.sparkSession.conf.get("spark.sql.session.timeZone")
    arrived_utc = F.to_utc_timestamp("arrived_at", zone)
    arrived_idx = F.year(arrived_utc) * 12 + F.month(arrived_utc)
    return (
        per_file.filter(F.col("_latest").isNotNull())
        .withColumn("_lag", arrived_idx - F.col("_latest"))
        .filter(F.col("_lag") >= min_lag_months)
        .withColumn("lag_months", F.when(F.col("_lag") >= min_lag_months, F.col("_lag")).cast("int"))
        .select("source_path", "arrived_at", period_of_month_index(F.col("_latest")).alias("latest_period"), "lag_months")
    )
