"""What the coming months will cost at least, from what the ledger already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.constants import CARD_DOC_TYPE
from ledgerlake.functions.amounts import cents
from ledgerlake.functions.dates import period_of_index, purchase_month_index
from ledgerlake.functions.text import strip_white_space
from ledgerlake.operators.upkeep import installment_parts, open_installments

# Consecutive months before the forecast in which a charge must have come to count as recurring.
RECURRING_MONTHS = 3


def _period(index: int) -> str:
    return f"{index % 12 + 1:02d}-{index // 12:04d}"


def committed_spend(ledger: DataFrame, first_month: str, months: int = 12, card_doc_type: str = CARD_DOC_TYPE) -> DataFrame:
    """Per owner and month: card installments still to be charged, and recurring charges.

    ``first_month`` is 'MM-YYYY'. A description that an owner was charged for in each of the
    three months before it is taken to cost in every forecast month what it cost in the last
    of them. Months in which nothing falls due have no row; sums are exact, in cents.
    """
    month, year = first_month.split("-")
    first = int(year) * 12 + int(month) - 1
    k, n = installment_parts()

    # only the installments inside the forecast are laid out, however many there are
    bought = purchase_month_index(strip_white_space(F.col("date")))
    due = open_installments(ledger, card_doc_type).select("owner", "value", "k", "n", bought.alias("bought")).where("bought IS NOT NULL")
    due = due.select(
        "owner",
        cents(F.col("value")).alias("installments"),
        F.greatest(F.col("bought") + F.col("k"), F.lit(first)).alias("from"),
        F.least(F.col("bought") + F.col("n") - 1, F.lit(first + months - 1)).alias("to"),
    )
    span = F.when(F.col("from") <= F.col("to"), F.sequence(F.col("from").cast("int"), F.col("to").cast("int")))
    due = due.select("owner", F.explode(span).alias("month"), "installments", F.lit(None).cast("decimal(38,2)").alias("recurring"))

    in_installments = F.coalesce((F.col("doc_type") == card_doc_type) & (k >= 1) & (k <= n) & (n > 1), F.lit(False))
    before = [_period(first - back) for back in range(RECURRING_MONTHS, 0, -1)]
    charges = ledger.where((F.col("value") < 0) & F.col("settlement_period").isin(before) & ~in_installments)
    in_last = F.col("settlement_period") == before[-1]
    per_text = charges.groupBy("owner", "description").agg(
        F.count_distinct("settlement_period").alias("seen"), F.sum(F.when(in_last, cents(F.col("value")))).alias("cost")
    )
    per_owner = per_text.where(F.col("seen") == RECURRING_MONTHS).groupBy("owner").agg(F.sum("cost").cast("decimal(38,2)").alias("recurring"))
    every_month = F.explode(F.sequence(F.lit(first), F.lit(first + months - 1))).alias("month")
    recurring = per_owner.select("owner", every_month, F.lit(None).cast("decimal(38,2)").alias("installments"), "recurring")

    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(c) for c in ("installments", "recurring")]
    both = due.unionByName(recurring).groupBy("owner", "month").agg(*sums)
    total = (F.col("installments") + F.col("recurring")).cast("decimal(38,2)").alias("total")
    return both.select("owner", period_of_index(F.col("month")).alias("settlement_period"), "installments", "recurring", total)
