"""Longest-pattern rule matching and classification of ledger rows.

A rule matches a transaction when its non-empty pattern, lower-cased, is a
substring of the lower-cased description. The longest pattern (characters as
stored) wins; equal lengths go to the smaller rule_id.

Two physical plans give the same answer:

* **Rule list (default).** The rule table is small (hundreds to a few thousand
  rules). After checking its size, the distinct patterns become constant
  arrays, grouped by their first two characters, and each description keeps
  the highest-priority pattern it holds. It is a narrow projection: no shuffle
  and no join of transactions.
* **Gram index.** Beyond ``max_listed_rules`` the rules are joined to the
  distinct descriptions on short grams (every pattern shares its first three
  characters, or all of itself if shorter, with some substring of a matching
  description), the candidate pairs are verified with ``contains``, and the
  winner per description joins back. Every step is a shuffle join or a
  map-side-combined aggregation.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.constants import PENDING, REVIEWED
from ledgerlake.operators.joins import estimated_bytes, look_up
from ledgerlake.session import new_work_dir

# Largest number of distinct patterns turned into a single expression.
MAX_LISTED_RULES = 5000
# Input size from which whole-table passes match each distinct text once.
PER_TEXT_MIN_BYTES = 256 * 1024 * 1024
GRAM = 3

WINNER_FIELDS = ["rule_id", "pattern", "manual_category", "manual_subcategory"]
_WINNER_TYPE = "struct<p_lower:string,rule_id:string,pattern:string,manual_category:string,manual_subcategory:string>"


def usable_rules(rules: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rules that can match: non-null, non-empty pattern; with lower-case form and length.

    ``keep`` names further columns of ``rules`` to carry along.
    """
    return rules.filter(F.col("description").isNotNull() & (F.col("description") != "")).select(
        "rule_id",
        F.col("description").alias("pattern"),
        "manual_category",
        "manual_subcategory",
        F.lower("description").alias("p_lower"),
        F.length("description").alias("p_len"),
        *keep,
    )


def pattern_winners(rules: DataFrame) -> DataFrame:
    """One row per distinct lower-case pattern with the rule that wins for it."""
    u = usable_rules(rules)
    best = F.min(
        F.struct(
            (-F.col("p_len")).alias("neg_len"),
            "rule_id",
            "pattern",
            "manual_category",
            "manual_subcategory",
        )
    )
    return u.groupBy("p_lower").agg(best.alias("w")).select("p_lower", "w.*")


def rank_rules(rules: DataFrame) -> DataFrame:
    """Rules with a non-null pattern in the order the classifier tries them.

    Sorted ranges of the rules are written once and numbered side by side; each range's
    ranks start after the rows of the ranges before it.
    """
    order = [F.col("pattern_length").desc(), F.col("rule_id").asc()]
    kept = rules.filter(F.col("description").isNotNull()).select("rule_id", "description", F.length("description").alias("pattern_length"))
    ranged = kept.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    path = new_work_dir(rules.sparkSession, "ranked-rules")
    ranged.write.parquet(path)
    ranged = rules.sparkSession.read.schema(ranged.schema).parquet(path)
    # one count for each range, so no more of them than shuffle partitions
    starts, total = {}, 0
    for row in sorted(ranged.groupBy("_range").count().collect()):
        starts[row["_range"]] = total
        total += row["count"]
    before = F.get(F.from_json(F.lit(json.dumps([starts.get(i, 0) for i in range(max(starts, default=0) + 1)])), "array<int>"), F.col("_range"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.select("rule_id", "description", "pattern_length", (before + within).alias("rank"))


def _listed_winner(desc_lower: Column, ranked: list) -> Column:
    """struct of the winning rule for a lower-case description, or null.

    ``ranked`` is in priority order. Patterns are grouped by their first two
    characters: a row first tests each group's two characters, then only the
    patterns of the groups its text holds, and keeps the matching pattern with
    the best priority. A description holds few of all character pairs, so most
    patterns are never tried. Both lists are one JSON literal each, folded by
    ``from_json`` into constant arrays, which keeps planning cheap.
    """
    if not ranked:
        return F.lit(None).cast(_WINNER_TYPE)
    groups: dict[str, list] = {}
    for i, r in enumerate(ranked):
        groups.setdefault(r["p_lower"][:2], []).append({"i": i, "p": r["p_lower"]})
    grouped = [{"k": k, "ps": v} for k, v in groups.items()]
    group_table = F.from_json(
        F.lit(json.dumps(grouped, ensure_ascii=False)), "array<struct<k:string,ps:array<struct<i:int,p:string>>>>"
    )
    entries = [{"p_lower": r["p_lower"], **{f: r[f] for f in WINNER_FIELDS}} for r in ranked]
    labels = F.from_json(F.lit(json.dumps(entries, ensure_ascii=False)), f"array<{_WINNER_TYPE}>")

    def best_index(d: Column) -> Column:
        held = F.filter(group_table, lambda g: d.contains(g["k"]))
        matches = F.flatten(F.transform(held, lambda g: F.filter(g["ps"], lambda p: d.contains(p["p"]))))
        return F.array_min(F.transform(matches, lambda p: p["i"]))

    # The outer lambda binds the lower-case text once per row; the loops read
    # that variable, so the text is not lower-cased again per pattern.
    index = F.get(F.transform(F.array(desc_lower), best_index), 0)
    return F.get(labels, index)


class RuleMatcher:
    """Finds the winning rule for descriptions, choosing the plan by rule count."""

    def __init__(self, rules: DataFrame, max_listed_rules: int = MAX_LISTED_RULES):
        self.rules = rules
        # At most max_listed_rules + 1 patterns ever reach the driver: one more
        # than the bound means the rule table is too large to list.
        rows = pattern_winners(rules).limit(max_listed_rules + 1).collect()
        self.pattern_count = len(rows)
        self.listed = self.pattern_count <= max_listed_rules
        self.ranked = None
        if self.listed:
            self.ranked = sorted((r.asDict() for r in rows), key=lambda r: (r["neg_len"], r["rule_id"].encode("utf-8")))

    def winner(self, desc_lower: Column) -> Column:
        """Winning-rule struct for a lower-case description (rule-list plan only)."""
        return _listed_winner(desc_lower, self.ranked)

    def with_winner(
        self, df: DataFrame, description: str = "description", when: Column | None = None, per_text: bool | None = False
    ) -> DataFrame:
        """``df`` plus a struct column ``_rule`` (null when nothing matches).

        ``when`` limits matching to the rows that need it (others get null).
        ``per_text`` matches each distinct lower-case description once and joins
        the winner back on the text: for whole-ledger passes, where the same
        merchant text repeats, rules x distinct texts is far less work than rules
        x rows, and the join moves only the narrow rows of ``df``. ``None`` lets
        the planner's size estimate decide: below ``PER_TEXT_MIN_BYTES`` the extra
        shuffle stage costs more than the matching it saves.
        """
        if per_text is None:
            per_text = estimated_bytes(df) >= PER_TEXT_MIN_BYTES
        if self.listed and per_text:
            cond = F.lit(True) if when is None else when
            keyed = df.withColumn("_d_lower", F.when(cond, F.lower(F.col(description))))
            texts = keyed.select("_d_lower").filter(F.col("_d_lower").isNotNull()).distinct()
            winners = texts.withColumn("_rule", self.winner(F.col("_d_lower")))
            return keyed.join(winners, "_d_lower", "left").drop("_d_lower")
        if self.listed:
            w = self.winner(F.lower(F.col(description)))
            if when is not None:
                w = F.when(when, w)
            return df.withColumn("_rule", w)
        return self._indexed(df, description, when)

    def _indexed(self, df: DataFrame, description: str, when: Column | None) -> DataFrame:
        cond = F.lit(True) if when is None else when
        keyed = df.withColumn("_d_lower", F.when(cond, F.lower(F.col(description))))
        descs = keyed.select("_d_lower").filter(F.col("_d_lower").isNotNull() & (F.col("_d_lower") != "")).distinct()
        best = candidate_pairs(descs, self.rules).groupBy("_d_lower").agg(
            F.min(
                F.struct(
                    (-F.col("p_len")).alias("neg_len"),
                    "rule_id",
                    "pattern",
                    "manual_category",
                    "manual_subcategory",
                )
            ).alias("_b")
        )
        best = best.select(
            "_d_lower",
            F.struct(F.lit(None).cast("string").alias("p_lower"), *[F.col(f"_b.{f}").alias(f) for f in WINNER_FIELDS]).alias("_rule"),
        )
        return keyed.join(best, "_d_lower", "left").drop("_d_lower")

    def all_matches(self, descs: DataFrame) -> DataFrame:
        """Every row of ``descs`` with every rule that matches its text in ``_d_lower``."""
        return candidate_pairs(descs, self.rules)


def candidate_pairs(descs: DataFrame, rules: DataFrame, gram: int = GRAM) -> DataFrame:
    """Rows of ``descs`` with the rules that match their lower-case text in ``_d_lower``."""
    return pattern_pairs(descs, usable_rules(rules), gram)


def pattern_pairs(descs: DataFrame, patterns: DataFrame, gram: int = GRAM) -> DataFrame:
    """Rows of ``descs`` with the rows of ``patterns`` whose ``p_lower`` their text in ``_d_lower`` holds.

    A pattern is looked up by its first characters at each place of the text, so the work
    follows the length of the texts and not the number of rules. A pattern has one such key
    and a text holds each key once, so no pair is found twice.
    """
    text = F.col("_d_lower")
    places = F.sequence(F.lit(1), F.length(text))

    def keys(length: int) -> Column:
        return F.transform(places, lambda place: text.substr(place, F.lit(length)))

    found = F.array_distinct(F.concat(*[keys(length) for length in range(1, gram + 1)]))
    keyed = descs.where(text != "").select("*", F.explode(found).alias("_g"))
    pairs = look_up(keyed, patterns.withColumn("_g", F.substring("p_lower", 1, gram)), "_g")
    return pairs.where(text.contains(F.col("p_lower"))).drop("_g")


def match_longest_rule(ledger: DataFrame, matcher: RuleMatcher) -> DataFrame:
    """txn_id with the winning rule's id, pattern and labels (nulls when none)."""
    return matcher.with_winner(ledger.select("txn_id", "description"), per_text=None).select(
        "txn_id", *[F.col(f"_rule.{f}").alias(f) for f in WINNER_FIELDS]
    )


def apply_winner(df: DataFrame, status_filter: Column | None) -> DataFrame:
    """Set labels from ``_rule`` on the selected rows; returns the row's own columns.

    A match sets the category (even to null) and the subcategory only when the
    rule's is neither null nor ''.
    """
    sel = F.col("_rule").isNotNull() if status_filter is None else (status_filter & F.col("_rule").isNotNull())
    sub = F.col("_rule.manual_subcategory")
    return df.withColumns(
        {
            "category": F.when(sel, F.col("_rule.manual_category")).otherwise(F.col("category")),
            "subcategory": F.when(sel & sub.isNotNull() & (sub != ""), sub).otherwise(F.col("subcategory")),
        }
    )


def reclassify_pending(ledger: DataFrame, matcher: RuleMatcher, observation=None) -> DataFrame:
    """Every ledger row; pending rows get their winning rule's labels and become reviewed.

    With an ``Observation``, the pass that writes the result also counts the
    pending rows a rule matched (``pending_rows_matched``), with no second scan.
    """
    cols = ledger.columns
    pending = F.col("classification_review_status") == PENDING
    pending = F.coalesce(pending, F.lit(False))
    matched = matcher.with_winner(ledger, when=pending)
    if observation is not None:
        matched = matched.observe(
            observation,
            F.count_if(pending & F.col("_rule").isNotNull()).alias("pending_rows_matched"),
            F.count_if(pending).alias("pending_rows"),
        )
    out = apply_winner(matched, pending)
    out = out.withColumn(
        "classification_review_status",
        F.when(pending, F.lit(REVIEWED)).otherwise(F.col("classification_review_status")),
    )
    return out.select(*cols)


def pending_transactions(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose status is exactly 'pending'."""
    return ledger.filter(F.col("classification_review_status") == PENDING)


def unmatched_transactions(ledger: DataFrame, matcher: RuleMatcher) -> DataFrame:
    """Pending rows that no rule matches."""
    return (
        matcher.with_winner(pending_transactions(ledger).select("txn_id", "description", "value", "category", "source_file"))
        .filter(F.col("_rule").isNull())
        .drop("_rule")
    )


def reclassify_all_whatif(ledger: DataFrame, matcher: RuleMatcher) -> DataFrame:
    """Rows whose labels would change if the rules were applied to every row."""
    base = ledger.select(
        "txn_id", "description", F.col("category").alias("old_category"), F.col("subcategory").alias("old_subcategory")
    )
    m = matcher.with_winner(base, per_text=None)
    sub = F.col("_rule.manual_subcategory")
    hit = F.col("_rule").isNotNull()
    m = m.select(
        "txn_id",
        F.col("_rule.rule_id").alias("rule_id"),
        "old_category",
        "old_subcategory",
        F.when(hit, F.col("_rule.manual_category")).otherwise(F.col("old_category")).alias("new_category"),
        F.when(hit & sub.isNotNull() & (sub != ""), sub).otherwise(F.col("old_subcategory")).alias("new_subcategory"),
    )
    changed = ~(F.col("old_category").eqNullSafe(F.col("new_category")) & F.col("old_subcategory").eqNullSafe(F.col("new_subcategory")))
    return m.filter(changed)


def rule_coverage_by_period(ledger: DataFrame, matcher: RuleMatcher) -> DataFrame:
    """How many of each settlement month's rows some rule matches, whatever their status."""
    matched = matcher.with_winner(ledger.select("settlement_period", "description"), per_text=None)
    counts = matched.groupBy("settlement_period").agg(F.count("*").alias("rows"), F.count("_rule").alias("matched"))
    return counts.withColumn("share", F.col("matched") / F.col("rows"))


def rule_hit_counts(ledger: DataFrame, rules: DataFrame, matcher: RuleMatcher) -> DataFrame:
    """Per rule: ledger rows it matches and rows it wins (zeros included).

    Descriptions are counted first, so each distinct text is matched once.
    """
    descs = ledger.groupBy(F.lower("description").alias("_d_lower")).agg(F.count(F.lit(1)).alias("_n"))
    descs = descs.filter(F.col("_d_lower") != "")
    matches = matcher.all_matches(descs).groupBy("rule_id").agg(F.sum("_n").alias("matches"))
    if matcher.listed:
        won = descs.withColumn("_rule", matcher.winner(F.col("_d_lower")))
    else:
        won = matcher._indexed(descs, "_d_lower", None)
    wins = won.filter(F.col("_rule").isNotNull()).groupBy(F.col("_rule.rule_id").alias("rule_id")).agg(F.sum("_n").alias("wins"))
    return (
        rules.select("rule_id")
        .join(matches, "rule_id", "left")
        .join(wins, "rule_id", "left")
        .select(
            "rule_id",
            F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
            F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
        )
    )


def shadowed_rules(hits: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules that match some rows but never win."""
    return (
        hits.filter((F.col("matches") > 0) & (F.col("wins") == 0))
        .join(rules.select("rule_id", "description"), "rule_id")
        .select("rule_id", "description", "matches")
    )
