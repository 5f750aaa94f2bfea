"""Transactions that a rule misses by a single character."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.classify import RuleMatcher, usable_rules
from ledgerlake.operators.joins import look_up

MIN_LENGTH = 8


def near_miss_rules(ledger: DataFrame, rules: DataFrame, matcher: RuleMatcher, min_length: int = MIN_LENGTH) -> DataFrame:
    """Unmatched rows that would match a rule after one character of its pattern is changed.

    One character may be replaced, removed or added; case doesn't matter. The longest such
    pattern wins (ties: the smaller ``rule_id``). Patterns under ``min_length`` characters
    (at least 2) don't take part.

    One change leaves one half of a pattern whole. So both halves are looked up by their
    first characters at each place of a text, and only the stretches of text where such a half
    stands are compared with the whole pattern. Each distinct text is looked up once.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    gram = min_length // 2
    pattern, size = F.col("p_lower"), F.length("p_lower")
    half = F.floor(size / 2).cast("int")
    # where a half starts in the pattern, counted from 1
    starts = F.explode(F.array(F.lit(1), half + 1)).alias("_start")
    halves = usable_rules(rules).where(F.col("p_len") >= min_length).select("rule_id", "pattern", "p_len", "p_lower", starts)
    halves = halves.withColumn("_gram", pattern.substr(F.col("_start"), F.lit(gram)))

    keyed = ledger.select("txn_id", "description", F.lower("description").alias("_text"))
    texts = matcher.with_winner(keyed.select("_text").distinct(), "_text").where("_rule IS NULL").select("_text")
    text = F.col("_text")
    grams = F.transform(F.sequence(F.lit(1), F.length(text) - gram + 1), lambda at: text.substr(at, F.lit(gram)))
    places = texts.where(F.length(text) >= gram).select("_text", F.posexplode(grams).alias("_at", "_gram"))

    def stretch_is_near(change: int):
        # the whole half fixes one end of the stretch; the change moves the other end
        begin = F.col("_at") + 2 - F.col("_start") - F.when(F.col("_start") > 1, change).otherwise(0)
        stretch = text.substr(begin, size + change)
        return (begin >= 1) & (F.levenshtein(stretch, pattern, 1) >= 0)

    near = stretch_is_near(-1) | stretch_is_near(0) | stretch_is_near(1)
    best = F.min(F.struct((-F.col("p_len")).alias("rank"), "rule_id", "pattern")).alias("rule")
    found = look_up(places, halves, "_gram").where(near).groupBy("_text").agg(best)
    return keyed.join(found, "_text").select("txn_id", "description", "rule.rule_id", "rule.pattern")
