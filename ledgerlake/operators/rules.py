"""Maintenance of the rule table: request-log replay, lookups and label migrations.

Replaying the request log. Every request names one rule_id, so requests on
different rules never interact. Whether a rule exists just before a request is
the last "existence setter" before it (the initial table or an add with both
required fields sets it, a delete clears it). That is a running ``last`` over
the requests of one rule, computed per time bucket with the state carried in
from earlier buckets. The final value of each field is then the value of
the latest accepted request that set it, found with ``max_by`` aggregations,
which combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.constants import (
    DEFAULT_CATEGORY,
    DEFAULT_SUBCATEGORY,
    OTHERS_LABEL,
    OTHERS_REPLACEMENT,
    RULE_FIELDS,
    TAXONOMY_REMAP,
)
from ledgerlake.functions.text import strip_white_space
from ledgerlake.schemas import RULE_COLUMNS

ADD, UPDATE, DELETE, INITIAL = "add", "update", "delete", "initial"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """The request log with redelivered copies (same request_id) counted once."""
    return requests.dropDuplicates(["request_id"])


def _events(rules: DataFrame, requests: DataFrame) -> DataFrame:
    init = rules.select(
        F.lit(0).alias("_phase"),
        F.lit(None).cast("timestamp").alias("requested_at"),
        F.lit(None).cast("long").alias("request_id"),
        F.lit(INITIAL).alias("action"),
        "rule_id",
        F.lit(None).cast("array<string>").alias("set_fields"),
        *RULE_FIELDS,
    )
    reqs = distinct_requests(requests).select(
        F.lit(1).alias("_phase"),
        "requested_at",
        "request_id",
        "action",
        "rule_id",
        "set_fields",
        *RULE_FIELDS,
    )
    return init.unionByName(reqs)


# Width of the time buckets that split one rule's request history, in seconds.
BUCKET_SECONDS = 86_400


def replay_requests(rules: DataFrame, requests: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every event (initial rules and requests) with its refusal reason, or null.

    Reasons, checked in this order: missing_field, duplicate_id (adds);
    empty_patch, unknown_rule, null_required (updates). Deletes are never refused.

    A rule's history is cut into time buckets so that no task replays all of a
    much-addressed rule: an aggregation (combined map-side) finds the last
    existence change in each bucket, a window over each rule's buckets carries
    it forward, and the running window inside a bucket starts from that state.
    """
    ev = _events(rules, requests)
    valid_add = (F.col("action") == ADD) & F.col("description").isNotNull() & F.col("manual_category").isNotNull()
    setter = (
        F.when(F.col("action") == INITIAL, F.lit(True))
        .when(valid_add, F.lit(True))
        .when(F.col("action") == DELETE, F.lit(False))
    )
    seq = F.struct("_phase", "requested_at", "request_id")
    ev = ev.withColumn("_setter", setter).withColumn(
        "_bucket",
        F.when(F.col("_phase") == 0, F.lit(-(1 << 62))).otherwise(F.floor(F.unix_seconds("requested_at") / bucket_seconds)).cast("long"),
    )
    last_in_bucket = ev.groupBy("rule_id", "_bucket").agg(
        F.max_by("_setter", F.when(F.col("_setter").isNotNull(), seq)).alias("_last")
    )
    earlier = Window.partitionBy("rule_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_bucket.withColumn("_carry", F.last("_last", ignorenulls=True).over(earlier)).drop("_last")
    ev = ev.join(carry, ["rule_id", "_bucket"])
    within = (
        Window.partitionBy("rule_id", "_bucket")
        .orderBy("_phase", "requested_at", "request_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ev = ev.withColumn(
        "_exists", F.coalesce(F.last("_setter", ignorenulls=True).over(within), F.col("_carry"), F.lit(False))
    ).drop("_setter", "_bucket", "_carry")
    fields = F.coalesce(F.col("set_fields"), F.array().cast("array<string>"))
    sets_null_required = (F.array_contains(fields, "description") & F.col("description").isNull()) | (
        F.array_contains(fields, "manual_category") & F.col("manual_category").isNull()
    )
    reason = (
        F.when((F.col("action") == ADD) & ~valid_add, F.lit("missing_field"))
        .when((F.col("action") == ADD) & F.col("_exists"), F.lit("duplicate_id"))
        .when((F.col("action") == UPDATE) & (F.size(fields) == 0), F.lit("empty_patch"))
        .when((F.col("action") == UPDATE) & ~F.col("_exists"), F.lit("unknown_rule"))
        .when((F.col("action") == UPDATE) & sets_null_required, F.lit("null_required"))
    )
    return ev.withColumn("reason", reason)


def rule_table_after(replayed: DataFrame) -> DataFrame:
    """The rule table after all replayed events: latest accepted setter of each field."""
    ok = F.col("reason").isNull()
    seq = F.struct("_phase", "requested_at", "request_id")
    action = F.col("action")
    exist_setter = F.when(ok & action.isin(INITIAL, ADD), F.lit(True)).when(ok & (action == DELETE), F.lit(False))
    aggs = [F.max_by(exist_setter, F.when(exist_setter.isNotNull(), seq)).alias("_exists")]
    for f in RULE_FIELDS:
        sets = ok & (action.isin(INITIAL, ADD) | ((action == UPDATE) & F.array_contains(F.col("set_fields"), f)))
        aggs.append(F.max_by(F.struct(F.col(f).alias("v")), F.when(sets, seq)).alias(f))
    return (
        replayed.groupBy("rule_id")
        .agg(*aggs)
        .filter(F.col("_exists"))
        .select("rule_id", *[F.col(f"{f}.v").alias(f) for f in RULE_FIELDS])
    )


def apply_rule_requests(rules: DataFrame, requests: DataFrame) -> DataFrame:
    """The rule table after replaying the whole request log in request order."""
    return rule_table_after(replay_requests(rules, requests))


def refused_rule_requests(rules: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests the replay refuses, with the reason."""
    return (
        replay_requests(rules, requests)
        .filter(F.col("reason").isNotNull())
        .select("request_id", "action", "rule_id", "reason")
    )


def rules_as_of(rules: DataFrame, requests: DataFrame, moment) -> DataFrame:
    """The rule table as it stood at ``moment``: requests up to then are replayed."""
    t = moment if isinstance(moment, Column) else F.lit(moment).cast("timestamp")
    return apply_rule_requests(rules, requests.filter(F.col("requested_at") <= t))


def rule_versions(rules: DataFrame, requests: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every state a rule has been in, with the time it held.

    A version holds from ``valid_from`` (null: from the start) until just before ``valid_to``
    (null: it still holds), so the versions holding at a moment are the rule table as of then.
    As in the replay, a rule's history is cut into time buckets: each bucket starts from the
    last values before it and ends at the first accepted request after it.
    """
    events = replay_requests(rules, requests, bucket_seconds).where("reason IS NULL")
    action = F.col("action")
    created = action.isin(INITIAL, ADD)
    sets = {"exists": created | (action == DELETE)}
    sets |= {f: created | ((action == UPDATE) & F.array_contains("set_fields", f)) for f in RULE_FIELDS}
    start = F.when(F.col("_phase") == 0, F.lit(-(1 << 62))).otherwise(F.floor(F.unix_seconds("requested_at") / bucket_seconds))
    events = events.withColumns({"exists": created, "_bucket": start.cast("long")})
    events = events.withColumns({f"_set_{c}": F.when(done, F.struct(F.col(c).alias("v"))) for c, done in sets.items()})

    seq = F.struct("_phase", "requested_at", "request_id")
    last = [F.max_by(f"_set_{c}", F.when(F.col(f"_set_{c}").isNotNull(), seq)).alias(f"_set_{c}") for c in sets]
    buckets = Window.partitionBy("rule_id").orderBy("_bucket")
    before = buckets.rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("rule_id", "_bucket").agg(F.min("requested_at").alias("_first"), *last)
    carried = carried.select(
        "rule_id",
        "_bucket",
        F.lead("_first").over(buckets).alias("_next"),
        *[F.last(f"_set_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in sets],
    )
    within = Window.partitionBy("rule_id", "_bucket").orderBy("_phase", "requested_at", "request_id")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = events.join(carried, ["rule_id", "_bucket"]).select(
        "rule_id",
        *[F.coalesce(F.last(f"_set_{c}", ignorenulls=True).over(so_far), F.col(f"_carry_{c}"))["v"].alias(c) for c in sets],
        F.col("requested_at").alias("valid_from"),
        F.coalesce(F.lead("requested_at").over(within), F.col("_next")).alias("valid_to"),
    )
    return states.where("exists").drop("exists")


def add_rules(rules: DataFrame, requests: DataFrame) -> DataFrame:
    """The rule table plus the accepted add requests."""
    return apply_rule_requests(rules, requests.filter(F.col("action") == ADD))


def patch_rules(rules: DataFrame, requests: DataFrame) -> DataFrame:
    """The rule table after the accepted update requests, in request order."""
    return apply_rule_requests(rules, requests.filter(F.col("action") == UPDATE))


def refused_patches(rules: DataFrame, requests: DataFrame) -> DataFrame:
    return refused_rule_requests(rules, requests.filter(F.col("action") == UPDATE))


def delete_rules(rules: DataFrame, requests: DataFrame) -> DataFrame:
    """Rules not named by any delete request; unknown ids are no error."""
    ids = requests.filter(F.col("action") == DELETE).select("rule_id")
    return rules.join(ids, "rule_id", "left_anti").select(*RULE_COLUMNS)


def search_rules(rules: DataFrame, description_term=None, category_term=None, subcategory_term=None) -> DataFrame:
    """Rules matching every given term as a case-insensitive substring (AND)."""
    out = rules
    for field, term in (
        ("description", description_term),
        ("manual_category", category_term),
        ("manual_subcategory", subcategory_term),
    ):
        if term:
            out = out.filter(F.coalesce(F.lower(F.col(field)).contains(term.lower()), F.lit(False)))
    return out.select(*RULE_COLUMNS)


def _as_frame(spark_df: DataFrame, values, name: str) -> DataFrame:
    if isinstance(values, DataFrame):
        return values.select(F.col(values.columns[0]).alias(name))
    return spark_df.sparkSession.createDataFrame([(v,) for v in values], f"{name} string")


def get_rules_by_id(rules: DataFrame, ids) -> DataFrame:
    """Rules whose id is among ``ids`` (a list or a one-column frame)."""
    return rules.join(_as_frame(rules, ids, "rule_id"), "rule_id", "left_semi").select(*RULE_COLUMNS)


def find_rules_by_pattern(rules: DataFrame, patterns) -> DataFrame:
    """Rules whose pattern equals one of ``patterns`` exactly (case-sensitive)."""
    return rules.join(_as_frame(rules, patterns, "description"), "description", "left_semi").select(*RULE_COLUMNS)


def remapped_labels(category: Column, subcategory: Column, mapping=TAXONOMY_REMAP) -> tuple[Column, Column, Column]:
    """A label pair after the ordered mapping, and whether an entry applied (first wins, one pass)."""
    new_category = new_subcategory = hit = F
    for (c, s), (nc, ns) in mapping:
        applies = category == c if s is None else (category == c) & (subcategory == s)
        applies = F.coalesce(applies, F.lit(False))
        new_category = new_category.when(applies, F.lit(nc))
        new_subcategory = new_subcategory.when(applies, F.lit(ns))
        hit = hit.when(applies, F.lit(True))
    return new_category.otherwise(category), new_subcategory.otherwise(subcategory), hit.otherwise(F.lit(False))


def reads_as(label: Column, word: str) -> Column:
    """Whether a label is ``word`` after trimming and lower-casing; null is not."""
    return F.coalesce(F.lower(strip_white_space(label)) == word.lower(), F.lit(False))


def remap_taxonomy(rules: DataFrame, mapping=TAXONOMY_REMAP) -> DataFrame:
    """Legacy label pairs rewritten by the ordered mapping (first entry wins, one pass)."""
    category, subcategory, hit = remapped_labels(F.col("manual_category"), F.col("manual_subcategory"), mapping)
    return rules.select(
        "rule_id",
        "description",
        category.alias("manual_category"),
        subcategory.alias("manual_subcategory"),
        hit.alias("changed"),
    )


def relabel_exact(rules: DataFrame, old: str = OTHERS_LABEL, new: str = OTHERS_REPLACEMENT) -> DataFrame:
    """Subcategory exactly ``old`` becomes ``new``."""
    hit = F.coalesce(F.col("manual_subcategory") == old, F.lit(False))
    return _relabel(rules, hit, new)


def relabel_loose(rules: DataFrame, old: str = OTHERS_LABEL, new: str = OTHERS_REPLACEMENT) -> DataFrame:
    """Subcategory reading ``old`` after trimming and lower-casing becomes ``new``."""
    return _relabel(rules, reads_as(F.col("manual_subcategory"), old), new)


def _relabel(rules: DataFrame, hit: Column, new: str) -> DataFrame:
    return rules.select(
        "rule_id",
        "description",
        "manual_category",
        F.when(hit, F.lit(new)).otherwise(F.col("manual_subcategory")).alias("manual_subcategory"),
        hit.alias("changed"),
    )


MIGRATIONS = {
    "remap_taxonomy": remap_taxonomy,
    "relabel_exact": relabel_exact,
    "relabel_loose": relabel_loose,
}


def rule_change_report(rules: DataFrame, migration: str) -> DataFrame:
    """Rules whose label pair a migration changes, with old and new labels."""
    after = MIGRATIONS[migration](rules).select(
        "rule_id", F.col("manual_category").alias("new_category"), F.col("manual_subcategory").alias("new_subcategory")
    )
    before = rules.select(
        "rule_id",
        "description",
        F.col("manual_category").alias("old_category"),
        F.col("manual_subcategory").alias("old_subcategory"),
    )
    changed = ~(
        F.col("old_category").eqNullSafe(F.col("new_category")) & F.col("old_subcategory").eqNullSafe(F.col("new_subcategory"))
    )
    return before.join(after, "rule_id").filter(changed).select(
        "rule_id", "description", "old_category", "old_subcategory", "new_category", "new_subcategory"
    )


def taxonomy_combinations(rules: DataFrame) -> DataFrame:
    """Distinct 'category | subcategory' strings with defaults, numbered in code-point order.

    The set of label pairs is small, so it is numbered with one ordered window.
    """
    cat = F.coalesce(F.nullif(F.col("manual_category"), F.lit("")), F.lit(DEFAULT_CATEGORY))
    sub = F.coalesce(F.nullif(F.col("manual_subcategory"), F.lit("")), F.lit(DEFAULT_SUBCATEGORY))
    combos = rules.select(F.concat(cat, F.lit(" | "), sub).alias("combination")).distinct()
    return combos.withColumn("position", F.row_number().over(Window.orderBy("combination")))


def audit_rule_labels(rules: DataFrame) -> DataFrame:
    """Rules per state of their subcategory: null, empty, padded or clean."""
    s = F.col("manual_subcategory")
    state = (
        F.when(s.isNull(), F.lit("null"))
        .when(s == "", F.lit("empty"))
        .when(s != strip_white_space(s), F.lit("padded"))
        .otherwise(F.lit("clean"))
    )
    return rules.groupBy(state.alias("state")).agg(F.count(F.lit(1)).alias("rules"))


def duplicate_rule_patterns(rules: DataFrame) -> DataFrame:
    """Patterns (ignoring case) held by several rules; flags groups with different labels."""
    u = rules.filter(F.col("description").isNotNull() & (F.col("description") != ""))
    return (
        u.groupBy(F.lower("description").alias("pattern_lower"))
        .agg(
            F.count(F.lit(1)).alias("rules"),
            F.sort_array(F.collect_list("rule_id")).alias("rule_ids"),
            F.count_distinct(F.struct("manual_category", "manual_subcategory")).alias("label_pairs"),
        )
        .filter(F.col("rules") >= 2)
        .withColumn("conflicting", F.col("label_pairs") > 1)
    )
