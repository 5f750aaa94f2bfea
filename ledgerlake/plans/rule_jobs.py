"""Jobs over the rule table and its request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.constants import TAXONOMY_REPORT_RULE, TAXONOMY_REPORT_TITLE
from ledgerlake.operators import rules as rule_ops
from ledgerlake.session import new_work_dir
from ledgerlake.sources import tables
from ledgerlake.sources.sinks import write_metrics, write_single_text_file

# Search terms of the registered search job: rules about markets filed under shopping.
SEARCH_DESCRIPTION_TERM = "mercad"
SEARCH_CATEGORY_TERM = "compras"

# Moment of the registered rules_as_of job (UTC).
AS_OF = "2024-01-01T00:00:00Z"


def _rules(spark, tables_dir):
    return tables.category_rules(spark, tables_dir)


def _requests(spark, tables_dir):
    return tables.rule_requests(spark, tables_dir)


def list_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rules with their ids, exactly as stored."""
    return _rules(spark, tables_dir)


def search_rules(spark: SparkSession, tables_dir: str, description_term=SEARCH_DESCRIPTION_TERM, category_term=SEARCH_CATEGORY_TERM, subcategory_term=None) -> DataFrame:
    """Rules matching up to three case-insensitive substring terms."""
    return rule_ops.search_rules(_rules(spark, tables_dir), description_term, category_term, subcategory_term)


def get_rules_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules looked up by the ids the request log addresses (repeats and unknown ids included)."""
    ids = _requests(spark, tables_dir).select("rule_id")
    return rule_ops.get_rules_by_id(_rules(spark, tables_dir), ids)


def find_rules_by_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules whose pattern equals, exactly, a pattern that an add request proposed."""
    patterns = _requests(spark, tables_dir).filter(F.col("action") == "add").select("description")
    return rule_ops.find_rules_by_pattern(_rules(spark, tables_dir), patterns)


def add_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_ops.add_rules(_rules(spark, tables_dir), _requests(spark, tables_dir))


def patch_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule table after the accepted patches; refused patches are written with their reason."""
    rules, requests = _rules(spark, tables_dir), _requests(spark, tables_dir)
    rule_ops.refused_patches(rules, requests).write.parquet(new_work_dir(spark, "refused-patches"))
    return rule_ops.patch_rules(rules, requests)


def delete_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_ops.delete_rules(_rules(spark, tables_dir), _requests(spark, tables_dir))


def apply_rule_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule table after the whole request log, written as a new version.

    The refused requests are written beside it with their reasons.
    """
    rules, requests = _rules(spark, tables_dir), _requests(spark, tables_dir)
    out = new_work_dir(spark, "rules")
    replayed = rule_ops.replay_requests(rules, requests).persist()
    rule_ops.rule_table_after(replayed).write.parquet(f"{out}/rules")
    replayed.filter(F.col("reason").isNotNull()).select("request_id", "action", "rule_id", "reason").write.parquet(
        f"{out}/refused"
    )
    replayed.unpersist()
    return spark.read.parquet(f"{out}/rules")


def refused_rule_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_ops.refused_rule_requests(_rules(spark, tables_dir), _requests(spark, tables_dir))


def rules_as_of(spark: SparkSession, tables_dir: str, moment: str = AS_OF) -> DataFrame:
    return rule_ops.rules_as_of(_rules(spark, tables_dir), _requests(spark, tables_dir), moment)


def remap_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy label pairs remapped; the new rule table is written as a new version."""
    out = new_work_dir(spark, "rules-remapped")
    rule_ops.remap_taxonomy(_rules(spark, tables_dir)).write.parquet(f"{out}/rules")
    remapped = spark.read.parquet(f"{out}/rules")
    write_metrics(spark, f"{out}/metrics", {"changed_rules": remapped.filter("changed").count()})
    return remapped


def relabel_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_ops.relabel_exact(_rules(spark, tables_dir))


def relabel_loose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_ops.relabel_loose(_rules(spark, tables_dir))


def rule_change_report(spark: SparkSession, tables_dir: str, migration: str = "remap_taxonomy") -> DataFrame:
    return rule_ops.rule_change_report(_rules(spark, tables_dir), migration)


def taxonomy_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_ops.taxonomy_combinations(_rules(spark, tables_dir))


def taxonomy_report_lines(combos: DataFrame) -> DataFrame:
    """The report's lines (title, dashes, combinations) numbered from 1."""
    spark = combos.sparkSession
    head = spark.createDataFrame([(1, TAXONOMY_REPORT_TITLE), (2, TAXONOMY_REPORT_RULE)], "line_no int, line string")
    body = combos.select((F.col("position") + 2).cast("int").alias("line_no"), F.col("combination").alias("line"))
    return head.unionByName(body)


def write_taxonomy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the taxonomy report as one UTF-8 text file and return its lines as read back."""
    lines = taxonomy_report_lines(rule_ops.taxonomy_combinations(_rules(spark, tables_dir)))
    out = new_work_dir(spark, "taxonomy-report")
    write_single_text_file(lines, "line_no", "line", out)
    text = spark.read.text(out, wholetext=True)
    return text.select(F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("_i", "line")).select(
        (F.col("_i") + 1).cast("int").alias("line_no"), "line"
    )


def audit_rule_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_ops.audit_rule_labels(_rules(spark, tables_dir))


def duplicate_rule_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_ops.duplicate_rule_patterns(_rules(spark, tables_dir))
