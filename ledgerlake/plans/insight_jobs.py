"""Jobs that help maintain the rules: category guesses, rule proposals, merchant groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import classify, insights
from ledgerlake.session import new_work_dir
from ledgerlake.sources import tables
from ledgerlake.sources.sinks import write_metrics


def _held_out(txn_id) -> F.Column:
    """Rows set aside to measure the model: ids ending in a digit."""
    return txn_id.rlike("[0-9]$")


def predict_category_for_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guess a category for pending rows no rule matches, learned from reviewed rows.

    A first model is trained without the held-out rows to measure accuracy on them.
    The model that predicts learns from all reviewed rows. It is saved with that
    accuracy, and the predictions beside it. The ledger itself is not changed.
    Without reviewed rows to learn from, the result is empty.
    """
    ledger = tables.ledger_entries(spark, tables_dir)
    rules = tables.category_rules(spark, tables_dir)
    labelled = insights.category_training_rows(ledger)
    train = labelled.filter(~_held_out(F.col("txn_id")))
    test = labelled.filter(_held_out(F.col("txn_id")))
    if train.isEmpty():
        return spark.createDataFrame([], "txn_id string, predicted_category string, score double")
    checked = insights.predict_categories(insights.fit_category_model(train), test).join(test.select("txn_id", "category"), "txn_id")
    accuracy = checked.agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).first()[0]

    model = insights.fit_category_model(labelled)
    out = new_work_dir(spark, "category-model")
    model.write().save(f"{out}/model")
    write_metrics(spark, f"{out}/metrics", {"held_out_accuracy": accuracy})
    unmatched = classify.unmatched_transactions(ledger, classify.RuleMatcher(rules))
    rows = ledger.join(unmatched.select("txn_id"), "txn_id", "left_semi")
    insights.predict_categories(model, rows).write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def suggest_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = tables.ledger_entries(spark, tables_dir)
    matcher = classify.RuleMatcher(tables.category_rules(spark, tables_dir))
    return insights.suggest_rules(ledger, matcher)


def merchant_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.merchant_clusters(tables.ledger_entries(spark, tables_dir))
