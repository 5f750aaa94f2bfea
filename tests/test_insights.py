"""Help for rule writers: the category model's held-out accuracy, proposals, merchant keys."""

from pyspark.sql import functions as F

from ledgerlake.operators import classify, insights
from ledgerlake.sources import tables


def test_category_model_held_out_accuracy(spark, small_tables):
    led = tables.ledger_entries(spark, small_tables)
    labelled = insights.category_training_rows(led)
    held_out = F.col("txn_id").rlike("[0-9]$")
    model = insights.fit_category_model(labelled.filter(~held_out))
    test = labelled.filter(held_out)
    scored = insights.predict_categories(model, test).join(test.select("txn_id", "category"), "txn_id")
    accuracy = scored.agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).first()[0]
    assert accuracy >= 0.8
    labels = set(model.stages[0].labels)
    rows = scored.collect()
    assert all(r["predicted_category"] in labels and 0.0 <= r["score"] <= 1.0 for r in rows)


def test_predictions_do_not_depend_on_partitioning(spark, small_tables):
    led = tables.ledger_entries(spark, small_tables)
    train = insights.category_training_rows(led)
    a = insights.predict_categories(insights.fit_category_model(train.repartition(1)), led.limit(200))
    b = insights.predict_categories(insights.fit_category_model(train.repartition(5)), led.limit(200))
    left = {r["txn_id"]: (r["predicted_category"], round(r["score"], 9)) for r in a.collect()}
    right = {r["txn_id"]: (r["predicted_category"], round(r["score"], 9)) for r in b.collect()}
    assert left == right


def test_merchant_key_groups_spellings(spark):
    # Descriptions made up for the test.
    df = spark.createDataFrame([("PADARIA JAÃOZU DOC 896057",), ("Padaria Jaãozu",), ("PIX TRANSF Loja Zezu 12",)], "d string")
    keys = [r[0] for r in df.select(insights.merchant_key(F.col("d"))).collect()]
    assert keys == ["padaria jaaozu", "padaria jaaozu", "loja zezu"]


def test_suggestions_are_new_and_precise(spark, small_tables):
    led = tables.ledger_entries(spark, small_tables)
    rules = tables.category_rules(spark, small_tables)
    matcher = classify.RuleMatcher(rules)
    out = insights.suggest_rules(led, matcher).collect()
    existing = {r["description"].lower() for r in rules.collect() if r["description"]}
    for r in out:
        assert r["precision"] >= 0.8 and r["support"] >= 3
        assert r["pattern"] not in existing


def test_no_predictions_without_reviewed_rows(spark, small_tables, tmp_path):
    from ledgerlake.plans import insight_jobs

    ledger = spark.read.parquet(f"{small_tables}/ledger_entries.parquet")
    ledger.where("classification_review_status = 'pending'").write.parquet(f"{tmp_path}/ledger_entries.parquet")
    spark.read.parquet(f"{small_tables}/category_rules.parquet").write.parquet(f"{tmp_path}/category_rules.parquet")
    found = insight_jobs.predict_category_for_unmatched(spark, str(tmp_path))
    assert found.columns == ["txn_id", "predicted_category", "score"] and found.isEmpty()
