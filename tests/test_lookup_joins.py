"""Lookups of texts must not pass the texts' places through the driver."""

from pyspark.sql import functions as F

from ledgerlake.operators import classify, joins, label_history
from ledgerlake.schemas import RULE_SCHEMA


def lookup(spark):
    # one word per text repeats, so that the places shrink to little in a shuffle
    texts = spark.range(3000).select(F.concat(F.lit("shop " * 12), F.col("id").cast("string")).alias("_d_lower")).distinct()
    rules = spark.createDataFrame([("r1", "Shop 29", "Casa", None), ("r2", "none", "Casa", None)], RULE_SCHEMA)
    return classify.candidate_pairs(texts, rules.repartition(2, "rule_id"))


def broadcasts(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return [line for line in plan.splitlines() if "HashJoin" in line]


def test_only_the_rules_are_broadcast(spark):
    pairs = lookup(spark)
    assert pairs.count() == 111  # 29, 290 to 299, 2900 to 2999
    joined = broadcasts(pairs)
    assert len(joined) == 1 and "BuildRight" in joined[0]


def test_places_are_not_broadcast_beside_too_many_rules(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    pairs = lookup(spark)
    assert pairs.count() == 111
    assert not broadcasts(pairs)


def test_versions_that_cannot_win_in_a_month_are_left_out(spark):
    schema = "p_lower string, rank int, valid_from string, valid_to string"
    versions = [("shop", 3, None, None), ("shop", 4, None, None), ("shop", 1, "2024-02-10", "2024-02-20"), ("shop", 5, "2024-02-10", None), ("cafe", 9, "2024-02-10", None)]
    frame = spark.createDataFrame(versions, schema).withColumns({c: F.col(c).cast("timestamp") for c in ("valid_from", "valid_to")})
    months = spark.createDataFrame([("2024-01-01",), ("2024-02-01",)], "month string").select(F.col("month").cast("timestamp"))
    left = label_history.contenders_by_month(frame, months).select(F.month("month"), "p_lower", "rank").collect()
    assert sorted(map(tuple, left)) == [(1, "shop", 3), (2, "cafe", 9), (2, "shop", 1), (2, "shop", 3)]
