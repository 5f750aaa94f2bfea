"""Merchants whose names are mistyped now and then; all names are made up for the test."""

from ledgerlake.operators.insights import merchant_clusters


def test_typing_errors_join_their_merchant_and_similar_merchants_stay_apart(spark):
    counts = {
        "Padaria Estrela": 2600,
        "PADARIA ESTRELA 12": 3,
        "padria estrela": 2,  # a letter missing
        "padaria estrelaa": 2,  # one too many
        "padaria estrexa": 50,  # a wrong one
        "padaria estrexx": 1,  # an error in that error
        "padaria estrada": 1,  # two letters away from everything
        "padaria estrola": 100,  # similar, and about as frequent: another merchant
        "bar": 50,
        "bor": 1,  # too short to tell
    }
    ledger = spark.createDataFrame([(d,) for d, n in counts.items() for _ in range(n)], "description string")
    found = {r["description"]: (r["merchant_key"], r["spellings"], r["cluster_rows"]) for r in merchant_clusters(ledger).collect()}
    joined = ["Padaria Estrela", "PADARIA ESTRELA 12", "padria estrela", "padaria estrelaa", "padaria estrexa", "padaria estrexx"]
    assert found == dict.fromkeys(joined, ("padaria estrela", 6, 2658))


def test_no_rows_and_odd_rows(spark):
    odd = spark.createDataFrame([(None,), ("",), ("123",), ("solo",)], "description string")
    assert merchant_clusters(odd).isEmpty()
    assert merchant_clusters(odd.limit(0)).isEmpty()
