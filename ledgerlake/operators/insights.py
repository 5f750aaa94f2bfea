"""Help for people who maintain the rules: merchant groups, rule proposals, category guesses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.constants import REVIEWED
from ledgerlake.functions.text import fold_homoglyphs
from ledgerlake.operators import classify
from ledgerlake.session import checkpointed

# Accented Latin letters and their plain forms, for merchant keys only.
ACCENTED = "áàâãäåçéèêëíìîïñóòôõöúùûüýÿ"
PLAIN = "aaaaaaceeeeiiiinooooouuuuyy"

# Words that carry no merchant identity in bank descriptions.
NOISE_WORDS = ("doc", "ref", "pix", "transf", "compra", "pagto", "pag", "ltda", "me", "eireli", "sa")

# A single typing error makes up at most 1 in 50 of a merchant's rows; shorter keys are not compared.
TYPO_RATIO = 50
TYPO_MIN_LENGTH = 6


def merchant_key(description: Column, words: int = 2) -> Column:
    """A spelling-insensitive merchant key: the first ``words`` significant words.

    Lower-cased, look-alike letters folded, accents removed, digits and
    punctuation dropped, noise words skipped.
    """
    t = F.translate(F.lower(fold_homoglyphs(description)), ACCENTED, PLAIN)
    t = F.regexp_replace(t, r"[^a-z ]+", " ")
    tokens = F.filter(F.split(F.trim(t), " +"), lambda w: (F.length(w) >= 2) & ~w.isin(*NOISE_WORDS))
    return F.array_join(F.slice(tokens, 1, words), " ")


def written_key(description: Column, key: Column) -> Column:
    """The key's words as the description writes them: all of them if they stand together, else the first.

    Removing accents keeps every character's place, so the text is cut by position.
    """
    lowered = F.lower(description)
    plain = F.translate(F.lower(fold_homoglyphs(description)), ACCENTED, PLAIN)
    first = F.substring_index(key, " ", 1)
    found = F.when(plain.contains(key), key).otherwise(first)
    return F.substr(lowered, F.position(found, plain), F.length(found))


def misspelt_keys(keys: DataFrame, ratio: int = TYPO_RATIO, min_length: int = TYPO_MIN_LENGTH) -> DataFrame:
    """Merchant keys (``merchant_key``, ``key_rows``) that are typing errors, with the ``correct_key``.

    A key is taken for a typing error of its most frequent neighbour at one replaced, removed
    or added letter, if that one has ``ratio`` times its rows; merchants of similar size with
    similar names stay apart. Neighbours share a form with one letter left out. Few distinct
    keys can share such a form, so no form gathers many pairs.
    """
    key = F.col("merchant_key")
    without = F.transform(F.sequence(F.lit(1), F.length(key)), lambda i: F.concat(key.substr(F.lit(1), i - 1), key.substr(i + 1, F.length(key))))
    forms = keys.where(F.length(key) >= min_length).select(
        "merchant_key", "key_rows", F.explode(F.array_distinct(F.concat(F.array(key), without))).alias("form")
    )
    others = forms.select(F.col("merchant_key").alias("other"), F.col("key_rows").alias("other_rows"), "form")
    near = forms.join(others, "form").where((F.col("other_rows") >= F.col("key_rows") * ratio) & (F.levenshtein("merchant_key", "other", 1) == 1))
    best = F.min(F.struct((-F.col("other_rows")).alias("rank"), "other"))
    links = checkpointed(near.groupBy("merchant_key").agg(best.getField("other").alias("correct_key")))
    # an error may hang on another error; each step has ratio times the rows, so chains are short
    while True:
        onward = links.select(F.col("merchant_key").alias("correct_key"), F.col("correct_key").alias("onward"))
        if links.join(onward, "correct_key", "left_semi").isEmpty():
            return links
        moved = links.join(onward, "correct_key", "left")
        links = checkpointed(moved.select("merchant_key", F.coalesce("onward", "correct_key").alias("correct_key")))


def merchant_clusters(ledger: DataFrame, words: int = 2, ratio: int = TYPO_RATIO) -> DataFrame:
    """Descriptions grouped by merchant key, for merchants spelled more than one way.

    Keys that are typing errors of a far more frequent key join its group. Descriptions are
    counted first (map-side combined), so a popular merchant costs one row per spelling, not
    one per transaction.
    """
    spellings = (
        ledger.groupBy("description")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("merchant_key", merchant_key(F.col("description"), words))
        .filter(F.col("merchant_key") != "")
    )
    errors = misspelt_keys(spellings.groupBy("merchant_key").agg(F.sum("rows").alias("key_rows")), ratio)
    spellings = spellings.join(errors, "merchant_key", "left").withColumn("merchant_key", F.coalesce("correct_key", "merchant_key"))
    clusters = spellings.groupBy("merchant_key").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("rows").alias("cluster_rows")
    )
    return (
        spellings.join(clusters.filter(F.col("spellings") >= 2), "merchant_key")
        .select("merchant_key", "description", "rows", "spellings", "cluster_rows")
    )


def suggest_rules(
    ledger: DataFrame,
    matcher: classify.RuleMatcher,
    min_support: int = 3,
    min_share: float = 0.8,
    min_precision: float = 0.8,
    words: int = 2,
) -> DataFrame:
    """Proposed substring rules with labels, from reviewed rows no current rule covers.

    A proposal is a merchant key whose uncovered rows mostly carry one label
    pair; it is kept when, over all reviewed rows it would match, that label is
    right often enough. The pattern is the text by which most of those rows write
    the merchant, accents included, so that it matches them.
    """
    reviewed = ledger.filter(
        (F.col("classification_review_status") == REVIEWED) & F.col("category").isNotNull() & (F.col("category") != "")
    ).select("description", "category", "subcategory")
    uncovered = matcher.with_winner(reviewed, per_text=None).filter(F.col("_rule").isNull()).drop("_rule")
    keyed = uncovered.withColumn("key", merchant_key(F.col("description"), words)).filter(F.length("key") >= 4)
    keyed = keyed.withColumn("written", written_key(F.col("description"), F.col("key"))).filter(F.length("written") >= 4)
    counted = keyed.groupBy("key", "written", "category", "subcategory").agg(F.count(F.lit(1)).alias("n"))
    labels = counted.groupBy("key", "category", "subcategory").agg(F.sum("n").alias("n"))
    spelled = counted.groupBy("key", "written").agg(F.sum("n").alias("n")).groupBy("key").agg(F.max_by("written", F.struct("n", "written")).alias("pattern"))
    best = labels.groupBy("key").agg(
        F.sum("n").alias("total"),
        F.max_by(F.struct("category", "subcategory"), F.struct("n", F.col("category"))).alias("label"),
        F.max("n").alias("support"),
    )
    proposals = best.join(spelled, "key").filter((F.col("support") >= min_support) & (F.col("support") >= F.lit(min_share) * F.col("total")))
    proposals = checkpointed(proposals)  # read several times below
    # Precision over every reviewed row the proposal would match, through the
    # same matching plans the classifier uses (proposals act as rules).
    as_rules = proposals.select(
        F.col("key").alias("rule_id"),
        F.col("pattern").alias("description"),
        F.col("label.category").alias("manual_category"),
        F.col("label.subcategory").alias("manual_subcategory"),
    )
    descs = reviewed.groupBy(F.lower("description").alias("_d_lower"), "category", "subcategory").agg(
        F.count(F.lit(1)).alias("_n")
    )
    hits = classify.RuleMatcher(as_rules).all_matches(descs)
    precision = hits.groupBy("rule_id").agg(
        F.sum("_n").alias("matched"),
        F.sum(
            F.when(
                F.col("category").eqNullSafe(F.col("manual_category")) & F.col("subcategory").eqNullSafe(F.col("manual_subcategory")),
                F.col("_n"),
            ).otherwise(0)
        ).alias("right"),
    )
    return (
        as_rules.join(precision, "rule_id")
        .withColumn("precision", F.col("right") / F.col("matched"))
        .filter(F.col("precision") >= min_precision)
        .join(proposals.select(F.col("key").alias("rule_id"), "support"), "rule_id")
        .select(
            F.col("description").alias("pattern"),
            "manual_category",
            "manual_subcategory",
            F.col("support").cast("long").alias("support"),
            F.col("matched").cast("long").alias("matched"),
            "precision",
        )
    )


def category_features(df: DataFrame) -> DataFrame:
    """Tokens a category model reads: description words, bank, type and amount band."""
    words = F.split(F.regexp_replace(F.lower(fold_homoglyphs(F.col("description"))), r"[^\p{L}\p{N}]+", " "), " ")
    words = F.filter(words, lambda w: w != "")
    band = F.concat(
        F.when(F.col("value") < 0, F.lit("debit_")).otherwise(F.lit("credit_")),
        F.floor(F.log10(F.abs(F.col("value")) + F.lit(1.0))).cast("string"),
    )
    extra = F.array(
        F.concat(F.lit("bank="), F.lower(F.coalesce(F.col("bank"), F.lit("")))),
        F.concat(F.lit("type="), F.lower(F.coalesce(F.col("doc_type"), F.lit("")))),
        F.concat(F.lit("band="), band),
    )
    return df.withColumn("tokens", F.concat(words, extra))


def category_training_rows(ledger: DataFrame) -> DataFrame:
    """Reviewed ledger rows with a category: the labelled examples."""
    return ledger.filter(
        (F.col("classification_review_status") == REVIEWED) & F.col("category").isNotNull() & (F.col("category") != "")
    )


def fit_category_model(train: DataFrame, num_features: int = 1 << 18, smoothing: float = 0.1):
    """Multinomial naive Bayes over hashed tokens; labels indexed by frequency."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, StringIndexer

    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="label", stringOrderType="frequencyDesc"),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    )
    return pipeline.fit(category_features(train))


def predict_categories(model, rows: DataFrame) -> DataFrame:
    """txn_id, predicted_category and the model's probability for it."""
    from pyspark.ml.functions import vector_to_array

    labels = model.stages[0].labels
    scored = model.transform(category_features(rows))
    probs = vector_to_array(F.col("probability"))
    return scored.select(
        "txn_id",
        F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1).alias("predicted_category"),
        F.array_max(probs).alias("score"),
    )
