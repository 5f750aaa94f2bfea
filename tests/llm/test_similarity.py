"""Near-duplicate joins against all pairs compared one by one, and the learned models."""

import math
import os
import random
import zlib

import numpy as np
import pytest

from ledgerlake.llm import compression, jaccard, lattice, vectors
from ledgerlake.llm.graph import connected_components

PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def groups(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def test_connected_components(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(300, 340)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert [found.get(i, i) for i in range(341)] == groups(341, links)


def test_few_links_are_kept_in_few_files(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = connected_components(spark.range(1, 500).selectExpr("id AS a", "id - id % 5 AS b"))
        assert found.count() == 400
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(found.inputFiles()) <= spark.sparkContext.defaultParallelism


def made_up_texts():
    rng = random.Random(7)
    common = " ".join(f"shared{i}" for i in range(30))
    texts = [None, "", "  ", "one two", "One TWO", "one two three"]
    for family in range(12):
        words = [f"w{family}x{rng.randrange(500)}" for _ in range(rng.choice([20, 60, 200]))]
        for _ in range(rng.choice([1, 2, 9, 25])):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = f"edit{rng.random()}"
            texts.append(" ".join(copy))
    texts += [f"{common} " + " ".join(f"own{i}x{j}" for j in range(12)) for i in range(15)]
    return texts


@pytest.mark.parametrize("cell_nodes", [jaccard.CELL_NODES, 6])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, cell_nodes):
    monkeypatch.setattr(jaccard, "CELL_NODES", cell_nodes)  # 6: most groups of copies span several cells
    texts = made_up_texts()

    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    n = len(texts)
    links = [(i, j) for i in range(n) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    found = sorted(tuple(r) for r in jaccard.near_duplicates(table).collect())
    assert found == [(i, len(sets[i]), root) for i, root in enumerate(groups(n, links))]
    if cell_nodes > 6:
        kept = jaccard.drop_near_duplicates(table.union(table))  # every row twice
        wordless = [i for i in range(n) if not sets[i]]  # these stay, both times
        assert sorted(r.doc_id for r in kept.collect()) == sorted([*set(groups(n, links)), *wordless])
        assert kept.columns == table.columns


def test_many_loose_copies_of_one_text(spark):
    # copies so far apart that only some pairs are linked
    rng = random.Random(11)
    words = [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(1500):
        copy = list(words)
        for _ in range(rng.randrange(2, 7)):
            copy[rng.randrange(200)] = f"edit{rng.random()}"
        texts.append(" ".join(copy))
    sets = [jaccard.shingles(t) for t in texts]
    near, far = jaccard.linked_pairs(sets[:300])
    for i, j in [(rng.randrange(300), rng.randrange(300)) for _ in range(500)]:
        common = len(np.intersect1d(sets[i], sets[j]))
        assert near[i, j] == (100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common))
    near, _ = jaccard.linked_pairs(sets)
    roots = jaccard.smallest_linked(near).tolist()
    found = jaccard.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == list(enumerate(roots))
    assert len(set(roots)) > 1


def test_sketches_keep_every_linked_document():
    rng = np.random.default_rng(5)
    sets = []
    for size in [1, 5, 40, 900, 1020, 1030, 5000]:
        whole = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        sets += [whole, whole[: -(-8 * len(whole) // 10)], np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))]
    near, _ = jaccard.linked_pairs(sets)
    np.fill_diagonal(near, False)
    linked = near.any(axis=1)
    kept = jaccard.may_link([jaccard.sketch(found) for found in sets])
    assert linked[[9, 10]].all() and kept[linked].all()
    assert not kept[[11, 20]].any()  # unrelated long texts are told apart
    assert not len(jaccard.may_link([]))


def test_near_duplicates_of_nothing(spark):
    assert jaccard.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_ROWS", 16)
    rng = np.random.default_rng(2)
    rows = []
    for i in range(120):
        base = rng.normal(size=24) if i % 6 == 0 else base + rng.normal(size=24) * rng.choice([0.0, 0.1, 0.25, 0.4])
        rows.append((i, [float(x) for x in base.astype("f4")], int(i % 12 == 11)))
    nothing = [None, [], [0.0] * 24, [math.nan] + [1.0] * 23, [math.inf] + [1.0] * 23, [1.0, None]]
    rows += [(200 + i, v, 0) for i, v in enumerate(nothing)] + [(300, rows[0][1], None), (301, [1.0, 2.0], 0), (302, [2.0, 4.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")

    def cosine(a, b):
        return np.dot(a, b) / math.sqrt(np.dot(a, a) * np.dot(b, b))

    good = [i for i, (k, v, label) in enumerate(rows) if label is not None and not 200 <= k < 300]
    links = [(i, j) for i in good for j in good if j < i and rows[i][2] == rows[j][2] and len(rows[i][1]) == len(rows[j][1]) and cosine(rows[i][1], rows[j][1]) >= 0.93]
    roots = groups(len(rows), links)
    degree = np.bincount(np.array(links).ravel(), minlength=len(rows))
    expected = [(k, int(degree[i]), rows[roots[i]][0], roots[i] == i) for i, (k, _, _) in enumerate(rows)]
    assert len(links) > 50
    assert sorted(tuple(r) for r in vectors.near_duplicate_vectors(table).collect()) == expected
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_quality_model_tells_held_out_texts_apart(spark):
    rng = random.Random(1)
    words = ["river", "stone", "walks", "under", "the", "old", "bridge", "and", "sings", "morning", "light"]
    good = lambda: " ".join(rng.choice(words) for _ in range(80)) + "."
    bad = lambda: " | ".join(rng.choice(words).upper() + "$$" for _ in range(80))
    table = spark.createDataFrame([(i, bad() if i % 3 == 0 else good()) for i in range(600)] + [(None, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, quality int")
    found = compression.score(table, compression.fit(table, labels), ["doc_id"]).collect()
    assert len(found) == 602 and all(0 <= r.score <= 1 for r in found)
    test = [r for r in found if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in test) >= 0.98 * len(test)
    long = spark.createDataFrame([(i, (bad() if i % 3 == 0 else good()) * 60) for i in range(120)], "doc_id long, text string")
    assert compression.fit(long, labels).good  # long texts are learned from when there are no others
    unlabelled = compression.fit(table, labels.limit(0))
    assert {r.score for r in compression.score(table, unlabelled, ["doc_id"]).collect()} == {0.5}


def test_lattice_sums_all_segmentations():
    model = lattice.Lattice({"▁": -1.0, "▁a": -2.0, "a": -1.5, "b": -2.5, "ab": -3.0, "▁ab": -4.0, "<0xC3>": -5.0, "<0xA9>": -6.0})
    cuts = [-4.0, -2.0 - 2.5, -1.0 - 3.0, -1.0 - 1.5 - 2.5]
    assert math.isclose(model.log_probability("ab"), math.log(sum(map(math.exp, cuts))))
    assert math.isclose(model.log_probability("é"), -1.0 - 11.0)


@pytest.mark.skipif(not os.path.exists(PIECES), reason="no tokenizer files")
def test_text_likelihoods_equal_plain_counts(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(lattice, "FREQUENT_WORDS", 5)  # most words take the shuffled way
    texts = [None, "", "The cat\x0bsat", "the CAT é É", "a dog sat here", "unseen words 漢字 here"] * 2
    table = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    learned = F.crc32(F.col("doc_id").cast("string")) % 3 != 0
    use = lambda i: zlib.crc32(str(i // 2).encode()) % 3 != 0
    words = [[*(t or "").encode().lower().split(), None] for t in texts]
    seen = [w for i, ws in enumerate(words) if use(i) for w in ws]
    total, distinct = len(seen), len(set(seen))
    expected = sorted((i // 2, len(ws), sum(w in seen for w in ws), total, round(sum(math.log10((seen.count(w) + 1) / (total + distinct + 1)) for w in ws), 6)) for i, ws in enumerate(words))
    found = lattice.score_texts(table, learned, PIECES).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)
