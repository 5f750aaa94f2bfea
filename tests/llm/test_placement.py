"""Sharding, mixing and packing: nothing is lost and the stated laws hold."""

import os

import numpy as np
import pytest

from ledgerlake.llm import mixing, packing, sharding

SCHEMA = "doc_id long, text string, source string, shard string, sequence_id string"
TOKENS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def docs(spark, n=400):
    rows = [(None if i % 50 == 0 else i // 2 * 2, None if i % 40 == 0 else f"text {i // 2} " * (i % 90), ["big", "big", "big", None][i % 4], "x", "y") for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_shards_have_gapless_slots_and_only_the_new_shard_gains(spark):
    found = sharding.assign_shards(docs(spark), 24).collect()
    assert len(found) == 400
    for shard in {r.shard for r in found}:
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    assert all(r.grown_shard in (r.shard, 24) for r in found)
    again = sharding.assign_shards(docs(spark), 25).collect()
    assert sorted((r.doc_id or -1, r.grown_shard) for r in found) == sorted((r.doc_id or -1, r.shard) for r in again)
    assert sharding.assign_shards(docs(spark, 0), 24).count() == 0


def test_shards_hold_the_documents(spark):
    from collections import Counter

    table = docs(spark).withColumnRenamed("sequence_id", "_block")
    placed = sharding.assign_shards(table, 24)
    assert set(placed.columns) == {*table.columns, "slot", "grown_shard"}
    kept = ["doc_id", "text", "source", "_block"]
    assert Counter(placed.select(kept).collect()) == Counter(table.select(kept).collect())


def test_every_new_shard_takes_rows_only_into_itself(spark):
    from pyspark.sql import functions as F

    counts = range(1, 42)
    placed = spark.range(3000).select(*[sharding.shard_of(F.col("id"), sharding.even_tree(n)).alias(f"s{n}") for n in counts]).collect()
    for row in placed:
        assert all(after in (before, n) for n, before, after in zip(counts, row, row[1:]))
    assert {row.s41 for row in placed} == set(range(41))


def test_weighted_tree_follows_weights(spark):
    from pyspark.sql import functions as F

    tree = {"a": {"x": (0, 3.0), "y": (1, 1.0)}, "b": {"z": (2, 4.0), "off": (3, 0.0)}}
    counts = {r.s: r["count"] for r in spark.range(8000).groupBy(sharding.shard_of(F.col("id"), tree).alias("s")).count().collect()}
    assert set(counts) == {0, 1, 2}
    assert abs(counts[0] - 3000) < 200 and abs(counts[1] - 1000) < 150 and abs(counts[2] - 4000) < 200


def test_mix_shows_every_row_and_respects_the_repeat_limit(spark):
    table = docs(spark)
    mixed = mixing.mix(table, max_repeats=2.0)
    rows = mixed.collect()
    assert sum(r.mix_epoch == 0 for r in rows) == 400
    assert {r.mix_epoch for r in rows} == {0, 1} and all(0 <= r.mix_position <= 1 for r in rows)
    assert all(r.mix_epoch == 0 for r in rows if r.source == "big")
    small = sum(r.mix_tokens for r in rows if r.source is None)
    once = sum(r.mix_tokens for r in rows if r.source is None and r.mix_epoch == 0)
    assert 1.9 <= small / once <= 2.0
    assert mixed.columns == [*table.columns, "mix_tokens", "mix_epoch", "mix_position"]
    assert mixing.mix(docs(spark, 0)).count() == 0


def test_mix_leaves_the_texts_where_they_are(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # planned as for a large table: the sources' weights come to the texts
        plan = mixing.mix(docs(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan


def test_first_fit_decreasing_matches_a_plain_search():
    rng = np.random.default_rng(5)
    lengths = rng.integers(1, 101, 500)
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    free, expected = [], np.zeros(500, dtype=int)
    for i in np.argsort(-lengths, kind="stable"):
        b = next((b for b, room in enumerate(free) if room >= lengths[i]), len(free))
        if b == len(free):
            free.append(100)
        free[b] -= lengths[i]
        expected[i] = b
    assert (bins == expected).all()
    for b in set(bins):
        order = np.argsort(offsets[bins == b])
        assert (offsets[bins == b][order] == np.r_[0, np.cumsum(lengths[bins == b][order])[:-1]]).all()


@pytest.mark.skipif(not os.path.exists(TOKENS), reason="no tokenizer files")
def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENS)
    plain.encode_special_tokens = True
    odd = ["", None, "½ Ⅷ x\x1cy", "a b <|endoftext|>  c\n\n", "漢字 é" * 900, "z" * 30_000]
    table = spark.createDataFrame([(i, t, "s") for i, t in enumerate(odd)], "doc_id long, text string, length string")
    rows = packing.pack(packing.cut_into_pieces(table, TOKENS)).collect()
    for i, text in enumerate(odd):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        pieces = sorted((r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == i)
        assert b"".join(piece for _, _, piece in pieces) == ids.tobytes()
        assert all(ids[s : s + n].tobytes() == piece for s, n, piece in pieces)
    assert all(r.offset + r.length <= packing.SEQUENCE_TOKENS for r in rows)
    assert packing.pack(packing.cut_into_pieces(table.limit(0), TOKENS)).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENS), reason="no tokenizer files")
def test_packing_in_several_batches_and_groups_keeps_every_id(spark, monkeypatch):
    monkeypatch.setattr(packing, "BATCH_BYTES", 20_000)
    table = spark.createDataFrame([(i, f"w{i} " * (i * 40)) for i in range(60)], "doc_id long, text string")
    pieces = packing.cut_into_pieces(table, TOKENS)
    rows = packing.pack(pieces).collect()
    assert sorted((r.doc_id, r.start, r.ids) for r in rows) == sorted((r.doc_id, r.start, r.ids) for r in pieces.collect())
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert len(sequences.setdefault(r.sequence_id, b"")) == 4 * r.offset
        sequences[r.sequence_id] += r.ids
    assert max(map(len, sequences.values())) <= 4 * packing.SEQUENCE_TOKENS


@pytest.mark.skipif(not os.path.exists(TOKENS), reason="no tokenizer files")
def test_packing_in_order_keeps_every_id_and_takes_one_python_worker(spark):
    import corpus_pipeline

    table = spark.createDataFrame([(i, None if i == 7 else f"w{i} " * (i * 90), i / 60) for i in range(60)], "doc_id long, text string, mix_position double")
    packed = corpus_pipeline.pack(spark, table, "")
    assert packed._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    rows, pieces = packed.collect(), packing.cut_into_pieces(table, TOKENS)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert sorted(tuple(r)[:-2] for r in rows) == sorted(map(tuple, pieces.collect()))
    filled = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= packing.SEQUENCE_TOKENS


@pytest.mark.skipif(not os.path.exists(TOKENS), reason="no tokenizer files")
def test_sequences_follow_the_order_of_the_mix(spark, monkeypatch):
    import corpus_pipeline

    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        # every text stands twice, early and late in the mix
        table = [(i % 100, f"text {i % 100} " * 20, (i * 37 % 100 + i // 100 * 100) / 200) for i in range(200)]
        mixed = spark.createDataFrame(table, "doc_id long, text string, mix_position double")
        rows = corpus_pipeline.pack(spark, mixed, "").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(rows) == 200
    early = {doc for doc, _, position in table if position < 0.25}
    late = {doc for doc, _, position in table if position >= 0.75}
    order = {d: sorted(r.sequence_id for r in rows if r.doc_id == d) for d in range(100)}
    assert all(first < second for first, second in order.values())
    assert max(order[d][0] for d in early) < min(order[d][1] for d in late)
