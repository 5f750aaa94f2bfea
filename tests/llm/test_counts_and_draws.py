"""Token counts against the tokenizer library, and the draw against a plain computation."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

from ledgerlake.llm import resampling, token_counts

TOKENS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokens = pytest.mark.skipif(not os.path.exists(TOKENS), reason="no tokenizer files")


def made_up_words(n, seed=4):
    """Invented texts: Latin syllables, other scripts, runs of one letter."""
    rng = random.Random(seed)
    letters = ["abehinorst", "éüñß ", "漢字かな", "АБвг", "0123 ", "!?.-#", " \n\t"]
    return ["".join(rng.choice(rng.choice(letters)) for _ in range(rng.randrange(1, 200))) for _ in range(n)]


@needs_tokens
def test_token_counts_equal_the_library(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_counts, "MERGED_BYTES", 500)
    texts = ["", None, "½ Ⅷ x\x1cy", "a<|endoftext|> b\n\n<|endoftext|>", "z" * 9_999, "漢字" * 3_000, " ", *made_up_words(400)] * 2
    table = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(table, TOKENS).collect()}
    plain = Tokenizer.from_file(TOKENS)
    assert found == {i: len(plain.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(table.limit(0), TOKENS).count() == 0


def test_a_pair_that_is_used_before_it_is_made_again_is_applied_once_at_a_time():
    # "abc" comes from the third merge, but the first merge already uses it
    model = {"vocab": {c: i for i, c in enumerate(["a", "b", "c", "ab", "abc", "abcab"])}, "merges": ["abc ab", "a b", "ab c"]}
    model["vocab"] |= {c: i + 10 for i, c in enumerate(token_counts.byte_characters()) if c not in model["vocab"]}
    merges = token_counts.Merges(model)
    assert merges.count([b"abcabc", b"ab", b"ccc", b"abcabcabcabc"]).tolist() == [2, 1, 3, 4]


def plain_draw(docs, target, percent, words, buckets, least, seed):
    def features(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return found, [" ".join(found[i : i + n]) for n in range(1, words + 1) for i in range(len(found) - n + 1)]

    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, t in docs for f in features(t)[1])
    t = Counter(bucket(f) for x in target for f in features(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows, open_rows = [], []
    for i, (key, text) in enumerate(docs):
        found, used = features(text)
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in used)
        rows.append([key, len(used), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
        if len(found) >= least:
            open_rows.append(i)
    best = sorted(open_rows, key=lambda i: (-rows[i][3], rows[i][0] is None, rows[i][0] or 0))[: len(open_rows) * percent // 100]
    for rank, i in enumerate(best, 1):
        rows[i][4] = rank
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("words", [1, 2])
def test_draw_equals_a_plain_computation(spark, words):
    rng = random.Random(words)
    texts = [" ".join(rng.choice(["Stone", "river", "é-x", "42", "漢字", "the"]) for _ in range(rng.randrange(0, 60))) for _ in range(500)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, "one two " * 20), (1000, None), (1001, "")] + [(7, texts[7])] * 3
    target = ["river stone river", None, "42 the 漢字"]
    table = spark.createDataFrame([(k, t, 0, "x") for k, t in docs], "doc_id long, text string, rank int, piece string").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(table, wanted, percent=30, features=resampling.Features(words, 50), least_words=12, seed=9)
    assert found.columns == ["doc_id", "text", "piece", "n_features", "weight", "score", "rank"]
    rows = [tuple(r) for r in found.select("doc_id", "n_features", "weight", "score", "rank").collect()]
    assert sorted(rows, key=str) == plain_draw(docs, target, 30, words, 50, 12, 9)


def test_draw_from_nothing(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(nothing, nothing).count() == 0
    one = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert [r["rank"] for r in resampling.resample(one, nothing).collect()] == [None]
