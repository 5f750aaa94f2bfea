"""Spelling variants against all pairs of words compared one by one."""

import random
import re
from collections import Counter

import pytest

from ledgerlake.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts):
    runs = [w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs)
    words = sorted(w for w in n if len(w) >= 6 and n[w] >= 5)
    form, rows = {}, []
    around = {w: [v for v in words if near(v, w)] for w in words}
    for w in words:
        best = min(around[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(around[w]), n[form[w]] if form[w] else None))
    return rows


@pytest.mark.parametrize("task_words", [25_000, 30])
def test_variants_equal_brute_force(spark, monkeypatch, task_words):
    monkeypatch.setattr(spelling, "TASK_WORDS", task_words)  # 30: boxes are spread over many tasks
    monkeypatch.setattr(spelling, "LEAF_WORDS", 4)
    rng = random.Random(task_words)
    stems = ["".join(rng.choice("aeélnrstÀ") for _ in range(rng.randrange(6, 10))) for _ in range(60)]
    texts = [None, "", "漢字 Überall×÷überall", "ab" * 400 + " " + "Ab" * 400 + "a "]
    for _ in range(1500):
        word = list(rng.choice(stems))
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            at = rng.randrange(len(word))
            word[at : at + 1] = rng.choice([[], [rng.choice("aé")], [word[at], "n"]])
        texts.append(" ".join(["".join(word)] * rng.choice([1, 5, 30, 200])) + rng.choice([".", "漢", "\n1"]))
    texts = texts * 5
    table = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word long")
    found = sorted(tuple(r) for r in spelling.spelling_variants(table).collect())
    expected = plain_variants(texts)
    assert sum(r[1] is not None for r in expected) > 100
    assert found == expected


def test_variants_of_nothing(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
