"""Quality rules, licences and pseudonyms against plain-Python versions."""

import re
from collections import Counter

from ledgerlake.llm import licenses, pii, quality

SCHEMA = "doc_id long, text string, quality string, license int, n_private string"
LONG = "one two three " * 30_000
PROSE = " ".join(f"word{i}" for i in range(60)) + "."
# Made-up texts, the odd ones on purpose.
TEXTS = [
    None,
    "",
    " \n\t ",
    "a b c a b c a",
    "a a a a",
    PROSE,
    PROSE,
    PROSE + "\nHome | News | Sport | About\nAll rights reserved.",
    "Home | News | Sport | Contact\n" * 30,
    LONG,
    "x\x1cy z\x0bw",
    "Released under the MIT License. And again under the mit license, twice",
    "K İ Apache License, Version 2.0. CC BY-NC 4.0",
    "This is licensed under the GNU General Public License, version 3.",
    "under the mit",
]


def docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i if i != 3 else None, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)


def expected_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdicts(spark):
    found = quality.clean_lines(docs(spark)).select("text", "license", "quality.*").collect()
    assert len(found) == len(TEXTS)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected_counts(r.text)
    kept = {r.text: (r.kept, r.clean_text) for r in found}
    assert kept[PROSE] == (True, PROSE)
    assert kept[TEXTS[7]] == (True, PROSE)
    assert not kept[TEXTS[8]][0] and not kept[LONG][0] and not kept[None][0]


def test_empty_tables(spark):
    none = docs(spark, [])
    assert quality.clean_lines(none).count() == 0
    assert licenses.find_licenses(none).count() == 0
    assert pii.pseudonymize(none, "key").count() == 0


def test_license_phrases_and_notices(spark):
    found = {r.text: r for r in licenses.find_licenses(docs(spark)).select("text", "license.*").collect()}
    for text, r in found.items():
        lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        phrases = [(label, p.split()) for label, p in licenses.NAMING_PHRASES]
        places = [(i, label) for label, p in phrases for i in range(len(words)) if words[i] == p[0] and words[i : i + len(p)] == p]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_phrases) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.phrase_labels == ",".join(sorted({label for _, label in places}))
        assert 0 <= r.score <= 1
    assert found[TEXTS[13]].labels == "gpl-3" and found[TEXTS[13]].phrase_labels == ""
    assert found[TEXTS[14]].labels == ""


# Made-up personal data; those not valid must stay.
PRIVATE = [
    "jo.doe7@example.com",
    "4111 1111 1111 1111",
    "4111111111111111",
    "+1 (212) 555-0134",
    "10.1.2.255",
    "2024-02-29",
    "31/12/1999",
    "12/31/1999",
    "3/7/1985",
    "3/17/1985",
    "1985-7-3",
    "123-45-6789",
    "юрий@example.com",
    "李小龙@example.com",
    'token = "00ff00ff00ff00ff00ff"',
]
NOT_PRIVATE = ["000-12-3456", "666-12-3456", "4111111111111112", "2023-02-30", "10.1.2.256"]
# Made up too: two dates, each written in several ways.
DATES = ["03/07/1985", "3/7/1985", "1985-07-03", "1985-7-3", "29.02.2000", "2/29/2000", "2000-02-29"]


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    texts = [f"see {v}, ok" for v in PRIVATE + PRIVATE + NOT_PRIVATE] + [None, "", "plain Version 2.0."]
    found = pii.pseudonymize(docs(spark, texts), "key").select("text", "n_private").collect()
    new = [r.text for r in found]
    shape = lambda t: re.sub("[a-z\u0400-\u04ff\u4e00-\u9fff]", "a", re.sub("[0-9]+" if "." in t and "@" not in t else "[0-9]", "9", t))
    n = len(PRIVATE)
    for old, first, second in zip(texts, new[:n], new[n : 2 * n]):
        assert first == second != old and shape(first) == shape(old)
    assert new[1].replace(" ", "") == new[2].replace(" ", "")
    assert new[2 * n :] == texts[2 * n :]
    assert [r.n_private for r in found] == [1] * (2 * n) + [0] * (len(texts) - 2 * n)


def test_one_date_has_one_pseudonym_however_it_is_written(spark):
    table = spark.createDataFrame(list(enumerate(DATES)), "doc_id long, text string")
    new = [r.text for r in pii.pseudonymize(table, "key").orderBy("doc_id").collect()]
    read = {t: tuple(map(int, re.split("[/.-]", t))) for t in new}
    day_first, short, iso, short_iso, dotted, month_first, leap = (read[t] for t in new)
    assert day_first == short == iso[::-1] == short_iso[::-1]
    assert dotted == leap[::-1] == (month_first[1], month_first[0], month_first[2])
    assert not set(new) & set(DATES)


def test_every_date_moves_to_a_date_of_its_own(spark):
    from datetime import date, timedelta

    days = [date(1900, 1, 1) + timedelta(n) for n in range(73_049)]
    table = spark.createDataFrame([(" ".join(map(str, days[n::100])),) for n in range(100)], "text string")
    found = pii.pseudonymize(table.repartition(4), "key").collect()
    assert sorted(date.fromisoformat(d) for r in found for d in r.text.split(" ")) == days


def test_number_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F

    moved = spark.range(17 * 11).select(pii.permute_number(F.col("id"), (17, 11), "key", "test").alias("x")).collect()
    assert sorted(r.x for r in moved) == list(range(17 * 11))


def test_plans_do_not_show_the_key(spark, capsys):
    table = docs(spark, ["see 10.1.2.3"]).withColumnRenamed("doc_id", "_secret")
    found = pii.pseudonymize(table, "hush-hush-key")
    assert set(found.columns) == {*table.columns, "n_private"} and found.collect()[0].text != "see 10.1.2.3"
    for mode in ("extended", "formatted", "codegen"):
        found.explain(mode)
    assert "hush-hush" not in capsys.readouterr().out


def test_repeated_words_of_long_texts(spark, monkeypatch):
    import random

    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (70, 200, 300)]
    count = lambda: [r.quality.n_repeat_words for r in quality.clean_lines(docs(spark, texts)).collect()]
    packed = count()
    monkeypatch.setattr(quality, "POSITION_BITS", 2)  # as if the texts were very long
    assert count() == packed

    def plain(text):
        words = text.split(" ")
        places = {}
        for i in range(len(words) - 2):
            places.setdefault(tuple(words[i : i + 3]), []).append(i)
        return len({i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)})

    assert packed == [plain(t) for t in texts]
