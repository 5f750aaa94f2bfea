"""Line-first cleaning: drop bad lines, then reject documents that lose too much text.

Each line is judged by itself: is it mostly stray punctuation, a navigation bar or
stock boilerplate? Failing lines are removed. A document is rejected when too little
of its text is left, when it is very short, or when it mostly repeats itself.
Every step works inside one row, so no document is ever moved between machines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.binding import bind
from ledgerlake.llm.text import BLANKS, blank_separated_words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_TEXT_LEFT = 0.7

# Characters that prose rarely needs; more than this share of them spoils a line.
STRAY_MARKS = r"[#*$%&|<>{}=~^\\!]"
MAX_STRAY_SHARE = 0.08
SYMBOLS = r"[#*$%&|<>]"

# Three or more of these between items of at most 40 characters on average: a menu.
ITEM_MARKS = "[|»›•·]"
MENU_ITEM_LENGTH = 40

# Notices that sites print around their articles, looked for in short lines only.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|cookie policy|privacy policy|terms of (?:use|service)"
    r"|accept (?:all )?cookies|enable javascript|javascript is (?:disabled|required)"
    r"|subscribe to our newsletter|sign up for our newsletter|click here to|back to top"
    r"|share (?:this|on) (?:facebook|twitter|whatsapp)|skip to (?:main )?content|lorem ipsum)\b"
)
BOILERPLATE_LENGTH = 160

POSITION_BITS = 16


def failed_rule(line: Column) -> Column:
    """Name of the rule a line fails: punctuation, navigation, boilerplate; else null."""
    stray = F.regexp_count(line, F.lit(STRAY_MARKS))
    items = F.regexp_count(line, F.lit(ITEM_MARKS))
    return (
        F.when((stray >= 3) & (stray > F.length(line) * MAX_STRAY_SHARE), "punctuation")
        .when((items >= 3) & (F.length(line) <= items * MENU_ITEM_LENGTH), "navigation")
        .when((F.length(line) <= BOILERPLATE_LENGTH) & line.rlike(BOILERPLATE), "boilerplate")
    )


def shifted(direction: str, value: Column, bits: Column) -> Column:
    """``shiftleft`` or ``shiftright`` by a number of bits that is itself a column."""
    return F.call_function(direction, value, bits)


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    After sorting the windows' hashes, equal windows are neighbours, so the cost is that of a
    sort whatever the text repeats. A hash and the window's position share one long, which
    sorts fast; in texts whose positions need more than ``POSITION_BITS`` they are sorted as
    pairs, so that the hash keeps all its bits.
    """

    def covered_words(first: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.transform(first, lambda p: F.array(p, p + 1, p + 2)))))

    def count_pairs(w: Column, last: Column) -> Column:
        def covered(keys: Column) -> Column:
            twins = F.filter(keys, lambda k, j: k.hash.eqNullSafe(F.get(keys, j + 1).hash) | k.hash.eqNullSafe(F.get(keys, j - 1).hash))
            return covered_words(F.transform(twins, lambda k: k.at))

        pair = lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("hash"), i.alias("at"))
        return bind(F.sort_array(F.transform(F.sequence(F.lit(0).cast("long"), last), pair)), covered)

    def count(w: Column, last: Column, bits: Column) -> Column:
        def packed(i: Column) -> Column:
            return shifted("shiftleft", F.xxhash64(w[i], w[i + 1], w[i + 2]), bits).bitwiseOR(i)

        def covered(keys: Column) -> Column:
            # a key is a twin when it differs from a neighbour in the position bits only
            twins = F.filter(
                keys,
                lambda k, j: shifted("shiftright", k.bitwiseXOR(F.get(keys, j + 1)), bits).eqNullSafe(0)
                | shifted("shiftright", k.bitwiseXOR(F.get(keys, j - 1)), bits).eqNullSafe(0),
            )
            first = F.transform(twins, lambda k: k.bitwiseAND(shifted("shiftleft", F.lit(1).cast("long"), bits) - 1))
            return covered_words(first)

        return bind(F.sort_array(F.transform(F.sequence(F.lit(0).cast("long"), last), packed)), covered)

    def measured(w: Column) -> Column:
        last = F.size(w).cast("long") - 3

        def by_length(n: Column, bits: Column) -> Column:
            return F.when(bits <= POSITION_BITS, count(w, n, bits)).otherwise(count_pairs(w, n))

        return F.when(last < 1, 0).otherwise(bind(last, lambda n: bind(F.length(F.bin(n)), lambda bits: by_length(n, bits))))

    return bind(words, measured).cast("long")


def clean_lines(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Judge every document by its lines.

    Adds one struct column ``quality`` and keeps all input columns and rows:

    * ``clean_text``: the text without its failed lines (unchanged when none failed)
    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
      ``n_failed_lines``: counts over the whole text
    * ``too_short_or_repetitive``: fewer than 50 words, or over half of them repeated
    * ``kept``: the verdict

    A null text counts as no text: all counts are 0 and the document is rejected.
    A column of the input that is itself named ``quality`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def judged_lines(lines: Column) -> Column:
        filled = F.filter(lines, lambda x: F.trim(x, F.lit(BLANKS)) != "")
        good = F.filter(lines, lambda x: failed_rule(x).isNull())
        return F.struct(
            (F.size(lines) - F.size(good)).cast("long").alias("failed"),
            F.array_join(good, "\n").alias("text"),
            bind(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dups"),
        )

    def counted(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n"),
            F.length(F.array_join(words, "")).cast("long").alias("chars"),
            repeated_words(words).alias("repeated"),
        )

    def verdict(w: Column, lines: Column) -> Column:
        bad = (w.n < MIN_WORDS) | (w.repeated * 100 > w.n * MAX_REPEATED_PERCENT)
        return F.struct(
            lines.text.alias("clean_text"),
            w.n.alias("n_words"),
            w.chars.alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            lines.dups.alias("n_dup_lines"),
            w.repeated.alias("n_repeat_words"),
            lines.failed.alias("n_failed_lines"),
            bad.alias("too_short_or_repetitive"),
            (~bad & (F.length(lines.text) >= F.length(text) * MIN_TEXT_LEFT)).alias("kept"),
        )

    judged = bind(
        bind(blank_separated_words(text), counted),
        lambda w: bind(bind(F.split(text, "\n", -1), judged_lines), lambda lines: verdict(w, lines)),
    )
    return docs.withColumn("quality", judged)
