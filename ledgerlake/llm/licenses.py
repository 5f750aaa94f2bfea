"""Find licence notices with a positional index of their rarest words.

1. Over the whole corpus, count in how many texts each word of the known notices occurs.
2. Every notice is indexed by its three rarest words (highest inverse document
   frequency) and their places inside the notice.
3. A file is looked up by those words. Each place of a word, less its place in the
   notice, is a possible start of the notice; the starts that all three words agree on
   are candidates.
4. A candidate counts when the notice's mandatory phrases stand in it.

Short phrases that name a licence by themselves are found the same way and always count.
Every file is handled inside its own row; only the table of word counts, one row for each
word of the notices, is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.binding import bind

NOT_A_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RAREST = 3

# Phrases that name a licence: label, phrase.
NAMING_PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Standard notices: label, wording, phrases that must stand in it.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
     ("hereby granted free of charge", "associated documentation files")),
    ("apache-2", "you may not use this file except in compliance with the license", ("except in compliance with the license",)),
    ("gpl-3", "licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    ("gpl-2", "licensed under the gnu general public license version 2", ("gnu general public license version 2",)),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation",
     ("gnu general public license", "free software foundation")),
    ("lgpl", "gnu lesser general public license", ("gnu lesser general public license",)),
    ("agpl", "gnu affero general public license", ("gnu affero general public license",)),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     ("redistribution and use in source and binary forms",)),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     ("distribute this software for any purpose with or without fee",)),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2 0",)),
    ("cc-by-sa", "creative commons attribution sharealike", ("creative commons attribution sharealike",)),
    ("cc-by-nc", "creative commons attribution noncommercial", ("creative commons attribution noncommercial",)),
    ("cc0", "creative commons zero", ("creative commons zero",)),
    ("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    ("all-rights-reserved", "all rights reserved", ("all rights reserved",)),
)


def plain_words(text: Column) -> Column:
    """Lower-cased words: runs of ASCII letters, digits and all non-ASCII characters.

    Two capitals outside ASCII have an ASCII small letter; they are replaced first, so
    lower-casing never turns a non-ASCII character into an ASCII one.
    """
    safe = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("İ"), F.lit("ı")), F.lit("K"), F.lit("ĸ"))
    return F.array_remove(F.split(F.lower(safe), NOT_A_WORD, -1), "")


def notice_vocabulary() -> list[str]:
    return sorted({w for _, wording, _ in NOTICES for w in wording.split()} | {w for _, p in NAMING_PHRASES for w in p.split()})


def word_document_counts(docs: DataFrame, text_column: str = "text") -> dict[str, int]:
    """In how many texts each word of the notices occurs (words in no text are left out)."""
    vocabulary = F.array(*[F.lit(w) for w in notice_vocabulary()])
    found = docs.select(F.explode(F.array_intersect(vocabulary, plain_words(F.col(text_column)))).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def rarest_places(wording: str, counts: dict[str, int]) -> list[tuple[str, int]]:
    """The wording's rarest words with their first place in it, rarest first."""
    words = wording.split()
    ranked = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
    return [(w, words.index(w)) for w in ranked[:RAREST]]


def _starts(words: Column, places: list[tuple[str, int]], phrases: tuple[str, ...], length: int) -> Column:
    """Where a notice starts: all its rare words agree and its phrases stand there."""

    def by_word(word: str, place: int) -> Column:
        at = F.transform(words, lambda w, i: F.when(w == word, i - place).otherwise(-1))
        return F.array_distinct(F.filter(at, lambda i: i >= 0))

    def holds(start: Column) -> Column:
        passage = F.concat(F.lit(" "), F.array_join(F.slice(words, start + 1, F.lit(length)), " "), F.lit(" "))
        return bind(passage, lambda p: reduce(lambda a, b: a & b, [p.contains(f" {x} ") for x in phrases]))

    agreed = reduce(F.array_intersect, [by_word(w, place) for w, place in places])
    nothing = F.array().cast("array<int>")
    present = reduce(lambda a, b: a & b, [F.array_contains(words, w) for w, _ in places])
    return F.when(present, F.filter(agreed, holds)).otherwise(nothing)


def find_licenses(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add one struct column ``license`` to every row; all other columns stay.

    * ``n_words``: words of the text
    * ``n_phrases``, ``first_word``, ``last_word``: number of places where a naming phrase
      starts, and the smallest and largest of them (null without any)
    * ``phrase_labels``: licences named by those phrases
    * ``labels``: those and the licences whose notice was found; distinct, sorted, joined by commas
    * ``score``: 1.0 when a phrase names the licence, else the share of the longest found
      notice's words that stand in their place; 0.0 when nothing was found

    A null text counts as empty. An input column named ``license`` is replaced.
    """
    counts = word_document_counts(docs, text_column)
    phrases = [(label, p, rarest_places(p, counts), (p,)) for label, p in NAMING_PHRASES]
    notices = [(label, w, rarest_places(w, counts), keys) for label, w, keys in NOTICES]
    anchors = F.array(*[F.lit(w) for w in sorted({places[0][0] for _, _, places, _ in phrases + notices})])
    whole = F.col(text_column)

    def hits(words: Column, known: list) -> Column:
        return F.flatten(F.array(*[_found(words, *notice) for notice in known]))

    def summary(n: Column, named: Column, noticed: Column) -> Column:
        start = F.transform(named, lambda x: x.start)
        labels = F.transform(F.concat(named, noticed), lambda x: x.label)
        return F.struct(
            n.cast("long").alias("n_words"),
            F.size(named).cast("long").alias("n_phrases"),
            F.array_min(start).alias("first_word"),
            F.array_max(start).alias("last_word"),
            F.array_join(F.array_sort(F.array_distinct(F.transform(named, lambda x: x.label))), ",").alias("phrase_labels"),
            F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
            F.when(F.size(named) > 0, 1.0)
            .otherwise(F.coalesce(F.array_max(F.transform(noticed, lambda x: x.share)), F.lit(0.0)))
            .alias("score"),
        )

    none = F.array().cast("array<struct<label:string,start:bigint,share:double>>")

    def looked_up(words: Column) -> Column:
        searched = bind(hits(words, phrases), lambda a: bind(hits(words, notices), lambda b: summary(F.size(words), a, b)))
        return F.when(F.arrays_overlap(words, anchors), searched).otherwise(summary(F.size(words), none, none))

    return docs.withColumn("license", bind(plain_words(whole), looked_up))




def _in_place(words: Column, start: Column, wording: list[str]) -> Column:
    same = [F.when(F.get(words, start + i).eqNullSafe(F.lit(w)), 1).otherwise(0) for i, w in enumerate(wording)]
    return reduce(lambda a, b: a + b, same) / len(wording)


def _found(words: Column, label: str, wording: str, places: list[tuple[str, int]], phrases: tuple[str, ...]) -> Column:
    expected = wording.split()

    def hit(start: Column) -> Column:
        share = _in_place(words, start, expected)
        return F.struct(F.lit(label).alias("label"), start.cast("long").alias("start"), share.alias("share"))

    return F.transform(_starts(words, places, phrases, len(expected)), hit)
