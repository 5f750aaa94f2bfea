"""Token counts of whole texts under a byte-level BPE vocabulary.

A text is split into words as the vocabulary's pre-tokenizer does, and each distinct word is
merged once. The words of a slice of texts lie end to end in one array of symbols. In every
round each word finds the lowest rank among its neighbouring pairs, all words apply that pair
at the same time, and words without a pair left drop out. What remains of a word is its
number of tokens. Counts of a bounded number of words are remembered for later texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlake.llm.batches import slices
from ledgerlake.llm.packing import PARTS, UNUSUAL, byte_characters

REMEMBERED_WORDS = 600_000
MERGED_BYTES = 1 << 20  # words merged together, unless one alone is longer
NO_PAIR = np.iinfo(np.int32).max


class Merges:
    """The merge list of a vocabulary file as arrays sorted by pair."""

    def __init__(self, model: dict):
        ids = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        left, right, made = (np.array([ids[t] for t in tokens], dtype=np.int64) for tokens in ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        self.width = max(ids.values()) + 1
        keys = left * self.width + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made
        # A product that an earlier pair uses could be merged on before its next copy is made,
        # so such a pair is applied to one place at a time.
        used = np.full(self.width, NO_PAIR, dtype=np.int64)
        np.minimum.at(used, left, np.arange(len(pairs)))
        np.minimum.at(used, right, np.arange(len(pairs)))
        self.one_at_a_time = used[made] < np.arange(len(pairs))
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for character, byte in byte_characters().items():
            self.byte_ids[byte] = ids[character]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or ``NO_PAIR``."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_PAIR)

    def count(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of every word (none of them empty)."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        counts = np.ones(len(words), dtype=np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        # ranks[i] belongs to the pair (i, i + 1); the last symbol of a word has no pair
        ranks = np.full(len(symbols), NO_PAIR, dtype=np.int32)
        inner = np.nonzero(owner[:-1] == owner[1:])[0]
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.nonzero(np.r_[True, owner[1:] != owner[:-1]])[0]
            lengths = np.diff(np.r_[starts, len(symbols)])
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_PAIR
            if done.any():
                counts[owner[starts[done]]] = lengths[done]
                stay = np.repeat(~done, lengths)
                symbols, owner, ranks = symbols[stay], owner[stay], ranks[stay]
                lowest, lengths = lowest[~done], lengths[~done]
                if not len(symbols):
                    break
            at = np.nonzero(ranks == np.repeat(lowest, lengths))[0]
            # in a run such as "aaaa" every other pair is merged, from the left
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            again = np.r_[False, owner[at[1:]] == owner[at[:-1]]] & self.one_at_a_time[ranks[at]]
            at = at[~again]
            symbols[at] = self.made[ranks[at]]
            ranks[at] = ranks[at + 1]  # tells below whether the word goes on
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            place = at - np.arange(len(at))
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            near = np.zeros(len(symbols), dtype=bool)
            near[place] = True
            near[np.maximum(place - 1, 0)] = True
            near[-1] = False
            touched = np.nonzero(near)[0]
            inside = owner[touched] == owner[touched + 1]
            ranks[touched] = NO_PAIR
            touched = touched[inside]
            ranks[touched] = self.rank(symbols[touched], symbols[touched + 1])
            ranks[-1] = NO_PAIR
        return counts


class TokenCounter(dict):
    """Token counts of texts; as a dictionary it remembers the counts of words."""

    def __init__(self, tokenizer_file: str):
        import regex
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        if content["model"]["type"] != "BPE" or (content["pre_tokenizer"] or {}).get("type") != "ByteLevel" or content["normalizer"]:
            raise ValueError(f"{tokenizer_file} is no plain byte-level BPE vocabulary")
        self.merges = Merges(content["model"])
        self.split = re.compile(PARTS).findall
        self.unusual = regex.compile(UNUSUAL).search
        self.library_split = Tokenizer.from_file(tokenizer_file).pre_tokenizer.pre_tokenize_str
        special = [re.escape(t["content"]) for t in sorted(content["added_tokens"], key=lambda t: -len(t["content"]))]
        self.special = re.compile("|".join(special) or r"(?!)")

    def words(self, text: str) -> list[str]:
        if self.unusual(text):
            return [text[start:end] for _, (start, end) in self.library_split(text)]
        return self.split(text)

    def learn(self, words: Iterable[str]) -> None:
        """Merge words not seen before, a bounded number of bytes at a time."""
        held: list[str] = []
        size = 0
        for word in words:
            held.append(word)
            size += len(word)
            if size >= MERGED_BYTES:
                self.update(zip(held, self.merges.count([w.encode() for w in held]).tolist()))
                held, size = [], 0
        if held:
            self.update(zip(held, self.merges.count([w.encode() for w in held]).tolist()))

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of every text. A special token written in a text is one token."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        found, special = [], []
        for text in texts:
            text = text or ""
            marks = self.special.findall(text)
            special.append(len(marks))
            found.append([w for part in self.special.split(text) for w in self.words(part)] if marks else self.words(text))
        self.learn(set().union(*found).difference(self.keys()))
        return [n + sum(map(self.__getitem__, words)) for n, words in zip(special, found)]


@cache
def token_counter(tokenizer_file: str) -> TokenCounter:
    """One counter for each Python process, so that its remembered words serve all tasks."""
    return TokenCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens``, the tokens of the whole text without begin or end marks.

    All columns and rows stay, repeated rows too; a column named ``n_tokens`` is replaced. A
    null text has no tokens. A very long text is held by one task at about forty times its
    size while its words are merged.
    """
    rows = docs.drop("n_tokens")
    place = rows.columns.index(text_column)
    schema = StructType([*rows.schema.fields, StructField("n_tokens", LongType())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_file)
        for part in slices(batches, place):
            tokens = counter.count(part.column(place).to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(tokens, pa.int64())], names=schema.names)

    return rows.mapInArrow(counted, schema)
