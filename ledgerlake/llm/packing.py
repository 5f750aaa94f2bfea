"""Pack tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence. Full pieces are a sequence each;
the remainders are packed first-fit decreasing, which finds the first open sequence with
room through a tournament tree of free capacities. Pieces are dealt at random, or in a given
order, into groups of bounded size, and each group is packed by itself, so memory does not grow with the
corpus. Every piece carries its token ids: a sequence is the ids of its pieces in the
order of their offsets.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
GROUP_PIECES, GROUP_BYTES = 200_000, 128 << 20
BATCH_BYTES = 16 << 20
CACHED_WORDS = 600_000

# How a byte-level vocabulary splits a text before merging; each part is encoded by itself.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
# Characters that Python's \w, \d and \s class unlike the vocabulary's own pattern.
UNUSUAL = r"[\p{Nl}\p{No}\x1c-\x1f]"


class WordEncoder(dict):
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    Most words of a corpus repeat, so the ids of a bounded number of them are remembered:
    this is a dictionary from word to ids that fills itself.
    """

    def __init__(self, tokenizer_file: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.split = re.compile(PARTS).findall
        self.unusual = regex.compile(UNUSUAL).search
        # tokens in order of their merges, which is all that encoding one word needs
        special = self.tokenizer.get_added_tokens_decoder()
        byte = byte_characters()
        vocabulary = self.tokenizer.get_vocab().items()
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary if i not in special}
        self.encode_word = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encode_word(word)).tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.unusual(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, self.split(text)))


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for their own byte, the rest are moved to U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per Python process, so its remembered words serve all tasks."""
    return WordEncoder(tokenizer_file)


Batches = Iterator[pa.RecordBatch]


def piece_schema(rows: DataFrame) -> StructType:
    """Columns of the pieces of ``rows``, which have a key and a text."""
    counts = [StructField(c, LongType()) for c in ("start", "length", "doc_tokens")]
    return StructType([rows.schema[0], *counts, StructField("ids", BinaryType())])


def cutter(tokenizer_file: str, names: list[str]) -> Callable[[Batches], Batches]:
    """From batches of keys and texts to batches of pieces."""
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()
    step = 4 * SEQUENCE_TOKENS

    def pieces(batches: Batches) -> Batches:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            places: list[tuple[int, ...]] = []
            cut: list[bytes] = []

            def table() -> pa.RecordBatch:
                numbers = np.array(places, dtype=np.int64).reshape(-1, 4)
                columns = [batch.column(0).take(pa.array(numbers[:, 0])), *[pa.array(numbers[:, k]) for k in range(1, 4)]]
                return pa.RecordBatch.from_arrays([*columns, pa.array(cut, pa.binary())], names=names)

            held = 0
            for i, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                for start in range(0, len(ids), step):
                    cut.append(ids[start : start + step])
                    places.append((i, start // 4, len(cut[-1]) // 4, len(ids) // 4))
                    held += len(cut[-1])
                    if held >= BATCH_BYTES:
                        yield table()
                        places, cut, held = [], [], 0
            yield table()

    return pieces


def cut_into_pieces(docs: DataFrame, tokenizer_file: str, key_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise every text, end it with id 1 and cut it into pieces of at most one sequence.

    Returns the key and, per piece, ``start``, ``length``, ``doc_tokens`` and ``ids``, the
    token ids as little-endian unsigned 32-bit numbers. A null text is an empty one: a
    single piece that holds the end token.
    """
    rows = docs.select(key_column, text_column)
    schema = piece_schema(rows)
    return rows.mapInArrow(cutter(tokenizer_file, schema.names), schema)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item: longest items first, each in the first bin with room.

    The tree's leaves are the bins' free capacities and each inner node holds the larger of
    its two children, so the first bin with room is found by one walk from the root.
    """
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < length:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= length
        while node > 1:
            node //= 2
            larger = max(free[2 * node], free[2 * node + 1])
            if free[node] == larger:
                break
            free[node] = larger
    return bins, offsets


def packer(place: int, capacity: int) -> Callable[[Batches], Batches]:
    """Adds ``sequence_id`` and ``offset`` to batches whose column ``place`` is the length, group by group."""

    def packed(batches: Batches) -> Batches:
        context = TaskContext.get()
        first = (context.partitionId() if context else 0) << 40

        def group(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
            nonlocal first
            rows = pa.Table.from_batches(held)
            bins, offsets = first_fit_decreasing(rows.column(place).to_numpy(), capacity)
            rows = rows.append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets))
            first += int(bins.max()) + 1
            return rows.to_batches()

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= GROUP_PIECES or sum(b.nbytes for b in held) >= GROUP_BYTES:
                yield from group(held)
                held = []
        if sum(map(len, held)):
            yield from group(held)

    return packed


def packed_schema(pieces: StructType) -> StructType:
    return StructType([*pieces.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``capacity``.

    Offsets inside a sequence leave no gap. Any other columns are kept.
    """
    dealt = pieces.repartition(F.xxhash64(*pieces.columns))
    return dealt.mapInArrow(packer(pieces.columns.index("length"), capacity), packed_schema(pieces.schema))


def cut_and_pack_in_order(docs: DataFrame, tokenizer_file: str, key_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The packed pieces of documents that keep the order in which they come.

    The groups are runs of the pieces, and sequence ids rise from run to run. Both steps
    share one Python worker for each task: two would each hold token ids and remembered words.
    """
    rows = docs.select(key_column, text_column)
    schema = piece_schema(rows)
    cut, packed = cutter(tokenizer_file, schema.names), packer(schema.names.index("length"), SEQUENCE_TOKENS)
    return rows.mapInArrow(lambda batches: packed(cut(batches)), packed_schema(schema))
