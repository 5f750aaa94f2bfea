"""Groups of spelling variants among the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Such
an edit changes the counts of at most two letters: a replacement raises one count and lowers
another, an insertion raises one. The words of each length therefore lie in a k-d tree over
their letter counts, and a word looks for its neighbours only in boxes that one such change
can reach, among words as long as itself and one letter longer. What is found there is
compared letter by letter.

The upper levels of the trees, fitted on a bounded sample of the words, deal the words to
tasks; a word is copied to every task whose box it reaches. Each task builds the lower levels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import slices
from ledgerlake.llm.storage import stored

# Latin-1 bytes: a-z and the range from À to ÿ are letters, A-Z is lower-cased, the rest parts words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))
# The letter counted at each byte: a-z by themselves, letters with marks share six places.
PLACES = 32
PLACE_OF = np.array([b - 97 if 97 <= b <= 122 else 26 + b % 6 for b in range(256)])

COUNTED_WORDS = 400_000  # distinct words a task gathers before it passes their counts on
TASK_WORDS = 25_000  # words of one length in a task, besides those that search among them
SAMPLED_WORDS = 200_000  # words that the upper levels of the trees are fitted on
LEAF_WORDS = 48
COMPARED_CELLS = 1 << 23


def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences, over the whole texts. A null text has no words."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in found]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        found: Counter[bytes] = Counter()
        for part in slices(batches, 0):
            for text in part.column(0).to_pylist():
                # a character outside Latin-1 becomes "?", which parts words like the character
                found.update((text or "").encode("latin-1", "replace").translate(LETTERS).split())
                if len(found) > COUNTED_WORDS:
                    yield told()
                    found.clear()
        yield told()

    return docs.select(text_column).mapInArrow(gather, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: np.ndarray) -> np.ndarray:
    """The counts of each word's letters; ``words`` is a matrix of Latin-1 bytes, a row for each word."""
    places = PLACE_OF[words] + np.arange(len(words))[:, None] * PLACES
    return np.bincount(places.ravel(), minlength=len(words) * PLACES).reshape(-1, PLACES).astype(np.int32)


@dataclass
class Split:
    """A node of a k-d tree: words with fewer than ``least`` letters at ``place`` go below."""

    place: int
    least: int
    below: Split | int
    above: Split | int


def best_split(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter and count that halve the words best, or None if all counts are equal."""
    smaller, split = 0, None
    for least in (1, 2, 3):
        above = (counts >= least).sum(axis=0)
        even = np.minimum(above, len(counts) - above)
        if even.max() > smaller:
            smaller, split = int(even.max()), (int(even.argmax()), least)
    if split is None and len(counts) and (counts != counts[0]).any():
        place = int((counts != counts[0]).any(axis=0).argmax())
        return place, int(counts[:, place].max())
    return split


@dataclass
class Search:
    """Words on their way down a tree, with what it takes to reach the present box."""

    rows: np.ndarray
    rise: np.ndarray  # letters a word must gain to be in the box
    fall: np.ndarray  # letters it must lose
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def start(cls, n: int) -> Search:
        return cls(np.arange(n), np.zeros(n, dtype=np.int32), np.zeros(n, dtype=np.int32), np.zeros(PLACES, dtype=np.int32), np.full(PLACES, 1 << 30))

    def step(self, counts: np.ndarray, place: int, least: int, up: bool, rises: int, falls: int) -> Search:
        """Those that reach the half above (or below) with so many letters gained and lost."""
        own = counts[self.rows, place]
        low, high, rise, fall = self.low, self.high, self.rise, self.fall
        if up:
            rise = rise + np.maximum(least - own, 0) - np.maximum(low[place] - own, 0)
            low = low.copy()
            low[place] = least
        else:
            fall = fall + np.maximum(own - least + 1, 0) - np.maximum(own - high[place], 0)
            high = high.copy()
            high[place] = least - 1
        stay = (rise <= rises) & (fall <= falls)
        return Search(self.rows[stay], rise[stay], fall[stay], low, high)


def upper_tree(counts: np.ndarray, words: float) -> Split | int:
    """Splits for ``words`` words that ``counts`` is a sample of; its leaves are numbered from 0."""
    leaves = iter(range(1 << 30))

    def grow(counts: np.ndarray, words: float) -> Split | int:
        split = best_split(counts) if words > TASK_WORDS and len(counts) > 1 else None
        if split is None:
            return next(leaves)
        above = counts[:, split[0]] >= split[1]
        share = above.mean()
        return Split(*split, grow(counts[~above], words * (1 - share)), grow(counts[above], words * share))

    return grow(counts, words)


def reached_leaves(tree: Split | int, counts: np.ndarray, rises: int, falls: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every leaf with the rows that reach it by gaining and losing so many letters."""
    waiting = [(tree, Search.start(len(counts)))]
    while waiting:
        node, search = waiting.pop()
        if not len(search.rows):
            continue
        if isinstance(node, int):
            yield node, search.rows
            continue
        for up, child in ((False, node.below), (True, node.above)):
            waiting.append((child, search.step(counts, node.place, node.least, up, rises, falls)))


def candidates(members: np.ndarray, others: np.ndarray, falls: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``others``, row of ``members``) whose letter counts one edit can make equal."""
    odd = np.uint64(1) << np.arange(PLACES, dtype=np.uint64)
    # one edit changes whether a count is odd at two places at most
    signs, other_signs = ((c.astype(np.uint64) & np.uint64(1)) @ odd for c in (members, others))
    waiting = [(np.arange(len(members)), Search.start(len(others)))]
    while waiting:
        rows, search = waiting.pop()
        if not len(rows) or not len(search.rows):
            continue
        split = best_split(members[rows]) if len(rows) > LEAF_WORDS else None
        if split is None:
            step = max(1, COMPARED_CELLS // len(rows))
            for i in range(0, len(search.rows), step):
                asked = search.rows[i : i + step]
                close = np.bitwise_count(other_signs[asked][:, None] ^ signs[rows][None, :]) <= 1 + falls
                a, b = np.nonzero(close)
                yield asked[a], rows[b]
            continue
        above = members[rows, split[0]] >= split[1]
        for up, part in ((False, rows[~above]), (True, rows[above])):
            waiting.append((part, search.step(others, *split, up, 1, falls)))


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(axis=1) == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether ``short`` is ``long`` without one letter: a common start and a common end meet."""
    yes = np.ones((len(short), 1), dtype=bool)
    start = np.hstack([yes, np.logical_and.accumulate(short == long[:, :-1], axis=1)])
    end = np.hstack([yes, np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1)])[:, ::-1]
    return (start & end).any(axis=1)


def matrix(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Latin-1 bytes of words of one length, a row for each word."""
    joined = "".join(words.to_pylist()).encode("latin-1")
    return np.frombuffer(joined, dtype=np.uint8).reshape(len(words), -1 if len(words) else 0)


MEMBER, SAME_LENGTH, SHORTER = 0, 1, 2
FOUND = "word string, n_near long, form string, form_n long"


def near_words(cell: pa.Table) -> pa.Table:
    """What the words of one box and those that reach it find of each other.

    One row for each word with a neighbour here: their number and the most frequent of them.
    """
    cell = cell.select(["word", "n", "role"])
    role = cell.column("role").to_numpy()
    order = pc.rank(cell.column("word").combine_chunks(), sort_keys="ascending", tiebreaker="dense").to_numpy().astype(np.int64)
    n = cell.column("n").to_numpy()
    member_rows = np.nonzero(role == MEMBER)[0]
    members = matrix(cell.column("word").take(pa.array(member_rows)))
    member_counts = letter_counts(members)
    own, near = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for kind, falls, verify in ((SAME_LENGTH, 1, one_replaced), (SHORTER, 0, one_inserted)):
        other_rows = np.nonzero(role == kind)[0]
        if not len(other_rows) or not len(member_rows):
            continue
        others = matrix(cell.column("word").take(pa.array(other_rows)))
        step = max(1, COMPARED_CELLS // members.shape[1])
        for a, b in candidates(member_counts, letter_counts(others), falls):
            for i in range(0, len(a), step):
                x, y = a[i : i + step], b[i : i + step]
                right = verify(others[x], members[y])
                x, y = other_rows[x[right]], member_rows[y[right]]
                own.append(x)
                near.append(y)
                if kind == SHORTER:  # the longer word does not search for shorter ones itself
                    own.append(y)
                    near.append(x)
    a, b = np.concatenate(own), np.concatenate(near)
    sort = np.lexsort((order[b], -n[b], a))
    a, b = a[sort], b[sort]
    first = np.nonzero(np.r_[True, a[1:] != a[:-1]])[0] if len(a) else np.zeros(0, dtype=np.int64)
    words = cell.column("word")
    columns = [words.take(pa.array(a[first])), pa.array(np.diff(np.r_[first, len(a)])), words.take(pa.array(b[first])), pa.array(n[b[first]])]
    return pa.table(columns, names=["word", "n_near", "form", "form_n"])


def box_trees(words: DataFrame) -> dict[int, Split | int]:
    """The upper levels of the tree of each length with more words than one task takes."""
    lengths = words.groupBy(F.length("word").alias("length")).count().where(F.col("count") > TASK_WORDS)
    sizes = {r["length"]: r["count"] for r in lengths.collect()}
    if not sizes:
        return {}
    share = min(1.0, SAMPLED_WORDS / sum(sizes.values()))
    drawn = words.where(F.length("word").isin(list(sizes))).where(F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample: dict[int, list[str]] = {}
    for row in drawn.select("word").collect():
        sample.setdefault(len(row["word"]), []).append(row["word"])
    return {length: upper_tree(letter_counts(matrix(pa.array(found))), sizes[length]) for length, found in sample.items()}


def dealt(words: DataFrame, trees: dict[int, Split | int]) -> DataFrame:
    """Every word as a member of its box, and as a searcher in the boxes that one edit reaches."""
    shared = words.sparkSession.sparkContext.broadcast(trees)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.utf8_length(batch.column(0)).to_numpy()
            for length in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == length))
                counts = letter_counts(matrix(part.column(0)))
                for kind, target, rises, falls in ((MEMBER, length, 0, 0), (SAME_LENGTH, length, 1, 1), (SHORTER, length + 1, 1, 0)):
                    for leaf, rows in reached_leaves(shared.value.get(target, 0), counts, rises, falls):
                        found = part.take(pa.array(rows))
                        extra = [pa.array(np.full(len(rows), v, dtype=t)) for v, t in ((kind, np.int32), (target, np.int32), (leaf, np.int32))]
                        yield pa.RecordBatch.from_arrays([*found.columns, *extra], names=["word", "n", "role", "length", "leaf"])

    return words.select("word", "n").mapInArrow(deal, "word string, n long, role int, length int, leaf int")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Each step doubles the distance covered."""
    ends = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        ends = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return ends


def spelling_variants(docs: DataFrame, text_column: str = "text", least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Every frequent word of the texts with the more common spelling it probably stands for.

    Words are runs of Latin letters, with A-Z lower-cased, of at least ``least_letters``
    letters that occur ``least_count`` times. Returns ``word``; ``form``, its most frequent
    near word if that occurs ``times`` times as often (ties: the first by code points);
    ``root``, the end of the chain of forms, or the word itself; and ``n``, ``n_near`` and
    ``form_n``, the counts of the word, its near words and its form.

    Null and empty texts have no words, repeated rows count each, and an empty table gives an
    empty result. Texts are read whole; a very long one is held by one task.
    """
    frequent = word_counts(docs, text_column).where((F.length("word") >= least_letters) & (F.col("n") >= least_count))
    words = stored(frequent, "words")
    found = dealt(words, box_trees(words)).groupBy("length", "leaf").applyInArrow(near_words, FOUND)
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
    known = words.join(best, "word", "left").withColumn("common", -F.col("best.rank") >= times * F.col("n"))
    known = known.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("common"), F.col("best.form")).alias("form"),
        F.when(F.col("common"), -F.col("best.rank")).alias("form_n"),
    )
    known = stored(known, "near-words")
    return known.join(last_forms(known.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
