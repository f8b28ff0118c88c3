"""Group words with their spelling variants, found in a trie of letter counts.

A word is described by how often it has each letter, most telling letters first, and words
are arranged in a trie by these counts. A word one edit away has one letter more, one less,
or both. So a search walks down the trie with one surplus and one deficit to spend, and only
the words at the leaves it reaches are compared letter by letter.

The counts of the first letters also deal the trie over tasks: each task holds one subtree,
and a word is looked for in every subtree that its budget can reach. How many letters are
used follows from the size of the vocabulary, so that no subtree outgrows a task.

A word's *form* is the most frequent word one edit away, if it is frequent enough; following
forms to the last one gives the word's *root*.

Defined results for odd rows: NULL and empty texts have no words; repeated rows count each;
very long texts are read in parts; an empty table has no words. Only A-Z are lower-cased.
Columns other than the text are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.llm.frames import kept_once

# A word is a run of Latin letters.
_WORD = re.compile("[a-zÀ-ÿ]+")
_NO_LETTER = re.compile("[^a-zÀ-ÿ]")
_PART_CHARS = 1 << 20
# Distinct words counted in a task before they are handed to Spark.
_COUNTED_WORDS = 200_000

# Letters in the order of the trie's levels. All other letters share the last levels.
LETTERS = "eainrtosldcumpghbfvkwzyxjq"
_OTHER_LEVELS = 6
_LEVELS = len(LETTERS) + _OTHER_LEVELS

# The largest subtree of one task, in words, and how many of them are looked for at once.
SUBTREE_WORDS = 50_000
_BLOCK_WORDS = 20_000
_COMPARED_LETTERS = 4_000_000
# Keeps a node and a letter count apart in one number.
_NODE = 1 << 32


def lowered_words(text: str) -> Iterator[list[str]]:
    """The words of a text in order, in lists of bounded size."""
    text = text.lower() if text.isascii() else text.encode().lower().decode()
    at = 0
    while at < len(text):
        end = _NO_LETTER.search(text, at + _PART_CHARS)
        stop = end.start() if end else len(text)
        yield _WORD.findall(text, at, stop)
        at = stop


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": list(counts), "n": pa.array(counts.values(), pa.int64())})

    for texts in batches:
        for text in texts.column(0):
            for words in lowered_words(text.as_py() or ""):
                counts.update(words)
                if len(counts) >= _COUNTED_WORDS:
                    yield batch()
                    counts.clear()
    if counts:
        yield batch()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: each distinct word with its occurrences."""
    counts = docs.select(text_col).mapInArrow(_count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


class _Letters:
    """Words as code points, and how often they have the letters of each level."""

    def __init__(self, words: pa.Array):
        self.lengths = np.asarray(pc.utf8_length(words)).astype(np.int64)
        self.codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        level = len(LETTERS) + np.arange(256) % _OTHER_LEVELS
        level[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))
        row = np.repeat(np.arange(len(words)), self.lengths)
        at = row * _LEVELS + level[self.codes % 256]
        self.counts = np.bincount(at, minlength=len(words) * _LEVELS).reshape(-1, _LEVELS)

    def padded(self, rows: np.ndarray, width: int) -> np.ndarray:
        """The code points of words in rows of equal width, filled with zeros."""
        column = np.arange(width)
        at = np.minimum(self.offsets[rows, None] + column, len(self.codes) - 1)
        return np.where(column < self.lengths[rows, None], self.codes[at], 0)

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of words differ by exactly one inserted, deleted or replaced letter."""
        found = np.zeros(len(a), dtype=bool)
        swap = self.lengths[a] < self.lengths[b]
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        order = np.argsort(-self.lengths[a], kind="stable")  # words of like length together
        at = 0
        while at < len(order):
            width = int(self.lengths[a[order[at]]]) + 1
            rows = order[at : at + max(1, _COMPARED_LETTERS // width)]
            longer, shorter = self.padded(a[rows], width), self.padded(b[rows], width)
            differs = longer != shorter
            first = differs.argmax(axis=1)
            shifted = (longer[:, 1:] == shorter[:, :-1]) | (np.arange(width - 1) < first[:, None])
            same_length = self.lengths[a[rows]] == self.lengths[b[rows]]
            found[rows] = np.where(same_length, differs.sum(axis=1) == 1, shifted.all(axis=1))
            at += len(rows)
        return found


class _Trie:
    """Rows of letter counts as a trie. ``children[i]`` has, for each node below level i, its
    parent and count as one number, in order; ``order`` has the rows in the order of the leaves."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        rows = counts[self.order]
        first = np.ones((len(rows), _LEVELS), dtype=bool)
        np.logical_or.accumulate(rows[1:] != rows[:-1], axis=1, out=first[1:])
        parent = np.zeros(len(rows), dtype=np.int64)
        self.children = []
        for level in range(_LEVELS):
            new = np.flatnonzero(first[:, level])
            self.children.append(parent[new] * _NODE + rows[new, level])
            parent = np.cumsum(first[:, level]) - 1
        self.leaves = np.append(np.flatnonzero(first[:, -1]), len(rows))

    def search(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a searched row and a row of the trie that are within the budget."""
        at = np.arange(len(counts))
        node = np.zeros(len(counts), dtype=np.int64)
        surplus, deficit = np.zeros((2, len(counts)), dtype=bool)
        for level, children in enumerate(self.children):
            have = counts[at, level]
            paths = []
            for step, free in ((0, None), (1, ~surplus), (-1, ~deficit & (have > 0))):
                rows = slice(None) if free is None else np.flatnonzero(free)
                wanted = node[rows] * _NODE + have[rows] + step
                child = np.minimum(np.searchsorted(children, wanted), len(children) - 1)
                hit = children[child] == wanted
                paths.append(
                    (at[rows][hit], child[hit], surplus[rows][hit] | (step > 0), deficit[rows][hit] | (step < 0))
                )
            at, node, surplus, deficit = (np.concatenate(x) for x in zip(*paths, strict=True))
        size = self.leaves[node + 1] - self.leaves[node]
        first = np.repeat(self.leaves[node] - (np.cumsum(size) - size), size)
        return np.repeat(at, size), self.order[first + np.arange(len(first))]


_NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])


def _near_in_subtree(rows: pa.Table) -> pa.Table:
    """For each row's word: how many words of the subtree are near, and the most frequent one."""
    words = rows.column("word").combine_chunks()
    n, home = (np.asarray(rows.column(c)) for c in ("n", "home"))
    members = np.flatnonzero(home)
    if not len(members):
        return _NEAR.empty_table()
    letters = _Letters(words)
    trie = _Trie(letters.counts[members])
    place = np.asarray(pc.rank(words, tiebreaker="dense")).astype(np.int64)
    found = []
    for start in range(0, len(words), _BLOCK_WORDS):
        a, b = trie.search(letters.counts[start : start + _BLOCK_WORDS])
        a, b = a + start, members[b]
        near = letters.one_edit(a, b)
        a, b = a[near], b[near]
        best = np.lexsort((place[b], -n[b], a))
        word, first, size = np.unique(a[best], return_index=True, return_counts=True)
        top = b[best][first]
        found.append(pa.table([words.take(word), size, words.take(top), n[top]], schema=_NEAR))
    return pa.concat_tables(found)


def _top_counts(depth: int) -> list:
    """How often a word has each of the first letters of the trie."""
    word = F.col("word")
    return [F.length(word) - F.length(F.replace(word, F.lit(c), F.lit(""))) for c in LETTERS[:depth]]


def _depth(words: DataFrame) -> int:
    """The fewest letters whose counts cut the trie into subtrees of bounded size."""
    for depth in range(1, len(LETTERS)):
        sizes = words.groupBy(*[c.alias(f"c{i}") for i, c in enumerate(_top_counts(depth))]).count()
        if (sizes.agg(F.max("count")).first()[0] or 0) <= SUBTREE_WORDS:
            return depth
    return len(LETTERS)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n`` for each distinct word that has others one edit away.

    ``near`` is the most frequent of them, the first in code-point order among equals.
    """
    depth = _depth(words)
    # At most one letter more and one less; -1 stands for none.
    choices = product(range(-1, depth), repeat=2)
    moves = [
        tuple((i == more) - (i == less) for i in range(depth)) for more, less in choices if more != less or more < 0
    ]
    names = [f"c{i}" for i in range(depth)]
    counted = words.select("word", "n", *[c.alias(name) for c, name in zip(_top_counts(depth), names, strict=True)])

    def subtree(move: tuple[int, ...]):
        reached = F.concat_ws(",", *[F.col(c) + step for c, step in zip(names, move, strict=True)])
        negative = [F.col(c) == 0 for c, step in zip(names, move, strict=True) if step < 0]
        where = F.struct(reached.alias("subtree"), F.lit(not any(move)).alias("home"))
        return F.when(~negative[0], where) if negative else where

    routed = counted.select("word", "n", F.explode(F.array_compact(F.array(*map(subtree, moves)))).alias("to"))
    found = (
        routed.select("word", "n", "to.*")
        .groupBy("subtree")
        .applyInArrow(_near_in_subtree, "word string, n_near long, near string, near_n long")
    )
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))
    )


def _roots(forms: DataFrame, longest: int) -> DataFrame:
    """``word, root``: the end of each chain of ``word, form``, of at most ``longest`` steps.

    Every round doubles the steps already taken.
    """
    roots, taken = forms.select("word", F.col("form").alias("root")), 1
    while taken < longest:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        roots = kept_once(
            roots.join(ahead, "root", "left").select("word", F.coalesce("_further", "root").alias("root"))
        )
        taken *= 2
    return roots


def spelling_variants(
    docs: DataFrame, letters: int = 5, least: int = 3, times: int = 2, text_col: str = "text"
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the words of a corpus.

    Words have at least ``letters`` letters and ``least`` occurrences ``n``. A near word is a
    word's form if it is at least ``times`` (2 or more) as frequent.
    """
    long_enough = F.length("word") >= letters
    words = kept_once(count_words(docs, text_col).filter(long_enough & (F.col("n") >= least)))
    near = near_words(words).withColumnRenamed("word", "_word")
    is_form = F.col("near_n") >= times * F.col("n")
    linked = kept_once(
        words.join(near, F.col("word") == F.col("_word"), "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("near")).alias("form"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        )
    )
    # Each step of a chain is at least twice as frequent as the one before.
    most = linked.agg(F.max("n")).first()[0] or 1
    roots = _roots(linked.filter("form IS NOT NULL").select("word", "form"), int(most).bit_length())
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
