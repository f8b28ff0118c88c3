"""Pack tokenised documents into as few fixed-size sequences as possible.

Texts are tokenised and cut into pieces of at most the capacity. How pieces are
combined depends only on how many there are of each length, a table of at most
``capacity`` rows, so the plan is made on those counts: for the longest length left
the exact complement is looked up among single lengths, sums of two and sums of three,
each combination is used as often as its lengths are available, and what finds no exact
complement is placed best-fit. The pieces then look up their places in the plan where
they lie; no task sees more than its share of them.

Defined results for odd rows: a NULL or empty text is one piece holding only the end id;
repeated rows are packed one by one; an empty table gives no pieces.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrank.llm.frames import kept_once

# Words, and parts of words, whose ids a Python worker remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 400_000
# Characters that Python's split() takes for white space and tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")

# The rules of a tokenizer that lower-cases and takes letters, digits and other signs apart.
_LOWER = ["NFC", "Replace", "Lowercase"]
_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Words on which Python's own rules do the same: without apostrophes, which may begin an
# ending, without "<", which may begin a control token, and of precomposed Latin letters.
_PLAIN = re.compile("[!-&(-;=-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def _takes_apart(path: str) -> bool:
    """Whether a tokenizer file has the rules that ``_PLAIN`` and ``_PARTS`` follow."""
    with open(path, encoding="utf-8") as file:
        rules = json.load(file)
    lower = (rules["normalizer"] or {}).get("normalizers", [])
    apart = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        [x["type"] for x in lower] == _LOWER
        and lower[1]["pattern"] == {"Regex": r"\s+"}
        and [x["type"] for x in apart] == ["Split", "ByteLevel"]
        and (apart[0]["pattern"], apart[0]["behavior"], apart[0]["invert"]) == ({"Regex": _APART}, "Removed", True)
        and not (apart[1]["add_prefix_space"] or apart[1]["use_regex"] or rules["post_processor"])
        and all(token["content"].startswith("<") for token in rules["added_tokens"])
    )


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers, for a tokenizer that drops
    white space and therefore treats each word by itself.

    Many words differ only in capitals and punctuation. Where the tokenizer's rules are
    known, its model is asked once for each part of a word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model if _takes_apart(path) else None
        # The model spells letters outside ASCII in signs for their bytes.
        bytewise = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {i: bytewise.pre_tokenize_str(chr(i))[0][0] for i in range(0xC0, 0x100)}
        self.parts: dict[str, bytes] = {}

    def part(self, part: str) -> bytes:
        """The ids of a run of lower-case letters, of other signs, or of a digit."""
        ids = self.parts.get(part)
        if ids is None:
            found = self.model.tokenize(part if part.isascii() else part.translate(self.spelling))
            ids = self.parts[part] = _packed([token.id for token in found])
        return ids

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        others = words
        if self.model:
            others = []
            for word in words:
                if word.isascii() and word.isalpha():
                    self[word] = self.part(word.lower())
                elif _PLAIN.fullmatch(word):
                    self[word] = b"".join(map(self.part, _PARTS.findall(word.lower())))
                else:
                    others.append(word)
        # Spark already runs a task on each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self[word] = _packed(found.ids)

    def of(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        for known in (self, self.parts):
            if len(known) > REMEMBERED_WORDS:
                known.clear()
        split = [None if _SEPARATORS.search(text) else text.split() for text in texts]
        self.learn([word for word in set().union(*filter(None, split)) if word not in self])
        for text, words in zip(texts, split):
            if words is None:
                yield _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
            else:
                yield b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The tokenizer and the words met so far, which a Python worker keeps from task to task."""
    return WordIds(path)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def cut_pieces(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and cut what is longer than ``capacity``.

    ``tokenizer`` is the path of a tokenizer file that drops white space (default: the
    lower-case word tokenizer in the folder named by TOKENIZER_DIR). Returns the id
    column, ``piece`` (from 0), ``start`` (the document's ids before the piece),
    ``length`` and ``ids`` (unsigned 32-bit little-endian integers).
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end, step = struct.pack("<I", end_id), 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(path)
        for whole in batches:
            for first in range(0, len(whole), 500):  # keeps the ids in memory few
                batch, rows = whole.iloc[first : first + 500], []
                for key, ids in zip(batch["id"], words.of(batch["text"].tolist()), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), step)):
                        part = ids[at : at + step]
                        rows.append((key, piece, at // 4, len(part) // 4, part))
                out = pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"])
                yield out.astype({"id": batch["id"].dtype})

    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    return rows.mapInPandas(cut, schema).withColumnRenamed("id", id_col)


def _pair(counts: np.ndarray, total: int, taken: tuple[int, ...]) -> tuple[int, int] | None:
    """Two available lengths that sum to ``total``, the larger as large as possible."""
    there = counts[1:total] > 0
    for b in np.flatnonzero(there & there[::-1])[::-1] + 1:
        pair = (int(b), int(total - b))
        if all(counts[x] >= (*taken, *pair).count(x) for x in pair):
            return pair
    return None


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths with how many sequences each fills, using up ``counts``."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    there = (left > 0).astype(np.int64)
    # sums[s]: ordered pairs of available lengths that sum to s.
    sums = np.convolve(there, there)[: capacity + 1]

    def use(combination: tuple[int, ...], times: int) -> None:
        for x in combination:
            left[x] -= times
        for x in set(combination):
            if not left[x] and there[x]:
                there[x] = 0
                sums[x:] -= 2 * there[: capacity + 1 - x]
                if 2 * x <= capacity:
                    sums[2 * x] -= 1

    plan, rest = [], []
    for a in range(capacity, 0, -1):
        while left[a]:
            gap, found = capacity - a, None
            if not gap:
                found = (a,)
            elif left[gap] >= (2 if gap == a else 1):
                found = (a, gap)
            elif sums[gap] and (pair := _pair(left, gap, (a,))):
                found = (a, *pair)
            elif gap > 2:
                for d in np.flatnonzero(there[1:gap] * sums[gap - 1 : 0 : -1])[::-1] + 1:
                    d = int(d)
                    if left[d] > (d == a) and (pair := _pair(left, gap - d, (a, d))):
                        found = (a, d, *pair)
                        break
            if not found:
                rest.append((a, int(left[a])))
                use((a,), int(left[a]))
                break
            times = int(min(left[x] // found.count(x) for x in found))
            use(found, times)
            plan.append((found, times))

    # Best fit for the others, longest first: into the smallest gap that takes them.
    gaps: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    for a, n in rest:
        while n:
            gap = next((g for g in range(a, capacity) if gaps[g]), capacity)
            bins, times = gaps[gap].pop() if gap < capacity else ((), n)
            each = min(n, gap // a)
            filled = min(times, n // each)
            gaps[gap - each * a].append((bins + (a,) * each, filled))
            if bins and times > filled:
                gaps[gap].append((bins, times - filled))
            n -= filled * each
    return plan + [x for some in gaps for x in some]


def pack(pieces: DataFrame, capacity: int = 2048, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` up to ``capacity``.

    Sequences are filled without gaps from offset 0. The other columns are carried along.
    """
    spark = pieces.sparkSession
    pieces = kept_once(pieces.drop("sequence_id", "offset"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}

    # One row per length and combination it is part of: the pieces numbered from ``first``
    # to before ``stop`` go to consecutive sequences from ``sequence`` on.
    used, sequence, places = dict.fromkeys(counts, 0), 0, []
    for combination, times in packing_plan(counts, capacity):
        offset = 0
        for x in combination:
            places.append((x, used[x], used[x] + times, sequence, offset))
            used[x] += times
            offset += x
        sequence += times
    plan = spark.createDataFrame(
        places, "_length long, _first long, _stop long, _sequence long, _offset long"
    )

    # Number the pieces of each length from 0, in buckets so that a frequent length is
    # dealt over many tasks.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mixed = F.xxhash64(*pieces.columns)
    rows = pieces.withColumn("_mixed", mixed).withColumn("_bucket", F.pmod("_mixed", F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("length", "_bucket")
        .count()
        .select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("length", "_bucket").orderBy("_mixed", id_col, "piece")
    number = F.col("_start") + F.col("_n") - 1
    return (
        rows.withColumn("_n", F.row_number().over(within))
        .join(starts, ["length", "_bucket"])
        .withColumn("_number", number)
        # At most a few places for each length up to the capacity.
        .join(
            F.broadcast(plan),
            (F.col("length") == F.col("_length"))
            & (F.col("_number") >= F.col("_first"))
            & (F.col("_number") < F.col("_stop")),
        )
        .select(
            *pieces.columns,
            (F.col("_sequence") + F.col("_number") - F.col("_first")).alias("sequence_id"),
            F.col("_offset").alias("offset"),
        )
    )
