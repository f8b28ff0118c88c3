"""Group documents whose sets of word n-grams are similar by the Jaccard measure, exactly.

The join partitions vertically: all n-grams have one global order (by hash), which is cut
into fragments; each fragment holds its segment of every document's set and counts
overlaps by itself, and the partial counts are summed.

1. Documents with equal sets form one class; only its smallest id goes on.
2. In the leading fragments each n-gram of a document that no other document has is
   counted. A document that thereby can no longer reach the overlap any partner would need
   has no partner and drops out.
3. The same count over all fragments, among those left, is exact for each n-gram, so
   n-grams are now ordered by how many documents have them. Two similar documents share
   one of the rarest ones, which ties them into a common neighbourhood.
4. Within a neighbourhood, in blocks of bounded size, the overlaps of all pairs are summed
   fragment by fragment as matrix products, and the pairs that are similar enough are
   joined into a forest of links. No table of pairs is made.
5. The connected components of the links give the groups.

Defined results for odd rows: a text with fewer words than the n-gram length has its whole
word sequence as its only member; a text without words, or NULL, has an empty set and is
alone; repeated rows are one document, returned as often as it is there; rows with a NULL id
are left out, as they cannot be named in a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.llm.components import components
from feedrank.llm.frames import kept_once, small_side
from feedrank.llm.words import Words, mixed, words_of

# The share of the n-gram order that the leading fragments cover.
LEADING = Fraction(1, 2)
# About how many n-grams a fragment holds at most, the fewest fragments, and about how many
# documents a block holds.
FRAGMENT_MEMBERS = 2_000_000
LEAST_FRAGMENTS = 64
BLOCK_DOCS = 1_024
# Up to this many documents left over, their ids are broadcast to pick out their texts.
BROADCAST_IDS = 1_000_000

_ORDER = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def ngram_sets(words: Words, n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    h, bounds = words.hashes, words.bounds
    full = np.zeros(max(len(h) - n + 1, 0), dtype=np.uint64)
    for i in range(n):
        full += h[i : i + len(full)] * _ORDER[i]
    full = mixed(full)
    sets = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= n:
            sets.append(np.unique(full[a : b - n + 1]))
        elif b > a:
            sets.append(mixed((h[a:b] * _ORDER[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(h[:0])
    return sets


def _least_overlap(n, threshold: Fraction):
    """The fewest members a set of ``n`` must share with any set similar to it."""
    return -(-n * threshold.numerator // threshold.denominator)


def _sets(docs: DataFrame, n: int) -> DataFrame:
    """``id``, ``size`` and a digest of each document's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for w in words_of(batch.column("text")) for s in ngram_sets(w, n)]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id"),
                    "size": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets]),
                }
            )

    return docs.mapInArrow(describe, "id long, size long, digest binary")


def _segments(docs: DataFrame, n: int, fragments: int, leading: int) -> DataFrame:
    """``fragment``, ``id`` and the n-grams the document has there, for the first
    ``leading`` of ``fragments`` equal parts of the order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = np.uint64(32)
        for batch in batches:
            ids = batch.column("id").to_pylist()
            for words in words_of(batch.column("text")):
                out: tuple[list, list, list] = ([], [], [])
                for key, members in zip(ids[words.first :], ngram_sets(words, n)):
                    places = (((members >> half) * np.uint64(fragments)) >> half).astype(np.int64)
                    places = places[: np.searchsorted(places, leading)]
                    at = np.flatnonzero(np.diff(places, prepend=-1, append=-1)).tolist()
                    out[0].extend(places[at[:-1]].tolist())
                    out[1].extend([key] * (len(at) - 1))
                    out[2].extend(members[a:b].tobytes() for a, b in zip(at, at[1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[0], pa.int32()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.binary())],
                    ["fragment", "id", "members"],
                )

    return docs.mapInArrow(cut, "fragment int, id long, members binary")


def _shared(segments: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Of one fragment: each member, its document's row, and how many documents have it."""
    rows = segments.set_index("id")["members"]
    if not rows.index.is_unique:
        rows = rows.groupby(level=0).agg(b"".join)
    members = np.frombuffer(b"".join(rows), dtype=np.uint64)
    owner = np.repeat(np.arange(len(rows)), rows.map(len).to_numpy() // 8)
    order = np.argsort(members, kind="stable")
    members, owner = members[order], owner[order]
    if len(rows) < len(segments):  # rows that repeat an id bring its members again
        new = np.append(True, (members[1:] != members[:-1]) | (owner[1:] != owner[:-1]))
        members, owner = members[new], owner[new]
    first = np.flatnonzero(np.concatenate(([True], members[1:] != members[:-1])))
    counts = np.diff(np.append(first, len(members)))
    return members, owner, np.repeat(counts, counts), rows.index.to_numpy()


def _count_shared(segments: pd.DataFrame) -> pd.DataFrame:
    _, owner, having, ids = _shared(segments)
    alone = np.bincount(owner[having == 1], minlength=len(ids))
    return pd.DataFrame({"id": ids, "alone": alone})


def _keep_shared(segments: pd.DataFrame) -> pd.DataFrame:
    members, owner, having, ids = _shared(segments)
    some = np.flatnonzero(having > 1)
    some = some[np.argsort(owner[some], kind="stable")]
    at = np.searchsorted(owner[some], np.arange(len(ids) + 1))
    rows = [
        (ids[i], members[some[a:b]].tobytes(), having[some[a:b]].astype(np.int64).tobytes())
        for i, (a, b) in enumerate(zip(at, at[1:]))
        if b > a
    ]
    return pd.DataFrame(rows, columns=["id", "members", "having"])


def _rare_members(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """``member, id``: the shared n-grams by which a document must meet a similar one."""

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, ids = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
            for r in batch.itertuples():
                members = np.frombuffer(b"".join(r.members), dtype=np.int64)
                having = np.frombuffer(b"".join(r.having), dtype=np.int64)
                # Of the whole set without the needed overlap less one, what is shared.
                first = len(members) - _least_overlap(r.size, threshold) + 1
                if first > 0:
                    keys.append(members[np.lexsort((members, having))[:first]])
                    ids.append(np.full(first, r.id))
            yield pd.DataFrame({"member": np.concatenate(keys), "id": np.concatenate(ids)})

    return sets.mapInPandas(pick, "member long, id long")


def similar_links(sizes: np.ndarray, sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """For each set the smallest position it is connected to by similar pairs."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = max(1024, (1 << 22) // len(sets))
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        overlap += part @ part.T
    linked = np.empty(overlap.shape, dtype=bool)
    for i, row in enumerate(overlap):
        row = row.astype(np.int64)
        linked[i] = threshold.denominator * row >= threshold.numerator * (sizes[i] + sizes - row)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        least = np.array([label[row].min() for row in linked])
        least = least[least]
        if (least == label).all():
            return label
        label = least


def near_copy_groups(
    docs: DataFrame,
    n: int = 5,
    threshold: Fraction = Fraction(3, 4),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``id``, ``size`` (distinct n-grams) and ``component``, the
    smallest id that can be reached over pairs with a similarity of ``threshold`` or more."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna(
        subset="id"
    )
    sets = kept_once(_sets(docs, n))
    classes = sets.filter("size > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("size").alias("size")
    )
    classes = kept_once(classes)
    members = classes.agg(F.sum("size")).first()[0] or 0

    # Leading fragments, over all documents: copies only make an n-gram look shared.
    fragments = max(LEAST_FRAGMENTS, members // FRAGMENT_MEMBERS)
    alone = (
        _segments(docs, n, fragments, int(fragments * LEADING))
        .groupBy("fragment")
        .applyInPandas(_count_shared, "id long, alone long")
        .groupBy("id")
        .agg(F.sum("alone").alias("alone"))
    )

    need = F.ceil(F.col("size") * threshold.numerator / F.lit(threshold.denominator))
    left = kept_once(
        classes.join(alone, "id", "left")
        .filter(F.col("size") - F.coalesce("alone", F.lit(0)) >= need)
        .select("id", "size")
    )
    n_left, members = left.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ids = small_side(left.select("id"), n_left, BROADCAST_IDS)

    # All fragments, over what is left, which takes fewer of them.
    fragments = max(8, members // FRAGMENT_MEMBERS)
    shared = (
        _segments(docs.join(ids, "id", "left_semi"), n, fragments, fragments)
        .groupBy("fragment")
        .applyInPandas(_keep_shared, "id long, members binary, having binary")
        .groupBy("id")
        .agg(F.collect_list("members").alias("members"), F.collect_list("having").alias("having"))
        .join(left, "id")
    )
    held = F.aggregate("members", F.lit(0), lambda n, m: n + (F.octet_length(m) / 8).cast("int"))
    shared = kept_once(shared.filter(held >= need))

    # Neighbourhoods: every document points at the smallest that has the same rare n-gram.
    rare = kept_once(_rare_members(shared, threshold))
    hubs = rare.groupBy("member").agg(F.min("id").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    near = kept_once(
        components(rare.join(hubs, "member").select(F.col("id").alias("a"), F.col("hub").alias("b")))
    )

    # Blocks: a large neighbourhood is dealt into parts, and each two parts meet once.
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    counts = near.groupBy("component").agg(
        F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("parts")
    )
    met = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != F.col("part"))
    )
    blocks = (
        shared.select("id", "size", "members")
        .join(near, "id")
        .join(counts, "component")
        .withColumn("part", part)
        .withColumn("other", F.explode(met))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
    )
    # Small neighbourhoods share a task's table; a part of a large one has its own.
    together = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(fragments * 8))).otherwise(
        F.xxhash64("component", "low", "high")
    )

    def link(block: pd.DataFrame) -> pd.DataFrame:
        a, b = [], []
        for _, rows in block.groupby(["component", "low", "high"], sort=False):
            found = [np.frombuffer(b"".join(m), dtype=np.int64) for m in rows["members"]]
            label = similar_links(rows["size"].to_numpy(), found, threshold)
            ids = rows["id"].to_numpy()
            moved = label != np.arange(len(label))
            a.append(ids[moved])
            b.append(ids[label[moved]])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    links = blocks.withColumn("block", together).groupBy("block").applyInPandas(link, "a long, b long")
    groups = components(links).withColumnRenamed("component", "found")

    named = classes.join(groups, "id", "left").select(
        "digest", F.coalesce("found", "id").alias("component")
    )
    return sets.join(named, "digest", "left").select(
        "id", "size", F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id")).alias("component")
    )


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each group; rows without an id stay."""
    groups = near_copy_groups(docs, id_col=id_col, text_col=text_col)
    dropped = groups.filter("id != component").select(F.col("id").alias(id_col)).distinct()
    dropped = kept_once(dropped)
    return docs.join(small_side(dropped, dropped.count(), BROADCAST_IDS), id_col, "left_anti")
