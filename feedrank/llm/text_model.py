"""Score texts with a context-tree weighting model of bytes learnt from the corpus.

A text is coded as its lower-cased words, each closed by a space, and one end. Each byte is
eight binary decisions; the context of a decision is the seven bytes before it, nearest
first, whether they are in its word or in the words before. Every node of the tree of
contexts keeps how often either bit followed, which gives a Krichevsky-Trofimov estimate,
and the estimates of all depths are mixed by how well each depth coded the learnt texts.

All counts come from all learnt texts and stay distributed: contexts with the same three
nearest bytes form a subtree that is weighted by itself, and the subtrees meet in a top of
bounded size. The scores of the most frequent contexts are looked up beside the texts; the
other contexts of a text travel in fragments to where their scores are, and so do words.

Defined results for odd rows: a NULL or empty text is just its end; rows that repeat an id
give one row, with the mean of their scores; a NULL id is an id of its own; without learnt
texts every decision has probability one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.llm.frames import kept_once
from feedrank.llm.words import Words, mixed, words_of

# A context and its byte fill a 64-bit key: the nearest byte highest, the coded one lowest.
DEPTH = 7
# The nearest bytes that the contexts of a subtree share.
SHARED = 3
# About how many bytes of text there are for each part of the counts.
PART_BYTES = 1 << 21
# Texts are turned into keys about so many bytes at a time, each of which takes some 100 bytes.
PIECE_BYTES = 1 << 18
# How many bytes of text a task counts before it sends the counts on.
COUNTED_BYTES = 1 << 22
# How many sorted keys it turns into counts at a time.
SORTED_KEYS = 1 << 18
# Up to this many contexts (12 bytes each) and words are looked up beside the texts.
SENT_CONTEXTS = 5_000_000
SENT_WORDS = 1 << 17
# About how many of the others a fragment holds.
FRAGMENT_KEYS = 2_000_000

# The end of a text is coded and counted like a word of its own.
_END = np.uint64(0x656E64)
_NONE = np.zeros(0, dtype=np.uint64)
_COUNTS = "part int, keys binary, n binary"
_SCORED = pa.schema({"part": pa.int32(), "keys": pa.binary(), "n": pa.binary(), "scores": pa.binary()})


def _packed(x: np.ndarray) -> bytes:
    """64-bit numbers by byte position, which compresses well when they are sorted."""
    return x.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(x: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(x, dtype=np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows one by one, as each may be large."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def byte_keys(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each coded byte of some texts its text and its key; a text follows on ends."""
    texts, sizes = len(w.bounds) - 1, w.ends - w.starts
    before = np.cumsum(sizes) - sizes
    words = np.diff(w.bounds)
    # Each text is led by as many ends as a context is long and closed by one.
    place = before + np.arange(len(sizes)) + np.repeat(np.arange(1, texts + 1) * DEPTH + np.arange(texts), words)
    coded = np.add.reduceat(np.append(sizes + 1, 0), w.bounds[:-1]) * (words > 0) + 1
    data = np.full(coded.sum() + texts * DEPTH, 32, dtype=np.uint8)
    at = np.arange(sizes.sum())
    lowered = np.frombuffer(w.lowered(), dtype=np.uint8)
    data[at + np.repeat(place - before, sizes)] = lowered[at + np.repeat(w.starts - before, sizes)]
    stop = np.cumsum(coded + DEPTH)
    data[stop - 1] = 10
    data[((stop - coded - DEPTH)[:, None] + np.arange(DEPTH)).ravel()] = 10
    owner = np.repeat(np.arange(texts), coded)
    first = np.arange(len(owner)) + owner * DEPTH
    window = np.ndarray(len(data) - DEPTH, dtype="<u8", buffer=data, strides=(1,))[first]
    return owner, window << np.uint64(8) | window >> np.uint64(56)


def word_keys(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word and end of some texts its text and its hash."""
    texts = np.arange(len(w.bounds) - 1)
    owner = np.concatenate((np.repeat(texts, np.diff(w.bounds)), texts))
    return owner, np.concatenate((w.hashes, np.full(len(texts), _END)))


def _part(keys: np.ndarray, parts: int, words: bool) -> np.ndarray:
    """Where keys are counted: whole subtrees from 0 up, words from -1 down.

    Sorted keys of a part are side by side, at most once for each subtree.
    """
    if words:
        return -1 - ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
    return (mixed(keys >> np.uint64(64 - 8 * SHARED)) % np.uint64(parts)).astype(np.int32)


def _runs(keys: np.ndarray, parts: int, words: bool, learnt: bool) -> pa.RecordBatch:
    """Sorted keys with their number, a row for each run of keys of one part."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    n = np.diff(np.append(first, len(keys))) * learnt
    keys = keys[first]
    part = _part(keys, parts, words)
    cut = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part))
    spans = list(zip(cut, cut[1:]))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(part[cut[:-1]]),
            pa.array([_packed(keys[a:b]) for a, b in spans], pa.binary()),
            pa.array([_packed(n[a:b]) for a, b in spans], pa.binary()),
        ],
        ["part", "keys", "n"],
    )


def _count(parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of all texts by part, with their number in learnt texts."""
    held: dict[tuple[bool, bool], list[np.ndarray]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        while held:
            (words, learnt), keys = held.popitem()
            keys = np.concatenate(keys)
            keys.sort()
            # A few at a time; a key that two of these share is added up later.
            for some in range(0, len(keys), SORTED_KEYS):
                yield _runs(keys[some : some + SORTED_KEYS], parts, words, learnt)

    size = 0
    for batch in batches:
        learnt = batch.column("learnt").to_numpy(zero_copy_only=False).astype(bool)
        for w in words_of(batch.column("text"), PIECE_BYTES):
            for words, keys_of in ((False, byte_keys), (True, word_keys)):
                owner, keys = keys_of(w)
                known = learnt[w.first + owner]
                held.setdefault((words, True), []).append(keys[known])
                held.setdefault((words, False), []).append(keys[~known])
            size += len(w.data)
            if size >= COUNTED_BYTES:
                yield from counted()
                size = 0
    yield from counted()


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    keys = np.concatenate([_unpacked(x) for x in rows["keys"]])
    n = np.concatenate([_unpacked(x, np.int64) for x in rows["n"]])
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    n = np.add.reduceat(n[order], first)
    return pd.DataFrame({"part": rows["part"].iloc[:1], "keys": [_packed(keys[first])], "n": [_packed(n)]})


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for x > 0, by Stirling's series after a shift."""
    shift = np.ones_like(x)
    for i in range(8):
        shift *= x + i
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - np.log(shift)


_SMALL = {more: _log_gamma(np.arange(4096) + more) for more in (0.5, 1.0)}


def _log_gamma_after(n: np.ndarray, more: float) -> np.ndarray:
    """The same for whole numbers and one half or one more; small ones are looked up."""
    found = _SMALL[more][np.minimum(n, 4095)]
    large = np.flatnonzero(n > 4095)
    found[large] = _log_gamma(n[large] + more)
    return found


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability the Krichevsky-Trofimov estimator gives such a series of bits."""
    halves = _log_gamma_after(zeros, 0.5) + _log_gamma_after(ones, 0.5)
    return halves - np.log(np.pi) - _log_gamma_after(zeros + ones, 1.0)


@dataclass
class Level:
    """The contexts of one depth. A row is a context with a byte; for each of the byte's
    decisions, ``nodes`` has the first row and the place by row of each node, its estimate
    for a one, its weight against deeper contexts and whether learnt texts had it."""

    nodes: list[tuple[np.ndarray, ...]]
    up: np.ndarray


def weigh(keys: np.ndarray, n: np.ndarray, apart: np.ndarray | None, deepest: int, top: int):
    """The levels from ``deepest`` up to ``top``, and the rows of the next one above: keys,
    numbers, and by decision what the deeper contexts make of them, as sums over rows."""
    levels = []
    for depth in range(deepest, top - 1, -1):
        nodes, whole_by_row = [], np.zeros((8, len(keys)))
        for at in range(8):
            name = keys >> np.uint64(8 - at)
            new = np.append(True, name[1:] != name[:-1])[: len(keys)]
            first = np.flatnonzero(new)
            total = np.add.reduceat(n, first) if len(n) else n
            bit = (keys >> np.uint64(7 - at) & np.uint64(1)).astype(np.int64)
            ones = np.add.reduceat(n * bit, first) if len(n) else n
            whole, weight = _log_estimate(total - ones, ones), np.ones(len(first))
            if apart is not None and len(n):
                own = whole - np.log(2)
                whole = np.logaddexp(own, np.add.reduceat(apart[at], first) - np.log(2))
                weight = np.exp(own - whole)
            whole_by_row[at, first] = whole
            nodes.append((first, np.cumsum(new) - 1, (ones + 0.5) / (total + 1), weight, total > 0))
        if depth == 0:
            levels.append(Level(nodes, np.zeros(len(keys), dtype=np.int64)))
            break
        # Without the farthest byte, rows of several contexts become one.
        shorter = keys & np.uint64(255 | ((1 << 64) - (1 << (64 - 8 * (depth - 1)))))
        order = np.argsort(shorter, kind="stable")
        keys = shorter[order]
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        first, up = np.flatnonzero(new), np.empty(len(keys), dtype=np.int64)
        up[order] = np.cumsum(new) - 1
        levels.append(Level(nodes, up))
        keys = keys[first]
        if len(n):
            n, apart = np.add.reduceat(n[order], first), np.add.reduceat(whole_by_row[:, order], first, axis=1)
    return levels, keys, n, apart


def mix(levels: list[Level], above: np.ndarray) -> np.ndarray:
    """By decision and row of the deepest level: the part of a one's probability that is
    settled, the weight left to deeper contexts, and the probability if none is known.

    A context that no learnt text had says nothing: the next shorter one stands.
    """
    for level in reversed(levels):
        rows = np.empty((3, 8, len(level.up)))
        for at, (first, place, one, weight, seen) in enumerate(level.nodes):
            settled, left, alone = above[:, at, level.up[first]]
            alone = np.where(seen, settled + left * one, alone)
            rows[:, at] = np.stack((settled + left * weight * one, left * (1 - weight), alone))[:, place]
        above = rows
    return above


def context_scores(contexts: DataFrame) -> DataFrame:
    """Add to counted subtrees ``scores``: the log10 probability of each context's byte."""

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in _rows(batches):
            counts = _unpacked(r["keys"]), _unpacked(r["n"], np.int64)
            _, keys, n, apart = weigh(*counts, None, DEPTH, SHARED)
            columns = [keys.view(np.int64), n, *apart]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "n", *decisions])

    # At most 256 rows for each context that is one byte shorter than the shared ones.
    decisions = [f"apart{at}" for at in range(8)]
    found = (
        contexts.mapInArrow(tops, f"key long, n long, {', '.join(f'{c} double' for c in decisions)}")
        .groupBy("key")
        .agg(*[F.sum(c).alias(c) for c in ("n", *decisions)])
        .toPandas()
    )
    names = found["key"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(names)
    names, found = names[order], found.iloc[order]
    apart = np.ascontiguousarray(found[decisions].to_numpy(dtype=float).T)
    levels = weigh(names, found["n"].to_numpy(dtype=np.int64), apart, SHARED - 1, 0)[0]
    root = np.repeat([0.0, 1.0, 0.5], 8).reshape(3, 8, 1)
    top = mix(levels, root)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in _rows(batches):
            keys = _unpacked(r["keys"])
            levels, above, _, _ = weigh(keys, _unpacked(r["n"], np.int64), None, DEPTH, SHARED)
            one = mix(levels, top[:, :, np.searchsorted(names, above)])[2]
            bits = keys >> np.arange(7, -1, -1, dtype=np.uint64)[:, None] & np.uint64(1)
            scores = np.log10(np.where(bits, one, 1 - one)).sum(axis=0)
            # Single precision, as it is sent to the texts: half of the bytes are zero.
            r["scores"] = _packed(scores.astype(np.float32).astype(float))
            yield pa.RecordBatch.from_pylist([r], _SCORED)

    return contexts.mapInArrow(score, f"{_COUNTS}, scores binary")


def _often(n: np.ndarray) -> np.ndarray:
    """A coarse scale of how often keys are there; 0 is never."""
    return (8 * np.log2(n + 1.0)).astype(np.int64)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for r in _rows(batches):
        n = _unpacked(r["n"], np.int64)
        size, total = np.bincount(_often(n)), np.bincount(_often(n), n)
        often = np.flatnonzero(size)
        yield pa.RecordBatch.from_pydict(
            {
                "words": np.full(len(often), r["part"] < 0),
                "often": often,
                "size": size[often],
                "total": total[often].astype(np.int64),
            }
        )


def _least_sent(found: pd.DataFrame, most: int) -> int:
    """From how often on keys are sent, so that they are at most ``most``."""
    found = found.sort_values("often", ascending=False)
    sent = found["often"][found["size"].cumsum() <= most]
    return int(sent.min()) if len(sent) else 512


def _chosen(least: dict[bool, int], sent: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each part the keys that are sent to the texts, or the others."""
    for r in _rows(batches):
        some = (_often(_unpacked(r["n"], np.int64)) >= least[r["part"] < 0]) == sent
        for column in ("keys", "n", "scores"):
            r[column] = _packed(_unpacked(r[column])[some])
        yield pa.RecordBatch.from_pylist([r], _SCORED)


def _table(part: np.ndarray, keys: list[bytes], scores: list[bytes], words: bool) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of the parts of one kind and what they add to a text's sum."""
    those = np.flatnonzero((part < 0) == words)
    names = np.concatenate([_NONE, *(_unpacked(keys[i]) for i in those)])
    if words:
        values = np.concatenate([_NONE, *(_unpacked(scores[i], np.int64) for i in those)]).astype(float)
    else:
        values = np.concatenate(
            [_NONE.astype(np.float32), *(_unpacked(scores[i], float).astype(np.float32) for i in those)]
        )
    order = np.argsort(names)
    return names[order], values[order]


def _sums(
    table: tuple[np.ndarray, np.ndarray], words: bool, owner: np.ndarray, keys: np.ndarray, texts: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Which sorted keys are in the table, and what these add to each text's sums."""
    names, values = table
    there, value = np.zeros(len(keys), dtype=bool), np.zeros(len(keys))
    if len(names):
        at = np.minimum(np.searchsorted(names, keys), len(names) - 1)
        there = names[at] == keys
        value = values[at] * there
    if words:
        base = np.bincount(owner, np.log10(value + 1), texts)
        return there, {"known": np.bincount(owner, value > 0, texts), "base": base}
    return there, {"score": np.bincount(owner, value, texts)}


def score_texts(docs: DataFrame, sent_contexts: int = SENT_CONTEXTS) -> DataFrame:
    """Score ``docs`` (``id, text, learnt``), learning from the rows whose ``learnt`` is true.

    Returns ``id``; ``tokens``, the text's words and its end; ``known``, how many of them the
    learnt texts have; ``learnt_tokens``; ``base``, the log10 probability under word
    frequencies with one added to each; and ``score``, that of this model.
    """
    docs = docs.select("id", "text", F.coalesce("learnt", F.lit(False)).alias("learnt"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(8, size // PART_BYTES)
    counts = kept_once(
        docs.select("text", "learnt")
        .mapInArrow(partial(_count, parts), _COUNTS)
        .groupBy("part")
        .applyInPandas(_add_up, _COUNTS)
    )
    found = (
        counts.mapInArrow(_frequencies, "words boolean, often long, size long, total long")
        .groupBy("words", "often")
        .agg(F.sum("size").alias("size"), F.sum("total").alias("total"))
        .toPandas()
    )
    of_words = found["words"].astype(bool)
    learnt_tokens = int(found["total"][of_words].sum())
    rest = float(np.log10(learnt_tokens + found["size"][of_words & (found["often"] > 0)].sum() + 1))
    least = {False: _least_sent(found[~of_words], sent_contexts), True: _least_sent(found[of_words], SENT_WORDS)}
    others = found["size"][found["often"] < of_words.map(least)].sum()
    fragments = max(8, int(others) // FRAGMENT_KEYS)

    # What a word adds follows from its number.
    words = counts.filter("part < 0").withColumn("scores", F.col("n"))
    scores = kept_once(context_scores(counts.filter("part >= 0")).unionByName(words))
    scored = f"{_COUNTS}, scores binary"
    frequent = scores.mapInArrow(partial(_chosen, least, True), scored).select("part", "keys", "scores").toArrow()
    frequent = frequent["part"].to_numpy(), frequent["keys"].to_pylist(), frequent["scores"].to_pylist()
    sent = docs.sparkSession.sparkContext.broadcast({kind: _table(*frequent, kind) for kind in (False, True)})
    del frequent
    sums = ["rows", "tokens", "known", "base", "score"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            for w in words_of(batch.column("text"), PIECE_BYTES):
                texts = len(w.bounds) - 1
                whole = {"rows": np.ones(texts), "tokens": np.diff(w.bounds) + 1.0}
                # Other keys go, text by text, to the fragments that have their scores.
                places = [np.arange(texts) * fragments + np.arange(texts) % fragments]
                blobs, kinds = [b""] * texts, [False] * texts
                for kind, keys_of in ((False, byte_keys), (True, word_keys)):
                    owner, keys = keys_of(w)
                    order = np.argsort(keys)
                    owner, keys = owner[order], keys[order]
                    there, added = _sums(sent.value[kind], kind, owner, keys, texts)
                    whole |= added
                    owner, keys = owner[~there], keys[~there]
                    place = owner * fragments + _part(keys, parts, kind) % fragments
                    order = np.argsort(place, kind="stable")
                    place, keys = place[order], keys[order]
                    cut = np.flatnonzero(np.diff(place, prepend=-1, append=-1))
                    places.append(place[cut[:-1]])
                    blobs += [keys[a:b].tobytes() for a, b in zip(cut, cut[1:])]
                    kinds += [kind] * (len(cut) - 1)
                place = np.concatenate(places)
                none = np.zeros(len(place) - texts)
                yield pa.RecordBatch.from_pydict(
                    {
                        "fragment": place % fragments,
                        "id": ids.take(pa.array(place // fragments + w.first)),
                        **{name: np.concatenate((whole[name], none)) for name in sums},
                        "words": kinds,
                        "keys": pa.array(blobs, pa.binary()),
                    }
                )

    def finish(table: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        for kind in (False, True):
            names = _table(table["part"].to_numpy(), list(table["keys"]), list(table["scores"]), kind)
            blobs = rows["keys"].where(rows["words"] == kind, b"")
            keys = np.frombuffer(b"".join(blobs), dtype=np.uint64)
            owner = np.repeat(np.arange(len(rows)), blobs.map(len).to_numpy(dtype=np.int64) // 8)
            order = np.argsort(keys)
            for column, values in _sums(names, kind, owner[order], keys[order], len(rows))[1].items():
                rows[column] += values
        return rows[["id", *sums]]

    kind = docs.schema["id"].dataType.simpleString()
    doubles = ", ".join(f"{c} double" for c in sums)
    texts = docs.select("id", "text").mapInArrow(
        split, f"fragment long, id {kind}, {doubles}, words boolean, keys binary"
    )
    dealt = scores.mapInArrow(partial(_chosen, least, False), scored).select(
        "part", "keys", "scores", F.pmod("part", F.lit(fragments)).cast("long").alias("fragment")
    )
    return (
        dealt.groupBy("fragment")
        .cogroup(texts.groupBy("fragment"))
        .applyInPandas(finish, f"id {kind}, {doubles}")
        .groupBy("id")
        .agg(*[F.sum(c).alias(c) for c in sums])
        .select(
            "id",
            F.round(F.col("tokens") / F.col("rows")).cast("long").alias("tokens"),
            F.round(F.col("known") / F.col("rows")).cast("long").alias("known"),
            F.lit(learnt_tokens).cast("long").alias("learnt_tokens"),
            ((F.col("base") - F.col("tokens") * rest) / F.col("rows")).alias("base"),
            (F.col("score") / F.col("rows")).alias("score"),
        )
    )
