"""Score text quality with a factorisation machine.

A document is described by its hashed words, by binned statistics of its structure
(capitals, symbols, digits, repetition, word and line lengths) and by its length. Besides
a weight each feature has a short vector, and every pair of features adds the product of
their vectors; the sum over all pairs takes linear time because it equals half the
difference between the square of the summed vectors and the sum of their squares.

Defined results for odd rows: a NULL text is an empty text and is scored like any other;
rows with a NULL label or an unknown id are not learnt from; repeated rows get equal
scores; without labelled rows every score is 0.5. An input column that has the name of the
added one is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.llm.frames import spare
from feedrank.llm.words import Words, words_of

WORD_FEATURES = 1 << 16
BINS = 24
STATISTICS = 9
FACTORS = 6
# Labelled documents learnt from, chosen by a hash of their ids.
MOST_LEARNT = 4_000

_byte = np.arange(256)
_CLASSES = [
    (_byte >= 65) & (_byte <= 90),  # capitals
    (_byte >= 97) & (_byte <= 122),  # small letters
    (_byte >= 48) & (_byte <= 57),  # digits
    (_byte > 32) & (_byte < 127) & ~np.isin(_byte, [*range(48, 58), *range(65, 91), *range(97, 123), 44, 46]),
    _byte == 10,  # lines
]


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word features of all words, and the statistic features of each text (one row each)."""
    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[words.texts])

    size = np.diff(words.texts)
    n = np.diff(words.bounds)
    upper, lower, digits, symbols, lines = (per_text(c[words.data]) for c in _CLASSES)
    again = np.zeros(len(words.hashes), dtype=np.int64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    # A text's first word repeats nothing, whatever text came before.
    again[words.bounds[:-1][n > 0]] = 0
    again = np.diff(np.concatenate(([0], np.cumsum(again)))[words.bounds])
    some, letters = np.maximum(size, 1), np.maximum(upper + lower, 1)
    parts = [
        upper / letters,
        np.sqrt(symbols / some),
        np.sqrt(digits / some),
        again / np.maximum(n, 1),
        (size / np.maximum(n, 1)) / 16,
        np.sqrt(lines / some) * 2,
        np.log1p(n) / 12,
        np.log1p(size) / 16,
        (size - upper - lower - digits - symbols) / some,
    ]
    bins = np.stack([np.clip(p * BINS, 0, BINS - 1).astype(np.int32) for p in parts], axis=1)
    bins += WORD_FEATURES + BINS * np.arange(STATISTICS, dtype=np.int32)
    return (words.hashes % np.uint64(WORD_FEATURES)).astype(np.int32), bins


@dataclass
class Model:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, words: np.ndarray, bounds: np.ndarray, bins: np.ndarray) -> tuple[np.ndarray, ...]:
        """Log-odds of texts, with the summed vectors and the words' strengths."""
        n = np.diff(bounds)
        strength = 1 / np.maximum(n, 1)

        def total(x: np.ndarray) -> np.ndarray:
            sums = np.zeros((len(n), *x.shape[1:]))
            some = n > 0
            if some.any():
                sums[some] = np.add.reduceat(x, bounds[:-1][some], axis=0)
            return sums

        v, b = self.vectors[words], self.vectors[bins]
        sums = total(v) * strength[:, None] + b.sum(axis=1)
        squares = total(v * v) * strength[:, None] ** 2 + (b * b).sum(axis=1)
        linear = total(self.weights[words]) * strength + self.weights[bins].sum(axis=1)
        return self.bias + linear + 0.5 * (sums * sums - squares).sum(axis=1), sums, strength


def learn(
    words: np.ndarray, bounds: np.ndarray, bins: np.ndarray, labels: np.ndarray, passes: int = 40
) -> Model:
    """Fit a model to labelled texts by gradient descent with per-feature step sizes."""
    size = WORD_FEATURES + BINS * STATISTICS
    start = np.random.default_rng(3).normal(0, 0.05, (size, FACTORS))
    model = Model(0.0, np.zeros(size), start)
    if not len(labels):
        return Model(0.0, np.zeros(size), np.zeros((size, FACTORS)))
    doc = np.repeat(np.arange(len(labels)), np.diff(bounds))
    everything = np.concatenate((words, bins.ravel()))
    owner = np.concatenate((doc, np.repeat(np.arange(len(labels)), STATISTICS)))
    params = np.concatenate((model.weights[:, None], model.vectors), axis=1)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, passes + 1):
        raw, sums, strength = model.raw(words, bounds, bins)
        error = (1 / (1 + np.exp(-raw)) - labels) / len(labels)
        x = np.concatenate((strength[doc], np.ones(bins.size)))
        pull = error[owner] * x
        slope = np.empty_like(params)
        slope[:, 0] = np.bincount(everything, pull, size)
        own = np.bincount(everything, pull * x, size)
        for f in range(FACTORS):
            both = np.bincount(everything, pull * sums[owner, f], size)
            slope[:, f + 1] = both - own * model.vectors[:, f]
        slope += 1e-6 * params
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope * slope
        rate = 0.05 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        params -= rate * mean / (np.sqrt(square) + 1e-8)
        model = Model(model.bias - 0.5 * error.sum(), params[:, 0], params[:, 1:])
    return Model(model.bias, model.weights.astype(np.float32), model.vectors.astype(np.float32))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    most: int = MOST_LEARNT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Model:
    """Learn from up to ``most`` rows of ``labels`` (the id column and ``label``, 0 or 1)."""
    key = spare(docs, "_id")
    chosen = (
        labels.filter("label is not null")
        .select(F.col(id_col).alias(key), F.col("label").cast("double").alias("label"))
        .orderBy(F.xxhash64(key), key)
        .limit(most)
    )
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), F.col(id_col) == F.col(key)
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("label").to_numpy()
            for w in words_of(batch.column("text")):
                hashed, bins = features(w)
                yield pa.RecordBatch.from_pydict(
                    {
                        "label": label[w.first : w.first + len(bins)],
                        "words": [hashed[a:b].tobytes() for a, b in zip(w.bounds, w.bounds[1:])],
                        "bins": [x.tobytes() for x in bins],
                    }
                )

    # At most ``most`` rows of word numbers come to the driver.
    found = (
        rows.select("label", "text")
        .mapInArrow(describe, "label double, words binary, bins binary")
        .toPandas()
        .sort_values(["words", "bins", "label"])
    )
    bounds = np.concatenate(([0], np.cumsum(found["words"].map(len).to_numpy(dtype=np.int64) // 4)))
    return learn(
        np.frombuffer(b"".join(found["words"]), dtype=np.int32),
        bounds,
        np.frombuffer(b"".join(found["bins"]), dtype=np.int32).reshape(-1, STATISTICS),
        found["label"].to_numpy(),
    )


def with_scores(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is good."""

    # Only the text goes to Python, and only the score comes back.
    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            scores = [np.zeros(0)]
            for w in words_of(column):
                hashed, bins = features(w)
                raw = model.raw(hashed, w.bounds, bins)[0]
                scores.append(1 / (1 + np.exp(-np.clip(raw, -500, 500))))
            yield pa.array(np.concatenate(scores))

    return docs.withColumn("score", score(text_col))
