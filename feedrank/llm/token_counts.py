"""Count the tokens of texts under a unigram model of word pieces.

A word's tokens are its most probable split into pieces. The distinct words of a batch are
taken in sorted order, which walks the trie of their prefixes: the best score of each prefix
is computed once and shared by all words that begin with it, and the number of pieces is
stored at the word's end. Texts then add up the counts of their words.

The pieces come from a public vocabulary file that lists them by falling frequency; a piece
of rank r gets a probability in proportion to 1 / (r + 10). A character without a piece is
spelt in bytes, one token each.

Defined results for odd rows: a NULL or empty text has no tokens; repeated rows are counted
one by one. An input column that has the name of the added one is replaced.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Marks the beginning of a word in the vocabulary.
WORD_START = "▁"
# Words whose counts a task remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 400_000


def piece_scores(path: str) -> dict[str, float]:
    """Log-probabilities of the pieces of a vocabulary file, without its control pieces."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=path)
    pieces = [
        vocabulary.id_to_piece(i)
        for i in range(vocabulary.get_piece_size())
        if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))
    ]
    total = math.log(sum(1 / (r + 10) for r in range(len(pieces))))
    return {piece: -math.log(r + 10) - total for r, piece in enumerate(pieces)}


def count_pieces(words: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """The number of tokens of each word, for distinct words."""
    longest = max(map(len, scores), default=1)
    byte = min(scores.values(), default=0.0) - 10.0
    counts: dict[str, int] = {}
    before = ""
    # best[i]: score and number of tokens of the best split of the current word's first i
    # characters.
    best = [(0.0, 0)]
    for word in sorted(words):
        text = WORD_START + word
        shared = 0
        for a, b in zip(before, text):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :]
        for end in range(shared + 1, len(text) + 1):
            size = len(text[end - 1].encode("utf-8", "surrogatepass"))
            score, n = best[end - 1]
            found = (score + size * byte, n + size)
            for start in range(max(0, end - longest), end):
                own = scores.get(text[start:end])
                if own is not None:
                    score, n = best[start]
                    if score + own > found[0]:
                        found = (score + own, n + 1)
            best.append(found)
        counts[word] = best[-1][1]
        before = text
    return counts


def with_token_counts(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``. ``vocabulary`` is the path of a vocabulary file (default: the one in
    the folder named by TOKENIZER_DIR)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = docs.drop("n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, known = piece_scores(path), {}
        for batch in batches:
            words = [(text or "").split() for text in batch.column(text_col).to_pylist()]
            if len(known) > REMEMBERED_WORDS:
                known = {}
            known |= count_pieces({w for some in words for w in some if w not in known}, scores)
            totals = [sum(map(known.__getitem__, some)) for some in words]
            yield batch.append_column("n_tokens", pa.array(totals, pa.int64()))

    return docs.mapInArrow(count, T.StructType([*docs.schema, T.StructField("n_tokens", T.LongType())]))
