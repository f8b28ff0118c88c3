"""Format conversations for chat training, with a mask of the tokens to learn.

A conversation is rendered whole, encoded once with character offsets, and the spans of
the assistant's turns are laid over the sorted token spans by binary search. The
template's markers are control tokens of the tokenizer, so a token never reaches over
the edge of a turn, and a long conversation can be encoded a few turns at a time:

    <|turn|>ROLE<|text|>TEXT<|end|>

Inside roles and texts ``<|`` is written ``<\\|`` (and ``<\\|`` as ``<\\\\|``, and so on), which
:func:`unescape` reverses, so no text can imitate a marker.

Defined results for odd rows: a NULL role or text is empty; turns are ordered by number,
those without one first, and turns with equal numbers by role and text; repeated rows are
turns of their own; rows without a conversation id form one conversation.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# About how many characters are encoded, and sent on, at a time; their tokens take some
# 100 bytes each while they are encoded.
PIECE_CHARS = 1 << 20


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the span of each text in it."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END]
        at = spans[-1][1] + len(END)
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns = []
    for part in formatted.split(TURN)[1:]:
        role, _, text = part.partition(TEXT)
        turns.append((unescape(role), unescape(text.removesuffix(END))))
    return turns


def masked_texts(formatted: str, starts, ends, loss) -> list[str]:
    """The text under each run of tokens to learn."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], np.asarray(loss, dtype=np.int8), [0]))))
    return [unescape(formatted[starts[a] : ends[b - 1]]) for a, b in edges.reshape(-1, 2)]


def encode_pieces(encoder, formatted: str, spans: list[tuple[int, int]]) -> tuple[np.ndarray, ...]:
    """The token ids of a formatted conversation and where each token starts and ends."""
    ids, places, start = [], [], 0
    for _, text_end in spans:
        end = text_end + len(END)
        if end - start >= PIECE_CHARS or end == len(formatted):
            piece = encoder.encode(formatted[start:end], add_special_tokens=False)
            ids.append(np.array(piece.ids, dtype=np.int32))
            places.append(np.array(piece.offsets, dtype=np.int32).reshape(-1, 2) + np.int32(start))
            start = end
    return np.concatenate(ids), *np.concatenate(places).T


def format_conversations(
    turns: DataFrame, tokenizer: str | None = None, learn_role: str = "assistant"
) -> DataFrame:
    """One row per ``conv_id`` of turns (``conv_id, turn, role, text``).

    Returns ``formatted``, its token ``ids``, the tokens' ``starts`` and ``ends`` in
    characters, and ``loss``, 1 for the tokens of texts that ``learn_role`` said. The three
    markers get the ids after the tokenizer's own. ``tokenizer`` is the path of a byte-level
    tokenizer file (default: the one in the folder named by TOKENIZER_DIR).
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    numbers = pa.list_(pa.int32())
    kinds = [pa.string(), numbers, numbers, numbers, pa.list_(pa.int8())]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import AddedToken, Tokenizer

        encoder = Tokenizer.from_file(path)
        encoder.add_special_tokens([AddedToken(x, normalized=False) for x in (TURN, TEXT, END)])

        def piece(keys: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
            return pa.RecordBatch.from_arrays([keys, *columns], schema.names)

        for batch in batches:
            keys, rows, first, chars = batch.column("conv_id"), [], 0, 0
            for turns in batch.column("turns"):
                turns = turns.as_py()
                formatted, spans = render([(t["role"], t["text"]) for t in turns])
                ids, starts, ends = encode_pieces(encoder, formatted, spans)
                loss = np.zeros(len(starts), dtype=np.int8)
                for turn, (start, end) in zip(turns, spans, strict=True):
                    if turn["role"] == learn_role and end > start:
                        at = np.searchsorted(ends, start, side="right")
                        loss[at : np.searchsorted(starts, end, side="left")] = 1
                rows.append((formatted, ids, starts, ends, loss))
                chars += len(formatted)
                if chars >= PIECE_CHARS:
                    yield piece(keys.slice(first, len(rows)), rows)
                    first, rows, chars = first + len(rows), [], 0
            if rows:
                yield piece(keys.slice(first), rows)

    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    schema = T.StructType(
        [
            T.StructField("conv_id", turns.schema["conv_id"].dataType),
            T.StructField("formatted", T.StringType()),
            *[T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("ids", "starts", "ends")],
            T.StructField("loss", T.ArrayType(T.ByteType())),
        ]
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(encode, schema)
