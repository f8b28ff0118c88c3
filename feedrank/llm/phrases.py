"""Phrases whose words occur together more often than apart, by prefix-free parsing.

Texts are split at punctuation and line breaks into pieces. Each piece is parsed into chunks
that begin and end at trigger windows: windows of words that a hash of their content picks.
Equal passages are therefore cut into equal chunks wherever they stand, and each distinct
chunk is kept once, with its frequency. Phrases are then counted in the distinct chunks only,
weighted. Neighbouring chunks share one trigger window, which is one word shorter than the
longest phrase: every longest phrase lies in exactly one chunk, and shorter phrases that start
in a shared window are counted in the later chunk alone.

Most phrases of a corpus are rare. A first pass over the chunks adds up hashes of phrases,
which never gives less than a phrase's count, and marks the frequent ones in a bitmap. The
second pass counts only phrases marked there, exactly. The bitmap has a fixed largest size;
beyond it, more rare phrases are counted in vain, and the results stay the same.

Defined results for odd rows: a NULL text is empty and adds nothing; a NULL language is
``und``; repeated rows count each; one word repeated throughout a very long text gives one
long chunk, no longer than the text; an empty table has no phrases. Only A-Z are lower-cased.
Other columns are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.llm.frames import kept_once
from feedrank.llm.words import power_tables
from feedrank.operators.ranking import global_rank

# Texts are parsed in blocks of about this size. A task sums up this many bytes of chunks or
# phrases, and this many hashes, before Spark sees them.
BLOCK_BYTES = 1 << 20
SUMMED_BYTES = 16 << 20
SUMMED_HASHES = 4_000_000

# Work is dealt over shares of about this many bytes of text.
SHARE_BYTES = 24 << 20

# Bits kept of a phrase's hash, and the most bits that index the bitmap of frequent phrases.
HASH_BITS = 36
MOST_BITMAP_BITS = 28

# One window in so many starts a new chunk.
TRIGGER = 8

_SPACE, _BREAK = 1, 2
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[[0x20, 0x09]] = _SPACE
_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Pieces:
    """The words of some texts: ``data`` holds them lower-cased, one space after each;
    word i is ``data[starts[i]:ends[i]]``, and ``firsts`` marks those that begin a piece."""

    def __init__(self, raw: np.ndarray, texts: np.ndarray):
        kinds = _KINDS[raw]
        inside = np.concatenate(([False], kinds == 0, [False]))
        edge = np.zeros(len(raw) + 1, dtype=bool)
        edge[texts] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        stops = np.cumsum(np.concatenate(([0], kinds == _BREAK)), dtype=np.int32)[: len(raw) + 1]
        bounds = np.append(np.searchsorted(starts, texts), len(starts))
        counts = np.diff(bounds)
        # The text of each word, and the first word after that text.
        self.text = text = np.repeat(np.arange(len(texts)), counts)
        self.after = np.repeat(bounds[1:], counts)
        self.firsts = np.ones(len(starts), dtype=bool)
        self.firsts[1:] = (stops[starts[1:]] != stops[starts[:-1]]) | (text[1:] != text[:-1])
        lengths = ends - starts
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        self.ends = self.starts + lengths
        self.data = np.full(int(lengths.sum()) + len(lengths), 0x20, dtype=np.uint8)
        taken = np.ones(len(self.data), dtype=bool)
        taken[self.ends] = False
        # Texts that touch without a space between them are still two words here.
        self.data[taken] = _LOWER[raw[inside[1:-1]]]

    @cached_property
    def _sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Running sums of the bytes, weighted with powers of an odd number, and the inverse powers."""
        powers, inverse = power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[: len(self.data)], out=sums[1:])
        return sums, inverse

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the texts that ``slices`` gives; they depend on these texts alone."""
        sums, inverse = self._sums
        begin = self.starts[first]
        h = (sums[self.ends[last]] - sums[begin]) * inverse[begin]
        h = (h ^ (h >> np.uint64(29))) * _MIX
        return h ^ (h >> np.uint64(32))

    def same(self, one: np.ndarray, other: np.ndarray, words: int) -> np.ndarray:
        """Whether the ``words`` words from ``one[i]`` on are those from ``other[i]`` on."""
        a, b = self.starts[one], self.starts[other]
        left = self.ends[one + words - 1] - a
        same = left == self.ends[other + words - 1] - b
        # Eight bytes at a time, the last ones shifted clear of what follows.
        eights = np.ndarray(len(self.data), dtype="<u8", buffer=np.append(self.data, np.zeros(8, np.uint8)), strides=(1,))
        at = np.flatnonzero(same)
        while len(at):
            spare = (8 * np.maximum(8 - left[at], 0)).astype(np.uint64)
            same[at] = (eights[a[at]] ^ eights[b[at]]) << spare == 0
            at = at[same[at] & (left[at] > 8)]
            a[at], b[at], left[at] = a[at] + 8, b[at] + 8, left[at] - 8
        return same

    def slices(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The texts of the words ``first[i]`` to ``last[i]``, joined by spaces."""
        begin = self.starts[first]
        lengths = self.ends[last] - begin
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        at = np.repeat(begin - offsets[:-1], lengths) + np.arange(offsets[-1])
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.data[at])]
        return pa.Array.from_buffers(pa.large_string(), len(first), buffers)


def _blocks(column: pa.Array) -> Iterator[tuple[int, _Pieces]]:
    """The words of a column of texts, block by block, with each block's first row."""
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null("")
    _, at, raw = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(at, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(raw, dtype=np.uint8) if raw else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, _Pieces(data[offsets[row] : offsets[stop]], offsets[row:stop] - offsets[row])
        row = stop


def _chunks(pieces: _Pieces, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word of each chunk, and whether it ends its piece."""
    n = len(pieces.starts)
    # The first word after each word's piece.
    begins = np.flatnonzero(pieces.firsts)
    piece_end = np.repeat(np.append(begins[1:], n), np.diff(np.append(begins, n)))
    whole = np.flatnonzero(np.arange(n) + window <= piece_end)
    picked = pieces.firsts.copy()
    picked[whole] |= pieces.hashes(whole, whole + window - 1) % np.uint64(TRIGGER) == 0
    starts = np.flatnonzero(picked)
    ends = piece_end[starts]
    last_of_piece = np.append(pieces.firsts[starts[1:]], True)
    ends[:-1] = np.where(last_of_piece[:-1], ends[:-1], starts[1:] + window)
    return starts, ends - 1, last_of_piece


def _languages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A small number for each row's language, and one that is mixed into hashes."""
    codes = column.dictionary_encode(null_encoding="encode")
    salts = np.array([zlib.crc32((x or "").encode()) for x in codes.dictionary.to_pylist()], dtype=np.uint64) * _MIX
    codes = np.asarray(codes.indices)
    return codes, salts[codes]


def _added_up(rows: pa.Table, keys: list[str]) -> pa.Table:
    """Rows in the order of their ``hash``; those with equal ``keys`` become one with the sum of their ``n``.

    Equal rows have equal hashes, so only neighbours with the same hash are compared.
    """
    rows = rows.combine_chunks()
    hashes, n = np.asarray(rows.column("hash")), np.asarray(rows.column("n"))
    order = np.argsort(hashes)
    hashes = hashes[order]
    repeated = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    same = np.ones(len(repeated), dtype=bool)
    for key in keys:
        before, after = (rows.column(key).take(pa.array(order[at])) for at in (repeated - 1, repeated))
        same &= np.asarray(pc.equal(before, after).fill_null(False))
    new = np.ones(len(rows), dtype=bool)
    new[repeated[same]] = False
    first = np.flatnonzero(new)
    sums = rows.select(keys).take(pa.array(order[first]))
    sums = sums.append_column("hash", pa.array(hashes[first]))
    sums = sums.append_column("n", pa.array(np.add.reduceat(n[order], first) if len(first) else n))
    if same.all():
        return sums
    # Different rows share a hash and may lie between equal ones.
    sums = sums.group_by([*keys, "hash"], use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "hash", "n"])
    return sums.sort_by("hash")


def _emptied(tables: list[pa.Table], keys: list[str]) -> pa.Table:
    """The rows of all tables added up; the list is emptied, so that their memory is free early."""
    rows = [pa.concat_tables(tables)]
    tables.clear()
    return _added_up(rows.pop(), keys)


def _summed(tables: Iterator[pa.Table], keys: list[str]) -> Iterator[pa.Table]:
    """Add up equal rows among up to SUMMED_BYTES at a time."""
    held, size = [], 0
    for table in tables:
        held.append(table)
        size += table.nbytes
        if size >= SUMMED_BYTES:
            yield _emptied(held, keys)
            size = 0
            pa.default_memory_pool().release_unused()
    if held:
        yield _emptied(held, keys)


def _deal(sums: pa.Table, shares: int) -> pa.RecordBatch:
    """Rows in the order of their ``hash`` as one compressed block for each share of the hashes."""
    share = ((np.asarray(sums.column("hash")) >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)).astype(np.int32)
    share, first = np.unique(share, return_index=True)
    rows, blocks = sums.combine_chunks(), []
    for start, end in zip(first, np.append(first[1:], len(sums)), strict=True):
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(rows.slice(start, end - start))
        blocks.append(out.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array(share, pa.int32()), pa.array(blocks, pa.binary())], ["share", "block"])


def _total(share: pa.Table, keys: list[str]) -> pa.Table:
    """The rows in all blocks of one share, equal ones added up."""
    held, size = [], 0
    for i, block in enumerate(share.column("block"), 1):
        held.append(pa.ipc.open_stream(block.as_buffer()).read_all())
        size += held[-1].nbytes
        if i == len(share) or size >= SHARE_BYTES:
            held, size = [_emptied(held, keys)], 0
    return held[0].drop_columns("hash")


_CHUNKS = pa.schema([("lang", pa.string()), ("chunk", pa.string()), ("final", pa.bool_()), ("n", pa.int64())])
_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64()), ("words", pa.int32())])


def _parse(batches: Iterator[pa.RecordBatch], window: int, shares: int) -> Iterator[pa.RecordBatch]:
    """From ``lang, text`` to blocks of distinct chunks with their frequency ``n``."""

    def chunks() -> Iterator[pa.Table]:
        for batch in batches:
            _, salts = _languages(batch.column("lang"))
            for row, pieces in _blocks(batch.column("text")):
                if not len(pieces.starts):
                    continue
                first, last, final = _chunks(pieces, window)
                text = pieces.text[first] + row
                yield pa.table(
                    {
                        "hash": pieces.hashes(first, last) ^ salts[text] ^ final,
                        "lang": batch.column("lang").take(pa.array(text)),
                        "chunk": pieces.slices(first, last),
                        "final": pa.array(final),
                        "n": pa.array(np.ones(len(first), dtype=np.int64)),
                    }
                )

    return map(partial(_deal, shares=shares), _summed(chunks(), ["lang", "chunk", "final"]))


def _phrases(batch: pa.RecordBatch, longest: int) -> Iterator[tuple]:
    """The phrases of distinct chunks, each occurrence once: for each block and length, the
    block, the length, the first words, and the rows of ``batch`` they come from."""
    final = np.asarray(batch.column("final"))
    for row, pieces in _blocks(batch.column("chunk")):
        chunk, word = pieces.text, np.arange(len(pieces.text))
        after = pieces.after
        # The window shared with the next chunk is left to that chunk.
        own = word < after - np.where(final[chunk + row], 0, longest - 1)
        for words in range(1, longest + 1):
            first = np.flatnonzero(own & (word + words <= after))
            yield pieces, words, first, chunk[first] + row


def _add_up(marks: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order and their counts, up to ``most``, from hashes with a count in
    the last byte."""
    marks = np.sort(marks)
    hashes = marks >> np.uint64(8)
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(marks) else np.zeros(0, dtype=np.int64)
    counts = np.add.reduceat(marks & np.uint64(255), first) if len(marks) else marks
    return hashes[first], np.minimum(counts, np.uint64(most))


def _hash(batches: Iterator[pa.RecordBatch], longest: int, most: int, share_bits: int) -> Iterator[pa.RecordBatch]:
    """From distinct chunks to the hashes of their phrases with counts, by ``share`` of the hashes."""
    held = []

    def dealt() -> pa.RecordBatch:
        hashes, counts = _add_up(np.concatenate(held), most)
        share, first = np.unique(hashes >> np.uint64(HASH_BITS - share_bits), return_index=True)
        blocks = []
        for part, count in zip(np.split(hashes, first[1:]), np.split(counts, first[1:]), strict=True):
            # Steps between sorted hashes are small numbers.
            steps = np.diff(part, prepend=part[0] >> np.uint64(HASH_BITS - share_bits) << np.uint64(HASH_BITS - share_bits))
            raw = steps.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :5].T.tobytes() + count.astype(np.uint8).tobytes()
            blocks.append(pa.compress(raw, codec="zstd", asbytes=True))
        sizes = np.diff(np.append(first, len(hashes)))
        return pa.RecordBatch.from_pydict(
            {"share": pa.array(share.astype(np.int32)), "hashes": pa.array(sizes, pa.int64()), "block": blocks}
        )

    for batch in batches:
        weight = np.minimum(np.asarray(batch.column("n")), most).astype(np.uint64)
        for pieces, words, first, row in _phrases(batch, longest):
            if words > 1:
                hashes = pieces.hashes(first, first + words - 1) >> np.uint64(64 - HASH_BITS)
                held.append((hashes << np.uint64(8)) | weight[row])
        if sum(map(len, held)) >= SUMMED_HASHES:
            yield dealt()
            held.clear()
    if held:
        yield dealt()


def _mark(blocks: pa.Table, most: int, share_bits: int, bits: int) -> bytes:
    """One share's part of the bitmap of hashes counted ``most`` times or more."""
    marks = []
    for n, block in zip(blocks.column("hashes").to_pylist(), blocks.column("block"), strict=True):
        raw = np.frombuffer(pa.decompress(block.as_buffer(), n * 6, codec="zstd"), dtype=np.uint8)
        steps = np.zeros((n, 8), dtype=np.uint8)
        steps[:, :5] = raw[: n * 5].reshape(5, n).T
        marks.append((np.cumsum(steps.view(np.uint64)[:, 0]) << np.uint64(8)) | raw[n * 5 :])
        if sum(map(len, marks)) >= SUMMED_HASHES:
            hashes, counts = _add_up(np.concatenate(marks), most)
            marks = [(hashes << np.uint64(8)) | counts]
    hashes, counts = _add_up(np.concatenate(marks), most)
    bitmap = np.zeros(1 << (bits - share_bits), dtype=bool)
    within = hashes[counts == most] & np.uint64((1 << (HASH_BITS - share_bits)) - 1)
    bitmap[(within >> np.uint64(HASH_BITS - bits)).astype(np.int64)] = True
    return np.packbits(bitmap).tobytes()


def _count(
    batches: Iterator[pa.RecordBatch], longest: int, shares: int, frequent: Callable[[np.ndarray], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """From distinct chunks to blocks of single words and of phrases that may be frequent."""

    def phrases() -> Iterator[pa.Table]:
        for batch in batches:
            weight, (languages, salts) = np.asarray(batch.column("n")), _languages(batch.column("lang"))
            for pieces, words, first, row in _phrases(batch, longest):
                hashes = pieces.hashes(first, first + words - 1)
                if words > 1:
                    kept = frequent(hashes)
                    first, row, hashes = first[kept], row[kept], hashes[kept]
                # Most words repeat within a block; one text is enough for neighbours by hash.
                hashes ^= salts[row]
                order = np.argsort(hashes)
                first, row, hashes = first[order], row[order], hashes[order]
                new = np.ones(len(first), dtype=bool)
                near = np.flatnonzero((hashes[1:] == hashes[:-1]) & (languages[row[1:]] == languages[row[:-1]])) + 1
                new[near] = ~pieces.same(first[near - 1], first[near], words)
                new = np.flatnonzero(new)
                yield pa.table(
                    {
                        "hash": hashes[new],
                        "lang": batch.column("lang").take(pa.array(row[new])),
                        "phrase": pieces.slices(first[new], first[new] + words - 1),
                        "n": np.add.reduceat(weight[row], new) if len(new) else weight[:0],
                    }
                )

    return map(partial(_deal, shares=shares), _summed(phrases(), ["lang", "phrase"]))


def _kept(share: pa.Table, least: int) -> pa.Table:
    """Total counts of one share: those of single words, and of phrases seen ``least`` times."""
    sums = _total(share, ["lang", "phrase"])
    sums = sums.append_column("words", pc.add(pc.count_substring(sums.column("phrase"), " "), 1))
    return sums.filter((pc.field("n") >= least) | (pc.field("words") == 1)).cast(_COUNTS)


def _frequent_phrases(chunks: DataFrame, longest: int, least: int, size: int) -> np.ndarray:
    """A bitmap over hashes in which every phrase seen ``least`` times is marked."""
    bits = min(MOST_BITMAP_BITS, max(16, (size // 4).bit_length()))
    share_bits = min(bits - 3, (size // SHARE_BYTES).bit_length())
    most = min(least, 255)

    def mark(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        part = _mark(blocks, most, share_bits, bits)
        return pa.table({"share": pa.array([key[0].as_py()], pa.int32()), "bitmap": [part]})

    hashing = partial(_hash, longest=longest, most=most, share_bits=share_bits)
    parts = (
        chunks.mapInArrow(hashing, "share int, hashes long, block binary")
        .groupBy("share")
        .applyInArrow(mark, "share int, bitmap binary")
    )
    bitmap = np.zeros((1 << share_bits, 1 << (bits - share_bits - 3)), dtype=np.uint8)
    for row in parts.toLocalIterator():
        bitmap[row.share] = np.frombuffer(row.bitmap, dtype=np.uint8)
    return bitmap.reshape(-1)


def phrase_counts(
    docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``lang, phrase, n, words``: all occurrences of each phrase of up to ``longest`` words.

    Phrases of several words seen fewer than ``least`` times are left out.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = 1 + size // SHARE_BYTES

    def dictionary(share: pa.Table) -> pa.Table:
        return _total(share, ["lang", "chunk", "final"]).cast(_CHUNKS)

    def kept(share: pa.Table) -> pa.Table:
        return _kept(share, least)

    chunks = kept_once(
        texts.mapInArrow(partial(_parse, window=longest - 1, shares=shares), "share int, block binary")
        .groupBy("share")
        .applyInArrow(dictionary, "lang string, chunk string, final boolean, n long")
    )
    # At most 2**MOST_BITMAP_BITS bits.
    bitmap = docs.sparkSession.sparkContext.broadcast(_frequent_phrases(chunks, longest, least, size))

    def frequent(hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - (8 * len(bitmap.value)).bit_length() + 1)
        return (bitmap.value[(at >> np.uint64(3)).astype(np.int64)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1

    return (
        chunks.mapInArrow(partial(_count, longest=longest, shares=shares, frequent=frequent), "share int, block binary")
        .groupBy("share")
        .applyInArrow(kept, "lang string, phrase string, n long, words int")
    )


def _part(phrase: Column, first: Column, words: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, words), " ")


def collocations(
    docs: DataFrame,
    longest: int = 3,
    least: int = 10,
    inside_percent: int = 50,
    top: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language by how much they stick together.

    A phrase seen ``a`` times, cut into parts seen ``l`` and ``r`` times, scores
    floor(1000000 * a * a / (l * r)) at its weakest cut. Phrases seen fewer than ``least``
    times do not count, nor do those of which ``inside_percent`` or more lie in one longer phrase.
    """
    # A part occurs at least as often as its phrase; rarer phrases are of no use. All single
    # words are kept for the total.
    counts = kept_once(phrase_counts(docs, longest, least, text_col, lang_col))
    totals = counts.filter("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = counts.filter(F.col("n") >= least)
    phrases = frequent.filter("words > 1").withColumnRenamed("n", "a")

    # Both parts of every cut look up their counts; then the parts of a cut meet again.
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = phrases.select("lang", "phrase", "a", "words", cut)
    left = F.struct(F.lit(True).alias("left"), _part(F.col("phrase"), F.lit(1), F.col("cut")).alias("part"))
    right = F.struct(
        F.lit(False).alias("left"),
        _part(F.col("phrase"), F.col("cut") + 1, F.col("words") - F.col("cut")).alias("part"),
    )
    known = frequent.select("lang", F.col("phrase").alias("part"), "n")
    whole = "decimal(38,0)"
    product = F.col("l").cast("decimal(19,0)") * F.col("r").cast("decimal(19,0)")
    square = (F.col("a").cast("decimal(16,0)") * F.col("a").cast("decimal(16,0)") * F.lit(1_000_000)).cast(whole)
    scored = (
        cuts.select("*", F.explode(F.array(left, right)).alias("side"))
        .select("lang", "phrase", "a", "cut", "side.*")
        .join(known, ["lang", "part"])
        .groupBy("lang", "phrase", "a", "cut")
        .agg(F.max(F.when(F.col("left"), F.col("n"))).alias("l"), F.max(F.when(~F.col("left"), F.col("n"))).alias("r"))
        .withColumn("score", F.call_function("div", square, product.cast(whole)))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    )

    # The most frequent longer phrase around each phrase.
    inner = F.expr(
        "explode(flatten(transform(sequence(2, words - 1), k ->"
        " transform(sequence(1, words - k + 1), i -> array_join(slice(split(phrase, ' '), i, k), ' ')))))"
    )
    around = (
        phrases.filter("words > 2")
        .select("lang", "a", inner.alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    alone = F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))
    kept = (
        scored.join(around, ["lang", "phrase"], "left")
        .filter(alone)
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )
    # A language can have most phrases, so they are ranked without meeting in one task.
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    best = global_rank(kept, order, "rank", group_by=["lang"]).filter(F.col("rank") <= top)
    # One row per language.
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
