"""Phrase mining against a plain Python version, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedrank.llm import phrases

COLUMNS = "doc_id long, text string, lang string, phrase string"


def counted(rows):
    """Occurrences of each phrase of one to three words per language."""
    found = Counter()
    for _, text, lang, _ in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                for i in range(len(words) - n + 1):
                    found[lang or "und", " ".join(words[i : i + n])] += 1
    return found


def ranked(rows, least, inside, top):
    found = counted(rows)
    frequent = {k: a for k, a in found.items() if " " in k[1] and a >= least}
    result = []
    for lang in {k[0] for k in found}:
        total = sum(a for (x, p), a in found.items() if x == lang and " " not in p)
        scored = []
        for (x, phrase), a in frequent.items():
            if x != lang:
                continue
            if any(
                y == lang and q != phrase and f" {phrase} " in f" {q} " and 100 * b >= inside * a
                for (y, q), b in frequent.items()
            ):
                continue
            words = phrase.split(" ")
            cuts = []
            for k in range(1, len(words)):
                l, r = found[lang, " ".join(words[:k])], found[lang, " ".join(words[k:])]
                cuts.append((1000000 * a * a // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            scored.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return sorted(result)


def texts(seed, docs=60):
    rng = random.Random(seed)
    words = ["New", "york", "a", "a", "a", "the", "of", "Éa", "ß", "x\x0by", "city"]
    passage = " ".join(rng.choice(words) for _ in range(70))
    rows = []
    for i in range(docs):
        glue = [" ", " ", " ", "  ", "\t", ", ", ".", "\n"]
        text = "".join(rng.choice(words) + rng.choice(glue) for _ in range(rng.randrange(60)))
        rows.append((i, text + (passage if i % 3 == 0 else ""), rng.choice(["en", "en", "de", None]), "x"))
    return rows + [(1, None, "en", None), (None, "", None, None), rows[0], (7, "the " * 5000, "de", None)]


@pytest.mark.parametrize("seed", [1, 2])
def test_collocations_equal_a_plain_version(spark, seed):
    rows = texts(seed)
    df = spark.createDataFrame(rows, COLUMNS).repartition(5)
    got = phrases.collocations(df, least=4, inside_percent=50, top=30)
    assert sorted(map(tuple, got.collect())) == ranked(rows, 4, 50, 30)


def test_counts_do_not_depend_on_blocks_shares_or_chunks(spark, monkeypatch):
    rows = texts(3)
    df = spark.createDataFrame(rows, COLUMNS).coalesce(1).select("lang", "text")
    want = {k: n for k, n in counted(rows).items() if n >= 4 or " " not in k[1]}
    for block, trigger in ((1 << 20, 8), (50, 2), (1000, 1)):
        monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
        monkeypatch.setattr(phrases, "SUMMED_BYTES", block * 4)
        monkeypatch.setattr(phrases, "SUMMED_HASHES", block)
        monkeypatch.setattr(phrases, "TRIGGER", trigger)
        batches = df.toArrow().to_batches()
        found = phrases._total(pa.Table.from_batches(phrases._parse(iter(batches), 2, 1)), ["lang", "chunk", "final"])
        hashes = pa.Table.from_batches(phrases._hash(iter(found.to_batches()), 3, 4, share_bits=0))
        marked = np.unpackbits(np.frombuffer(phrases._mark(hashes, 4, 0, bits=16), dtype=np.uint8)).astype(bool)

        def frequent(hashes):
            return marked[(hashes >> np.uint64(48)).astype(np.int64)]

        blocks = pa.Table.from_batches(phrases._count(iter(found.to_batches()), 3, 1, frequent))
        got = phrases._kept(blocks, least=4).to_pylist()
        assert {(r["lang"] or "und", r["phrase"]): r["n"] for r in got} == want


def test_rows_that_share_a_hash_are_added_up_apart():
    words = ["york", "city", "york", "york", "city", "new", None]
    rows = pa.table({"hash": np.array([5, 5, 5, 5, 5, 3, 5], np.uint64), "lang": ["en"] * 7, "phrase": words, "n": range(7)})
    got = phrases._added_up(rows, ["lang", "phrase"])
    assert got.column("hash").to_pylist() == [3, 5, 5, 5]
    assert dict(zip(got.column("phrase").to_pylist(), got.column("n").to_pylist())) == {"york": 5, "city": 5, "new": 5, None: 6}


def test_a_word_of_a_block_becomes_a_text_once(monkeypatch):
    texts, made = ["the long-winded city", "the long-winded cite", "the", "long-winded"] * 50, []
    slices = phrases._Pieces.slices
    monkeypatch.setattr(phrases._Pieces, "slices", lambda *a: made.append(slices(*a)) or made[-1])
    chunks = pa.record_batch({"lang": ["en", "de"] * 100, "chunk": texts, "final": [True] * 200, "n": [2] * 200})
    blocks = list(phrases._count(iter([chunks]), 1, 1, None))
    assert len(made) == 1 and len(made[0]) == 6
    got = phrases._total(pa.Table.from_batches(blocks), ["lang", "phrase"]).to_pylist()
    assert {(r["lang"], r["phrase"]): r["n"] for r in got} == {
        ("en", "the"): 200, ("en", "long-winded"): 100, ("en", "city"): 100,
        ("de", "the"): 100, ("de", "long-winded"): 200, ("de", "cite"): 100,
    }


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], COLUMNS)).count() == 0
