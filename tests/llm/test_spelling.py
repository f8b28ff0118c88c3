"""Spelling variants against a plain Python version, on words made up for the test."""

import random
import re
from collections import Counter

import pytest

from feedrank.llm import spelling

COLUMNS = "word string, text string, n string"


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts):
    counts = Counter()
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", lower))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, rows = {}, []
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 2 * n else None
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, n, len(near[w]), words.get(forms[w])))
    return sorted(rows)


def texts(seed):
    rng = random.Random(seed)
    stems = ["".join(rng.choice("aeést") for _ in range(rng.randrange(4, 8))) for _ in range(25)]
    found = []
    for _ in range(300):
        word = list(rng.choice(stems[: rng.randrange(1, 26)]))
        for _ in range(rng.choice([0, 0, 1, 2])):
            at = rng.randrange(len(word))
            word[at : at + rng.randrange(2)] = rng.choice(["", "a", "É", "ss"])
            word = word or ["x"]
        found.append("".join(word) * rng.choice([1, 1, 1, 2]) + rng.choice([" ", "-", "7", "ł"]))
    long = ["abcde" * 900 + " "] * 4 + ["abcde" * 899 + "abcd "] * 9
    joined = ["".join(rng.choices(found, k=40)) for _ in range(150)]
    return [*joined, None, "", "".join(long), "Émile émile ÉMILE " * 3]


@pytest.mark.parametrize("seed, subtree", [(1, 50_000), (2, 12), (3, 5)])
def test_variants_equal_a_plain_version(spark, monkeypatch, seed, subtree):
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", subtree)
    rows = [("x", t, None) for t in texts(seed)]
    df = spark.createDataFrame(rows, COLUMNS).repartition(4)
    got = spelling.spelling_variants(df).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == plain_variants([r[1] for r in rows])


def test_long_texts_are_read_in_parts(monkeypatch):
    text = "Some wörds, in-a row " * 50
    whole = [w for part in spelling.lowered_words(text) for w in part]
    monkeypatch.setattr(spelling, "_PART_CHARS", 7)
    assert [w for part in spelling.lowered_words(text) for w in part] == whole


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], COLUMNS)).count() == 0
