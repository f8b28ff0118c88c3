"""Each corpus operator on small made-up rows, against a brute-force version or known answer.

All texts, turns and credentials here are invented for the tests.
"""

import collections
import os
import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedrank.llm import (
    chat,
    exact_copies,
    mixing,
    near_copies,
    neighbours,
    packing,
    quality,
    secret_scan,
    text_model,
    token_counts,
)

SCHEMA = "doc_id long, text string, source string, target string"
BASE = " ".join(f"w{i}" for i in range(40))
ROWS = [
    (1, BASE, "a", "x"),
    (2, BASE, "a", None),
    (2, BASE, "a", None),
    (3, BASE + " more", None, "x"),
    (4, None, "b", "x"),
    (5, "", "b", "x"),
    (6, "ä\x1c b\tC <|end|> 日本", "b", "x"),
    (7, "long " * 30_000, "c", "x"),
    (None, "no id", "c", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_targets_are_shared_by_weight_up_to_the_limit(spark):
    sources = spark.createDataFrame(
        [("a", 100, 5.0), ("b", 100, 2.0), (None, 800, 1.0), ("d", 0, 1.0)],
        "source string, source_size long, weight double",
    )
    got = {r.source: r.target for r in mixing.with_targets(sources, share=1.5, most=2.0).collect()}
    assert got == pytest.approx({"a": 200, "b": 200, None: 1100, "d": 0})


def test_mix_takes_whole_rates_and_repeats_its_draws(spark, docs, empty):
    size = F.coalesce(F.length("text"), F.lit(0))
    sources = mixing.source_sizes(docs, size).withColumn("weight", F.lit(1.0))
    targets = mixing.with_targets(sources, share=2.0, most=2.0)
    rows = mixing.with_copies(docs, targets).select("source", "copies").collect()
    assert len(rows) == len(ROWS) and all(r.copies == 2 for r in rows if r.source != "b")
    assert mixing.repeated(mixing.with_copies(docs, targets)).count() >= 12
    assert mixing.with_copies(empty, targets).count() == 0


def test_exact_copies(docs, empty):
    marks = {(r.doc_id, r.text): r for r in exact_copies.mark_copies(docs).collect()}
    assert (marks[1, BASE].keep_id, marks[1, BASE].group_size, marks[1, BASE].kept) == (2, 3, False)
    assert marks[4, None].keep_id == 5
    left = exact_copies.without_copies(docs).collect()
    assert sorted((r.doc_id or 0) for r in left) == [0, 2, 3, 5, 6, 7]
    assert exact_copies.without_copies(empty).count() == 0


def test_packing_plan_uses_every_piece_once_and_fits():
    for seed in range(20):
        draw = random.Random(seed)
        counts = {draw.randint(1, 64): draw.randint(1, 30) for _ in range(draw.randint(1, 25))}
        plan = packing.packing_plan(counts, 64)
        used = dict.fromkeys(counts, 0)
        for combination, times in plan:
            assert sum(combination) <= 64 and times > 0
            for x in combination:
                used[x] += times
        assert used == counts


def test_a_part_of_several_words_is_tokenised_once():
    words = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["River, river. RIVER (river) école École!", "it's IT'S l'école 12,5 <|endoftext|>river x×y e\u0301cole ŒUVRE ²"]
    want = [words.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [list(np.frombuffer(ids, dtype="<u4")) for ids in words.of(texts)] == want
    assert [part for part in words.parts if part.isalpha()].count("river") == 1
    assert {"river", "école"} <= words.parts.keys() and "River," not in words.parts


def test_packed_pieces_hold_the_tokenizer_s_ids(docs, empty):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack(packing.cut_pieces(docs)).collect()
    for key, text in {(r[0], r[1]) for r in ROWS if r[0] != 2}:
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == key)
        ids = np.frombuffer(b"".join(x for _, x in pieces), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert packing.pack(packing.cut_pieces(empty)).count() == 0


def test_chat_round_trip_and_mask(spark):
    texts = ["<|end|>", "<\\|text|>", " a\n", "", None, "日本 <", "### User: hi"]
    turns = [(9, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)]
    turns.append((9, 99, None, "x"))
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    (row,) = chat.format_conversations(frame).collect()
    assert chat.read_turns(row.formatted) == [(r or "", t or "") for _, _, r, t in turns]
    learnt = chat.masked_texts(row.formatted, row.starts, row.ends, row.loss)
    assert learnt == [t for _, _, r, t in turns if r == "assistant" and t]
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_long_conversations_are_encoded_in_pieces_without_a_change(monkeypatch):
    from tokenizers import AddedToken, Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.add_special_tokens([AddedToken(x, normalized=False) for x in (chat.TURN, chat.TEXT, chat.END)])
    # Turns made up for the test.
    formatted, spans = chat.render([("user", " a  b\n"), ("assistant", "日本 <|end|> "), ("", "")] * 9)
    whole = encoder.encode(formatted, add_special_tokens=False)
    for most in (1, 50, 10_000):
        monkeypatch.setattr(chat, "PIECE_CHARS", most)
        ids, starts, ends = chat.encode_pieces(encoder, formatted, spans)
        assert ids.tolist() == whole.ids
        assert list(zip(starts.tolist(), ends.tolist())) == whole.offsets


def test_near_copies_match_all_pairs(spark, docs, empty):
    draw, rows = random.Random(4), []
    for family in range(12):
        words = [f"{family}-{draw.randint(0, 60)}" for _ in range(draw.choice([3, 8, 60]))]
        for _ in range(6):
            copy = [w if draw.random() > 0.03 else "other" for w in words]
            rows.append((len(rows), " ".join(copy), "s", "t"))
    rows.append((len(rows), None, "s", "t"))
    sets = {}
    for key, text, *_ in rows:
        words = (text or "").split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = near_copies.near_copy_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.id: (r.size, r.component) for r in got} == {k: (len(sets[k]), group[k]) for k in sets}
    left = near_copies.without_near_copies(docs).select("doc_id").collect()
    assert sorted((r.doc_id or 0) for r in left) == [0, 1, 4, 5, 6, 7]
    assert near_copies.near_copy_groups(empty).count() == 0


def test_blocks_of_a_large_neighbourhood_link_what_one_block_links():
    sets = [np.array([1, 2, 3, 4]), np.array([1, 2, 3, 4, 5]), np.array([9]), np.array([2, 3, 4, 5])]
    label = near_copies.similar_links(np.array([4, 5, 1, 4]), sets, Fraction(3, 4))
    assert label.tolist() == [0, 0, 2, 0]


def test_quality_learns_a_rule_and_scores_odd_rows(spark, docs, empty):
    draw = random.Random(2)
    rows = []
    for i in range(300):
        words = [draw.choice("river stone cloud field winter".split()) for _ in range(30)]
        rows.append((i, " ".join(words) if i % 3 else " ".join(words).upper() + "!!", "s", "t"))
    made = spark.createDataFrame(rows, SCHEMA)
    labels = made.filter("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("label"))
    model = quality.fit(made, labels)
    held_out = quality.with_scores(made, model).filter("doc_id >= 200").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held_out]) > 0.97
    assert all(0 <= r.score <= 1 for r in quality.with_scores(docs, model).collect())
    assert {r.score for r in quality.with_scores(docs, quality.fit(docs, labels.limit(0))).collect()} == {0.5}
    assert quality.with_scores(empty, model).count() == 0
    # A text scores the same whatever stands before it.
    neighbours = docs.limit(0).unionByName(
        spark.createDataFrame([(1, "hello", "", ""), (2, "x hello", "", ""), (3, "hello", "", "")], SCHEMA).coalesce(1)
    )
    scores = {r.doc_id: r.score for r in quality.with_scores(neighbours, model).collect()}
    assert scores[1] == scores[3]


def test_nearest_vectors_match_brute_force(spark):
    x = np.random.default_rng(1).normal(size=(600, 12))
    x[50:80] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(-1, None), (-2, [0.0] * 12), (-3, [float("nan")] * 12), (-4, [1.0, None] * 6), (-5, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(frame, "vec_id % 50 = 0", k=10).orderBy("query_id", "rank").collect()
    hits = 0
    for q in range(0, 600, 50):
        order = sorted((i for i in range(600) if i != q), key=lambda i: (-(x[i] * x[q]).sum(), i))[:10]
        hits += len(set(order) & {r.vec_id for r in got if r.query_id == q})
    assert len(got) == 120 and hits >= 0.95 * 120
    assert [r.vec_id for r in got if r.query_id == 50] == list(range(51, 61))
    assert neighbours.nearest(frame.limit(0), "true").count() == 0


def test_text_model_is_a_distribution_and_needs_no_broadcast(spark, docs):
    made = docs.select(F.col("doc_id").alias("id"), "text", F.lit(True).alias("learnt"))
    sent = {r.id: r for r in text_model.score_texts(made).collect()}
    joined = {r.id: r.score for r in text_model.score_texts(made, sent_contexts=0).collect()}
    assert {k: r.score for k, r in sent.items()} == pytest.approx(joined, rel=1e-5)
    assert sent[4].tokens == 1 and sent[1].tokens == sent[1].known == 41
    assert all(r.score < 0 for r in sent.values())
    # After one context, the probabilities of all bytes sum to one.
    counts = [((7 << 8) | b, int(b in (97, 98)) * 5) for b in range(256)]
    keys, n = np.array(counts, dtype=np.int64).T.copy()
    packed = [bytearray(x.view("u1").reshape(-1, 8).T.tobytes()) for x in (keys, n)]
    part = spark.createDataFrame([(0, *packed)], "part int, keys binary, n binary")
    (row,) = text_model.context_scores(part).collect()
    scores = np.frombuffer(row.scores, "u1").reshape(8, -1).T.copy().view(float).ravel()
    assert len(scores) == 256 and sum(10**scores) == pytest.approx(1)


def test_text_model_knows_the_order_of_ordinary_words(spark):
    rows = [(i, "a big red fox ran up to us", True) for i in range(50)]
    rows += [(100, "a big red fox ran up to us", False), (101, "a up fox big to ran red us", False)]
    # Many words that are more frequent than those.
    rows.append((102, " ".join(f"often{i}" for i in range(40) for _ in range(100)), True))
    made = spark.createDataFrame(rows, "id long, text string, learnt boolean")
    got = {r.id: r for r in text_model.score_texts(made).collect()}
    assert got[100].base == pytest.approx(got[101].base)
    assert got[100].score > got[101].score + 3


def test_only_texts_that_share_a_prefix_are_hashed_in_full(docs, monkeypatch):
    def marked() -> list:
        return sorted(map(str, exact_copies.mark_copies(docs).drop("text").collect()))

    few = marked()
    monkeypatch.setattr(exact_copies, "BROADCAST_KEYS", 0)
    assert marked() == few
    plan = exact_copies.mark_copies(docs)._jdf.queryExecution().analyzed().toString()
    hashes = [line for line in plan.splitlines() if "sha2(" in line]
    assert hashes and all("CASE WHEN _found" in line for line in hashes)


def test_text_model_learns_nothing_from_other_texts(spark):
    def scores(other: str) -> dict:
        rows = [(i, f"the cat and the dog saw {i} of the birds", True) for i in range(20)]
        made = spark.createDataFrame([*rows, (99, other, False)], "id long, text string, learnt boolean")
        return {r.id: r.score for r in text_model.score_texts(made).collect() if r.id != 99}

    others = " ".join(f"other{i}" for i in range(40) for _ in range(100))
    assert scores("") == pytest.approx(scores(others), rel=1e-6)


def test_text_model_spreads_the_contexts_of_one_nearest_byte():
    keys = np.uint64(ord("e") << 56) + (np.arange(97, 123, dtype=np.uint64) << np.uint64(48))
    assert len(set(text_model._part(keys, 64, False).tolist())) > 10


def test_token_counts_are_those_of_the_best_split(docs, empty):
    scores = {"▁": -3.0, "▁a": -2.5, "a": -2.0, "b": -2.2, "ab": -3.1, "aba": -5.0, "▁ab": -4.0}

    def best(text: str) -> int:
        splits = []
        for cuts in product((0, 1), repeat=len(text) - 1):
            parts, start = [], 0
            for i, cut in enumerate((*cuts, 1), 1):
                if cut:
                    parts.append(text[start:i])
                    start = i
            if all(p in scores for p in parts):
                splits.append((sum(scores[p] for p in parts), len(parts)))
        return max(splits)[1]

    words = {"".join(w) for n in range(1, 7) for w in product("ab", repeat=n)}
    assert token_counts.count_pieces(words, scores) == {w: best("▁" + w) for w in words}
    got = token_counts.with_token_counts(docs).collect()
    assert [r.n_tokens for r in got if r.doc_id in (4, 5)] == [0, 0]
    assert token_counts.with_token_counts(empty).count() == 0


def test_secret_spans(spark, docs, empty):
    # Invented credentials.
    text = "ä Api_Key = 'abcdefgh12' secret:abc AKIAABCDEFGHIJKL " + "0f" * 16
    frame = spark.createDataFrame([(1, text), (None, text), (2, None), (3, "token")], "doc_id long, text string")
    got = {r.doc_id: [(text[s.start : s.end], s.kind) for s in r.spans] for r in secret_scan.find_secrets(frame).collect()}
    found = [("Api_Key = 'abcdefgh12", "assign"), ("AKIAABCDEFGHIJKL", "access"), ("0f" * 16, "hex")]
    assert got == {1: found, None: found, 2: [], 3: []}
    (clause,) = secret_scan.required_triples("(abc|xyzw)[0-9]+")
    assert sorted(map(sorted, clause)) == [["abc"], ["xyz", "yzw"]]
    assert secret_scan.find_secrets(empty).count() == 0



def test_text_model_spreads_the_contexts_of_two_nearest_bytes():
    third = np.arange(97, 123, dtype=np.uint64) << np.uint64(40)
    keys = np.uint64(int.from_bytes(b"e ", "big") << 48) | third
    assert len(set(text_model._part(keys, 1000, False))) > 20


def test_text_model_scores_do_not_depend_on_how_much_is_counted_at_a_time(monkeypatch):
    texts = pa.array(["one two three two one", "", None, "two zwei 日本 " * 50])
    batch = pa.RecordBatch.from_arrays([texts, pa.array([True, True, False, True])], ["text", "learnt"])

    def totals() -> dict:
        found = collections.Counter()
        for rows in text_model._count(8, iter([batch, batch])):
            for r in rows.to_pylist():
                keys, n = text_model._unpacked(r["keys"]), text_model._unpacked(r["n"], np.int64)
                for key, more in zip(keys.tolist(), n.tolist()):
                    found[r["part"], key] += more
        return dict(found)

    whole = totals()
    monkeypatch.setattr(text_model, "COUNTED_BYTES", 1)
    monkeypatch.setattr(text_model, "SORTED_KEYS", 7)
    assert totals() == whole and len(whole) > 20
