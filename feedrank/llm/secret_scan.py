"""Find credentials in texts with a trigram index.

From each rule's pattern follows which letter triples a matching text must hold, as a
list of clauses: of every clause at least one alternative has to be there with all its
triples. An inverted index of just those triples gives, by intersecting postings, the
documents each rule has to look at; only these are matched against the pattern. A rule
without a mandatory triple is matched against every text. All of it is plain DataFrame
work.

Defined results for odd rows: a NULL text is an empty text and has no spans; repeated ids
share their index entries, which can only add documents to look at; rows with a NULL id
are looked at by every rule.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.llm.frames import spare

# A pattern part with more spellings than this counts as free text.
_MOST_SPELLINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` (the same in Java and Python), found left
    to right without overlap, whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}", least=32),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)


def _spellings(parts) -> set[str] | None:
    """All strings that a parsed pattern matches, lower-cased; None if there are many."""
    found = {""}
    for kind, value in parts:
        name = str(kind)
        if name == "LITERAL":
            some = {chr(value).lower()}
        elif name == "SUBPATTERN":
            some = _spellings(value[3])
        elif name == "BRANCH":
            each = [_spellings(x) for x in value[1]]
            some = None if None in each else set().union(*each)
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            some = {chr(v).lower() for _, v in value}
        elif name == "MAX_REPEAT" and value[1] <= 2:
            once = _spellings(value[2])
            some = once and {
                "".join(x) for n in range(value[0], value[1] + 1) for x in product(once, repeat=n)
            }
        else:
            some = None
        if some is None or len(found) * len(some) > _MOST_SPELLINGS:
            return None
        found = {a + b for a in found for b in some}
    return found


def required_triples(pattern: str) -> list[list[set[str]]]:
    """Clauses of alternatives of lower-case triples that each matching text must hold."""
    parts = list(re._parser.parse(pattern))
    clauses, at = [], 0
    while at < len(parts):
        stop, run = at, None
        while stop < len(parts) and (more := _spellings(parts[at : stop + 1])) is not None:
            run, stop = more, stop + 1
        if run and min(map(len, run)) >= 3:
            sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
            clauses.append([set(s) for s in sets if not any(t < s for t in sets)])
        at = max(stop, at + 1)
    return clauses


def candidates(docs: DataFrame, rules: tuple[Rule, ...], id_col: str, text_col: str) -> DataFrame:
    """One row per document that an indexed rule must look at: ``id``, ``kinds``."""
    terms = [
        (rule.kind, len(clauses), c, o, len(option), triple)
        for rule in rules
        for clauses in [required_triples(rule.pattern)]
        for c, clause in enumerate(clauses)
        for o, option in enumerate(clause)
        for triple in sorted(option)
    ]
    wanted = sorted({t[-1] for t in terms})
    # The numbers of the triples in a text, joined as a string: unlike an array function,
    # this stays in compiled code.
    numbers = F.concat_ws(
        ",", *[F.when(F.contains("lower", F.lit(t)), F.lit(str(i))) for i, t in enumerate(wanted)]
    )
    postings = (
        docs.filter(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.lower(text_col).alias("lower"))
        .select("id", numbers.alias("triples"))
        .select("id", F.explode(F.split("triples", ",")).alias("triple"))
        .distinct()
    )
    query = docs.sparkSession.createDataFrame(
        [(*t[:-1], str(wanted.index(t[-1]))) for t in terms],
        "kind string, clauses int, clause int, choice int, triples int, triple string",
    )
    met = (
        # The query has a few rows for each rule.
        postings.join(F.broadcast(query), "triple")
        .groupBy("id", "kind", "clauses", "clause", "choice", "triples")
        .count()
        .filter("count = triples")
        .groupBy("id", "kind", "clauses")
        .agg(F.count_distinct("clause").alias("met"))
        .filter("met = clauses")
    )
    return met.groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Array of (start, rank, kind, end) in characters, for the rule's matches.

    The text between matches and the matches themselves alternate, so their running
    lengths are the positions.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    tested = whole
    if rule.group:
        tested = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    steps = F.zip_with(
        F.slice(gaps, 1, F.size(whole)),
        F.arrays_zip(whole.alias("whole"), tested.alias("tested")),
        lambda gap, m: F.struct(gap.alias("gap"), m["whole"].alias("whole"), m["tested"].alias("tested")),
    )
    nothing = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + m["whole"]
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end")
        )
        found = F.when(m["tested"] >= rule.least, F.concat(state["found"], F.array(span))).otherwise(
            state["found"]
        )
        return F.struct(end.alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), nothing.alias("found"))
    return F.aggregate(steps, start, step, lambda state: state["found"])


def find_secrets(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The id of each document with ``spans``: start, rank of the rule, kind and end, in
    characters (end exclusive), ordered by start and rule."""
    indexed = [r.kind for r in rules if required_triples(r.pattern)]
    found = candidates(docs, rules, id_col, text_col)
    key, kinds = spare(docs, "_id"), spare(docs, "_kinds")
    rows = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(
        found.select(F.col("id").alias(key), F.col("kinds").alias(kinds)),
        F.col(id_col) == F.col(key),
        "left",
    )
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    spans = []
    for rank, rule in enumerate(rules):
        look = F.rlike("text", F.lit(rule.pattern))
        if rule.kind in indexed:
            named = F.coalesce(F.array_contains(kinds, rule.kind), F.lit(False))
            look = (F.col(id_col).isNull() | named) & look
        spans.append(F.when(look, _spans(F.col("text"), rule, rank)).otherwise(none))
    return rows.select(id_col, F.array_sort(F.concat(*spans)).alias("spans"))
