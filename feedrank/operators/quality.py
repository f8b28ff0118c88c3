"""Named data-quality rules: flags, drop gate, quarantine and metrics.

A rule is a name, a SQL boolean predicate and a severity. A row passes a rule
only when the predicate is true; a NULL result counts as a failure. Drop rules
split a table into kept and quarantined rows (exact complements); warn rules
keep every row and are only counted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DROP = "drop"
WARN = "warn"


@dataclass(frozen=True)
class Rule:
    """A named quality rule: a SQL boolean predicate and a severity (drop or warn)."""

    name: str
    predicate: str
    severity: str = DROP

    def passed(self) -> Column:
        """True when the row passes; an undecided (NULL) test is a failure."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def drop_rules(rules: Sequence[Rule]) -> list[Rule]:
    """The rules that remove failing rows."""
    return [r for r in rules if r.severity == DROP]


def warn_rules(rules: Sequence[Rule]) -> list[Rule]:
    """The rules that only count failing rows."""
    return [r for r in rules if r.severity == WARN]


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the violated rules in declaration order; empty when clean."""
    if not rules:
        return F.array().cast("array<string>")
    flags = [F.when(~r.passed(), F.lit(r.name)) for r in rules]
    return F.array_compact(F.array(*flags))


def all_pass(rules: Sequence[Rule]) -> Column:
    """True when a row passes every rule, as one conjunction."""
    return reduce(lambda a, b: a & b, [r.passed() for r in rules], F.lit(True))


def kept(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows passing every drop rule; the schema is unchanged.

    The gate is a plain conjunction, so Catalyst can push it as far as the
    plan allows (never below a latest-per-key choice, which it depends on).
    """
    return df.where(all_pass(drop_rules(rules)))


def quarantined(df: DataFrame, rules: Sequence[Rule], quarantined_at: Column) -> DataFrame:
    """The exact complement of ``kept``, with failed drop rules and a run time."""
    gate = drop_rules(rules)
    return (
        df.where(~all_pass(gate))
        .withColumn("_failed_rules", failed_rules(gate))
        .withColumn("_quarantined_at", quarantined_at)
    )


def metric_columns(rules: Sequence[Rule]) -> list[Column]:
    """One pass / fail count pair per rule, for a single aggregate."""
    cols = []
    for i, r in enumerate(rules):
        cols.append(F.count_if(r.passed()).alias(f"p{i}"))
        cols.append(F.count_if(~r.passed()).alias(f"f{i}"))
    return cols


def rule_metrics(df: DataFrame, rules: Sequence[Rule], feed: str) -> DataFrame:
    """Pass and fail counts of every rule over all rows of ``df`` in one scan.

    One global aggregate (partial per task, one row per task shuffled) is
    unpivoted into one row per rule: ``feed, rule, severity, passed_rows,
    failed_rows``.
    """
    counts = df.agg(*metric_columns(rules))
    rows = [
        F.struct(
            F.lit(feed).alias("feed"),
            F.lit(r.name).alias("rule"),
            F.lit(r.severity).alias("severity"),
            F.col(f"p{i}").cast("bigint").alias("passed_rows"),
            F.col(f"f{i}").cast("bigint").alias("failed_rows"),
        )
        for i, r in enumerate(rules)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("m")).select("m.*")


def violations(named: dict[str, DataFrame], column: str = "_failed_rules") -> DataFrame:
    """Count violations per (source, rule) across labelled flagged tables.

    A row failing two rules counts under both; rules with no failures are absent.
    """
    parts = [
        df.select(F.lit(label).alias("source"), F.explode(column).alias("rule"))
        for label, df in named.items()
    ]
    unioned = reduce(lambda a, b: a.unionByName(b), parts)
    return unioned.groupBy("source", "rule").agg(F.count("*").alias("rows_quarantined"))
