"""Replays of past refresh runs, all runs in one Spark plan.

A run sees the files that had landed when it started. Files only ever land,
so the rows a run sees grow from run to run, and each id's latest row at a run
is the best of its rows in files visible by then. Instead of recomputing the
pipeline once per run, the replay:

1. numbers runs by start time and gives each file the first run that sees it
   (the run log is short, one row per refresh);
2. reduces every id to its best row per first-seeing run;
3. keeps those that beat all earlier ones (a window per id, at most one row per
   run), each with the runs for which it holds.

Counts are taken from these stretches of runs. Only the ranked lists have a row per
run and id, and they hold catalog ids only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrank.functions import matches_glob
from feedrank.operators import quality
from feedrank.operators.latest import latest
from feedrank.operators.ranking import global_rank
from feedrank.plans import vulns
from feedrank.plans.pipeline import (
    FILE_NUMBER,
    NUMBERED_ORDER_NAMES,
    VulnPipeline,
    catalog_order,
    newest_file_order,
    risk_order,
    small_id_set,
    with_deadlines,
)
from feedrank.session import checkpoint_dir


def run_sequence(runs: DataFrame) -> DataFrame:
    """Runs numbered by start time, then id: adds ``run_seq`` and ``completed``.

    ``done_seq`` numbers the completed runs only (NULL for stopped runs).
    """
    order = Window.orderBy("started_at", "run_id")
    seq = runs.select(
        "run_id", "as_of_date", "started_at", "finished_at", "trigger",
        F.row_number().over(order).alias("run_seq"),
        F.col("finished_at").isNotNull().alias("completed"),
    )
    done = Window.partitionBy("completed").orderBy("run_seq")
    return seq.withColumn(
        "done_seq", F.when(F.col("completed"), F.row_number().over(done))
    )


def first_seeing_run(files: DataFrame, runs: DataFrame) -> DataFrame:
    """For each file, the first run (by ``run_seq``) that sees it: ``(source_file, first_seq)``.

    A run sees a file landed at or before its start. The run log has one row per
    refresh, so each file is compared with the runs after it and keeps the earliest.
    """
    starts = runs.select("started_at", "run_seq")
    return (
        files.select("source_file", "landed_at")
        .join(starts, F.col("landed_at") <= F.col("started_at"))
        .groupBy("source_file")
        .agg(F.min("run_seq").alias("first_seq"))
    )


class Replay:
    """All runs of the log replayed over the landing of one pipeline."""

    def __init__(self, p: VulnPipeline):
        self.p = p
        land = p.landing
        self.runs = run_sequence(land.refresh_runs)
        self.last_seq = self.runs.select(F.max("run_seq")).scalar()
        kev_files = land.catalog_files.where(matches_glob("source_file", vulns.CATALOG_PATTERN))
        epss_files = land.score_files.where(matches_glob("source_file", vulns.SCORE_PATTERN))
        # Per-file tables are bounded by the landing folder listing.
        self.kev_first = F.broadcast(first_seeing_run(kev_files, self.runs))
        self.epss_first = F.broadcast(first_seeing_run(epss_files, self.runs))

    # visibility -------------------------------------------------------------
    def file_visibility(self) -> DataFrame:
        """``(run_id, feed, source_file, is_new)`` for every run that sees a file."""

        def expand(first: DataFrame, feed: str) -> DataFrame:
            seen = first.select(
                "source_file",
                "first_seq",
                F.explode(F.sequence("first_seq", F.lit(self.last_seq))).alias("run_seq"),
            )
            return seen.join(F.broadcast(self.runs.select("run_seq", "run_id")), "run_seq").select(
                "run_id",
                F.lit(feed).alias("feed"),
                "source_file",
                (F.col("run_seq") == F.col("first_seq")).alias("is_new"),
            )

        return expand(self.kev_first, "kev").unionByName(expand(self.epss_first, "epss"))

    # winners per run ----------------------------------------------------------
    def _winners(self, rows: DataFrame, order: Sequence[Column], names: Sequence[str], recency: Sequence[str]) -> DataFrame:
        """Each id's latest rows with the runs ``first_seq`` to ``last_seq`` at which they are the latest.

        ``rows`` have the first run that sees their file. ``order``, on the columns ``names``,
        puts the latest row first; between files, ``recency`` decides.
        """
        steps = latest(rows, ["cve_id", "first_seq"], order, names, keep_null_keys=False)
        by_id = Window.partitionBy("cve_id").orderBy("first_seq")
        place = F.struct(*recency)
        earlier = F.max(place).over(by_id.rowsBetween(Window.unboundedPreceding, -1))
        rising = steps.withColumn("_earlier", earlier).where(F.col("_earlier").isNull() | (place > F.col("_earlier")))
        until = F.coalesce(F.lead("first_seq").over(by_id) - 1, F.lit(self.last_seq))
        return rising.withColumn("last_seq", until).drop("_earlier")

    @cached_property
    def catalog_rows(self) -> DataFrame:
        """Every cleaned catalog row with the first run that sees it."""
        first = self.kev_first.withColumnRenamed("source_file", "_source_file")
        return self.p.catalog_typed.join(first, "_source_file")

    @cached_property
    def score_rows(self) -> DataFrame:
        """Every cleaned score row with the first run that sees it."""
        files = self.p.score_files.join(self.epss_first, F.col("_source_file") == F.col("source_file"))
        return self.p.scores_numbered_in_place.join(F.broadcast(files.select(FILE_NUMBER, "first_seq")), FILE_NUMBER)

    def catalog_winners(self) -> DataFrame:
        """Cleaned catalog rows with the runs at which they are their id's latest."""
        names = ["_file_modified_at", "_source_file"]
        return self._winners(self.catalog_rows, catalog_order(), names, names)

    def score_winners(self, ids: DataFrame | None = None) -> DataFrame:
        """Cleaned score rows, of ``ids`` only if given, with the runs at which they are their id's latest."""
        rows = self.score_rows.where("cve_id IS NOT NULL")
        if ids is not None:
            rows = rows.join(ids, "cve_id", "left_semi")
        # Hardly any two rows share id and run, so they are sorted after their shuffle only.
        rows = rows.repartition("cve_id", "first_seq")
        return self._winners(rows, newest_file_order(), NUMBERED_ORDER_NAMES, [FILE_NUMBER])

    def _at_completed_runs(self, winners: DataFrame) -> DataFrame:
        """A row for each completed run at which a row is the latest, with that run's columns."""
        runs = F.explode(F.sequence("first_seq", "last_seq")).alias("run_seq")
        return winners.select("*", runs).drop("first_seq", "last_seq").join(self.completed(), "run_seq")

    def completed(self) -> DataFrame:
        return F.broadcast(
            self.runs.where("completed").select("run_seq", "run_id", "as_of_date", "done_seq")
        )

    def silver_catalog(self) -> DataFrame:
        return self._at_completed_runs(quality.kept(self.catalog_winners(), vulns.CATALOG_RULES))

    def catalog_scores(self) -> DataFrame:
        """Per completed run: the trusted latest scores of all ids that the catalog ever listed."""
        checkpoint_dir(self.runs.sparkSession)
        listed = self.p.catalog_typed.select("cve_id").where("cve_id IS NOT NULL").distinct().checkpoint(eager=True)
        small = small_id_set(listed)
        winners = self.score_winners(listed if small is None else small)
        return self._at_completed_runs(quality.kept(winners, vulns.SCORE_RULES))

    def enriched(self) -> DataFrame:
        """Per completed run: its trusted catalog with latest scores and deadlines."""
        kev = self.silver_catalog().select(
            "run_seq", "run_id", "as_of_date", "done_seq", "cve_id", "vendor_project", "product",
            "vulnerability_name", "date_added", "due_date", "known_ransomware_use", "cwes",
        )
        scores = self.catalog_scores().select(
            "run_seq", "cve_id", "epss_score", "epss_percentile", F.col("score_date").alias("epss_score_date")
        )
        joined = kev.join(scores, ["run_seq", "cve_id"], "left")
        return with_deadlines(joined, F.col("as_of_date"))

    # rule metrics -------------------------------------------------------------
    def rule_counts(self) -> DataFrame:
        """Per completed run, feed and rule: passed and failed cleaned rows."""
        parts = []
        for feed, rules, winners, landed in (
            ("kev", vulns.CATALOG_RULES, self.catalog_winners(), self.catalog_rows),
            ("epss", vulns.SCORE_RULES, self.score_winners(), self.score_rows),
        ):
            counts = quality.metric_columns(rules)
            names = [f"{kind}{i}" for i in range(len(rules)) for kind in ("p", "f")]
            # Rows that hold for the same runs are counted together, not once per run. Rows
            # without an id are never merged: they hold from the first run that sees them.
            stretches = winners.groupBy("first_seq", "last_seq").agg(*counts)
            unkeyed = landed.where("cve_id IS NULL").groupBy("first_seq").agg(*counts)
            both = stretches.unionByName(unkeyed.withColumn("last_seq", F.lit(self.last_seq)))
            per_run = self._at_completed_runs(both).groupBy("run_seq").agg(*[F.sum(m).alias(m) for m in names])
            totals = self.completed().select("run_seq", "run_id", "as_of_date").join(per_run, "run_seq", "left")
            rows = [
                F.struct(
                    F.lit(feed).alias("feed"),
                    F.lit(r.name).alias("rule"),
                    F.coalesce(F.col(f"p{i}"), F.lit(0)).cast("bigint").alias("passed_rows"),
                    F.coalesce(F.col(f"f{i}"), F.lit(0)).cast("bigint").alias("failed_rows"),
                )
                for i, r in enumerate(rules)
            ]
            parts.append(
                totals.select("run_seq", "run_id", "as_of_date", F.explode(F.array(*rows)).alias("m")).select(
                    "run_seq", "run_id", "as_of_date", "m.*"
                )
            )
        return parts[0].unionByName(parts[1])


def kpi_history(replay: Replay) -> DataFrame:
    """Headline figures of every completed run over the files it saw."""
    enriched = replay.enriched()
    per_run = enriched.groupBy("run_id", "as_of_date").agg(
        F.count("*").alias("total_kev_cves"),
        F.sum(F.when(F.col("known_ransomware_use"), 1).otherwise(0)).cast("bigint").alias("ransomware_cves"),
        F.sum(F.when(F.col("is_past_due"), 1).otherwise(0)).cast("bigint").alias("past_due_cves"),
        F.sum(F.when(F.col("epss_score") >= vulns.HIGH_SCORE, 1).otherwise(0)).cast("bigint").alias("high_epss_cves"),
        F.max("epss_score_date").alias("epss_as_of"),
    )
    # A completed run with an empty list still reports a row.
    runs = replay.completed().select("run_id", "as_of_date")
    return runs.join(per_run, ["run_id", "as_of_date"], "left").select(
        "run_id",
        "as_of_date",
        F.coalesce("total_kev_cves", F.lit(0)).cast("bigint").alias("total_kev_cves"),
        "ransomware_cves",
        "past_due_cves",
        "high_epss_cves",
        "epss_as_of",
    )


def rank_history(replay: Replay) -> DataFrame:
    """Each entry's rank in every completed run, with its rank in the previous run holding it."""
    enriched = replay.enriched()
    ranked = global_rank(enriched, risk_order(), "risk_rank", group_by=["run_seq"])
    by_id = Window.partitionBy("cve_id").orderBy("run_seq")
    prev = F.lag("risk_rank").over(by_id)
    return ranked.select(
        "run_id",
        "as_of_date",
        "cve_id",
        "risk_rank",
        "epss_score",
        prev.alias("previous_rank"),
        (prev - F.col("risk_rank")).cast("int").alias("rank_change"),
    )


def new_catalog_entries(replay: Replay) -> DataFrame:
    """Ids each completed run added to the trusted catalog versus the previous completed run."""
    silver = replay.silver_catalog()
    by_id = Window.partitionBy("cve_id").orderBy("done_seq")
    prev = F.lag("done_seq").over(by_id)
    return (
        silver.withColumn("_prev", prev)
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("done_seq") - 1))
        .select("run_id", "as_of_date", "cve_id", "vendor_project", "date_added")
    )


def rule_failure_rates(replay: Replay) -> DataFrame:
    """Failure rate of every rule in every completed run."""
    counts = replay.rule_counts()
    total = F.col("passed_rows") + F.col("failed_rows")
    return counts.select(
        "run_id",
        "as_of_date",
        "feed",
        "rule",
        "failed_rows",
        total.alias("total_rows"),
        F.when(total > 0, F.col("failed_rows") / total).alias("failure_rate"),
        "run_seq",
    )


def rule_failure_alerts(rates: DataFrame, threshold: float) -> DataFrame:
    """Rules above ``threshold`` in a run, marking those not above it in the previous run."""
    by_rule = Window.partitionBy("feed", "rule").orderBy("run_seq")
    above = F.coalesce(F.col("failure_rate") > F.lit(threshold), F.lit(False))
    flagged = rates.withColumn("_above", above).withColumn("_prev_above", F.lag("_above").over(by_rule))
    return flagged.where("_above").select(
        "run_id",
        "feed",
        "rule",
        "failure_rate",
        F.coalesce(~F.col("_prev_above"), F.lit(True)).alias("first_breach"),
    )
