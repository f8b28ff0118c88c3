"""How scores and catalog listings follow each other.

``score_backtest`` asks how well past scores foretold the listings that came after them;
``likely_next_listings`` names the ids that scores point to and no catalog file ever had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.functions import matches_glob, utc_date
from feedrank.plans import vulns
from feedrank.plans.history import score_history
from feedrank.plans.pipeline import VulnPipeline, small_id_set
from feedrank.session import checkpoint_dir

# Percentages at which the backtest draws the line between patching and waiting.
THRESHOLDS = tuple(range(10, 100, 10))


def ever_listed(p: VulnPipeline) -> DataFrame:
    """Each id that any catalog file lists, with ``date_added`` if it is in the trusted catalog."""
    listed = p.catalog_typed.where(F.col("cve_id").isNotNull()).select("cve_id").distinct()
    return listed.join(p.silver_catalog.select("cve_id", "date_added"), "cve_id", "left")


def score_backtest(p: VulnPipeline, days: int = 30) -> DataFrame:
    """Coverage, efficiency and effort of patching every id scored above a threshold.

    An observation is one daily score of an id that is not listed yet; it is a hit if the
    id is listed within ``days`` days. Scores of the last ``days`` days before the newest
    catalog file are left out, as their outcome is still open, and so are ids whose listing
    has no trusted date. A share of nothing is NULL.

    One pass over the history counts observations and hits by the highest threshold they
    reach; the rows of all thresholds are running sums over these ten counts.
    """
    files = p.landing.catalog_files.where(matches_glob("source_file", vulns.CATALOG_PATTERN))
    newest = files.select(F.max(utc_date("modified_at"))).scalar()
    settled = score_history(p).where(F.col("score_date") <= F.date_sub(newest, days))

    checkpoint_dir(p.catalog_typed.sparkSession)
    listed = ever_listed(p).withColumn("_listed", F.lit(True)).checkpoint(eager=True)
    added_after = F.datediff("date_added", "score_date")
    level = sum((F.col("epss_score") >= t / 100).cast("int") for t in THRESHOLDS)
    counts = (
        settled.join(listed, "cve_id", "left")
        .where(F.col("_listed").isNull() | (added_after > 0))
        .groupBy(level.alias("level"))
        .agg(F.count("*").alias("n"), F.count_if(added_after.between(1, days)).alias("hit"))
    )

    levels = p.catalog_typed.sparkSession.range(len(THRESHOLDS) + 1).select(F.col("id").cast("int").alias("level"))
    # Ten rows, whatever the size of the history.
    everything = Window.partitionBy()
    at_least = everything.orderBy(F.col("level").desc())
    sums = (
        levels.join(counts, "level", "left")
        .fillna(0, ["n", "hit"])
        .select(
            "level",
            F.sum("n").over(at_least).alias("flagged"),
            F.sum("hit").over(at_least).alias("hits"),
            F.sum("n").over(everything).alias("_n"),
            F.sum("hit").over(everything).alias("_hit"),
        )
        .where("level > 0")
    )
    percent = F.array(*[F.lit(t) for t in THRESHOLDS])
    return sums.select(
        F.get(percent, F.col("level") - 1).alias("threshold_percent"),
        "flagged",
        "hits",
        F.try_divide("flagged", "_n").alias("effort"),
        F.try_divide("hits", "_hit").alias("coverage"),
        F.try_divide("hits", "flagged").alias("efficiency"),
    ).orderBy("threshold_percent")


def likely_next_listings(p: VulnPipeline) -> DataFrame:
    """Trusted high scores of ids that no catalog file ever listed, highest first.

    ``high_since`` is the first day of the id's latest stretch of high daily scores; days
    without a score do not end a stretch. Ids that were listed once and later removed or
    quarantined are left out.
    """
    spark = p.scores_typed.sparkSession
    checkpoint_dir(spark)
    high = p.silver_scores.where(F.col("epss_score") >= vulns.HIGH_SCORE).select("cve_id", "epss_score", "score_date")
    listed = p.catalog_typed.where(F.col("cve_id").isNotNull()).select("cve_id")
    candidates = high.join(listed, "cve_id", "left_anti").checkpoint(eager=True)

    # One aggregate per id: the days of its high scores, at most one per score date, and its
    # last day below.
    is_high = F.col("epss_score") >= vulns.HIGH_SCORE
    stretches = (
        score_history(p, small_id_set(candidates))
        .join(candidates.select("cve_id"), "cve_id", "left_semi")
        .groupBy("cve_id")
        .agg(
            F.collect_list(F.when(is_high, F.col("score_date"))).alias("_high"),
            F.max(F.when(~is_high, F.col("score_date"))).alias("_below"),
        )
    )
    after = F.filter("_high", lambda day: F.col("_below").isNull() | (day > F.col("_below")))
    since = stretches.select("cve_id", F.array_min(after).alias("high_since"))
    return (
        candidates.join(since, "cve_id", "left")
        .select("cve_id", "epss_score", "score_date", "high_since")
        .orderBy(F.col("epss_score").desc(), F.col("cve_id").asc())
    )
