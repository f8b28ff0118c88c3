"""Reports over the silver, quarantine and gold layers.

Each function takes DataFrames of the pipeline and returns a DataFrame; none
collects data to the driver. Aggregates are partial per task before their
shuffle, so a vendor or weakness holding a large share of rows is combined
map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.functions import exact_mean, round_half_up
from feedrank.operators import quality
from feedrank.operators.ranking import top_k
from feedrank.plans import vulns
from feedrank.plans.pipeline import risk_order


def _flag_count(c: Column) -> Column:
    """Sum of a boolean flag; NULL when every flag is NULL."""
    return F.sum(c.cast("bigint"))


def _true_count(c: Column) -> Column:
    """Number of rows where the condition is true (NULL counts as 0)."""
    return F.sum(F.when(c, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def vendor_summary(enriched: DataFrame) -> DataFrame:
    """Per vendor: count, exact rounded mean and top score, ransomware, past due, latest."""
    return enriched.groupBy("vendor_project").agg(
        F.count("*").alias("exploited_vuln_count"),
        exact_mean("epss_score", 5).alias("avg_epss_score"),
        F.max("epss_score").alias("max_epss_score"),
        _flag_count(F.col("known_ransomware_use")).alias("ransomware_vuln_count"),
        _flag_count(F.col("is_past_due")).alias("past_due_count"),
        F.max("date_added").alias("latest_date_added"),
    )


def kpi_overview(enriched: DataFrame) -> DataFrame:
    """One row of headline figures; on an empty list the counts other than total are NULL."""
    return enriched.agg(
        F.count("*").alias("total_kev_cves"),
        _true_count(F.col("known_ransomware_use")).alias("ransomware_cves"),
        _true_count(F.col("is_past_due")).alias("past_due_cves"),
        _true_count(F.col("epss_score") >= vulns.HIGH_SCORE).alias("high_epss_cves"),
        F.max("epss_score_date").alias("epss_as_of"),
    )


def top_riskiest(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` entries to patch first, scores rounded half up to 4 places.

    The ranks equal those of the full ranked list because the order is total;
    only ``k`` rows are ever brought together.
    """
    head = top_k(enriched, risk_order(), k, rank_col="risk_rank")
    return head.select(
        "risk_rank",
        "cve_id",
        "vendor_project",
        "product",
        "vulnerability_name",
        round_half_up("epss_score", 4).alias("epss_score"),
        round_half_up("epss_percentile", 4).alias("epss_percentile"),
        "known_ransomware_use",
        "date_added",
        "due_date",
        "days_since_added",
        "is_past_due",
    ).orderBy("risk_rank")


def top_vendors(summary: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` vendors with most entries; ties by vendor name, NULL vendor last."""
    order = [
        F.col("exploited_vuln_count").desc(),
        F.col("vendor_project").asc_nulls_last(),
    ]
    return top_k(summary, order, k).select(
        "vendor_project",
        "exploited_vuln_count",
        "ransomware_vuln_count",
        "past_due_count",
        "avg_epss_score",
        "max_epss_score",
    ).orderBy(*order)


def monthly_additions(enriched: DataFrame) -> DataFrame:
    """Additions per calendar month (months without additions are absent)."""
    month = F.date_trunc("month", F.col("date_added").cast("timestamp")).alias("month_added")
    return (
        enriched.groupBy(month)
        .agg(
            F.count("*").alias("cves_added"),
            _true_count(F.col("known_ransomware_use")).alias("ransomware_cves_added"),
        )
        .orderBy("month_added")
    )


def quarantine_by_rule(kev_quarantine: DataFrame, epss_quarantine: DataFrame) -> DataFrame:
    """Violations per feed and drop rule across both quarantine tables."""
    return quality.violations({"kev": kev_quarantine, "epss": epss_quarantine})


def rule_metrics(catalog_cleaned: DataFrame, scores_cleaned: DataFrame) -> DataFrame:
    """Pass and fail counts of all eight rules over every cleaned row of each feed."""
    return quality.rule_metrics(catalog_cleaned, vulns.CATALOG_RULES, "kev").unionByName(
        quality.rule_metrics(scores_cleaned, vulns.SCORE_RULES, "epss")
    )


def rule_flags(catalog_cleaned: DataFrame, scores_cleaned: DataFrame) -> DataFrame:
    """Every cleaned row of both feeds with all the rules (drop and warn) it violates."""

    def flags(df: DataFrame, feed: str, rules) -> DataFrame:
        return df.select(
            F.lit(feed).alias("feed"),
            "cve_id",
            "_source_file",
            quality.failed_rules(rules).alias("failed_rules"),
        )

    return flags(catalog_cleaned, "kev", vulns.CATALOG_RULES).unionByName(
        flags(scores_cleaned, "epss", vulns.SCORE_RULES)
    )


def _show(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("NULL"))


# Readable notes on the values behind each warn rule.
_WARN_DETAIL = {
    "vendor_not_null": lambda: F.concat(F.lit("vendor_project is "), _show("vendor_project")),
    "due_date_after_added": lambda: F.concat(
        F.lit("due_date "), _show("due_date"), F.lit(" is before date_added "), _show("date_added")
    ),
    "percentile_between_0_and_1": lambda: F.concat(
        F.lit("epss_percentile "), _show("epss_percentile"), F.lit(" is outside [0, 1]")
    ),
    "score_date_not_null": lambda: F.concat(
        F.lit("score_date is NULL in "), _show("_source_file")
    ),
}


def warn_violations(silver_catalog: DataFrame, silver_scores: DataFrame) -> DataFrame:
    """Trusted rows breaking a warn rule: one row per (feed, id, rule) with a note."""

    def explode(df: DataFrame, feed: str, rules) -> DataFrame:
        warns = quality.warn_rules(rules)
        entries = [
            F.when(~r.passed(), F.struct(F.lit(r.name).alias("rule"), _WARN_DETAIL[r.name]().alias("detail")))
            for r in warns
        ]
        return df.select(
            F.lit(feed).alias("feed"),
            "cve_id",
            F.explode(F.array_compact(F.array(*entries))).alias("v"),
        ).select("feed", "cve_id", "v.rule", "v.detail")

    return explode(silver_catalog, "kev", vulns.CATALOG_RULES).unionByName(
        explode(silver_scores, "epss", vulns.SCORE_RULES)
    )


def unscored_entries(risk_ranked: DataFrame, scores_cleaned: DataFrame) -> DataFrame:
    """Ranked entries without a score, and whether their latest score was quarantined."""
    cleaned_ids = scores_cleaned.where(F.col("cve_id").isNotNull()).select(
        "cve_id", F.lit(True).alias("_seen")
    )
    unscored = risk_ranked.where(F.col("epss_score").isNull())
    return unscored.join(cleaned_ids, "cve_id", "left").select(
        "cve_id",
        "vendor_project",
        "date_added",
        "risk_rank",
        F.when(F.col("_seen"), F.lit("quarantined")).otherwise(F.lit("never_scored")).alias("reason"),
    )


def stale_scores(risk_ranked: DataFrame) -> DataFrame:
    """Scored entries whose score date is older than the newest score date."""
    # A scalar subquery: Spark computes the one value first and inlines it.
    newest = risk_ranked.select(F.max("epss_score_date")).scalar()
    return risk_ranked.where(
        F.col("epss_score").isNotNull()
        & (F.col("epss_score_date").isNull() | (F.col("epss_score_date") < newest))
    ).select(
        "cve_id",
        "risk_rank",
        "epss_score",
        "epss_score_date",
        F.datediff(newest, F.col("epss_score_date")).cast("int").alias("days_behind"),
    )


def score_coverage(silver_catalog: DataFrame, silver_scores: DataFrame) -> DataFrame:
    """One row: catalog ids, how many are scored, scored ids, scores outside the catalog."""
    kev = silver_catalog.select("cve_id", F.lit(True).alias("_in_kev"))
    epss = silver_scores.select("cve_id", F.lit(True).alias("_in_epss"))
    both = kev.join(epss, "cve_id", "full")
    counts = both.agg(
        _true_count(F.col("_in_kev")).alias("catalog_ids"),
        _true_count(F.col("_in_kev") & F.col("_in_epss")).alias("scored_catalog_ids"),
        _true_count(F.col("_in_epss")).alias("scored_ids"),
        _true_count(F.col("_in_epss") & F.col("_in_kev").isNull()).alias("scores_outside_catalog"),
    )
    return counts.select(
        F.coalesce("catalog_ids", F.lit(0)).cast("bigint").alias("catalog_ids"),
        F.coalesce("scored_catalog_ids", F.lit(0)).cast("bigint").alias("scored_catalog_ids"),
        F.coalesce("scored_ids", F.lit(0)).cast("bigint").alias("scored_ids"),
        F.coalesce("scores_outside_catalog", F.lit(0)).cast("bigint").alias("scores_outside_catalog"),
        F.when(
            F.coalesce("catalog_ids", F.lit(0)) > 0,
            F.col("scored_catalog_ids") / F.col("catalog_ids"),
        ).cast("double").alias("coverage"),
    )


def overdue_backlog(risk_ranked: DataFrame, as_of: Column) -> DataFrame:
    """Past-due entries, longest overdue first."""
    return (
        risk_ranked.where(F.col("is_past_due"))
        .select(
            "cve_id",
            "vendor_project",
            "due_date",
            F.datediff(as_of, F.col("due_date")).cast("int").alias("days_overdue"),
            "epss_score",
            "known_ransomware_use",
            "risk_rank",
        )
        .orderBy(F.col("days_overdue").desc(), F.col("risk_rank").asc())
    )


def high_score_watchlist(risk_ranked: DataFrame) -> DataFrame:
    """Entries with a score at or above the high-score threshold, by rank."""
    return (
        risk_ranked.where(F.col("epss_score") >= vulns.HIGH_SCORE)
        .select(
            "risk_rank",
            "cve_id",
            "vendor_project",
            "epss_score",
            "epss_score_date",
            "known_ransomware_use",
            "is_past_due",
        )
        .orderBy("risk_rank")
    )


def due_within_window(risk_ranked: DataFrame, as_of: Column, window_days: int) -> DataFrame:
    """Entries not yet past due whose deadline is within ``window_days`` of the as-of date."""
    due = F.col("due_date")
    return (
        risk_ranked.where((due >= as_of) & (due <= F.date_add(as_of, window_days)))
        .select(
            "cve_id",
            "vendor_project",
            "due_date",
            F.datediff(due, as_of).cast("int").alias("days_left"),
            "epss_score",
            "known_ransomware_use",
            "risk_rank",
        )
        .orderBy(F.col("due_date").asc(), F.col("risk_rank").asc())
    )


def cwe_frequency(enriched: DataFrame) -> DataFrame:
    """Per weakness id: entries listing it, ransomware links and exact rounded mean score."""
    items = enriched.select(
        "cve_id",
        "known_ransomware_use",
        "epss_score",
        F.explode(F.array_distinct("cwes")).alias("cwe"),
    )
    return items.groupBy("cwe").agg(
        F.count("*").alias("cve_count"),
        _true_count(F.col("known_ransomware_use")).alias("ransomware_count"),
        exact_mean("epss_score", 5).alias("avg_epss_score"),
    )


def fold_name(c: Column) -> Column:
    """Lower-case and collapse every run of Unicode white space to one space, trimmed."""
    collapsed = F.regexp_replace(F.lower(c), r"\p{IsWhite_Space}+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def vendor_name_variants(silver_catalog: DataFrame) -> DataFrame:
    """Distinct vendor names that fold to a form shared with another distinct name."""
    names = (
        silver_catalog.where(F.col("vendor_project").isNotNull())
        .groupBy("vendor_project")
        .agg(F.count("*").alias("cve_count"))
        .withColumn("folded", fold_name(F.col("vendor_project")))
    )
    shared = (
        names.groupBy("folded")
        .agg(F.count("*").alias("_names"))
        .where(F.col("_names") > 1)
        .select("folded")
    )
    return names.join(shared, "folded", "left_semi").select("folded", "vendor_project", "cve_count")


def entry_age_buckets(risk_ranked: DataFrame) -> DataFrame:
    """Entries by age since addition and past-due state, split by score."""
    age = F.col("days_since_added")
    band = (
        F.when(age < 0, "future")
        .when(age <= 30, "0-30")
        .when(age <= 90, "31-90")
        .when(age <= 180, "91-180")
        .when(age <= 365, "181-365")
        .otherwise("over 365")
    )
    score = F.col("epss_score")
    return risk_ranked.groupBy(band.alias("age_band"), "is_past_due").agg(
        F.count("*").alias("cves"),
        F.count_if(score >= vulns.HIGH_SCORE).alias("high_epss_cves"),
        F.count_if(score < vulns.HIGH_SCORE).alias("lower_epss_cves"),
        F.count_if(score.isNull()).alias("unscored_cves"),
    )
