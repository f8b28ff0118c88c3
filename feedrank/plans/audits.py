"""Feed hygiene audits over landed files and the layers built from them.

The file manifests hold one row per landed file; comparisons between files run
as ordered windows over those manifests, whose size is bounded by the folder
listing. Row-level audits aggregate partially before every shuffle, so a row
repeated thousands of times in a file is combined where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrank.functions import canonical_id, capture, file_name, matches_glob, strict_date
from feedrank.operators import quality
from feedrank.plans import vulns
from feedrank.plans.pipeline import FILE_NUMBER, VulnPipeline, small_id_set
from feedrank.session import checkpoint_dir

VALID_ID = [r for r in vulns.CATALOG_RULES if r.name == "valid_cve_id"][0]


def catalog_layout_check(catalog_files: DataFrame) -> DataFrame:
    """Each catalog ``*.csv`` header against the expected twelve columns."""
    expected = F.array(*[F.lit(c) for c in vulns.CATALOG_COLUMNS])
    older = F.array(*[F.lit(c) for c in vulns.OLDER_LAYOUT_MISSING])
    files = catalog_files.where(matches_glob("source_file", vulns.CATALOG_PATTERN))
    checked = files.select(
        "source_file",
        F.size("header").cast("int").alias("column_count"),
        F.filter(expected, lambda c: ~F.array_contains(F.col("header"), c)).alias("missing_columns"),
        F.filter("header", lambda c: ~F.array_contains(expected, c)).alias("unexpected_columns"),
    )
    layout = (
        F.when((F.size("missing_columns") == 0) & (F.size("unexpected_columns") == 0), F.lit("current"))
        .when((F.col("missing_columns") == older) & (F.size("unexpected_columns") == 0), F.lit("older"))
        .otherwise(F.lit("unknown"))
    )
    return checked.withColumn("layout", layout)


def cve_id_normalization(p: VulnPipeline) -> DataFrame:
    """Each distinct raw id text per feed with its normalised form and validity."""

    def audit(df: DataFrame, raw: str, feed: str) -> DataFrame:
        counts = df.groupBy(F.col(raw).alias("raw_id")).agg(F.count("*").alias("occurrences"))
        normal = counts.withColumn("cve_id", canonical_id("raw_id"))
        return normal.select(
            F.lit(feed).alias("feed"),
            "raw_id",
            "cve_id",
            VALID_ID.passed().alias("is_valid"),
            "occurrences",
        )

    return audit(p.bronze_catalog, "cveID", "kev").unionByName(audit(p.bronze_scores, "cve", "epss"))


def _count_by_file(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(F.col("_source_file").alias("source_file")).agg(F.count("*").alias(name))


def file_row_audit(p: VulnPipeline) -> DataFrame:
    """Per landed file: rows read, rows chosen as latest, rows kept and quarantined."""

    def audit(files, entries, cleaned, rules, pattern, feed) -> DataFrame:
        out = files.select(
            "source_file", matches_glob("source_file", pattern).alias("matches_pattern")
        )
        # Kept rows are counted among the chosen ones, so that the latest are looked for once.
        passed = quality.all_pass(quality.drop_rules(rules))
        chosen = cleaned.groupBy(F.col("_source_file").alias("source_file")).agg(
            F.count("*").alias("chosen_rows"), F.count_if(passed).alias("kept_rows")
        )
        for part in (_count_by_file(entries, "raw_rows"), chosen):
            out = out.join(part, "source_file", "left")
        zero = F.lit(0).cast("bigint")
        return out.select(
            F.lit(feed).alias("feed"),
            "source_file",
            "matches_pattern",
            F.coalesce("raw_rows", zero).alias("raw_rows"),
            F.coalesce("chosen_rows", zero).alias("chosen_rows"),
            F.coalesce("kept_rows", zero).alias("kept_rows"),
            (F.coalesce("chosen_rows", zero) - F.coalesce("kept_rows", zero)).alias("quarantined_rows"),
        )

    land = p.landing
    return audit(
        land.catalog_files, land.catalog_entries, p.catalog_cleaned, vulns.CATALOG_RULES,
        vulns.CATALOG_PATTERN, "kev",
    ).unionByName(
        audit(
            land.score_files, land.score_entries, p.scores_cleaned, vulns.SCORE_RULES,
            vulns.SCORE_PATTERN, "epss",
        )
    )


def duplicate_raw_rows(catalog_entries: DataFrame, score_entries: DataFrame) -> DataFrame:
    """Groups of rows equal in every column within one file (two or more rows)."""

    def dupes(df: DataFrame, raw: str, feed: str) -> DataFrame:
        grouped = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        return grouped.where(F.col("copies") >= 2).select(
            F.lit(feed).alias("feed"),
            F.col("_source_file").alias("source_file"),
            F.col(raw).alias("raw_id"),
            "copies",
        )

    return dupes(catalog_entries, "cveID", "kev").unionByName(dupes(score_entries, "cve", "epss"))


def conflicting_repeats(catalog_entries: DataFrame, score_entries: DataFrame) -> DataFrame:
    """Ids listed more than once in one file with differing values."""

    def conflicts(df: DataFrame, raw: str, feed: str) -> DataFrame:
        others = [c for c in df.columns if c not in (raw, "_source_file")]
        keyed = df.withColumn("cve_id", canonical_id(raw)).where(F.col("cve_id").isNotNull())
        combos = keyed.groupBy("_source_file", "cve_id", *others).agg(F.count("*").alias("n"))
        per_id = combos.groupBy("_source_file", "cve_id").agg(
            F.count("*").alias("variants"), F.sum("n").alias("rows")
        )
        return per_id.where(F.col("variants") >= 2).select(
            F.lit(feed).alias("feed"),
            F.col("_source_file").alias("source_file"),
            "cve_id",
            "variants",
            F.col("rows").cast("bigint").alias("rows"),
        )

    return conflicts(catalog_entries, "cveID", "kev").unionByName(conflicts(score_entries, "cve", "epss"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def _dated_score_files(p: VulnPipeline) -> DataFrame:
    """Score files read by the bronze ingest with their landing time and score date."""
    files = p.landing.score_files.where(matches_glob("source_file", vulns.SCORE_PATTERN))
    return files.select("source_file", "landed_at").join(p.score_file_attributes, "source_file")


def _out_of_order(files: DataFrame, later: str, earlier: str) -> DataFrame:
    """Files with a smaller ``earlier`` value among those of a later ``later`` date, and how many.

    A running minimum from the latest date back finds these files; only they, usually
    few, are then compared with the others.
    """
    after = Window.orderBy(-F.unix_date(later)).rangeBetween(Window.unboundedPreceding, -1)
    found = files.withColumn("_least", F.min(earlier).over(after)).where(F.col("_least") < F.col(earlier))
    others = files.select(F.col(later).alias("_later"), F.col(earlier).alias("_earlier"))
    return (
        found.drop("_least")
        .join(others, (F.col("_later") > F.col(later)) & (F.col("_earlier") < F.col(earlier)))
        .groupBy(*files.columns)
        .agg(F.count("*").alias("_count"))
    )


def late_score_files(p: VulnPipeline) -> DataFrame:
    """Score files that landed after a file for a later score date."""
    dated = _dated_score_files(p).where(F.col("score_date").isNotNull())
    return _out_of_order(dated, "score_date", "landed_at").select(
        "source_file",
        "score_date",
        "landed_at",
        F.datediff(utc_date(F.col("landed_at")), F.col("score_date")).cast("int").alias("days_late"),
        F.col("_count").alias("landed_after"),
    )


def model_version_spans(p: VulnPipeline) -> DataFrame:
    """Per model version (NULL included): first and last score date, files and days."""
    return p.score_file_attributes.groupBy("model_version").agg(
        F.min("score_date").alias("first_score_date"),
        F.max("score_date").alias("last_score_date"),
        F.count("*").alias("files"),
        F.countDistinct("score_date").alias("score_days"),
    )


def missing_score_days(p: VulnPipeline) -> DataFrame:
    """Calendar days between the first and last score date with no dated file read."""
    attrs = p.score_file_attributes
    bounds = attrs.agg(
        F.min("score_date").alias("first"),
        F.max("score_date").alias("last"),
        F.count_if(F.col("score_date").isNull()).alias("undated_files"),
    )
    days = bounds.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last")).alias("missing_date"), "undated_files"
    )
    present = attrs.where(F.col("score_date").isNotNull()).select(F.col("score_date").alias("missing_date"))
    return days.join(present, "missing_date", "left_anti").select(
        "missing_date", F.col("undated_files").cast("bigint").alias("undated_files")
    )


def _unit_interval(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & F.col(c).between(0, 1)


def percentile_check(p: VulnPipeline, tolerance: float = 0.005) -> DataFrame:
    """Per score file: stated percentiles versus the share of ids scored at or below.

    Each file's candidate ids are reduced to one row per id (largest score) by
    a partial aggregate; the share at or below a score comes from a running sum
    over the file's distinct score values, not from a window over all its rows.
    """
    typed = p.bronze_scores.select(
        "_source_file",
        canonical_id("cve").alias("cve_id"),
        F.col("epss").try_cast("double").alias("e"),
        F.col("percentile").try_cast("double").alias("pct"),
    )
    candidates = typed.where(VALID_ID.passed() & _unit_interval("e") & _unit_interval("pct"))
    kept = candidates.groupBy("_source_file", "cve_id").agg(
        F.max(F.struct("e", "pct")).alias("best")
    ).select("_source_file", "cve_id", "best.e", "best.pct")
    values = kept.groupBy("_source_file", "e").agg(F.count("*").alias("n"))
    running = Window.partitionBy("_source_file").orderBy("e").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("_source_file")
    shares = values.select(
        "_source_file", "e", (F.sum("n").over(running) / F.sum("n").over(whole)).alias("expected")
    )
    diffs = kept.join(shares, ["_source_file", "e"]).withColumn(
        "diff", F.abs(F.col("pct") - F.col("expected"))
    )
    stats = diffs.groupBy("_source_file").agg(
        F.count("*").alias("rows_checked"),
        F.count_if(F.col("diff") > tolerance).alias("mismatches"),
        F.max("diff").alias("max_abs_diff"),
    )
    files = p.landing.score_files.where(matches_glob("source_file", vulns.SCORE_PATTERN)).select(
        F.col("source_file").alias("_source_file")
    )
    zero = F.lit(0).cast("bigint")
    return files.join(stats, "_source_file", "left").select(
        F.col("_source_file").alias("source_file"),
        F.coalesce("rows_checked", zero).alias("rows_checked"),
        F.coalesce("mismatches", zero).alias("mismatches"),
        "max_abs_diff",
    )


def catalog_file_order_check(catalog_files: DataFrame) -> DataFrame:
    """Catalog files whose modification time disagrees with the date in their name."""
    files = catalog_files.where(matches_glob("source_file", vulns.CATALOG_PATTERN)).select(
        "source_file",
        strict_date(capture(file_name("source_file"), r"([0-9]{4}-[0-9]{2}-[0-9]{2})")).alias("name_date"),
        "modified_at",
    )
    named = files.where(F.col("name_date").isNotNull())
    counted = _out_of_order(named, "name_date", "modified_at")
    zero = F.lit(0).cast("bigint")
    out = files.join(counted.select("source_file", "_count"), "source_file", "left")
    return out.select(
        "source_file",
        "name_date",
        "modified_at",
        (F.coalesce("_count", zero) > 0).alias("out_of_order"),
        F.coalesce("_count", zero).alias("newer_named_files"),
    )


def cve_lineage(p: VulnPipeline) -> DataFrame:
    """For each trusted entry: the catalog files that mention it and how many score files do."""
    kev_files = (
        p.catalog_typed.where(F.col("cve_id").isNotNull())
        .groupBy("cve_id", "_source_file")
        .agg(F.max("_file_modified_at").alias("modified"))
    )
    kev = kev_files.groupBy("cve_id").agg(
        F.array_sort(F.collect_list("_source_file")).alias("catalog_files"),
        F.min("modified").alias("first_seen_at"),
        F.max("modified").alias("last_seen_at"),
    )
    checkpoint_dir(p.catalog_typed.sparkSession)
    trusted = p.silver_catalog.select("cve_id", F.col("_source_file").alias("chosen_file")).checkpoint(eager=True)
    # Only scores of trusted entries are counted, so the others are left out first.
    ids = small_id_set(trusted)
    epss = (
        p.scores_numbered_in_place.join(trusted if ids is None else ids, "cve_id", "left_semi")
        .select("cve_id", FILE_NUMBER)
        .distinct()
        .groupBy("cve_id")
        .agg(F.count("*").alias("score_files"))
    )
    return (
        trusted
        .join(kev, "cve_id", "left")
        .join(epss, "cve_id", "left")
        .select(
            "cve_id",
            "catalog_files",
            "first_seen_at",
            "last_seen_at",
            "chosen_file",
            F.coalesce("score_files", F.lit(0)).cast("bigint").alias("score_files"),
        )
    )
