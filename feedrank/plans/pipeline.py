"""Bronze, silver and gold for the vulnerability feeds, as lazy DataFrames.

``VulnPipeline`` holds one landing and one run clock and derives every layer
from them on first use, so jobs that need several layers share one plan:

    bronze: raw text rows of every matching file, with lineage
    cleaned: typed rows, one per id (newest file wins), NULL ids kept apart
    silver / quarantine: the two sides of the drop rules
    gold: catalog entries enriched with their latest score, ranked, rolled up
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrank.functions import matches_glob, strict_date
from feedrank.operators import quality
from feedrank.operators.latest import latest
from feedrank.operators.ranking import global_rank
from feedrank.plans import vulns
from feedrank.session import RunClock, checkpoint_dir
from feedrank.sources.attributes import chosen_comment_lines, score_file_attributes
from feedrank.sources.landed import Landing, spread

# Largest id set broadcast to filter score rows before their shuffle (about
# 50 MB of ids); a larger catalog is joined without the filter.
MAX_BROADCAST_IDS = 1_000_000

# Catalog columns of the ranked list; descriptions and notes stay in silver.
ENRICHED_COLUMNS = (
    "cve_id",
    "vendor_project",
    "product",
    "vulnerability_name",
    "date_added",
    "due_date",
    "known_ransomware_use",
    "cwes",
)


# Columns of the ranked list, in table order.
RANKED_COLUMNS = (
    "risk_rank",
    "cve_id",
    "vendor_project",
    "product",
    "vulnerability_name",
    "date_added",
    "due_date",
    "days_since_added",
    "is_past_due",
    "known_ransomware_use",
    "epss_score",
    "epss_percentile",
    "epss_score_date",
    "cwes",
)


def catalog_order() -> list[Column]:
    """Recency of a catalog row: newest file time, then greatest path."""
    return [
        F.col("_file_modified_at").desc_nulls_last(),
        F.col("_source_file").desc_nulls_last(),
    ]


def score_ties() -> list[Column]:
    """Choice among rows of one id in one file: the largest possible score, then percentile."""
    possible = F.when(F.col("epss_score").between(0, 1), F.col("epss_score"))
    return [
        possible.desc_nulls_last(),
        F.col("epss_score").desc_nulls_last(),
        F.col("epss_percentile").desc_nulls_last(),
    ]


# Columns that the orders of score rows below already use.
SCORE_ORDER_NAMES = ("score_date", "_file_modified_at", "_source_file", "epss_score", "epss_percentile")


def score_order() -> list[Column]:
    """Recency of a score row: latest score date, then file time, then path, then ``score_ties``."""
    return [F.col("score_date").desc_nulls_last(), *daily_score_order()]


def daily_score_order() -> list[Column]:
    """Recency among the score rows of one day: file time, then path, then ``score_ties``."""
    return [
        F.col("_file_modified_at").desc_nulls_last(),
        F.col("_source_file").desc_nulls_last(),
        *score_ties(),
    ]


# The place of a score row's file in the order of score dates, file times and paths.
FILE_NUMBER = "_file_number"
# Columns that ``newest_file_order`` and the score date settle.
NUMBERED_ORDER_NAMES = (FILE_NUMBER, "score_date", "epss_score", "epss_percentile")


def newest_file_order() -> list[Column]:
    """``score_order`` for rows that carry the number of their file."""
    return [F.col(FILE_NUMBER).desc(), *score_ties()]


def risk_order() -> list[Column]:
    """Patch priority: highest score, then newest addition, then id."""
    return [
        F.col("epss_score").desc_nulls_last(),
        F.col("date_added").desc_nulls_last(),
        F.col("cve_id").asc_nulls_last(),
    ]


def small_id_set(df: DataFrame) -> DataFrame | None:
    """The ``cve_id`` column of a stored table for a broadcast, or None if counted too large."""
    if df.count() > MAX_BROADCAST_IDS:
        return None
    return F.broadcast(df.select("cve_id"))


def conform(df: DataFrame, fields: list[tuple[str, Column]], keep: tuple[str, ...]) -> DataFrame:
    """Project raw columns to typed, named columns in one ``select``."""
    return df.select(*[c.alias(name) for name, c in fields], *keep)


def bronze_catalog(landing: Landing, clock: RunClock, pattern: str = vulns.CATALOG_PATTERN) -> DataFrame:
    """Raw catalog rows of the files matching ``pattern``, with lineage."""
    files = landing.catalog_files.where(matches_glob("source_file", pattern)).select(
        F.col("source_file").alias("_source_file"),
        F.col("modified_at").alias("_file_modified_at"),
    )
    rows = landing.catalog_entries.join(files, "_source_file")
    return rows.select(
        *vulns.CATALOG_COLUMNS,
        "_source_file",
        "_file_modified_at",
        clock.run_ts_col().alias("_ingested_at"),
    )


def bronze_scores(landing: Landing, clock: RunClock, pattern: str = vulns.SCORE_PATTERN) -> DataFrame:
    """Raw score rows of the files matching ``pattern``, with lineage and attributes."""
    return bronze_scores_with_date(landing, clock, pattern).drop(PARSED_SCORE_DATE)


# The score date parsed once per file, carried next to the raw text.
PARSED_SCORE_DATE = "_score_date_value"


def bronze_scores_with_date(landing: Landing, clock: RunClock, pattern: str = vulns.SCORE_PATTERN) -> DataFrame:
    """Bronze score rows plus the file's score date already parsed.

    The date is a file attribute, so it is parsed in the per-file table (one
    row per file) instead of once per score row.
    """
    files = landing.score_files.where(matches_glob("source_file", pattern))
    per_file = _score_file_lineage(files, landing.score_heads).withColumn(
        PARSED_SCORE_DATE, strict_date(F.col("_score_date"))
    )
    rows = landing.score_entries.join(F.broadcast(per_file), "_source_file")
    return rows.select(
        *vulns.SCORE_COLUMNS,
        "_source_file",
        "_file_modified_at",
        clock.run_ts_col().alias("_ingested_at"),
        "_model_version",
        "_score_date",
        PARSED_SCORE_DATE,
    )


def _score_file_lineage(files: DataFrame, heads: DataFrame) -> DataFrame:
    """Per file: path, modification time and the raw attributes of its comment line."""
    chosen = chosen_comment_lines(heads.select("source_file", "line"))
    return files.join(F.broadcast(chosen), "source_file", "left").select(
        F.col("source_file").alias("_source_file"),
        F.col("modified_at").alias("_file_modified_at"),
        F.col("model_version").alias("_model_version"),
        F.col("score_date_text").alias("_score_date"),
    )


def with_deadlines(df: DataFrame, as_of: Column) -> DataFrame:
    """Age in days and past-due flag as of a date (a NULL due date is not past due)."""
    return df.withColumns(
        {
            "days_since_added": F.datediff(as_of, F.col("date_added")).cast("int"),
            "is_past_due": F.coalesce(F.col("due_date") < as_of, F.lit(False)),
        }
    )


class VulnPipeline:
    """All layers of one refresh over one landing, built lazily and shared."""

    def __init__(
        self,
        landing: Landing | None,
        clock: RunClock | None = None,
        collapse_null_keys: bool = False,
    ):
        """``collapse_null_keys`` keeps a single row for all rows without an id.

        By default every row whose id is missing is kept (and quarantined) on
        its own, so nothing is lost silently; collapsing gives one such row per
        feed, chosen by the same recency order as keyed rows.
        """
        self.landing = landing
        self.clock = clock or RunClock.resolve()
        self.collapse_null_keys = collapse_null_keys

    @classmethod
    def from_bronze(
        cls,
        bronze_catalog: DataFrame,
        bronze_scores: DataFrame,
        clock: RunClock | None = None,
        collapse_null_keys: bool = False,
    ) -> VulnPipeline:
        """Layers computed from bronze tables already stored, rather than from a landing."""
        layers = cls(None, clock, collapse_null_keys)
        layers.__dict__["bronze_catalog"] = bronze_catalog
        layers.__dict__["bronze_scores"] = bronze_scores
        return layers

    # bronze ---------------------------------------------------------------
    @cached_property
    def bronze_catalog(self) -> DataFrame:
        """Raw catalog rows of every matching snapshot file."""
        return bronze_catalog(self.landing, self.clock)

    @cached_property
    def bronze_scores(self) -> DataFrame:
        """Raw score rows of every matching file, with file attributes."""
        return bronze_scores(self.landing, self.clock)

    @cached_property
    def score_file_attributes(self) -> DataFrame:
        """One row per matching score file with its comment line and attributes."""
        files = self.landing.score_files.where(matches_glob("source_file", vulns.SCORE_PATTERN))
        return score_file_attributes(files, self.landing.score_heads)

    # cleaned --------------------------------------------------------------
    @cached_property
    def catalog_typed(self) -> DataFrame:
        """Every bronze catalog row cleaned, not yet deduplicated."""
        return conform(self.bronze_catalog, vulns.catalog_fields(), vulns.LINEAGE)

    @cached_property
    def scores_typed(self) -> DataFrame:
        """Every bronze score row cleaned, not yet deduplicated.

        Every row goes through cleaning, so a compact input is first redistributed over
        the cores (see ``sources.landed.spread``).
        """
        if self.landing is None:
            return conform(self.bronze_scores, vulns.score_fields(), vulns.LINEAGE)
        fields = dict(vulns.score_fields())
        fields["score_date"] = F.col(PARSED_SCORE_DATE)
        landing = replace(self.landing, score_entries=spread(self.landing.score_entries))
        return conform(bronze_scores_with_date(landing, self.clock), list(fields.items()), vulns.LINEAGE)

    @cached_property
    def score_files(self) -> DataFrame:
        """One row per score file: the columns all its cleaned rows share, and ``FILE_NUMBER``."""
        if self.landing is None:
            # Stored rows repeat what belongs to their file. The table is read for it once.
            checkpoint_dir(self.bronze_scores.sparkSession)
            files = self.bronze_scores.select(*vulns.LINEAGE, *vulns.SCORE_FILE_ATTRIBUTES).distinct()
            files = files.checkpoint(eager=True).withColumn("score_date", strict_date("_score_date"))
        else:
            landed = self.landing.score_files.where(matches_glob("source_file", vulns.SCORE_PATTERN))
            files = _score_file_lineage(landed, self.landing.score_heads).withColumns(
                {"_ingested_at": self.clock.run_ts_col(), "score_date": strict_date("_score_date")}
            )
        # As many rows as files have landed.
        names = ("score_date", "_file_modified_at", "_source_file", "_ingested_at", *vulns.SCORE_FILE_ATTRIBUTES)
        by_recency = Window.orderBy(*[F.col(c).asc_nulls_first() for c in names])
        return files.withColumn(FILE_NUMBER, F.row_number().over(by_recency))

    def _numbered_scores(self, redistribute: bool) -> DataFrame:
        shared = [*vulns.LINEAGE, *vulns.SCORE_FILE_ATTRIBUTES]
        if self.landing is None:
            rows = self.bronze_scores
        else:
            shared = ["_source_file"]
            rows = self.landing.score_entries
        rows = spread(rows) if redistribute else rows
        files = self.score_files.select(*[F.col(c).alias(f"_of{c}") for c in shared], FILE_NUMBER, "score_date")
        own_file = [F.col("_source_file") == F.col("_of_source_file")]
        own_file += [F.col(c).eqNullSafe(F.col(f"_of{c}")) for c in shared if c != "_source_file"]
        fields = dict(vulns.score_fields())
        values = [fields[c].alias(c) for c in ("cve_id", "epss_score", "epss_percentile")]
        return rows.join(F.broadcast(files), own_file).select(*values, "score_date", FILE_NUMBER)

    @cached_property
    def scores_numbered(self) -> DataFrame:
        """``scores_typed`` with the number of each row's file in place of that file's columns.

        Choosing the latest rows sorts every score row. These are a third as large, and
        ``with_file`` gives the chosen ones the other columns.
        """
        return self._numbered_scores(redistribute=True)

    @cached_property
    def scores_numbered_in_place(self) -> DataFrame:
        """The same rows without redistribution, for plans that filter them at the scan."""
        return self._numbered_scores(redistribute=False)

    def with_file(self, numbered: DataFrame) -> DataFrame:
        """Rows of ``scores_numbered`` with all columns of ``scores_typed``."""
        files = self.score_files.withColumnRenamed("_model_version", "model_version").drop("_score_date")
        names = [name for name, _ in vulns.score_fields()]
        return numbered.drop("score_date").join(F.broadcast(files), FILE_NUMBER).select(*names, *vulns.LINEAGE)

    @cached_property
    def catalog_latest(self) -> DataFrame:
        """One row per non-NULL id: the row of the most recently modified file."""
        return latest(
            self.catalog_typed,
            ["cve_id"],
            catalog_order(),
            order_names=["_file_modified_at", "_source_file"],
            keep_null_keys=False,
        )

    @cached_property
    def scores_latest(self) -> DataFrame:
        """One row per non-NULL id: the row of the latest score date."""
        return self._latest_scores(self.scores_numbered)

    def _latest_scores(self, numbered: DataFrame) -> DataFrame:
        order = newest_file_order()
        return self.with_file(latest(numbered, ["cve_id"], order, NUMBERED_ORDER_NAMES, keep_null_keys=False))

    def _cleaned(self, typed: DataFrame, order: list[Column], names: list[str]) -> DataFrame:
        if not self.collapse_null_keys:
            return latest(typed, ["cve_id"], order, names)
        # With a key that is never NULL, the rows without an id form one group.
        keyed = typed.withColumn("_group", F.coalesce("cve_id", F.lit("")))
        return latest(keyed, ["_group"], order, names).drop("_group")

    @cached_property
    def catalog_cleaned(self) -> DataFrame:
        """Latest row per id, plus every row whose id is NULL, each on its own."""
        return self._cleaned(self.catalog_typed, catalog_order(), ["_file_modified_at", "_source_file"])

    @cached_property
    def scores_cleaned(self) -> DataFrame:
        """Latest score row per id, plus every row whose id is NULL, each on its own."""
        return self.with_file(self._cleaned(self.scores_numbered, newest_file_order(), NUMBERED_ORDER_NAMES))

    # silver and quarantine -------------------------------------------------
    @cached_property
    def silver_catalog(self) -> DataFrame:
        """Cleaned catalog rows that pass the drop rules."""
        # A NULL id always fails valid_cve_id, so silver only needs the keyed rows;
        # they keep the hash partitioning on cve_id for the enrichment join.
        return quality.kept(self.catalog_latest, vulns.CATALOG_RULES)

    @cached_property
    def silver_scores(self) -> DataFrame:
        """Cleaned score rows that pass the drop rules."""
        return quality.kept(self.scores_latest, vulns.SCORE_RULES)

    @cached_property
    def catalog_quarantine(self) -> DataFrame:
        """Cleaned catalog rows that fail a drop rule, with the rules failed."""
        return quality.quarantined(
            self.catalog_cleaned, vulns.CATALOG_RULES, self.clock.run_ts_col()
        )

    @cached_property
    def score_quarantine(self) -> DataFrame:
        """Cleaned score rows that fail a drop rule, with the rules failed."""
        return quality.quarantined(
            self.scores_cleaned, vulns.SCORE_RULES, self.clock.run_ts_col()
        )

    # gold -----------------------------------------------------------------
    @cached_property
    def catalog_materialised(self) -> DataFrame:
        """The ranked columns of the silver catalog, stored once; the enrichment reads them twice."""
        checkpoint_dir(self.silver_catalog.sparkSession)
        return self.silver_catalog.select(*ENRICHED_COLUMNS).checkpoint(eager=True)

    @cached_property
    def catalog_scores(self) -> DataFrame:
        """Silver scores of catalog ids only, with an id filter applied before the shuffle.

        The latest score of an id depends only on that id's rows, so when the
        catalog's id set is small enough to broadcast (counted, not assumed),
        score rows are filtered to it map-side and only those are shuffled and
        deduplicated. Otherwise the full silver scores are used.
        """
        ids = small_id_set(self.catalog_materialised)
        if ids is None:
            return self.silver_scores
        chosen = self._latest_scores(self.scores_numbered_in_place.join(ids, "cve_id", "left_semi"))
        return quality.kept(chosen, vulns.SCORE_RULES)

    @cached_property
    def enriched(self) -> DataFrame:
        """Silver catalog with its latest trusted score and deadlines, unranked."""
        return enrich(self.catalog_materialised, self.catalog_scores, self.clock.as_of_col())

    @cached_property
    def risk_ranked(self) -> DataFrame:
        """The enriched catalog ranked 1..N in patch-priority order."""
        return rank_risk(self.enriched)

    @cached_property
    def vendor_summary(self) -> DataFrame:
        """Per-vendor rollup of the enriched catalog."""
        from feedrank.plans.reports import vendor_summary

        return vendor_summary(self.enriched)


def enrich(silver_catalog: DataFrame, silver_scores: DataFrame, as_of: Column) -> DataFrame:
    """Left-join each catalog entry to its latest score and add deadlines.

    Scores of ids outside the catalog are dropped; unscored entries stay with
    NULL scores. Both inputs are unique on cve_id, so the join has no hot key.
    """
    scores = silver_scores.select(
        "cve_id",
        "epss_score",
        "epss_percentile",
        F.col("score_date").alias("epss_score_date"),
    )
    joined = silver_catalog.select(*ENRICHED_COLUMNS).join(scores, "cve_id", "left")
    return with_deadlines(joined, as_of)


def rank_risk(enriched: DataFrame, group_by: tuple[str, ...] = ()) -> DataFrame:
    """Number entries 1..N in patch-priority order and project the gold columns."""
    ranked = global_rank(enriched, risk_order(), "risk_rank", group_by=group_by)
    return ranked.select(*group_by, *RANKED_COLUMNS)
