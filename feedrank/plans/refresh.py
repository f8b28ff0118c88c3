"""The full refresh: landed files to eight published tables.

Tables are written in dependency order, each fully replaced, and each layer is
computed from the table written before it, so lineage is cut at every layer
and a lost executor never recomputes more than one layer. One run timestamp
and one as-of date are resolved up front and used by every table.

A refresh stopped partway is recovered by running it again: every table is
recomputed from its upstream table and replaced, and tables left half-written
(``feedrank.state`` = ``writing``) are reported by ``table_states``.

``Refresh.run`` also refreshes chosen tables only, such as the score side after a new
daily file, from their upstream tables as stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.operators import quality
from feedrank.plans import vulns
from feedrank.plans.pipeline import VulnPipeline, enrich, rank_risk
from feedrank.plans.reports import vendor_summary
from feedrank.session import RunClock, checkpoint_dir
from feedrank.sinks.tables import TableSpec, append, publish, table_state
from feedrank.sources.landed import Landing

KEV_RAW = TableSpec(
    "bronze.kev_raw",
    "Raw rows of every catalog snapshot file, values as landed, with file lineage",
    "bronze",
)
EPSS_RAW = TableSpec(
    "bronze.epss_raw",
    "Raw rows of every score file, values as landed, with lineage and file attributes",
    "bronze",
)
KEV = TableSpec(
    "silver.kev",
    "Trusted catalog: one row per vulnerability id from the newest file, passing the drop rules",
    "silver",
)
EPSS = TableSpec(
    "silver.epss",
    "Trusted latest exploit score per vulnerability id, passing the drop rules",
    "silver",
)
KEV_QUARANTINE = TableSpec(
    "silver.kev_quarantine",
    "Catalog rows removed by the drop rules, with the rules they failed",
    "quarantine",
)
EPSS_QUARANTINE = TableSpec(
    "silver.epss_quarantine",
    "Score rows removed by the drop rules, with the rules they failed",
    "quarantine",
)
KEV_RISK_RANKED = TableSpec(
    "gold.kev_risk_ranked",
    "Patch priority list: exploited vulnerabilities ranked by exploit score and recency",
    "gold",
    vulns.RISK_RANKED_COLUMNS,
    vulns.TABLE_TAGS["kev_risk_ranked"],
    {col: tags for (table, col), tags in vulns.COLUMN_TAGS.items() if table == "kev_risk_ranked"},
)
VENDOR_SUMMARY = TableSpec(
    "gold.vendor_summary",
    "Per-vendor rollup of the patch priority list",
    "gold",
    vulns.VENDOR_SUMMARY_COLUMNS,
    vulns.TABLE_TAGS["vendor_summary"],
)

EPSS_HISTORY = TableSpec(
    "silver.epss_history",
    "Daily score facts: one trusted score per vulnerability id and score date",
    "silver",
    partition_by=("score_date",),
)
EPSS_HISTORY_QUARANTINE = TableSpec(
    "silver.epss_history_quarantine",
    "Daily scores removed by the drop rules; a later file can still replace them",
    "quarantine",
    partition_by=("score_date",),
)
KEV_HISTORY = TableSpec(
    "silver.kev_history",
    "Type-2 history of catalog entries across snapshot files",
    "silver",
)
QUALITY_METRICS = TableSpec(
    "silver.quality_metrics",
    "Pass and fail counts of every quality rule, one set per refresh run",
    "silver",
)
RULE_HISTORY = TableSpec(
    "silver.rule_failure_history",
    "Quality-rule failure rates per refresh run, appended run by run",
    "silver",
)

TABLES = (KEV_RAW, EPSS_RAW, KEV, KEV_QUARANTINE, EPSS, EPSS_QUARANTINE, KEV_RISK_RANKED, VENDOR_SUMMARY)
GOLD = (KEV_RISK_RANKED, VENDOR_SUMMARY)
NAMES = tuple(spec.name for spec in TABLES)

# The stored tables that each table is computed from. Bronze tables read the landed files.
UPSTREAM = {
    KEV_RAW.name: (),
    EPSS_RAW.name: (),
    KEV.name: (KEV_RAW.name,),
    KEV_QUARANTINE.name: (KEV_RAW.name,),
    EPSS.name: (EPSS_RAW.name,),
    EPSS_QUARANTINE.name: (EPSS_RAW.name,),
    KEV_RISK_RANKED.name: (KEV.name, EPSS.name),
    VENDOR_SUMMARY.name: (KEV.name, EPSS.name),
}


def warehouse_root(spark: SparkSession, root: str | None) -> str:
    """Where tables are written: ``root``, or the session's warehouse folder."""
    return root or spark.conf.get("spark.sql.warehouse.dir")


class Refresh:
    """One refresh run over a landing, writing under ``root`` (default: the warehouse)."""

    def __init__(
        self,
        spark: SparkSession,
        landing: Landing | None,
        clock: RunClock | None = None,
        root: str | None = None,
        bronze: tuple[DataFrame, DataFrame] | None = None,
    ):
        self.spark = spark
        self.landing = landing
        self.bronze = bronze
        self.clock = clock or RunClock.resolve()
        self.root = warehouse_root(spark, root)
        self.run_id = self.clock.run_ts.strftime("%Y%m%dT%H%M%S%f")
        self.metrics: list[dict] = []

    def _publish(self, df: DataFrame, spec: TableSpec) -> None:
        publish(self.spark, df, spec, self.root, self.run_id)

    def _landed(self) -> tuple[DataFrame, DataFrame]:
        """Every catalog and score row of the landing, as the bronze tables hold them."""
        if self.bronze is None:
            fresh = VulnPipeline(self.landing, self.clock)
            return fresh.bronze_catalog, fresh.bronze_scores
        kev, epss = self.bronze
        ts = self.clock.run_ts_col().alias("_ingested_at")
        return (
            kev.select(*vulns.CATALOG_COLUMNS, "_source_file", "_file_modified_at", ts),
            epss.select(
                *vulns.SCORE_COLUMNS, "_source_file", "_file_modified_at", ts, *vulns.SCORE_FILE_ATTRIBUTES
            ),
        )

    def write_bronze(self, names: Collection[str] = NAMES) -> None:
        """Replace the bronze tables among ``names`` with every row of the landing."""
        for rows, spec in zip(self._landed(), (KEV_RAW, EPSS_RAW), strict=True):
            if spec.name in names:
                self._publish(rows, spec)

    def write_silver(self, names: Collection[str] = NAMES) -> None:
        """Clean the stored bronze tables and replace the silver and quarantine tables among ``names``."""
        if {KEV.name, KEV_QUARANTINE.name} & set(names):
            self.write_catalog(self._stored_layers(KEV_RAW).catalog_cleaned, names)
        if {EPSS.name, EPSS_QUARANTINE.name} & set(names):
            self.write_scores(self._stored_layers(EPSS_RAW).scores_cleaned, names)
        if self.metrics:
            self.write_metrics()

    def _stored_layers(self, bronze: TableSpec) -> VulnPipeline:
        """Layers over a stored bronze table; those of the other feed are never read."""
        rows = self.spark.table(bronze.name)
        return VulnPipeline.from_bronze(rows, rows, self.clock)

    def write_catalog(self, cleaned: DataFrame, names: Collection[str] = NAMES) -> None:
        """Split the cleaned catalog into its silver and quarantine tables."""
        self._write_split(cleaned, vulns.CATALOG_RULES, "kev", KEV, KEV_QUARANTINE, names)

    def write_scores(self, cleaned: DataFrame, names: Collection[str] = NAMES) -> None:
        """Split the cleaned scores into their silver and quarantine tables."""
        self._write_split(cleaned, vulns.SCORE_RULES, "epss", EPSS, EPSS_QUARANTINE, names)

    def _write_split(
        self, cleaned, rules, feed: str, kept_spec: TableSpec, quarantine_spec: TableSpec, names: Collection[str]
    ) -> None:
        # The cleaned view feeds two tables and the rule counts; materialise
        # it once. The counts (every rule, drop and warn, over all cleaned
        # rows) are one aggregate over the materialised rows.
        checkpoint_dir(self.spark)
        shared = cleaned.checkpoint(eager=True)
        counts = quality.rule_metrics(shared, rules, feed).collect()
        self.metrics.extend(r.asDict() for r in counts)
        if kept_spec.name in names:
            self._publish(quality.kept(shared, rules), kept_spec)
        if quarantine_spec.name in names:
            self._publish(quality.quarantined(shared, rules, self.clock.run_ts_col()), quarantine_spec)

    def write_metrics(self) -> None:
        """Append this run's pass and fail counts to the metrics table."""
        append(self.spark, self.metrics_frame(), QUALITY_METRICS, self.root)

    def write_gold(self, names: Collection[str] = NAMES) -> None:
        """Rank and roll up the stored silver tables into the gold tables among ``names``."""
        if not {KEV_RISK_RANKED.name, VENDOR_SUMMARY.name} & set(names):
            return
        enriched = enrich(
            self.spark.table(KEV.name), self.spark.table(EPSS.name), self.clock.as_of_col()
        )
        if KEV_RISK_RANKED.name in names:
            self._publish(rank_risk(enriched), KEV_RISK_RANKED)
        if VENDOR_SUMMARY.name in names:
            self._publish(vendor_summary(enriched), VENDOR_SUMMARY)

    def run(self, names: Collection[str] = NAMES) -> None:
        """Replace the tables ``names`` (default: all eight).

        Whatever order the names come in, each table is written after those it is
        computed from, and from their rows as stored at that moment: tables that are not
        named keep their rows, comments and properties, also when they are now older than
        their upstream. Unknown names, and names whose upstream is neither stored nor named,
        are refused before anything is written.

        The pass and fail counts of every rule are appended to silver.quality_metrics, one
        set per run and refreshed feed.
        """
        unknown = sorted(set(names) - UPSTREAM.keys())
        if unknown:
            raise ValueError(f"no such table of the refresh: {', '.join(unknown)}")
        for name in names:
            for needed in UPSTREAM[name]:
                if needed not in names and not self.spark.catalog.tableExists(needed):
                    raise ValueError(f"{name} is computed from {needed}, which is not stored yet")
        self.write_bronze(names)
        self.write_silver(names)
        self.write_gold(names)

    def metrics_frame(self) -> DataFrame:
        """Pass and fail counts per rule counted during this run's silver writes."""
        schema = "feed string, rule string, severity string, passed_rows bigint, failed_rows bigint"
        rows = [(m["feed"], m["rule"], m["severity"], m["passed_rows"], m["failed_rows"]) for m in self.metrics]
        return self.spark.createDataFrame(rows, schema).withColumns(
            {"run_id": F.lit(self.run_id), "run_ts": self.clock.run_ts_col()}
        )


def table_states(spark: SparkSession) -> dict[str, str]:
    """State of each of the eight tables: complete, writing (half-written) or missing."""
    return {spec.name: table_state(spark, spec.name) for spec in TABLES}


def table_counts(spark: SparkSession) -> DataFrame:
    """One row per table with its row count, computed by Spark over the stored tables."""
    parts = [
        spark.table(spec.name).agg(F.count("*").alias("row_count")).select(
            F.lit(spec.name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for spec in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh(
    spark: SparkSession,
    landing: Landing,
    as_of: dt.date | str | None = None,
    run_ts: dt.datetime | None = None,
    root: str | None = None,
) -> Refresh:
    """Run a full refresh and return the finished run (tables written, metrics kept)."""
    run = Refresh(spark, landing, RunClock.resolve(as_of, run_ts), root)
    run.run()
    return run
