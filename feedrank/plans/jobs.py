"""One function per job: ``job(spark, tables_dir, **parameters) -> DataFrame``.

``tables_dir`` is a folder of landed-feed tables (see ``feedrank.sources.landed``).
Parameters such as ``as_of`` default to the run's own date; pass them to replay
or to compare runs. Jobs return lazy DataFrames; writing jobs say so.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from feedrank.plans import refresh as tables
from feedrank.plans import reports
from feedrank.plans.pipeline import VulnPipeline, small_id_set
from feedrank.session import RunClock, checkpoint_dir
from feedrank.sinks.tables import TableSpec, append, publish
from feedrank.sources.landed import Landing


def pipeline(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    run_ts: dt.datetime | None = None,
) -> VulnPipeline:
    """The lazily built layers of one refresh over the landing in ``tables_dir``."""
    return VulnPipeline(Landing.read(spark, tables_dir), RunClock.resolve(as_of, run_ts))


# bronze ---------------------------------------------------------------------
def _publish(spark: SparkSession, p: VulnPipeline, df: DataFrame, spec: TableSpec, root: str | None) -> DataFrame:
    """Write ``df`` as the table ``spec`` and return the table as stored."""
    run = tables.Refresh(spark, p.landing, p.clock, root)
    publish(spark, df, spec, run.root, run.run_id)
    return spark.table(spec.name)


def bronze_catalog_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write bronze.kev_raw: raw text rows of every catalog ``*.csv`` snapshot, with file lineage."""
    p = pipeline(spark, tables_dir)
    return _publish(spark, p, p.bronze_catalog, tables.KEV_RAW, root)


def bronze_score_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write bronze.epss_raw: raw text rows of every ``*.csv*`` score file, with lineage and attributes."""
    p = pipeline(spark, tables_dir)
    return _publish(spark, p, p.bronze_scores, tables.EPSS_RAW, root)


def score_file_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per score file: chosen comment line, model version and score date."""
    return pipeline(spark, tables_dir).score_file_attributes


# silver ---------------------------------------------------------------------
def catalog_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalog, one row per id from the newest file, NULL ids kept, before rules."""
    return pipeline(spark, tables_dir).catalog_cleaned


def scores_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed scores, one row per id from the latest score date, before rules."""
    return pipeline(spark, tables_dir).scores_cleaned


def _write_catalog(spark: SparkSession, tables_dir: str, root: str | None) -> None:
    """Write the silver and quarantine tables of the catalog together, and count every rule."""
    p = pipeline(spark, tables_dir)
    run = tables.Refresh(spark, p.landing, p.clock, root)
    run.write_catalog(p.catalog_cleaned)
    run.write_metrics()


def _write_scores(spark: SparkSession, tables_dir: str, root: str | None) -> None:
    """Write the silver and quarantine tables of the scores together, and count every rule."""
    p = pipeline(spark, tables_dir)
    run = tables.Refresh(spark, p.landing, p.clock, root)
    run.write_scores(p.scores_cleaned)
    run.write_metrics()


def silver_catalog(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write silver.kev, the trusted catalog: cleaned rows passing both drop rules."""
    _write_catalog(spark, tables_dir, root)
    return spark.table(tables.KEV.name)


def catalog_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write silver.kev_quarantine: cleaned catalog rows failing a drop rule, with the rules they failed."""
    _write_catalog(spark, tables_dir, root)
    return spark.table(tables.KEV_QUARANTINE.name)


def silver_scores(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write silver.epss, the trusted latest score per id: cleaned rows passing both drop rules."""
    _write_scores(spark, tables_dir, root)
    return spark.table(tables.EPSS.name)


def score_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write silver.epss_quarantine: cleaned score rows failing a drop rule, with the rules they failed."""
    _write_scores(spark, tables_dir, root)
    return spark.table(tables.EPSS_QUARANTINE.name)


# gold -----------------------------------------------------------------------
def risk_ranked(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, root: str | None = None
) -> DataFrame:
    """Write gold.kev_risk_ranked: every trusted entry with its latest score and global rank."""
    p = pipeline(spark, tables_dir, as_of)
    return _publish(spark, p, p.risk_ranked, tables.KEV_RISK_RANKED, root)


def vendor_summary(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, root: str | None = None
) -> DataFrame:
    """Write gold.vendor_summary: the per-vendor rollup of the ranked list."""
    p = pipeline(spark, tables_dir, as_of)
    return _publish(spark, p, p.vendor_summary, tables.VENDOR_SUMMARY, root)


# reports --------------------------------------------------------------------
def kpi_overview(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """One row of headline figures of the ranked list."""
    return reports.kpi_overview(pipeline(spark, tables_dir, as_of).enriched)


def top_20_riskiest(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The twenty entries to patch first, with rounded scores."""
    return reports.top_riskiest(pipeline(spark, tables_dir, as_of).enriched, 20)


def top_vendors(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The 25 vendors with the most exploited entries."""
    return reports.top_vendors(pipeline(spark, tables_dir, as_of).vendor_summary, 25)


def monthly_additions(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Catalog additions per calendar month, with ransomware-linked counts."""
    return reports.monthly_additions(pipeline(spark, tables_dir, as_of).enriched)


def quarantine_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per feed and drop rule across both quarantine tables."""
    p = pipeline(spark, tables_dir)
    return reports.quarantine_by_rule(p.catalog_quarantine, p.score_quarantine)


def rule_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass and fail counts of all eight quality rules."""
    p = pipeline(spark, tables_dir)
    return reports.rule_metrics(p.catalog_cleaned, p.scores_cleaned)


def rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned row of both feeds with the rules it violates."""
    p = pipeline(spark, tables_dir)
    return reports.rule_flags(p.catalog_cleaned, p.scores_cleaned)


def warn_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted rows breaking a warn rule, for follow-up."""
    p = pipeline(spark, tables_dir)
    return reports.warn_violations(p.silver_catalog, p.silver_scores)


def unscored_catalog_entries(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Ranked entries without a usable score, and why."""
    p = pipeline(spark, tables_dir, as_of)
    return reports.unscored_entries(p.risk_ranked, p.scores_cleaned)


def stale_scores(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Ranked entries whose score is older than the newest score date."""
    return reports.stale_scores(pipeline(spark, tables_dir, as_of).risk_ranked)


def score_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the catalog is scored and how many scores fall outside it."""
    p = pipeline(spark, tables_dir)
    return reports.score_coverage(p.silver_catalog, p.silver_scores)


def overdue_backlog(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Past-due entries, longest overdue first."""
    p = pipeline(spark, tables_dir, as_of)
    return reports.overdue_backlog(p.risk_ranked, p.clock.as_of_col())


def high_epss_watchlist(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Entries whose score is at least one half, by rank."""
    return reports.high_score_watchlist(pipeline(spark, tables_dir, as_of).risk_ranked)


def due_within_window(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    window_days: int = 14,
) -> DataFrame:
    """Entries due within the next ``window_days`` days, by deadline and rank."""
    p = pipeline(spark, tables_dir, as_of)
    return reports.due_within_window(p.risk_ranked, p.clock.as_of_col(), window_days)


def cwe_frequency(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per weakness id: entries listing it, ransomware links and mean score."""
    return reports.cwe_frequency(pipeline(spark, tables_dir, as_of).enriched)


def vendor_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor names differing only in case or spacing."""
    return reports.vendor_name_variants(pipeline(spark, tables_dir).silver_catalog)


# publishing -----------------------------------------------------------------
def daily_refresh(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Full refresh to the eight tables under ``root``; returns the ranked list as stored.

    Writes bronze.kev_raw, bronze.epss_raw, silver.kev, silver.kev_quarantine,
    silver.epss, silver.epss_quarantine, gold.kev_risk_ranked and
    gold.vendor_summary, each fully replaced, with comments and properties.
    """
    from feedrank.plans.refresh import KEV_RISK_RANKED, refresh

    refresh(spark, Landing.read(spark, tables_dir), as_of, root=root)
    return spark.table(KEV_RISK_RANKED.name)


def selective_refresh(
    spark: SparkSession,
    tables_dir: str,
    names: Collection[str],
    as_of: dt.date | str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Replace only the tables ``names`` of a full refresh; returns the ranked list as stored.

    Each is computed from its upstream tables as stored, the others stay as they are. After
    a new daily score file, for example, the score tables and the ranked list suffice.
    """
    run = tables.Refresh(spark, Landing.read(spark, tables_dir), RunClock.resolve(as_of), root)
    run.run(names)
    return spark.table(tables.KEV_RISK_RANKED.name)


def publish_gold_tables(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Write both gold tables with their declared schemas; describe them as stored."""
    from feedrank.plans.refresh import GOLD, KEV_RISK_RANKED, VENDOR_SUMMARY, warehouse_root
    from feedrank.plans.pipeline import rank_risk
    from feedrank.sinks.tables import describe_columns, publish

    p = pipeline(spark, tables_dir, as_of)
    target = warehouse_root(spark, root)
    run = p.clock.run_ts.strftime("%Y%m%dT%H%M%S%f")
    publish(spark, rank_risk(p.enriched), KEV_RISK_RANKED, target, run)
    publish(spark, p.vendor_summary, VENDOR_SUMMARY, target, run)
    rows = describe_columns(spark, [spec.name for spec in GOLD])
    schema = "table_name string, position int, column_name string, data_type string, has_comment boolean"
    return spark.createDataFrame(rows, schema)


def apply_governance_tags(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Publish the gold tables, apply their governance tags and read the tags back."""
    from feedrank.plans.refresh import GOLD
    from feedrank.sinks.tables import apply_tags, read_tags

    publish_gold_tables(spark, tables_dir, as_of, root)
    for spec in GOLD:
        apply_tags(spark, spec)
    rows = read_tags(spark, [spec.name for spec in GOLD])
    schema = "table_name string, column_name string, tag_key string, tag_value string"
    return spark.createDataFrame(rows, schema)


def refresh_rerun(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Recover a stopped refresh: run it again and list each table's row count.

    Tables a stopped run left half-written are replaced like every other table,
    so the eight tables end as one uninterrupted refresh leaves them.
    """
    from feedrank.plans.refresh import refresh, table_counts

    refresh(spark, Landing.read(spark, tables_dir), as_of, root=root)
    return table_counts(spark)


# score history ----------------------------------------------------------------
def score_history(
    spark: SparkSession, tables_dir: str, root: str | None = None, write: bool = True
) -> DataFrame:
    """Daily score fact table: one trusted score per id and score date.

    With ``write`` the table is stored as silver.epss_history, partitioned by
    score_date, and the stored table is returned. Scores that the drop rules remove go
    to silver.epss_history_quarantine.
    """
    from feedrank.plans import history, score_days

    p = pipeline(spark, tables_dir)
    if not write:
        return history.score_history(p)
    score_days.rebuild(spark, p.scores_typed, tables.warehouse_root(spark, root))
    return score_days.stored(spark)


def score_archive_backfill(spark: SparkSession, archive_dir: str, root: str | None = None) -> DataFrame:
    """Load a folder of old score files of any column layout into silver.epss_history.

    Columns are bound by each file's header. Files whose ``#`` line names no date count for
    the date in their name. Loading the same files again changes nothing. Returns the history.
    """
    from feedrank.plans import score_days

    rows = score_days.archived_scores(spark, archive_dir)
    score_days.merge(spark, rows, tables.warehouse_root(spark, root))
    return score_days.stored(spark)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from feedrank.plans import history

    return history.score_history(pipeline(spark, tables_dir))


def score_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily score with the id's previous observed score and the change."""
    from feedrank.plans import history

    return history.score_day_over_day(_history(spark, tables_dir))


def score_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 catalog entries whose score rose most between the two latest dates."""
    from feedrank.plans import history

    p = pipeline(spark, tables_dir)
    return history.score_movers(history.score_history(p), p.silver_catalog)


def vendor_daily_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and score date: scored entries, mean and top score."""
    from feedrank.plans import history

    p = pipeline(spark, tables_dir)
    return history.vendor_daily_risk(history.score_history(p), p.silver_catalog)


def score_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog entry: its score path over the whole history."""
    from feedrank.plans import history

    p = pipeline(spark, tables_dir)
    return history.score_trends(history.score_history(p), p.silver_catalog)


def score_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily score distribution summary and its change from the previous day."""
    from feedrank.plans import history

    return history.score_drift_by_day(_history(spark, tables_dir))


def model_switch_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How scores of the same ids changed across a model version switch."""
    from feedrank.plans import history

    return history.model_switch_impact(_history(spark, tables_dir))


def approx_distinct_cves_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct ids scored per score date, with exact row counts."""
    from feedrank.plans import history

    return history.approx_distinct_ids_per_day(pipeline(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile score per day."""
    from feedrank.plans import history

    return history.approx_score_quantiles(_history(spark, tables_dir))


# catalog history --------------------------------------------------------------
def catalog_history_scd2(
    spark: SparkSession, tables_dir: str, root: str | None = None, write: bool = True
) -> DataFrame:
    """Type-2 history of each catalog entry; stored as silver.kev_history with ``write``."""
    from feedrank.plans import history

    versions = history.catalog_history_scd2(pipeline(spark, tables_dir))
    if not write:
        return versions
    from feedrank.plans.refresh import KEV_HISTORY, warehouse_root
    from feedrank.sinks.tables import publish

    run = RunClock.resolve().run_ts.strftime("%Y%m%dT%H%M%S%f")
    publish(spark, versions, KEV_HISTORY, warehouse_root(spark, root), run)
    return spark.table(KEV_HISTORY.name).select(*versions.columns)


def ransomware_link_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each catalog entry became linked to ransomware, snapshot to snapshot."""
    from feedrank.plans import history

    return history.ransomware_link_changes(pipeline(spark, tables_dir))


def due_date_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deadlines that moved between consecutive snapshots of an entry."""
    from feedrank.plans import history

    return history.due_date_changes(pipeline(spark, tables_dir))


def catalog_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries added, removed or changed in each snapshot file."""
    from feedrank.plans import history

    return history.catalog_change_events(pipeline(spark, tables_dir))


def removed_catalog_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted entries missing from the newest snapshot."""
    from feedrank.plans import history

    return history.removed_catalog_entries(pipeline(spark, tables_dir))


# audits -----------------------------------------------------------------------
def catalog_layout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog file's header against the expected twelve columns."""
    from feedrank.plans import audits

    return audits.catalog_layout_check(Landing.read(spark, tables_dir).catalog_files)


def cve_id_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw id text with its normalised form and validity."""
    from feedrank.plans import audits

    return audits.cve_id_normalization(pipeline(spark, tables_dir))


def file_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows read, chosen as latest, kept and quarantined."""
    from feedrank.plans import audits

    return audits.file_row_audit(pipeline(spark, tables_dir))


def duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows within one landed file."""
    from feedrank.plans import audits

    land = Landing.read(spark, tables_dir)
    return audits.duplicate_raw_rows(land.catalog_entries, land.score_entries)


def conflicting_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids repeated in one file with different values."""
    from feedrank.plans import audits

    land = Landing.read(spark, tables_dir)
    return audits.conflicting_repeats(land.catalog_entries, land.score_entries)


def late_score_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score files that landed after a file for a later score date."""
    from feedrank.plans import audits

    return audits.late_score_files(pipeline(spark, tables_dir))


def model_version_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which model version produced which days of scores."""
    from feedrank.plans import audits

    return audits.model_version_spans(pipeline(spark, tables_dir))


def missing_score_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days inside the score period with no dated score file."""
    from feedrank.plans import audits

    return audits.missing_score_days(pipeline(spark, tables_dir))


def percentile_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated percentiles of each score file versus the recomputed shares."""
    from feedrank.plans import audits

    return audits.percentile_check(pipeline(spark, tables_dir))


def catalog_file_order_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog files whose modification time disagrees with their name's date."""
    from feedrank.plans import audits

    return audits.catalog_file_order_check(Landing.read(spark, tables_dir).catalog_files)


def cve_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each trusted entry, every landed file that mentioned it."""
    from feedrank.plans import audits

    return audits.cve_lineage(pipeline(spark, tables_dir))


# replays of past runs -----------------------------------------------------------
def _replay(spark: SparkSession, tables_dir: str):
    from feedrank.plans.runs import Replay

    return Replay(pipeline(spark, tables_dir))


def run_file_visibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each run, the landed files it could see and which were new to it."""
    return _replay(spark, tables_dir).file_visibility()


def kpi_history_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of every completed run, over the files it saw."""
    from feedrank.plans.runs import kpi_history

    return kpi_history(_replay(spark, tables_dir))


def rank_history_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's priority rank in every completed run and its change."""
    from feedrank.plans.runs import rank_history

    return rank_history(_replay(spark, tables_dir))


def new_catalog_entries_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each completed run newly added to the trusted catalog."""
    from feedrank.plans.runs import new_catalog_entries

    return new_catalog_entries(_replay(spark, tables_dir))


def rule_failure_rates(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Quality-rule failure rates per completed run.

    Runs not yet in silver.rule_failure_history are appended to it.
    """
    from feedrank.plans.runs import rule_failure_rates as rates

    checkpoint_dir(spark)
    out = rates(_replay(spark, tables_dir)).drop("run_seq").checkpoint(eager=True)
    new = out
    if spark.catalog.tableExists(tables.RULE_HISTORY.name):
        stored = spark.table(tables.RULE_HISTORY.name).select("run_id").distinct()
        # Materialised, as the rows to append depend on the table they go to.
        new = out.join(stored, "run_id", "left_anti").select(*out.columns).checkpoint(eager=True)
    append(spark, new, tables.RULE_HISTORY, tables.warehouse_root(spark, root))
    return out


def rule_failure_alerts(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    """Runs where a rule's failure rate exceeds ``threshold``, marking new breaches."""
    from feedrank.plans.runs import rule_failure_alerts as alerts
    from feedrank.plans.runs import rule_failure_rates as rates

    return alerts(rates(_replay(spark, tables_dir)), threshold)


def refresh_from_folders(
    spark: SparkSession,
    catalog_dir: str,
    score_dir: str,
    as_of: dt.date | str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Full refresh reading the landing folders of CSV files directly.

    Catalog ``*.csv`` files are bound by header name per file; score ``*.csv*``
    files (plain or gzip) get their attributes from their ``#`` lines.
    """
    from feedrank.plans.refresh import KEV_RISK_RANKED, Refresh
    from feedrank.sources.files import read_catalog_folder, read_score_folder

    bronze = (read_catalog_folder(spark, catalog_dir), read_score_folder(spark, score_dir))
    Refresh(spark, None, RunClock.resolve(as_of), root, bronze=bronze).run()
    return spark.table(KEV_RISK_RANKED.name)


def high_score_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog entries whose daily score first reached one half after being below it."""
    from feedrank.plans import history

    p = pipeline(spark, tables_dir)
    checkpoint_dir(spark)
    listed = p.silver_catalog.select("cve_id").checkpoint(eager=True)
    return history.high_score_crossings(history.score_history(p, small_id_set(listed)), listed)


def quarantine_replay(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Move quarantined rows that pass after corrected cleaning into the silver tables.

    Writes the silver and quarantine tables of both feeds, first as the rules split them
    and then with the released rows moved. Returns the released rows, and whether each
    entered silver or was older than the row there.
    """
    from feedrank.plans.quarantine import move_released

    p = pipeline(spark, tables_dir)
    run = tables.Refresh(spark, p.landing, p.clock, root)
    run.write_catalog(p.catalog_cleaned)
    run.write_scores(p.scores_cleaned)
    run.write_metrics()
    return move_released(p, run)


def ransomware_use_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries not yet flagged, with a learned probability of becoming ransomware-linked."""
    from feedrank.plans.models import ransomware_candidates

    return ransomware_candidates(pipeline(spark, tables_dir))


def score_rise_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog entries with a learned probability that their score rises within a week."""
    from feedrank.plans.models import rise_forecast

    return rise_forecast(pipeline(spark, tables_dir))


def score_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well past scores foretold catalog listings: coverage, efficiency and effort by threshold."""
    from feedrank.plans import listings

    return listings.score_backtest(pipeline(spark, tables_dir))


def likely_next_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids scored as likely exploited that the catalog has never listed."""
    from feedrank.plans import listings

    return listings.likely_next_listings(pipeline(spark, tables_dir))


def vendor_score_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and week: the mean score of its catalog entries and its change."""
    from feedrank.plans import history

    p = pipeline(spark, tables_dir)
    return history.vendor_score_trend(history.score_history(p), p.silver_catalog)


def catalog_entry_age_buckets(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Catalog entries by age since addition and past-due state, with score bands."""
    return reports.entry_age_buckets(pipeline(spark, tables_dir, as_of).enriched)


def host_patch_list(
    spark: SparkSession, tables_dir: str, inventory: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Which hosts of a software ``inventory`` (host_id, vendor_project, product) to patch first."""
    from feedrank.plans import hosts

    return hosts.host_patch_list(pipeline(spark, tables_dir, as_of).risk_ranked, inventory)


def remediation_by_team(
    spark: SparkSession,
    tables_dir: str,
    inventory: DataFrame,
    fixes: DataFrame,
    owners: DataFrame,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Which teams meet the catalog's deadlines on their hosts.

    ``inventory`` is that of ``host_patch_list``, ``fixes`` has host_id, cve_id and fixed_on,
    ``owners`` host_id and team_id.
    """
    from feedrank.plans import hosts

    p = pipeline(spark, tables_dir, as_of)
    found = hosts.findings(p.silver_catalog, inventory)
    return hosts.remediation_by_team(found, fixes, owners, p.clock.as_of_col())


def landing_gate(spark: SparkSession, landing: Landing, root: str | None = None) -> DataFrame:
    """Judge each landed file as a whole; only accepted ones go on to the bronze tables.

    Writes the bronze tables, and the rows set aside to bronze.kev_set_aside and
    bronze.epss_set_aside. Returns one verdict per file.
    """
    from feedrank.plans.gate import admit

    return admit(spark, landing, tables.Refresh(spark, landing, RunClock.resolve(), root))
