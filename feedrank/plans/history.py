"""Score and catalog history across all landed files.

``score_history`` is the daily fact table (one trusted score per id and score
date); the score reports read it. The catalog reports walk the snapshot files
in modification order to find versions and changes of each entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.functions import exact_mean, file_name
from feedrank.operators import history as h
from feedrank.operators import quality
from feedrank.operators.latest import latest
from feedrank.operators.ranking import top_k
from feedrank.plans import vulns
from feedrank.plans.pipeline import (
    NUMBERED_ORDER_NAMES,
    SCORE_ORDER_NAMES,
    VulnPipeline,
    daily_score_order,
    newest_file_order,
)

HISTORY_COLUMNS = ("cve_id", "score_date", "epss_score", "epss_percentile", "model_version", "_source_file")


def score_history(p: VulnPipeline, ids: DataFrame | None = None) -> DataFrame:
    """One trusted score per (cve_id, score_date) across all files.

    With ``ids``, a small set of ``cve_id``, only their rows are cleaned and sorted.

    Repeated uploads of a day count once: the row of the latest file (time,
    then path) wins, and a failing winner removes that day without fallback.
    """
    rows = p.scores_numbered
    if ids is not None:
        rows = p.scores_numbered_in_place.join(ids, "cve_id", "left_semi")
    winners = latest(
        rows.where(F.col("score_date").isNotNull()),
        ["cve_id", "score_date"],
        newest_file_order(),
        order_names=NUMBERED_ORDER_NAMES,
        keep_null_keys=False,
    )
    return quality.kept(p.with_file(winners), vulns.SCORE_RULES).select(*HISTORY_COLUMNS)


def daily_winners(typed: DataFrame) -> DataFrame:
    """The row of the latest file for each id and score date, before the drop rules."""
    return latest(
        typed.where(F.col("score_date").isNotNull()),
        ["cve_id", "score_date"],
        daily_score_order(),
        order_names=SCORE_ORDER_NAMES,
        keep_null_keys=False,
    )


def score_day_over_day(history: DataFrame) -> DataFrame:
    """Each daily score with the id's previous observed score and the change.

    The window is per id and holds one row per score date of that id.
    """
    by_id = Window.partitionBy("cve_id").orderBy("score_date")
    prev_date = F.lag("score_date").over(by_id)
    prev_score = F.lag("epss_score").over(by_id)
    return history.select(
        "cve_id",
        "score_date",
        "epss_score",
        prev_date.alias("previous_score_date"),
        prev_score.alias("previous_score"),
        (F.col("epss_score") - prev_score).alias("score_change"),
    )


def latest_two_dates(history: DataFrame) -> DataFrame:
    """The two latest score dates, labelled ``after`` (latest) and ``before``."""
    days = history.select("score_date").distinct()
    top = top_k(days, [F.col("score_date").desc()], 2, rank_col="_n")
    return top.select("score_date", F.when(F.col("_n") == 1, "after").otherwise("before").alias("_side"))


def score_movers(history: DataFrame, silver_catalog: DataFrame, k: int = 20) -> DataFrame:
    """Catalog entries whose score rose most between the two latest score dates."""
    # Two rows: a bounded broadcast.
    sides = F.broadcast(latest_two_dates(history))
    pair = history.join(sides, "score_date").groupBy("cve_id").agg(
        F.max(F.when(F.col("_side") == "before", F.col("epss_score"))).alias("score_before"),
        F.max(F.when(F.col("_side") == "after", F.col("epss_score"))).alias("score_after"),
    )
    both = pair.where(F.col("score_before").isNotNull() & F.col("score_after").isNotNull())
    candidates = both.join(silver_catalog.select("cve_id", "vendor_project"), "cve_id").withColumn(
        "rise", F.col("score_after") - F.col("score_before")
    )
    order = [F.col("rise").desc(), F.col("cve_id").asc()]
    return top_k(candidates, order, k, rank_col="mover_rank").select(
        "mover_rank", "cve_id", "vendor_project", "score_before", "score_after", "rise"
    ).orderBy("mover_rank")


def vendor_daily_risk(history: DataFrame, silver_catalog: DataFrame) -> DataFrame:
    """Per vendor and score date: scored catalog entries, exact rounded mean and top score."""
    matched = silver_catalog.select("cve_id", "vendor_project").join(history, "cve_id")
    return matched.groupBy("vendor_project", "score_date").agg(
        F.count("*").alias("scored_cves"),
        exact_mean("epss_score", 5).alias("avg_epss_score"),
        F.max("epss_score").alias("max_epss_score"),
    )


def vendor_score_trend(history: DataFrame, silver_catalog: DataFrame) -> DataFrame:
    """Per vendor and week (from Monday): mean daily score of its entries and its change.

    The change is against the vendor's latest earlier week with scores, from the means as
    rounded to five places; it is NULL in the first. The NULL vendor is one group.
    """
    matched = silver_catalog.select("cve_id", "vendor_project").join(history, "cve_id")
    # Two steps, so that an id's days are summed before they meet those of other ids.
    week = F.date_trunc("week", "score_date").cast("date").alias("week_start")
    per_id = matched.groupBy("vendor_project", week, "cve_id").agg(
        F.sum(F.col("epss_score").cast("decimal(20,10)")).alias("_sum"), F.count("*").alias("_days")
    )
    weekly = per_id.groupBy("vendor_project", "week_start").agg(
        F.count("*").alias("scored_cves"),
        F.round(F.sum("_sum").cast("decimal(28,10)") / F.sum("_days"), 5).alias("_mean"),
    )
    by_week = Window.partitionBy("vendor_project").orderBy("week_start")
    return weekly.select(
        "vendor_project",
        "week_start",
        "scored_cves",
        F.col("_mean").cast("double").alias("mean_score"),
        F.lag("week_start").over(by_week).alias("previous_week_start"),
        (F.col("_mean") - F.lag("_mean").over(by_week)).cast("double").alias("mean_change"),
    )


def score_trends(history: DataFrame, silver_catalog: DataFrame) -> DataFrame:
    """Per catalog entry with history: first, last, lowest, highest score and net change."""
    scored = history.join(silver_catalog.select("cve_id"), "cve_id", "left_semi")
    out = scored.groupBy("cve_id").agg(
        F.min("score_date").alias("first_score_date"),
        F.max("score_date").alias("last_score_date"),
        F.min_by("epss_score", "score_date").alias("first_score"),
        F.max_by("epss_score", "score_date").alias("last_score"),
        F.min("epss_score").alias("min_score"),
        F.max("epss_score").alias("max_score"),
        F.count("*").alias("days_scored"),
    )
    return out.select(
        "cve_id",
        "first_score_date",
        "last_score_date",
        "first_score",
        "last_score",
        "min_score",
        "max_score",
        (F.col("last_score") - F.col("first_score")).alias("net_change"),
        "days_scored",
    )


def score_drift_by_day(history: DataFrame) -> DataFrame:
    """Per score date: count, exact mean, high-score share, model versions, mean change."""
    daily = history.groupBy("score_date").agg(
        F.count("*").alias("scored_ids"),
        F.avg(F.col("epss_score").try_cast("decimal(20,10)")).cast("double").alias("mean_score"),
        (F.count_if(F.col("epss_score") >= vulns.HIGH_SCORE) / F.count("*")).alias("high_share"),
        F.array_sort(F.collect_set("model_version")).alias("model_versions"),
    )
    # One row per score date: an ordered window over that small table.
    by_date = Window.orderBy("score_date")
    return daily.withColumn(
        "mean_change", F.col("mean_score") - F.lag("mean_score").over(by_date)
    ).select("score_date", "scored_ids", "mean_score", "high_share", "model_versions", "mean_change")


def model_switch_impact(history: DataFrame) -> DataFrame:
    """Score changes of the same ids across consecutive dates whose model versions differ."""
    versioned = history.where(F.col("model_version").isNotNull())
    days = versioned.groupBy("score_date").agg(
        F.array_sort(F.collect_set("model_version")).alias("versions")
    )
    by_date = Window.orderBy("score_date")
    pairs = days.select(
        F.lag("score_date").over(by_date).alias("d1"),
        F.lag("versions").over(by_date).alias("v1"),
        F.col("score_date").alias("d2"),
        F.col("versions").alias("v2"),
    )
    switches = pairs.where(
        F.col("d1").isNotNull()
        & (F.col("v1") != F.col("v2"))
        & (F.size("v1") == 1)
        & (F.size("v2") == 1)
    ).select(
        F.col("d2").alias("switch_date"),
        "d1",
        F.col("v1")[0].alias("old_version"),
        F.col("v2")[0].alias("new_version"),
    )
    # Switches are bounded by the number of score dates.
    sw = F.broadcast(switches)
    before = versioned.join(sw.select("switch_date", "d1"), versioned.score_date == F.col("d1")).select(
        "switch_date", "cve_id", F.col("epss_score").alias("s1")
    )
    after = versioned.join(sw.select("switch_date"), versioned.score_date == F.col("switch_date")).select(
        "switch_date", "cve_id", F.col("epss_score").alias("s2")
    )
    diffs = before.join(after, ["switch_date", "cve_id"]).withColumn("delta", F.col("s2") - F.col("s1"))
    stats = diffs.groupBy("switch_date").agg(
        F.count("*").alias("ids_compared"),
        F.avg(F.abs(F.col("delta")).try_cast("decimal(20,10)")).cast("double").alias("mean_abs_change"),
        (F.count_if(F.col("delta") > 0) / F.count("*")).alias("rose_share"),
    )
    return switches.join(stats, "switch_date", "left").select(
        "switch_date",
        "old_version",
        "new_version",
        F.coalesce("ids_compared", F.lit(0)).cast("bigint").alias("ids_compared"),
        "mean_abs_change",
        "rose_share",
    )


def approx_distinct_ids_per_day(p: VulnPipeline, rsd: float = 0.01) -> DataFrame:
    """Per parsed score date: an HLL estimate of distinct ids and the exact row count.

    Rows without an id count as rows, not as ids.
    """
    rows = p.scores_typed.where(F.col("score_date").isNotNull())
    return rows.groupBy("score_date").agg(
        F.approx_count_distinct("cve_id", rsd).alias("approx_ids"),
        F.count("*").alias("rows"),
    )


def approx_score_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per score date: exact count and approximate 50th, 90th and 99th percentile scores."""
    q = F.percentile_approx("epss_score", [0.5, 0.9, 0.99], accuracy)
    return history.groupBy("score_date").agg(F.count("*").alias("n"), q.alias("q")).select(
        "score_date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


# catalog snapshots ------------------------------------------------------------
def catalog_file_sequence(p: VulnPipeline) -> DataFrame:
    """Catalog files read by the bronze ingest, numbered in modification order."""
    from feedrank.functions import matches_glob

    files = p.landing.catalog_files.where(matches_glob("source_file", vulns.CATALOG_PATTERN)).select(
        F.col("source_file").alias("_source_file"), F.col("modified_at").alias("_file_modified_at")
    )
    return h.file_sequence(files, "_source_file", "_file_modified_at")


def catalog_observations(p: VulnPipeline) -> tuple[DataFrame, DataFrame]:
    """Per-row cleaned catalog rows with valid ids, and the ordered file sequence."""
    seq = catalog_file_sequence(p)
    valid = [r for r in vulns.CATALOG_RULES if r.name == "valid_cve_id"][0]
    obs = p.catalog_typed.where(valid.passed()).join(
        F.broadcast(seq.select("_source_file", "file_idx")), "_source_file"
    )
    return obs, seq


HISTORY_OUTPUT = (
    "vendor_project",
    "product",
    "vulnerability_name",
    "date_added",
    "due_date",
    "known_ransomware_use",
    "forensic_triage_required",
    "cwes",
)


def catalog_states(obs: DataFrame) -> DataFrame:
    """One tracked-attribute state per (cve_id, file), keyed by file path."""
    return h.one_state_per_file(obs, "cve_id", "_source_file", vulns.CATALOG_TRACKED)


def scd2_from_states(states: DataFrame, seq: DataFrame) -> DataFrame:
    """Type-2 versions from per-(id, file) states and the ordered file sequence."""
    indexed = states.join(F.broadcast(seq.select("_source_file", "file_idx")), "_source_file").withColumn(
        "sig", h.signature(vulns.CATALOG_TRACKED)
    )
    last_idx = seq.select(F.max("file_idx")).scalar()
    v = h.versions(indexed, "cve_id", "file_idx", last_idx)
    files = F.broadcast(seq)
    opened = files.select(
        F.col("file_idx").alias("version_start"),
        F.col("_source_file").alias("opened_in_file"),
        F.col("_file_modified_at").alias("valid_from"),
    )
    closed = files.select(
        F.col("file_idx").alias("version_end_next"), F.col("_file_modified_at").alias("valid_to")
    )
    return (
        v.join(opened, "version_start")
        .join(closed, "version_end_next", "left")
        .select(
            "cve_id",
            *HISTORY_OUTPUT,
            "valid_from",
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
            "opened_in_file",
        )
    )


def catalog_history_scd2(p: VulnPipeline) -> DataFrame:
    """Type-2 versions of each catalog entry across the snapshot files."""
    obs, seq = catalog_observations(p)
    return scd2_from_states(catalog_states(obs), seq)


def high_score_crossings(history: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Per catalog id: the first day its score reached the high threshold after being below it.

    The window is per id with one row per score date.
    """
    scored = history.join(catalog_ids.select("cve_id"), "cve_id", "left_semi")
    w = Window.partitionBy("cve_id").orderBy("score_date")
    below_before = F.max((F.col("epss_score") < vulns.HIGH_SCORE).cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = scored.select(
        "cve_id",
        "score_date",
        "epss_score",
        F.lag("epss_score").over(w).alias("crossed_from"),
        below_before.alias("_below_before"),
    )
    crossings = flagged.where((F.col("epss_score") >= vulns.HIGH_SCORE) & (F.col("_below_before") == 1))
    first = crossings.groupBy("cve_id").agg(
        F.min_by(F.struct("score_date", "epss_score", "crossed_from"), "score_date").alias("c")
    )
    return first.select(
        "cve_id",
        F.col("c.score_date").alias("crossed_on"),
        F.col("c.epss_score").alias("score"),
        F.col("c.crossed_from").alias("crossed_from"),
    )


def ransomware_link_changes(p: VulnPipeline) -> DataFrame:
    """Files where an entry's ransomware flag turned true after a false observation."""
    obs, seq = catalog_observations(p)
    flags = (
        obs.where(F.col("known_ransomware_use").isNotNull())
        .groupBy("cve_id", "file_idx")
        .agg(F.max("known_ransomware_use").alias("flag"))
    )
    walked = h.previous_observation(flags, "cve_id", "file_idx", "flag")
    linked = walked.where(F.col("flag") & ~F.col("prev_value"))
    files = F.broadcast(seq)
    return (
        linked.join(files, "file_idx")
        .join(
            files.select(F.col("file_idx").alias("prev_idx"), F.col("_source_file").alias("previous_file")),
            "prev_idx",
        )
        .select(
            "cve_id",
            F.col("_source_file").alias("source_file"),
            F.col("_file_modified_at").alias("linked_at"),
            "previous_file",
        )
    )


def due_date_changes(p: VulnPipeline) -> DataFrame:
    """Deadlines that moved between an entry's consecutive observed snapshots."""
    obs, seq = catalog_observations(p)
    dues = (
        obs.where(F.col("due_date").isNotNull())
        .groupBy("cve_id", "file_idx")
        .agg(F.max("due_date").alias("due"))
    )
    walked = h.previous_observation(dues, "cve_id", "file_idx", "due")
    moved = walked.where(F.col("prev_value").isNotNull() & (F.col("due") != F.col("prev_value")))
    return moved.join(F.broadcast(seq), "file_idx").select(
        "cve_id",
        F.col("_source_file").alias("source_file"),
        F.col("_file_modified_at").alias("changed_at"),
        F.col("prev_value").alias("old_due_date"),
        F.col("due").alias("new_due_date"),
        F.datediff(F.col("due"), F.col("prev_value")).cast("int").alias("shift_days"),
    )


def catalog_change_events(p: VulnPipeline) -> DataFrame:
    """Entries added, removed or changed in each snapshot versus the previous file."""
    obs, seq = catalog_observations(p)
    sets = obs.groupBy("cve_id", "file_idx").agg(
        F.array_sort(F.collect_set(h.signature(vulns.CATALOG_TRACKED))).alias("sigs")
    )
    prev = sets.select("cve_id", (F.col("file_idx") + 1).alias("file_idx"), F.col("sigs").alias("prev_sigs"))
    last_idx = seq.select(F.max("file_idx")).scalar()
    both = sets.join(prev, ["cve_id", "file_idx"], "full").where(F.col("file_idx") <= last_idx)
    change = (
        F.when(F.col("prev_sigs").isNull(), F.lit("added"))
        .when(F.col("sigs").isNull(), F.lit("removed"))
        .when(F.col("sigs") != F.col("prev_sigs"), F.lit("changed"))
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .join(F.broadcast(seq), "file_idx")
        .select(
            "_source_file",
            "cve_id",
            "change",
            F.col("_file_modified_at").alias("changed_at"),
        )
        .withColumnRenamed("_source_file", "source_file")
    )


def removed_catalog_entries(p: VulnPipeline) -> DataFrame:
    """Trusted entries that the newest catalog snapshot no longer lists."""
    seq = catalog_file_sequence(p)
    newest = seq.select(F.max_by("_source_file", "file_idx")).scalar()
    in_newest = p.catalog_typed.where(
        (F.col("_source_file") == newest) & F.col("cve_id").isNotNull()
    ).select("cve_id")
    return p.silver_catalog.join(in_newest, "cve_id", "left_anti").select(
        "cve_id",
        F.col("_source_file").alias("last_seen_file"),
        F.col("_file_modified_at").alias("last_seen_at"),
    )


def file_name_date(path_col: str):
    """The first real ``yyyy-MM-dd`` date in a file name, or NULL."""
    from feedrank.functions import capture, strict_date

    return strict_date(capture(file_name(path_col), r"([0-9]{4}-[0-9]{2}-[0-9]{2})"))
