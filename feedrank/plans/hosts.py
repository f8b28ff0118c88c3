"""The catalog applied to an organisation's own hosts.

An inventory has one row per installed software: ``host_id, vendor_project, product``. Its
names match those of the catalog whatever their case and spacing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.plans.pipeline import MAX_BROADCAST_IDS
from feedrank.plans.reports import fold_name
from feedrank.session import checkpoint_dir

SOFTWARE = ["vendor_project", "product"]


def with_folded_names(df: DataFrame) -> DataFrame:
    """Vendor and product in the form used for matching; rows lacking either are dropped."""
    return df.withColumns({c: fold_name(F.col(c)) for c in SOFTWARE}).dropna(subset=SOFTWARE)


def entries_by_software(risk_ranked: DataFrame) -> DataFrame:
    """One row per vendor and product: counts of its entries, and the entry to patch first."""
    first = F.struct("risk_rank", "cve_id", "epss_score")
    return with_folded_names(risk_ranked).groupBy(*SOFTWARE).agg(
        F.count("*").alias("open_cves"),
        F.count_if("is_past_due").alias("past_due_cves"),
        F.count_if("known_ransomware_use").alias("ransomware_cves"),
        F.min(first).alias("top"),
    )


def host_patch_list(risk_ranked: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per affected host: how many entries affect it, and the one to patch first.

    An entry belongs to one software, so entries are first summed up per software. The
    inventory is then matched to one row instead of to each entry: a product that runs on
    most hosts, or one with many entries, adds no rows. Repeated installs count once; rows
    without a host, vendor or product are ignored.
    """
    checkpoint_dir(risk_ranked.sparkSession)
    software = entries_by_software(risk_ranked).checkpoint(eager=True)
    if software.count() <= MAX_BROADCAST_IDS:
        software = F.broadcast(software)
    installed = with_folded_names(inventory.select("host_id", *SOFTWARE)).where("host_id IS NOT NULL")
    counts = ("open_cves", "past_due_cves", "ransomware_cves")
    return (
        # An install is unique once the small numbers of its software stand for the names.
        installed.join(software, SOFTWARE)
        .select("host_id", "top", *counts)
        .dropDuplicates(["host_id", "top"])
        .groupBy("host_id")
        .agg(*[F.sum(c).alias(c) for c in counts], F.min("top").alias("top"))
        .select(
            "host_id",
            *counts,
            F.col("top.cve_id").alias("top_cve_id"),
            F.col("top.risk_rank").alias("top_risk_rank"),
            F.col("top.epss_score").alias("top_epss_score"),
        )
    )


def findings(catalog: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per host and entry with a deadline that affects it.

    Installs of software without such entries go before anything is shuffled, as long as
    the catalog's names fit in memory.
    """
    entries = with_folded_names(catalog.where("due_date IS NOT NULL")).select(
        *SOFTWARE, "cve_id", "date_added", "due_date"
    )
    checkpoint_dir(catalog.sparkSession)
    entries = entries.checkpoint(eager=True)
    if entries.count() <= MAX_BROADCAST_IDS:
        entries = F.broadcast(entries)
    installed = with_folded_names(inventory.select("host_id", *SOFTWARE)).where("host_id IS NOT NULL")
    return (
        installed.join(entries, SOFTWARE)
        .select("host_id", "cve_id", "date_added", "due_date")
        .dropDuplicates(["host_id", "cve_id"])
    )


def remediation_by_team(findings: DataFrame, fixes: DataFrame, owners: DataFrame, as_of: Column) -> DataFrame:
    """Per team: its findings fixed in time, fixed late, overdue or still open on ``as_of``.

    ``fixes`` has ``host_id, cve_id, fixed_on``; the first fix of a finding counts, and those
    without a date or after ``as_of`` have not happened. ``owners`` has ``host_id, team_id``;
    a host listed for several teams counts for the smallest. Hosts without an owner form
    the team NULL. ``in_time_share`` leaves out what is still open, and is NULL if that is all.
    """
    keys = ["host_id", "cve_id"]
    fixed = fixes.where(F.col("fixed_on") <= as_of).groupBy(*keys).agg(F.min("fixed_on").alias("fixed_on"))
    states = {
        "fixed_in_time": F.col("fixed_on") <= F.col("due_date"),
        "fixed_late": F.col("fixed_on") > F.col("due_date"),
        "overdue": F.col("fixed_on").isNull() & (F.col("due_date") < as_of),
        "still_open": F.col("fixed_on").isNull() & (F.col("due_date") >= as_of),
    }
    # Summed up per host first, so that a team with most of the hosts is no larger than others.
    hosts = (
        findings.join(fixed, keys, "left")
        .groupBy("host_id")
        .agg(F.count("*").alias("findings"), *[F.count_if(state).alias(name) for name, state in states.items()])
    )
    teams = owners.groupBy("host_id").agg(F.min("team_id").alias("team_id"))
    settled = F.col("findings") - F.col("still_open")
    return (
        hosts.join(teams, "host_id", "left")
        .groupBy("team_id")
        .agg(*[F.sum(c).alias(c) for c in ("findings", *states)])
        .withColumn("in_time_share", F.when(settled > 0, F.col("fixed_in_time") / settled))
    )
