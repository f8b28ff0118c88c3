"""Configuration of the two vulnerability feeds.

The catalog feed lists vulnerabilities known to be exploited (weekly snapshot
files); the score feed gives a daily exploitation probability per id. This
module states their layouts, how each column is cleaned, the eight quality
rules and the declared gold schemas. Column and rule names are part of the
published tables' interface.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedrank.functions import (
    blank_to_null,
    canonical_id,
    safe_double,
    split_list,
    strict_date,
    token_flag,
)
from feedrank.operators.quality import DROP, WARN, Rule

# Header names of a catalog file in the current layout, in file order. The older
# layout lacks forensicTriage.
CATALOG_COLUMNS = (
    "cveID",
    "vendorProject",
    "product",
    "vulnerabilityName",
    "dateAdded",
    "shortDescription",
    "requiredAction",
    "dueDate",
    "knownRansomwareCampaignUse",
    "forensicTriage",
    "notes",
    "cwes",
)
OLDER_LAYOUT_MISSING = ("forensicTriage",)

# Header names of a score file.
SCORE_COLUMNS = ("cve", "epss", "percentile")

LINEAGE = ("_source_file", "_file_modified_at", "_ingested_at")
SCORE_FILE_ATTRIBUTES = ("_model_version", "_score_date")

# File-name globs of each landing folder.
CATALOG_PATTERN = "*.csv"
SCORE_PATTERN = "*.csv*"


def catalog_fields() -> list[tuple[str, Column]]:
    """Cleaned catalog columns, in table order, from the raw bronze columns."""
    return [
        ("cve_id", canonical_id("cveID")),
        ("vendor_project", blank_to_null("vendorProject")),
        ("product", blank_to_null("product")),
        ("vulnerability_name", blank_to_null("vulnerabilityName")),
        ("date_added", strict_date("dateAdded")),
        ("short_description", blank_to_null("shortDescription")),
        ("required_action", blank_to_null("requiredAction")),
        ("due_date", strict_date("dueDate")),
        ("known_ransomware_use", token_flag("knownRansomwareCampaignUse", "known")),
        ("forensic_triage_required", token_flag("forensicTriage", "yes")),
        ("notes", blank_to_null("notes")),
        ("cwes", split_list("cwes")),
    ]


def score_fields() -> list[tuple[str, Column]]:
    """Cleaned score columns, in table order, from the raw bronze columns."""
    return [
        ("cve_id", canonical_id("cve")),
        ("epss_score", safe_double("epss")),
        ("epss_percentile", safe_double("percentile")),
        ("score_date", strict_date("_score_date")),
        ("model_version", F.col("_model_version")),
    ]


# Attributes of a catalog entry that history tracks: every cleaned column except
# the id and lineage.
CATALOG_TRACKED = (
    "vendor_project",
    "product",
    "vulnerability_name",
    "date_added",
    "short_description",
    "required_action",
    "due_date",
    "known_ransomware_use",
    "forensic_triage_required",
    "notes",
    "cwes",
)

# A valid id is CVE-, four ASCII digits, a dash and four or more ASCII digits,
# matched over the whole text (\z, so a trailing newline fails). A NULL id
# gives NULL, which counts as a failure.
VALID_CVE_ID = r"cve_id RLIKE '^CVE-[0-9]{4}-[0-9]{4,}\\z'"

CATALOG_RULES = (
    Rule("valid_cve_id", VALID_CVE_ID, DROP),
    Rule("date_added_not_null", "date_added IS NOT NULL", DROP),
    Rule("vendor_not_null", "vendor_project IS NOT NULL AND vendor_project <> ''", WARN),
    Rule(
        "due_date_after_added",
        "due_date IS NULL OR date_added IS NULL OR due_date >= date_added",
        WARN,
    ),
)

SCORE_RULES = (
    Rule("valid_cve_id", VALID_CVE_ID, DROP),
    Rule(
        "epss_between_0_and_1",
        "epss_score IS NOT NULL AND NOT isnan(epss_score) AND epss_score BETWEEN 0 AND 1",
        DROP,
    ),
    Rule(
        "percentile_between_0_and_1",
        "epss_percentile IS NULL OR "
        "(NOT isnan(epss_percentile) AND epss_percentile BETWEEN 0 AND 1)",
        WARN,
    ),
    Rule("score_date_not_null", "score_date IS NOT NULL", WARN),
)

# Score at or above which an entry counts as high risk on the dashboard.
HIGH_SCORE = 0.5

# Declared gold schemas: (column, type, comment), in table order.
RISK_RANKED_COLUMNS = (
    ("risk_rank", "int", "Priority, 1 = patch first: score desc, then newest addition, then id"),
    ("cve_id", "string", "Vulnerability id, e.g. CVE-2024-0001"),
    ("vendor_project", "string", "Vendor or project"),
    ("product", "string", "Affected product"),
    ("vulnerability_name", "string", "Short title"),
    ("date_added", "date", "Date the entry was added to the exploited catalog"),
    ("due_date", "date", "Remediation deadline"),
    ("days_since_added", "int", "Days from date_added to the as-of date; negative if later"),
    ("is_past_due", "boolean", "True when due_date is before the as-of date"),
    ("known_ransomware_use", "boolean", "Known use in ransomware campaigns; NULL if not stated"),
    ("epss_score", "double", "Latest exploit probability (0-1); NULL if unscored"),
    ("epss_percentile", "double", "Percentile of the score within its day's file"),
    ("epss_score_date", "date", "Date of the score used"),
    ("cwes", "array<string>", "Weakness ids (CWE) listed for the entry"),
)

VENDOR_SUMMARY_COLUMNS = (
    ("vendor_project", "string", "Vendor or project; NULL vendors form one group"),
    ("exploited_vuln_count", "bigint", "Entries of the vendor in the ranked list"),
    ("avg_epss_score", "double", "Mean score of scored entries, rounded half up to 5 places"),
    ("max_epss_score", "double", "Highest score of the vendor's entries"),
    ("ransomware_vuln_count", "bigint", "Entries with known ransomware use; NULL if never stated"),
    ("past_due_count", "bigint", "Entries past their due date"),
    ("latest_date_added", "date", "Most recent addition to the catalog"),
)

# Governance tags: table tags and column tags of the gold tables.
TABLE_TAGS = {
    "kev_risk_ranked": {
        "layer": "gold",
        "domain": "vulnerability_management",
        "source": "cisa_kev_and_first_epss",
    },
    "vendor_summary": {"layer": "gold", "domain": "vulnerability_management"},
}
COLUMN_TAGS = {
    ("kev_risk_ranked", "epss_score"): {"data_source": "first_epss", "metric_type": "probability"},
    ("kev_risk_ranked", "known_ransomware_use"): {
        "data_source": "cisa_kev",
        "sensitivity": "threat_intel",
    },
}
