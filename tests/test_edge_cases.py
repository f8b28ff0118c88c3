"""Edge cases of cleaning, gating, ranking and rollups on small hand-built bronze rows.

All rows are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedrank.plans import reports, vulns
from feedrank.plans.pipeline import VulnPipeline
from feedrank.session import RunClock
from feedrank.sources.attributes import chosen_comment_lines

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 2, 1)
RUN = dt.datetime(2024, 3, 1)


def catalog(spark, rows):
    """Bronze catalog rows from dicts of raw values (missing columns are NULL)."""
    cols = list(vulns.CATALOG_COLUMNS)
    schema = ", ".join(f"{c} string" for c in cols) + ", _source_file string, _file_modified_at timestamp"
    data = []
    for r in rows:
        base = {"vendorProject": "Acme", "dateAdded": "2024-01-01", "knownRansomwareCampaignUse": "Unknown"}
        base.update(r)
        data.append(tuple(base.get(c) for c in cols) + (base.get("file", "f2.csv"), base.get("ts", T2)))
    return spark.createDataFrame(data, schema).withColumn("_ingested_at", F.lit(RUN))


def scores(spark, rows):
    schema = "cve string, epss string, percentile string, _source_file string, _file_modified_at timestamp, _model_version string, _score_date string"
    data = [
        (r["cve"], r.get("epss"), r.get("percentile", "0.5"), r.get("file", "s.csv"), r.get("ts", T2), "v1", r.get("day", "2024-02-01"))
        for r in rows
    ]
    return spark.createDataFrame(data, schema).withColumn("_ingested_at", F.lit(RUN))


def layers(spark, kev_rows, epss_rows=(), as_of="2024-03-01", collapse=False):
    return VulnPipeline.from_bronze(
        catalog(spark, kev_rows), scores(spark, list(epss_rows)), RunClock.resolve(as_of, RUN), collapse
    )


def ids(df):
    return sorted((r.cve_id or "") for r in df.select("cve_id").collect())


def test_newest_bad_row_hides_older_good_row(spark):
    p = layers(spark, [
        {"cveID": "CVE-2024-0001", "dateAdded": "", "file": "new.csv", "ts": T2},
        {"cveID": "CVE-2024-0001", "dateAdded": "2024-01-01", "file": "old.csv", "ts": T1},
    ])
    assert ids(p.silver_catalog) == []
    assert ids(p.catalog_quarantine) == ["CVE-2024-0001"]


def test_blank_ids_each_quarantined_or_collapsed(spark):
    rows = [{"cveID": "", "file": "a.csv"}, {"cveID": "  ", "file": "b.csv"}, {"cveID": None, "file": "c.csv"}]
    assert layers(spark, rows).catalog_quarantine.count() == 3
    assert layers(spark, rows, collapse=True).catalog_quarantine.count() == 1


def test_key_only_in_old_snapshot_is_kept(spark):
    p = layers(spark, [
        {"cveID": "CVE-2024-0001", "file": "old.csv", "ts": T1},
        {"cveID": "CVE-2024-0002", "file": "new.csv", "ts": T2},
    ])
    assert ids(p.silver_catalog) == ["CVE-2024-0001", "CVE-2024-0002"]


def test_null_ransomware_flags(spark):
    p = layers(spark, [
        {"cveID": "CVE-2024-0001", "vendorProject": "Quiet", "knownRansomwareCampaignUse": None},
        {"cveID": "CVE-2024-0002", "vendorProject": "Quiet", "knownRansomwareCampaignUse": None},
        {"cveID": "CVE-2024-0003", "vendorProject": "Loud", "knownRansomwareCampaignUse": " known"},
    ])
    summary = {r.vendor_project: r.ransomware_vuln_count for r in p.vendor_summary.collect()}
    assert summary == {"Quiet": None, "Loud": 1}
    assert reports.kpi_overview(p.enriched).first().ransomware_cves == 1


def test_dirty_dates_and_ids(spark):
    p = layers(spark, [
        {"cveID": "CVE-2024-0001", "dateAdded": " 2024-01-05"},
        {"cveID": "CVE-2024-0002", "dateAdded": "2020-1-5"},
        {"cveID": "\tCVE-2024-0003"},
        {"cveID": "CVE-2024-0004\n"},
        {"cveID": "cve‐2024–0005"},
    ])
    quarantined = {r.cve_id: r._failed_rules for r in p.catalog_quarantine.collect()}
    assert quarantined == {
        "CVE-2024-0001": ["date_added_not_null"],
        "CVE-2024-0002": ["date_added_not_null"],
        "\tCVE-2024-0003": ["valid_cve_id"],
        "CVE-2024-0004\n": ["valid_cve_id"],
    }
    assert ids(p.silver_catalog) == ["CVE-2024-0005"]


def test_special_scores(spark):
    p = layers(spark, [{"cveID": "CVE-2024-0001"}], [
        {"cve": "CVE-2024-0001", "epss": "0"},
        {"cve": "CVE-2024-0002", "epss": "1"},
        {"cve": "CVE-2024-0003", "epss": "NaN"},
        {"cve": "CVE-2024-0004", "epss": "inf"},
        {"cve": "CVE-2024-0005", "epss": "-0.00100"},
        {"cve": "CVE-2024-0006", "epss": "1.00001"},
        {"cve": "CVE-2024-0007", "epss": "n/a"},
    ])
    assert ids(p.silver_scores) == ["CVE-2024-0001", "CVE-2024-0002"]
    assert p.score_quarantine.count() == 5


def test_bad_newest_score_leaves_entry_unscored(spark):
    p = layers(spark, [{"cveID": "CVE-2024-0001"}], [
        {"cve": "CVE-2024-0001", "epss": "0.5", "day": "2024-01-01", "file": "d1.csv", "ts": T1},
        {"cve": "CVE-2024-0001", "epss": "1.5", "day": "2024-01-02", "file": "d2.csv", "ts": T2},
    ])
    assert p.risk_ranked.first().epss_score is None


def test_vendor_ties_and_rounding(spark):
    rows = []
    for i, vendor in enumerate(["Zed", "Alpha", None, "Mid", "Mid"]):
        rows.append({"cveID": f"CVE-2024-{i:04d}", "vendorProject": vendor})
    p = layers(spark, rows, [
        {"cve": "CVE-2024-0003", "epss": "0.00001"},
        {"cve": "CVE-2024-0004", "epss": "0.00002"},
    ])
    top = [r.vendor_project for r in reports.top_vendors(p.vendor_summary, 3).collect()]
    assert top == ["Mid", "Alpha", "Zed"]
    mid = [r for r in p.vendor_summary.collect() if r.vendor_project == "Mid"][0]
    assert mid.avg_epss_score == 0.00002


def test_deadlines(spark):
    p = layers(spark, [
        {"cveID": "CVE-2024-0001", "dueDate": "2024-03-01"},
        {"cveID": "CVE-2024-0002", "dueDate": None},
        {"cveID": "CVE-2024-0003", "dueDate": "2024-02-29"},
    ], as_of="2024-03-01")
    past = {r.cve_id: r.is_past_due for r in p.risk_ranked.collect()}
    assert past == {"CVE-2024-0001": False, "CVE-2024-0002": False, "CVE-2024-0003": True}


def test_rule_counts_for_a_row_failing_three_rules(spark):
    p = layers(spark, [{"cveID": "BAD", "dateAdded": "", "vendorProject": None}])
    q = p.catalog_quarantine.first()
    assert q._failed_rules == ["valid_cve_id", "date_added_not_null"]
    metrics = {r.rule: r.failed_rows for r in reports.rule_metrics(p.catalog_cleaned, p.scores_cleaned).collect() if r.feed == "kev"}
    assert metrics == {"valid_cve_id": 1, "date_added_not_null": 1, "vendor_not_null": 1, "due_date_after_added": 0}
    by_rule = reports.quarantine_by_rule(p.catalog_quarantine, p.score_quarantine).collect()
    assert sorted((r.rule, r.rows_quarantined) for r in by_rule) == [("date_added_not_null", 1), ("valid_cve_id", 1)]


@pytest.mark.parametrize(
    "lines, want",
    [
        (["#exported by a mirror", "#model_version:v2,score_date:2024-05-01T00:00:00Z"], ("v2", "2024-05-01")),
        (["#b", "#a"], (None, None)),
    ],
)
def test_comment_line_choice(spark, lines, want):
    heads = spark.createDataFrame([("f.csv", line) for line in lines], "source_file string, line string")
    got = chosen_comment_lines(heads).first()
    assert (got.model_version, got.score_date_text) == want
    if want == (None, None):
        assert got.header_line == "#a"
