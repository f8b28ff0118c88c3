"""Quarantine replay on hand-made rows: corrected ids and dates are released and merged.

The ids and dates are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from feedrank.plans import jobs, vulns
from feedrank.plans.pipeline import VulnPipeline
from feedrank.plans.quarantine import replay_catalog
from feedrank.session import RunClock

T_OLD = dt.datetime(2024, 1, 1)
T_NEW = dt.datetime(2024, 2, 1)


def bronze(spark, rows):
    schema = ", ".join(f"{c} string" for c in vulns.CATALOG_COLUMNS) + ", _source_file string, _file_modified_at timestamp"
    full = []
    for cve, added, path, ts in rows:
        values = {c: None for c in vulns.CATALOG_COLUMNS}
        values.update(cveID=cve, dateAdded=added, vendorProject="Acme")
        full.append(tuple(values[c] for c in vulns.CATALOG_COLUMNS) + (path, ts))
    return spark.createDataFrame(full, schema).withColumn("_ingested_at", F.lit(T_NEW))


def replayed(spark, rows):
    p = VulnPipeline.from_bronze(bronze(spark, rows), None, RunClock.resolve("2024-03-01"))
    return replay_catalog(p.bronze_catalog, p.catalog_quarantine, p.silver_catalog)


def test_replay_releases_corrected_rows(spark):
    out = replayed(
        spark,
        [
            ("\tCVE-2024-0001", "2024-01-05", "new.csv", T_NEW),  # tab-padded id, newest file
            ("CVE-2024-0001", "2024-01-04", "old.csv", T_OLD),  # valid, but older
            ("CVE-2024-0002", "2024/01/07", "new.csv", T_NEW),  # date in another layout
            ("CVE-24-3", "2024-01-08", "new.csv", T_NEW),  # malformed id stays quarantined
            (None, "2024/01/08", "new.csv", T_NEW),  # so does a row without an id
        ],
    )
    released = {(r.original_cve_id, r.cve_id): r for r in out.released.collect()}
    assert set(released) == {("\tCVE-2024-0001", "CVE-2024-0001"), ("CVE-2024-0002", "CVE-2024-0002")}
    assert released[("\tCVE-2024-0001", "CVE-2024-0001")].merged_into_silver
    assert released[("CVE-2024-0002", "CVE-2024-0002")].previously_failed == ["date_added_not_null"]
    got = {r.cve_id: (r._source_file, r.date_added) for r in out.silver.collect()}
    assert got == {
        "CVE-2024-0001": ("new.csv", dt.date(2024, 1, 5)),
        "CVE-2024-0002": ("new.csv", dt.date(2024, 1, 7)),
    }
    assert {r.cve_id for r in out.quarantine.collect()} == {"CVE-24-3", None}


def test_only_the_quarantined_row_is_replayed(spark):
    out = replayed(
        spark,
        [
            # The undated row sorts first among those of its file, so it was quarantined.
            ("CVE-2024-0005", "soon", "new.csv", T_NEW),
            ("CVE-2024-0005", "2024-01-09", "new.csv", T_NEW),
            ("\tCVE-2024-0006", "2024-01-03", "old.csv", T_OLD),
            ("CVE-2024-0006", "2024-01-04", "new.csv", T_NEW),
        ],
    )
    released = [(r.original_cve_id, r.merged_into_silver) for r in out.released.collect()]
    assert released == [("\tCVE-2024-0006", False)]  # older than the row in silver
    assert [(r.cve_id, r._source_file) for r in out.silver.collect()] == [("CVE-2024-0006", "new.csv")]
    assert [r.cve_id for r in out.quarantine.collect()] == ["CVE-2024-0005"]


def test_job_moves_rows_between_the_tables(spark, odd):
    released = jobs.quarantine_replay(spark, odd).collect()
    for feed in ("kev", "epss"):
        quarantined = {r.cve_id for r in spark.table(f"silver.{feed}_quarantine").collect()}
        trusted = {(r.cve_id, r._source_file) for r in spark.table(f"silver.{feed}").collect()}
        for r in released:
            if r.feed == feed:
                assert r.original_cve_id not in quarantined
                assert not r.merged_into_silver or (r.cve_id, r._source_file) in trusted
        assert len(trusted) == len({cve for cve, _ in trusted})
