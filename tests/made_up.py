"""Small landings for tests. All ids, vendors and scores are made up."""

from __future__ import annotations

import datetime as dt

from feedrank.plans.pipeline import VulnPipeline
from feedrank.plans.vulns import CATALOG_COLUMNS
from feedrank.session import RunClock
from feedrank.sources.landed import Landing


def landing(spark, catalog: dict, scores: dict) -> Landing:
    """``catalog``: file name -> (day, rows of id, vendor, product, added, due, ransomware use);
    ``scores``: file name -> (day, rows of id, score, percentile). Files are modified and land
    on their day.
    """

    def time(day: str) -> dt.datetime:
        return dt.datetime.fromisoformat(f"{day}T12:00:00+00:00")

    entries, scored = [], []
    for name, (_, rows) in catalog.items():
        for cve, vendor, product, added, due, ransomware in rows:
            known = dict(
                cveID=cve, vendorProject=vendor, product=product, dateAdded=added, dueDate=due,
                knownRansomwareCampaignUse=ransomware,
            )
            entries.append((*[known.get(c) for c in CATALOG_COLUMNS], name))
    for name, (_, rows) in scores.items():
        scored += [(*row, name) for row in rows]
    text = " string, "
    return Landing(
        catalog_entries=spark.createDataFrame(entries, text.join([*CATALOG_COLUMNS, "_source_file"]) + " string"),
        catalog_files=spark.createDataFrame(
            [(n, time(d), time(d), list(CATALOG_COLUMNS), 1) for n, (d, _) in catalog.items()],
            "source_file string, modified_at timestamp, landed_at timestamp, header array<string>, byte_size long",
        ),
        score_entries=spark.createDataFrame(scored, "cve string, epss string, percentile string, _source_file string"),
        score_files=spark.createDataFrame(
            [(n, time(d), time(d), 1) for n, (d, _) in scores.items()],
            "source_file string, modified_at timestamp, landed_at timestamp, byte_size long",
        ),
        score_heads=spark.createDataFrame(
            [(n, 1, f"#model_version:v1,score_date:{d}T00:00:00Z") for n, (d, _) in scores.items()],
            "source_file string, line_no int, line string",
        ),
    )


def layers(spark, catalog: dict, scores: dict, as_of: str = "2024-06-01") -> VulnPipeline:
    return VulnPipeline(landing(spark, catalog, scores), RunClock.resolve(as_of))
