"""Host patch list over a made-up inventory."""

import datetime as dt

from pyspark.sql import functions as F

from feedrank.plans.hosts import findings, host_patch_list, remediation_by_team
from tests.made_up import layers

CATALOG = {
    "a.csv": (
        "2024-01-01",
        [
            ("CVE-2024-0001", "Acme", "Anvil", "2024-01-01", "2024-01-15", "Known"),
            ("CVE-2024-0002", "ACME ", "anvil", "2024-01-02", "2025-01-15", "Unknown"),
            ("CVE-2024-0003", "Acme", "Rocket  Skates", "2024-01-03", None, None),
            ("CVE-2024-0004", "Acme", None, "2024-01-04", "2024-01-15", "Known"),
        ],
    )
}
SCORES = {"s.csv": ("2024-01-05", [("CVE-2024-0002", "0.9", None), ("CVE-2024-0001", "0.2", None)])}


def patch_list(spark, inventory):
    ranked = layers(spark, CATALOG, SCORES).risk_ranked
    installs = spark.createDataFrame(inventory, "host_id long, vendor_project string, product string, owner string")
    return {r.host_id: tuple(r[1:]) for r in host_patch_list(ranked, installs).collect()}


def test_names_match_in_any_spelling_and_repeats_count_once(spark):
    got = patch_list(
        spark,
        [
            (1, "acme", " ANVIL", "x"),
            (1, "Acme", "Anvil", "y"),
            (1, "Acme", "rocket skates", None),
            (2, "Acme", "Rocket Skates", None),
            (3, "Acme", "Glue", None),
            (4, "Acme", None, None),
            (None, "Acme", "Anvil", None),
        ],
    )
    assert got == {
        1: (3, 1, 1, "CVE-2024-0002", 1, 0.9),
        2: (1, 0, 0, "CVE-2024-0003", 4, None),
    }


def test_one_product_on_most_hosts(spark):
    hosts = [(n, "Acme", "Anvil", None) for n in range(2000)] + [(n, "Acme", "Rocket Skates", None) for n in range(0, 2000, 100)]
    got = patch_list(spark, hosts)
    assert len(got) == 2000
    assert {n for n, row in got.items() if row[0] == 3} == set(range(0, 2000, 100))
    assert {row[3] for row in got.values()} == {"CVE-2024-0002"}


def test_empty_inventory(spark):
    assert patch_list(spark, []) == {}


def test_remediation_by_team(spark):
    catalog = {
        "a.csv": (
            "2024-01-01",
            [
                ("CVE-2024-0001", "Acme", "Anvil", "2024-01-01", "2024-01-15", None),
                ("CVE-2024-0002", "Acme", "Anvil", "2024-01-02", "2024-03-01", None),
                ("CVE-2024-0003", "Acme", "Anvil", "2024-01-03", None, None),
            ],
        )
    }
    installs = spark.createDataFrame(
        [(host, "ACME", "anvil") for host in (1, 1, 2, 3, 4)], "host_id long, vendor_project string, product string"
    )
    found = findings(layers(spark, catalog, {}).silver_catalog, installs)
    assert found.count() == 8  # no deadline, no finding
    day = dt.date
    fixes = [
        (1, "CVE-2024-0001", day(2024, 1, 15)),  # on the last day, and once more later
        (1, "CVE-2024-0001", day(2024, 1, 20)),
        (2, "CVE-2024-0001", day(2024, 1, 16)),
        (2, "CVE-2024-0002", day(2024, 2, 2)),  # has not happened yet
        (3, "CVE-2024-0001", None),
        (9, "CVE-2024-0001", day(2024, 1, 1)),
    ]
    made = spark.createDataFrame(fixes, "host_id long, cve_id string, fixed_on date")
    owners = spark.createDataFrame([(1, 10), (2, 10), (3, None)], "host_id long, team_id long")
    as_of = F.lit("2024-02-01").cast("date")
    got = {r.team_id: tuple(r[1:]) for r in remediation_by_team(found, made, owners, as_of).collect()}
    assert got == {10: (4, 1, 1, 0, 2, 0.5), None: (4, 0, 0, 2, 2, 0.0)}
    early = remediation_by_team(found, made.limit(0), owners, F.lit("2024-01-02").cast("date")).collect()
    assert {r.in_time_share for r in early} == {None}
