"""Backtest and next listings on made-up feeds."""

import datetime as dt

import pytest

from feedrank.plans.history import vendor_score_trend
from feedrank.plans.listings import likely_next_listings, score_backtest
from tests.made_up import layers

DAY = dt.date.fromisoformat


def entry(cve, added, vendor="Acme"):
    return (cve, vendor, "Anvil", added, None, "Unknown")


def test_backtest_counts_hits_and_leaves_out_open_and_listed_ids(spark):
    catalog = {
        "old.csv": ("2024-01-01", [entry("CVE-2024-0005", None)]),  # never trusted: no date
        "new.csv": (
            "2024-03-01",
            [entry("CVE-2024-0001", "2024-01-31"), entry("CVE-2024-0002", "2024-02-01"), entry("CVE-2024-0003", "2024-01-01")],
        ),
    }
    scores = {
        "a.csv": (
            "2024-01-01",
            [
                ("CVE-2024-0001", "0.3", None),  # listed 30 days later: a hit
                ("CVE-2024-0002", "0.95", None),  # 31 days later: none
                ("CVE-2024-0003", "0.9", None),  # already listed
                ("CVE-2024-0004", "0.29999", None),  # never listed
                ("CVE-2024-0005", "0.9", None),  # listed without a trusted date
            ],
        ),
        "b.csv": ("2024-01-31", [("CVE-2024-0004", "0.05", None)]),  # 30 days before the newest file
        "c.csv": ("2024-02-01", [("CVE-2024-0004", "0.9", None)]),  # its outcome is open
    }
    got = {r.threshold_percent: r[1:] for r in score_backtest(layers(spark, catalog, scores)).collect()}
    assert list(got) == [10, 20, 30, 40, 50, 60, 70, 80, 90]
    assert got[20] == (3, 1, 0.75, 1.0, pytest.approx(1 / 3))
    assert got[30] == (2, 1, 0.5, 1.0, 0.5)
    assert got[40] == got[90] == (1, 0, 0.25, 0.0, 0.0)


def test_backtest_shares_of_nothing_are_null(spark):
    catalog = {"a.csv": ("2024-03-01", [entry("CVE-2024-0001", "2024-01-01")])}
    scores = {"a.csv": ("2024-03-01", [("CVE-2024-0002", "0.9", None)])}
    rows = score_backtest(layers(spark, catalog, scores)).collect()
    assert [tuple(r[1:]) for r in rows] == [(0, 0, None, None, None)] * 9


def test_next_listings_start_with_the_latest_unbroken_stretch(spark):
    catalog = {
        "a.csv": ("2024-01-01", [entry("CVE-2024-0002", "2024-01-01"), entry(" cve-2024-0003", None)]),
        "b.csv": ("2024-01-08", []),  # both have been removed again
    }
    scores = {
        "1.csv": ("2024-01-01", [("CVE-2024-0001", "0.7", None), ("CVE-2024-0004", "0.5", None)]),
        "2.csv": ("2024-01-02", [("CVE-2024-0001", "0.4", None)]),
        "3.csv": ("2024-01-03", [("CVE-2024-0001", "0.6", None)]),
        "5.csv": (
            "2024-01-05",
            [
                ("CVE-2024-0001", "0.8", None),
                ("CVE-2024-0002", "0.9", None),
                ("CVE-2024-0003", "0.9", None),
                ("CVE-2024-0004", "0.8", None),
                ("CVE-2024-0004", "1.5", None),  # repeated with an impossible score
                ("CVE-2024-0005", "0.49999", None),
            ],
        ),
    }
    got = [tuple(r) for r in likely_next_listings(layers(spark, catalog, scores)).collect()]
    assert got == [
        ("CVE-2024-0001", 0.8, DAY("2024-01-05"), DAY("2024-01-03")),
        ("CVE-2024-0004", 0.8, DAY("2024-01-05"), DAY("2024-01-01")),
    ]


def test_vendor_trend_skips_weeks_without_scores(spark):
    catalog = {"a.csv": ("2024-01-01", [entry("CVE-2024-0001", "2024-01-01", None), entry("CVE-2024-0002", "2024-01-01", None)])}
    scores = {
        "1.csv": ("2024-01-07", [("CVE-2024-0001", "0.1", None), ("CVE-2024-0002", "0.2", None)]),  # a Sunday
        "2.csv": ("2024-01-15", [("CVE-2024-0001", "0.5", None)]),
        "3.csv": ("2024-01-16", [("CVE-2024-0001", "0.50001", None)]),
    }
    p = layers(spark, catalog, scores)
    from feedrank.plans.history import score_history

    got = sorted(map(tuple, vendor_score_trend(score_history(p), p.silver_catalog).collect()), key=lambda r: r[1])
    assert got == [
        (None, DAY("2024-01-01"), 2, 0.15, None, None),
        (None, DAY("2024-01-15"), 1, 0.50001, DAY("2024-01-01"), 0.35001),  # 0.500005 rounds up
    ]
