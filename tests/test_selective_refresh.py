"""Refreshing chosen tables leaves the others as stored. The feeds are made up."""

import pytest

from feedrank.plans.refresh import NAMES, UPSTREAM, Refresh
from feedrank.session import RunClock
from tests.made_up import landing

CATALOG = {"a.csv": ("2024-01-01", [("CVE-2024-0001", "Acme", "Anvil", "2024-01-01", None, None)])}
MORE = {"b.csv": ("2024-01-08", [("CVE-2024-0002", "Acme", "Anvil", "2024-01-08", None, None)])}
SCORES = {"1.csv": ("2024-01-01", [("CVE-2024-0001", "0.1", None)])}
NEWER = {"2.csv": ("2024-01-02", [("CVE-2024-0001", "0.6", None), ("CVE-2024-0002", "0.7", None)])}
CLOCK = RunClock.resolve("2024-02-01")


def properties(spark, name):
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


@pytest.fixture(scope="module")
def refreshed(spark):
    """A full refresh of the first files, then the score side of all files."""
    Refresh(spark, landing(spark, CATALOG, SCORES), CLOCK).run()
    before = {name: (sorted(map(str, spark.table(name).collect())), properties(spark, name)) for name in NAMES}
    named = ["gold.kev_risk_ranked", "silver.epss", "bronze.epss_raw"]
    Refresh(spark, landing(spark, CATALOG | MORE, SCORES | NEWER), CLOCK).run(named)
    return before, named


def test_named_tables_follow_from_stored_upstream(spark, refreshed):
    assert spark.table("bronze.epss_raw").count() == 3
    got = [(r.cve_id, r.epss_score) for r in spark.table("gold.kev_risk_ranked").collect()]
    assert got == [("CVE-2024-0001", 0.6)]  # the new score, over the catalog as stored


def test_other_tables_keep_rows_and_properties(spark, refreshed):
    before, named = refreshed
    for name in set(NAMES) - set(named):
        assert (sorted(map(str, spark.table(name).collect())), properties(spark, name)) == before[name], name


def test_unknown_names_and_missing_upstream_are_refused(spark, refreshed, monkeypatch):
    run = Refresh(spark, landing(spark, CATALOG, SCORES), CLOCK)
    with pytest.raises(ValueError, match="gold.nothing"):
        run.run(["gold.nothing"])
    monkeypatch.setitem(UPSTREAM, "silver.epss", ("bronze.not_stored",))
    with pytest.raises(ValueError, match="bronze.not_stored"):
        run.run(["silver.epss"])
