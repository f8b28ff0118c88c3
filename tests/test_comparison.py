"""Differences between two stored states. The rows and feeds are made up."""

from feedrank.plans.comparison import changed_rows, compare_states, stored_state
from feedrank.plans.refresh import Refresh
from feedrank.session import RunClock
from tests.made_up import landing

SCHEMA = "k string, score double, names array<string>, _run string"
NAN = float("nan")


def differing(before, after, key="k"):
    return {r.row_key: (r.change, r.changed_columns) for r in changed_rows(before, after, key).collect()}


def test_rows_are_matched_by_key_and_compared_exactly(spark):
    before = [("same", 1.0, ["a", None], "1"), ("nan", NAN, None, "1"), ("gone", 1.0, [], "1"), (None, 1.0, ["a"], "1")]
    after = [("same", 1.0, ["a", None], "2"), ("nan", NAN, [], "2"), ("new", None, None, "2"), (None, None, ["A"], "2")]
    got = differing(spark.createDataFrame(before, SCHEMA), spark.createDataFrame(after, SCHEMA))
    assert got == {
        "nan": ("changed", ["names"]),
        "gone": ("removed", []),
        "new": ("added", []),
        None: ("changed", ["score", "names"]),
    }


def test_a_row_of_nulls_is_still_a_row(spark):
    rows = spark.createDataFrame([(None, None, None, None)], SCHEMA)
    none = rows.limit(0)
    assert differing(rows, none) == {None: ("removed", [])}
    assert differing(none, rows) == {None: ("added", [])}
    assert differing(rows, rows) == differing(none, none) == {}


def test_a_new_column_changes_the_rows_that_fill_it(spark):
    before = spark.createDataFrame([("a",), ("b",)], "k string")
    after = spark.createDataFrame([("a", 1), ("b", None)], "k string, more int")
    assert differing(before, after) == {"a": ("changed", ["more"])}


def test_a_state_outlives_the_next_refresh(spark):
    catalog = {"a.csv": ("2024-01-01", [("CVE-2024-0001", "Acme", "Anvil", "2024-01-01", None, None)])}
    more = {"b.csv": ("2024-01-08", [("CVE-2024-0002", "Acme", "Anvil", "2024-01-08", None, None)])}
    scores = {"1.csv": ("2024-01-01", [("CVE-2024-0001", "0.1", None)])}
    clock = RunClock.resolve("2024-02-01")
    Refresh(spark, landing(spark, catalog, scores), clock).run()
    before = stored_state(spark)
    assert compare_states(before, stored_state(spark)).count() == 0
    Refresh(spark, landing(spark, catalog | more, scores), clock).run()
    differing = compare_states(before, stored_state(spark)).collect()
    got = {(r.table_name, r.row_key, r.change, *r.changed_columns) for r in differing}
    assert got == {
        ("silver.kev", "CVE-2024-0002", "added"),
        ("gold.kev_risk_ranked", "CVE-2024-0002", "added"),
        ("gold.vendor_summary", "Acme", "changed", "exploited_vuln_count", "latest_date_added"),
    }
