"""Landed files judged as a whole. The feeds are made up."""

from dataclasses import replace

from feedrank.plans import jobs
from tests.made_up import landing


def scores(*ids, percentile="0.5"):
    return [(f"CVE-2024-{i:04}", "0.1", percentile) for i in ids]


def test_files_are_judged_in_the_order_they_landed(spark):
    catalog = {
        "a.csv": ("2024-01-01", [("CVE-2024-0001", "Acme", "Anvil", "2024-01-01", None, None)]),
        "b.csv": ("2024-01-02", [("CVE-2024-0001", "Acme", None, "2024-01-01", "Anvil", None)]),
        "c.csv": ("2024-01-03", [("CVE-2024-0001", "Acme", "Anvil", "2024-01-01", None, None)]),
        "notes.txt": ("2024-01-03", []),
    }
    days = {
        "1.csv": scores(*range(10)),
        "2.csv": scores(*range(4)),  # cut off
        "3.csv": scores(*range(5)),  # half of the last accepted file is enough
        "4.csv": [],
        "5.csv": [*scores(4, 3, 2, 1), *scores(0)],  # the third file in another order
        "6.csv": scores(0, 0, 1),
        "7.csv": scores(0, 1, 1),  # other rows are repeated
        "8.csv": scores(7, 8, 9),  # without a header
    }
    landed = landing(spark, catalog, {n: (f"2024-01-0{n[0]}", rows) for n, rows in days.items()})
    headers = [(n, 2, "cve,epss,percentile") for n in days if n != "8.csv"]
    heads = landed.score_heads.unionByName(spark.createDataFrame(headers, landed.score_heads.schema))
    # The header of one catalog file lacks the column that may be missing, another one more.
    short = "filter(header, c -> c != 'forensicTriage' AND (source_file != 'b.csv' OR c != 'notes'))"
    files = landed.catalog_files.selectExpr("* EXCEPT (header)", f"{short} AS header")
    landed = replace(landed, score_heads=heads, catalog_files=files)
    got = {r.source_file: (r.data_rows, r.reasons, r.copy_of) for r in jobs.landing_gate(spark, landed).collect()}
    assert got == {
        "a.csv": (1, [], None),
        "b.csv": (1, ["columns"], None),
        "c.csv": (1, ["copy"], "a.csv"),
        "1.csv": (10, [], None),
        "2.csv": (4, ["shrunk"], None),
        "3.csv": (5, [], None),
        "4.csv": (0, ["empty", "shrunk"], None),
        "5.csv": (5, ["copy"], "3.csv"),
        "6.csv": (3, [], None),
        "7.csv": (3, [], None),
        "8.csv": (3, ["columns"], None),
    }

    def rows_by_file(name):
        return {r[0]: r[1] for r in spark.table(name).groupBy("_source_file").count().collect()}

    assert rows_by_file("bronze.kev_raw") == {"a.csv": 1}
    assert rows_by_file("bronze.epss_raw") == {"1.csv": 10, "3.csv": 5, "6.csv": 3, "7.csv": 3}
    assert rows_by_file("bronze.kev_set_aside") == {"b.csv": 1, "c.csv": 1}
    assert rows_by_file("bronze.epss_set_aside") == {"2.csv": 4, "5.csv": 5, "8.csv": 3}


def test_nothing_landed(spark):
    assert jobs.landing_gate(spark, landing(spark, {}, {})).count() == 0
