"""Column functions on small, deliberately dirty inputs (ids and values are made up for the tests)."""

import datetime as dt
import math

from pyspark.sql import functions as F

from feedrank.functions import (
    blank_to_null,
    canonical_id,
    exact_mean,
    matches_glob,
    round_half_up,
    safe_double,
    split_list,
    strict_date,
    token_flag,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_canonical_id(spark):
    raw = ["CVE-2024-0001", "  cve-2024-0002 ", "CVE‐2024–0003", "CVE−2024-0004", "", None, "\tcve-1\t", "CVE-2024-0005\n"]
    got = [r[0] for r in one_col(spark, raw).select(canonical_id("v")).collect()]
    assert got == ["CVE-2024-0001", "CVE-2024-0002", "CVE-2024-0003", "CVE-2024-0004", None, None, "\tCVE-1\t", "CVE-2024-0005\n"]
    again = one_col(spark, got).select(canonical_id("v")).collect()
    assert [r[0] for r in again] == got


def test_blank_to_null_strips_only_spaces(spark):
    raw = ["  Acme ", "   ", "", None, "\tTab\t", " no-break "]
    got = [r[0] for r in one_col(spark, raw).select(blank_to_null("v")).collect()]
    assert got == ["Acme", None, None, None, "\tTab\t", "no-break"]


def test_strict_date(spark):
    raw = ["2024-01-05", "2024-1-5", " 2024-01-05", "2024-01-05 ", "2024/01/05", "2024-02-30", "", None, "2024-01-05\n"]
    got = [r[0] for r in one_col(spark, raw).select(strict_date("v")).collect()]
    assert got == [dt.date(2024, 1, 5)] + [None] * 8


def test_safe_double(spark):
    raw = ["0.12345", "1", "0", "n/a", "", None, "NaN", "inf", "-0.00100", "1.5"]
    got = [r[0] for r in one_col(spark, raw).select(safe_double("v")).collect()]
    assert got[:2] == [0.12345, 1.0] and got[2] == 0.0
    assert got[3:6] == [None, None, None]
    assert math.isnan(got[6]) and got[7] == math.inf and got[8] == -0.001 and got[9] == 1.5


def test_token_flag(spark):
    raw = ["Known", " Known", "known", "Unknown", "UNKNOWN", "", None, "Known\t"]
    got = [r[0] for r in one_col(spark, raw).select(token_flag("v", "known")).collect()]
    assert got == [True, True, True, False, False, False, None, False]


def test_split_list(spark):
    raw = ["CWE-22, CWE-158", "CWE-79", "", None, ", CWE-1 ,,CWE-2,", " CWE-9", "CWE-3,CWE-3", "NVD-CWE-noinfo"]
    got = [r[0] for r in one_col(spark, raw).select(split_list("v")).collect()]
    assert got == [
        ["CWE-22", "CWE-158"],
        ["CWE-79"],
        [],
        [],
        ["CWE-1", "CWE-2"],
        [" CWE-9"],
        ["CWE-3", "CWE-3"],
        ["NVD-CWE-noinfo"],
    ]


def test_round_half_up_and_exact_mean(spark):
    df = one_col(spark, [0.00005, 0.12345, 0.99995, None], "double")
    got = [r[0] for r in df.select(round_half_up("v", 4)).collect()]
    assert got == [0.0001, 0.1235, 1.0, None]
    # The mean of 0.00001 and 0.00002 is 0.000015, which rounds up to 0.00002.
    means = spark.createDataFrame([("a", 0.00001), ("a", 0.00002), ("b", None)], "g string, v double")
    out = {r[0]: r[1] for r in means.groupBy("g").agg(exact_mean("v", 5)).collect()}
    assert out == {"a": 0.00002, "b": None}


def test_matches_glob(spark):
    paths = ["/a/x.csv", "/a/x.csv.gz", "/a/x.csv.bak", "/a/README.txt", "/a.csv/y.txt", "/a/x (copy).csv"]
    df = one_col(spark, paths)
    csv = [r[0] for r in df.where(matches_glob("v", "*.csv")).collect()]
    csv_any = [r[0] for r in df.where(matches_glob("v", "*.csv*")).collect()]
    assert csv == ["/a/x.csv", "/a/x (copy).csv"]
    assert csv_any == ["/a/x.csv", "/a/x.csv.gz", "/a/x.csv.bak", "/a/x (copy).csv"]
