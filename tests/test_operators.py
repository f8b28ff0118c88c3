"""Operators: latest per key, quality gates, ranking, on small hand-made rows (made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedrank.operators import quality
from feedrank.operators.latest import latest
from feedrank.operators.quality import DROP, WARN, Rule
from feedrank.operators.ranking import global_rank, top_k

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 2, 1)


def rows(spark):
    return spark.createDataFrame(
        [
            ("a", T1, "f1", 1),
            ("a", T2, "f2", 2),
            ("b", T2, "f1", 3),
            ("b", T2, "f2", 4),
            (None, T1, "f1", 5),
            (None, T2, "f1", 6),
            ("c", None, "f1", 7),
            ("c", T1, "f0", 8),
            ("d", T1, "f1", 10),
            ("d", T1, "f1", 9),
        ],
        "k string, t timestamp, f string, v int",
    )


def test_latest_keeps_whole_newest_row_and_null_keys(spark):
    df = rows(spark)
    order = [F.col("t").desc_nulls_last(), F.col("f").desc_nulls_last()]
    got = sorted(
        (r.k or "", r.v) for r in latest(df, ["k"], order, ["t", "f"]).collect()
    )
    # b: same time, greater path wins; c: NULL time loses; d: tie broken by content.
    assert got == [("", 5), ("", 6), ("a", 2), ("b", 4), ("c", 8), ("d", 9)]


def test_latest_is_independent_of_partitioning(spark):
    df = rows(spark)
    order = [F.col("t").desc_nulls_last(), F.col("f").desc_nulls_last()]
    base = sorted(map(tuple, latest(df, ["k"], order, ["t", "f"]).collect()), key=str)
    for n in (1, 3, 7):
        other = sorted(map(tuple, latest(df.repartition(n), ["k"], order, ["t", "f"]).collect()), key=str)
        assert other == base


def test_latest_is_idempotent(spark):
    df = rows(spark)
    order = [F.col("t").desc_nulls_last(), F.col("f").desc_nulls_last()]
    once = latest(df, ["k"], order, ["t", "f"])
    twice = latest(once, ["k"], order, ["t", "f"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


RULES = (
    Rule("has_id", "id IS NOT NULL", DROP),
    Rule("positive", "x > 0", DROP),
    Rule("small", "x < 10", WARN),
)


def test_quality_gates_partition_rows(spark):
    df = spark.createDataFrame(
        [(1, 5), (2, -1), (None, 20), (None, None), (3, 50)], "id int, x int"
    )
    kept = quality.kept(df, RULES)
    quarantined = quality.quarantined(df, RULES, F.lit(T1))
    assert sorted(r.id for r in kept.collect()) == [1, 3]
    flagged = {(r.id, r.x): r._failed_rules for r in quarantined.collect()}
    assert flagged == {
        (2, -1): ["positive"],
        (None, 20): ["has_id"],
        (None, None): ["has_id", "positive"],
    }
    assert kept.count() + quarantined.count() == df.count()
    metrics = {r.rule: (r.passed_rows, r.failed_rows) for r in quality.rule_metrics(df, RULES, "t").collect()}
    assert metrics == {"has_id": (3, 2), "positive": (3, 2), "small": (2, 3)}


def test_violations_count_each_failed_rule(spark):
    q = spark.createDataFrame([(["a", "b"],), (["a"],)], "_failed_rules array<string>")
    got = {(r.source, r.rule): r.rows_quarantined for r in quality.violations({"s": q}).collect()}
    assert got == {("s", "a"): 2, ("s", "b"): 1}


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_global_rank_equals_row_number(spark, partitions):
    data = [(i, (i * 37) % 11 if i % 5 else None, f"id{i:03d}") for i in range(200)]
    df = spark.createDataFrame(data, "n int, score int, id string")
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    want = {r.id: r.r for r in df.withColumn("r", F.row_number().over(Window.orderBy(*order))).collect()}
    got = {r.id: r.rank for r in global_rank(df, order, "rank", num_partitions=partitions).collect()}
    assert got == want


def test_global_rank_within_groups(spark):
    data = [(g, i, f"id{g}{i:03d}") for g in ("x", "y", None) for i in range(50)]
    df = spark.createDataFrame(data, "g string, v int, id string")
    order = [F.col("v").desc(), F.col("id").asc()]
    w = Window.partitionBy("g").orderBy(*order)
    want = {r.id: r.r for r in df.withColumn("r", F.row_number().over(w)).collect()}
    got = {r.id: r.rank for r in global_rank(df, order, "rank", group_by=["g"], num_partitions=4).collect()}
    assert got == want


def test_top_k_numbers_rows(spark):
    df = spark.createDataFrame([(i, f"id{i}") for i in range(30)], "v int, id string")
    got = [(r.v, r.r) for r in top_k(df, [F.col("v").desc()], 3, "r").orderBy("r").collect()]
    assert got == [(29, 1), (28, 2), (27, 3)]
