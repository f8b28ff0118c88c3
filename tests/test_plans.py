"""Plan shape and skew: hot keys are cut map-side, no Python runs, no full-row single partition."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedrank.operators.latest import latest
from feedrank.operators.ranking import global_rank
from feedrank.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_cuts_hot_key_before_shuffle(spark):
    # One key holds a third of the rows.
    rows = [("hot", i % 97, f"f{i % 7}") for i in range(3000)] + [(f"k{i}", i, "f1") for i in range(6000)]
    df = spark.createDataFrame(rows, "k string, v int, f string").repartition(8)
    out = latest(df, ["k"], [F.col("v").desc(), F.col("f").desc()], ["v", "f"])
    out.collect()
    text = plan_text(out)
    assert "WindowGroupLimit" in text and "Partial" in text
    assert out.where("k = 'hot'").first().v == 96
    assert out.count() == 6001


def test_global_rank_with_hot_value(spark):
    # A third of the rows share one sort value; the unique key splits them.
    rows = [(0 if i % 3 == 0 else i, f"id{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "v int, id string")
    order = [F.col("v").desc(), F.col("id").asc()]
    want = {r.id: r.r for r in df.withColumn("r", F.row_number().over(Window.orderBy(*order))).collect()}
    got = global_rank(df, order, "rank", num_partitions=8)
    assert {r.id: r.rank for r in got.collect()} == want


def test_ranked_list_plan(spark, sf0001):
    ranked = jobs.risk_ranked(spark, sf0001, as_of="2026-06-10")
    ranked.collect()
    text = plan_text(ranked)
    assert "PythonUDF" not in text and "EvalPython" not in text
    for line in text.splitlines():
        if "SinglePartition" in line:
            assert "cve_id" not in line, line


def test_scans_are_pruned(spark, sf001):
    df = jobs.kpi_overview(spark, sf001, as_of="2026-06-10")
    df.collect()
    text = plan_text(df)
    # The catalog description text is never read for the headline figures.
    assert "shortDescription" not in text
