"""Choosing the latest scores sorts compact rows, and few of them in one task."""

from pyspark.sql import functions as F

from feedrank.operators.latest import latest
from feedrank.plans import audits, jobs
from feedrank.plans.pipeline import SCORE_ORDER_NAMES, VulnPipeline, score_order
from feedrank.sources.landed import Landing, spread


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_large_splits_are_dealt_over_more_tasks(spark):
    rows = spark.range(0, 1000, numPartitions=8)
    assert spread(rows).rdd.getNumPartitions() == 8
    dealt = spread(rows, rows_per_task=50)
    assert max(dealt.groupBy(F.spark_partition_id()).count().toPandas()["count"]) < 100
    assert dealt.distinct().count() == 1000


def test_latest_scores_equal_those_chosen_among_whole_rows(spark, odd):
    p = VulnPipeline(Landing.read(spark, odd))
    stored = VulnPipeline.from_bronze(p.bronze_catalog, p.bronze_scores, p.clock)
    whole = sorted(map(str, latest(p.scores_typed, ["cve_id"], score_order(), SCORE_ORDER_NAMES).collect()))
    assert whole
    assert sorted(map(str, p.scores_cleaned.collect())) == whole
    assert sorted(map(str, stored.scores_cleaned.collect())) == whole


def test_sorted_score_rows_hold_no_file_columns(spark, sf0001):
    p = VulnPipeline(Landing.read(spark, sf0001))
    window = next(line for line in plan(p.scores_latest).splitlines() if "Window [" in line)
    below = plan(p.scores_latest).split(window)[1].splitlines()
    assert not any("_file_modified_at" in line for line in below if "Project" in line and "cve_id" in line)


def test_file_audit_looks_for_the_latest_scores_once(spark, sf0001):
    audit = audits.file_row_audit(VulnPipeline(Landing.read(spark, sf0001)))
    assert plan(audit).count("row_number() windowspecdefinition(cve_id") == 2  # one for each feed


def test_scores_of_other_ids_are_left_out_before_the_sort(spark, sf0001):
    for report in (jobs.cve_lineage, jobs.high_score_crossings):
        lines = plan(report(spark, sf0001)).splitlines()
        scan = next(i for i, line in enumerate(lines) if "percentile#" in line or "cve#" in line)
        work = max(i for i, line in enumerate(lines[:scan]) if "Aggregate [cve_id" in line or "row_number()" in line)
        assert any("Join LeftSemi" in line for line in lines[work:scan]), report.__name__
