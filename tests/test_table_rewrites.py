"""Table rewrites keep the previous rows until the new ones are complete."""

import tempfile

import pytest
from pyspark.sql import functions as F

from feedrank.plans import jobs
from feedrank.plans.refresh import EPSS_HISTORY, KEV, KEV_QUARANTINE
from feedrank.sinks.tables import TableSpec, publish, table_state


def test_failed_write_keeps_rows(spark):
    root = tempfile.mkdtemp(prefix="feedrank-rewrites-")
    spec = TableSpec("rewrites.items", "Items", "gold")
    publish(spark, spark.range(5), spec, root, "r1")
    broken = spark.range(5).select(F.when(F.col("id") < 9, F.raise_error(F.lit("stopped"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish(spark, broken, spec, root, "r2")
    assert spark.table(spec.name).count() == 5
    assert table_state(spark, spec.name) == "writing"
    publish(spark, spark.table(spec.name).where("id > 2"), spec, root, "r3")
    assert sorted(r.id for r in spark.table(spec.name).collect()) == [3, 4]
    assert table_state(spark, spec.name) == "complete"


def test_partitioned_table_keeps_properties(spark, sf0001):
    root = tempfile.mkdtemp(prefix="feedrank-history-")
    first = sorted(map(str, jobs.score_history(spark, sf0001, root=root).collect()))
    spark.sql(f"ALTER TABLE {EPSS_HISTORY.name} SET TBLPROPERTIES ('owner_team' = 'risk')")
    assert first and sorted(map(str, jobs.score_history(spark, sf0001, root=root).collect())) == first
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {EPSS_HISTORY.name}").collect()}
    assert properties["owner_team"] == "risk" and properties["quality"] == "silver"


def test_silver_and_quarantine_are_stored_together(spark, sf0001):
    root = tempfile.mkdtemp(prefix="feedrank-silver-")
    kept = jobs.silver_catalog(spark, sf0001, root=root).count()
    assert kept == spark.table(KEV.name).count()
    assert kept + spark.table(KEV_QUARANTINE.name).count() == jobs.catalog_cleaned(spark, sf0001).count()


def test_rule_history_takes_each_run_once(spark, sf0001):
    root = tempfile.mkdtemp(prefix="feedrank-rules-")
    rates = jobs.rule_failure_rates(spark, sf0001, root=root)
    jobs.rule_failure_rates(spark, sf0001, root=root)
    stored = spark.table("silver.rule_failure_history")
    assert stored.join(rates.select("run_id").distinct(), "run_id", "left_semi").count() == rates.count()


def test_each_feed_is_read_once(spark, sf0001):
    for job, column in ((jobs.catalog_cleaned, "cveID#"), (jobs.scores_cleaned, "percentile#")):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        scans = [line for line in plan.splitlines() if "Relation [" in line and column in line]
        assert len(scans) == 1, plan
