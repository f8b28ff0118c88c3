"""Publishing: declared schemas, comments, properties, tags and reruns."""

import tempfile

import pytest
from pyspark.sql import functions as F

from feedrank.plans import jobs
from feedrank.plans.refresh import TABLES, table_counts, table_states
from feedrank.sinks.tables import SchemaMismatch, TableSpec, conform, publish, read_tags, table_state

COLUMNS = (("id", "int", "The id, it's \"quoted\""), ("name", "string", "A name"))


def test_conform_refuses_drift(spark):
    good = spark.createDataFrame([(1, "a")], "id int, name string")
    assert conform(good, COLUMNS).schema.fields[0].metadata["comment"].startswith("The id")
    for bad in (
        spark.createDataFrame([(1, "a")], "id bigint, name string"),
        spark.createDataFrame([("a", 1)], "name string, id int"),
        spark.createDataFrame([(1,)], "id int"),
        spark.createDataFrame([(1, "a", 2)], "id int, name string, extra int"),
    ):
        with pytest.raises(SchemaMismatch):
            conform(bad, COLUMNS)


def test_publish_keeps_quoted_comments_and_tags(spark):
    root = tempfile.mkdtemp(prefix="feedrank-publish-")
    spec = TableSpec(
        "pubtest.items", "Items, 'quoted' comment", "gold", COLUMNS, {"layer": "gold", "note": "it's"},
        {"name": {"sensitivity": "low"}},
    )
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    publish(spark, df, spec, root, "r1")
    publish(spark, df.where("id = 1"), spec, root, "r2")
    assert spark.table("pubtest.items").count() == 1
    assert table_state(spark, "pubtest.items") == "complete"
    comments = {f.name: f.metadata.get("comment") for f in spark.table("pubtest.items").schema}
    assert comments["id"] == "The id, it's \"quoted\""
    tags = sorted(read_tags(spark, ["pubtest.items"]), key=str)
    assert ("items", None, "note", "it's") in tags
    assert ("items", "name", "sensitivity", "low") in tags


def test_refresh_twice_and_rerun(spark, sf0001):
    root = tempfile.mkdtemp(prefix="feedrank-refresh-")
    first = jobs.daily_refresh(spark, sf0001, as_of="2026-06-10", root=root)
    rows1 = sorted(map(str, first.collect()))
    counts1 = {r.table_name: r.row_count for r in table_counts(spark).collect()}
    second = jobs.daily_refresh(spark, sf0001, as_of="2026-06-10", root=root)
    assert sorted(map(str, second.collect())) == rows1
    assert set(table_states(spark).values()) == {"complete"}
    # Simulate a run stopped partway: one table marked as being written, with
    # its rows doubled, then recover by running again.
    spark.sql("ALTER TABLE silver.kev SET TBLPROPERTIES ('feedrank.state' = 'writing')")
    doubled = spark.table("silver.kev").unionByName(spark.table("silver.kev")).collect()
    spark.createDataFrame(doubled, spark.table("silver.kev").schema).write.insertInto("silver.kev", overwrite=True)
    assert table_states(spark)["silver.kev"] == "writing"
    recovered = {r.table_name: r.row_count for r in jobs.refresh_rerun(spark, sf0001, as_of="2026-06-10", root=root).collect()}
    assert recovered == counts1
    assert set(table_states(spark).values()) == {"complete"}
    assert len(recovered) == len(TABLES)
    ranked = spark.table("gold.kev_risk_ranked")
    assert ranked.agg(F.min("risk_rank"), F.max("risk_rank"), F.count("*")).first() == (1, counts1["gold.kev_risk_ranked"], counts1["gold.kev_risk_ranked"])


def test_governance_tags_idempotent(spark, sf0001):
    root = tempfile.mkdtemp(prefix="feedrank-tags-")
    once = sorted(map(tuple, jobs.apply_governance_tags(spark, sf0001, as_of="2026-06-10", root=root).collect()), key=str)
    twice = sorted(map(tuple, jobs.apply_governance_tags(spark, sf0001, as_of="2026-06-10", root=root).collect()), key=str)
    assert once == twice and len(once) == 9
