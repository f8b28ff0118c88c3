"""Property: the distributed global rank equals a single-partition row_number."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedrank.operators.ranking import global_rank

scores = st.one_of(st.none(), st.sampled_from([0.0, 0.5, 0.12345, 1.0]), st.floats(0, 1))
days = st.one_of(st.none(), st.integers(0, 3))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(scores, days), min_size=1, max_size=60), parts=st.integers(1, 6))
def test_global_rank_matches_row_number(spark, rows, parts):
    data = [(s, d, f"id{i:03d}") for i, (s, d) in enumerate(rows)]
    df = spark.createDataFrame(data, "score double, day int, id string")
    order = [F.col("score").desc_nulls_last(), F.col("day").desc_nulls_last(), F.col("id").asc()]
    want = {r.id: r.r for r in df.withColumn("r", F.row_number().over(Window.orderBy(*order))).collect()}
    got = {r.id: r.rank for r in global_rank(df, order, "rank", num_partitions=parts).collect()}
    assert got == want
