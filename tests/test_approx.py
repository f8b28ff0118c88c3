"""Approximate jobs stay within their stated error of the exact answers."""

import math

import pytest

from pyspark.sql import functions as F

from feedrank.plans import history, jobs


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_ids_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    approx = {r.score_date: (r.approx_ids, r.rows) for r in jobs.approx_distinct_cves_per_day(spark, tables).collect()}
    p = jobs.pipeline(spark, tables)
    rows = p.scores_typed.where(F.col("score_date").isNotNull())
    exact = {
        r.score_date: (r.ids, r.rows)
        for r in rows.groupBy("score_date").agg(F.countDistinct("cve_id").alias("ids"), F.count("*").alias("rows")).collect()
    }
    assert approx.keys() == exact.keys()
    for day, (ids, n) in exact.items():
        assert approx[day][1] == n
        assert abs(approx[day][0] - ids) <= 0.05 * ids, day


def test_quantiles_within_rank_error(spark, sf001):
    p = jobs.pipeline(spark, sf001)
    facts = history.score_history(p)
    days = {}
    for r in facts.select("score_date", "epss_score").collect():
        days.setdefault(r.score_date, []).append(r.epss_score)
    for r in jobs.approx_score_quantiles(spark, sf001).collect():
        scores = sorted(days[r.score_date])
        n = len(scores)
        assert r.n == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert value in scores
            target = math.ceil(q * n)
            lo = scores.index(value) + 1
            hi = n - scores[::-1].index(value)
            # Some position holding the returned value lies within 0.01 n of the exact rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.score_date, q)
