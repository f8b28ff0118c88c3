"""Run replays equal a brute-force recomputation over each run's visible files."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from feedrank.operators import quality
from feedrank.plans import jobs, reports, vulns
from feedrank.plans.pipeline import VulnPipeline
from feedrank.plans.runs import Replay, kpi_history, new_catalog_entries, rank_history, rule_failure_rates
from feedrank.session import RunClock
from feedrank.sources.landed import Landing
from tests.made_up import landing


@pytest.fixture(scope="module")
def replay(spark, sf0001):
    return Replay(VulnPipeline(Landing.read(spark, sf0001)))


@pytest.fixture(scope="module")
def runs(spark, sf0001):
    rows = Landing.read(spark, sf0001).refresh_runs.orderBy("started_at", "run_id").collect()
    done = [r for r in rows if r.finished_at is not None]
    # The first run, a manual rerun after a stop, one in the middle and the last.
    manual = [r for r in done if r.trigger == "manual"][:1]
    return [done[0], *manual, done[len(done) // 2], done[-1]]


def direct(spark, sf0001, run):
    landing = Landing.read(spark, sf0001).visible_at(run.started_at)
    return VulnPipeline(landing, RunClock.resolve(run.as_of_date))


def test_kpis_match_direct(spark, sf0001, replay, runs):
    replayed = {r.run_id: r for r in kpi_history(replay).collect()}
    for run in runs:
        want = reports.kpi_overview(direct(spark, sf0001, run).enriched).first()
        got = replayed[run.run_id]
        assert tuple(got)[2:] == tuple(want), run.run_id


def test_ranks_match_direct(spark, sf0001, replay, runs):
    history = rank_history(replay).cache()
    for run in runs:
        want = {r.cve_id: (r.risk_rank, r.epss_score) for r in direct(spark, sf0001, run).risk_ranked.collect()}
        got = {
            r.cve_id: (r.risk_rank, r.epss_score)
            for r in history.where(F.col("run_id") == run.run_id).collect()
        }
        assert got == want, run.run_id


def test_rule_rates_match_direct(spark, sf0001, replay, runs):
    rates = rule_failure_rates(replay).collect()
    for run in runs:
        p = direct(spark, sf0001, run)
        want = {
            (r.feed, r.rule): (r.failed_rows, r.passed_rows + r.failed_rows)
            for r in reports.rule_metrics(p.catalog_cleaned, p.scores_cleaned).collect()
        }
        got = {(r.feed, r.rule): (r.failed_rows, r.total_rows) for r in rates if r.run_id == run.run_id}
        assert got == want, run.run_id


def test_new_entries_are_differences_of_silver(spark, sf0001, replay):
    landing = Landing.read(spark, sf0001)
    done = [r for r in landing.refresh_runs.orderBy("started_at", "run_id").collect() if r.finished_at]
    new = new_catalog_entries(replay).collect()
    for prev, run in [(None, done[0]), (done[9], done[10]), (done[-2], done[-1])]:
        ids = {r.cve_id for r in direct(spark, sf0001, run).silver_catalog.collect()}
        before = {r.cve_id for r in direct(spark, sf0001, prev).silver_catalog.collect()} if prev else set()
        got = {r.cve_id for r in new if r.run_id == run.run_id}
        assert got == ids - before, run.run_id


def test_visibility(spark, sf0001):
    seen = jobs.run_file_visibility(spark, sf0001)
    landing = Landing.read(spark, sf0001)
    run = landing.refresh_runs.orderBy("started_at").collect()[5]
    want = {r.source_file for r in landing.visible_at(run.started_at).catalog_files.collect()
            if r.source_file.endswith(".csv")}
    got = {r.source_file for r in seen.where((F.col("run_id") == run.run_id) & (F.col("feed") == "kev")).collect()}
    assert got == want
    firsts = seen.where("is_new").groupBy("source_file").count().where("count > 1").count()
    assert firsts == 0


def test_replayed_scores_are_those_of_catalog_ids(spark, replay):
    listed = {r.cve_id for r in replay.p.catalog_typed.select("cve_id").distinct().collect()}
    scored = {r.cve_id for r in replay.catalog_scores().select("cve_id").distinct().collect()}
    assert scored and scored <= listed


def test_rows_are_counted_by_stretch_of_runs(spark):
    scores = {
        "a.csv": ("2024-01-01", [("CVE-2024-0001", "0.1", "0.5"), ("CVE-2024-0002", "0.2", "0.5")]),
        "b.csv": ("2024-01-03", [("CVE-2024-0001", "0.3", "0.5"), ("CVE-2024-0001", "0.4", "0.5")]),
    }
    land = landing(spark, {}, scores)
    starts = ", ".join(f"({day}, date'2024-01-0{day}', timestamp'2024-01-0{day} 13:00:00')" for day in range(1, 5))
    runs = spark.sql(f"SELECT run_id, day AS as_of_date, at AS started_at, at AS finished_at, 'schedule' AS trigger "
                     f"FROM VALUES {starts} AS t(run_id, day, at)")
    winners = Replay(VulnPipeline(replace(land, refresh_runs=runs))).score_winners()
    got = sorted(map(tuple, winners.select("cve_id", "epss_score", "first_seq", "last_seq").collect()))
    assert got == [("CVE-2024-0001", 0.1, 1, 2), ("CVE-2024-0001", 0.4, 3, 4), ("CVE-2024-0002", 0.2, 1, 4)]
