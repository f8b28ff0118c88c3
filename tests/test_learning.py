"""Learned jobs: well-formed predictions and better-than-chance held-out ranking."""

import pytest
from pyspark.sql import functions as F

from feedrank.plans import jobs
from feedrank.plans.models import fit_ransomware, fit_rise


@pytest.fixture(scope="module")
def layers(spark, sf001):
    return jobs.pipeline(spark, sf001)


def test_ransomware_classifier_holds_out(layers):
    fitted = fit_ransomware(layers)
    assert fitted.test.count() > 0
    ids_train = {r.cve_id for r in fitted.train.select("cve_id").collect()}
    ids_test = {r.cve_id for r in fitted.test.select("cve_id").collect()}
    assert not ids_train & ids_test
    assert fitted.auc() > 0.5


def test_ransomware_candidates_are_unflagged(spark, sf001):
    out = jobs.ransomware_use_classifier(spark, sf001)
    assert out.where(F.col("known_ransomware_use")).count() == 0
    bounds = out.agg(F.min("ransomware_probability"), F.max("ransomware_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_rise_forecast_time_split(layers):
    fitted = fit_rise(layers)
    latest_train = fitted.train.agg(F.max("score_date")).first()[0]
    earliest_test = fitted.test.agg(F.min("score_date")).first()[0]
    assert latest_train < earliest_test
    assert fitted.auc() > 0.5


def test_rise_forecast_one_row_per_entry(spark, sf001):
    out = jobs.score_rise_forecast(spark, sf001)
    assert out.count() == out.select("cve_id").distinct().count() > 0
