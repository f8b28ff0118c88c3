"""Reading landing folders of CSV files gives the same bronze rows as the landed tables."""

import os
import tempfile
from collections import Counter

import pytest

from feedrank.llm.frames import kept_once
from feedrank.plans import jobs
from tests.staging import stage


@pytest.fixture(scope="module")
def staged(sf0001):
    target = tempfile.mkdtemp(prefix="feedrank-landing-")
    stage(sf0001, target)
    return target


def by_name(rows, cols):
    return Counter(tuple([os.path.basename(r["_source_file"])] + [r[c] for c in cols]) for r in rows)


def test_refresh_from_folders_equals_refresh_from_tables(spark, sf0001, staged):
    root = tempfile.mkdtemp(prefix="feedrank-folders-")
    from_files = jobs.refresh_from_folders(
        spark, os.path.join(staged, "kev"), os.path.join(staged, "epss"), as_of="2026-06-10", root=root
    )
    cols = [c for c in from_files.columns]
    files_rows = Counter(tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in cols) for r in from_files.collect())
    tables_rows = Counter(
        tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in cols)
        for r in jobs.risk_ranked(spark, sf0001, as_of="2026-06-10").collect()
    )
    assert files_rows == tables_rows


def test_rows_of_one_task_can_be_read_by_several(spark):
    kept = kept_once(spark.range(10, numPartitions=1), 4)
    assert len(kept.inputFiles()) == 3
    assert sorted(r.id for r in kept.collect()) == list(range(10))
