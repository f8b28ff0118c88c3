"""Each job equals its plain SQL statement, run independently in DuckDB."""

import pytest

from feedrank.plans import jobs
from feedrank.plans.sql import available, statement
from tests.compare import assert_same, duck

AS_OF = "2026-06-10"
RUN_TIME_COLUMNS = ("_ingested_at", "_quarantined_at")


def run(spark, name, tables_dir):
    job = getattr(jobs, name)
    params = job.__code__.co_varnames[: job.__code__.co_argcount]
    kwargs = {"as_of": AS_OF} if "as_of" in params else {}
    if "write" in params:
        kwargs["write"] = False
    return job(spark, tables_dir, **kwargs)


# Statements of streaming results are checked against the streams elsewhere;
# here every statement whose name is a job runs against that job.
JOB_STATEMENTS = [name for name in available() if hasattr(jobs, name)]


@pytest.mark.parametrize("name", JOB_STATEMENTS)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, which, sf001, odd):
    tables_dir = sf001 if which == "sf0.01" else odd
    df = run(spark, name, tables_dir)
    con = duck(tables_dir)
    assert_same(df, con, statement(name, as_of=AS_OF), drop=RUN_TIME_COLUMNS)
