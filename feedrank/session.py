"""Session-level helpers: checkpoint folder and the clock of one run."""

from __future__ import annotations

import datetime as dt
import tempfile
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session, installing it if needed.

    The folder is read from ``spark.checkpoint.dir`` (the shared folder a cluster
    names for checkpoints). Only a local-mode session without that setting gets a
    fresh private folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir must name a shared folder for checkpoints"
            )
        configured = tempfile.mkdtemp(prefix="feedrank-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def to_date(value: dt.date | str | None) -> dt.date | None:
    """Accept a date or an ISO ``yyyy-MM-dd`` string."""
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class RunClock:
    """The as-of date and the timestamp of one run, fixed once and passed down.

    Every lineage, quarantine and metric time of a run uses ``run_ts`` so that all
    tables of one refresh agree; ``as_of`` drives ages and deadlines.
    """

    as_of: dt.date
    run_ts: dt.datetime

    @classmethod
    def resolve(
        cls, as_of: dt.date | str | None = None, run_ts: dt.datetime | None = None
    ) -> RunClock:
        """Fix the run's clock: ``as_of`` defaults to the run's UTC date."""
        now = run_ts or dt.datetime.now(dt.timezone.utc)
        return cls(as_of=to_date(as_of) or now.date(), run_ts=now)

    def as_of_col(self) -> Column:
        return F.lit(self.as_of).cast("date")

    def run_ts_col(self) -> Column:
        return F.lit(self.run_ts).cast("timestamp")
