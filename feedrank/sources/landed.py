"""Landed feeds held as tables.

A landing is described by six tables: the data rows of every catalog and score
file (values as raw text, with the path of their file), one manifest row per
landed file, the leading lines of each score file, and the log of refresh runs.
``Landing`` bundles them so that a job, or a replay of a past run, can restrict
all of them consistently to the files visible at a point in time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "catalog_entries",
    "catalog_files",
    "score_entries",
    "score_files",
    "score_heads",
    "refresh_runs",
)


@dataclass(frozen=True)
class Landing:
    """The landed files of both feeds, as DataFrames."""

    catalog_entries: DataFrame
    catalog_files: DataFrame
    score_entries: DataFrame
    score_files: DataFrame
    score_heads: DataFrame
    refresh_runs: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> Landing:
        """Read the landing tables stored as ``<tables_dir>/<name>.parquet``."""

        def load(name: str) -> DataFrame:
            return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

        return cls(**{name: load(name) for name in TABLES})

    def visible_at(self, moment: dt.datetime) -> Landing:
        """Only the files that had landed at ``moment`` (``landed_at <= moment``)."""
        at = F.lit(moment).cast("timestamp")
        return self.of_files(
            self.catalog_files.where(F.col("landed_at") <= at), self.score_files.where(F.col("landed_at") <= at)
        )

    def of_files(self, catalog_files: DataFrame, score_files: DataFrame) -> Landing:
        """Only what belongs to these manifest rows."""
        return replace(
            self,
            catalog_files=catalog_files,
            score_files=score_files,
            catalog_entries=_rows_of(self.catalog_entries, catalog_files),
            score_entries=_rows_of(self.score_entries, score_files),
            score_heads=self.score_heads.join(score_files.select("source_file"), "source_file", "left_semi"),
        )


# Most rows, on average, that one task cleans and sorts: about 400 MB of memory.
ROWS_PER_TASK = 2_000_000


def spread(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Redistribute a table that is read in too few splits.

    A compact table (few files, few row groups) is scanned by few tasks, which
    then also run all per-row work before the first shuffle. Feed rows compress so
    well that a split of the usual size can also hold more rows than a task can sort
    in memory. A table with a split for each core and at most ``rows_per_task`` rows in
    a split is returned as it is, so it pays no extra shuffle. For a stored table the
    check reads only row counts. Rows are hashed on their position within their split,
    which is even and gives the same placement when work is recomputed.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, -(-df.count() // rows_per_task))
    if df.rdd.getNumPartitions() >= tasks:
        return df
    return df.repartition(tasks, F.monotonically_increasing_id())


def _rows_of(entries: DataFrame, files: DataFrame) -> DataFrame:
    # The manifest has one row per landed file, a size bounded by the listing of
    # the landing folder, so the semi join broadcasts it rather than shuffling rows.
    keys = F.broadcast(files.select(F.col("source_file").alias("_source_file")))
    return entries.join(keys, "_source_file", "left_semi")
