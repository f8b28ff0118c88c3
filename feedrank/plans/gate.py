"""Judge each landed file as a whole before its rows go on.

A broken, cut-off or repeated file is set aside with the reasons, and the refresh runs on
with the others:

``columns``  the header lacks a column that the feed needs
``empty``    there are no rows
``copy``     an earlier file has exactly the same rows, in any order
``shrunk``   there are fewer than half the rows of the latest earlier file that was accepted
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrank.functions.columns import matches_glob
from feedrank.plans import vulns
from feedrank.plans.refresh import Refresh
from feedrank.session import checkpoint_dir
from feedrank.sinks.tables import TableSpec, publish
from feedrank.sources.landed import Landing

KEV_SET_ASIDE = TableSpec(
    "bronze.kev_set_aside", "Raw rows of catalog files that were not accepted, with the reasons", "quarantine"
)
EPSS_SET_ASIDE = TableSpec(
    "bronze.epss_set_aside", "Raw rows of score files that were not accepted, with the reasons", "quarantine"
)
# Older catalog files lack this column.
OPTIONAL = "forensicTriage"
VERDICT = "feed string, source_file string, data_rows bigint, reasons array<string>, copy_of string"


def _contents(entries: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Per file: its number of rows and sums of two row hashes, which equal rows share in any order."""
    # Hashes pass over NULLs, so which values are NULL is hashed too.
    values = [*columns, *[F.col(c).isNull() for c in columns]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    return entries.groupBy(F.col("_source_file").alias("source_file")).agg(F.count("*").alias("data_rows"), *sums)


def _feed(name: str, files: DataFrame, entries: DataFrame, columns: tuple[str, ...], needed: list[str]) -> DataFrame:
    """Per file of ``files`` (``source_file, landed_at, header``) all reasons but ``shrunk``."""
    same = Window.partitionBy("data_rows", "sum1", "sum2").orderBy("landed_at", "source_file")
    first = F.first("source_file").over(same)
    lacks = F.size(F.array_except(F.array(*map(F.lit, needed)), F.coalesce("header", F.array()))) > 0
    found = files.join(_contents(entries, columns), "source_file", "left").fillna(0, ["data_rows"])
    copied = (F.col("data_rows") > 0) & (first != F.col("source_file"))
    reasons = [
        F.when(lacks, F.lit("columns")),
        F.when(F.col("data_rows") == 0, F.lit("empty")),
        F.when(F.col("copy_of").isNotNull(), F.lit("copy")),
    ]
    return found.withColumn("copy_of", F.when(copied, first)).select(
        F.lit(name).alias("feed"),
        "source_file",
        "landed_at",
        "data_rows",
        F.array_compact(F.array(*reasons)).alias("reasons"),
        "copy_of",
    )


def _with_shrunk(files: pd.DataFrame) -> pd.DataFrame:
    """Each file against the latest accepted one: one step per file, as verdicts build on each other."""
    files = files.sort_values(["landed_at", "source_file"])
    accepted, reasons = 0, []
    for rows, known in zip(files["data_rows"], files["reasons"]):
        reasons.append([*known, *(["shrunk"] if 2 * rows < accepted else [])])
        if not reasons[-1]:
            accepted = rows
    return files.assign(reasons=reasons)[["feed", "source_file", "data_rows", "reasons", "copy_of"]]


def judge_files(landing: Landing) -> DataFrame:
    """One row per file that the bronze tables read: ``feed, source_file, data_rows, reasons,
    copy_of``. Accepted files have no reasons. Files are judged in the order they landed in.

    Rows are counted and hashed where they are read; only one small row per file goes on.
    """
    catalog = landing.catalog_files.where(matches_glob("source_file", vulns.CATALOG_PATTERN))
    heads = landing.score_heads.where("NOT startswith(line, '#')").groupBy("source_file")
    headers = heads.agg(F.split(F.min_by("line", "line_no"), ",").alias("header"))
    scores = landing.score_files.where(matches_glob("source_file", vulns.SCORE_PATTERN))
    kev = _feed(
        "kev",
        catalog.select("source_file", "landed_at", "header"),
        landing.catalog_entries,
        vulns.CATALOG_COLUMNS,
        [c for c in vulns.CATALOG_COLUMNS if c != OPTIONAL],
    )
    epss = _feed(
        "epss",
        scores.select("source_file", "landed_at").join(headers, "source_file", "left"),
        landing.score_entries,
        vulns.SCORE_COLUMNS,
        list(vulns.SCORE_COLUMNS),
    )
    return kev.unionByName(epss).groupBy("feed").applyInPandas(_with_shrunk, VERDICT)


def admit(spark: SparkSession, landing: Landing, run: Refresh) -> DataFrame:
    """Write the rows of accepted files to the bronze tables and those of the others, with the
    reasons, to tables of their own. Returns the verdicts."""
    checkpoint_dir(spark)
    verdicts = judge_files(landing).checkpoint(eager=True)
    refused = verdicts.where(F.size("reasons") > 0).select("source_file", "reasons")
    run.landing = landing.of_files(
        *[files.join(refused, "source_file", "left_anti") for files in (landing.catalog_files, landing.score_files)]
    )
    run.write_bronze()
    for entries, spec in ((landing.catalog_entries, KEV_SET_ASIDE), (landing.score_entries, EPSS_SET_ASIDE)):
        rows = entries.join(refused.withColumnRenamed("source_file", "_source_file"), "_source_file")
        publish(spark, rows, spec, run.root, run.run_id)
    return verdicts
