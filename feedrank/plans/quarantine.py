"""Quarantine replay: re-clean quarantined rows with corrected parsing and move those that pass.

Quarantined rows keep their cleaned values, not the raw text, so the replay cleans the
bronze rows again with the corrections below, and takes those whose former cleaned values
are a quarantined row. Rows that now pass the drop rules leave the quarantine and are
merged into silver with the usual latest-per-id order: a released row only replaces a
silver row when it comes from a newer file.

Corrections: identifiers lose every white-space character (tabs, newlines,
no-break spaces), and dates also accept one-digit parts and ``/`` separators.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.functions import canonical_id
from feedrank.operators import quality
from feedrank.operators.latest import latest
from feedrank.plans import refresh, vulns
from feedrank.plans.pipeline import SCORE_ORDER_NAMES, VulnPipeline, catalog_order, score_order
from feedrank.session import checkpoint_dir
from feedrank.sinks.tables import TableSpec, publish

# Date layouts accepted by the corrected cleaning, tried in order.
LENIENT_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-M-d", "yyyy/M/d")


def lenient_id(c: Column | str) -> Column:
    """The normalised id with every white-space character removed."""
    return F.nullif(F.regexp_replace(canonical_id(c), r"\p{IsWhite_Space}", ""), F.lit(""))


def lenient_date(c: Column | str) -> Column:
    """A date in any of the lenient layouts, white space removed; NULL if none fits."""
    text = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"\p{IsWhite_Space}", "")
    # Spark also reads years with a sign or more than four digits.
    parsed = F.coalesce(*[F.try_to_date(text, f) for f in LENIENT_DATE_FORMATS])
    return F.when(text.rlike("^[0-9]{4}[-/]"), parsed)


class Replayed(NamedTuple):
    """The rows released from quarantine, and both tables after the move."""

    released: DataFrame
    silver: DataFrame
    quarantine: DataFrame


def replay(
    bronze: DataFrame,
    quarantine: DataFrame,
    silver: DataFrame,
    fields: list[tuple[str, Column]],
    corrections: dict[str, Column],
    rules,
    order: list[Column],
    order_names: list[str],
) -> Replayed:
    """Clean quarantined rows again with ``corrections`` in place of some of ``fields``.

    Rows without an id cannot pass and stay in quarantine. Only rows that the
    corrections change are joined to the quarantine, and only ids of released rows are
    compared with silver.
    """
    checkpoint_dir(bronze.sparkSession)
    cleaned = dict(fields)
    changed = reduce(or_, [~c.eqNullSafe(cleaned[name]) for name, c in corrections.items()])
    was = quarantine.where(F.col("cve_id").isNotNull()).select(
        *[F.col(name).alias(f"_was_{name}") for name in cleaned],
        F.col("_source_file").alias("_was_in"),
        F.col("_failed_rules").alias("previously_failed"),
    )
    same = reduce(and_, [c.eqNullSafe(F.col(f"_was_{name}")) for name, c in fields if name != "cve_id"])
    same = (cleaned["cve_id"] == F.col("_was_cve_id")) & (F.col("_source_file") == F.col("_was_in")) & same
    recleaned = bronze.where(changed).join(was, same).select(
        *[corrections.get(name, c).alias(name) for name, c in fields],
        *vulns.LINEAGE,
        F.col("_was_cve_id").alias("original_cve_id"),
        "previously_failed",
    )
    passing = quality.kept(recleaned, rules)
    # Several raw rows can have been cleaned to the same quarantined row.
    released = latest(passing, ["original_cve_id"], order, order_names).checkpoint()

    rivals = silver.join(released.select("cve_id"), "cve_id", "left_semi")
    rivals = rivals.withColumn("original_cve_id", F.lit(None).cast("string"))
    winners = latest(
        rivals.unionByName(released.drop("previously_failed")), ["cve_id"], order, order_names
    ).checkpoint()
    won = winners.where(F.col("original_cve_id").isNotNull()).select(
        "original_cve_id", F.lit(True).alias("merged")
    )
    return Replayed(
        released.join(won, "original_cve_id", "left").select(
            "original_cve_id",
            "cve_id",
            "_source_file",
            "previously_failed",
            F.coalesce("merged", F.lit(False)).alias("merged_into_silver"),
        ),
        silver.join(winners.select("cve_id"), "cve_id", "left_anti").unionByName(winners.drop("original_cve_id")),
        quarantine.join(released.select(F.col("original_cve_id").alias("cve_id")), "cve_id", "left_anti"),
    )


def replay_catalog(bronze: DataFrame, quarantine: DataFrame, silver: DataFrame) -> Replayed:
    """Catalog rows released by corrected ids and dates."""
    corrections = {
        "cve_id": lenient_id("cveID"),
        "date_added": lenient_date("dateAdded"),
        "due_date": lenient_date("dueDate"),
    }
    return replay(
        bronze, quarantine, silver, vulns.catalog_fields(), corrections,
        vulns.CATALOG_RULES, catalog_order(), ["_file_modified_at", "_source_file"],
    )


def replay_scores(bronze: DataFrame, quarantine: DataFrame, silver: DataFrame) -> Replayed:
    """Score rows released by corrected ids."""
    return replay(
        bronze, quarantine, silver, vulns.score_fields(), {"cve_id": lenient_id("cve")},
        vulns.SCORE_RULES, score_order(), SCORE_ORDER_NAMES,
    )


def move_released(p: VulnPipeline, run: refresh.Refresh) -> DataFrame:
    """Replay the stored quarantine tables of both feeds and store silver and quarantine anew.

    Silver is stored first: after a stop between the two writes, the next replay releases
    the same rows again, to the same result. Returns the released rows, with their ``feed``.
    """
    spark = run.spark

    def move(feed: str, replayed: Replayed, silver: TableSpec, quarantine: TableSpec) -> DataFrame:
        publish(spark, replayed.silver, silver, run.root, run.run_id)
        publish(spark, replayed.quarantine, quarantine, run.root, run.run_id)
        return replayed.released.select(F.lit(feed).alias("feed"), "*")

    def stored(silver: TableSpec, quarantine: TableSpec) -> tuple[DataFrame, DataFrame]:
        return spark.table(quarantine.name), spark.table(silver.name)

    kev, epss = (refresh.KEV, refresh.KEV_QUARANTINE), (refresh.EPSS, refresh.EPSS_QUARANTINE)
    catalog = move("kev", replay_catalog(p.bronze_catalog, *stored(*kev)), *kev)
    scores = move("epss", replay_scores(p.bronze_scores, *stored(*epss)), *epss)
    return catalog.unionByName(scores)
