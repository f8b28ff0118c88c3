"""What differs between two stored states of the tables that people read.

Compare before a result is published: a refresh after a code change, a correction or newly
landed files against the one before it. Take a state with ``stored_state`` after each
refresh; a later refresh writes new files, so the rows of a state taken earlier remain.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.plans.refresh import EPSS, KEV, KEV_RISK_RANKED, VENDOR_SUMMARY

# The compared tables with the column that tells their rows apart.
KEYS = {
    KEV.name: "cve_id",
    EPSS.name: "cve_id",
    KEV_RISK_RANKED.name: "cve_id",
    VENDOR_SUMMARY.name: "vendor_project",
}


def stored_state(spark: SparkSession) -> dict[str, DataFrame]:
    """The compared tables as stored now, whatever is written to them later."""
    state = {}
    for name in KEYS:
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        folder = described.where("col_name = 'Location'").first()["data_type"]
        state[name] = spark.read.schema(spark.table(name).schema).parquet(folder)
    return state


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The rows that differ, as ``row_key, change, changed_columns``.

    ``key`` is unique in both; NULL is a key like any other. ``change`` is ``added``,
    ``removed`` or ``changed``; only changed rows list columns, in the order of ``after``.
    NULL equals NULL, NaN equals NaN. A column that one side lacks counts as NULL there;
    columns starting with ``_`` describe the run and are left out.
    """
    columns = [c for c in dict.fromkeys([*after.columns, *before.columns]) if not c.startswith("_") and c != key]

    def side(df: DataFrame, name: str) -> DataFrame:
        values = [F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns]
        return df.select(F.col(key).alias(f"{name}_key"), F.struct(F.lit(True).alias("_there"), *values).alias(name))

    differs = [F.when(~F.col(f"before.`{c}`").eqNullSafe(F.col(f"after.`{c}`")), F.lit(c)) for c in columns]
    names = F.array_compact(F.array(*differs)) if differs else F.array().cast("array<string>")
    added, removed = F.col("before").isNull(), F.col("after").isNull()
    return (
        side(before, "before")
        .join(side(after, "after"), F.col("before_key").eqNullSafe(F.col("after_key")), "full")
        .select(
            F.coalesce("after_key", "before_key").cast("string").alias("row_key"),
            F.when(added, "added").when(removed, "removed").otherwise("changed").alias("change"),
            F.when(added | removed, F.array().cast("array<string>")).otherwise(names).alias("changed_columns"),
        )
        .where("change != 'changed' OR size(changed_columns) > 0")
    )


def compare_states(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """``changed_rows`` of every compared table, led by its ``table_name``. Equal states give no rows."""
    parts = [
        changed_rows(before[name], after[name], key).select(F.lit(name).alias("table_name"), "*")
        for name, key in KEYS.items()
    ]
    return reduce(DataFrame.unionByName, parts)
