"""Latest row per key.

Keeps the whole first row of each key under a given order; columns are never
merged across rows. The plan is ``row_number() == 1`` over a window partitioned
by the key, which Catalyst turns into a partial top-1 (``WindowGroupLimit``)
before the shuffle and a final one after it. A hot key is therefore cut to one
row per map task before it is shuffled, so a key holding a third of all rows
does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


# Columns that hold one value for a whole run; ordering on them decides nothing.
RUN_CONSTANTS = ("_ingested_at",)


def whole_row_order(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """Ascending order on every remaining orderable column, NULLs first.

    Appended after the caller's order, it makes the choice among rows that tie
    on that order depend only on row content, so any partitioning, re-run or
    recomputation after a lost executor picks the same row.
    """
    skip = set(exclude)
    return [
        F.col(f.name).asc_nulls_first()
        for f in df.schema.fields
        if f.name not in skip and not isinstance(f.dataType, MapType)
    ]


def latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    order_names: Sequence[str] = (),
    keep_null_keys: bool = True,
) -> DataFrame:
    """The first row of each key under ``order``, ties broken by row content.

    Rows with a NULL key are not grouped: with ``keep_null_keys`` each passes
    through as its own row, so nothing with a missing key is lost silently;
    otherwise they are dropped. ``order_names`` lists the columns ``order``
    already uses, so the tie-break does not repeat them.
    """
    keys = list(keys)
    tie_break = whole_row_order(df, [*keys, *order_names, *RUN_CONSTANTS])
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    groups = keys
    if keep_null_keys:
        # A row without a key is a group of its own, so one pass serves both kinds
        # and such rows spread over all tasks.
        df = df.withColumn("_own_group", F.when(~has_key, F.monotonically_increasing_id()))
        groups = [*keys, "_own_group"]
    else:
        df = df.where(has_key)
    window = Window.partitionBy(*groups).orderBy(*order, *tie_break)
    return (
        df.withColumn("_latest_rn", F.row_number().over(window))
        .where(F.col("_latest_rn") == 1)
        .drop("_latest_rn", "_own_group")
    )
