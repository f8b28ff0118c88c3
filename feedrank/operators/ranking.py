"""Ranking without a single-partition sort.

A plain ``row_number()`` over an unpartitioned window moves every row into one
task. ``global_rank`` gives the same numbers while the data stays spread:

1. range-partition on the full sort key and sort within partitions, so each
   partition holds one contiguous stretch of the order (the range partitioner
   samples whole keys, so a value shared by many rows is split across tasks by
   the later keys);
2. number rows inside each partition with ``monotonically_increasing_id`` (its
   high bits are the partition, its low bits the position);
3. checkpoint that once, so the partition boundaries cannot change between
   the two uses below, even if an executor is lost and work is recomputed;
4. count rows per partition (and group), turn the counts into running offsets
   over that small table, and add the offset to each local position.

The offsets table has one row per partition (plus one per group boundary), so
it is broadcast only when ranking without groups, where its size is bounded by
the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrank.session import checkpoint_dir

_LOCAL_BITS = 33


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    group_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..N in ``order`` (within each ``group_by`` group), no gaps or ties.

    ``order`` must be a total order for the numbers to be reproducible; add a
    unique key as the last sort column.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = [F.col(g).asc_nulls_first() for g in group_by]
    keys = [*groups, *order]
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rank_pos", F.monotonically_increasing_id())
        .withColumn("_rank_part", F.shiftright(F.col("_rank_pos"), _LOCAL_BITS))
        .withColumn(
            "_rank_local",
            F.col("_rank_pos") - F.shiftleft(F.col("_rank_part"), _LOCAL_BITS),
        )
        .drop("_rank_pos")
        .checkpoint(eager=True)
    )
    link = ["_rank_part", *group_by]
    counts = tagged.groupBy(*link).agg(
        F.count("*").alias("_rank_n"), F.min("_rank_local").alias("_rank_start")
    )
    before = Window.partitionBy(*group_by).orderBy("_rank_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(link)],
        "_rank_start",
        F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_offset"),
    )
    if not group_by:
        # One row per range partition: bounded by num_partitions.
        offsets = F.broadcast(offsets)
    on = [F.col(c).eqNullSafe(F.col(f"_o{i}")) for i, c in enumerate(link)]
    joined = tagged.join(offsets, on)
    rank = F.col("_rank_offset") + F.col("_rank_local") - F.col("_rank_start") + 1
    return joined.select(*df.columns, rank.cast("int").alias(rank_col))


def top_k(
    df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None
) -> DataFrame:
    """The first ``k`` rows in ``order``, optionally numbered 1..k.

    Sort-and-limit plans as a per-task top-k followed by a merge of at most
    ``k`` rows per task, so only ``k`` rows ever meet in one place.
    """
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
