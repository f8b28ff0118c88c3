"""Mix the sources of a corpus to target weights.

The sizes of all documents are summed per source; the wanted share of each source
gives it a repetition rate; every document is then emitted floor(rate) times plus
once more with probability equal to the rate's fraction, drawn from a hash of its
id, so a rerun takes the same documents.

Defined results for odd rows: a NULL source is a source of its own; a document of
size 0 or NULL (counted as 0) takes part like any other and adds nothing; repeated
rows share one draw; a NULL id draws like a value; an empty table gives an empty
mix. Columns of the input that have the names of added ones are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.llm.frames import kept_once, small_side, spare, unit_hash

# Up to this many sources the table of rates is broadcast to the documents.
BROADCAST_SOURCES = 100_000


def source_sizes(docs: DataFrame, size: Column, source_col: str = "source") -> DataFrame:
    """One row per source: ``source``, ``source_size`` (the summed sizes)."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(
        F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("source_size")
    )


def with_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: what the mix should take of each source.

    ``sources`` has ``source``, ``source_size`` and a positive ``weight``. The targets
    sum to ``share`` times all sizes, dealt by weight; none exceeds ``most`` times its
    source's size, and what is cut off is dealt again by weight among the others.

    A source below its limit gets ``level * weight`` for one common level. The level
    rises as sources reach their limits, so it is found by a few sums over the table of
    sources, which itself never leaves the cluster.
    """
    limit, weight = F.col("source_size") * F.lit(float(most)), F.col("weight")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        at_limit = limit <= F.lit(level) * weight
        row = sources.agg(
            F.count_if(at_limit).alias("full"),
            F.sum(F.when(at_limit, limit).otherwise(0.0)).alias("given"),
            F.sum(F.when(at_limit, 0.0).otherwise(weight)).alias("open_weight"),
        ).first()
        if row.full == full or not row.open_weight:
            break
        full = row.full
        level = (share * total - row.given) / row.open_weight
    return sources.withColumn(
        "target", F.when(at_limit, limit).otherwise(F.lit(level) * weight).cast("double")
    )


def with_copies(
    docs: DataFrame,
    targets: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 17,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes a document.

    ``targets`` comes from :func:`with_targets`. The documents are not shuffled while
    the sources are few enough to broadcast; beyond that Spark joins by source and
    splits large ones.
    """
    key, rate = spare(docs, "_source"), spare(docs, "_rate")
    targets = kept_once(
        targets.select(
            F.col("source").alias(key),
            "source_size",
            "target",
            F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias(rate),
        )
    )
    docs = docs.drop("source_size", "target", "copies")
    joined = docs.join(
        small_side(targets, targets.count(), BROADCAST_SOURCES),
        F.col(source_col).eqNullSafe(F.col(key)),
    )
    whole = F.floor(rate)
    extra = unit_hash(seed, F.col(id_col)) < F.col(rate) - whole
    return joined.withColumn("copies", (whole + extra.cast("int")).cast("int")).drop(key, rate)


def repeated(docs: DataFrame) -> DataFrame:
    """Each row as many times as its ``copies`` say, with the other columns unchanged."""
    copy = spare(docs, "_copy")
    times = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    return docs.withColumn(copy, times).drop(copy, "copies")
