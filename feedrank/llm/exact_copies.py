"""Find documents with equal texts by progressive refinement.

Texts are first grouped by length, then the rows whose length is shared by a hash of
their first characters, and only rows that still share both are hashed in full. Each
level keeps a table of shared keys, which is small beside the corpus.

Defined results for odd rows: a NULL text is an empty text; of equal texts the row with
the largest id stays, a NULL id being smaller than any other; rows that repeat both the
id and the text are marked alike, and :func:`without_copies` returns one of them. Input
columns that have the names of added ones are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.llm.frames import kept_once, small_side, spare

PREFIX_CHARS = 128
# Up to this many shared keys a level's table is broadcast to the rows it filters.
BROADCAST_KEYS = 1_000_000


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The key values that two or more rows have."""
    return kept_once(rows.groupBy(*keys).count().filter("count > 1").select(*keys))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add to each row ``keep_id``, ``group_size``, ``kept`` and ``same_id``.

    ``keep_id`` is the id of the row that stays for the row's text, ``group_size`` the
    number of rows with that text, ``kept`` whether the row is the one that stays, and
    ``same_id`` how many rows have both that text and ``keep_id``.
    """
    docs = docs.drop("keep_id", "group_size", "kept", "same_id")
    length, prefix, key = spare(docs, "_length"), spare(docs, "_prefix"), spare(docs, "_key")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.withColumn(length, F.octet_length(text))

    lengths = _shared(rows, [length])
    by_length = rows.withColumn(prefix, F.xxhash64(F.substring(text, 1, PREFIX_CHARS)))
    few = small_side(lengths, lengths.count(), BROADCAST_KEYS)
    prefixes = _shared(by_length.join(few, length, "left_semi"), [length, prefix])

    # Rows left without a partner get a key of their own, which spreads them evenly.
    n = prefixes.count()
    alone = F.concat(F.lit("-"), F.xxhash64(F.col(id_col), length, prefix).cast("string"))
    full = F.sha2(text, 256)
    found = spare(docs, "_found")
    shared = small_side(prefixes.withColumn(found, F.lit(True)), n, BROADCAST_KEYS)
    hashed = (
        by_length.join(shared, [length, prefix], "left")
        .withColumn(key, F.when(F.col(found), full).otherwise(alone))
        .drop(found)
    )
    hashed = hashed.drop(length, prefix)

    order = F.struct(F.col(id_col).isNotNull(), F.col(id_col).alias("id"))
    groups = (
        hashed.groupBy(key, F.col(id_col))
        .agg(F.count("*").alias("n"))
        .groupBy(key)
        .agg(
            F.max(order)["id"].alias("keep_id"),
            F.sum("n").alias("group_size"),
            F.max_by("n", order).alias("same_id"),
        )
    )
    return (
        hashed.join(groups, key)
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
        .drop(key)
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, one for each text, with the columns of ``docs``."""
    marked = mark_copies(docs, id_col, text_col).filter("kept")
    once = marked.filter("same_id = 1").select(*docs.columns)
    again = marked.filter("same_id > 1").select(*docs.columns)
    # Rows that repeat id and text: few, and only they are compared again.
    key = spare(docs, "_key")
    again = again.withColumn(key, F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    return once.unionByName(again.dropDuplicates([key]).drop(key))
