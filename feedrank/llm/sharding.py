"""Cut a corpus into shards that can be pruned by several metadata columns at once.

Each column is quantised into cells, and the cells of all columns together are numbered along
a Hilbert curve, on which neighbours differ by one step in one column. Rows sorted by that
number are cut into runs of near-equal size. The rows of a shard then lie close together in
every column, so a filter on any of them skips most files by their minima and maxima.

Defined results for odd rows: NULL metadata comes before all values; repeated rows each get a
place of their own; an empty table gives an empty result; a row larger than a shard has a shard
to itself or with few others. Columns may have any names, but ``shard`` and ``slot`` replace
columns of these names. Texts are not needed: pass ``size`` and the columns to sort by, and
join the result to the documents only to write them (``write_shards``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedrank.llm.frames import kept_once, spare
from feedrank.operators.ranking import global_rank

# monotonically_increasing_id() holds the partition above this bit and the row below it.
_ROW_BITS = 33


def _curve_steps(dims: int) -> list[tuple[int, int, int]]:
    """How the curve passes through the 2**dims corners of a cell.

    For each direction in which it may run, and each corner: the corner's place on the curve,
    how the curve inside that corner is flipped, and its direction.
    """

    def gray(i: int) -> int:
        return i ^ (i >> 1)

    def turned(x: int, by: int) -> int:
        by %= dims
        return ((x << by) | (x >> (dims - by))) & (2**dims - 1)

    place_of = {gray(i): i for i in range(2**dims)}
    steps = []
    for direction in range(dims):
        for corner in range(2**dims):
            place = place_of[turned(corner, -(direction + 1))]
            flip = gray((place - 1) // 2 * 2) if place else 0
            odd = place if place % 2 else place - 1
            turn = (odd ^ (odd + 1)).bit_length() - 1 if place else 0
            steps.append((place, turned(flip, direction + 1), (direction + turn + 1) % dims))
    return steps


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """The place on a Hilbert curve of a point with coordinates ``cells``, each below 2**bits."""
    dims = len(cells)
    place, flip, direction = (
        F.array(*[F.lit(x) for x in column]) for column in zip(*_curve_steps(dims), strict=True)
    )

    def corner(level: int) -> Column:
        """One bit of each coordinate, as a number."""
        parts = [F.shiftleft(F.shiftright(c, level).bitwiseAND(1), d) for d, c in enumerate(cells)]
        return sum(parts[1:], parts[0])

    def state(index: Column, flip: Column, direction: Column) -> Column:
        return F.struct(index.alias("index"), flip.alias("flip"), direction.alias("direction"))

    def descend(at: Column, corner: Column) -> Column:
        step = at["direction"] * 2**dims + corner.bitwiseXOR(at["flip"])
        return state(
            at["index"] * 2**dims + F.get(place, step),
            at["flip"].bitwiseXOR(F.get(flip, step)),
            F.get(direction, step),
        )

    start = state(F.lit(0).cast("long"), F.lit(0), F.lit(0))
    corners = F.array(*[corner(level) for level in reversed(range(bits))])
    return F.aggregate(corners, start, descend, lambda at: at["index"])


def _cuts(df: DataFrame, column: str, cells: int) -> list:
    """At most ``cells - 1`` values that cut a column into cells.

    Numbers are cut into cells of equally many rows, texts into cells of equally many values.
    """
    if not isinstance(df.schema[column].dataType, StringType):
        shares = [i / cells for i in range(1, cells)]
        found = df.agg(F.percentile_approx(column, shares, 10_000)).first()[0]
        return sorted(set(found or []))
    values = global_rank(df.select(column).dropna().distinct(), [F.col(column).asc()], "_rank")
    count = values.count()
    ranks = sorted({i * count // cells + 1 for i in range(1, cells)} - {1})
    return sorted(r[0] for r in values.filter(F.col("_rank").isin(ranks)).select(column).collect())


def _cell(df: DataFrame, column: str, cells: int) -> Column:
    cuts = _cuts(df, column, cells)
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.lit(cuts), lambda cut: cut <= F.col(column)))


def assign_shards(
    rows: DataFrame, by: Sequence[str], size: str, shards: int, bits: int = 5
) -> DataFrame:
    """``rows`` with their ``shard``, from 0, and their ``slot`` in it, from 0 without gaps.

    Shards are runs along the curve through the columns ``by``. They have near-equal sums of
    the column ``size``: each ends at most half a row before or behind its equal share.
    """
    rows = kept_once(rows.drop("shard", "slot"))
    curve, place = spare(rows, "_curve"), spare(rows, "_place")
    index = hilbert_index([_cell(rows, c, 2**bits) for c in by], bits)
    # All other columns follow as sort keys, so that one crowded cell spreads over many tasks.
    order = [curve, *by, *[c for c in rows.columns if c not in by]]
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = kept_once(
        rows.withColumn(curve, index)
        .repartitionByRange(tasks, *order)
        .sortWithinPartitions(*order)
        .withColumn(place, F.monotonically_increasing_id())
        .drop(curve)
    )

    part = F.shiftright(place, _ROW_BITS)
    # One row per task of the sort.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(part.alias("_part")).agg(F.sum(size).alias("_size"), F.count("*").alias("_rows"))
    offsets = parts.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_size_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_size").over(Window.partitionBy()).alias("_all"),
    )
    within = Window.partitionBy("_part").orderBy(place)
    middle = F.col("_size_before") + F.sum(size).over(within) - F.col(size) / 2
    shard = F.floor(F.try_divide(middle, F.col("_all")) * shards).cast("int")
    numbered = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part").select(
        *rows.columns,
        F.least(F.coalesce(shard, F.lit(0)), F.lit(shards - 1)).alias("shard"),
        (F.col("_rows_before") + F.row_number().over(within)).alias("_row"),
    )
    # One row per shard.
    firsts = numbered.groupBy("shard").agg(F.min("_row").alias("_first"))
    return numbered.join(F.broadcast(firsts), "shard").select(
        *rows.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot")
    )


def write_shards(docs: DataFrame, places: DataFrame, folder: str, id_col: str = "doc_id") -> None:
    """Write documents as one sorted Parquet file per shard, below ``<folder>/shard=N``.

    ``places`` has the unique ``id_col`` of each document with its ``shard`` and ``slot``.
    """
    placed = docs.drop("shard", "slot").join(places.select(id_col, "shard", "slot"), id_col)
    shards = places.agg(F.max("shard")).first()[0]
    (
        placed.repartition((shards or 0) + 1, "shard")
        .sortWithinPartitions("shard", "slot")
        .drop("slot")
        .write.partitionBy("shard")
        .parquet(folder)
    )
