"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.session import checkpoint_dir

# A word is a run of characters other than the space and the ASCII controls
# from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def spare(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def kept_once(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Compute ``df`` once, as Parquet in the session's shared checkpoint folder.

    Unlike checkpoint() this compresses the rows and tells Spark their true size. The files
    are deleted when the application ends. With ``rows_per_file``, what a single task wrote
    can be read by several.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark)}/kept-{uuid.uuid4()}"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def small_side(df: DataFrame, rows: int, most: int) -> DataFrame:
    """``df`` with a broadcast hint while its counted ``rows`` are at most ``most``.

    Above that the join is left to Spark, which shuffles both sides.
    """
    return F.broadcast(df) if rows <= most else df


def unit_hash(seed: int, *columns: Column) -> Column:
    """A uniform number in [0, 1) that depends on the seed and the columns only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)
