"""File-level attributes held in a file's leading ``#`` lines.

A score file starts with a line such as
``#model_version:v2025.03.14,score_date:2025-08-02T12:55:00Z``. The attributes
are read from it once per file and attached to every row of the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.functions import capture, strict_date

# Text after "model_version:" up to the next comma.
MODEL_VERSION = r"model_version:([^,]*)"
# The yyyy-MM-dd date right after "score_date:"; time and zone are not kept.
SCORE_DATE = r"score_date:([0-9]{4}-[0-9]{2}-[0-9]{2})"


def model_version(line: Column) -> Column:
    """The model version named in a comment line, or NULL."""
    return capture(line, MODEL_VERSION)


def score_date_text(line: Column) -> Column:
    """The ``yyyy-MM-dd`` text after ``score_date:`` in a comment line, or NULL."""
    return capture(line, SCORE_DATE)


def comment_choice(line: Column) -> Column:
    """A comment line with its attributes, as a struct whose minimum is the line to use.

    Lines yielding an attribute come first, then the smallest text; NULL for a
    line that is no comment.
    """
    version, date = model_version(line), score_date_text(line)
    return F.when(
        line.startswith("#"),
        F.struct(
            (version.isNull() & date.isNull()).alias("no_attribute"),
            line.alias("header_line"),
            version.alias("model_version"),
            date.alias("score_date_text"),
        ),
    )


def chosen_comment_lines(heads: DataFrame, path_col: str = "source_file") -> DataFrame:
    """One ``#`` line per file: a line yielding an attribute first, then the smallest.

    ``heads`` holds ``(path_col, line)`` rows; the result has ``(path_col,
    header_line, model_version, score_date_text)``. Grouping by file is a
    partial aggregate, so a file with many comment lines is reduced map-side.
    """
    comments = heads.where(F.col("line").startswith("#"))
    return comments.groupBy(path_col).agg(F.min(comment_choice(F.col("line"))).alias("best")).select(
        path_col,
        "best.header_line",
        "best.model_version",
        "best.score_date_text",
    )


def score_file_attributes(files: DataFrame, heads: DataFrame) -> DataFrame:
    """One row per file of ``files`` with its chosen comment line and attributes.

    ``score_date`` is the attribute as a real date (NULL when absent or invalid).
    """
    chosen = chosen_comment_lines(heads.select("source_file", "line"))
    return (
        files.select("source_file")
        .join(chosen, "source_file", "left")
        .select(
            "source_file",
            "header_line",
            "model_version",
            strict_date(F.col("score_date_text")).alias("score_date"),
        )
    )
