"""Named tables with declared schemas, comments, properties and tags.

A table is created from its declared (or observed) schema with column comments
held in field metadata. Each run writes its rows to a new folder and then points
the table at it, so the previous rows stay readable until the new ones are
complete. Each write is bracketed by a ``feedrank.state`` property (``writing``
then ``complete``), so a reader or a rerun can tell a table whose last write was
stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

STATE = "feedrank.state"
RUN = "feedrank.run"
TAG_TABLE = "tags.table."
TAG_COLUMN = "tags.column."


class SchemaMismatch(ValueError):
    """A result's columns differ from the declared ones."""


@dataclass(frozen=True)
class TableSpec:
    """Where and how one table is published.

    ``columns`` declares ``(name, type, comment)`` in table order; when given,
    a result with other names, order or types is refused rather than cast.
    """

    name: str
    comment: str
    quality: str
    columns: Sequence[tuple[str, str, str]] | None = None
    tags: dict[str, str] = field(default_factory=dict)
    column_tags: dict[str, dict[str, str]] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    @property
    def database(self) -> str:
        return self.name.split(".")[0]


def sql_literal(value: str) -> str:
    """Quote text as a Spark SQL string literal (quotes and backslashes escaped)."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def declared_schema(columns: Sequence[tuple[str, str, str]]) -> StructType:
    """A schema from ``(name, type, comment)`` declarations, comments as field metadata."""
    return StructType(
        [
            StructField(name, _parse_datatype_string(dtype), True, {"comment": comment})
            for name, dtype, comment in columns
        ]
    )


def conform(df: DataFrame, columns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Check names, order and types against the declaration; attach column comments.

    Nothing is cast: a drifted type is an error, as is a missing or extra column.
    """
    want = [(n, _parse_datatype_string(t).simpleString()) for n, t, _ in columns]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if want != got:
        raise SchemaMismatch(f"declared {want} but the result has {got}")
    return df.select(
        *[F.col(n).alias(n, metadata={"comment": c}) for n, _, c in columns]
    )


def table_location(root: str, spec: TableSpec) -> str:
    """The folder of a table: ``<root>/<database>.db/<table>``."""
    return f"{root.rstrip('/')}/{spec.database}.db/{spec.name.split('.')[1]}"


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    if not spark.catalog.tableExists(name):
        return {}
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    return {r["key"]: r["value"] for r in rows}


def _set_properties(spark: SparkSession, name: str, props: dict[str, str]) -> None:
    if props:
        body = ", ".join(f"{sql_literal(k)} = {sql_literal(v)}" for k, v in props.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({body})")


def _ensure_database(spark: SparkSession, spec: TableSpec, root: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {spec.database} "
        f"LOCATION {sql_literal(root.rstrip('/') + '/' + spec.database + '.db')}"
    )


def _point_at(spark: SparkSession, spec: TableSpec, schema: StructType, folder: str) -> None:
    """Make ``folder`` the content of the table, keeping its properties.

    Only the catalog changes here: no stored rows are moved or deleted.
    """
    exists = spark.catalog.tableExists(spec.name)
    if exists and not spec.partition_by:
        current = spark.table(spec.name).schema
        if [(f.name, f.dataType) for f in current] == [(f.name, f.dataType) for f in schema]:
            spark.sql(f"ALTER TABLE {spec.name} SET LOCATION {sql_literal(folder)}")
            spark.catalog.refreshTable(spec.name)
            return
    # A partitioned table lists the folder of each partition, so it is declared anew.
    props = _properties(spark, spec.name)
    if exists:
        spark.sql(f"DROP TABLE {spec.name}")
    if spec.partition_by:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(
            f"CREATE TABLE {spec.name} ({columns}) USING parquet "
            f"PARTITIONED BY ({', '.join(spec.partition_by)}) LOCATION {sql_literal(folder)}"
        )
        spark.catalog.recoverPartitions(spec.name)
    else:
        spark.catalog.createTable(
            spec.name, path=folder, source="parquet", schema=schema, description=spec.comment
        )
    _set_properties(spark, spec.name, props)


def publish(
    spark: SparkSession, df: DataFrame, spec: TableSpec, root: str, run: str
) -> None:
    """Replace the rows of ``spec.name`` with ``df`` and (re)apply its metadata.

    The rows are written to a new folder first, and the table is pointed at it
    once they are complete. Until then, and after a failed write, readers see the
    previous rows; ``df`` may itself read the table. Folders of earlier runs stay
    until the operator of the warehouse removes them.
    """
    if spec.columns is not None:
        df = conform(df, spec.columns)
        schema = declared_schema(spec.columns)
    else:
        schema = df.schema
    names = [f.name for f in schema if f.name not in spec.partition_by] + list(spec.partition_by)
    schema = StructType([schema[n] for n in names])
    _ensure_database(spark, spec, root)
    if spark.catalog.tableExists(spec.name):
        _set_properties(spark, spec.name, {STATE: "writing"})
    folder = f"{table_location(root, spec)}/{run}-{uuid.uuid4().hex[:8]}"
    writer = df.select(*names).write
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    writer.parquet(folder)
    _point_at(spark, spec, schema, folder)
    props = {"quality": spec.quality, "comment": spec.comment, STATE: "complete", RUN: run}
    props.update({TAG_TABLE + k: v for k, v in spec.tags.items()})
    for column, tags in spec.column_tags.items():
        props.update({f"{TAG_COLUMN}{column}.{k}": v for k, v in tags.items()})
    _set_properties(spark, spec.name, props)


def apply_tags(spark: SparkSession, spec: TableSpec) -> None:
    """Set the table and column tags of ``spec`` (idempotent)."""
    props = {TAG_TABLE + k: v for k, v in spec.tags.items()}
    for column, tags in spec.column_tags.items():
        props.update({f"{TAG_COLUMN}{column}.{k}": v for k, v in tags.items()})
    _set_properties(spark, spec.name, props)


def table_state(spark: SparkSession, name: str) -> str:
    """``complete``, ``writing`` (left half-written) or ``missing``."""
    return _properties(spark, name).get(STATE, "missing")


def read_tags(spark: SparkSession, names: Sequence[str]) -> list[tuple[str, str | None, str, str]]:
    """``(table, column or None, key, value)`` for every tag stored on the tables."""
    out = []
    for name in names:
        table = name.split(".")[-1]
        for key, value in sorted(_properties(spark, name).items()):
            if key.startswith(TAG_TABLE):
                out.append((table, None, key[len(TAG_TABLE):], value))
            elif key.startswith(TAG_COLUMN):
                column, tag = key[len(TAG_COLUMN):].split(".", 1)
                out.append((table, column, tag, value))
    return out


def describe_columns(spark: SparkSession, names: Sequence[str]) -> list[tuple[str, int, str, str, bool]]:
    """``(table, position, column, type, has_comment)`` of the tables as stored."""
    out = []
    for name in names:
        schema = spark.table(name).schema
        for i, f in enumerate(schema.fields, start=1):
            comment = f.metadata.get("comment")
            out.append((name.split(".")[-1], i, f.name, f.dataType.simpleString(), bool(comment)))
    return out


def append(spark: SparkSession, df: DataFrame, spec: TableSpec, root: str) -> None:
    """Append ``df`` to ``spec.name``, creating the table on first use."""
    if not spark.catalog.tableExists(spec.name):
        publish(spark, df, spec, root, "appended")
        return
    df.write.insertInto(spec.name, overwrite=False)


def replace_partitions(
    spark: SparkSession, df: DataFrame, spec: TableSpec, root: str, run: str, values: Sequence[object]
) -> None:
    """Make ``df`` the only rows of the partitions ``values``; all other partitions stay as they are.

    ``df``, a stored or checkpointed result, has rows of these partitions only. ``spec`` is
    partitioned by one date or number. The rows go to a new folder, and each partition is
    then pointed at its part of it, so readers never see a half-written one. A partition
    left without rows is taken out of the table. No stored rows are deleted.
    """
    if not spark.catalog.tableExists(spec.name):
        publish(spark, df, spec, root, run)
        return
    (column,) = spec.partition_by
    _set_properties(spark, spec.name, {STATE: "writing"})
    folder = f"{table_location(root, spec)}/{run}-{uuid.uuid4().hex[:8]}"
    df.select(*spark.table(spec.name).columns).write.partitionBy(column).parquet(folder)

    def part(value: object) -> str:
        return f"PARTITION ({column} = {sql_literal(value)})"

    filled = {str(r[0]) for r in df.select(column).distinct().collect()}
    known = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {spec.name}").collect()}
    places = {v: f"LOCATION {sql_literal(f'{folder}/{column}={v}')}" for v in sorted(filled)}
    for value in filled & known:
        spark.sql(f"ALTER TABLE {spec.name} {part(value)} SET {places[value]}")
    if filled - known:
        new = " ".join(f"{part(v)} {places[v]}" for v in sorted(filled - known))
        spark.sql(f"ALTER TABLE {spec.name} ADD {new}")
    emptied = ({str(v) for v in values} - filled) & known
    if emptied:
        spark.sql(f"ALTER TABLE {spec.name} DROP {', '.join(map(part, sorted(emptied)))}")
    spark.catalog.refreshTable(spec.name)
    _set_properties(spark, spec.name, {STATE: "complete", RUN: run})
