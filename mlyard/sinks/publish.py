"""Versioned table publishing.

Each write goes to a fresh folder `<root>/<table>/v<millis>-<id>`; only
when every write of a job has succeeded are the catalog tables pointed at
the new folders (`CREATE OR REPLACE VIEW`, a single catalog update that
also carries the new columns).  Readers therefore see either the previous version or the new
one, never a half-written table, and a failed job leaves earlier versions
intact.  Old versions are kept; retention belongs to the table owner.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import warehouse_root

VERSION = "version"  # the view property that names the folder it reads


def quote_name(name: str) -> str:
    """Back-quote each part of a dotted table name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def sql_string_literal(text: str) -> str:
    """A single-quoted SQL string literal for `text`."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def new_version_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh, unique folder for the next version of table `name`."""
    base = (root or warehouse_root(spark)).rstrip("/")
    stamp = f"v{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    return f"{base}/{name.replace('.', '__')}/{stamp}"


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make catalog name `name` read the Parquet folder `path`, with that folder's own columns.

    The name is a view, so one catalog update switches both data and
    columns.  An external table of that name gives way to it, its files stay;
    a managed table is refused, because dropping it would delete its data.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind == "EXTERNAL":
            spark.sql(f"DROP TABLE {quote_name(name)}")
        elif kind != "VIEW":
            raise ValueError(f"refusing to replace {name!r}: it is a {kind.lower()} table")
    folder = path.replace("`", "``")
    version = f"TBLPROPERTIES ({sql_string_literal(VERSION)} = {sql_string_literal(path)})"
    spark.sql(f"CREATE OR REPLACE VIEW {quote_name(name)} {version} AS SELECT * FROM parquet.`{folder}`")


def current_version(spark: SparkSession, name: str) -> str:
    """The folder that published table `name` reads now."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").where(F.col("key") == VERSION).collect()
    if not rows:
        raise ValueError(f"{name!r} was not published as a version")
    return rows[0]["value"]


def write_version(df: DataFrame, name: str, root: str | None = None,
                  partition_by: Iterable[str] | None = None) -> str:
    """Write `df` as a new, not yet visible, version of table `name`; return its folder."""
    path = new_version_path(df.sparkSession, name, root)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def publish_tables(tables: Mapping[str, DataFrame], root: str | None = None) -> dict[str, str]:
    """Write every table, then switch all of them to their new versions.

    If any write fails, no table is switched.
    """
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    paths = {name: write_version(df, name, root) for name, df in tables.items()}
    for name, path in paths.items():
        point_table(spark, name, path)
    return paths


def publish_table(df: DataFrame, name: str, root: str | None = None) -> str:
    """Replace table `name` by `df` atomically; return the new version folder."""
    return publish_tables({name: df}, root)[name]


class OutdatedVersion(ValueError):
    """Somebody else has published a table since the version that a change was prepared on."""


def publish_successor(df: DataFrame, name: str, prepared_on: str, root: str | None = None) -> str:
    """Publish `df` as the next version of `name`, if `prepared_on` is still the current one; return its folder.

    Otherwise raises OutdatedVersion and changes nothing.  The version is
    checked again after the write, right before the switch.
    """
    def check() -> None:
        if current_version(df.sparkSession, name) != prepared_on:
            raise OutdatedVersion(f"{name!r} has been replaced since {prepared_on}")

    check()
    path = write_version(df, name, root)
    check()
    point_table(df.sparkSession, name, path)
    return path


def write_upsert(spark: SparkSession, name: str, rows: DataFrame, keys: list[str], root: str | None = None) -> str:
    """Write, but don't yet show, the next version of `name`: its rows without the keys in `rows`, plus `rows`."""
    if spark.catalog.tableExists(name):
        current = spark.table(name)
        rows = (current.join(rows.select(*keys).distinct(), keys, "left_anti").select(*current.columns)
                .unionByName(rows.select(*current.columns)))
    return write_version(rows, name, root)


def upsert_rows(spark: SparkSession, name: str, rows: DataFrame, keys: list[str],
                root: str | None = None) -> str:
    """Replace `name` by its rows without the keys in `rows`, plus `rows`."""
    path = write_upsert(spark, name, rows, keys, root)
    point_table(spark, name, path)
    return path


def append_rows(rows: DataFrame, name: str) -> None:
    """Append rows to an append-only catalog table, creating it on first use.

    Where the catalog ends with the session, the warehouse still holds the rows
    that earlier sessions appended: the table is then made anew over them.
    """
    writer = rows.write.mode("append").format("parquet")
    try:
        writer.saveAsTable(name)
    except PySparkException as error:  # raised before anything is written
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        columns = ", ".join(f"`{column.replace('`', '``')}` {kind}" for column, kind in rows.dtypes)
        folder = error.getMessageParameters()["location"]  # a quoted SQL string
        rows.sparkSession.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({columns}) USING parquet LOCATION {folder}")
        writer.saveAsTable(name)
