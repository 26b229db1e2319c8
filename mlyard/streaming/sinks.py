"""Tables kept by streaming jobs as appended changes.

A `ChangeTable` has one partition for each micro-batch, which holds the rows
that the batch brought: new values of the keys it changed, or simply new rows.
A batch writes nothing else, however large the table is.  Readers take the
newest row of each key (`read_changes`).  `compact_changes`, a job of its own,
merges older partitions so that readers have less to go through.

A batch goes to a new folder, and one catalog update shows it.  If a batch is
repeated after a failure, that update moves its partition to the new folder, so
its rows count once.  Batch 0 starts a new table: a new checkpoint rebuilds it.
Nothing is deleted; earlier folders stay for the owner's retention policy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.publish import new_version_path, quote_name, sql_string_literal

BATCH = "_batch"
KEYS = "keys"


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_name(table)}").collect()}


def set_property(spark: SparkSession, table: str, key: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {quote_name(table)} SET TBLPROPERTIES ({sql_string_literal(key)} = {sql_string_literal(value)})")


def batches_of(spark: SparkSession, table: str) -> list[int]:
    """The batches that a change table shows, oldest first."""
    return sorted(int(r[0].removeprefix(f"{BATCH}=")) for r in spark.sql(f"SHOW PARTITIONS {quote_name(table)}").collect())


def show_batch(spark: SparkSession, table: str, batch_id: int, folder: str) -> None:
    """Let partition `batch_id` read `folder`, whether or not it exists already."""
    name, part, location = quote_name(table), f"PARTITION ({BATCH}={batch_id})", sql_string_literal(folder)
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {part} LOCATION {location}")
    spark.sql(f"ALTER TABLE {name} {part} SET LOCATION {location}")
    spark.catalog.refreshTable(table)


class ChangeTable:
    """A sink for `foreachBatch` that appends each batch; without `keys`, rows are never replaced."""

    def __init__(self, table: str, keys: Sequence[str] = (), root: str | None = None):
        self.table, self.keys, self.root = table, list(keys), root

    def _create(self, batch: DataFrame) -> None:
        spark = batch.sparkSession
        if spark.catalog.tableExists(self.table):
            if spark.catalog.getTable(self.table).tableType != "EXTERNAL":
                raise ValueError(f"refusing to replace table {self.table!r}: it is not an external table")
            spark.sql(f"DROP TABLE {quote_name(self.table)}")
        empty = spark.createDataFrame([], batch.schema).withColumn(BATCH, F.lit(0).cast("long"))
        location = new_version_path(spark, self.table, self.root)
        empty.write.format("parquet").partitionBy(BATCH).option("path", location).saveAsTable(self.table)
        set_property(spark, self.table, KEYS, ",".join(self.keys))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = new_version_path(spark, self.table, self.root)
        batch.write.parquet(folder)
        if batch_id == 0:
            self._create(batch)
        elif not spark.catalog.tableExists(self.table):
            raise RuntimeError(
                f"table {self.table!r} is missing from the catalog while the checkpoint has progress; "
                "use a persistent catalog, or start again with a new checkpoint to rebuild the table")
        show_batch(spark, self.table, batch_id, folder)


def newest_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key from the latest batch that has it."""
    values = [c for c in changes.columns if c not in (*keys, BATCH)]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_row"))
    return newest.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in changes.columns if c != BATCH])


def read_changes(spark: SparkSession, table: str, only: DataFrame | None = None) -> DataFrame:
    """The current rows of a change table; with `only` (key columns), just the rows with these keys."""
    changes = spark.table(table)
    if only is not None:
        changes = changes.join(only, only.columns, "left_semi")
    keys = [k for k in table_properties(spark, table).get(KEYS, "").split(",") if k]
    if not keys or len(batches_of(spark, table)) < 2:  # a batch has each key once
        return changes.drop(BATCH)
    return newest_rows(changes, keys)


def compact_changes(spark: SparkSession, table: str, root: str | None = None) -> None:
    """Merge all partitions of a change table but the newest, which its stream may still repeat.

    The merged rows are shown before the partitions they come from go, so
    readers are right at any moment, and the stream may go on meanwhile.
    """
    merged = batches_of(spark, table)[:-1]
    if len(merged) < 2:
        return
    keys = [k for k in table_properties(spark, table).get(KEYS, "").split(",") if k]
    rows = spark.table(table).where(F.col(BATCH) <= merged[-1])
    folder = new_version_path(spark, table, root)
    (newest_rows(rows, keys) if keys else rows.drop(BATCH)).write.parquet(folder)
    if keys:
        show_batch(spark, table, merged[-1], folder)
    parts = ", ".join(f"PARTITION ({BATCH}={b})" for b in merged[:-1])
    spark.sql(f"ALTER TABLE {quote_name(table)} DROP {parts}")
    if not keys:  # these rows would count twice while both are shown
        show_batch(spark, table, merged[-1], folder)
    spark.catalog.refreshTable(table)
