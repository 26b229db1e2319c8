"""Readers for the raw tables, batch and streaming.

Tables are Parquet.  `root` is a folder holding one `<name>.parquet` per
table (a file or a folder of part files).  Reads always use the declared
schema so pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table `name` under `root`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` under `root` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Several tables under `root`, in the order named."""
    return [read_table(spark, root, name) for name in names]


def stream_table(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table `name` as a stream of Parquet files.

    With `file_glob`, the stream watches `folder` and picks the files whose
    name matches the glob (for layouts where several tables share a folder);
    without it, `folder` itself holds only this table's files.  New files
    dropped into the folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def register_views(spark: SparkSession, root: str, *names: str) -> None:
    """Expose tables as temporary views so stored SQL can refer to them by name."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
