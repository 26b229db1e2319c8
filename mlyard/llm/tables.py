"""Reading the text and embedding tables, and Arrow helpers shared by the operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import checkpoint_root
from ..sources.tables import table_path

BATCH_BYTES = 4 << 20
BATCH_ROWS = 4096


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table `name` under `root`; any store that Spark reads will do."""
    return spark.read.parquet(table_path(root, name))


def map_batches(df: DataFrame, schema: str | StructType, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]]) -> DataFrame:
    """Apply a function to Arrow batches of at most BATCH_ROWS rows and about BATCH_BYTES.

    `make` runs once per task, on the executor, and returns the function;
    models and tokenizers are loaded there.  If it returns two functions, the
    second one gives a last batch, of what the task has gathered.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = make()
        step, rest = made if isinstance(made, tuple) else (made, None)
        for batch in batches:
            rows = min(BATCH_ROWS, max(1, batch.num_rows * BATCH_BYTES // max(BATCH_BYTES, batch.nbytes)))
            for at in range(0, batch.num_rows, rows):
                out = step(batch.slice(at, rows))
                if out.num_rows:
                    yield out
        if rest:
            yield rest()

    return df.mapInArrow(run, schema)


def texts_of(column: pa.Array) -> list[str]:
    """Python strings of a text column, NULL as the empty text."""
    return [t or "" for t in column.to_pylist()]


def filter_batches(df: DataFrame, column: str, make: Callable[[], Callable[[pa.Array], np.ndarray]]) -> DataFrame:
    """The rows of `df`, whole, for which a function of one column is true; nothing is shuffled."""
    at = df.columns.index(column)

    def make_step():
        keep = make()
        return lambda batch: batch.filter(pa.array(keep(batch.column(at))))

    return map_batches(df, df.schema, make_step)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/mlyard/{name}/{uuid.uuid4().hex}"


def settle(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared checkpoint folder and read from there.

    Cuts the lineage: later steps neither recompute it nor depend on any executor's disk.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_groups(df: DataFrame, group: str, schema: str,
               make: Callable[[], Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]]) -> DataFrame:
    """Apply a function to batches of whole groups, sorted by the long column `group`.

    The function gets a batch and where its groups start (with the batch's
    end).  Many small groups share a batch; a group must fit into a task's memory.
    """
    at = df.columns.index(group)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, held = make(), []

        def whole(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            keys = batch.column(at).to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
            out = step(batch, starts)
            if out.num_rows:
                yield out

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(at).to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))  # the last group may go on
            if last or held and held[0].column(at)[0].as_py() != keys[0]:
                yield from whole(pa.concat_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield from whole(pa.concat_batches(held))

    return df.repartition(group).sortWithinPartitions(group).mapInArrow(run, schema)
