"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_finite(col: str | Column) -> Column:
    """True for a value that is not NULL, NaN or +/-Infinity."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def case_collisions(names: DataFrame, column: str = "name", limit: int = 5) -> list[tuple[str, ...]]:
    """Groups of distinct names that are equal ignoring case (Spark column names are case-insensitive).

    `names` must already be one row per distinct name; only offending groups
    (at most `limit`) reach the driver.
    """
    rows = (names.groupBy(F.lower(column).alias("_lower"))
            .agg(F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_set(column)).alias("_names"))
            .where(F.col("_n") > 1)
            .select("_names")
            .limit(limit)
            .collect())
    return [tuple(r["_names"]) for r in rows]


def fail_on_collisions(names: DataFrame, column: str = "name", what: str = "column") -> None:
    """Raise when `names` holds names equal ignoring case."""
    clashes = case_collisions(names, column)
    if clashes:
        raise ValueError(f"{what} names collide ignoring case: {clashes}")


def ranked(df: DataFrame, order: Iterable[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first `k` rows in `order`, numbered 1..k.

    `orderBy(...).limit(k)` plans as a per-partition top-k followed by a
    merge of at most k rows per partition; the numbering window then only
    sees those k rows.
    """
    order = list(order)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


_LOCAL_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column] | None = None, name: str = "position",
                start: int = 1) -> DataFrame:
    """Consecutive numbers start, start+1, ... for all rows, without a single-task window.

    With `order`, rows are numbered in that (total) order; the sort is a
    range-partitioned distributed sort.  Each row's number is the count of
    rows in earlier partitions plus its index inside its partition
    (`monotonically_increasing_id` carries both).  The tagged rows are
    checkpointed to the shared checkpoint folder first, so the partition
    counts and the numbering read the very same partitions (adaptive
    execution cannot split or merge them differently, and a lost executor
    cannot reorder them).  Only one row per partition -- a bound set by the
    partition count, not by the data -- is aggregated and broadcast back.
    """
    base = df.orderBy(*order) if order else df
    mono = F.monotonically_increasing_id()
    tagged = (base.withColumn("_mono", mono)
              .withColumn("_pid", F.shiftright(F.col("_mono"), _LOCAL_BITS))
              .withColumn("_local", F.col("_mono").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
              .drop("_mono")
              .checkpoint())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.select(*df.columns,
                           (F.col("_offset") + F.col("_local") + F.lit(start)).alias(name))


def running_sums(df: DataFrame, group: str, order: str, columns: Sequence[str]) -> DataFrame:
    """`df` with `<column>_before` for each of `columns`: its sum over the rows of the group with a smaller `order`.

    (group, order) must be unique.  Rows are sorted into ranges, however large a
    group is; each row adds what came before its range to what came before
    it there.  The ranges are checkpointed, so both sums see the same ones.
    """
    ranged = df.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    by_range = Window.partitionBy(group).orderBy("_range")
    totals = ranged.groupBy(group, "_range").agg(*[F.sum(c).alias(c) for c in columns]).select(
        group, "_range", *[(F.sum(c).over(by_range) - F.col(c)).alias(f"_{c}") for c in columns])
    within = Window.partitionBy(group, "_range").orderBy(order)
    return ranged.join(totals, [group, "_range"]).select(
        *df.columns, *[(F.col(f"_{c}") + F.sum(c).over(within) - F.col(c)).alias(f"{c}_before") for c in columns])
