"""Ranks inside groups, for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 32


def group_counts(df: DataFrame, group: str, spread: Column, parts: int = PARTS) -> dict[tuple[int, int], int]:
    """Rows of each (group, part), where `spread` deals a group's rows into parts."""
    part = F.pmod(F.xxhash64(spread), F.lit(parts)).cast("int")
    return {(r[0], r[1]): r[2] for r in df.groupBy(group, part).count().collect()}


def ranked_in_groups(df: DataFrame, group: str, spread: Column, order: list[Column],
                     counts: dict[tuple[int, int], int], rank: str = "rank", parts: int = PARTS) -> DataFrame:
    """`df` with each row's rank (from 0) in its group.

    A group is ranked in `parts` parts, so that no task gets all rows of a
    large one; `counts` comes from `group_counts` and is as small as the
    number of groups times `parts`.
    """
    offsets, before = [], {}
    for (value, part), n in sorted(counts.items()):
        offsets.append((value, part, before.get(value, 0)))
        before[value] = before.get(value, 0) + n
    kind = df.schema[group].dataType.simpleString()
    small = df.sparkSession.createDataFrame(offsets, f"`{group}` {kind}, part int, offset long")
    tagged = df.withColumn("part", F.pmod(F.xxhash64(spread), F.lit(parts)).cast("int"))
    own = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order)) - 1
    return (tagged.withColumn("own", own).join(F.broadcast(small), [group, "part"])
            .withColumn(rank, F.col("offset") + F.col("own")).drop("part", "own", "offset"))
