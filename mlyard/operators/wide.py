"""Wide layouts: spread per-row maps into one column per observed name.

The set of names is the only thing collected to the driver -- it becomes
the table's schema, so it is bounded by what a table can hold anyway.
Spark column names are case-insensitive, so names equal ignoring case are
rejected before anything is written.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """A column reference that takes `name` literally (dots and back-quotes included)."""
    return "`" + name.replace("`", "``") + "`"


def observed_map_keys(df: DataFrame, map_col: str) -> list[str]:
    """Distinct keys of a map column over all rows, in binary order."""
    rows = df.select(F.explode(F.map_keys(map_col)).alias("k")).distinct().collect()
    return sorted((r["k"] for r in rows), key=lambda s: s.encode("utf-8"))


def check_column_names(names: Iterable[str]) -> None:
    """Fail when two names are equal ignoring case."""
    seen: dict[str, str] = {}
    clashes = []
    for n in names:
        low = n.lower()
        if low in seen:
            clashes.append((seen[low], n))
        else:
            seen[low] = n
    if clashes:
        raise ValueError(f"column names collide ignoring case: {clashes[:5]}")


def spread(df: DataFrame, fixed: Sequence[str | Column],
           families: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Select `fixed` columns, then one column per name of each (map column, names) family."""
    cols: list[Column] = [F.col(c) if isinstance(c, str) else c for c in fixed]
    for map_col, names in families:
        cols += [F.col(map_col)[n].alias(n) for n in names]
    return df.select(*cols)


def gather(df: DataFrame, fixed: Sequence[str], families: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Inverse of `spread`: rebuild each map from its columns, leaving out NULL entries."""
    cols: list[Column] = [F.col(c) for c in fixed]
    for map_col, names in families:
        if names:
            m = F.create_map(*[x for n in names for x in (F.lit(n), F.col(quoted(n)))])
            cols.append(F.map_filter(m, lambda k, v: v.isNotNull()).alias(map_col))
        else:
            cols.append(F.create_map().alias(map_col))
    return df.select(*cols)


def select_family(wide: DataFrame, prefix: str, keep: Sequence[str] = ("run_id",)) -> DataFrame:
    """`keep` columns plus every column whose name starts with `prefix` (one column family)."""
    family = [c for c in wide.columns if c.startswith(prefix)]
    return wide.select(*[F.col(quoted(c)) for c in [*keep, *family]])
