"""Expressions over the feature-table lists stored with each feature lookup.

All of them run per row inside whole-stage code generation (higher-order
functions, no Python).  A NULL list counts as an empty list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._cols import ColumnOrName, as_col
from .text import strip_ws



def or_empty(arr: ColumnOrName) -> Column:
    """The list, or an empty string list when it is NULL."""
    return F.coalesce(as_col(arr), F.array().cast("array<string>"))


def clean_features(arr: ColumnOrName) -> Column:
    """Strip each entry of surrounding white space, then drop NULL and '' entries; keep order and repeats."""
    stripped = F.transform(or_empty(arr), lambda x: strip_ws(x))
    return F.filter(stripped, lambda x: x.isNotNull() & (x != F.lit("")))


def three_part_name(catalog: str, schema: str, table: str) -> Column:
    """'catalog.schema.table' as a string column."""
    return F.concat_ws(".", F.lit(catalog), F.lit(schema), F.lit(table))


def add_table(arr: ColumnOrName, catalog: str, schema: str, table: str) -> Column:
    """Append `catalog.schema.table` unless an entry equals it exactly; entries are not cleaned."""
    name = three_part_name(catalog, schema, table)
    base = or_empty(arr)
    present = F.exists(base, lambda x: x.eqNullSafe(name))
    return F.when(present, base).otherwise(F.array_append(base, name))


def remove_at(arr: ColumnOrName, index: int) -> Column:
    """Drop the element at 0-based `index`; a position past the end leaves the list unchanged."""
    return F.filter(or_empty(arr), lambda x, i: i != F.lit(index))


def name_part(name: ColumnOrName, part: int) -> Column:
    """The 1-based dot-separated part of a qualified name, NULL when absent."""
    return F.get(F.split(as_col(name), r"\."), F.lit(part - 1))
