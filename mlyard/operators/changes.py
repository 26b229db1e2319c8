"""Batch changes to registry tables.

Each operator takes the current table and a table of changes and returns
the next version of the table; `mlyard.sinks` writes it as a new version
and switches the catalog to it.  Nothing is changed in place, so a failed
job leaves the current version untouched.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.text import is_blank
from .common import number_rows


def conform(rows: DataFrame, schema: StructType, required: Sequence[str] = (),
            defaults: Mapping[str, Any] | None = None, non_empty: Sequence[str] = ()) -> DataFrame:
    """Rows cast to `schema`, with creation defaults, and an `errors` list per row.

    Each column is converted with `try_cast`; a value that does not convert
    becomes NULL and is reported as `bad_type:<column>`.  Defaults fill
    NULLs of columns that are not supplied.  Required columns that are still
    NULL are `missing:<column>`, and required text that is empty after
    stripping white space is `empty:<column>`.  A row is valid when
    `errors` is empty.
    """
    defaults = dict(defaults or {})
    cols, errors = [], []
    for field in schema.fields:
        name = field.name
        if name in rows.columns:
            raw = F.col(name)
            value = raw.try_cast(field.dataType) if rows.schema[name].dataType != field.dataType else raw
            errors.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"bad_type:{name}")))
        else:
            value = F.lit(None).cast(field.dataType)
        if name in defaults:
            value = F.coalesce(value, F.lit(defaults[name]).cast(field.dataType))
        cols.append(value.alias(name))
    typed = rows.select(*cols, F.array(*errors).alias("_type_errors") if errors else
                        F.array().cast("array<string>").alias("_type_errors"))
    checks = [F.when(F.col(c).isNull(), F.lit(f"missing:{c}")) for c in required]
    checks += [F.when(F.col(c).isNotNull() & is_blank(c), F.lit(f"empty:{c}")) for c in non_empty]
    all_errors = F.concat(F.col("_type_errors"), F.array(*checks) if checks else F.array().cast("array<string>"))
    return typed.select(*[F.col(f.name) for f in schema.fields],
                        F.filter(all_errors, lambda e: e.isNotNull()).alias("errors"))


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """The greatest id of a table (0 when empty); one scalar reaches the driver."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def append_with_ids(current: DataFrame, rows: DataFrame, id_col: str = "id",
                    base: int | None = None) -> DataFrame:
    """Current rows unchanged plus `rows`, each with a new id base+1 .. base+n (base = max id).

    Ids are assigned distributedly (partition offsets plus in-partition
    index); repeated batch rows each get their own id.
    """
    start = (max_id(current, id_col) if base is None else base) + 1
    value_cols = [c for c in current.columns if c != id_col]
    numbered = number_rows(rows.select(*value_cols), None, id_col, start)
    return current.unionByName(numbered.select(*current.columns))


def _check_unique_changes(changes: DataFrame, on: Sequence[str]) -> None:
    dup = changes.groupBy(*on).count().where(F.col("count") > 1).limit(5).collect()
    if dup:
        raise ValueError(f"several changes share a key {list(on)}: {[tuple(r)[:len(on)] for r in dup]}")


def update_by_key(current: DataFrame, changes: DataFrame, on: Sequence[str],
                  set_columns: Mapping[str, str]) -> DataFrame:
    """Apply changes to every row whose `on` columns equal a change key exactly.

    `set_columns` maps a target column to the changes column holding its new
    value; NULL values are stored as NULL.  Keys may be among the targets
    (renames).  A key matching nothing has no effect; two changes with one
    key make the job fail.
    """
    on = list(on)
    ch = changes.select(*[F.col(c).alias(f"_k_{c}") for c in on],
                        *[F.col(src).alias(f"_v_{dst}") for dst, src in set_columns.items()])
    _check_unique_changes(ch, [f"_k_{c}" for c in on])
    ch = ch.withColumn("_matched", F.lit(True))
    cond = None
    for c in on:
        term = current[c] == F.col(f"_k_{c}")
        cond = term if cond is None else cond & term
    joined = current.join(ch, cond, "left")
    cols = []
    for c in current.columns:
        if c in set_columns:
            cols.append(F.when(F.col("_matched"), F.col(f"_v_{c}")).otherwise(current[c]).alias(c))
        else:
            cols.append(current[c])
    return joined.select(*cols)


def delete_by_key(current: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows whose `on` columns match no key; deletes do not cascade to other tables."""
    return current.join(keys.select(*on), list(on), "left_anti")


def save_definitions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Save spine definitions: update by (project_id, old_name) when an old name is given
    (not NULL or empty), otherwise insert with a new id; rows without name or SQL are skipped.

    `batch` has project_id, old_name, name, sql_definition.  Identical
    repeated updates count once.
    """
    usable = batch.where(~is_blank("name") & ~is_blank("sql_definition"))
    has_old = F.coalesce(F.col("old_name") != "", F.lit(False))
    updates = usable.where(has_old).select("project_id", "old_name", "name", "sql_definition").distinct()
    inserts = usable.where(~has_old).select("project_id", "name", "sql_definition")
    changes = updates.select("project_id", F.col("old_name").alias("name"),
                             F.col("name").alias("_new_name"), F.col("sql_definition").alias("_new_sql"))
    updated = update_by_key(current, changes, ["project_id", "name"],
                            {"name": "_new_name", "sql_definition": "_new_sql"})
    return append_with_ids(updated, inserts, base=max_id(current))


def apply_changes(current: DataFrame, creates: DataFrame | None = None,
                  updates: DataFrame | None = None, update_on: Sequence[str] = ("id",),
                  set_columns: Mapping[str, str] | None = None,
                  deletes: DataFrame | None = None, delete_on: Sequence[str] = ("id",)) -> DataFrame:
    """One batch: updates, then deletes, then creates with new ids above the current maximum."""
    out = current
    if updates is not None:
        out = update_by_key(out, updates, update_on, set_columns or {})
    if deletes is not None:
        out = delete_by_key(out, deletes, delete_on)
    if creates is not None:
        out = append_with_ids(out, creates, base=max_id(current))
    return out
