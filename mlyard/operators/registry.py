"""Registry tables: projects, spine definitions and feature lookups.

Listings, key lookups, lineage and validation are expressed as joins and
aggregates so they run unchanged whether the registry holds a thousand rows
or a hundred million.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import clean_features, name_part
from ..functions.text import is_blank
from .common import number_rows


def listing(df: DataFrame, project_id: int | None = None, order: Sequence[str] = ("name", "id"),
            position: str = "position") -> DataFrame:
    """Rows of one project (or all), numbered 1.. in binary order of `order`."""
    rows = df if project_id is None else df.where(F.col("project_id") == F.lit(project_id))
    return number_rows(rows, [F.col(c).asc() for c in order], position).withColumn(
        position, F.col(position).cast("int"))


def listing_by_project(df: DataFrame, project_id: int | None = None) -> DataFrame:
    """Rows of one project (or all), numbered 1.. within each project by name, then id.

    All rows are numbered in one distributed sort; each project's numbers
    then start from its first row, so a project of any size is no single task.
    """
    rows = df if project_id is None else df.where(F.col("project_id") == F.lit(project_id))
    placed = number_rows(rows, [F.col(c).asc() for c in ("project_id", "name", "id")], "_place")
    first = placed.groupBy(F.col("project_id").alias("_project")).agg(F.min("_place").alias("_first"))
    return (placed.join(first, F.col("project_id").eqNullSafe(F.col("_project")))
            .select(*df.columns, (F.col("_place") - F.col("_first") + 1).cast("int").alias("position")))


def fetch_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str], pick: str = "id") -> DataFrame:
    """For each requested key with at least one exact match, the matching row with the lowest `pick`."""
    on = list(on)
    matched = df.join(keys.select(*on).distinct(), on, "left_semi")
    others = [c for c in df.columns if c not in on]
    first = (matched.groupBy(*on)
             .agg(F.min_by(F.struct(*others), F.col(pick)).alias("_r")))
    return first.select(*[F.col(f"_r.{c}") if c in others else F.col(c) for c in df.columns])


def newest_per_key(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per distinct set of non-id values, keeping the greatest id."""
    values = [c for c in df.columns if c != id_col]
    return df.groupBy(*values).agg(F.max(id_col).alias(id_col)).select(*df.columns)


def lookup_lineage(projects: DataFrame, spines: DataFrame, lookups: DataFrame) -> DataFrame:
    """One row per cleaned feature table of each lookup, with its project and spine resolved.

    A lookup with no tables left after cleaning gives one row with NULL
    position and table columns.
    """
    exploded = lookups.select(
        F.col("id").alias("lookup_id"), F.col("name").alias("lookup_name"), "project_id", "eol_id",
        F.posexplode_outer(clean_features("features")).alias("position", "table_name"))
    proj = projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"))
    spn = spines.select(F.col("id").alias("eol_id"), F.col("name").alias("eol_name"),
                        F.lit(True).alias("_spine"))
    return (exploded.join(proj, "project_id", "left").join(spn, "eol_id", "left")
            .select("lookup_id", "lookup_name", "project_id", "project_name", "eol_id", "eol_name",
                    F.coalesce("_spine", F.lit(False)).alias("spine_resolved"),
                    F.col("position").cast("int").alias("position"), "table_name",
                    name_part("table_name", 1).alias("catalog_name"),
                    name_part("table_name", 2).alias("schema_name"),
                    name_part("table_name", 3).alias("table_short")))


# Repository URL forms: https://host/owner/repo[.git][/] and git@host:owner/repo[.git].
_REPO_URL = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://[^/]+/|[^@/\s]+@[^:/\s]+:)([^/\s]+)/([^/\s]+?)(?:\.git)?/*$"


def repo_owner_and_name(url: Column) -> tuple[Column, Column]:
    """Owner and repository name parsed from a repository URL; NULL when it names no repository."""
    owner = F.nullif(F.regexp_extract(url, _REPO_URL, 1), F.lit(""))
    repo = F.nullif(F.regexp_extract(url, _REPO_URL, 2), F.lit(""))
    return owner, repo


def project_notebooks(projects: DataFrame, files: DataFrame, folder: str = "notebooks") -> DataFrame:
    """Files (not folders) in each project's repository `folder`, from a repository listing table."""
    owner, repo = repo_owner_and_name(F.col("git_url"))
    proj = projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"),
                           owner.alias("owner"), repo.alias("repo"))
    listed = files.where((F.col("folder") == F.lit(folder)) & (F.col("type") == F.lit("file")))
    return (proj.join(listed, ["owner", "repo"])
            .select("project_id", "project_name", "owner", "repo", "folder",
                    F.col("name").alias("file_name"),
                    F.concat_ws("/", "folder", "name").alias("path")))


def notebook_check(projects: DataFrame, files: DataFrame, address: str, folder: str = "notebooks") -> DataFrame:
    """Whether each project's training notebook is a file in `folder` of its repository under `address`.

    `status` is 'not_set' (no notebook named), 'no_repository' (`git_url`
    names none under `address`), 'found' or 'missing'.
    """
    start = F.startswith("git_url", F.lit(address))
    parts = F.split(F.regexp_replace(F.substring("git_url", len(address) + 1, 1 << 30), r"/+\z", ""), "/")
    name = F.regexp_replace(F.get(parts, F.lit(1)), r"\.git\z", "")
    wanted = F.regexp_replace("training_notebook", f"^{folder}/", "")
    proj = projects.select(F.col("id").alias("project_id"), "training_notebook", wanted.alias("name"),
                           F.when(start, F.concat(F.get(parts, F.lit(0)), F.lit("/"), name)).alias("repository"))
    listed = (files.where((F.col("folder") == folder) & (F.col("type") == "file"))
              .select(F.concat("owner", F.lit("/"), "repo").alias("repository"), "name", F.lit(True).alias("_listed")).distinct())
    status = (F.when(F.col("training_notebook") == "", "not_set").when(F.col("repository").isNull(), "no_repository")
              .when(F.col("_listed"), "found").otherwise("missing"))
    return (proj.join(listed, ["repository", "name"], "left")
            .select("project_id", "training_notebook", "repository", status.alias("status")))


# Validation ---------------------------------------------------------------------------------

REQUIRED = {
    "projects": ["id", "name", "description", "catalog", "schema", "git_url", "training_notebook"],
    "eol_definitions": ["id", "project_id", "name", "sql_definition"],
    "feature_lookups": ["id", "project_id", "name"],
}
NON_EMPTY = {
    "projects": ["name"],
    "eol_definitions": ["name", "sql_definition"],
    "feature_lookups": ["name"],
}


def _with_reason(df: DataFrame, table: str, project_ids: DataFrame | None,
             spine_ids: DataFrame | None) -> DataFrame:
    checks: list[tuple[Column, str]] = []
    checks.append((F.greatest(*[F.col(c).isNull() for c in REQUIRED[table]])
                   if len(REQUIRED[table]) > 1 else F.col(REQUIRED[table][0]).isNull(), "missing"))
    checks.append((F.greatest(*[is_blank(c) & F.col(c).isNotNull() for c in NON_EMPTY[table]])
                   if len(NON_EMPTY[table]) > 1 else
                   (is_blank(NON_EMPTY[table][0]) & F.col(NON_EMPTY[table][0]).isNotNull()), "empty"))
    out = df
    if project_ids is not None:
        out = out.join(project_ids, "project_id", "left")
        checks.append((F.col("_project_known").isNull(), "unknown_project"))
    if spine_ids is not None:
        out = out.join(spine_ids, "eol_id", "left")
        checks.append((F.col("eol_id").isNotNull() & F.col("_spine_known").isNull(), "unknown_spine"))
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return out.select(*[F.col(c) for c in df.columns], reason.alias("reason"))


def validate_registry(projects: DataFrame, spines: DataFrame, lookups: DataFrame) -> dict[str, DataFrame]:
    """Each registry table's rows with a `reason`: NULL when valid, else the first failing rule.

    Rules in order: a required column is NULL ('missing'); a required text
    is empty after stripping white space ('empty'); `project_id` has no
    projects row ('unknown_project'); a non-NULL `eol_id` has no spine
    ('unknown_spine').
    """
    project_ids = projects.where(F.col("id").isNotNull()).select(
        F.col("id").alias("project_id"), F.lit(True).alias("_project_known")).dropDuplicates(["project_id"])
    spine_ids = spines.where(F.col("id").isNotNull()).select(
        F.col("id").alias("eol_id"), F.lit(True).alias("_spine_known")).dropDuplicates(["eol_id"])
    return {
        "projects": _with_reason(projects, "projects", None, None),
        "eol_definitions": _with_reason(spines, "eol_definitions", project_ids, None),
        "feature_lookups": _with_reason(lookups, "feature_lookups", project_ids, spine_ids),
    }


def validation_report(checked: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, valid, reason) for every row of every validated table."""
    parts = [df.select(F.lit(name).alias("table_name"), F.col("id"),
                       F.col("reason").isNull().alias("valid"), "reason")
             for name, df in checked.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
