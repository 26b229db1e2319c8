"""Registry jobs: listings, key lookups, lineage, list edits, batch changes and validation.

Jobs that apply a batch take the batch as a DataFrame with the columns
named in their docstring; the registry tables are read from `root`.
"""

from __future__ import annotations

from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.arrays import add_table, clean_features, remove_at
from ..functions.text import optional_id
from ..operators import changes as C
from ..operators import registry as G
from ..sinks.publish import OutdatedVersion, append_rows, publish_successor, publish_tables
from ..sources.schemas import SCHEMAS
from ..sources.tables import read_table, register_views
from . import use_utc


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def registry_listing(spark: SparkSession, root: str, project_id: int | None = None) -> DataFrame:
    """Spine definitions of one project (all without `project_id`), numbered by name then id."""
    return G.listing(_read(spark, root, "eol_definitions"), project_id)


def feature_lookup_listing(spark: SparkSession, root: str, project_id: int | None = None) -> DataFrame:
    """Feature lookups of one project (all without `project_id`), numbered by name then id."""
    return G.listing(_read(spark, root, "feature_lookups"), project_id)


def dataset_registry_listing(spark: SparkSession, root: str, project_id: int | None = None) -> DataFrame:
    """Registered datasets with their materialization state, numbered within each project."""
    return G.listing_by_project(_read(spark, root, "datasets"), project_id)


def training_notebook_check(spark: SparkSession, root: str, address: str = "https://git.example.com/") -> DataFrame:
    """Whether each project's training notebook still exists, to be run before its training is scheduled."""
    return G.notebook_check(_read(spark, root, "projects"), _read(spark, root, "repo_files"), address)


def fetch_definitions(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """First (lowest id) spine definition for each requested (project_id, name)."""
    return G.fetch_by_keys(_read(spark, root, "eol_definitions"), requests, ["project_id", "name"])


def newest_projects(spark: SparkSession, root: str) -> DataFrame:
    """Projects saved several times with identical values, reduced to the newest id."""
    return G.newest_per_key(_read(spark, root, "projects"))


def lookup_lineage(spark: SparkSession, root: str) -> DataFrame:
    """One row per cleaned feature table of each lookup, with its project and spine resolved."""
    return G.lookup_lineage(_read(spark, root, "projects"), _read(spark, root, "eol_definitions"),
                            _read(spark, root, "feature_lookups"))


def clean_lookup_features(spark: SparkSession, root: str) -> DataFrame:
    """Each lookup's feature-table list stripped of white space and empty entries."""
    return _read(spark, root, "feature_lookups").select("id", clean_features("features").alias("features_clean"))


def lookup_add_table(spark: SparkSession, root: str, catalog: str = "ml", schema: str = "recsys",
                     table: str = "customer_features") -> DataFrame:
    """Each lookup's list with a three-part table name appended when not already present."""
    return _read(spark, root, "feature_lookups").select(
        "id", add_table("features", catalog, schema, table).alias("features_new"))


def lookup_remove_at(spark: SparkSession, root: str, index: int = 0) -> DataFrame:
    """Each lookup's list without the entry at a 0-based position."""
    return _read(spark, root, "feature_lookups").select("id", remove_at("features", index).alias("features_new"))


def parse_optional_ids(texts: DataFrame, column: str = "raw") -> DataFrame:
    """`texts` with a `parsed` column: the whole number written in `column`, else NULL."""
    return texts.withColumn("parsed", optional_id(column))


def append_projects(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Projects plus the batch rows, each with a new id above every existing id."""
    return C.append_with_ids(_read(spark, root, "projects"), batch)


def rename_definitions(spark: SparkSession, root: str, changes: DataFrame) -> DataFrame:
    """Apply (project_id, name) -> (new_name, new_sql_definition) changes to every matching definition."""
    return C.update_by_key(_read(spark, root, "eol_definitions"), changes, ["project_id", "name"],
                           {"name": "new_name", "sql_definition": "new_sql_definition"})


def delete_projects(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """Projects without the ids in `ids` (column `id`); spines and lookups are left alone."""
    return C.delete_by_key(_read(spark, root, "projects"), ids, ["id"])


def save_definitions(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Next spine definitions after saving a batch of (project_id, old_name, name, sql_definition)."""
    return C.save_definitions(_read(spark, root, "eol_definitions"), batch)


def apply_registry_changes(spark: SparkSession, root: str, batches: dict[str, dict[str, Any]],
                           table_prefix: str = "registry_", out_root: str | None = None) -> DataFrame:
    """Apply one batch per registry table and publish the next version of each table together.

    `batches[table]` may hold `creates`, `updates` (with `update_on` and
    `set_columns`) and `deletes` (with `delete_on`) as for
    `mlyard.operators.changes.apply_changes`.  The next versions are
    published as `<table_prefix><table>`, all switched only after all are
    written.  Returns per table the row counts before and after.
    """
    tables = {name: _read(spark, root, name) for name in ("projects", "eol_definitions", "feature_lookups")}
    nxt = {f"{table_prefix}{name}": C.apply_changes(df, **batches.get(name, {})) for name, df in tables.items()}
    publish_tables(nxt, out_root)
    counts = [(name, tables[name].count(), spark.table(f"{table_prefix}{name}").count()) for name in tables]
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_after bigint")


def apply_definition_batch(spark: SparkSession, table: str, prepared_on: str, batches_table: str = "registry_batches",
                           out_root: str | None = None, **changes: Any) -> str:
    """Apply a batch of changes to published registry table `table`; return its new version.

    `changes` are those of `mlyard.operators.changes.apply_changes`, and
    `prepared_on` is the version that they were made for.  If somebody else has
    published a version since, the batch is refused with OutdatedVersion and
    the table stays as it is.  `batches_table` lists accepted and refused batches.
    """
    use_utc(spark)

    def note(published: str | None) -> None:
        row = (table, prepared_on, published, "refused" if published is None else "published")
        rows = spark.createDataFrame([row], "table_name string, prepared_on string, published string, status string")
        append_rows(rows.withColumn("at", F.current_timestamp()), batches_table)

    try:
        version = publish_successor(C.apply_changes(spark.read.parquet(prepared_on), **changes), table, prepared_on, out_root)
    except OutdatedVersion:
        note(None)
        raise
    note(version)
    return version


def import_registry_rows(spark: SparkSession, deliveries: dict[str, DataFrame], suffix: str = "_imported",
                         quarantine_suffix: str = "_not_imported", out_root: str | None = None) -> DataFrame:
    """Load deliveries of registry rows that hold only text; return (table_name, row_id, loaded, reason).

    `deliveries` maps a registry table to its rows.  Values are converted to
    the declared column types.  Rows that convert go to `<table><suffix>`, the
    others, as delivered and with the first column that doesn't convert, to
    `<table><quarantine_suffix>`.
    """
    use_utc(spark)
    outputs, report = {}, []
    for name, rows in deliveries.items():
        given = rows.withColumn("_given", F.struct("*"))
        schema = StructType([*SCHEMAS[name].fields, given.schema["_given"]])
        checked = C.conform(given, schema).withColumn("reason", F.substring_index(F.get("errors", F.lit(0)), ":", -1)).checkpoint()  # three readers
        outputs[f"{name}{suffix}"] = checked.where("reason is null").select(*SCHEMAS[name].names)
        outputs[f"{name}{quarantine_suffix}"] = checked.where("reason is not null").select("_given.*", "reason")
        report.append(checked.select(F.lit(name).alias("table_name"), F.col("_given.id").alias("row_id"), F.col("reason").isNull().alias("loaded"), "reason"))
    publish_tables(outputs, out_root)
    return reduce(DataFrame.unionByName, report)


def validate_registry(spark: SparkSession, root: str, clean_suffix: str = "_clean",
                      quarantine_table: str = "registry_quarantine", out_root: str | None = None) -> DataFrame:
    """Check every registry row; write valid rows to the clean tables.

    Failing rows go, whole and with their reason, to `<quarantine_table>_<table>`;
    `quarantine_table` lists them all.  Returns (table_name, id, valid, reason).
    """
    checked = G.validate_registry(_read(spark, root, "projects"), _read(spark, root, "eol_definitions"),
                                   _read(spark, root, "feature_lookups"))
    report = G.validation_report(checked)
    outputs = {f"{name}{clean_suffix}": df.where(F.col("reason").isNull()).drop("reason")
               for name, df in checked.items()}
    outputs |= {f"{quarantine_table}_{name}": df.where(F.col("reason").isNotNull()) for name, df in checked.items()}
    outputs[quarantine_table] = report.where(~F.col("valid")).select("table_name", "id", "reason")
    publish_tables(outputs, out_root)
    return report


def project_notebooks(spark: SparkSession, root: str, folder: str = "notebooks") -> DataFrame:
    """Files in each project's repository `folder`, from the listing of repository files."""
    return G.project_notebooks(_read(spark, root, "projects"), _read(spark, root, "repo_files"), folder)


# Plain-SQL statements of the same results over the raw tables (DuckDB dialect) --------------

REGISTRY_LISTING_SQL = """
SELECT id, project_id, name, sql_definition,
       CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS position
FROM eol_definitions
"""

FEATURE_LOOKUP_LISTING_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS position FROM feature_lookups
"""

DATASET_REGISTRY_LISTING_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY project_id ORDER BY name, id) AS INTEGER) AS position FROM datasets
"""

TRAINING_NOTEBOOK_CHECK_SQL = """
WITH p AS (SELECT id AS project_id, training_notebook,
                  regexp_extract(git_url, '^https://git\\.example\\.com/([^/]+)/([^/]+)', ['owner', 'repo']) AS r FROM projects),
     q AS (SELECT project_id, training_notebook, r.owner AS owner, regexp_replace(r.repo, '\\.git$', '') AS repo FROM p)
SELECT project_id, training_notebook, CASE WHEN repo <> '' THEN owner || '/' || repo END AS repository,
       CASE WHEN training_notebook = '' THEN 'not_set' WHEN coalesce(repo, '') = '' THEN 'no_repository'
            WHEN EXISTS (SELECT 1 FROM repo_files f WHERE f.owner = q.owner AND f.repo = q.repo AND f.folder = 'notebooks'
                         AND f.type = 'file' AND f.name = regexp_replace(training_notebook, '^notebooks/', ''))
            THEN 'found' ELSE 'missing' END AS status
FROM q
"""

NEWEST_PER_KEY_SQL = """
SELECT max(id) AS id, name, description, catalog, schema, git_url, training_notebook
FROM projects GROUP BY name, description, catalog, schema, git_url, training_notebook
"""

_CLEAN = ("list_filter(list_transform(coalesce(features, []::VARCHAR[]), lambda x: "
          "regexp_replace(x, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')), "
          "lambda x: x IS NOT NULL AND x <> '')")

CLEAN_LOOKUP_FEATURES_SQL = f"""
SELECT id, {_CLEAN} AS features_clean FROM feature_lookups
"""

LOOKUP_ADD_TABLE_SQL = """
SELECT id, CASE WHEN list_contains(coalesce(features, []::VARCHAR[]), 'ml.recsys.customer_features')
                THEN coalesce(features, []::VARCHAR[])
                ELSE list_append(coalesce(features, []::VARCHAR[]), 'ml.recsys.customer_features') END
       AS features_new
FROM feature_lookups
"""

LOOKUP_REMOVE_AT_SQL = """
SELECT id, list_filter(coalesce(features, []::VARCHAR[]), lambda x, i: i <> 1) AS features_new
FROM feature_lookups
"""

LOOKUP_LINEAGE_SQL = f"""
WITH c AS (SELECT *, {_CLEAN} AS t FROM feature_lookups),
 e AS (SELECT id, name, project_id, eol_id,
              unnest(CASE WHEN len(t) = 0 THEN [NULL] ELSE t END) AS table_name,
              unnest(CASE WHEN len(t) = 0 THEN [NULL] ELSE range(len(t)) END) AS position
       FROM c)
SELECT e.id AS lookup_id, e.name AS lookup_name, e.project_id, p.name AS project_name, e.eol_id,
       d.name AS eol_name, d.id IS NOT NULL AS spine_resolved, CAST(e.position AS INTEGER) AS position,
       e.table_name, string_split(e.table_name, '.')[1] AS catalog_name,
       string_split(e.table_name, '.')[2] AS schema_name, string_split(e.table_name, '.')[3] AS table_short
FROM e LEFT JOIN projects p ON p.id = e.project_id LEFT JOIN eol_definitions d ON d.id = e.eol_id
"""

_BLANK = "regexp_replace({c}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') = ''"

VALIDATE_REGISTRY_SQL = f"""
SELECT 'projects' AS table_name, id,
  CASE WHEN id IS NULL OR name IS NULL OR description IS NULL OR catalog IS NULL OR schema IS NULL
            OR git_url IS NULL OR training_notebook IS NULL THEN 'missing'
       WHEN {_BLANK.format(c='name')} THEN 'empty' END AS reason
FROM projects
UNION ALL
SELECT 'eol_definitions', id,
  CASE WHEN id IS NULL OR project_id IS NULL OR name IS NULL OR sql_definition IS NULL THEN 'missing'
       WHEN {_BLANK.format(c='name')} OR {_BLANK.format(c='sql_definition')} THEN 'empty'
       WHEN project_id NOT IN (SELECT id FROM projects WHERE id IS NOT NULL) THEN 'unknown_project' END
FROM eol_definitions
UNION ALL
SELECT 'feature_lookups', id,
  CASE WHEN id IS NULL OR project_id IS NULL OR name IS NULL THEN 'missing'
       WHEN {_BLANK.format(c='name')} THEN 'empty'
       WHEN project_id NOT IN (SELECT id FROM projects WHERE id IS NOT NULL) THEN 'unknown_project'
       WHEN eol_id IS NOT NULL AND eol_id NOT IN (SELECT id FROM eol_definitions WHERE id IS NOT NULL)
            THEN 'unknown_spine' END
FROM feature_lookups
"""

VALIDATE_REGISTRY_REPORT_SQL = f"""
SELECT table_name, id, reason IS NULL AS valid, reason FROM ({VALIDATE_REGISTRY_SQL})
"""
