"""Logged-model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import models as M
from ..operators.runs import for_experiment
from ..operators.wide import check_column_names, spread
from ..sinks.publish import publish_table
from ..sources.tables import read_table
from . import use_utc


def _models(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "logged_models")


def model_info(spark: SparkSession, root: str) -> DataFrame:
    """Each logged model's standard columns."""
    return M.model_info(_models(spark, root))


def model_metric_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of each model's metric list, with its list position."""
    return M.metric_entries(_models(spark, root)).withColumn("position", F.col("position").cast("int"))


def model_metric_history(spark: SparkSession, root: str) -> DataFrame:
    """Per model, dataset and metric, every logged step and value, to plot model metrics over time."""
    return M.metric_history(_models(spark, root))


def observed_model_keys(spark: SparkSession, root: str) -> DataFrame:
    """The (dataset, metric) pairs and parameter names that occur in logged models."""
    return M.observed_keys(_models(spark, root))


def pivot_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per model, a map from metric column name to the last logged value; fails on name clashes."""
    models = _models(spark, root)
    M.check_metric_names(M.observed_keys(models), standard=False)
    return M.metrics_map(models)


def pivot_model_params(spark: SparkSession, root: str) -> DataFrame:
    """Per model, a map from 'param_<key>' to the last logged value."""
    return M.params_map(_models(spark, root))


def dataset_metrics_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each metric column name split into dataset prefix (or 'general') and metric name."""
    return M.dataset_metrics_summary(_models(spark, root))


def models_for_experiment(spark: SparkSession, root: str, experiment_name: str | None = None) -> DataFrame:
    """Standard columns of every model of the experiment named exactly `experiment_name`.

    Without a name, the experiment with the most models is listed.
    """
    models = _models(spark, root)
    experiments = read_table(spark, root, "experiments")
    if experiment_name is None:
        named = experiments.select("experiment_id", F.col("name").alias("experiment_name"))
        busiest = (models.select("experiment_id").join(named, "experiment_id")
                   .groupBy("experiment_name").count()
                   .orderBy(F.desc("count"), F.asc("experiment_name")).limit(1).collect())
        experiment_name = busiest[0]["experiment_name"] if busiest else ""
    return M.model_info(for_experiment(models, experiments, experiment_name))


def best_model_per_dataset_metric(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment and metric pair, the model with the highest finite value."""
    return M.best_model_per_pair(_models(spark, root))


def refresh_models_table(spark: SparkSession, root: str, table: str = "models_wide",
                         out_root: str | None = None) -> DataFrame:
    """Rebuild the wide logged-model table and switch it in atomically.

    Observed metric pairs and parameter keys are collected first (only
    pairs that occur, never a cross product); column order is standard
    columns, dataset metrics, general metrics, parameters, each sorted by
    name.  Any name clash fails the job before writing.  Returns the map
    form of the same rows.
    """
    models = _models(spark, root)
    keys = M.metric_names(M.observed_keys(models)).collect()
    param_keys = M.observed_keys(models).where(F.col("kind") == "param").select("key").collect()

    def binary(names):
        return sorted(set(names), key=lambda s: s.encode("utf-8"))

    dataset_cols = binary(r["name"] for r in keys if r["dataset_name"] is not None)
    general_cols = binary(r["name"] for r in keys if r["dataset_name"] is None)
    pair_count = len({(r["dataset_name"], r["key"]) for r in keys})
    if pair_count != len(set(dataset_cols) | set(general_cols)):
        raise ValueError("two metric pairs give the same column name")
    param_cols = binary("param_" + r["key"] for r in param_keys)
    check_column_names([*M.STANDARD_COLUMNS, *dataset_cols, *general_cols, *param_cols])
    wide = M.models_wide(models, check_names=False)
    publish_table(spread(wide, M.STANDARD_COLUMNS,
                         [("metrics", dataset_cols + general_cols), ("params", param_cols)]), table, out_root)
    return wide


# Plain-SQL statements of the same results over the raw tables (DuckDB dialect) --------------

MODEL_INFO_SQL = """
SELECT model_id, name AS model_name, 'mlflow' AS catalog_name, 'logged_models' AS schema_name,
       epoch_ms(nullif(creation_timestamp, 0)) AS creation_timestamp,
       epoch_ms(nullif(last_updated_timestamp, 0)) AS last_updated_timestamp,
       user_id, coalesce(description, '') AS description
FROM logged_models
"""

MODEL_METRIC_ENTRIES_SQL = """
SELECT model_id, CAST(i - 1 AS INTEGER) AS position, struct_extract(m, 'dataset_name') AS dataset_name,
       struct_extract(m, 'key') AS key, struct_extract(m, 'value') AS value, struct_extract(m, 'step') AS step
FROM (SELECT model_id, unnest(metrics) AS m, generate_subscripts(metrics, 1) AS i FROM logged_models)
"""

MODEL_METRIC_HISTORY_SQL = f"""
WITH e AS ({MODEL_METRIC_ENTRIES_SQL})
SELECT model_id, name AS model_name, epoch_ms(nullif(creation_timestamp, 0)) AS creation_timestamp,
       nullif(dataset_name, '') AS dataset_name, key AS metric_name,
       list(struct_pack(step := step, value := value) ORDER BY coalesce(step, 0), position) AS points
FROM e JOIN logged_models USING (model_id)
WHERE key IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
GROUP BY ALL
"""

OBSERVED_MODEL_KEYS_SQL = """
SELECT DISTINCT 'metric' AS kind, nullif(struct_extract(m, 'dataset_name'), '') AS dataset_name,
       struct_extract(m, 'key') AS key
FROM (SELECT unnest(metrics) AS m FROM logged_models) WHERE struct_extract(m, 'key') IS NOT NULL
UNION
SELECT DISTINCT 'param', NULL, struct_extract(p, 'key')
FROM (SELECT unnest(params) AS p FROM logged_models) WHERE struct_extract(p, 'key') IS NOT NULL
"""

_LAST_METRIC_VALUES = """
SELECT model_id, experiment_id, ds AS dataset_name, k AS key,
       CASE WHEN ds IS NULL THEN k ELSE ds || '_' || k END AS name, arg_max_null(v, i) AS value
FROM (SELECT model_id, experiment_id, i, nullif(struct_extract(m, 'dataset_name'), '') AS ds,
             struct_extract(m, 'key') AS k, struct_extract(m, 'value') AS v
      FROM (SELECT model_id, experiment_id, unnest(metrics) AS m, generate_subscripts(metrics, 1) AS i
            FROM logged_models)
      WHERE struct_extract(m, 'key') IS NOT NULL)
GROUP BY model_id, experiment_id, ds, k
"""

PIVOT_MODEL_METRICS_SQL = f"""
WITH l AS ({_LAST_METRIC_VALUES})
SELECT m.model_id,
       coalesce(map_from_entries(list(struct_pack(k := l.name, v := l.value)) FILTER (WHERE l.name IS NOT NULL)),
                MAP {{}}::MAP(VARCHAR, DOUBLE)) AS metrics
FROM logged_models m LEFT JOIN l USING (model_id) GROUP BY m.model_id
"""

PIVOT_MODEL_PARAMS_SQL = """
WITH e AS (SELECT model_id, struct_extract(p, 'key') AS k, struct_extract(p, 'value') AS v, i
           FROM (SELECT model_id, unnest(params) AS p, generate_subscripts(params, 1) AS i FROM logged_models)
           WHERE struct_extract(p, 'key') IS NOT NULL),
 l AS (SELECT model_id, 'param_' || k AS name, arg_max_null(v, i) AS value FROM e GROUP BY model_id, k)
SELECT m.model_id,
       coalesce(map_from_entries(list(struct_pack(k := l.name, v := l.value)) FILTER (WHERE l.name IS NOT NULL)),
                MAP {}::MAP(VARCHAR, VARCHAR)) AS params
FROM logged_models m LEFT JOIN l USING (model_id) GROUP BY m.model_id
"""

DATASET_METRICS_SUMMARY_SQL = f"""
WITH n AS (SELECT DISTINCT CASE WHEN dataset_name IS NULL THEN key ELSE dataset_name || '_' || key END AS full_name
           FROM ({OBSERVED_MODEL_KEYS_SQL}) WHERE kind = 'metric'),
 c AS (SELECT full_name, instr(full_name, '_') > 0
              AND lower(split_part(full_name, '_', 1)) IN ('train', 'validation', 'val', 'test', 'eval', 'evaluation')
              AS known FROM n)
SELECT full_name,
       CASE WHEN known THEN split_part(full_name, '_', 1) ELSE 'general' END AS dataset,
       CASE WHEN known THEN substr(full_name, instr(full_name, '_') + 1) ELSE full_name END AS metric_name
FROM c
"""

BEST_MODEL_PER_DATASET_METRIC_SQL = f"""
WITH l AS ({_LAST_METRIC_VALUES}),
 r AS (SELECT *, row_number() OVER (PARTITION BY experiment_id, dataset_name, key
                                    ORDER BY value DESC, model_id) AS rn
       FROM l WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value))
SELECT experiment_id, dataset_name, key, model_id, value FROM r WHERE rn = 1
"""


def model_source_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each logged model with the run that produced it: whether the run is known, its
    experiment, status and name, and whether model and run share an experiment."""
    from ..operators.runs import run_state
    state = run_state(read_table(spark, root, "run_events")).select(
        F.col("run_id").alias("source_run_id"), F.col("experiment_id").alias("run_experiment_id"),
        F.col("status").alias("run_status"), "run_name", F.lit(True).alias("_known"))
    models = _models(spark, root).select("model_id", F.col("name").alias("model_name"), "experiment_id",
                                         "source_run_id")
    return (models.join(state, "source_run_id", "left")
            .select("model_id", "model_name", "experiment_id", "source_run_id",
                    F.coalesce("_known", F.lit(False)).alias("run_found"), "run_experiment_id", "run_status",
                    "run_name",
                    (F.col("run_experiment_id") == F.col("experiment_id")).alias("same_experiment")))


MODEL_SOURCE_RUNS_SQL = """
WITH s AS (
  SELECT run_id,
    arg_max(experiment_id, event_seq) FILTER (WHERE experiment_id IS NOT NULL) AS experiment_id,
    arg_max(run_name, event_seq) FILTER (WHERE run_name IS NOT NULL) AS run_name,
    arg_max(status, event_seq) FILTER (WHERE status IS NOT NULL AND status <> '') AS status
  FROM run_events GROUP BY run_id HAVING bool_or(event_type = 'create'))
SELECT m.model_id, m.name AS model_name, m.experiment_id, m.source_run_id, s.run_id IS NOT NULL AS run_found,
       s.experiment_id AS run_experiment_id, s.status AS run_status, s.run_name,
       s.experiment_id = m.experiment_id AS same_experiment
FROM logged_models m LEFT JOIN s ON s.run_id = m.source_run_id
"""
