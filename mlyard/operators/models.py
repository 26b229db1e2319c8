"""Logged-model analytics.

A logged model row carries its metrics and parameters as lists in logging
order.  Everything that only needs one model -- cleaning dataset names,
"last entry wins" per (dataset, metric) pair, building the per-model maps --
is computed inside the row with higher-order functions, so these steps are
narrow (no shuffle) and scale with the model table like a projection.
Only the set of observed names crosses models; it is collected once, as
column names, when a wide layout or a name-collision check needs it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import from_epoch_ms
from .common import is_finite

STANDARD_COLUMNS = ["model_id", "model_name", "catalog_name", "schema_name", "creation_timestamp",
                    "last_updated_timestamp", "user_id", "description"]

# Dataset prefixes recognised in metric column names (compared lower-case).
DATASET_PREFIXES = ["train", "validation", "val", "test", "eval", "evaluation"]


def _empty(dtype: str) -> Column:
    return F.array().cast(dtype)


_METRIC_LIST = "array<struct<key:string,value:double,dataset_name:string,step:bigint>>"
_PARAM_LIST = "array<struct<key:string,value:string>>"


# Fixed catalog and schema labels shown for every logged model.
MODEL_CATALOG_LABEL = "mlflow"
MODEL_SCHEMA_LABEL = "logged_models"


def _info_columns() -> list[Column]:
    return [F.col("model_id"), F.col("name").alias("model_name"),
            F.lit(MODEL_CATALOG_LABEL).alias("catalog_name"), F.lit(MODEL_SCHEMA_LABEL).alias("schema_name"),
            from_epoch_ms("creation_timestamp").alias("creation_timestamp"),
            from_epoch_ms("last_updated_timestamp").alias("last_updated_timestamp"),
            F.col("user_id"), F.coalesce("description", F.lit("")).alias("description")]


def model_info(models: DataFrame) -> DataFrame:
    """Standard columns: fixed catalog and schema labels, timestamps (0 is NULL), '' for no description."""
    return models.select(*_info_columns())


def metric_entries(models: DataFrame) -> DataFrame:
    """One row per element of each model's metrics list, with its 0-based position."""
    return (models.select("model_id", F.posexplode("metrics").alias("position", "m"))
            .select("model_id", "position", "m.dataset_name", "m.key", "m.value", "m.step"))


def metric_history(models: DataFrame) -> DataFrame:
    """Per model, dataset and metric: all logged (step, value) points in order of step.

    NULL and NaN values and entries without a key are left out; a NULL step
    sorts as 0, and equal steps stay in the order in which they were logged.
    """
    info = [F.col("model_id"), F.col("name").alias("model_name"), from_epoch_ms("creation_timestamp").alias("creation_timestamp")]
    entries = models.select(*info, F.posexplode("metrics").alias("position", "m")).where("m.key is not null and m.value is not null and not isnan(m.value)")
    point = F.struct(F.coalesce("m.step", F.lit(0)).alias("place"), "position", "m.step", "m.value")
    return (entries.groupBy("model_id", "model_name", "creation_timestamp", F.nullif("m.dataset_name", F.lit("")).alias("dataset_name"),
                            F.col("m.key").alias("metric_name"))
            .agg(F.sort_array(F.collect_list(point)).alias("points"))
            .withColumn("points", F.transform("points", lambda p: F.struct(p["step"].alias("step"), p["value"].alias("value")))))


def param_entries(models: DataFrame) -> DataFrame:
    """One row per element of each model's parameter list, with its position."""
    return (models.select("model_id", F.posexplode("params").alias("position", "p"))
            .select("model_id", "position", "p.key", "p.value"))


def _clean_metrics(col: Column) -> Column:
    """Metric entries with a key, dataset '' read as NULL, as (dataset_name, key, value)."""
    kept = F.filter(F.coalesce(col, _empty(_METRIC_LIST)), lambda x: x["key"].isNotNull())
    return F.transform(kept, lambda x: F.struct(
        F.nullif(x["dataset_name"], F.lit("")).alias("dataset_name"),
        x["key"].alias("key"), x["value"].alias("value")))


def metric_column_name(dataset: Column, key: Column) -> Column:
    """'<dataset>_<key>', or '<key>' for a general metric (NULL dataset)."""
    return F.when(dataset.isNull(), key).otherwise(F.concat(dataset, F.lit("_"), key))


def _last_per_group(entries: Column, group: list[str], payload: list[str]) -> Column:
    """Per distinct `group` fields of a list, its last entry in list order (O(n log n) in the row).

    Entries are tagged with their negated position and sorted, so each group's
    latest entry comes first within the group; an entry is kept when its
    group differs from the previous one.
    """
    tagged = F.transform(entries, lambda e, i: F.struct(*[e[g].alias(g) for g in group],
                                                        (-i).alias("_neg_pos"),
                                                        *[e[p].alias(p) for p in payload]))
    def group_of(e: Column) -> Column:
        return F.struct(*[e[g] for g in group])

    # The sorted list is bound to a lambda's variable: named in the filter itself, it would be sorted for every element.
    firsts = F.transform(F.array(F.array_sort(tagged)), lambda ordered: F.filter(
        ordered, lambda e, i: (i == 0) | ~group_of(e).eqNullSafe(group_of(F.element_at(ordered, i)))))[0]
    return F.transform(firsts, lambda e: F.struct(*[e[c].alias(c) for c in [*group, *payload]]))


def last_metric_per_pair(col: Column) -> Column:
    """Per (dataset, key) pair of one model's list, the last entry in list order."""
    return _last_per_group(col, ["dataset_name", "key"], ["value"])


def last_param_per_key(col: Column) -> Column:
    """Per parameter key of one model's list, the last entry in list order."""
    kept = F.filter(F.coalesce(col, _empty(_PARAM_LIST)), lambda x: x["key"].isNotNull())
    return _last_per_group(kept, ["key"], ["value"])


def model_metric_values(models: DataFrame) -> DataFrame:
    """Per model the deduplicated metric entries (last entry of each pair), as an array column `pairs`."""
    return (models.select("model_id", "experiment_id", _clean_metrics(F.col("metrics")).alias("_m"))
            .select("model_id", "experiment_id", last_metric_per_pair(F.col("_m")).alias("pairs")))


def observed_keys(models: DataFrame) -> DataFrame:
    """Distinct (kind, dataset_name, key) that occur: metric pairs and parameter names.

    Only pairs that occur are listed, never the cross product of datasets
    and keys.  Each model's list is reduced in-row before the distinct.
    """
    metric = (models.select(F.explode(F.array_distinct(F.transform(
        _clean_metrics(F.col("metrics")),
        lambda e: F.struct(e["dataset_name"].alias("dataset_name"), e["key"].alias("key"))))).alias("e"))
        .select(F.lit("metric").alias("kind"), "e.dataset_name", "e.key"))
    param = (models.select(F.explode(F.array_distinct(F.transform(
        F.filter(F.coalesce(F.col("params"), _empty(_PARAM_LIST)), lambda x: x["key"].isNotNull()),
        lambda x: x["key"]))).alias("key"))
        .select(F.lit("param").alias("kind"), F.lit(None).cast("string").alias("dataset_name"), "key"))
    return metric.unionByName(param).distinct()


def metric_names(keys: DataFrame) -> DataFrame:
    """Column names of the metric pairs in `observed_keys` output."""
    return (keys.where(F.col("kind") == "metric")
            .select(metric_column_name(F.col("dataset_name"), F.col("key")).alias("name"),
                    "dataset_name", "key"))


def check_metric_names(keys: DataFrame, standard: bool = True) -> None:
    """Fail when two observed pairs give the same column name, exactly or ignoring case.

    With `standard`, for tables in which metrics stand beside the standard
    columns, a metric named like one of those fails too.  Only offending names are collected.
    """
    lower = metric_names(keys).distinct().groupBy(F.lower("name").alias("name")).count()
    clashes = [r["name"] for r in lower.where("count > 1").orderBy("name").limit(5).collect()]
    if clashes:
        raise ValueError(f"metric pairs give the same column name (ignoring case): {clashes}")
    if standard:
        found = sorted(r["name"] for r in lower.where(F.col("name").isin([c.lower() for c in STANDARD_COLUMNS])).collect())
        if found:
            raise ValueError(f"model metric names clash with standard columns: {found}")


def _metrics_map_expr() -> Column:
    entries = F.transform(last_metric_per_pair(_clean_metrics(F.col("metrics"))), lambda e: F.struct(
        metric_column_name(e["dataset_name"], e["key"]).alias("name"), e["value"].alias("value")))
    return F.map_from_entries(entries)


def _params_map_expr(prefix: str = "param_") -> Column:
    entries = F.transform(last_param_per_key(F.col("params")), lambda e: F.struct(
        F.concat(F.lit(prefix), e["key"]).alias("name"), e["value"].alias("value")))
    return F.map_from_entries(entries)


def metrics_map(models: DataFrame) -> DataFrame:
    """One row per model: map '<dataset>_<key>' or '<key>' to the last logged value (NaN kept)."""
    return models.select("model_id", _metrics_map_expr().alias("metrics"))


def params_map(models: DataFrame, prefix: str = "param_") -> DataFrame:
    """One row per model: map 'param_<key>' to the last logged value of the key."""
    return models.select("model_id", _params_map_expr(prefix).alias("params"))


def models_wide(models: DataFrame, check_names: bool = True) -> DataFrame:
    """One row per model: standard columns, the metric map and the parameter map.

    All in one projection over the model table: no join, no shuffle.
    """
    if check_names:
        check_metric_names(observed_keys(models))
    return models.select(*_info_columns(), _metrics_map_expr().alias("metrics"),
                         _params_map_expr().alias("params"))


def classify_metric_names(names: DataFrame, column: str = "full_name") -> DataFrame:
    """Split each metric column name at its first '_' into (dataset, metric_name).

    A prefix that is a known dataset name (any case) is the dataset, kept as
    written; anything else is 'general' with the whole name.
    """
    full = F.col(column)
    has_sep = F.instr(full, "_") > 0
    prefix = F.substring_index(full, "_", 1)
    rest = F.substr(full, F.instr(full, "_") + 1)
    known = has_sep & F.lower(prefix).isin(DATASET_PREFIXES)
    return names.select(full.alias("full_name"),
                        F.when(known, prefix).otherwise(F.lit("general")).alias("dataset"),
                        F.when(known, rest).otherwise(full).alias("metric_name"))


def dataset_metrics_summary(models: DataFrame) -> DataFrame:
    """One row per metric column of the wide model table, classified by dataset prefix."""
    names = metric_names(observed_keys(models)).select(F.col("name").alias("full_name")).distinct()
    return classify_metric_names(names)


def best_model_per_pair(models: DataFrame) -> DataFrame:
    """Per (experiment, dataset, metric), the model with the greatest finite value (ties: smaller id).

    Each model contributes one value per pair (its last entry); the
    per-group `min_by` is a partial aggregate, so large experiments are
    combined map-side.
    """
    vals = model_metric_values(models)
    flat = (vals.select("model_id", "experiment_id", F.explode("pairs").alias("e"))
            .select("model_id", "experiment_id", "e.dataset_name", "e.key", "e.value")
            .where(is_finite("value")))
    best = (flat.groupBy("experiment_id", "dataset_name", "key")
            .agg(F.min_by(F.struct("model_id", "value"),
                          F.struct((-F.col("value")).alias("v"), F.col("model_id"))).alias("_b")))
    return best.select("experiment_id", "dataset_name", "key", "_b.model_id", "_b.value")
