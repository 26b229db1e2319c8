"""Declared schemas of the tables the jobs read.

Reading with a declared schema skips inference, keeps types stable when a
file is empty, and lets Catalyst prune nested columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PROJECTS = _struct(("id", L), ("name", S), ("description", S), ("catalog", S), ("schema", S),
                   ("git_url", S), ("training_notebook", S))

EOL_DEFINITIONS = _struct(("id", L), ("project_id", L), ("name", S), ("sql_definition", S))

FEATURE_LOOKUPS = _struct(("id", L), ("project_id", L), ("eol_id", L), ("name", S),
                          ("features", T.ArrayType(S, True)))

EXPERIMENTS = _struct(("experiment_id", S), ("name", S), ("artifact_location", S))

CUSTOMER_FEATURES = _struct(("customer_id", L), ("membership_tier", S), ("age", I),
                            ("page_views_count_30days", L), ("updated_at", TS))

CUSTOMER_ACTIVITY = _struct(("customer_id", L), ("sessions_30days", L), ("days_since_login", I), ("favorite_category", S))

CUSTOMER_VALUE = _struct(("customer_id", L), ("lifetime_value", D), ("orders_90days", L), ("value_segment", S))

TRAINING_LABELS = _struct(("label_id", L), ("customer_id", L), ("observed_at", TS), ("label", I),
                          ("ingested_at", TS))

RUN_EVENTS = _struct(("event_seq", L), ("run_id", S), ("experiment_id", S), ("run_name", S),
                     ("status", S), ("start_time", L), ("end_time", L),
                     ("tags", T.MapType(S, S, True)), ("event_type", S))

RUN_METRICS = _struct(("run_id", S), ("key", S), ("value", D), ("step", L), ("timestamp", L))

RUN_PARAMS = _struct(("run_id", S), ("key", S), ("value", S), ("seq", L))

MODEL_METRIC = _struct(("key", S), ("value", D), ("dataset_name", S), ("step", L))
MODEL_PARAM = _struct(("key", S), ("value", S))

LOGGED_MODELS = _struct(("model_id", S), ("experiment_id", S), ("name", S),
                        ("creation_timestamp", L), ("last_updated_timestamp", L), ("user_id", S),
                        ("description", S), ("source_run_id", S),
                        ("metrics", T.ArrayType(MODEL_METRIC, True)),
                        ("params", T.ArrayType(MODEL_PARAM, True)))

_NOTIFY = T.MapType(S, T.ArrayType(S, True), True)
JOB_SETTINGS = _struct(("name", S), ("run_as", _struct(("user_name", S))),
                       ("max_concurrent_runs", I), ("timeout_seconds", I),
                       ("schedule", _struct(("quartz_cron_expression", S), ("timezone_id", S),
                                            ("pause_status", S))),
                       ("email_notifications", _NOTIFY), ("webhook_notifications", _NOTIFY),
                       ("continuous", _struct(("enabled", B))), ("tags", T.MapType(S, S, True)))

JOBS = _struct(("job_id", L), ("created_time", L), ("creator_user_name", S), ("settings", JOB_SETTINGS))

JOB_RUNS = _struct(("run_id", L), ("job_id", L), ("run_name", S),
                   ("state", _struct(("life_cycle_state", S), ("result_state", S), ("state_message", S))),
                   ("start_time", L), ("end_time", L), ("trigger", S))

# Stored without a time zone.
EVENTS = _struct(("event_id", L), ("ts", T.TimestampNTZType()), ("user_id", L), ("event_type", S), ("value", D), ("props", S))

DATASETS = _struct(("id", L), ("project_id", L), ("name", S), ("eol_id", L),
                   ("feature_lookup_definition", S), ("evaluation_type", S),
                   ("percentage", T.DecimalType(10, 2)), ("materialized", B),
                   ("training_table_name", S), ("eval_table_name", S), ("target", S))

REPO_FILES = _struct(("owner", S), ("repo", S), ("folder", S), ("name", S), ("type", S))

SCHEMAS: dict[str, T.StructType] = {
    "projects": PROJECTS,
    "eol_definitions": EOL_DEFINITIONS,
    "feature_lookups": FEATURE_LOOKUPS,
    "experiments": EXPERIMENTS,
    "customer_features": CUSTOMER_FEATURES,
    "customer_activity": CUSTOMER_ACTIVITY,
    "customer_value": CUSTOMER_VALUE,
    "training_labels": TRAINING_LABELS,
    "run_events": RUN_EVENTS,
    "run_metrics": RUN_METRICS,
    "run_params": RUN_PARAMS,
    "logged_models": LOGGED_MODELS,
    "jobs": JOBS,
    "job_runs": JOB_RUNS,
    "datasets": DATASETS,
    "repo_files": REPO_FILES,
    "events": EVENTS,
}
