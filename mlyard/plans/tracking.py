"""Experiment-tracking jobs over the run event, metric and parameter logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import families
from ..operators import runs as R
from ..operators.wide import check_column_names, observed_map_keys, spread
from ..sinks.publish import append_rows, publish_table
from ..sources.tables import read_table
from . import use_utc


def _state(spark: SparkSession, root: str) -> DataFrame:
    return R.run_state(read_table(spark, root, "run_events"))


def _metric_log(spark: SparkSession, root: str, logs: Sequence[str]) -> DataFrame:
    """The metric log, followed by the points in catalog tables `logs` of the same form."""
    log = read_table(spark, root, "run_metrics")
    for name in logs:
        log = log.unionByName(spark.table(name).select(log.columns))
    return log


def run_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every created run, folded from the create/update event log."""
    use_utc(spark)
    return _state(spark, root)


def run_families(spark: SparkSession, root: str) -> DataFrame:
    """Every run with its parent, its top run, the steps to it and the size of the family."""
    use_utc(spark)
    return families.run_families(_state(spark, root))


def sweep_results(spark: SparkSession, root: str, metric: str = "val_loss") -> DataFrame:
    """Per group of nested runs: the best run by a metric, and the parameters that were varied with its settings."""
    use_utc(spark)
    return families.sweep_results(run_families(spark, root), latest_metrics(spark, root), current_params(spark, root), metric)


def metric_curves(spark: SparkSession, root: str, points: int = 200, logs: Sequence[str] = ()) -> DataFrame:
    """Each run's metric history as a curve of at most `points` buckets that keeps its extremes, for plotting.

    `logs` names further metric logs, such as that of the training data, to plot beside it.
    """
    use_utc(spark)
    return R.metric_curves(_metric_log(spark, root, logs), points)


def latest_metrics(spark: SparkSession, root: str, logs: Sequence[str] = ()) -> DataFrame:
    """Latest logged value per run and metric key.

    Points in the metric logs named by `logs` count too.
    """
    use_utc(spark)
    return R.latest_metrics(_metric_log(spark, root, logs))


def metric_trend(spark: SparkSession, root: str, logs: Sequence[str] = ()) -> DataFrame:
    """Per run and metric key: first and latest logged value and their change, to see training progress.

    Points in the metric logs named by `logs` count too.
    """
    use_utc(spark)
    return R.metric_trend(_metric_log(spark, root, logs))


def current_params(spark: SparkSession, root: str) -> DataFrame:
    """Current value per run and parameter key, flagging keys logged with different values."""
    use_utc(spark)
    return R.current_params(read_table(spark, root, "run_params"))


def run_info(spark: SparkSession, root: str) -> DataFrame:
    """Each run's name, id, status, and start and end as timestamps."""
    use_utc(spark)
    return R.run_info(_state(spark, root))


def format_run_times(spark: SparkSession, root: str) -> DataFrame:
    """Each run's start and end as UTC date-time text, 'N/A' when missing."""
    use_utc(spark)
    return R.run_times_text(_state(spark, root))


def pivot_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per run, a map from 'metric_<key>' to the latest value; fails on case-insensitive clashes."""
    use_utc(spark)
    metrics = read_table(spark, root, "run_metrics")
    R.check_key_names(metrics, "metric_")
    return R.metrics_map(R.latest_metrics(metrics))


def pivot_run_params(spark: SparkSession, root: str) -> DataFrame:
    """Per run, a map from 'param_<key>' to the current value; fails on case-insensitive clashes."""
    use_utc(spark)
    params = read_table(spark, root, "run_params")
    R.check_key_names(params, "param_")
    return R.params_map(R.current_params(params))


def runs_wide(spark: SparkSession, root: str) -> DataFrame:
    """Every run with its info, latest-metric map and current-parameter map."""
    use_utc(spark)
    return R.runs_wide(_state(spark, root), read_table(spark, root, "run_metrics"),
                       read_table(spark, root, "run_params"))


def experiment_runs_view(spark: SparkSession, root: str,
                         experiment_name: str | None = None) -> DataFrame:
    """Wide runs of one experiment, resolved by exact name.

    Without a name, the experiment with the most runs is shown (so that the
    default view is never empty when there are runs).
    """
    use_utc(spark)
    experiments = read_table(spark, root, "experiments")
    state = _state(spark, root)
    if experiment_name is None:
        named = experiments.select("experiment_id", F.col("name").alias("experiment_name"))
        busiest = (state.select("experiment_id").join(named, "experiment_id")
                   .groupBy("experiment_name").count()
                   .orderBy(F.desc("count"), F.asc("experiment_name")).limit(1).collect())
        experiment_name = busiest[0]["experiment_name"] if busiest else ""
    chosen = R.experiment_runs(state, experiments, experiment_name)
    return R.runs_wide(chosen, read_table(spark, root, "run_metrics"), read_table(spark, root, "run_params"),
                       prefilter=True)


def runs_for_experiment_names(spark: SparkSession, root: str,
                              experiment_names: Sequence[str] | None = None) -> DataFrame:
    """Wide runs of all experiments named in `experiment_names` (every experiment without it)."""
    use_utc(spark)
    named = read_table(spark, root, "experiments").select("experiment_id", F.col("name").alias("experiment_name")).distinct()
    state = _state(spark, root)
    if experiment_names is not None:
        named = named.where(F.col("experiment_name").isin(list(experiment_names)))
    chosen = state.join(named.select("experiment_id"), "experiment_id", "left_semi")
    wide = R.runs_wide(chosen, read_table(spark, root, "run_metrics"), read_table(spark, root, "run_params"), prefilter=True)
    return wide.join(named, "experiment_id").select("experiment_name", *wide.columns)


def wide_column_families(spark: SparkSession, root: str) -> DataFrame:
    """The metric_ and param_ columns of the wide run table, with the key each comes from."""
    use_utc(spark)
    ids = _state(spark, root).select("run_id")

    def family(log: DataFrame, prefix: str, name: str) -> DataFrame:
        keys = log.select("run_id", "key").distinct().join(ids, "run_id", "left_semi").select("key").distinct()
        return keys.select(F.concat(F.lit(prefix), F.col("key")).alias("column_name"),
                           F.lit(name).alias("family"), F.col("key").alias("source_key"))

    return family(read_table(spark, root, "run_metrics"), "metric_", "metric").unionByName(
        family(read_table(spark, root, "run_params"), "param_", "param"))


def metrics_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Long table of each run's latest metric values with the run's start, for plotting."""
    use_utc(spark)
    return R.metrics_timeline(_state(spark, root), R.latest_metrics(read_table(spark, root, "run_metrics")))


def experiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment: run counts in total and by status, and first and last start."""
    use_utc(spark)
    return R.experiment_summary(read_table(spark, root, "experiments"), _state(spark, root))


def browse_runs(spark: SparkSession, root: str, status: str = "FAILED", limit: int = 50) -> DataFrame:
    """First `limit` runs with `status`, newest start first, with positions and the total count."""
    use_utc(spark)
    info = R.run_info(_state(spark, root))
    page = R.browse(info, F.col("status") == F.lit(status),
                    [F.col("start_time").desc_nulls_last(), F.col("run_id").asc()], limit)
    return page.select(F.col("position").cast("int").alias("position"), "run_id", "run_name", "status",
                       "start_time", "end_time", "total_matching")


def best_run_per_experiment(spark: SparkSession, root: str, key: str = "val_loss") -> DataFrame:
    """Per experiment, the run with the lowest finite latest value of `key`."""
    use_utc(spark)
    return R.best_run_per_experiment(read_table(spark, root, "experiments"), _state(spark, root),
                                     read_table(spark, root, "run_metrics"), key)


def run_leaderboard(spark: SparkSession, root: str, key: str = "val_accuracy", k: int = 10) -> DataFrame:
    """The k runs with the highest finite latest value of `key`, ranked."""
    use_utc(spark)
    board = R.leaderboard(_state(spark, root), read_table(spark, root, "run_metrics"), key, k)
    return board.withColumn("rank", F.col("rank").cast("int"))


def param_effect_summary(spark: SparkSession, root: str, param: str = "optimizer",
                         metric: str = "val_loss") -> DataFrame:
    """Per value of one parameter over finished runs: run count, mean and best metric."""
    use_utc(spark)
    return R.param_effect(_state(spark, root), read_table(spark, root, "run_metrics"),
                          read_table(spark, root, "run_params"), param, metric)


def metric_history_stats(spark: SparkSession, root: str, logs: Sequence[str] = ()) -> DataFrame:
    """Per run and metric key: counts, finite range, step range and last timestamp of the history.

    Points in the metric logs named by `logs` count too.
    """
    use_utc(spark)
    return R.metric_history(_metric_log(spark, root, logs))


def top_logging_runs(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k runs logging the most metric rows, with their distinct key counts."""
    use_utc(spark)
    return R.top_logging_runs(read_table(spark, root, "run_metrics"), k).withColumn(
        "rank", F.col("rank").cast("int"))


def run_duration_by_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment with finished runs: count, mean and longest duration."""
    use_utc(spark)
    return R.duration_by_experiment(read_table(spark, root, "experiments"), _state(spark, root))


def approx_active_runs_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Runs logging metrics per experiment and UTC day."""
    use_utc(spark)
    return R.active_runs_per_day(_state(spark, root), read_table(spark, root, "run_metrics"))


def metric_value_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per metric key: count of finite values and approximate 50th, 90th, 99th percentiles."""
    use_utc(spark)
    return R.value_percentiles(read_table(spark, root, "run_metrics"))


def param_sweep_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment and parameter key: runs setting it, distinct current values, most common value."""
    use_utc(spark)
    return R.param_sweep(_state(spark, root), R.current_params(read_table(spark, root, "run_params")))


def stale_running_runs(spark: SparkSession, root: str,
                       as_of: datetime = datetime(2026, 7, 1, tzinfo=timezone.utc),
                       age_hours: float = 48.0) -> DataFrame:
    """Runs still RUNNING without an end, started more than `age_hours` before `as_of`."""
    use_utc(spark)
    return R.stale_running(_state(spark, root), as_of, age_hours)


def run_event_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose event log has no create, several creates, or repeated events."""
    use_utc(spark)
    return R.event_anomalies(read_table(spark, root, "run_events"))


# Jobs that publish tables ---------------------------------------------------------------------

STANDARD_RUN_COLUMNS = ["run_id", "experiment_id", "run_name", "status", "start_time", "end_time"]


def refresh_runs_table(spark: SparkSession, root: str, table: str = "runs_wide",
                       out_root: str | None = None) -> DataFrame:
    """Rebuild the wide run table: one DOUBLE column per metric_ name, one STRING column per param_ name.

    The map form is computed once and checkpointed (lineage cut into the
    shared checkpoint folder); the observed names are collected from it,
    checked for case-insensitive clashes, and the spread table is written
    as a new version and switched in atomically.  Returns the map form.
    """
    use_utc(spark)
    wide = R.runs_wide(_state(spark, root), read_table(spark, root, "run_metrics"),
                       read_table(spark, root, "run_params"), check_names=False).checkpoint()
    metric_cols = observed_map_keys(wide, "metrics")
    param_cols = observed_map_keys(wide, "params")
    check_column_names([*STANDARD_RUN_COLUMNS, *metric_cols, *param_cols])
    publish_table(spread(wide, STANDARD_RUN_COLUMNS, [("metrics", metric_cols), ("params", param_cols)]),
                  table, out_root)
    return wide


def compact_metric_log(spark: SparkSession, root: str, table: str = "run_metrics_compacted",
                       records_table: str = "job_records", out_root: str | None = None) -> DataFrame:
    """Drop exact repeated metric rows, write the compacted log as a new table version,
    and record input and output row counts."""
    use_utc(spark)
    raw = read_table(spark, root, "run_metrics")
    compacted = raw.distinct()
    path = publish_table(compacted, table, out_root)
    out = spark.read.parquet(path)
    record = spark.createDataFrame(
        [("compact_metric_log", table, path, raw.count(), out.count(), int(datetime.now(timezone.utc).timestamp() * 1000))],
        "job string, table_name string, version_path string, input_rows bigint, output_rows bigint, "
        "finished_at_ms bigint")
    append_rows(record, records_table)
    return spark.table(table)


# Plain-SQL statements of the same results over the raw tables (DuckDB dialect) --------------

RUN_STATE_SQL = """
SELECT run_id,
  arg_max(experiment_id, event_seq) FILTER (WHERE experiment_id IS NOT NULL) AS experiment_id,
  arg_max(run_name, event_seq) FILTER (WHERE run_name IS NOT NULL) AS run_name,
  arg_max(status, event_seq) FILTER (WHERE status IS NOT NULL AND status <> '') AS status,
  arg_max(start_time, event_seq) FILTER (WHERE start_time IS NOT NULL) AS start_time,
  arg_max(end_time, event_seq) FILTER (WHERE end_time IS NOT NULL
                                        AND (end_time <> 0 OR event_type = 'create')) AS end_time,
  arg_max(tags, event_seq) FILTER (WHERE tags IS NOT NULL) AS tags
FROM run_events
GROUP BY run_id
HAVING bool_or(event_type = 'create')
"""

RUN_FAMILIES_SQL = f"""
WITH RECURSIVE s AS ({RUN_STATE_SQL}),
 p AS (SELECT s.run_id, u.run_id AS parent FROM s LEFT JOIN s u ON u.run_id = s.tags['parent_run']),
 a(run_id, above) AS (SELECT run_id, parent FROM p WHERE parent IS NOT NULL
                      UNION SELECT a.run_id, p.parent FROM a JOIN p ON p.run_id = a.above WHERE p.parent IS NOT NULL),
 r AS (SELECT p.run_id, p.parent, CASE WHEN p.parent IS NULL THEN p.run_id ELSE t.above END AS root,
              (SELECT count(*) FROM a WHERE a.run_id = p.run_id) AS steps
       FROM p LEFT JOIN (SELECT a.run_id, a.above FROM a JOIN p q ON q.run_id = a.above AND q.parent IS NULL) t ON t.run_id = p.run_id)
SELECT run_id, parent AS parent_run_id, root AS root_run_id, CASE WHEN root IS NOT NULL THEN CAST(steps AS INTEGER) END AS depth,
       CASE WHEN root IS NOT NULL THEN count(*) OVER (PARTITION BY root) END AS family_size
FROM r
"""

LATEST_METRICS_SQL = """
SELECT run_id, key, value, step, "timestamp" FROM (
  SELECT *, row_number() OVER (
    PARTITION BY run_id, key
    ORDER BY coalesce(step, 0) DESC, coalesce("timestamp", 0) DESC, value DESC,
             (step IS NOT NULL) DESC, ("timestamp" IS NOT NULL) DESC) AS rn
  FROM run_metrics) WHERE rn = 1
"""

METRIC_CURVES_SQL = """
WITH r AS (SELECT DISTINCT * FROM run_metrics WHERE step IS NOT NULL AND isfinite(value)),
 w AS (SELECT *, min(step) OVER g AS first, (max(step) OVER g - min(step) OVER g) // 200 + 1 AS width
       FROM r WINDOW g AS (PARTITION BY run_id, key))
SELECT run_id, key, CAST((step - first) // width AS INTEGER) AS bucket, min(step) AS first_step, max(step) AS last_step,
       count(*) AS rows, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM w GROUP BY ALL
"""

METRIC_TREND_SQL = """
WITH o AS (
  SELECT *,
    row_number() OVER (PARTITION BY run_id, key
      ORDER BY coalesce(step, 0), coalesce("timestamp", 0), value, (step IS NOT NULL), ("timestamp" IS NOT NULL)) AS up,
    row_number() OVER (PARTITION BY run_id, key
      ORDER BY coalesce(step, 0) DESC, coalesce("timestamp", 0) DESC, value DESC,
               (step IS NOT NULL) DESC, ("timestamp" IS NOT NULL) DESC) AS down,
    count(*) OVER (PARTITION BY run_id, key) AS points
  FROM run_metrics)
SELECT run_id, key, max(points) AS points, max(value) FILTER (WHERE up = 1) AS first_value,
       max(value) FILTER (WHERE down = 1) AS last_value,
       max(value) FILTER (WHERE down = 1) - max(value) FILTER (WHERE up = 1) AS change
FROM o GROUP BY run_id, key
"""

CURRENT_PARAMS_SQL = """
SELECT run_id, key, arg_max(value, seq) AS value, count(DISTINCT value) > 1 AS conflicting
FROM run_params GROUP BY run_id, key
"""

SWEEP_RESULTS_SQL = f"""
WITH f AS (SELECT * FROM ({RUN_FAMILIES_SQL}) WHERE family_size > 1),
 s AS (SELECT f.root_run_id, m.run_id, m.value FROM ({LATEST_METRICS_SQL}) m JOIN f USING (run_id) WHERE m.key = 'val_loss' AND isfinite(m.value)),
 b AS (SELECT root_run_id, count(*) AS scored_runs, min({{'value': value, 'run_id': run_id}}) AS best FROM s GROUP BY 1),
 p AS (SELECT f.root_run_id, c.* FROM ({CURRENT_PARAMS_SQL}) c JOIN f USING (run_id)),
 v AS (SELECT root_run_id, key FROM p GROUP BY 1, 2 HAVING count(DISTINCT value) > 1),
 k AS (SELECT v.root_run_id, list_sort(list(v.key)) AS varied_params,
              map_from_entries(list({{'k': v.key, 'v': p.value}}) FILTER (WHERE p.run_id IS NOT NULL)) AS best_params
       FROM v LEFT JOIN b USING (root_run_id) LEFT JOIN p ON p.run_id = b.best.run_id AND p.key = v.key GROUP BY 1)
SELECT r.root_run_id, r.runs, coalesce(b.scored_runs, 0) AS scored_runs, b.best.run_id AS best_run_id, b.best.value AS best_value,
       coalesce(k.varied_params, []) AS varied_params, coalesce(k.best_params, MAP {{}}) AS best_params
FROM (SELECT root_run_id, max(family_size) AS runs FROM f GROUP BY 1) r LEFT JOIN b USING (root_run_id) LEFT JOIN k USING (root_run_id)
"""

RUN_INFO_SQL = f"""
WITH s AS ({RUN_STATE_SQL})
SELECT run_name, run_id, status, epoch_ms(start_time) AS start_time,
       epoch_ms(nullif(end_time, 0)) AS end_time
FROM s
"""

FORMAT_RUN_TIMES_SQL = f"""
WITH s AS ({RUN_STATE_SQL})
SELECT run_id,
  coalesce(strftime(epoch_ms(nullif(start_time, 0)), '%Y-%m-%d %H:%M:%S'), 'N/A') AS start_text,
  coalesce(strftime(epoch_ms(nullif(end_time, 0)), '%Y-%m-%d %H:%M:%S'), 'N/A') AS end_text
FROM s
"""

PIVOT_RUN_METRICS_SQL = f"""
WITH l AS ({LATEST_METRICS_SQL})
SELECT run_id, map_from_entries(list(struct_pack(k := 'metric_' || key, v := value))) AS metrics
FROM l GROUP BY run_id
"""

PIVOT_RUN_PARAMS_SQL = f"""
WITH p AS ({CURRENT_PARAMS_SQL})
SELECT run_id, map_from_entries(list(struct_pack(k := 'param_' || key, v := value))) AS params
FROM p GROUP BY run_id
"""

RUNS_WIDE_SQL = f"""
WITH s AS ({RUN_STATE_SQL}),
     m AS ({PIVOT_RUN_METRICS_SQL}),
     p AS ({PIVOT_RUN_PARAMS_SQL})
SELECT s.run_id, s.experiment_id, s.run_name, s.status, epoch_ms(s.start_time) AS start_time,
       epoch_ms(nullif(s.end_time, 0)) AS end_time,
       coalesce(m.metrics, MAP {{}}::MAP(VARCHAR, DOUBLE)) AS metrics,
       coalesce(p.params, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS params
FROM s LEFT JOIN m USING (run_id) LEFT JOIN p USING (run_id)
"""

RUNS_FOR_EXPERIMENT_NAMES_SQL = f"""
WITH w AS ({RUNS_WIDE_SQL})
SELECT e.name AS experiment_name, w.* FROM w JOIN (SELECT DISTINCT experiment_id, name FROM experiments) e USING (experiment_id)
"""

WIDE_COLUMN_FAMILIES_SQL = f"""
WITH s AS ({RUN_STATE_SQL})
SELECT DISTINCT 'metric_' || key AS column_name, 'metric' AS family, key AS source_key
FROM run_metrics WHERE run_id IN (SELECT run_id FROM s)
UNION ALL
SELECT DISTINCT 'param_' || key, 'param', key
FROM run_params WHERE run_id IN (SELECT run_id FROM s)
"""

METRICS_TIMELINE_SQL = f"""
WITH s AS ({RUN_STATE_SQL}), l AS ({LATEST_METRICS_SQL})
SELECT epoch_ms(s.start_time) AS start_time, l.key AS metric_name, l.value AS metric_value,
       s.run_name, s.run_id
FROM l JOIN s USING (run_id)
WHERE l.value IS NOT NULL AND NOT isnan(l.value)
"""

EXPERIMENT_SUMMARY_SQL = f"""
WITH s AS ({RUN_STATE_SQL})
SELECT e.experiment_id, e.name AS experiment_name,
  count(s.run_id) AS total_runs,
  count_if(s.status = 'FINISHED') AS completed_runs,
  count_if(s.status = 'FAILED') AS failed_runs,
  count_if(s.status = 'RUNNING') AS running_runs,
  epoch_ms(min(s.start_time)) AS first_start,
  epoch_ms(max(s.start_time)) AS last_start
FROM experiments e LEFT JOIN s ON s.experiment_id = e.experiment_id
GROUP BY e.experiment_id, e.name
"""

BROWSE_RUNS_SQL = f"""
WITH s AS ({RUN_STATE_SQL}), f AS (SELECT * FROM s WHERE status = 'FAILED')
SELECT CAST(row_number() OVER (ORDER BY start_time DESC NULLS LAST, run_id) AS INTEGER) AS position,
       run_id, run_name, status, epoch_ms(start_time) AS start_time,
       epoch_ms(nullif(end_time, 0)) AS end_time, (SELECT count(*) FROM f) AS total_matching
FROM f ORDER BY start_time DESC NULLS LAST, run_id LIMIT 50
"""

BEST_RUN_PER_EXPERIMENT_SQL = f"""
WITH s AS ({RUN_STATE_SQL}), l AS ({LATEST_METRICS_SQL}),
 c AS (SELECT s.experiment_id, s.run_id, s.run_name, l.value FROM l JOIN s USING (run_id)
       WHERE l.key = 'val_loss' AND l.value IS NOT NULL AND NOT isnan(l.value) AND NOT isinf(l.value)),
 r AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY value, run_id) AS rn,
              count(*) OVER (PARTITION BY experiment_id) AS candidates FROM c)
SELECT r.experiment_id, e.name AS experiment_name, r.run_id, r.run_name, r.value, r.candidates
FROM r JOIN experiments e ON e.experiment_id = r.experiment_id WHERE rn = 1
"""

RUN_LEADERBOARD_SQL = f"""
WITH s AS ({RUN_STATE_SQL}), l AS ({LATEST_METRICS_SQL}),
 c AS (SELECT s.run_id, s.experiment_id, s.run_name, l.value FROM l JOIN s USING (run_id)
       WHERE l.key = 'val_accuracy' AND l.value IS NOT NULL AND NOT isnan(l.value) AND NOT isinf(l.value))
SELECT CAST(row_number() OVER (ORDER BY value DESC, run_id) AS INTEGER) AS rank, run_id, experiment_id,
       run_name, value
FROM c ORDER BY value DESC, run_id LIMIT 10
"""

PARAM_EFFECT_SUMMARY_SQL = f"""
WITH s AS ({RUN_STATE_SQL}), l AS ({LATEST_METRICS_SQL}), p AS ({CURRENT_PARAMS_SQL})
SELECT p.value AS param_value, count(*) AS runs, avg(l.value) AS mean_value, min(l.value) AS min_value
FROM s JOIN p ON p.run_id = s.run_id AND p.key = 'optimizer'
       JOIN l ON l.run_id = s.run_id AND l.key = 'val_loss'
WHERE s.status = 'FINISHED' AND l.value IS NOT NULL AND NOT isnan(l.value) AND NOT isinf(l.value)
GROUP BY p.value
"""

METRIC_HISTORY_STATS_SQL = """
WITH d AS (SELECT DISTINCT run_id, key, value, step, "timestamp" FROM run_metrics)
SELECT run_id, key, count(*) AS rows, count_if(isnan(value)) AS nan_rows,
  count_if(NOT isnan(value) AND NOT isinf(value)) AS finite_rows,
  min(value) FILTER (WHERE NOT isnan(value) AND NOT isinf(value)) AS min_value,
  max(value) FILTER (WHERE NOT isnan(value) AND NOT isinf(value)) AS max_value,
  min(step) AS first_step, max(step) AS last_step, max("timestamp") AS last_timestamp
FROM d GROUP BY run_id, key
"""

TOP_LOGGING_RUNS_SQL = """
WITH c AS (SELECT run_id, count(*) AS rows, count(DISTINCT key) AS distinct_keys
           FROM run_metrics GROUP BY run_id)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, run_id) AS INTEGER) AS rank, run_id, rows, distinct_keys
FROM c ORDER BY rows DESC, run_id LIMIT 20
"""

RUN_DURATION_BY_EXPERIMENT_SQL = f"""
WITH s AS ({RUN_STATE_SQL}),
 d AS (SELECT experiment_id, (end_time - start_time) / 1000.0 AS secs FROM s
       WHERE status = 'FINISHED' AND start_time IS NOT NULL AND start_time <> 0
         AND end_time IS NOT NULL AND end_time <> 0)
SELECT d.experiment_id, e.name AS experiment_name, count(*) AS finished_runs,
       avg(secs) AS mean_seconds, max(secs) AS max_seconds
FROM d JOIN experiments e ON e.experiment_id = d.experiment_id
GROUP BY d.experiment_id, e.name
"""

APPROX_ACTIVE_RUNS_PER_DAY_SQL = f"""
WITH s AS ({RUN_STATE_SQL})
SELECT s.experiment_id, CAST(epoch_ms(m."timestamp") AS DATE) AS day, count(DISTINCT m.run_id) AS active_runs
FROM run_metrics m JOIN s USING (run_id)
WHERE m."timestamp" IS NOT NULL
GROUP BY 1, 2
"""

STALE_RUNNING_RUNS_SQL = f"""
WITH s AS ({RUN_STATE_SQL})
SELECT run_id, experiment_id, run_name, epoch_ms(start_time) AS start_time,
       (epoch_ms(TIMESTAMP '2026-07-01 00:00:00') - start_time) / 3600000.0 AS hours_running
FROM s
WHERE status = 'RUNNING' AND end_time IS NULL AND start_time IS NOT NULL AND start_time <> 0
  AND start_time < epoch_ms(TIMESTAMP '2026-07-01 00:00:00') - 2 * 86400000
"""

RUN_EVENT_ANOMALIES_SQL = """
WITH r AS (
  SELECT run_id,
    count(DISTINCT event_seq) FILTER (WHERE event_type = 'create') AS creates,
    count(DISTINCT event_seq) FILTER (WHERE event_type = 'update') AS updates,
    count(*) - count(DISTINCT event_seq) AS repeated_events
  FROM run_events GROUP BY run_id)
SELECT run_id, creates, updates, repeated_events, creates = 0 AS no_create
FROM r WHERE creates = 0 OR creates > 1 OR repeated_events > 0
"""

PARAM_SWEEP_SUMMARY_SQL = f"""
WITH s AS ({RUN_STATE_SQL}), p AS ({CURRENT_PARAMS_SQL}),
 v AS (SELECT s.experiment_id, p.key, p.value, count(*) AS n FROM p JOIN s USING (run_id)
       GROUP BY s.experiment_id, p.key, p.value),
 r AS (SELECT *, row_number() OVER (PARTITION BY experiment_id, key ORDER BY n DESC, value) AS rn FROM v)
SELECT experiment_id, key, sum(n) AS runs, count(*) AS distinct_values,
       max(value) FILTER (WHERE rn = 1) AS most_common_value
FROM r GROUP BY experiment_id, key
"""

COMPACT_METRIC_LOG_SQL = """
SELECT DISTINCT run_id, key, value, step, "timestamp" FROM run_metrics
"""
