"""Experiment-run analytics over the run event, metric and parameter logs.

The tracking service's state is rebuilt from append-only logs:

* `run_state` folds the create/update event log into one row per run;
  for each field the event with the highest `event_seq` that supplies it
  wins, independent of file order.
* `latest_metrics` keeps, per run and key, the point with the greatest
  (step, timestamp, value).
* `current_params` keeps the value with the highest `seq`, flagging keys
  logged with different values.

All three are single hash aggregates built from `max_by`/`min`/`max`, which
Spark evaluates partially on the map side: a run that logs a tenth of all
metric rows is collapsed before the shuffle, so hot runs never land whole
in one task.  Wide, one-column-per-key layouts are produced from
per-run maps; see `mlyard.operators.wide`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import epoch_ms_day, format_epoch_ms, from_epoch_ms
from .common import fail_on_collisions, is_finite, ranked

FEW_RUNS = 100_000  # whose ids, a few megabytes, may be sent to every task
STATE_COLUMNS = ["run_id", "experiment_id", "run_name", "status", "start_time", "end_time", "tags"]


# Log reductions ------------------------------------------------------------------------------

def run_state(events: DataFrame) -> DataFrame:
    """Current state of every run that has a create event.

    A field is supplied by an event when non-NULL; `status` also needs to
    be non-empty; `end_time` of 0 counts only on a create.  Exact repeated
    events do not change the result.
    """
    seq = F.col("event_seq")
    is_create = F.col("event_type") == F.lit("create")

    def latest(name: str, supplied: Column) -> Column:
        return F.max_by(F.col(name), F.when(supplied, seq)).alias(name)

    c = F.col
    return (events.groupBy("run_id")
            .agg(F.max(is_create).alias("_has_create"),
                 latest("experiment_id", c("experiment_id").isNotNull()),
                 latest("run_name", c("run_name").isNotNull()),
                 latest("status", c("status").isNotNull() & (c("status") != F.lit(""))),
                 latest("start_time", c("start_time").isNotNull()),
                 latest("end_time", c("end_time").isNotNull() & ((c("end_time") != F.lit(0)) | is_create)),
                 latest("tags", c("tags").isNotNull()))
            .where(F.col("_has_create"))
            .select(*STATE_COLUMNS))


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Latest point per (run_id, key): greatest step, then timestamp, then value.

    NULL step or timestamp orders as 0 but is returned as NULL; NaN orders
    above +Infinity (Spark's float ordering).  Remaining ties prefer a
    stored step/timestamp over NULL so the result is deterministic.
    """
    step, ts, value = F.col("step"), F.col("timestamp"), F.col("value")
    order = F.struct(F.coalesce(step, F.lit(0)), F.coalesce(ts, F.lit(0)), value,
                     step.isNotNull(), ts.isNotNull())
    return (metrics.groupBy("run_id", "key")
            .agg(F.max_by(F.struct(value.alias("value"), step.alias("step"), ts.alias("timestamp")),
                          order).alias("_p"))
            .select("run_id", "key", "_p.value", "_p.step", "_p.timestamp"))


def metric_trend(metrics: DataFrame) -> DataFrame:
    """Per (run_id, key): the first and the latest logged value and the change between them.

    "First" is the smallest (step, timestamp, value) and "latest" the
    greatest, with NULL step or timestamp ordering as 0, as in
    `latest_metrics`; both come from one partial+final aggregate.
    """
    step, ts, value = F.col("step"), F.col("timestamp"), F.col("value")
    order = F.struct(F.coalesce(step, F.lit(0)), F.coalesce(ts, F.lit(0)), value,
                     step.isNotNull(), ts.isNotNull())
    return (metrics.groupBy("run_id", "key")
            .agg(F.min_by(value, order).alias("first_value"), F.max_by(value, order).alias("last_value"),
                 F.count(F.lit(1)).alias("points"))
            .withColumn("change", F.col("last_value") - F.col("first_value"))
            .select("run_id", "key", "points", "first_value", "last_value", "change"))


def current_params(params: DataFrame) -> DataFrame:
    """Value with the highest seq per (run_id, key); `conflicting` when two values differ exactly."""
    return (params.groupBy("run_id", "key")
            .agg(F.max_by("value", "seq").alias("value"),
                 (F.min("value") != F.max("value")).alias("conflicting"))
            .select("run_id", "key", "value", F.coalesce("conflicting", F.lit(False)).alias("conflicting")))


# Projections --------------------------------------------------------------------------------

def run_info(state: DataFrame) -> DataFrame:
    """Name, id, status, and start/end as timestamps (a 0 start is 1970-01-01, a 0 end is NULL)."""
    return state.select("run_name", "run_id", "status",
                        from_epoch_ms("start_time", zero_is_null=False).alias("start_time"),
                        from_epoch_ms("end_time").alias("end_time"))


def run_times_text(state: DataFrame) -> DataFrame:
    """Start and end as 'yyyy-MM-dd HH:mm:ss' UTC text, 'N/A' when NULL or 0."""
    return state.select("run_id", format_epoch_ms("start_time").alias("start_text"),
                        format_epoch_ms("end_time").alias("end_text"))


# Per-run maps and the wide run table ---------------------------------------------------------

def metrics_map(latest: DataFrame, prefix: str = "metric_") -> DataFrame:
    """One row per run: map of '<prefix><key>' to the latest value."""
    return (latest.groupBy("run_id")
            .agg(F.map_from_entries(F.collect_list(
                F.struct(F.concat(F.lit(prefix), F.col("key")), F.col("value")))).alias("metrics")))


def params_map(current: DataFrame, prefix: str = "param_") -> DataFrame:
    """One row per run: map of '<prefix><key>' to the current value."""
    return (current.groupBy("run_id")
            .agg(F.map_from_entries(F.collect_list(
                F.struct(F.concat(F.lit(prefix), F.col("key")), F.col("value")))).alias("params")))


def run_maps(latest: DataFrame, current: DataFrame) -> DataFrame:
    """One row per run with both maps: 'metric_<key>' -> latest value, 'param_<key>' -> current value.

    Both reductions are unioned and grouped by run_id once, so the wide run
    table needs one exchange and one join for both families instead of two.
    """
    entries = latest.select("run_id", F.lit(True).alias("_m"), F.concat(F.lit("metric_"), "key").alias("_k"),
                            F.col("value").alias("_d"), F.lit(None).cast("string").alias("_s")).unionByName(
        current.select("run_id", F.lit(False).alias("_m"), F.concat(F.lit("param_"), "key").alias("_k"),
                       F.lit(None).cast("double").alias("_d"), F.col("value").alias("_s")))
    grouped = entries.groupBy("run_id").agg(F.collect_list(F.struct("_m", "_k", "_d", "_s")).alias("_e"))
    metrics = F.map_from_entries(F.transform(F.filter("_e", lambda e: e["_m"]),
                                             lambda e: F.struct(e["_k"], e["_d"])))
    params = F.map_from_entries(F.transform(F.filter("_e", lambda e: ~e["_m"]),
                                            lambda e: F.struct(e["_k"], e["_s"])))
    return grouped.select("run_id", metrics.alias("metrics"), params.alias("params"))


def check_key_names(log: DataFrame, prefix: str) -> None:
    """Fail when two keys of a log would give the same column name ignoring case."""
    fail_on_collisions(log.select(F.concat(F.lit(prefix), F.col("key")).alias("name")).distinct(),
                       "name", "run table")


def check_log_key_names(metrics: DataFrame, params: DataFrame) -> None:
    """Both families' names in one job: fail when two would be equal ignoring case."""
    names = (metrics.select(F.concat(F.lit("metric_"), F.col("key")).alias("name"))
             .unionByName(params.select(F.concat(F.lit("param_"), F.col("key")).alias("name"))).distinct())
    fail_on_collisions(names, "name", "run table")


def runs_wide(state: DataFrame, metrics: DataFrame, params: DataFrame, prefilter: bool = False,
              check_names: bool = True) -> DataFrame:
    """One row per run: run info, experiment, latest-metric map and current-parameter map.

    Both maps are built per run in one aggregation after the log reductions
    and left-joined to the run state (both sides end up hash-partitioned by
    run_id, so the join adds no exchange of its own).  With `prefilter`, for
    a `state` that holds a subset of runs (some experiments), only their rows
    count: the logs are filtered before anything is shuffled if there are at most
    FEW_RUNS runs, and the reduced logs otherwise.  Only their entry names are checked.
    """
    if prefilter:
        ids = state.select("run_id").checkpoint()  # counted, then joined
        if ids.count() <= FEW_RUNS:
            metrics, params = (log.join(F.broadcast(ids), "run_id", "left_semi") for log in (metrics, params))
            prefilter = False
    latest, current = latest_metrics(metrics), current_params(params)
    if prefilter:
        latest, current = (log.join(ids, "run_id", "left_semi") for log in (latest, current))
        metrics, params = (log.select("run_id", "key").distinct().join(ids, "run_id", "left_semi") for log in (metrics, params))
    if check_names:
        check_log_key_names(metrics, params)
    return runs_wide_of(state, latest, current)


def runs_wide_of(state: DataFrame, latest: DataFrame, current: DataFrame) -> DataFrame:
    """`runs_wide` from logs that are already reduced to latest metrics and current parameters."""
    maps = run_maps(latest, current)
    empty_m = F.create_map().cast("map<string,double>")
    empty_p = F.create_map().cast("map<string,string>")
    info = state.select("run_id", "experiment_id", "run_name", "status",
                        from_epoch_ms("start_time", zero_is_null=False).alias("start_time"),
                        from_epoch_ms("end_time").alias("end_time"))
    return (info.join(maps, "run_id", "left")
            .select("run_id", "experiment_id", "run_name", "status", "start_time", "end_time",
                    F.coalesce("metrics", empty_m).alias("metrics"),
                    F.coalesce("params", empty_p).alias("params")))


def metric_curves(metrics: DataFrame, points: int = 200) -> DataFrame:
    """Each run's metric history in at most `points` buckets of equal width in steps, with their extremes and means.

    Rows of one step are combined first, map-side, so a run that logs much is
    small before its first and last step are joined back.
    """
    rows = metrics.distinct().where(F.col("step").isNotNull() & is_finite("value"))
    steps = rows.groupBy("run_id", "key", "step").agg(F.count("*").alias("rows"), F.min("value").alias("low"), F.max("value").alias("high"), F.sum("value").alias("total"))
    span = rows.groupBy("run_id", "key").agg(F.min("step").alias("first"), F.max("step").alias("last"))
    width = F.expr(f"(last - first) div {int(points)} + 1")
    return (steps.join(span.select("run_id", "key", "first", width.alias("width")), ["run_id", "key"])
            .groupBy("run_id", "key", F.expr("(step - first) div width").cast("int").alias("bucket"))
            .agg(F.min("step").alias("first_step"), F.max("step").alias("last_step"), F.sum("rows").alias("rows"), F.min("low").alias("min_value"),
                 F.max("high").alias("max_value"), (F.sum("total") / F.sum("rows")).alias("mean_value")))


def for_experiment(df: DataFrame, experiments: DataFrame, name: str | Sequence[str] | DataFrame) -> DataFrame:
    """Rows of `df` whose experiment_id belongs to an experiment named exactly `name`.

    `name` is one name, a list of names, or a DataFrame with a `name`
    column (many experiments in one job).  Unknown names give no rows.
    """
    if isinstance(name, DataFrame):
        named = experiments.join(name.select("name").distinct(), "name", "left_semi")
    elif isinstance(name, str):
        named = experiments.where(F.col("name") == F.lit(name))
    else:
        named = experiments.where(F.col("name").isin(list(name)))
    return df.join(named.select("experiment_id"), "experiment_id", "left_semi")


def experiment_runs(state: DataFrame, experiments: DataFrame, name: str | Sequence[str] | DataFrame) -> DataFrame:
    """Runs of the experiment named exactly `name`."""
    return for_experiment(state, experiments, name)


def metrics_timeline(state: DataFrame, latest: DataFrame) -> DataFrame:
    """Long table of each run's latest values (NULL and NaN dropped, Infinity kept) with run start."""
    values = latest.where(F.col("value").isNotNull() & ~F.isnan("value"))
    runs = state.select("run_id", "run_name",
                        from_epoch_ms("start_time", zero_is_null=False).alias("start_time"))
    return (values.join(runs, "run_id")
            .select("start_time", F.col("key").alias("metric_name"),
                    F.col("value").alias("metric_value"), "run_name", "run_id"))


# Summaries ----------------------------------------------------------------------------------

def experiment_summary(experiments: DataFrame, state: DataFrame) -> DataFrame:
    """Per experiment: run counts in total and by FINISHED/FAILED/RUNNING, first and last start.

    Runs are aggregated per experiment first; the experiments table is then
    left-joined so experiments without runs get zero counts.
    """
    status = F.col("status")
    per_exp = (state.groupBy("experiment_id")
               .agg(F.count(F.lit(1)).alias("total_runs"),
                    F.count_if(status == "FINISHED").alias("completed_runs"),
                    F.count_if(status == "FAILED").alias("failed_runs"),
                    F.count_if(status == "RUNNING").alias("running_runs"),
                    F.min("start_time").alias("_first"), F.max("start_time").alias("_last")))
    zero = F.lit(0).cast("bigint")
    return (experiments.select("experiment_id", F.col("name").alias("experiment_name"))
            .join(per_exp, "experiment_id", "left")
            .select("experiment_id", "experiment_name",
                    *[F.coalesce(c, zero).alias(c) for c in
                      ("total_runs", "completed_runs", "failed_runs", "running_runs")],
                    from_epoch_ms("_first", zero_is_null=False).alias("first_start"),
                    from_epoch_ms("_last", zero_is_null=False).alias("last_start")))


def run_durations(state: DataFrame, status: str | None = "FINISHED") -> DataFrame:
    """Runs (optionally of one status) with non-zero start and end, and their duration in seconds."""
    s, e = F.col("start_time"), F.col("end_time")
    runs = state.where(s.isNotNull() & (s != 0) & e.isNotNull() & (e != 0))
    if status is not None:
        runs = runs.where(F.col("status") == F.lit(status))
    return runs.withColumn("duration_seconds", (e - s) / F.lit(1000.0))


def duration_by_experiment(experiments: DataFrame, state: DataFrame) -> DataFrame:
    """Per experiment with finished runs: count, mean and longest duration in seconds."""
    per_exp = (run_durations(state).groupBy("experiment_id")
               .agg(F.count(F.lit(1)).alias("finished_runs"),
                    F.avg("duration_seconds").alias("mean_seconds"),
                    F.max("duration_seconds").alias("max_seconds")))
    return (per_exp.join(experiments.select("experiment_id", F.col("name").alias("experiment_name")),
                         "experiment_id")
            .select("experiment_id", "experiment_name", "finished_runs", "mean_seconds", "max_seconds"))


def stale_running(state: DataFrame, as_of: datetime, age_hours: float) -> DataFrame:
    """RUNNING runs without end whose start is older than `as_of` minus `age_hours`."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    as_of_ms = int(as_of.timestamp() * 1000)
    cutoff = as_of_ms - int(age_hours * 3600 * 1000)
    s = F.col("start_time")
    return (state.where((F.col("status") == "RUNNING") & F.col("end_time").isNull()
                        & s.isNotNull() & (s != 0) & (s < F.lit(cutoff)))
            .select("run_id", "experiment_id", "run_name",
                    from_epoch_ms("start_time").alias("start_time"),
                    ((F.lit(as_of_ms) - s) / F.lit(3600000.0)).alias("hours_running")))


def event_anomalies(events: DataFrame) -> DataFrame:
    """Runs whose event log is inconsistent: no create, several creates, or repeated events.

    Two-level aggregation: events are first counted per (run, event_seq) and
    then rolled up per run, instead of a distinct-count per run.
    """
    per_event = (events.groupBy("run_id", "event_seq")
                 .agg(F.count(F.lit(1)).alias("_n"), F.first("event_type").alias("event_type")))
    per_run = (per_event.groupBy("run_id")
               .agg(F.count_if(F.col("event_type") == "create").alias("creates"),
                    F.count_if(F.col("event_type") == "update").alias("updates"),
                    F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_events")))
    return (per_run.withColumn("no_create", F.col("creates") == 0)
            .where(F.col("no_create") | (F.col("creates") > 1) | (F.col("repeated_events") > 0))
            .select("run_id", "creates", "updates", "repeated_events", "no_create"))


def metric_history(metrics: DataFrame) -> DataFrame:
    """Per (run_id, key) over distinct logged points: counts, finite range, steps, last timestamp."""
    v = F.col("value")
    finite = is_finite(v)
    points = metrics.select("run_id", "key", "value", "step", "timestamp").distinct()
    return (points.groupBy("run_id", "key")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.isnan(v)).alias("nan_rows"),
                 F.count_if(finite).alias("finite_rows"),
                 F.min(F.when(finite, v)).alias("min_value"),
                 F.max(F.when(finite, v)).alias("max_value"),
                 F.min("step").alias("first_step"),
                 F.max("step").alias("last_step"),
                 F.max("timestamp").alias("last_timestamp")))


def top_logging_runs(metrics: DataFrame, k: int = 20) -> DataFrame:
    """The k runs with the most metric rows (ties by smaller run_id), with distinct key counts."""
    per_key = metrics.groupBy("run_id", "key").agg(F.count(F.lit(1)).alias("_n"))
    per_run = per_key.groupBy("run_id").agg(F.sum("_n").cast("bigint").alias("rows"),
                                           F.count(F.lit(1)).alias("distinct_keys"))
    top = ranked(per_run, [F.desc("rows"), F.asc("run_id")], k)
    return top.select("rank", "run_id", "rows", "distinct_keys")


def metric_candidates(state: DataFrame, metrics: DataFrame, key: str) -> DataFrame:
    """Runs of `state` with a finite latest value for metric `key` (filter pushed to the scan)."""
    latest = latest_metrics(metrics.where(F.col("key") == F.lit(key)))
    return (latest.where(is_finite("value")).select("run_id", "value")
            .join(state.select("run_id", "experiment_id", "run_name"), "run_id"))


def best_run_per_experiment(experiments: DataFrame, state: DataFrame, metrics: DataFrame,
                            key: str = "val_loss", lower_is_better: bool = True) -> DataFrame:
    """Per experiment, the run with the best latest `key` value (ties by smaller run_id)."""
    cand = metric_candidates(state, metrics, key)
    score = F.col("value") if lower_is_better else -F.col("value")
    best = (cand.groupBy("experiment_id")
            .agg(F.min_by(F.struct("run_id", "run_name", "value"),
                          F.struct(score, F.col("run_id"))).alias("_b"),
                 F.count(F.lit(1)).alias("candidates")))
    return (best.join(experiments.select("experiment_id", F.col("name").alias("experiment_name")),
                      "experiment_id")
            .select("experiment_id", "experiment_name", "_b.run_id", "_b.run_name", "_b.value",
                    "candidates"))


def leaderboard(state: DataFrame, metrics: DataFrame, key: str = "val_accuracy", k: int = 10,
                higher_is_better: bool = True) -> DataFrame:
    """The k runs with the best latest `key` value, ties by smaller run_id, ranked 1..k."""
    cand = metric_candidates(state, metrics, key)
    order = [F.desc("value") if higher_is_better else F.asc("value"), F.asc("run_id")]
    return ranked(cand, order, k).select("rank", "run_id", "experiment_id", "run_name", "value")


def param_effect(state: DataFrame, metrics: DataFrame, params: DataFrame, param: str = "optimizer",
                 metric: str = "val_loss", status: str = "FINISHED") -> DataFrame:
    """Per value of one parameter, over runs of `status`: run count, mean and minimum metric."""
    runs = state.where(F.col("status") == F.lit(status)).select("run_id")
    pv = current_params(params.where(F.col("key") == F.lit(param))) \
        .select("run_id", F.col("value").alias("param_value"))
    mv = latest_metrics(metrics.where(F.col("key") == F.lit(metric))) \
        .where(is_finite("value")).select("run_id", "value")
    return (runs.join(pv, "run_id").join(mv, "run_id")
            .groupBy("param_value")
            .agg(F.count(F.lit(1)).alias("runs"), F.avg("value").alias("mean_value"),
                 F.min("value").alias("min_value")))


def param_sweep(state: DataFrame, current: DataFrame) -> DataFrame:
    """Per experiment and parameter key: runs that set it, distinct values, and the most common value.

    Shows which hyperparameters an experiment swept.  Counts are built per
    (experiment, key, value) first and then rolled up, so a popular key is
    combined map-side in both steps.  Ties for the most common value go to
    the smaller value.
    """
    per_value = (current.join(state.select("run_id", "experiment_id"), "run_id")
                 .groupBy("experiment_id", "key", "value").agg(F.count(F.lit(1)).alias("_n")))
    return (per_value.groupBy("experiment_id", "key")
            .agg(F.sum("_n").cast("bigint").alias("runs"), F.count(F.lit(1)).alias("distinct_values"),
                 F.min_by("value", F.struct((-F.col("_n")).alias("n"), F.col("value"))).alias("most_common_value")))


def active_runs_per_day(state: DataFrame, metrics: DataFrame) -> DataFrame:
    """Distinct runs logging metrics per (experiment_id, UTC day).

    Metric rows are first reduced to distinct (run_id, day) pairs, with
    map-side partial aggregation absorbing hot runs; only those pairs meet
    the run state in the join.  The pairs are already distinct, so the
    final per-(experiment, day) count is exact at the cost of an estimate.
    """
    pairs = (metrics.where(F.col("timestamp").isNotNull())
             .select("run_id", epoch_ms_day("timestamp").alias("day")).distinct())
    return (pairs.join(state.select("run_id", "experiment_id"), "run_id")
            .groupBy("experiment_id", "day")
            .agg(F.count(F.lit(1)).alias("active_runs")))


def value_percentiles(metrics: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                      accuracy: int = 10000) -> DataFrame:
    """Per key: exact count of finite values and approximate percentiles.

    `percentile_approx` keeps a mergeable quantile sketch per key (partial
    aggregation, no sort of the whole key), with rank error at most
    n / accuracy; it always returns a value that occurs in the data.
    """
    finite = metrics.where(is_finite("value"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    agg = finite.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", list(quantiles), accuracy).alias("_q"))
    return agg.select("key", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def browse(df: DataFrame, where: Column | None, order: Sequence[Column], limit: int,
           position_col: str = "position", total_col: str = "total_matching") -> DataFrame:
    """A page of `df` (filtered and sorted) with 1-based positions and the total matching count.

    The total is one counting job; the page is a top-k, never a full sort.
    """
    matching = df if where is None else df.where(where)
    total = matching.count()
    page = ranked(matching, order, limit, position_col)
    return page.withColumn(total_col, F.lit(total).cast("bigint"))
