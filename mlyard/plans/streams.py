"""Streaming jobs over the raw tables, run until every available row is processed.

Each call starts a fresh checkpoint under the session's shared checkpoint
folder (`spark.checkpoint.dir`) and output names of its own, processes
everything available (`availableNow`), and returns the final table.  To
run continuously instead, call the `mlyard.streaming` starters with a
fixed checkpoint and table and a processing-time trigger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_root
from ..sources.tables import read_table, stream_table, table_path
from ..streaming import jobs as S
from ..streaming.sinks import read_changes
from . import use_utc
from .training import DEFAULTS, SPINE_COLUMNS, customer_lookup


def _fresh(spark: SparkSession, name: str) -> tuple[str, str]:
    run = uuid.uuid4().hex[:12]
    return f"{name}_{run}", f"{checkpoint_root(spark)}/mlyard/{name}/{run}"


def _source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table `name` as a stream, whether it is one file or a folder of part files."""
    files = read_table(spark, root, name).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return stream_table(spark, root, name, file_glob=f"{name}.parquet")
    return stream_table(spark, table_path(root, name), name)


def _parallelism(spark: SparkSession) -> dict:
    """State partitions: one per core the cluster offers."""
    return {"state_partitions": spark.sparkContext.defaultParallelism}


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_run_state(spark: SparkSession, root: str) -> DataFrame:
    """Run state maintained from the run event log read as a stream."""
    use_utc(spark)
    table, ckpt = _fresh(spark, "stream_run_state")
    _finish(S.start_run_state(_source(spark, root, "run_events"), table, ckpt, **_parallelism(spark)))
    return read_changes(spark, table)


def stream_latest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Latest value per run and metric key maintained from the metric log read as a stream."""
    use_utc(spark)
    table, ckpt = _fresh(spark, "stream_latest_metrics")
    _finish(S.start_latest_metrics(_source(spark, root, "run_metrics"), table, ckpt, **_parallelism(spark)))
    return read_changes(spark, table)


def stream_metric_activity(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct runs per metric key and UTC hour, from the metric log read as a stream."""
    use_utc(spark)
    table, ckpt = _fresh(spark, "stream_metric_activity")
    _finish(S.start_metric_activity(_source(spark, root, "run_metrics"), table, ckpt, **_parallelism(spark)))
    return S.metric_activity_report(read_changes(spark, table))


def stream_job_run_daily(spark: SparkSession, root: str) -> DataFrame:
    """Runs and failed runs per job and UTC day, from job runs read as a stream."""
    use_utc(spark)
    table, ckpt = _fresh(spark, "stream_job_run_daily")
    _finish(S.start_job_run_daily(_source(spark, root, "job_runs"), table, ckpt, **_parallelism(spark)))
    return S.job_run_daily_report(read_changes(spark, table))


def stream_runs_table(spark: SparkSession, root: str) -> DataFrame:
    """The wide run table kept current from the event, metric and parameter logs read as streams."""
    use_utc(spark)
    kept = []
    for start, log in ((S.start_run_state, "run_events"), (S.start_latest_metrics, "run_metrics"), (S.start_current_params, "run_params")):
        table, ckpt = _fresh(spark, f"stream_{log}")
        kept.append((table, start(_source(spark, root, log), table, ckpt, **_parallelism(spark))))
    for _, query in kept:
        _finish(query)
    target, _ = _fresh(spark, "stream_runs_table")
    S.refresh_changed_runs(spark, target, *[table for table, _ in kept])
    return read_changes(spark, target)


def stream_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with features and defaults appended as spine rows arrive."""
    use_utc(spark)
    table, ckpt = _fresh(spark, "stream_training_rows")
    spine = _source(spark, root, "training_labels").select(*SPINE_COLUMNS)
    _finish(S.start_training_rows(spine, [customer_lookup(spark, root, DEFAULTS)], table, ckpt, buckets=spark.sparkContext.defaultParallelism))
    return read_changes(spark, table)
