"""Structured Streaming versions of the incremental jobs.

Each `start_*` function takes a streaming DataFrame (read with a declared
schema, e.g. `mlyard.sources.stream_table`), a checkpoint folder on shared
storage and an output table, and starts the query.  Progress (source
offsets and aggregation state) lives in the checkpoint, so stopping and
restarting with the same checkpoint resumes without losing or repeating
rows.  No watermark is set: late rows still update their own key, hour or
day, as the reports require; the state therefore grows with the number of
keys, which is the size of the output table itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import epoch_ms_day, epoch_ms_hour
from ..operators import runs as R
from ..operators.features import FOUND_COLUMN, FeatureLookup, training_set, unique_feature_rows
from ..operators.jobs import FAILED_RESULTS
from ..sinks.publish import new_version_path
from .sinks import BATCH, ChangeTable, batches_of, read_changes, set_property, table_properties


def _start(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, name: str,
           available_now: bool, processing_time: str | None,
           state_partitions: int | None = None, mode: str = "update") -> StreamingQuery:
    """Start a query into `sink`.

    `state_partitions` fixes the number of aggregation state partitions the
    first time a checkpoint is used (later restarts keep the recorded
    number); by default the session's shuffle partition count applies.
    """
    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint).queryName(name))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if state_partitions is None:
        return writer.start()
    spark = df.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def start_run_state(events: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None, root: str | None = None,
                    state_partitions: int | None = None) -> StreamingQuery:
    """Keep `table` equal to the run state of all events read so far (highest event_seq per field)."""
    return _start(R.run_state(events), ChangeTable(table, ["run_id"], root), checkpoint,
                  f"run_state_{abs(hash(table)) % 10**8}", available_now, processing_time, state_partitions)


def start_latest_metrics(metrics: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                         processing_time: str | None = None, root: str | None = None,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Keep `table` equal to the latest value per (run_id, key) of all metric rows read so far."""
    return _start(R.latest_metrics(metrics), ChangeTable(table, ["run_id", "key"], root), checkpoint,
                  f"latest_metrics_{abs(hash(table)) % 10**8}", available_now, processing_time, state_partitions)


def start_metric_activity(metrics: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                          processing_time: str | None = None, root: str | None = None,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Keep `table` with rows per (key, UTC hour, run_id); `metric_activity_report` rolls it up."""
    counts = (metrics.where(F.col("timestamp").isNotNull())
              .groupBy("key", epoch_ms_hour("timestamp").alias("hour"), "run_id")
              .agg(F.count(F.lit(1)).alias("rows")))
    return _start(counts, ChangeTable(table, ["key", "hour", "run_id"], root), checkpoint,
                  f"metric_activity_{abs(hash(table)) % 10**8}", available_now, processing_time, state_partitions)


def metric_activity_report(table: DataFrame) -> DataFrame:
    """Per (key, hour): all rows logged and distinct runs logging."""
    return table.groupBy("key", "hour").agg(F.sum("rows").cast("bigint").alias("rows"),
                                            F.count(F.lit(1)).alias("runs"))


def start_job_run_daily(job_runs: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None, root: str | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Keep `table` with one row per (job_id, UTC day, run_id) and whether the run failed.

    Keying by run_id makes repeated rows count once however they arrive.
    """
    s = F.col("start_time")
    runs = (job_runs.where(s.isNotNull() & (s != 0))
            .groupBy("job_id", epoch_ms_day("start_time").alias("day"), "run_id")
            .agg(F.max(F.col("state")["result_state"].isin(FAILED_RESULTS)).alias("failed")))
    return _start(runs, ChangeTable(table, ["job_id", "day", "run_id"], root), checkpoint,
                  f"job_run_daily_{abs(hash(table)) % 10**8}", available_now, processing_time, state_partitions)


def job_run_daily_report(table: DataFrame) -> DataFrame:
    """Per (job_id, day): distinct runs and failed runs."""
    return table.groupBy("job_id", "day").agg(F.count(F.lit(1)).alias("runs"),
                                              F.count_if(F.coalesce("failed", F.lit(False))).alias("failed"))


# The wide run table ---------------------------------------------------------------------------

def start_current_params(params: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                         processing_time: str | None = None, root: str | None = None,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Keep `table` equal to the current parameters of all rows read so far."""
    return _start(R.current_params(params), ChangeTable(table, ["run_id", "key"], root), checkpoint,
                  f"current_params_{abs(hash(table)) % 10**8}", available_now, processing_time, state_partitions)


def refresh_changed_runs(spark: SparkSession, target: str, states: str, metrics: str, params: str,
                         root: str | None = None) -> int:
    """Bring `target`, a change table of wide runs, up to date with the three tables that streams keep.

    Only runs in batches that `target` hasn't seen are recomputed, and only
    these are written.  How far it has seen is noted after the write; a
    failure between the two repeats the same rows.  Returns the number of
    runs written.
    """
    sources = [states, metrics, params]
    known = spark.catalog.tableExists(target)
    properties = table_properties(spark, target) if known else {}
    newest = {t: max(batches_of(spark, t), default=-1) for t in sources}
    seen = {t: int(properties.get(f"seen.{t}", -1)) for t in sources}
    touched = [spark.table(t).where(F.col(BATCH) > seen[t]).select("run_id") for t in sources if newest[t] > seen[t]]
    if not touched:
        return 0
    changed = reduce(DataFrame.union, touched).distinct().checkpoint()
    state, latest, current = (read_changes(spark, t, only=changed) for t in sources)
    rows = R.runs_wide_of(state, latest, current)
    ChangeTable(target, ["run_id"], root)(rows, max(batches_of(spark, target)) + 1 if known else 0)
    for table, batch in newest.items():
        set_property(spark, target, f"seen.{table}", str(batch))
    return changed.count()


# Training rows --------------------------------------------------------------------------------

def _stored_features(lk: FeatureLookup, buckets: int, root: str | None) -> FeatureLookup:
    """The lookup's features reduced to one row per key once, stored bucketed by the key."""
    spark = lk.table.sparkSession
    name = f"stream_features_{uuid.uuid4().hex[:12]}"
    (unique_feature_rows(lk.table, lk.lookup_key, lk.feature_names).drop(FOUND_COLUMN)
     .write.format("parquet").bucketBy(buckets, lk.lookup_key).sortBy(lk.lookup_key)
     .option("path", new_version_path(spark, name, root)).saveAsTable(name))
    return FeatureLookup(spark.table(name), lk.lookup_key, lk.feature_names, lk.default_values, lk.table_name)


def spread_lookup(rows: DataFrame, lk: FeatureLookup, tasks: int) -> DataFrame:
    """`training_set` for one lookup, with keys that hold more than a task's share of `rows` spread over all tasks.

    There are fewer such keys than tasks, so their features are sent to
    every task, and their rows stay where they are.  The others are shuffled.
    Streams need this because Spark doesn't split skewed joins in them.
    """
    counts = rows.groupBy(lk.lookup_key).count()
    share = rows.count() / tasks
    hot = [r[0] for r in counts.where((F.col("count") > share) & F.col(lk.lookup_key).isNotNull()).select(lk.lookup_key).collect()]
    if not hot:
        return training_set(rows, [lk])
    frequent = F.coalesce(F.col(lk.lookup_key).isin(hot), F.lit(False))
    features = lk.table.where(F.col(lk.lookup_key).isin(hot)).select(lk.lookup_key, *lk.feature_names)
    small = features.sparkSession.createDataFrame(features.collect(), features.schema)
    return training_set(rows.where(~frequent), [lk]).unionByName(training_set(rows.where(frequent), [replace(lk, table=small)]))


def start_training_rows(spine: DataFrame, lookups: list[FeatureLookup], table: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None,
                        buckets: int | None = None, root: str | None = None) -> StreamingQuery:
    """Append a training row for every arriving spine row to change table `table`.

    The feature tables are static: each is read and reduced to one row per
    key once, at start, and stored as a table bucketed by the lookup key.
    Every micro-batch joins its new spine rows to it, so only these are
    shuffled, and rows of very frequent keys not even that.  Each spine row
    appears exactly once across restarts; read the table with `read_changes`.
    """
    n = buckets or int(spine.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = [_stored_features(lk, n, root) for lk in lookups]
    sink = ChangeTable(table, root=root)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sink(reduce(lambda rows, lk: spread_lookup(rows, lk, n), stored, batch), batch_id)
        finally:
            batch.unpersist()

    return _start(spine, append, checkpoint, f"training_rows_{abs(hash(table)) % 10**8}", available_now, processing_time, mode="append")
