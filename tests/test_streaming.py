"""Streaming jobs: results equal the batch jobs over the whole table, across stops and restarts,
whatever the arrival order and with repeated rows."""

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from mlyard.operators import jobs as J
from mlyard.operators import runs as R
from mlyard.operators.features import FeatureLookup, training_set
from mlyard.sources.tables import read_table, stream_table
from mlyard.streaming import jobs as S
from mlyard.streaming.sinks import BATCH, ChangeTable, batches_of, compact_changes, read_changes


def _drop_in_parts(df, folder, parts, seed):
    """Write `df` in shuffled pieces: returns a function that drops piece i into `folder`."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))

    def drop(i):
        shuffled.where(F.col("_part") == i).drop("_part").write.mode("append").parquet(folder)
    return drop


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _run_in_three_steps(start, drop, source_folder):
    drop(0)
    start().awaitTermination()
    drop(1)
    drop(2)
    start().awaitTermination()


def test_stream_run_state_survives_restart(spark, root, scratch):
    events = read_table(spark, root, "run_events")
    # later copies of some events arrive again, out of order
    events_with_repeats = events.unionByName(events.where(F.col("event_seq") % 5 == 0))
    src = f"{scratch}/src"
    drop = _drop_in_parts(events_with_repeats, src, 3, 11)
    table, ckpt = f"rs_{uuid.uuid4().hex[:8]}", f"{scratch}/ckpt"

    def start():
        return S.start_run_state(stream_table(spark, src, "run_events"), table, ckpt)
    _run_in_three_steps(start, drop, src)
    assert rows_of_spark(read_changes(spark, table)) == rows_of_spark(R.run_state(events))


def test_stream_latest_metrics_survives_restart(spark, root, scratch):
    metrics = read_table(spark, root, "run_metrics")
    src = f"{scratch}/src"
    drop = _drop_in_parts(metrics, src, 3, 5)
    table, ckpt = f"lm_{uuid.uuid4().hex[:8]}", f"{scratch}/ckpt"

    def start():
        return S.start_latest_metrics(stream_table(spark, src, "run_metrics"), table, ckpt)
    _run_in_three_steps(start, drop, src)
    assert rows_of_spark(read_changes(spark, table)) == rows_of_spark(R.latest_metrics(metrics))


def test_stream_job_run_daily_survives_restart(spark, root, scratch):
    runs = read_table(spark, root, "job_runs")
    src = f"{scratch}/src"
    drop = _drop_in_parts(runs, src, 3, 3)
    table, ckpt = f"jd_{uuid.uuid4().hex[:8]}", f"{scratch}/ckpt"

    def start():
        return S.start_job_run_daily(stream_table(spark, src, "job_runs"), table, ckpt)
    _run_in_three_steps(start, drop, src)
    got = rows_of_spark(S.job_run_daily_report(read_changes(spark, table)))
    assert got == rows_of_spark(J.daily_run_counts(runs))


def test_stream_metric_activity_counts(spark, root, scratch):
    metrics = read_table(spark, root, "run_metrics")
    src = f"{scratch}/src"
    drop = _drop_in_parts(metrics, src, 3, 9)
    table, ckpt = f"ma_{uuid.uuid4().hex[:8]}", f"{scratch}/ckpt"

    def start():
        return S.start_metric_activity(stream_table(spark, src, "run_metrics"), table, ckpt)
    _run_in_three_steps(start, drop, src)
    want = (metrics.where(F.col("timestamp").isNotNull())
            .groupBy("key", F.date_trunc("hour", F.timestamp_millis("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("run_id").alias("runs")))
    assert rows_of_spark(S.metric_activity_report(read_changes(spark, table))) == rows_of_spark(want)


SPINE = ["label_id", "customer_id", "observed_at", "label"]


def test_stream_training_rows_exactly_once(spark, root, scratch):
    labels = read_table(spark, root, "training_labels").select(*SPINE)
    src = f"{scratch}/src"
    drop = _drop_in_parts(labels, src, 3, 2)
    table, ckpt = f"tr_{uuid.uuid4().hex[:8]}", f"{scratch}/ckpt"
    lookup = FeatureLookup(read_table(spark, root, "customer_features"), "customer_id",
                           ["membership_tier", "age", "page_views_count_30days"], {"age": 18, "membership_tier": "bronze"})

    def start():
        return S.start_training_rows(stream_table(spark, src, "training_labels").select(*SPINE), [lookup], table, ckpt)
    _run_in_three_steps(start, drop, src)
    assert rows_of_spark(read_changes(spark, table)) == rows_of_spark(training_set(labels, [lookup]))
    compact_changes(spark, table)
    assert rows_of_spark(read_changes(spark, table)) == rows_of_spark(training_set(labels, [lookup]))


def test_rows_of_a_frequent_key_are_not_shuffled(spark):
    rows = spark.range(9000).select("id", F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id")).alias("customer_id"))
    features = spark.createDataFrame([(7, "gold"), (10, "silver")], "customer_id long, tier string")
    lookup = FeatureLookup(features, "customer_id", ["tier"], {"tier": "none"})
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in streams
    try:
        spread = S.spread_lookup(rows, lookup, 8)
        sizes = [r[0] for r in spread.groupBy(F.spark_partition_id()).count().select("count").collect()]
        assert rows_of_spark(spread) == rows_of_spark(training_set(rows, [lookup]))
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert max(sizes) <= 3300  # a third of the rows has no key and one task; the frequent key's third is spread


def test_a_batch_writes_only_what_it_changed(spark, scratch):
    table, src = f"lm_{uuid.uuid4().hex[:8]}", f"{scratch}/src"
    log = "run_id string, key string, value double, step long, timestamp long"

    def arrive(rows):
        spark.createDataFrame(rows, log).coalesce(1).write.mode("append").parquet(src)
        S.start_latest_metrics(stream_table(spark, src, "run_metrics"), table, f"{scratch}/ckpt").awaitTermination()

    arrive([(f"r{i}", "loss", float(i), 1, 1) for i in range(500)])
    arrive([("r3", "loss", 0.5, 2, 2), ("r4", "loss", 9.0, 0, 2)])
    arrive([("new", "loss", 0.1, 1, 3)])
    sizes = {r[BATCH]: r["count"] for r in spark.table(table).groupBy(BATCH).count().collect()}
    assert sizes == {0: 500, 1: 2, 2: 1}
    before = rows_of_spark(read_changes(spark, table))
    assert len(before) == 501 and ("r3", "loss", 0.5, 2, 2) in before and ("r4", "loss", 4.0, 1, 1) in before
    compact_changes(spark, table)
    assert batches_of(spark, table) == [1, 2] and rows_of_spark(read_changes(spark, table)) == before
    arrive([("r5", "loss", 0.7, 5, 5)])
    assert spark.table(table).where(f"{BATCH} = 3").count() == 1 and ("r5", "loss", 0.7, 5, 5) in rows_of_spark(read_changes(spark, table))


def test_a_repeated_batch_counts_once(spark):
    table = f"ct_{uuid.uuid4().hex[:8]}"
    sink = ChangeTable(table, ["id"])
    rows = spark.range(10).withColumn("value", F.lit(1))
    sink(rows, 0)
    sink(rows.where("id < 3").withColumn("value", F.lit(2)), 1)
    sink(rows.where("id < 4").withColumn("value", F.lit(3)), 1)  # the same batch after a failure
    assert rows_of_spark(read_changes(spark, table)) == [(i, 3 if i < 4 else 1) for i in range(10)]
    plain = ChangeTable(f"{table}_plain")
    for _ in range(2):
        plain(rows, 0)
        plain(rows, 1)
    assert read_changes(spark, f"{table}_plain").count() == 20


def test_only_changed_runs_are_recomputed(spark, root, scratch):
    logs = {name: read_table(spark, root, name) for name in ("run_events", "run_metrics", "run_params")}
    starts = {"run_events": S.start_run_state, "run_metrics": S.start_latest_metrics, "run_params": S.start_current_params}
    tables = {name: f"{name}_{uuid.uuid4().hex[:8]}" for name in logs}
    target, few = f"wide_{uuid.uuid4().hex[:8]}", F.xxhash64("run_id") % 50 == 0

    def arrive(part):
        for name, log in logs.items():
            log.where(part).write.mode("append").parquet(f"{scratch}/{name}")
            starts[name](stream_table(spark, f"{scratch}/{name}", name), tables[name], f"{scratch}/ckpt_{name}").awaitTermination()
        return S.refresh_changed_runs(spark, target, *tables.values())

    assert arrive(~few) > arrive(few) > 0
    assert S.refresh_changed_runs(spark, target, *tables.values()) == 0
    written = {r[BATCH]: r["count"] for r in spark.table(target).groupBy(BATCH).count().collect()}
    assert written[1] < written[0] / 10
    want = R.runs_wide(R.run_state(logs["run_events"]), logs["run_metrics"], logs["run_params"], check_names=False)
    assert rows_of_spark(read_changes(spark, target)) == rows_of_spark(want)
