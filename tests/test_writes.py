"""Jobs that publish tables: what they write, in what layout, and that failures leave
earlier versions in place."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of_spark
from mlyard.operators import runs as R
from mlyard.plans import jobs as J
from mlyard.plans import models as M
from mlyard.plans import registry as G
from mlyard.plans import tracking as K
from mlyard.plans import training as T
from mlyard.session import warehouse_root
from mlyard.sinks import append_rows, publish_table
from mlyard.sources.tables import read_table


def _name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_materialize_writes_both_halves_and_the_record(spark, root):
    name = _name("ds")
    rows, record = T.materialize(spark, root, name=name, percentage=20, seed=3)
    rec = record.collect()
    assert len(rec) == 1 and rec[0]["materialized"] and rec[0]["training_table_name"] == f"{name}_train"
    train, evals = spark.table(f"{name}_train"), spark.table(f"{name}_eval")
    whole = rows_of_spark(T.training_set(T.spine_rows(spark, root), [T.customer_lookup(spark, root, T.DEFAULTS)]))
    assert rows_of_spark(train.unionByName(evals)) == whole
    assert rows_of_spark(rows.where("split = 'eval'").drop("split")) == rows_of_spark(evals)
    share = evals.count() / (train.count() + evals.count())
    assert abs(share - 0.20) < 0.01


def test_materialize_with_no_eval_rows_still_writes_an_eval_table(spark, root):
    name = _name("ds0")
    T.materialize(spark, root, name=name, percentage=0, dataset_id=77)
    assert spark.table(f"{name}_eval").count() == 0
    assert spark.table(f"{name}_train").count() == read_table(spark, root, "training_labels").count()


def test_failed_write_keeps_the_previous_version(spark):
    name = _name("keep")
    publish_table(spark.range(3), name)
    bad = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        publish_table(bad, name)
    assert spark.table(name).count() == 3


def test_refresh_runs_table_spreads_every_name(spark, root):
    table = _name("runs")
    wide_map = K.refresh_runs_table(spark, root, table=table)
    written = spark.table(table)
    metric_cols = [c for c in written.columns if c.startswith("metric_")]
    param_cols = [c for c in written.columns if c.startswith("param_")]
    names = {r["column_name"] for r in K.wide_column_families(spark, root).collect()}
    assert set(metric_cols) | set(param_cols) == names
    assert written.count() == wide_map.count() == K.run_state(spark, root).count()
    assert dict(written.dtypes)[metric_cols[0]] == "double" and dict(written.dtypes)[param_cols[0]] == "string"


def test_refresh_models_table_column_order(spark, root):
    table = _name("models")
    M.refresh_models_table(spark, root, table=table)
    cols = spark.table(table).columns
    std = cols[:8]
    rest = cols[8:]
    params = [c for c in rest if c.startswith("param_")]
    metrics = rest[:len(rest) - len(params)]
    assert std == ["model_id", "model_name", "catalog_name", "schema_name", "creation_timestamp",
                   "last_updated_timestamp", "user_id", "description"]
    assert rest[len(metrics):] == sorted(params)
    keys = M.observed_model_keys(spark, root).where("kind = 'metric'").collect()
    dataset_cols = sorted({f"{r['dataset_name']}_{r['key']}" for r in keys if r["dataset_name"] is not None})
    general_cols = sorted({r["key"] for r in keys if r["dataset_name"] is None})
    assert metrics == dataset_cols + general_cols


def test_refresh_jobs_report_writes_three_tables(spark, root):
    flat, stats, recent = _name("jf"), _name("js"), _name("jr")
    out = J.refresh_jobs_report(spark, root, flat, stats, recent)
    assert rows_of_spark(out) == rows_of_spark(J.jobs_flat(spark, root))
    assert rows_of_spark(spark.table(stats)) == rows_of_spark(J.job_stats(spark, root))
    assert rows_of_spark(spark.table(recent)) == rows_of_spark(J.recent_job_runs(spark, root))


def test_compact_metric_log_keeps_latest_metrics(spark, root):
    table, records = _name("compact"), _name("records")
    out = K.compact_metric_log(spark, root, table=table, records_table=records)
    raw = read_table(spark, root, "run_metrics")
    assert out.count() == raw.distinct().count()
    assert rows_of_spark(R.latest_metrics(out)) == rows_of_spark(R.latest_metrics(raw))
    rec = spark.table(records).first()
    assert rec["input_rows"] == raw.count() and rec["output_rows"] == out.count()


def test_validate_registry_splits_clean_and_quarantine(spark, root):
    suffix, quarantine = "_" + uuid.uuid4().hex[:6], _name("quarantine")
    report = G.validate_registry(spark, root, clean_suffix=suffix, quarantine_table=quarantine)
    bad = report.where("NOT valid").count()
    assert spark.table(quarantine).count() == bad
    for name in ("projects", "eol_definitions", "feature_lookups"):
        clean, failed = spark.table(name + suffix), spark.table(f"{quarantine}_{name}")
        raw = read_table(spark, root, name)
        assert failed.where("reason is null").count() == 0
        both = clean.unionByName(failed.drop("reason"))
        assert both.exceptAll(raw).count() == 0 and raw.exceptAll(both).count() == 0
    clean = sum(spark.table(f"{t}{suffix}").count() for t in ("projects", "eol_definitions", "feature_lookups"))
    assert clean + bad == report.count()


@pytest.mark.skipif(not os.path.isdir(data_dir("sf0.1")), reason="needs the larger tables")
def test_label_model_beats_chance(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    table = _name("models")
    scored = T.train_label_model(spark, data_dir("sf0.1"), models_table=table)
    assert scored.count() >= 5000
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score").evaluate(
        scored.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.60
    logged = spark.table(table).first()
    assert logged["metrics"][0]["key"] == "auc" and logged["params"]


def test_second_version_of_a_table_has_its_own_columns(spark):
    name = "refreshed_twice"
    publish_table(spark.createDataFrame([(1, 2.0, 3.0)], "run_id int, metric_a double, metric_b double"), name)
    publish_table(spark.createDataFrame([(1, 2.0, 4.0)], "run_id int, metric_a double, metric_c double"), name)
    assert spark.table(name).columns == ["run_id", "metric_a", "metric_c"]
    assert spark.table(name).first()["metric_c"] == 4.0


def test_training_data_metrics_are_appended_under_new_runs(spark, root):
    table = _name("data_metrics")
    first = T.log_training_data_metrics(spark, root, table=table)
    rows, runs = first.count(), {r[0] for r in first.select("run_id").distinct().collect()}
    second = T.log_training_data_metrics(spark, root, table=table)
    assert rows == second.count() == T.training_data_metrics(spark, root).count() > 0
    assert len(runs) == 1 and spark.table(table).count() == 2 * rows
    assert read_table(spark, root, "run_metrics").where(F.col("run_id").isin(list(runs))).count() == 0


def test_metric_queries_read_further_logs_beside_the_metric_log(spark, root):
    table = _name("data_metrics")
    points = rows_of_spark(T.log_training_data_metrics(spark, root, table=table))
    run = points[0][0]
    newest = {}
    for _, key, value, step, _ in points:
        newest[key] = max(newest.get(key, (-1, None)), (step, value))
    both, alone = K.latest_metrics(spark, root, logs=[table]), K.latest_metrics(spark, root)
    assert {r["key"]: r["value"] for r in both.where(F.col("run_id") == run).collect()} == {k: v for k, (_, v) in newest.items()}
    assert rows_of_spark(both.where(F.col("run_id") != run)) == rows_of_spark(alone)
    for query in (K.metric_curves, K.metric_trend, K.metric_history_stats):
        assert {r["key"] for r in query(spark, root, logs=[table]).where(F.col("run_id") == run).collect()} == set(newest)


def test_rows_are_appended_to_those_of_earlier_sessions(spark):
    name = _name("records")
    earlier = spark.createDataFrame([(1, [("auc", 0.5)])], "id int, metrics array<struct<key: string, value: double>>")
    earlier.write.parquet(f"{warehouse_root(spark)}/{name}")  # the catalog doesn't know this folder
    for i in (2, 3):
        append_rows(earlier.withColumn("id", F.lit(i)), name)
    assert sorted(r["id"] for r in spark.table(name).collect()) == [1, 2, 3]
