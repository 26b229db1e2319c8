"""Readers: declared schemas, views over the raw tables, and streams that pick up new files."""

import tempfile

from pyspark.sql import functions as F

from mlyard.sources import SCHEMAS, read_table, register_views, stream_table


def test_read_table_uses_the_declared_schema(spark, root):
    for name in ["run_events", "jobs", "logged_models", "training_labels"]:
        assert read_table(spark, root, name).schema == SCHEMAS[name]


def test_registered_views_answer_sql(spark, root):
    register_views(spark, root, "experiments", "run_events")
    n = spark.sql("SELECT count(*) FROM run_events r JOIN experiments e USING (experiment_id)").first()[0]
    assert n > 0


def test_stream_picks_up_files_added_later(spark, root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    metrics = read_table(spark, root, "run_metrics")
    metrics.where(F.col("key") == "loss").write.parquet(f"{folder}/part=1")
    seen = []

    def collect(batch, _):
        seen.append(batch.count())

    src = stream_table(spark, folder, "run_metrics")
    ckpt = f"{folder}_ckpt"
    q = src.writeStream.foreachBatch(collect).option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    q.awaitTermination()
    metrics.where(F.col("key") != "loss").write.parquet(f"{folder}/part=2")
    q = src.writeStream.foreachBatch(collect).option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    q.awaitTermination()
    assert sum(seen) == metrics.count()
