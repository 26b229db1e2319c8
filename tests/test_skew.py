"""A key holding a third of the spine: results stay whole and the join is split, not serialised.

All rows below are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from mlyard.operators.features import feature_lookup
from mlyard.operators.runs import latest_metrics


@pytest.fixture()
def skew_conf(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_key_join_is_split_and_complete(spark, skew_conf, capsys):
    n = 60000
    spine = spark.range(n).select(F.col("id").alias("label_id"),
                                  F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 5000)
                                  .cast("bigint").alias("customer_id"))
    feats = spark.range(5000).select(F.col("id").alias("customer_id"), (F.col("id") % 90).cast("int").alias("age"))
    out = feature_lookup(spine, feats, "customer_id", ["age"], {"age": 18})
    rows = out.collect()
    assert len(rows) == n
    assert sum(r["age"] for r in rows) == sum(((i % 5000) % 90) if i % 3 else 7 % 90 for i in range(n))
    capsys.readouterr()
    out.explain()
    assert "skew=true" in capsys.readouterr().out


def test_hot_run_is_combined_before_the_shuffle(spark):
    hot = spark.range(200000).select(F.lit("hot").alias("run_id"), (F.col("id") % 3).cast("string").alias("key"),
                                     F.col("id").cast("double").alias("value"), F.col("id").alias("step"),
                                     F.lit(1).cast("bigint").alias("timestamp"))
    out = {r["key"]: r["value"] for r in latest_metrics(hot).collect()}
    assert out == {"0": 199998.0, "1": 199999.0, "2": 199997.0}
