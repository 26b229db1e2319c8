"""Registry batches in turn, deliveries of text, notebooks of repositories and scores by features."""

import uuid

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from mlyard.plans import registry as G
from mlyard.plans import tracking as K
from mlyard.sinks.publish import OutdatedVersion, current_version, publish_table


def test_batches_chain_and_a_late_one_is_refused(spark):
    table, notes = f"defs_{uuid.uuid4().hex[:8]}", f"batches_{uuid.uuid4().hex[:8]}"
    rows = spark.createDataFrame([(i, 1, f" n{i}", "SELECT 0") for i in range(6)], "id long, project_id long, name string, sql_definition string")
    given = publish_table(rows, table)

    def rename(version, ids, suffix):
        new = spark.read.parquet(version).where(F.col("id").isin(ids)).select("id", F.concat("name", F.lit(suffix)).alias("new"))
        return G.apply_definition_batch(spark, table, version, notes, updates=new, set_columns={"name": "new"})

    first = rename(given, [1, 2], "_a")
    second = rename(first, [2, 3], "_b")
    with pytest.raises(OutdatedVersion):
        rename(first, [4], "_late")
    assert current_version(spark, table) == second
    assert {r["id"]: r["name"] for r in spark.table(table).collect()} == {0: " n0", 1: " n1_a", 2: " n2_a_b", 3: " n3_b", 4: " n4", 5: " n5"}
    assert [r["status"] for r in spark.table(notes).orderBy("at").collect()] == ["published", "published", "refused"]


def test_rows_that_do_not_convert_are_set_aside(spark):
    # A made-up delivery.
    columns = "id string, project_id string, name string, sql_definition string"
    rows = spark.createDataFrame([(" 7 ", "1", "", None), ("x", "y", "a", "b"), ("8", "1.5", "a", "b"), (None, "2", "a", "b")], columns)
    suffix = f"_{uuid.uuid4().hex[:8]}"
    report = G.import_registry_rows(spark, {"eol_definitions": rows}, suffix, f"{suffix}_aside")
    assert sorted(map(tuple, report.collect()), key=str) == sorted([
        ("eol_definitions", " 7 ", True, None), ("eol_definitions", "x", False, "id"), ("eol_definitions", "8", False, "project_id"), ("eol_definitions", None, True, None)], key=str)
    assert rows_of_spark(spark.table(f"eol_definitions{suffix}")) == rows_of_spark(spark.createDataFrame([(7, 1, "", None), (None, 2, "a", "b")], "a long, b long, c string, d string"))
    assert rows_of_spark(spark.table(f"eol_definitions{suffix}_aside").select("id", "reason")) == [("8", "project_id"), ("x", "id")]


def test_notebooks_agree_with_the_notebook_check(spark, root):
    listed = {(r["project_id"], r["path"]) for r in G.project_notebooks(spark, root).collect()}
    for r in G.training_notebook_check(spark, root).where("repository is not null and training_notebook != ''").collect():
        name = r["training_notebook"].removeprefix("notebooks/")
        assert ((r["project_id"], f"notebooks/{name}") in listed) == (r["status"] == "found")


def test_curves_keep_extremes(spark, root):
    curves = K.metric_curves(spark, root, points=5)
    assert curves.groupBy("run_id", "key").count().where("count > 5").count() == 0
    stats = K.metric_history_stats(spark, root)
    whole = curves.groupBy("run_id", "key").agg(F.max("max_value").alias("top"))
    assert whole.count() > 0 and whole.join(stats, ["run_id", "key"]).where("top > max_value").count() == 0
