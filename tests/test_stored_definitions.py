"""Jobs that build what the registry stores: training sets of lookups, registered datasets and spine views."""

import json
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from mlyard.operators import families
from mlyard.plans import training as T
from mlyard.sources.schemas import SCHEMAS

SPINE = "SELECT label_id, customer_id, observed_at, label FROM main.recsys.training_labels"
DAY = datetime(2026, 1, 2)

# A made-up registry: (id, project, name, SQL).
DEFINITIONS = [
    (1, 1, "spine", SPINE), (2, 1, "broken", "SELECT nope FROM main.recsys.training_labels"), (3, 2, "SPINE", SPINE + " WHERE label = 1 -- main.a.b"),
    (4, 9, "lost", SPINE), (5, 3, "no catalog", SPINE), (6, 1, "unknown", "SELECT * FROM ml.fraud.device_signals"),
    (7, 1, "own é", "WITH training_labels AS (SELECT label_id FROM x.y.Training_Labels) SELECT t.label_id FROM training_labels t WHERE 'a.b.c' <> '🙂'"),
    (8, 2, "Spine", "SELEC 1"), (9, 1, "", SPINE), (10, 1, "twice", "SELECT label_id, label_id FROM main.recsys.training_labels"),
]
TABLES = ["ml.recsys.customer_features", " ml.recsys.customer_value\t", "ml_dev.recsys.customer_features"]
LOOKUPS = [(1, 1, 1, "one", TABLES[:1]), (2, 1, 2, "broken spine", TABLES), (3, 1, 3, "two", TABLES), (4, 1, 1, "unknown table", ["a.b.device_signals", *TABLES]),
           (5, 1, None, "no spine", TABLES), (6, 1, 77, "lost spine", TABLES), (7, 1, 1, "two again", TABLES), (8, 1, 1, "none", None)]


def definition(*features, key="customer_id", **defaults):
    return json.dumps([{"table_name": "ml.recsys.customer_features", "feature_names": features, "lookup_key": key, "default_values": defaults}])


def dataset(i, eol, features, materialized=False, share=None, train=None, target="label"):
    return i, 1, " Set A", eol, features, "hash", share, materialized, train, train and "old_eval", target


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("registry"))
    labels = [(i, i % 5, DAY, i % 2, DAY) for i in range(200)]
    rows = {
        "projects": [(1, "a", "", "main", "s", "", ""), (2, "b", "", "Main", "S", "", ""), (3, "c", "", "", "s", "", "")],
        "eol_definitions": DEFINITIONS, "feature_lookups": LOOKUPS, "training_labels": [*labels, labels[0]],
        "customer_features": [(0, "gold", None, 7, DAY), (0, "gold", None, 7, DAY), (1, None, 30, None, DAY)],
        "customer_value": [(1, 2.5, 1, "low")], "customer_activity": [],
        "datasets": [dataset(1, 1, definition("age", age=18)), dataset(2, 1, definition("age"), True, train="set_a_1_train"), dataset(3, 1, definition("retired")),
                     dataset(4, 2, definition("age")), dataset(5, 99, definition("age")), dataset(6, 3, definition("membership_tier")), dataset(7, 1, "no JSON"),
                     dataset(8, 1, definition("age"), target="nope"), dataset(9, 1, definition("age", key="nope"))],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_families_of_long_chains_and_loops(spark):
    parents = {i: i - 1 for i in range(1, 3000)} | {5000: 5001, 5001: 5002, 5002: 5000, 5003: 5001, 6000: 6000, 7000: 9999} | {i: 0 for i in range(8000, 8400)}
    ids = {*parents, 0, 5001, 5002}
    state = spark.createDataFrame([(str(i), {"parent_run": str(parents[i])} if i in parents else None) for i in sorted(ids)], "run_id string, tags map<string,string>")
    found = {int(r["run_id"]): tuple(r)[1:] for r in families.run_families(state).collect()}
    assert found[2999] == ("2998", "0", 2999, 3400) and found[0] == (None, "0", 0, 3400) and found[8001] == ("0", "0", 1, 3400)
    assert found[5003] == ("5001", None, None, None) and found[6000] == ("6000", None, None, None) and found[7000] == (None, "7000", 0, 1)
    assert len(found) == len(ids)


def test_families_without_parents(spark):
    state = spark.createDataFrame([("a", {"x": "b"}), ("b", None)], "run_id string, tags map<string,string>")
    assert rows_of_spark(families.run_families(state)) == [("a", None, "a", 0, 1), ("b", None, "b", 0, 1)]
    assert families.run_families(state.where(F.lit(False))).count() == 0
