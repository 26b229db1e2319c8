"""Jobs without a plain-SQL statement, checked against brute-force versions and round trips."""

import math
import uuid

from pyspark.sql import functions as F

from conftest import rows_of_spark
from mlyard.operators.models import STANDARD_COLUMNS
from mlyard.operators.wide import gather
from mlyard.plans import jobs as J
from mlyard.plans import models as M
from mlyard.plans import tracking as K
from mlyard.sources.tables import read_table


def _rank_ok(values, q, got):
    """`got` occurs in `values` and its rank is within 1% of n (at least 1) of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


def test_metric_value_percentiles_ranks(spark, root):
    out = {r["key"]: r for r in K.metric_value_percentiles(spark, root).collect()}
    raw = read_table(spark, root, "run_metrics").select("key", "value").collect()
    by_key = {}
    for r in raw:
        v = r["value"]
        if v is not None and not math.isnan(v) and not math.isinf(v):
            by_key.setdefault(r["key"], []).append(v)
    assert set(out) == set(by_key)
    for key, vals in by_key.items():
        assert out[key]["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, q, out[key][col]), (key, col)


def test_job_duration_percentiles_ranks(spark, root):
    out = {r["job_id"]: r for r in J.job_duration_percentiles(spark, root).collect()}
    durations = {}
    for r in J.job_run_durations(spark, root).where(F.col("duration_seconds").isNotNull()).collect():
        durations.setdefault(r["job_id"], []).append(r["duration_seconds"])
    assert set(out) == set(durations)
    for job, vals in durations.items():
        assert out[job]["n_runs"] == len(vals)
        assert _rank_ok(vals, 0.5, out[job]["p50_seconds"]) and _rank_ok(vals, 0.95, out[job]["p95_seconds"])


def test_experiment_runs_view_is_the_filtered_run_table(spark, root):
    exps = read_table(spark, root, "experiments").collect()
    wide = K.runs_wide(spark, root)
    for e in exps:
        view = K.experiment_runs_view(spark, root, e["name"])
        assert rows_of_spark(view) == rows_of_spark(wide.where(F.col("experiment_id") == e["experiment_id"]))
    assert K.experiment_runs_view(spark, root, "no such experiment " + uuid.uuid4().hex).count() == 0


def test_models_for_experiment_is_the_filtered_model_table(spark, root):
    exps = read_table(spark, root, "experiments").collect()
    models = read_table(spark, root, "logged_models")
    info = M.model_info(spark, root)
    for e in exps:
        ids = models.where(F.col("experiment_id") == e["experiment_id"]).select("model_id")
        assert rows_of_spark(M.models_for_experiment(spark, root, e["name"])) == \
            rows_of_spark(info.join(ids, "model_id", "left_semi"))


def test_refresh_runs_table_round_trips(spark, root):
    table = f"runs_{uuid.uuid4().hex[:8]}"
    wide_map = K.refresh_runs_table(spark, root, table=table)
    written = spark.table(table)
    metric_cols = [c for c in written.columns if c.startswith("metric_")]
    param_cols = [c for c in written.columns if c.startswith("param_")]
    back = gather(written, K.STANDARD_RUN_COLUMNS, [("metrics", metric_cols), ("params", param_cols)])
    assert rows_of_spark(back) == rows_of_spark(wide_map)
    assert rows_of_spark(wide_map) == rows_of_spark(K.runs_wide(spark, root))


def test_refresh_models_table_round_trips(spark, root):
    table = f"models_{uuid.uuid4().hex[:8]}"
    wide_map = M.refresh_models_table(spark, root, table=table)
    written = spark.table(table)
    extra = written.columns[len(STANDARD_COLUMNS):]
    param_cols = [c for c in extra if c.startswith("param_")]
    metric_cols = [c for c in extra if c not in param_cols]
    back = gather(written, STANDARD_COLUMNS, [("metrics", metric_cols), ("params", param_cols)])
    assert rows_of_spark(back) == rows_of_spark(wide_map)


def test_label_rate_matches_a_brute_force_count(spark, root):
    from mlyard.plans import training as T
    got = {r["membership_tier"]: (r["rows"], r["positive_rows"]) for r in T.label_rate_by_tier(spark, root).collect()}
    want = {}
    for r in T.feature_lookup_defaults(spark, root).select("membership_tier", "label").collect():
        rows, pos = want.get(r[0], (0, 0))
        want[r[0]] = (rows + 1, pos + (1 if r[1] == 1 else 0))
    assert got == want
