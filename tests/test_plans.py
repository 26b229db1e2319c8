"""Physical plans: no Python evaluation, no cartesian products, filters and pruning reach the scans."""

import pytest

from mlyard.plans import jobs as J
from mlyard.plans import models as M
from mlyard.plans import registry as G
from mlyard.plans import tracking as K
from mlyard.plans import training as T

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]

READ_ONLY_JOBS = [
    T.feature_lookup, T.feature_lookup_defaults, T.training_set_lookups, T.split_rows, T.feature_coverage,
    T.label_rate_by_tier, T.late_label_report, T.feature_leakage_report,
    K.run_state, K.latest_metrics, K.current_params, K.metric_trend, K.run_info, K.format_run_times, K.pivot_run_metrics,
    K.pivot_run_params, K.runs_wide, K.wide_column_families, K.metrics_timeline, K.experiment_summary,
    K.best_run_per_experiment, K.run_leaderboard, K.param_effect_summary, K.metric_history_stats,
    K.top_logging_runs, K.run_duration_by_experiment, K.approx_active_runs_per_day, K.metric_value_percentiles,
    K.stale_running_runs, K.run_event_anomalies, K.param_sweep_summary,
    M.model_info, M.model_metric_entries, M.observed_model_keys, M.pivot_model_metrics, M.pivot_model_params,
    M.dataset_metrics_summary, M.best_model_per_dataset_metric, M.model_source_runs,
    J.jobs_flat, J.job_stats, J.job_run_durations, J.recent_job_runs, J.job_health, J.orphan_job_runs,
    J.job_duration_percentiles, J.job_failure_streaks,
    G.newest_projects, G.lookup_lineage, G.clean_lookup_features, G.lookup_add_table, G.lookup_remove_at,
]


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def sf_root():
    from conftest import data_dir
    return data_dir("sf0.01")


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_plan_stays_in_the_jvm_without_cross_products(spark, sf_root, capsys, job):
    text = plan_text(job(spark, sf_root), capsys)
    found = [op for op in FORBIDDEN if op in text]
    assert not found, found


def test_metric_key_filter_reaches_the_scan(spark, sf_root, capsys):
    text = plan_text(K.best_run_per_experiment(spark, sf_root), capsys)
    assert "EqualTo(key,val_loss)" in text


def test_nested_columns_are_pruned(spark, sf_root, capsys):
    text = plan_text(J.job_stats(spark, sf_root), capsys)
    scan = [line for line in text.splitlines() if "ReadSchema" in line and "settings" in line][0]
    assert "creator_user_name" not in scan and "run_as" not in scan and "timeout_seconds" not in scan


def test_recent_runs_limit_before_the_shuffle(spark, sf_root, capsys):
    text = plan_text(J.recent_job_runs(spark, sf_root), capsys)
    assert "WindowGroupLimit" in text


def test_log_reductions_aggregate_partially(spark, sf_root, capsys):
    text = plan_text(K.latest_metrics(spark, sf_root), capsys)
    assert "partial_max_by" in text


def test_metric_scan_reads_only_needed_columns(spark, sf_root, capsys):
    text = plan_text(K.top_logging_runs(spark, sf_root), capsys)
    scans = [line for line in text.splitlines() if "ReadSchema" in line and "run_id" in line]
    assert scans and all("value" not in s and "timestamp" not in s for s in scans)


def test_spine_join_keeps_only_selected_features(spark, sf_root, capsys):
    text = plan_text(T.feature_lookup_defaults(spark, sf_root), capsys)
    feature_scans = [line for line in text.splitlines() if "ReadSchema" in line and "membership_tier" in line]
    assert feature_scans and all("updated_at" not in s for s in feature_scans)
