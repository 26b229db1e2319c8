"""Every job whose result can be stated in plain SQL agrees with that SQL run in DuckDB."""

import pytest

from conftest import assert_same_rows
from mlyard.plans import jobs as J
from mlyard.plans import models as M
from mlyard.plans import registry as G
from mlyard.plans import tracking as K
from mlyard.plans import training as T

CASES = [
    (T.feature_lookup, T.FEATURE_LOOKUP_SQL),
    (T.feature_lookup_defaults, T.FEATURE_LOOKUP_DEFAULTS_SQL),
    (T.training_set_lookups, T.FEATURE_LOOKUP_DEFAULTS_SQL),
    (T.feature_coverage, T.FEATURE_COVERAGE_SQL),
    (T.label_rate_by_tier, T.LABEL_RATE_BY_TIER_SQL),
    (T.late_label_report, T.LATE_LABEL_REPORT_SQL),
    (T.training_data_metrics, T.TRAINING_DATA_METRICS_SQL),
    (T.feature_signal_report, T.FEATURE_SIGNAL_REPORT_SQL),
    (T.build_page_view_features, T.PAGE_VIEW_FEATURES_SQL),
    (T.split_rows, T.SPLIT_ROWS_SQL),
    (T.feature_leakage_report, T.FEATURE_LEAKAGE_REPORT_SQL),
    (K.run_state, K.RUN_STATE_SQL),
    (K.run_families, K.RUN_FAMILIES_SQL),
    (K.sweep_results, K.SWEEP_RESULTS_SQL),
    (K.metric_curves, K.METRIC_CURVES_SQL),
    (K.latest_metrics, K.LATEST_METRICS_SQL),
    (K.current_params, K.CURRENT_PARAMS_SQL),
    (K.metric_trend, K.METRIC_TREND_SQL),
    (K.run_info, K.RUN_INFO_SQL),
    (K.format_run_times, K.FORMAT_RUN_TIMES_SQL),
    (K.pivot_run_metrics, K.PIVOT_RUN_METRICS_SQL),
    (K.pivot_run_params, K.PIVOT_RUN_PARAMS_SQL),
    (K.runs_wide, K.RUNS_WIDE_SQL),
    (K.runs_for_experiment_names, K.RUNS_FOR_EXPERIMENT_NAMES_SQL),
    (K.wide_column_families, K.WIDE_COLUMN_FAMILIES_SQL),
    (K.metrics_timeline, K.METRICS_TIMELINE_SQL),
    (K.experiment_summary, K.EXPERIMENT_SUMMARY_SQL),
    (K.browse_runs, K.BROWSE_RUNS_SQL),
    (K.best_run_per_experiment, K.BEST_RUN_PER_EXPERIMENT_SQL),
    (K.run_leaderboard, K.RUN_LEADERBOARD_SQL),
    (K.param_effect_summary, K.PARAM_EFFECT_SUMMARY_SQL),
    (K.metric_history_stats, K.METRIC_HISTORY_STATS_SQL),
    (K.top_logging_runs, K.TOP_LOGGING_RUNS_SQL),
    (K.run_duration_by_experiment, K.RUN_DURATION_BY_EXPERIMENT_SQL),
    (K.approx_active_runs_per_day, K.APPROX_ACTIVE_RUNS_PER_DAY_SQL),
    (K.stale_running_runs, K.STALE_RUNNING_RUNS_SQL),
    (K.param_sweep_summary, K.PARAM_SWEEP_SUMMARY_SQL),
    (K.run_event_anomalies, K.RUN_EVENT_ANOMALIES_SQL),
    (M.model_info, M.MODEL_INFO_SQL),
    (M.model_metric_entries, M.MODEL_METRIC_ENTRIES_SQL),
    (M.model_metric_history, M.MODEL_METRIC_HISTORY_SQL),
    (M.observed_model_keys, M.OBSERVED_MODEL_KEYS_SQL),
    (M.pivot_model_metrics, M.PIVOT_MODEL_METRICS_SQL),
    (M.pivot_model_params, M.PIVOT_MODEL_PARAMS_SQL),
    (M.dataset_metrics_summary, M.DATASET_METRICS_SUMMARY_SQL),
    (M.best_model_per_dataset_metric, M.BEST_MODEL_PER_DATASET_METRIC_SQL),
    (M.model_source_runs, M.MODEL_SOURCE_RUNS_SQL),
    (J.jobs_flat, J.JOBS_FLAT_SQL),
    (J.job_concurrency_peaks, J.JOB_CONCURRENCY_PEAKS_SQL),
    (J.job_stats, J.JOB_STATS_SQL),
    (J.job_run_durations, J.JOB_RUN_DURATIONS_SQL),
    (J.recent_job_runs, J.RECENT_JOB_RUNS_SQL),
    (J.job_health, J.JOB_HEALTH_SQL),
    (J.orphan_job_runs, J.ORPHAN_JOB_RUNS_SQL),
    (J.job_failure_streaks, J.JOB_FAILURE_STREAKS_SQL),
    (G.registry_listing, G.REGISTRY_LISTING_SQL),
    (G.feature_lookup_listing, G.FEATURE_LOOKUP_LISTING_SQL),
    (G.dataset_registry_listing, G.DATASET_REGISTRY_LISTING_SQL),
    (G.training_notebook_check, G.TRAINING_NOTEBOOK_CHECK_SQL),
    (G.newest_projects, G.NEWEST_PER_KEY_SQL),
    (G.clean_lookup_features, G.CLEAN_LOOKUP_FEATURES_SQL),
    (G.lookup_add_table, G.LOOKUP_ADD_TABLE_SQL),
    (G.lookup_remove_at, G.LOOKUP_REMOVE_AT_SQL),
    (G.lookup_lineage, G.LOOKUP_LINEAGE_SQL),
    (G.validate_registry, G.VALIDATE_REGISTRY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)
