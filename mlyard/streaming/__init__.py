"""Structured Streaming jobs with checkpointed progress and exactly-once table updates."""

from .jobs import (job_run_daily_report, metric_activity_report, refresh_changed_runs, start_current_params, start_job_run_daily,
                   start_latest_metrics, start_metric_activity, start_run_state, start_training_rows)
from .sinks import ChangeTable, compact_changes, read_changes

__all__ = ["ChangeTable", "compact_changes", "read_changes", "job_run_daily_report", "metric_activity_report", "refresh_changed_runs",
           "start_current_params", "start_job_run_daily", "start_latest_metrics", "start_metric_activity", "start_run_state", "start_training_rows"]
