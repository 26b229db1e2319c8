"""Job-definition and job-run jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import jobs as J
from ..sinks.publish import publish_tables
from ..sources.tables import read_table
from . import use_utc


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def jobs_flat(spark: SparkSession, root: str) -> DataFrame:
    """Every job definition as twelve flat columns, with defaults for missing settings."""
    return J.jobs_flat(_read(spark, root, "jobs"))


def job_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row: all jobs and those scheduled, continuous, notifying by email and by webhook."""
    return J.job_stats(J.jobs_flat(_read(spark, root, "jobs")))


def job_concurrency_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Per job: the most runs active at once, since when, and how long they exceeded the job's own limit."""
    return J.concurrency_peaks(_read(spark, root, "jobs"), _read(spark, root, "job_runs"))


def job_run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct job runs with their state flattened and duration in seconds."""
    return J.job_run_durations(_read(spark, root, "job_runs"))


def recent_job_runs(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most recent runs of every job, ranked; jobs without runs keep one empty row."""
    out = J.recent_job_runs(_read(spark, root, "jobs"), _read(spark, root, "job_runs"), k)
    return out.withColumn("rank", F.col("rank").cast("int"))


def job_health(spark: SparkSession, root: str) -> DataFrame:
    """Per job: total, finished, succeeded and failed runs, success rate and last failure."""
    return J.job_health(_read(spark, root, "jobs"), _read(spark, root, "job_runs"))


def orphan_job_runs(spark: SparkSession, root: str) -> DataFrame:
    """Job ids that appear in job runs but not in the job table, with run counts and start range."""
    return J.orphan_job_runs(_read(spark, root, "jobs"), _read(spark, root, "job_runs"))


def job_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per job: exact count of run durations and approximate median and 95th percentile."""
    return J.job_duration_percentiles(_read(spark, root, "job_runs"))


def job_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per job: failed runs since its last success, when that success started, and when the streak began."""
    return J.failure_streaks(_read(spark, root, "jobs"), _read(spark, root, "job_runs"))


def refresh_jobs_report(spark: SparkSession, root: str, flat_table: str = "jobs_flat",
                        stats_table: str = "job_stats", recent_table: str = "recent_job_runs",
                        k: int = 5, out_root: str | None = None) -> DataFrame:
    """Write the flat job table, the statistics row and the recent-runs table; return the flat table.

    All three are written as new versions before any is switched in.
    """
    jobs = _read(spark, root, "jobs")
    runs = _read(spark, root, "job_runs")
    flat = J.jobs_flat(jobs)
    publish_tables({flat_table: flat, stats_table: J.job_stats(flat),
                    recent_table: J.recent_job_runs(jobs, runs, k).withColumn("rank", F.col("rank").cast("int"))},
                   out_root)
    return spark.table(flat_table)


# Plain-SQL statements of the same results over the raw tables (DuckDB dialect) --------------

JOB_CONCURRENCY_PEAKS_SQL = """
WITH r AS (SELECT DISTINCT job_id, run_id, start_time, end_time FROM job_runs WHERE start_time <> 0 AND end_time <> 0 AND end_time > start_time),
 c AS (SELECT job_id, moment, sum(change) AS change FROM (SELECT job_id, start_time AS moment, 1 AS change FROM r UNION ALL SELECT job_id, end_time, -1 FROM r) GROUP BY ALL),
 a AS (SELECT job_id, moment, sum(change) OVER w AS active, lead(moment) OVER w AS ended FROM c WINDOW w AS (PARTITION BY job_id ORDER BY moment)),
 p AS (SELECT a.job_id, max(active) AS peak, sum(CASE WHEN active > settings.max_concurrent_runs THEN ended - moment ELSE 0 END) AS beyond
       FROM a JOIN jobs USING (job_id) GROUP BY 1)
SELECT j.job_id, CAST(coalesce(p.peak, 0) AS BIGINT) AS peak_runs,
       (SELECT make_timestamp(min(moment) * 1000) FROM a WHERE a.job_id = j.job_id AND a.active = p.peak) AS peak_start,
       j.settings.max_concurrent_runs, CASE WHEN j.settings.max_concurrent_runs IS NOT NULL THEN coalesce(p.beyond, 0) / 1000 END AS seconds_over_limit
FROM jobs j LEFT JOIN p ON p.job_id = j.job_id
"""

JOBS_FLAT_SQL = """
SELECT job_id,
  coalesce(nullif(settings.name, ''), 'Unnamed Job') AS job_name,
  epoch_ms(nullif(created_time, 0)) AS created_time,
  creator_user_name,
  settings.run_as.user_name AS run_as_user_name,
  settings.max_concurrent_runs AS max_concurrent_runs,
  settings.timeout_seconds AS timeout_seconds,
  settings.schedule.quartz_cron_expression AS schedule,
  settings.email_notifications IS NOT NULL AS email_notifications,
  settings.webhook_notifications IS NOT NULL AS webhook_notifications,
  coalesce(settings.continuous.enabled, false) AS continuous,
  CASE WHEN cardinality(settings.tags) > 0
       THEN to_json(map_from_entries(list_sort(map_entries(settings.tags))))::VARCHAR END AS tags
FROM jobs
"""

JOB_STATS_SQL = f"""
WITH f AS ({JOBS_FLAT_SQL})
SELECT count(*) AS total_jobs, count_if(schedule IS NOT NULL) AS scheduled_jobs,
       count_if(continuous) AS continuous_jobs, count_if(email_notifications) AS email_jobs,
       count_if(webhook_notifications) AS webhook_jobs
FROM f
"""

JOB_RUN_DURATIONS_SQL = """
SELECT job_id, run_id, run_name, state.life_cycle_state AS life_cycle_state,
       state.result_state AS result_state,
       epoch_ms(nullif(start_time, 0)) AS start_time, epoch_ms(nullif(end_time, 0)) AS end_time,
       CASE WHEN start_time IS NOT NULL AND start_time <> 0 AND end_time IS NOT NULL AND end_time <> 0
            THEN (end_time - start_time) / 1000.0 END AS duration_seconds
FROM (SELECT DISTINCT * FROM job_runs)
"""

RECENT_JOB_RUNS_SQL = f"""
WITH f AS ({JOBS_FLAT_SQL}),
 r AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY start_time DESC NULLS LAST, run_id DESC) AS rk
       FROM (SELECT DISTINCT * FROM job_runs))
SELECT f.job_id, f.job_name, coalesce(f.schedule, 'Manual') AS schedule, r.run_id, CAST(r.rk AS INTEGER) AS rank,
       CASE WHEN r.run_id IS NOT NULL AND r.state IS NULL THEN 'UNKNOWN' ELSE r.state.life_cycle_state END
         AS life_cycle_state,
       CASE WHEN r.run_id IS NOT NULL AND r.state IS NULL THEN 'UNKNOWN' ELSE r.state.result_state END
         AS result_state,
       epoch_ms(nullif(r.start_time, 0)) AS start_time, epoch_ms(nullif(r.end_time, 0)) AS end_time
FROM f LEFT JOIN r ON r.job_id = f.job_id AND r.rk <= 5
"""

JOB_HEALTH_SQL = f"""
WITH f AS ({JOBS_FLAT_SQL}),
 r AS (SELECT job_id, state.result_state AS rs, start_time FROM (SELECT DISTINCT * FROM job_runs)),
 a AS (SELECT job_id, count(*) AS total_runs, count(rs) AS finished_runs,
              count_if(rs = 'SUCCESS') AS succeeded_runs, count_if(rs IN ('FAILED', 'TIMEDOUT')) AS failed_runs,
              max(start_time) FILTER (WHERE rs IN ('FAILED', 'TIMEDOUT') AND start_time <> 0) AS lf
       FROM r GROUP BY job_id)
SELECT f.job_id, f.job_name, coalesce(a.total_runs, 0) AS total_runs, coalesce(a.finished_runs, 0) AS finished_runs,
       coalesce(a.succeeded_runs, 0) AS succeeded_runs, coalesce(a.failed_runs, 0) AS failed_runs,
       a.succeeded_runs / nullif(a.finished_runs, 0) AS success_rate, epoch_ms(a.lf) AS last_failure
FROM f LEFT JOIN a USING (job_id)
"""

JOB_FAILURE_STREAKS_SQL = f"""
WITH f AS ({JOBS_FLAT_SQL}),
 r AS (SELECT job_id, start_time, state.result_state AS rs FROM (SELECT DISTINCT * FROM job_runs)
       WHERE start_time IS NOT NULL AND start_time <> 0),
 ok AS (SELECT job_id, max(start_time) AS last_ok FROM r WHERE rs = 'SUCCESS' GROUP BY job_id),
 st AS (SELECT r.job_id, count(*) AS n, min(r.start_time) AS first_fail
        FROM r LEFT JOIN ok USING (job_id)
        WHERE r.rs IN ('FAILED', 'TIMEDOUT') AND (ok.last_ok IS NULL OR r.start_time > ok.last_ok)
        GROUP BY r.job_id)
SELECT f.job_id, f.job_name, coalesce(st.n, 0) AS failures_since_success, epoch_ms(ok.last_ok) AS last_success,
       epoch_ms(st.first_fail) AS streak_started
FROM f LEFT JOIN ok USING (job_id) LEFT JOIN st USING (job_id)
"""

ORPHAN_JOB_RUNS_SQL = """
SELECT job_id, count(*) AS run_count,
       epoch_ms(min(nullif(start_time, 0))) AS first_start, epoch_ms(max(nullif(start_time, 0))) AS last_start
FROM (SELECT DISTINCT * FROM job_runs)
WHERE job_id NOT IN (SELECT job_id FROM jobs)
GROUP BY job_id
"""
