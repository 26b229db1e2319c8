"""Job-definition and job-run analytics.

Job definitions are nested structs with optional levels; flattening uses
struct field access, which yields NULL whenever an enclosing level is
NULL, plus explicit defaults.  Job runs are skewed (a few jobs own most
runs), so per-job results are computed with partial aggregates or with a
window top-k that Spark limits per partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import tags_text
from ..functions.time import epoch_ms_day, from_epoch_ms

FAILED_RESULTS = ["FAILED", "TIMEDOUT"]
SALTS = 64  # parts over which the runs of one job are dealt

FLAT_COLUMNS = ["job_id", "job_name", "created_time", "creator_user_name", "run_as_user_name",
                "max_concurrent_runs", "timeout_seconds", "schedule", "email_notifications",
                "webhook_notifications", "continuous", "tags"]


def jobs_flat(jobs: DataFrame) -> DataFrame:
    """Twelve flat columns per job, with defaults for missing settings.

    A NULL or empty name is 'Unnamed Job'; notification flags test for
    presence (an empty map counts); absent `continuous` is false; tags
    become key-sorted JSON text, NULL when empty.
    """
    s = F.col("settings")
    return jobs.select(
        "job_id",
        F.coalesce(F.nullif(s["name"], F.lit("")), F.lit("Unnamed Job")).alias("job_name"),
        from_epoch_ms("created_time").alias("created_time"),
        "creator_user_name",
        s["run_as"]["user_name"].alias("run_as_user_name"),
        s["max_concurrent_runs"].alias("max_concurrent_runs"),
        s["timeout_seconds"].alias("timeout_seconds"),
        s["schedule"]["quartz_cron_expression"].alias("schedule"),
        s["email_notifications"].isNotNull().alias("email_notifications"),
        s["webhook_notifications"].isNotNull().alias("webhook_notifications"),
        F.coalesce(s["continuous"]["enabled"], F.lit(False)).alias("continuous"),
        tags_text(s["tags"]).alias("tags"))


def job_stats(flat: DataFrame) -> DataFrame:
    """Exactly one row: all, scheduled, continuous, email- and webhook-notifying jobs."""
    return flat.agg(F.count(F.lit(1)).alias("total_jobs"),
                    F.count_if(F.col("schedule").isNotNull()).alias("scheduled_jobs"),
                    F.count_if(F.col("continuous")).alias("continuous_jobs"),
                    F.count_if(F.col("email_notifications")).alias("email_jobs"),
                    F.count_if(F.col("webhook_notifications")).alias("webhook_jobs"))


def distinct_runs(job_runs: DataFrame) -> DataFrame:
    """Job runs with exact repeats removed (repeated rows share their run_id)."""
    return job_runs.dropDuplicates(["run_id"])


def _duration():
    s, e = F.col("start_time"), F.col("end_time")
    ok = s.isNotNull() & (s != 0) & e.isNotNull() & (e != 0)
    return F.when(ok, (e - s) / F.lit(1000.0))


def job_run_durations(job_runs: DataFrame) -> DataFrame:
    """Flattened run state, start/end timestamps (NULL for NULL or 0) and duration in seconds."""
    return distinct_runs(job_runs).select(
        "job_id", "run_id", "run_name",
        F.col("state")["life_cycle_state"].alias("life_cycle_state"),
        F.col("state")["result_state"].alias("result_state"),
        from_epoch_ms("start_time").alias("start_time"),
        from_epoch_ms("end_time").alias("end_time"),
        _duration().alias("duration_seconds"))


def recent_job_runs(jobs: DataFrame, job_runs: DataFrame, k: int = 5) -> DataFrame:
    """Up to k most recent runs of every job (ties by larger run_id); jobs without runs kept.

    Ranking uses `dense_rank` over (start_time, run_id), so exact repeated
    rows share a rank and are removed only among the top k.  The rank filter
    is planned as a per-partition group limit ahead of the shuffle: a job
    with millions of runs sends at most k rows per map partition, and the
    raw runs are never shuffled for de-duplication.
    """
    w = Window.partitionBy("job_id").orderBy(F.col("start_time").desc_nulls_last(), F.col("run_id").desc())
    top = (job_runs.withColumn("rank", F.dense_rank().over(w))
           .where(F.col("rank") <= k)
           .dropDuplicates(["run_id"]))
    flat = jobs_flat(jobs).select("job_id", "job_name",
                                  F.coalesce("schedule", F.lit("Manual")).alias("schedule"))
    state = F.col("state")
    return (flat.join(top, "job_id", "left")
            .select("job_id", "job_name", "schedule", "run_id", "rank",
                    F.when(state.isNull() & F.col("run_id").isNotNull(), F.lit("UNKNOWN"))
                    .otherwise(state["life_cycle_state"]).alias("life_cycle_state"),
                    F.when(state.isNull() & F.col("run_id").isNotNull(), F.lit("UNKNOWN"))
                    .otherwise(state["result_state"]).alias("result_state"),
                    from_epoch_ms("start_time").alias("start_time"),
                    from_epoch_ms("end_time").alias("end_time")))


def job_health(jobs: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Per job: total, finished, succeeded and failed runs, success rate and last failure."""
    result = F.col("state")["result_state"]
    failed = result.isin(FAILED_RESULTS)
    s = F.col("start_time")
    per_job = (distinct_runs(job_runs).groupBy("job_id")
               .agg(F.count(F.lit(1)).alias("total_runs"),
                    F.count_if(result.isNotNull()).alias("finished_runs"),
                    F.count_if(result == "SUCCESS").alias("succeeded_runs"),
                    F.count_if(failed).alias("failed_runs"),
                    F.max(F.when(failed & s.isNotNull() & (s != 0), s)).alias("_last_failure")))
    zero = F.lit(0).cast("bigint")
    counts = ["total_runs", "finished_runs", "succeeded_runs", "failed_runs"]
    j = jobs_flat(jobs).select("job_id", "job_name").join(per_job, "job_id", "left")
    return j.select("job_id", "job_name", *[F.coalesce(c, zero).alias(c) for c in counts],
                    (F.col("succeeded_runs") / F.nullif(F.col("finished_runs"), zero)).alias("success_rate"),
                    from_epoch_ms("_last_failure").alias("last_failure"))


def orphan_job_runs(jobs: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Job ids of job_runs with no jobs row: distinct run count and first/last non-zero start."""
    s = F.col("start_time")
    nz = F.when(s != 0, s)
    per_job = (distinct_runs(job_runs).groupBy("job_id")
               .agg(F.count(F.lit(1)).alias("run_count"), F.min(nz).alias("_first"),
                    F.max(nz).alias("_last")))
    return (per_job.join(jobs.select("job_id"), "job_id", "left_anti")
            .select("job_id", "run_count", from_epoch_ms("_first").alias("first_start"),
                    from_epoch_ms("_last").alias("last_start")))


def failure_streaks(jobs: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Per job: failed runs started after its most recent successful run (the current streak).

    The last success per job is one partial aggregate.  The failed runs of a
    job are dealt over SALTS parts, each of which meets a copy of that one
    row, and are counted with another partial aggregate, so a job that owns
    a large share of all runs is no single task.  Runs with other results
    neither count nor break the streak.  Starts of 0 or NULL are ignored.
    """
    result = F.col("state")["result_state"]
    s = F.col("start_time")
    runs = distinct_runs(job_runs).where(s.isNotNull() & (s != 0)).select("job_id", "run_id", "start_time",
                                                                        result.alias("result_state"))
    last_ok = (runs.where(F.col("result_state") == "SUCCESS").groupBy("job_id")
               .agg(F.max("start_time").alias("_last_success")))
    failed = F.col("result_state").isin(FAILED_RESULTS)
    after = F.col("_last_success").isNull() | (F.col("start_time") > F.col("_last_success"))
    salted = last_ok.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = runs.where(failed).withColumn("_salt", F.pmod(F.xxhash64("run_id"), F.lit(SALTS)).cast("int"))
    streak = (dealt.join(salted, ["job_id", "_salt"], "left").where(after)
              .groupBy("job_id").agg(F.count(F.lit(1)).alias("failures_since_success"),
                                     F.min("start_time").alias("_streak_start")))
    flat = jobs_flat(jobs).select("job_id", "job_name")
    return (flat.join(last_ok, "job_id", "left").join(streak, "job_id", "left")
            .select("job_id", "job_name",
                    F.coalesce("failures_since_success", F.lit(0).cast("bigint")).alias("failures_since_success"),
                    from_epoch_ms("_last_success").alias("last_success"),
                    from_epoch_ms("_streak_start").alias("streak_started")))


def job_duration_percentiles(job_runs: DataFrame, quantiles: Sequence[float] = (0.5, 0.95),
                             accuracy: int = 10000) -> DataFrame:
    """Per job: exact count of durations and approximate percentiles (rank error <= n / accuracy)."""
    d = job_run_durations(job_runs).where(F.col("duration_seconds").isNotNull())
    names = [f"p{int(round(q * 100))}_seconds" for q in quantiles]
    agg = d.groupBy("job_id").agg(F.count(F.lit(1)).alias("n_runs"),
                                  F.percentile_approx("duration_seconds", list(quantiles), accuracy).alias("_q"))
    return agg.select("job_id", "n_runs", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def daily_run_counts(job_runs: DataFrame) -> DataFrame:
    """Per (job_id, UTC day of start): distinct runs and failed runs; starts NULL or 0 skipped."""
    s = F.col("start_time")
    runs = (distinct_runs(job_runs.where(s.isNotNull() & (s != 0)))
            .select("job_id", epoch_ms_day("start_time").alias("day"),
                    F.col("state")["result_state"].isin(FAILED_RESULTS).alias("_failed")))
    return runs.groupBy("job_id", "day").agg(F.count(F.lit(1)).alias("runs"),
                                             F.count_if(F.col("_failed")).alias("failed"))


_DAY_MS = 86_400_000


def concurrency_peaks(jobs: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Per job: the most runs active at once, when that was first so, and the seconds with more of them than the job allows.

    A run is active from its start up to its end.  Starts and ends are summed
    to one change for each moment.  Running totals are taken within a job's
    days, from the total at the start of each day, so a job with very many
    runs is dealt over as many tasks as it has days.
    """
    runs = distinct_runs(job_runs).where("start_time != 0 and end_time != 0 and end_time > start_time")
    moments = runs.select("job_id", F.explode(F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")),
                                                      F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change")))).alias("m"))
    changes = (moments.groupBy("job_id", F.col("m.at").alias("at")).agg(F.sum("m.change").alias("change"))
               .withColumn("day", F.expr(f"at div {_DAY_MS}")))
    by_day = Window.partitionBy("job_id").orderBy("day")
    days = changes.groupBy("job_id", "day").agg(F.sum("change").alias("change"), F.min("at").alias("first")).select(
        "job_id", "day", (F.sum("change").over(by_day) - F.col("change")).alias("before"), F.lead("first").over(by_day).alias("next_day"))
    within = Window.partitionBy("job_id", "day").orderBy("at")
    active = changes.join(days, ["job_id", "day"]).select(
        "job_id", "at", (F.col("before") + F.sum("change").over(within)).alias("active"), F.coalesce(F.lead("at").over(within), "next_day").alias("until"))
    limit = jobs.select("job_id", F.col("settings.max_concurrent_runs").alias("max_concurrent_runs"))
    over = F.when(F.col("active") > F.col("max_concurrent_runs"), F.col("until") - F.col("at")).otherwise(0)
    peaks = (active.join(limit, "job_id").groupBy("job_id")
             .agg(F.max(F.struct("active", (-F.col("at")).alias("at"))).alias("peak"), F.sum(over).alias("over")))
    return limit.join(peaks, "job_id", "left").select(
        "job_id", F.coalesce("peak.active", F.lit(0)).alias("peak_runs"), F.timestamp_millis(-F.col("peak.at")).alias("peak_start"), "max_concurrent_runs",
        F.when(F.col("max_concurrent_runs").isNotNull(), F.coalesce("over", F.lit(0)) / 1000).alias("seconds_over_limit"))
