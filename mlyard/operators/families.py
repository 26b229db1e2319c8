"""Groups of nested runs, found by following parent tags to the top run.

A run names its parent in a tag.  Each round replaces every run's pointer by
its pointer's pointer, so the distance covered doubles: a chain of 10,000 runs
takes 14 rounds.  A run that is d steps from its top run finishes in round
log2(d) + 1, and has runs at every smaller distance above it; a round in which
no run finishes therefore leaves only runs whose parents lead into a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import is_finite

PARENT_TAG = "parent_run"


def parent_links(state: DataFrame, tag: str = PARENT_TAG) -> DataFrame:
    """(run_id, parent_run_id) of the runs whose tag names a known run."""
    named = state.select("run_id", F.try_element_at("tags", F.lit(tag)).alias("parent_run_id")).where("parent_run_id is not null")
    return named.join(state.select(F.col("run_id").alias("parent_run_id")), "parent_run_id", "left_semi").select("run_id", "parent_run_id")


def climb(links: DataFrame) -> DataFrame:
    """(run_id, root_run_id, depth) for every run in `links` (run_id, parent_run_id) that reaches a top run.

    `links` has one row per run.  Each round is checkpointed, so a lost
    executor repeats one round at most.
    """
    links = links.select("run_id", F.col("parent_run_id").alias("up"), F.lit(1).alias("depth"), F.lit(False).alias("top")).checkpoint()
    finished = 0
    while True:
        above = links.select(F.col("run_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("top").alias("next_top"))
        moved = links.where("not top").join(above, "up", "left").select(
            "run_id", F.coalesce("next", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("next_top", F.lit(True)).alias("top"))  # a run without a link is a top run
        links = links.where("top").unionByName(moved).checkpoint()
        before, finished = finished, links.where("top").count()
        if finished == before:
            return links.where("top").select("run_id", F.col("up").alias("root_run_id"), "depth")


def run_families(state: DataFrame, tag: str = PARENT_TAG) -> DataFrame:
    """Each run with its parent, its top run, the steps to it, and the size of the family.

    A run without a known parent is its own top run.  Runs whose parents
    lead into a loop have none: their last three columns are NULL.
    """
    links = parent_links(state, tag).checkpoint()
    climbed = climb(links)
    child = F.col("parent_run_id").isNotNull()
    runs = state.select("run_id").join(links, "run_id", "left").join(climbed, "run_id", "left").select(
        "run_id", "parent_run_id", F.when(child, F.col("root_run_id")).otherwise(F.col("run_id")).alias("root_run_id"),
        F.when(child, F.col("depth")).otherwise(0).alias("depth"))
    # Only families of several runs meet in this join; a run alone is its own family.
    sizes = climbed.groupBy("root_run_id").agg((F.count("*") + 1).alias("family_size"))
    return runs.join(sizes, "root_run_id", "left").select(
        "run_id", "parent_run_id", "root_run_id", "depth", F.when(F.col("root_run_id").isNotNull(), F.coalesce("family_size", F.lit(1))).alias("family_size"))


def sweep_results(families: DataFrame, latest: DataFrame, current: DataFrame, metric: str = "val_loss") -> DataFrame:
    """Per family of several runs: its best run by `metric` (lowest finite latest value) and the parameters that were varied.

    A parameter is varied if the family's runs have two different current
    values for it.  best_params holds the best run's values of these.
    """
    members = families.where("family_size > 1").select("run_id", "root_run_id", "family_size").checkpoint()  # read four times
    scores = latest.where((F.col("key") == metric) & is_finite("value")).select("run_id", "value").join(members, "run_id")
    best = scores.groupBy("root_run_id").agg(F.count("*").alias("scored_runs"), F.min(F.struct("value", "run_id")).alias("best"))
    used = current.select("run_id", "key", "value").join(members.select("run_id", "root_run_id"), "run_id")
    varied = used.groupBy("root_run_id", "key").agg((F.min("value") != F.max("value")).alias("varied")).where("varied").drop("varied")
    chosen = used.join(best.select(F.col("best.run_id").alias("run_id")), "run_id", "left_semi").select("root_run_id", "key", F.struct("key", "value").alias("setting"))
    params = varied.join(chosen, ["root_run_id", "key"], "left").groupBy("root_run_id").agg(
        F.sort_array(F.collect_list("key")).alias("varied_params"), F.map_from_entries(F.collect_list("setting")).alias("best_params"))
    groups = members.groupBy("root_run_id").agg(F.max("family_size").alias("runs"))
    return groups.join(best, "root_run_id", "left").join(params, "root_run_id", "left").select(
        "root_run_id", "runs", F.coalesce("scored_runs", F.lit(0)).alias("scored_runs"), F.col("best.run_id").alias("best_run_id"), F.col("best.value").alias("best_value"),
        F.coalesce("varied_params", F.array().cast("array<string>")).alias("varied_params"), F.coalesce("best_params", F.create_map().cast("map<string,string>")).alias("best_params"))
