"""Edge cases of the operators on small hand-built tables.

All rows below are made up for the tests.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mlyard.functions import add_table, clean_features, format_epoch_ms, optional_id, remove_at
from mlyard.operators import changes as C
from mlyard.operators import jobs as J
from mlyard.operators import models as M
from mlyard.operators import runs as R
from mlyard.operators.common import number_rows
from mlyard.operators.features import FeatureLookup, coverage, feature_lookup, split, training_set
from mlyard.sources import schemas as S


# Feature lookups ------------------------------------------------------------------------------

@pytest.fixture()
def spine(spark):
    return spark.createDataFrame([(1, 10, 1), (2, 20, 0), (3, None, 1), (4, 30, 1), (5, 30, 0)],
                                 "label_id bigint, customer_id bigint, label int")


@pytest.fixture()
def feats(spark):
    return spark.createDataFrame([(10, "gold", 40, 5), (10, "gold", 40, 5), (30, "silver", None, None)],
                                 "customer_id bigint, membership_tier string, age int, views bigint")


def test_defaults_apply_only_when_key_not_found(spine, feats):
    out = feature_lookup(spine, feats, "customer_id", ["membership_tier", "age", "views"],
                         {"age": 18, "membership_tier": "bronze"})
    rows = {r["label_id"]: (r["membership_tier"], r["age"], r["views"]) for r in out.collect()}
    assert rows == {1: ("gold", 40, 5), 2: ("bronze", 18, None), 3: ("bronze", 18, None),
                    4: ("silver", None, None), 5: ("silver", None, None)}
    assert dict(out.dtypes)["age"] == "int"


def test_repeated_feature_rows_do_not_multiply_spine_rows(spine, feats):
    assert feature_lookup(spine, feats, "customer_id", ["age"]).count() == spine.count()


def test_conflicting_feature_rows_fail(spark, spine):
    bad = spark.createDataFrame([(10, 1), (10, 2)], "customer_id bigint, age int")
    with pytest.raises(Exception, match="two different rows"):
        feature_lookup(spine, bad, "customer_id", ["age"]).collect()


def test_unknown_feature_column_fails(spine, feats):
    with pytest.raises(ValueError, match="lacks column"):
        feature_lookup(spine, feats, "customer_id", ["height"])


def test_same_column_from_two_lookups_fails(spine, feats):
    with pytest.raises(ValueError, match="added twice"):
        training_set(spine, [FeatureLookup(feats, "customer_id", ["age"]),
                             FeatureLookup(feats, "customer_id", ["age"])])


def test_lookups_on_one_table_share_one_join(spine, feats, capsys):
    out = training_set(spine, [FeatureLookup(feats, "customer_id", ["membership_tier"], {"membership_tier": "b"}),
                               FeatureLookup(feats, "customer_id", ["age"], {"age": 18})], target="label")
    capsys.readouterr()
    out.explain()
    assert capsys.readouterr().out.count("LeftOuter") == 1
    assert out.columns == ["label_id", "customer_id", "label", "membership_tier", "age"]


def test_coverage_counts(spine, feats):
    row = coverage(spine, feats, "customer_id", ["age", "views"]).first()
    assert (row["spine_rows"], row["found_rows"], row["missing_rows"], row["distinct_missing_keys"]) == (5, 3, 2, 1)
    assert (row["null_age_rows"], row["null_views_rows"]) == (2, 2)


def test_split_laws(spark):
    ids = spark.range(0, 20000).select(F.col("id").alias("label_id"))
    zero = split(ids, "label_id", 0, 7).where("split = 'eval'").count()
    full = split(ids, "label_id", 100, 7).where("split = 'train'").count()
    assert zero == 0 and full == 0
    low = {r[0] for r in split(ids, "label_id", 20, 7).where("split = 'eval'").collect()}
    high = {r[0] for r in split(ids, "label_id", 35.5, 7).where("split = 'eval'").collect()}
    assert low <= high
    assert abs(len(low) / 20000 - 0.20) < 0.01
    again = {r[0] for r in split(ids.repartition(13), "label_id", 20, 7).where("split = 'eval'").collect()}
    assert again == low


# Runs -----------------------------------------------------------------------------------------

EVENTS = [
    # seq, run, exp, name, status, start, end, tags, type
    (1, "a", "e1", "first", None, 1000, None, {"k": "v"}, "create"),
    (3, "a", None, None, "FINISHED", None, None, None, "update"),
    (2, "a", None, None, "RUNNING", None, 0, None, "update"),
    (4, "a", None, None, "", None, 5000, None, "update"),
    (5, "b", None, None, "FAILED", None, 9000, None, "update"),
    (6, "c", "e2", "zero", "RUNNING", 0, 0, {}, "create"),
    (6, "c", "e2", "zero", "RUNNING", 0, 0, {}, "create"),
]


@pytest.fixture()
def events(spark):
    return spark.createDataFrame(EVENTS, S.RUN_EVENTS)


def test_split_seeds_are_independent(spark):
    for step in (1, 1 << 32):
        ids = spark.range(20000).select((F.col("id") * step).alias("label_id"))
        one, two = ({r[0] for r in split(ids, "label_id", 20, seed).where("split = 'eval'").collect()} for seed in (42, 43))
        assert abs(len(one) - 4000) < 200 and abs(len(two) - 4000) < 200
        assert 0.15 < len(one & two) / len(one) < 0.25


def test_run_state_takes_each_field_from_its_latest_supplier(events):
    state = {r["run_id"]: r for r in R.run_state(events).collect()}
    assert set(state) == {"a", "c"}
    a = state["a"]
    assert (a["experiment_id"], a["run_name"], a["status"], a["start_time"], a["end_time"]) == \
        ("e1", "first", "FINISHED", 1000, 5000)
    assert state["c"]["end_time"] == 0 and state["c"]["tags"] == {}


def test_run_info_zero_times(events):
    info = {r["run_id"]: r for r in R.run_info(R.run_state(events)).collect()}
    assert info["c"]["start_time"] == datetime(1970, 1, 1) and info["c"]["end_time"] is None
    text = {r["run_id"]: r for r in R.run_times_text(R.run_state(events)).collect()}
    assert text["c"]["start_text"] == "N/A" and text["a"]["start_text"] == "1970-01-01 00:00:01"


def test_event_anomalies(events):
    out = {r["run_id"]: r for r in R.event_anomalies(events).collect()}
    assert out["b"]["no_create"] and out["c"]["repeated_events"] == 1 and "a" not in out


def test_latest_metric_ordering(spark):
    rows = [("r", "m", 1.0, 5, 10), ("r", "m", float("inf"), 5, 10), ("r", "m", float("nan"), 5, 10),
            ("r", "n", 2.0, None, 3), ("r", "n", 1.0, 0, 4), ("r", "o", 3.0, 1, None), ("r", "o", 4.0, 1, 0)]
    df = spark.createDataFrame(rows, S.RUN_METRICS)
    out = {r["key"]: r for r in R.latest_metrics(df).collect()}
    assert str(out["m"]["value"]) == "nan"
    assert out["n"]["value"] == 1.0 and out["n"]["timestamp"] == 4
    assert out["o"]["value"] == 4.0


def test_current_params_conflicts(spark):
    rows = [("r", "lr", "0.1", 1), ("r", "lr", "0.2", 2), ("r", "opt", "adam", 3), ("r", "opt", "adam", 3)]
    out = {r["key"]: r for r in R.current_params(spark.createDataFrame(rows, S.RUN_PARAMS)).collect()}
    assert out["lr"]["value"] == "0.2" and out["lr"]["conflicting"]
    assert not out["opt"]["conflicting"]


def test_timeline_drops_nan_and_keeps_names(spark, events):
    state = R.run_state(events)
    latest = spark.createDataFrame([("a", "val_metric_f1", 1.0, 1, 1), ("a", "x", float("nan"), 1, 1),
                                    ("c", "y", float("inf"), 1, 1)], S.RUN_METRICS)
    out = {(r["run_id"], r["metric_name"]) for r in R.metrics_timeline(state, latest).collect()}
    assert out == {("a", "val_metric_f1"), ("c", "y")}


def test_experiment_summary_empty_and_other_status(spark):
    exps = spark.createDataFrame([("e1", "one", None), ("e2", "two", None)], S.EXPERIMENTS)
    state = spark.createDataFrame([("r", "e1", "n", "KILLED", 5, None, None)],
                                  "run_id string, experiment_id string, run_name string, status string, "
                                  "start_time bigint, end_time bigint, tags map<string,string>")
    out = {r["experiment_id"]: r for r in R.experiment_summary(exps, state).collect()}
    assert tuple(out["e1"])[2:6] == (1, 0, 0, 0)
    assert tuple(out["e2"])[2:] == (0, 0, 0, 0, None, None)


def test_key_names_equal_ignoring_case_fail(spark):
    df = spark.createDataFrame([("r", "Loss", 1.0, 1, 1), ("s", "loss", 1.0, 1, 1)], S.RUN_METRICS)
    with pytest.raises(ValueError, match="collide"):
        R.runs_wide(spark.createDataFrame([], R.run_state(spark.createDataFrame([], S.RUN_EVENTS)).schema),
                    df, spark.createDataFrame([], S.RUN_PARAMS))


# Models ---------------------------------------------------------------------------------------

def _models(spark, metrics, params=None):
    return spark.createDataFrame([("m1", "e", "n", 1, 0, "u", None, None, metrics, params)], S.LOGGED_MODELS)


def test_model_metric_last_entry_wins_and_empty_dataset_is_general(spark):
    df = _models(spark, [("loss", 1.0, "train", 0), ("loss", 2.0, "train", 1), ("auc", 0.5, "", 0),
                         ("f1", float("nan"), None, 0)], [("lr", "0.1"), ("lr", "0.2")])
    m = M.metrics_map(df).first()["metrics"]
    assert m["train_loss"] == 2.0 and m["auc"] == 0.5 and str(m["f1"]) == "nan"
    assert M.params_map(df).first()["params"] == {"param_lr": "0.2"}
    info = M.model_info(df).first()
    assert info["description"] == "" and info["last_updated_timestamp"] is None


def test_model_metric_pair_collision_fails(spark):
    df = _models(spark, [("loss", 1.0, "train", 0), ("train_loss", 2.0, None, 0)])
    with pytest.raises(ValueError):
        M.check_metric_names(M.observed_keys(df))


def test_metric_name_classification(spark):
    names = spark.createDataFrame([("Train_f1_score",), ("r2_score",), ("loss",), ("holdout_auc",)], "full_name string")
    out = {r["full_name"]: (r["dataset"], r["metric_name"]) for r in M.classify_metric_names(names).collect()}
    assert out == {"Train_f1_score": ("Train", "f1_score"), "r2_score": ("general", "r2_score"),
                   "loss": ("general", "loss"), "holdout_auc": ("general", "holdout_auc")}


# Jobs -----------------------------------------------------------------------------------------

def test_jobs_flat_defaults(spark):
    jobs = spark.createDataFrame([(1, 0, "u", None), (2, 5, "u", {"name": "", "tags": {"b": "2", "a": "1"},
                                                                   "email_notifications": {}})], S.JOBS)
    out = {r["job_id"]: r for r in J.jobs_flat(jobs).collect()}
    assert out[1]["job_name"] == "Unnamed Job" and not out[1]["email_notifications"] and not out[1]["continuous"]
    assert out[1]["created_time"] is None
    assert out[2]["job_name"] == "Unnamed Job" and out[2]["email_notifications"]
    assert out[2]["tags"] == '{"a":"1","b":"2"}'


def test_durations_and_recent_runs(spark):
    jobs = spark.createDataFrame([(1, 1, "u", None), (2, 1, "u", None)], S.JOBS)
    runs = [(10 + i, 1, "r", None, 1000, 2500 if i else 0, "t") for i in range(7)]
    runs.append(runs[-1])
    df = spark.createDataFrame(runs, S.JOB_RUNS)
    d = {r["run_id"]: r["duration_seconds"] for r in J.job_run_durations(df).collect()}
    assert d[10] is None and d[11] == 1.5 and len(d) == 7
    recent = J.recent_job_runs(jobs, df, 5).collect()
    ones = sorted((r["rank"], r["run_id"]) for r in recent if r["job_id"] == 1)
    assert ones == [(1, 16), (2, 15), (3, 14), (4, 13), (5, 12)]
    assert all(r["life_cycle_state"] == "UNKNOWN" for r in recent if r["job_id"] == 1)
    twos = [r for r in recent if r["job_id"] == 2]
    assert len(twos) == 1 and twos[0]["run_id"] is None and twos[0]["life_cycle_state"] is None


# Registry changes and list expressions --------------------------------------------------------

def test_update_by_key_changes_every_match_and_stores_null(spark):
    cur = spark.createDataFrame([(1, 7, "a", "s1"), (2, 7, "a", "s2"), (3, 8, "a", "s3")], S.EOL_DEFINITIONS)
    ch = spark.createDataFrame([(7, "a", "b", None), (9, "zz", "q", "q")],
                               "project_id bigint, name string, new_name string, new_sql string")
    out = {r["id"]: (r["name"], r["sql_definition"]) for r in
           C.update_by_key(cur, ch, ["project_id", "name"], {"name": "new_name", "sql_definition": "new_sql"}).collect()}
    assert out == {1: ("b", None), 2: ("b", None), 3: ("a", "s3")}
    dup = spark.createDataFrame([(7, "a", "b", "x"), (7, "a", "c", "y")],
                                "project_id bigint, name string, new_name string, new_sql string")
    with pytest.raises(ValueError, match="share a key"):
        C.update_by_key(cur, dup, ["project_id", "name"], {"name": "new_name"})


def test_append_with_ids_is_consecutive_across_partitions(spark):
    cur = spark.createDataFrame([(5, "p")], "id bigint, name string")
    batch = spark.range(0, 1000, numPartitions=7).select(F.lit("x").alias("name"))
    ids = sorted(r["id"] for r in C.append_with_ids(cur, batch).collect())
    assert ids == [5] + list(range(6, 1006))


def test_number_rows_follows_the_order(spark):
    df = spark.range(0, 500, numPartitions=5).select((F.col("id") * 7 % 500).alias("v"))
    out = number_rows(df, [F.col("v")], "pos").collect()
    assert sorted((r["pos"], r["v"]) for r in out) == [(i + 1, i) for i in range(500)]


def test_list_expressions(spark):
    df = spark.createDataFrame([([" a ", "", None, "  ", "a", "\tb\n"],), (None,), (["ml.s.t", " ml.s.t"],)],
                               "features array<string>")
    out = df.select(clean_features("features").alias("c"), add_table("features", "ml", "s", "t").alias("a"),
                    remove_at("features", 0).alias("r"), remove_at("features", 9).alias("r9")).collect()
    assert out[0]["c"] == ["a", "a", "b"] and out[1]["c"] == []
    assert out[1]["a"] == ["ml.s.t"] and out[2]["a"] == ["ml.s.t", " ml.s.t"]
    assert out[0]["a"][-1] == "ml.s.t"
    assert out[0]["r"] == ["", None, "  ", "a", "\tb\n"] and out[1]["r"] == []
    assert out[2]["r9"] == ["ml.s.t", " ml.s.t"]


def test_optional_id_and_time_text(spark):
    df = spark.createDataFrame([("7",), ("",), ("3.7",), (" -12 ",), ("+4",), ("99999999999999999999",), (None,)],
                               "raw string")
    assert [r[0] for r in df.select(optional_id("raw")).collect()] == [7, None, None, -12, 4, None, None]
    t = spark.createDataFrame([(1700000000999,), (0,), (None,)], "t bigint")
    assert [r[0] for r in t.select(format_epoch_ms("t")).collect()] == ["2023-11-14 22:13:20", "N/A", "N/A"]


def test_conform_casts_defaults_and_flags(spark):
    rows = spark.createDataFrame([("1", "p", " "), ("x", None, "d"), (None, "q", None)],
                                 "id string, name string, description string")
    out = C.conform(rows, S.PROJECTS, required=["id", "name"], defaults={"catalog": "main"},
                    non_empty=["description"]).collect()
    assert out[0]["id"] == 1 and out[0]["catalog"] == "main" and out[0]["errors"] == ["empty:description"]
    assert out[1]["errors"] == ["bad_type:id", "missing:id", "missing:name"]
    assert out[2]["errors"] == ["missing:id"]


def test_select_family(spark):
    from mlyard.operators.wide import select_family
    wide = spark.createDataFrame([("r", 1.0, 2.0, "a")], "run_id string, `metric_a.b` double, metric_c double, param_x string")
    assert select_family(wide, "metric_").columns == ["run_id", "metric_a.b", "metric_c"]


# SQL sources and validation -------------------------------------------------------------------


def test_validation_reasons_in_rule_order(spark):
    from mlyard.operators.registry import validate_registry, validation_report
    projects = spark.createDataFrame([(1, "p", "d", "c", "s", "g", "t"), (2, " \t", "d", "c", "s", "g", "t"),
                                      (3, "p", None, "c", "s", "g", "t")], S.PROJECTS)
    spines = spark.createDataFrame([(10, 1, "a", "SELECT 1"), (11, 9, "b", "SELECT 1"), (12, 9, "", "x")],
                                   S.EOL_DEFINITIONS)
    lookups = spark.createDataFrame([(20, 1, 10, "l", None), (21, 1, 99, "l", []), (22, 9, 99, "l", []),
                                     (23, 1, None, None, [])], S.FEATURE_LOOKUPS)
    out = {(r["table_name"], r["id"]): (r["valid"], r["reason"])
           for r in validation_report(validate_registry(projects, spines, lookups)).collect()}
    assert out == {("projects", 1): (True, None), ("projects", 2): (False, "empty"),
                   ("projects", 3): (False, "missing"), ("eol_definitions", 10): (True, None),
                   ("eol_definitions", 11): (False, "unknown_project"), ("eol_definitions", 12): (False, "empty"),
                   ("feature_lookups", 20): (True, None), ("feature_lookups", 21): (False, "unknown_spine"),
                   ("feature_lookups", 22): (False, "unknown_project"), ("feature_lookups", 23): (False, "missing")}


def test_repo_urls_parse(spark):
    from mlyard.operators.registry import repo_owner_and_name
    urls = ["https://git.example.com/org-1/repo-a", "https://git.example.com/org-1/repo-a.git/",
            "git@git.example.com:org-2/repo-b.git", "https://git.example.com/org-3", ""]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    o, r = repo_owner_and_name(F.col("u"))
    got = [(x[0], x[1]) for x in df.select(o, r).collect()]
    assert got == [("org-1", "repo-a"), ("org-1", "repo-a"), ("org-2", "repo-b"), (None, None), (None, None)]


def test_metric_maps_round_trip_to_the_latest_values(spark, root):
    from mlyard.sources.tables import read_table
    latest = R.latest_metrics(read_table(spark, root, "run_metrics"))
    maps = R.metrics_map(latest)
    back = maps.select("run_id", F.explode("metrics").alias("name", "value")).select(
        "run_id", F.expr("substr(name, 8)").alias("key"), "value")
    from conftest import rows_of_spark
    assert rows_of_spark(back) == rows_of_spark(latest.select("run_id", "key", "value"))


def test_split_depends_only_on_the_key(spark):
    from hypothesis import given, settings, strategies as st

    @settings(max_examples=25, deadline=None)
    @given(st.lists(st.integers(min_value=-2**62, max_value=2**62), min_size=1, max_size=40),
           st.integers(min_value=0, max_value=10000), st.integers(min_value=0, max_value=10**6))
    def check(keys, hundredths, seed):
        df = spark.createDataFrame([(k,) for k in keys], "label_id bigint")
        a = {r[0]: r[1] for r in split(df, "label_id", hundredths / 100, seed).collect()}
        b = {r[0]: r[1] for r in split(df.repartition(3), "label_id", hundredths / 100, seed).collect()}
        assert a == b
        if hundredths == 0:
            assert set(a.values()) <= {"train"}
        if hundredths == 10000:
            assert set(a.values()) <= {"eval"}
    check()


def test_command_line_finds_jobs():
    from mlyard.__main__ import find_job
    from mlyard.plans import tracking
    assert find_job("run_state") is tracking.run_state
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_failure_streaks(spark):
    jobs = spark.createDataFrame([(1, 1, "u", None), (2, 1, "u", None), (3, 1, "u", None)], S.JOBS)
    def st(result):
        return {"life_cycle_state": "TERMINATED", "result_state": result, "state_message": None}
    runs = spark.createDataFrame([
        (10, 1, "r", st("FAILED"), 100, 1, "t"), (11, 1, "r", st("SUCCESS"), 200, 1, "t"),
        (12, 1, "r", st("CANCELED"), 300, 1, "t"), (13, 1, "r", st("TIMEDOUT"), 400, 1, "t"),
        (14, 1, "r", st("FAILED"), 500, 1, "t"), (14, 1, "r", st("FAILED"), 500, 1, "t"),
        (20, 2, "r", st("FAILED"), 50, 1, "t"), (21, 2, "r", None, 60, 1, "t")], S.JOB_RUNS)
    out = {r["job_id"]: (r["failures_since_success"], r["last_success"], r["streak_started"])
           for r in J.failure_streaks(jobs, runs).collect()}
    from datetime import timedelta

    def ms(v):
        return datetime(1970, 1, 1) + timedelta(milliseconds=v)
    assert out == {1: (2, ms(200), ms(400)), 2: (1, None, ms(50)), 3: (0, None, None)}


def test_spread_and_gather_keep_odd_names(spark):
    from mlyard.operators.wide import gather, spread
    names = ["metric_a.b", "metric_x`y", "metric_plain"]
    df = spark.createDataFrame([("r1", {"metric_a.b": 1.0, "metric_x`y": 2.0}), ("r2", {"metric_plain": 3.0})],
                               "run_id string, metrics map<string,double>")
    wide = spread(df, ["run_id"], [("metrics", names)])
    assert wide.columns == ["run_id", *names]
    back = {r["run_id"]: r["metrics"] for r in gather(wide, ["run_id"], [("metrics", names)]).collect()}
    assert back == {"r1": {"metric_a.b": 1.0, "metric_x`y": 2.0}, "r2": {"metric_plain": 3.0}}


def test_browse_any_table(spark):
    from mlyard.operators.runs import browse
    df = spark.range(0, 100).select(F.col("id"), (F.col("id") % 7).alias("g"))
    page = browse(df, F.col("g") == 3, [F.col("id").desc()], 5).collect()
    assert [r["id"] for r in page] == [94, 87, 80, 73, 66]
    assert [r["position"] for r in page] == [1, 2, 3, 4, 5]
    assert {r["total_matching"] for r in page} == {14}


def test_command_line_saves_a_table(spark, root):
    import uuid
    from mlyard.__main__ import main
    name = f"cli_{uuid.uuid4().hex[:8]}"
    main(["job_stats", root, "--save", name])
    assert spark.table(name).count() == 1
