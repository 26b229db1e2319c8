"""Log reductions against brute-force Python versions on random small logs.

All rows below are generated for the tests.
"""

import math

from hypothesis import given, settings, strategies as st

from mlyard.operators import runs as R
from mlyard.sources import schemas as S

VALUES = st.one_of(st.floats(allow_nan=True, allow_infinity=True, width=32).map(float),
                   st.sampled_from([0.0, 1.0, -1.0]))
METRIC_ROWS = st.lists(st.tuples(st.sampled_from(["r1", "r2"]), st.sampled_from(["loss", "acc"]), VALUES,
                                 st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.integers(0, 3))),
                       min_size=1, max_size=25)


def _order_value(v):
    # Spark orders NaN above +Infinity.
    return (1, 0.0) if math.isnan(v) else (0, v)


def brute_latest(rows):
    best = {}
    for run, key, value, step, ts in rows:
        rank = ((step or 0), (ts or 0), _order_value(value), step is not None, ts is not None)
        cur = best.get((run, key))
        if cur is None or rank > cur[0]:
            best[(run, key)] = (rank, value, step, ts)
    return {k: (v[1], v[2], v[3]) for k, v in best.items()}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_latest_metrics_matches_brute_force(spark):
    @settings(max_examples=20, deadline=None)
    @given(METRIC_ROWS)
    def check(rows):
        got = {(r["run_id"], r["key"]): (r["value"], r["step"], r["timestamp"])
               for r in R.latest_metrics(spark.createDataFrame(rows, S.RUN_METRICS)).collect()}
        want = brute_latest(rows)
        assert set(got) == set(want)
        for k in want:
            assert all(_same(x, y) for x, y in zip(got[k], want[k])), (k, got[k], want[k])
    check()


EVENT_ROWS = st.lists(st.tuples(st.integers(1, 30), st.sampled_from(["a", "b"]),
                                st.one_of(st.none(), st.sampled_from(["e1", "e2"])),
                                st.one_of(st.none(), st.sampled_from(["RUNNING", "FINISHED", ""])),
                                st.one_of(st.none(), st.integers(0, 2)),
                                st.sampled_from(["create", "update"])),
                      min_size=1, max_size=12, unique_by=lambda r: r[0])


def brute_state(rows):
    out = {}
    for run in {r[1] for r in rows}:
        events = sorted((r for r in rows if r[1] == run), key=lambda r: r[0])
        if not any(r[5] == "create" for r in events):
            continue
        state = {"experiment_id": None, "status": None, "end_time": None}
        for seq, _, exp, status, end, kind in events:
            if exp is not None:
                state["experiment_id"] = exp
            if status not in (None, ""):
                state["status"] = status
            if end is not None and (end != 0 or kind == "create"):
                state["end_time"] = end
        out[run] = (state["experiment_id"], state["status"], state["end_time"])
    return out


def test_run_state_matches_brute_force(spark):
    @settings(max_examples=20, deadline=None)
    @given(EVENT_ROWS)
    def check(rows):
        full = [(seq, run, exp, None, status, None, end, None, kind) for seq, run, exp, status, end, kind in rows]
        got = {r["run_id"]: (r["experiment_id"], r["status"], r["end_time"])
               for r in R.run_state(spark.createDataFrame(full, S.RUN_EVENTS)).collect()}
        assert got == brute_state(rows)
    check()


MODEL_METRICS = st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["loss", "auc"])),
                                   st.sampled_from([1.0, 2.0, 3.0, float("nan")]),
                                   st.one_of(st.none(), st.sampled_from(["", "train", "Train", "eval"])),
                                   st.one_of(st.none(), st.integers(0, 2))),
                         max_size=12)


def brute_model_map(entries):
    out = {}
    for key, value, dataset, _ in entries:
        if key is None:
            continue
        ds = None if dataset in (None, "") else dataset
        out[key if ds is None else f"{ds}_{key}"] = value   # later entries replace earlier ones
    return out


def test_model_metric_map_matches_brute_force(spark):
    from mlyard.operators import models as M

    @settings(max_examples=25, deadline=None)
    @given(MODEL_METRICS)
    def check(entries):
        df = spark.createDataFrame([("m", "e", "n", 1, 0, "u", None, None, entries, None)], S.LOGGED_MODELS)
        got = M.metrics_map(df).first()["metrics"]
        want = brute_model_map(entries)
        assert set(got) == set(want)
        assert all(_same(got[k], want[k]) for k in want)
    check()


PARAM_ROWS = st.lists(st.tuples(st.sampled_from(["r1", "r2"]), st.sampled_from(["lr", "opt"]),
                                st.sampled_from(["a", "b", " a", ""]), st.integers(0, 20)),
                      min_size=1, max_size=15, unique_by=lambda r: r[3])


def test_current_params_matches_brute_force(spark):
    @settings(max_examples=20, deadline=None)
    @given(PARAM_ROWS)
    def check(rows):
        got = {(r["run_id"], r["key"]): (r["value"], r["conflicting"])
               for r in R.current_params(spark.createDataFrame(rows, S.RUN_PARAMS)).collect()}
        want = {}
        for run, key, value, seq in sorted(rows, key=lambda r: r[3]):
            values = {v for r2, k2, v, _ in rows if (r2, k2) == (run, key)}
            want[(run, key)] = (value, len(values) > 1)
        assert got == want
    check()
