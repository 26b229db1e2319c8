"""Runs against a plain search over all periods and places."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from mlyard.llm import periodic_runs


def has_smaller_period(words, start, length, period):
    part = words[start:start + length]
    return any(part[p:] == part[:-p] for p in range(1, period))


def brute_force(words, repeats=3, least=24):
    """Every stretch and period by definition."""
    runs = []
    for period in range(1, len(words) // repeats + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)]
        at = 0
        while at < len(same):
            if not same[at]:
                at += 1
                continue
            end = at
            while end < len(same) and same[end]:
                end += 1
            length = end - at + period
            if length >= max(least, repeats * period) and not has_smaller_period(words, at, length, period):
                runs.append((at, length, period))
            at = end
    return sorted(runs, key=lambda r: (r[0], r[2]))


def library_runs(texts, **options):
    words = [[w.encode() for w in t] for t in texts]
    return [tuple(int(x) for x in r) for r in zip(*periodic_runs.find_runs(periodic_runs.number_words(words), **options))]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.text("ab", min_size=1, max_size=6), st.integers(1, 12)), max_size=6), st.integers(2, 4), st.integers(4, 24))
def test_runs_equal_brute_force(parts, repeats, least):
    words = list("".join(p * n for p, n in parts))
    assert library_runs([words], repeats=repeats, least=least) == brute_force(words, repeats, least)


def test_texts_of_a_batch_do_not_touch():
    text = ["la"] * 23
    assert library_runs([text, text, [], text + ["la"]]) == [(49, 24, 1)]


def test_rows_and_collapsed_texts(spark):
    rng = random.Random(5)
    chorus = " ".join(f"w{i}" for i in range(9))
    texts = [None, "", " \n", "a b c", f"start {' '.join([chorus] * 4)} end", f"start {' '.join([chorus] * 4)} end", "x\t" * 3000,
             " ".join(rng.choice("ab") for _ in range(300)), "日本 語 x " * 20]
    docs = spark.createDataFrame([(i // 2, t, 1, "r") for i, t in enumerate(texts)], "doc_id int, text string, n_words int, runs string")
    found = periodic_runs.periodic_runs(docs).collect()
    assert [r["doc_id"] for r in found] == [i // 2 for i in range(len(texts))]
    for text, row in zip(texts, found):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_force(words)
        assert [tuple(r) for r in row["runs"]] == runs and row["n_words"] == len(words)
        drop = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in drop)
    assert found[4]["collapsed"] == f"start {chorus} end"


def test_digests_name_the_strongest_run(spark):
    text = " ".join(["a"] * 30 + ["b"] + [f"w{i % 10}" for i in range(305)] + ["c"] + ["d"] * 30)
    rows = periodic_runs.run_digests(spark.createDataFrame([(1, text), (2, "plain")], "doc_id long, text string")).collect()
    assert [tuple(r)[:6] for r in rows] == [(1, 3, 31, 305, 10, 30500), (2, 0, None, None, None, None)]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.run_digests(none).count() == 0
