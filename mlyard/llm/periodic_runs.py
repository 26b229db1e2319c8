"""Runs of words that repeat with a period, such as a chorus or a looping generator, in whole texts.

A run is a stretch of words with smallest period q that holds at least
`repeats` periods and `least` words and that no neighbouring word extends.

Suffixes are sorted by prefix doubling, all texts of a batch at once.  Then
classes of suffixes are united in the order of decreasing length of their
longest common prefix (LCP), as Kruskal's algorithm takes its edges.  A class
is a sorted list of positions; the smaller list goes into the larger one.  When
two positions i < j come to stand side by side at an LCP of at least j - i,
the words repeat from i on with the period j - i, up to word j + LCP.  No nearer
position shares that much, so the period is the smallest, and if the words
before i and j differ, the run starts at i.  Every run is found once.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import map_batches, texts_of

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def number_words(texts: list[list[bytes]]) -> np.ndarray:
    """A number for each word: equal for equal words of one text, and never across texts.

    Every text is followed by a number of its own, so nothing repeats across its end.
    """
    numbers, base = [], 0
    for words in texts:
        last = dict(zip(words, range(base, base + len(words))))
        numbers.append(np.fromiter(map(last.__getitem__, words), np.int64, len(words)))
        base += len(words) + 1
        numbers.append(np.array([base - 1]))
    return np.concatenate(numbers) if numbers else np.zeros(0, np.int64)


def sort_suffixes(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places of all suffixes in their order, and the earlier, coarser places.

    places[k] orders suffixes by their first 2**k words, with equal places for equal beginnings.
    """
    counts = np.bincount(words, minlength=len(words))
    place = (np.cumsum(counts) - counts)[words]
    open_ = np.flatnonzero(counts[words] > 1)
    places, width, size = [place], 1, len(words) + 1
    while len(open_):
        keys = place[open_] * size + place[open_ + width]
        order = np.argsort(keys, kind="stable")
        open_, keys = open_[order], keys[order]
        new = np.append(True, keys[1:] != keys[:-1])
        starts = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        old = keys // size
        first = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), np.arange(len(keys)), 0))
        place = place.copy()
        place[open_] = old + starts[group] - first
        places.append(place)
        open_ = np.sort(open_[np.diff(np.append(starts, len(keys)))[group] > 1])
        width *= 2
    return place, places


def common_prefixes(places: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many words the suffixes at i and j share."""
    shared = np.zeros(len(i), np.int64)
    for k in range(len(places) - 1, -1, -1):
        shared += (places[k][i + shared] == places[k][j + shared]).astype(np.int64) << k
    return shared


def unite(large: list[int], small: list[int], common: int, found: list[tuple[int, int, int]]) -> None:
    """Put `small` into `large`; note the pairs that come to stand side by side and repeat with their distance."""
    at, before = 0, -1
    for k, x in enumerate(small):
        at = bisect_left(large, x, at)
        if at and large[at - 1] != before and x - large[at - 1] <= common:
            found.append((large[at - 1], x, common))
        if at < len(large) and large[at] - x <= common and (k + 1 == len(small) or large[at] < small[k + 1]):
            found.append((x, large[at], common))
        large.insert(at, x)
        before = x


def find_runs(words: np.ndarray, repeats: int = 3, least: int = 24) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs in numbered words, by start, then period."""
    place, places = sort_suffixes(words)
    suffixes = np.empty(len(words), np.int64)
    suffixes[place] = np.arange(len(words))
    # A run of `least` words with `repeats` periods has its start and the place one period on share this much.
    shortest = least - least // repeats
    level = shortest.bit_length() - 1
    left = suffixes[:-1]
    near = places[min(level, len(places) - 1)]
    edges = np.flatnonzero(near[left] == near[suffixes[1:]]) if level < len(places) else np.zeros(0, np.int64)
    left, right = left[edges], suffixes[edges + 1]
    common = common_prefixes(places, left, right)
    order = np.argsort(-common, kind="stable")
    order = order[common[order] >= shortest]

    members: dict[int, list[int]] = {}
    found: list[tuple[int, int, int]] = []
    for i, j, shared in zip(left[order].tolist(), right[order].tolist(), common[order].tolist()):
        a, b = members.setdefault(i, [i]), members.setdefault(j, [j])
        if len(a) < len(b):
            a, b = b, a
        unite(a, b, shared, found)
        for x in b:
            members[x] = a
    start, next_, shared = np.array(found, np.int64).reshape(-1, 3).T
    period = next_ - start
    length = period + shared
    first = (start == 0) | (words[start - 1] != words[next_ - 1])
    whole = first & (length >= np.maximum(least, repeats * period))
    order = np.lexsort((period[whole], start[whole]))
    return start[whole][order], length[whole][order], period[whole][order]


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", repeats: int = 3, least: int = 24) -> DataFrame:
    """(key, n_words, runs, collapsed) for each row of `docs`.

    Words are what white space of ASCII separates, numbered from 0.  runs has
    the start, length and period of every run, by start, then period.
    collapsed is the text without the words that a run repeats after its first
    period, its words joined by single spaces.  A NULL or empty text has no
    runs and collapses to the empty text; repeated rows give repeated rows;
    other columns of `docs` may have any names.  A text must fit into a task's memory.
    """
    def make():
        def step(batch):
            texts = [t.encode().split() for t in texts_of(batch.column(1))]
            sizes = np.array([len(t) for t in texts], np.int64)
            begins = np.cumsum(sizes + 1) - sizes - 1
            start, length, period = find_runs(number_words(texts), repeats, least)
            owner = np.searchsorted(begins, start, "right") - 1
            change = np.zeros(int(sizes.sum()) + len(texts) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            kept = np.cumsum(change) == 0
            collapsed = [b" ".join(words) for words in texts]
            for at in np.unique(owner):
                keep = kept[begins[at]:begins[at] + sizes[at]].tolist()
                collapsed[at] = b" ".join([w for w, k in zip(texts[at], keep) if k])
            runs = pa.StructArray.from_arrays([pa.array(start - begins[owner]), pa.array(length), pa.array(period)], fields=list(RUN))
            bounds = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.ListArray.from_arrays(bounds, runs), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                              [key, "n_words", "runs", "collapsed"])
        return step

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text), f"`{key}` {kind}, n_words long, runs array<struct<start long, length long, period long>>, collapsed string", make)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, exactly compared; of equal ones the first.  NULL without any."""
    return F.reduce(runs, F.get(runs, 0), lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each row of `docs` (doc_id, text): its number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs).withColumn("best", strongest_run(F.col("runs")))
    lines = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
