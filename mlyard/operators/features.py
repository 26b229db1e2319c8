"""Feature lookups, training sets and reproducible splits.

A feature lookup attaches chosen columns of a feature table to every row
of a spine by key.  Defaults apply only when the key is *not found*; a
found key whose feature is NULL keeps NULL (so `coalesce`/`fillna`, which
would also overwrite matched NULLs, are not used).  A NULL spine key is a
miss.

Plan shape: the feature table is reduced to one row per key with a single
partial+final aggregate (`min`/`max` of the feature struct), which both
removes exact repeated rows and detects keys with two different rows
(the job fails instead of multiplying spine rows).  The spine is then
left-joined to it; Spark broadcasts the reduced side when its measured
size is under the broadcast threshold and otherwise runs a sort-merge join,
where adaptive execution splits skewed spine keys.  Lookups that share a
feature table and key are merged into one join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import running_sums

FOUND_COLUMN = "__lookup_found"
_FOUND = FOUND_COLUMN


@dataclass(frozen=True)
class FeatureLookup:
    """One lookup: which columns of `table` to attach by `lookup_key`, with optional defaults."""

    table: DataFrame
    lookup_key: str
    feature_names: Sequence[str]
    default_values: Mapping[str, Any] = field(default_factory=dict)
    table_name: str = ""

    def describe(self) -> dict[str, Any]:
        return {"table_name": self.table_name, "lookup_key": self.lookup_key,
                "feature_names": list(self.feature_names),
                "default_values": dict(self.default_values)}


def _check_columns(df: DataFrame, names: Sequence[str], what: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s) {missing}; available: {df.columns}")


def unique_feature_rows(table: DataFrame, key: str, feature_names: Sequence[str]) -> DataFrame:
    """One row per non-NULL key with the chosen features; fails when a key has two different rows."""
    _check_columns(table, [key, *feature_names], "feature table")
    feats = F.struct(*[F.col(n) for n in feature_names])
    reduced = (table.where(F.col(key).isNotNull())
               .groupBy(key)
               .agg(F.min(feats).alias("_lo"), F.max(feats).alias("_hi")))
    checked = F.when(~F.col("_lo").eqNullSafe(F.col("_hi")),
                     F.raise_error(F.concat(F.lit(f"feature table has two different rows for {key} = "),
                                            F.col(key).cast("string")))) \
        .otherwise(F.col("_lo"))
    return reduced.select(F.col(key), checked.alias("_f")) \
        .select(key, *[F.col("_f")[n].alias(n) for n in feature_names], F.lit(True).alias(_FOUND))


def _default(value: Any, dtype) -> Column:
    if isinstance(value, Decimal):
        return F.lit(str(value)).cast(dtype)
    return F.lit(value).cast(dtype)


def training_set(spine: DataFrame, lookups: Sequence[FeatureLookup],
                 target: str | None = None) -> DataFrame:
    """Apply several lookups to one spine in one lazy plan.

    Output: the spine's columns (the target kept), then each lookup's
    features in order.  Fails when a requested column is missing, when two
    lookups add the same column, or when a feature key has two different
    rows.  Row count always equals the spine's.
    """
    if target is not None:
        _check_columns(spine, [target], "spine")
    seen: dict[str, int] = {}
    for i, lk in enumerate(lookups):
        _check_columns(spine, [lk.lookup_key], "spine")
        _check_columns(lk.table, [lk.lookup_key, *lk.feature_names], "feature table")
        unknown = set(lk.default_values) - set(lk.feature_names)
        if unknown:
            raise ValueError(f"defaults given for features not looked up: {sorted(unknown)}")
        for name in lk.feature_names:
            if name in seen or name in spine.columns:
                raise ValueError(f"feature column {name!r} would be added twice")
            seen[name] = i

    # Merge lookups on the same table and key into one join.
    groups: list[tuple[DataFrame, str, list[str], dict[str, Any]]] = []
    for lk in lookups:
        for g in groups:
            if g[1] == lk.lookup_key and g[0].sameSemantics(lk.table):
                g[2].extend(lk.feature_names)
                g[3].update(lk.default_values)
                break
        else:
            groups.append((lk.table, lk.lookup_key, list(lk.feature_names), dict(lk.default_values)))

    out = spine
    for n, (table, key, names, defaults) in enumerate(groups):
        found = f"{_FOUND}_{n}"
        right = unique_feature_rows(table, key, names).withColumnRenamed(_FOUND, found)
        rkey = f"__lookup_key_{n}"
        right = right.withColumnRenamed(key, rkey)
        joined = out.join(right, out[key] == right[rkey], "left")
        cols = [F.col(c) for c in out.columns]
        for name in names:
            if name in defaults:
                dtype = right.schema[name].dataType
                cols.append(F.when(F.col(found).isNull(), _default(defaults[name], dtype))
                            .otherwise(F.col(name)).alias(name))
            else:
                cols.append(F.col(name))
        out = joined.select(*cols)
    return out


def feature_lookup(spine: DataFrame, table: DataFrame, lookup_key: str, feature_names: Sequence[str],
                   default_values: Mapping[str, Any] | None = None) -> DataFrame:
    """Attach `feature_names` of `table` to every spine row by `lookup_key`, with optional defaults."""
    return training_set(spine, [FeatureLookup(table, lookup_key, feature_names, default_values or {})])


# Splits ---------------------------------------------------------------------------------------

# Multiplicative (Fibonacci) hashing constant: an odd integer close to 2**31 / golden ratio.
_GOLDEN = 1327217885
_SPACE = 1 << 31
_RUN = 128  # consecutive keys that are spread evenly together


def split_fraction_code(key: Column | str, seed: int) -> Column:
    """An integer in [0, 2**31) from the key and seed alone.

    Keys are taken in runs of 128 consecutive numbers.  Fibonacci hashing
    spreads the keys of a run evenly, so the eval share tracks the requested
    share closely even on small inputs; md5 of the run and the seed shifts
    each run on its own, so different seeds give independent splits.
    """
    k = (F.col(key) if isinstance(key, str) else key).cast("bigint")
    place = F.pmod(k, F.lit(_RUN))
    digest = F.md5(F.concat_ws(":", (k - place).cast("string"), F.lit(str(int(seed)))))
    shift = F.conv(F.substring(digest, 1, 7), 16, 10).cast("bigint") * 8
    return F.pmod(place * F.lit(_GOLDEN) + shift, F.lit(_SPACE))


def split_label(key: Column | str, percentage: float | Decimal, seed: int) -> Column:
    """'eval' for about `percentage` percent of keys (0-100, two decimals), else 'train'.

    Monotone in `percentage`: raising it never moves a key from eval to train.
    """
    hundredths = int((Decimal(str(percentage)) * 100).to_integral_value())
    if not 0 <= hundredths <= 10000:
        raise ValueError("percentage must be between 0 and 100")
    code = split_fraction_code(key, seed)
    is_eval = code * F.lit(10000) < F.lit(hundredths * _SPACE)
    return F.when(is_eval, F.lit("eval")).otherwise(F.lit("train"))


def split(df: DataFrame, key: str, percentage: float | Decimal, seed: int,
          column: str = "split") -> DataFrame:
    """Add a `split` column ('train' or 'eval') that depends only on key, seed and percentage."""
    return df.withColumn(column, split_label(key, percentage, seed))


def coverage(spine: DataFrame, table: DataFrame, lookup_key: str,
             feature_names: Sequence[str]) -> DataFrame:
    """One row measuring how the feature table covers the spine.

    Counts spine rows, found and missing rows, distinct missing keys and,
    per feature, found rows whose value is NULL.  The spine is first
    reduced to one row per key with its row count (map-side partial
    aggregation absorbs hot keys), so the join sees each key once.
    """
    right = unique_feature_rows(table, lookup_key, feature_names)
    per_key = spine.groupBy(lookup_key).agg(F.count(F.lit(1)).alias("_n"))
    j = per_key.join(right, lookup_key, "left")
    found = F.col(_FOUND).isNotNull()
    n = F.col("_n")

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    aggs = [rows_where(F.lit(True)).alias("spine_rows"),
            rows_where(found).alias("found_rows"),
            rows_where(~found).alias("missing_rows"),
            F.count_if(~found & F.col(lookup_key).isNotNull()).alias("distinct_missing_keys")]
    aggs += [rows_where(found & F.col(c).isNull()).alias(f"null_{c}_rows") for c in feature_names]
    return j.agg(*aggs)


# Signal and history ------------------------------------------------------------------------------

def feature_signal(labels: DataFrame, tables: Mapping[str, tuple[DataFrame, Sequence[str]]], key: str) -> DataFrame:
    """(table_name, feature, labelled_rows, auc) for each feature: how well it alone separates label 1 from label 0.

    `labels` has `key` and a 0/1 `label`; `tables` maps a name to a feature
    table and its columns.  auc is the share of pairs of a label-1 and a
    label-0 row in which the first has the greater value, equal values counting
    half; a text's value is the share of label 1 among the rows that have it.
    Labels are counted per key before they meet the features, and rows with one
    value before they are ordered.
    """
    per_key = labels.groupBy(key).agg(F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros"))
    counted, names = [], []
    for table_name, (table, features) in tables.items():
        joined = per_key.join(unique_feature_rows(table, key, features), key)
        for feature in features:
            text = table.schema[feature].dataType.typeName() == "string"
            value = F.col(feature) if text else F.nanvl(F.col(feature).cast("double"), F.lit(None).cast("double"))
            found = joined.groupBy(value.alias("value")).agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros")).where("value is not null")
            score = F.col("ones") / (F.col("ones") + F.col("zeros")) if text else F.col("value")
            names.append((table_name, feature))
            counted.append(found.select(F.lit(f"{table_name}.{feature}").alias("name"), score.alias("score"), "ones", "zeros"))
    by_score = reduce(DataFrame.unionByName, counted).groupBy("name", "score").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
    pairs = F.col("ones").cast("double") * (F.col("zeros_before") + F.col("zeros") / 2)
    total = running_sums(by_score, "name", "score", ["zeros"]).groupBy("name").agg(
        F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"), F.sum(pairs).alias("pairs"))
    asked = labels.sparkSession.createDataFrame([(t, f, f"{t}.{f}") for t, f in names], "table_name string, feature string, name string")
    return asked.join(total, "name", "left").select("table_name", "feature", F.coalesce(F.col("ones") + F.col("zeros"), F.lit(0)).alias("labelled_rows"),
                                                    (F.col("pairs") / F.nullif(F.col("ones").cast("double") * F.col("zeros"), F.lit(0.0))).alias("auc"))


def rolling_counts(events: DataFrame, key: str, day: str, days: int, latest: Column | str) -> DataFrame:
    """(key, day, count) for each day on which a key's number of events in the last `days` days changes, up to `latest`.

    An event adds one on its day and takes it away `days` later, so only days
    with changes are ever made, and a key has one row for each at most.
    """
    daily = events.groupBy(key, day).agg(F.count("*").alias("change"))
    changes = daily.unionByName(daily.select(key, F.date_add(day, days).alias(day), (-F.col("change")).alias("change")))
    summed = changes.groupBy(key, day).agg(F.sum("change").alias("change")).where((F.col("change") != 0) & (F.col(day) <= latest))
    return summed.select(key, day, F.sum("change").over(Window.partitionBy(key).orderBy(day)).alias("count"))
