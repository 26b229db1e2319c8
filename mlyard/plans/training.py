"""Training-set jobs: spines, feature lookups, splits, materialization and a label model.

The spine is `training_labels` (label_id, customer_id, observed_at,
label); features come from `customer_features` keyed by customer_id, with
the defaults age 18 and membership_tier 'bronze' for customers that have
no feature row.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ..functions.time import to_epoch_ms
from ..operators.features import FeatureLookup, coverage, feature_signal, rolling_counts, split, training_set
from ..sinks.publish import append_rows, new_version_path, point_table, publish_table, write_upsert
from ..sources.schemas import DATASETS, LOGGED_MODELS
from ..sources.tables import read_table
from . import use_utc

SPINE_COLUMNS = ["label_id", "customer_id", "observed_at", "label"]
FEATURES = ["membership_tier", "age", "page_views_count_30days"]
#: Columns that each feature table adds by customer_id.
FEATURE_TABLES = {
    "customer_features": FEATURES,
    "customer_activity": ["sessions_30days", "days_since_login", "favorite_category"],
    "customer_value": ["lifetime_value", "orders_90days", "value_segment"],
}
# Defaults applied when a customer has no feature row.
DEFAULTS = {"age": 18, "membership_tier": "bronze"}
FEATURE_TABLE_NAME = "ml.recsys.customer_features"


def spine_rows(spark: SparkSession, root: str) -> DataFrame:
    """The spine: label id, customer, observation time and label of every training label."""
    return read_table(spark, root, "training_labels").select(*SPINE_COLUMNS)


def customer_lookup(spark: SparkSession, root: str, defaults: dict | None = None) -> FeatureLookup:
    """The customer feature lookup (tier, age, 30-day page views) keyed by customer_id."""
    return FeatureLookup(read_table(spark, root, "customer_features"), "customer_id", FEATURES,
                         defaults or {}, FEATURE_TABLE_NAME)


def feature_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every spine row with the customer's features; NULL features when the customer is unknown."""
    use_utc(spark)
    return training_set(spine_rows(spark, root), [customer_lookup(spark, root)])


def feature_lookup_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Every spine row with the customer's features, defaults for unknown customers."""
    use_utc(spark)
    return training_set(spine_rows(spark, root), [customer_lookup(spark, root, DEFAULTS)])


def training_set_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Two lookups on the same feature table (tier; age and page views) applied in one join."""
    use_utc(spark)
    table = read_table(spark, root, "customer_features")
    lookups = [FeatureLookup(table, "customer_id", ["membership_tier"], {"membership_tier": "bronze"},
                             FEATURE_TABLE_NAME),
               FeatureLookup(table, "customer_id", ["age", "page_views_count_30days"], {"age": 18},
                             FEATURE_TABLE_NAME)]
    return training_set(spine_rows(spark, root), lookups, target="label")


def split_rows(spark: SparkSession, root: str, percentage: float = 20.0, seed: int = 42) -> DataFrame:
    """label_id and 'train'/'eval' for every spine row, by key, seed and eval percentage."""
    use_utc(spark)
    labels = read_table(spark, root, "training_labels").select("label_id")
    return split(labels, "label_id", percentage, seed)


def training_data_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Size, positive rate and feature hit rate of each UTC day's training labels, as (key, value, step, timestamp).

    `step` is the day's number since 1970-01-01.  Labels are counted per day
    and customer before they meet the feature table, so no customer is hot.
    """
    use_utc(spark)
    labels = read_table(spark, root, "training_labels").where("observed_at is not null").distinct()
    known = read_table(spark, root, "customer_features").select("customer_id").distinct().withColumn("known", F.lit(True))
    counted = labels.groupBy(F.to_date("observed_at").alias("day"), "customer_id").agg(
        F.count("*").alias("n"), F.count("label").alias("labelled"), F.count_if(F.col("label") == 1).alias("positive"),
        F.max("observed_at").alias("latest"))
    daily = counted.join(known, "customer_id", "left").groupBy("day").agg(
        F.sum("n").alias("n"), F.sum("labelled").alias("labelled"), F.sum("positive").alias("positive"),
        F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("hits"), F.max("latest").alias("latest"))
    values = {"label_rows": F.col("n").cast("double"), "positive_rate": F.col("positive") / F.nullif("labelled", F.lit(0)),
              "feature_hit_rate": F.col("hits") / F.col("n")}
    points = F.array(*[F.struct(F.lit(key).alias("key"), value.alias("value")) for key, value in values.items()])
    return (daily.select(F.explode(points).alias("p"), F.unix_date("day").cast("long").alias("step"), to_epoch_ms("latest").alias("timestamp"))
            .select("p.key", "p.value", "step", "timestamp").where("value is not null"))


def log_training_data_metrics(spark: SparkSession, root: str, run_id: str | None = None,
                              table: str = "training_data_metrics") -> DataFrame:
    """Append the daily metrics of the training labels to metric log `table`, under a run id of their own."""
    run = F.lit(run_id or f"training-data-{uuid.uuid4().hex}")
    points = training_data_metrics(spark, root).select(run.alias("run_id"), "key", "value", "step", "timestamp")
    append_rows(points, table)
    return spark.table(table).where(F.col("run_id") == run)


def feature_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Found and missing spine rows, distinct missing customers and NULL features among found rows."""
    use_utc(spark)
    cov = coverage(read_table(spark, root, "training_labels"), read_table(spark, root, "customer_features"),
                   "customer_id", FEATURES)
    return cov.select("spine_rows", "found_rows", "missing_rows",
                      F.col("distinct_missing_keys").alias("distinct_missing_customers"),
                      F.col("null_membership_tier_rows").alias("null_tier_rows"),
                      F.col("null_age_rows").alias("null_age_rows"),
                      F.col("null_page_views_count_30days_rows").alias("null_views_rows"))


def label_rate_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Positive-label rate per membership tier after the lookup with defaults.

    The spine is pre-aggregated per customer (rows, labeled, positive), so
    the lookup join sees one row per customer however skewed the spine is.
    """
    use_utc(spark)
    label = F.col("label")
    per_customer = (read_table(spark, root, "training_labels").groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("rows"), F.count(label).alias("labeled_rows"),
                         F.count_if(label == 1).alias("positive_rows")))
    with_tier = training_set(per_customer, [FeatureLookup(read_table(spark, root, "customer_features"),
                                                          "customer_id", ["membership_tier"],
                                                          {"membership_tier": "bronze"})])
    agg = with_tier.groupBy("membership_tier").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("labeled_rows").cast("bigint").alias("labeled_rows"),
        F.sum("positive_rows").cast("bigint").alias("positive_rows"))
    return agg.withColumn("positive_rate",
                          F.col("positive_rows") / F.nullif(F.col("labeled_rows"), F.lit(0)))


def late_label_report(spark: SparkSession, root: str, lateness_hours: float = 24.0) -> DataFrame:
    """Per UTC day of observation: distinct spine rows, rows ingested later than `lateness_hours`,
    and the longest ingestion delay in hours."""
    use_utc(spark)
    rows = read_table(spark, root, "training_labels").dropDuplicates(["label_id"])
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("observed_at")
    limit_us = int(lateness_hours * 3600 * 1_000_000)
    return (rows.groupBy(F.to_date("observed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay_us > F.lit(limit_us)).alias("late_rows"),
                 F.max(delay_us / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours")))


def feature_signal_report(spark: SparkSession, root: str) -> DataFrame:
    """How well each column of the feature tables alone separates positive from negative labels."""
    use_utc(spark)
    labels = read_table(spark, root, "training_labels").distinct().where("label in (0, 1)")
    return feature_signal(labels, {t: (read_table(spark, root, t), columns) for t, columns in FEATURE_TABLES.items()}, "customer_id")


def build_page_view_features(spark: SparkSession, root: str, table: str = "page_view_history") -> DataFrame:
    """The history of each customer's 30-day page view count: one row for each day on which it changed.

    A training row's count is that of the newest row on or before its day.
    """
    use_utc(spark)
    events = read_table(spark, root, "events").where("event_type = 'view' and ts is not null and user_id is not null").distinct()
    views = events.select(F.col("user_id").alias("customer_id"), F.to_date("ts").alias("day"))
    latest = views.agg(F.max("day")).first()[0]
    history = rolling_counts(views, "customer_id", "day", 30, F.lit(latest)).withColumnRenamed("count", "page_views_count_30days")
    publish_table(history, table)
    return spark.table(table)


# Materialization ------------------------------------------------------------------------------

def _training_rows(spark: SparkSession, root: str, percentage, seed: int) -> DataFrame:
    rows = training_set(spine_rows(spark, root), [customer_lookup(spark, root, DEFAULTS)], target="label")
    return split(rows, "label_id", percentage, seed)


def _ensure_side(spark: SparkSession, path: str, schema) -> None:
    """A split with no rows writes no folder; give it an empty Parquet table instead."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def write_split(rows: DataFrame, name: str, out_root: str | None = None) -> tuple[str, str]:
    """Write `rows` once, by their `split` column; return the folders of the train and the eval rows.

    No table shows them yet.
    """
    base = new_version_path(rows.sparkSession, f"{name}_split", out_root)
    rows.write.mode("errorifexists").partitionBy("split").parquet(base)
    paths = f"{base}/split=train", f"{base}/split=eval"
    for path in paths:
        _ensure_side(rows.sparkSession, path, rows.drop("split").schema)
    return paths


def materialize(spark: SparkSession, root: str, dataset_id: int = 1, project_id: int = 1,
                name: str = "customer_tier_v1", eol_id: int = 1, percentage: float = 20.0,
                seed: int = 42, target: str = "label", training_table: str | None = None,
                eval_table: str | None = None, datasets_table: str = "datasets",
                out_root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Build the training set, write its train and eval halves, then upsert the dataset record.

    The training set is computed and written once, partitioned by split;
    the train and eval tables are then pointed at the two partition
    folders.  No table is switched before all three are written, so a failed
    write leaves the earlier tables and record as they were.
    Returns (rows with split column, dataset record).
    """
    use_utc(spark)
    training_table = training_table or f"{name}_train"
    eval_table = eval_table or f"{name}_eval"
    rows = _training_rows(spark, root, percentage, seed)
    paths = write_split(rows, name, out_root)
    definition = json.dumps([customer_lookup(spark, root, DEFAULTS).describe()], sort_keys=True)
    record = spark.createDataFrame([(
        dataset_id, project_id, name, eol_id, definition, "hash",
        Decimal(str(percentage)).quantize(Decimal("0.01")), True, training_table, eval_table, target)],
        DATASETS)
    record_path = write_upsert(spark, datasets_table, record, ["id"], out_root)
    for table, path in ((training_table, paths[0]), (eval_table, paths[1]), (datasets_table, record_path)):
        point_table(spark, table, path)
    written = spark.read.schema(rows.schema).option("basePath", os.path.dirname(paths[0])).parquet(*paths).select(*rows.columns)
    return written, spark.table(datasets_table).where(F.col("id") == F.lit(dataset_id))


def build_training_set(spark: SparkSession, root: str, percentage: float = 20.0, seed: int = 42) -> DataFrame:
    """Spine rows with features, defaults and split, materialized as train and eval tables."""
    rows, _ = materialize(spark, root, percentage=percentage, seed=seed)
    return rows


def materialize_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The dataset record after writing both halves of the split training set."""
    _, record = materialize(spark, root, dataset_id=1, project_id=1, name="customer_tier_v1", eol_id=1,
                            percentage=20.0, target="label")
    return record


# Label model ------------------------------------------------------------------------------

def model_record(spark: SparkSession, name: str, description: str, auc: float | None, params: dict) -> DataFrame:
    """A row for the table of logged models, with the area under the ROC curve over the eval rows."""
    now = int(time.time() * 1000)
    return spark.createDataFrame([(
        "m-" + uuid.uuid4().hex, "label_model", name, now, now, spark.sparkContext.sparkUser(), description, None,
        [] if auc is None else [("auc", auc, "eval", 0)], [(k, str(v)) for k, v in sorted(params.items())])], LOGGED_MODELS)


def train_label_model(spark: SparkSession, root: str, percentage: float = 20.0, seed: int = 42,
                      models_table: str = "trained_models", out_root: str | None = None) -> DataFrame:
    """Fit a gradient-boosted classifier on the train rows and score every labeled eval row.

    Features: membership tier (cleaned to lower case without padding, one-hot
    with a slot for unseen values), age (impossible ages treated as missing)
    and 30-day page views, with missing values imputed by the train median
    and a missing-indicator per numeric feature.  The fitted pipeline is saved
    next to the warehouse and recorded, with its parameters and the eval
    area under the ROC curve, as a logged model.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    use_utc(spark)
    rows = _training_rows(spark, root, percentage, seed).where(F.col("label").isNotNull())
    age = F.col("age")
    prepared = rows.select(
        "label_id", F.col("label").cast("int").alias("label"), "split",
        F.coalesce(F.lower(F.trim("membership_tier")), F.lit("missing")).alias("tier"),
        F.when((age > 0) & (age < 120), age).cast("double").alias("age_clean"),
        F.col("page_views_count_30days").cast("double").alias("views"),
    ).withColumn("age_missing", F.col("age_clean").isNull().cast("double")) \
     .withColumn("views_missing", F.col("views").isNull().cast("double"))
    # Fitting makes many passes; cut the lineage once into the shared checkpoint folder.
    prepared = prepared.checkpoint()
    train = prepared.where(F.col("split") == "train")
    evals = prepared.where(F.col("split") == "eval")
    params = {"maxIter": 40, "maxDepth": 4, "stepSize": 0.1, "seed": seed}
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="tier", outputCol="tier_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["tier_idx"], outputCols=["tier_vec"], handleInvalid="keep"),
        Imputer(inputCols=["age_clean", "views"], outputCols=["age_f", "views_f"], strategy="median"),
        VectorAssembler(inputCols=["tier_vec", "age_f", "views_f", "age_missing", "views_missing"],
                        outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", **params),
    ])
    model = pipeline.fit(train)
    scored = model.transform(evals).select(
        "label_id", "label", vector_to_array("probability")[1].alias("score"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score",
                                        metricName="areaUnderROC").evaluate(scored)
    model_path = new_version_path(spark, "label_models", out_root)
    model.write().save(model_path)
    append_rows(model_record(spark, "label_model", f"gradient-boosted trees on {FEATURES}; pipeline at {model_path}", float(auc),
                             {**params, "percentage": percentage}), models_table)
    return scored


# Plain-SQL statements of the same results over the raw tables (DuckDB dialect) --------------

_FEATURE_ROWS = """SELECT DISTINCT customer_id, membership_tier, age, page_views_count_30days
  FROM customer_features WHERE customer_id IS NOT NULL"""

TEXT_FEATURES = ("membership_tier", "favorite_category", "value_segment")

_SIGNALS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS feature, CAST({'NULL' if c in TEXT_FEATURES else c} AS DOUBLE) AS number, "
    f"{c if c in TEXT_FEATURES else 'NULL'} AS text, label FROM l JOIN (SELECT DISTINCT * FROM {t}) USING (customer_id)"
    for t, columns in FEATURE_TABLES.items() for c in columns)

FEATURE_SIGNAL_REPORT_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM training_labels WHERE label IN (0, 1)),
 v AS ({_SIGNALS}),
 s AS (SELECT table_name, feature, label, coalesce(number, avg(label) OVER (PARTITION BY table_name, feature, text)) AS score
       FROM v WHERE text IS NOT NULL OR (number IS NOT NULL AND NOT isnan(number))),
 r AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY table_name, feature, score) - 1) / 2 AS place
       FROM s WINDOW w AS (PARTITION BY table_name, feature ORDER BY score))
SELECT table_name, feature, count(*) AS labelled_rows,
       (sum(place) FILTER (WHERE label = 1) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM r GROUP BY 1, 2
"""

PAGE_VIEW_FEATURES_SQL = """
WITH v AS (SELECT user_id, CAST(ts AS DATE) AS day FROM (SELECT DISTINCT * FROM events WHERE event_type = 'view' AND ts IS NOT NULL AND user_id IS NOT NULL)),
 d AS (SELECT u.user_id, CAST(x.day AS DATE) AS day FROM (SELECT DISTINCT user_id FROM v) u,
              (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM v) x),
 c AS (SELECT d.user_id, d.day, count(v.day) AS n FROM d LEFT JOIN v ON v.user_id = d.user_id AND v.day BETWEEN d.day - 29 AND d.day GROUP BY ALL)
SELECT user_id AS customer_id, day, n AS page_views_count_30days
FROM (SELECT *, lag(n, 1, 0) OVER (PARTITION BY user_id ORDER BY day) AS before FROM c) WHERE n <> before
"""

FEATURE_LOOKUP_SQL = f"""
WITH f AS ({_FEATURE_ROWS})
SELECT s.label_id, s.customer_id, s.observed_at, s.label,
       f.membership_tier, f.age, f.page_views_count_30days
FROM training_labels s LEFT JOIN f ON s.customer_id = f.customer_id
"""

FEATURE_LOOKUP_DEFAULTS_SQL = f"""
WITH f AS ({_FEATURE_ROWS})
SELECT s.label_id, s.customer_id, s.observed_at, s.label,
       CASE WHEN f.customer_id IS NULL THEN 'bronze' ELSE f.membership_tier END AS membership_tier,
       CASE WHEN f.customer_id IS NULL THEN 18 ELSE f.age END AS age,
       f.page_views_count_30days
FROM training_labels s LEFT JOIN f ON s.customer_id = f.customer_id
"""

FEATURE_COVERAGE_SQL = f"""
WITH f AS ({_FEATURE_ROWS}),
 j AS (SELECT s.customer_id, f.customer_id IS NOT NULL AS found, f.membership_tier, f.age,
              f.page_views_count_30days
       FROM training_labels s LEFT JOIN f ON s.customer_id = f.customer_id)
SELECT count(*) AS spine_rows, count_if(found) AS found_rows, count_if(NOT found) AS missing_rows,
       count(DISTINCT customer_id) FILTER (WHERE NOT found) AS distinct_missing_customers,
       count_if(found AND membership_tier IS NULL) AS null_tier_rows,
       count_if(found AND age IS NULL) AS null_age_rows,
       count_if(found AND page_views_count_30days IS NULL) AS null_views_rows
FROM j
"""

LABEL_RATE_BY_TIER_SQL = f"""
WITH t AS ({FEATURE_LOOKUP_DEFAULTS_SQL})
SELECT membership_tier, count(*) AS rows, count(label) AS labeled_rows,
       count_if(label = 1) AS positive_rows,
       count_if(label = 1) / nullif(count(label), 0) AS positive_rate
FROM t GROUP BY membership_tier
"""

LATE_LABEL_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM training_labels)
SELECT CAST(timezone('UTC', observed_at) AS DATE) AS day, count(*) AS rows,
       count_if(ingested_at > observed_at + INTERVAL 24 HOUR) AS late_rows,
       max(epoch_us(ingested_at) - epoch_us(observed_at)) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY 1
"""

TRAINING_DATA_METRICS_SQL = """
WITH d AS (SELECT DISTINCT * FROM training_labels WHERE observed_at IS NOT NULL),
     g AS (SELECT CAST(timezone('UTC', observed_at) AS DATE) AS day, count(*) AS n, count(label) AS labelled,
                  count_if(label = 1) AS positive, count_if(customer_id IN (SELECT customer_id FROM customer_features WHERE customer_id IS NOT NULL)) AS hits,
                  epoch_ms(max(observed_at)) AS latest
           FROM d GROUP BY 1),
     k AS (SELECT 'label_rows' AS key, CAST(n AS DOUBLE) AS value, day, latest FROM g
           UNION ALL SELECT 'positive_rate', positive / labelled, day, latest FROM g WHERE labelled > 0
           UNION ALL SELECT 'feature_hit_rate', hits / n, day, latest FROM g)
SELECT key, value, CAST(day - DATE '1970-01-01' AS BIGINT) AS step, latest AS timestamp FROM k
"""

# Eval when the code of label_id (seed 42) falls under 20 percent of 2**31.
SPLIT_ROWS_SQL = """
WITH p AS (SELECT label_id, (label_id % 128 + 128) % 128 AS place FROM training_labels)
SELECT label_id,
  CASE WHEN (place * 1327217885 + 8 * CAST('0x' || substr(md5((label_id - place) || ':42'), 1, 7) AS BIGINT)) % 2147483648
            * 10000 < 2000 * 2147483648 THEN 'eval' ELSE 'train' END AS split
FROM p
"""


def feature_leakage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of observation: spine rows, rows with a feature row, and rows whose feature
    row was last updated after the label was observed (the feature may leak the future).

    The spine is pre-aggregated per (customer, day, observation time) before the join, so a
    customer with very many labels meets the feature table once per distinct time.
    """
    use_utc(spark)
    spine = (read_table(spark, root, "training_labels").dropDuplicates(["label_id"])
             .groupBy("customer_id", "observed_at").agg(F.count(F.lit(1)).alias("_n")))
    updated = (read_table(spark, root, "customer_features").where(F.col("customer_id").isNotNull())
               .groupBy("customer_id").agg(F.max("updated_at").alias("updated_at")))
    j = spine.join(updated, "customer_id", "left")
    n = F.col("_n")
    return (j.groupBy(F.to_date("observed_at").alias("day"))
            .agg(F.sum(n).cast("bigint").alias("rows"),
                 F.coalesce(F.sum(F.when(F.col("updated_at").isNotNull(), n)), F.lit(0)).cast("bigint")
                 .alias("found_rows"),
                 F.coalesce(F.sum(F.when(F.col("updated_at") > F.col("observed_at"), n)), F.lit(0)).cast("bigint")
                 .alias("future_feature_rows")))


FEATURE_LEAKAGE_REPORT_SQL = """
WITH s AS (SELECT DISTINCT * FROM training_labels),
 u AS (SELECT customer_id, max(updated_at) AS updated_at FROM customer_features
       WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(timezone('UTC', s.observed_at) AS DATE) AS day, count(*) AS rows,
       count(u.updated_at) AS found_rows, count_if(u.updated_at > s.observed_at) AS future_feature_rows
FROM s LEFT JOIN u USING (customer_id) GROUP BY 1
"""
