"""Session helpers.

`build_session` gives a session configured the way the jobs expect: UTC
session time zone, adaptive execution with skew-join handling, and no web
UI.  On a cluster, pass the existing session instead; the jobs only read
settings from it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming aggregation state lives in RocksDB on local disk, not on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "mlyard",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in `spark.checkpoint.dir`.

    Streaming progress and lineage cuts go here.  The folder must be shared
    storage visible to every executor; a missing setting is an error rather
    than a silent fallback to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """The folder under which published tables are written (`spark.sql.warehouse.dir`)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
