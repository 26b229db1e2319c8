"""End-to-end jobs.

Each public function takes a session and the folder holding the raw
tables (`<root>/<table>.parquet`), reads what it needs with declared
schemas, and returns a DataFrame.  Jobs that publish tables write them
under the session's warehouse folder and switch the catalog atomically.
SQL constants next to the jobs state the same results in plain SQL over
the raw tables; the test suite runs them in DuckDB as an independent check.
"""

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """The jobs define days, hours and timestamps in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
