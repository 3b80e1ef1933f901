"""Loading deliveries into stored tables.

Every store is a partitioned Parquet table written with dynamic partition
overwrite, so a repeated or restarted load rewrites the same partitions with
the same rows and never appends duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnocast.functions.columns import nan_to_null
from limnocast.operators.observations import clean_targets
from limnocast.operators.weather import clean_weather_forecast, clean_weather_history
from limnocast.session import checkpointed
from limnocast.sources.sinks import upsert_partitions, write_partitioned
from limnocast.sources.tables import conform, read_observations_csv


def load_targets(spark: SparkSession, csv_path: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Clean the raw observation file into a table partitioned by variable, and quarantine conflicts.

    The clean table is replaced as a whole (a delivery is the full file); keys
    with disagreeing values also go to the quarantine table.  Returns the
    clean rows.
    """
    clean = checkpointed(clean_targets(read_observations_csv(spark, csv_path)))
    write_partitioned(clean, table_path, ["variable"], replace_all=True, spread_by=["site_id", "datetime"])
    clean.where(F.col("conflict")).write.mode("overwrite").parquet(quarantine_path)
    return clean


def store_weather_history(spark: SparkSession, delivery: DataFrame, path: str) -> None:
    """Add a delivery of hourly weather to the store partitioned by site and month.

    The store keeps the distinct input rows (NaN as NULL), so merging is a
    union and a de-duplication; only the (site, month) partitions the
    delivery touches are rewritten.  Read the clean table with
    ``clean_weather_history(spark.read.parquet(path))``.
    """
    rows = conform(delivery, "weather_history").withColumn("prediction", nan_to_null("prediction"))
    rows = rows.withColumn("month", F.date_format("datetime", "yyyy-MM"))

    def merge(existing, new):
        both = new if existing is None else existing.unionByName(new)
        return both.dropDuplicates()

    upsert_partitions(rows, path, ["site_id", "month"], merge)


def stored_weather_history(spark: SparkSession, path: str) -> DataFrame:
    """The clean hourly table of a weather-history store."""
    return clean_weather_history(conform(spark.read.parquet(path), "weather_history"))


def store_weather_issues(spark: SparkSession, delivery: DataFrame, path: str) -> None:
    """Write delivered ensemble issues to the store partitioned by issue date.

    A delivery replaces a site's earlier copy of the issue as a whole and leaves
    other sites as they are.  Loading the same issue twice leaves the table
    unchanged, and a restarted load rewrites what it had written.
    """
    clean = checkpointed(clean_weather_forecast(conform(delivery, "weather_forecast")))

    def replace(existing, new):
        if existing is None:
            return new
        delivered = new.select("reference_datetime", "site_id").distinct()
        return existing.join(delivered, ["reference_datetime", "site_id"], "left_anti").unionByName(new)

    upsert_partitions(clean, path, ["reference_datetime"], replace, spread_by=["site_id", "datetime"])
