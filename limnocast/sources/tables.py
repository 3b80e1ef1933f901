"""Readers of the four input tables.

Columns are selected and cast by name, so the physical column order of a file
never matters and Parquet scans read only the declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns of each input table, in output order.
SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "insitu_targets": (
        ("project_id", "string"),
        ("site_id", "string"),
        ("datetime", "timestamp_ntz"),
        ("duration", "string"),
        ("depth_m", "double"),
        ("variable", "string"),
        ("observation", "double"),
    ),
    "weather_history": (
        ("site_id", "string"),
        ("datetime", "timestamp_ntz"),
        ("parameter", "int"),
        ("variable", "string"),
        ("prediction", "double"),
    ),
    "weather_forecast": (
        ("reference_datetime", "date"),
        ("site_id", "string"),
        ("datetime", "timestamp_ntz"),
        ("parameter", "int"),
        ("variable", "string"),
        ("prediction", "double"),
    ),
    "weather_deliveries": (
        ("delivered_at", "timestamp_ntz"),
        ("reference_datetime", "date"),
        ("site_id", "string"),
        ("datetime", "timestamp_ntz"),
        ("parameter", "int"),
        ("variable", "string"),
        ("prediction", "double"),
    ),
    "forecast_summaries": (
        ("model_id", "string"),
        ("reference_datetime", "date"),
        ("datetime", "date"),
        ("site_id", "string"),
        ("variable", "string"),
        ("family", "string"),
        ("mean", "double"),
        ("sd", "double"),
        ("pub_datetime", "timestamp_ntz"),
        ("project_id", "string"),
        ("duration", "string"),
    ),
}


def ddl(name: str) -> str:
    """The table's schema as a DDL string, for streaming readers."""
    return ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns by name and cast them to their types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the input tables stored as ``<root>/<name>.parquet``."""
    return conform(spark.read.parquet(table_path(root, name)), name)


def read_observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "insitu_targets")


def read_weather_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_history")


def read_weather_forecast(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_forecast")


def read_forecast_summaries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_summaries")


def read_observations_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw observation file (gzip CSV with a header, ``NA`` for missing).

    Every field is read as text and converted by header name, so extra or
    reordered columns are harmless; unparsable numbers become NULL.
    """
    raw = spark.read.csv(path, header=True, nullValue="NA", inferSchema=False)
    missing = [c for c, _ in SCHEMAS["insitu_targets"] if c not in raw.columns]
    if missing:
        raise ValueError(f"observation file lacks columns {missing}")
    return raw.select(
        *[F.col(c).try_cast(t).alias(c) for c, t in SCHEMAS["insitu_targets"]]
    )


def read_tree(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as a ``key=value`` folder tree under ``root``.

    The declared types hold for folder names too, so a model called ``007`` keeps its
    name, and filters on partition columns prune folders before any file is opened.
    """
    return conform(spark.read.schema(ddl(name)).parquet(root), name)


def read_baselines(
    spark: SparkSession,
    root: str,
    models: list[str] | tuple[str, ...] = ("climatology", "persistenceRW"),
) -> DataFrame:
    """Some models' summaries from a folder tree under ``root``, as ``store_archive`` writes it to ``current``."""
    return read_tree(spark, root, "forecast_summaries").where(F.col("model_id").isin(list(models)))
