"""Tables kept current while their inputs arrive as streams.

Each job declares a stateful aggregation whose state is the minimal summary
of a key (min/max of values, a set of versions, presence flags), lets Spark
keep it in the checkpointed state store, and turns the latest state of each
key into the published row.  Late rows simply update their key; no watermark
drops them.  The final tables equal the batch operators over the whole input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnocast.config import DEFAULT_PROJECT, LABEL_VARIABLE
from limnocast.functions.columns import nan_to_null, single_value
from limnocast.functions.partitions import partitioned_by
from limnocast.operators import archive, scoring
from limnocast.operators.weather import FEATURE_COLUMNS, MODEL_VARIABLES, clean_weather_forecast, features_from_means
from limnocast.session import checkpointed
from limnocast.sources.sinks import path_exists, write_partitioned
from limnocast.sources.tables import ddl
from limnocast.streaming.changelog import StreamPaths, current_view, run_until_caught_up, table_stream


def label_table(
    spark: SparkSession, folder: str, paths: StreamPaths, project_id: str = DEFAULT_PROJECT, max_files: int | None = None
) -> DataFrame:
    """The daily bloom label table, maintained from a stream of observation rows."""
    rows = table_stream(spark, folder, "insitu_targets", max_files).where(
        (F.col("project_id") == project_id) & (F.col("variable") == LABEL_VARIABLE)
    )
    state = rows.groupBy("site_id", F.to_date("datetime").alias("datetime")).agg(
        F.min(nan_to_null("observation")).alias("lo"), F.max(nan_to_null("observation")).alias("hi")
    )
    run_until_caught_up(state, paths)
    view = current_view(spark, paths, ["site_id", "datetime"], ["lo", "hi"], "site_id string, datetime date, lo double, hi double")
    return view.where(F.col("lo").isNull() | (F.col("lo") == F.col("hi"))).select(
        "site_id",
        "datetime",
        F.col("lo").alias("observation"),
        F.when(F.col("lo") == 0, F.lit(0.0)).when(F.col("lo").isNotNull(), F.lit(1.0)).alias("label"),
    )


def daily_weather(
    spark: SparkSession, folder: str, paths: StreamPaths, threshold: float = 150.0, max_files: int | None = None
) -> DataFrame:
    """Daily weather features, maintained from a stream of hourly rows.

    Exact repeats are dropped by streaming de-duplication, whose state holds
    the distinct rows seen; a late hour updates its day's means.
    """
    rows = (
        table_stream(spark, folder, "weather_history", max_files)
        .where(F.col("variable").isin(list(MODEL_VARIABLES)))
        .withColumn("prediction", nan_to_null("prediction"))
        .dropDuplicates(["site_id", "datetime", "parameter", "variable", "prediction"])
    )
    state = rows.groupBy("site_id", F.to_date("datetime").alias("datetime")).agg(
        *[F.avg(F.when(F.col("variable") == v, F.col("prediction"))).alias(f"m__{i}") for i, v in enumerate(MODEL_VARIABLES)]
    )
    run_until_caught_up(state, paths)
    means = [f"m__{i}" for i in range(len(MODEL_VARIABLES))]
    schema = "site_id string, datetime date, " + ", ".join(f"{m} double" for m in means)
    view = current_view(spark, paths, ["site_id", "datetime"], means, schema)
    cols = features_from_means({v: F.col(f"m__{i}") for i, v in enumerate(MODEL_VARIABLES)}, threshold)
    return view.select("site_id", "datetime", *cols).select("site_id", "datetime", *FEATURE_COLUMNS)


def summary_archive(spark: SparkSession, folder: str, paths: StreamPaths, max_files: int | None = None) -> DataFrame:
    """The forecast archive, maintained by upserting a stream of submitted summaries.

    Each micro-batch is merged into the stored archive, which keeps all publications, so
    an older one arriving late can never replace a newer one, and a repeated batch
    changes nothing.
    """
    rows = table_stream(spark, folder, "forecast_summaries", max_files)

    def upsert(batch: DataFrame, _: int) -> None:
        if not batch.isEmpty():
            archive.store_archive(batch.sparkSession, batch, paths.store)

    run_until_caught_up(rows, paths, output_mode="append", sink=upsert)
    return archive.current_archive(spark, paths.store)


def weather_issues(spark: SparkSession, folder: str, paths: StreamPaths, max_files: int | None = None) -> DataFrame:
    """The newest delivery of every weather issue and site, maintained from a stream of deliveries.

    The store is partitioned by issue date.  A batch reads and rewrites only the issues that
    it touches, and of each site keeps just the rows of the latest delivery, whole or in part:
    its other rows may come with later batches.  A repeated batch changes nothing.
    """
    schema = ddl("weather_deliveries")
    rows = table_stream(spark, folder, "weather_deliveries", max_files)

    def replace(batch: DataFrame, _: int) -> None:
        new = checkpointed(batch.withColumn("prediction", nan_to_null("prediction")))
        issues = [d for (d,) in new.select("reference_datetime").distinct().collect()]
        if issues:
            if path_exists(spark, paths.store):
                stored = batch.sparkSession.read.schema(schema).parquet(paths.store)
                new = new.unionByName(stored.where(F.col("reference_datetime").isin(issues)))
            newest = F.max("delivered_at").over(Window.partitionBy("reference_datetime", "site_id"))
            # On one partitioning, of both the distinct rows and the newest delivery.
            rows = partitioned_by(new, "reference_datetime", "site_id").distinct()
            kept = rows.withColumn("newest", newest).where("delivered_at = newest").drop("newest")
            write_partitioned(checkpointed(kept), paths.store, ["reference_datetime"], spread_by=["site_id", "datetime"])

    run_until_caught_up(rows, paths, output_mode="append", sink=replace)
    if not path_exists(spark, paths.store):
        stored = spark.createDataFrame([], schema)
    else:
        stored = spark.read.schema(schema).parquet(paths.store)
    found = clean_weather_forecast(stored, ["delivered_at"])
    return found.select(*[c for c in found.columns if c != "delivered_at"], "delivered_at")


def issue_completeness(
    spark: SparkSession, folder: str, paths: StreamPaths, n_members: int = 31, issue_days: int = 35, max_files: int | None = None
) -> DataFrame:
    """Completeness of every weather issue, maintained from a stream of forecast rows."""
    rows = table_stream(spark, folder, "weather_forecast", max_files).withColumn("prediction", nan_to_null("prediction"))
    present = [
        F.max(F.when((F.col("variable") == v) & F.col("prediction").isNotNull(), 1).otherwise(0)).alias(f"p__{i}")
        for i, v in enumerate(MODEL_VARIABLES)
    ]
    keys = ["reference_datetime", "site_id", "parameter", "day"]
    state = rows.groupBy("reference_datetime", "site_id", "parameter", F.to_date("datetime").alias("day")).agg(*present)
    run_until_caught_up(state, paths)
    flags = [f"p__{i}" for i in range(len(MODEL_VARIABLES))]
    schema = "reference_datetime date, site_id string, parameter int, day date, " + ", ".join(f"{f} int" for f in flags)
    view = current_view(spark, paths, keys, flags, schema)
    complete_day = F.least(*[F.col(f) for f in flags])
    return (
        view.groupBy("reference_datetime", "site_id")
        .agg(
            F.count_distinct("parameter").alias("members"),
            F.count_distinct("day").alias("days"),
            F.max("day").alias("last_day"),
            F.sum(complete_day).cast("bigint").alias("member_days"),
        )
        .withColumn("complete", F.col("member_days") == F.lit(n_members * issue_days))
    )


def running_scores(
    spark: SparkSession,
    folder: str,
    paths: StreamPaths,
    variable: str = LABEL_VARIABLE,
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2026, 1, 1),
    project_id: str = DEFAULT_PROJECT,
    max_files: int | None = None,
) -> DataFrame:
    """Mean CRPS per model, site and valid date, kept current as forecasts and observations stream in.

    Both streams are reduced to one state per scored cell (site and valid
    date): the min and max observation, and the set of forecast versions for
    that date.  Each micro-batch rescores only the cells that changed, with
    the same archive and scoring operators as the batch jobs.
    """
    window = F.col("datetime").between(F.lit(start), F.lit(end))
    obs = (
        table_stream(spark, folder, "insitu_targets", max_files)
        .where((F.col("project_id") == project_id) & (F.col("variable") == variable))
        .select(
            "site_id",
            F.to_date("datetime").alias("datetime"),
            nan_to_null("observation").alias("observation"),
            F.lit(None).cast("struct<model_id: string, reference_datetime: date, pub_datetime: timestamp_ntz, "
                             "family: string, mean: double, sd: double, duration: string>").alias("forecast"),
        )
        .where(window)
    )
    fc = (
        table_stream(spark, folder, "forecast_summaries", max_files)
        .where((F.col("project_id") == project_id) & (F.col("variable") == variable) & window)
        .select(
            "site_id",
            "datetime",
            F.lit(None).cast("double").alias("observation"),
            F.struct("model_id", "reference_datetime", "pub_datetime", "family", "mean", "sd", "duration").alias("forecast"),
        )
    )
    state = obs.unionByName(fc).groupBy("site_id", "datetime").agg(
        F.min("observation").alias("lo"),
        F.max("observation").alias("hi"),
        F.collect_set("forecast").alias("forecasts"),
    )

    def rescore(cells: DataFrame) -> DataFrame:
        cells = checkpointed(cells)  # read several times below
        forecasts = cells.select("site_id", "datetime", F.explode("forecasts").alias("f")).select(
            F.lit(project_id).alias("project_id"),
            F.col("f.model_id").alias("model_id"),
            F.col("f.reference_datetime").alias("reference_datetime"),
            "datetime",
            "site_id",
            F.lit(variable).alias("variable"),
            F.col("f.pub_datetime").alias("pub_datetime"),
            F.col("f.family").alias("family"),
            F.col("f.mean").alias("mean"),
            F.col("f.sd").alias("sd"),
            F.col("f.duration").alias("duration"),
        )
        observed = cells.select(
            "site_id", "datetime", F.lit(variable).alias("variable"),
            single_value(F.col("lo"), F.col("hi")).alias("observation"),
        )
        scored = scoring.scored_forecasts(archive.merge_forecast_summaries(forecasts), observed, project_id)
        scores = scoring.score_by_date(scoring.crps_scores(scored), variable, start, end)
        keys = ["model_id", "site_id", "datetime"]
        removed = forecasts.select(*keys, F.lit(None).cast("double").alias("mean_crps"), F.lit(None).cast("bigint").alias("n"))
        best = F.max(F.struct("n", "mean_crps")).alias("best")
        return scores.select(*keys, "mean_crps", "n").unionByName(removed).groupBy(*keys).agg(best).select(*keys, "best.mean_crps", "best.n")

    run_until_caught_up(state, paths, rescore)
    view = current_view(
        spark,
        paths,
        ["model_id", "site_id", "datetime"],
        ["mean_crps", "n"],
        "model_id string, site_id string, datetime date, mean_crps double, n bigint",
    )
    return view.where("n is not null")
