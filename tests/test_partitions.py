"""Rows for each task stay bounded, whatever the size of a table."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from limnocast.functions import partitions
from limnocast.operators import archive, quality, weather
from limnocast.sources.tables import conform
from limnocast.streaming import maintained
from limnocast.streaming.changelog import StreamPaths

ROWS = 4000


@pytest.fixture
def few_rows(monkeypatch):
    """Tasks are given so few rows that small tables need many."""
    monkeypatch.setattr(partitions, "TASK_ROWS", 100)


def _forecast(spark):
    hour = F.timestamp_add("HOUR", F.col("id") % 400, F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz"))
    rows = spark.range(ROWS).select(
        F.lit(dt.date(2025, 1, 1)).alias("reference_datetime"),
        F.lit("lake").alias("site_id"),
        hour.alias("datetime"),
        (F.col("id") / 400).cast("int").alias("parameter"),
        F.lit("air_temperature").alias("variable"),
        F.col("id").cast("double").alias("prediction"),
    )
    return rows.checkpoint()  # else Spark sees which columns are constant and drops them as keys


def _most_rows(df):
    return max(n for (n,) in df.groupBy(F.spark_partition_id()).count().select("count").collect())


def test_cleaned_issues_are_dealt_to_more_tasks_the_more_rows_there_are(spark, few_rows):
    clean = weather.clean_weather_forecast(_forecast(spark))
    assert clean.count() == ROWS
    assert _most_rows(clean) < 300


def test_ensemble_spread_is_dealt_to_more_tasks_the_more_rows_there_are(spark, few_rows):
    spread = weather.weather_ensemble_spread(_forecast(spark))
    assert spread.rdd.getNumPartitions() == ROWS // 100 + 1
    assert spread.agg(F.sum("members")).first()[0] == 17 * 10


def test_audit_is_dealt_to_more_tasks_the_more_rows_there_are(spark, few_rows, monkeypatch):
    dealt = []
    deal = quality.partitioned_by
    monkeypatch.setattr(quality, "partitioned_by", lambda df, *keys: dealt.append(deal(df, *keys)) or dealt[-1])
    report = quality.data_quality_report({"weather_forecast": _forecast(spark)})
    assert {(r.rows, r.repeated_rows, r.conflicting_keys) for r in report.collect()} == {(ROWS, 0, 0)}
    assert _most_rows(dealt[0]) < 300


def test_stored_deliveries_are_written_in_files_of_bounded_size(spark, few_rows, scratch):
    delivered = _forecast(spark).withColumn("delivered_at", F.lit(dt.datetime(2025, 1, 2)).cast("timestamp_ntz"))
    conform(delivered, "weather_deliveries").coalesce(1).write.parquet(f"{scratch}/in/weather_deliveries.parquet")
    assert maintained.weather_issues(spark, f"{scratch}/in", StreamPaths.under(f"{scratch}/job")).count() == ROWS
    assert len(glob.glob(f"{scratch}/job/store/*/*.parquet")) > 20


def test_large_models_are_archived_in_several_files_and_small_ones_in_one(spark, few_rows, scratch):
    day = F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") % 2000).cast("int"))
    rows = spark.range(2020).select(
        F.when(F.col("id") < 2000, "large").otherwise("small").alias("model_id"),
        F.lit(dt.date(2025, 1, 1)).alias("reference_datetime"),
        day.alias("datetime"),
        F.lit("lake").alias("site_id"),
        F.lit("Chla_ugL_mean").alias("variable"),
        F.lit("normal").alias("family"),
        F.lit(1.0).alias("mean"),
        F.lit(1.0).alias("sd"),
        F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias("pub_datetime"),
        F.lit("fwcast").alias("project_id"),
        F.lit("P1D").alias("duration"),
    )
    archive.store_archive(spark, rows, scratch)
    assert archive.current_archive(spark, scratch).count() == 2020
    for table in ("published", "current"):
        files = {m: len(glob.glob(f"{scratch}/{table}/*/*/*/model_id={m}/*.parquet")) for m in ("large", "small")}
        assert files["large"] > 10 and files["small"] <= 2
