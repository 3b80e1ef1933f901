"""Named streaming jobs: each streams the tables under ``root`` until caught up.

Every function takes ``(spark, root)``, keeps its progress and state in new
folders under the session's checkpoint folder, and returns the maintained
table once all available input has been processed.  The functions in
``limnocast.streaming.maintained`` take explicit folders for jobs that resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from limnocast.streaming import maintained
from limnocast.streaming.changelog import StreamPaths


def stream_label_table(spark: SparkSession, root: str) -> DataFrame:
    return maintained.label_table(spark, root, StreamPaths.fresh(spark, "label_table"))


def stream_daily_weather(spark: SparkSession, root: str) -> DataFrame:
    return maintained.daily_weather(spark, root, StreamPaths.fresh(spark, "daily_weather"))


def stream_summary_upsert(spark: SparkSession, root: str) -> DataFrame:
    return maintained.summary_archive(spark, root, StreamPaths.fresh(spark, "summary_archive"))


def stream_issue_completeness(spark: SparkSession, root: str) -> DataFrame:
    return maintained.issue_completeness(spark, root, StreamPaths.fresh(spark, "issue_completeness"))


def stream_running_scores(spark: SparkSession, root: str) -> DataFrame:
    return maintained.running_scores(spark, root, StreamPaths.fresh(spark, "running_scores"))


def stream_weather_issue_ingest(spark: SparkSession, root: str) -> DataFrame:
    return maintained.weather_issues(spark, root, StreamPaths.fresh(spark, "weather_issues"))
