"""Streaming jobs end equal to their batch counterparts, in any batching."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from limnocast import jobs, streaming_jobs
from limnocast.config import DEFAULT_PROJECT, LABEL_VARIABLE
from limnocast.operators import archive, observations
from limnocast.streaming import maintained
from limnocast.sources.tables import ddl, read_table
from limnocast.streaming.changelog import StreamPaths


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "stream_job, batch_job",
    [
        (streaming_jobs.stream_label_table, jobs.label_series),
        (streaming_jobs.stream_daily_weather, jobs.daily_weather_features),
        (streaming_jobs.stream_summary_upsert, jobs.merge_forecast_summaries),
        (streaming_jobs.stream_issue_completeness, jobs.issue_completeness),
        (streaming_jobs.stream_running_scores, jobs.score_by_date),
    ],
)
def test_stream_equals_batch(spark, stream_job, batch_job):
    root = data_dir("odd")
    got = stream_job(spark, root)
    want = batch_job(spark, root)
    cols = want.columns
    a, b = _rows(got.select(*cols)), _rows(want)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-12)
            else:
                assert u == v


def test_label_stream_in_pieces_and_restart(spark, scratch):
    """Rows split over several files and two runs give the batch label table."""
    src = spark.read.parquet(os.path.join(data_dir("odd"), "insitu_targets.parquet"))
    incoming = os.path.join(scratch, "incoming")
    paths = StreamPaths.under(os.path.join(scratch, "state"))
    parts = src.randomSplit([0.3, 0.3, 0.4], seed=7)
    # First delivery: two pieces, written as separate files, processed in two micro-batches.
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(os.path.join(scratch, f"piece{i}"))
    os.makedirs(incoming)
    for i in range(2):
        (f,) = [p for p in os.listdir(os.path.join(scratch, f"piece{i}")) if p.endswith(".parquet")]
        shutil.copy(os.path.join(scratch, f"piece{i}", f), os.path.join(incoming, f"p{i}-insitu_targets.parquet"))
    maintained.label_table(spark, incoming, paths, max_files=1)
    # Second delivery after a restart: the rest, including repeats of rows already seen.
    parts[2].unionByName(parts[0].limit(50)).coalesce(1).write.parquet(os.path.join(scratch, "piece2"))
    (f,) = [p for p in os.listdir(os.path.join(scratch, "piece2")) if p.endswith(".parquet")]
    shutil.copy(os.path.join(scratch, "piece2", f), os.path.join(incoming, "p2-insitu_targets.parquet"))
    got = maintained.label_table(spark, incoming, paths, max_files=1)
    want = observations.label_series(src)
    assert _rows(got) == _rows(want)


def test_stream_reads_directory_tables(spark, scratch):
    """A table stored as a folder of part files streams all of them."""
    src = spark.read.parquet(os.path.join(data_dir("odd"), "forecast_summaries.parquet"))
    src.repartition(4).write.parquet(os.path.join(scratch, "forecast_summaries.parquet"))
    got = streaming_jobs.stream_summary_upsert(spark, scratch)
    want = archive.merge_forecast_summaries(src)
    assert got.count() == want.count() > 0


def test_score_vanishes_when_its_forecast_becomes_ambiguous(spark, scratch):
    """A late row that contradicts a model's only forecast of a date removes the stored score."""
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)

    def deliver(name, rows, number):
        folder = os.path.join(scratch, f"{name}-{number}")
        spark.createDataFrame(rows, ddl(name)).coalesce(1).write.parquet(folder)
        (f,) = [p for p in os.listdir(folder) if p.endswith(".parquet")]
        shutil.copy(os.path.join(folder, f), os.path.join(incoming, f"p{number}-{name}.parquet"))

    day, origin, published = dt.date(2025, 6, 5), dt.date(2025, 6, 4), dt.datetime(2025, 6, 4, 12)

    def forecast(model, mean):
        values = dict(
            project_id=DEFAULT_PROJECT, model_id=model, reference_datetime=origin, datetime=day, site_id="fcre",
            variable=LABEL_VARIABLE, family="normal", mean=mean, sd=0.1, pub_datetime=published, duration="P1D",
        )
        return tuple(values[f.name] for f in read_table(spark, data_dir("odd"), "forecast_summaries").schema)

    observed = read_table(spark, data_dir("odd"), "insitu_targets").where(F.col("variable") == LABEL_VARIABLE).limit(1)
    moment = F.lit(dt.datetime(2025, 6, 5)).cast(observed.schema["datetime"].dataType)
    observed = observed.withColumns(
        {"project_id": F.lit(DEFAULT_PROJECT), "site_id": F.lit("fcre"), "datetime": moment, "observation": F.lit(1.0)}
    )
    deliver("insitu_targets", [tuple(r) for r in observed.collect()], 0)
    deliver("forecast_summaries", [forecast("steady", 0.5), forecast("unsure", 0.5)], 0)
    paths = StreamPaths.under(os.path.join(scratch, "state"))
    assert {r.model_id for r in maintained.running_scores(spark, incoming, paths).collect()} == {"steady", "unsure"}
    deliver("forecast_summaries", [forecast("unsure", 0.9)], 1)
    assert {r.model_id for r in maintained.running_scores(spark, incoming, paths).collect()} == {"steady"}
