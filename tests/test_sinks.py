"""Writers and stores: round trips, idempotent re-runs, restarts and refusals."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from limnocast import jobs
from limnocast.operators import archive, weather
from limnocast.operators.ensemble import SUBMISSION_COLUMNS
from limnocast.plans import forecast as fc
from limnocast.plans import ingest
from limnocast.plans import reforecast as refc
from limnocast.sources.sinks import write_archive_csv
from limnocast.sources.tables import read_table


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_submission_file_round_trip(spark, scratch):
    inputs = jobs._inputs(spark, data_dir("sf0.01"))
    day = dt.date(2025, 6, 4)
    sub = fc.daily_forecast(inputs, day)
    path = fc.publish_submission(sub, scratch, day)
    assert os.path.basename(path) == "biological-2025-06-04-limnocast_logistic.csv"
    back = spark.read.csv(path, header=True, nullValue="NA", inferSchema=True)
    assert back.columns == list(sub.columns)
    assert back.count() == sub.count()
    assert back.where(F.col("site_id") == "asgv").where(F.col("depth_m").isNotNull()).count() == 0
    again = fc.publish_submission(sub, scratch, day)
    assert again == path and len([f for f in os.listdir(scratch) if f.endswith(".csv")]) == 1


def test_submission_refused_on_violation(spark, scratch):
    inputs = jobs._inputs(spark, data_dir("sf0.01"))
    day = dt.date(2025, 6, 4)
    bad = fc.daily_forecast(inputs, day).withColumn("prediction", F.lit(1.5))
    with pytest.raises(fc.SubmissionRejected):
        fc.publish_submission(bad, scratch, day)
    assert not [f for f in os.listdir(scratch) if f.endswith(".csv")]


def test_replay_matches_daily_and_restarts(spark, scratch):
    inputs = jobs._inputs(spark, data_dir("sf0.01"))
    day = dt.date(2025, 6, 4)
    replay = fc.replay_daily_forecasts(inputs, dt.date(2025, 6, 1), dt.date(2025, 6, 7))
    daily = fc.daily_forecast(inputs, day)
    got = {(r.site_id, r.datetime): r for r in replay.collect()}
    want = {(r.site_id, r.datetime): r for r in daily.collect()}
    assert set(got) == set(want)
    for k, r in want.items():
        # Equal up to the order of floating-point sums in the fit.
        assert got[k].prediction == pytest.approx(r.prediction, abs=1e-12)
        assert got[k].asDict() | {"prediction": 0} == r.asDict() | {"prediction": 0}
    out = os.path.join(scratch, "backfill")
    assert fc.publish_replay(inputs, dt.date(2025, 6, 1), dt.date(2025, 6, 7), out) == [day]
    assert fc.publish_replay(inputs, dt.date(2025, 6, 1), dt.date(2025, 6, 7), out) == []
    assert [f for f in os.listdir(out) if f.endswith(".csv")] == ["biological-2025-06-04-limnocast_logistic.csv"]


def test_stopped_backfill_computes_only_missing_dates(spark, scratch, monkeypatch):
    inputs = jobs._inputs(spark, data_dir("sf0.1"))
    issued = inputs.forecast.select(F.date_add("reference_datetime", 1)).distinct().collect()
    first, second, third = sorted(d for (d,) in issued)[:3]
    assert fc.publish_replay(inputs, second, second, scratch) == [second]
    fitted = []
    replay = fc.replay_daily_forecasts
    monkeypatch.setattr(fc, "replay_daily_forecasts", lambda *args: fitted.extend(args[-1]) or replay(*args))
    assert fc.publish_replay(inputs, first, third, scratch) == [first, third] == fitted
    files = sorted(f for f in os.listdir(scratch) if f.endswith(".csv"))
    assert files == [f"biological-{d}-limnocast_logistic.csv" for d in (first, second, third)]
    for name in files:
        back = spark.read.csv(os.path.join(scratch, name), header=True)
        assert back.columns == list(SUBMISSION_COLUMNS) and back.count() > 0


def test_reforecast_archive_restart(spark, scratch):
    inputs = jobs._inputs(spark, data_dir("sf0.01"))
    path = os.path.join(scratch, "members")
    first = refc.store_reforecast(inputs, path)
    assert first == [dt.date(2025, 6, 4)]
    stored = spark.read.parquet(path)
    rows = _sorted(stored.select("datetime", "site_id", "parameter", "prediction"))
    # A rerun with the same seed keeps the finished origin and writes nothing new.
    assert refc.store_reforecast(inputs, path) == []
    assert _sorted(spark.read.parquet(path).select("datetime", "site_id", "parameter", "prediction")) == rows


def test_archive_upsert_is_idempotent(spark, scratch):
    summaries = read_table(spark, data_dir("odd"), "forecast_summaries")
    path = os.path.join(scratch, "archive")
    early, late = summaries.randomSplit([0.5, 0.5], seed=3)
    archive.store_archive(spark, late, path)
    archive.store_archive(spark, early, path)
    archive.store_archive(spark, early, path)
    stored = archive.current_archive(spark, path)
    want = archive.merge_forecast_summaries(summaries)
    cols = want.columns
    assert _sorted(stored.select(*cols)) == _sorted(want)


def test_archive_law_merge_twice(spark):
    summaries = read_table(spark, data_dir("odd"), "forecast_summaries")
    once = archive.merge_forecast_summaries(summaries)
    twice = archive.merge_forecast_summaries(once.drop("versions").unionByName(summaries))
    assert _sorted(once.drop("versions")) == _sorted(twice.drop("versions"))


def test_weather_history_store_rewrites_touched_months(spark, scratch):
    history = read_table(spark, data_dir("odd"), "weather_history")
    path = os.path.join(scratch, "history")
    a, b = history.randomSplit([0.6, 0.4], seed=11)
    ingest.store_weather_history(spark, a, path)
    ingest.store_weather_history(spark, b, path)
    ingest.store_weather_history(spark, b.limit(200), path)
    assert _sorted(ingest.stored_weather_history(spark, path)) == _sorted(weather.clean_weather_history(history))


def test_weather_issue_store_replaces_issue(spark, scratch):
    forecast = read_table(spark, data_dir("sf0.01"), "weather_forecast")
    path = os.path.join(scratch, "issues")
    ingest.store_weather_issues(spark, forecast, path)
    ingest.store_weather_issues(spark, forecast, path)
    stored = spark.read.parquet(path)
    assert stored.count() == weather.clean_weather_forecast(forecast).count()
    # A new copy of one site's issue replaces that site's rows only.
    one = forecast.where(F.col("site_id") == "bvre").where(F.col("parameter") == 0)
    ingest.store_weather_issues(spark, one, path)
    stored = spark.read.parquet(path)
    assert stored.where(F.col("site_id") == "bvre").select("parameter").distinct().count() == 1
    assert stored.where(F.col("site_id") == "fcre").count() == forecast.where(F.col("site_id") == "fcre").dropDuplicates().count()
    assert all(name.startswith("reference_datetime=") for name in os.listdir(path) if name[0] not in "._")
    assert not any(name.startswith("site_id=") for issue in os.listdir(path) if "=" in issue for name in os.listdir(os.path.join(path, issue)))


def test_targets_csv_load(spark, scratch):
    raw = read_table(spark, data_dir("odd"), "insitu_targets")
    csv = os.path.join(scratch, "targets_csv")
    # Columns in another order than the table: the loader matches by header name.
    raw.select("variable", "observation", "site_id", "project_id", "datetime", "depth_m", "duration").write.option(
        "header", True
    ).option("nullValue", "NA").option("compression", "gzip").csv(csv)
    clean = ingest.load_targets(spark, csv, os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine"))
    want = jobs.ingest_targets(spark, data_dir("odd"))
    assert clean.count() == want.count()
    q = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert q.count() == want.where("conflict").count()


def test_holdout_archive_csv(spark, scratch):
    holdout = jobs.holdout_outcomes(spark, data_dir("sf0.01"))
    out = os.path.join(scratch, "holdout")
    write_archive_csv(holdout, out, ["site_id"])
    back = spark.read.csv(out, header=True, nullValue="NA", inferSchema=True)
    assert back.count() == holdout.count()
    folders = sorted(d for d in os.listdir(out) if d.startswith("site_id="))
    assert folders == sorted(f"site_id={r.site_id}" for r in holdout.select("site_id").distinct().collect())


def test_read_baselines_prunes_models(spark, scratch):
    from limnocast.sources.tables import read_baselines

    summaries = read_table(spark, data_dir("sf0.01"), "forecast_summaries")
    tree = os.path.join(scratch, "bundled")
    summaries.write.partitionBy("project_id", "duration", "variable", "model_id").parquet(tree)
    got = read_baselines(spark, tree)
    assert got.columns == summaries.columns
    assert got.count() == summaries.where(F.col("model_id").isin("climatology", "persistenceRW")).count()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        got.explain(mode="formatted")
    scan = [line for line in buf.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert scan and "model_id" in scan[0] and "climatology" in scan[0]
