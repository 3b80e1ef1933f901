"""Laws of the forecast archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from limnocast.operators import archive
from limnocast.sources.tables import read_baselines, read_table


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_snapshot_after_last_publication_is_the_archive(spark):
    summaries = read_table(spark, data_dir("odd"), "forecast_summaries")
    last = summaries.agg(F.max("pub_datetime")).first()[0]
    assert _sorted(archive.archive_as_of(summaries, last)) == _sorted(archive.merge_forecast_summaries(summaries))


def test_ambiguous_latest_versions_are_reported_not_kept(spark):
    t = dt.datetime(2025, 1, 2, 6)
    # Made-up submissions: two disagreeing rows at the latest publication, one older version.
    rows = [
        ("m", dt.date(2025, 1, 1), dt.date(2025, 1, 3), "s", "Bloom_binary_mean", "bernoulli", 0.2, None, t, "fwcast", "P1D"),
        ("m", dt.date(2025, 1, 1), dt.date(2025, 1, 3), "s", "Bloom_binary_mean", "bernoulli", 0.3, None, t, "fwcast", "P1D"),
        ("m", dt.date(2025, 1, 1), dt.date(2025, 1, 3), "s", "Bloom_binary_mean", "bernoulli", 0.9, None,
         t - dt.timedelta(hours=5), "fwcast", "P1D"),
        ("m", dt.date(2025, 1, 1), dt.date(2025, 1, 4), "s", "Bloom_binary_mean", "bernoulli", 0.4, None, t, "fwcast", "P1D"),
        ("m", dt.date(2025, 1, 1), dt.date(2025, 1, 4), "s", "Bloom_binary_mean", "bernoulli", 0.4, None, t, "fwcast", "P1D"),
    ]
    df = spark.createDataFrame(
        rows,
        "model_id string, reference_datetime date, datetime date, site_id string, variable string, family string, "
        "mean double, sd double, pub_datetime timestamp_ntz, project_id string, duration string",
    )
    kept = archive.merge_forecast_summaries(df).collect()
    assert [(r.datetime.day, r.mean, r.versions) for r in kept] == [(4, 0.4, 1)]
    side = archive.ambiguous_forecasts(df).collect()
    assert [(r.datetime.day, r.versions) for r in side] == [(3, 2)]


COLUMNS = (
    "model_id string, reference_datetime date, datetime date, site_id string, variable string, family string, "
    "mean double, sd double, pub_datetime timestamp_ntz, project_id string, duration string"
)


def _submitted(spark, *rows):
    """Made-up submissions of one forecast: model, mean, hour of publication, duration."""
    day = dt.date(2025, 1, 1)
    full = [(m, day, day, "s", "v", "normal", x, 1.0, dt.datetime(2025, 1, 1, h), "fwcast", d) for m, x, h, d in rows]
    return spark.createDataFrame(full, COLUMNS)


def test_stored_archive_drops_what_no_longer_holds(spark, scratch):
    """A forecast may turn ambiguous or change its duration, which empties its partition."""
    stored = lambda: [(r.model_id, r["mean"], r.duration, r.versions) for r in archive.current_archive(spark, scratch).orderBy("model_id").collect()]
    assert stored() == []
    archive.store_archive(spark, _submitted(spark, ("007", 1.0, 1, "P1D"), ("a b%c+d/e", 2.0, 1, "P1D"), ("other", 5.0, 1, "P1D")), scratch)
    assert stored() == [("007", 1.0, "P1D", 1), ("a b%c+d/e", 2.0, "P1D", 1), ("other", 5.0, "P1D", 1)]
    archive.store_archive(spark, _submitted(spark, ("007", 3.0, 2, "PT1H"), ("a b%c+d/e", 4.0, 1, "P1D")), scratch)
    assert stored() == [("007", 3.0, "PT1H", 2), ("other", 5.0, "P1D", 1)]
    side = spark.read.parquet(f"{scratch}/ambiguous").collect()
    assert [(r.model_id, r.versions) for r in side] == [("a b%c+d/e", 1)]
    archive.store_archive(spark, _submitted(spark, ("a b%c+d/e", 6.0, 3, "P1D")), scratch)
    assert stored()[1:] == [("a b%c+d/e", 6.0, "P1D", 2), ("other", 5.0, "P1D", 1)]
    assert spark.read.parquet(f"{scratch}/ambiguous").count() == 0


def test_baselines_are_read_from_the_stored_archive_alone(spark, scratch):
    summaries = read_table(spark, data_dir("odd"), "forecast_summaries")
    archive.store_archive(spark, summaries, scratch)
    found = read_baselines(spark, f"{scratch}/current")
    want = archive.merge_forecast_summaries(summaries).where("model_id in ('climatology', 'persistenceRW')")
    assert _sorted(found) == _sorted(want.drop("versions")) and found.count() > 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [model_id" in plan
