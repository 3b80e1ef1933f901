"""Bloom episodes: the runs of bloom days that no clear day interrupts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limnocast.operators.observations import LABEL_SERIES_SQL


def bloom_episodes(labels: DataFrame, chlorophyll: DataFrame) -> DataFrame:
    """One row per episode with its bloom days, the clear days around it and its peak chlorophyll.

    ``labels`` has a ``label`` of 0 or 1 per site and day, ``chlorophyll`` an ``observation``.
    Days without a label neither end nor lengthen an episode.  Without a clear day before or
    after, the true start or end is unknown and that column is NULL.

    Each clear day opens a spell that lasts until the next one; a spell with bloom days is an
    episode.  Windows hold the days of one site.
    """
    blooms = F.col("label") == 1
    so_far = Window.partitionBy("site_id").orderBy("datetime")
    last_clear = F.max(F.when(~blooms, F.col("datetime"))).over(so_far)
    spells = (
        labels.where(F.col("label").isNotNull())
        .withColumn("clear_before", last_clear)
        .groupBy("site_id", "clear_before")
        .agg(
            F.min(F.when(blooms, F.col("datetime"))).alias("first_bloom"),
            F.max(F.when(blooms, F.col("datetime"))).alias("last_bloom"),
            F.count_if(blooms).alias("bloom_days"),
        )
        .withColumn("clear_after", F.lead("clear_before").over(Window.partitionBy("site_id").orderBy("clear_before")))
    )
    columns = ["site_id", "first_bloom", "last_bloom", "bloom_days", "clear_before", "clear_after"]
    days = spells.where("bloom_days > 0").select(*columns, F.explode(F.sequence("first_bloom", "last_bloom")).alias("datetime"))
    values = chlorophyll.select("site_id", "datetime", "observation")
    return days.join(values, ["site_id", "datetime"], "left").groupBy(*columns).agg(F.max("observation").alias("peak_chlorophyll"))


BLOOM_EPISODES_SQL = f"""
WITH l AS (SELECT site_id, datetime, label FROM ({LABEL_SERIES_SQL}) WHERE label IS NOT NULL),
c AS (
  SELECT site_id, CAST(datetime AS DATE) AS datetime,
    CASE WHEN min(observation) = max(observation) THEN min(observation) END AS value
  FROM insitu_targets
  WHERE project_id = 'fwcast' AND variable = 'Chla_ugL_mean' AND NOT isnan(observation) GROUP BY ALL
), g AS (
  SELECT *, count(*) FILTER (label = 0) OVER (PARTITION BY site_id ORDER BY datetime) AS spell FROM l
), e AS (
  SELECT site_id, spell, min(datetime) AS first_bloom, max(datetime) AS last_bloom, count(*) AS bloom_days
  FROM g WHERE label = 1 GROUP BY ALL
)
SELECT site_id, first_bloom, last_bloom, bloom_days,
  (SELECT max(datetime) FROM l WHERE l.site_id = e.site_id AND label = 0 AND datetime < first_bloom) AS clear_before,
  (SELECT min(datetime) FROM l WHERE l.site_id = e.site_id AND label = 0 AND datetime > last_bloom) AS clear_after,
  (SELECT max(value) FROM c WHERE c.site_id = e.site_id AND datetime BETWEEN first_bloom AND last_bloom) AS peak_chlorophyll
FROM e
"""
