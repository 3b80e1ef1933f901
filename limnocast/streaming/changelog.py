"""Structured Streaming plumbing: table streams, a changelog sink and its current view.

A stateful streaming aggregation in ``update`` mode emits, per micro-batch,
the new value of every key that changed.  ``changelog_sink`` appends those
rows to a Parquet table partitioned by batch id; replaying a batch after a
restart overwrites its own partition, so nothing is counted twice.  The
current table is the latest row per key (``max_by`` over the batch id), a
single aggregation that combines map-side.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnocast.session import checkpoint_dir
from limnocast.sources.tables import ddl

BATCH = "batch_id"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress, and its changelog or stored table."""

    checkpoint: str
    changelog: str
    store: str

    @classmethod
    def under(cls, folder: str) -> "StreamPaths":
        folder = folder.rstrip("/")
        return cls(f"{folder}/checkpoint", f"{folder}/changelog", f"{folder}/store")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamPaths":
        """New folders under the session's shared checkpoint folder."""
        return cls.under(f"{checkpoint_dir(spark)}/streams/{name}-{uuid.uuid4().hex}")


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``folder``.

    A table stored as a directory ``<folder>/<name>.parquet/`` streams its part
    files; otherwise every ``*<name>.parquet`` file directly in ``folder`` is
    a delivery.  New deliveries are new files.  The declared schema is used,
    so no inference runs on the stream.
    """
    from limnocast.sources.sinks import is_directory

    reader = spark.readStream.schema(ddl(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table_dir = f"{folder.rstrip('/')}/{name}.parquet"
    if is_directory(spark, table_dir):
        return reader.parquet(table_dir)
    return reader.option("pathGlobFilter", f"*{name}.parquet").parquet(folder)


def changelog_sink(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """``foreachBatch`` function writing each batch's changed keys under ``batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform is not None else batch
        (
            rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def run_until_caught_up(
    stream: DataFrame,
    paths: StreamPaths,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    output_mode: str = "update",
    sink: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Process everything available now, checkpointing progress, then stop.

    Batches go to the changelog unless ``sink`` takes them; it may get a batch again
    after a stop.  Calling this again with the same ``paths`` resumes from the last
    committed batch and processes only new input.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink or changelog_sink(paths.changelog, transform))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_view(spark: SparkSession, paths: StreamPaths, keys: Sequence[str], values: Sequence[str], schema: str) -> DataFrame:
    """Latest changelog row of every key; an empty table when nothing has arrived yet."""
    from limnocast.sources.sinks import path_exists

    if not path_exists(spark, paths.changelog):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(f"{schema}, {BATCH} bigint").parquet(paths.changelog)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])
