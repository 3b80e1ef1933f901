"""Writers: single submission files, partitioned archives and upserts.

Partitioned tables are replaced one partition at a time (dynamic partition
overwrite), so re-running a job for the same input rewrites the same files and
never appends duplicates.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnocast.functions.partitions import tasks_for
from limnocast.session import checkpointed


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column=value`` sub-folders directly under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{column}="):
            out.append(name.split("=", 1)[1])
    return sorted(out)


def write_single_csv(df: DataFrame, out_dir: str, file_name: str) -> str:
    """Write a small result as one CSV file with a header and ``NA`` for NULL.

    The rows go through one task, so this is only for bounded outputs such as
    a submission (sites x horizon rows).  An existing file of that name is
    replaced.  Returns the file's path.
    """
    spark = df.sparkSession
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "NA")
        .option("emptyValue", "")
        .csv(staging)
    )
    fs, staging_path = _fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    target = f"{out_dir.rstrip('/')}/{file_name}"
    _, target_path = _fs(spark, target)
    if fs.exists(target_path):
        fs.delete(target_path, False)
    if not fs.rename(parts[0], target_path):
        raise RuntimeError(f"could not move {parts[0]} to {target}")
    fs.delete(staging_path, True)
    return target


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    fmt: str = "parquet",
    replace_all: bool = False,
    spread_by: Sequence[str] = (),
) -> None:
    """Write ``df`` partitioned by ``partition_by``.

    Only the partitions present in ``df`` are replaced unless ``replace_all``;
    writing the same rows twice leaves the table unchanged.  Each partition
    value is written by one task (one file), unless ``spread_by`` names columns
    that large ones are divided by.  Then each task takes a range of these
    columns, of bounded size, so files are about as many as values and tasks;
    ``df`` is read three times and should be stored.
    """
    keys = [*partition_by, *spread_by]
    dealt = df.repartitionByRange(tasks_for(df), *keys) if spread_by else df.repartition(*keys)
    writer = (
        dealt.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy(*partition_by)
    )
    if fmt == "csv":
        writer.option("header", True).option("nullValue", "NA").csv(path)
    else:
        writer.format(fmt).save(path)


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], within: Column, spread_by: Sequence[str] = ()
) -> None:
    """Make ``df`` the rows of a partitioned Parquet table for which ``within`` holds.

    ``within`` is a condition on partition columns.  Partitions that ``df`` no longer has
    become empty; all others stay as they are.  ``spread_by`` is that of ``write_partitioned``.
    """
    write_partitioned(df, path, partition_by, spread_by=spread_by)
    now = df.select(*partition_by).distinct()
    stored = df.sparkSession.read.schema(df.schema).parquet(path).where(within)
    stale = stored.withColumn("_file", F.col("_metadata.file_path")).join(now, list(partition_by), "left_anti")
    emptied = df.drop(*partition_by).limit(0)
    # File paths come URL-encoded, but a plus sign stands for itself.
    folder_of = "url_decode(replace(regexp_replace(_file, '/[^/]*$', ''), '+', '%2B'))"
    for (folder,) in stale.select(F.expr(folder_of)).distinct().collect():
        emptied.write.mode("overwrite").parquet(folder)


def write_archive_csv(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """CSV archive with a header and ``NA`` for NULL, partitioned by columns."""
    write_partitioned(df, path, partition_by, fmt="csv")


def upsert_partitions(
    new_rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    merge,
    spread_by: Sequence[str] = (),
) -> None:
    """Merge new rows into a partitioned Parquet table, rewriting touched partitions only.

    ``merge(existing, new_rows)`` returns the merged rows of the touched
    partitions.  The merged rows are checkpointed before the overwrite, so the
    table is never read and written by the same plan.  ``spread_by`` is that
    of ``write_partitioned``.
    """
    spark = new_rows.sparkSession
    if path_exists(spark, path):
        existing = spark.read.schema(new_rows.schema).parquet(path)
        touched = checkpointed(new_rows.select(*partition_by).distinct())
        # The values of each column, no more than the table has folders, keep other partitions out of the scan.
        for column, values in touched.agg(*[F.collect_set(c).alias(c) for c in partition_by]).first().asDict().items():
            existing = existing.where(F.col(column).isin(values))
        existing = existing.join(touched, list(partition_by), "left_semi")
        merged = merge(existing.select(*new_rows.columns), new_rows)
    else:
        merged = merge(None, new_rows)
    merged = checkpointed(merged)
    write_partitioned(merged, path, partition_by, spread_by=spread_by)
