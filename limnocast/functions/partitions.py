"""Dealing rows to as many tasks as they need."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows for each task of a grouping or a sorted write.  Hash tables and sorts of a task hold
#: all its rows, up to a kilobyte for each, so this many take some hundred MB.
TASK_ROWS = 300_000


def tasks_for(df: DataFrame) -> int:
    """How many tasks the rows of ``df`` need; this counts them."""
    return df.count() // TASK_ROWS + 1


def partitioned_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hash-partitioned on ``keys``, in more tasks the more rows it has.

    Without a number, Spark merges partitions by their compressed size, and repetitive rows
    take many times that in memory.  ``df`` is read once more to count its rows.
    """
    return df.repartition(tasks_for(df), *keys)
