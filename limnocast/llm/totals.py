"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each group is dealt into this many cells, each summed by a task of its own.
CELLS = 1024


def running_total(df: DataFrame, group: Column, amount: Column, out: str, order: str = "doc_id") -> DataFrame:
    """Adds ``out``: the sum of ``amount`` (whole numbers) over the rows before this one in its group.

    Rows are ordered by a hash cell of ``order`` and then by ``order`` itself, which
    should be unique; the result depends on the rows only, not on their partitions.
    With an amount of 1, ``out`` numbers the rows of each group from 0 without gaps.
    NULL groups form one group.  No group has to fit into one task: cells are summed
    apart, and their totals (at most groups times ``CELLS`` rows) give the offsets.
    """
    placed = df.withColumns({"_group": group, "_cell": F.pmod(F.xxhash64(order), F.lit(CELLS)), "_amount": amount.cast("long")})
    cells = placed.groupBy(F.col("_group").alias("_g"), F.col("_cell").alias("_c")).agg(F.sum("_amount").alias("_sum"))
    before = Window.partitionBy("_g").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("_g", "_c", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_group", "_cell").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("_before", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
    joined = placed.join(cells, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_cell") == F.col("_c")))
    return joined.select(*df.columns, (F.col("_offset") + F.col("_before")).alias(out))
