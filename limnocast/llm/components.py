"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnocast.session import checkpointed

#: Edges for each task of a round.  Spread over all shuffle partitions, a table of few edges
#: would leave many small files on disk in every round.
TASK_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge to another node.

    ``edges`` has columns ``a`` and ``b`` (long, in any direction, repeats
    allowed).  Returns ``node`` and ``component``, the smallest node reachable.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, below the smallest node it knows.  Each
    step is a grouped minimum, which combines before the shuffle, and an equi
    join, so a node with very many neighbours is no bottleneck.  NULL ends and
    loops are ignored.
    """
    stars = checkpointed(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    )
    # The number of edges never grows: a step replaces each by at most one.
    tasks = stars.count() // TASK_EDGES + 1
    seen = None
    while True:
        both = stars.unionAll(stars.select("low", "node")).coalesce(tasks)
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("root"))
        above = both.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("root").alias("low"))
        above = above.where("node <> low").coalesce(tasks).distinct()
        lowest = above.groupBy("node").agg(F.min("low").alias("root"))
        below = above.join(lowest, "node")
        stars = checkpointed(
            below.select("node", F.col("root").alias("low"))
            .unionAll(below.where("low <> root").select(F.col("low").alias("node"), F.col("root").alias("low")))
            .coalesce(tasks)
            .distinct()
        )
        state = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, low))")).first()
        if state == seen:
            return stars.select("node", F.col("low").alias("component"))
        seen = state
