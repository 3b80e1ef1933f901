"""Near-duplicate vectors by hashing to points of the E8 lattice.

Each table turns unit vectors by a random projection to eight dimensions and rounds them
to the nearest point of E8, the densest packing there, so that close vectors often meet
in one cell.  A vector also looks into the cells next to its own.  What meets anywhere is
compared by exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnocast.llm.components import connected_components
from limnocast.llm.words import mix
from limnocast.session import checkpointed

#: With these, a pair at cosine 0.93 meets in at least one table with probability above 0.999.
#: ``SCALE`` is for 64 dimensions; projected distances shrink with the root of their number.
TABLES, PROBES, SCALE = 16, 4, 6.0

#: The 240 shortest vectors of E8: the steps from a lattice point to its neighbours.
NEIGHBOURS = np.array(
    [
        [signs[0] if k == i else signs[1] if k == j else 0.0 for k in range(8)]
        for i, j in combinations(range(8), 2)
        for signs in product((1.0, -1.0), repeat=2)
    ]
    + [half for half in product((0.5, -0.5), repeat=8) if np.prod(half) > 0]
)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum."""
    point = np.round(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    error = x[odd] - point[odd]
    worst = np.abs(error).argmax(axis=1)
    step = np.where(error[np.arange(len(odd)), worst] >= 0, 1.0, -1.0)
    point[odd, worst] += step
    return point


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest points of E8, which is the even whole points and the same moved by a half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def _cells(points: np.ndarray, salt: np.ndarray) -> np.ndarray:
    h = salt
    for column in np.moveaxis((points * 2).astype(np.int64).view(np.uint64), -1, 0):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + column)
    return h.view(np.int64)


def _hashed(vectors: DataFrame) -> DataFrame:
    """Cells and a 64-bit sign sketch of each row's ``embedding``."""

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(2).offsets.to_numpy())
            for size in np.unique(lengths):
                rows = batch.take(pa.array(np.flatnonzero(lengths == size)))
                x = rows.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
                x = np.pad(x / np.abs(x).max(axis=1)[:, None], ((0, 0), (0, max(0, 8 - size))))
                x /= np.linalg.norm(x, axis=1)[:, None]
                rng = np.random.default_rng([8, int(size)])
                signs = (x @ rng.normal(size=(x.shape[1], 64)) > 0).astype(np.uint64) @ (np.uint64(1) << np.arange(64, dtype=np.uint64))
                home, near = [], []
                for table in range(TABLES):
                    turned = x @ np.linalg.qr(rng.normal(size=(x.shape[1], 8)))[0] * SCALE * np.sqrt(x.shape[1] / 64)
                    point = nearest_lattice_point(turned)
                    closest = np.argsort((point - turned) @ NEIGHBOURS.T, axis=1)[:, :PROBES]
                    salt = mix(rows.column(1).to_numpy().astype(np.uint64) * np.uint64(TABLES) + np.uint64(table)) + np.uint64(size)
                    home.append(_cells(point, salt))
                    near.append(_cells(point[:, None] + NEIGHBOURS[closest], np.repeat(salt[:, None], PROBES, axis=1)))
                lists = lambda a: pa.ListArray.from_arrays(pa.array(np.arange(0, a.size + 1, a.shape[1]), pa.int32()), pa.array(a.ravel()))
                columns = [rows.column(0), pa.array(signs.view(np.int64)), lists(np.stack(home, 1)), lists(np.concatenate(near, 1))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "signs", "home", "near"])

    return vectors.select("vec_id", F.col("label").cast("long"), "embedding").mapInArrow(
        hash_rows, "vec_id long, signs long, home array<long>, near array<long>"
    )


def _close(pairs: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """The pairs ``a``, ``b`` with at least this cosine in double precision."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.float64) for c in (2, 3))
                starts = batch.column(2).offsets.to_numpy()[:-1] - batch.column(2).offsets[0].as_py()
                dot, xx, yy = (np.add.reduceat(v, starts) for v in (x * y, x * x, y * y))
                yield batch.select([0, 1]).filter(pa.array(dot >= cosine * np.sqrt(xx) * np.sqrt(yy)))

    side = lambda x: vectors.select(F.col("vec_id").alias(x), F.col("embedding").alias(f"v_{x}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").where(F.size("v_a") == F.size("v_b"))
    return joined.select("a", "b", "v_a", "v_b").mapInArrow(compare, "a long, b long")


def link_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links vectors of equal label whose cosine is at least ``cosine``.

    ``vectors`` has a unique ``vec_id``, ``label`` (whole number) and ``embedding``; other
    columns are ignored.  Returns per vector ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest ``vec_id`` reachable, its own included) and
    ``kept`` (true for that one).  A vector that is NULL, empty or zero, holds a NULL or
    non-finite number or has no label links with nothing; so do vectors of unlike length.

    Equal vectors are hashed and compared once, and counted by their number.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    sound = F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & ~F.exists("embedding", bad)
    usable = vectors.select("vec_id", "label", "embedding").where(F.coalesce(sound, F.lit(False)))
    kinds = checkpointed(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    )
    member = usable.join(kinds, ["label", "embedding"]).select("vec_id", "first")
    distinct = kinds.select(F.col("first").alias("vec_id"), "label", "embedding")

    hashed = checkpointed(_hashed(distinct))
    homes = hashed.select(F.col("vec_id").alias("b"), F.col("signs").alias("signs_b"), F.explode("home").alias("cell"))
    looks = hashed.select(F.col("vec_id").alias("a"), "signs", F.explode(F.concat("home", "near")).alias("cell"))
    # Random signs differ with probability angle / pi; six standard deviations above that, a pair isn't close.
    p = math.acos(cosine) / math.pi
    most = math.floor(64 * p + 6 * math.sqrt(64 * p * (1 - p)))
    met = looks.join(homes, "cell").where((F.col("a") != F.col("b")) & (F.bit_count(F.col("signs").bitwiseXOR(F.col("signs_b"))) <= most))
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = checkpointed(_close(pairs, distinct, cosine))

    both = links.unionAll(links.select("b", "a"))
    copies = kinds.select(F.col("first").alias("b"), "copies")
    linked = both.join(copies, "b").groupBy(F.col("a").alias("first")).agg(F.sum("copies").alias("others"))
    roots = connected_components(links).withColumnRenamed("node", "first")
    groups = kinds.select("first", "copies").join(linked, "first", "left").join(roots, "first", "left")
    found = member.join(groups, "first").select(
        "vec_id",
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
        F.coalesce("component", "first").alias("component"),
    )
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id")
        .join(found, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            component.cast("long").alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
        )
    )
