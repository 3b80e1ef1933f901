"""Mixes of sources in target proportions, drawn as fixed-length blocks of words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnocast.llm.columns import free_name
from limnocast.llm.totals import running_total
from limnocast.llm.words import mix, split_words, text_slices
from limnocast.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


@dataclass
class Mix:
    """``sizes``: doc_id, source, size.  ``sources``: source, source_size, target.
    ``spans``: the mix itself, as shard, slot, doc_id, first_word, n_words."""

    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame


def target_sizes(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> list[float]:
    """Shares the sum of all sizes by the repeating weights; what would exceed
    ``max_repeats`` times a source's size goes to the others by weight."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    target, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if unit * weight[i] > max_repeats * sizes[i]}
        for i in full or open_:
            target[i] = float(max_repeats * sizes[i]) if full else unit * weight[i]
        left -= sum(target[i] for i in full)
        open_ = open_ - full if full else set()
    return target


def draw_counts(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """How many slots of each source every output shard takes: multinomial draws by what
    each source has left, which together take every slot once."""
    rng, left = np.random.default_rng(seed), np.array(slots, dtype=np.int64)
    out = np.zeros((shards, len(slots)), dtype=np.int64)
    for shard in range(shards):
        need = -(-int(left.sum()) // (shards - shard))
        while need:
            draw = np.minimum(rng.multinomial(need, left / left.sum()), left)
            out[shard] += draw
            left -= draw
            need -= int(draw.sum())
    return out


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 per key, at ``index``: a four-round
    Feistel network over the next even number of bits, repeated until inside."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask, x, size, key = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64), size.astype(np.uint64), key.astype(np.uint64)
    todo = np.arange(len(x))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = x[todo] >> h, x[todo] & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + mix(k + np.uint64(turn))) & m)
        x[todo] = (left << h) | right
        todo = todo[x[todo] >= size[todo]]
    return x.astype(np.int64)


def small_table(spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType) -> DataFrame:
    """``rows`` as a DataFrame.  From Arrow data Spark reads them without Python workers, which
    would stay beside those of the operators and hold memory."""
    named = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(named, pa.schema(columns)))


def mix_sources(docs: DataFrame, block_words: int = 256, shards: int = 64, seed: int = 1) -> Mix:
    """Mixes ``docs`` (``doc_id`` unique, ``text``, ``source``) to as many words as they have.

    The sources, in code-point order with NULL last, get shares by the repeating
    ``WEIGHTS``, but at most ``MAX_REPEATS`` times their own words.  The words of each
    source form one stream, cut into blocks of ``block_words``.  A source's slots go
    through its blocks pass by pass, each pass in an order of its own; the last slot is
    cut where the target is reached.  So a source gives its target to the word, and no
    word is taken more than ``MAX_REPEATS`` times.  Documents without words are in
    ``sizes`` only.  Equal input and seed give equal results.

    The driver handles one row per source, and ``shards`` draws over them.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = checkpointed(docs.select("doc_id", "source", size.alias("size")))
    found = {r["source"]: r["size"] for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    words = [found[s] for s in names]
    targets = target_sizes(words)
    sources = small_table(spark, zip(names, words, targets, strict=True), source=pa.string(), source_size=pa.int64(), target=pa.float64())

    taken = [min(MAX_REPEATS * n, int(t + 0.5)) for n, t in zip(words, targets, strict=True)]
    per_pass = [-(-n // block_words) for n in words]
    slots = [
        t // n * p + -(-(t % n) // block_words) if n else 0 for t, n, p in zip(taken, words, per_pass, strict=True)
    ]
    drawn = draw_counts(slots, shards, seed)
    first = np.vstack([np.zeros((1, len(names)), np.int64), np.cumsum(drawn, axis=0)[:-1]]) if names else drawn
    plan = [
        (i, s, n, words[i], taken[i], per_pass[i], int(first[shard, i]), int(first[shard, i] + drawn[shard, i] - 1), shard)
        for i, (s, n) in enumerate(zip(names, slots, strict=True))
        for shard in range(shards)
        if drawn[shard, i]
    ]
    numbers = dict.fromkeys(("slots", "words", "taken", "per_pass", "low", "high"), pa.int64())
    ranges = small_table(spark, plan, i=pa.int32(), source=pa.string(), **numbers, shard=pa.int32())

    @F.pandas_udf("long")
    def shuffled(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))

    turns = ranges.repartition("shard", "i").select("*", F.explode(F.sequence("low", "high")).alias("turn"))
    turns = turns.withColumns({"pass": F.expr("turn div per_pass"), "step": F.expr("turn % per_pass")})
    # The stream's last block may be short; it stays at the end of each pass, so a pass has whole blocks before it.
    turns = turns.withColumn("whole", F.expr(f"words div {block_words}"))
    # The function sees all rows, also those whose result isn't used; its index stays inside for them too.
    inside, size = F.expr("least(step, greatest(whole, 1) - 1)"), F.greatest("whole", F.lit(1))
    shuffle = shuffled(inside, size, F.xxhash64(F.lit(seed), "source", "pass"))
    turns = turns.withColumn("block", F.when(F.col("step") >= F.col("whole"), F.col("step")).otherwise(shuffle))
    until = F.least(F.lit(block_words), F.expr(f"taken - pass * words - step * {block_words}"))
    turns = turns.select(F.col("source").alias("from"), "block", "shard", F.col("turn").alias("slot"), until.alias("until"))

    streams = running_total(sizes.where("size > 0"), F.col("source"), F.col("size"), "at")
    pieces = streams.select(
        "*", F.explode(F.expr(f"sequence(at div {block_words}, (at + size - 1) div {block_words})")).alias("part")
    )
    pieces = pieces.select(
        "doc_id",
        "source",
        "part",
        F.expr(f"greatest(at, part * {block_words}) - at").alias("first_word"),
        F.expr(f"greatest(at, part * {block_words}) - part * {block_words}").alias("begins"),
        F.expr(f"least(at + size, (part + 1) * {block_words}) - part * {block_words}").alias("ends"),
    )
    same = F.col("source").eqNullSafe(F.col("from")) & (F.col("part") == F.col("block"))
    # There is a turn for every block of the corpus, more than the ranges' size lets Spark expect.
    spans = pieces.join(turns.hint("merge"), same).where("begins < until")
    return Mix(
        sizes,
        sources,
        spans.select("shard", "slot", "doc_id", "first_word", F.expr("least(ends, until) - begins").alias("n_words")),
    )


def mixed_texts(docs: DataFrame, mixed: Mix) -> DataFrame:
    """The mix as documents: ``docs`` with a row for every span, whose ``text`` runs from
    the span's first word to its last.  ``n_chars``, if there is one, follows."""
    parts = free_name(docs, "spans")
    spans = mixed.spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(parts))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(0), batch.column(1)
            for at, data, offsets in text_slices(texts):
                words, rows, out = split_words(data, offsets), [], []
                for i, of in enumerate(spans.slice(at, len(offsets) - 1).to_pylist()):
                    for span in of:
                        k = words.first[i] + span["first_word"]
                        rows.append(at + i)
                        out.append(data[words.start[k] : words.end[k + span["n_words"] - 1]].tobytes().decode())
                kept = [batch.column(c).take(pa.array(rows, pa.int64())) for c in range(2, batch.num_columns)]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.string()), *kept], ["text", *others])

    others = [c for c in docs.columns if c != "text"]
    joined = docs.join(spans, "doc_id").select("text", parts, *others)
    result = joined.mapInArrow(cut, joined.drop(parts).schema)
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(*docs.columns)
