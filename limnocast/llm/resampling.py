"""Quality selection by importance resampling with hashed n-gram models.

Two bags of hashed words and word pairs are counted: one over documents of the wanted
quality (the target), one over all documents (the raw text).  A document's weight is the
ratio of its chances under both; Gumbel noise on the log weights turns a plain top-k into
a draw without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnocast.llm.words import mix, split_words, text_slices
from limnocast.session import checkpointed

BUCKETS = 1 << 14
#: The target model is fitted on at most so many labelled documents.
TARGET_DOCS = 20_000
#: Added to every bucket's count, as a share of the mean count.
SMOOTHING = 0.01


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice: how many texts, the bucket of each word and word pair, and its text."""
    for _, data, offsets in text_slices(texts):
        words = split_words(data, offsets, ignore_case=True)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        pairs = mix(words.hash[:-1]) ^ words.hash[1:]
        same = owner[:-1] == owner[1:]
        buckets = np.concatenate([words.hash, mix(pairs)[same]]) % np.uint64(BUCKETS)
        yield len(offsets) - 1, buckets.astype(np.int64), np.concatenate([owner, owner[1:][same]])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the texts of ``docs``; tasks send sums, not texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, buckets, _ in _features(batch.column(0)):
                total += np.bincount(buckets, minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(BUCKETS)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def _threshold(scores: DataFrame, keep: int) -> int | None:
    """The ``keep``-th largest of the long column ``rank``: 12 bits at a time from the
    top, by counts of at most 4096 prefixes, so the scores are never sorted."""
    found, shift = 0, 64
    while shift:
        step = min(12, shift)
        shift -= step
        inside = scores if shift + step == 64 else scores.where(F.shiftrightunsigned("rank", shift + step) == found)
        counts = inside.groupBy(F.shiftrightunsigned("rank", shift).alias("prefix")).count().collect()
        for row in sorted(counts, key=lambda r: r["prefix"] % 2**64, reverse=True):
            if row["count"] >= keep:
                found = row["prefix"]
                break
            keep -= row["count"]
        else:
            return None
    return found


def resample(docs: DataFrame, labels: DataFrame, wanted: Column, keep_share: float | None = None, seed: int = 1) -> DataFrame:
    """Draws the documents that resemble the wanted ones.

    ``docs`` has a unique ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and the columns
    of the condition ``wanted``.  ``keep_share`` of the documents are kept, by default as
    large a share as is wanted among the labelled ones.  Returns per document ``doc_id``,
    ``log_weight`` (of the whole text; NULL without a word) and ``kept``.  Documents
    without words rank last.  Equal texts have equal weights, but noise of their own.
    Without a wanted label all weights are 0 and the draw is uniform.

    A long text has more to tell the models apart by, so its weight is further from 1 and
    chance decides less about it than about a short one.
    """
    chosen = labels.where(wanted).orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id").limit(TARGET_DOCS)
    target = bucket_counts(docs.join(F.broadcast(chosen), "doc_id", "left_semi"))
    raw = bucket_counts(docs)
    if keep_share is None:
        keep_share = labels.agg(F.avg(F.coalesce(wanted, F.lit(False)).cast("double"))).first()[0] or 1.0
    ratio = np.zeros(BUCKETS)
    if target.any():
        shares = [(c + SMOOTHING * c.mean()) / (c.sum() * (1 + SMOOTHING)) for c in (target, raw)]
        ratio = np.log(shares[0]) - np.log(np.maximum(shares[1], shares[0].min()))

    @F.pandas_udf("weight double, n long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for count, buckets, owner in _features(pa.array(texts, pa.large_string(), from_pandas=True)):
            parts.append((np.bincount(owner, ratio[buckets], count), np.bincount(owner, minlength=count)))
        weight, n = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0), np.zeros(0, int))
        return pd.DataFrame({"weight": weight, "n": n})

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    score = F.col("w.weight") - F.log(-F.log(uniform))
    # Scores as whole numbers of 2**-30, which keep their order when compared bit by bit.
    rank = F.when(F.col("w.n") > 0, (F.least(F.greatest(score, F.lit(-1e9)), F.lit(1e9)) + 2e9) * float(1 << 30)).otherwise(0)
    scored = checkpointed(
        docs.select("doc_id", weigh("text").alias("w")).select(
            "doc_id", F.when(F.col("w.n") > 0, F.col("w.weight")).alias("log_weight"), rank.cast("long").alias("rank")
        )
    )
    least = _threshold(scored, max(1, round(keep_share * scored.count())))
    kept = F.lit(True) if least is None else F.col("rank") >= least
    return scored.select("doc_id", "log_weight", kept.alias("kept"))
