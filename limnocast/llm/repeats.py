"""Removes passages that occurred before, by Rabin-Karp hashes of every window of words.

A window is a run of ``window_words`` consecutive words of one text.  Every window of the
corpus is hashed with a polynomial that rolls on by one word, and equal hashes meet in one
bucket.  All but a window's first occurrence are repeats; repeats that touch or overlap
form one interval, whose words go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnocast.llm.columns import free_name
from limnocast.llm.words import mix, split_words, text_slices

#: Text bytes whose windows share a bucket; a bucket is compared by one task.
BUCKET_BYTES = 16 << 20
#: Words that are hashed at a time; of their equal windows only the first goes on.
BLOCK_WORDS = 1 << 20

_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_PACKED = "bucket int, ids binary, keys binary, counts binary, gaps binary, hashes binary"
_LAST = np.iinfo(np.int64).max


def window_hashes(words: np.ndarray, size: int, base: int) -> np.ndarray:
    """The Rabin-Karp hash, modulo 2**64, of every run of ``size`` word hashes."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    powers, inverses = (np.cumprod(np.full(len(words), b, np.uint64), dtype=np.uint64) for b in (base, pow(base, -1, 2**64)))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)))
    return mix((sums[size:] - sums[:-size]) * inverses[: len(sums) - size])


def _planes(values: np.ndarray, kind: str) -> bytes:
    """Whole numbers as bytes, all lowest bytes first: small numbers leave runs of zeros, which compress well."""
    return values.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def _numbers(planes: bytes, kind: str) -> np.ndarray:
    """Undoes ``_planes``."""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _later(hashes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows have an equal one at a lower place, and which at the same or a lower one
    further up in the arrays."""
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(order), dtype=bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    later, spare = np.zeros(len(order), dtype=bool), np.zeros(len(order), dtype=bool)
    if not new.all():
        run = np.cumsum(new) - 1
        least = np.minimum.reduceat(place[order], np.flatnonzero(new))[run]
        later[order] = place[order] > least
        # The first window at the lowest place stands for all.
        at_least = np.flatnonzero(place[order] == least)
        spare[order] = True
        spare[order[at_least[np.unique(run[at_least], return_index=True)[1]]]] = False
    return later, spare


def _packed(ids: np.ndarray, keys: np.ndarray, texts: list[np.ndarray], size: int, buckets: int) -> pa.RecordBatch:
    """The windows of some texts, given as hashes of at least ``size`` words, in a row per bucket.

    A row lists its windows' hashes, which text has how many of them, and the gaps between their
    positions in it.  Windows known to be repeats go without hashes.
    """
    lengths = np.array([len(t) for t in texts])
    first, windows = np.cumsum(lengths) - lengths, lengths - size + 1
    doc = np.repeat(np.arange(len(texts)), windows)
    start = np.arange(len(doc)) - (np.cumsum(windows) - windows)[doc]
    words = np.concatenate(texts)
    hashes, other = (window_hashes(words, size, base)[first[doc] + start] for base in _BASES)
    _, rank = np.unique(np.rec.fromarrays([ids, keys]), return_inverse=True)
    later, spare = _later(hashes, (rank[doc] << 32) | start)
    bucket = ((other >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.min_scalar_type(buckets))
    rows = []

    def pack(where: int, chosen: np.ndarray, with_hashes: bool) -> None:
        d, s = doc[chosen], start[chosen]
        new = np.flatnonzero(np.diff(d, prepend=-1))
        gaps = np.diff(s, prepend=0)
        gaps[new] = s[new]
        held = d[new]
        rows.append(
            (
                where,
                _planes(np.diff(ids[held], prepend=0), "<i8"),
                keys[held].tobytes(),
                _planes(np.diff(new, append=len(d)), "<i4"),
                _planes(gaps, "<i4"),
                hashes[chosen].tobytes() if with_hashes else b"",
            )
        )

    sent = np.flatnonzero(~spare)
    sent = sent[np.argsort(bucket[sent], kind="stable")]
    for chosen in np.split(sent, np.flatnonzero(np.diff(bucket[sent])) + 1):
        pack(int(bucket[chosen[0]]), chosen, True)
    if later.any():
        pack(int(keys[0]) % buckets, np.flatnonzero(later), False)
    types = [pa.int32(), *[pa.binary()] * 5]
    names = [c.split()[0] for c in _PACKED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _repeats(group: pa.Table) -> pa.Table:
    """The repeats among the windows of one bucket, as ``key`` of the text and ``start``."""
    ids, keys, counts, starts, hashes, known = [], [], [], [], [], []
    for row in group.drop(["bucket"]).to_batches():
        for i, k, c, g, h in zip(*row.columns, strict=True):
            ids.append(np.cumsum(_numbers(i.as_py(), "<i8")))
            keys.append(np.frombuffer(k.as_py(), np.int64))
            counts.append(n := _numbers(c.as_py(), "<i4"))
            gaps = _numbers(g.as_py(), "<i4")
            begin, at = np.cumsum(n) - n, np.cumsum(gaps)
            starts.append(at - np.repeat(at[begin] - gaps[begin], n))
            hashes.append(np.frombuffer(h.as_py(), np.uint64))
            known.append(np.full(len(gaps), not len(hashes[-1])))
    texts, text = np.unique(np.rec.fromarrays([np.concatenate(ids), np.concatenate(keys)]), return_inverse=True)
    text, start, repeated = np.repeat(text, np.concatenate(counts)), np.concatenate(starts), np.concatenate(known)
    repeated[~repeated] = _later(np.concatenate(hashes), ((text << 32) | start)[~repeated])[0]
    text, start = text[repeated], start[repeated]
    # Rows of one text together compress well.
    order = np.argsort(text, kind="stable")
    return pa.table({"key": pa.array(texts["f1"][text[order]], pa.int64()), "start": pa.array(start[order], pa.int32())})


def _key() -> Column:
    """A number that rows share only if they agree in id and text."""
    return F.xxhash64("doc_id", "text")


def repeated_windows(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """The windows of ``docs`` (``doc_id``, ``text``) that occurred before, as the document's ``key``
    and ``start``, the window's position counted in words."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = [], 0
        for batch in batches:
            ids = batch.column(0).fill_null(_LAST).to_numpy()
            keys = batch.column(1).to_numpy()
            for at, data, offsets in text_slices(batch.column(2)):
                found = split_words(data, offsets)
                for i in np.flatnonzero(np.diff(found.first) >= window_words):
                    held.append((ids[at + i], keys[at + i], found.hash[found.first[i] : found.first[i + 1]]))
                words += len(found.hash)
                if words >= BLOCK_WORDS and held:
                    yield _packed(*_columns(held), window_words, buckets)
                    held, words = [], 0
        if held:
            yield _packed(*_columns(held), window_words, buckets)

    packed = docs.select(F.col("doc_id").cast("long"), _key(), "text").mapInArrow(windows, _PACKED)
    return packed.groupBy("bucket").applyInArrow(_repeats, "key long, start int")


def _columns(held: list[tuple]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    ids, keys, texts = zip(*held, strict=True)
    return np.array(ids, np.int64), np.array(keys, np.int64), list(texts)


def drop_repeats(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """``docs`` without the words of windows that occurred before.

    Words are runs without white space and compared as they are.  A window counts as a repeat
    if the same words also start in a document with a smaller ``doc_id``, or earlier in the same
    one; this is judged on the given texts, not on what is left of them.  Returns the columns of
    ``docs`` with ``text`` replaced by the words kept, joined by single spaces, then ``n_words``
    (before) and ``n_removed``, which replace columns of these names.

    A NULL text counts as empty, and texts shorter than a window stay whole.  Rows without an id
    come last.  Unlike texts with one id are ordered by a hash; rows that agree in id and text
    count as one document and fare alike.

    Equal windows within a million words of one task are reduced to their first before anything
    is shuffled, so a passage that every document holds fills no bucket.  Two unlike windows are
    confused only if they agree in 64 bits and in the bucket, whose number grows with the corpus.
    """
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    key, starts = free_name(docs, "key"), free_name(docs, "starts")
    found = repeated_windows(docs, window_words).groupBy(F.col("key").alias(key)).agg(F.collect_list("start").alias(starts))
    joined = docs.withColumn(key, _key()).join(found, key, "left").select("text", starts, *others)
    schema = docs.select("text", *others).withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for text, starts in zip(batch.column(0), batch.column(1), strict=True):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if starts.is_valid:
                    covers = np.zeros(len(words) + 1, np.int64)
                    at = starts.values.to_numpy()
                    np.add.at(covers, at, 1)
                    np.add.at(covers, at + window_words, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(covers[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words).decode())
            columns = [pa.array(texts, pa.string()), *batch.columns[2:], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    result = joined.mapInArrow(cut, schema)
    return result.select(*[c for c in docs.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed")
