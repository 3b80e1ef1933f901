"""How the sources of a language differ in their words, by run-length encoded counts.

Terms that every source of a language uses equally often say the same about each pair of
sources.  They are gathered into one profile with a length.  A source's counts over the
sorted profiles form a column of few runs, and two columns are compared run by run: where
their runs overlap, the divergence of one term counts as often as the overlap is long.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limnocast.session import checkpointed

#: Profiles of a language that are compared by one task.
PROFILES = 4096
#: Distinct terms that a task counts before it passes them on.
HELD_TERMS = 200_000
SCALE = 1_000_000_000

#: A-Z become lower case; what is neither a letter nor part of a non-ASCII character becomes a space.
_TERMS = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_COUNTS = "lang string, source string, term string, n long, docs long"


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each (``lang``, ``source``) group uses each ``term`` (``n``), and in how many ``docs``.

    A term is a run of letters A-Z, in lower case, and non-ASCII characters.  NULLs count as
    ''.  Each group also has one row with the term '', even if it has no terms.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def flush() -> pa.RecordBatch:
            rows = [(*group, term, n, held[term]) for group, (times, held) in used.items() for term, n in times.items()]
            used.clear()
            types = [pa.string()] * 3 + [pa.int64()] * 2
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2), strict=True):
                terms = (text.as_py() or "").encode().translate(_TERMS).split()
                times, held = used.setdefault((lang or "", source or ""), (Counter({b"": 0}), Counter()))
                times.update(terms)
                held.update(set(terms))
                if len(times) > HELD_TERMS:
                    yield flush()
            if sum(len(times) for times, _ in used.values()) > HELD_TERMS:
                yield flush()
        if used:
            yield flush()

    counted = docs.select("lang", "source", "text").mapInArrow(count, _COUNTS)
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """The smoothed share of each count in ``total``, in parts of ``SCALE`` and at least 1."""
    distinct, at = np.unique(counts, return_inverse=True)
    return np.array([1 + SCALE * (n + 1) // (total + terms) for n in distinct.tolist()], np.int64)[at]


def _runs(column: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encodes a column whose value i reaches to ``ends[i]``: the runs' values and ends."""
    last = np.append(column[1:] != column[:-1], True)
    return column[last], ends[last]


def _divergences(p: tuple[np.ndarray, np.ndarray], q: tuple[np.ndarray, np.ndarray]) -> tuple[int, int]:
    """The divergence of ``p`` from ``q`` and of ``q`` from ``p``, summed over the overlaps of their runs."""
    ends = np.union1d(p[1], q[1])
    length = np.diff(ends, prepend=0)
    p, q = (values[np.searchsorted(to, ends)] for values, to in (p, q))
    square = (p - q) * (p - q)
    return int((square // q * length).sum()), int((square // p * length).sum())


def compare_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Audits how the word use of each source differs from the others and from its language.

    ``docs`` has ``text``, ``lang`` and ``source``; NULLs count as ''.  A language keeps the V terms
    that at least ``min_docs`` of its documents hold.  A group (a source within a language, or the
    language) with N occurrences of them gives each kept term the share p = 1 + floor(10^9 (n + 1) /
    (N + V)).  The divergence of p from q is floor((p - q)^2 / q).  Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank`` (from 1 within group and part, by falling value):

    - ``pair``: for each other source of the language (``item``), the divergence from it summed over all terms;
    - ``term``: the ``top_terms`` terms that the source uses more than its language does, by divergence.

    An empty table gives an empty result.  The driver handles one row per group.
    """
    spark = docs.sparkSession
    counts = checkpointed(term_counts(docs))
    held = F.sort_array(F.collect_list(F.struct("source", "n"))).alias("held")
    kept = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), held)
    kept = checkpointed(kept.where(F.col("docs") >= min_docs).drop("docs"))
    used = kept.select("lang", "term", F.col("n").alias("n_lang"), F.inline("held"))

    size = {r["lang"]: (r["n"], r["terms"]) for r in kept.groupBy("lang").agg(F.sum("n").alias("n"), F.count("*").alias("terms")).collect()}
    of_source = {(r["lang"], r["source"]): r["n"] for r in used.groupBy("lang", "source").agg(F.sum("n").alias("n")).collect()}
    groups = sorted((r["lang"], r["source"]) for r in counts.where("term = ''").select("lang", "source").collect())
    rows = [(lang, source, of_source.get((lang, source), 0), *size.get(lang, (0, 0))) for lang, source in groups]
    totals = spark.createDataFrame(rows, "lang string, source string, total long, total_lang long, terms long")
    columns: dict[str, list[tuple[str, int]]] = {}
    for lang, source, total, _, _ in rows:
        columns.setdefault(lang, []).append((source, total))

    profiles = kept.groupBy("lang", "held").agg(F.count("*").alias("length"))
    parts = 1 + profiles.count() // PROFILES

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        lang = key[0].as_py()
        names, held = [s for s, _ in columns[lang]], group["held"].combine_chunks()
        column_of = {s: i for i, s in enumerate(names)}
        used = held.flatten()
        table = np.zeros((len(group), len(names)), np.int64)
        row = np.repeat(np.arange(len(group)), np.diff(held.offsets.to_numpy()))
        table[row, [column_of[s] for s in used.field("source").to_pylist()]] = used.field("n").to_numpy()
        # Columns of few distinct values lead the order, so all have long runs.
        variety = [len(np.unique(c)) for c in table.T]
        order = np.lexsort([table[:, c] for c in np.argsort(variety, kind="stable")[::-1]])
        ends = np.cumsum(group["length"].to_numpy()[order])
        encoded = []
        for (_, total), column in zip(columns[lang], table[order].T, strict=True):
            values, to = _runs(column, ends)
            encoded.append((_shares(values, total, size[lang][1]), to))
        found = []
        for a, b in combinations(range(len(names)), 2):
            ab, ba = _divergences(encoded[a], encoded[b])
            found += [(lang, names[a], names[b], ab), (lang, names[b], names[a], ba)]
        return pa.Table.from_pylist(
            [dict(zip(("lang", "source", "item", "value"), r, strict=True)) for r in found],
            pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())]),
        )

    part = F.pmod(F.xxhash64("held"), F.lit(parts)).alias("part")
    sums = profiles.groupBy("lang", part).applyInArrow(compare, "lang string, source string, item string, value long")
    others = totals.select("lang", F.col("source").alias("item"))
    pairs = totals.select("lang", "source").join(others, "lang").where("source <> item")
    pairs = pairs.select("lang", "source", "item", F.lit(0).cast("long").alias("value")).unionByName(sums)
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    share = "1 + ({0} * cast({1} + 1 as decimal(20, 0))) div cast({2} + terms as decimal(20, 0))"
    terms = used.join(totals, ["lang", "source"]).withColumns(
        {"p": F.expr(share.format(SCALE, "n", "total")), "q": F.expr(share.format(SCALE, "n_lang", "total_lang"))}
    )
    terms = terms.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
    return ranked(pairs, "pair").unionAll(ranked(terms, "term").where(F.col("rank") <= top_terms))
