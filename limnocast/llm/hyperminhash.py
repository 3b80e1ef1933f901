"""Near-duplicate documents by HyperMinHash sketches of their word shingles.

A document's set holds its distinct ``shingle_words``-word shingles.  Each set is
sketched into registers: shingle hashes are dealt into buckets, and a bucket keeps
its smallest hash as a leading-zero count (6 bits) and the 10 bits that follow.
Equal runs of registers (bands) make documents candidates; the share of equal
registers, corrected for chance collisions, estimates their Jaccard similarity;
what passes is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnocast.llm.components import connected_components
from limnocast.llm.words import mix, shingle_hashes, split_words, text_slices
from limnocast.session import checkpointed

MANTISSA_BITS = 10
#: A pair at the threshold shares no band with probability (1 - 0.8**5)**40, about one in eight million.
BANDS, BAND_REGISTERS = 40, 5
REGISTERS = BANDS * BAND_REGISTERS
#: How many standard errors the estimate may fall short of the threshold before a pair is dismissed unseen.
ESTIMATE_SLACK = 6
#: With how many centres a document is compared in each round.
CENTRES = (1, 6)
BLOCK_DOCS = 1024
#: How many documents and shingles of two blocks are multiplied at a time, which bounds a task's memory.
COMPARED = 512

_EMPTY = np.uint64(2**64 - 1)
#: For each bucket, the order in which an empty one looks at the others for a value.
_DONORS = np.argsort(np.random.default_rng(7).random((REGISTERS, REGISTERS)), axis=0)


def _registers(hashes: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """The registers (uint16) of each owner's hashes, one row per owner."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
    least = np.full(owners * REGISTERS, _EMPTY, dtype=np.uint64)
    np.minimum.at(least, owner * REGISTERS + bucket.astype(np.int64), mix(hashes ^ np.uint64(0xA0761D6478BD642F)))
    least = least.reshape(owners, REGISTERS)
    filled = least != _EMPTY
    row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for donors in _DONORS:
        if not len(row):
            break
        donor = donors[column]
        found = filled[row, donor]
        least[row[found], column[found]] = least[row[found], donor[found]]
        row, column = row[~found], column[~found]
    fraction, exponent = np.frexp(least.astype(np.float64) * 2.0**-64)
    zeros = np.clip(-exponent, 0, 63).astype(np.uint16)
    mantissa = ((fraction * 2 - 1) * 2**MANTISSA_BITS).astype(np.uint16)
    return (zeros << np.uint16(MANTISSA_BITS)) | np.minimum(mantissa, np.uint16(2**MANTISSA_BITS - 1))


def _sets(texts: pa.Array, shingle_words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Per slice of texts: the first one's index and the sorted distinct shingles of each."""
    for at, data, offsets in text_slices(texts):
        words = split_words(data, offsets, ignore_case=True)
        bounds = words.first
        out = []
        for i in range(len(offsets) - 1):
            s = np.sort(shingle_hashes(words.hash[bounds[i] : bounds[i + 1]], shingle_words))
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))] if len(s) else s)
        yield at, out


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, the set's size ``n``, a 128-bit fingerprint of it (``f1``, ``f2``),
    its ``registers`` and its ``bands`` (none of an empty set)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, sets in _sets(batch.column(1), shingle_words):
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                owner = np.repeat(np.arange(len(sets)), sizes)
                hashes = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
                registers = _registers(hashes, owner, len(sets))
                prints = []
                for salt in (0x1B873593, 0xE7037ED1A0B428DB):
                    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(salt)), dtype=np.uint64)))
                    to = np.cumsum(sizes)
                    prints.append((sums[to] - sums[to - sizes]).view(np.int64))
                bands = np.zeros((len(sets), BANDS), dtype=np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
                for k in range(BAND_REGISTERS):
                    bands = mix(bands + registers[:, k::BAND_REGISTERS].astype(np.uint64) + np.uint64(0x632BE59BD9B4E019))
                some = sizes > 0
                lengths = np.where(some, BANDS, 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(sets)),
                        pa.array(sizes),
                        *map(pa.array, prints),
                        pa.array([r.tobytes() for r in registers], pa.binary()),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()), pa.array(bands[some].ravel().view(np.int64))
                        ),
                    ],
                    ["doc_id", "n", "f1", "f2", "registers", "bands"],
                )

    schema = "doc_id long, n long, f1 long, f2 long, registers binary, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def estimated_jaccard(equal: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers of sets of sizes ``n_a`` and ``n_b``.

    Registers of unlike minima coincide when both fall into the same cell.  With
    ``a`` and ``b`` elements per bucket the minima are about exponential with these
    rates, and the cells below 2**-i have width 2**-(i + MANTISSA_BITS), which gives
    the chance of a coincidence as a sum over i.
    """
    a, b = np.maximum(n_a / REGISTERS, 1.0), np.maximum(n_b / REGISTERS, 1.0)
    rate = a + b
    chance = np.zeros(len(equal))
    for i in range(1, 64):
        low = 2.0**-i
        chance += low * (np.exp(-rate * low) - np.exp(-rate * 2 * low))
    chance = np.minimum(chance * a * b / rate * 2.0**-MANTISSA_BITS, 0.5)
    return np.clip((equal - chance) / (1 - chance), 0, 1)


def _promising(pairs: DataFrame, sketched: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose registers don't rule the threshold out."""
    slack = ESTIMATE_SLACK * math.sqrt(threshold * (1 - threshold) / REGISTERS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (
                    np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in (4, 5)
                )
                n_a, n_b = (batch.column(c).to_numpy() for c in (2, 3))
                # Small sets fill their registers from few shingles, so their estimate is coarser.
                spread = np.sqrt(np.maximum(1, REGISTERS / np.maximum(1, np.minimum(n_a, n_b))))
                fits = estimated_jaccard((left == right).mean(axis=1), n_a, n_b) >= threshold - slack * spread
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(fits))

    side = lambda x: sketched.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.select("a", "b", "n_a", "n_b", "r_a", "r_b").mapInArrow(compare, "a long, b long")


def _shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the full set of each document, as sorted hashes."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, sets in _sets(batch.column(1), shingle_words):
                ends = np.cumsum([0, *(len(s) for s in sets)])
                values = np.concatenate(sets).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(sets)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
                    ["doc_id", "shingles"],
                )

    return docs.select("doc_id", "text").mapInArrow(full, "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"s_{x}"))
    both = F.size(F.array_intersect("s_a", "s_b"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(100 * both >= percent * (F.size("s_a") + F.size("s_b") - both))
        .select("a", "b")
    )


def alike_in_blocks(group: pa.Table, percent: int) -> pa.Table:
    """Pairs ``a`` < ``b`` of one or two blocks of a bucket that share ``percent`` of their shingles; some come twice.

    ``group`` has ``doc_id``, ``component``, ``block`` and ``brief``, the shingles as 32-bit
    integers.  Documents of one component are no pair, and with two blocks only pairs across them count.
    """
    group = group.combine_chunks()
    doc, component, block = (group[c].to_numpy() for c in ("doc_id", "component", "block"))
    shingles = group["brief"].chunk(0)
    size = np.diff(shingles.offsets.to_numpy())
    values = shingles.flatten().to_numpy()
    order = np.argsort(values, kind="stable")
    values, row = values[order], np.repeat(np.arange(len(doc), dtype=np.int32), size)[order]
    del order
    first = np.ones(len(values), dtype=bool)
    first[1:] = values[1:] != values[:-1]
    # Only shingles that occur again count; each has a column.
    shared = ~first
    shared[:-1] |= ~first[1:]
    row, column = row[shared], np.cumsum(first[shared], dtype=np.int32) - 1
    del values, first, shared
    # One end of a pair across components is outside the largest one.
    _, of, members = np.unique(component, return_inverse=True, return_counts=True)
    outside = np.flatnonzero(of != members.argmax())
    parts = [slice(at, at + COMPARED) for at in range(0, len(outside), COMPARED)]
    both = np.zeros((len(outside), len(doc)), dtype=np.float32)
    has = np.empty((len(doc), COMPARED), dtype=np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COMPARED):
        cells = slice(*np.searchsorted(column, (at, at + COMPARED)))
        has[:] = 0
        has[row[cells], column[cells] - at] = 1
        for part in parts:
            both[part] += has[outside[part]] @ has.T
    pairs = [pa.table({"a": doc[:0], "b": doc[:0]})]
    for part in parts:
        one, common = outside[part, None], both[part]
        fits = 100 * (common + 1) >= percent * (size[one] + size - common - 1)
        fits &= (component[one] != component) & ((block[one] != block) | (block.min() == block.max()))
        a, b = np.nonzero(fits)
        a, b = doc[outside[part][a]], doc[b]
        pairs.append(pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)}))
    return pa.concat_tables(pairs)


def _alike_in_buckets(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share a ``band`` and reach the threshold, up to
    chance collisions of shingles cut to 32 bits.

    A bucket is dealt into blocks of about ``BLOCK_DOCS`` documents, and each two blocks
    are compared by a task of their own, which counts the common shingles of all their
    pairs at once and returns only those that are alike.  Long texts make smaller blocks.
    """
    brief = sets.select("doc_id", F.transform("shingles", lambda s: F.shiftright(s, 32).cast("int")).alias("brief"))
    weight = F.ceil(F.greatest(F.sum("n") / (BLOCK_DOCS * 500), F.count("*") / BLOCK_DOCS)).cast("int")
    blocks = members.groupBy("band").agg(weight.alias("blocks"))
    placed = members.join(blocks, "band").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    # Blocks i and j meet in task (i, j); a bucket of one block is task (0, 0).
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.join(brief, "doc_id").select(
        "band", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "doc_id", "component", "brief"
    )
    return placed.groupBy("band", "low", "high").applyInArrow(lambda group: alike_in_blocks(group, percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of ``percent``/100 or more.

    ``docs`` has ``doc_id`` (an integer, unique) and ``text``; other columns are
    ignored.  Words are runs without white space, A-Z in lower case.  A text with
    fewer words than a shingle is one shingle; a NULL text or one without words has
    no shingles and links with nothing.  Returns one row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable by links, its
    own included) and ``kept`` (true for that one).

    Equal sets count as one from the start, whatever their number.  Then each
    bucket of a band names centres, those that share most bands with others first, and each
    document is compared with a few of those that are not yet in its component.  This joins large groups of near copies in linear work.
    At last the members of a bucket that are still in different components are all
    compared, so no link between components is missed.
    """
    sketched = checkpointed(sketches(docs, shingle_words))
    some = sketched.where("n > 0")
    equal = some.groupBy("f1", "f2", "n").agg(F.min("doc_id").alias("first"))
    member = checkpointed(some.select("doc_id", "f1", "f2", "n").join(equal, ["f1", "f2", "n"]).select("doc_id", "first"))
    unlike = some.join(member.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")

    buckets = unlike.select("doc_id", "n", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    buckets = buckets.join(shared, "band")
    # The original of many edited copies shares more bands than any of them.
    met = checkpointed(buckets.groupBy("doc_id").agg(F.sum("size").alias("popularity")))
    buckets = checkpointed(buckets.drop("size").join(met, "doc_id"))
    registers = checkpointed(sketched.select("doc_id", "n", "registers").join(met.select("doc_id"), "doc_id", "left_semi"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(met.select("doc_id"), "doc_id", "left_semi")
    sets = checkpointed(_shingles(texts, shingle_words))

    def links(pairs: DataFrame) -> DataFrame:
        return checkpointed(_confirmed(_promising(pairs, registers, percent / 100), sets, percent))

    alike = f"100 * least(n, n_other) >= {percent} * greatest(n, n_other)"
    open_, found, turn = buckets.withColumn("component", F.col("doc_id")), None, 0
    for centres in CENTRES:
        chance = lambda k: F.pmod(F.xxhash64("doc_id", F.lit(k)), F.lit(1000)) / 1000 if k else F.lit(0.0)
        orders = {f"c{k}": F.negative(F.col("popularity") * (1 + chance(turn + k))) for k in range(centres)}
        named = [F.min(F.struct(order.alias("order"), "doc_id", "n", "component")).alias(c) for c, order in orders.items()]
        centre = open_.groupBy("band").agg(*named).select("band", F.posexplode(F.array(*orders)).alias("turn", "c"))
        other = centre.select("band", "turn", "c.order", *(F.col(f"c.{c}").alias(f"{c}_other") for c in ("doc_id", "n", "component")))
        tried = open_.join(other, "band").where("component <> component_other").where(alike)
        tried = tried.groupBy(F.col("doc_id").alias("a"), "turn").agg(F.min(F.struct("order", "doc_id_other")).alias("best"))
        new = links(tried.select("a", F.col("best.doc_id_other").alias("b")).distinct())
        found, turn = new if found is None else found.unionAll(new), turn + centres
        roots = connected_components(found)
        placed = open_.drop("component").join(roots, F.col("doc_id") == F.col("node"), "left").select(
            "band", "doc_id", "n", "popularity", F.coalesce("component", "doc_id").alias("component")
        )
        split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        open_ = checkpointed(placed.join(split.select("band"), "band", "left_semi"))

    rest = links(_alike_in_buckets(open_, sets, percent))
    roots = connected_components(found.unionAll(rest))

    groups = member.join(roots, F.col("first") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "first").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return (
        sketched.select("doc_id", F.col("n").alias("n_shingles"))
        .join(groups, "doc_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )
