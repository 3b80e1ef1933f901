"""How the tokens of two tokenizers correspond, by products of sparse incidence matrices.

Both tokenizers cut the same bytes.  A matrix per tokenizer says which token holds which byte.
The product of one with the other's transpose has an entry wherever two tokens overlap: a link.
Where tokens of both end at the same byte, the text falls into groups.  The product of the
token-group matrices in turn links all tokens that share a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from limnocast.llm.bpe import Tokens
from limnocast.llm.words import text_slices
from limnocast.session import checkpointed

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Documents with about so many bytes of text look up their links together.
BLOCK_BYTES = 8 << 20


@dataclass
class Incidence:
    """A 0/1 matrix in compressed rows: row i has ones at ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=self.width))))
        return Incidence(starts, rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)

    def row_sizes(self, other: Incidence) -> np.ndarray:
        """For each entry of this matrix, how many entries of ``other`` it meets in a product."""
        return np.diff(other.starts)[self.columns]

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray]:
        """Rows and columns of the entries of this matrix times ``other``, by Gustavson's method:
        a row of the product gathers the rows of ``other`` that this matrix's row has ones for."""
        sizes = self.row_sizes(other)
        row = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        begin = other.starts[self.columns]
        column = other.columns[np.arange(len(row)) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)]
        entry = row * other.width + column
        if (entry[1:] < entry[:-1]).any():
            entry.sort()
        entry = entry[np.concatenate((np.ones(min(1, len(entry)), bool), entry[1:] != entry[:-1]))]
        return np.divmod(entry, max(1, other.width))


class Tokenizers:
    """A byte-level BPE vocabulary (A, JSON text) and a sentencepiece model (B)."""

    def __init__(self, byte_level: str, piece_model: bytes) -> None:
        own = Tokens(byte_level)
        ranks = {t: i for t, i in own.ids.items() if i not in own.special.values()}
        self._a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=piece_model)
        bytes_of = {i: t for t, i in ranks.items()}
        self.a = [bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)]
        pieces = [(i, self._b.id_to_piece(i)) for i in range(self._b.get_piece_size())]
        self.b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """The tokens of a space and ``text`` under both; none if a tokenizer doesn't keep the text."""
        if not text:
            return [], []
        a, b, spaced = self._a.encode_ordinary(" " + text), self._b.encode(text), b" " + text.encode()
        same = b"".join(map(self.a.__getitem__, a)) == spaced == b"".join(map(self.b.__getitem__, b))
        return (a, b) if same else ([], [])


@dataclass
class Alignment:
    """Links and groups of some texts, whose tokens stand one after the other."""

    links: tuple[np.ndarray, np.ndarray]
    group_a: np.ndarray
    group_b: np.ndarray
    group_links: np.ndarray


def align(lengths_a: np.ndarray, lengths_b: np.ndarray) -> Alignment:
    """Aligns tokens, given by their lengths, that cut the same bytes."""
    ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    size = int(ends_a[-1]) if len(ends_a) else 0
    a, b = (Incidence(np.concatenate(([0], ends)), np.arange(size), size) for ends in (ends_a, ends_b))
    links = a.times(b.transposed())
    end = np.zeros(size + 1, np.int8)
    end[ends_a] += 1
    end[ends_b] += 1
    group = np.cumsum(end[:size] == 2)
    group_a, group_b = (group[ends - 1] for ends in (ends_a, ends_b))
    groups = int(group[-1]) + 1 if size else 0
    in_a, in_b = (Incidence(np.arange(len(g) + 1), g, groups) for g in (group_a, group_b))
    # How many links share a group follows from the sizes of the product's rows alone.
    return Alignment(links, group_a, group_b, in_a.row_sizes(in_b.transposed()))


def _group_texts(ids_a: np.ndarray, ids_b: np.ndarray, found: Alignment, names: list[bytes], size_a: int) -> tuple[list[int], np.ndarray]:
    """Codes of the tokens of both, group by group, as indexes into ``names``; a group's first code."""
    groups = int(found.group_a[-1]) + 1 if len(ids_a) else 0
    n_a, n_b = (np.bincount(g, minlength=groups) for g in (found.group_a, found.group_b))
    to_a, to_b = np.cumsum(n_a), np.cumsum(n_b)
    codes = np.empty(len(ids_a) + len(ids_b), np.int64)
    at_a = np.arange(len(ids_a)) + (to_b - n_b)[found.group_a]
    at_b = np.arange(len(ids_b)) + to_a[found.group_b]
    codes[at_a], codes[at_b] = 2 * ids_a, 2 * (size_a + ids_b)
    codes[to_a - 1 + to_b - n_b] += 1
    codes[to_a + to_b - 1] += 1
    return codes, np.concatenate(([0], to_a + to_b))


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Tokens, groups and links of every text of ``docs`` under two tokenizers.

    Tokenizer A (byte-level BPE, JSON) encodes a space and the text, tokenizer B (sentencepiece)
    the text, to which it adds the space itself.  Special tokens are never made.  Returns
    ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_group_links`` (token pairs that share
    a group), ``groups`` (``a1,a2|b1;a3|b2,b3``, the ids in order), and the links as distinct
    ``pairs`` of ids (A's times B's number of tokens, plus B's) with how many ``times`` they occur.
    ``block`` names the documents that were read together.

    Texts that are NULL or empty, or that a tokenizer doesn't keep byte by byte, have no tokens.
    Both files are read where this function is called, not by the tasks.
    """
    with open(byte_level_file, encoding="utf-8") as f:
        byte_level = f.read()
    with open(piece_file, "rb") as f:
        piece_model = f.read()
    own = Tokenizers(byte_level, piece_model)
    kind = "int" if len(own.a) * len(own.b) < 2**31 else "long"
    schema = f"block long, doc_id long, n_a long, n_b long, n_groups long, n_group_links long, groups string, pairs array<{kind}>, times array<int>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = Tokenizers(byte_level, piece_model)
        size_a, size_b = len(use.a), len(use.b)
        long_a, long_b = (np.array([len(t) for t in table]) for table in (use.a, use.b))
        # Within a group, commas part the tokens; a bar ends A's tokens, a semicolon the group.
        names = [b"%d%s" % (i, mark) for n, last in ((size_a, b"|"), (size_b, b";")) for i in range(n) for mark in (b",", last)]
        block, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for at, data, offsets in text_slices(texts):
                of = [use.encode(t or "") for t in texts.slice(at, len(offsets) - 1).to_pylist()]
                n_a, n_b = (np.array([len(x[k]) for x in of]) for k in (0, 1))
                ids_a, ids_b = (np.array([i for x in of for i in x[k]], np.int64) for k in (0, 1))
                found = align(long_a[ids_a], long_b[ids_b])
                to_a = np.concatenate(([0], np.cumsum(n_a)))
                doc_a = np.repeat(np.arange(len(of)), n_a)
                codes, first = _group_texts(ids_a, ids_b, found, names, size_a)
                sums = np.concatenate(([0], np.cumsum(found.group_links)))
                n_groups = np.bincount(doc_a, minlength=len(of), weights=np.diff(found.group_a, prepend=-1)).astype(np.int64)
                to = np.concatenate(([0], np.cumsum(n_a + n_b)))
                codes = codes.tolist()
                groups = [b"".join(map(names.__getitem__, codes[i:j]))[:-1].decode() for i, j in zip(to[:-1], to[1:], strict=True)]
                a, b = found.links
                pair, times = np.unique(doc_a[a] * (size_a * size_b) + ids_a[a] * size_b + ids_b[b], return_counts=True)
                ends = np.searchsorted(pair, np.arange(len(of) + 1) * (size_a * size_b))
                if filled >= BLOCK_BYTES:
                    block, filled = block + 1, 0
                filled += len(data)
                lists = lambda values, t: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, t))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(of), block)),
                        ids.slice(at, len(of)),
                        *(pa.array(x) for x in (n_a, n_b, n_groups, sums[to_a[1:]] - sums[to_a[:-1]])),
                        pa.array(groups, pa.string()),
                        lists(pair % (size_a * size_b), pa.int32() if kind == "int" else pa.int64()),
                        lists(times, pa.int32()),
                    ],
                    [c.split()[0] for c in schema.split(", ")],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def rate_links(aligned: DataFrame, piece_file: str) -> DataFrame:
    """``aligned``, as ``align_tokens`` returns it, with how usual its links are.

    An id pair counts as often as the corpus links it.  Adds ``n_links`` (the document's links),
    ``n_best`` (those whose pair has the highest count of all pairs with the same B id) and
    ``count_sum`` (the counts of all its links); ``block``, ``pairs`` and ``times`` go.
    ``piece_file`` is the file of tokenizer B.

    A block of documents asks once for each distinct pair that it holds, so a pair that is in every
    document makes a row per block.  No table of pairs is broadcast.
    """
    aligned = checkpointed(aligned)
    links = aligned.select(F.col("block").alias("asking"), F.inline(F.arrays_zip("pairs", "times")))
    used = checkpointed(links.groupBy("asking", "pairs").agg(F.sum("times").alias("n")))
    counts = used.groupBy("pairs").agg(F.sum("n").alias("count"))
    token_b = F.col("pairs") % SentencePieceProcessor(model_file=piece_file).get_piece_size()
    most = counts.groupBy(token_b.alias("b")).agg(F.max("count").alias("most"))
    counts = counts.join(most, token_b == F.col("b")).select("pairs", "count", (F.col("count") == F.col("most")).alias("best"))
    rated = used.select("asking", "pairs").join(counts, "pairs")
    results = ("n_links", "n_best", "count_sum")
    kept = [f for f in aligned.schema if f.name not in ("block", "pairs", "times", *results)]
    schema = StructType([*kept, *(StructField(name, LongType()) for name in results)])

    def look_up(documents: pa.Table, known: pa.Table) -> pa.Table:
        documents, known = documents.combine_chunks(), known.sort_by("pairs")
        pairs, times = (pa.concat_arrays(documents[c].chunks) for c in ("pairs", "times"))
        ends, times = pairs.offsets.to_numpy() - pairs.offsets[0].as_py(), times.flatten().to_numpy().astype(np.int64)
        at = np.searchsorted(known["pairs"].to_numpy(), pairs.flatten().to_numpy())
        of = lambda column: known[column].to_numpy()[at] if len(at) else times
        for name, values in zip(results, (times, times * of("best"), times * of("count")), strict=True):
            sums = np.concatenate(([0], np.cumsum(values)))
            documents = documents.append_column(name, pa.array(sums[ends[1:]] - sums[ends[:-1]]))
        return documents.select(schema.names)

    return aligned.drop(*results).groupBy("block").cogroup(rated.groupBy("asking")).applyInArrow(look_up, schema)
