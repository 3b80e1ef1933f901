"""Byte-level BPE encoding over a trie of distinct words, and decoding.

BPE has a useful property: a sequence of tokens is the encoding of its text exactly if
every two neighbours are the encoding of theirs.  So each prefix of a word has one last
token that fits the last token of the prefix before it.  The trie of the distinct words is
walked level by level, with all nodes of a level in arrays: the state of a shared prefix is
computed once.  A word's tokens are read back from its last state.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnocast.llm.words import mix, span_hashes, text_slices

#: White space as the vocabulary's split pattern means it.
_SPACE = "\t-\r \x85\xa0  -     　"
#: No token holds white space after another character, so these pieces are encoded apart.
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: Encodings that a task keeps; beyond that it forgets those it needed only once.
CACHED_PIECES = 100_000
#: How much text is encoded at once: a walk over the trie has a fixed cost.
ENCODED_BYTES = 1 << 20
#: Levels of the trie that are walked at once; the few longer words go on one by one.
WALKED_BYTES = 62
_NEVER = (1 << 31) - 1


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary file: printable Latin-1
    characters for themselves, the other bytes in order for U+0100 and up."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokens:
    """Tokens and special tokens of a byte-level BPE file (JSON text)."""

    def __init__(self, source: str) -> None:
        spec, alphabet = json.loads(source), byte_alphabet()
        if spec["model"]["type"] != "BPE" or spec.get("normalizer") or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("not a byte-level BPE vocabulary without normalizer")
        to_bytes = lambda token: bytes(alphabet[c] for c in token)
        self.ids = {to_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"])
        self.merges = ((self.ids[to_bytes(left)], self.ids[to_bytes(right)]) for left, right in pairs)


class _Growth:
    """Steps by which tokens' parts at one border grow: token ``t`` has those from ``first[t]``
    up to the next with rank ``_NEVER``."""

    def __init__(self, steps: dict[int, tuple[tuple[int, int], ...]], size: int) -> None:
        flat = np.array([*chain.from_iterable(steps.values())], np.int32)
        self.part, self.rank = flat[:, 0].copy(), flat[:, 1].copy()
        self.first = np.zeros(size, np.int64)
        self.first[[*steps]] = np.cumsum([0, *map(len, steps.values())])[:-1]


def _ending(data: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 16-bit hash of the three bytes up to each index ``last``."""
    a, b, c = (data[last - k].astype(np.uint32) for k in (2, 1, 0))
    return ((a << np.uint32(16) | b << np.uint32(8) | c) * np.uint32(2654435761)) >> np.uint32(16)


class Vocabulary:
    """Encodes texts by the merges of a byte-level BPE file (JSON text).

    Its tables are arrays, so tasks get them ready made and small.
    """

    def __init__(self, source: str) -> None:
        own = Tokens(source)
        self.ids, self.special = own.ids, own.special
        #: Encodings of the text pieces met so far, as int32 bytes, and the pieces met again.
        self.pieces: dict[str, bytes] = {}
        self._again: set[str] = set()

        # How each token's first and last part grow while it is merged: the part, and the
        # rank of the merge that replaces it by the next one.
        heads = {i: ((i, _NEVER),) for i in own.ids.values()}
        tails, made, ranks = dict(heads), {}, {}
        for rank, (left, right) in enumerate(own.merges):
            both = own.ids[own.tokens[left] + own.tokens[right]]
            if both in made or max(made.get(left, -1), made.get(right, -1)) >= rank:
                raise ValueError("a token has two merges, or one before its parts")
            made[both] = ranks[left << 32 | right] = rank
            heads[both] = (*heads[left][:-1], (left, rank), (both, _NEVER))
            tails[both] = (*tails[right][:-1], (right, rank), (both, _NEVER))
        size = max(own.ids.values()) + 1
        self._heads, self._tails = _Growth(heads, size), _Growth(tails, size)
        # One pair that is never asked for, so that a search always ends within the table.
        self._pairs = np.array([*sorted(ranks), 1 << 62])
        self._ranks = np.array([ranks.get(p, _NEVER) for p in self._pairs.tolist()], np.int32)

        data = np.frombuffer(b"".join(own.ids), np.uint8)
        ends = np.cumsum([len(t) for t in own.ids])
        self._sizes = np.zeros(size, np.int32)
        ids, sizes = np.array([*own.ids.values()], np.int32), np.diff(ends, prepend=0)
        self._sizes[ids] = sizes
        hashes = span_hashes(data)(ends - sizes, ends)
        order = np.argsort(hashes)
        self._hashes, self._ids = hashes[order], ids[order]
        # Which lengths the tokens have that end in the same three bytes: bit 63 - n for n bytes.
        self._lengths = np.full(1 << 16, 3 << 61, np.uint64)
        long = (sizes > 2) & (sizes <= WALKED_BYTES)
        np.bitwise_or.at(self._lengths, _ending(data, ends[long] - 1), np.uint64(1) << (63 - sizes[long]).astype(np.uint64))
        # Pairs of tokens met before, each in the one slot that its hash names; odd if they fit.
        self._met = np.full(1 << 18, -1)

    def fits(self, last: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether each two tokens stay apart when their joint text is encoded (-1: nothing before).

        Merges happen in order of rank, and a token's rank is above those of its parts.  So
        the parts that meet at the border are followed in that order; the tokens stay apart
        if no merge across the border is due before one of the two parts has grown.
        """
        pair = last.astype(np.int64) << 32 | token
        slot = (mix(pair.view(np.uint64)) >> np.uint64(46)).astype(np.int64)
        met = self._met[slot]
        out = (met & 1).astype(bool) | (last < 0)
        at = np.flatnonzero((met >> 1 != pair) & (last >= 0))
        asked, out[at] = at, True
        i, j = self._tails.first[last[at]], self._heads.first[token[at]]
        while len(at):
            left_grows, right_grows = self._tails.rank[i], self._heads.rank[j]
            across = self._tails.part[i].astype(np.int64) << 32 | self._heads.part[j]
            found = np.searchsorted(self._pairs, across)
            across = np.where(self._pairs[found] == across, self._ranks[found], _NEVER)
            # Of equal merges the leftmost is first.
            apart = (across >= left_grows) | (across > right_grows)
            out[at[~apart]] = False
            on = apart & (np.minimum(left_grows, right_grows) < _NEVER)
            step = left_grows <= right_grows
            i, j, at = (i + step)[on], (j + ~step)[on], at[on]
        self._met[slot[asked]] = pair[asked] << 1 | out[asked]
        return out

    @cached_property
    def _long_words(self) -> tuple[dict[bytes, tuple[int, ...]], dict[tuple[int, int], bool]]:
        """Sizes of the tokens that end in the same three bytes, longest first; pairs known to fit or not."""
        sizes: dict[bytes, set[int]] = {}
        for token in self.ids:
            if len(token) > 2:
                sizes.setdefault(token[-3:], {1, 2}).add(len(token))
        return {end: tuple(sorted(of, reverse=True)) for end, of in sizes.items()}, {}

    def _walk_on(self, word: bytes, last: np.ndarray) -> None:
        """Fills in the last tokens of the prefixes longer than ``WALKED_BYTES``."""
        sizes, known = self._long_words
        state = [-1, *last[:WALKED_BYTES].tolist()]
        for end in range(WALKED_BYTES + 1, len(word) + 1):
            for size in sizes.get(word[end - 3 : end], (2, 1)):
                token = self.ids.get(word[end - size : end]) if size <= end else None
                if token is not None:
                    pair = state[end - size], token
                    if pair not in known:
                        known[pair] = bool(self.fits(*(np.array([t], np.int32) for t in pair))[0])
                    if known[pair]:
                        state.append(token)
                        break
        last[:] = state[1:]

    def _last_tokens(self, hashes: Callable, ends: np.ndarray, lengths: np.ndarray, before: Callable) -> np.ndarray:
        """The last token of the prefixes that end before ``ends``; ``lengths`` has a bit for each
        size to try, and ``before`` gives the last token of what is left of a prefix."""
        out, at = np.empty(len(ends), np.int32), np.arange(len(ends))
        while len(at):
            if not lengths.all():
                raise ValueError("the vocabulary has no token for some byte")
            # The lowest bit is the longest token.
            size = 64 - np.frexp((lengths & (~lengths + np.uint64(1))).astype(np.float64))[1]
            wanted = hashes(ends - size, ends)
            found = np.minimum(np.searchsorted(self._hashes, wanted), len(self._hashes) - 1)
            fits = self._hashes[found] == wanted
            some = np.flatnonzero(fits)
            token = self._ids[found[some]]
            good = self.fits(before(at[some], size[some]), token)
            out[at[some[good]]] = token[good]
            fits[some] = good
            at, ends, lengths = at[~fits], ends[~fits], (lengths & (lengths - np.uint64(1)))[~fits]
        return out

    def encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """The token ids of distinct words, as int32 bytes.

        All words are walked together, a level of their trie at a time.
        """
        listed = sorted(words)
        if not listed:
            return {}
        data, sizes = np.frombuffer(b"".join(listed), np.uint8), np.array([len(w) for w in listed])
        starts, hashes = np.cumsum(sizes) - sizes, span_hashes(data)
        last = np.empty(len(data), np.int32)
        word = np.arange(len(listed))
        node = np.zeros(len(listed), np.int64)
        for depth in range(1, min(WALKED_BYTES, int(sizes.max())) + 1):
            on = sizes[word] >= depth
            word, node = word[on], node[on]
            at = starts[word] + depth - 1
            byte = data[at]
            first = np.ones(len(word), bool)
            first[1:] = (node[1:] != node[:-1]) | (byte[1:] != byte[:-1])
            node, own = np.cumsum(first) - 1, at[first]
            lengths = self._lengths[_ending(data, own)] if depth > 2 else np.full(len(own), 3 << 61, np.uint64)
            shift = np.uint64(63 - depth)
            before = lambda i, size, own=own, depth=depth: np.where(size < depth, last[own[i] - size], -1)
            last[at] = self._last_tokens(hashes, own + 1, lengths >> shift << shift, before)[node]
        for i in np.flatnonzero(sizes > WALKED_BYTES):
            self._walk_on(listed[i], last[starts[i] : starts[i] + sizes[i]])

        ends, at = np.zeros(len(data), bool), starts + sizes - 1
        start = starts
        while len(at):
            ends[at] = True
            at = at - self._sizes[last[at]]
            at, start = at[at >= start], start[at >= start]
        ids, to = last[ends].tobytes(), 4 * np.cumsum(ends)[starts + sizes - 1]
        return {w: ids[a:b] for w, a, b in zip(listed, [0, *to[:-1].tolist()], to.tolist(), strict=True)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as int32 bytes."""
        special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        if len(self.pieces) > CACHED_PIECES:
            self.pieces, self._again = {p: self.pieces[p] for p in self._again}, set()
        known, split = self.pieces, []
        for text in texts:
            if special.search(text):
                plain, marks = special.split(text), special.findall(text)
                known.update({(m,): np.int32(self.special[m]).tobytes() for m in marks})
                split.append(_PIECE.findall(plain[0]))
                for mark, after in zip(marks, plain[1:], strict=True):
                    split[-1] += [(mark,), *_PIECE.findall(after)]
            else:
                split.append(_PIECE.findall(text))
        met = set(chain.from_iterable(split))
        self._again |= met & known.keys()
        # Most pieces are a word of letters.
        whole = {piece: piece.encode() for piece in met.difference(known) if piece[piece[0] == " " :].isalpha()}
        words = {piece: _words(piece) for piece in met.difference(known, whole)}
        encoded = self.encode_words({*whole.values(), *chain.from_iterable(words.values())})
        known.update(zip(whole, map(encoded.__getitem__, whole.values()), strict=True))
        for piece, of in words.items():
            known[piece] = b"".join([encoded[w] for w in of])
        return [b"".join(map(known.__getitem__, of)) for of in split]


def _words(piece: str) -> list[bytes]:
    """The words that a piece falls into; many are letters and one mark."""
    letters = piece[1:] if piece[0] == " " else piece
    if letters[-1:] in (",", ".") and letters[:-1].isalpha():
        return [piece[:-1].encode(), piece[-1].encode()]
    return [w.encode() for w in _WORD.findall(piece)]


def encode_texts(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of int) of every text of ``docs``.

    A special token's string within a text becomes that token; nothing else is added or
    cut off.  A NULL text counts as empty and has no tokens.  ``vocabulary_file`` is read
    where this function is called, not by the tasks.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = Vocabulary(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, offsets in text_slices(batch.column(1), ENCODED_BYTES):
                ids = vocabulary.encode([t or "" for t in batch.column(1).slice(at, len(offsets) - 1).to_pylist()])
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(ids)), tokens], ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, token_ids array<int>")


def decode_texts(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """``encoded`` with ``text``, the texts of its ``token_ids``; special tokens are written
    out, bytes that are no UTF-8 become U+FFFD, and no tokens (or NULL) give an empty text."""
    with open(vocabulary_file, encoding="utf-8") as f:
        source = f.read()
    schema = encoded.drop("text").schema.add("text", "string")
    column = encoded.drop("text").columns.index("token_ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(source).tokens
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        for batch in batches:
            texts = [
                b"".join(map(table.__getitem__, ids.values.to_numpy().tolist() if ids.is_valid else ())).decode("utf-8", "replace")
                for ids in batch.column(column)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return encoded.drop("text").mapInArrow(decode, schema)
