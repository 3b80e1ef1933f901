"""Quality rules that look at lines first: clean each text, then judge what is left."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from limnocast.llm.words import shingle_hashes, split_words, text_slices

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A text that loses more than this share of its words with the lines removed is rejected.
MAX_LOST = 0.5
#: Share of a line's words that may carry signs or doubled marks.
MAX_MARKED = 0.3
#: A line is boilerplate if its phrases make up at least this share of its words.
MIN_BOILERPLATE = 1 / 3

SYMBOLS = b"#*$%&|<>"
#: Signs between the entries of menus, breadcrumbs and tag lists.
SEPARATORS = "|»›•·"
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "click here",
    "sign in",
    "log in",
    "subscribe to our newsletter",
    "share this",
    "lorem ipsum",
)

_BOILERPLATE = re.compile(rf"\b(?:{'|'.join(map(re.escape, BOILERPLATE))})\b", re.IGNORECASE)
_MARKED = re.compile(rf"[{re.escape(SYMBOLS.decode())}]|[!?]{{2}}(?:\s|$)")
#: Marks that end or part a sentence.  Outside the blocks of Latin and general signs, other punctuation serves for that.
_MARKS = ".,;:!?…¡¿‼‽⁇⁈⁉" + "".join(
    c for c in map(chr, range(0x37E, 0x1F000)) if unicodedata.category(c) == "Po" and not "\u2000" <= c <= "\u206f"
)
_PARTED = re.compile(rf"[{re.escape(_MARKS)}]|[\"'”’“»«)\]」』）]\s*$")
#: Thai and Lao write no marks between sentences.
_UNMARKED = re.compile("[\u0e00-\u0eff]")
_BLANK = " \t\v\f\r"
_WORD = re.compile(r"[^ \t-\r]+")


def line_fault(line: str) -> str | None:
    """The rule a line fails: ``navigation``, ``punctuation``, ``boilerplate`` or none.

    Navigation: separators between a third or more of its words.  Punctuation: signs or
    doubled marks on more than ``MAX_MARKED`` of its words, or ten words and more without
    any mark that ends or parts a sentence, unless the script has none.  Boilerplate: phrases
    that make up ``MIN_BOILERPLATE`` of a line of at most 30 words.  A blank line fails none.
    """
    words = line.count(" ") + 1
    if sum(map(line.count, SEPARATORS)) * 3 >= words > 2:
        return "navigation"
    if _MARKED.search(line) and sum(map(bool, map(_MARKED.search, line.split()))) > MAX_MARKED * words:
        return "punctuation"
    if words >= 10 and not _PARTED.search(line) and 2 * len(_UNMARKED.findall(line)) < len(line) - words:
        return "punctuation"
    if words <= 30 and sum(p.count(" ") + 1 for p in _BOILERPLATE.findall(line)) >= max(1, MIN_BOILERPLATE * words):
        return "boilerplate"
    return None


def _repeated_words(hashes: np.ndarray) -> int:
    """Words in a 3-word window that the text holds twice or more."""
    if len(hashes) < 4:
        return 0
    windows = shingle_hashes(hashes, 3)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(hashes), dtype=bool)
    for ends in (order[1:][same], order[:-1][same]):
        for k in range(3):
            repeated[ends + k] = True
    return int(repeated.sum())


def clean_lines(docs: DataFrame, with_text: bool = True, carried: Sequence[str] = ()) -> DataFrame:
    """Removes the lines that fail a rule and judges each document by the rest.

    ``docs`` has ``doc_id`` and ``text``; of its columns, those named in ``carried`` are
    returned unchanged in the struct ``row``, so a missing or repeated ``doc_id`` does no
    harm.  Returns per document ``doc_id``, counts over the whole text (``n_words``; ``word_chars``, the
    characters in words; ``n_symbols``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words in 3-word windows that occur twice or more),
    ``base_failed`` (under ``MIN_WORDS`` words, or over ``MAX_REPEATED_PERCENT`` percent
    repeated), ``lost_words`` (words in removed lines), ``kept`` and, if asked for,
    ``cleaned``, the text without the removed lines.  A NULL text counts as empty: no
    words, ``base_failed``, and a NULL ``cleaned``.
    """
    symbols = np.zeros(256, dtype=bool)
    symbols[list(SYMBOLS)] = True
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column(1)):
                words = split_words(data, offsets)
                n = len(offsets) - 1
                out = {c: np.zeros(n, dtype=np.int64) for c in counts}
                out["n_words"] = np.diff(words.first)
                # Characters are counted at their first byte; white space is never part of a word.
                letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                in_words = np.concatenate(([0], np.cumsum(letters[words.end] - letters[words.start])))
                out["word_chars"] = np.diff(in_words[words.first])
                out["n_symbols"] = np.diff(np.concatenate(([0], np.cumsum(symbols[data])))[offsets])
                cleaned = []
                for i, text in enumerate(batch.column(1).slice(at, n).to_pylist()):
                    out["n_repeat_words"][i] = _repeated_words(words.hash[words.first[i] : words.first[i + 1]])
                    seen, rest = set(), []
                    for line in (text or "").split("\n"):
                        if line.strip(_BLANK):
                            out["n_dup_lines"][i] += line in seen
                            seen.add(line)
                            if line_fault(line):
                                out["lost_words"][i] += len(_WORD.findall(line))
                                continue
                        rest.append(line)
                    if with_text:
                        cleaned.append(None if text is None else "\n".join(rest))
                columns = [batch.column(0).slice(at, n), *(pa.array(out[c]) for c in counts)]
                columns += [pa.array(cleaned, pa.string())] * with_text + [c.slice(at, n) for c in batch.columns[2:]]
                yield pa.RecordBatch.from_arrays(columns, names)

    row = [F.struct(*carried).alias("row")] if carried else []
    source = docs.select(F.col("doc_id").cast("long"), "text", *row)
    schema = StructType.fromDDL("doc_id long, " + ", ".join(f"{c} long" for c in counts) + ", cleaned string" * with_text)
    schema = StructType(schema.fields + source.schema.fields[2:])
    names = schema.names
    judged = source.mapInArrow(judge, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_words") <= MAX_LOST * F.col("n_words"))
    )
