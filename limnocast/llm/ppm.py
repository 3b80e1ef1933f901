"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to ``ORDER`` bytes with the counts of
what followed.  A byte's code length comes from the longest context that saw it; every
longer one adds the cost of its escape (method C: a context that saw n bytes of q kinds
gives a byte seen c times the chance c / (n + q), and q / (n + q) to an escape).  The
language that codes a text shortest wins.  Statistics are frozen after training, so a
byte's cost depends only on it and the bytes before it, and tables give the exact code
length of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnocast.llm.columns import free_name
from limnocast.llm.words import text_slices

ORDER = 3
#: Training takes at most so many documents of a language, each of at most so many bytes.
DOCS_PER_LANGUAGE, DOC_BYTES = 600, 20_000
#: Training documents of a language are first chosen within so many parts of it.
CELLS = 16
#: So many texts are converted and judged at once.
PREDICTED_TEXTS = 500
UNKNOWN = "und"
LETTER = r"\p{L}"


@dataclass
class ByteModel:
    """``symbol`` maps bytes to 1, 2, ... (0: never seen).  Level m is about runs of m + 1
    symbols, numbered from 1 (0: never seen): ``step[m][context * width + next]`` is the run
    made of a run one shorter and a symbol, ``cost[m]`` the bits of a run's last symbol after
    the others, ``escape[m]`` the bits to leave the run as a context; both by language."""

    languages: list[str]
    symbol: np.ndarray
    step: list[np.ndarray]
    cost: list[np.ndarray]
    escape: list[np.ndarray]


def _joined(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of lower-cased texts, each text after ``ORDER`` line feeds: the first text's
    index, the bytes, which of them belong to texts, and where each text's part starts."""
    for at, data, offsets in text_slices(pc.utf8_lower(texts)):
        n = len(offsets) - 1
        out = np.full(len(data) + n * ORDER + 1, 10, dtype=np.uint8)
        where = np.arange(len(data)) + np.repeat(np.arange(1, n + 1) * ORDER + 1, np.diff(offsets))
        out[where] = data
        inside = np.zeros(len(out), dtype=bool)
        inside[where] = True
        yield at, out, inside, offsets[:-1] + np.arange(n) * ORDER + 1


def train(texts: dict[str, pa.Array]) -> ByteModel:
    """Builds the context trees from texts by language."""
    languages = sorted(texts)
    parts = [(k, d, i) for k, x in enumerate(languages) for _, d, i, _ in _joined(texts[x])]
    seen = np.unique(np.concatenate([np.array([10], np.uint8), *(np.unique(d) for _, d, _ in parts)]))
    symbol = np.zeros(256, dtype=np.int32)
    symbol[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1
    model = ByteModel(languages, symbol, [], [], [])
    shorter = np.zeros(1, dtype=np.int64)  # the runs of the level before, in base ``width``
    for m in range(ORDER + 1):
        runs, counts = [np.zeros(0, np.int64)], []
        for k, data, inside in parts:
            s = symbol[data].astype(np.int64)
            code = sum(s[m - j : len(s) - j] * width**j for j in range(m + 1))
            runs.append(np.unique(code))
            counts.append((k, *np.unique(code[inside[m:]], return_counts=True)))
        every = np.unique(np.concatenate(runs))
        count = np.zeros((len(every), len(languages)))
        for k, code, n in counts:
            count[np.searchsorted(every, code), k] += n
        context = np.searchsorted(shorter, every // width)
        total, kinds = (np.zeros((len(shorter), len(languages))) for _ in range(2))
        np.add.at(total, context, count)
        np.add.at(kinds, context, count > 0)
        leave = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / np.maximum(total + kinds, 1)), 0.0)
        # Without a count, the context is left and the next shorter one has to code the symbol.
        fallback = model.cost[-1][np.searchsorted(shorter, every % width**m) + 1] if m else 8.0
        bits = -np.log2(np.maximum(count, 1) / np.maximum(total + kinds, 1)[context])
        bits = np.where(count > 0, bits, leave[context] + fallback)
        model.cost.append(np.vstack([np.zeros(len(languages)) if m else leave[0] + 8.0, bits]))
        table = np.zeros((len(shorter) + 1) * width, dtype=np.int32)
        table[(context + 1) * width + every % width] = np.arange(1, len(every) + 1)
        model.step.append(table)
        if m:
            model.escape.append(np.vstack([np.zeros(len(languages)), leave]))
        shorter = every
    return model


def code_lengths(model: ByteModel, texts: pa.Array) -> np.ndarray:
    """Bits that each language's statistics need for each text: texts by languages."""
    width, out = int(model.symbol.max()) + 1, [np.zeros((0, len(model.languages)))]
    for _, data, inside, begins in _joined(texts):
        s = model.symbol[data]
        levels = [model.step[0][width + s]]
        for table in model.step[1:]:
            run = np.zeros(len(s), dtype=np.int32)
            run[1:] = table[levels[-1][:-1] * np.int64(width) + s[1:]]
            levels.append(run)
        top = levels[ORDER]
        top[~inside] = 0
        bits = np.stack([np.add.reduceat(column[top], begins) for column in np.ascontiguousarray(model.cost[ORDER].T)], axis=1)
        # Bytes that no language has seen in this context leave it for shorter ones.
        at = np.flatnonzero((top == 0) & inside)
        for m in range(ORDER - 1, -1, -1):
            text = np.searchsorted(begins, at, side="right") - 1
            run = levels[m][at]
            extra = model.escape[m][levels[m][at - 1]] + np.where((run > 0)[:, None] | (m == 0), model.cost[m][run], 0.0)
            for k in range(bits.shape[1]):
                bits[:, k] += np.bincount(text, extra[:, k], len(begins))
            at = at[run == 0]
        out.append(bits)
    return np.concatenate(out)


def training_texts(docs: DataFrame, usable: Column) -> dict[str, pa.Array]:
    """A bounded sample of labelled texts by ``lang``: for each language, the
    ``DOCS_PER_LANGUAGE`` documents first in hash order among the ``usable`` ones."""
    fit = docs.where(usable & F.col("lang").isNotNull() & (F.octet_length("text") <= DOC_BYTES) & F.col("text").rlike(LETTER))
    chosen = fit.select("doc_id", "lang", F.pmod(F.hash("doc_id"), F.lit(CELLS)).alias("cell"))
    # The first of a language are among the first of its cells, so no task sorts a whole language.
    for group in (["lang", "cell"], ["lang"]):
        turn = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id"))
        chosen = chosen.withColumn("turn", turn).where(F.col("turn") <= DOCS_PER_LANGUAGE)
    rows = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"])
    found = rows.select("lang", "text").toArrow()
    return {x: found.filter(pc.equal(found["lang"], x))["text"].combine_chunks() for x in sorted(pc.unique(found["lang"]).to_pylist())}


def identify_languages(docs: DataFrame, usable: Column | None = None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to ``docs``, which has ``doc_id``, ``text`` and ``lang``.

    Learns from the labelled documents for which ``usable`` holds (default: all) and
    predicts every document from its text alone.  ``score`` is the chance of the chosen
    language among the learned ones, from the code lengths.  A text that is NULL or has no
    letter is ``und`` with score 0, and so is every text if there is nothing to learn from.
    Columns of ``docs`` named ``lang_pred`` or ``score`` are replaced.
    """
    return predict_languages(docs, training_texts(docs, F.lit(True) if usable is None else usable))


def predict_languages(docs: DataFrame, samples: dict[str, pa.Array]) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` as ``identify_languages`` does, learned from texts by language."""
    if not samples:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    model = train(samples)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        # In parts, so that a batch isn't copied whole.
        parts = (texts.iloc[i : i + PREDICTED_TEXTS] for i in range(0, max(1, len(texts)), PREDICTED_TEXTS))
        bits = np.concatenate([code_lengths(model, pa.array(part, pa.large_string(), from_pandas=True)) for part in parts])
        best = bits.argmin(axis=1)
        chance = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
        return pd.DataFrame({"lang": np.array(model.languages, dtype=object)[best], "score": chance})

    # Otherwise a filter on the result would run the function once more, in further Python workers.
    predict = predict.asNondeterministic()
    known = F.coalesce(F.col("text").rlike(LETTER), F.lit(False))
    found = free_name(docs, "found")
    return (
        docs.withColumn(found, predict("text"))
        .withColumns(
            {
                "lang_pred": F.when(known, F.col(f"{found}.lang")).otherwise(UNKNOWN),
                "score": F.when(known, F.col(f"{found}.score")).otherwise(0.0),
            }
        )
        .drop(found)
    )
