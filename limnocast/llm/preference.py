"""Preference pairs for training: one prompt, two completions, masks for the loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _text(turn: Column) -> Column:
    """A turn's text; the marks of the format lose their bars, so no text can end its own turn."""
    plain = F.coalesce(turn["text"], F.lit(""))
    for mark in (OPEN, CLOSE):
        plain = F.replace(plain, F.lit(mark), F.lit(mark.replace("|", "")))
    return plain


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"))


def _completion(turns: Column) -> Column:
    """Segments in order; only what the assistant says, with its end mark, is trained."""
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    spoken = lambda t: segment(F.concat(_text(t), F.lit(CLOSE)), F.coalesce(t["role"] == "assistant", F.lit(False)))
    parts = F.transform(
        turns, lambda t: F.array(segment(_head(t), F.lit(False)), spoken(t), segment(F.lit("\n"), F.lit(False)))
    )
    return F.flatten(parts)


def format_preferences(turns: DataFrame) -> DataFrame:
    """Formats pairs of conversations of which one is preferred.

    ``turns`` has ``pair_id``, ``chosen`` (boolean: of the preferred conversation or the
    rejected one), ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are
    ordered by ``turn``, then role and text; repeated rows stay.  Returns per pair:
    ``pair_id``, ``shared_turns`` (the length of the longest common prefix, compared by
    role and text, NULL equal to NULL), ``prompt`` (those turns, rendered once), and
    ``chosen`` and ``rejected``, the remaining turns of each as an array of segments
    ``text`` and ``trained``.  Joined, the segments are the completion; those not trained
    are masked in the loss.  A NULL role is written as user, a NULL text as empty.  A side
    without turns, or equal to the prompt, has no segments.  Rows without ``pair_id`` or
    ``chosen`` are no part of a pair.

    A conversation is one training example, so its turns meet in one row.
    """
    row = F.struct("turn", "role", "text")
    sides = turns.where("pair_id is not null and chosen is not null").groupBy("pair_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("chosen"), row))).alias("a"),
        F.sort_array(F.collect_list(F.when(~F.col("chosen"), row))).alias("b"),
    )
    same = lambda x, y: x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"])
    # Beyond the shorter side the longer one has no partner, which ends the prefix too.
    differs = F.zip_with("a", "b", lambda x, y: F.when(x.isNull() | y.isNull(), True).otherwise(~same(x, y)))
    first = F.array_position(differs, F.lit(True)).cast("int")
    sides = sides.withColumn("shared_turns", F.when(first > 0, first - 1).otherwise(F.size("a")))
    rendered = F.transform(F.slice("a", F.lit(1), F.col("shared_turns")), lambda t: F.concat(_head(t), _text(t), F.lit(CLOSE + "\n")))
    rest = lambda side: F.slice(side, F.col("shared_turns") + 1, F.size(side))
    return sides.select(
        "pair_id",
        "shared_turns",
        F.array_join(rendered, "").alias("prompt"),
        _completion(rest("a")).alias("chosen"),
        _completion(rest("b")).alias("rejected"),
    )
