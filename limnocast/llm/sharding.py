"""Shards of even size that keep linked documents together: balanced label propagation."""

from __future__ import annotations

import math
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnocast.llm.totals import running_total
from limnocast.session import checkpointed

#: Groups of more than one in so many parts of a shard are placed one by one, before the others.
LARGE = 8


def _pick(values: list, index: Column, kind: str) -> Column:
    """The entry of a short list at a 0-based index column."""
    return F.element_at(F.array(*(F.lit(v).cast(kind) for v in values)), index.cast("int") + 1)


def pack(groups: list[tuple], room: list[int]) -> list[tuple]:
    """Places ``(link, members)`` groups, the largest first, and takes their places off ``room``.

    A group goes whole to the fullest shard that still has room for it.  One that fits
    nowhere fills the emptiest shards one after the other.  Returns ``(link, start, shard)``:
    from its member ``start`` on, a group is in ``shard``.
    """
    spans = []
    for link, members in sorted(groups, key=lambda g: (-g[1], g[0])):
        start = 0
        while start < members:
            fitting = [s for s, free in enumerate(room) if free >= members - start]
            shard = min(fitting, key=room.__getitem__) if fitting else max(range(len(room)), key=room.__getitem__)
            n = min(members - start, room[shard])
            spans.append((link, start, shard))
            room[shard] -= n
            start += n
    return spans


def _propagated(groups: DataFrame, room: list[int]) -> tuple[list[DataFrame], list[tuple]]:
    """Lets groups (``link``, ``members``, ``labels``) adopt shards until none is left that fits anywhere.

    Returns the adopted shards, as ``link`` and ``shard``, and the groups that are left.  These are
    fewer than the shards: each is larger than any shard's room, and together they still have room.
    Takes the places off ``room``.
    """
    homes, turn = [], 0
    while True:
        free = F.array(*(F.lit(n).cast("long") for n in room))
        fits = lambda s: F.element_at(free, s + 1) >= F.col("members")
        # The labels of full shards lose their hold; without another, any shard with room may take the group.
        held = F.filter("labels", fits)
        others = F.filter(F.sequence(F.lit(0), F.lit(len(room) - 1)), fits)
        other = F.get(others, F.pmod(F.xxhash64("link", F.lit(turn)), F.greatest(F.size(others), F.lit(1))).cast("int"))
        aimed = checkpointed(groups.withColumn("aim", F.coalesce(F.get(held, F.lit(0)), other)))
        stuck = aimed.where("aim is null").select("link", "members")
        placed = running_total(aimed.where("aim is not null"), F.col("aim"), F.col("members"), "before", order="link")
        placed = checkpointed(placed.withColumn("fits", F.col("before") + F.col("members") <= F.element_at(free, F.col("aim") + 1)))
        moved = placed.where("fits").groupBy("aim").agg(F.sum("members").alias("n")).collect()
        if not moved:
            return homes, [tuple(r) for r in stuck.collect()]
        for row in moved:
            room[row["aim"]] -= row["n"]
        homes.append(placed.where("fits").select("link", F.col("aim").alias("shard")))
        groups, turn = aimed.drop("aim").join(homes[-1], "link", "left_anti"), turn + 1


def balanced_shards(docs: DataFrame, link: str, shards: int = 40) -> DataFrame:
    """Deals documents into shards whose row counts differ by one at most.

    ``docs`` has a unique ``doc_id`` and the column ``link``; documents with an equal,
    non-NULL link are neighbours of each other.  Returns ``doc_id``, ``shard`` (0 to
    ``shards`` - 1) and ``slot``, which numbers a shard's documents from 0 without gaps.

    Linked documents start with shards drawn by hash as labels, which take up no room.
    Groups that are large for a shard, at most ``LARGE`` per shard, are placed first.  Then,
    round by round, the members of each other group adopt the label most common among them
    whose shard has room for all, or else any such shard; a shard takes whole groups while they
    fit.  So a group is split only if no shard has room for all of it when its turn comes, and
    then over as few as possible.  Documents without neighbours fill up the free places exactly.
    Groups are only counted, never gathered.
    """
    rows = checkpointed(docs.select("doc_id", F.col(link).alias("link")))
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    room = list(quota)
    label = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    held = rows.where("link is not null").groupBy("link", label.alias("label")).agg(F.count("*").alias("n"))
    order = F.sort_array(F.collect_list(F.struct(-F.col("n"), F.xxhash64("link", "label"), "label")))
    groups = held.groupBy("link").agg(F.sum("n").alias("members"), order["label"].alias("labels")).where("members > 1")
    groups = checkpointed(groups)

    large = F.col("members") * LARGE > total // shards
    spans = pack([tuple(r) for r in groups.where(large).select("link", "members").collect()], room)
    homes, left = _propagated(groups.where(~large), room)
    spans += pack(left, room)

    kind = rows.schema["link"].dataType.simpleString()
    parts = {}
    for of, start, shard in spans:
        parts.setdefault(of, []).append((start, shard))
    packed = F.broadcast(
        docs.sparkSession.createDataFrame(list(parts.items()), f"link {kind}, parts array<struct<start: long, shard: int>>")
    )
    there = rows.join(packed, "link")
    whole = there.where(F.size("parts") == 1).select("doc_id", F.col("parts")[0]["shard"].alias("shard"))
    split = running_total(there.where(F.size("parts") > 1), F.col("link"), F.lit(1), "member")
    part = F.element_at(F.filter("parts", lambda p: p["start"] <= F.col("member")), -1)
    linked = whole.unionAll(split.select("doc_id", part["shard"].alias("shard")))
    if homes:
        others = rows.join(packed, "link", "left_anti")
        linked = linked.unionAll(others.join(reduce(DataFrame.unionAll, homes), "link").select("doc_id", "shard"))

    settled = checkpointed(running_total(linked, F.col("shard"), F.lit(1), "slot"))
    taken = [q - free for q, free in zip(quota, room, strict=True)]
    starts = [0, *accumulate(room)][:shards]
    others = running_total(rows.select("doc_id").join(settled, "doc_id", "left_anti"), F.lit(0), F.lit(1), "place")
    # The last shard whose free places start at or before this document's number.
    shard = F.size(F.filter(F.array(*map(F.lit, starts)), lambda s: s <= F.col("place"))) - 1
    filled = others.select("doc_id", shard.alias("shard"), "place")
    slot = F.col("place") - _pick(starts, F.col("shard"), "long") + _pick(taken, F.col("shard"), "long")
    return settled.unionByName(filled.select("doc_id", "shard", slot.alias("slot")))


def cut_share(placed: DataFrame, link: str) -> float:
    """The share of links between documents of different shards, from columns ``link`` and ``shard``."""
    held = placed.where(F.col(link).isNotNull()).groupBy(link, "shard").agg(F.count("*").cast("double").alias("n"))
    inside, n = F.sum(F.expr("n * (n - 1)")), F.sum("n")
    pairs = held.groupBy(link).agg(inside.alias("inside"), (n * (n - 1)).alias("all"))
    row = pairs.agg(F.sum("inside"), F.sum("all")).first()
    return 0.0 if not row[1] else 1 - math.fsum([row[0]]) / row[1]
