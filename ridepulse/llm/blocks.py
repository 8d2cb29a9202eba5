"""Comparing the members of groups with one another in blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, size: int, skip_within: bool = False) -> DataFrame:
    """Deal the members of each group to pairs of blocks, so that any two members meet in one pair.

    ``members`` has ``grp``, ``part`` and ``item``. The result has one row per
    member and pair it belongs to: ``left``, ``right`` (the pair), ``side`` (0
    for the left block, 1 for the right; a block paired with itself has only
    side 0) and ``item``. A block holds about ``size`` members, so a task
    never receives a whole group. With ``skip_within``, two members of one
    ``part`` need not meet: a part that fills blocks of its own is then never
    paired with itself, and the work follows the members outside it.
    """
    parts = members.groupBy("grp", "part").agg(F.count("*").alias("n"))
    own = F.struct((F.col("n") >= size).alias("alone"), F.when(F.col("n") >= size, F.col("part")).otherwise(F.lit(0)).alias("of"))
    parts = parts.select("grp", "part", "n", own.alias("own"))  # small parts share blocks
    rooms = parts.groupBy("grp", "own").agg(F.ceil(F.sum("n") / size).alias("rooms"))
    dealt = members.join(parts.join(rooms, ["grp", "own"]), ["grp", "part"])
    together = F.lit(skip_within) & ~F.col("own.alone")
    room = F.pmod(F.when(together, F.xxhash64("part")).otherwise(F.xxhash64("item")), "rooms")
    dealt = dealt.select("grp", "item", F.struct("own", room.alias("room")).alias("block"))
    every = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("rooms") - 1), lambda r: F.struct("own", r.alias("room")))
    blocks = rooms.select("grp", F.explode(every).alias("block"))
    pairs = blocks.select("grp", F.col("block").alias("left")).join(
        blocks.select("grp", F.col("block").alias("right")), "grp").where("left <= right")
    if skip_within:
        pairs = pairs.where("not (left.own.alone and left.own = right.own)")
    sides = F.when(F.col("left") == F.col("right"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    ends = pairs.select("grp", "left", "right", F.explode(sides).alias("side"))
    ends = ends.withColumn("block", F.when(F.col("side") == 0, F.col("left")).otherwise(F.col("right")))
    return dealt.join(ends, ["grp", "block"]).select("grp", "left", "right", "side", "item")
