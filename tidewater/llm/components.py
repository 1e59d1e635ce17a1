"""Comparing the members of large groups in bounded pieces, and joining links
to components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ranking import stable


def in_block_pairs(members: DataFrame, group: str, id_col: str, block_rows: int,
                   guest: Column | None = None) -> DataFrame:
    """Deals every group into blocks of about ``block_rows`` members and sends
    each member wherever its block meets another block of the group or itself.

    Adds ``low`` and ``high``, the blocks that meet, and ``block``, the
    member's own. Rows that agree in ``group``, ``low`` and ``high`` are at
    most about two blocks, whatever the size of the group, and every pair of
    members meets. Members for which ``guest`` holds have blocks of their own
    and meet only the others. Groups without a pair to compare are left out.
    """
    members = members.withColumn("_guest", F.lit(False) if guest is None else guest)
    sizes = members.groupBy(group).agg(F.count_if(~F.col("_guest")).alias("_own"), F.count_if("_guest").alias("_guests"))
    sizes = sizes.where("_own > 0 and _own + _guests > 1")
    count = lambda n: F.ceil(F.col(n) / block_rows).cast("int")
    spread = lambda blocks: F.pmod(F.xxhash64(id_col), blocks).cast("int")
    others = F.when(F.col("_guest"), count("_own")).otherwise(count("_own") + count("_guests"))
    return (members.join(sizes, group)
            .withColumn("block", F.when(F.col("_guest"), count("_own") + spread(count("_guests"))).otherwise(spread(count("_own"))))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), others - 1)))
            .withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")})
            .drop("_other", "_own", "_guests", "_guest"))


def smallest_linked(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over a symmetric matrix of links."""
    best = ids.copy()
    while len(ids):
        reached = np.minimum(best, np.where(linked, best[None, :], np.iinfo(best.dtype).max).min(axis=1))
        if (reached == best).all():
            break
        best = reached
    return best


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node (``component``) that each ``node`` reaches over
    ``edges`` (``a``, ``b``). Only nodes with a link to another are returned.

    Each round hangs the larger neighbours of every node, then the smaller
    ones and the node itself, under the smallest of them, until nothing moves.
    Long chains shrink by half at least. Only minima are gathered per node, so
    one with very many neighbours costs no more memory than others.
    """
    edges = stable(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = stable(small.select(F.col("e.a").alias("a"), F.col("e.m").alias("b")).where("a <> b").distinct())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
