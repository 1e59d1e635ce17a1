"""Matrices too large for one row, stored long: one row per (row, column, value).

A product is a join on the inner index followed by a grouped sum, so both
operands stay distributed and partial aggregation runs before the shuffle.
Inner indexes with many entries, such as a constant feature, are cut into a
grid of blocks, so that no single task meets all of their entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_long(df: DataFrame, row_col: str, vector_col: str) -> DataFrame:
    """(i, j, v) entries of a matrix whose rows are vectors in ``vector_col``."""
    return df.select(F.col(row_col).alias("i"), F.posexplode(vector_col).alias("j", "v"))


def _cuts(entries: DataFrame, index: str, name: str, parts: int) -> DataFrame:
    """Into how many blocks each frequent inner index is cut. An index is
    frequent with over ``1 / parts`` of all entries, so there are fewer than
    ``parts`` of them."""
    share = max(1, entries.count() // parts)
    sizes = entries.groupBy(F.col(index).alias("k")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > share)
    return sizes.select("k", F.ceil(F.col("n") / share).cast("int").alias(name))


def multiply(a: DataFrame, b: DataFrame, parts: int = 1000) -> DataFrame:
    """A @ B for long matrices a(i, j, v) and b(i, j, v).

    No task joins more than about ``1 / parts`` of either matrix for one inner
    index: frequent ones have their entries in A dealt to rows of blocks and
    those in B to columns, and each entry is sent to every block it belongs to.
    """
    cuts = _cuts(a, "j", "n_rows", parts).join(_cuts(b, "i", "n_cols", parts), "k", "full").select(
        "k", F.coalesce("n_rows", F.lit(1)).alias("n_rows"), F.coalesce("n_cols", F.lit(1)).alias("n_cols"))
    cuts = F.broadcast(cuts)  # under twice ``parts`` rows

    def dealt(entries: DataFrame, own: str, other: str, outer: str) -> DataFrame:
        mine = F.pmod(F.xxhash64(outer), F.coalesce(own, F.lit(1))).cast("int")
        return (entries.join(cuts, "k", "left").withColumn(f"_{own}", mine)
                .withColumn(f"_{other}", F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)))
                .drop("n_rows", "n_cols"))

    left = dealt(a.select("i", F.col("j").alias("k"), F.col("v").alias("av")), "n_rows", "n_cols", "i")
    right = dealt(b.select(F.col("i").alias("k"), "j", F.col("v").alias("bv")), "n_cols", "n_rows", "j")
    return (left.join(right, ["k", "_n_rows", "_n_cols"])
            .groupBy("i", "j").agg(F.sum(F.col("av") * F.col("bv")).alias("v")))


def transpose(a: DataFrame) -> DataFrame:
    return a.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def to_rows(a: DataFrame, row_col: str = "row", vector_col: str = "values") -> DataFrame:
    """Back to one vector per row, ordered by column index."""
    return (a.groupBy("i").agg(F.sort_array(F.collect_list(F.struct("j", "v"))).alias("_e"))
            .select(F.col("i").alias(row_col), F.col("_e.v").alias(vector_col)))
