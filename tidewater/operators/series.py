"""Windows over one series that is too long for a single task.

The rows of the whole table get positions in order and are cut into blocks of
equal length. Every block also receives the few rows before and after it that
its windows look at, so blocks are worked on apart and still give the figures
of the plain window. What must travel further than that, such as the last
known value, crosses blocks through a table with one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewater.operators.ranking import global_positions, stable

BLOCK_ROWS = 100_000


def lay_out(df: DataFrame, order_cols: list, group_cols: list[str] = (), block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds each row's ``place`` along the groups and the order, and its
    ``block`` of ``block_rows`` rows. The order must leave no ties."""
    placed = global_positions(df, [*group_cols, *order_cols], "place")
    return stable(placed.withColumn("block", F.floor(F.col("place") / block_rows)))


def over_rows(laid: DataFrame, figures: dict[str, Column], before: int = 0, after: int = 0,
              block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds ``figures``, expressions over ``block_window``, to a laid-out series.

    They may look at most ``before`` rows back and ``after`` rows ahead, neither
    more than ``block_rows``, the length that the series was laid out with.
    """
    if max(before, after) > block_rows:
        raise ValueError(f"windows of {max(before, after)} rows need blocks of at least as many, not {block_rows}")
    home, within = F.col("block"), F.col("place") % block_rows
    blocks = F.array_compact(F.array(home, F.when(within >= block_rows - before, home + 1), F.when(within < after, home - 1)))
    copies = laid.withColumn("_home", home).withColumn("block", F.explode(blocks))
    return copies.withColumns(figures).where("block = _home").drop("_home")


def block_window(group_cols: list[str] = ()) -> WindowSpec:
    """The window that figures of ``over_rows`` are taken over."""
    return Window.partitionBy("block", *group_cols).orderBy("place")


def with_last_known(laid: DataFrame, value: Column, name: str, group_cols: list[str] = (), include_row: bool = True) -> DataFrame:
    """Adds the latest value that is not null up to each row of a laid-out
    series, or up to the row before it, however far back it lies."""
    laid = laid.withColumn("_value", value)
    known = F.when(F.col("_value").isNotNull(), F.col("place"))
    ends = laid.groupBy("block", *group_cols).agg(F.max_by("_value", known).alias("_end"))
    earlier = Window.partitionBy(*group_cols).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(F.struct("block", *group_cols).alias("_key"), F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    here = block_window(group_cols).rowsBetween(Window.unboundedPreceding, 0 if include_row else -1)
    local = laid.withColumn("_local", F.last("_value", ignorenulls=True).over(here))
    return (local.join(ends, F.struct("block", *group_cols).eqNullSafe(F.col("_key")), "left")
            .withColumn(name, F.coalesce("_local", "_carried")).drop("_value", "_local", "_key", "_carried"))
