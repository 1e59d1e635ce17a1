"""Global order at scale: positions, running totals, seeded permutations,
splits and shards.

An unpartitioned window would pull every row into one task. Instead rows are
range-partitioned on the order key into buckets whose sizes the range
partitioner balances, each bucket is ranked on its own, and a small table of
per-bucket totals (one row per bucket) supplies the offset of each bucket.
The bucketed rows are checkpointed to the shared checkpoint folder first, so
bucket boundaries and in-bucket positions are fixed once even if an executor
is lost and a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def stable(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder, cutting its
    lineage so later reads see exactly the same rows and partitions."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _bucket_count(df: DataFrame, n_buckets: int | None) -> int:
    if n_buckets:
        return n_buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _order_exprs(order_cols: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_cols]


def seeded_hash(key, seed: int) -> Column:
    """Integer value of the first 8 hex digits of md5('<seed>:<key>')."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def global_positions(df: DataFrame, order_cols: list, pos_col: str = "position",
                     n_buckets: int | None = None) -> DataFrame:
    """0-based position of every row under a total order over the whole table."""
    order = _order_exprs(order_cols)
    n = _bucket_count(df, n_buckets)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = stable(ranged)
    ranged = ranged.select("*", F.shiftright("_mid", 33).alias("_bucket"),
                           (F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).alias("_local"))
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: bounded by the bucket count, safe to broadcast.
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_bucket")
            .withColumn(pos_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_mid", "_bucket", "_local", "_offset"))


def bucketed(df: DataFrame, group_cols: list, order_cols: list,
             n_buckets: int | None = None) -> DataFrame:
    """Rows tagged with a stable range bucket over (group, order)."""
    order = [*_order_exprs(group_cols), *_order_exprs(order_cols)]
    n = _bucket_count(df, n_buckets)
    ranged = df.repartitionByRange(n, *order).withColumn("_bucket", F.spark_partition_id())
    return stable(ranged)


def running_figures(df: DataFrame, order_cols: list, sum_cols: list[str], max_cols: list[str],
                    group_cols: list | None = None, n_buckets: int | None = None,
                    suffix: str = "_running") -> DataFrame:
    """Inclusive running sums and maxima along a total order, per group.

    Works for one group holding most rows: buckets split it, and the per
    bucket totals (buckets x groups-in-bucket rows) carry the offsets.
    """
    group_cols = list(group_cols or [])
    b = bucketed(df, group_cols, order_cols, n_buckets)
    order = _order_exprs(order_cols)
    w_in = (Window.partitionBy("_bucket", *group_cols).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0))
    w_off = (Window.partitionBy(*group_cols).orderBy("_bucket")
             .rowsBetween(Window.unboundedPreceding, -1))
    or_zero = lambda total: F.coalesce(total, F.lit(0))
    local = b.select("*", *[or_zero(F.sum(c).over(w_in)).alias(f"_l_{c}") for c in sum_cols],
                     *[F.max(c).over(w_in).alias(f"_l_{c}") for c in max_cols])
    totals = b.groupBy("_bucket", *group_cols).agg(
        *[or_zero(F.sum(c)).alias(f"_t_{c}") for c in sum_cols], *[F.max(c).alias(f"_t_{c}") for c in max_cols])
    offsets = totals.select("_bucket", *group_cols, *[or_zero(F.sum(f"_t_{c}").over(w_off)).alias(f"_o_{c}") for c in sum_cols],
                            *[F.max(f"_t_{c}").over(w_off).alias(f"_o_{c}") for c in max_cols])
    out = local.join(offsets, ["_bucket", *group_cols])
    out = out.withColumns({c + suffix: F.col(f"_o_{c}") + F.col(f"_l_{c}") for c in sum_cols}
                          | {c + suffix: F.greatest(f"_o_{c}", f"_l_{c}") for c in max_cols})
    return out.drop("_bucket", *[f"_{part}_{c}" for part in "lo" for c in [*sum_cols, *max_cols]])


def running_sums(df: DataFrame, order_cols: list, sum_cols: list[str], group_cols: list | None = None,
                 n_buckets: int | None = None, suffix: str = "_running") -> DataFrame:
    """Inclusive running sums of ``sum_cols`` along a total order, per group."""
    return running_figures(df, order_cols, sum_cols, [], group_cols, n_buckets, suffix)


def seeded_positions(df: DataFrame, key: str, seed: int, pos_col: str = "position") -> DataFrame:
    """Seeded permutation: rank by (md5-based hash of the key, key)."""
    hashed = df.withColumn("_h", seeded_hash(key, seed))
    return global_positions(hashed, ["_h", key], pos_col).drop("_h")


def fraction_split(positioned: DataFrame, n_rows: int, fractions: list[tuple[str, float]],
                   pos_col: str = "position", label_col: str = "split") -> DataFrame:
    """Label contiguous position ranges; each cut is int(fraction * N) rows.

    The last label takes the rest.
    """
    label = None
    upper = 0
    for name, frac in fractions[:-1]:
        upper += int(frac * n_rows)
        cond = F.col(pos_col) < F.lit(upper)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    last = F.lit(fractions[-1][0])
    label = last if label is None else label.otherwise(last)
    return positioned.withColumn(label_col, label)


def cumulative_split(positioned: DataFrame, n_rows: int, cuts: list[tuple[str, float]],
                     pos_col: str = "position", label_col: str = "split") -> DataFrame:
    """Label positions below int(c * N) for increasing cumulative cut points."""
    label = None
    for name, cum in cuts[:-1]:
        cond = F.col(pos_col) < F.lit(int(cum * n_rows))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    last = F.lit(cuts[-1][0])
    label = last if label is None else label.otherwise(last)
    return positioned.withColumn(label_col, label)


def shard_of(pos: Column, n_rows: int, k: int) -> Column:
    """k contiguous shards; the first N mod k shards hold one extra row."""
    q, r = divmod(n_rows, k)
    big = r * (q + 1)
    if q == 0:
        return pos.cast("int")
    return F.when(pos < F.lit(big), F.floor(pos / F.lit(q + 1))).otherwise(
        F.lit(r) + F.floor((pos - F.lit(big)) / F.lit(q))).cast("int")
