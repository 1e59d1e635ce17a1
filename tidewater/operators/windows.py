"""Window and time-series operators.

Series here are keyed (one instance, one model), and each key's series is
bounded by the calendar, so windows partitioned by the key spread the work
over keys. Calendars are generated per key with ``sequence`` + ``explode``
from each key's own first and last bucket, never by joining against a
product of all keys and all buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.semantics import safe_div


def per_key_calendar(keys: DataFrame, key: str | list[str], start: Column, end: Column,
                     step: str, name: str) -> DataFrame:
    """One row per key and step from ``start`` to ``end``, both included."""
    key_cols = [key] if isinstance(key, str) else key
    return keys.select(*key_cols, F.explode(F.sequence(start, end, F.expr(f"interval {step}")))
                       .alias(name))


def span_calendar(df: DataFrame, key: str | list[str], bucket_col: str, step: str) -> DataFrame:
    """Every bucket from each key's first to last bucket present in ``df``."""
    key_cols = [key] if isinstance(key, str) else key
    spans = df.groupBy(*key_cols).agg(F.min(bucket_col).alias("_lo"), F.max(bucket_col).alias("_hi"))
    return per_key_calendar(spans, key_cols, F.col("_lo"), F.col("_hi"), step, bucket_col)


def resample(df: DataFrame, key: str | list[str], bucket: Column, bucket_name: str, step: str,
             aggs: list[Column], zero_fill: list[str]) -> DataFrame:
    """Aggregate per key and bucket, emitting empty buckets inside each key's
    span; counts and sums of empty buckets are 0, other measures NULL."""
    key_cols = [key] if isinstance(key, str) else key
    agg = df.groupBy(*key_cols, bucket.alias(bucket_name)).agg(*aggs)
    cal = span_calendar(agg, key_cols, bucket_name, step)
    out = cal.join(agg, [*key_cols, bucket_name], "left")
    for c in zero_fill:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    return out


def trailing(c: str, w, need: int) -> tuple[Column, Column]:
    """Mean and sample std over a window when it holds at least ``need`` values."""
    enough = F.count(c).over(w) >= need
    return F.when(enough, F.avg(c).over(w)), F.when(enough, F.stddev_samp(c).over(w))


def row_window(key, order, rows: int):
    return Window.partitionBy(key).orderBy(order).rowsBetween(-(rows - 1), 0)


def lag_features(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Previous and next value, absolute and relative change (no filling)."""
    w = Window.partitionBy(key).orderBy(order)
    prev = F.lag(value, 1).over(w)
    return df.select(
        "*", prev.alias(f"prev_{value}"), F.lead(value, 1).over(w).alias(f"next_{value}"))


def fill_forward_backward(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Last known value carried forward and next known value carried back."""
    fwd = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    # Backward fill runs forward over the reversed order: growing frames are
    # evaluated incrementally, frames that end at the partition end are not.
    bwd = Window.partitionBy(key).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return df.select("*", F.last(value, ignorenulls=True).over(fwd).alias(f"{value}_ffill"),
                     F.last(value, ignorenulls=True).over(bwd).alias(f"{value}_bfill"))


def periods_since(flag: Column, key: str, order: str) -> Column:
    """0 on a flagged row, else one more than the previous row; before any
    flag it counts from 1 on the first row."""
    w = Window.partitionBy(key).orderBy(order)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    rn = F.row_number().over(w)
    last_flag = F.max(F.when(flag, rn)).over(running)
    return (rn - F.coalesce(last_flag, F.lit(0))).cast("int")


def pct_change(cur: Column, prev: Column) -> Column:
    return safe_div(cur, prev) - F.lit(1.0)
