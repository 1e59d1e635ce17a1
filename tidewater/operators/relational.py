"""Relational operators: dedup, keyed lookups, joins with explicit semantics,
and a skew-aware join for keys where one value can hold a large share of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order_cols: list) -> DataFrame:
    """Keep the first row per key under a total order (``keep='first'``).

    ``dropDuplicates`` would keep an arbitrary row; this keeps the one with
    the smallest order value. Written as ``min_by`` on a struct so partial
    aggregation runs before the shuffle instead of a per-key sort.
    """
    cols = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_cols])
    packed = F.struct(*[F.col(c) for c in cols])
    out = df.groupBy(*keys).agg(F.min_by(packed, order).alias("_row"))
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in cols]).select(*df.columns)


def lookup_keys(df: DataFrame, key: str, values: DataFrame | list) -> DataFrame:
    """Rows whose key is in a list of values; absent keys give no row.

    Long lists arrive as a DataFrame and run as a left-semi join, which never
    multiplies rows even when the list repeats a value.
    """
    if isinstance(values, list):
        spark = df.sparkSession
        field = df.schema[key].dataType
        values = spark.createDataFrame([(v,) for v in values], f"{key} {field.simpleString()}")
    return df.join(values.select(key).distinct(), key, "left_semi")


def join_with_indicator(left: DataFrame, right: DataFrame, on: list[str],
                        indicator: str = "_merge") -> DataFrame:
    """Full outer join with one key column per key and a presence label:
    'both', 'left_only' or 'right_only'."""
    lf = left.withColumn("_in_left", F.lit(True))
    rf = right.withColumn("_in_right", F.lit(True))
    j = lf.join(rf, on, "full")
    label = (F.when(F.col("_in_left") & F.col("_in_right"), "both")
             .when(F.col("_in_left"), "left_only").otherwise("right_only"))
    return j.withColumn(indicator, label).drop("_in_left", "_in_right")


def join_with_suffixes(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner",
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Join on differently named keys that keeps both and suffixes clashing columns."""
    clash = set(left.columns) & set(right.columns)
    lf = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    rf = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    name = lambda key, suffix: key + suffix if key in clash else key
    return lf.join(rf, lf[name(left_key, suffixes[0])] == rf[name(right_key, suffixes[1])], how)


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct keys, largest multiplicity and the hottest key (ties to
    the smallest key) of one join side; null keys are not counted."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.max("_n").alias("max_rows_per_key"),
        F.min_by(F.col(key), F.struct((-F.col("_n")).alias("n"), F.col(key).alias("k"))).alias("hot_key"))


def hot_keys(df: DataFrame, key: str, min_share: float) -> list:
    """Keys holding at least ``min_share`` of the non-null-key rows.

    At most ``1 / min_share`` keys can qualify, so the list returned to the
    driver is bounded by construction. Counting uses partial aggregation.
    """
    keyed = df.where(F.col(key).isNotNull()).select(key)
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = keyed.count()
    limit = int(1 / min_share) + 1
    rows = (counts.where(F.col("_n") >= F.lit(max(1.0, total * min_share)))
            .orderBy(F.col("_n").desc()).limit(limit).collect())
    return [r[0] for r in rows]


def skew_aware_join(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                    min_share: float = 0.01) -> DataFrame:
    """Many-to-one join of a large, skewed side onto a keyed side.

    Rows whose key holds at least ``min_share`` of the large side are joined
    through a broadcast of the matching rows of the keyed side (at most
    ``1/min_share`` keys, one row each), so no single task receives a hot
    key's rows. The remaining rows take a regular shuffle join, which
    Catalyst or adaptive execution may still turn into a broadcast when the
    keyed side is small. ``small`` must hold at most one row per key.
    """
    if how not in ("left", "inner"):
        raise ValueError("skew_aware_join supports 'left' and 'inner'")
    hot = hot_keys(big, key, min_share)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    hot_small = small.where(F.col(key).isin(hot))
    hot_part = big.where(is_hot).join(F.broadcast(hot_small), key, how)
    cold_part = big.where(~is_hot).join(small.where(~F.col(key).isin(hot)), key, how)
    return hot_part.unionByName(cold_part)


def case_rules(rules: list[tuple[Column, object]], default) -> Column:
    """Ordered conditional assignments where later rules win."""
    out = F.lit(default) if not isinstance(default, Column) else default
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(F.coalesce(cond, F.lit(False)), v).otherwise(out)
    return out


def filter_text(df: DataFrame, predicate: str) -> DataFrame:
    """Filter written as a Spark SQL boolean expression string."""
    return df.where(F.expr(predicate))


def rank_rows(df: DataFrame, order: list, rank_col: str = "rank") -> DataFrame:
    """Dense 1-based ranks under a total order, on a bounded table."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
