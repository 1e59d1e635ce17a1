"""Aggregation and reshaping operators.

Each operator gathers the statistics of all requested columns in a single
aggregate (Catalyst does not merge separate actions), then reshapes the one
wide result row into one row per column with ``inline``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.semantics import nan_to_null, safe_div, skewness_agg
from tidewater.operators.quantiles import fit_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def describe(df: DataFrame, cols: list[str], clean_nan: bool = True) -> DataFrame:
    """count, mean, sample std, min, exact p25/p50/p75 and max per column."""
    aggs = []
    for c in cols:
        x = nan_to_null(F.col(c).cast("double")) if clean_nan else F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column"),
            F.count(x).alias("count"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"),
            F.max(x).alias("max")).alias(f"_s{len(aggs)}"))
    wide = df.agg(*aggs)
    long = wide.select(F.inline(F.array(*[F.col(f"_s{i}") for i in range(len(cols))])))
    found = fit_quantiles(df, {c: QUARTILES for c in cols})
    quartiles = [F.array(*map(F.lit, found[c] or [None] * len(QUARTILES))).cast("array<double>") for c in cols]
    long = long.withColumn("_q", F.coalesce(*[F.when(F.col("column") == c, q) for c, q in zip(cols, quartiles)]))
    return long.select("column", "count", "mean", "std", "min",
                       F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                       F.col("_q")[2].alias("p75"), "max")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    Computed from pairwise moments in one aggregate; a constant measure
    gives NULL rather than an error, and the diagonal is exactly 1.
    """
    aggs = []
    for a in cols:
        for b in cols:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            sa, sb = F.stddev_samp(xa), F.stddev_samp(xb)
            corr = F.try_divide(F.covar_samp(xa, xb), sa * sb)
            if a == b:
                corr = F.when(sa > 0, F.lit(1.0))
            else:
                corr = F.when((sa > 0) & (sb > 0), corr)
            aggs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 F.count(xa).alias("n"), corr.alias("corr")))
    wide = df.agg(F.array(*aggs).alias("_pairs"))
    return wide.select(F.inline("_pairs"))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram from min to max; bins are [lower, upper) with the
    last one closed. Empty bins are kept. A constant column spans +-0.5.

    The fit (min and max) is two scalars; they return to the driver and come
    back as literals, so binning is a plain projection and a grouped count.
    """
    spark = df.sparkSession
    vals = df.select(nan_to_null(col).alias("x")).where(F.col("x").isNotNull())
    lo, hi = vals.agg(F.min("x"), F.max("x")).first()
    schema = "bin int, lower double, upper double, n bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    edge = lambda k: F.lit(lo) + k * F.lit(hi - lo) / F.lit(bins)
    # A quotient may round to the wrong side of an edge, so the edges decide.
    near = F.floor((F.col("x") - F.lit(lo)) / F.lit((hi - lo) / bins))
    side = (F.col("x") >= edge(near + 1)).cast("int") - (F.col("x") < edge(near)).cast("int")
    binned = (vals.select(F.greatest(F.least(near + side, F.lit(bins - 1)), F.lit(0)).cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        edge(F.col("id")).alias("lower"),
        edge(F.col("id") + 1).alias("upper"))
    return (edges.join(binned, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def pivot_with_margins(df: DataFrame, row: str, column: str, value: str, values: list[str],
                       margin: str = "All", digits: int | None = None) -> DataFrame:
    """Mean of ``value`` by row and column labels, with margins computed from
    the raw rows (not from cell means), as one cube aggregation."""
    cube = (df.cube(row, column)
            .agg(F.avg(nan_to_null(value)).alias("_v"),
                 F.grouping(row).alias("_gr"), F.grouping(column).alias("_gc")))
    labelled = cube.select(
        F.when(F.col("_gr") == 1, F.lit(margin)).otherwise(F.col(row)).alias(row),
        F.when(F.col("_gc") == 1, F.lit(margin)).otherwise(F.col(column)).alias("_col"),
        "_v", "_gr")
    out = labelled.groupBy(row, "_gr").pivot("_col", [*values, margin]).agg(F.first("_v")).orderBy("_gr", row)
    if digits is not None:
        from tidewater.functions.semantics import round_half_even
        for v in [*values, margin]:
            out = out.withColumn(v, round_half_even(v, digits))
    return out.select(row, *values, margin)


def value_shares(df: DataFrame, cols: list[str]) -> DataFrame:
    """Frequency, share of non-null values and rank of each value per column."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("_kv")).select("_kv.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    w_all = Window.partitionBy("column")
    w_rank = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value"))
    return counts.select("column", "value", "n",
                         (F.col("n") / F.sum("n").over(w_all)).alias("share"),
                         F.row_number().over(w_rank).alias("rank"))


def skew_report(df: DataFrame, col: str) -> DataFrame:
    x = F.col(col).cast("double")
    return df.agg(F.count(x).alias("n"), skewness_agg(x).alias("skew_raw"),
                  skewness_agg(F.log1p(x)).alias("skew_log1p"))


def ratio_of_sums(num: str, den: str) -> Column:
    return safe_div(F.sum(num), F.sum(den))
