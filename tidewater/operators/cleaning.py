"""Cleaning operators: missing-value reports, pruning, imputation, outlier
fences, duplicate reports and schema narrowing.

Learned values follow a fit/apply split. The fit is one aggregate over all
columns whose single result row is small and returns to the driver; the
apply step is a projection with the fitted values as literals, so it runs
without joins or extra shuffles and can be reused on new data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.semantics import guarded_clip, nan_to_null, round_half_even
from tidewater.operators.quantiles import fit_quantiles

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)
FLOATING = (T.FloatType, T.DoubleType)


def is_numeric(dtype) -> bool:
    return isinstance(dtype, NUMERIC)


def missing(df: DataFrame, name: str) -> Column:
    """True where a value is missing; NaN counts as missing."""
    field = df.schema[name]
    c = F.col(name)
    if isinstance(field.dataType, FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_shares(df: DataFrame) -> dict[str, float]:
    """Share of missing values per column, fitted in one aggregate."""
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(missing(df, c)).alias(c) for c in df.columns]).first()
    rows = row["_rows"]
    return {c: (row[c] / rows if rows else 0.0) for c in df.columns}


def missing_report(df: DataFrame, any_label: str = "*rows_with_any_missing*") -> DataFrame:
    """Missing count, percentage (1 decimal), any and all per column, plus a
    row counting rows that have at least one missing value."""
    cols = df.columns
    any_row = F.lit(False)
    for c in cols:
        any_row = any_row | missing(df, c)
    entries = [F.struct(F.lit(c).alias("column"), F.count_if(missing(df, c)).alias("n_missing"))
               for c in cols]
    entries.append(F.struct(F.lit(any_label).alias("column"), F.count_if(any_row).alias("n_missing")))
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), F.array(*entries).alias("_e"))
    long = wide.select("_rows", F.inline("_e"))
    is_col = F.col("column") != F.lit(any_label)
    return long.select(
        "column", "n_missing",
        round_half_even(F.try_divide(F.col("n_missing") * 100.0, F.col("_rows")), 1).alias("pct_missing"),
        F.when(is_col, F.col("n_missing") > 0).alias("any_missing"),
        F.when(is_col, (F.col("n_missing") == F.col("_rows")) & (F.col("_rows") > 0)).alias("all_missing"))


def drop_sparse_columns(df: DataFrame, max_share: float = 0.5) -> DataFrame:
    """Keep columns whose missing share is strictly below ``max_share``."""
    shares = null_shares(df)
    return df.select(*[c for c in df.columns if shares[c] < max_share])


def fit_medians(df: DataFrame, cols: list[str]) -> dict[str, float]:
    """Exact medians (mean of the middle pair for even counts) of non-missing values."""
    return {c: found and found[0] for c, found in fit_quantiles(df, {c: [0.5] for c in cols}).items()}


def impute_by_type(df: DataFrame, string_fill: str = "UNKNOWN") -> DataFrame:
    """Numeric columns get their median, string columns ``string_fill``."""
    numeric = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    medians = fit_medians(df, numeric)
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in medians and medians[f.name] is not None:
            fill = F.lit(medians[f.name]).cast(f.dataType)
            out.append(F.coalesce(nan_to_null(c) if isinstance(f.dataType, FLOATING) else c, fill)
                       .alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(F.coalesce(c, F.lit(string_fill)).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def fit_fences(df: DataFrame, cols: list[str], k: float = 1.5) -> dict[str, tuple]:
    """Exact q1, q3 and the fences q1 - k*IQR, q3 + k*IQR per column."""
    row = fit_quantiles(df, {c: [0.25, 0.75] for c in cols})
    fences = {}
    for c in cols:
        q = row[c]
        if q is None:
            fences[c] = (None, None, None, None)
            continue
        q1, q3 = q
        iqr = q3 - q1
        fences[c] = (q1, q3, q1 - k * iqr, q3 + k * iqr)
    return fences


def fence_report(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Fences per column and counts of values strictly outside them."""
    fences = fit_fences(df, cols, k)
    entries = []
    for c in cols:
        q1, q3, lo, hi = fences[c]
        x = nan_to_null(c)
        entries.append(F.struct(
            F.lit(c).alias("column"), F.lit(q1).cast("double").alias("q1"),
            F.lit(q3).cast("double").alias("q3"), F.lit(lo).cast("double").alias("lower"),
            F.lit(hi).cast("double").alias("upper"),
            F.count_if(x < F.lit(lo)).alias("n_low"), F.count_if(x > F.lit(hi)).alias("n_high")))
    return df.agg(F.array(*entries).alias("_e")).select(F.inline("_e"))


def drop_outside_fences(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Keep rows whose value is missing or inside [lower, upper]."""
    _, _, lo, hi = fit_fences(df, [col], k)[col]
    x = nan_to_null(col)
    return df.where(x.isNull() | x.between(F.lit(lo), F.lit(hi)))


def clip_to_fences(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    _, _, lo, hi = fit_fences(df, [col], k)[col]
    return df.withColumn(col, guarded_clip(nan_to_null(col), lo, hi))


def replace_invalid_with_valid_mean(df: DataFrame, col: str, out: str) -> DataFrame:
    """Negative values become the mean of the strictly positive ones; zeros
    and missing values are kept."""
    fill = df.agg(F.avg(F.when(F.col(col) > 0, F.col(col)))).first()[0]
    x = F.col(col)
    return df.withColumn(out, F.when(x < 0, F.lit(fill).cast("double")).otherwise(x))


def duplicate_summary(df: DataFrame) -> DataFrame:
    """Rows, distinct rows, repeats and the number of rows occurring more than
    once, comparing all columns with NULL equal to NULL."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
                      F.count(F.lit(1)).alias("n_distinct"),
                      (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("n_repeats"),
                      F.count_if(F.col("_n") > 1).alias("n_groups"))


INT_RANGES = [("tinyint", -2 ** 7, 2 ** 7 - 1), ("smallint", -2 ** 15, 2 ** 15 - 1),
              ("int", -2 ** 31, 2 ** 31 - 1), ("bigint", -2 ** 63, 2 ** 63 - 1)]


def narrowing_report(df: DataFrame, category_share: float = 0.5) -> DataFrame:
    """Narrowest type per column that keeps every value, and low-cardinality
    string columns (distinct non-null values / rows below ``category_share``)."""
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            aggs += [F.min(c).alias(f"{f.name}__min"), F.max(c).alias(f"{f.name}__max")]
        elif isinstance(f.dataType, T.DoubleType):
            lossy = c.isNotNull() & ~(c.cast("float").cast("double").eqNullSafe(c))
            aggs.append(F.count_if(lossy).alias(f"{f.name}__lossy"))
        elif isinstance(f.dataType, T.StringType):
            aggs.append(F.count_distinct(c).alias(f"{f.name}__distinct"))
    row = df.agg(*aggs).first().asDict()
    rows = row["_rows"]
    out = []
    for f in df.schema.fields:
        current = f.dataType.simpleString()
        narrow, is_cat = current, False
        if f"{f.name}__min" in row:
            lo, hi = row[f"{f.name}__min"], row[f"{f.name}__max"]
            if lo is not None:
                narrow = next(t for t, a, b in INT_RANGES if a <= lo and hi <= b)
        elif f"{f.name}__lossy" in row:
            narrow = "float" if row[f"{f.name}__lossy"] == 0 else "double"
        elif f"{f.name}__distinct" in row:
            is_cat = rows > 0 and row[f"{f.name}__distinct"] / rows < category_share
        out.append((f.name, current, narrow, is_cat))
    return spark.createDataFrame(
        out, "column string, current_type string, narrow_type string, is_category boolean")


def table_info(df: DataFrame) -> DataFrame:
    """Position, type and stored non-null count per column, and the row count."""
    spark = df.sparkSession
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    data = [(i, f.name, f.dataType.simpleString(), row[f.name], row["_rows"])
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        data, "position int, column string, dtype string, non_null bigint, n_rows bigint")
