"""Jobs over captured model input vectors (one ``array<double>`` per row).

Per-dimension statistics are a grouped aggregate over ``posexplode`` with a
rollup for the grand row; their small fit (one row per dimension) returns to
the driver and is applied to every vector as literal arrays. The Gram matrix
is one aggregate of all pairwise product sums, so no per-vector explosion of
the outer product is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import arrays as ar
from tidewater.functions.semantics import nan_to_null, safe_div
from tidewater.sources.tables import read_table

DIM = 16


def vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_vectors")


def full_vectors(spark: SparkSession, tables_dir: str, dim: int = DIM) -> DataFrame:
    """Vectors that are present and have exactly ``dim`` elements."""
    v = vectors(spark, tables_dir)
    return v.where(F.col("features").isNotNull() & (F.size("features") == dim))


def dimension_stats(df: DataFrame) -> DataFrame:
    """n, sum, mean, population std, min, max per position, plus position -1 for all."""
    elems = (df.select(F.posexplode("features").alias("position", "x"))
             .where(F.col("x").isNotNull()))
    stats = elems.rollup("position").agg(
        F.count("x").alias("n"), F.sum("x").alias("sum"), F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("std"), F.min("x").alias("min"), F.max("x").alias("max"),
        F.grouping("position").alias("_g"))
    return stats.select(F.when(F.col("_g") == 1, F.lit(-1)).otherwise(F.col("position"))
                        .cast("int").alias("position"), "n", "sum", "mean", "std", "min", "max")


def vector_dimension_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension_stats(full_vectors(spark, tables_dir))


VECTOR_DIMENSION_STATS_SQL = """
WITH v AS (SELECT * FROM feature_vectors WHERE features IS NOT NULL AND len(features) = 16),
e AS (SELECT generate_subscripts(features, 1) - 1 AS position, unnest(features) AS x FROM v)
SELECT CAST(position AS INTEGER) AS position, count(x) AS n, sum(x) AS sum, avg(x) AS mean,
       stddev_pop(x) AS std, min(x) AS min, max(x) AS max FROM e WHERE x IS NOT NULL GROUP BY position
UNION ALL
SELECT -1, count(x), sum(x), avg(x), stddev_pop(x), min(x), max(x) FROM e WHERE x IS NOT NULL
"""


def vector_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised and min-max scaled vectors, fitted per dimension."""
    df = full_vectors(spark, tables_dir)
    fit = {r["position"]: r for r in dimension_stats(df).where("position >= 0").collect()}
    pos = range(DIM)

    def stat(name):
        return [fit[i][name] if i in fit else None for i in pos]

    return df.select("vec_id",
                     ar.standardise("features", stat("mean"), stat("std")).alias("z"),
                     ar.minmax_scale("features", stat("min"), stat("max")).alias("mm"))


def vector_row_reductions(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = F.col("features")
    return vectors(spark, tables_dir).select(
        "vec_id", F.when(x.isNotNull(), F.size(x)).alias("length"),
        ar.total(x).alias("total"), F.array_max(x).alias("max"), ar.argmax(x).alias("argmax"),
        ar.prefix_sums(x).alias("cumsum"))


def vector_softmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vectors(spark, tables_dir).select("vec_id", ar.softmax("features").alias("p"))


def linear_weights(dim: int = DIM, outputs: int = 3) -> list[list[float]]:
    """W[i][j] = ((i + 1) * (j + 2) mod 7 - 3) / 10, a fixed test layer."""
    return [[(((i + 1) * (j + 2)) % 7 - 3) / 10 for j in range(outputs)] for i in range(dim)]


LINEAR_BIAS = [0.1, -0.2, 0.3]


def vector_linear_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = linear_weights()
    cols = [[w[i][j] for i in range(DIM)] for j in range(len(LINEAR_BIAS))]
    x = F.col("features")
    scores = [ar.dot(x, cols[j]) + F.lit(LINEAR_BIAS[j]) for j in range(len(LINEAR_BIAS))]
    any_null = F.exists(x, lambda e: e.isNull())
    return full_vectors(spark, tables_dir).select(
        "vec_id",
        F.when(any_null, F.array(*[F.lit(None).cast("double")] * len(LINEAR_BIAS)))
        .otherwise(F.array(*scores)).alias("scores"),
        ar.dot(x, cols[0]).alias("dot_first"))


def vector_negative_repair(spark: SparkSession, tables_dir: str, lo: float = -1.0,
                           hi: float = 10.0) -> DataFrame:
    x = F.col("features")
    return vectors(spark, tables_dir).select(
        "vec_id", ar.replace_negatives_with_positive_mean(x).alias("repaired"),
        ar.clip_elements(x, lo, hi).alias("clipped"))


def vector_sliding_mean(spark: SparkSession, tables_dir: str, w: int = 3) -> DataFrame:
    return vectors(spark, tables_dir).select("vec_id", ar.sliding_mean("features", w).alias("out"))


def vector_reshape_transpose(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    return full_vectors(spark, tables_dir, n * n).select(
        "vec_id", ar.transpose_square("features", n).alias("t"),
        ar.reshape_rows("features", n).alias("rows"))


def vector_slice_gather(spark: SparkSession, tables_dir: str) -> DataFrame:
    x = F.col("features")
    present = x.isNotNull()
    return vectors(spark, tables_dir).select(
        "vec_id",
        F.when(present, F.slice(x, 1, 4)).alias("head"),
        F.when(present & (F.size(x) > 0), F.get(x, F.size(x) - 1)).alias("last"),
        F.reverse(x).alias("reversed"),
        F.when(present, ar.stride(x, 0, 2)).alias("evens"),
        F.when(present, ar.gather(x, [1, 3, 5])).alias("gathered"),
        F.when(present, ar.positions_where(x, lambda e: e > 0)).alias("pos_positions"),
        F.when(present, F.size(ar.positions_where(x, lambda e: e > 0))).alias("n_positive"))


IMAGE = [4, 2, 2]  # rows, columns, channels


def channels_first_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors read as images with channels last, moved to channels first, and
    the patch of their middle rows."""
    order = [2, 0, 1]
    return full_vectors(spark, tables_dir).where(F.size("features") == math.prod(IMAGE)).select(
        "vec_id", F.array(*[F.lit(IMAGE[axis]) for axis in order]).alias("shape"),
        ar.permute_axes("features", IMAGE, order).alias("channels_first"),
        ar.permute_axes("features", IMAGE, order, (slice(1, 3),)).alias("patch"))


def user_vector_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each user's vector moved from the one captured before it."""
    before = Window.partitionBy("user_id").orderBy("captured_at", "vec_id")
    rows = vectors(spark, tables_dir)
    rows = rows.withColumns({"previous_vec_id": F.lag("vec_id").over(before), "_old": F.lag("features").over(before)}).where("previous_vec_id is not null")
    status = (F.when(F.col("features").isNull() | F.col("_old").isNull(), "missing")
              .when(F.size("features") != F.size("_old"), "length_differs").otherwise("compared"))
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda acc, e: acc + e)
    inner = lambda a, b: total(ar.elementwise(a, b, lambda p, q: p * q))
    minus = ar.elementwise("features", "_old", lambda new, old: nan_to_null(new - old))
    rows = rows.select("vec_id", "user_id", "previous_vec_id", status.alias("status"), minus.alias("difference"), "features", "_old")
    whole = ~F.exists("difference", lambda e: e.isNull())
    cosine = safe_div(inner("features", "_old"), F.sqrt(inner("features", "features")) * F.sqrt(inner("_old", "_old")))
    return rows.select("vec_id", "user_id", "previous_vec_id", "status", "difference",
                       F.when(whole, F.sqrt(inner("difference", "difference"))).alias("distance"), F.when(whole, cosine).alias("cosine"))


def gram_matrix(df: DataFrame, dim: int = DIM) -> DataFrame:
    """X^T X over vectors without missing elements, as (i, j, n, g) rows."""
    clean = df.where(~F.exists("features", lambda e: e.isNull()))
    x = [F.get(F.col("features"), i) for i in range(dim)]
    sums = [F.sum(x[i] * x[j]).alias(f"g_{i}_{j}") for i in range(dim) for j in range(i, dim)]
    row = clean.agg(F.count(F.lit(1)).alias("n"), *sums)
    pairs = []
    for i in range(dim):
        for j in range(dim):
            a, b = min(i, j), max(i, j)
            pairs.append(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col("n").alias("n"),
                                  F.coalesce(F.col(f"g_{a}_{b}"), F.lit(0.0)).alias("g")))
    return row.select(F.inline(F.array(*pairs)))


def feature_gram_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gram_matrix(full_vectors(spark, tables_dir))
