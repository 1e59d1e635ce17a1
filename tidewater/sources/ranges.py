"""Key ranges and grids generated by Spark: ``arange`` excludes the stop,
``linspace`` includes both ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def arange(spark: SparkSession, start: int, stop: int, step: int = 1, name: str = "id") -> DataFrame:
    return spark.range(start, stop, step).withColumnRenamed("id", name)


def linspace(spark: SparkSession, a: float, b: float, n: int, name: str = "x") -> DataFrame:
    """n evenly spaced values from a to b inclusive: a + k (b - a) / (n - 1)."""
    if n == 1:
        return spark.range(1).select(F.lit(float(a)).alias(name))
    step = (b - a) / (n - 1)
    return spark.range(n).select(
        F.when(F.col("id") == n - 1, F.lit(float(b))).otherwise(F.lit(float(a)) + F.col("id") * F.lit(step)).alias(name))
