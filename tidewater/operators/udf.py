"""Users' own functions applied per group.

These are the escape hatch for logic the built-in functions cannot express.
Groups travel to Python workers as Arrow batches (pandas UDFs), and each
group must fit in one worker's memory, so they are meant for groups bounded
by construction (one instance-day here), never for a whole model's history.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidewater.sources.tables import read_distinct

# Ship this module's helpers to Python workers by value, so workers need not
# have the package installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def group_to_scalar(df: DataFrame, keys: list[str], column: str,
                    fn: Callable[[pd.Series], float], name: str) -> DataFrame:
    """One value per group from a function of the group's column."""
    def reduce(s: pd.Series) -> float:
        return float(fn(s))

    agg = pandas_udf(reduce, "double")
    return df.groupBy(*keys).agg(agg(F.col(column)).alias(name))


def group_to_column(df: DataFrame, keys: list[str], row_key: list[str], column: str,
                    fn: Callable[[pd.Series], pd.Series], name: str) -> DataFrame:
    """A new column of the same length as the group, aligned by the row key."""
    cols = [*keys, *row_key, column]
    schema = df.select(*cols).schema.add(name, "double")

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf[cols].copy()
        out[name] = fn(pdf[column]).astype("float64").to_numpy()
        return out

    return df.select(*cols).groupBy(*keys).applyInPandas(apply, schema)


def group_to_record(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], dict],
                    schema: str) -> DataFrame:
    """One record per group; the function sees the group without its keys."""
    def apply(key, pdf: pd.DataFrame) -> pd.DataFrame:
        rec = dict(zip(keys, key))
        rec.update(fn(pdf.drop(columns=keys)))
        return pd.DataFrame([rec])

    return df.groupBy(*keys).applyInPandas(apply, schema)


def _latency_range(s: pd.Series) -> float:
    s = s.dropna()
    return float(s.max() - s.min()) if len(s) else float("nan")


def _summary(pdf: pd.DataFrame) -> dict:
    lat = pdf["latency_ms"].dropna()
    return {"n_reports": int(len(pdf)), "requests": int(pdf["requests"].sum()),
            "latency_median": float(lat.median()) if len(lat) else None}


def user_defined_group_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instance and day: a user's summary record and latency range."""
    rep = read_distinct(spark, tables_dir, "serving_stats").withColumn(
        "day", F.to_date("window_start"))
    keys = ["instance_id", "day"]
    records = group_to_record(
        rep.select(*keys, "latency_ms", "requests"), keys, _summary,
        "instance_id string, day date, n_reports bigint, requests bigint, latency_median double")
    ranges = group_to_scalar(rep, keys, "latency_ms", _latency_range, "latency_range")
    return records.join(ranges, keys)
