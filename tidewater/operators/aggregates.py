"""Users' own aggregates for groups of any size.

A function that needs its whole group at once is limited by one worker's
memory. An aggregate given as start, update, merge and finish is not: tasks
update a state per group from Arrow batches where the rows lie, and only the
states are shuffled and merged.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator
from functools import reduce
from typing import Any, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.tables import read_distinct

# Workers need not have the package installed to run this module's functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task passes its states on when it holds this many, so many small groups don't fill it.
HELD_STATES = 10_000


class GroupAggregate(Protocol):
    """Merging must not depend on how rows were dealt to states, nor on their order."""

    def start(self) -> Any: ...
    def update(self, state: Any, rows: pd.DataFrame) -> Any: ...
    def merge(self, one: Any, other: Any) -> Any: ...
    def finish(self, state: Any) -> dict[str, Any]: ...


def aggregate_groups(df: DataFrame, keys: list[str], columns: list[str], aggregate: GroupAggregate, schema: str) -> DataFrame:
    """One row per group: its keys and the fields of ``schema`` that ``finish``
    returns. ``update`` sees ``columns``. Null keys form a group."""
    keyed = df.select(F.struct(*keys).alias("key"), *columns).withColumn("label", F.to_json("key", {"ignoreNullFields": "false"}))
    key_type = keyed.schema["key"].dataType

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[str, Any] = {}

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(states), pa.string()),
                                               pa.array(map(pickle.dumps, states.values()), pa.binary())], ["label", "state"])

        for batch in batches:
            for label, rows in batch.to_pandas().groupby("label", sort=False):
                states[label] = aggregate.update(states[label] if label in states else aggregate.start(), rows[columns])
            if len(states) > HELD_STATES:
                yield packed()
                states.clear()
        yield packed()

    fields = T._parse_datatype_string(schema)

    def finish(states: pd.DataFrame) -> pd.DataFrame:
        merged = reduce(aggregate.merge, map(pickle.loads, states["state"]))
        return pd.DataFrame({"label": states["label"].iloc[:1], **{k: [v] for k, v in aggregate.finish(merged).items()}})

    states = keyed.select("label", *columns).mapInArrow(partial, "label string, state binary")
    done = states.groupBy("label").applyInPandas(finish, T.StructType([T.StructField("label", T.StringType()), *fields.fields]))
    return done.select(F.from_json("label", key_type).alias("key"), *fields.names).select("key.*", *fields.names)


class LogShape:
    """Number, mean, spread and skewness of the logarithms of one positive
    column. States hold central moments, which stay exact where sums of powers
    would cancel out."""

    def __init__(self, column: str):
        self.column = column

    def start(self) -> tuple:
        return 0, 0.0, 0.0, 0.0

    def update(self, state: tuple, rows: pd.DataFrame) -> tuple:
        values = rows[self.column].to_numpy(float)
        logs = np.log(values[(values > 0) & np.isfinite(values)])
        if not len(logs):
            return state
        apart = logs - logs.mean()
        return self.merge(state, (len(logs), float(logs.mean()), float((apart**2).sum()), float((apart**3).sum())))

    def merge(self, one: tuple, other: tuple) -> tuple:
        (n, mean, square, cube), (m, other_mean, other_square, other_cube) = one, other
        if not n or not m:
            return one if n else other
        total, gap = n + m, other_mean - mean
        return (total, mean + gap * m / total, square + other_square + gap**2 * n * m / total,
                cube + other_cube + gap**3 * n * m * (n - m) / total**2 + 3 * gap * (n * other_square - m * square) / total)

    def finish(self, state: tuple) -> dict:
        n, mean, square, cube = state
        return {"n": n, "typical": float(np.exp(mean)) if n else None, "log_std": (square / n) ** 0.5 if n else None,
                "log_skewness": cube / n / (square / n) ** 1.5 if square > 0 else None}


def latency_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical latency (geometric mean) per model and region over the whole log,
    with the spread and skewness of its logarithm: heavy tails show as skewness."""
    log = read_distinct(spark, tables_dir, "prediction_log", ["request_id", "model_id", "region", "latency_ms"])
    return aggregate_groups(log, ["model_id", "region"], ["latency_ms"], LogShape("latency_ms"),
                            "n bigint, typical double, log_std double, log_skewness double")


LATENCY_SHAPE_SQL = """
WITH r AS (SELECT DISTINCT request_id, model_id, region, latency_ms FROM prediction_log),
     l AS (SELECT model_id, region, CASE WHEN latency_ms > 0 AND isfinite(latency_ms) THEN ln(latency_ms) END AS x FROM r),
     m AS (SELECT *, avg(x) OVER (PARTITION BY model_id, region) AS mean FROM l)
SELECT model_id, region, count(x) AS n, exp(avg(x)) AS typical, stddev_pop(x) AS log_std,
       CASE WHEN stddev_pop(x) > 0 THEN avg((x - mean) ** 3) / stddev_pop(x) ** 3 END AS log_skewness
FROM m GROUP BY ALL
"""
