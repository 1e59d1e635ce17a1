import datetime as dt
import sys

import pytest
from pyspark import cloudpickle

from tests.conftest import tables
from tests.oracle import assert_same
from tidewater.operators import aggregates

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latency_shape_matches_sql(spark, scale):
    assert_same(aggregates.latency_shape(spark, tables(scale)), aggregates.LATENCY_SHAPE_SQL, tables(scale), 1e-7)


class LongestName:
    """The longest value and the number of rows seen."""

    def start(self):
        return "", 0

    def update(self, state, rows):
        return self.merge(state, (max(rows["name"].dropna(), key=len, default=""), len(rows)))

    def merge(self, one, other):
        return max(one[0], other[0], key=len), one[1] + other[1]

    def finish(self, state):
        return {"longest": state[0], "n": state[1]}


def test_one_group_over_many_batches_and_null_keys(spark):
    day = dt.date(2024, 5, 8)
    rows = [(1, day, "x" * (i % 77)) for i in range(50_000)] + [(None, day, "ab"), (None, day, None), (2, None, "c")]
    df = spark.createDataFrame(rows, "id bigint, day date, name string").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        got = aggregates.aggregate_groups(df, ["id", "day"], ["name"], LongestName(), "longest string, n bigint").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {tuple(r) for r in got} == {(1, day, "x" * 76, 50_000), (None, day, "ab", 2), (2, None, "c", 1)}
