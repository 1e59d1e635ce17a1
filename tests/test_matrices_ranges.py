import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.functions import arrays as ar
from tidewater.operators import matrices as mx
from tidewater.sources import ranges


def test_long_matrix_product(spark):
    a = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 4.0])], "r int, v array<double>")
    b = spark.createDataFrame([(0, [5.0, 6.0]), (1, [7.0, 8.0])], "r int, v array<double>")
    prod = mx.to_rows(mx.multiply(mx.to_long(a, "r", "v"), mx.to_long(b, "r", "v")))
    got = {r["row"]: r["values"] for r in prod.collect()}
    assert got == {0: [19.0, 22.0], 1: [43.0, 50.0]}


def test_product_with_a_constant_feature(spark):
    """Inner index 0 is in every row and column; blocks of it give the dense product."""
    rng = np.random.default_rng(3)
    a, b = rng.integers(-4, 5, (60, 9)).astype(float), rng.integers(-4, 5, (9, 50)).astype(float)
    a[:, 1:] *= rng.random((60, 8)) < 0.1
    b[1:] *= rng.random((8, 50)) < 0.1
    a[:, 0], b[0] = 1.0, 2.0
    long = lambda m: spark.createDataFrame([(int(i), int(j), float(m[i, j])) for i, j in np.argwhere(m)], "i int, j int, v double")
    got = np.zeros((60, 50))
    for r in mx.multiply(long(a), long(b), parts=10).collect():
        got[r.i, r.j] += r.v
    assert (got == a @ b).all()


def test_transpose_twice_is_identity(spark):
    a = mx.to_long(spark.createDataFrame([(0, [1.0, 2.0, 3.0])], "r int, v array<double>"), "r", "v")
    assert sorted(mx.transpose(mx.transpose(a)).collect()) == sorted(a.collect())


def test_constant_unit_and_stacked_vectors(spark):
    df = spark.range(3).select(ar.unit_vector(3, F.col("id").cast("int")).alias("e"),
                               ar.constant_vector(2, 1.0).alias("o"))
    rows = [r for r in df.select("e", ar.concat_vectors("e", "o").alias("h"),
                                 ar.squeeze(ar.add_axis("e")).alias("s")).collect()]
    assert [r["e"] for r in rows] == [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]
    assert rows[0]["h"] == [1.0, 0.0, 0.0, 1.0, 1.0] and rows[1]["s"] == rows[1]["e"]


def test_ranges(spark):
    assert [r[0] for r in ranges.arange(spark, 2, 10, 3).collect()] == [2, 5, 8]
    xs = [r[0] for r in ranges.linspace(spark, 0.0, 1.0, 5).collect()]
    assert xs == pytest.approx([0.0, 0.25, 0.5, 0.75, 1.0]) and xs[-1] == 1.0
