"""Exact quantiles against the built-in aggregate and hand-worked values."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators import quantiles as qt

PROBS = [0.0, 0.25, 0.5, 0.95, 0.99, 1.0]


@pytest.fixture(scope="module")
def values(spark):
    """A large group with a dominant value, a small one, one without values, and one without a key."""
    base = spark.range(60_000).withColumn("r", F.rand(7))
    x = F.when(F.col("id") % 3 == 0, F.lit(100.0)).when(F.col("id") % 1000 == 1, F.lit(float("nan"))).otherwise(F.exp(8 * F.col("r")) - 50)
    g = F.when(F.col("id") < 50_000, "large").when(F.col("id") < 50_007, "small").when(F.col("id") < 50_010, "none")
    return base.select(g.alias("g"), F.when(~g.eqNullSafe("none"), x).alias("x"), F.floor(F.col("r") * 10).alias("y")).repartition(13)


@pytest.mark.parametrize("accuracy, whole_below", [(10_000, 100_000), (500, 5_000)])
def test_equals_the_built_in_aggregate(values, monkeypatch, accuracy, whole_below):
    monkeypatch.setattr(qt, "ACCURACY", accuracy)
    monkeypatch.setattr(qt, "WHOLE_BELOW", whole_below)
    found = {row.g: row for row in qt.exact_quantiles(values, ["g"], {"x": PROBS, "y": [0.5]}).collect()}
    x = F.when(~F.isnan("x"), F.col("x"))
    built_in = values.groupBy("g").agg(F.percentile(x, F.array(*map(F.lit, PROBS))).alias("x"), F.median("y").alias("y")).collect()
    assert set(found) == {"large", "small", "none", None}
    for row in built_in:
        assert found[row.g].x == (row.x and pytest.approx(row.x, rel=1e-14)) and found[row.g].y == [row.y]


def test_hand_worked(spark):
    df = spark.createDataFrame([(4.0,), (1.0,), (None,), (2.0,), (10.0,)], "x double")
    # Ranks 0 to 3 hold 1, 2, 4, 10; 0.9 lies at rank 2.7.
    assert qt.fit_quantiles(df, {"x": [0.5, 0.9, 0.0]})["x"] == pytest.approx([3.0, 8.2, 1.0])
    assert qt.fit_quantiles(df.where("x is null"), {"x": [0.5]}) == {"x": None} == qt.fit_quantiles(df.limit(0), {"x": [0.5]})
