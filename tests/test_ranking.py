from pyspark.sql import functions as F

from tests.conftest import tables
from tidewater.operators import ranking as rk


def test_global_positions_are_a_permutation(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"))
    rows = rk.global_positions(df, ["k"], n_buckets=7).collect()
    assert sorted(r["position"] for r in rows) == list(range(1000))
    assert all(r["position"] == r["k"] for r in rows)


def test_running_sums_with_a_dominant_group(spark):
    # Made-up rows: one group holds most of the rows.
    data = [("hot", i, 1) for i in range(500)] + [("cold", i, 2) for i in range(20)]
    df = spark.createDataFrame(data, "g string, t long, v long")
    out = {(r["g"], r["t"]): r["v_running"] for r in rk.running_sums(df, ["t"], ["v"], ["g"], 9).collect()}
    assert out[("hot", 499)] == 500 and out[("cold", 19)] == 40 and out[("hot", 0)] == 1
