import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.oracle import assert_same
from tidewater.operators import series
from tidewater.plans import requests
from tidewater.sources.tables import SCHEMAS


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outliers_match_one_plain_window(spark, scale):
    """Blocks shorter than the log, so that windows reach across them."""
    assert_same(requests.latency_outliers(spark, tables(scale), block_rows=777), requests.LATENCY_OUTLIERS_SQL, tables(scale), 1e-6)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_peaks_match_sql(spark, scale):
    assert_same(requests.peak_requests_in_flight(spark, tables(scale)), requests.PEAK_REQUESTS_IN_FLIGHT_SQL, tables(scale))


def test_touching_requests_overlap(spark, tmp_path):
    # Made up for the test: (latency in ms, moment of the answer in ms after noon).
    noon, ms = dt.datetime(2024, 5, 8, 12), dt.timedelta(milliseconds=1)
    log = [(i, noon + at * ms, noon, "m", "v", 1, 0.5, 1, 1, latency, 1.0, 1.0, "eu")
           for i, (latency, at) in enumerate([(10.0, 10), (5.0, 15), (5.0, 21), (float("nan"), 10), (None, 10)])]
    spark.createDataFrame(log, SCHEMAS["prediction_log"]).write.parquet(str(tmp_path / "prediction_log.parquet"))
    assert [tuple(r) for r in requests.peak_requests_in_flight(spark, str(tmp_path)).collect()] == [(noon.date(), 2, noon + 10 * ms)]


def test_blocks_equal_the_plain_window_per_group(spark):
    rows = [(None if i % 3 == 0 else "ab"[i % 2], i, float(i * 37 % 101) if i % 11 == 0 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, t int, v double")
    plain = Window.partitionBy("g").orderBy("t")
    ahead, known = (lambda w: F.sum("t").over(w.rowsBetween(-2, 3))), F.last("v", ignorenulls=True)
    want = df.select("g", "t", ahead(plain).alias("s"), F.lag("t", 2).over(plain).alias("l"), known.over(plain).alias("k"))
    laid = series.lay_out(df, ["t"], ["g"], block_rows=7)
    window = series.block_window(["g"])
    got = series.over_rows(laid, {"s": ahead(window), "l": F.lag("t", 2).over(window)}, before=2, after=3, block_rows=7)
    got = series.with_last_known(got, F.col("v"), "k", ["g"]).select(want.columns)
    assert got.count() == 500 and got.exceptAll(want).count() == 0
    with pytest.raises(ValueError):
        series.over_rows(laid, {}, before=8, block_rows=7)
