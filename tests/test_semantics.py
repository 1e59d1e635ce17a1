"""Literal cases for the rules where Spark's defaults differ from the
table-library conventions the jobs follow."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidewater.functions import arrays as ar
from tidewater.functions import semantics as se
from tidewater.operators import cleaning as cl
from tidewater.operators import features as fe
from tidewater.operators import monitoring as mon
from tidewater.operators import windows as win


def one_col(spark, values, typ="double", name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {typ}")


def test_iqr_fences(spark):
    # Quartiles 20 and 40, so the fences lie 30 beyond them.
    df = one_col(spark, [-11.0, 20.0, 30.0, 40.0, 71.0])
    r = cl.fence_report(df, ["x"]).first()
    assert (r["lower"], r["upper"]) == (-10.0, 70.0)
    assert (r["n_low"], r["n_high"]) == (1, 1)


def test_negative_values_take_positive_mean(spark):
    df = one_col(spark, [-9.0, 0.0, 10.0, 16.0, None])
    out = [r["y"] for r in cl.replace_invalid_with_valid_mean(df, "x", "y").collect()]
    assert out == [13.0, 0.0, 10.0, 16.0, None]


def test_right_closed_bins_exclude_lowest_edge(spark):
    df = one_col(spark, [18.0, 25.0, 26.0, None])
    got = [r[0] for r in df.select(fe.cut("x", [18, 25, 35, 50, 65, 100],
                                          ["18-25", "25-35", "35-50", "50-65", "65+"])).collect()]
    assert got == [None, "18-25", "25-35", None]


def test_softmax_shares_follow_the_exponentials(spark):
    df = spark.createDataFrame([([math.log(5), math.log(3), math.log(12)],)], "v array<double>")
    assert df.select(ar.softmax("v")).first()[0] == pytest.approx([0.25, 0.15, 0.6])


def test_dot_product(spark):
    df = spark.createDataFrame([([0.5, -2.0, 7.0],)], "v array<double>")
    assert df.select(ar.dot("v", [8, 3, 1])).first()[0] == 5.0


def test_log_loss_is_the_mean_of_the_surprises(spark):
    # Made-up scores: the true labels got odds of 1/2, 1/4 and 1/8.
    rows = [(0.5, 1), (0.75, 0), (0.125, 1)]
    df = spark.createDataFrame([("m", dt.datetime(2024, 1, 1), p, y) for p, y in rows],
                               "model_id string, served_at timestamp_ntz, pred_score double, true_label bigint")
    assert mon.daily_log_loss(df).first()["log_loss"] == pytest.approx(2 * math.log(2), abs=1e-4)


def test_round_half_even_on_scaled_value(spark):
    df = one_col(spark, [2.5, 3.5, -2.5, 0.125, None])
    got = [r[0] for r in df.select(se.round_half_even("x", 0)).collect()]
    assert got[:3] == [2.0, 4.0, -2.0] and got[4] is None
    assert df.select(se.round_half_even("x", 2)).collect()[3][0] == 0.12


def test_week_label_is_the_sunday(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 7), dt.date(2024, 1, 8)]
    df = one_col(spark, days, "date", "d")
    got = [r[0] for r in df.select(se.week_end_sunday("d")).collect()]
    assert got == [dt.date(2024, 1, 7), dt.date(2024, 1, 7), dt.date(2024, 1, 14)]


def test_weekday_starts_monday(spark):
    df = one_col(spark, [dt.date(2024, 1, 1), dt.date(2024, 1, 7)], "date", "d")
    assert [r[0] for r in df.select(se.weekday_monday0("d")).collect()] == [0, 6]


def test_periods_since_flag(spark):
    df = spark.createDataFrame([("a", i, f) for i, f in enumerate([False, False, True, False, False])],
                               "k string, t int, f boolean")
    got = [r["s"] for r in df.withColumn("s", win.periods_since(F.col("f"), "k", "t"))
           .orderBy("t").collect()]
    assert got == [1, 2, 0, 1, 2]


def test_strip_removes_unicode_whitespace(spark):
    # Made-up labels padded with tabs, newlines and no-break spaces.
    df = one_col(spark, [" business ", "\t employed \n", "x"], "string")
    assert [r[0] for r in df.select(se.strip_unicode("x")).collect()] == ["business", "employed", "x"]


def test_clip_keeps_missing(spark):
    df = one_col(spark, [None, -5.0, 500.0])
    assert [r[0] for r in df.select(se.guarded_clip("x", 0, 100)).collect()] == [None, 0.0, 100.0]


def test_skew_rules(spark):
    const = one_col(spark, [3.0, 3.0, 3.0, 3.0])
    assert const.agg(se.skewness_agg("x")).first()[0] == 0.0
    short = one_col(spark, [1.0, 2.0])
    assert short.agg(se.skewness_agg("x")).first()[0] is None
    vals = [1.0, 2.0, 2.0, 3.0, 9.0]
    n = len(vals)
    m = sum(vals) / n
    m2 = sum((v - m) ** 2 for v in vals) / n
    m3 = sum((v - m) ** 3 for v in vals) / n
    want = math.sqrt(n * (n - 1)) / (n - 2) * m3 / m2 ** 1.5
    assert one_col(spark, vals).agg(se.skewness_agg("x")).first()[0] == pytest.approx(want)


def test_nan_is_missing(spark):
    df = one_col(spark, [float("nan"), 1.0, 3.0])
    assert df.agg(F.avg(se.nan_to_null("x"))).first()[0] == 2.0


def test_modulo_takes_divisor_sign(spark):
    df = spark.createDataFrame([(-7, 3), (7, -3)], "a int, b int")
    assert [r[0] for r in df.select(se.floor_mod("a", "b")).collect()] == [2, -2]
