import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tidewater.operators import udf
from tidewater.plans import monitoring, monitoring_run
from tidewater.sources import files


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_format_round_trip_is_lossless(spark, scale):
    rows = {r["format"]: r for r in files.format_round_trip(spark, tables(scale)).collect()}
    assert set(rows) == {"csv", "jsonl", "json", "parquet"}
    for r in rows.values():
        assert r["n_mismatched"] == 0 and r["n_read"] == r["n_written"]


def test_group_functions_match_pandas(spark):
    # Made-up groups with a missing value and a single-row group.
    pdf = pd.DataFrame({"g": ["a", "a", "a", "b"], "k": [1, 2, 3, 4], "x": [1.0, 5.0, None, 2.0]})
    df = spark.createDataFrame(pdf)
    scal = {r["g"]: r["r"] for r in udf.group_to_scalar(
        df, ["g"], "x", lambda s: s.max() - s.min(), "r").collect()}
    assert scal == {"a": 4.0, "b": 0.0}
    col = {r["k"]: r["z"] for r in udf.group_to_column(
        df, ["g"], ["k"], "x", lambda s: s - s.mean(), "z").collect()}
    assert col[1] == -2.0 and col[2] == 2.0 and (col[3] is None or np.isnan(col[3])) and col[4] == 0.0
    rec = {r["g"]: r["n"] for r in udf.group_to_record(
        df, ["g"], lambda p: {"n": len(p)}, "g string, n bigint").collect()}
    assert rec == {"a": 3, "b": 1}


def test_user_defined_group_function(spark):
    out = udf.user_defined_group_function(spark, tables("sf0.01"))
    assert out.columns == ["instance_id", "day", "n_reports", "requests", "latency_median",
                           "latency_range"]
    reports = spark.read.parquet(tables("sf0.01") + "/serving_stats.parquet").dropDuplicates(
        ["instance_id", "window_start"])
    assert out.agg(F.sum("n_reports")).first()[0] == reports.count()


def test_monitoring_run(spark):
    rows = {r["model_id"]: r for r in monitoring_run.model_monitoring_run(spark, tables("sf0.01")).collect()}
    signal = {r["model_id"]: r for r in monitoring.retraining_signal(spark, tables("sf0.01")).collect()}
    alerts = monitoring.model_baseline_alerts(spark, tables("sf0.01"))
    assert set(rows) == set(signal)
    for m, r in rows.items():
        assert r["score"] == signal[m]["score"] and r["recommendation"] == signal[m]["recommendation"]
        n_acc = alerts.where((F.col("model_id") == m) & F.col("acc_alert")).count()
        assert r["n_acc_alert_days"] == n_acc
    assert len({r["n_drift_weeks"] for r in rows.values()}) == 1
