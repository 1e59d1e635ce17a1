"""The whole monitoring job: prediction log to daily metrics, rolling alerts,
weekly drift, a column profile and a retraining decision per model.

The deduplicated log is written once to the output folder and read back by
the three jobs that scan it (daily metrics, weekly drift, profile), so the
dedup shuffle runs once and each later stage starts from a cut lineage.
Each run writes its tables into a fresh folder, so a rerun leaves the same
tables beside the earlier ones and never touches them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import monitoring as mon
from tidewater.plans.drift import PROFILE_COLUMNS, profile, weekly_drift
from tidewater.session import run_path
from tidewater.sources.tables import read_distinct


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_monitoring(spark: SparkSession, log: DataFrame, out_dir: str) -> DataFrame:
    """Write daily metrics, alerts, weekly drift, profile and decision tables
    under ``out_dir``; return one summary row per model."""
    log = _write(log, f"{out_dir}/deduplicated_log")
    daily = _write(mon.daily_metrics(log), f"{out_dir}/daily_metrics")
    alerts = _write(mon.baseline_alerts(mon.rolling_metrics(daily)), f"{out_dir}/alerts")
    drift = _write(weekly_drift(log), f"{out_dir}/weekly_drift")
    _write(profile(log, PROFILE_COLUMNS), f"{out_dir}/profile")
    decision = _write(mon.retraining_signal(daily), f"{out_dir}/retraining_decision")
    n_drift = drift.where(F.col("status") == "DRIFT").count()
    return (decision.join(mon.alert_summary(alerts), "model_id", "left")
            .withColumn("n_drift_weeks", F.lit(n_drift).cast("long")))


def model_monitoring_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_distinct(spark, tables_dir, "prediction_log")
    return run_monitoring(spark, log, run_path(spark, "monitoring_run"))
