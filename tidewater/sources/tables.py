"""Declared schemas of the monitoring, loan, churn and profile tables, and
readers that apply them.

Reading with a declared schema skips inference, keeps types stable from run
to run and lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column names and Spark types of each table, in delivery order.
SCHEMAS: dict[str, str] = {
    "loan_applications": (
        "loan_id string, applicant_age double, annual_income double, credit_score double, "
        "loan_amount double, term_months bigint, purpose string, employment string, "
        "approved bigint, application_ts string, ingest_seq bigint"),
    "prediction_log": (
        "request_id bigint, served_at timestamp_ntz, logged_at timestamp_ntz, model_id string, "
        "model_version string, user_id bigint, pred_score double, pred_label bigint, "
        "true_label bigint, latency_ms double, feature_age double, feature_income double, "
        "region string"),
    "serving_stats": (
        "report_id bigint, window_start timestamp_ntz, model string, env string, region string, "
        "instance_id string, requests bigint, error_count bigint, latency_ms double, "
        "latency_p95_ms double, accuracy double"),
    "class_predictions": (
        "pred_id bigint, scored_at timestamp_ntz, model_id string, true_class string, "
        "pred_class string, confidence double"),
    "user_profiles": (
        "user_id bigint, name string, age double, income double, score double, city string, "
        "category string, tier string, joined_date string, salary_str string"),
    "user_events": (
        "event_id bigint, user_id bigint, event string, amount bigint, event_ts timestamp_ntz"),
    "customer_accounts": (
        "customer_id bigint, age bigint, tenure_months bigint, monthly_charge double, "
        "total_charges double, n_support_calls bigint, plan string, contract string, "
        "last_login timestamp_ntz, churn bigint"),
    "feature_vectors": (
        "vec_id bigint, user_id bigint, captured_at timestamp_ntz, features array<double>"),
    "experiment_runs": (
        "run_id bigint, experiment string, started_at timestamp_ntz, lr double, batch_size bigint, "
        "epochs bigint, train_loss double, val_loss double, status string, notes string"),
    "feed_health": "feed string, run_date date, rows_produced bigint, null_rate double",
    "model_registry": (
        "model_id string, version bigint, version_tag string, accuracy double, latency_ms bigint, "
        "deployed boolean, registered_at timestamp_ntz"),
}

# Columns whose equal values mark delivered copies of the same record; a
# dedup on them equals a whole-row distinct but shuffles only the key.
COPY_KEYS: dict[str, list[str]] = {
    "loan_applications": ["ingest_seq"],
    "prediction_log": ["request_id"],
    "serving_stats": ["instance_id", "window_start"],
    "class_predictions": ["pred_id"],
    "user_profiles": ["user_id"],
    "user_events": ["event_id"],
    "customer_accounts": ["customer_id"],
    "feature_vectors": ["vec_id"],
    "experiment_runs": ["run_id"],
    "feed_health": ["feed", "run_date"],
    "model_registry": ["model_id", "version_tag"],
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_distinct(spark: SparkSession, tables_dir: str, name: str,
                  columns: list[str] | None = None) -> DataFrame:
    """Read a table with delivered copies removed (one row per record).

    Copies are identical rows sharing the table's copy key, so a distinct
    over the key plus any other columns keeps exactly one row per record.
    Passing only the columns a job needs lets the scan prune the rest, and a
    plain distinct runs as a hash aggregate with map-side dedup, where a
    dedup on the key alone would need a sort-based aggregate for strings.
    """
    df = read_table(spark, tables_dir, name)
    if columns is not None:
        keys = COPY_KEYS.get(name, [])
        wanted = [*keys, *[c for c in columns if c not in keys]]
        return df.select(*wanted).distinct().select(*columns)
    return df.distinct()
