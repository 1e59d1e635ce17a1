"""Monitoring jobs over the prediction log.

Each job reads the log with its declared schema, removes repeated deliveries
of a request (copies share request_id, so the dedup shuffles only that key)
and builds its answer with grouped aggregates and windows. The *_SQL
constants state the same results in plain SQL over tables of the same names;
the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.semantics import nan_to_null, round_half_even, safe_div, weekday_monday0
from tidewater.operators import monitoring as mon
from tidewater.operators.windows import per_key_calendar
from tidewater.sources.tables import read_distinct, read_table


METRIC_COLUMNS = ["model_id", "served_at", "pred_label", "true_label", "pred_score", "latency_ms"]


def prediction_log(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The log with repeated deliveries removed, optionally only some columns."""
    return read_distinct(spark, tables_dir, "prediction_log", columns)


def daily_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quality, score and latency figures per model."""
    return mon.daily_metrics(prediction_log(spark, tables_dir, METRIC_COLUMNS))


DAILY_MODEL_METRICS_SQL = """
WITH log AS (SELECT DISTINCT * FROM prediction_log),
r AS (
  SELECT model_id, CAST(served_at AS DATE) AS day, pred_label, true_label,
         CASE WHEN isnan(pred_score) THEN NULL ELSE pred_score END AS pred_score,
         CASE WHEN isnan(latency_ms) THEN NULL ELSE latency_ms END AS latency_ms
  FROM log),
a AS (
  SELECT model_id, day, count(*) AS n_predictions, count(true_label) AS n_labelled,
         count(*) FILTER (WHERE pred_label = true_label) AS correct,
         count(*) FILTER (WHERE pred_label = 1 AND true_label = 1) AS tp,
         count(*) FILTER (WHERE pred_label = 1 AND true_label = 0) AS fp,
         count(*) FILTER (WHERE pred_label = 0 AND true_label = 1) AS fn,
         avg(pred_score) AS mean_pred_score, avg(pred_label::DOUBLE) AS positive_rate,
         quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95,
         quantile_cont(latency_ms, 0.99) AS p99
  FROM r GROUP BY model_id, day),
m AS (
  SELECT *, CASE WHEN n_labelled = 0 THEN NULL ELSE correct::DOUBLE / n_labelled END AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS prec,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS rec
  FROM a)
SELECT model_id, day, n_predictions, n_labelled,
       round_even(accuracy, 4) AS accuracy, round_even(prec, 4) AS precision,
       round_even(rec, 4) AS recall,
       round_even(CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END, 4) AS f1,
       round_even(mean_pred_score, 4) AS mean_pred_score,
       round_even(positive_rate, 4) AS positive_rate,
       round_even(p50, 4) AS p50_latency, round_even(p95, 4) AS p95_latency,
       round_even(p99, 4) AS p99_latency
FROM m
"""


def rolling_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-row rolling accuracy, F1 and p95 latency per model."""
    return mon.rolling_metrics(daily_model_metrics(spark, tables_dir))


ROLLING_MODEL_METRICS_SQL = f"""
WITH d AS ({DAILY_MODEL_METRICS_SQL})
SELECT model_id, day, accuracy, f1, p95_latency,
  CASE WHEN count(accuracy) OVER w >= 3 THEN avg(accuracy) OVER w END AS accuracy_7d,
  CASE WHEN count(f1) OVER w >= 3 THEN avg(f1) OVER w END AS f1_7d,
  CASE WHEN count(p95_latency) OVER w >= 7 THEN avg(p95_latency) OVER w END AS p95_latency_7d
FROM d
WINDOW w AS (PARTITION BY model_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def model_baseline_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and latency alerts per model and day against its first 30 days."""
    return mon.baseline_alerts(rolling_model_metrics(spark, tables_dir))


MODEL_BASELINE_ALERTS_SQL = f"""
WITH r AS ({ROLLING_MODEL_METRICS_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY day) AS rn FROM r),
b AS (SELECT model_id, avg(accuracy) - 2 * stddev_samp(accuracy) AS acc_threshold,
             1.5 * avg(p95_latency) AS latency_threshold
      FROM n WHERE rn <= 30 GROUP BY model_id)
SELECT r.model_id, r.day, accuracy_7d, p95_latency_7d, acc_threshold, latency_threshold,
       coalesce(accuracy_7d < acc_threshold, false) AS acc_alert,
       coalesce(p95_latency_7d > latency_threshold, false) AS latency_alert
FROM r LEFT JOIN b USING (model_id)
"""


def retraining_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retraining score, reasons and recommendation per model."""
    return mon.retraining_signal(daily_model_metrics(spark, tables_dir))


RETRAINING_SIGNAL_SQL = f"""
WITH d AS ({DAILY_MODEL_METRICS_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY day) AS rn,
             row_number() OVER (PARTITION BY model_id ORDER BY day DESC) AS rd FROM d),
s AS (
  SELECT model_id,
    avg(accuracy) FILTER (WHERE rn <= 30) - avg(accuracy) FILTER (WHERE rd <= 7) AS acc_drop,
    avg(p95_latency) FILTER (WHERE rd <= 7) / avg(p95_latency) FILTER (WHERE rn <= 30) - 1
      AS latency_increase,
    abs(avg(positive_rate) FILTER (WHERE rd <= 7) - 0.65) AS positive_rate_shift,
    abs(avg(n_predictions) FILTER (WHERE rd <= 7) - avg(n_predictions)) / avg(n_predictions)
      AS volume_change
  FROM n GROUP BY model_id),
p AS (
  SELECT *, coalesce(acc_drop > 0.03, false) AS c1, coalesce(latency_increase > 0.2, false) AS c2,
         coalesce(positive_rate_shift > 0.1, false) AS c3, coalesce(volume_change > 0.3, false) AS c4
  FROM s)
SELECT model_id, acc_drop, latency_increase, positive_rate_shift, volume_change,
  CAST(least(40 * c1::INT + 20 * c2::INT + 30 * c3::INT + 10 * c4::INT, 100) AS INTEGER) AS score,
  list_filter([CASE WHEN c1 THEN 'accuracy_drop' END, CASE WHEN c2 THEN 'latency_increase' END,
               CASE WHEN c3 THEN 'positive_rate_shift' END, CASE WHEN c4 THEN 'volume_anomaly' END],
              lambda x: x IS NOT NULL) AS reasons,
  CASE WHEN 40 * c1::INT + 20 * c2::INT + 30 * c3::INT + 10 * c4::INT >= 50 THEN 'RETRAIN'
       WHEN 40 * c1::INT + 20 * c2::INT + 30 * c3::INT + 10 * c4::INT >= 25 THEN 'MONITOR'
       ELSE 'OK' END AS recommendation
FROM p
"""


def monitoring_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model last-week means, volume and alerts active on the latest day."""
    daily = daily_model_metrics(spark, tables_dir)
    alerts = mon.baseline_alerts(mon.rolling_metrics(daily))
    return mon.dashboard(daily, alerts)


MONITORING_DASHBOARD_SQL = f"""
WITH d AS ({DAILY_MODEL_METRICS_SQL}),
a AS ({MODEL_BASELINE_ALERTS_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY day DESC) AS rd FROM d),
s AS (SELECT model_id, max(day) AS last_day, avg(accuracy) AS accuracy_7d_mean,
             avg(f1) AS f1_7d_mean, avg(p95_latency) AS p95_latency_7d_mean,
             sum(n_predictions)::BIGINT AS predictions_7d
      FROM n WHERE rd <= 7 GROUP BY model_id)
SELECT s.*, list_filter([CASE WHEN a.acc_alert THEN 'ACCURACY_DEGRADATION' END,
                         CASE WHEN a.latency_alert THEN 'HIGH_LATENCY' END],
                        lambda x: x IS NOT NULL) AS active_alerts
FROM s LEFT JOIN a ON a.model_id = s.model_id AND a.day = s.last_day
"""


def daily_log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily binary cross-entropy per model."""
    return mon.daily_log_loss(prediction_log(
        spark, tables_dir, ["model_id", "served_at", "true_label", "pred_score"]))


DAILY_LOG_LOSS_SQL = """
WITH log AS (SELECT DISTINCT * FROM prediction_log)
SELECT model_id, CAST(served_at AS DATE) AS day, count(*) AS n_scored,
       -avg(true_label * ln(pred_score + 1e-10) + (1 - true_label) * ln(1 - pred_score + 1e-10))
         AS log_loss
FROM log WHERE true_label IS NOT NULL AND pred_score IS NOT NULL AND NOT isnan(pred_score)
GROUP BY ALL
"""


def distinct_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users scored per model and day."""
    log = prediction_log(spark, tables_dir, ["model_id", "served_at", "user_id"])
    return (log.groupBy("model_id", F.to_date("served_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_distinct("user_id").alias("n_users")))


DISTINCT_USERS_PER_DAY_SQL = """
WITH log AS (SELECT DISTINCT * FROM prediction_log)
SELECT model_id, CAST(served_at AS DATE) AS day, count(*) AS n_requests,
       count(DISTINCT user_id) AS n_users
FROM log GROUP BY ALL
"""


def approx_distinct_users_per_day(spark: SparkSession, tables_dir: str,
                                  rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per model and day.

    The sketch merges partial states, so nothing per user is shuffled; the
    estimate ignores repeated rows by construction.
    """
    log = prediction_log(spark, tables_dir, ["model_id", "served_at", "user_id"])
    return (log.groupBy("model_id", F.to_date("served_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.approx_count_distinct("user_id", rsd).alias("approx_users")))


def approx_latency_quantiles(spark: SparkSession, tables_dir: str,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate latency p50, p95 and p99 per model (rank error <= 1/accuracy)."""
    log = prediction_log(spark, tables_dir, ["model_id", "latency_ms"])
    lat = nan_to_null("latency_ms")
    q = F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy)
    return (log.groupBy("model_id")
            .agg(F.count(lat).alias("n"), q.alias("_q"))
            .select("model_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


SLOW_REQUEST_PREDICATE = (
    "latency_ms > 200 and region in ('us-east', 'eu-central') "
    "and pred_score between 0.2 and 0.9")


def month_bounds(month: str) -> tuple[dt.datetime, dt.datetime]:
    """Half-open [start, end) range covering a 'YYYY-MM' month."""
    start = dt.datetime.strptime(month + "-01", "%Y-%m-%d")
    end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return start, end


def slow_request_filter(spark: SparkSession, tables_dir: str, month: str = "2024-02",
                        predicate: str = SLOW_REQUEST_PREDICATE) -> DataFrame:
    """Slow requests of a month and region set, the filter given as text.

    The month becomes a half-open range on served_at; comparisons with NULL or
    NaN are false.
    """
    start, end = month_bounds(month)
    log = read_table(spark, tables_dir, "prediction_log")
    cleaned = log.withColumn("latency_ms", nan_to_null("latency_ms")) \
                 .withColumn("pred_score", nan_to_null("pred_score"))
    hits = (cleaned.where((F.col("served_at") >= F.lit(start).cast("timestamp_ntz"))
                          & (F.col("served_at") < F.lit(end).cast("timestamp_ntz")))
            .where(F.expr(predicate)))
    return (hits.select("request_id", "served_at", "region", "latency_ms", "pred_score")
            .dropDuplicates(["request_id"]))


SLOW_REQUEST_FILTER_SQL = """
SELECT DISTINCT request_id, served_at, region, latency_ms, pred_score FROM prediction_log
WHERE served_at >= TIMESTAMP '2024-02-01' AND served_at < TIMESTAMP '2024-03-01'
  AND latency_ms > 200 AND NOT isnan(latency_ms) AND region IN ('us-east', 'eu-central')
  AND pred_score BETWEEN 0.2 AND 0.9 AND NOT isnan(pred_score)
"""


def hourly_request_volume(spark: SparkSession, tables_dir: str,
                          start: str = "2024-01-01 00:00:00",
                          end: str = "2024-03-30 23:00:00") -> DataFrame:
    """Requests per model and hour over a complete hourly calendar."""
    log = prediction_log(spark, tables_dir, ["model_id", "served_at", "latency_ms"])
    counts = (log.groupBy("model_id", F.date_trunc("hour", "served_at").cast("timestamp_ntz").alias("hour"))
              .agg(F.count(F.lit(1)).alias("n_requests"),
                   F.avg(nan_to_null("latency_ms")).alias("mean_latency")))
    models = log.select("model_id").distinct()
    grid = per_key_calendar(models, "model_id", F.lit(start).cast("timestamp_ntz"),
                            F.lit(end).cast("timestamp_ntz"), "1 hour", "hour")
    return (grid.join(counts, ["model_id", "hour"], "left")
            .select("model_id", "hour",
                    F.coalesce("n_requests", F.lit(0)).cast("long").alias("n_requests"),
                    "mean_latency",
                    weekday_monday0("hour").alias("weekday"),
                    (weekday_monday0("hour") >= 5).alias("is_weekend")))


HOURLY_REQUEST_VOLUME_SQL = """
WITH log AS (SELECT DISTINCT * FROM prediction_log),
c AS (SELECT model_id, date_trunc('hour', served_at) AS hour, count(*) AS n_requests,
             avg(CASE WHEN isnan(latency_ms) THEN NULL ELSE latency_ms END) AS mean_latency
      FROM log GROUP BY ALL),
h AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00',
                                    TIMESTAMP '2024-03-30 23:00:00', INTERVAL 1 HOUR)) AS hour),
m AS (SELECT DISTINCT model_id FROM log)
SELECT m.model_id, h.hour, coalesce(c.n_requests, 0) AS n_requests, c.mean_latency,
       CAST(isodow(h.hour) - 1 AS INTEGER) AS weekday, isodow(h.hour) >= 6 AS is_weekend
FROM m CROSS JOIN h LEFT JOIN c ON c.model_id = m.model_id AND c.hour = h.hour
"""


def champion_challenger_by_region(spark: SparkSession, tables_dir: str,
                                  model_id: str = "credit-risk",
                                  champion: str = "v3.2.0", challenger: str = "v3.3.0-rc1",
                                  since: str = "2024-02-15") -> DataFrame:
    """Per region, the serving version against the canary on labelled traffic."""
    log = prediction_log(spark, tables_dir, ["model_id", "served_at", "model_version", "region",
                                             "pred_label", "true_label"])
    lab = log.where((F.col("model_id") == model_id)
                    & (F.col("served_at") >= F.lit(since).cast("timestamp_ntz"))
                    & F.col("true_label").isNotNull())

    def side(version: str, prefix: str) -> DataFrame:
        return (lab.where(F.col("model_version") == version).groupBy("region")
                .agg(F.count(F.lit(1)).alias(f"n_{prefix}"),
                     F.avg((F.col("pred_label") == F.col("true_label")).cast("double"))
                     .alias(f"{prefix}_accuracy")))

    j = side(champion, "champion").join(side(challenger, "challenger"), "region")
    return j.select("region", "n_champion", "champion_accuracy", "n_challenger",
                    "challenger_accuracy",
                    F.when(F.col("champion_accuracy") >= F.col("challenger_accuracy"), "champion")
                    .otherwise("challenger").alias("winner"))


CHAMPION_CHALLENGER_BY_REGION_SQL = """
WITH log AS (SELECT DISTINCT * FROM prediction_log),
l AS (SELECT * FROM log WHERE model_id = 'credit-risk' AND served_at >= TIMESTAMP '2024-02-15'
      AND true_label IS NOT NULL),
c AS (SELECT region, count(*) AS n_champion, avg((pred_label = true_label)::INT::DOUBLE) AS champion_accuracy
      FROM l WHERE model_version = 'v3.2.0' GROUP BY region),
h AS (SELECT region, count(*) AS n_challenger, avg((pred_label = true_label)::INT::DOUBLE) AS challenger_accuracy
      FROM l WHERE model_version = 'v3.3.0-rc1' GROUP BY region)
SELECT c.region, n_champion, champion_accuracy, n_challenger, challenger_accuracy,
       CASE WHEN champion_accuracy >= challenger_accuracy THEN 'champion' ELSE 'challenger' END AS winner
FROM c JOIN h USING (region)
"""


def model_version_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic and observed accuracy per model version beside the registry."""
    log = prediction_log(spark, tables_dir, ["model_id", "model_version", "pred_label", "true_label"])
    traffic = log.groupBy("model_id", "model_version").agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.avg(F.when(F.col("true_label").isNotNull(),
                     (F.col("pred_label") == F.col("true_label")).cast("double")))
        .alias("observed_accuracy"))
    registry = read_table(spark, tables_dir, "model_registry").select(
        F.col("model_id").alias("_reg_model"), "version", "version_tag",
        F.col("accuracy").alias("registry_accuracy"), "deployed")
    # The registry is a small catalogue (one row per model version).
    j = traffic.join(F.broadcast(registry),
                     (traffic.model_id == registry._reg_model)
                     & (traffic.model_version == registry.version_tag), "left")
    return j.select("model_id", "model_version", "version", "version_tag", "n_predictions",
                    "observed_accuracy", "registry_accuracy", "deployed")


MODEL_VERSION_TRAFFIC_SQL = """
WITH log AS (SELECT DISTINCT * FROM prediction_log),
t AS (SELECT model_id, model_version, count(*) AS n_predictions,
             avg(CASE WHEN true_label IS NOT NULL THEN (pred_label = true_label)::INT::DOUBLE END)
               AS observed_accuracy
      FROM log GROUP BY ALL)
SELECT t.model_id, t.model_version, r.version, r.version_tag, t.n_predictions,
       t.observed_accuracy, r.accuracy AS registry_accuracy, r.deployed
FROM t LEFT JOIN model_registry r ON r.model_id = t.model_id AND r.version_tag = t.model_version
"""
