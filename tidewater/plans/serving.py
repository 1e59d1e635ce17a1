"""Serving-report jobs: per-model summaries, pivots, distributions and the
time series of each serving instance.

Reports are deduplicated on (instance_id, window_start), whose equal values
mark delivered copies. An instance reports at most once per two-hour window,
so each instance's series is bounded by the calendar and windows partitioned
by instance spread across instances. Model- and region-level figures are
grouped aggregates with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.semantics import (
    MICROS_PER_DAY, nan_to_null, round_half_even, safe_div, week_end_sunday)
from tidewater.operators import aggregate as agg
from tidewater.operators import windows as win
from tidewater.operators.quantiles import exact_quantiles, with_quantiles
from tidewater.operators.relational import skew_aware_join
from tidewater.sources.tables import read_distinct

MEASURES = ["requests", "error_count", "latency_ms", "latency_p95_ms", "accuracy"]


def serving_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_distinct(spark, tables_dir, "serving_stats")
    for c in ["latency_ms", "latency_p95_ms", "accuracy"]:
        df = df.withColumn(c, nan_to_null(c))
    return df


def model_serving_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named aggregates per model, doubles rounded to 2 places."""
    df = serving_reports(spark, tables_dir)
    out = df.groupBy("model").agg(
        F.avg("latency_ms").alias("mean_latency"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.sum("error_count").alias("total_errors"),
        F.sum("requests").alias("total_requests"))
    out = with_quantiles(out, df, ["model"], {"_p95": ("latency_ms", [0.95])})
    out = out.select("model", "mean_latency", F.col("_p95")[0].alias("p95_latency"), "mean_accuracy", "total_errors", "total_requests")
    for c in ["mean_latency", "p95_latency", "mean_accuracy"]:
        out = out.withColumn(c, round_half_even(c, 2))
    return out


MODEL_SERVING_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM serving_stats)
SELECT model, round_even(avg(latency_ms), 2) AS mean_latency,
       round_even(quantile_cont(latency_ms, 0.95), 2) AS p95_latency,
       round_even(avg(accuracy), 2) AS mean_accuracy,
       sum(error_count)::BIGINT AS total_errors, sum(requests)::BIGINT AS total_requests
FROM s GROUP BY model
"""


def model_env_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = serving_reports(spark, tables_dir)
    return df.groupBy("model", "env").agg(
        F.count("latency_ms").alias("n"),
        round_half_even(F.avg("latency_ms"), 2).alias("mean_latency"))


MODEL_ENV_LATENCY_SQL = """
WITH s AS (SELECT DISTINCT * FROM serving_stats)
SELECT model, env, count(latency_ms) AS n, round_even(avg(latency_ms), 2) AS mean_latency
FROM s GROUP BY model, env
"""


def model_serving_report(spark: SparkSession, tables_dir: str,
                         latency_objective_ms: float = 150.0) -> DataFrame:
    """Reports, error rate, latency-objective breach share and busiest region."""
    df = serving_reports(spark, tables_dir)
    per_model = df.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        agg.ratio_of_sums("error_count", "requests").alias("error_rate"),
        F.avg(F.coalesce(F.col("latency_ms") > latency_objective_ms, F.lit(False))
              .cast("double")).alias("sla_breach"))
    regions = df.groupBy("model", "region").agg(F.count(F.lit(1)).alias("_n"))
    top = regions.groupBy("model").agg(
        F.min_by("region", F.struct((-F.col("_n")).alias("n"), F.col("region").alias("r")))
        .alias("top_region"))
    return per_model.join(top, "model")


MODEL_SERVING_REPORT_SQL = """
WITH s AS (SELECT DISTINCT * FROM serving_stats),
r AS (SELECT model, region, count(*) AS c FROM s GROUP BY ALL),
t AS (SELECT model, region AS top_region,
             row_number() OVER (PARTITION BY model ORDER BY c DESC, region) AS k FROM r)
SELECT model, count(*) AS n, sum(error_count)::DOUBLE / sum(requests) AS error_rate,
       avg(coalesce(latency_ms > 150, false)::INT::DOUBLE) AS sla_breach,
       any_value(top_region) AS top_region
FROM s JOIN t USING (model) WHERE k = 1 GROUP BY model
"""


ENVS = ["dev", "prod", "staging"]


def latency_pivot_with_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = serving_reports(spark, tables_dir)
    return agg.pivot_with_margins(df, "model", "env", "latency_ms", ENVS, "All", digits=1)


LATENCY_PIVOT_WITH_MARGINS_SQL = """
WITH s AS (SELECT DISTINCT * FROM serving_stats),
rows AS (
  SELECT model, round_even(avg(latency_ms) FILTER (WHERE env = 'dev'), 1) AS dev,
         round_even(avg(latency_ms) FILTER (WHERE env = 'prod'), 1) AS prod,
         round_even(avg(latency_ms) FILTER (WHERE env = 'staging'), 1) AS staging,
         round_even(avg(latency_ms), 1) AS "All"
  FROM s GROUP BY model)
SELECT * FROM rows
UNION ALL
SELECT 'All', round_even(avg(latency_ms) FILTER (WHERE env = 'dev'), 1),
       round_even(avg(latency_ms) FILTER (WHERE env = 'prod'), 1),
       round_even(avg(latency_ms) FILTER (WHERE env = 'staging'), 1),
       round_even(avg(latency_ms), 1)
FROM s
"""


def region_error_rate_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = serving_reports(spark, tables_dir)
    per_region = df.groupBy("region").agg(
        F.sum("requests").alias("total_requests"),
        round_half_even(F.avg("accuracy"), 4).alias("mean_accuracy"),
        round_half_even(agg.ratio_of_sums("error_count", "requests"), 4).alias("error_rate"))
    # One row per region: a small table, so a global ordering window is cheap.
    w = Window.orderBy(F.col("total_requests").desc(), F.col("region"))
    return per_region.withColumn("volume_rank", F.row_number().over(w))


REGION_ERROR_RATE_BY_VOLUME_SQL = """
WITH s AS (SELECT DISTINCT * FROM serving_stats),
r AS (SELECT region, sum(requests)::BIGINT AS total_requests,
             round_even(avg(accuracy), 4) AS mean_accuracy,
             round_even(sum(error_count)::DOUBLE / sum(requests), 4) AS error_rate
      FROM s GROUP BY region)
SELECT *, CAST(row_number() OVER (ORDER BY total_requests DESC, region) AS INTEGER) AS volume_rank
FROM r
"""


def high_error_reports_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = serving_reports(spark, tables_dir)
    med = exact_quantiles(df, ["model"], {"error_count": [0.5]}).select("model", F.col("error_count")[0].alias("median_errors"))
    return (skew_aware_join(df, med, "model", "inner")
            .groupBy("model", "median_errors")
            .agg(F.count_if(F.col("error_count") > F.col("median_errors")).alias("n_high")))


HIGH_ERROR_REPORTS_BY_MODEL_SQL = """
WITH s AS (SELECT DISTINCT * FROM serving_stats),
m AS (SELECT model, quantile_cont(error_count, 0.5)::DOUBLE AS median_errors FROM s GROUP BY model)
SELECT model, median_errors, count(*) FILTER (WHERE error_count > median_errors) AS n_high
FROM s JOIN m USING (model) GROUP BY model, median_errors
"""


def busiest_model_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = serving_reports(spark, tables_dir)
    counts = df.groupBy("model", "region").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), "model", "region").limit(1)


BUSIEST_MODEL_REGION_SQL = """
WITH s AS (SELECT DISTINCT * FROM serving_stats)
SELECT model, region, count(*) AS n FROM s GROUP BY ALL ORDER BY n DESC, model, region LIMIT 1
"""


def serving_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.describe(serving_reports(spark, tables_dir), MEASURES)


SERVING_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
  min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS p25,
  quantile_cont({c}::DOUBLE, 0.5) AS p50, quantile_cont({c}::DOUBLE, 0.75) AS p75,
  max({c})::DOUBLE AS max FROM (SELECT DISTINCT * FROM serving_stats)"""
    for c in MEASURES)


def serving_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.correlation_matrix(serving_reports(spark, tables_dir), MEASURES)


SERVING_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
  {'CASE WHEN stddev_samp(' + a + ') > 0 THEN 1.0 END' if a == b else f'corr({a}, {b})'} AS corr
  FROM (SELECT DISTINCT * FROM serving_stats)"""
    for a in MEASURES for b in MEASURES)


def latency_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    return agg.histogram(serving_reports(spark, tables_dir), "latency_ms", bins)


LATENCY_HISTOGRAM_SQL = """
WITH s AS (SELECT DISTINCT * FROM serving_stats WHERE latency_ms IS NOT NULL),
f AS (SELECT min(latency_ms) AS lo, max(latency_ms) AS hi FROM s),
b AS (SELECT CAST(least(floor((latency_ms - lo) / ((hi - lo) / 10)), 9) AS INTEGER) AS bin, count(*) AS n
      FROM s, f GROUP BY 1),
e AS (SELECT CAST(k AS INTEGER) AS bin, lo + k * (hi - lo) / 10 AS lower, lo + (k + 1) * (hi - lo) / 10 AS upper
      FROM f, range(10) t(k))
SELECT e.bin, lower, upper, coalesce(n, 0) AS n FROM e LEFT JOIN b USING (bin)
"""


def daily_instance_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each instance's reports per calendar day, empty days inside its span kept."""
    df = serving_reports(spark, tables_dir)
    out = win.resample(
        df, "instance_id", F.to_date("window_start"), "day", "1 day",
        [F.count(F.lit(1)).alias("n_reports"), F.sum("requests").alias("requests"),
         F.sum("error_count").alias("errors"), F.avg("latency_ms").alias("mean_latency"),
         F.max("latency_ms").alias("max_latency"),
         F.percentile("latency_ms", 0.95).alias("p95_latency")],
        ["n_reports", "requests", "errors"])
    return out.select("instance_id", "day", F.col("n_reports").cast("long"),
                      F.col("requests").cast("long"), F.col("errors").cast("long"),
                      "mean_latency", "max_latency", "p95_latency")


DAILY_INSTANCE_RESAMPLE_SQL = """
WITH s AS (SELECT DISTINCT * FROM serving_stats),
a AS (SELECT instance_id, CAST(window_start AS DATE) AS day, count(*) AS n_reports,
             sum(requests) AS requests, sum(error_count) AS errors, avg(latency_ms) AS mean_latency,
             max(latency_ms) AS max_latency, quantile_cont(latency_ms, 0.95) AS p95_latency
      FROM s GROUP BY ALL),
c AS (SELECT instance_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
      FROM a GROUP BY instance_id)
SELECT c.instance_id, c.day, coalesce(n_reports, 0) AS n_reports,
       coalesce(requests, 0)::BIGINT AS requests, coalesce(errors, 0)::BIGINT AS errors,
       mean_latency, max_latency, p95_latency
FROM c LEFT JOIN a USING (instance_id, day)
"""


def weekly_model_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly totals per model; weeks end on Sunday and empty weeks show 0."""
    df = serving_reports(spark, tables_dir)
    out = win.resample(
        df, "model", week_end_sunday("window_start"), "week_end", "7 days",
        [F.sum("requests").alias("requests"), F.sum("error_count").alias("errors")],
        ["requests", "errors"])
    return out.select("model", "week_end", F.col("requests").cast("long"),
                      F.col("errors").cast("long"),
                      safe_div("errors", "requests").alias("error_rate"))


WEEKLY_MODEL_TOTALS_SQL = """
WITH s AS (SELECT DISTINCT * FROM serving_stats),
a AS (SELECT model, CAST(window_start AS DATE) + CAST(7 - isodow(window_start) AS INTEGER) AS week_end,
             sum(requests) AS requests, sum(error_count) AS errors FROM s GROUP BY ALL),
c AS (SELECT model, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
      FROM a GROUP BY model)
SELECT c.model, c.week_end, coalesce(requests, 0)::BIGINT AS requests,
       coalesce(errors, 0)::BIGINT AS errors,
       CASE WHEN coalesce(requests, 0) = 0 THEN NULL ELSE errors::DOUBLE / requests END AS error_rate
FROM c LEFT JOIN a USING (model, week_end)
"""


def rolling_latency_stats(spark: SparkSession, tables_dir: str, rows: int = 7) -> DataFrame:
    """Trailing seven-report mean and sample std; NULL unless all seven exist."""
    df = serving_reports(spark, tables_dir)
    w = win.row_window("instance_id", "window_start", rows)
    mean, std = win.trailing("latency_ms", w, rows)
    return df.select("instance_id", "window_start", "latency_ms",
                     mean.alias("latency_mean_7"), std.alias("latency_std_7"))


ROLLING_LATENCY_STATS_SQL = """
WITH s AS (SELECT DISTINCT * FROM serving_stats)
SELECT instance_id, window_start, latency_ms,
       CASE WHEN count(latency_ms) OVER w = 7 THEN avg(latency_ms) OVER w END AS latency_mean_7,
       CASE WHEN count(latency_ms) OVER w = 7 THEN stddev_samp(latency_ms) OVER w END AS latency_std_7
FROM s WINDOW w AS (PARTITION BY instance_id ORDER BY window_start
                    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def rolling_24h_max_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instance, the day whose trailing 24-hour max latency was worst."""
    df = serving_reports(spark, tables_dir)
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                              F.col("window_start"))
    day_us = MICROS_PER_DAY
    w = (Window.partitionBy("instance_id").orderBy(micros.alias("_us"))
         .rangeBetween(-(day_us - 1), 0))
    rolled = df.select("instance_id", F.to_date("window_start").alias("day"),
                       F.max("latency_ms").over(w).alias("max_24h"))
    return (rolled.where(F.col("max_24h").isNotNull())
            .groupBy("instance_id")
            .agg(F.min_by(F.struct("day", "max_24h"),
                          F.struct((-F.col("max_24h")).alias("m"), F.col("day").alias("d")))
                 .alias("_w"))
            .select("instance_id", F.col("_w.day").alias("worst_day"),
                    F.col("_w.max_24h").alias("worst_max_24h")))


ROLLING_24H_MAX_LATENCY_SQL = """
WITH s AS (SELECT DISTINCT * FROM serving_stats),
r AS (SELECT instance_id, CAST(window_start AS DATE) AS day,
             max(latency_ms) OVER (PARTITION BY instance_id ORDER BY window_start
               RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW) AS m
      FROM s),
k AS (SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY m DESC, day) AS rn
      FROM r WHERE m IS NOT NULL)
SELECT instance_id, day AS worst_day, m AS worst_max_24h FROM k WHERE rn = 1
"""


def _instance_daily(df: DataFrame, aggs, zero_fill) -> DataFrame:
    return win.resample(df, "instance_id", F.to_date("window_start"), "day", "1 day",
                        aggs, zero_fill)


def daily_latency_anomalies(spark: SparkSession, tables_dir: str, days: int = 7,
                            min_values: int = 3, n_std: float = 2.0) -> DataFrame:
    """Days whose mean latency exceeds the trailing calendar-week mean by two std."""
    df = serving_reports(spark, tables_dir)
    daily = _instance_daily(df, [F.avg("latency_ms").alias("daily_latency")], [])
    w = win.row_window("instance_id", "day", days)  # complete calendar: rows are days
    mean, std = win.trailing("daily_latency", w, min_values)
    scored = daily.select("instance_id", "day", "daily_latency",
                          mean.alias("roll_mean"), std.alias("roll_std"))
    return scored.where(F.coalesce(
        F.col("daily_latency") > F.col("roll_mean") + F.lit(n_std) * F.col("roll_std"),
        F.lit(False)))


DAILY_LATENCY_ANOMALIES_SQL = """
WITH s AS (SELECT DISTINCT * FROM serving_stats),
a AS (SELECT instance_id, CAST(window_start AS DATE) AS day, avg(latency_ms) AS daily_latency
      FROM s GROUP BY ALL),
c AS (SELECT instance_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
      FROM a GROUP BY instance_id),
d AS (SELECT c.instance_id, c.day, a.daily_latency FROM c LEFT JOIN a USING (instance_id, day)),
r AS (SELECT *, CASE WHEN count(daily_latency) OVER w >= 3 THEN avg(daily_latency) OVER w END AS roll_mean,
             CASE WHEN count(daily_latency) OVER w >= 3 THEN stddev_samp(daily_latency) OVER w END AS roll_std
      FROM d WINDOW w AS (PARTITION BY instance_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT * FROM r WHERE daily_latency > roll_mean + 2 * roll_std
"""


def accuracy_drift_alerts(spark: SparkSession, tables_dir: str, rows: int = 7,
                          baseline_rows: int = 30, n_std: float = 2.0) -> DataFrame:
    """Per model, days whose seven-day mean accuracy fell below the baseline band.
    A model without accuracy values has no threshold and no alert days."""
    df = serving_reports(spark, tables_dir)
    daily = (df.groupBy("model", F.to_date("window_start").alias("day"))
             .agg(F.avg("accuracy").alias("accuracy"))
             .where(F.col("accuracy").isNotNull()))
    w = win.row_window("model", "day", rows)
    rolled = daily.withColumn("acc_7d", F.when(F.count("accuracy").over(w) >= rows,
                                               F.avg("accuracy").over(w)))
    rn = F.row_number().over(Window.partitionBy("model").orderBy("day"))
    base = (rolled.withColumn("_rn", rn).where(F.col("_rn") <= baseline_rows)
            .groupBy("model").agg((F.avg("accuracy") - F.lit(n_std) * F.stddev_samp("accuracy"))
                                  .alias("threshold")))
    flagged = rolled.join(base, "model").withColumn(
        "_alert", F.coalesce(F.col("acc_7d") < F.col("threshold"), F.lit(False)))
    alerts = flagged.groupBy("model", "threshold").agg(
        F.count_if("_alert").alias("n_alert_days"),
        F.min(F.when(F.col("_alert"), F.col("day"))).alias("first_alert"),
        F.max(F.when(F.col("_alert"), F.col("day"))).alias("last_alert"))
    return df.select("model").distinct().join(alerts, "model", "left").fillna(0, ["n_alert_days"])


ACCURACY_DRIFT_ALERTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM serving_stats),
d AS (SELECT model, CAST(window_start AS DATE) AS day, avg(accuracy) AS accuracy FROM s
      GROUP BY ALL HAVING avg(accuracy) IS NOT NULL),
r AS (SELECT *, CASE WHEN count(accuracy) OVER w >= 7 THEN avg(accuracy) OVER w END AS acc_7d,
             row_number() OVER (PARTITION BY model ORDER BY day) AS rn
      FROM d WINDOW w AS (PARTITION BY model ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
b AS (SELECT model, avg(accuracy) - 2 * stddev_samp(accuracy) AS threshold FROM r WHERE rn <= 30 GROUP BY model)
SELECT model, threshold, count(*) FILTER (WHERE acc_7d < threshold) AS n_alert_days,
       min(day) FILTER (WHERE acc_7d < threshold) AS first_alert,
       max(day) FILTER (WHERE acc_7d < threshold) AS last_alert
FROM r JOIN b USING (model) GROUP BY model, threshold
"""


def days_since_error_burst(spark: SparkSession, tables_dir: str, burst_errors: int = 2) -> DataFrame:
    df = serving_reports(spark, tables_dir)
    daily = _instance_daily(df, [F.sum("error_count").alias("daily_errors")], ["daily_errors"])
    burst = F.col("daily_errors") > burst_errors
    return daily.select("instance_id", "day", F.col("daily_errors").cast("long"),
                        burst.alias("burst"),
                        win.periods_since(burst, "instance_id", "day").alias("days_since"))


DAYS_SINCE_ERROR_BURST_SQL = """
WITH s AS (SELECT DISTINCT * FROM serving_stats),
a AS (SELECT instance_id, CAST(window_start AS DATE) AS day, sum(error_count) AS e FROM s GROUP BY ALL),
c AS (SELECT instance_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
      FROM a GROUP BY instance_id),
d AS (SELECT c.instance_id, c.day, coalesce(e, 0)::BIGINT AS daily_errors, coalesce(e, 0) > 2 AS burst,
             row_number() OVER (PARTITION BY c.instance_id ORDER BY c.day) AS rn
      FROM c LEFT JOIN a USING (instance_id, day))
SELECT instance_id, day, daily_errors, burst,
       CAST(rn - coalesce(max(CASE WHEN burst THEN rn END) OVER (PARTITION BY instance_id ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INTEGER) AS days_since
FROM d
"""


def latency_change_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = serving_reports(spark, tables_dir).select("instance_id", "window_start", "latency_ms")
    lagged = win.lag_features(df, "instance_id", "window_start", "latency_ms")
    return lagged.select(
        "instance_id", "window_start", "latency_ms",
        F.col("prev_latency_ms").alias("prev_latency"),
        F.col("next_latency_ms").alias("next_latency"),
        (F.col("latency_ms") - F.col("prev_latency_ms")).alias("latency_diff"),
        win.pct_change(F.col("latency_ms"), F.col("prev_latency_ms")).alias("latency_pct_change"))


LATENCY_CHANGE_FEATURES_SQL = """
WITH s AS (SELECT DISTINCT * FROM serving_stats),
l AS (SELECT instance_id, window_start, latency_ms,
             lag(latency_ms) OVER w AS prev_latency, lead(latency_ms) OVER w AS next_latency
      FROM s WINDOW w AS (PARTITION BY instance_id ORDER BY window_start))
SELECT *, latency_ms - prev_latency AS latency_diff,
       CASE WHEN prev_latency = 0 THEN NULL ELSE latency_ms / prev_latency - 1 END AS latency_pct_change
FROM l
"""


def accuracy_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = serving_reports(spark, tables_dir).select("instance_id", "window_start", "accuracy")
    return win.fill_forward_backward(df, "instance_id", "window_start", "accuracy")


ACCURACY_GAP_FILL_SQL = """
WITH s AS (SELECT DISTINCT * FROM serving_stats)
SELECT instance_id, window_start, accuracy,
  last_value(accuracy IGNORE NULLS) OVER (PARTITION BY instance_id ORDER BY window_start
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS accuracy_ffill,
  first_value(accuracy IGNORE NULLS) OVER (PARTITION BY instance_id ORDER BY window_start
    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS accuracy_bfill
FROM s
"""


def group_relative_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's latency against its model's mean, std and median.

    The per-model statistics are one small aggregate joined back (few rows
    per model), not a window holding every report of a model in one task.
    """
    df = serving_reports(spark, tables_dir)
    stats = df.groupBy("model").agg(F.avg("latency_ms").alias("model_mean"),
                                    F.stddev_samp("latency_ms").alias("_std"))
    stats = with_quantiles(stats, df, ["model"], {"_q": ("latency_ms", [0.5])}).withColumn("_median", F.col("_q")[0]).drop("_q")
    j = skew_aware_join(df, stats, "model", "inner")
    diff = F.col("latency_ms") - F.col("model_mean")
    return j.select("instance_id", "window_start", "model", "latency_ms", "model_mean",
                    diff.alias("latency_vs_model"),
                    F.when(F.col("_std") != 0, diff / F.col("_std")).alias("latency_zscore"),
                    F.coalesce(F.col("latency_ms") > F.col("_median"), F.lit(False))
                    .alias("above_median"))


GROUP_RELATIVE_LATENCY_SQL = """
WITH s AS (SELECT DISTINCT * FROM serving_stats),
m AS (SELECT model, avg(latency_ms) AS model_mean, stddev_samp(latency_ms) AS sd,
             quantile_cont(latency_ms, 0.5) AS med FROM s GROUP BY model)
SELECT instance_id, window_start, model, latency_ms, model_mean,
       latency_ms - model_mean AS latency_vs_model,
       CASE WHEN sd <> 0 THEN (latency_ms - model_mean) / sd END AS latency_zscore,
       coalesce(latency_ms > med, false) AS above_median
FROM s JOIN m USING (model)
"""


def latency_sources_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly latency per model from the prediction log and the serving
    reports, unioned by column name and tagged with the source."""
    from tidewater.plans.monitoring import prediction_log
    log = prediction_log(spark, tables_dir, ["model_id", "served_at", "latency_ms"])
    from_log = (log.groupBy(F.col("model_id").alias("model"),
                            F.date_trunc("hour", "served_at").cast("timestamp_ntz").alias("hour"))
                .agg(F.count(F.lit(1)).alias("n_requests"),
                     F.avg(nan_to_null("latency_ms")).alias("mean_latency"))
                .withColumn("source", F.lit("log")))
    rep = serving_reports(spark, tables_dir)
    weighted = F.when(F.col("latency_ms").isNotNull(), F.col("latency_ms") * F.col("requests"))
    weight = F.when(F.col("latency_ms").isNotNull(), F.col("requests"))
    from_serving = (rep.groupBy("model", F.col("window_start").alias("hour"))
                    .agg(F.sum("requests").alias("n_requests"),
                         F.sum("error_count").alias("n_errors"),
                         safe_div(F.sum(weighted), F.sum(weight)).alias("mean_latency"))
                    .withColumn("source", F.lit("serving")))
    return (from_log.unionByName(from_serving, allowMissingColumns=True)
            .select("source", "model", "hour", "n_requests", "n_errors", "mean_latency"))


LATENCY_SOURCES_UNION_SQL = """
WITH log AS (SELECT DISTINCT * FROM prediction_log),
s AS (SELECT DISTINCT * FROM serving_stats)
SELECT 'log' AS source, model_id AS model, date_trunc('hour', served_at) AS hour,
       count(*) AS n_requests, NULL::BIGINT AS n_errors,
       avg(CASE WHEN isnan(latency_ms) THEN NULL ELSE latency_ms END) AS mean_latency
FROM log GROUP BY ALL
UNION ALL
SELECT 'serving', model, window_start, sum(requests)::BIGINT, sum(error_count)::BIGINT,
       sum(latency_ms * requests) FILTER (WHERE latency_ms IS NOT NULL)
         / nullif(sum(requests) FILTER (WHERE latency_ms IS NOT NULL), 0)
FROM s GROUP BY ALL
"""
