"""Model evaluation and monitoring operators.

The daily table is one grouped aggregate over the prediction log: partial
aggregation runs before the shuffle, so the shuffle carries one buffer per
(model, day) and task rather than the rows. Everything after it (rolling
windows, baselines, alerts, the retraining score) runs on that daily table,
whose size is bounded by the calendar times the number of models, so windows
partitioned by model are cheap there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.semantics import nan_to_null, round_half_even, safe_div
from tidewater.operators.quantiles import with_quantiles
from tidewater.operators.ranking import stable

LATENCY_PROBS = [0.5, 0.95, 0.99]


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def daily_metrics(log: DataFrame, group_cols=("model_id",), time_col: str = "served_at",
                  digits: int | None = 4) -> DataFrame:
    """Daily count, accuracy, precision, recall, F1, mean score, positive rate
    and exact latency p50/p95/p99 per group.

    Precision, recall and F1 are 0 when their denominator is 0; accuracy is
    NULL on a day without labels. NaN counts as missing. Every double is
    rounded half to even to ``digits`` places unless ``digits`` is None.
    """
    y = F.col("true_label")
    p = F.col("pred_label")
    labelled = y.isNotNull()
    rows = stable(log.select(
        *group_cols,
        F.to_date(time_col).alias("day"),
        p.alias("pred_label"), y.alias("true_label"),
        nan_to_null("pred_score").alias("pred_score"),
        nan_to_null("latency_ms").alias("latency_ms"),
    ))
    agg = rows.groupBy(*group_cols, "day").agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.count(y).alias("n_labelled"),
        F.count_if(labelled & (p == y)).alias("_correct"),
        F.count_if((p == 1) & (y == 1)).alias("_tp"),
        F.count_if((p == 1) & (y == 0)).alias("_fp"),
        F.count_if((p == 0) & (y == 1)).alias("_fn"),
        F.avg("pred_score").alias("mean_pred_score"),
        F.avg(p.cast("double")).alias("positive_rate"))
    agg = with_quantiles(agg, rows, [*group_cols, "day"], {"_lat": ("latency_ms", LATENCY_PROBS)}, stored=True)
    precision = _zero_if_null(safe_div("_tp", F.col("_tp") + F.col("_fp")))
    recall = _zero_if_null(safe_div("_tp", F.col("_tp") + F.col("_fn")))
    out = (agg
           .withColumn("precision", precision)
           .withColumn("recall", recall)
           .withColumn("f1", _zero_if_null(safe_div(
               2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))))
           .select(
               *group_cols, "day", "n_predictions", "n_labelled",
               safe_div("_correct", "n_labelled").alias("accuracy"),
               "precision", "recall", "f1", "mean_pred_score", "positive_rate",
               F.col("_lat")[0].alias("p50_latency"),
               F.col("_lat")[1].alias("p95_latency"),
               F.col("_lat")[2].alias("p99_latency")))
    if digits is not None:
        for c in ["accuracy", "precision", "recall", "f1", "mean_pred_score", "positive_rate",
                  "p50_latency", "p95_latency", "p99_latency"]:
            out = out.withColumn(c, round_half_even(c, digits))
    return out


def daily_log_loss(log: DataFrame, group_cols=("model_id",), time_col: str = "served_at",
                   eps: float = 1e-10) -> DataFrame:
    """Binary cross-entropy per group and day over rows with label and score."""
    p = nan_to_null("pred_score")
    y = F.col("true_label").cast("double")
    term = y * F.ln(p + F.lit(eps)) + (F.lit(1.0) - y) * F.ln(F.lit(1.0) - p + F.lit(eps))
    scored = F.col("true_label").isNotNull() & p.isNotNull()
    return (log.where(scored)
            .groupBy(*group_cols, F.to_date(time_col).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_scored"), (-F.avg(term)).alias("log_loss")))


def rolling_metrics(daily: DataFrame, key: str = "model_id", window_rows: int = 7,
                    min_quality_rows: int = 3) -> DataFrame:
    """Trailing row windows over each model's daily table.

    Accuracy and F1 need ``min_quality_rows`` non-missing values; the p95
    latency needs a full window. Windows count rows (days with data), not
    calendar days.
    """
    w = Window.partitionBy(key).orderBy("day").rowsBetween(-(window_rows - 1), 0)

    def rolled(c: str, need: int) -> Column:
        return F.when(F.count(c).over(w) >= need, F.avg(c).over(w))

    return daily.select(
        key, "day", "accuracy", "f1", "p95_latency",
        rolled("accuracy", min_quality_rows).alias("accuracy_7d"),
        rolled("f1", min_quality_rows).alias("f1_7d"),
        rolled("p95_latency", window_rows).alias("p95_latency_7d"))


def first_rows(df: DataFrame, key: str, order_col: str, n: int) -> DataFrame:
    """The first ``n`` rows per key by ``order_col`` (small, per-key tables)."""
    w = Window.partitionBy(key).orderBy(order_col)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def last_rows(df: DataFrame, key: str, order_col: str, n: int) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def baseline_alerts(rolling: DataFrame, key: str = "model_id", baseline_rows: int = 30,
                    n_std: float = 2.0, latency_factor: float = 1.5) -> DataFrame:
    """Accuracy and latency alerts against a baseline of the first daily rows."""
    base = (first_rows(rolling, key, "day", baseline_rows)
            .groupBy(key).agg(
                (F.avg("accuracy") - F.lit(n_std) * F.stddev_samp("accuracy")).alias("acc_threshold"),
                (F.lit(latency_factor) * F.avg("p95_latency")).alias("latency_threshold")))
    return (rolling.join(base, key, "left")
            .select(key, "day", "accuracy_7d", "p95_latency_7d", "acc_threshold",
                    "latency_threshold",
                    F.coalesce(F.col("accuracy_7d") < F.col("acc_threshold"),
                               F.lit(False)).alias("acc_alert"),
                    F.coalesce(F.col("p95_latency_7d") > F.col("latency_threshold"),
                               F.lit(False)).alias("latency_alert")))


def retraining_signal(daily: DataFrame, key: str = "model_id", baseline_rows: int = 30,
                      recent_rows: int = 7, expected_positive_rate: float = 0.65,
                      acc_drop_limit: float = 0.03, latency_limit: float = 0.2,
                      rate_limit: float = 0.1, volume_limit: float = 0.3) -> DataFrame:
    """Retraining score, triggered reasons and recommendation per model."""
    base = first_rows(daily, key, "day", baseline_rows).groupBy(key).agg(
        F.avg("accuracy").alias("_b_acc"), F.avg("p95_latency").alias("_b_p95"))
    recent = last_rows(daily, key, "day", recent_rows).groupBy(key).agg(
        F.avg("accuracy").alias("_r_acc"), F.avg("p95_latency").alias("_r_p95"),
        F.avg("positive_rate").alias("_r_rate"), F.avg("n_predictions").alias("_r_vol"))
    volume = daily.groupBy(key).agg(F.avg("n_predictions").alias("_vol"))
    j = base.join(recent, key).join(volume, key)
    j = j.select(
        key,
        (F.col("_b_acc") - F.col("_r_acc")).alias("acc_drop"),
        (safe_div("_r_p95", "_b_p95") - 1).alias("latency_increase"),
        F.abs(F.col("_r_rate") - F.lit(expected_positive_rate)).alias("positive_rate_shift"),
        safe_div(F.abs(F.col("_r_vol") - F.col("_vol")), "_vol").alias("volume_change"))
    rules = [
        ("accuracy_drop", F.col("acc_drop") > acc_drop_limit, 40),
        ("latency_increase", F.col("latency_increase") > latency_limit, 20),
        ("positive_rate_shift", F.col("positive_rate_shift") > rate_limit, 30),
        ("volume_anomaly", F.col("volume_change") > volume_limit, 10),
    ]
    total = sum((F.when(F.coalesce(cond, F.lit(False)), F.lit(pts)).otherwise(F.lit(0))
                 for _, cond, pts in rules), F.lit(0))
    reasons = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond, _ in rules]))
    return (j.withColumn("score", F.least(total, F.lit(100)).cast("int"))
            .withColumn("reasons", reasons)
            .withColumn("recommendation",
                        F.when(F.col("score") >= 50, "RETRAIN")
                        .when(F.col("score") >= 25, "MONITOR").otherwise("OK")))


def dashboard(daily: DataFrame, alerts: DataFrame, key: str = "model_id",
              recent_rows: int = 7) -> DataFrame:
    """Last-week means, volume and the alerts active on each model's last day."""
    recent = last_rows(daily, key, "day", recent_rows).groupBy(key).agg(
        F.max("day").alias("last_day"),
        F.avg("accuracy").alias("accuracy_7d_mean"),
        F.avg("f1").alias("f1_7d_mean"),
        F.avg("p95_latency").alias("p95_latency_7d_mean"),
        F.sum("n_predictions").alias("predictions_7d"))
    last_alerts = alerts.select(key, F.col("day").alias("last_day"), "acc_alert", "latency_alert")
    return (recent.join(last_alerts, [key, "last_day"], "left")
            .select(key, "last_day", "accuracy_7d_mean", "f1_7d_mean", "p95_latency_7d_mean",
                    "predictions_7d",
                    F.array_compact(F.array(
                        F.when(F.col("acc_alert"), F.lit("ACCURACY_DEGRADATION")),
                        F.when(F.col("latency_alert"), F.lit("HIGH_LATENCY")))).alias("active_alerts")))


def alert_summary(alerts: DataFrame, key: str = "model_id") -> DataFrame:
    """Alert day counts and first alert dates per model."""
    return alerts.groupBy(key).agg(
        F.count_if("acc_alert").alias("n_acc_alert_days"),
        F.count_if("latency_alert").alias("n_latency_alert_days"),
        F.min(F.when(F.col("acc_alert"), F.col("day"))).alias("first_acc_alert"),
        F.min(F.when(F.col("latency_alert"), F.col("day"))).alias("first_latency_alert"))


def class_labels(df: DataFrame, true_col: str = "true_class", pred_col: str = "pred_class") -> DataFrame:
    """Normalised class labels (stripped, lower case); rows without truth dropped."""
    from tidewater.functions.semantics import strip_unicode
    return (df.select("*",
                      F.lower(strip_unicode(true_col)).alias("_t"),
                      F.lower(strip_unicode(pred_col)).alias("_p"))
            .where(F.col("_t").isNotNull()))


def class_recall(df: DataFrame) -> DataFrame:
    """Share of correct predictions within each true class."""
    return (class_labels(df).groupBy(F.col("_t").alias("true_class"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg((F.col("_p") == F.col("_t")).cast("double")).alias("recall")))


def confusion_matrix(df: DataFrame) -> DataFrame:
    """Counts per (true, predicted) pair over the observed labels, zero cells
    included, with shares of each true class's rows."""
    lab = class_labels(df)
    # The grid of cells: each true label with the set of predicted ones.
    cells = lab.groupBy(F.col("_t").alias("true_class"), F.col("_p").alias("pred_class")).agg(F.count(F.lit(1)).alias("n"))
    cells = stable(cells)
    preds = [row.pred_class for row in cells.select("pred_class").distinct().collect()]
    grid = cells.select("true_class").distinct().withColumn("pred_class", F.explode(F.array(*map(F.lit, preds)).cast("array<string>")))
    long = grid.where("pred_class is not null").join(cells, ["true_class", "pred_class"], "left").fillna(0, ["n"])
    w = Window.partitionBy("true_class")
    return long.select("true_class", "pred_class", F.col("n").cast("long").alias("n"),
                       safe_div(F.col("n"), F.sum("n").over(w)).alias("row_share"))


def confidence_by_outcome(df: DataFrame) -> DataFrame:
    lab = class_labels(df).select(F.col("_p").alias("pred_class"), (F.col("_p") == F.col("_t")).alias("correct"), "confidence")
    keys = ["pred_class", "correct"]
    out = lab.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("confidence").alias("mean_confidence"))
    out = with_quantiles(out, lab, keys, {"_median": ("confidence", [0.5])})
    return out.select(*keys, "n", "mean_confidence", F.col("_median")[0].alias("median_confidence"))
