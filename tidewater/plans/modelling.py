"""Jobs around the training and judging of models: training rows with the
history known at the time, ranking quality of scores, and sparse products.

One user or model may hold a large share of all rows. Running figures are
therefore taken over range buckets of the order, never over a window that
holds a whole user or model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import matrices
from tidewater.operators.ranking import running_figures
from tidewater.session import run_path
from tidewater.sources.tables import read_distinct, read_table


def request_history_features(spark: SparkSession, tables_dir: str, hours: int = 168) -> DataFrame:
    """Labelled requests with their user's events strictly before the request.

    Every request puts two marks on its user's time line of events: where it
    was served and where its period starts. A count over the period is the
    difference of the running counts at both, so no request meets its events
    one by one. Marks come before events of the same instant.
    """
    requests = read_distinct(spark, tables_dir, "prediction_log", [
        "request_id", "model_id", "user_id", "served_at", "true_label"]).where("true_label is not null")
    events = read_distinct(spark, tables_dir, "user_events", ["event_id", "user_id", "event", "amount", "event_ts"])
    period = F.make_dt_interval(hours=F.lit(hours))
    marks = requests.select("user_id", "request_id", F.explode(F.array(
        F.struct(F.col("served_at").alias("at"), F.lit(1).alias("sign")),
        F.struct((F.col("served_at") - period).alias("at"), F.lit(-1).alias("sign")))).alias("_m")).select(
        "user_id", "request_id", "_m.at", "_m.sign")
    line = events.select(
        "user_id", F.col("event_ts").alias("at"), F.lit(1).alias("is_event"), F.lit(1).alias("events"),
        F.when(F.col("event") == "purchase", 1).otherwise(0).alias("purchases"),
        F.coalesce("amount", F.lit(0)).alias("spend"), F.col("event_ts").alias("latest"))
    line = line.unionByName(marks.withColumn("is_event", F.lit(0)), allowMissingColumns=True)
    line = line.where("user_id is not null and at is not null")
    running = running_figures(line, ["at", "is_event"], ["events", "purchases", "spend"], ["latest"], ["user_id"])
    over_period = lambda name: F.sum(F.col("sign") * F.col(f"{name}_running"))
    history = running.where("is_event = 0").groupBy("request_id").agg(
        over_period("events").alias("events"), over_period("purchases").alias("purchases"),
        over_period("spend").alias("spend"), F.max("latest_running").alias("last_event_ts"))
    none = F.lit(0).cast("long")
    path = run_path(spark, "request_history")
    requests.join(history, "request_id", "left").select(
        "request_id", "model_id", "user_id", "served_at", "true_label", F.coalesce("events", none).alias("n_events_7d"),
        F.coalesce("purchases", none).alias("n_purchases_7d"), F.coalesce("spend", none).alias("net_spend_7d"),
        "last_event_ts").write.parquet(path)
    return spark.read.parquet(path)


REQUEST_HISTORY_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT request_id, model_id, user_id, served_at, true_label
           FROM prediction_log WHERE true_label IS NOT NULL),
     e AS (SELECT DISTINCT event_id, user_id, event, amount, event_ts FROM user_events)
SELECT r.request_id, r.model_id, r.user_id, r.served_at, r.true_label,
       count(event_ts) FILTER (event_ts >= served_at - INTERVAL 168 HOUR) AS n_events_7d,
       count(event_ts) FILTER (event_ts >= served_at - INTERVAL 168 HOUR AND event = 'purchase') AS n_purchases_7d,
       coalesce(sum(amount) FILTER (event_ts >= served_at - INTERVAL 168 HOUR), 0)::BIGINT AS net_spend_7d,
       max(event_ts) AS last_event_ts
FROM r LEFT JOIN e ON e.user_id = r.user_id AND e.event_ts < r.served_at
GROUP BY ALL
"""


def model_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve of each model version.

    Requests are counted per distinct score first. Each score's positives
    then beat all negatives with lower scores and half of those with the same.
    """
    log = read_distinct(spark, tables_dir, "prediction_log", [
        "request_id", "model_id", "model_version", "true_label", "pred_score"])
    log = log.where("true_label in (0, 1) and pred_score is not null and not isnan(pred_score)")
    # A struct is a key even where one of its fields is null.
    scores = log.groupBy(F.struct("model_id", "model_version").alias("model"), "pred_score").agg(
        F.sum("true_label").alias("positive"), F.sum(1 - F.col("true_label")).alias("negative"))
    running = running_figures(scores, ["pred_score"], ["negative"], [], ["model"])
    beaten = F.col("negative_running") - F.col("negative") / 2
    per_model = running.groupBy("model").agg(
        F.sum("positive").alias("n_positive"), F.sum("negative").alias("n_negative"),
        F.sum(F.col("positive") * beaten).alias("won"))
    pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return per_model.select("model.*", "n_positive", "n_negative", F.try_divide("won", pairs).alias("auc"))


# The same share from the ranks of the positives.
MODEL_ROC_AUC_SQL = """
WITH r AS (SELECT DISTINCT request_id, model_id, model_version, true_label, pred_score FROM prediction_log
           WHERE true_label IN (0, 1) AND pred_score IS NOT NULL AND NOT isnan(pred_score)),
     k AS (SELECT *, rank() OVER (PARTITION BY model_id, model_version ORDER BY pred_score)
                     + (count(*) OVER (PARTITION BY model_id, model_version, pred_score) - 1) / 2.0 AS place FROM r),
     m AS (SELECT model_id, model_version, count(*) FILTER (true_label = 1) AS n_positive,
                  count(*) FILTER (true_label = 0) AS n_negative, sum(place) FILTER (true_label = 1) AS places
           FROM k GROUP BY ALL)
SELECT model_id, model_version, n_positive, n_negative,
       CASE WHEN n_positive > 0 AND n_negative > 0
            THEN (places - n_positive * (n_positive + 1) / 2.0) / (n_positive * n_negative) END::DOUBLE AS auc
FROM m
"""


def matrix_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse samples times a sparse weight matrix; sums that are not finite are null."""
    samples = read_table(spark, tables_dir, "sparse_samples").select(
        F.col("sample_id").alias("i"), F.col("feature_id").alias("j"), F.col("value").alias("v"))
    weights = read_table(spark, tables_dir, "sparse_weights").select(
        F.col("feature_id").alias("i"), F.col("output_id").alias("j"), F.col("value").alias("v"))
    finite = F.abs("v") < float("inf")  # NaN is larger than infinity
    return matrices.multiply(samples, weights).select(
        F.col("i").alias("sample_id"), F.col("j").alias("output_id"), F.when(finite, F.col("v")).alias("value"))


MATRIX_PRODUCT_SQL = """
SELECT sample_id, output_id, CASE WHEN isfinite(sum(a.value * b.value)) THEN sum(a.value * b.value) END AS value
FROM sparse_samples a JOIN sparse_weights b USING (feature_id) GROUP BY ALL
"""
