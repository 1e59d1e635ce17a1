"""Entity features and joins across users, events and predictions, plus the
ordered-stream, experiment, feed-health and class-prediction jobs.

Activity is aggregated per user before any join (partial aggregation absorbs
a hot account), so joins see one row per user. Where row-level requests are
joined to profiles, the hot keys are split off and joined through a small
broadcast, and the rest takes an ordinary shuffle join. Global orders (the
event stream, the run timeline) use the distributed position operator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.semantics import nan_to_null
from tidewater.operators import monitoring as mon
from tidewater.operators import ranking as rk
from tidewater.operators.relational import join_with_indicator, key_profile, skew_aware_join
from tidewater.session import run_path
from tidewater.sources.tables import read_distinct, read_table


def _events(spark, tables_dir, columns=None):
    return read_distinct(spark, tables_dir, "user_events", columns)


def _log(spark, tables_dir, columns=None):
    return read_distinct(spark, tables_dir, "prediction_log", columns)


def _profiles(spark, tables_dir, columns=None):
    return read_distinct(spark, tables_dir, "user_profiles", columns)


def user_activity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profiled user: events, purchases, net spend and latest score; written as a table."""
    events = _events(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event") == "purchase").alias("n_purchases"),
        F.sum("amount").alias("spend"))
    score = nan_to_null("pred_score")
    scores = (_log(spark, tables_dir).where(score.isNotNull())
              .groupBy("user_id")
              .agg(F.max_by(score, F.struct("served_at", "request_id")).alias("last_score")))
    users = _profiles(spark, tables_dir, ["user_id", "name", "tier"])
    out = (users.join(events, "user_id", "left").join(scores, "user_id", "left")
           .select("user_id", "name", "tier",
                   F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
                   F.coalesce("n_purchases", F.lit(0)).cast("long").alias("n_purchases"),
                   F.coalesce("spend", F.lit(0)).cast("long").alias("spend"),
                   "last_score"))
    path = run_path(spark, "user_activity_features")
    out.write.parquet(path)
    return spark.read.parquet(path)


USER_ACTIVITY_FEATURES_SQL = """
WITH u AS (SELECT DISTINCT user_id, name, tier FROM user_profiles),
e AS (SELECT user_id, count(*) AS n_events, count(*) FILTER (WHERE event = 'purchase') AS n_purchases,
             sum(amount) AS spend FROM (SELECT DISTINCT * FROM user_events) GROUP BY user_id),
p AS (SELECT user_id, arg_max(pred_score, (served_at, request_id)) AS last_score
      FROM (SELECT DISTINCT * FROM prediction_log) WHERE pred_score IS NOT NULL AND NOT isnan(pred_score)
      GROUP BY user_id)
SELECT u.user_id, name, tier, coalesce(n_events, 0) AS n_events, coalesce(n_purchases, 0) AS n_purchases,
       coalesce(spend, 0)::BIGINT AS spend, last_score
FROM u LEFT JOIN e USING (user_id) LEFT JOIN p USING (user_id)
"""


def prediction_enrichment(spark: SparkSession, tables_dir: str, hot_share: float = 0.01) -> DataFrame:
    """Each scored request with its user's tier, city and category."""
    log = _log(spark, tables_dir).select(
        "request_id", "served_at", "model_id", "user_id", nan_to_null("pred_score").alias("pred_score"))
    users = _profiles(spark, tables_dir, ["user_id", "tier", "city", "category"])
    j = skew_aware_join(log, users, "user_id", "left", hot_share)
    return j.select("request_id", "served_at", "model_id", "user_id", "pred_score", "tier", "city",
                    "category")


PREDICTION_ENRICHMENT_SQL = """
WITH l AS (SELECT DISTINCT request_id, served_at, model_id, user_id,
                  CASE WHEN isnan(pred_score) THEN NULL ELSE pred_score END AS pred_score FROM prediction_log),
u AS (SELECT DISTINCT user_id, tier, city, category FROM user_profiles)
SELECT l.*, tier, city, category FROM l LEFT JOIN u USING (user_id)
"""


def profile_prediction_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    left = read_table(spark, tables_dir, "user_profiles").select("user_id").distinct()
    right = read_table(spark, tables_dir, "prediction_log").select("user_id").distinct()
    sides = join_with_indicator(left, right, ["user_id"], "side").groupBy("side").agg(
        F.count(F.lit(1)).alias("n_keys"))
    w = Window.partitionBy()  # three rows at most
    both = F.sum(F.when(F.col("side") == "both", F.col("n_keys"))).over(w)
    left_only = F.sum(F.when(F.col("side") == "left_only", F.col("n_keys"))).over(w)
    return sides.select("side", "n_keys",
                        F.try_divide(F.lit(100.0) * F.coalesce(both, F.lit(0)),
                                     F.coalesce(both, F.lit(0)) + F.coalesce(left_only, F.lit(0))).alias("coverage_pct"))


PROFILE_PREDICTION_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT user_id FROM user_profiles), r AS (SELECT DISTINCT user_id FROM prediction_log),
j AS (SELECT CASE WHEN l.user_id IS NOT NULL AND r.user_id IS NOT NULL THEN 'both'
                  WHEN l.user_id IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS side
      FROM l FULL JOIN r ON l.user_id = r.user_id),
c AS (SELECT side, count(*) AS n_keys FROM j GROUP BY side)
SELECT side, n_keys, 100.0 * coalesce((SELECT n_keys FROM c WHERE side = 'both'), 0)
       / (coalesce((SELECT n_keys FROM c WHERE side = 'both'), 0)
          + coalesce((SELECT n_keys FROM c WHERE side = 'left_only'), 0)) AS coverage_pct
FROM c
"""


def join_key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    left = key_profile(read_table(spark, tables_dir, "user_profiles"), "user_id")
    right = key_profile(read_table(spark, tables_dir, "prediction_log"), "user_id")
    sides = (left.select(F.lit("left").alias("side"), "*")
             .unionByName(right.select(F.lit("right").alias("side"), "*")))
    w = Window.partitionBy()  # two rows
    lmany = F.max(F.when(F.col("side") == "left", F.col("max_rows_per_key") > 1)).over(w)
    rmany = F.max(F.when(F.col("side") == "right", F.col("max_rows_per_key") > 1)).over(w)
    rel = (F.when(lmany & rmany, "many:many").when(lmany, "many:1")
           .when(rmany, "1:many").otherwise("1:1"))
    return sides.select("side", "n_rows", "n_keys", "max_rows_per_key", "hot_key", rel.alias("relationship"))


JOIN_KEY_CARDINALITY_SQL = """
WITH lc AS (SELECT user_id, count(*) AS n FROM user_profiles WHERE user_id IS NOT NULL GROUP BY user_id),
rc AS (SELECT user_id, count(*) AS n FROM prediction_log WHERE user_id IS NOT NULL GROUP BY user_id),
s AS (SELECT 'left' AS side, sum(n)::BIGINT AS n_rows, count(*) AS n_keys, max(n) AS max_rows_per_key,
             arg_min(user_id, (-n, user_id)) AS hot_key FROM lc
      UNION ALL
      SELECT 'right', sum(n)::BIGINT, count(*), max(n), arg_min(user_id, (-n, user_id)) FROM rc)
SELECT *, CASE WHEN (SELECT max_rows_per_key FROM s WHERE side = 'left') > 1
                AND (SELECT max_rows_per_key FROM s WHERE side = 'right') > 1 THEN 'many:many'
               WHEN (SELECT max_rows_per_key FROM s WHERE side = 'left') > 1 THEN 'many:1'
               WHEN (SELECT max_rows_per_key FROM s WHERE side = 'right') > 1 THEN '1:many'
               ELSE '1:1' END AS relationship
FROM s
"""


def user_activity_outer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = _events(spark, tables_dir, ["user_id", "event_ts"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.max("event_ts").alias("last_event_ts"))
    pr = _log(spark, tables_dir, ["user_id", "served_at"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_predictions"), F.max("served_at").alias("last_served_at"))
    return ev.join(pr, "user_id", "full").select("user_id", "n_events", "last_event_ts",
                                                 "n_predictions", "last_served_at")


USER_ACTIVITY_OUTER_JOIN_SQL = """
WITH e AS (SELECT user_id, count(*) AS n_events, max(event_ts) AS last_event_ts
           FROM (SELECT DISTINCT * FROM user_events) GROUP BY user_id),
p AS (SELECT user_id, count(*) AS n_predictions, max(served_at) AS last_served_at
      FROM (SELECT DISTINCT * FROM prediction_log) GROUP BY user_id)
SELECT coalesce(e.user_id, p.user_id) AS user_id, n_events, last_event_ts, n_predictions, last_served_at
FROM e FULL JOIN p ON e.user_id = p.user_id
"""

# ---------------------------------------------------------------- event stream

EVENT_ORDER = ["event_ts", "event_id"]


def event_position_slice(spark: SparkSession, tables_dir: str, head: int = 5,
                         slice_range: tuple[int, int] = (100, 110), tail: int = 5) -> DataFrame:
    """Rows at given positions of the time-ordered stream, and its first and last rows.

    Only a bounded number of rows is wanted, so each part is a top-k
    (``orderBy(...).limit(k)`` plans as a per-task bounded heap), not a
    global ranking of the whole stream; the tail's positions come from the
    row count.
    """
    ev = _events(spark, tables_dir)
    cols = ["event_id", "user_id", "event", "amount", "event_ts"]
    lo, hi = slice_range
    front_k = max(head, hi)
    w = Window.orderBy(*EVENT_ORDER)           # over at most front_k rows
    front = (ev.orderBy(*EVENT_ORDER).limit(front_k)
             .withColumn("position", (F.row_number().over(w) - 1).cast("long")))
    n = ev.count()
    wt = Window.orderBy(F.col("event_ts").desc(), F.col("event_id").desc())   # over tail rows
    back = (ev.orderBy(F.col("event_ts").desc(), F.col("event_id").desc()).limit(tail)
            .withColumn("position", (F.lit(n) - F.row_number().over(wt)).cast("long")))
    parts = [front.where(F.col("position") < head).withColumn("part", F.lit("head")),
             front.where((F.col("position") >= lo) & (F.col("position") < hi))
             .withColumn("part", F.lit("slice")),
             back.withColumn("part", F.lit("tail"))]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("part", "position", *cols)


EVENT_POSITION_SLICE_SQL = """
WITH e AS (SELECT *, row_number() OVER (ORDER BY event_ts, event_id) - 1 AS position
           FROM (SELECT DISTINCT * FROM user_events)),
n AS (SELECT count(*) AS n FROM e)
SELECT 'head' AS part, position, event_id, user_id, event, amount, event_ts FROM e WHERE position < 5
UNION ALL SELECT 'slice', position, event_id, user_id, event, amount, event_ts FROM e WHERE position BETWEEN 100 AND 109
UNION ALL SELECT 'tail', position, event_id, user_id, event, amount, event_ts FROM e, n WHERE position >= n - 5
"""


def running_event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running sum and mean of amounts over the whole time-ordered stream."""
    ev = _events(spark, tables_dir).select(
        "event_id", "event_ts", "amount",
        F.coalesce("amount", F.lit(0)).cast("long").alias("_amt"),
        F.col("amount").isNotNull().cast("long").alias("_has"))
    run = rk.running_sums(ev, EVENT_ORDER, ["_amt", "_has"])
    return run.select("event_id", "event_ts", "amount",
                      F.col("_amt_running").cast("long").alias("running_amount"),
                      F.when(F.col("_has_running") > 0,
                             F.col("_amt_running") / F.col("_has_running")).alias("running_mean"))


RUNNING_EVENT_TOTALS_SQL = """
SELECT event_id, event_ts, amount,
       coalesce(sum(amount) OVER w, 0)::BIGINT AS running_amount, avg(amount) OVER w AS running_mean
FROM (SELECT DISTINCT * FROM user_events)
WINDOW w AS (ORDER BY event_ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# ---------------------------------------------------------------- experiments

RUN_ORDER = ["started_at", "run_id"]


def _runs(spark, tables_dir):
    return read_table(spark, tables_dir, "experiment_runs")


def ordered_time_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    pos = rk.global_positions(_runs(spark, tables_dir), RUN_ORDER)
    n = pos.count()
    return rk.cumulative_split(pos, n, [("train", 0.6), ("val", 0.8), ("test", 1.0)]).select(
        "run_id", "split")


ORDERED_TIME_SPLIT_SQL = """
WITH r AS (SELECT run_id, row_number() OVER (ORDER BY started_at, run_id) - 1 AS p FROM experiment_runs),
n AS (SELECT count(*) AS n FROM r)
SELECT run_id, CASE WHEN p < floor(0.6 * n) THEN 'train' WHEN p < floor(0.8 * n) THEN 'val' ELSE 'test' END AS split
FROM r, n
"""


def contiguous_shards(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    pos = rk.global_positions(_runs(spark, tables_dir), RUN_ORDER)
    n = pos.count()
    return pos.select("run_id", rk.shard_of(F.col("position"), n, k).alias("shard"))


def experiment_overfit_flags(spark: SparkSession, tables_dir: str, ratio: float = 1.1) -> DataFrame:
    r = _runs(spark, tables_dir)
    val, train = nan_to_null("val_loss"), nan_to_null("train_loss")
    return r.select("run_id", "train_loss", "val_loss",
                    F.coalesce(val > F.lit(ratio) * train, F.lit(False)).alias("overfit"))


EXPERIMENT_OVERFIT_FLAGS_SQL = """
SELECT run_id, train_loss, val_loss, coalesce(val_loss > 1.1 * train_loss, false) AS overfit FROM experiment_runs
"""


def top_runs_by_val_loss(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k runs with the lowest validation loss (a top-k report)."""
    top = (_runs(spark, tables_dir).where(nan_to_null("val_loss").isNotNull())
           .orderBy("val_loss", "run_id").limit(k))
    # At most k rows remain, so the ranking window is tiny.
    w = Window.orderBy("val_loss", "run_id")
    return top.select(F.row_number().over(w).alias("rank"), "run_id", "lr", "val_loss")


TOP_RUNS_BY_VAL_LOSS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY val_loss, run_id) AS INTEGER) AS rank, run_id, lr, val_loss
FROM experiment_runs WHERE val_loss IS NOT NULL ORDER BY val_loss, run_id LIMIT 3
"""

# ---------------------------------------------------------------- feed health


def feed_volume_null_alerts(spark: SparkSession, tables_dir: str, volume_share: float = 0.5,
                            max_null_rate: float = 0.10) -> DataFrame:
    feeds = read_table(spark, tables_dir, "feed_health")
    med = feeds.groupBy("feed").agg(F.median("rows_produced").alias("_expected"))
    j = feeds.join(med, "feed")
    low = j.where(F.col("rows_produced") < F.lit(volume_share) * F.col("_expected")).select(
        "feed", "run_date", F.lit("LOW_VOLUME").alias("alert"),
        F.col("rows_produced").cast("double").alias("value"),
        (F.lit(volume_share) * F.col("_expected")).alias("threshold"))
    nulls = j.where(F.col("null_rate") > max_null_rate).select(
        "feed", "run_date", F.lit("HIGH_NULL_RATE").alias("alert"), F.col("null_rate").alias("value"),
        F.lit(max_null_rate).alias("threshold"))
    return low.unionByName(nulls)


FEED_VOLUME_NULL_ALERTS_SQL = """
WITH m AS (SELECT feed, median(rows_produced) AS e FROM feed_health GROUP BY feed)
SELECT feed, run_date, 'LOW_VOLUME' AS alert, rows_produced::DOUBLE AS value, 0.5 * e AS threshold
FROM feed_health JOIN m USING (feed) WHERE rows_produced < 0.5 * e
UNION ALL
SELECT feed, run_date, 'HIGH_NULL_RATE', null_rate, 0.10 FROM feed_health WHERE null_rate > 0.10
"""


def feed_freshness(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    feeds = read_table(spark, tables_dir, "feed_health")
    latest = feeds.groupBy("feed").agg(F.max("run_date").alias("latest_date"))
    days = F.datediff(F.lit(as_of), F.col("latest_date"))
    return latest.select("feed", "latest_date", days.alias("staleness_days"), (days > 1).alias("stale"))


FEED_FRESHNESS_SQL = """
SELECT feed, max(run_date) AS latest_date, CAST(DATE '2024-03-31' - max(run_date) AS INTEGER) AS staleness_days,
       DATE '2024-03-31' - max(run_date) > 1 AS stale
FROM feed_health GROUP BY feed
"""

# ---------------------------------------------------------------- class predictions


def _classes(spark, tables_dir):
    return read_distinct(spark, tables_dir, "class_predictions")


def class_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.confusion_matrix(_classes(spark, tables_dir))


def class_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.class_recall(_classes(spark, tables_dir))


def class_confidence_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.confidence_by_outcome(_classes(spark, tables_dir))


_LABELS_SQL = f"""
SELECT lower(trim(true_class, ' ' || chr(9) || chr(10) || chr(13) || chr(160))) AS t,
       lower(trim(pred_class, ' ' || chr(9) || chr(10) || chr(13) || chr(160))) AS p, confidence
FROM class_predictions WHERE true_class IS NOT NULL
"""

CLASS_RECALL_SQL = f"""
SELECT t AS true_class, count(*) AS n, avg((p = t)::INT::DOUBLE) AS recall FROM ({_LABELS_SQL}) GROUP BY t
"""

CLASS_CONFUSION_MATRIX_SQL = f"""
WITH l AS ({_LABELS_SQL}),
g AS (SELECT t, p FROM (SELECT DISTINCT t FROM l) CROSS JOIN (SELECT DISTINCT p FROM l)),
c AS (SELECT t, p, count(*) AS n FROM l GROUP BY ALL),
j AS (SELECT g.t, g.p, coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (t, p))
SELECT t AS true_class, p AS pred_class, n, n / sum(n) OVER (PARTITION BY t) AS row_share FROM j
"""

CLASS_CONFIDENCE_BY_OUTCOME_SQL = f"""
SELECT p AS pred_class, p = t AS correct, count(*) AS n, avg(confidence) AS mean_confidence,
       median(confidence) AS median_confidence
FROM ({_LABELS_SQL}) GROUP BY ALL
"""
