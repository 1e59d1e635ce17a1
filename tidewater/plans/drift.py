"""Drift and profiling jobs over the prediction log.

Reference and current samples are date ranges of the deduplicated log, as
half-open ranges on served_at. Parquet keeps no usable statistics for zone-less
timestamps, so a filter skips data only where the log is partitioned by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.semantics import nan_to_null, round_half_even, week_end_sunday
from tidewater.operators import drift as dr
from tidewater.operators.quantiles import fit_quantiles
from tidewater.plans.monitoring import prediction_log

FEATURES = ["feature_age", "feature_income", "pred_score", "latency_ms"]
WEEKLY_FEATURES = ["feature_age", "feature_income", "pred_score"]
REFERENCE_END = "2024-01-31"     # reference: served_at dates up to 2024-01-30
CURRENT_START = "2024-03-01"
WEEKLY_FIRST_LABEL = "2024-02-01"
WEEKLY_MIN_ROWS = 100


def samples(spark: SparkSession, tables_dir: str, features=FEATURES) -> tuple[DataFrame, DataFrame]:
    log = prediction_log(spark, tables_dir, ["served_at", *features])
    ref = log.where(F.col("served_at") < F.lit(REFERENCE_END).cast("timestamp_ntz"))
    cur = log.where(F.col("served_at") >= F.lit(CURRENT_START).cast("timestamp_ntz"))
    return dr.to_long(ref, features), dr.to_long(cur, features)


def monitored(spark: SparkSession, features=FEATURES) -> DataFrame:
    """One row per monitored feature, whether or not it has values."""
    return spark.createDataFrame([(f,) for f in features], "feature string")


def psi_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    ref, cur = samples(spark, tables_dir)
    return dr.psi(ref, cur, monitored(spark)).select("feature", "n_ref", "n_cur", "n_bins", "psi")


_SAMPLES_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {f} AS value, CAST(served_at AS DATE) AS day FROM log "
    f"WHERE {f} IS NOT NULL AND NOT isnan({f})" for f in FEATURES)

PSI_DRIFT_SQL = f"""
WITH log AS (SELECT DISTINCT * FROM prediction_log),
s AS ({_SAMPLES_SQL}),
ref AS (SELECT feature, value FROM s WHERE day <= DATE '2024-01-30'),
cur AS (SELECT feature, value FROM s WHERE day >= DATE '2024-03-01'),
e AS (SELECT feature, list_distinct(quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])) AS raw,
             count(*) AS n_ref FROM ref GROUP BY feature),
e2 AS (SELECT feature, n_ref, list_sort(raw) AS edges, len(list_sort(raw)) - 1 AS n_bins FROM e),
bins AS (SELECT feature, n_ref, edges, n_bins, unnest(range(n_bins)) AS bin FROM e2),
nc AS (SELECT feature, count(*) AS n_cur FROM cur GROUP BY feature),
rb AS (SELECT r.feature, CASE WHEN value > edges[-1] OR value < edges[1] THEN NULL
              ELSE least(len(list_filter(edges, lambda x: x <= value)) - 1, n_bins - 1) END AS bin
       FROM ref r JOIN e2 USING (feature)),
cb AS (SELECT c.feature, CASE WHEN value > edges[-1] OR value < edges[1] THEN NULL
              ELSE least(len(list_filter(edges, lambda x: x <= value)) - 1, n_bins - 1) END AS bin
       FROM cur c JOIN e2 USING (feature)),
rc AS (SELECT feature, bin, count(*) AS k FROM rb WHERE bin IS NOT NULL GROUP BY ALL),
cc AS (SELECT feature, bin, count(*) AS k FROM cb WHERE bin IS NOT NULL GROUP BY ALL),
t AS (SELECT b.feature, b.n_ref, nc.n_cur, b.n_bins,
             coalesce(rc.k, 0)::DOUBLE / b.n_ref + 1e-6 AS rs, coalesce(cc.k, 0)::DOUBLE / nc.n_cur + 1e-6 AS cs
      FROM bins b JOIN nc USING (feature) LEFT JOIN rc USING (feature, bin) LEFT JOIN cc USING (feature, bin))
SELECT feature, n_ref, n_cur, CAST(n_bins AS INTEGER) AS n_bins, sum((cs - rs) * ln(cs / rs)) AS psi
FROM t GROUP BY feature, n_ref, n_cur, n_bins
"""


def ks_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    ref, cur = samples(spark, tables_dir)
    found = monitored(spark).join(dr.ks_interpolated(ref, cur), "feature", "left").fillna(0, ["n_ref", "n_cur"])
    return found.select("feature", "n_ref", "n_cur", "ks")


def drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    ref, cur = samples(spark, tables_dir)
    p = dr.psi(ref, cur, monitored(spark)).select("feature", "psi")
    k = dr.ks_interpolated(ref, cur).select("feature", "ks")
    return (p.join(k, "feature", "left")
            .select("feature", "psi", "ks", dr.drift_status(F.col("psi")).alias("status")))


def mean_shift_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    ref, cur = samples(spark, tables_dir)
    return dr.mean_shift(ref, cur, monitored(spark))


MEAN_SHIFT_ALERT_SQL = f"""
WITH log AS (SELECT DISTINCT * FROM prediction_log),
s AS ({_SAMPLES_SQL}),
r AS (SELECT feature, avg(value) AS mean_ref, stddev_pop(value) AS std_ref FROM s
      WHERE day <= DATE '2024-01-30' GROUP BY feature),
c AS (SELECT feature, avg(value) AS mean_cur FROM s WHERE day >= DATE '2024-03-01' GROUP BY feature)
SELECT feature, mean_ref, mean_cur, std_ref,
       CASE WHEN std_ref <> 0 THEN abs(mean_cur - mean_ref) / std_ref END AS shift,
       coalesce(abs(mean_cur - mean_ref) / nullif(std_ref, 0) > 0.5, false) AS alert
FROM r JOIN c USING (feature)
"""


def weekly_drift(log: DataFrame, features=WEEKLY_FEATURES) -> DataFrame:
    """PSI per Sunday-labelled week and feature against the reference period."""
    ref = dr.to_long(log.where(F.col("served_at") < F.lit(REFERENCE_END).cast("timestamp_ntz")),
                     features)
    weeks = log.withColumn("week_end", week_end_sunday("served_at"))
    sizes = weeks.groupBy("week_end").agg(F.count(F.lit(1)).alias("n_rows"))
    keep = sizes.where((F.col("n_rows") >= WEEKLY_MIN_ROWS)
                       & (F.col("week_end") >= F.lit(WEEKLY_FIRST_LABEL).cast("date")))
    cur = dr.to_long(weeks.join(F.broadcast(keep.select("week_end")), "week_end"), features,
                     keep=["week_end"])
    wanted = keep.select("week_end", F.explode(F.array(*map(F.lit, features))).alias("feature"))
    scores = dr.psi(ref, cur, wanted)
    return (scores.join(keep, "week_end")
            .select("week_end", "feature", "n_rows", "psi",
                    dr.drift_status(F.col("psi")).alias("status")))


def weekly_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_drift(prediction_log(spark, tables_dir, ["served_at", *WEEKLY_FEATURES]))


PROFILE_COLUMNS = ["feature_age", "feature_income", "pred_score", "true_label", "latency_ms"]


def profile(df: DataFrame, cols: list[str], digits: int = 3) -> DataFrame:
    """Type, nulls, distinct values and numeric summary per column.

    Moments, extremes and quartiles of every column come from one aggregate;
    exact distinct counts come from one distinct over long-form
    (column, value) pairs, so the distinct counting does not multiply the
    other aggregates through an Expand.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    quartiles = fit_quantiles(clean, {c: [0.25, 0.5, 0.75] for c in cols})
    entries = []
    for c in cols:
        x = F.col(c)
        n = F.count(x)
        nd = n.cast("double")
        skew = (F.when(nd < 3, F.lit(None).cast("double")).when(F.var_pop(x) == 0, F.lit(0.0))
                .otherwise(F.sqrt(nd * (nd - 1)) / (nd - 2) * F.skewness(x)))
        entries.append(F.struct(
            F.lit(c).alias("column"), F.lit(types[c]).alias("dtype"),
            F.count(F.lit(1)).alias("_rows"), (F.count(F.lit(1)) - n).alias("n_null"),
            F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
            F.array(*map(F.lit, quartiles[c] or [None] * 3)).cast("array<double>").alias("_q"),
            F.max(x).alias("max"), skew.alias("skew")))
    stats = clean.agg(F.array(*entries).alias("_e")).select(F.inline("_e"))
    pairs = clean.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in cols])).alias("_p")
    ).select("_p.*").where(F.col("v").isNotNull())
    uniques = pairs.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("n_unique"))
    j = stats.join(uniques, "column", "left").withColumn(
        "n_unique", F.coalesce("n_unique", F.lit(0)).cast("long"))
    out = j.select("column", "dtype", "n_null",
                   (F.col("n_null") * 100.0 / F.col("_rows")).alias("null_pct"), "n_unique",
                   (F.col("n_unique") * 100.0 / F.col("_rows")).alias("unique_pct"), "mean",
                   "std", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"),
                   F.col("_q")[2].alias("p75"), "max", "skew")
    for c in ["null_pct", "unique_pct", "mean", "std", "min", "p25", "median", "p75", "max", "skew"]:
        out = out.withColumn(c, round_half_even(c, digits))
    return out


def prediction_log_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile(prediction_log(spark, tables_dir, PROFILE_COLUMNS), PROFILE_COLUMNS)


PREDICTION_LOG_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", '{'bigint' if c == 'true_label' else 'double'}' AS dtype,
  count(*) - count(x) AS n_null, round_even(100.0 * (count(*) - count(x)) / count(*), 3) AS null_pct,
  count(DISTINCT x) AS n_unique, round_even(100.0 * count(DISTINCT x) / count(*), 3) AS unique_pct,
  round_even(avg(x), 3) AS mean, round_even(stddev_samp(x), 3) AS std, round_even(min(x), 3) AS min,
  round_even(quantile_cont(x, 0.25), 3) AS p25, round_even(quantile_cont(x, 0.5), 3) AS median,
  round_even(quantile_cont(x, 0.75), 3) AS p75, round_even(max(x), 3) AS max,
  round_even(CASE WHEN count(x) < 3 THEN NULL WHEN var_pop(x) = 0 THEN 0.0 ELSE skewness(x) END, 3) AS skew
  FROM (SELECT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS x
        FROM (SELECT DISTINCT * FROM prediction_log))"""
    for c in PROFILE_COLUMNS)
