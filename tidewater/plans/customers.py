"""Churn features and customer sampling jobs over the subscription accounts.

Copies of an account share customer_id, so dedup shuffles only that key.
Scalers, percentiles and quantile edges are fitted in one aggregate and
applied as literals. Seeded samples, shuffles and splits rank customers by
an md5-based hash with the distributed global position, so the result does
not depend on partitioning and no step puts all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.semantics import nan_to_null, skewness_agg, weekday_monday0
from tidewater.operators import features as fe
from tidewater.operators import ranking as rk
from tidewater.operators.relational import skew_aware_join
from tidewater.session import run_path
from tidewater.sources.tables import read_distinct

SCALED = ["age", "tenure_months", "monthly_charge", "total_charges", "n_support_calls"]
REFERENCE_DATE = "2024-01-01 00:00:00"
SEED = 99


def accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_distinct(spark, tables_dir, "customer_accounts")


def churn_target_rate_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.target_rate(accounts(spark, tables_dir), "plan", "churn")


CHURN_TARGET_RATE_BY_PLAN_SQL = """
SELECT plan, count(*) AS n_customers, avg(churn::DOUBLE) AS churn_rate
FROM (SELECT DISTINCT * FROM customer_accounts) WHERE plan IS NOT NULL GROUP BY plan
"""


def churn_numeric_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max, standard and robust versions of each numeric column."""
    df = accounts(spark, tables_dir)
    stats = fe.fit_scaling(df, SCALED)
    cols = []
    for c in SCALED:
        s = stats[c]
        cols += [fe.minmax(c, s).alias(f"{c}_minmax"), fe.standard(c, s).alias(f"{c}_standard"),
                 fe.robust(c, s).alias(f"{c}_robust")]
    return df.select("customer_id", *cols)


CHURN_NUMERIC_SCALING_SQL = "WITH a AS (SELECT DISTINCT * FROM customer_accounts), s AS (SELECT " + ", ".join(
    f"min({c})::DOUBLE AS {c}_min, max({c})::DOUBLE AS {c}_max, avg({c}) AS {c}_mean, "
    f"stddev_samp({c}) AS {c}_std, quantile_cont({c}::DOUBLE, 0.5) AS {c}_med, "
    f"quantile_cont({c}::DOUBLE, 0.25) AS {c}_q1, quantile_cont({c}::DOUBLE, 0.75) AS {c}_q3"
    for c in SCALED) + " FROM a) SELECT customer_id, " + ", ".join(
    f"({c} - {c}_min) / nullif({c}_max - {c}_min, 0) AS {c}_minmax, "
    f"({c} - {c}_mean) / nullif({c}_std, 0) AS {c}_standard, "
    f"({c} - {c}_med) / nullif({c}_q3 - {c}_q1, 0) AS {c}_robust"
    for c in SCALED) + " FROM a, s"


def derived_features(df: DataFrame) -> list[Column]:
    """Ratios, products and flags; the quantile behind ``high_value`` is fitted on ``df``."""
    p75 = fe.fit_quantile(df, "monthly_charge", 0.75)
    total = nan_to_null("total_charges")
    return [
        fe.ratio_floor_one(total, "tenure_months").alias("charge_per_month"),
        fe.ratio_floor_one("n_support_calls", "tenure_months").alias("support_per_month"),
        (F.col("age") * F.col("tenure_months")).alias("age_x_tenure"),
        F.pow(F.col("monthly_charge"), 2).alias("monthly_charge_sq"),
        F.log1p(total).alias("log_total_charges"),
        F.coalesce(F.col("monthly_charge") > F.lit(p75), F.lit(False)).cast("int").alias("high_value"),
        (F.col("tenure_months") > 24).cast("int").alias("veteran"),
        (F.col("n_support_calls") > 5).cast("int").alias("at_risk")]


def churn_derived_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = accounts(spark, tables_dir)
    return df.select("customer_id", *derived_features(df))


CHURN_DERIVED_FEATURES_SQL = """
WITH a AS (SELECT DISTINCT * FROM customer_accounts),
p AS (SELECT quantile_cont(monthly_charge, 0.75) AS p75 FROM a)
SELECT customer_id, total_charges / greatest(tenure_months, 1) AS charge_per_month,
       n_support_calls / greatest(tenure_months, 1) AS support_per_month,
       age * tenure_months AS age_x_tenure, monthly_charge * monthly_charge AS monthly_charge_sq,
       ln(1 + total_charges) AS log_total_charges,
       coalesce(monthly_charge > p75, false)::INTEGER AS high_value,
       (tenure_months > 24)::INTEGER AS veteran, (n_support_calls > 5)::INTEGER AS at_risk
FROM a, p
"""

# Right-closed age bands; age 18 and ages outside get no band.
AGE_EDGES = [18, 30, 45, 60, 75]
AGE_LABELS = ["18-30", "30-45", "45-60", "60-75"]


def churn_rate_by_age_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = accounts(spark, tables_dir)
    binned = df.select(fe.cut("age", AGE_EDGES, AGE_LABELS).alias("age_bin"), "churn")
    rates = fe.target_rate(binned, "age_bin", "churn")
    return rates.select("age_bin", "n_customers", "churn_rate",
                        fe.highest_flag(rates, "churn_rate", "age_bin").alias("is_highest"))


CHURN_RATE_BY_AGE_BIN_SQL = """
WITH a AS (SELECT DISTINCT * FROM customer_accounts),
b AS (SELECT CASE WHEN age > 18 AND age <= 30 THEN '18-30' WHEN age > 30 AND age <= 45 THEN '30-45'
                  WHEN age > 45 AND age <= 60 THEN '45-60' WHEN age > 60 AND age <= 75 THEN '60-75' END
             AS age_bin, churn FROM a),
r AS (SELECT age_bin, count(*) AS n_customers, avg(churn::DOUBLE) AS churn_rate FROM b
      WHERE age_bin IS NOT NULL GROUP BY age_bin)
SELECT *, row_number() OVER (ORDER BY churn_rate DESC, age_bin) = 1 AS is_highest FROM r
"""


def churn_rate_by_tenure_quintile(spark: SparkSession, tables_dir: str, q: int = 5) -> DataFrame:
    """Equal-frequency tenure bins; repeated edges make the job fail."""
    df = accounts(spark, tables_dir)
    edges = fe.fit_quantile_edges(df, "tenure_months", q)
    idx = fe.qcut_index(F.col("tenure_months").cast("double"), edges)
    binned = df.select(idx.alias("_bin"), "churn").where(F.col("_bin").isNotNull())
    rates = binned.groupBy("_bin").agg(F.count(F.lit(1)).alias("n_customers"),
                                       F.avg(F.col("churn").cast("double")).alias("churn_rate"))
    lower = F.element_at(F.array(*[F.lit(e) for e in edges[:-1]]), F.col("_bin") + 1)
    upper = F.element_at(F.array(*[F.lit(e) for e in edges[1:]]), F.col("_bin") + 1)
    return rates.select(
        F.concat(F.lit("Q"), (F.col("_bin") + 1).cast("string")).alias("tenure_bin"),
        lower.alias("lower_edge"), upper.alias("upper_edge"), "n_customers", "churn_rate",
        fe.highest_flag(rates, "churn_rate", "_bin").alias("is_highest"))


CHURN_RATE_BY_TENURE_QUINTILE_SQL = """
WITH a AS (SELECT DISTINCT * FROM customer_accounts),
e AS (SELECT quantile_cont(tenure_months::DOUBLE, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS q FROM a),
b AS (SELECT CASE WHEN tenure_months <= q[2] THEN 1 WHEN tenure_months <= q[3] THEN 2
                  WHEN tenure_months <= q[4] THEN 3 WHEN tenure_months <= q[5] THEN 4 ELSE 5 END AS k,
             churn, q FROM a, e),
r AS (SELECT k, any_value(q) AS q, count(*) AS n_customers, avg(churn::DOUBLE) AS churn_rate FROM b GROUP BY k)
SELECT 'Q' || k AS tenure_bin, q[k] AS lower_edge, q[k + 1] AS upper_edge, n_customers, churn_rate,
       row_number() OVER (ORDER BY churn_rate DESC, k) = 1 AS is_highest
FROM r
"""


def login_features(reference_date: str = REFERENCE_DATE) -> list[Column]:
    """Calendar parts and age of the last login."""
    ref = F.lit(reference_date).cast("timestamp_ntz")
    days = fe.days_between_floor(ref, F.col("last_login"))
    dow = weekday_monday0("last_login")
    return [
        days.alias("days_since_login"),
        F.hour("last_login").alias("login_hour"), dow.alias("login_dayofweek"),
        F.coalesce(dow >= 5, F.lit(False)).cast("int").alias("login_is_weekend"),
        F.when(days.isNull(), F.lit(0)).otherwise(fe.recency_score(days)).cast("int")
        .alias("recency_score")]


def churn_login_features(spark: SparkSession, tables_dir: str,
                         reference_date: str = REFERENCE_DATE) -> DataFrame:
    return accounts(spark, tables_dir).select("customer_id", *login_features(reference_date))


CHURN_LOGIN_FEATURES_SQL = """
WITH a AS (SELECT DISTINCT * FROM customer_accounts),
d AS (SELECT customer_id, last_login,
             floor(epoch_us(TIMESTAMP '2024-01-01 00:00:00' - last_login) / 86400000000)::BIGINT AS days
      FROM a)
SELECT customer_id, days AS days_since_login, hour(last_login)::INTEGER AS login_hour,
       (isodow(last_login) - 1)::INTEGER AS login_dayofweek,
       coalesce(isodow(last_login) >= 6, false)::INTEGER AS login_is_weekend,
       (CASE WHEN days IS NULL THEN 0 WHEN days <= 7 THEN 3 WHEN days <= 30 THEN 2
             WHEN days <= 90 THEN 1 ELSE 0 END)::INTEGER AS recency_score
FROM d
"""


def churn_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total charges over the plan's churn rate; 0 when either is unusable."""
    df = accounts(spark, tables_dir)
    j = with_plan_rate(df)
    total = nan_to_null("total_charges")
    clv = F.when((F.col("plan_target_enc").isNull()) | (F.col("plan_target_enc") == 0)
                 | total.isNull(), F.lit(0.0)).otherwise(total / F.col("plan_target_enc"))
    return j.select("customer_id", "plan_target_enc", clv.alias("clv"))


CHURN_LIFETIME_VALUE_SQL = """
WITH a AS (SELECT DISTINCT * FROM customer_accounts),
r AS (SELECT plan, avg(churn::DOUBLE) AS enc FROM a WHERE plan IS NOT NULL GROUP BY plan)
SELECT customer_id, enc AS plan_target_enc,
       CASE WHEN enc IS NULL OR enc = 0 OR total_charges IS NULL THEN 0.0 ELSE total_charges / enc END AS clv
FROM a LEFT JOIN r USING (plan)
"""


def support_calls_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = accounts(spark, tables_dir)
    x = F.col("n_support_calls").cast("double")
    return df.agg(F.count(x).alias("n"), skewness_agg(x).alias("skew_raw"),
                  skewness_agg(F.log1p(x)).alias("skew_log1p"))


SUPPORT_CALLS_SKEW_SQL = """
WITH a AS (SELECT DISTINCT * FROM customer_accounts)
SELECT count(n_support_calls) AS n,
       CASE WHEN var_pop(n_support_calls) = 0 THEN 0.0 ELSE skewness(n_support_calls::DOUBLE) END AS skew_raw,
       CASE WHEN var_pop(ln(1 + n_support_calls)) = 0 THEN 0.0 ELSE skewness(ln(1 + n_support_calls)) END
         AS skew_log1p
FROM a
"""


def _seeded(spark: SparkSession, tables_dir: str, seed: int) -> DataFrame:
    return rk.seeded_positions(accounts(spark, tables_dir), "customer_id", seed)


SEEDED_RANK_SQL = """
WITH a AS (SELECT DISTINCT * FROM customer_accounts),
h AS (SELECT *, ('0x' || substr(md5('99:' || customer_id::VARCHAR), 1, 8))::BIGINT AS h FROM a)
SELECT *, row_number() OVER (ORDER BY h, customer_id) - 1 AS position FROM h
"""


def seeded_shuffle(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    return _seeded(spark, tables_dir, seed).select("customer_id", "position")


SEEDED_SHUFFLE_SQL = f"SELECT customer_id, position FROM ({SEEDED_RANK_SQL})"


def seeded_sample(spark: SparkSession, tables_dir: str, n: int = 1000,
                  seed: int = SEED) -> DataFrame:
    """Exactly n customers (all if fewer) without replacement."""
    return (_seeded(spark, tables_dir, seed).where(F.col("position") < n)
            .select(*accounts(spark, tables_dir).columns))


SEEDED_SAMPLE_SQL = f"""SELECT customer_id, age, tenure_months, monthly_charge, total_charges,
  n_support_calls, plan, contract, last_login, churn FROM ({SEEDED_RANK_SQL}) WHERE position < 1000"""

SPLITS = [("train", 0.7), ("val", 0.15), ("test", 0.15)]


def reproducible_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded 70/15/15 split; each split is written tagged with its name."""
    positioned = _seeded(spark, tables_dir, seed)
    n = positioned.count()
    labelled = rk.fraction_split(positioned, n, SPLITS).select("customer_id", "split")
    path = run_path(spark, "customer_splits")
    labelled.write.partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("customer_id", "split")


REPRODUCIBLE_SPLIT_SQL = f"""
WITH r AS ({SEEDED_RANK_SQL}), n AS (SELECT count(*) AS n FROM r)
SELECT customer_id, CASE WHEN position < floor(0.7 * n) THEN 'train'
                         WHEN position < floor(0.7 * n) + floor(0.15 * n) THEN 'val' ELSE 'test' END AS split
FROM r, n
"""


# Ordinal codes of the subscription plans, cheapest first.
PLAN_ORDER = {"basic": 0, "standard": 1, "premium": 2}


# Contract terms in sorted order; the first has no column of its own.
CONTRACTS = ["month-to-month", "one-year", "two-year"]


def with_plan_rate(df: DataFrame) -> DataFrame:
    """Adds the churn rate of each customer's plan."""
    rates = fe.target_rate(df, "plan", "churn").select(
        "plan", F.col("churn_rate").alias("plan_target_enc"))
    return skew_aware_join(df, rates, "plan")


def encoded_features(contracts: list[str] = CONTRACTS) -> list[Column]:
    """Ordinal plan code and one column per contract term but the first."""
    code = F.create_map(*[F.lit(x) for kv in PLAN_ORDER.items() for x in kv])
    return [F.try_element_at(code, F.col("plan")).cast("int").alias("plan_ordinal"),
            *[F.coalesce(F.col("contract") == F.lit(v), F.lit(False)).alias(f"contract_{v}") for v in contracts[1:]]]


def churn_categorical_encoding(spark: SparkSession, tables_dir: str,
                               contracts: list[str] = CONTRACTS) -> DataFrame:
    """Ordinal plan code, one-hot contract columns (the first term dropped;
    missing or unlisted terms are all false) and the plan's churn rate per customer."""
    return with_plan_rate(accounts(spark, tables_dir)).select("customer_id", *encoded_features(contracts),
                                                              "plan_target_enc")


CHURN_CATEGORICAL_ENCODING_SQL = """
WITH a AS (SELECT DISTINCT * FROM customer_accounts),
r AS (SELECT plan, avg(churn::DOUBLE) AS enc FROM a WHERE plan IS NOT NULL GROUP BY plan)
SELECT customer_id,
       CAST(CASE plan WHEN 'basic' THEN 0 WHEN 'standard' THEN 1 WHEN 'premium' THEN 2 END AS INTEGER) AS plan_ordinal,
       coalesce(contract = 'one-year', false) AS "contract_one-year",
       coalesce(contract = 'two-year', false) AS "contract_two-year",
       enc AS plan_target_enc
FROM a LEFT JOIN r USING (plan)
"""

# The inputs of the churn model, in the order it takes them.
MODEL_FEATURES = ["plan_ordinal", "plan_target_enc", "contract_one-year", "contract_two-year", "age",
                  "tenure_months", "monthly_charge", "charge_per_month", "support_per_month", "log_total_charges",
                  "high_value", "veteran", "at_risk", "days_since_login", "login_is_weekend"]


def churn_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The churn model's inputs and label per customer, all as doubles but the
    label; missing values stay missing."""
    df = accounts(spark, tables_dir)
    wide = with_plan_rate(df).select("*", *encoded_features(), *derived_features(df), *login_features())
    return wide.select("customer_id", *[nan_to_null(F.col(f"`{c}`").cast("double")).alias(c) for c in MODEL_FEATURES],
                       "churn")


CHURN_FEATURE_MATRIX_SQL = f"""
SELECT customer_id, {", ".join(f'CAST("{c}" AS DOUBLE) AS "{c}"' for c in MODEL_FEATURES)}, churn
FROM (SELECT DISTINCT customer_id, age, tenure_months, monthly_charge, churn FROM customer_accounts)
JOIN ({CHURN_CATEGORICAL_ENCODING_SQL}) USING (customer_id)
JOIN ({CHURN_DERIVED_FEATURES_SQL}) USING (customer_id)
JOIN ({CHURN_LOGIN_FEATURES_SQL}) USING (customer_id)
"""


def churn_matrix_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last check before training: customers, share that churned and
    missing inputs over the whole feature matrix."""
    missing = sum((F.col(f"`{c}`").isNull().cast("long") for c in MODEL_FEATURES), F.lit(0))
    return churn_feature_matrix(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("churn").cast("double")).alias("churn_share"),
        F.coalesce(F.sum(missing), F.lit(0)).alias("n_missing"))


CHURN_MATRIX_SUMMARY_SQL = f"""
SELECT count(*) AS n_rows, avg(churn::DOUBLE) AS churn_share,
       CAST({" + ".join(f'count(*) - count("{c}")' for c in MODEL_FEATURES)} AS BIGINT) AS n_missing
FROM ({CHURN_FEATURE_MATRIX_SQL})
"""
