"""Jobs that order, cut, widen and combine whole tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.semantics import nan_to_null
from tidewater.operators.ranking import global_positions
from tidewater.operators.relational import join_with_suffixes
from tidewater.session import run_path
from tidewater.sources.tables import read_distinct, read_table


def latency_stack_unstack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean latency per model and day, written with one column per environment
    and brought back to one row per environment.

    The environments name the columns of the wide table, so their list comes
    to the driver. Columns are numbered, as names that differ only in case
    would clash; each column's comment holds the exact environment.
    """
    reports = read_distinct(spark, tables_dir, "serving_stats", [
        "instance_id", "window_start", "model", "env", "latency_ms"])
    means = reports.groupBy("model", F.to_date("window_start").alias("day"), "env").agg(
        F.avg(nan_to_null("latency_ms")).alias("mean_latency"))
    envs = [row.env for row in read_table(spark, tables_dir, "serving_stats").select("env").distinct().orderBy("env").collect()]
    names = [f"latency_{i}_" + re.sub(r"\W+", "_", env or "") for i, env in enumerate(envs)]
    cells = [F.max(F.when(F.col("env").eqNullSafe(F.lit(env)), F.col("mean_latency"))).alias(name, metadata={"comment": env or ""})
             for env, name in zip(envs, names)]
    if not cells:
        return means
    path = run_path(spark, "latency_by_env")
    means.groupBy("model", "day").agg(*cells).write.parquet(path)
    back = F.array(*[F.struct(F.lit(env).cast("string").alias("env"), F.col(name).alias("mean_latency"))
                     for env, name in zip(envs, names)])
    return spark.read.parquet(path).select("model", "day", F.inline(back)).where("mean_latency is not null")


LATENCY_STACK_UNSTACK_SQL = """
WITH s AS (SELECT DISTINCT instance_id, window_start, model, env, latency_ms FROM serving_stats)
SELECT model, window_start::DATE AS day, env, avg(latency_ms) AS mean_latency
FROM s WHERE latency_ms IS NOT NULL AND NOT isnan(latency_ms) GROUP BY ALL
"""


def customer_value_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by total charges, highest first, missing charges last, written in that order."""
    charges = read_distinct(spark, tables_dir, "customer_accounts", ["customer_id", "total_charges"])
    charges = charges.withColumn("total_charges", nan_to_null("total_charges"))
    ranked = global_positions(charges, [F.col("total_charges").desc_nulls_last(), F.col("customer_id").asc()])
    path = run_path(spark, "customers_by_value")
    ranked.select((F.col("position") + 1).alias("position"), "customer_id", "total_charges").write.parquet(path)
    return spark.read.parquet(path)


CUSTOMER_VALUE_RANKING_SQL = """
WITH c AS (SELECT DISTINCT customer_id, CASE WHEN NOT isnan(total_charges) THEN total_charges END AS total_charges
           FROM customer_accounts)
SELECT row_number() OVER (ORDER BY total_charges DESC NULLS LAST, customer_id) AS position, customer_id, total_charges
FROM c
"""


def loan_key_range_extract(spark: SparkSession, tables_dir: str, first_id: str = "L0000000101",
                           last_id: str = "L0000000400", first_column: str = "applicant_age",
                           last_column: str = "purpose") -> DataFrame:
    """Applications in a range of loan ids with a range of columns, ends included."""
    loans = read_table(spark, tables_dir, "loan_applications")
    names = loans.columns
    chosen = names[names.index(first_column):names.index(last_column) + 1]
    return loans.where(F.col("loan_id").between(first_id, last_id)).select(
        "loan_id", *[name for name in chosen if name != "loan_id"])


LOAN_KEY_RANGE_EXTRACT_SQL = """
SELECT loan_id, applicant_age, annual_income, credit_score, loan_amount, term_months, purpose
FROM loan_applications WHERE loan_id BETWEEN 'L0000000101' AND 'L0000000400'
"""


def profile_account_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer with the profile of the same id, if there is one."""
    return join_with_suffixes(read_distinct(spark, tables_dir, "user_profiles"),
                              read_distinct(spark, tables_dir, "customer_accounts"),
                              "user_id", "customer_id", "right", ("_profile", "_account"))


PROFILE_ACCOUNT_MERGE_SQL = """
WITH p AS (SELECT DISTINCT * FROM user_profiles), c AS (SELECT DISTINCT * FROM customer_accounts)
SELECT p.user_id, p.name, p.age AS age_profile, p.income, p.score, p.city, p.category, p.tier, p.joined_date,
       p.salary_str, c.customer_id, c.age AS age_account, c.tenure_months, c.monthly_charge, c.total_charges,
       c.n_support_calls, c.plan, c.contract, c.last_login, c.churn
FROM c LEFT JOIN p ON p.user_id = c.customer_id
"""
