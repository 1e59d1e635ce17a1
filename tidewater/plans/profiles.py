"""User-profile jobs: data-quality reports and the cleaning of hand-entered
records.

Copies of a record share user_id, so "identical rows once" is a dedup on that
key. Fitted statistics (medians, fences, means) are single-row aggregates
that come back to the driver as scalars and are applied as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.semantics import guarded_clip, nan_to_null, strip_unicode
from tidewater.operators import cleaning as cl
from tidewater.operators.aggregate import value_shares
from tidewater.operators.relational import case_rules, lookup_keys
from tidewater.session import run_path
from tidewater.sources.tables import read_distinct, read_table

NUMERIC = ["age", "income", "score"]


def profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_profiles")


def distinct_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_distinct(spark, tables_dir, "user_profiles")


def missing_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.missing_report(profiles(spark, tables_dir))


PROFILE_COLUMNS = ["user_id", "name", "age", "income", "score", "city", "category", "tier",
                   "joined_date", "salary_str"]


def _is_missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in NUMERIC else f"({c} IS NULL)"


_ANY_MISSING_SQL = " OR ".join(_is_missing_sql(c) for c in PROFILE_COLUMNS)

MISSING_VALUE_REPORT_SQL = " UNION ALL ".join(
    [f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE {_is_missing_sql(c)}) AS n_missing,
  round_even(100.0 * count(*) FILTER (WHERE {_is_missing_sql(c)}) / count(*), 1) AS pct_missing,
  count(*) FILTER (WHERE {_is_missing_sql(c)}) > 0 AS any_missing,
  count(*) FILTER (WHERE {_is_missing_sql(c)}) = count(*) AS all_missing
  FROM user_profiles""" for c in PROFILE_COLUMNS]
    + [f"""SELECT '*rows_with_any_missing*', count(*) FILTER (WHERE {_ANY_MISSING_SQL}),
  round_even(100.0 * count(*) FILTER (WHERE {_ANY_MISSING_SQL}) / count(*), 1),
  NULL::BOOLEAN, NULL::BOOLEAN FROM user_profiles"""])


def sparse_column_pruning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.drop_sparse_columns(profiles(spark, tables_dir), 0.5)


def cleaning_outlier_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.fence_report(distinct_profiles(spark, tables_dir), NUMERIC)


CLEANING_OUTLIER_FENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM user_profiles) WHERE {c} < q1 - 1.5 * (q3 - q1)) AS n_low,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM user_profiles) WHERE {c} > q3 + 1.5 * (q3 - q1)) AS n_high
  FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3
        FROM (SELECT DISTINCT * FROM user_profiles))"""
    for c in NUMERIC)


def iqr_outlier_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.drop_outside_fences(distinct_profiles(spark, tables_dir), "income")


IQR_OUTLIER_REMOVAL_SQL = """
WITH p AS (SELECT DISTINCT * FROM user_profiles),
q AS (SELECT quantile_cont(income, 0.25) AS q1, quantile_cont(income, 0.75) AS q3 FROM p)
SELECT p.* FROM p, q
WHERE income IS NULL OR income BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""


def income_range_capping(spark: SparkSession, tables_dir: str, lower: float = 0.0,
                         upper: float = 200000.0) -> DataFrame:
    df = profiles(spark, tables_dir)
    income = nan_to_null("income")
    n_out = df.agg(F.count_if((income < lower) | (income > upper))).first()[0]
    return df.select("user_id", "income", guarded_clip(income, lower, upper).alias("income_capped"),
                     F.lit(n_out).cast("long").alias("n_out_of_range"))


INCOME_RANGE_CAPPING_SQL = """
SELECT user_id, income, CASE WHEN income IS NULL THEN NULL ELSE least(greatest(income, 0), 200000) END
         AS income_capped,
       (SELECT count(*) FROM user_profiles WHERE income < 0 OR income > 200000) AS n_out_of_range
FROM user_profiles
"""


def invalid_age_replacement(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = profiles(spark, tables_dir).select("user_id", "age")
    return cl.replace_invalid_with_valid_mean(df, "age", "age_fixed")


INVALID_AGE_REPLACEMENT_SQL = """
SELECT user_id, age, CASE WHEN age < 0 THEN (SELECT avg(age) FROM user_profiles WHERE age > 0) ELSE age END
  AS age_fixed
FROM user_profiles
"""


def type_based_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.impute_by_type(profiles(spark, tables_dir))


TYPE_BASED_IMPUTATION_SQL = """
SELECT user_id, coalesce(name, 'UNKNOWN') AS name,
  coalesce(age, (SELECT median(age) FROM user_profiles)) AS age,
  coalesce(income, (SELECT median(income) FROM user_profiles)) AS income,
  coalesce(score, (SELECT median(score) FROM user_profiles)) AS score,
  coalesce(city, 'UNKNOWN') AS city, coalesce(category, 'UNKNOWN') AS category,
  coalesce(tier, 'UNKNOWN') AS tier, coalesce(joined_date, 'UNKNOWN') AS joined_date,
  coalesce(salary_str, 'UNKNOWN') AS salary_str
FROM user_profiles
"""


def schema_narrowing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.narrowing_report(profiles(spark, tables_dir))


def category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_shares(distinct_profiles(spark, tables_dir), ["category", "tier"])


CATEGORY_SHARES_SQL = """
WITH p AS (SELECT DISTINCT * FROM user_profiles),
l AS (SELECT 'category' AS "column", category AS value FROM p WHERE category IS NOT NULL
      UNION ALL SELECT 'tier', tier FROM p WHERE tier IS NOT NULL),
c AS (SELECT "column", value, count(*) AS n FROM l GROUP BY ALL)
SELECT "column", value, n, n / sum(n) OVER (PARTITION BY "column") AS share,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS INTEGER) AS rank
FROM c
"""


def score_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered rules where later rules win; high scores capped at 100."""
    df = distinct_profiles(spark, tables_dir)
    score = nan_to_null("score")
    segment = case_rules([(score >= 40, "mid"), (score >= 70, "high")], "low")
    capped = F.when(score > 80, F.lit(100.0)).otherwise(score)
    return df.select("user_id", "score", segment.alias("segment"), capped.alias("score_capped"))


SCORE_SEGMENTS_SQL = """
SELECT DISTINCT user_id, score,
  CASE WHEN score >= 70 THEN 'high' WHEN score >= 40 THEN 'mid' ELSE 'low' END AS segment,
  CASE WHEN score > 80 THEN 100.0 ELSE score END AS score_capped
FROM user_profiles
"""

LOOKUP_IDS = [10000000000, 10000000001, 10000000002, 7]


def user_lookup(spark: SparkSession, tables_dir: str, user_ids: list | None = None) -> DataFrame:
    ids = LOOKUP_IDS if user_ids is None else user_ids
    return lookup_keys(distinct_profiles(spark, tables_dir), "user_id", ids)


USER_LOOKUP_SQL = """
SELECT DISTINCT * FROM user_profiles WHERE user_id IN (10000000000, 10000000001, 10000000002, 7)
"""

# City spellings that name the same place, after stripping and lower-casing.
CITY_ALIASES = {"new york": "new_york", "nyc": "new_york",
                "la": "los_angeles", "los angeles": "los_angeles"}
JOINED_DATE_FORMATS = ["yyyy-MM-dd", "MM/dd/yyyy", "yyyy-MM-dd HH:mm:ss"]


def clean_profiles(df: DataFrame) -> DataFrame:
    """The cleaning steps in order; each fit sees the output of the step before."""
    # (1) rows with every column missing, then columns at least half missing
    all_missing = F.lit(True)
    for c in df.columns:
        all_missing = all_missing & cl.missing(df, c)
    declared = df.schema
    df = cl.drop_sparse_columns(df.where(~all_missing), 0.5)
    kept = df.columns
    # (2) fills fitted over all rows, repeats included
    stats = cl.fit_medians(df, [c for c in ("age", "score") if c in kept])
    stats["income"] = df.agg(F.avg(nan_to_null("income"))).first()[0] if "income" in kept else None
    df = df.select(
        *[F.coalesce(nan_to_null(c), F.lit(stats[c])).alias(c) if c in ("age", "score", "income")
          else F.coalesce(F.col(c), F.lit("UNKNOWN")).alias(c) if c in ("category", "city")
          else F.col(c) for c in df.columns])
    # Dropped columns stay in the result, without values.
    df = df.select(*[F.col(f.name) if f.name in kept else F.lit(None).cast(f.dataType).alias(f.name)
                     for f in declared])
    # (3) exact repeats: copies share user_id
    df = df.dropDuplicates(["user_id"])
    # (4) dates and money, (5) integer age, (6) canonical city
    date = F.coalesce(*[F.try_to_timestamp(F.col("joined_date"), F.lit(f)) for f in JOINED_DATE_FORMATS])
    money = F.regexp_replace(strip_unicode("salary_str"), r"[$,]", "")
    city = F.lower(strip_unicode("city"))
    alias = F.create_map(*[F.lit(x) for kv in CITY_ALIASES.items() for x in kv])
    df = df.select(
        "user_id", F.col("age").cast("int").alias("age"), "income", "score", "category",
        F.coalesce(F.try_element_at(alias, city), city).alias("city"),
        money.try_cast("double").alias("salary"),
        F.to_date(date).alias("joined_date"))
    # (7) clip income to fences of the step-6 incomes
    return cl.clip_to_fences(df, "income")


def user_profile_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the profiles and write the cleaned table; returns the written rows."""
    cleaned = clean_profiles(profiles(spark, tables_dir))
    path = run_path(spark, "user_profiles_clean")
    cleaned.write.parquet(path)
    return spark.read.parquet(path)


USER_PROFILE_CLEANING_SQL = """
WITH f AS (
  SELECT user_id, coalesce(age, (SELECT median(age) FROM user_profiles)) AS age,
         coalesce(income, (SELECT avg(income) FROM user_profiles)) AS income,
         coalesce(score, (SELECT median(score) FROM user_profiles)) AS score,
         coalesce(category, 'UNKNOWN') AS category, coalesce(city, 'UNKNOWN') AS city,
         joined_date, salary_str
  FROM user_profiles),
d AS (SELECT DISTINCT * FROM f),
c AS (
  SELECT user_id, CAST(trunc(age) AS INTEGER) AS age, income, score, category,
    CASE lower(trim(city, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)))
      WHEN 'new york' THEN 'new_york' WHEN 'nyc' THEN 'new_york'
      WHEN 'la' THEN 'los_angeles' WHEN 'los angeles' THEN 'los_angeles'
      ELSE lower(trim(city, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160))) END AS city,
    TRY_CAST(regexp_replace(trim(salary_str, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)),
             '[$,]', '', 'g') AS DOUBLE) AS salary,
    coalesce(try_strptime(joined_date, '%Y-%m-%d'), try_strptime(joined_date, '%m/%d/%Y'),
             try_strptime(joined_date, '%Y-%m-%d %H:%M:%S'))::DATE AS joined_date
  FROM d),
q AS (SELECT quantile_cont(income, 0.25) AS q1, quantile_cont(income, 0.75) AS q3 FROM c)
SELECT user_id, age, least(greatest(income, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) AS income,
       score, category, city, salary, joined_date
FROM c, q
"""


def duplicate_row_report(spark: SparkSession, tables_dir: str,
                         names: tuple = ("user_profiles", "prediction_log", "user_events",
                                         "loan_applications")) -> DataFrame:
    """Rows, distinct rows, repeats and repeated groups per table."""
    parts = [cl.duplicate_summary(read_table(spark, tables_dir, n))
             .select(F.lit(n).alias("table_name"), "*") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct,
  (sum(n) - count(*))::BIGINT AS n_repeats, count(*) FILTER (WHERE n > 1) AS n_groups
  FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL)"""
    for t in ["user_profiles", "prediction_log", "user_events", "loan_applications"])


def table_info(spark: SparkSession, tables_dir: str, name: str = "loan_applications") -> DataFrame:
    return cl.table_info(read_table(spark, tables_dir, name))
