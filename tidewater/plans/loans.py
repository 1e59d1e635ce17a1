"""The loan feature job: raw applications to a validated, deduplicated,
cleaned, model-ready feature table, with a quarantine of dropped rows and a
per-step run log.

Stages are plain DataFrame functions chained lazily; the job runs one write
for the feature table and gathers the row count of every stage with
``DataFrame.observe`` during that write instead of re-running the lineage
once per count. Fits (medians, the purpose vocabulary) are single small
aggregates applied as literals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.semantics import guarded_clip, nan_to_null, safe_div, strip_unicode, weekday_monday0
from tidewater.operators import cleaning as cl
from tidewater.operators import features as fe
from tidewater.operators import validation as va
from tidewater.operators.aggregate import describe
from tidewater.operators.relational import first_per_key
from tidewater.session import new_run_id, output_path, run_path
from tidewater.sources.published import publish, read_published
from tidewater.sources.tables import SCHEMAS, read_table

# Timestamp layouts accepted for application_ts; anything else fails validation.
TS_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd", "yyyy/MM/dd HH:mm"]
HIGH_NULL_SHARE = 0.15

# Fixed bins of the loan features: right-closed, lowest edge excluded.
AGE_EDGES = [18, 25, 35, 50, 65, 100]
AGE_LABELS = ["18-25", "25-35", "35-50", "50-65", "65+"]
CREDIT_EDGES = [300, 580, 670, 740, 800, 850]
CREDIT_LABELS = ["poor", "fair", "good", "very_good", "exceptional"]
EMPLOYMENT_CODES = {"employed": 2, "self-employed": 1, "unemployed": 0}
EMPLOYMENT_DEFAULT = 1
# Cleaned loan purposes in sorted order; the first has no column of its own.
PURPOSES = ["auto", "business", "education", "home", "personal", "unknown"]


def parse_application_ts(c) -> "F.Column":
    return F.coalesce(*[F.try_to_timestamp(F.col(c), F.lit(f)) for f in TS_FORMATS]).cast("timestamp_ntz")


def drop_reason(df: DataFrame):
    return (F.when(F.col("loan_id").isNull(), F.lit("missing_loan_id"))
            .when(~F.coalesce(F.col("approved").isin(0, 1), F.lit(False)), F.lit("invalid_label"))
            .when(parse_application_ts("application_ts").isNull(), F.lit("unparsable_timestamp")))


def validate(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into kept rows and quarantined rows with their reason."""
    flagged = df.withColumn("_reason", drop_reason(df))
    kept = flagged.where(F.col("_reason").isNull()).drop("_reason")
    dropped = flagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return kept, dropped


def validation_warnings(raw: DataFrame) -> DataFrame:
    """'dropped_rows' (if any) and 'high_null_rate' per column among kept rows,
    from one aggregate over the raw rows."""
    spark = raw.sparkSession
    reason = drop_reason(raw)
    kept = reason.isNull()
    row = raw.agg(F.count(F.lit(1)).alias("_rows"), F.count_if(kept).alias("_kept"),
                  *[F.count_if(kept & cl.missing(raw, c)).alias(c) for c in raw.columns]).first()
    out = []
    dropped = row["_rows"] - row["_kept"]
    if dropped > 0:
        out.append(("dropped_rows", None, float(dropped)))
    for c in raw.columns:
        share = row[c] / row["_kept"] if row["_kept"] else 0.0
        if share > HIGH_NULL_SHARE:
            out.append(("high_null_rate", c, share))
    return spark.createDataFrame(out, "warning string, column string, value double")


def clean(kept: DataFrame) -> DataFrame:
    """First arrival per loan, sentinels, clipping, median fills, labels, types."""
    first = first_per_key(kept, ["loan_id"], ["ingest_seq"])
    step2 = first.select(
        "*",
        F.when(nan_to_null("annual_income") != -9999, nan_to_null("annual_income")).alias("_inc"),
        F.when(nan_to_null("credit_score") <= 850, nan_to_null("credit_score")).alias("_score"))
    step3 = step2.select(
        "loan_id",
        guarded_clip(nan_to_null("applicant_age"), 18, 100).alias("applicant_age"),
        guarded_clip("_inc", 0, None).alias("annual_income"),
        guarded_clip("_score", 300, 850).alias("credit_score"),
        guarded_clip(nan_to_null("loan_amount"), 100, None).alias("loan_amount"),
        "term_months", "purpose", "employment", "approved", "application_ts")
    med = cl.fit_medians(step3, ["applicant_age", "credit_score", "annual_income"])
    filled = step3.select(
        "loan_id",
        F.coalesce("applicant_age", F.lit(med["applicant_age"])).alias("applicant_age"),
        F.coalesce("annual_income", F.lit(med["annual_income"])).alias("annual_income"),
        F.coalesce("credit_score", F.lit(med["credit_score"])).alias("credit_score"),
        "loan_amount", "term_months",
        F.coalesce("purpose", F.lit("unknown")).alias("purpose"),
        "employment", "approved", "application_ts")
    return filled.select(
        "loan_id",
        F.col("applicant_age").cast("int").alias("applicant_age"),
        "annual_income",
        F.col("credit_score").cast("int").alias("credit_score"),
        "loan_amount", "term_months",
        F.lower(strip_unicode("purpose")).alias("purpose"),
        F.lower(strip_unicode("employment")).alias("employment"),
        F.col("approved").cast("int").alias("approved"),
        parse_application_ts("application_ts").alias("application_ts"))


def transform(cleaned: DataFrame, purposes: list[str] = PURPOSES) -> DataFrame:
    """Ratios, logs, bins, encodings and calendar features.

    The columns follow from ``purposes`` alone, so every run gives the same
    table layout; a purpose outside the list is false in all of them.
    """
    enc = F.create_map(*[F.lit(x) for kv in EMPLOYMENT_CODES.items() for x in kv])
    ts = F.col("application_ts")
    dummies = [F.coalesce(F.col("purpose") == F.lit(v), F.lit(False)).alias(f"purpose_{v}")
               for v in purposes[1:]]
    return cleaned.select(
        *cleaned.columns,
        fe.ratio_floor_one("loan_amount", "annual_income").alias("debt_to_income"),
        safe_div("loan_amount", "term_months").alias("monthly_payment"),
        safe_div("annual_income", "applicant_age").alias("income_per_age"),
        F.log1p("annual_income").alias("log_income"),
        F.log1p("loan_amount").alias("log_loan_amount"),
        fe.cut("applicant_age", AGE_EDGES, AGE_LABELS).alias("age_group"),
        fe.cut("credit_score", CREDIT_EDGES, CREDIT_LABELS).alias("credit_tier"),
        F.coalesce(F.try_element_at(enc, F.col("employment")), F.lit(EMPLOYMENT_DEFAULT))
        .cast("int").alias("employment_enc"),
        *dummies,
        F.hour(ts).alias("app_hour"), F.month(ts).alias("app_month"),
        weekday_monday0(ts).alias("app_weekday"),
        (weekday_monday0(ts) >= 5).cast("int").alias("is_weekend"))


def raw_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_applications")


def loan_validation_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings of the validation step; dropped rows go to a quarantine table."""
    raw = raw_applications(spark, tables_dir)
    _, dropped = validate(raw)
    dropped.write.parquet(run_path(spark, "loan_quarantine"))
    return validation_warnings(raw)


_TS_OK_SQL = """(try_strptime(application_ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  OR try_strptime(application_ts, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
  OR try_strptime(application_ts, '%Y-%m-%d') IS NOT NULL
  OR try_strptime(application_ts, '%Y/%m/%d %H:%M') IS NOT NULL)"""
_KEPT_SQL = f"loan_id IS NOT NULL AND coalesce(approved IN (0, 1), false) AND {_TS_OK_SQL}"
_LOAN_COLUMNS = ["loan_id", "applicant_age", "annual_income", "credit_score", "loan_amount",
                 "term_months", "purpose", "employment", "approved", "application_ts", "ingest_seq"]
_FLOAT_COLUMNS = {"applicant_age", "annual_income", "credit_score", "loan_amount"}

LOAN_VALIDATION_GATE_SQL = (
    f"SELECT 'dropped_rows' AS warning, NULL AS \"column\", count(*)::DOUBLE AS value "
    f"FROM loan_applications WHERE NOT ({_KEPT_SQL}) HAVING count(*) > 0 UNION ALL "
    + " UNION ALL ".join(
        f"SELECT 'high_null_rate', '{c}', share FROM (SELECT count(*) FILTER (WHERE {c} IS NULL"
        + (f" OR isnan({c})" if c in _FLOAT_COLUMNS else "")
        + f")::DOUBLE / count(*) AS share FROM loan_applications WHERE {_KEPT_SQL}) WHERE share > 0.15"
        for c in _LOAN_COLUMNS))


def loan_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept, _ = validate(raw_applications(spark, tables_dir))
    return clean(kept)


_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160) || chr(8239) || chr(8199) || chr(12288)"
LOAN_CLEANING_SQL = f"""
WITH k AS (SELECT * FROM loan_applications WHERE {_KEPT_SQL}),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY ingest_seq) AS rn FROM k) WHERE rn = 1),
s AS (SELECT loan_id,
        CASE WHEN applicant_age IS NULL OR isnan(applicant_age) THEN NULL ELSE least(greatest(applicant_age, 18), 100) END AS applicant_age,
        CASE WHEN annual_income = -9999 OR isnan(annual_income) THEN NULL ELSE greatest(annual_income, 0) END AS annual_income,
        CASE WHEN credit_score IS NULL OR credit_score > 850 OR isnan(credit_score) THEN NULL ELSE greatest(credit_score, 300) END AS credit_score,
        CASE WHEN isnan(loan_amount) THEN NULL ELSE greatest(loan_amount, 100) END AS loan_amount, term_months, purpose, employment, approved, application_ts
      FROM f),
m AS (SELECT median(applicant_age) AS ma, median(annual_income) AS mi, median(credit_score) AS ms FROM s)
SELECT loan_id, CAST(trunc(coalesce(applicant_age, ma)) AS INTEGER) AS applicant_age,
       coalesce(annual_income, mi) AS annual_income,
       CAST(trunc(coalesce(credit_score, ms)) AS INTEGER) AS credit_score, loan_amount, term_months,
       lower(trim(coalesce(purpose, 'unknown'), {_WS})) AS purpose,
       lower(trim(employment, {_WS})) AS employment, CAST(approved AS INTEGER) AS approved,
       coalesce(try_strptime(application_ts, '%Y-%m-%d %H:%M:%S'), try_strptime(application_ts, '%Y-%m-%dT%H:%M:%S'),
                try_strptime(application_ts, '%Y-%m-%d'), try_strptime(application_ts, '%Y/%m/%d %H:%M')) AS application_ts
FROM s, m
"""


def loan_feature_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform(loan_cleaning(spark, tables_dir))


LOAN_FEATURE_TRANSFORM_SQL = f"""
WITH c AS ({LOAN_CLEANING_SQL})
SELECT *, loan_amount / greatest(annual_income, 1) AS debt_to_income,
  loan_amount / term_months AS monthly_payment, annual_income / applicant_age AS income_per_age,
  ln(1 + annual_income) AS log_income, ln(1 + loan_amount) AS log_loan_amount,
  CASE WHEN applicant_age > 18 AND applicant_age <= 25 THEN '18-25' WHEN applicant_age > 25 AND applicant_age <= 35 THEN '25-35'
       WHEN applicant_age > 35 AND applicant_age <= 50 THEN '35-50' WHEN applicant_age > 50 AND applicant_age <= 65 THEN '50-65'
       WHEN applicant_age > 65 AND applicant_age <= 100 THEN '65+' END AS age_group,
  CASE WHEN credit_score > 300 AND credit_score <= 580 THEN 'poor' WHEN credit_score > 580 AND credit_score <= 670 THEN 'fair'
       WHEN credit_score > 670 AND credit_score <= 740 THEN 'good' WHEN credit_score > 740 AND credit_score <= 800 THEN 'very_good'
       WHEN credit_score > 800 AND credit_score <= 850 THEN 'exceptional' END AS credit_tier,
  CAST(CASE employment WHEN 'employed' THEN 2 WHEN 'self-employed' THEN 1 WHEN 'unemployed' THEN 0 ELSE 1 END AS INTEGER) AS employment_enc,
  purpose = 'business' AS purpose_business, purpose = 'education' AS purpose_education,
  purpose = 'home' AS purpose_home, purpose = 'personal' AS purpose_personal, purpose = 'unknown' AS purpose_unknown,
  CAST(hour(application_ts) AS INTEGER) AS app_hour, CAST(month(application_ts) AS INTEGER) AS app_month,
  CAST(isodow(application_ts) - 1 AS INTEGER) AS app_weekday, CAST(isodow(application_ts) >= 6 AS INTEGER) AS is_weekend
FROM c
"""

RUN_LOG_SCHEMA = ("run_id string, step_order int, step string, input_rows bigint, "
                  "output_rows bigint, dropped bigint, notes string")


def run_feature_job(spark: SparkSession, raw: DataFrame, features_path: str, log_path: str,
                    quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Run the whole job, publishing features, quarantine and run log.

    A run replaces the features and the quarantine of the run before it; until
    it has written them whole, readers see the earlier ones. The run log keeps
    the steps of every run. Stage counts come from observations on the one write.
    """
    run_id = new_run_id()
    obs_raw, obs_kept, obs_out = Observation("raw"), Observation("kept"), Observation("out")
    observed_raw = raw.observe(obs_raw, F.count(F.lit(1)).alias("n"))
    kept, dropped = validate(observed_raw)
    kept = kept.observe(obs_kept, F.count(F.lit(1)).alias("n"))
    cleaned = clean(kept)
    features = transform(cleaned).observe(obs_out, F.count(F.lit(1)).alias("n"))
    publish(dropped, quarantine_path)
    publish(features, features_path)
    n_raw, n_kept, n_out = obs_raw.get["n"], obs_kept.get["n"], obs_out.get["n"]
    stamp = dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")
    steps = [
        (run_id, 1, "extract", n_raw, n_raw, 0, f"read raw applications at {stamp}"),
        (run_id, 2, "validate", n_raw, n_kept, n_raw - n_kept, "dropped rows quarantined with reason"),
        (run_id, 3, "clean", n_kept, n_out, n_kept - n_out, "first arrival per loan_id kept"),
        (run_id, 4, "transform", n_out, n_out, 0, "feature columns added"),
        (run_id, 5, "load", n_out, n_out, 0, f"written to {features_path}"),
    ]
    publish(spark.createDataFrame(steps, RUN_LOG_SCHEMA), log_path, by="run_id")
    return read_published(spark, features_path, features.schema), read_published(spark, log_path, RUN_LOG_SCHEMA, run_id.__eq__)


def _run(spark: SparkSession, tables_dir: str):
    raw = spark.read.schema(SCHEMAS["loan_applications"]).parquet(
        f"{tables_dir.rstrip('/')}/loan_applications.parquet")
    base = output_path(spark, "loan_feature_job")
    return run_feature_job(spark, raw, f"{base}/features", f"{base}/run_log", f"{base}/quarantine")


def loan_feature_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job; returns the written feature table."""
    return _run(spark, tables_dir)[0]


def loan_etl_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the job and returns its run log."""
    return _run(spark, tables_dir)[1]


def loan_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe statistics of the numeric feature columns plus the class balance."""
    feats = loan_feature_transform(spark, tables_dir)
    numeric = [f.name for f in feats.schema.fields if cl.is_numeric(f.dataType)]
    stats = describe(feats, numeric)
    balance = feats.agg(
        F.lit("approved_share").alias("column"), F.count(F.lit(1)).alias("count"),
        F.avg((F.col("approved") == 1).cast("double")).alias("mean"),
        *[F.lit(None).cast("double").alias(c) for c in ["std", "min", "p25", "p50", "p75", "max"]])
    return stats.unionByName(balance)


def loan_batch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the whole loan file; partial aggregation makes the result
    independent of how the input is split."""
    return batch_totals(raw_applications(spark, tables_dir))


def batch_totals(df: DataFrame) -> DataFrame:
    age = nan_to_null("applicant_age")
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_if(F.col("approved") == 1).alias("n_approved"),
                  F.try_divide(F.count_if(F.col("approved") == 1), F.count(F.lit(1))).alias("approval_rate"),
                  F.count(age).alias("n_age"), F.avg(age).alias("mean_age"))


LOAN_BATCH_TOTALS_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE approved = 1) AS n_approved,
       count(*) FILTER (WHERE approved = 1) / count(*) AS approval_rate,
       count(*) FILTER (WHERE applicant_age IS NOT NULL AND NOT isnan(applicant_age)) AS n_age,
       avg(CASE WHEN isnan(applicant_age) THEN NULL ELSE applicant_age END) AS mean_age
FROM loan_applications
"""

EXPECTED_LOAN_SCHEMA = {
    "loan_id": "string", "applicant_age": "double", "annual_income": "double",
    "credit_score": "bigint", "approved": "bigint", "application_ts": "timestamp",
    "branch_id": "string",
}

LOAN_CONSTRAINTS = {
    "applicant_age": va.ColumnConstraint(min_val=0, max_val=120, nullable=False),
    "annual_income": va.ColumnConstraint(min_val=0, max_val=1_000_000, nullable=True),
    "credit_score": va.ColumnConstraint(min_val=300, max_val=850, nullable=False),
    "approved": va.ColumnConstraint(allowed=["0", "1"], nullable=False),
    "purpose": va.ColumnConstraint(allowed=["home", "auto", "personal", "business", "education"],
                                   nullable=True),
}


def schema_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.schema_findings(spark, raw_applications(spark, tables_dir), EXPECTED_LOAN_SCHEMA)


def value_constraint_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.value_findings(raw_applications(spark, tables_dir), LOAN_CONSTRAINTS)


def validation_verdict(spark: SparkSession, tables_dir: str,
                       table_name: str = "loan_applications") -> DataFrame:
    """Schema and value findings, written as a table; one verdict row returned."""
    raw = raw_applications(spark, tables_dir)
    schema = va.schema_findings(spark, raw, EXPECTED_LOAN_SCHEMA)
    values = va.value_findings(raw, LOAN_CONSTRAINTS)
    findings = (schema.withColumnRenamed("finding", "check").withColumn("kind", F.lit("schema"))
                .unionByName(values.withColumn("kind", F.lit("value")), allowMissingColumns=True))
    path = run_path(spark, "validation_findings", table_name)
    findings.write.parquet(path)
    written = spark.read.parquet(path)
    counts = written.agg(F.count_if(F.col("kind") == "schema").alias("n_schema_findings"),
                         F.count_if(F.col("kind") == "value").alias("n_value_findings"))
    return counts.select(F.lit(table_name).alias("table_name"), "n_schema_findings",
                         "n_value_findings",
                         ((F.col("n_schema_findings") == 0) & (F.col("n_value_findings") == 0))
                         .alias("passed"))
