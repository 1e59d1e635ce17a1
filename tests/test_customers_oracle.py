import pytest

from tests.conftest import tables
from tests.oracle import assert_same
from tidewater.plans import customers as c

CASES = [
    (c.churn_target_rate_by_plan, c.CHURN_TARGET_RATE_BY_PLAN_SQL, 1e-12),
    (c.churn_numeric_scaling, c.CHURN_NUMERIC_SCALING_SQL, 1e-9),
    (c.churn_derived_features, c.CHURN_DERIVED_FEATURES_SQL, 1e-9),
    (c.churn_rate_by_age_bin, c.CHURN_RATE_BY_AGE_BIN_SQL, 1e-12),
    (c.churn_rate_by_tenure_quintile, c.CHURN_RATE_BY_TENURE_QUINTILE_SQL, 1e-12),
    (c.churn_login_features, c.CHURN_LOGIN_FEATURES_SQL, 0),
    (c.churn_lifetime_value, c.CHURN_LIFETIME_VALUE_SQL, 1e-9),
    (c.support_calls_skew, c.SUPPORT_CALLS_SKEW_SQL, 1e-9),
    (c.seeded_shuffle, c.SEEDED_SHUFFLE_SQL, 0),
    (c.seeded_sample, c.SEEDED_SAMPLE_SQL, 0),
    (c.reproducible_split, c.REPRODUCIBLE_SPLIT_SQL, 0),
    (c.churn_categorical_encoding, c.CHURN_CATEGORICAL_ENCODING_SQL, 1e-12),
    (c.churn_feature_matrix, c.CHURN_FEATURE_MATRIX_SQL, 1e-9),
    (c.churn_matrix_summary, c.CHURN_MATRIX_SUMMARY_SQL, 1e-12),
]


@pytest.mark.parametrize("fn,sql,tol", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale, fn, sql, tol):
    assert_same(fn(spark, tables(scale)), sql, tables(scale), tol)


def test_split_is_disjoint_complete_and_partition_independent(spark):
    a = c.reproducible_split(spark, tables("sf0.01")).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = c.reproducible_split(spark, tables("sf0.01")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a) == sorted(b)
    ids = [r["customer_id"] for r in a]
    assert len(ids) == len(set(ids)) == c.accounts(spark, tables("sf0.01")).count()


def test_scaling_laws(spark):
    from pyspark.sql import functions as F
    df = c.churn_numeric_scaling(spark, tables("sf0.01"))
    row = df.agg(F.avg("age_standard"), F.stddev_samp("age_standard"),
                 F.min("age_minmax"), F.max("age_minmax")).first()
    assert abs(row[0]) < 1e-9 and abs(row[1] - 1) < 1e-9 and row[2] == 0 and row[3] == 1
