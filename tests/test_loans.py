import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.oracle import assert_same
from tidewater.plans import loans as lo

CASES = [
    (lo.loan_validation_gate, lo.LOAN_VALIDATION_GATE_SQL, 1e-12),
    (lo.loan_cleaning, lo.LOAN_CLEANING_SQL, 1e-9),
    (lo.loan_feature_transform, lo.LOAN_FEATURE_TRANSFORM_SQL, 1e-9),
    (lo.loan_batch_totals, lo.LOAN_BATCH_TOTALS_SQL, 1e-12),
]


@pytest.mark.parametrize("fn,sql,tol", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale, fn, sql, tol):
    assert_same(fn(spark, tables(scale)), sql, tables(scale), tol)


def test_etl_matches_transform_and_log(spark):
    feats = lo.loan_feature_etl(spark, tables("sf0.01"))
    direct = lo.loan_feature_transform(spark, tables("sf0.01"))
    assert feats.columns == direct.columns and len(feats.columns) == 27
    assert sorted(feats.collect()) == sorted(direct.collect())
    log = {r["step"]: r for r in lo.loan_etl_run_log(spark, tables("sf0.01")).collect()}
    raw = lo.raw_applications(spark, tables("sf0.01"))
    kept, _ = lo.validate(raw)
    assert log["extract"]["output_rows"] == raw.count()
    assert log["validate"]["output_rows"] == kept.count()
    assert log["clean"]["output_rows"] == kept.select("loan_id").distinct().count()
    assert len({r["run_id"] for r in log.values()}) == 1


def test_etl_rerun_is_identical(spark):
    a = sorted(lo.loan_feature_etl(spark, tables("sf0.01")).collect())
    b = sorted(lo.loan_feature_etl(spark, tables("sf0.01")).collect())
    assert a == b


def test_schema_validation_findings(spark):
    rows = {r["column"]: r for r in lo.schema_validation(spark, tables("sf0.01")).collect()}
    assert rows["branch_id"]["finding"] == "missing"
    assert rows["credit_score"]["actual_type"] == "double"
    assert rows["application_ts"]["actual_type"] == "string"
    assert set(rows) == {"branch_id", "credit_score", "application_ts"}


def test_value_constraints_and_verdict(spark):
    found = {(r["column"], r["check"]): r
             for r in lo.value_constraint_validation(spark, tables("sf0.01")).collect()}
    raw = lo.raw_applications(spark, tables("sf0.01"))
    n_high = raw.where(F.col("credit_score") > 850).count()
    assert found[("credit_score", "above_max")]["n_violations"] == n_high
    assert found[("applicant_age", "not_nullable")]["n_violations"] == raw.where(
        F.col("applicant_age").isNull() | F.isnan("applicant_age")).count()
    bad = found[("purpose", "not_allowed")]["bad_values"]
    assert bad == sorted(bad) and "home" not in bad
    verdict = lo.validation_verdict(spark, tables("sf0.01")).first()
    assert verdict["n_schema_findings"] == 3 and verdict["n_value_findings"] == len(found)
    assert verdict["passed"] is False


def test_feature_summary_rows(spark):
    s = {r["column"]: r for r in lo.loan_feature_summary(spark, tables("sf0.01")).collect()}
    assert "approved_share" in s and s["approved_share"]["std"] is None
    assert "purpose_home" not in s and "credit_score" in s
