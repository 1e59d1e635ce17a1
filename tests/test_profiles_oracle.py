import pytest

from tests.conftest import tables
from tests.oracle import assert_same
from tidewater.plans import profiles as p

CASES = [
    (p.missing_value_report, p.MISSING_VALUE_REPORT_SQL, 1.01e-1),
    (p.cleaning_outlier_fences, p.CLEANING_OUTLIER_FENCES_SQL, 1e-9),
    (p.iqr_outlier_removal, p.IQR_OUTLIER_REMOVAL_SQL, 0),
    (p.income_range_capping, p.INCOME_RANGE_CAPPING_SQL, 0),
    (p.invalid_age_replacement, p.INVALID_AGE_REPLACEMENT_SQL, 1e-9),
    (p.type_based_imputation, p.TYPE_BASED_IMPUTATION_SQL, 1e-9),
    (p.category_shares, p.CATEGORY_SHARES_SQL, 1e-12),
    (p.score_segments, p.SCORE_SEGMENTS_SQL, 0),
    (p.user_lookup, p.USER_LOOKUP_SQL, 0),
    (p.user_profile_cleaning, p.USER_PROFILE_CLEANING_SQL, 1e-9),
    (p.duplicate_row_report, p.DUPLICATE_ROW_REPORT_SQL, 0),
]


@pytest.mark.parametrize("fn,sql,tol", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale, fn, sql, tol):
    assert_same(fn(spark, tables(scale)), sql, tables(scale), tol)


def test_sparse_pruning_keeps_every_column(spark):
    df = p.sparse_column_pruning(spark, tables("sf0.01"))
    assert df.columns == p.PROFILE_COLUMNS
    assert df.count() == p.profiles(spark, tables("sf0.01")).count()


def test_narrowing_report(spark):
    rows = {r["column"]: r for r in p.schema_narrowing_report(spark, tables("sf0.01")).collect()}
    assert rows["user_id"]["current_type"] == "bigint"
    assert rows["tier"]["is_category"] is True
    assert rows["name"]["is_category"] is False
    assert rows["age"]["narrow_type"] in ("float", "double")


def test_table_info(spark):
    rows = p.table_info(spark, tables("sf0.01")).orderBy("position").collect()
    assert [r["column"] for r in rows][:2] == ["loan_id", "applicant_age"]
    assert len({r["n_rows"] for r in rows}) == 1
