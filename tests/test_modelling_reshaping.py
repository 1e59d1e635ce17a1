import datetime as dt

import pytest

from tests.conftest import tables
from tests.oracle import assert_same
from tidewater.plans import modelling as m
from tidewater.plans import reshaping as r
from tidewater.sources.tables import SCHEMAS

CASES = [
    (m.request_history_features, m.REQUEST_HISTORY_FEATURES_SQL),
    (m.model_roc_auc, m.MODEL_ROC_AUC_SQL),
    (m.matrix_product, m.MATRIX_PRODUCT_SQL),
    (r.latency_stack_unstack, r.LATENCY_STACK_UNSTACK_SQL),
    (r.customer_value_ranking, r.CUSTOMER_VALUE_RANKING_SQL),
    (r.loan_key_range_extract, r.LOAN_KEY_RANGE_EXTRACT_SQL),
    (r.profile_account_merge, r.PROFILE_ACCOUNT_MERGE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale, fn, sql):
    assert_same(fn(spark, tables(scale)), sql, tables(scale))


def test_history_ends_before_the_request_and_spans_seven_days(spark, tmp_path):
    # Made up for the test: one user with events on both ends of the period.
    served = dt.datetime(2024, 5, 8, 12)
    week = dt.timedelta(days=7)
    tick = dt.timedelta(microseconds=1)
    log = [(1, served, served, "m", "v1", 7, 0.5, 1, 1, 1.0, 1.0, 1.0, "eu"),
           (2, served, served, "m", "v1", None, 0.5, 1, 0, 1.0, 1.0, 1.0, "eu")]
    events = [(1, 7, "purchase", 5, served), (2, 7, "purchase", 7, served - tick),
              (3, 7, "refund", -2, served - week), (4, 7, "purchase", 100, served - week - tick)]
    for name, rows in (("prediction_log", log), ("user_events", events)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    first, second = sorted(m.request_history_features(spark, str(tmp_path)).collect())
    assert tuple(first)[5:] == (2, 1, 5, served - tick)
    assert tuple(second)[5:] == (0, 0, 0, None)
