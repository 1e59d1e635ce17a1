import pytest

from tidewater.plans import monitoring as m
from tests.oracle import assert_same

# Rounded to 4 places: a value on a rounding edge may differ in the last place.
ROUNDED = 1.01e-4

CASES = [
    (m.daily_model_metrics, m.DAILY_MODEL_METRICS_SQL, ROUNDED),
    (m.rolling_model_metrics, m.ROLLING_MODEL_METRICS_SQL, ROUNDED),
    (m.model_baseline_alerts, m.MODEL_BASELINE_ALERTS_SQL, ROUNDED),
    (m.retraining_signal, m.RETRAINING_SIGNAL_SQL, ROUNDED),
    (m.monitoring_dashboard, m.MONITORING_DASHBOARD_SQL, ROUNDED),
    (m.daily_log_loss, m.DAILY_LOG_LOSS_SQL, 1e-9),
    (m.distinct_users_per_day, m.DISTINCT_USERS_PER_DAY_SQL, 0),
    (m.slow_request_filter, m.SLOW_REQUEST_FILTER_SQL, 0),
    (m.hourly_request_volume, m.HOURLY_REQUEST_VOLUME_SQL, 1e-9),
    (m.champion_challenger_by_region, m.CHAMPION_CHALLENGER_BY_REGION_SQL, 1e-9),
    (m.model_version_traffic, m.MODEL_VERSION_TRAFFIC_SQL, 1e-9),
]


@pytest.mark.parametrize("fn,sql,tol", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale, fn, sql, tol):
    from tests.conftest import tables
    assert_same(fn(spark, tables(scale)), sql, tables(scale), tol)
