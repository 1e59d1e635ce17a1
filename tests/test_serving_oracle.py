import pytest

from tests.conftest import tables
from tests.oracle import assert_same
from tidewater.plans import serving as s

# Rounded outputs: a value on a rounding edge may differ in the last place.
R2, R1, R4 = 1.01e-2, 1.01e-1, 1.01e-4

CASES = [
    (s.model_serving_summary, s.MODEL_SERVING_SUMMARY_SQL, R2),
    (s.model_env_latency, s.MODEL_ENV_LATENCY_SQL, R2),
    (s.model_serving_report, s.MODEL_SERVING_REPORT_SQL, 1e-9),
    (s.latency_pivot_with_margins, s.LATENCY_PIVOT_WITH_MARGINS_SQL, R1),
    (s.region_error_rate_by_volume, s.REGION_ERROR_RATE_BY_VOLUME_SQL, R4),
    (s.high_error_reports_by_model, s.HIGH_ERROR_REPORTS_BY_MODEL_SQL, 1e-9),
    (s.busiest_model_region, s.BUSIEST_MODEL_REGION_SQL, 0),
    (s.serving_describe, s.SERVING_DESCRIBE_SQL, 1e-9),
    (s.serving_correlation_matrix, s.SERVING_CORRELATION_MATRIX_SQL, 1e-9),
    (s.latency_histogram, s.LATENCY_HISTOGRAM_SQL, 1e-9),
    (s.daily_instance_resample, s.DAILY_INSTANCE_RESAMPLE_SQL, 1e-9),
    (s.weekly_model_totals, s.WEEKLY_MODEL_TOTALS_SQL, 1e-9),
    (s.rolling_latency_stats, s.ROLLING_LATENCY_STATS_SQL, 1e-9),
    (s.rolling_24h_max_latency, s.ROLLING_24H_MAX_LATENCY_SQL, 1e-9),
    (s.daily_latency_anomalies, s.DAILY_LATENCY_ANOMALIES_SQL, 1e-9),
    (s.accuracy_drift_alerts, s.ACCURACY_DRIFT_ALERTS_SQL, 1e-9),
    (s.days_since_error_burst, s.DAYS_SINCE_ERROR_BURST_SQL, 0),
    (s.latency_change_features, s.LATENCY_CHANGE_FEATURES_SQL, 1e-9),
    (s.accuracy_gap_fill, s.ACCURACY_GAP_FILL_SQL, 1e-9),
    (s.group_relative_latency, s.GROUP_RELATIVE_LATENCY_SQL, 1e-9),
    (s.latency_sources_union, s.LATENCY_SOURCES_UNION_SQL, 1e-9),
]


@pytest.mark.parametrize("fn,sql,tol", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale, fn, sql, tol):
    assert_same(fn(spark, tables(scale)), sql, tables(scale), tol)
