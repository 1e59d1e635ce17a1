import numpy as np
import pytest

from tests.conftest import tables
from tests.oracle import assert_same
from tidewater.operators import drift as dr
from tidewater.plans import drift as d

CASES = [
    (d.psi_drift, d.PSI_DRIFT_SQL, 1e-9),
    (d.mean_shift_alert, d.MEAN_SHIFT_ALERT_SQL, 1e-9),
    (d.prediction_log_profile, d.PREDICTION_LOG_PROFILE_SQL, 1.01e-3),
]


@pytest.mark.parametrize("fn,sql,tol", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale, fn, sql, tol):
    assert_same(fn(spark, tables(scale)), sql, tables(scale), tol)


def brute_ks(ref, cur):
    """The interpolated statistic written directly from its definition."""
    r = np.sort(np.asarray(ref, float))
    c = np.sort(np.asarray(cur, float))
    n, m = len(r), len(c)
    distinct = np.unique(c)
    best = 0.0
    for i, x in enumerate(r, start=1):
        if x < c[0]:
            g = 0.0
        elif x >= c[-1]:
            g = 1.0
        else:
            k = np.searchsorted(distinct, x, side="right") - 1
            a, b = distinct[k], distinct[k + 1]
            g = (np.sum(c <= a) + (x - a) / (b - a)) / m
        best = max(best, abs(i / n - g))
    return best


def long_df(spark, values):
    return spark.createDataFrame([("f", float(v)) for v in values], "feature string, value double")


def test_ks_fixture_with_ties(spark):
    same = [1, 1, 2]
    out = dr.ks_interpolated(long_df(spark, same), long_df(spark, same)).first()
    assert out["ks"] == pytest.approx(1 / 3)


@pytest.mark.parametrize("buckets", [1, 3, 7])
def test_ks_matches_brute_force_any_bucketing(spark, buckets):
    rng = np.random.default_rng(7)
    ref = np.round(rng.normal(0, 1, 300), 1)
    cur = np.round(rng.normal(0.4, 1.3, 200), 1)
    out = dr.ks_interpolated(long_df(spark, ref), long_df(spark, cur), n_buckets=buckets).first()
    assert out["ks"] == pytest.approx(brute_ks(ref, cur), abs=1e-12)
    assert out["n_ref"] == 300 and out["n_cur"] == 200


def test_ks_real_samples_match_brute_force(spark):
    ref, cur = d.samples(spark, tables("sf0.01"))
    got = {r["feature"]: r["ks"] for r in dr.ks_interpolated(ref, cur).collect()}
    rp, cp = ref.toPandas(), cur.toPandas()
    for f in d.FEATURES:
        assert got[f] == pytest.approx(brute_ks(rp[rp.feature == f].value, cp[cp.feature == f].value),
                                       abs=1e-12)


def test_psi_of_sample_against_itself_is_zero(spark):
    ref, _ = d.samples(spark, tables("sf0.01"))
    for r in dr.psi(ref, ref).collect():
        assert r["psi"] == pytest.approx(0.0, abs=1e-12)


def test_drift_report_status(spark):
    rows = d.drift_report(spark, tables("sf0.01")).collect()
    assert {r["feature"] for r in rows} == set(d.FEATURES)
    for r in rows:
        want = None if r["psi"] is None else "OK" if r["psi"] < 0.1 else "WARNING" if r["psi"] < 0.2 else "DRIFT"
        assert r["status"] == want and 0 <= r["ks"] <= 1


def test_weekly_drift_weeks(spark):
    rows = d.weekly_feature_drift(spark, tables("sf0.01")).collect()
    assert rows
    for r in rows:
        assert r["week_end"].weekday() == 6 and r["n_rows"] >= 100
        assert str(r["week_end"]) >= "2024-02-01"
