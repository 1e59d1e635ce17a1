import pytest

from tests.conftest import tables
from tests.oracle import assert_same
from tidewater.plans import activity as a

CASES = [
    (a.user_activity_features, a.USER_ACTIVITY_FEATURES_SQL, 1e-12),
    (a.prediction_enrichment, a.PREDICTION_ENRICHMENT_SQL, 0),
    (a.profile_prediction_coverage, a.PROFILE_PREDICTION_COVERAGE_SQL, 1e-9),
    (a.join_key_cardinality, a.JOIN_KEY_CARDINALITY_SQL, 0),
    (a.user_activity_outer_join, a.USER_ACTIVITY_OUTER_JOIN_SQL, 0),
    (a.event_position_slice, a.EVENT_POSITION_SLICE_SQL, 0),
    (a.running_event_totals, a.RUNNING_EVENT_TOTALS_SQL, 1e-9),
    (a.ordered_time_split, a.ORDERED_TIME_SPLIT_SQL, 0),
    (a.experiment_overfit_flags, a.EXPERIMENT_OVERFIT_FLAGS_SQL, 0),
    (a.top_runs_by_val_loss, a.TOP_RUNS_BY_VAL_LOSS_SQL, 0),
    (a.feed_volume_null_alerts, a.FEED_VOLUME_NULL_ALERTS_SQL, 1e-12),
    (a.feed_freshness, a.FEED_FRESHNESS_SQL, 0),
    (a.class_recall, a.CLASS_RECALL_SQL, 1e-12),
    (a.class_confusion_matrix, a.CLASS_CONFUSION_MATRIX_SQL, 1e-12),
    (a.class_confidence_by_outcome, a.CLASS_CONFIDENCE_BY_OUTCOME_SQL, 1e-12),
]


@pytest.mark.parametrize("fn,sql,tol", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale, fn, sql, tol):
    assert_same(fn(spark, tables(scale)), sql, tables(scale), tol)


@pytest.mark.parametrize("n,k", [(10, 3), (60, 10), (7, 10)])
def test_shard_sizes(spark, n, k):
    from pyspark.sql import functions as F
    from tidewater.operators.ranking import shard_of
    df = spark.range(n).select(shard_of(F.col("id"), n, k).alias("s"))
    sizes = sorted((r["count"] for r in df.groupBy("s").count().collect()), reverse=True)
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
    if (n, k) == (10, 3):
        assert sizes == [4, 3, 3]


def test_contiguous_shards_follow_time_order(spark):
    rows = a.contiguous_shards(spark, tables("sf0.01")).collect()
    order = {r["run_id"]: i for i, r in enumerate(
        a._runs(spark, tables("sf0.01")).orderBy("started_at", "run_id").collect())}
    shards = [s for _, s in sorted((order[r["run_id"]], r["shard"]) for r in rows)]
    assert shards == sorted(shards) and set(shards) == set(range(10))


def test_skew_aware_join_equals_plain_join(spark):
    log = a._log(spark, tables("sf0.01"))
    users = a._profiles(spark, tables("sf0.01")).select("user_id", "tier")
    from tidewater.operators.relational import skew_aware_join
    cols = ["request_id", "user_id", "tier"]
    got = sorted(skew_aware_join(log, users, "user_id", "left", 0.05).select(cols).collect())
    want = sorted(log.join(users, "user_id", "left").select(cols).collect())
    assert got == want
