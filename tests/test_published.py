"""Published tables, the jobs that keep them, and what a stop part-way leaves."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.oracle import assert_same
from tidewater.plans import archive
from tidewater.sources import published as pb
from tidewater.sources.files import merge_first_arrival
from tidewater.sources.tables import SCHEMAS, read_table
from tidewater.streaming import metrics_stream as ms


@pytest.fixture
def path(spark, tmp_path):
    return str(tmp_path / "table")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_write_replaces_its_parts_only(spark, path):
    schema = "k string, v int"
    assert pb.read_published(spark, path, schema).count() == 0
    pb.publish(spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], schema), path, by="k")
    pb.publish(spark.createDataFrame([("a", 5), ("c d/%", 6)], schema), path, by="k")
    assert rows_of(pb.read_published(spark, path, schema)) == [("a", 5), ("b", 3), ("c d/%", 6), (None, 4)]
    assert rows_of(pb.read_published(spark, path, schema, lambda part: part == "b")) == [("b", 3)]
    assert pb.publish(spark.createDataFrame([("z", 9)], schema), path) == 3
    assert rows_of(pb.read_published(spark, path, schema)) == [("z", 9)]


def test_a_stop_before_the_commit_leaves_the_earlier_table(spark, path, monkeypatch):
    old, new = spark.range(3), spark.range(5)
    pb.publish(old, path)
    with monkeypatch.context() as stopped:
        stopped.setattr(pb, "_commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            pb.publish(new, path)
    assert pb.read_published(spark, path, "id bigint").count() == 3
    pb.publish(new, path)
    assert pb.read_published(spark, path, "id bigint").count() == 5
    with pytest.raises(RuntimeError):  # a second writer that started from the same version
        pb._commit(spark, path, 2, {})


def test_merging_rewrites_the_buckets_of_the_batch(spark, path):
    schema = "k string, seq bigint, v int"
    batch = lambda *rows: spark.createDataFrame(rows, schema)
    merge_first_arrival(spark, batch(*[(f"k{i}", i, i) for i in range(40)]), path, ["k"], ["seq"], schema)
    before = pb.current_version(spark, path)[1]
    merged = merge_first_arrival(spark, batch(("k3", 1, -1), ("k3", 9, -9)), path, ["k"], ["seq"], schema)
    after = pb.current_version(spark, path)[1]
    assert sum(before[part] != after[part] for part in before) == 1
    assert {row.k: row.v for row in merged.collect()} == {f"k{i}": i if i != 3 else -1 for i in range(40)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_and_users_match_sql(spark, path, scale):
    log = read_table(spark, tables(scale), "prediction_log")
    late = F.to_date("logged_at") >= F.lit("2024-02-10")
    for delivery in (log.where(~late), log.where(late), log.where(late)):
        archive.archive_delivery(delivery, path)
    kept = archive.read_archive(spark, path)
    assert_same(archive.archive_report(kept), archive.PREDICTION_LOG_ARCHIVE_SQL, tables(scale), 0)
    one = archive.read_archive(spark, path, dt.date(2024, 2, 1), dt.date(2024, 2, 3))
    assert all("2024-02-0" in file for file in one.inputFiles()) and one.count() == kept.where("date(served_at) between '2024-02-01' and '2024-02-03'").count()
    assert_same(archive.active_users_by_period(spark, tables(scale)), archive.ACTIVE_USERS_BY_PERIOD_SQL, tables(scale), 0)


def test_a_new_day_is_added_to_the_users_alone(spark, path):
    log = lambda day, users: spark.createDataFrame([("m", dt.datetime(2024, 1, day), u) for u in users], "model_id string, served_at timestamp_ntz, user_id bigint")
    archive.add_daily_users(log(1, [1, 2, 2, 40_000]), path)
    archive.add_daily_users(log(2, [2, 3]), path)
    found = archive.users_by_period(pb.read_published(spark, path, archive.DAILY_USERS)).where("model_id = 'All' and period <> 'day'")
    assert rows_of(found.select("period", "n_requests", "n_users")) == [("month", 6, 4), ("week", 6, 4)]


def test_only_changed_days_are_computed(spark, path):
    row = lambda day, label: ("m", dt.datetime(2024, 1, day), 1, label, 0.5, float(day))
    batch = lambda *rows: spark.createDataFrame(rows, ms.REQUESTS)
    requests, metrics = f"{path}/requests", f"{path}/metrics"
    assert ms.add_requests(batch(row(1, 1), row(2, 1)), 0, requests, metrics) == ["2024-01-01", "2024-01-02"]
    first = pb.current_version(spark, metrics)[1]
    for _ in range(2):  # the second time as a replay after a stop
        assert ms.add_requests(batch(row(2, 0)), 1, requests, metrics) == ["2024-01-02"]
    assert pb.current_version(spark, metrics)[1]["2024-01-01"] == first["2024-01-01"]
    found = {r.day.day: (r.n_predictions, r.accuracy) for r in pb.read_published(spark, metrics, ms.METRICS).collect()}
    assert found == {1: (1, 1.0), 2: (2, 0.5)}
    assert ms.add_requests(batch(), 2, requests, metrics) == []
