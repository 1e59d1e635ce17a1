"""The prediction log kept by serving day, and the users served per period.

Both jobs take the log in deliveries and keep a published table whose parts are
named by day. A delivery adds to the days that it has rows for and reads no
others, and a question about a period opens the days of that period only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_run_id, run_path
from tidewater.sources.published import publish, read_published
from tidewater.sources.tables import SCHEMAS, read_distinct

DAILY_USERS = "model_id string, day date, bucket bigint, n_requests bigint, users binary"


def _day() -> Column:
    return F.to_date("served_at")


def archive_delivery(delivery: DataFrame, path: str) -> None:
    """Adds the requests of a delivery that the archive does not hold yet, each
    under the day on which it was served. Requests are told apart by their id."""
    spark = delivery.sparkSession
    days = {str(row.day) for row in delivery.select(_day().alias("day")).distinct().collect()}
    held = read_published(spark, path, SCHEMAS["prediction_log"], lambda part: part.split()[0] in days)
    new = delivery.dropDuplicates(["request_id"]).join(held.select("request_id"), "request_id", "left_anti")
    name = F.concat_ws(" ", _day().cast("string"), F.lit(new_run_id()))
    publish(new.select(*delivery.columns, name.alias("_part_of")), path, by="_part_of")


def read_archive(spark: SparkSession, path: str, first: dt.date = dt.date.min, last: dt.date = dt.date.max) -> DataFrame:
    """The archived requests served from ``first`` to ``last``, both included."""
    return read_published(spark, path, SCHEMAS["prediction_log"], lambda part: str(first) <= part.split()[0] <= str(last))


def archive_report(archive: DataFrame) -> DataFrame:
    """Per day: requests, those logged on a later date, and the latest date of logging."""
    logged = F.to_date("logged_at")
    return archive.groupBy(_day().alias("day")).agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(logged > _day()).alias("n_late"),
                                                 F.max(logged).alias("last_delivery"))


PREDICTION_LOG_ARCHIVE_SQL = """
SELECT CAST(served_at AS DATE) AS day, count(*) AS n_requests,
       count(*) FILTER (WHERE CAST(logged_at AS DATE) > CAST(served_at AS DATE)) AS n_late,
       max(CAST(logged_at AS DATE)) AS last_delivery
FROM (SELECT DISTINCT * FROM prediction_log) GROUP BY 1
"""


def add_daily_users(log: DataFrame, path: str) -> None:
    """Publishes the users served on each day of ``log``, which holds whole days
    of distinct requests, as bitmaps of 32,768 ids. Other days stay as they are."""
    daily = log.groupBy("model_id", _day().alias("day"), F.bitmap_bucket_number("user_id").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users"))
    publish(daily, path, by="day")


def users_by_period(daily: DataFrame) -> DataFrame:
    """Requests and exact distinct users per day, week (by its Sunday) and month
    (by its last day), per model and for all of them (``All``). Bitmaps of
    several days and models are joined, so the log isn't counted again."""
    week_end = F.date_add("day", 6 - F.weekday("day"))
    periods = F.array(*[F.struct(F.lit(name).alias("period"), end.alias("period_end"))
                        for name, end in (("day", F.col("day")), ("week", week_end), ("month", F.last_day("day")))])
    rows = daily.withColumn("model_id", F.explode(F.array("model_id", F.lit("All")))).select(
        "model_id", "bucket", "n_requests", "users", F.inline(periods))
    keys = ["model_id", "period", "period_end"]
    joined = rows.groupBy(*keys, "bucket").agg(F.sum("n_requests").alias("n"), F.bitmap_or_agg("users").alias("users"))
    return joined.groupBy(*keys).agg(F.sum("n").alias("n_requests"), F.sum(F.bitmap_count("users")).alias("n_users"))


def active_users_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users served per day, week and month, counted from a daily table."""
    path = run_path(spark, "daily_users")
    add_daily_users(read_distinct(spark, tables_dir, "prediction_log", ["model_id", "served_at", "user_id"]), path)
    return users_by_period(read_published(spark, path, DAILY_USERS))


ACTIVE_USERS_BY_PERIOD_SQL = """
WITH log AS (SELECT DISTINCT * FROM prediction_log),
m AS (SELECT model_id, user_id, CAST(served_at AS DATE) AS day FROM log
      UNION ALL SELECT 'All', user_id, CAST(served_at AS DATE) FROM log),
p AS (SELECT model_id, user_id, 'day' AS period, day AS period_end FROM m
      UNION ALL SELECT model_id, user_id, 'week', CAST(date_trunc('week', day) + INTERVAL 6 DAY AS DATE) FROM m
      UNION ALL SELECT model_id, user_id, 'month', last_day(day) FROM m)
SELECT model_id, period, period_end, count(*) AS n_requests, count(DISTINCT user_id) AS n_users
FROM p GROUP BY ALL
"""
