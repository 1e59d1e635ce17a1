"""Jobs over the stream of all requests, across models, versions and regions.

The whole log is one series in order of time, so its windows and running
counts are spread over blocks of that order instead of a partition key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ranking import running_sums
from tidewater.operators.series import BLOCK_ROWS, block_window, lay_out, over_rows, with_last_known
from tidewater.sources.tables import read_distinct

RECENT_REQUESTS = 200
OUTLIER_DEVIATIONS = 4.0


def timed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request once, if its latency is a finite number from 0 on."""
    log = read_distinct(spark, tables_dir, "prediction_log", ["request_id", "served_at", "latency_ms"])
    return log.where((F.col("latency_ms") >= 0) & (F.col("latency_ms") < float("inf")))


def latency_outliers(spark: SparkSession, tables_dir: str, recent: int = RECENT_REQUESTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Requests that took far longer than the ``recent`` requests before them.

    Outliers exceed the mean of those requests by more than four of their
    standard deviations; the first ``recent`` requests are none. Each comes with
    the latency of the request before and with the number of requests since
    the previous outlier (null for the first), to tell bursts from single spikes.
    """
    laid = lay_out(timed_requests(spark, tables_dir), ["served_at", "request_id"], block_rows=block_rows)
    window = block_window()
    trail = window.rowsBetween(-recent, -1)
    judged = over_rows(laid, {"recent_mean": F.avg("latency_ms").over(trail), "recent_std": F.stddev_samp("latency_ms").over(trail),
                              "previous_latency_ms": F.lag("latency_ms").over(window)}, before=recent, block_rows=block_rows)
    outlier = (F.col("place") >= recent) & (F.col("latency_ms") > F.col("recent_mean") + OUTLIER_DEVIATIONS * F.col("recent_std"))
    found = with_last_known(judged.where(outlier), F.col("place"), "last_outlier", include_row=False)
    return found.select("request_id", "served_at", "latency_ms", "previous_latency_ms", "recent_mean", "recent_std",
                        (F.col("place") - F.col("last_outlier")).alias("requests_since_outlier"))


LATENCY_OUTLIERS_SQL = """
WITH r AS (SELECT DISTINCT request_id, served_at, latency_ms FROM prediction_log WHERE latency_ms >= 0 AND isfinite(latency_ms)),
     w AS (SELECT *, row_number() OVER o AS place, lag(latency_ms) OVER o AS previous_latency_ms,
                  avg(latency_ms) OVER t AS recent_mean, stddev_samp(latency_ms) OVER t AS recent_std
           FROM r WINDOW o AS (ORDER BY served_at, request_id),
                         t AS (ORDER BY served_at, request_id ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING))
SELECT request_id, served_at, latency_ms, previous_latency_ms, recent_mean, recent_std,
       place - lag(place) OVER (ORDER BY place) AS requests_since_outlier
FROM w WHERE place > 200 AND latency_ms > recent_mean + 4 * recent_std
"""


def peak_requests_in_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the most requests that were worked on at one moment, and when.

    A request is in flight from its latency before ``served_at`` until then,
    both moments included. Starts and ends are summed per moment, so that running
    sums along time give the number in flight at every start.
    """
    requests = timed_requests(spark, tables_dir)
    micros = F.round(F.col("latency_ms") * 1000).cast("decimal(18,0)")
    start = F.col("served_at") - F.make_dt_interval(secs=(micros / 1_000_000).cast("decimal(18,6)"))
    one, none = F.lit(1), F.lit(0)
    moments = requests.select(F.explode(F.array(
        F.struct(start.alias("moment"), one.alias("starts"), none.alias("ends")),
        F.struct(F.col("served_at").alias("moment"), none.alias("starts"), one.alias("ends")))).alias("m")).select("m.*")
    moments = moments.groupBy("moment").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    running = running_sums(moments, ["moment"], ["starts", "ends"]).where("starts > 0")
    # Requests that end at this very moment still count.
    running = running.withColumn("n", F.col("starts_running") - F.col("ends_running") + F.col("ends"))
    return running.groupBy(F.to_date("moment").alias("day")).agg(
        F.max("n").alias("peak"), F.min_by("moment", F.struct(-F.col("n"), "moment")).alias("peak_at"))


PEAK_REQUESTS_IN_FLIGHT_SQL = """
WITH r AS (SELECT DISTINCT request_id, served_at, latency_ms FROM prediction_log WHERE latency_ms >= 0 AND isfinite(latency_ms)),
     s AS (SELECT served_at - to_microseconds(round(latency_ms * 1000)::BIGINT) AS start, served_at FROM r),
     b AS (SELECT start, count(*) AS n FROM s GROUP BY start), e AS (SELECT served_at, count(*) AS n FROM s GROUP BY served_at),
     b2 AS (SELECT start, sum(n) OVER (ORDER BY start) AS begun FROM b),
     e2 AS (SELECT served_at, sum(n) OVER (ORDER BY served_at) AS done FROM e),
     f AS (SELECT b2.start, (begun - coalesce((SELECT max(done) FROM e2 WHERE e2.served_at < b2.start), 0))::BIGINT AS n FROM b2)
SELECT start::DATE AS day, max(n) AS peak, arg_min(start, (-n, start)) AS peak_at FROM f GROUP BY ALL
"""
