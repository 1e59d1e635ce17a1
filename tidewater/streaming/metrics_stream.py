"""Daily model metrics maintained from the prediction log read as a stream.

Rows arrive in log order and may be up to five days late relative to
served_at; copies of a request can land in different micro-batches. The stream
only drops copies: a watermark on served_at bounds the request ids it has to
remember. Each micro-batch adds its requests to a table kept by serving day,
computes the metrics of the days that it touched from that table, and publishes
these days. A micro-batch that is replayed after a stop replaces its own parts,
so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.monitoring import daily_metrics
from tidewater.sources.published import current_version, publish, read_published

LATENESS = "6 days"   # rows arrive at most five days after served_at
REQUESTS = ("model_id string, served_at timestamp_ntz, pred_label bigint, true_label bigint, pred_score double, "
            "latency_ms double")
METRICS = ("model_id string, day date, n_predictions bigint, n_labelled bigint, accuracy double, precision double, "
           "recall double, f1 double, mean_pred_score double, positive_rate double, p50_latency double, "
           "p95_latency double, p99_latency double")


def add_requests(batch: DataFrame, number: int, requests_path: str, metrics_path: str) -> list[str]:
    """Adds a micro-batch of distinct requests and publishes the metrics of the
    days that it touched, which are returned."""
    spark, day = batch.sparkSession, F.to_date("served_at").cast("string")
    columns = [field.split()[0] for field in REQUESTS.split(", ")]
    publish(batch.select(*columns, F.concat_ws(" ", day, F.lit(number)).alias("_part_of")), requests_path, by="_part_of")
    parts = [part.split() for part in current_version(spark, requests_path)[1]]
    days = sorted({day for day, batch_number in parts if batch_number == str(number)})
    if days:
        rows = read_published(spark, requests_path, REQUESTS, lambda part: part.split()[0] in days)
        publish(daily_metrics(rows), metrics_path, by="day")
    return days


def daily_metrics_query(spark: SparkSession, source_dir: str, schema: str, checkpoint_dir: str,
                        out_path: str, files_per_trigger: int = 1):
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))
    # Watermarks need a zoned timestamp; the zone-less served_at is cast to
    # one (same wall clock in the session zone) only to drive event time.
    unique = (stream.withColumn("_event_time", F.col("served_at").cast("timestamp"))
              .withWatermark("_event_time", LATENESS)
              .dropDuplicatesWithinWatermark(["request_id"]))

    def add(batch: DataFrame, number: int) -> None:
        add_requests(batch, number, f"{out_path}/requests", f"{out_path}/metrics")

    return (unique.writeStream.outputMode("append").foreachBatch(add)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def streaming_daily_metrics(spark: SparkSession, source_dir: str, schema: str, checkpoint_dir: str,
                            out_path: str, files_per_trigger: int = 1) -> DataFrame:
    daily_metrics_query(spark, source_dir, schema, checkpoint_dir, out_path, files_per_trigger).awaitTermination()
    return read_published(spark, f"{out_path}/metrics", METRICS)
