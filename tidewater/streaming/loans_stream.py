"""Running loan totals kept by a restartable Structured Streaming query.

The file source records which files each micro-batch took in the checkpoint,
and the global aggregate keeps its running state there too, so a restart
resumes without counting a file twice or skipping one. Each micro-batch
appends its complete result tagged with the batch id; readers take the
newest batch, so nothing already written is ever replaced or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.semantics import nan_to_null, safe_div


def running_totals_query(spark: SparkSession, source_dir: str, schema: str, checkpoint_dir: str,
                         out_path: str, files_per_trigger: int = 1):
    """Start the stream; every micro-batch rewrites the one-row totals table."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))
    age = nan_to_null("applicant_age")
    totals = stream.agg(F.count(F.lit(1)).alias("n_rows"),
                        F.count_if(F.col("approved") == 1).alias("n_approved"),
                        F.count(age).alias("n_age"), F.avg(age).alias("mean_age"))

    def publish(batch: DataFrame, epoch: int) -> None:
        (batch.select("n_rows", "n_approved",
                      safe_div(F.col("n_approved"), F.col("n_rows")).alias("approval_rate"), "n_age", "mean_age",
                      F.lit(epoch).cast("long").alias("batch_id"))
         .coalesce(1).write.mode("append").parquet(out_path))

    return (totals.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def running_totals(spark: SparkSession, source_dir: str, schema: str, checkpoint_dir: str,
                   out_path: str, files_per_trigger: int = 1) -> DataFrame:
    """Process every available file, then return the totals table."""
    q = running_totals_query(spark, source_dir, schema, checkpoint_dir, out_path, files_per_trigger)
    q.awaitTermination()
    return latest_batch(spark, out_path).limit(1)


def latest_batch(spark: SparkSession, out_path: str, keys: list[str] | None = None) -> DataFrame:
    """Rows of the newest micro-batch; a batch replayed after a failure wrote
    the same result again, so rows are deduplicated on ``keys``."""
    rows = spark.read.parquet(out_path)
    newest = rows.agg(F.max("batch_id")).first()[0]
    latest = rows.where(F.col("batch_id") == newest).drop("batch_id")
    return latest.dropDuplicates(keys) if keys else latest
