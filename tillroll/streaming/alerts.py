"""Error alerts from the topic: one for each hour whose errors exceed a threshold.

Hours are those of arrival, so nothing is late. What a micro-batch adds to an hour is a
count and its earliest errors, no more than one above the threshold; sums and earliest
times come out the same however the topic is cut into batches. An hour's alert is raised
in the batch that takes it over the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources import storage

ADDED = "hour timestamp, errors long, kafka_ts timestamp, batch long"


def _earliest(rows: DataFrame, n: int) -> DataFrame:
    """Each hour's first ``n`` rows by time; tasks send no more than that."""
    place = F.row_number().over(Window.partitionBy("hour").orderBy("kafka_ts"))
    return rows.withColumn("place", place).filter(F.col("place") <= n)


def _alerts(added: DataFrame, threshold: int) -> DataFrame:
    sums = added.groupBy("hour").agg(F.sum("errors").alias("errors"))
    crossing = _earliest(added.filter("kafka_ts is not null").select("hour", "kafka_ts"), threshold + 1).filter(F.col("place") == threshold + 1)
    return crossing.join(sums, "hour").select("hour", F.col("kafka_ts").alias("alert_at"), "errors")


def alert_each_batch(folder: str, threshold: int = 5):
    """A foreachBatch writer that keeps the hours' errors under ``folder`` and
    appends newly raised alerts to ``folder/raised``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        errors = batch.filter("event_type = 'error'").select(F.date_trunc("hour", "kafka_ts").alias("hour"), "kafka_ts")
        counts = errors.groupBy("hour").agg(F.count(F.lit(1)).alias("errors"))
        first = _earliest(errors, threshold + 1).drop("place")
        added = counts.unionByName(first, allowMissingColumns=True).withColumn("batch", F.lit(batch_id))
        storage.write_run_partition(added, f"{folder}/hours", "batch")
        own = spark.read.schema(ADDED).parquet(f"{folder}/hours").filter(F.col("batch") <= batch_id)
        before = _alerts(own.filter(F.col("batch") < batch_id), threshold).select("hour")
        raised = _alerts(own, threshold).join(before, "hour", "left_anti").withColumn("batch", F.lit(batch_id))
        storage.write_run_partition(raised, f"{folder}/raised", "batch")
    return write


def read_alerts(spark: SparkSession, folder: str, threshold: int = 5) -> DataFrame:
    """Every hour over the threshold: when it was exceeded, and all its errors."""
    if not storage.exists(spark, f"{folder}/hours"):
        return spark.createDataFrame([], "hour timestamp, alert_at timestamp, errors long")
    return _alerts(spark.read.schema(ADDED).parquet(f"{folder}/hours"), threshold)
