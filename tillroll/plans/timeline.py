"""Time-based reports: hour of day, clock minute, buckets, ingestion rate and
value histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.time import clock_label, event_time, instant_lit
from tillroll.plans.events import DEFAULT_SINCE, T_SQL
from tillroll.sources import tables

GRAINS = ("minute", "hour", "day")


def hour_of_day_activity(events: DataFrame) -> DataFrame:
    """Events per UTC hour of day (0-23) and event type, merged across days."""
    t = event_time("timestamp")
    return (events.select(F.hour(t).cast(T.IntegerType()).alias("hour"), "event_type")
            .filter(F.col("hour").isNotNull())
            .groupBy("hour", "event_type").agg(F.count(F.lit(1)).alias("events")))


HOUR_OF_DAY_ACTIVITY_SQL = f"""
SELECT hour({T_SQL})::INTEGER AS hour, event_type, count(*)::BIGINT AS events
FROM landed_events WHERE {T_SQL} IS NOT NULL GROUP BY 1, 2
"""


def minute_timeline(events: DataFrame) -> DataFrame:
    """Events per clock minute ('HH:mm', UTC) and event type, merged across days."""
    t = event_time("timestamp")
    return (events.select(clock_label(t, "HH:mm").alias("minute"), "event_type")
            .filter(F.col("minute").isNotNull())
            .groupBy("minute", "event_type").agg(F.count(F.lit(1)).alias("events")))


MINUTE_TIMELINE_SQL = f"""
SELECT strftime({T_SQL}, '%H:%M') AS minute, event_type, count(*)::BIGINT AS events
FROM landed_events WHERE {T_SQL} IS NOT NULL GROUP BY 1, 2
"""


def events_over_time(events: DataFrame, since=DEFAULT_SINCE, grain: str | None = "hour") -> DataFrame:
    """Events per time bucket (t truncated to the grain, or raw instants when
    ``grain`` is None) for times strictly after ``since``."""
    t = event_time("timestamp")
    if grain is not None and grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS} or None")
    bucket = t if grain is None else F.date_trunc(grain, t)
    return (events.filter(t > instant_lit(since)).select(bucket.alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("events")))


EVENTS_OVER_TIME_SQL = f"""
SELECT date_trunc('hour', {T_SQL}) AS bucket, count(*)::BIGINT AS events
FROM landed_events WHERE {T_SQL} > TIMESTAMP '2026-03-28 00:00:00' GROUP BY 1
"""


def ingestion_rate(events: DataFrame, seconds: int = 10) -> DataFrame:
    """Landed events per second in fixed windows [k*s, (k+1)*s) of landing time."""
    w = F.window("landed_at", f"{seconds} seconds")
    return (events.filter(F.col("landed_at").isNotNull()).groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "events", (F.col("events") / F.lit(float(seconds))).alias("events_per_second")))


INGESTION_RATE_SQL = """
SELECT to_timestamp(k * 10) AS window_start, to_timestamp((k + 1) * 10) AS window_end,
       count(*)::BIGINT AS events, count(*) / 10.0 AS events_per_second
FROM (SELECT floor(epoch(landed_at) / 10)::BIGINT AS k FROM landed_events) GROUP BY k
"""

# Bins per series of the dashboard histograms.
HISTOGRAM_BINS = {"age": 30, "price": 50, "session_duration": 30}


def histogram(series: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Equal-width histograms of (series, v) rows, nulls dropped.

    Per series the bounds are the min and max; width = (max - min) / bins; a
    value goes to bin floor((v - min) / width) + 1, the maximum to the last
    bin, and every value to bin 1 when min = max. The bounds (one row per
    series) are joined back by series with a broadcast, not collected.
    """
    values = series.filter(F.col("v").isNotNull())
    nbins = F.create_map(*[x for k, b in bins.items() for x in (F.lit(k), F.lit(b))])
    bounds = values.groupBy("series").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).withColumn(
        "bins", nbins[F.col("series")]).withColumn(
        "width", (F.col("hi") - F.col("lo")) / F.col("bins").cast("double"))
    raw = F.floor(F.try_divide(F.col("v") - F.col("lo"), F.col("width"))) + 1
    b = (F.when(F.col("hi") == F.col("lo"), F.lit(1))
         .otherwise(F.least(raw, F.col("bins").cast("long"))).cast(T.IntegerType()))
    binned = values.join(F.broadcast(bounds), "series").select("series", b.alias("bin"), "lo", "width")
    counts = binned.groupBy("series", "bin", "lo", "width").agg(F.count(F.lit(1)).alias("count"))
    start = F.col("lo") + (F.col("bin") - 1) * F.col("width")
    return counts.select("series", "bin", start.alias("bin_start"),
                         (start + F.col("width")).alias("bin_end"), "count")


def value_histograms(users: DataFrame, products: DataFrame, events: DataFrame,
                     bins: dict[str, int] = HISTOGRAM_BINS) -> DataFrame:
    """Histograms of user age, product price and event session duration."""
    series = (users.select(F.lit("age").alias("series"), F.col("age").cast("double").alias("v"))
              .unionByName(products.select(F.lit("price").alias("series"),
                                           F.col("price").cast("double").alias("v")))
              .unionByName(events.select(F.lit("session_duration").alias("series"),
                                         F.col("session_duration").cast("double").alias("v"))))
    return histogram(series, bins)


VALUE_HISTOGRAMS_SQL = """
WITH s AS (
  SELECT 'age' AS series, age::DOUBLE AS v, 30 AS bins FROM shop_users WHERE age IS NOT NULL
  UNION ALL SELECT 'price', price::DOUBLE, 50 FROM product_catalog WHERE price IS NOT NULL
  UNION ALL SELECT 'session_duration', session_duration::DOUBLE, 30 FROM landed_events
            WHERE session_duration IS NOT NULL),
b AS (SELECT series, min(v) AS lo, max(v) AS hi, any_value(bins) AS bins,
             (max(v) - min(v)) / any_value(bins) AS width FROM s GROUP BY series),
x AS (SELECT s.series, b.lo, b.width,
             CASE WHEN b.hi = b.lo THEN 1
                  ELSE least(floor((s.v - b.lo) / b.width) + 1, b.bins) END::INTEGER AS bin
      FROM s JOIN b USING (series))
SELECT series, bin, lo + (bin - 1) * width AS bin_start, lo + (bin - 1) * width + width AS bin_end,
       count(*)::BIGINT AS count
FROM x GROUP BY series, bin, lo, width
"""


def run_hour_of_day_activity(spark: SparkSession, root: str) -> DataFrame:
    return hour_of_day_activity(tables.landed_events(spark, root))


def run_minute_timeline(spark: SparkSession, root: str) -> DataFrame:
    return minute_timeline(tables.landed_events(spark, root))


def run_events_over_time(spark: SparkSession, root: str) -> DataFrame:
    return events_over_time(tables.landed_events(spark, root))


def run_ingestion_rate(spark: SparkSession, root: str) -> DataFrame:
    return ingestion_rate(tables.landed_events(spark, root))


def run_value_histograms(spark: SparkSession, root: str) -> DataFrame:
    return value_histograms(tables.shop_users(spark, root), tables.product_catalog(spark, root),
                            tables.landed_events(spark, root))
