"""Active users of any span of days, exactly, from stored days.

Each day's users are stored once, as a partition. A user who is active on several days
of a span counts once in it: counting needs these narrow rows only, never the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.time import event_time
from tillroll.plans.events import T_SQL
from tillroll.plans.ingest import load_run
from tillroll.session import prepare, work_dir
from tillroll.sources import tables

SPANS = {"weekly_users": 7, "monthly_users": 30}


def active_days(events: DataFrame) -> DataFrame:
    """One row per UTC day of event time and user."""
    days = events.select(F.to_date(event_time("timestamp")).alias("day"), "user_id")
    return days.filter(F.col("day").isNotNull() & F.col("user_id").isNotNull()).distinct()


def store_active_days(spark: SparkSession, events: DataFrame, table: str, run: int) -> None:
    """Add the days and users of a batch of events that ``table`` doesn't hold yet.
    Only the days that the batch touches are read; a replayed run changes nothing."""
    load_run(spark, active_days(events), table, ["user_id"], run, "day")


def users_between(days: DataFrame, first, last) -> DataFrame:
    """The number of distinct users from day ``first`` to day ``last``."""
    return days.filter(F.col("day").between(F.lit(first), F.lit(last))).agg(F.count_distinct("user_id").alias("users"))


def rolling_users(days: DataFrame, spans: dict[str, int] = SPANS) -> DataFrame:
    """Distinct users of each day and of the spans that end with it, from rows that
    are different in day and user.

    A user enters a span's count on an active day and leaves it when the span has
    passed, or on the next active day, which enters them again. So each row gives one
    entry and one exit, and no row is copied for the days of a span. The running sum
    is over one row per day.
    """
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    moves = [F.struct(F.col("day").alias("at"), *[F.lit(1).alias(name) for name in spans])]
    for span, length in spans.items():
        leaves = F.least(F.date_add("day", length), F.col("following"))
        moves.append(F.struct(leaves.alias("at"), *[F.lit(-1 if name == span else 0).alias(name) for name in spans]))
    changes = days.withColumn("following", following).select(F.inline(F.array(*moves))).groupBy("at").agg(
        *[F.sum(name).alias(name) for name in spans])
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select(F.col("at").alias("day"), *[F.sum(name).over(so_far).alias(name) for name in spans])
    daily = days.groupBy("day").agg(F.count(F.lit(1)).alias("daily_users"))
    return daily.join(totals, "day")


ROLLING_ACTIVE_USERS_SQL = f"""
WITH d AS (SELECT DISTINCT CAST({T_SQL} AS DATE) AS day, user_id FROM landed_events
           WHERE {T_SQL} IS NOT NULL AND user_id IS NOT NULL)
SELECT t.day, count(DISTINCT CASE WHEN d.day = t.day THEN user_id END)::BIGINT AS daily_users,
       count(DISTINCT CASE WHEN d.day > t.day - 7 THEN user_id END)::BIGINT AS weekly_users,
       count(DISTINCT user_id)::BIGINT AS monthly_users
FROM (SELECT DISTINCT day FROM d) t JOIN d ON d.day BETWEEN t.day - 29 AND t.day
GROUP BY t.day
"""


def run_rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Store the archive's active days and count from them."""
    prepare(spark)
    table = work_dir(spark, "active_days") + "/active_days"
    store_active_days(spark, tables.landed_events(spark, root), table, 1)
    days = spark.read.schema("user_id string, day date, load_run int").parquet(table)
    return rolling_users(days.select("day", "user_id"))
