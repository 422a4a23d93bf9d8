"""The threshold panels of the monitoring dashboards: a count each, and the colour
that it gives the panel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.time import event_time, instant_lit
from tillroll.operators.quality import colour_steps, share_of_range
from tillroll.plans.events import T_SQL
from tillroll.sources import tables

# From when events count as recent, and the day whose events count as today's.
SINCE = dt.datetime(2024, 12, 20, 12, tzinfo=dt.timezone.utc)
TODAY = dt.datetime(2025, 7, 15, tzinfo=dt.timezone.utc)
RED_FROM_80 = {0: "green", 80: "red"}


def _panels(rows: DataFrame, panels: dict[str, tuple[Column, dict[float, str]]]) -> DataFrame:
    """One row per panel, all counted in one scan."""
    counts = rows.agg(*[F.count_if(which).alias(f"_{i}") for i, (which, _) in enumerate(panels.values())])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("panel"), F.col(f"_{i}").alias("value"), colour_steps(F.col(f"_{i}"), steps).alias("colour"))
        for i, (name, (_, steps)) in enumerate(panels.items())])))


def monitoring_panels(events: DataFrame, products: DataFrame, since=SINCE, today=TODAY) -> DataFrame:
    """Every threshold panel with its value and colour. Steps are row counts from
    which a colour holds; those of the purchases are shares of the range 10 to 58."""
    every, t = F.lit(True), event_time("timestamp")
    category = lambda name: (F.col("category") == name, RED_FROM_80)
    catalog = _panels(products, {
        "Total Products": (every, RED_FROM_80), "Fashion Products": category("Fashion"),
        "Electronics Products": category("Electronics"), "Beauty Products": category("Beauty")})
    alarm = {0: "dark-red", 80: "red"}
    return catalog.unionByName(_panels(events, {
        "Total Events": (every, {0: "semi-dark-red", 80: "dark-red"}),
        "Total Global Events": (every, {0: "green", 50: "yellow", 100: "red"}),
        "Purchase Events": (F.col("event_type") == "purchase", {
            0: "green", share_of_range(10, 58, 0.70): "orange", share_of_range(10, 58, 0.85): "red"}),
        "Error Alert Monitor": (F.col("level") == "ERROR", alarm),
        "Recent Activity": (t > instant_lit(since), alarm),
        "Events Today": (t >= instant_lit(today), alarm)}))


MONITORING_PANELS_SQL = f"""
WITH e AS (SELECT count(*) AS n, count_if(event_type = 'purchase') AS purchases, count_if(level = 'ERROR') AS errors,
                  count_if({T_SQL} > TIMESTAMP '2024-12-20 12:00:00') AS recent,
                  count_if({T_SQL} >= TIMESTAMP '2025-07-15 00:00:00') AS today FROM landed_events),
     p AS (SELECT count(*) AS n, count_if(category = 'Fashion') AS fashion, count_if(category = 'Electronics') AS electronics,
                  count_if(category = 'Beauty') AS beauty FROM product_catalog)
SELECT panel, value::BIGINT AS value, CASE WHEN value >= high THEN c3 WHEN value >= low THEN c2 ELSE c1 END AS colour
FROM (SELECT 'Total Products' AS panel, n AS value, 80 AS low, 80 AS high, 'green' AS c1, 'red' AS c2, 'red' AS c3 FROM p
      UNION ALL SELECT 'Fashion Products', fashion, 80, 80, 'green', 'red', 'red' FROM p
      UNION ALL SELECT 'Electronics Products', electronics, 80, 80, 'green', 'red', 'red' FROM p
      UNION ALL SELECT 'Beauty Products', beauty, 80, 80, 'green', 'red', 'red' FROM p
      UNION ALL SELECT 'Total Events', n, 80, 80, 'semi-dark-red', 'dark-red', 'dark-red' FROM e
      UNION ALL SELECT 'Total Global Events', n, 50, 100, 'green', 'yellow', 'red' FROM e
      UNION ALL SELECT 'Purchase Events', purchases, 43.6, 50.8, 'green', 'orange', 'red' FROM e
      UNION ALL SELECT 'Error Alert Monitor', errors, 80, 80, 'dark-red', 'red', 'red' FROM e
      UNION ALL SELECT 'Recent Activity', recent, 80, 80, 'dark-red', 'red', 'red' FROM e
      UNION ALL SELECT 'Events Today', today, 80, 80, 'dark-red', 'red', 'red' FROM e)
"""


def run_monitoring_panels(spark: SparkSession, root: str) -> DataFrame:
    return monitoring_panels(tables.landed_events(spark, root), tables.product_catalog(spark, root))
