"""The business report's pages on products and users, from the star schema.

Each fact table is summed up per key on its own before the two meet, so a key's events
never multiply its orders, and only one row per key is joined to the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY
from tillroll.operators import facts
from tillroll.plans import warehouse, warehouse_sql
from tillroll.schemas import DEFAULT_SOURCE
from tillroll.session import prepare

STATUSES = {"purchases": "Purchase", "completed_orders": "Completed", "failed_orders": "Failed"}


def _order_sums(orders: DataFrame, key: str) -> DataFrame:
    return orders.groupBy(key).agg(*[F.count_if(F.col("status") == s).alias(name) for name, s in STATUSES.items()],
                                   F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"))


def _page(dim: DataFrame, key: str, attributes: list[str], events: DataFrame, orders: DataFrame, order: list[str]) -> DataFrame:
    """One row per dimension row, and one for facts without a dimension row."""
    # A key has one row of each at most, so the greatest value is the only one.
    both = events.unionByName(orders, allowMissingColumns=True)
    both = both.groupBy(key).agg(*[F.max(c).alias(c) for c in both.columns if c != key])
    known = dim.select(key, *attributes).join(both, key, "left")
    rows = known.unionByName(both.filter(F.col(key).isNull()), allowMissingColumns=True)
    kinds = dict(rows.dtypes)
    zero = lambda c: F.col(c) if kinds[c] == "timestamp" else F.coalesce(F.col(c), F.lit(0)).cast(MONEY if c == "revenue" else "bigint").alias(c)
    return rows.select(*attributes, *[zero(c) for c in order])


def product_report(dim_product: DataFrame, fact_event: DataFrame, fact_order: DataFrame) -> DataFrame:
    """Per product: its events, searches, distinct known users, orders by status,
    units and revenue. Facts without a product are one row with null attributes."""
    events = fact_event.groupBy("product_sk").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "search").alias("searches"),
        F.count_distinct("user_sk").alias("users"))
    return _page(dim_product, "product_sk", ["product_id", "product_name", "category"], events, _order_sums(fact_order, "product_sk"),
                 ["events", "searches", "users", *STATUSES, "units", "revenue"])


def user_report(dim_users: DataFrame, keyed_events: DataFrame, fact_order: DataFrame) -> DataFrame:
    """Per user: events with the first and last instant and the number of days,
    distinct known products, orders by status, units and revenue. Facts without a
    user are one row with null attributes.

    ``keyed_events`` are staged events with their dimension keys, which still hold
    the instant that the date dimension would give back.
    """
    events = keyed_events.groupBy("user_sk").agg(
        F.count(F.lit(1)).alias("events"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.count_distinct(F.to_date("timestamp")).alias("active_days"), F.count_distinct("product_sk").alias("products"))
    return _page(dim_users, "user_sk", ["user_id", "country", "city"], events, _order_sums(fact_order, "user_sk"),
                 ["events", "first_seen", "last_seen", "active_days", "products", *STATUSES, "units", "revenue"])


def _report_sql(attributes: str, dim: str, key: str, measures: str, zeros: str) -> str:
    return f"""
WITH dim AS ({dim}),
     ev AS (SELECT f.{key}, {measures} FROM ({warehouse_sql.FACT_EVENT_SQL}) f
            JOIN ({warehouse_sql.DIM_DATE_SQL}) d USING (date_sk) GROUP BY 1),
     od AS (SELECT {key}, count_if(status = 'Purchase') AS purchases, count_if(status = 'Completed') AS completed_orders,
                   count_if(status = 'Failed') AS failed_orders, sum(quantity) AS units, sum(amount) AS revenue
            FROM ({warehouse_sql.FACT_ORDER_SQL}) GROUP BY 1),
     keys AS (SELECT {key}, {attributes} FROM dim
              UNION ALL SELECT NULL, NULL, NULL, NULL WHERE EXISTS (SELECT 1 FROM ev WHERE {key} IS NULL)
                                                         OR EXISTS (SELECT 1 FROM od WHERE {key} IS NULL))
SELECT {attributes}, {zeros}, coalesce(purchases, 0)::BIGINT AS purchases, coalesce(completed_orders, 0)::BIGINT AS completed_orders,
       coalesce(failed_orders, 0)::BIGINT AS failed_orders, coalesce(units, 0)::BIGINT AS units,
       coalesce(revenue, 0)::DECIMAL(18, 2) AS revenue
FROM keys LEFT JOIN ev ON keys.{key} IS NOT DISTINCT FROM ev.{key} LEFT JOIN od ON keys.{key} IS NOT DISTINCT FROM od.{key}
"""


PRODUCT_REPORT_SQL = _report_sql(
    "product_id, product_name, category", warehouse_sql.DIM_PRODUCT_SQL, "product_sk",
    "count(*) AS events, count_if(event_type = 'search') AS searches, count(DISTINCT user_sk) AS users",
    "coalesce(events, 0)::BIGINT AS events, coalesce(searches, 0)::BIGINT AS searches, coalesce(users, 0)::BIGINT AS users")
USER_REPORT_SQL = _report_sql(
    "user_id, country, city", warehouse_sql.DIM_USERS_SQL, "user_sk",
    'count(*) AS events, min("timestamp") AS first_seen, max("timestamp") AS last_seen, '
    'count(DISTINCT CAST("timestamp" AS DATE)) AS active_days, count(DISTINCT product_sk) AS products',
    "coalesce(events, 0)::BIGINT AS events, first_seen, last_seen, coalesce(active_days, 0)::BIGINT AS active_days, "
    "coalesce(products, 0)::BIGINT AS products")


def _star(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    prepare(spark)
    m = warehouse._compose(spark, root, {"stage_events", "stage_orders", "dim_users", "dim_product"})
    dims = m["dim_users"], m["dim_product"]
    return *dims, facts.with_dimension_keys(m["stage_events"], *dims, DEFAULT_SOURCE), facts.fact_order(m["stage_orders"], *dims)


def run_product_report(spark: SparkSession, root: str) -> DataFrame:
    _, products, events, orders = _star(spark, root)
    return product_report(products, events, orders)


def run_user_report(spark: SparkSession, root: str) -> DataFrame:
    users, _, events, orders = _star(spark, root)
    return user_report(users, events, orders)
