"""Event reports over the landed archive: counters, rates, breakdowns, feeds
and alert statuses.

Every landed row counts (repeated rows included) and text is matched exactly.
``t`` is the event time parsed from its ISO-8601 text; rows whose time is null
or unparseable are left out of time-based figures.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money, money_sum
from tillroll.functions.time import clock_label, event_time, instant_lit
from tillroll.operators import quality
from tillroll.plans.common import count_by, top_n
from tillroll.sources import tables

# Default cutoff of the "recent" figures.
DEFAULT_SINCE = dt.datetime(2026, 3, 28, tzinfo=dt.timezone.utc)

# DuckDB text of the event-time parse used by the reference SQL below.
T_SQL = "try_strptime(timestamp, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ'])"


def _sql(text: str) -> str:
    return text.replace("{t}", T_SQL)


def event_counters(events: DataFrame) -> DataFrame:
    """Total, purchases, ERROR-level rows, searches, completed and failed orders;
    one fused scan and all zero when there are no rows."""
    et = F.col("event_type")
    return events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(et == "purchase").alias("purchases"),
        F.count_if(F.col("level") == "ERROR").alias("errors"),
        F.count_if(et == "search").alias("searches"),
        F.count_if(et == "order_complete").alias("completed_orders"),
        F.count_if(et == "order_failed").alias("failed_orders"),
    )


EVENT_COUNTERS_SQL = """
SELECT count(*)::BIGINT AS total_events,
       count_if(event_type = 'purchase')::BIGINT AS purchases,
       count_if(level = 'ERROR')::BIGINT AS errors,
       count_if(event_type = 'search')::BIGINT AS searches,
       count_if(event_type = 'order_complete')::BIGINT AS completed_orders,
       count_if(event_type = 'order_failed')::BIGINT AS failed_orders
FROM landed_events
"""


def percent(part, whole):
    """100 * part / whole as a double; null when whole is 0."""
    return F.try_divide(part * F.lit(100.0), whole)


def event_rates(events: DataFrame) -> DataFrame:
    """Purchase and ERROR-level shares of all events, in percent (null when empty)."""
    total = F.count(F.lit(1))
    return events.agg(
        total.alias("total_events"),
        percent(F.count_if(F.col("event_type") == "purchase"), total).alias("purchase_rate"),
        percent(F.count_if(F.col("level") == "ERROR"), total).alias("error_rate"))


EVENT_RATES_SQL = """
SELECT count(*)::BIGINT AS total_events,
       CASE WHEN count(*) > 0 THEN 100.0 * count_if(event_type = 'purchase') / count(*) END::DOUBLE AS purchase_rate,
       CASE WHEN count(*) > 0 THEN 100.0 * count_if(level = 'ERROR') / count(*) END::DOUBLE AS error_rate
FROM landed_events
"""


def activity_since(events: DataFrame, since=DEFAULT_SINCE,
                   event_type: str | None = None) -> DataFrame:
    """Events (of one type, if given) with time strictly after ``since``."""
    cond = event_time("timestamp") > instant_lit(since)
    if event_type is not None:
        cond = cond & (F.col("event_type") == F.lit(event_type))
    return events.agg(F.count_if(cond).alias("events")).select(
        instant_lit(since).alias("since"), F.lit(event_type).cast("string").alias("event_type"),
        "events")


ACTIVITY_SINCE_SQL = _sql("""
SELECT TIMESTAMP '2026-03-28 00:00:00' AS since, NULL::VARCHAR AS event_type,
       count_if({t} > TIMESTAMP '2026-03-28 00:00:00')::BIGINT AS events
FROM landed_events
""")


def events_by_type(events: DataFrame) -> DataFrame:
    """Events per event_type, null its own group."""
    return count_by(events, "event_type", "event_type", "events", keep_null=True)


EVENTS_BY_TYPE_SQL = """
SELECT event_type, count(*)::BIGINT AS events FROM landed_events GROUP BY event_type
"""


def device_distribution(events: DataFrame, devices: Sequence[str] | None = None) -> DataFrame:
    """Events per non-null device type, optionally only the listed ones."""
    rows = events if devices is None else events.filter(F.col("device_type").isin(*devices))
    return count_by(rows, "device_type", "device_type", "events")


DEVICE_DISTRIBUTION_SQL = """
SELECT device_type, count(*)::BIGINT AS events FROM landed_events
WHERE device_type IS NOT NULL GROUP BY device_type
"""


def share_of_total(counts: DataFrame, count_col: str, name: str = "share",
                   small: bool = True) -> DataFrame:
    """Each row's percentage of the column total.

    For small grouped results (one row per category, the pie charts) the total
    is an unpartitioned window over those rows. With ``small=False`` the total
    is one aggregate collected as a single number, so a large result is never
    gathered into one task.
    """
    if small:
        total = F.sum(count_col).over(Window.partitionBy())
        return counts.withColumn(name, F.col(count_col) * F.lit(100.0) / total)
    value = counts.agg(F.sum(count_col)).first()[0]
    share = (F.col(count_col) * F.lit(100.0) / F.lit(float(value))) if value else F.lit(None)
    return counts.withColumn(name, share.cast("double"))


def device_share(events: DataFrame) -> DataFrame:
    """Each device type's percentage of events with a known device."""
    return share_of_total(device_distribution(events), "events")


DEVICE_SHARE_SQL = """
SELECT device_type, events, (events * 100.0 / sum(events) OVER ())::DOUBLE AS share
FROM (SELECT device_type, count(*)::BIGINT AS events FROM landed_events
      WHERE device_type IS NOT NULL GROUP BY device_type)
"""


def avg_session_duration(events: DataFrame) -> DataFrame:
    """Mean session duration over events (not sessions), negatives included."""
    return events.agg(F.avg("session_duration").alias("avg_session_duration"),
                      F.count("session_duration").alias("events_with_duration"))


AVG_SESSION_DURATION_SQL = """
SELECT avg(session_duration)::DOUBLE AS avg_session_duration,
       count(session_duration)::BIGINT AS events_with_duration
FROM landed_events
"""


def search_frequency(events: DataFrame) -> DataFrame:
    """Rows per non-null search query text (any event type)."""
    return count_by(events, F.col("details.query"), "query", "searches")


SEARCH_FREQUENCY_SQL = """
SELECT details.query AS query, count(*)::BIGINT AS searches FROM landed_events
WHERE details.query IS NOT NULL GROUP BY details.query
"""


def service_activity(events: DataFrame) -> DataFrame:
    """Events per non-null emitting service."""
    return count_by(events, "service", "service", "events")


SERVICE_ACTIVITY_SQL = """
SELECT service, count(*)::BIGINT AS events FROM landed_events
WHERE service IS NOT NULL GROUP BY service
"""


def error_code_breakdown(events: DataFrame) -> DataFrame:
    """Events per non-null error code."""
    return count_by(events, "error_code", "error_code", "events")


ERROR_CODE_BREAKDOWN_SQL = """
SELECT error_code, count(*)::BIGINT AS events FROM landed_events
WHERE error_code IS NOT NULL GROUP BY error_code
"""


def payment_method_usage(events: DataFrame) -> DataFrame:
    """Events per non-null payment method, any event type."""
    return count_by(events, F.col("details.payment_method"), "payment_method", "events")


PAYMENT_METHOD_USAGE_SQL = """
SELECT details.payment_method AS payment_method, count(*)::BIGINT AS events FROM landed_events
WHERE details.payment_method IS NOT NULL GROUP BY details.payment_method
"""


def shipping_method_usage(events: DataFrame) -> DataFrame:
    """Events per non-null shipping method."""
    return count_by(events, F.col("details.shipping_method"), "shipping_method", "events")


SHIPPING_METHOD_USAGE_SQL = """
SELECT details.shipping_method AS shipping_method, count(*)::BIGINT AS events FROM landed_events
WHERE details.shipping_method IS NOT NULL GROUP BY details.shipping_method
"""


def purchases_by_product(events: DataFrame) -> DataFrame:
    """Purchase events per non-null product, catalogued or not."""
    return count_by(events.filter(F.col("event_type") == "purchase"), "product_id",
                    "product_id", "purchases")


PURCHASES_BY_PRODUCT_SQL = """
SELECT product_id, count(*)::BIGINT AS purchases FROM landed_events
WHERE event_type = 'purchase' AND product_id IS NOT NULL GROUP BY product_id
"""


def active_users(events: DataFrame, by: str | None = None) -> DataFrame:
    """Exact distinct non-null users, overall (country null) or per country."""
    if by is None:
        return events.agg(F.lit(None).cast("string").alias("country"),
                          F.count_distinct("user_id").alias("active_users"))
    if by != "country":
        raise ValueError("by must be None or 'country'")
    return events.groupBy(F.col("geo_location.country").alias("country")).agg(
        F.count_distinct("user_id").alias("active_users"))


ACTIVE_USERS_SQL = """
SELECT NULL::VARCHAR AS country, count(DISTINCT user_id)::BIGINT AS active_users
FROM landed_events
"""


def transaction_summary(events: DataFrame) -> DataFrame:
    """Count, sum (in cents, half up) and mean of every non-null amount."""
    rows = events.filter(F.col("details.amount").isNotNull())
    n = F.count(F.lit(1))
    return rows.agg(n.alias("n"), money_sum("details.amount").alias("total_amount")).withColumn(
        "avg_amount", F.try_divide(F.col("total_amount").cast("double"), F.col("n")))


TRANSACTION_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS n,
       coalesce(sum(details.amount::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS total_amount,
       CASE WHEN count(*) > 0 THEN sum(details.amount::DECIMAL(18, 2))::DOUBLE / count(*) END AS avg_amount
FROM landed_events WHERE details.amount IS NOT NULL
"""


def purchase_revenue(events: DataFrame) -> DataFrame:
    """Purchases and their revenue (cents, half up); 0.00 when there are none."""
    rows = events.filter(F.col("event_type") == "purchase")
    return rows.agg(F.count(F.lit(1)).alias("purchases"),
                    money_sum("details.amount").alias("revenue"))


PURCHASE_REVENUE_SQL = """
SELECT count(*)::BIGINT AS purchases,
       coalesce(sum(details.amount::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS revenue
FROM landed_events WHERE event_type = 'purchase'
"""


def failures_by_amount(events: DataFrame) -> DataFrame:
    """Rows per non-null attempted amount rounded to cents, any event type."""
    return count_by(events, money("details.attempted_amount"), "attempted_amount", "failures")


FAILURES_BY_AMOUNT_SQL = """
SELECT details.attempted_amount::DECIMAL(18, 2) AS attempted_amount, count(*)::BIGINT AS failures
FROM landed_events WHERE details.attempted_amount IS NOT NULL GROUP BY 1
"""


def high_value_transactions(events: DataFrame, above: float = 500.0) -> DataFrame:
    """Rows with amount strictly above ``above``: time text, user, amount, method."""
    return events.filter(F.col("details.amount") > F.lit(above)).select(
        "timestamp", "user_id", F.col("details.amount").alias("amount"),
        F.col("details.payment_method").alias("payment_method"))


HIGH_VALUE_TRANSACTIONS_SQL = """
SELECT timestamp, user_id, details.amount AS amount, details.payment_method AS payment_method
FROM landed_events WHERE details.amount > 500
"""


def recent_errors(events: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """ERROR-level rows after ``since`` with code, message and user."""
    t = event_time("timestamp")
    return events.filter((F.col("level") == "ERROR") & (t > instant_lit(since))).select(
        t.alias("timestamp"), "error_code", "message", "user_id")


RECENT_ERRORS_SQL = _sql("""
SELECT {t} AS timestamp, error_code, message, user_id FROM landed_events
WHERE level = 'ERROR' AND {t} > TIMESTAMP '2026-03-28 00:00:00'
""")


def latest_order():
    """Feed order: newest first, then user, type, product and country (nulls last)."""
    return [F.desc("timestamp"), F.asc_nulls_last("user_id"), F.asc_nulls_last("event_type"),
            F.asc_nulls_last("product_id"), F.asc_nulls_last("country")]


def latest_events(events: DataFrame, n: int = 50, since=None) -> DataFrame:
    """The n most recent events (optionally after ``since``) as a ranked feed."""
    rows = events.select(event_time("timestamp").alias("timestamp"), "event_type", "user_id",
                         "product_id", F.col("geo_location.country").alias("country"))
    rows = rows.filter(F.col("timestamp").isNotNull())
    if since is not None:
        rows = rows.filter(F.col("timestamp") > instant_lit(since))
    feed = top_n(rows, n, latest_order(), ["timestamp", "event_type", "user_id", "product_id",
                                         "country"])
    return feed.withColumn("clock", clock_label("timestamp"))


LATEST_EVENTS_SQL = _sql("""
SELECT row_number() OVER (ORDER BY t DESC, user_id NULLS LAST, event_type NULLS LAST,
                          product_id NULLS LAST, country NULLS LAST)::INTEGER AS rank,
       t AS timestamp, event_type, user_id, product_id, country, strftime(t, '%H:%M:%S') AS clock
FROM (SELECT {t} AS t, event_type, user_id, product_id, geo_location.country AS country
      FROM landed_events) WHERE t IS NOT NULL
ORDER BY rank LIMIT 50
""")


def drill_down(events: DataFrame, start=None, end=None, countries: Sequence[str] | None = None,
               event_types: Sequence[str] | None = None) -> DataFrame:
    """Narrow the input of any report to start <= t < end, a set of country codes
    and a set of event types (each optional)."""
    t = event_time("timestamp")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (t >= instant_lit(start))
    if end is not None:
        cond = cond & (t < instant_lit(end))
    if countries is not None:
        cond = cond & F.col("geo_location.country").isin(*countries)
    if event_types is not None:
        cond = cond & F.col("event_type").isin(*event_types)
    return events.filter(cond)


def drill_down_counts(events: DataFrame, start, end, countries: Sequence[str] | None = None,
                      event_types: Sequence[str] | None = None) -> DataFrame:
    """Events, distinct users and purchase revenue per type, for start <= t < end,
    optionally restricted to countries and event types."""
    purchase_amount = F.when(F.col("event_type") == "purchase", F.col("details.amount"))
    rows = drill_down(events, start, end, countries, event_types)
    return rows.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
        money_sum(purchase_amount).alias("revenue"))


# Default drill-down window: the whole of March 2026, all countries and types.
DRILL_START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
DRILL_END = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)

DRILL_DOWN_COUNTS_SQL = _sql("""
SELECT event_type, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users,
       coalesce(sum(CASE WHEN event_type = 'purchase' THEN details.amount::DECIMAL(18, 2) END), 0)::DECIMAL(18, 2) AS revenue
FROM landed_events
WHERE {t} >= TIMESTAMP '2026-03-01 00:00:00' AND {t} < TIMESTAMP '2026-04-01 00:00:00'
GROUP BY event_type
""")


def threshold_alerts(events: DataFrame, error_limit: int = 5, rate_limit: float = 15.0,
                     target_rate: float = 5.0) -> DataFrame:
    """Monitoring status: error alert, error-rate band, distance from the target
    rate and volume band, from one fused scan."""
    total = F.count(F.lit(1))
    stats = events.agg(
        F.count_if(F.col("event_type") == "error").alias("errors"), total.alias("total"),
        percent(F.count_if(F.col("level") == "ERROR"), total).alias("error_rate"))
    return stats.select(
        "errors", "total", "error_rate",
        quality.error_status(F.col("errors"), error_limit).alias("error_status"),
        quality.rate_status(F.col("error_rate"), rate_limit).alias("rate_status"),
        (F.col("error_rate") - F.lit(target_rate)).alias("rate_delta"),
        quality.volume_band(F.col("total")).alias("volume_band"))


THRESHOLD_ALERTS_SQL = """
SELECT errors, total, error_rate,
       CASE WHEN errors > 5 THEN 'Alert!' ELSE 'Normal' END AS error_status,
       CASE WHEN error_rate > 15 THEN 'High' ELSE 'Normal' END AS rate_status,
       error_rate - 5 AS rate_delta,
       CASE WHEN total < 50 THEN 'low' WHEN total < 100 THEN 'medium' ELSE 'high' END AS volume_band
FROM (SELECT count_if(event_type = 'error')::BIGINT AS errors, count(*)::BIGINT AS total,
             CASE WHEN count(*) > 0 THEN 100.0 * count_if(level = 'ERROR') / count(*) END::DOUBLE AS error_rate
      FROM landed_events)
"""


def hourly_error_alerts(events: DataFrame, error_limit: int = 5,
                        rate_limit: float = 15.0) -> DataFrame:
    """Per UTC hour with events: total, errors, error rate and both statuses."""
    t = event_time("timestamp")
    rows = events.select(F.date_trunc("hour", t).alias("hour"), "event_type", "level").filter(
        F.col("hour").isNotNull())
    stats = rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("event_type") == "error").alias("errors"),
        percent(F.count_if(F.col("level") == "ERROR"), F.count(F.lit(1))).alias("error_rate"))
    return stats.select(
        "hour", "total", "errors", "error_rate",
        quality.error_status(F.col("errors"), error_limit).alias("error_status"),
        quality.rate_status(F.col("error_rate"), rate_limit).alias("rate_status"))


HOURLY_ERROR_ALERTS_SQL = _sql("""
SELECT hour, total, errors, error_rate,
       CASE WHEN errors > 5 THEN 'Alert!' ELSE 'Normal' END AS error_status,
       CASE WHEN error_rate > 15 THEN 'High' ELSE 'Normal' END AS rate_status
FROM (SELECT date_trunc('hour', {t}) AS hour, count(*)::BIGINT AS total,
             count_if(event_type = 'error')::BIGINT AS errors,
             (100.0 * count_if(level = 'ERROR') / count(*))::DOUBLE AS error_rate
      FROM landed_events WHERE {t} IS NOT NULL GROUP BY 1)
""")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return tables.landed_events(spark, root)


def run_event_counters(spark: SparkSession, root: str) -> DataFrame:
    return event_counters(_events(spark, root))


def run_event_rates(spark: SparkSession, root: str) -> DataFrame:
    return event_rates(_events(spark, root))


def run_activity_since(spark: SparkSession, root: str) -> DataFrame:
    return activity_since(_events(spark, root))


def run_events_by_type(spark: SparkSession, root: str) -> DataFrame:
    return events_by_type(_events(spark, root))


def run_device_distribution(spark: SparkSession, root: str) -> DataFrame:
    return device_distribution(_events(spark, root))


def run_device_share(spark: SparkSession, root: str) -> DataFrame:
    return device_share(_events(spark, root))


def run_avg_session_duration(spark: SparkSession, root: str) -> DataFrame:
    return avg_session_duration(_events(spark, root))


def run_search_frequency(spark: SparkSession, root: str) -> DataFrame:
    return search_frequency(_events(spark, root))


def run_service_activity(spark: SparkSession, root: str) -> DataFrame:
    return service_activity(_events(spark, root))


def run_error_code_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return error_code_breakdown(_events(spark, root))


def run_payment_method_usage(spark: SparkSession, root: str) -> DataFrame:
    return payment_method_usage(_events(spark, root))


def run_shipping_method_usage(spark: SparkSession, root: str) -> DataFrame:
    return shipping_method_usage(_events(spark, root))


def run_purchases_by_product(spark: SparkSession, root: str) -> DataFrame:
    return purchases_by_product(_events(spark, root))


def run_active_users(spark: SparkSession, root: str) -> DataFrame:
    return active_users(_events(spark, root))


def run_transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    return transaction_summary(_events(spark, root))


def run_purchase_revenue(spark: SparkSession, root: str) -> DataFrame:
    return purchase_revenue(_events(spark, root))


def run_failures_by_amount(spark: SparkSession, root: str) -> DataFrame:
    return failures_by_amount(_events(spark, root))


def run_high_value_transactions(spark: SparkSession, root: str) -> DataFrame:
    return high_value_transactions(_events(spark, root))


def run_recent_errors(spark: SparkSession, root: str) -> DataFrame:
    return recent_errors(_events(spark, root))


def run_latest_events(spark: SparkSession, root: str) -> DataFrame:
    return latest_events(_events(spark, root))


def run_drill_down_counts(spark: SparkSession, root: str) -> DataFrame:
    return drill_down_counts(_events(spark, root), DRILL_START, DRILL_END)


def run_threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    return threshold_alerts(_events(spark, root))


def run_hourly_error_alerts(spark: SparkSession, root: str) -> DataFrame:
    return hourly_error_alerts(_events(spark, root))



def event_type_share(events: DataFrame) -> DataFrame:
    """Each non-null event type's count and percentage of typed events (pie chart)."""
    counts = count_by(events, "event_type", "event_type", "events")
    return share_of_total(counts, "events")


EVENT_TYPE_SHARE_SQL = """
SELECT event_type, events, (events * 100.0 / sum(events) OVER ())::DOUBLE AS share
FROM (SELECT event_type, count(*)::BIGINT AS events FROM landed_events
      WHERE event_type IS NOT NULL GROUP BY event_type)
"""


def rejected_event_rows(events: DataFrame) -> DataFrame:
    """Routed events that cannot be staged, counted per event type and reason
    (missing user, product or order id, or an unparseable time)."""
    from tillroll.operators.staging import null_event_keys
    return null_event_keys(events).groupBy("event_type", "reason").agg(
        F.count(F.lit(1)).alias("rows"))


REJECTED_EVENT_ROWS_SQL = _sql("""
SELECT event_type, reason, count(*)::BIGINT AS rows FROM (
  SELECT event_type,
         CASE WHEN user_id IS NULL THEN 'missing user_id'
              WHEN product_id IS NULL THEN 'missing product_id'
              WHEN {t} IS NULL THEN 'unparseable timestamp'
              WHEN event_type IN ('order_complete', 'order_failed') AND details.order_id IS NULL
                THEN 'missing order_id' END AS reason
  FROM landed_events
  WHERE event_type IN ('search', 'error', 'order_complete', 'purchase', 'order_failed'))
WHERE reason IS NOT NULL GROUP BY ALL
""")


def run_event_type_share(spark: SparkSession, root: str) -> DataFrame:
    return event_type_share(_events(spark, root))


def run_rejected_event_rows(spark: SparkSession, root: str) -> DataFrame:
    return rejected_event_rows(_events(spark, root))
