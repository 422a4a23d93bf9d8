"""Reference SQL (DuckDB dialect) for routing, catalogs, the wide log and the
incremental loads."""

from tillroll.plans.events import T_SQL
from tillroll.plans.warehouse_sql import VALID_EVENTS

COMMON = """timestamp, level, service, event_type, user_id, session_id, product_id,
       session_duration, device_type, geo_location.country AS geo_country,
       geo_location.city AS geo_city"""

QUANTITIES = "list_transform(details.items, lambda x: x.quantity)"

ROUTE_SEARCH_SQL = f"""
SELECT {COMMON}, details.query AS query, details.results_count AS results_count
FROM landed_events WHERE event_type = 'search'
"""

ROUTE_ERROR_SQL = f"""
SELECT {COMMON}, error_code, message, error_at FROM landed_events WHERE event_type = 'error'
"""

ROUTE_ORDER_COMPLETE_SQL = f"""
SELECT {COMMON}, details.amount AS amount, details.shipping_address AS shipping_address,
       {QUANTITIES} AS quantity, details.order_id AS order_id,
       details.shipping_method AS shipping_method, details.delivery_estimate AS delivery_estimate,
       details.completed_at AS completed_at, details.payment_method AS payment_method
FROM landed_events WHERE event_type = 'order_complete'
"""

ROUTE_PURCHASE_SQL = f"""
SELECT {COMMON}, details.amount AS amount, details.payment_method AS payment_method,
       {QUANTITIES} AS quantity, details.shipping_address AS shipping_address
FROM landed_events WHERE event_type = 'purchase'
"""

ROUTE_ORDER_FAILED_SQL = f"""
SELECT {COMMON}, details.order_id AS order_id, details.attempted_amount AS attempted_amount,
       details.failed_at AS failed_at, details.payment_method AS payment_method
FROM landed_events WHERE event_type = 'order_failed'
"""

ROUTE_LANDED_EVENTS_SQL = """
SELECT t.table_name, count(e.event_type)::BIGINT AS rows
FROM (VALUES ('search', 'search_response'), ('error', 'error_response'),
             ('order_complete', 'order_complete_response'), ('purchase', 'purchase_response'),
             ('order_failed', 'order_failed_response')) AS t(event_type, table_name)
LEFT JOIN landed_events e ON e.event_type = t.event_type
GROUP BY t.table_name
"""

ROUTE_NEW_EVENTS_SQL = """
SELECT t.table_name, e.source_file, count(*)::BIGINT AS rows
FROM landed_events e
JOIN (VALUES ('search', 'search_response'), ('error', 'error_response'),
             ('order_complete', 'order_complete_response'), ('purchase', 'purchase_response'),
             ('order_failed', 'order_failed_response')) AS t(event_type, table_name)
  ON e.event_type = t.event_type
GROUP BY t.table_name, e.source_file
"""

LOAD_CATALOGS_SQL = """
SELECT 'users' AS catalog, count(*)::BIGINT AS rows, count(DISTINCT user_id)::BIGINT AS distinct_keys,
       count_if(user_id IS NULL)::BIGINT AS null_keys,
       count_if(username IS NULL)::BIGINT AS rows_missing_name
FROM shop_users
UNION ALL
SELECT 'products', count(*)::BIGINT, count(DISTINCT product_id)::BIGINT,
       count_if(product_id IS NULL)::BIGINT, count_if(name IS NULL)::BIGINT
FROM product_catalog
"""

# After landing time and file, remaining ties go to the greatest row, compared
# column by column with nulls lowest.
WIDE_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "product_id", "event_type", "level", "service", "session_duration", "device_type",
    "geo_country", "geo_city", "details_amount", "details_payment_method", "details_items",
    "details_order_id", "details_query", "details_results_count", "details_shipping_method",
    "details_delivery_estimate", "details_completed_at", "details_shipping_address",
    "error_code", "message", "error_at", "attempted_amount", "failed_at"])

LOAD_WIDE_EVENT_LOG_SQL = f"""
SELECT timestamp, user_id, session_id, product_id, event_type, level, service,
       session_duration, device_type, geo_country, geo_city, details_amount,
       details_payment_method, details_items, details_order_id, details_query,
       details_results_count, details_shipping_method, details_delivery_estimate,
       details_completed_at, details_shipping_address, error_code, message, error_at,
       attempted_amount, failed_at
FROM (
  SELECT {T_SQL} AS timestamp, user_id, session_id, product_id, event_type, level, service,
         session_duration::INTEGER AS session_duration, device_type,
         geo_location.country AS geo_country, geo_location.city AS geo_city,
         details.amount AS details_amount, details.payment_method AS details_payment_method,
         CASE WHEN details.items IS NOT NULL THEN to_json(details.items)::VARCHAR END AS details_items,
         details.order_id AS details_order_id, details.query AS details_query,
         details.results_count::INTEGER AS details_results_count,
         details.shipping_method AS details_shipping_method,
         details.delivery_estimate AS details_delivery_estimate,
         details.completed_at AS details_completed_at,
         details.shipping_address AS details_shipping_address,
         error_code, message, error_at, details.attempted_amount AS attempted_amount,
         details.failed_at AS failed_at,
         landed_at, source_file
  FROM landed_events
  WHERE {T_SQL} IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL)
QUALIFY row_number() OVER (
  PARTITION BY timestamp, user_id, session_id
  ORDER BY landed_at DESC, source_file DESC, {WIDE_TIE_BREAK}) = 1
"""

INCREMENTAL_EVENT_LOAD_SQL = f"""
SELECT event_sk, any_value(user_id) AS user_id, any_value(product_id) AS product_id,
       any_value(ts) AS timestamp, any_value(event_type) AS event_type,
       CASE WHEN min(landed_at) < TIMESTAMPTZ '2026-03-15 00:00:00+00' THEN 1 ELSE 2 END::INTEGER
         AS load_run
FROM ({VALID_EVENTS}) GROUP BY event_sk
"""

UPSERT_USER_PROFILES_SQL = """
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id ORDER BY written_at DESC, username DESC NULLS LAST,
      email DESC NULLS LAST, full_name DESC NULLS LAST, sex DESC NULLS LAST,
      country DESC NULLS LAST, city DESC NULLS LAST, age DESC NULLS LAST) AS rn
    FROM profile_writes) WHERE rn = 1)
SELECT coalesce(u.user_id, w.user_id) AS user_id,
       CASE WHEN w.user_id IS NOT NULL THEN w.username ELSE u.username END AS username,
       CASE WHEN w.user_id IS NOT NULL THEN w.email ELSE u.email END AS email,
       CASE WHEN w.user_id IS NOT NULL THEN w.full_name ELSE u.full_name END AS full_name,
       u.first_name, u.last_name,
       CASE WHEN w.user_id IS NOT NULL THEN w.sex ELSE u.sex END AS sex,
       CASE WHEN w.user_id IS NOT NULL THEN w.age ELSE u.age END::INTEGER AS age,
       CASE WHEN w.user_id IS NOT NULL THEN w.country ELSE u.country END AS country,
       CASE WHEN w.user_id IS NOT NULL THEN w.city ELSE u.city END AS city,
       u.signup_date, w.written_at AS last_written_at
FROM shop_users u FULL JOIN w ON u.user_id = w.user_id
"""
