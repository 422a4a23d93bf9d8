"""Reference SQL (DuckDB dialect) for the star-schema models and reports.

Each statement restates one model over the source tables (registered as views
under their names) so the tests can compare the Spark result with it. The
audit time is the default run time, 2026-04-01 00:00:00 UTC.
"""

from tillroll.plans.events import T_SQL

TYPES = "('search', 'error', 'order_complete', 'purchase', 'order_failed')"
RUN_AT = "TIMESTAMP '2026-04-01 00:00:00'"

# Valid staged-event rows before one-row-per-key, with their key.
VALID_EVENTS = f"""
SELECT md5(user_id || product_id || CAST(ts AS VARCHAR) || event_type || 'supabase') AS event_sk,
       user_id, product_id, ts, event_type, session_id, device_type, geo_country, geo_city,
       landed_at
FROM (SELECT user_id, product_id, {T_SQL} AS ts, event_type, session_id, device_type,
             geo_location.country AS geo_country, geo_location.city AS geo_city,
             details.order_id AS order_id, landed_at
      FROM landed_events WHERE event_type IN {TYPES})
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND ts IS NOT NULL
  AND (event_type NOT IN ('order_complete', 'order_failed') OR order_id IS NOT NULL)
"""

STAGED_EVENTS = f"""
SELECT event_sk, user_id, product_id, ts AS timestamp, event_type,
       r.s AS session_id, r.d AS device_type, r.c AS geo_country, r.y AS geo_city
FROM (SELECT event_sk, user_id, product_id, ts, event_type,
             first({{'s': session_id, 'd': device_type, 'c': geo_country, 'y': geo_city}}
                   ORDER BY session_id NULLS FIRST, device_type NULLS FIRST,
                            geo_country NULLS FIRST, geo_city NULLS FIRST) AS r
      FROM ({VALID_EVENTS}) GROUP BY ALL)
"""

STAGE_EVENTS_SQL = f"""
SELECT *, 'supabase' AS source, {RUN_AT} AS created_at, {RUN_AT} AS updated_at
FROM ({STAGED_EVENTS})
"""

ORDER_ROWS = f"""
WITH b AS (
  SELECT event_type, details.order_id AS order_id, user_id, product_id, {T_SQL} AS ts,
         details.items[1].quantity::INTEGER AS q, details.amount::DECIMAL(18, 2) AS amt,
         details.payment_method AS pm
  FROM landed_events WHERE event_type IN ('order_complete', 'order_failed', 'purchase'))
SELECT DISTINCT order_id, user_id, product_id, ts, q AS quantity, amt AS amount,
       pm AS payment_method, 'Completed' AS status
FROM b WHERE event_type = 'order_complete' AND order_id IS NOT NULL AND user_id IS NOT NULL
  AND product_id IS NOT NULL AND ts IS NOT NULL AND pm IS NOT NULL AND q > 0 AND amt > 0
UNION ALL
SELECT DISTINCT order_id, user_id, product_id, ts, 0, 0::DECIMAL(18, 2), pm, 'Failed'
FROM b WHERE event_type = 'order_failed' AND order_id IS NOT NULL AND user_id IS NOT NULL
  AND product_id IS NOT NULL AND ts IS NOT NULL AND pm IS NOT NULL
UNION ALL
SELECT 'mock_order_id', user_id, product_id, ts, q, amt, pm, 'Purchase'
FROM b WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
  AND ts IS NOT NULL AND pm IS NOT NULL AND q > 0 AND amt > 0
"""

STAGED_ORDERS = f"""
SELECT md5(order_id || 'supabase' || status || CAST(ts AS VARCHAR) || user_id || product_id)
         AS order_sk,
       order_id, user_id, product_id, ts AS timestamp, quantity, amount, payment_method, status
FROM ({ORDER_ROWS})
"""

STAGE_ORDERS_SQL = f"""
SELECT *, 'supabase' AS source, {RUN_AT} AS created_at, {RUN_AT} AS updated_at
FROM ({STAGED_ORDERS})
"""

NUMBER_PURCHASES_SQL = f"""
SELECT timestamp, user_id, product_id, quantity, amount, payment_method,
       row_number() OVER (PARTITION BY timestamp ORDER BY user_id, product_id, quantity,
                          amount, payment_method)::INTEGER AS rn
FROM ({STAGED_ORDERS}) WHERE status = 'Purchase'
"""

STAGE_USERS_SQL = f"""
SELECT md5(user_id || 'supabase') AS user_sk, user_id, username, email, full_name, sex,
       age::INTEGER AS age, country, city, 'supabase' AS source, {RUN_AT} AS created_at,
       {RUN_AT} AS updated_at
FROM (SELECT DISTINCT user_id, username, email, full_name, sex, age, country, city
      FROM shop_users)
"""

DIM_USERS_SQL = """
SELECT DISTINCT md5(user_id || 'supabase') AS user_sk, user_id, username, email, sex,
       age::INTEGER AS age, country, city, 'supabase' AS source
FROM shop_users
"""

SNAPSHOT_ROWS = """
SELECT product_id, name AS product_name, category, subcategory, brand, description,
       price::DECIMAL(18, 2) AS price, stock, rating::DECIMAL(18, 2) AS rating, snapshot_at,
       lag(snapshot_at) OVER w AS prev_at, lag(price::DECIMAL(18, 2)) OVER w AS prev_price,
       lag(stock) OVER w AS prev_stock
FROM (SELECT DISTINCT * FROM catalog_snapshots)
WINDOW w AS (PARTITION BY product_id ORDER BY snapshot_at)
"""

SNAPSHOT_PRODUCT_HISTORY_SQL = f"""
SELECT product_id, product_name, category, subcategory, brand, description, price, stock, rating,
       snapshot_at AS valid_from,
       lead(snapshot_at) OVER (PARTITION BY product_id ORDER BY snapshot_at) AS valid_to
FROM ({SNAPSHOT_ROWS})
WHERE prev_at IS NULL OR price IS DISTINCT FROM prev_price OR stock IS DISTINCT FROM prev_stock
"""

STAGE_PRODUCTS_SQL = f"""
SELECT md5(product_id || 'supabase') AS product_sk, product_id, product_name, category,
       subcategory, brand, description, price, stock, rating, 'supabase' AS source,
       {RUN_AT} AS created_at, {RUN_AT} AS updated_at
FROM ({SNAPSHOT_ROWS}) WHERE prev_at IS NULL
"""

DIM_PRODUCT_SQL = STAGE_PRODUCTS_SQL

DIM_DATE_SQL = f"""
SELECT md5(CAST(ts AS VARCHAR) || 'supabase') AS date_sk, ts AS timestamp,
       year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, day(ts)::INTEGER AS day,
       week(ts)::INTEGER AS week, quarter(ts)::INTEGER AS quarter
FROM (SELECT DISTINCT ts FROM ({VALID_EVENTS}))
"""

KNOWN_KEYS = """
known_users AS (SELECT DISTINCT user_id FROM shop_users),
known_products AS (SELECT DISTINCT product_id FROM catalog_snapshots)
"""

FACT_EVENT_SQL = f"""
WITH {KNOWN_KEYS}
SELECT e.event_sk, md5(u.user_id || 'supabase') AS user_sk,
       md5(p.product_id || 'supabase') AS product_sk,
       md5(CAST(e.timestamp AS VARCHAR) || 'supabase') AS date_sk,
       e.event_type, e.session_id, e.device_type, e.geo_country, e.geo_city
FROM ({STAGED_EVENTS}) e
LEFT JOIN known_users u ON e.user_id = u.user_id
LEFT JOIN known_products p ON e.product_id = p.product_id
"""

FACT_ORDER_SQL = f"""
WITH {KNOWN_KEYS}
SELECT o.order_sk, md5(u.user_id || 'supabase') AS user_sk,
       md5(p.product_id || 'supabase') AS product_sk,
       md5(CAST(o.timestamp AS VARCHAR) || 'supabase') AS date_sk,
       o.quantity, o.amount, o.payment_method, o.status
FROM ({STAGED_ORDERS}) o
LEFT JOIN known_users u ON o.user_id = u.user_id
LEFT JOIN known_products p ON o.product_id = p.product_id
"""

FIRST_VERSIONS = f"SELECT product_id, category FROM ({SNAPSHOT_ROWS}) WHERE prev_at IS NULL"

SALES_BY_CATEGORY_STATUS_SQL = f"""
SELECT p.category, o.status, count(*)::BIGINT AS orders, sum(o.quantity)::BIGINT AS units,
       sum(o.amount)::DECIMAL(18, 2) AS revenue
FROM ({STAGED_ORDERS}) o LEFT JOIN ({FIRST_VERSIONS}) p ON o.product_id = p.product_id
GROUP BY p.category, o.status
"""

SALES_BY_USER_COUNTRY_SQL = f"""
SELECT u.country, o.status, count(*)::BIGINT AS orders, sum(o.quantity)::BIGINT AS units,
       sum(o.amount)::DECIMAL(18, 2) AS revenue
FROM ({STAGED_ORDERS}) o LEFT JOIN shop_users u ON o.user_id = u.user_id
GROUP BY u.country, o.status
"""

SALES_BY_DAY_SQL = f"""
SELECT CAST(timestamp AS DATE) AS day, status, count(*)::BIGINT AS orders,
       sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(18, 2) AS revenue
FROM ({STAGED_ORDERS}) GROUP BY 1, 2
"""

SALES_BY_PAYMENT_METHOD_SQL = f"""
SELECT payment_method, status, count(*)::BIGINT AS orders, sum(quantity)::BIGINT AS units,
       sum(amount)::DECIMAL(18, 2) AS revenue
FROM ({STAGED_ORDERS}) GROUP BY 1, 2
"""

EXPORT_SALES_REPORT_SQL = SALES_BY_CATEGORY_STATUS_SQL

UNMATCHED_DIMENSION_KEYS_SQL = f"""
WITH e AS ({STAGED_EVENTS})
SELECT 'user' AS kind, user_id AS id, count(*)::BIGINT AS events FROM e
WHERE user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'product', product_id, count(*)::BIGINT FROM e
WHERE product_id NOT IN (SELECT product_id FROM catalog_snapshots WHERE product_id IS NOT NULL)
GROUP BY product_id
"""

DUPLICATE_KEY_REPORT_SQL = f"""
SELECT 'stage_events' AS table_name, event_sk AS key_value, count(*)::BIGINT AS occurrences
FROM ({VALID_EVENTS}) GROUP BY event_sk HAVING count(*) > 1
UNION ALL
SELECT 'stage_orders', order_sk, count(*)::BIGINT FROM ({STAGED_ORDERS})
WHERE order_sk IS NOT NULL GROUP BY order_sk HAVING count(*) > 1
"""

VALIDATE_ORDER_BATCH_SQL = f"""
SELECT 'completed_order_id_not_null' AS check_name,
       count_if(event_type = 'order_complete')::BIGINT AS rows,
       count_if(event_type = 'order_complete' AND details.order_id IS NULL)::BIGINT AS failing_rows,
       count_if(event_type = 'order_complete' AND details.order_id IS NULL) = 0 AS passed
FROM landed_events
UNION ALL
SELECT 'raw_input_present', count(*)::BIGINT, 0::BIGINT, TRUE FROM landed_events
UNION ALL
SELECT 'orders_not_empty', count(*)::BIGINT, CASE WHEN count(*) = 0 THEN 1 ELSE 0 END::BIGINT,
       count(*) > 0
FROM ({STAGED_ORDERS})
"""

# Rows each model of the refresh holds, after the check results.
REFRESH_MODELS = [
    ("stage_events", STAGED_EVENTS), ("stage_orders", STAGED_ORDERS),
    ("stage_users", STAGE_USERS_SQL), ("snapshot_product_history", SNAPSHOT_PRODUCT_HISTORY_SQL),
    ("stage_products", STAGE_PRODUCTS_SQL), ("dim_users", DIM_USERS_SQL),
    ("dim_product", DIM_PRODUCT_SQL), ("dim_date", DIM_DATE_SQL),
    ("fact_event", FACT_EVENT_SQL), ("fact_order", FACT_ORDER_SQL),
]

REFRESH_WAREHOUSE_SQL = (
    f"SELECT check_name AS step, rows, passed FROM ({VALIDATE_ORDER_BATCH_SQL})\n"
    + "".join(f"UNION ALL SELECT '{name}', count(*)::BIGINT, TRUE FROM ({sql})\n"
              for name, sql in REFRESH_MODELS))

REPAIR_LATE_KEYS_SQL = f"""
WITH seen AS (SELECT product_id, min(snapshot_at) AS first_at FROM catalog_snapshots GROUP BY 1),
     landed_events AS (SELECT * FROM main.landed_events WHERE landed_at < TIMESTAMPTZ '2026-03-15 00:00:00+00')
SELECT e.event_sk, e.product_id, md5(s.product_id || 'supabase') AS product_sk,
       coalesce(s.first_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00', FALSE) AS repaired
FROM ({STAGED_EVENTS}) e LEFT JOIN seen s ON e.product_id = s.product_id
"""
