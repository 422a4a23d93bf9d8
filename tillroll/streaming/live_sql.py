"""Reference SQL (DuckDB dialect) for parsing topic messages and for the final
values of the live figures after the whole topic has been read."""

# Messages as text, with the parse flag: a well-formed JSON object.
MESSAGES = """
SELECT kafka_partition, kafka_offset, kafka_ts, v,
       CASE WHEN v IS NULL OR v = '' THEN FALSE
            WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE FALSE END AS parse_ok
FROM (SELECT kafka_partition, kafka_offset, kafka_ts, decode(value) AS v FROM topic_messages)
"""


def text_field(path: str) -> str:
    return f"CASE WHEN parse_ok THEN json_extract_string(v, '{path}') END"


NUMBER_TYPES = "('DOUBLE', 'UBIGINT', 'BIGINT')"
INTEGER_TYPES = "('UBIGINT', 'BIGINT')"

PARSE_TOPIC_MESSAGES_SQL = f"""
SELECT kafka_partition, kafka_offset, parse_ok,
       {text_field('$.timestamp')} AS timestamp, {text_field('$.event_type')} AS event_type,
       {text_field('$.user_id')} AS user_id, {text_field('$.product_id')} AS product_id,
       CASE WHEN parse_ok AND json_type(v, '$.details.amount') IN {NUMBER_TYPES}
            THEN json_extract(v, '$.details.amount')::DOUBLE END AS amount,
       CASE WHEN parse_ok AND json_type(v, '$.details.items') = 'ARRAY'
            THEN list_transform(json_extract(v, '$.details.items[*]'),
                   lambda x: CASE WHEN json_type(x, '$.quantity') IN {INTEGER_TYPES}
                                  THEN json_extract(x, '$.quantity')::BIGINT END) END
         AS quantities
FROM ({MESSAGES})
"""

PARSED = f"""
SELECT kafka_partition, kafka_offset, kafka_ts,
       {text_field('$.event_type')} AS event_type, {text_field('$.level')} AS level,
       try_strptime({text_field('$.timestamp')},
                    ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ']) AS t
FROM ({MESSAGES})
"""

LIVE_COUNTERS_SQL = f"""
SELECT count(*)::BIGINT AS total_events,
       count_if(event_type = 'purchase')::BIGINT AS purchases,
       count_if(level = 'ERROR')::BIGINT AS errors,
       count_if(event_type = 'search')::BIGINT AS searches,
       count_if(event_type = 'order_complete')::BIGINT AS completed_orders,
       count_if(event_type = 'order_failed')::BIGINT AS failed_orders,
       CASE WHEN count(*) > 0 THEN 100.0 * count_if(event_type = 'purchase') / count(*) END::DOUBLE
         AS purchase_rate,
       CASE WHEN count(*) > 0 THEN 100.0 * count_if(level = 'ERROR') / count(*) END::DOUBLE
         AS error_rate
FROM ({PARSED})
"""

LIVE_TIMELINE_SQL = f"""
WITH s AS (
  SELECT t, event_type,
         max(t) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS seen
  FROM ({PARSED}))
SELECT time_bucket(INTERVAL 1 MINUTE, t) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, t) + INTERVAL 1 MINUTE AS window_end,
       event_type, count(*)::BIGINT AS events
FROM s
WHERE t IS NOT NULL
  AND (seen IS NULL OR time_bucket(INTERVAL 1 MINUTE, t) + INTERVAL 1 MINUTE
                       > seen - INTERVAL 10 MINUTE)
GROUP BY 1, 2, 3
"""

ROUTE_EVENTS_STREAM_SQL = f"""
SELECT r.table_name, count(p.event_type)::BIGINT AS rows
FROM (VALUES ('search', 'search_response'), ('error', 'error_response'),
             ('order_complete', 'order_complete_response'), ('purchase', 'purchase_response'),
             ('order_failed', 'order_failed_response')) AS r(event_type, table_name)
LEFT JOIN ({PARSED}) p ON p.event_type = r.event_type
GROUP BY r.table_name
"""


def number_field(path: str, kind: str, types: str) -> str:
    return f"CASE WHEN parse_ok AND json_type(v, '{path}') IN {types} THEN json_extract(v, '{path}')::{kind} END"


def item_field(name: str, value: str) -> str:
    return f"""CASE WHEN parse_ok AND json_type(v, '$.details.items') = 'ARRAY'
            THEN list_transform(json_extract(v, '$.details.items[*]'), lambda x: {value}) END AS {name}"""


# Well-formed messages as they are, others as empty objects.
OBJECTS = f"""
SELECT kafka_ts, kafka_partition, kafka_offset, TRUE AS parse_ok, CASE WHEN parse_ok THEN v ELSE '{{}}' END AS v
FROM ({MESSAGES})
"""

ENVELOPE = f"""
       {text_field('$.timestamp')} AS timestamp, {text_field('$.level')} AS level, {text_field('$.service')} AS service,
       {text_field('$.event_type')} AS event_type, {text_field('$.user_id')} AS user_id,
       {text_field('$.session_id')} AS session_id, {text_field('$.product_id')} AS product_id,
       {number_field('$.session_duration', 'BIGINT', INTEGER_TYPES)} AS session_duration,
       {text_field('$.device_type')} AS device_type,
       {text_field('$.geo_location.country')} AS geo_country, {text_field('$.geo_location.city')} AS geo_city,
       {number_field('$.details.amount', 'DOUBLE', NUMBER_TYPES)} AS amount,
       {text_field('$.details.payment_method')} AS payment_method,
       {item_field('item_products', "json_extract_string(x, '$.product_id')")},
       {item_field('quantities', f"CASE WHEN json_type(x, '$.quantity') IN {INTEGER_TYPES} THEN json_extract(x, '$.quantity')::BIGINT END")},
       {text_field('$.details.order_id')} AS order_id, {text_field('$.details.query')} AS query,
       {number_field('$.details.results_count', 'BIGINT', INTEGER_TYPES)} AS results_count,
       {text_field('$.details.shipping_method')} AS shipping_method,
       {text_field('$.details.delivery_estimate')} AS delivery_estimate,
       {text_field('$.details.completed_at')} AS completed_at,
       {text_field('$.details.shipping_address')} AS shipping_address,
       {number_field('$.details.attempted_amount', 'DOUBLE', NUMBER_TYPES)} AS attempted_amount,
       {text_field('$.details.failed_at')} AS failed_at,
       {text_field('$.error_code')} AS error_code, {text_field('$.message')} AS message, {text_field('$.error_at')} AS error_at
"""

LAND_EVENT_STREAM_SQL = f"SELECT {ENVELOPE} FROM ({OBJECTS})"

LIVE_ERROR_ALERTS_SQL = f"""
SELECT date_trunc('hour', kafka_ts) AS hour, list_sort(list(kafka_ts))[6] AS alert_at, count(*)::BIGINT AS errors
FROM ({PARSED}) WHERE event_type = 'error' GROUP BY 1 HAVING count(*) > 5
"""

_ITEM = f"""{{'product_id': json_extract_string(x, '$.product_id'),
             'quantity': CASE WHEN json_type(x, '$.quantity') IN {INTEGER_TYPES} THEN json_extract(x, '$.quantity')::BIGINT END}}"""

LIVE_WIDE_EVENT_LOG_SQL = f"""
SELECT t AS timestamp, user_id, session_id, product_id, event_type, level, service,
       session_duration::INTEGER AS session_duration, device_type, geo_country, geo_city,
       amount AS details_amount, payment_method AS details_payment_method, items AS details_items,
       order_id AS details_order_id, query AS details_query, results_count::INTEGER AS details_results_count,
       shipping_method AS details_shipping_method, delivery_estimate AS details_delivery_estimate,
       completed_at AS details_completed_at, shipping_address AS details_shipping_address,
       error_code, message, error_at, attempted_amount, failed_at
FROM (SELECT *, try_strptime(timestamp, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ']) AS t
      FROM (SELECT kafka_ts, kafka_partition, kafka_offset, to_json({item_field('items', _ITEM).removesuffix(' AS items')})::VARCHAR AS items,
                   {ENVELOPE} FROM ({OBJECTS})))
WHERE t IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t, user_id, session_id
                           ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1
"""
