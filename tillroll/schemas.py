"""Fixed schemas of the event envelope, the catalogs and the routed tables."""

from __future__ import annotations

from pyspark.sql import types as T

GEO_LOCATION = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
])

ITEM = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
])

# ``details`` is a tagged union kept as one sparse struct: which fields are set
# depends on the event type.
DETAILS = T.StructType([
    T.StructField("amount", T.DoubleType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("items", T.ArrayType(ITEM)),
    T.StructField("order_id", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("results_count", T.LongType()),
    T.StructField("shipping_method", T.StringType()),
    T.StructField("delivery_estimate", T.StringType()),
    T.StructField("completed_at", T.StringType()),
    T.StructField("shipping_address", T.StringType()),
    T.StructField("attempted_amount", T.DoubleType()),
    T.StructField("failed_at", T.StringType()),
])

# The 14-field event envelope; every field is nullable and times are text.
EVENT = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("session_duration", T.LongType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("geo_location", GEO_LOCATION),
    T.StructField("details", DETAILS),
    T.StructField("error_code", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("error_at", T.StringType()),
])

ENVELOPE_FIELDS = [f.name for f in EVENT.fields]

# The landed archive: the envelope plus where and when each line was landed.
LANDED_EVENT = T.StructType(EVENT.fields + [
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

TOPIC_MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

USER = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("signup_date", T.StringType()),
])

PRODUCT = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("brand", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("stock", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("date_added", T.StringType()),
    T.StructField("weight", T.StringType()),
])

CATALOG_SNAPSHOT = T.StructType([
    T.StructField("snapshot_at", T.TimestampType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("stock", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
])

PROFILE_WRITE = T.StructType([
    T.StructField("written_at", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
])

COUNTRY = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# The five event types that have a routed table, and the table each goes to.
ROUTED_TABLES = {
    "search": "search_response",
    "error": "error_response",
    "order_complete": "order_complete_response",
    "purchase": "purchase_response",
    "order_failed": "order_failed_response",
}
EVENT_TYPES = list(ROUTED_TABLES)

# Literal that the warehouse records as the origin of every row; it is part of
# every surrogate key.
DEFAULT_SOURCE = "supabase"
