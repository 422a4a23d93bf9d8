"""Staging models: validated, keyed and audited rows for the star schema.

Each staged table is a DataFrame function of its input; ``source`` and
``run_at`` are parameters because both enter the keys and audit columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.items import first_quantity
from tillroll.functions.keys import key_text, surrogate_key
from tillroll.functions.money import MONEY, money
from tillroll.functions.time import event_time, instant_lit
from tillroll.operators.ordering import with_positions
from tillroll.schemas import DEFAULT_SOURCE, EVENT_TYPES

ORDER_TYPES = ("order_complete", "order_failed")


def audit_columns(source: str, run_at: dt.datetime | str) -> list[Column]:
    ts = instant_lit(run_at)
    return [F.lit(source).alias("source"), ts.alias("created_at"), ts.alias("updated_at")]


EVENT_COLUMNS = ["user_id", "product_id", "timestamp", "event_type", "session_id", "device_type",
                 "geo_country", "geo_city"]


def event_key(source: str = DEFAULT_SOURCE) -> Column:
    return surrogate_key("user_id", "product_id", key_text("timestamp"), "event_type",
                         F.lit(source))


def valid_events(events: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Events of the five routed types that can be staged, keyed but not deduplicated.

    Valid means user, product and a parseable time are present; both order
    types also need ``order_id``.
    """
    typed = events.filter(F.col("event_type").isin(*EVENT_TYPES)).select(
        "user_id", "product_id", event_time("timestamp").alias("timestamp"), "event_type",
        "session_id", "device_type",
        F.col("geo_location.country").alias("geo_country"),
        F.col("geo_location.city").alias("geo_city"),
        F.col("details.order_id").alias("order_id"),
    )
    valid = typed.filter(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & (~F.col("event_type").isin(*ORDER_TYPES) | F.col("order_id").isNotNull()))
    return valid.withColumn("event_sk", event_key(source)).drop("order_id")


def stage_events(events: DataFrame, run_at: dt.datetime | str,
                 source: str = DEFAULT_SOURCE) -> DataFrame:
    """One row per event key.

    Repeated landings of an event collapse; the session and place come from the
    smallest (session_id, device_type, geo_country, geo_city) among the copies,
    so the result is deterministic. The aggregation is partial (map-side), so
    even a very large group of copies is reduced before the shuffle.
    """
    # The key follows from the columns grouped by and is computed last, so it isn't shuffled.
    rest = F.min(F.struct("session_id", "device_type", "geo_country", "geo_city")).alias("r")
    one = valid_events(events, source).groupBy("user_id", "product_id", "timestamp", "event_type").agg(rest)
    return keyed_events(one.select("*", "r.*"), run_at, source)


def keyed_events(events: DataFrame, run_at: dt.datetime | str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Distinct events with their key and audit columns."""
    return events.select(event_key(source).alias("event_sk"), *EVENT_COLUMNS, *audit_columns(source, run_at))


def null_event_keys(events: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Routed events that cannot be keyed, with the reason, for reporting."""
    typed = events.filter(F.col("event_type").isin(*EVENT_TYPES)).select(
        "event_type", "user_id", "product_id", "timestamp",
        event_time("timestamp").alias("t"), F.col("details.order_id").alias("order_id"))
    reason = (F.when(F.col("user_id").isNull(), "missing user_id")
              .when(F.col("product_id").isNull(), "missing product_id")
              .when(F.col("t").isNull(), "unparseable timestamp")
              .when(F.col("event_type").isin(*ORDER_TYPES) & F.col("order_id").isNull(),
                    "missing order_id"))
    return typed.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("t")


ORDER_COLUMNS = ["order_id", "user_id", "product_id", "timestamp", "quantity", "amount",
                 "payment_method"]


def order_key(source: str = DEFAULT_SOURCE) -> Column:
    return surrogate_key("order_id", F.lit(source), "status", key_text("timestamp"),
                         "user_id", "product_id")


def order_rows(events: DataFrame, require_payment_method: bool = True) -> DataFrame:
    """Completed orders, failed orders and purchases that pass their tests, with
    status, before completed and failed orders are made distinct."""
    base = events.filter(F.col("event_type").isin("order_complete", "order_failed", "purchase")).select(
        "event_type",
        F.col("details.order_id").alias("order_id"), "user_id", "product_id",
        event_time("timestamp").alias("timestamp"),
        first_quantity("details.items").alias("q"),
        money("details.amount").alias("amt"),
        F.col("details.payment_method").alias("payment_method"),
    )
    present = (F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
               & F.col("timestamp").isNotNull())
    if require_payment_method:
        present = present & F.col("payment_method").isNotNull()
    has_order = F.col("order_id").isNotNull()
    positive = (F.col("q") > 0) & (F.col("amt") > 0)
    etype = F.col("event_type")
    status = (F.when((etype == "order_complete") & has_order & positive, "Completed")
              .when((etype == "order_failed") & has_order, "Failed")
              .when((etype == "purchase") & positive, "Purchase"))
    zero = F.lit(0).cast(MONEY)
    return (base.filter(present).withColumn("status", status).filter(F.col("status").isNotNull())
            .select(
                F.when(F.col("status") == "Purchase", F.lit("mock_order_id"))
                .otherwise(F.col("order_id")).alias("order_id"),
                "user_id", "product_id", "timestamp",
                F.when(F.col("status") == "Failed", F.lit(0)).otherwise(F.col("q"))
                .cast(T.IntegerType()).alias("quantity"),
                F.when(F.col("status") == "Failed", zero).otherwise(F.col("amt")).alias("amount"),
                "payment_method", "status"))


def completed_orders(events: DataFrame, require_payment_method: bool = True) -> DataFrame:
    """Completed orders that pass their tests, made distinct, status 'Completed'."""
    return order_rows(events, require_payment_method).filter(
        F.col("status") == "Completed").distinct()


def failed_orders(events: DataFrame, require_payment_method: bool = True) -> DataFrame:
    """Failed orders with quantity and amount 0, made distinct, status 'Failed'."""
    return order_rows(events, require_payment_method).filter(
        F.col("status") == "Failed").distinct()


def purchase_orders(events: DataFrame) -> DataFrame:
    """Valid purchases with order id 'mock_order_id', repeats kept, status 'Purchase'."""
    return order_rows(events).filter(F.col("status") == "Purchase")


def conform(df: DataFrame, types: dict[str, T.DataType | str], run_at: dt.datetime | str,
            source: str = DEFAULT_SOURCE) -> DataFrame:
    """Cast the listed columns (others pass unchanged) and add the audit columns."""
    cols = [F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns]
    return df.select(*cols, *audit_columns(source, run_at))


def stage_orders(events: DataFrame, run_at: dt.datetime | str,
                 source: str = DEFAULT_SOURCE, require_payment_method: bool = True) -> DataFrame:
    """The staged order table.

    Completed and failed orders are made distinct (whole rows); purchases keep
    their repeats and take the order id 'mock_order_id'. Failed orders carry
    quantity 0 and amount 0; the others the first item's quantity and the
    amount in cents. ``require_payment_method=False`` lifts the payment-method
    test, which upstream producers do not always satisfy for orders.
    """
    # A number of its own keeps each purchase apart, so one scan serves both kinds.
    own = F.when(F.col("status") == "Purchase", F.monotonically_increasing_id())
    staged = order_rows(events, require_payment_method).withColumn("_own", own).distinct()
    return keyed_orders(staged, run_at, source)


def keyed_orders(orders: DataFrame, run_at: dt.datetime | str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Order rows with their key and audit columns."""
    return orders.select(order_key(source).alias("order_sk"), *ORDER_COLUMNS, "status",
                         *audit_columns(source, run_at))


PURCHASE_ORDER = ["user_id", "product_id", "quantity", "amount", "payment_method"]


def number_purchases(staged_orders: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Number the purchases that share an instant: 1..n within each timestamp,
    ordered by user, product, quantity, amount and payment method.

    Exact repeats are counted first (a partial aggregation), so a large group
    of copies never reaches one task as rows. Each distinct purchase gets its
    place in one order of all purchases, spread over all tasks; the number
    within an instant is its distance from the instant's first place. Groups of
    copies are then expanded in chunks of at most ``chunk`` rows.
    """
    purchases = staged_orders.filter(F.col("status") == "Purchase")
    order = ["timestamp", *PURCHASE_ORDER]
    counted = purchases.groupBy(*order).agg(F.count(F.lit(1)).alias("n"))
    placed = with_positions(counted, order, weight="n", name="_place")
    first = placed.groupBy("timestamp").agg(F.min("_place").alias("_first"))
    starts = placed.join(first, "timestamp").select(*order, "n", (F.col("_place") - F.col("_first")).alias("start"))
    chunks = starts.withColumn(
        "c", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / chunk).cast("bigint"))))
    spread = chunks.repartition(*order, "c")
    lo = F.col("start") + F.col("c") * chunk + 1
    hi = F.least(F.col("start") + F.col("n"), F.col("start") + (F.col("c") + 1) * chunk)
    numbered = spread.select(*order, F.explode(F.sequence(lo, hi)).alias("rn"))
    return numbered.withColumn("rn", F.col("rn").cast(T.IntegerType()))


def stage_users(users: DataFrame, run_at: dt.datetime | str,
                source: str = DEFAULT_SOURCE) -> DataFrame:
    """Typed, distinct user rows with ``user_sk`` and audit columns.

    The catalog's own email is kept; text is copied unchanged.
    """
    typed = users.select(
        F.col("user_id").cast("string"), F.col("username").cast("string"),
        F.col("email").cast("string"), F.col("full_name").cast("string"),
        F.col("sex").cast("string"), F.col("age").cast(T.IntegerType()),
        F.col("country").cast("string"), F.col("city").cast("string"),
    ).distinct()
    return typed.select(surrogate_key("user_id", F.lit(source)).alias("user_sk"), "*",
                        *audit_columns(source, run_at))


PRODUCT_ATTRS = ["product_name", "category", "subcategory", "brand", "description",
                 "price", "stock", "rating"]


def stage_products(history: DataFrame, run_at: dt.datetime | str,
                   source: str = DEFAULT_SOURCE, version: str = "first") -> DataFrame:
    """One row per product from its history: the first version by default, or
    the open (current) one with ``version='current'``."""
    if version == "current":
        chosen = history.filter(F.col("valid_to").isNull()).select("product_id", *PRODUCT_ATTRS)
    elif version == "first":
        first = F.min(F.struct("valid_from", *PRODUCT_ATTRS)).alias("v")
        chosen = history.groupBy("product_id").agg(first).select(
            "product_id", *[F.col("v." + c).alias(c) for c in PRODUCT_ATTRS])
    else:
        raise ValueError("version must be 'first' or 'current'")
    return chosen.select(surrogate_key("product_id", F.lit(source)).alias("product_sk"),
                         "product_id", *PRODUCT_ATTRS, *audit_columns(source, run_at))
