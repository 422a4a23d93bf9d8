"""Fact tables: staged rows with the surrogate keys of their dimensions.

Dimension joins are left joins on the natural key, so a fact whose user or
product has no dimension row keeps a null key. The date key is computed from
the instant itself: the date dimension holds every staged instant, keyed by
the same hash, so looking it up would return exactly this value while
shuffling a table as large as the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.keys import surrogate_key
from tillroll.operators.dimensions import date_key
from tillroll.schemas import DEFAULT_SOURCE
from tillroll.session import work_dir
from tillroll.sources import storage


FACT_EVENT_COLUMNS = ["event_sk", "user_sk", "product_sk", "date_sk", "event_type", "session_id",
                      "device_type", "geo_country", "geo_city"]
FACT_ORDER_COLUMNS = ["order_sk", "user_sk", "product_sk", "date_sk", "quantity", "amount",
                      "payment_method", "status"]


def with_dimension_keys(staged: DataFrame, dim_users: DataFrame, dim_product: DataFrame,
                        source: str) -> DataFrame:
    """Staged rows with ``user_sk`` and ``product_sk`` (left joins on the natural
    keys; Spark picks the join by the dimensions' size) and ``date_sk``
    (computed from the instant)."""
    users = dim_users.select("user_id", "user_sk").dropDuplicates(["user_id"])
    products = dim_product.select("product_id", "product_sk").dropDuplicates(["product_id"])
    keyed = staged.join(users, "user_id", "left")
    keyed = keyed.join(products, "product_id", "left")
    return keyed.withColumn("date_sk", date_key("timestamp", source))


_LOOKUPS = {"user": ("user_id", "user_sk"), "product": ("product_id", "product_sk")}


def match_dimensions(staged: DataFrame, dim_users: DataFrame, dim_product: DataFrame, source: str) -> DataFrame:
    """Prepare stored staged rows for :func:`matched_keys`, without shuffling them.

    A dimension's key is nearly always the one that its id gives. So only the distinct
    ids meet the dimensions. Those that have no row or another key there are stored,
    and the staged rows are joined with these few."""
    for (kind, (name, key)), dim in zip(_LOOKUPS.items(), (dim_users, dim_product), strict=True):
        known = dim.select(name, key).dropDuplicates([name])
        odd = (staged.select(name).distinct().join(known, name, "left")
               .filter(~F.col(key).eqNullSafe(surrogate_key(name, F.lit(source))))
               .select(name, F.struct(key).alias(f"_{kind}")))
        odd = storage.checkpoint_table(odd, work_dir(staged.sparkSession, f"other_{key}"))
        staged = staged.join(odd, name, "left")
    return staged


def matched_keys(matched: DataFrame, source: str) -> DataFrame:
    """The rows of :func:`match_dimensions` with the columns that
    :func:`with_dimension_keys` adds."""
    for kind, (name, key) in _LOOKUPS.items():
        other = F.col(f"_{kind}")
        matched = matched.withColumn(key, F.when(other.isNotNull(), other[key]).otherwise(
            surrogate_key(name, F.lit(source)))).drop(f"_{kind}")
    return matched.withColumn("date_sk", date_key("timestamp", source))


def fact_event(staged_events: DataFrame, dim_users: DataFrame, dim_product: DataFrame,
               source: str = DEFAULT_SOURCE) -> DataFrame:
    keyed = with_dimension_keys(staged_events, dim_users, dim_product, source)
    return keyed.select(*FACT_EVENT_COLUMNS)


def fact_order(staged_orders: DataFrame, dim_users: DataFrame, dim_product: DataFrame,
               source: str = DEFAULT_SOURCE) -> DataFrame:
    keyed = with_dimension_keys(staged_orders, dim_users, dim_product, source)
    return keyed.select(*FACT_ORDER_COLUMNS)


def repair_product_keys(events: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Facts (with ``product_id``, ``product_sk`` and ``repaired``) whose missing
    product key is filled in where the dimension has the product by now. Keys that
    are set never change, and only facts without one meet the dimension."""
    missing = F.col("product_sk").isNull()
    known = dim_product.select("product_id", F.col("product_sk").alias("_found")).dropDuplicates(["product_id"])
    late = events.filter(missing).join(known, "product_id", "left").withColumns({
        "product_sk": F.col("_found"), "repaired": F.col("repaired") | F.col("_found").isNotNull()})
    return events.filter(~missing).unionByName(late.select(*events.columns))


def unmatched_dimension_keys(staged_events: DataFrame, dim_users: DataFrame,
                             dim_product: DataFrame) -> DataFrame:
    """Staged events whose user or product has no dimension row, counted per id.

    Events are counted per id first (partial aggregation, so a hot user is one
    row), and only those counts are matched against the dimensions.
    """
    def missing(kind: str, key: str, dim: DataFrame) -> DataFrame:
        counts = staged_events.groupBy(key).agg(F.count(F.lit(1)).alias("events"))
        known = dim.select(key).dropDuplicates()
        return (counts.join(known, key, "left_anti")
                .select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "events"))

    return missing("user", "user_id", dim_users).unionByName(
        missing("product", "product_id", dim_product))
