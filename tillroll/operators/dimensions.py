"""Dimensions of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.keys import key_text, surrogate_key
from tillroll.functions.time import calendar_parts
from tillroll.schemas import DEFAULT_SOURCE

DIM_USER_COLUMNS = ["user_sk", "user_id", "username", "email", "sex", "age", "country",
                    "city", "source"]


def dim_users(staged_users: DataFrame) -> DataFrame:
    """Distinct staged users without full name or audit times."""
    return staged_users.select(*DIM_USER_COLUMNS).distinct()


def dim_product(staged_products: DataFrame) -> DataFrame:
    """Every staged product column, one row per product."""
    return staged_products


def date_key(t, source: str = DEFAULT_SOURCE):
    return surrogate_key(key_text(t), F.lit(source))


def dim_date(staged_events: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """One row per distinct staged event instant (not per day) with calendar parts."""
    return keyed_dates(staged_events.select("timestamp").distinct(), source)


def keyed_dates(instants: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Distinct instants with their key and calendar parts."""
    parts = calendar_parts("timestamp")
    return instants.select(date_key("timestamp", source).alias("date_sk"), "timestamp",
                           *[c.alias(n) for n, c in parts.items()])
