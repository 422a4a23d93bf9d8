"""Type-2 product history from successive catalog snapshots.

A product first seen opens a version valid from that snapshot's time. When its
price or stock differs from the open version (null-safe: null versus a value
is a change), the open version is closed at the snapshot time and a new one
opens. Other changes, and products missing from a snapshot, change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import money
from tillroll.functions.time import instant_lit

HISTORY_COLUMNS = ["product_id", "product_name", "category", "subcategory", "brand",
                   "description", "price", "stock", "rating", "valid_from", "valid_to"]


def conform_products(snapshot: DataFrame, at: str = "snapshot_at") -> DataFrame:
    """Cast catalog rows to the history's types: name becomes product_name,
    price and rating decimal(18,2) (half up), stock int."""
    return snapshot.select(
        F.col("product_id").cast("string"), F.col("name").cast("string").alias("product_name"),
        F.col("category").cast("string"), F.col("subcategory").cast("string"),
        F.col("brand").cast("string"), F.col("description").cast("string"),
        money("price").alias("price"), F.col("stock").cast(T.IntegerType()),
        money("rating").alias("rating"), F.col(at).alias("snapshot_at"))


def _changed(prev_price, prev_stock) -> F.Column:
    return ~(F.col("price").eqNullSafe(prev_price) & F.col("stock").eqNullSafe(prev_stock))


def build_history(snapshots: DataFrame) -> DataFrame:
    """History from all snapshot runs at once.

    Comparing each row with the product's previous snapshot row is the same as
    comparing with its open version, since a row without a change carries the
    open version's price and stock. The window holds one product's snapshots
    (at most one row per run), so no partition grows with the data.
    """
    return _versions(conform_products(snapshots).dropDuplicates(["product_id", "snapshot_at"]))


def advance_history(open_versions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The open versions and what newer snapshots make of them: closed where price
    or stock changed, followed by the versions opened since. Earlier versions are
    not needed: an open one stands for the last snapshot that its product was in."""
    rows = conform_products(snapshots).dropDuplicates(["product_id", "snapshot_at"])
    known = open_versions.withColumnRenamed("valid_from", "snapshot_at").select(*rows.columns)
    return _versions(known.unionByName(rows))


def _versions(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("product_id").orderBy("snapshot_at")
    first_seen = F.lag("snapshot_at").over(w).isNull()
    flagged = rows.withColumn(
        "opens", first_seen | _changed(F.lag("price").over(w), F.lag("stock").over(w)))
    versions = flagged.filter("opens")
    vw = Window.partitionBy("product_id").orderBy("snapshot_at")
    return versions.select(
        *HISTORY_COLUMNS[:-2], F.col("snapshot_at").alias("valid_from"),
        F.lead("snapshot_at").over(vw).alias("valid_to"))


def apply_snapshot(history: DataFrame | None, snapshot: DataFrame,
                   run_at: dt.datetime | str | None = None) -> DataFrame:
    """Apply one snapshot run to an existing history; returns the new history.

    ``run_at`` defaults to the snapshot's own time column. A run at or before
    the latest time already in the history changes nothing, so replays are
    harmless.
    """
    current = conform_products(snapshot if run_at is None
                               else snapshot.withColumn("snapshot_at", instant_lit(run_at)))
    current = current.dropDuplicates(["product_id"])
    if history is None:
        return current.select(*HISTORY_COLUMNS[:-2], F.col("snapshot_at").alias("valid_from"),
                              F.lit(None).cast("timestamp").alias("valid_to"))
    last = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    fresh = current if last is None else current.filter(F.col("snapshot_at") > F.lit(last))
    open_v = history.filter(F.col("valid_to").isNull())
    joined = fresh.alias("c").join(open_v.alias("o"), "product_id", "left")
    changed = F.col("o.valid_from").isNull() | ~(
        F.col("c.price").eqNullSafe(F.col("o.price")) & F.col("c.stock").eqNullSafe(F.col("o.stock")))
    moves = joined.filter(changed).select(
        "product_id", F.col("c.snapshot_at").alias("at"),
        F.col("o.valid_from").alias("closing_from"),
        *[F.col("c." + c).alias(c) for c in HISTORY_COLUMNS[1:-2]])
    opened = moves.select(*HISTORY_COLUMNS[:-2], F.col("at").alias("valid_from"),
                          F.lit(None).cast("timestamp").alias("valid_to"))
    closes = moves.filter(F.col("closing_from").isNotNull()).select(
        "product_id", F.col("closing_from").alias("valid_from"), F.col("at").alias("close_at"))
    kept = (history.join(closes, ["product_id", "valid_from"], "left")
            .withColumn("valid_to", F.coalesce(F.col("valid_to"), F.col("close_at")))
            .select(*HISTORY_COLUMNS))
    return kept.unionByName(opened)
