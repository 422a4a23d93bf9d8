"""The star schema: staging, product history, dimensions, facts and the sales
reports built on them.

``refresh_warehouse`` is the scheduled job: it validates the incoming batch,
builds every model and writes each one. Runners for single models build the
chain of models they depend on, write the target model under a new folder in
the shared work area, and return it read back from storage.
"""

from __future__ import annotations

import datetime as dt
import functools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import MONEY
from tillroll.operators import dimensions, facts, history, landings, quality, staging
from tillroll.schemas import DEFAULT_SOURCE
from tillroll.session import prepare, work_dir
from tillroll.sources import sinks, storage, tables

# Run time recorded in the audit columns when none is given.
DEFAULT_RUN_AT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def write_model(df: DataFrame, root: str, name: str) -> DataFrame:
    """Publish a model as a new version under ``root/name`` and read it back."""
    path = storage.publish_version(df, f"{root}/{name}")
    return df.sparkSession.read.parquet(path)


def sales_report(orders: DataFrame, by: str, dim_product: DataFrame | None = None,
                 dim_users: DataFrame | None = None) -> DataFrame:
    """Orders, units and revenue per (attribute, status).

    ``by`` is 'day' (UTC date of the order), a column of the staged orders
    (such as 'payment_method'), a product attribute from the product dimension
    (such as 'category' or 'brand') or a user attribute from the user dimension
    (such as 'country' or 'sex'). Orders are aggregated per natural key and
    status first, so only those partial sums meet the dimension; a missing
    dimension row gives a null attribute.
    """
    measures = [F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"),
                F.sum("amount").alias("revenue")]
    final = [F.sum("orders").cast("bigint").alias("orders"),
             F.sum("units").cast("bigint").alias("units"),
             F.sum("revenue").cast(MONEY).alias("revenue")]
    if by == "day" or (by in orders.columns and by not in ("user_id", "product_id")):
        attr = F.to_date("timestamp") if by == "day" else F.col(by)
        return (orders.groupBy(attr.alias(by), "status").agg(*measures)
                .select(by, "status", F.col("orders").cast("bigint"),
                        F.col("units").cast("bigint"), F.col("revenue").cast(MONEY)))
    if dim_product is not None and by in dim_product.columns:
        key, dim = "product_id", dim_product
    elif dim_users is not None and by in dim_users.columns:
        key, dim = "user_id", dim_users
    else:
        raise ValueError(f"unknown sales attribute: {by}")
    partial = orders.groupBy(key, "status").agg(*measures)
    attrs = dim.select(key, by).dropDuplicates([key])
    joined = partial.join(attrs, key, "left")
    return joined.groupBy(by, "status").agg(*final)


SALES_REPORT_COLUMNS = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("orders", T.LongType()), T.StructField("units", T.LongType()),
    T.StructField("revenue", MONEY),
])


def _input_counts() -> list[Column]:
    completed = F.col("event_type") == "order_complete"
    return [F.count(F.lit(1)).alias("input_rows"), F.count_if(completed).alias("completed"),
            F.count_if(completed & F.col("details.order_id").isNull()).alias("missing_id")]


def validate_order_batch(events: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Quality gate on the incoming batch, before any write.

    Fails when completed orders lack an order id or no order could be staged;
    empty raw input is a successful no-op, not a failure.
    """
    counts = events.agg(*_input_counts()).unionByName(
        staged_orders.agg(F.count(F.lit(1)).alias("orders")), allowMissingColumns=True)
    return _order_checks(counts.agg(*[F.max(c).alias(c) for c in counts.columns]))


def _order_checks(counts: DataFrame) -> DataFrame:
    """The gate's checks from one row of counts."""
    def check(name: str, rows: str, failing: Column) -> Column:
        return F.struct(F.lit(name).alias("check_name"), F.col(rows).alias("rows"), failing.cast("bigint").alias("failing_rows"))

    return quality.with_passed(counts.select(F.inline(F.array(
        check("completed_order_id_not_null", "completed", F.col("missing_id")),
        check("raw_input_present", "input_rows", F.lit(0)),
        check("orders_not_empty", "orders", (F.col("orders") == 0).cast("int"))))))


class Batch(NamedTuple):
    """What came in for a refresh, stored once: the landed lines (the fields that the
    models read), the orders staged from them, the gate's checks, and the number of lines."""

    landed: DataFrame
    orders: DataFrame
    checks: DataFrame
    rows: int


def _model_fields(landed: DataFrame) -> DataFrame:
    details = F.struct(*[F.col(f"details.{c}") for c in ("order_id", "items", "amount", "payment_method")])
    return landed.select("event_type", "user_id", "product_id", "timestamp", "session_id", "device_type",
                         "geo_location", details.alias("details"), "landed_at", "source_file")


def store_batch(landed: DataFrame, run_at=DEFAULT_RUN_AT, source: str = DEFAULT_SOURCE) -> Batch:
    """Write the incoming lines to the work area, so that all models read this copy
    and the archive is scanned once. The counts that the gate needs are taken while
    the lines and the orders are written; nothing is read for the checks alone."""
    spark = landed.sparkSession
    folder = work_dir(spark, "refresh_batch")
    lines, staged = Observation(), Observation()
    stored = storage.checkpoint_table(_model_fields(landed).observe(lines, *_input_counts()), f"{folder}/landed")
    orders = staging.stage_orders(stored, run_at, source)
    stored_orders = storage.checkpoint_table(orders.observe(staged, F.count(F.lit(1)).alias("orders")), f"{folder}/orders")
    counts = {**lines.get, **staged.get}
    checks = _order_checks(spark.createDataFrame([tuple(counts.values())], [*counts]))
    return Batch(stored, stored_orders, checks, counts["input_rows"])


def duplicate_key_report(events: DataFrame, run_at=DEFAULT_RUN_AT,
                         source: str = DEFAULT_SOURCE) -> DataFrame:
    """Keys that a unique index on staged events or staged orders would reject."""
    valid = staging.valid_events(events, source)
    orders = staging.stage_orders(events, run_at, source)
    return quality.duplicate_keys(valid, "event_sk", "stage_events").unionByName(
        quality.duplicate_keys(orders, "order_sk", "stage_orders"))


def build_models(events: DataFrame, users: DataFrame, snapshots: DataFrame, root: str,
                 run_at=DEFAULT_RUN_AT, source: str = DEFAULT_SOURCE,
                 only: set[str] | None = None, write_all: bool = True,
                 orders: DataFrame | None = None) -> dict[str, DataFrame]:
    """Build the models (all of them, or those in ``only`` and what they depend
    on). With ``write_all`` every model is written once and later models read
    it back, which also cuts the lineage between steps; otherwise only the
    models named in ``only`` are written and their inputs stay lazy.

    ``orders`` are the staged orders if they exist already. Events that can't be
    staged are reported beside the staged ones, as ``stage_events_rejected``."""
    needs = {
        "stage_events": set(), "stage_orders": set(), "stage_users": set(),
        "snapshot_product_history": set(),
        "stage_products": {"snapshot_product_history"},
        "dim_users": {"stage_users"}, "dim_product": {"stage_products"},
        "dim_date": {"stage_events"},
        "fact_event": {"stage_events", "dim_users", "dim_product"},
        "fact_order": {"stage_orders", "dim_users", "dim_product"},
    }
    wanted: set[str] = set()
    todo = list(only or needs)
    while todo:
        m = todo.pop()
        if m not in wanted:
            wanted.add(m)
            todo.extend(needs[m])
    built: dict[str, DataFrame] = {}
    steps = {
        "stage_events": lambda: staging.stage_events(events, run_at, source),
        "stage_orders": lambda: staging.stage_orders(events, run_at, source) if orders is None else orders,
        "stage_users": lambda: staging.stage_users(users, run_at, source),
        "snapshot_product_history": lambda: history.build_history(snapshots),
        "stage_products": lambda: staging.stage_products(
            built["snapshot_product_history"], run_at, source),
        "dim_users": lambda: dimensions.dim_users(built["stage_users"]),
        "dim_product": lambda: dimensions.dim_product(built["stage_products"]),
        "dim_date": lambda: dimensions.dim_date(built["stage_events"], source),
        "fact_event": lambda: keyed("stage_events").select(*facts.FACT_EVENT_COLUMNS),
        "fact_order": lambda: keyed("stage_orders").select(*facts.FACT_ORDER_COLUMNS),
    }

    def keyed(staged: str) -> DataFrame:
        inputs = built[staged], built["dim_users"], built["dim_product"], source
        return (facts.matched_keys(facts.match_dimensions(*inputs), source) if write_all
                else facts.with_dimension_keys(*inputs))

    targets = set(only or needs)
    for name in needs:
        if name in wanted:
            model = steps[name]()
            built[name] = write_model(model, root, name) if write_all or name in targets else model
    if write_all or "stage_events" in targets:
        write_model(staging.null_event_keys(events, source), root, "stage_events_rejected")
    return built


def refresh_warehouse(spark: SparkSession, sources_dir: str, root: str,
                      run_at=DEFAULT_RUN_AT, source: str = DEFAULT_SOURCE,
                      gate: str = "enforce", full: bool = True) -> dict[str, DataFrame]:
    """The scheduled refresh: check the incoming batch, then build every model.

    ``full=False`` loads the batch insert-only into the models under ``root``
    (see :func:`refresh_incremental`) and returns the models read back.

    With ``gate='enforce'`` a failed check stops the refresh before any write
    (:class:`~tillroll.operators.quality.QualityCheckFailed`). With
    ``gate='report'`` the check results are written to ``root/checks`` and the
    models are built anyway; rows failing a check are never staged. The result
    maps each model name (and ``checks``) to the written table. With no landed
    events there is nothing to do: nothing is written and the result is empty.
    """
    prepare(spark)
    events = tables.landed_events(spark, sources_dir)
    if not full:
        refresh_incremental(spark, events, tables.shop_users(spark, sources_dir),
                            tables.catalog_snapshots(spark, sources_dir), root, run_at, source,
                            gate)
        loaded = {name: storage.read_parquet_or_none(spark, f"{root}/{name}") for name in INCREMENTAL_MODELS}
        return {name: table for name, table in loaded.items() if table is not None}
    if gate not in ("enforce", "report"):
        raise ValueError("gate must be 'enforce' or 'report'")
    batch = store_batch(events, run_at, source)
    if not batch.rows:
        return {}
    if gate == "enforce":
        quality.enforce(batch.checks)
    written = {"checks": write_model(batch.checks, root, "checks")}
    written.update(build_models(batch.landed, tables.shop_users(spark, sources_dir),
                                tables.catalog_snapshots(spark, sources_dir), root, run_at,
                                source, orders=batch.orders))
    return written


def update_history(snapshots: DataFrame, table: str, run: int) -> DataFrame:
    """Advance the stored product history by the snapshots newer than it holds;
    returns the versions that were open or have opened since.

    Closed versions never change: each run appends its own, as ``closed/load_run=<n>``.
    Only the open ones, at most one a product, are written again, as a new version of
    ``open``. That comes last, so a run that stopped before it is simply redone.
    """
    spark = snapshots.sparkSession
    current = storage.read_latest(spark, f"{table}/open")
    if current is None:
        versions = history.build_history(snapshots)
    else:
        last = current.agg(F.unix_micros(F.max("valid_from"))).first()[0]
        newer = snapshots if last is None else snapshots.filter(F.col("snapshot_at") > F.timestamp_micros(F.lit(last)))
        if newer.isEmpty():
            return current
        versions = history.advance_history(current, newer)
    versions = storage.checkpoint_table(versions, work_dir(spark, "product_history"))
    closed = versions.filter(F.col("valid_to").isNotNull()).withColumn("load_run", F.lit(run))
    storage.write_run_partition(closed, f"{table}/closed", "load_run")
    storage.publish_version(versions.filter(F.col("valid_to").isNull()), f"{table}/open")
    return versions


def read_history(spark: SparkSession, table: str) -> DataFrame | None:
    """The stored product history, or None before the first run."""
    current = storage.read_latest(spark, f"{table}/open")
    closed = storage.read_parquet_or_none(spark, f"{table}/closed")
    return current if current is None or closed is None else current.unionByName(closed.drop("load_run"))


INCREMENTAL_MODELS = ["stage_events", "stage_orders", "stage_users", "stage_products",
                      "dim_users", "dim_product", "dim_date", "fact_event", "fact_order"]


def refresh_incremental(spark: SparkSession, events: DataFrame, users: DataFrame,
                        snapshots: DataFrame, root: str, run_at=DEFAULT_RUN_AT,
                        source: str = DEFAULT_SOURCE, gate: str = "enforce") -> int:
    """Insert-only refresh of every model with what has landed since the last run.

    A ledger remembers the landed files of earlier runs; only newer lines are read,
    once (see :mod:`tillroll.operators.landings` and :func:`store_batch`), and a run
    without new lines writes nothing. The first run loads everything; later runs add
    only keys the model does not hold and never update a row. Event-keyed models are
    partitioned by event date, so a run reads only the dates its batch touches. Every
    purchase is a sale of its own, also one that equals an earlier one; completed and
    failed orders are added if no earlier row is equal. So runs add up to one full
    load. The product history advances by the new snapshot runs. Events that can't be
    staged are reported in ``stage_events_rejected``. The run commits by writing its
    marker last; a run that stopped earlier is redone under the same number,
    replacing its own partitions. Returns the number of the last run.
    """
    from tillroll.plans.ingest import append_run, committed_runs, load_run, read_loaded
    prepare(spark)
    runs = committed_runs(spark, f"{root}/_runs")
    run = max(runs, default=0) + 1
    seen = spark.read.parquet(f"{root}/_files").filter(F.col("load_run") < run) if runs else None
    new = landings.unseen_lines(events, seen)
    batch = store_batch(new, run_at, source) if new is not None else None
    if batch is None or not batch.rows:
        return run - 1
    if gate == "enforce":
        quality.enforce(batch.checks)
    storage.write_run_partition(batch.checks.withColumn("load_run", F.lit(run)), f"{root}/checks", "load_run")
    storage.write_run_partition(staging.null_event_keys(batch.landed, source).withColumn("load_run", F.lit(run)),
                                f"{root}/stage_events_rejected", "load_run")
    versions = update_history(snapshots, f"{root}/snapshot_product_history", run)

    def table(name: str, like: DataFrame) -> DataFrame:
        return read_loaded(spark, f"{root}/{name}", like.schema).drop("load_run")

    def day(df: DataFrame, name: str = "event_date") -> DataFrame:
        return df.withColumn(name, F.to_date("timestamp"))

    def added(name: str, like: DataFrame) -> DataFrame:
        return read_loaded(spark, f"{root}/{name}", like.schema).filter(F.col("load_run") == run)

    # Models take what this run has added to the staged tables; keys are computed where
    # rows are written, so that only short columns are shuffled.
    staged_events = day(staging.stage_events(batch.landed, run_at, source))
    staged_orders = day(batch.orders, "order_date")
    append_run(_unseen_events(spark, batch.landed, staged_events, f"{root}/stage_events", run, source),
               f"{root}/stage_events", run, "event_date",
               lambda rows: day(staging.keyed_events(rows, run_at, source)))
    append_run(_unseen_orders(spark, staged_orders, f"{root}/stage_orders", run, source),
               f"{root}/stage_orders", run, "order_date",
               lambda rows: day(staging.keyed_orders(rows, run_at, source), "order_date"))
    new_events, new_orders = added("stage_events", staged_events), added("stage_orders", staged_orders)
    staged_users = staging.stage_users(users, run_at, source)
    load_run(spark, staged_users, f"{root}/stage_users", ["user_id"], run)
    # Of products staged before, these are later versions, which change nothing.
    staged_products = staging.stage_products(versions, run_at, source)
    load_run(spark, staged_products, f"{root}/stage_products", ["product_id"], run)
    load_run(spark, dimensions.dim_users(table("stage_users", staged_users)),
             f"{root}/dim_users", ["user_id"], run)
    load_run(spark, dimensions.dim_product(table("stage_products", staged_products)),
             f"{root}/dim_product", ["product_id"], run)
    append_run(_unseen_instants(spark, new_events, day(dimensions.dim_date(staged_events, source)), f"{root}/dim_date", run, source),
               f"{root}/dim_date", run, "event_date", lambda rows: day(dimensions.keyed_dates(rows, source)))
    users_dim = table("dim_users", dimensions.dim_users(staged_users))
    products_dim = table("dim_product", staged_products)
    append_run(facts.match_dimensions(new_events.drop("event_sk"), users_dim, products_dim, source),
               f"{root}/fact_event", run, "event_date",
               lambda rows: facts.matched_keys(rows, source).withColumn("event_sk", staging.event_key(source))
               .select(*facts.FACT_EVENT_COLUMNS, "event_date"), placed=True)
    append_run(facts.match_dimensions(new_orders.drop("order_sk"), users_dim, products_dim, source),
               f"{root}/fact_order", run, "order_date",
               lambda rows: facts.matched_keys(rows, source).withColumn("order_sk", staging.order_key(source))
               .select(*facts.FACT_ORDER_COLUMNS, "order_date"), placed=True)
    files = landings.landed_files(batch.landed).withColumn("load_run", F.lit(run))
    storage.write_run_partition(files, f"{root}/_files", "load_run")
    spark.createDataFrame([(run,)], "run int").write.mode("overwrite").parquet(
        f"{root}/_runs/run={run}")
    return run


def _unseen_events(spark: SparkSession, landed: DataFrame, staged: DataFrame, table: str, run: int,
                   source: str) -> DataFrame:
    """Events to stage, one for each key that no earlier run has added. ``staged`` has
    the columns of ``table``.

    The key joins user and product without a separator, so they are joined here too:
    what is equal in these three columns has the same key."""
    same = ["timestamp", "event_type", "_who"]
    who = F.concat("user_id", "product_id")
    valid = staging.valid_events(landed, source).withColumn("_who", who)
    rest = [c for c in staging.EVENT_COLUMNS if c not in same]
    events = valid.groupBy(*same).agg(F.min(F.struct(*rest)).alias("_rest"))
    if storage.exists(spark, table):
        earlier = _earlier(spark, staged, table, run, "event_date", valid.select(F.to_date("timestamp")))
        events = events.join(earlier.filter(F.col("source") == source).withColumn("_who", who).select(*same), same, "left_anti")
    return events.select("timestamp", "event_type", "_rest.*", F.to_date("timestamp").alias("event_date"))


def _unseen_instants(spark: SparkSession, events: DataFrame, dates: DataFrame, table: str, run: int,
                     source: str) -> DataFrame:
    """The instants of ``events`` that no earlier run has added to ``table``, which has
    the columns of ``dates``."""
    instants = events.select("timestamp").distinct()
    if storage.exists(spark, table):
        earlier = _earlier(spark, dates, table, run, "event_date", events.select("event_date"))
        known = earlier.filter(F.col("date_sk") == dimensions.date_key("timestamp", source))
        instants = instants.join(known.select("timestamp"), "timestamp", "left_anti")
    return instants.withColumn("event_date", F.to_date("timestamp"))


def _earlier(spark: SparkSession, like: DataFrame, table: str, run: int, date_col: str, dates: DataFrame) -> DataFrame:
    """What earlier runs have added to ``table`` for the given dates, which are few."""
    from tillroll.plans.ingest import read_loaded
    days = [r[0] for r in dates.distinct().collect()]
    return read_loaded(spark, table, like.schema).filter((F.col("load_run") < run) & F.col(date_col).isin(days))


def _unseen_orders(spark: SparkSession, staged: DataFrame, table: str, run: int, source: str) -> DataFrame:
    """Purchases, all of them, and the other orders that no earlier run has added."""
    others = staged.filter(F.col("status") != "Purchase")
    if storage.exists(spark, table):
        same = ["order_date", *staging.ORDER_COLUMNS, "status"]
        earlier = (_earlier(spark, staged, table, run, "order_date", others.select("order_date"))
                   .filter(F.col("source") == source).select(*[F.col(c).alias(f"_{c}") for c in same]))
        equal = functools.reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same])
        others = others.join(earlier, equal, "left_anti")
    return others.unionByName(staged.filter(F.col("status") == "Purchase"))


def _models(spark: SparkSession, root: str, name: str, *only: str) -> dict[str, DataFrame]:
    prepare(spark)
    return build_models(tables.landed_events(spark, root), tables.shop_users(spark, root),
                        tables.catalog_snapshots(spark, root), work_dir(spark, name),
                        only=set(only), write_all=False)


def run_stage_events(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root, "stage_events", "stage_events")["stage_events"]


def run_stage_orders(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root, "stage_orders", "stage_orders")["stage_orders"]


def run_number_purchases(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return staging.number_purchases(
        staging.stage_orders(tables.landed_events(spark, root), DEFAULT_RUN_AT))


def run_stage_users(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root, "stage_users", "stage_users")["stage_users"]


def run_snapshot_product_history(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root, "history", "snapshot_product_history")
    return m["snapshot_product_history"]


def run_stage_products(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root, "stage_products", "stage_products")["stage_products"]


def run_dim_users(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root, "dim_users", "dim_users")["dim_users"]


def run_dim_product(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root, "dim_product", "dim_product")["dim_product"]


def run_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root, "dim_date", "dim_date")["dim_date"]


def run_fact_event(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root, "fact_event", "fact_event")["fact_event"]


def run_fact_order(spark: SparkSession, root: str) -> DataFrame:
    return _models(spark, root, "fact_order", "fact_order")["fact_order"]


def _compose(spark: SparkSession, root: str, only: set[str]) -> dict[str, DataFrame]:
    """Models composed lazily, for reports that only read them."""
    events = tables.landed_events(spark, root)
    out: dict[str, DataFrame] = {}
    if "stage_events" in only:
        out["stage_events"] = staging.stage_events(events, DEFAULT_RUN_AT)
    if "stage_orders" in only:
        out["stage_orders"] = staging.stage_orders(events, DEFAULT_RUN_AT)
    if "dim_users" in only:
        out["dim_users"] = dimensions.dim_users(
            staging.stage_users(tables.shop_users(spark, root), DEFAULT_RUN_AT))
    if "dim_product" in only:
        out["dim_product"] = dimensions.dim_product(staging.stage_products(
            history.build_history(tables.catalog_snapshots(spark, root)), DEFAULT_RUN_AT))
    return out


def run_repair_late_keys(spark: SparkSession, root: str) -> DataFrame:
    """Load the facts of the events before the incremental cut with the products
    known by then; once later snapshots are in, fill in the product keys that were
    missing. Either step publishes a complete version of the facts."""
    prepare(spark)
    cut, table = F.lit(INCREMENTAL_CUT), work_dir(spark, "repair_late_keys")
    snapshots = tables.catalog_snapshots(spark, root)

    def products(seen: DataFrame) -> DataFrame:
        return dimensions.dim_product(staging.stage_products(history.build_history(seen), DEFAULT_RUN_AT))

    staged = staging.stage_events(tables.landed_events(spark, root).filter(F.col("landed_at") < cut), DEFAULT_RUN_AT)
    early = products(snapshots.filter(F.col("snapshot_at") < cut)).select("product_id", "product_sk")
    loaded = staged.select("event_sk", "product_id").join(early, "product_id", "left")
    loaded = write_model(loaded.select("event_sk", "product_id", "product_sk", F.lit(False).alias("repaired")), table, "fact_event")
    return write_model(facts.repair_product_keys(loaded, products(snapshots)), table, "fact_event")


def run_unmatched_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    m = _compose(spark, root, {"stage_events", "dim_users", "dim_product"})
    return facts.unmatched_dimension_keys(m["stage_events"], m["dim_users"], m["dim_product"])


def _sales(spark: SparkSession, root: str, by: str) -> DataFrame:
    prepare(spark)
    m = _compose(spark, root, {"stage_orders", "dim_users", "dim_product"})
    return sales_report(m["stage_orders"], by, m["dim_product"], m["dim_users"])


def run_sales_by_category_status(spark: SparkSession, root: str) -> DataFrame:
    return _sales(spark, root, "category")


def run_sales_by_user_country(spark: SparkSession, root: str) -> DataFrame:
    return _sales(spark, root, "country")


def run_sales_by_payment_method(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and revenue per payment method and order status."""
    prepare(spark)
    orders = staging.stage_orders(tables.landed_events(spark, root), DEFAULT_RUN_AT)
    return sales_report(orders, "payment_method")


def run_sales_by_day(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    orders = staging.stage_orders(tables.landed_events(spark, root), DEFAULT_RUN_AT)
    return sales_report(orders, "day")


def run_export_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the category-by-status report as CSV with a header and read it back."""
    report = _sales(spark, root, "category")
    path = sinks.export_report(report, work_dir(spark, "export_sales_report") + "/report",
                               fmt="csv")
    return sinks.read_report(spark, path, SALES_REPORT_COLUMNS, fmt="csv")


def run_validate_order_batch(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    events = tables.landed_events(spark, root)
    return validate_order_batch(events, staging.stage_orders(events, DEFAULT_RUN_AT))


def run_duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Compute the rejected keys, store them, and return the stored rows."""
    prepare(spark)
    report = duplicate_key_report(tables.landed_events(spark, root))
    return write_model(report, work_dir(spark, "rejected_keys"), "rejected_keys")


def run_refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled refresh with the gate in report mode: one row per check
    (rows examined, passed) and one per model (rows written, passed true)."""
    built = refresh_warehouse(spark, root, work_dir(spark, "warehouse"), gate="report")
    parts = [built.pop("checks").select(F.col("check_name").alias("step"), "rows", "passed")]
    parts += [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("step"), "rows", F.lit(True).alias("passed"))
        for name, df in built.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Landing instant splitting the two incremental refreshes of the runner.
INCREMENTAL_CUT = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def run_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Two insert-only refreshes of every model, split at a landing time; rows
    added per model and run."""
    prepare(spark)
    events = tables.landed_events(spark, root)
    users, snaps = tables.shop_users(spark, root), tables.catalog_snapshots(spark, root)
    base = work_dir(spark, "incremental_refresh")
    cut = F.lit(INCREMENTAL_CUT)
    refresh_incremental(spark, events.filter(F.col("landed_at") < cut), users, snaps, base,
                        gate="report")
    refresh_incremental(spark, events.filter(F.col("landed_at") >= cut), users, snaps, base,
                        gate="report")
    parts = []
    for m in INCREMENTAL_MODELS:
        loaded = storage.read_parquet_or_none(spark, f"{base}/{m}")
        if loaded is not None:
            parts.append(loaded.groupBy(F.col("load_run").cast("int").alias("load_run")).agg(
                F.count(F.lit(1)).alias("rows")).select(F.lit(m).alias("model"), "load_run",
                                                        "rows"))
    if not parts:
        return spark.createDataFrame([], "model string, load_run int, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
