"""Ingest jobs: parsing topic messages, routing the landed archive, publishing
messages, loading catalogs, the wide event log and incremental loads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.operators import incremental, landings, routing, staging
from tillroll.session import prepare, work_dir
from tillroll.sources import catalogs, events as event_sources, sinks, storage, tables
from tillroll.sources.buckets import read_buckets, upsert_buckets

# Landing instant that splits the archive into two loads in the incremental
# runners: files and rows landed before it form the first run.
DEFAULT_CUT = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)

ROUTED_COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                                    T.StructField("rows", T.LongType())])


def route_archive(events: DataFrame, out_root: str, fmt: str = "parquet",
                  run_id: str | None = None) -> DataFrame:
    """Split the archive into the five routed tables, append them under
    ``out_root/<table>``, and return rows written per table.

    Each call appends its rows as partition ``run=<run_id>`` of every table (a
    new id by default). Rerunning with the same id after a failure replaces
    that run's partitions instead of adding rows twice. The input is persisted
    once (memory, spilling to disk), so the five writes and the row counts
    scan the source a single time; lost blocks are recomputed from the source.
    Empty input is a successful run that writes nothing and reports zeros.
    """
    run_id = run_id or storage.new_version_id()
    cached = events.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = route_counts(cached)
        counted = {r["table_name"]: r["rows"] for r in counts.collect()}
        for etype, table in schemas.ROUTED_TABLES.items():
            if counted.get(table, 0) > 0:
                routed = routing.route(cached, etype).withColumn("run", F.lit(run_id))
                storage.write_run_partition(routed, f"{out_root}/{table}", "run", fmt)
        return counts_frame(counts, counted)
    finally:
        cached.unpersist()


def counts_frame(counts: DataFrame, counted: dict[str, int]) -> DataFrame:
    """The per-table counts as a small local DataFrame (they were collected
    already), so returning them does not rescan the input."""
    return counts.sparkSession.createDataFrame(
        [(t, int(counted.get(t, 0))) for t in schemas.ROUTED_TABLES.values()],
        ROUTED_COUNT_SCHEMA)


def route_counts(events: DataFrame) -> DataFrame:
    """Rows each routed table receives (all five, zero included), in one scan."""
    et = F.col("event_type")
    agg = events.agg(*[F.count_if(et == F.lit(t)).alias(t) for t in schemas.ROUTED_TABLES])
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.col(t).alias("rows"))
                     for t, table in schemas.ROUTED_TABLES.items()])
    return agg.select(F.inline(rows))


def route_landed_events(spark: SparkSession, landing_dir: str, out_root: str,
                        fmt: str = "parquet", run_id: str | None = None) -> DataFrame:
    """Batch job over a landed JSON-lines folder (read as a folder, with the
    fixed envelope schema)."""
    prepare(spark)
    return route_archive(event_sources.read_raw_events(spark, landing_dir), out_root, fmt,
                         run_id)


def committed_runs(spark: SparkSession, ledger: str) -> list[int]:
    return sorted(int(d.removeprefix("run=")) for d in storage.list_dirs(spark, ledger) if d.startswith("run="))


def route_new_files(spark: SparkSession, landed: DataFrame, out_root: str, state_dir: str,
                    fmt: str = "parquet", lookback: str | None = None) -> int:
    """Route only what has landed since the last run.

    A ledger table in ``state_dir`` remembers the landed files of each run (see
    :mod:`tillroll.operators.landings`, also for ``lookback``). A run takes the
    next run number, routes the new lines into ``out_root/<table>/run=<n>`` (a
    replay overwrites only its own partition), and commits by writing its ledger
    partition last. A run that stopped before committing is simply redone under
    the same number. A run that finds nothing new writes nothing. Returns the last
    committed run.
    """
    ledger = f"{state_dir}/ledger"
    runs = committed_runs(spark, ledger)
    run = max(runs, default=0) + 1
    new = landings.unseen_lines(landed, spark.read.parquet(ledger) if runs else None, lookback)
    if new is None:
        return run - 1
    # Five tables with columns of their own are written from one read of the batch.
    cached = new.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counted = {r["table_name"]: r["rows"] for r in route_counts(cached).collect()}
        if sum(counted.values()) == 0 and cached.isEmpty():
            return run - 1
        for etype, table in schemas.ROUTED_TABLES.items():
            if counted.get(table, 0) > 0:
                storage.write_run_partition(
                    routing.route(cached, etype, extra=["source_file"]).withColumn("run", F.lit(run)),
                    f"{out_root}/{table}", "run", fmt)
        storage.write_run_partition(landings.landed_files(cached).withColumn("run", F.lit(run)), ledger, "run")
    finally:
        cached.unpersist()
    return run


def routed_file_counts(spark: SparkSession, out_root: str, state_dir: str) -> DataFrame:
    """Rows per routed table and landed file across all committed runs."""
    runs = committed_runs(spark, f"{state_dir}/ledger")
    parts = []
    for table in schemas.ROUTED_TABLES.values():
        path = f"{out_root}/{table}"
        if runs and storage.exists(spark, path):
            parts.append(spark.read.parquet(path).filter(F.col("run") <= runs[-1]).groupBy("source_file").agg(
                F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table_name"), "source_file", "rows"))
    if not parts:
        return spark.createDataFrame([], "table_name string, source_file string, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_wide_event_log(events: DataFrame) -> DataFrame:
    """The 26-column wide log, one row per (timestamp, user_id, session_id).

    Rows with a null key part are rejected. Among rows sharing a key, the latest
    ``landed_at`` wins, then the greatest ``source_file`` (then the greatest
    row, so the choice is deterministic); exact repeats collapse. The choice is
    a partial aggregation, so a key with many writes is reduced map-side.
    """
    wide = routing.flatten_events(events, extra=["landed_at", "source_file"])
    best = incremental.one_per_key(wide, WIDE_LOG_KEY, [F.col("landed_at"), F.col("source_file")])
    return best.select(*routing.WIDE_LOG_COLUMNS)


WIDE_LOG_KEY = ["timestamp", "user_id", "session_id"]


def update_wide_event_log(spark: SparkSession, incoming: DataFrame, table: str, buckets: int = 16,
                          order: Sequence[str] = ("landed_at", "source_file")) -> None:
    """Apply newly landed events to the wide log stored under ``table``.

    The stored rows keep the ``order`` columns beside the 26 of the log, so a later
    landing of a key replaces the earlier row exactly as in a full rebuild. Only the
    buckets that hold keys of the new events are rewritten, ``buckets`` for each day
    of event time (see :mod:`tillroll.sources.buckets`).
    """
    fresh = routing.flatten_events(incoming, extra=list(order)).select(*routing.WIDE_LOG_COLUMNS, *order)
    upsert_buckets(spark, fresh, table, WIDE_LOG_KEY, list(order), buckets, time="timestamp")


def read_wide_event_log(spark: SparkSession, table: str) -> DataFrame:
    """The stored wide log's 26 columns; no rows before the first event."""
    stored = read_buckets(spark, table)
    if stored is None:
        stored = load_wide_event_log(spark.createDataFrame([], schemas.LANDED_EVENT))
    return stored.select(*routing.WIDE_LOG_COLUMNS)


def incremental_event_load(spark: SparkSession, events: DataFrame, cut, table: str,
                           run_at=None, source: str = schemas.DEFAULT_SOURCE) -> DataFrame:
    """Stage events insert-only in two runs split at landing time ``cut``.

    Run 1 loads the rows landed before ``cut``; run 2 those landed at or after
    it, appending only event keys the table does not hold. The table is
    partitioned by event date and run, so each run reads only the dates its
    batch touches, and replaying a run replaces only its own rows. Events that
    have no key are left out and reported in the table ``<table>_rejected``.
    """
    from tillroll.plans.warehouse import DEFAULT_RUN_AT
    run_at = run_at or DEFAULT_RUN_AT
    cut_lit = F.lit(cut).cast("timestamp")
    batches = [events.filter(F.col("landed_at") < cut_lit),
               events.filter(F.col("landed_at") >= cut_lit)]
    for run, batch in enumerate(batches, start=1):
        staged = staging.stage_events(batch, run_at, source).withColumn(
            "event_date", F.to_date("timestamp")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            load_run(spark, staged, table, ["event_sk"], run, date_col="event_date")
        finally:
            staged.unpersist()
        storage.write_run_partition(staging.null_event_keys(batch).withColumn("load_run", F.lit(run)), f"{table}_rejected", "load_run")
    loaded = storage.read_parquet_or_none(spark, table)
    if loaded is None:
        return read_loaded(spark, table, staged.schema)
    return loaded


def load_run(spark: SparkSession, incoming: DataFrame, table: str, key: list[str],
             run: int, date_col: str | None = None) -> None:
    """Append the rows of ``incoming`` whose key is not in earlier runs of
    ``table``, as partition ``load_run=<run>``. Existing rows never change.

    With ``date_col`` (a date the key determines, such as the event date), the
    table is also partitioned by it and only the partitions of the dates in the
    incoming batch are read to find existing keys. Those dates are few (a batch
    spans days), so they are collected and pruned statically.
    """
    earlier = None
    if storage.exists(spark, table):
        earlier = read_loaded(spark, table, incoming.schema).filter(F.col("load_run") < run)
        if date_col is not None:
            dates = [r[0] for r in incoming.select(date_col).distinct().collect()]
            earlier = earlier.filter(F.col(date_col).isin(dates))
    match = key if date_col is None else [date_col] + key
    append_run(incremental.new_rows(incoming, earlier, match), table, run, date_col)


def append_run(rows: DataFrame, table: str, run: int, date_col: str | None = None,
               finish: Callable[[DataFrame], DataFrame] | None = None, placed: bool = False) -> None:
    """Write ``rows`` as partition ``load_run=<run>`` of ``table``, within dates
    if ``date_col`` is given; a replay replaces them. ``finish`` gives the rows their
    last columns when they are in place, so that long keys aren't moved with them.
    ``placed`` says that the rows come from a table with these dates: they stay where
    they are."""
    parts = ["load_run"] if date_col is None else [date_col, "load_run"]
    out = rows
    if date_col is not None and not placed:
        # Rebalance by date before the partitioned write: adaptive execution
        # merges small partitions and splits a hot date, so each date gets a
        # few evenly sized files instead of one small file per task.
        out = out.hint("rebalance", date_col)
    out = (finish(out) if finish else out).withColumn("load_run", F.lit(run))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", storage.COMPRESSION["parquet"])
     .partitionBy(*parts).parquet(table))


def update_user_catalog(spark: SparkSession, writes: DataFrame, table: str,
                        users: DataFrame | None = None) -> str:
    """Apply a batch of profile writes to the latest version of the user
    catalog under ``table`` (or to ``users`` when there is none yet), and
    publish the result as a new complete version. Returns its path.

    A stored row counts as a write at its ``last_written_at`` with the same
    tie-breaks, so applying batches one by one equals applying them at once.
    """
    current = storage.read_latest(spark, table)
    if current is None:
        if users is None:
            raise ValueError("no catalog version yet: pass the initial users")
        merged = upsert_user_profiles(users, writes)
    else:
        base = current.drop("last_written_at").select(*schemas.USER.fieldNames())
        previous = current.filter(F.col("last_written_at").isNotNull()).select(
            F.col("last_written_at").alias("written_at"),
            *[c for c in schemas.PROFILE_WRITE.fieldNames() if c != "written_at"])
        merged = upsert_user_profiles(base, previous.unionByName(
            writes.select(*schemas.PROFILE_WRITE.fieldNames())))
    return storage.publish_version(merged, table)


def read_loaded(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """A run-partitioned table read with its known schema (plus ``load_run``),
    so that a table whose runs wrote no rows still reads as empty."""
    full = T.StructType([f for f in schema.fields if f.name != "load_run"]
                        + [T.StructField("load_run", T.IntegerType())])
    return spark.read.schema(full).parquet(table)


def upsert_user_profiles(users: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply profile writes to the user catalog, last write wins per user.

    The winning write is the latest ``written_at``; at one instant the greatest
    username, then email, full name, sex, country, city and age (nulls lowest).
    It replaces the profile columns, nulls included; first_name, last_name and
    signup_date keep the catalog value. Users new to the catalog are added.
    """
    win = incremental.latest_writes(
        writes, "user_id", "written_at",
        ["username", "email", "full_name", "sex", "country", "city", "age"])
    profile = ["username", "email", "full_name", "sex", "age", "country", "city"]
    w = win.select("user_id", F.col("written_at").alias("last_written_at"),
                   *[F.col(c).alias("w_" + c) for c in profile])
    merged = users.join(w, "user_id", "full")
    written = F.col("last_written_at").isNotNull()
    return merged.select(
        "user_id",
        *[F.when(written, F.col("w_" + c)).otherwise(F.col(c)).alias(c)
          for c in ["username", "email", "full_name"]],
        "first_name", "last_name",
        F.when(written, F.col("w_sex")).otherwise(F.col("sex")).alias("sex"),
        F.when(written, F.col("w_age")).otherwise(F.col("age")).cast(T.IntegerType()).alias("age"),
        F.when(written, F.col("w_country")).otherwise(F.col("country")).alias("country"),
        F.when(written, F.col("w_city")).otherwise(F.col("city")).alias("city"),
        "signup_date", "last_written_at")


def parse_messages(messages: DataFrame, quarantine: str) -> DataFrame:
    """Parse topic messages, and store the partition and offset of those that can't
    be parsed as a new version of the table ``quarantine``."""
    parsed = event_sources.parse_topic_messages(messages)
    storage.publish_version(event_sources.quarantine(parsed), quarantine)
    return parsed


def run_parse_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    return parse_messages(tables.topic_messages(spark, root), work_dir(spark, "parse_topic_messages") + "/quarantine")


def run_publish_events(spark: SparkSession, root: str) -> DataFrame:
    """Serialise the archive to messages, write them as text lines, return them."""
    messages = sinks.event_messages(tables.landed_events(spark, root))
    folder = work_dir(spark, "publish_events") + "/messages"
    sinks.publish_messages(messages, folder=folder)
    return spark.read.text(folder).select(F.lit(None).cast("binary").alias("key"), "value")


def run_route_landed_events(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    landed = tables.landed_events(spark, root).select(*schemas.ENVELOPE_FIELDS)
    return route_archive(landed, work_dir(spark, "routed"))


def run_route_new_events(spark: SparkSession, root: str) -> DataFrame:
    """Two runs split at the default landing cut, plus a third run that finds
    nothing new; then the routed rows per table and file."""
    prepare(spark)
    landed = tables.landed_events(spark, root)
    base = work_dir(spark, "route_new_events")
    out, state = f"{base}/routed", f"{base}/state"
    # The first run sees the files whose first line landed before the cut.
    route_new_files(spark, landings.files_begun_before(landed, F.lit(DEFAULT_CUT)), out, state)
    route_new_files(spark, landed, out, state)
    route_new_files(spark, landed, out, state)
    return routed_file_counts(spark, out, state)


def run_load_catalogs(spark: SparkSession, root: str) -> DataFrame:
    users = catalogs.read_catalog(spark, tables.table_path(root, "shop_users"), schemas.USER)
    products = catalogs.read_catalog(spark, tables.table_path(root, "product_catalog"),
                                     schemas.PRODUCT)
    return catalogs.catalog_quality(users, products)


def run_load_wide_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Load the archive into a new wide log, stored with the landing order for later
    updates."""
    prepare(spark)
    table = work_dir(spark, "wide_event_log") + "/ecomm_log"
    update_wide_event_log(spark, tables.landed_events(spark, root), table, buckets=1)
    return read_wide_event_log(spark, table)


def run_incremental_event_load(spark: SparkSession, root: str) -> DataFrame:
    """Two insert-only runs split at the default landing cut."""
    prepare(spark)
    landed = tables.landed_events(spark, root)
    table = work_dir(spark, "incremental_event_load") + "/stage_events"
    loaded = incremental_event_load(spark, landed, DEFAULT_CUT, table)
    return loaded.select("event_sk", "user_id", "product_id", "timestamp", "event_type",
                         F.col("load_run").cast("int").alias("load_run"))


def run_upsert_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Apply the profile feed and publish the catalog as a new complete version."""
    prepare(spark)
    merged = upsert_user_profiles(tables.shop_users(spark, root), tables.profile_writes(spark, root))
    path = storage.publish_version(merged, work_dir(spark, "user_catalog") + "/shop_users")
    return spark.read.parquet(path)


def _routed(spark: SparkSession, root: str, event_type: str) -> DataFrame:
    return routing.route(tables.landed_events(spark, root), event_type)


def run_route_search(spark: SparkSession, root: str) -> DataFrame:
    return _routed(spark, root, "search")


def run_route_error(spark: SparkSession, root: str) -> DataFrame:
    return _routed(spark, root, "error")


def run_route_order_complete(spark: SparkSession, root: str) -> DataFrame:
    return _routed(spark, root, "order_complete")


def run_route_purchase(spark: SparkSession, root: str) -> DataFrame:
    return _routed(spark, root, "purchase")


def run_route_order_failed(spark: SparkSession, root: str) -> DataFrame:
    return _routed(spark, root, "order_failed")
