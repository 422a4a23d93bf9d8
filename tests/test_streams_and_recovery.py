"""Streams resume from checkpoints, replays change nothing, and sinks round-trip."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import plan_text
from tests.rows import UTC, event, events_df
from tillroll import schemas
from tillroll.operators import quality
from tillroll.plans import ingest, warehouse
from tillroll.sources import sinks, storage


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tillroll-test-")


def message_file(spark, folder, name, records, start_offset):
    """Write topic messages (made up for the test) as one Parquet file."""
    rows = [("LogEvents", 0, start_offset + i,
             dt.datetime(2026, 3, 1, 10, 0, tzinfo=UTC) + dt.timedelta(seconds=start_offset + i),
             bytearray(json.dumps(r).encode()) if r is not None else None)
            for i, r in enumerate(records)]
    df = spark.createDataFrame(rows, schemas.TOPIC_MESSAGE).coalesce(1)
    tmp = f"{folder}/_tmp_{name}"
    df.write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(f"{tmp}/{part}", f"{folder}/{name}.parquet")


def msg(ts, etype="purchase", level="INFO", user="user_1"):
    return {"timestamp": ts, "event_type": etype, "level": level, "user_id": user,
            "product_id": "prod_1"}


def test_published_messages_parse_back_to_the_envelope(spark):
    rows = [event(details={"amount": 2134.7400000000002, "items": [("p", 2), (None, None)]},
                  geo=("DE", "Köln")),
            event(event_type="error", error_code="ERR-1", message="made-up message", geo=None)]
    df = events_df(spark, rows).select(*schemas.ENVELOPE_FIELDS)
    msgs = sinks.event_messages(df)
    assert msgs.filter(F.col("key").isNotNull()).count() == 0
    back = msgs.select(F.from_json("value", schemas.EVENT).alias("e")).select("e.*")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_incremental_load_replay_changes_nothing(spark, scratch):
    late = dt.datetime(2026, 3, 20, tzinfo=UTC)
    rows = [event(user_id="user_1"), event(user_id="user_2"),
            event(user_id="user_1", landed_at=late), event(user_id="user_3", landed_at=late)]
    df = events_df(spark, rows)
    table = f"{scratch}/stage_events"
    cut = dt.datetime(2026, 3, 15, tzinfo=UTC)
    first = {(r["user_id"], r["load_run"]) for r in
             ingest.incremental_event_load(spark, df, cut, table).collect()}
    assert first == {("user_1", 1), ("user_2", 1), ("user_3", 2)}
    from tillroll.operators import staging
    replay = staging.stage_events(df.filter(F.col("landed_at") >= F.lit(cut)),
                                  warehouse.DEFAULT_RUN_AT).withColumn(
        "event_date", F.to_date("timestamp"))
    ingest.load_run(spark, replay, table, ["event_sk"], 2, date_col="event_date")
    again = {(r["user_id"], r["load_run"]) for r in spark.read.parquet(table).collect()}
    assert again == first
    # Only the dates of the batch are read when looking for existing keys.
    scan = spark.read.parquet(table).filter(F.col("event_date").isin([dt.date(2026, 3, 10)]))
    assert "PartitionFilters: [isnotnull(event_date" in plan_text(scan)


def test_route_new_files_moves_each_file_once(spark, scratch):
    rows = [event(source_file="f1"), event(source_file="f1", event_type="search"),
            event(source_file="f2", event_type="error"), event(source_file="f3",
                                                                event_type="cart_update")]
    df = events_df(spark, rows)
    out, state = f"{scratch}/routed", f"{scratch}/state"
    assert ingest.route_new_files(spark, df.filter("source_file = 'f1'"), out, state) == 1
    assert ingest.route_new_files(spark, df, out, state) == 2
    assert ingest.route_new_files(spark, df, out, state) == 2
    got = {(r["table_name"], r["source_file"]): r["rows"] for r in
           ingest.routed_file_counts(spark, out, state).collect()}
    assert got == {("purchase_response", "f1"): 1, ("search_response", "f1"): 1,
                   ("error_response", "f2"): 1}


def test_route_archive_counts_and_empty_input(spark, scratch):
    df = events_df(spark, [event(), event(event_type="search")]).select(*schemas.ENVELOPE_FIELDS)
    counts = {r["table_name"]: r["rows"] for r in
              ingest.route_archive(df, f"{scratch}/a").collect()}
    assert counts["purchase_response"] == 1 and counts["order_failed_response"] == 0
    empty = events_df(spark, []).select(*schemas.ENVELOPE_FIELDS)
    zeros = ingest.route_archive(empty, f"{scratch}/b").collect()
    assert len(zeros) == 5 and all(r["rows"] == 0 for r in zeros)
    # A rerun under the same id replaces its rows; a new run appends.
    ingest.route_archive(df, f"{scratch}/c", run_id="r1")
    ingest.route_archive(df, f"{scratch}/c", run_id="r1")
    assert spark.read.parquet(f"{scratch}/c/purchase_response").count() == 1
    ingest.route_archive(df, f"{scratch}/c", run_id="r2")
    assert spark.read.parquet(f"{scratch}/c/purchase_response").count() == 2


def test_quality_gate_stops_the_load(spark):
    bad = events_df(spark, [event(event_type="order_complete", details={"order_id": None})])
    checks = warehouse.validate_order_batch(bad, warehouse.staging.stage_orders(
        bad, warehouse.DEFAULT_RUN_AT))
    with pytest.raises(quality.QualityCheckFailed):
        quality.enforce(checks)
    empty = events_df(spark, [])
    raw = {r["check_name"]: r["passed"] for r in warehouse.validate_order_batch(
        empty, warehouse.staging.stage_orders(empty, warehouse.DEFAULT_RUN_AT)).collect()}
    assert raw == {"completed_order_id_not_null": True, "raw_input_present": True,
                   "orders_not_empty": False}


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_report_export_round_trip(spark, scratch, fmt):
    report = spark.createDataFrame(
        [("Books", "Purchase", 3, 4, __import__("decimal").Decimal("10.50"))],
        warehouse.SALES_REPORT_COLUMNS)
    path = sinks.export_report(report, f"{scratch}/{fmt}", fmt=fmt)
    back = sinks.read_report(spark, path, warehouse.SALES_REPORT_COLUMNS, fmt=fmt)
    assert back.collect() == report.collect()


def test_order_filters_partition_the_staged_orders(spark):
    from tillroll.operators import staging
    ok = {"order_id": "o", "payment_method": "paypal", "amount": 10.0, "items": [("p", 1)]}
    df = events_df(spark, [event(event_type="order_complete", details=ok),
                           event(event_type="order_complete", details=ok),
                           event(event_type="order_failed", details=ok),
                           event(event_type="purchase", details=ok),
                           event(event_type="purchase", details=ok)])
    assert staging.completed_orders(df).count() == 1
    assert staging.failed_orders(df).count() == 1
    assert staging.purchase_orders(df).count() == 2
    assert staging.stage_orders(df, warehouse.DEFAULT_RUN_AT).count() == 4
    conformed = staging.conform(df.select("user_id", "session_duration"),
                                {"session_duration": "int"}, warehouse.DEFAULT_RUN_AT)
    assert dict(conformed.dtypes)["session_duration"] == "int"
    assert conformed.columns[-3:] == ["source", "created_at", "updated_at"]


def test_two_incremental_refreshes_equal_one_full_load(spark, scratch):
    from tests.conftest import data_dir
    from tillroll.sources import tables
    root = data_dir("odd")
    ev = tables.landed_events(spark, root)
    users, snaps = tables.shop_users(spark, root), tables.catalog_snapshots(spark, root)
    cut = F.lit(dt.datetime(2026, 3, 15, tzinfo=UTC))
    inc = f"{scratch}/inc"
    assert warehouse.refresh_incremental(spark, ev.filter(F.col("landed_at") < cut), users,
                                         snaps, inc, gate="report") == 1
    assert warehouse.refresh_incremental(spark, ev.filter(F.col("landed_at") >= cut), users,
                                         snaps, inc, gate="report") == 2
    full = warehouse.build_models(ev, users, snaps, f"{scratch}/full")

    def rows(df, cols):
        return sorted(repr(tuple(r)) for r in df.select(*cols).collect())

    for name, cols in [("stage_events", ["event_sk", "user_id", "product_id", "timestamp"]),
                       ("dim_date", ["date_sk", "timestamp", "week"]),
                       ("fact_event", ["event_sk", "user_sk", "product_sk", "date_sk"]),
                       ("stage_orders", ["order_sk", "user_id", "amount", "quantity", "status"]),
                       ("fact_order", ["order_sk", "user_sk", "product_sk", "amount", "status"]),
                       ("dim_users", ["user_sk", "user_id", "email"]),
                       ("snapshot_product_history", ["product_id", "price", "valid_from",
                                                     "valid_to"])]:
        got = warehouse.read_history(spark, f"{inc}/{name}") \
            if name == "snapshot_product_history" else spark.read.parquet(f"{inc}/{name}")
        assert rows(got, cols) == rows(full[name], cols), name
    # The first product version is frozen at the first load, as insert-only loading does.
    first = spark.read.parquet(f"{inc}/stage_products")
    assert first.count() == full["stage_products"].count()
    # A third refresh with nothing new adds nothing.
    warehouse.refresh_incremental(spark, ev.filter(F.col("landed_at") >= cut), users, snaps, inc,
                                  gate="report")
    assert spark.read.parquet(f"{inc}/stage_events").filter("load_run = 3").count() == 0
    assert spark.read.parquet(f"{inc}/fact_event").count() == full["fact_event"].count()


def test_fact_loaded_before_its_product_keeps_a_null_key(spark, scratch):
    t1 = dt.datetime(2026, 3, 1, 2, tzinfo=UTC)
    t2 = dt.datetime(2026, 3, 6, 2, tzinfo=UTC)
    snap = [(t1, "prod_00000001", "N", "Books", "S", "B", "D", 5.0, 1, 4.0),
            (t2, "prod_00000001", "N", "Books", "S", "B", "D", 5.0, 1, 4.0),
            (t2, "prod_00000002", "N", "Books", "S", "B", "D", 6.0, 1, 4.0)]
    snaps = spark.createDataFrame(snap, schemas.CATALOG_SNAPSHOT)
    users = spark.createDataFrame([("user_1",) + (None,) * 10], schemas.USER)
    first = events_df(spark, [event(product_id="prod_00000002")])
    second = events_df(spark, [event(product_id="prod_00000002", timestamp="2026-03-11T10:00:00Z",
                                     source_file="landing/part-1.json")])
    root = f"{scratch}/wh"
    warehouse.refresh_incremental(spark, first, users, snaps.filter(F.col("snapshot_at") == t1),
                                  root, gate="report")
    warehouse.refresh_incremental(spark, second, users, snaps, root, gate="report")
    keys = sorted((r["load_run"], r["product_sk"] is None) for r in
                  spark.read.parquet(f"{root}/fact_event").collect())
    assert keys == [(1, True), (2, False)]


def test_command_line_report(spark, scratch, capsys):
    from tests.conftest import data_dir
    from tillroll.__main__ import main
    out = f"{scratch}/report"
    main(["report", "events.run_event_counters", "--tables", data_dir("sf0.001"), "--out", out])
    back = spark.read.option("header", True).csv(out).first()
    assert int(back["total_events"]) > 0


def test_wide_log_updates_equal_a_full_rebuild(spark, scratch):
    from tests.conftest import data_dir
    from tillroll.sources import tables
    ev = tables.landed_events(spark, data_dir("odd"))
    cut = F.lit(dt.datetime(2026, 3, 15, tzinfo=UTC))
    table = f"{scratch}/ecomm_log"
    ingest.update_wide_event_log(spark, ev.filter(F.col("landed_at") < cut), table, buckets=5)
    ingest.update_wide_event_log(spark, ev.filter(F.col("landed_at") >= cut), table)
    merged, full = ingest.read_wide_event_log(spark, table), ingest.load_wide_event_log(ev)
    rows = sorted(map(repr, full.collect()))
    assert sorted(map(repr, merged.collect())) == rows
    # One more event touches one bucket; the files of the others stay.
    files = set(merged.inputFiles())
    ingest.update_wide_event_log(spark, ev.filter("user_id is not null and session_id is not null").limit(1), table)
    again = ingest.read_wide_event_log(spark, table)
    assert sorted(map(repr, again.collect())) == rows
    buckets = lambda paths: {p.split("bucket=")[1].split("/")[0] for p in paths}
    assert len(buckets(set(again.inputFiles()) - files)) <= 1 and len(buckets(set(again.inputFiles()) & files)) >= 4


def test_profile_batches_equal_one_upsert(spark, scratch):
    from tests.conftest import data_dir
    from tillroll.sources import tables
    root = data_dir("odd")
    users, writes = tables.shop_users(spark, root), tables.profile_writes(spark, root)
    cut = F.lit(dt.datetime(2026, 3, 15, tzinfo=UTC))
    table = f"{scratch}/shop_users"
    ingest.update_user_catalog(spark, writes.filter(F.col("written_at") < cut), table, users)
    ingest.update_user_catalog(spark, writes.filter(F.col("written_at") >= cut), table)
    got = storage.read_latest(spark, table)
    want = ingest.upsert_user_profiles(users, writes)
    assert sorted(map(repr, got.select(*want.columns).collect())) == \
        sorted(map(repr, want.collect()))
