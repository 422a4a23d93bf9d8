"""Later runs read and write only what is new, with the result of one full run. All
rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import plan_text
from tests.conftest import data_dir
from tests.rows import UTC, event, events_df, items
from tillroll import schemas
from tillroll.functions.keys import surrogate_key
from tillroll.operators import facts, history, landings, staging
from tillroll.plans import ingest, warehouse
from tillroll.sources import tables


def line(day, name, user="user_1", **kw):
    at = None if day is None else dt.datetime(2026, 3, day, 10, tzinfo=UTC)
    return event(landed_at=at, source_file=name, user_id=user, **kw)


@pytest.fixture
def archive(spark, tmp_path):
    """Writes lines as a Parquet archive and reads it."""
    paths = (f"{tmp_path}/archive-{n}" for n in range(9))

    def write(rows):
        path = next(paths)
        events_df(spark, rows).write.parquet(path)
        return spark.read.parquet(path)
    return write


def users_of(df):
    return sorted(r["user_id"] for r in df.collect())


def test_only_new_lines_are_found(spark, archive):
    old = [line(10, "a", "u1"), line(11, "a", "u2"), line(12, "b", "u3"), line(None, "c", "u4"), line(12, None, "u5")]
    seen = landings.landed_files(archive(old))
    assert landings.unseen_lines(archive(old), seen) is None
    newer = old + [line(20, "d", "new"), line(21, "d", "newer")]
    found = landings.unseen_lines(archive(newer), seen)
    assert users_of(found) == ["new", "newer"]
    # The scan itself starts where the new lines do.
    assert "GreaterThanOrEqual(landed_at,2026-03-20" in plan_text(found)


def test_late_file_under_an_old_time_and_grown_file(spark, archive):
    old = [line(10, "a", "u1"), line(15, "b", "u2")]
    seen = landings.landed_files(archive(old))
    late = old + [line(2, "late", "u3"), line(11, "a", "u4"), line(None, "no time", "u5"), line(16, "c", "u6")]
    assert users_of(landings.unseen_lines(archive(late), seen)) == ["u3", "u4", "u5", "u6"]
    assert users_of(landings.unseen_lines(archive(late + [line(10, "a", "u1")]), seen, lookback="3 days")) == ["u6"]


def test_new_lines_are_found_without_a_shuffle(spark, archive):
    old = [line(10, "a", "u1"), line(12, "b", "u2")]
    found = landings.unseen_lines(archive(old + [line(20, "c", "u3"), line(21, "d", "u4")]), landings.landed_files(archive(old)))
    assert users_of(found) == ["u3", "u4"]
    assert "Join" not in plan_text(found) and "Exchange" not in plan_text(found)


def test_files_begun_before_a_cut_are_whole(spark, archive):
    rows = [line(10, "a", "u1"), line(16, "a", "u2"), line(None, "a", "u3"), line(16, "b", "u4"), line(12, "c", "u5"), line(None, "d", "u6")]
    begun = landings.files_begun_before(archive(rows), F.lit(dt.datetime(2026, 3, 15, tzinfo=UTC)))
    assert users_of(begun) == ["u1", "u2", "u3", "u5"]
    assert "SortMergeJoin" not in plan_text(begun)


def test_facts_meet_large_dimensions_without_a_shuffle(spark):
    staged = staging.stage_events(events_df(spark, [event(user_id=u) for u in ("u1", "u2", "nobody")]), warehouse.DEFAULT_RUN_AT)
    ids = spark.range(5000).select(F.concat(F.lit("u"), "id").alias("user_id"))
    own = F.when(F.col("user_id") == "u2", "a key of its own").otherwise(surrogate_key("user_id", F.lit("supabase")))
    dims = ids.withColumn("user_sk", own), ids.select(F.col("user_id").alias("product_id"), F.lit("-").alias("product_sk"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        got = facts.matched_keys(facts.match_dimensions(staged, *dims, "supabase"), "supabase")
        assert "SortMergeJoin" not in plan_text(got)
        want = facts.with_dimension_keys(staged, *dims, "supabase")
        assert sorted(map(repr, got.select(*want.columns).collect())) == sorted(map(repr, want.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_one_event_a_key_over_all_runs_and_no_key_is_shuffled(spark, tmp_path):
    # The first three have one key, as it joins user and product.
    rows = [event(user_id="u1", product_id="23"), event(user_id="u12", product_id="3"),
            event(user_id="u1", product_id="23", landed_at=dt.datetime(2026, 3, 20, tzinfo=UTC), source_file="b"),
            event(user_id="u2", landed_at=dt.datetime(2026, 3, 20, tzinfo=UTC), source_file="b")]
    catalogs = spark.createDataFrame([], schemas.USER), spark.createDataFrame([], schemas.CATALOG_SNAPSHOT)
    root = f"{tmp_path}/warehouse"
    for until in (2, 4):
        warehouse.refresh_incremental(spark, events_df(spark, rows[:until]), *catalogs, root, gate="report")
    for model in ("stage_events", "fact_event"):
        loaded = spark.read.parquet(f"{root}/{model}")
        assert sorted(r["load_run"] for r in loaded.collect()) == [1, 2]
        assert loaded.select("event_sk").distinct().count() == 2
    staged = staging.stage_events(events_df(spark, rows), warehouse.DEFAULT_RUN_AT)
    exchange = next(x for x in plan_text(staged, "simple").splitlines() if "Exchange hashpartitioning" in x)
    assert "event_sk" not in exchange


def test_late_file_is_routed_once(spark, archive, tmp_path):
    out, state = f"{tmp_path}/routed", f"{tmp_path}/state"
    old = [line(10, "a"), line(15, "b")]
    late = old + [line(2, "late")]
    assert [ingest.route_new_files(spark, archive(rows), out, state) for rows in (old, late)] == [1, 2]
    # What a run wrote before it stopped doesn't count until the run is redone.
    (spark.read.parquet(f"{out}/purchase_response").limit(1).withColumn("run", F.lit(3))
     .write.mode("append").partitionBy("run").parquet(f"{out}/purchase_response"))
    counts = {r["source_file"]: r["rows"] for r in ingest.routed_file_counts(spark, out, state).collect()}
    assert counts == {"a": 1, "b": 1, "late": 1}


def test_batch_is_stored_once_with_its_checks(spark):
    events = tables.landed_events(spark, data_dir("odd"))
    batch = warehouse.store_batch(events)
    want = warehouse.validate_order_batch(events, staging.stage_orders(events, warehouse.DEFAULT_RUN_AT))
    assert sorted(batch.checks.collect()) == sorted(want.collect())
    assert batch.rows == events.count() == batch.landed.count()
    assert not set(batch.landed.inputFiles()) & set(events.inputFiles())
    assert not set(batch.orders.inputFiles()) & set(events.inputFiles())


def test_events_without_a_key_are_reported(spark, tmp_path):
    sale = {"payment_method": "card", "amount": 5.0, "items": items(1)}
    rows = [event(details=sale), event(user_id=None, details=sale), event(product_id=None)]
    table = f"{tmp_path}/stage_events"
    cut = dt.datetime(2026, 3, 15, tzinfo=UTC)
    assert ingest.incremental_event_load(spark, events_df(spark, rows), cut, table).count() == 1
    assert sorted(r["reason"] for r in spark.read.parquet(f"{table}_rejected").collect()) == ["missing product_id", "missing user_id"]


def test_history_in_runs_equals_one_rebuild(spark, tmp_path):
    snapshots = tables.catalog_snapshots(spark, data_dir("odd"))
    times = sorted(r[0] for r in snapshots.select("snapshot_at").distinct().collect())
    table = f"{tmp_path}/history"
    assert warehouse.read_history(spark, table) is None
    closed = []
    for run, until in enumerate([times[1], times[1], times[3], times[-1]], start=1):
        warehouse.update_history(snapshots.filter(F.col("snapshot_at") <= F.lit(until)), table, run)
        files = set(spark.read.parquet(f"{table}/closed").inputFiles())
        assert files >= set(closed)
        closed = files
    rows = lambda df: sorted(map(repr, df.select(*history.HISTORY_COLUMNS).collect()))
    assert rows(warehouse.read_history(spark, table)) == rows(history.build_history(snapshots))
