"""Reports on small tables, with expected rows worked out by hand. All rows are made up
for the tests."""

import datetime as dt
import decimal

from tests.rows import UTC, event, events_df, items
from tillroll import schemas
from tillroll.plans import activity, business, monitoring, warehouse


def seen(day, user):
    return event(timestamp=f"2026-03-{day:02d}T12:00:00Z", user_id=user)


def test_users_count_once_in_a_span(spark, tmp_path):
    rows = [seen(1, "a"), seen(1, "a"), seen(1, "b"), seen(3, "a"), seen(8, "c"), seen(9, "a"), seen(31, "c"),
            seen(1, None), event(timestamp="2026-02-30T00:00:00Z")]
    table = f"{tmp_path}/active_days"
    activity.store_active_days(spark, events_df(spark, rows[:5]), table, 1)
    activity.store_active_days(spark, events_df(spark, rows[3:]), table, 2)  # repeats two events
    activity.store_active_days(spark, events_df(spark, rows[3:]), table, 2)  # a replay
    days = spark.read.parquet(table).select("day", "user_id")
    found = {r["day"].day: (r["daily_users"], r["weekly_users"], r["monthly_users"]) for r in activity.rolling_users(days).collect()}
    assert found == {1: (2, 2, 2), 3: (1, 2, 2), 8: (1, 2, 3), 9: (1, 2, 3), 31: (1, 1, 2)}
    assert activity.users_between(days, dt.date(2026, 3, 2), dt.date(2026, 3, 8)).first()[0] == 2


def test_panels_change_colour_at_their_steps(spark):
    products = spark.createDataFrame([(f"p{i}", "n", "Fashion" if i < 79 else "Beauty") for i in range(80)],
                                     "product_id string, name string, category string")
    rows = [event()] * 44 + [event(event_type="search", level="ERROR", timestamp=None)] * 6
    found = {r["panel"]: (r["value"], r["colour"]) for r in monitoring.monitoring_panels(events_df(spark, rows), products).collect()}
    assert found == {
        "Total Products": (80, "red"), "Fashion Products": (79, "green"), "Electronics Products": (0, "green"), "Beauty Products": (1, "green"),
        "Total Events": (50, "semi-dark-red"), "Total Global Events": (50, "yellow"), "Purchase Events": (44, "orange"),
        "Error Alert Monitor": (6, "dark-red"), "Recent Activity": (44, "dark-red"), "Events Today": (44, "dark-red")}


def test_report_pages_add_up(spark):
    sale = {"order_id": "o", "payment_method": "card", "amount": 5.25, "items": items(2)}
    known, other = {"details": sale, "product_id": "p1"}, {"details": sale, "product_id": "gone", "user_id": "u9"}
    rows = [event(**known, user_id="u1"), event(**known, user_id="u1", timestamp="2026-03-12T10:00:00Z"),
            event(**known, user_id="u1", event_type="search"), event(**known, user_id="u2", event_type="order_failed"),
            event(**other), event(**other, event_type="search")]
    at = dt.datetime(2026, 3, 1, tzinfo=UTC)
    snapshots = spark.createDataFrame([(at, p, f"name {p}", "Books", "s", "b", "d", 5.0, 1, 4.0) for p in ("p1", "p2")], schemas.CATALOG_SNAPSHOT)
    users = spark.createDataFrame([(u, None, None, None, None, None, None, None, "DE", "Köln", None) for u in ("u1", "u2", "u3")], schemas.USER)
    folder = {"landed_events": events_df(spark, rows), "catalog_snapshots": snapshots, "shop_users": users}
    from tillroll.operators import dimensions, facts, history, staging
    run_at = warehouse.DEFAULT_RUN_AT
    dims = (dimensions.dim_users(staging.stage_users(folder["shop_users"], run_at)),
            dimensions.dim_product(staging.stage_products(history.build_history(snapshots), run_at)))
    events = facts.with_dimension_keys(staging.stage_events(folder["landed_events"], run_at), *dims, "x")
    orders = facts.fact_order(staging.stage_orders(folder["landed_events"], run_at), *dims)
    money = decimal.Decimal
    assert sorted(map(tuple, business.product_report(dims[1], events, orders).collect()), key=str) == [
        ("p1", "name p1", "Books", 4, 1, 2, 2, 0, 1, 4, money("10.50")), ("p2", "name p2", "Books", 0, 0, 0, 0, 0, 0, 0, money("0.00")),
        (None, None, None, 2, 1, 0, 1, 0, 0, 2, money("5.25"))]
    pages = {r["user_id"]: r for r in business.user_report(dims[0], events, orders).collect()}
    assert set(pages) == {"u1", "u2", "u3", None}
    assert tuple(pages["u1"])[3:] == (3, dt.datetime(2026, 3, 10, 10), dt.datetime(2026, 3, 12, 10), 2, 1, 2, 0, 0, 4, money("10.50"))
    assert tuple(pages["u3"])[3:] == (0, None, None, 0, 0, 0, 0, 0, 0, money("0.00"))
