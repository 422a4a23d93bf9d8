"""Hand-built edge cases for parsing, routing, staging, facts, history,
geography, alerts and statistics."""

import datetime as dt
import decimal

import pytest

from pyspark.sql import functions as F

from tests.rows import UTC, event, events_df, items
from tillroll import schemas
from tillroll.operators import dimensions, facts, history, staging
from tillroll.plans import events as reports
from tillroll.plans import geography, products, timeline

RUN_AT = dt.datetime(2026, 4, 1, tzinfo=UTC)


def test_order_rules(spark):
    ok = {"order_id": "order_1", "payment_method": "paypal", "amount": 10.0, "items": items(1)}
    df = events_df(spark, [
        event(event_type="order_complete", details=dict(ok, payment_method=None)),
        event(event_type="order_complete", details=dict(ok, items=[])),
        event(event_type="order_complete", details=dict(ok, items=items(0))),
        event(event_type="purchase", details=dict(ok, amount=0.0)),
        event(event_type="purchase", timestamp="2026-03-10T10:00:01Z",
              details=dict(ok, items=items(2, 5), amount=798.5999999999999)),
        event(event_type="order_failed", timestamp="2026-03-10T10:00:02Z",
              details={"order_id": "order_2", "payment_method": "paypal",
                       "attempted_amount": 300.0}),
    ])
    orders = {r["status"]: r for r in staging.stage_orders(df, RUN_AT).collect()}
    assert set(orders) == {"Purchase", "Failed"}
    assert orders["Purchase"]["quantity"] == 2
    assert orders["Purchase"]["amount"] == decimal.Decimal("798.60")
    assert orders["Purchase"]["order_id"] == "mock_order_id"
    assert orders["Failed"]["quantity"] == 0 and orders["Failed"]["amount"] == 0
    # The completed order without payment method is still a staged event.
    assert staging.stage_events(df, RUN_AT).filter("event_type = 'order_complete'").count() == 1
    lifted = staging.stage_orders(df, RUN_AT, require_payment_method=False)
    assert lifted.filter("status = 'Completed'").count() == 1


def test_simultaneous_purchases_are_numbered(spark):
    d = {"payment_method": "paypal", "amount": 5.0, "items": items(1)}
    rows = [event(user_id="user_2", details=d), event(user_id="user_1", details=d)]
    rows += [event(user_id="user_3", details=d)] * 5
    df = staging.stage_orders(events_df(spark, rows), RUN_AT)
    for chunk in (1 << 20, 2):
        got = sorted((r["user_id"], r["rn"]) for r in
                     staging.number_purchases(df, chunk).collect())
        assert got == [("user_1", 1), ("user_2", 2)] + [("user_3", n) for n in range(3, 8)]
    dates = dimensions.dim_date(staging.stage_events(events_df(spark, rows), RUN_AT))
    assert dates.count() == 1


def test_missing_product_keeps_fact_with_null_key(spark):
    df = events_df(spark, [event(product_id="prod_99999999"), event(user_id="user_404")])
    staged = staging.stage_events(df, RUN_AT)
    users = spark.createDataFrame([("user_1",)], "user_id string").select(
        "user_id", F.md5(F.concat("user_id", F.lit("supabase"))).alias("user_sk"))
    prods = spark.createDataFrame([("prod_00000001",)], "product_id string").select(
        "product_id", F.md5(F.concat("product_id", F.lit("supabase"))).alias("product_sk"))
    fact = {r["event_sk"]: r for r in facts.fact_event(staged, users, prods).collect()}
    assert len(fact) == 2
    assert sum(r["product_sk"] is None for r in fact.values()) == 1
    assert sum(r["user_sk"] is None for r in fact.values()) == 1
    assert all(r["date_sk"] is not None for r in fact.values())
    missing = {(r["kind"], r["id"]) for r in
               facts.unmatched_dimension_keys(staged, users, prods).collect()}
    assert missing == {("product", "prod_99999999"), ("user", "user_404")}


def test_iso_week_at_year_end(spark):
    df = events_df(spark, [event(timestamp="2024-12-30T08:00:00Z")])
    row = dimensions.dim_date(staging.stage_events(df, RUN_AT)).first()
    assert (row["year"], row["week"], row["month"], row["day"], row["quarter"]) == (2024, 1, 12, 30, 4)


def test_surrogate_keys_known_values(spark):
    # Key recipe: MD5 of the parts with no separator; the time as trimmed text.
    df = events_df(spark, [event(timestamp="2025-03-01T10:00:00.120000Z", user_id="user_1",
                                 product_id="prod_00001")])
    row = staging.stage_events(df, RUN_AT).first()
    assert row["event_sk"] == "f986534698f2d97287295c5cd12e9755"
    assert dimensions.dim_date(staging.stage_events(df, RUN_AT)).first()["date_sk"] == \
        "95eb49b92344d9def49560742d49e215"


def snapshot(spark, rows):
    return spark.createDataFrame(rows, schemas.CATALOG_SNAPSHOT)


def snap_row(at, pid, price, stock, rating=4.0):
    return (at, pid, "Name", "Books", "Novel", "Brand", "Text", price, stock, rating)


def test_history_versions(spark):
    t1, t2, t3 = (dt.datetime(2026, 3, d, 2, tzinfo=UTC) for d in (1, 6, 11))
    rows = [snap_row(t1, "a", None, 5), snap_row(t2, "a", 10.0, 5), snap_row(t3, "a", 10.0, 5),
            snap_row(t1, "b", 3.0, 5), snap_row(t2, "b", 3.0, 5, rating=1.0),
            snap_row(t1, "c", 7.0, 5), snap_row(t3, "c", 7.0, 4),
            snap_row(t2, "d", 1.0, 1)]
    built = history.build_history(snapshot(spark, rows))
    got = sorted((r["product_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
                 for r in built.collect())
    assert got == [("a", 1, 6), ("a", 6, None), ("b", 1, None), ("c", 1, 11), ("c", 11, None),
                   ("d", 6, None)]
    # Applying the runs one at a time gives the same history; a replay is a no-op.
    hist = None
    for t in (t1, t2, t3):
        hist = history.apply_snapshot(hist, snapshot(spark, [r for r in rows if r[0] == t]))
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    replay = history.apply_snapshot(hist, snapshot(spark, [r for r in rows if r[0] == t2]))
    def rows_of(df):
        return sorted((repr(tuple(r)) for r in df.collect()))

    for h in (hist, replay):
        assert rows_of(h) == rows_of(built)
    first = {r["product_id"]: r for r in staging.stage_products(built, RUN_AT).collect()}
    assert first["a"]["price"] is None and len(first) == 4
    current = {r["product_id"]: r for r in
               staging.stage_products(built, RUN_AT, version="current").collect()}
    assert current["a"]["price"] == decimal.Decimal("10.00") and current["c"]["stock"] == 4
    assert len(current) == 4


def test_geography_null_and_unknown_countries(spark):
    df = events_df(spark, [event(geo=None), event(geo=("BR", "São Paulo")),
                           event(geo=("EG", "Cairo")), event(geo=("eg", " Cairo"))])
    hv = geography.home_vs_international(df).first()
    assert (hv["home_events"], hv["international_events"]) == (1, 2)
    lookup = spark.createDataFrame([("EG", "Egypt", 30.0, 31.2), ("DE", "Germany", 52.5, 13.4)],
                                   schemas.COUNTRY)
    assert [(r["code"], r["events"]) for r in geography.geo_activity(df, lookup).collect()] == \
        [("EG", 1)]
    named = {r["code"]: r["events"] for r in
             geography.geo_activity(df, lookup, ["Germany", "EG"]).collect()}
    assert named == {"EG": 1, "DE": 0}
    assert {r["city"]: r["events"] for r in geography.city_counts(df).collect()} == \
        {"Cairo": 1, "Alexandria": 0}


def test_alert_thresholds(spark):
    def alerts(errors, total, error_level):
        rows = [event(event_type="error", level="ERROR")] * errors
        rows += [event(level="ERROR")] * (error_level - errors)
        rows += [event()] * (total - error_level)
        return reports.threshold_alerts(events_df(spark, rows)).first()

    assert alerts(5, 100, 5)["error_status"] == "Normal"
    assert alerts(6, 100, 6)["error_status"] == "Alert!"
    assert alerts(6, 200, 30)["rate_status"] == "Normal"
    high = alerts(6, 1000, 151)
    assert high["rate_status"] == "High" and high["volume_band"] == "high"
    assert alerts(0, 10, 0)["volume_band"] == "low"


def test_quartiles_and_histogram_bounds(spark):
    prods = spark.createDataFrame([(p,) for p in (1.0, 2.0, 4.0, 10.0)], "price double")
    row = products.price_distribution(prods).first()
    assert (row["p25"], row["p50"], row["p75"], row["min"], row["max"]) == (1.75, 3.0, 5.5, 1.0, 10.0)
    series = spark.createDataFrame([("x", 1.0), ("x", 2.0), ("x", 3.0), ("y", 4.0), ("y", 4.0)],
                                   "series string, v double")
    hist = {(r["series"], r["bin"]): r["count"] for r in
            timeline.histogram(series, {"x": 2, "y": 3}).collect()}
    assert hist == {("x", 1): 1, ("x", 2): 2, ("y", 1): 2}


def test_empty_input(spark):
    df = events_df(spark, [])
    c = reports.event_counters(df).first()
    assert all(v == 0 for v in c.asDict().values())
    r = reports.event_rates(df).first()
    assert r["purchase_rate"] is None and r["error_rate"] is None
    assert reports.purchase_revenue(df).first()["revenue"] == decimal.Decimal("0.00")


def test_money_label(spark):
    df = spark.createDataFrame([(1234.5, "a", "n", "c"), (1000000.0, "b", "n", "c"),
                                (500.0, "z", "n", "c")],
                               "price double, product_id string, name string, category string")
    got = {r["product_id"]: r["price_label"] for r in
           products.high_value_products(df, above=500).collect()}
    assert got == {"a": "$1,234.50", "b": "$1,000,000.00"}


def test_numbering_of_large_instants_matches_a_sort(spark):
    import random
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    rnd = random.Random(3)
    d = {"payment_method": "paypal", "items": items(1)}
    rows = []
    for i in range(400):
        ts = rnd.choice(["2026-03-10T10:00:00Z", "2026-03-10T10:00:01Z", "2026-03-10T10:00:02Z"])
        rows.append(event(timestamp=ts, user_id=f"user_{rnd.randint(1, 60)}",
                          details=dict(d, amount=float(rnd.randint(1, 5)))))
    orders = staging.stage_orders(events_df(spark, rows), RUN_AT).repartition(7)
    want = {}
    for r in orders.filter("status = 'Purchase'").collect():
        want.setdefault(r["timestamp"], []).append(
            tuple(r[c] for c in staging.PURCHASE_ORDER))
    expected = sorted((t, combo, i + 1) for t, combos in want.items()
                      for i, combo in enumerate(sorted(combos)))
    got = sorted((r["timestamp"], tuple(r[c] for c in staging.PURCHASE_ORDER), r["rn"])
                 for r in staging.number_purchases(orders, 3).collect())
    assert got == expected
    spark.conf.set(key, old)


def test_exact_quantiles_match_a_sort(spark):
    import random
    from tillroll.operators.ordering import exact_quantiles
    rnd = random.Random(5)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        for size in (1, 2, 7, 500):
            vals = [float(rnd.randint(1, 40)) for _ in range(size)]
            df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "price double").repartition(5)
            got = exact_quantiles(df, "price", [0.0, 0.25, 0.5, 0.75, 1.0])
            s = sorted(vals)

            def q(p):
                h = (len(s) - 1) * p
                lo, hi = int(h), min(int(h) + 1, len(s) - 1)
                return s[lo] + (h - lo) * (s[hi] - s[lo])

            assert got == pytest.approx([q(p) for p in (0.0, 0.25, 0.5, 0.75, 1.0)])
    finally:
        spark.conf.set(key, old)
    assert exact_quantiles(spark.createDataFrame([(None,)], "price double"), "price", [0.5]) == [None]


def test_one_instant_with_many_purchases_is_numbered_exactly(spark):
    # Made-up staged purchases: 200,000 rows at one instant, 5,000 distinct
    # buyers with 40 identical copies each.
    from tillroll.operators.ordering import ranked_blocks
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        orders = spark.range(200_000).select(
            F.lit(dt.datetime(2026, 3, 10, 10, tzinfo=UTC)).cast("timestamp").alias("timestamp"),
            F.format_string("user_%05d", F.col("id") % 5000).alias("user_id"),
            F.lit("prod_1").alias("product_id"), F.lit(1).alias("quantity"),
            F.lit(5).cast("decimal(18,2)").alias("amount"), F.lit("paypal").alias("payment_method"),
            F.lit("Purchase").alias("status"))
        numbered = staging.number_purchases(orders, chunk=7)
        per_user = numbered.groupBy("user_id").agg(
            F.min("rn").alias("lo"), F.max("rn").alias("hi"), F.count(F.lit(1)).alias("n"))
        rows = sorted(per_user.collect(), key=lambda r: r["user_id"])
        assert len(rows) == 5000
        for i, r in enumerate(rows):
            assert (r["lo"], r["hi"], r["n"]) == (40 * i + 1, 40 * i + 40, 40)
        counted = orders.groupBy("timestamp", *staging.PURCHASE_ORDER).count()
        blocks = ranked_blocks(counted, ["timestamp", *staging.PURCHASE_ORDER])
        assert blocks.select("_part").distinct().count() > 1
    finally:
        spark.conf.set(key, old)


@pytest.mark.parametrize("grain,trunc", [("minute", "minute"), ("day", "day"), (None, None)])
def test_events_over_time_grains(spark, duck, grain, trunc):
    from tests.compare import assert_same_rows
    from tests.conftest import data_dir
    root = data_dir("odd")
    got = timeline.events_over_time(__import__("tillroll.sources.tables", fromlist=["x"])
                                    .landed_events(spark, root), grain=grain)
    t = reports.T_SQL
    bucket = t if trunc is None else f"date_trunc('{trunc}', {t})"
    want = duck(root).execute(
        f"SELECT {bucket}, count(*) FROM landed_events "
        f"WHERE {t} > TIMESTAMP '2026-03-28 00:00:00' GROUP BY 1").fetchall()
    assert_same_rows(got.collect(), want)
