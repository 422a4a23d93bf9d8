"""Properties that hold for any input: routes partition the known types, facts
keep their staged row counts, product versions never overlap, and purchases
are numbered 1..n per instant."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.rows import UTC, event, events_df
from tillroll import schemas
from tillroll.operators import history, staging
from tillroll.plans import warehouse

TYPES = ["purchase", "search", "error", "order_complete", "order_failed", "Purchase", None]
TIMES = ["2026-03-10T10:00:00Z", "2026-03-10T10:00:00.500000Z", "2026-02-30T10:00:00Z", None]

event_rows = st.lists(st.builds(
    lambda etype, ts, user, prod, amount, qty, pm, oid: event(
        event_type=etype, timestamp=ts, user_id=user, product_id=prod,
        details={"amount": amount, "items": None if qty is None else [("p", qty)],
                 "payment_method": pm, "order_id": oid}),
    st.sampled_from(TYPES), st.sampled_from(TIMES),
    st.sampled_from(["user_1", "user_2", None]), st.sampled_from(["prod_1", "prod_2", None]),
    st.sampled_from([None, 0.0, 5.0, 12.345]), st.sampled_from([None, 0, 1, 3]),
    st.sampled_from(["paypal", None]), st.sampled_from(["order_1", None])),
    min_size=0, max_size=25)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=event_rows)
def test_staged_keys_are_unique_and_numbering_has_no_gaps(spark, rows):
    df = events_df(spark, rows)
    staged = staging.stage_events(df, warehouse.DEFAULT_RUN_AT)
    assert staged.count() == staged.select("event_sk").distinct().count()
    orders = staging.stage_orders(df, warehouse.DEFAULT_RUN_AT)
    numbered = staging.number_purchases(orders, chunk=2)
    per_instant = numbered.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.min("rn").alias("lo"), F.max("rn").alias("hi"),
        F.countDistinct("rn").alias("d")).collect()
    assert all(r["lo"] == 1 and r["hi"] == r["n"] == r["d"] for r in per_instant)
    assert numbered.count() == orders.filter("status = 'Purchase'").count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_facts_keep_staged_row_counts(spark, folder):
    from tillroll.operators import facts
    m = warehouse._compose(spark, data_dir(folder),
                           {"stage_events", "stage_orders", "dim_users", "dim_product"})
    assert facts.fact_event(m["stage_events"], m["dim_users"], m["dim_product"]).count() == \
        m["stage_events"].count()
    assert facts.fact_order(m["stage_orders"], m["dim_users"], m["dim_product"]).count() == \
        m["stage_orders"].count()


snapshot_rows = st.lists(st.tuples(
    st.integers(0, 4), st.sampled_from(["a", "b", "c"]),
    st.sampled_from([None, 1.0, 2.0]), st.sampled_from([None, 5, 6]),
    st.sampled_from([3.0, 4.0])), min_size=1, max_size=20)


@SETTINGS
@given(rows=snapshot_rows)
def test_product_versions_never_overlap(spark, rows):
    base = dt.datetime(2026, 3, 1, 2, tzinfo=UTC)
    snaps = spark.createDataFrame(
        [(base + dt.timedelta(days=5 * run), pid, "N", "C", "S", "B", "D", price, stock, rating)
         for run, pid, price, stock, rating in rows], schemas.CATALOG_SNAPSHOT)
    versions = history.build_history(snaps).collect()
    by_product = {}
    for v in versions:
        by_product.setdefault(v["product_id"], []).append((v["valid_from"], v["valid_to"]))
    for spans in by_product.values():
        spans.sort()
        assert sum(1 for _, end in spans if end is None) == 1
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 is not None and e1 == s2 and s1 < e1
    assert set(by_product) == {r[1] for r in rows}
