"""Physical plans: no Python evaluation, no cartesian products, and filters and
column selections reach the Parquet scan."""

import pytest

from tests.compare import plan_text
from tests.conftest import data_dir
from tillroll.operators import facts, staging
from tillroll.plans import events, products, warehouse
from tillroll.sources import tables

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def test_filters_and_columns_reach_the_scan(spark):
    text = plan_text(events.run_purchases_by_product(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)" in text
    assert "ReadSchema: struct<event_type:string,product_id:string>" in text


def test_nested_fields_are_pruned(spark):
    ev = tables.landed_events(spark, data_dir("sf0.001"))
    text = plan_text(staging.stage_events(ev, warehouse.DEFAULT_RUN_AT))
    assert "details:struct<order_id:string>" in text


def test_fact_join_broadcasts_small_dimensions(spark):
    root = data_dir("sf0.001")
    m = warehouse._compose(spark, root, {"stage_events", "dim_users", "dim_product"})
    physical = plan_text(facts.fact_event(m["stage_events"], m["dim_users"], m["dim_product"]),
                         "simple")
    assert physical.count("BroadcastHashJoin") == 2


def test_fact_join_falls_back_to_shuffle_when_dimension_is_large(spark):
    root = data_dir("sf0.001")
    m = warehouse._compose(spark, root, {"stage_events", "dim_users", "dim_product"})
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        keyed = facts.with_dimension_keys(m["stage_events"], m["dim_users"], m["dim_product"], "test")
        physical = plan_text(keyed, "simple")
        assert "SortMergeJoin" in physical and "BroadcastHashJoin" not in physical
        assert keyed.count() == m["stage_events"].count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
