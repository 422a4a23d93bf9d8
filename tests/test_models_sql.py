"""Routing, staging, history, dimensions, facts, sales reports and incremental
loads checked against their reference SQL over the same tables."""

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tillroll.plans import business, ingest, ingest_sql, warehouse, warehouse_sql

CASES = {
    "route_search": (ingest.run_route_search, ingest_sql.ROUTE_SEARCH_SQL),
    "route_error": (ingest.run_route_error, ingest_sql.ROUTE_ERROR_SQL),
    "route_order_complete": (ingest.run_route_order_complete, ingest_sql.ROUTE_ORDER_COMPLETE_SQL),
    "route_purchase": (ingest.run_route_purchase, ingest_sql.ROUTE_PURCHASE_SQL),
    "route_order_failed": (ingest.run_route_order_failed, ingest_sql.ROUTE_ORDER_FAILED_SQL),
    "route_landed_events": (ingest.run_route_landed_events, ingest_sql.ROUTE_LANDED_EVENTS_SQL),
    "route_new_events": (ingest.run_route_new_events, ingest_sql.ROUTE_NEW_EVENTS_SQL),
    "load_catalogs": (ingest.run_load_catalogs, ingest_sql.LOAD_CATALOGS_SQL),
    "load_wide_event_log": (ingest.run_load_wide_event_log, ingest_sql.LOAD_WIDE_EVENT_LOG_SQL),
    "incremental_event_load": (ingest.run_incremental_event_load,
                               ingest_sql.INCREMENTAL_EVENT_LOAD_SQL),
    "upsert_user_profiles": (ingest.run_upsert_user_profiles, ingest_sql.UPSERT_USER_PROFILES_SQL),
    "stage_events": (warehouse.run_stage_events, warehouse_sql.STAGE_EVENTS_SQL),
    "stage_orders": (warehouse.run_stage_orders, warehouse_sql.STAGE_ORDERS_SQL),
    "repair_late_keys": (warehouse.run_repair_late_keys, warehouse_sql.REPAIR_LATE_KEYS_SQL),
    "product_report": (business.run_product_report, business.PRODUCT_REPORT_SQL),
    "user_report": (business.run_user_report, business.USER_REPORT_SQL),
    "number_purchases": (warehouse.run_number_purchases, warehouse_sql.NUMBER_PURCHASES_SQL),
    "stage_users": (warehouse.run_stage_users, warehouse_sql.STAGE_USERS_SQL),
    "snapshot_product_history": (warehouse.run_snapshot_product_history,
                                 warehouse_sql.SNAPSHOT_PRODUCT_HISTORY_SQL),
    "stage_products": (warehouse.run_stage_products, warehouse_sql.STAGE_PRODUCTS_SQL),
    "dim_users": (warehouse.run_dim_users, warehouse_sql.DIM_USERS_SQL),
    "dim_product": (warehouse.run_dim_product, warehouse_sql.DIM_PRODUCT_SQL),
    "dim_date": (warehouse.run_dim_date, warehouse_sql.DIM_DATE_SQL),
    "fact_event": (warehouse.run_fact_event, warehouse_sql.FACT_EVENT_SQL),
    "fact_order": (warehouse.run_fact_order, warehouse_sql.FACT_ORDER_SQL),
    "unmatched_dimension_keys": (warehouse.run_unmatched_dimension_keys,
                                 warehouse_sql.UNMATCHED_DIMENSION_KEYS_SQL),
    "duplicate_key_report": (warehouse.run_duplicate_key_report,
                             warehouse_sql.DUPLICATE_KEY_REPORT_SQL),
    "validate_order_batch": (warehouse.run_validate_order_batch,
                             warehouse_sql.VALIDATE_ORDER_BATCH_SQL),
    "sales_by_category_status": (warehouse.run_sales_by_category_status,
                                 warehouse_sql.SALES_BY_CATEGORY_STATUS_SQL),
    "sales_by_day": (warehouse.run_sales_by_day, warehouse_sql.SALES_BY_DAY_SQL),
    "sales_by_user_country": (warehouse.run_sales_by_user_country,
                              warehouse_sql.SALES_BY_USER_COUNTRY_SQL),
    "export_sales_report": (warehouse.run_export_sales_report,
                            warehouse_sql.EXPORT_SALES_REPORT_SQL),
    "refresh_warehouse": (warehouse.run_refresh_warehouse, warehouse_sql.REFRESH_WAREHOUSE_SQL),
    "sales_by_payment_method": (warehouse.run_sales_by_payment_method,
                                warehouse_sql.SALES_BY_PAYMENT_METHOD_SQL),
}

# Numbering within a timestamp is interchangeable among exact repeats, so the
# comparison is on rows as a multiset, which already covers that.


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_model_matches_sql(spark, duck, name, folder):
    run, sql = CASES[name]
    root = data_dir(folder)
    got = run(spark, root)
    expected = duck(root).execute(sql)
    want = expected.fetchall()
    assert got.columns == [d[0] for d in expected.description]
    assert_same_rows(got.collect(), want)


@pytest.mark.parametrize("by,sql_attr,join", [
    ("payment_method", "o.payment_method", ""),
    ("brand", "p.brand", "LEFT JOIN ({v}) p ON o.product_id = p.product_id"),
    ("sex", "u.sex", "LEFT JOIN shop_users u ON o.user_id = u.user_id"),
])
def test_sales_report_by_other_attributes(spark, duck, by, sql_attr, join):
    root = data_dir("odd")
    m = warehouse._compose(spark, root, {"stage_orders", "dim_users", "dim_product"})
    got = warehouse.sales_report(m["stage_orders"], by, m["dim_product"], m["dim_users"])
    first = f"SELECT product_id, brand FROM ({warehouse_sql.SNAPSHOT_ROWS}) WHERE prev_at IS NULL"
    sql = f"""
        SELECT {sql_attr} AS {by}, o.status, count(*)::BIGINT, sum(o.quantity)::BIGINT,
               sum(o.amount)::DECIMAL(18, 2)
        FROM ({warehouse_sql.STAGED_ORDERS}) o {join.format(v=first)}
        GROUP BY 1, 2"""
    assert_same_rows(got.collect(), duck(root).execute(sql).fetchall())
