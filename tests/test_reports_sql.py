"""Every report that SQL can state is checked against DuckDB over the same tables."""

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tillroll.plans import activity, events, geography, monitoring, products, timeline, users

CASES = {
    "user_summary": (users.run_user_summary, users.USER_SUMMARY_SQL),
    "users_by_country": (users.run_users_by_country, users.USERS_BY_COUNTRY_SQL),
    "user_city_summary": (users.run_user_city_summary, users.USER_CITY_SUMMARY_SQL),
    "age_demographics": (users.run_age_demographics, users.AGE_DEMOGRAPHICS_SQL),
    "gender_distribution": (users.run_gender_distribution, users.GENDER_DISTRIBUTION_SQL),
    "users_in_country": (users.run_users_in_country, users.USERS_IN_COUNTRY_SQL),
    "top_user_countries": (users.run_top_user_countries, users.TOP_USER_COUNTRIES_SQL),
    "top_user_cities": (users.run_top_user_cities, users.TOP_USER_CITIES_SQL),
    "product_summary": (products.run_product_summary, products.PRODUCT_SUMMARY_SQL),
    "category_counts": (products.run_category_counts, products.CATEGORY_COUNTS_SQL),
    "category_summary": (products.run_category_summary, products.CATEGORY_SUMMARY_SQL),
    "subcategory_breakdown": (products.run_subcategory_breakdown,
                              products.SUBCATEGORY_BREAKDOWN_SQL),
    "price_distribution": (products.run_price_distribution, products.PRICE_DISTRIBUTION_SQL),
    "high_value_products": (products.run_high_value_products, products.HIGH_VALUE_PRODUCTS_SQL),
    "top_brands": (products.run_top_brands, products.TOP_BRANDS_SQL),
    "top_rated_products": (products.run_top_rated_products, products.TOP_RATED_PRODUCTS_SQL),
    "rolling_active_users": (activity.run_rolling_active_users, activity.ROLLING_ACTIVE_USERS_SQL),
    "monitoring_panels": (monitoring.run_monitoring_panels, monitoring.MONITORING_PANELS_SQL),
    "event_counters": (events.run_event_counters, events.EVENT_COUNTERS_SQL),
    "event_rates": (events.run_event_rates, events.EVENT_RATES_SQL),
    "activity_since": (events.run_activity_since, events.ACTIVITY_SINCE_SQL),
    "events_by_type": (events.run_events_by_type, events.EVENTS_BY_TYPE_SQL),
    "device_distribution": (events.run_device_distribution, events.DEVICE_DISTRIBUTION_SQL),
    "device_share": (events.run_device_share, events.DEVICE_SHARE_SQL),
    "avg_session_duration": (events.run_avg_session_duration, events.AVG_SESSION_DURATION_SQL),
    "search_frequency": (events.run_search_frequency, events.SEARCH_FREQUENCY_SQL),
    "service_activity": (events.run_service_activity, events.SERVICE_ACTIVITY_SQL),
    "error_code_breakdown": (events.run_error_code_breakdown, events.ERROR_CODE_BREAKDOWN_SQL),
    "payment_method_usage": (events.run_payment_method_usage, events.PAYMENT_METHOD_USAGE_SQL),
    "shipping_method_usage": (events.run_shipping_method_usage,
                              events.SHIPPING_METHOD_USAGE_SQL),
    "purchases_by_product": (events.run_purchases_by_product, events.PURCHASES_BY_PRODUCT_SQL),
    "active_users": (events.run_active_users, events.ACTIVE_USERS_SQL),
    "transaction_summary": (events.run_transaction_summary, events.TRANSACTION_SUMMARY_SQL),
    "purchase_revenue": (events.run_purchase_revenue, events.PURCHASE_REVENUE_SQL),
    "failures_by_amount": (events.run_failures_by_amount, events.FAILURES_BY_AMOUNT_SQL),
    "high_value_transactions": (events.run_high_value_transactions,
                                events.HIGH_VALUE_TRANSACTIONS_SQL),
    "recent_errors": (events.run_recent_errors, events.RECENT_ERRORS_SQL),
    "latest_events": (events.run_latest_events, events.LATEST_EVENTS_SQL),
    "drill_down_counts": (events.run_drill_down_counts, events.DRILL_DOWN_COUNTS_SQL),
    "threshold_alerts": (events.run_threshold_alerts, events.THRESHOLD_ALERTS_SQL),
    "hourly_error_alerts": (events.run_hourly_error_alerts, events.HOURLY_ERROR_ALERTS_SQL),
    "events_by_country": (geography.run_events_by_country, geography.EVENTS_BY_COUNTRY_SQL),
    "home_vs_international": (geography.run_home_vs_international,
                              geography.HOME_VS_INTERNATIONAL_SQL),
    "events_by_city": (geography.run_events_by_city, geography.EVENTS_BY_CITY_SQL),
    "city_counts": (geography.run_city_counts, geography.CITY_COUNTS_SQL),
    "compare_countries": (geography.run_compare_countries, geography.COMPARE_COUNTRIES_SQL),
    "geo_activity": (geography.run_geo_activity, geography.GEO_ACTIVITY_SQL),
    "hour_of_day_activity": (timeline.run_hour_of_day_activity,
                             timeline.HOUR_OF_DAY_ACTIVITY_SQL),
    "minute_timeline": (timeline.run_minute_timeline, timeline.MINUTE_TIMELINE_SQL),
    "events_over_time": (timeline.run_events_over_time, timeline.EVENTS_OVER_TIME_SQL),
    "ingestion_rate": (timeline.run_ingestion_rate, timeline.INGESTION_RATE_SQL),
    "value_histograms": (timeline.run_value_histograms, timeline.VALUE_HISTOGRAMS_SQL),
    "event_type_share": (events.run_event_type_share, events.EVENT_TYPE_SHARE_SQL),
    "gender_share": (users.run_gender_share, users.GENDER_SHARE_SQL),
    "category_share": (products.run_category_share, products.CATEGORY_SHARE_SQL),
    "country_share": (geography.run_country_share, geography.COUNTRY_SHARE_SQL),
    "rejected_event_rows": (events.run_rejected_event_rows, events.REJECTED_EVENT_ROWS_SQL),
}

ORDERED = {"events_by_city", "latest_events", "top_user_countries", "top_user_cities",
           "top_brands", "top_rated_products"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, duck, name, folder):
    run, sql = CASES[name]
    root = data_dir(folder)
    got = run(spark, root)
    expected = duck(root).execute(sql)
    want = expected.fetchall()
    assert got.columns == [d[0] for d in expected.description]
    assert_same_rows(got.collect(), want, ordered=name in ORDERED)
