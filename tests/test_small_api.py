"""Catalog and source readers, upserts and quality helpers."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import quality
from tillroll.sources import catalogs, tables


def test_read_catalog_document_with_fixed_schema(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-test-")
    path = os.path.join(folder, "products.json")
    # A made-up product catalog document: one JSON array, one object per product.
    with open(path, "w") as fh:
        json.dump([{"product_id": "prod_1", "name": "Lamp", "price": 12.5, "stock": "7",
                    "extra": True},
                   {"product_id": "prod_2", "name": None, "rating": 4}], fh)
    df = catalogs.read_catalog(spark, path, schemas.PRODUCT, fmt="json")
    assert df.schema == schemas.PRODUCT
    rows = {r["product_id"]: r for r in df.collect()}
    assert rows["prod_1"]["price"] == 12.5 and rows["prod_1"]["stock"] is None
    assert rows["prod_2"]["rating"] == 4.0
    q = {r["catalog"]: r for r in catalogs.catalog_quality(
        spark.createDataFrame([("u1", None), ("u1", "a"), (None, "b")], "user_id string, username string"),
        df).collect()}
    assert (q["users"]["rows"], q["users"]["distinct_keys"], q["users"]["null_keys"],
            q["users"]["rows_missing_name"]) == (3, 1, 1, 1)
    assert q["products"]["rows_missing_name"] == 1


def test_read_source_from_parquet_folder(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-test-")
    spark.createDataFrame([("EG", "Egypt", 30.0, 31.2)], schemas.COUNTRY).write.parquet(
        f"{folder}/country_lookup.parquet")
    assert tables.read_source(spark, "country_lookup", folder).count() == 1


def test_null_and_empty_checks_and_bands(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "order_id string")
    row = quality.with_passed(quality.check_not_null(df, "order_id")).first()
    assert (row["rows"], row["failing_rows"], row["passed"]) == (3, 1, False)
    empty = quality.with_passed(quality.check_not_empty(df.limit(0))).first()
    assert (empty["rows"], empty["passed"]) == (0, False)
    bands = spark.createDataFrame([(10.0,), (75.0,), (90.0,)], "v double").select(
        quality.colour_steps(F.col("v"), {0: "green", 70: "yellow", quality.share_of_range(0, 100, 0.85): "red"}).alias("b"))
    assert [r["b"] for r in bands.collect()] == ["green", "yellow", "red"]


def test_share_of_total_both_ways(spark):
    from tillroll.plans.events import share_of_total
    counts = spark.createDataFrame([("a", 1), ("b", 3)], "k string, events long")
    for small in (True, False):
        got = {r["k"]: r["share"] for r in share_of_total(counts, "events", small=small).collect()}
        assert got == {"a": 25.0, "b": 75.0}
    empty = spark.createDataFrame([], "k string, events long")
    assert share_of_total(empty, "events", small=False).count() == 0


def test_jobs_accept_empty_tables(spark):
    import tempfile
    from tillroll.plans import ingest, warehouse
    from tillroll.sources.tables import TABLE_SCHEMAS
    d = tempfile.mkdtemp(prefix="tillroll-test-")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{d}/{name}.parquet")
    assert ingest.run_incremental_event_load(spark, d).count() == 0
    assert warehouse.run_incremental_refresh(spark, d).count() == 0
    assert {r["rows"] for r in ingest.run_route_landed_events(spark, d).collect()} == {0}
    assert warehouse.run_sales_by_category_status(spark, d).count() == 0
