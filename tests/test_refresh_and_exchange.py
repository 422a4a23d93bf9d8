"""The incremental refresh on hand-made batches, strict message parsing, the CSV
export and country names. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import UTC, event, events_df, items
from tillroll import schemas
from tillroll.operators.quality import QualityCheckFailed
from tillroll.plans import users, warehouse
from tillroll.sources import sinks, storage

SALE = {"order_id": None, "payment_method": "card", "amount": 5.0, "items": items(1)}


def landed(day, name, **kw):
    return event(landed_at=dt.datetime(2026, 3, day, 10, 0, tzinfo=UTC), source_file=name, details=kw.pop("details", SALE), **kw)


def empty_catalogs(spark):
    return spark.createDataFrame([], schemas.USER), spark.createDataFrame([], schemas.CATALOG_SNAPSHOT)


def test_purchase_landed_again_is_another_sale(spark, tmp_path):
    root, catalogs = str(tmp_path / "w"), empty_catalogs(spark)
    order = dict(event_type="order_complete", details={**SALE, "order_id": "o1"})
    first = [landed(10, "a"), landed(10, "a", **order)]
    second = [landed(11, "b"), landed(11, "b", **order)]
    assert warehouse.refresh_incremental(spark, events_df(spark, first), *catalogs, root, gate="report") == 1
    # The second run sees the whole archive and takes the new file only.
    both = events_df(spark, first + second)
    assert warehouse.refresh_incremental(spark, both, *catalogs, root, gate="report") == 2
    assert warehouse.refresh_incremental(spark, both, *catalogs, root, gate="report") == 2
    for model in ("stage_orders", "fact_order"):
        counts = {r["status"]: r["count"] for r in spark.read.parquet(f"{root}/{model}").groupBy("status").count().collect()}
        assert counts == {"Purchase": 2, "Completed": 1}


def test_empty_batch_and_failed_gate_write_nothing(spark, tmp_path):
    root, catalogs = str(tmp_path / "w"), empty_catalogs(spark)
    assert warehouse.refresh_incremental(spark, events_df(spark, []), *catalogs, root) == 0
    bad = events_df(spark, [landed(10, "a", event_type="order_complete", details={**SALE, "order_id": None})])
    with pytest.raises(QualityCheckFailed):
        warehouse.refresh_incremental(spark, bad, *catalogs, root)
    assert storage.list_dirs(spark, root) == []


def test_csv_export_keeps_texts(spark, tmp_path):
    texts = ["  outer spaces ", "", None, 'a "quoted" word', "back\\slash", "a, comma", "line\nbreak"]
    report = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    path = sinks.export_report(report, str(tmp_path / "report"))
    back = sinks.read_report(spark, path, report.schema)
    assert [r["t"] for r in back.orderBy("i").collect()] == texts


def test_country_name_stands_for_its_code(spark):
    rows = spark.createDataFrame([("u1", "EG"), ("u2", "Egypt"), ("u3", "FR")], "user_id string, country string")
    rows = rows.withColumns({"city": F.lit("c"), "age": F.lit(30)})
    lookup = spark.createDataFrame([("EG", "Egypt"), ("FR", "France")], "code string, name string")
    found = lambda country: [r["user_id"] for r in users.users_in_country(rows, country, lookup).collect()]
    assert (found("Egypt"), found("EG"), found("Atlantis")) == (["u1"], ["u1"], [])
