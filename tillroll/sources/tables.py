"""Reading the pipeline's Parquet tables from a folder, with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.session import prepare

# Table name -> the schema applied on read.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "landed_events": schemas.LANDED_EVENT,
    "topic_messages": schemas.TOPIC_MESSAGE,
    "shop_users": schemas.USER,
    "product_catalog": schemas.PRODUCT,
    "catalog_snapshots": schemas.CATALOG_SNAPSHOT,
    "profile_writes": schemas.PROFILE_WRITE,
    "country_lookup": schemas.COUNTRY,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its fixed schema."""
    prepare(spark)
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def landed_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_events")


def shop_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_users")


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_catalog")


def catalog_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_snapshots")


def profile_writes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_writes")


def country_lookup(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "country_lookup")


def topic_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_messages")


def read_source(spark: SparkSession, name: str, location: str,
                jdbc_properties: dict[str, str] | None = None,
                partition_column: str | None = None, lower: int = 0, upper: int = 0,
                num_partitions: int = 8) -> DataFrame:
    """Scan a declared source table: JDBC (optionally partitioned) or Parquet."""
    if location.startswith("jdbc:"):
        reader = (spark.read.format("jdbc").option("url", location).option("dbtable", name)
                  .options(**(jdbc_properties or {})))
        if partition_column:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(lower)).option("upperBound", str(upper))
                      .option("numPartitions", str(num_partitions)))
        return reader.load()
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")
