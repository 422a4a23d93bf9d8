"""User and product catalogs, read with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas


def read_catalog(spark: SparkSession, path: str, schema: T.StructType,
                 fmt: str = "parquet") -> DataFrame:
    """Read a catalog document with a fixed schema (no inference).

    ``fmt='json'`` reads a multi-line JSON document such as a catalog export.
    """
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("multiLine", True).json(path)
    return reader.format(fmt).load(path)


def catalog_quality(users: DataFrame, products: DataFrame) -> DataFrame:
    """Row and key quality counts per catalog: rows, distinct keys, null keys,
    rows missing a name."""

    def summary(df: DataFrame, label: str, key: str, name: str) -> DataFrame:
        return df.agg(
            F.lit(label).alias("catalog"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.col(key)).alias("distinct_keys"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
            F.count_if(F.col(name).isNull()).alias("rows_missing_name"),
        )

    return summary(users, "users", "user_id", "username").unionByName(
        summary(products, "products", "product_id", "name"))


USER_SCHEMA = schemas.USER
PRODUCT_SCHEMA = schemas.PRODUCT
