"""Product catalog reports: headline figures, categories, prices, brands, ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY, money_label
from tillroll.operators.ordering import exact_quantiles
from tillroll.plans.common import count_by, labelled_counts, top_n
from tillroll.sources import tables

# Categories the monitoring view counts by default.
DEFAULT_CATEGORIES = ("Fashion", "Electronics", "Beauty")


def product_summary(products: DataFrame) -> DataFrame:
    """Total products, mean price and number of distinct categories."""
    return products.agg(F.count(F.lit(1)).alias("total_products"),
                        F.avg("price").alias("avg_price"),
                        F.count_distinct("category").alias("categories"))


PRODUCT_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS total_products, avg(price)::DOUBLE AS avg_price,
       count(DISTINCT category)::BIGINT AS categories
FROM product_catalog
"""


def category_counts(products: DataFrame,
                    categories: Sequence[str] = DEFAULT_CATEGORIES) -> DataFrame:
    """Products per requested category (case-sensitive), zero when absent."""
    return labelled_counts(products, "category", categories, "category", "products")


CATEGORY_COUNTS_SQL = """
SELECT c.category, count(p.category)::BIGINT AS products
FROM (VALUES ('Fashion'), ('Electronics'), ('Beauty')) AS c(category)
LEFT JOIN product_catalog p ON p.category = c.category
GROUP BY c.category
"""


def category_summary(products: DataFrame) -> DataFrame:
    """Products and mean price per category (null its own group), with the mean
    also rounded half up to cents."""
    return products.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"), F.avg("price").alias("avg_price")
    ).withColumn("avg_price_2dp", F.col("avg_price").cast(MONEY))


CATEGORY_SUMMARY_SQL = """
SELECT category, count(*)::BIGINT AS products, avg(price)::DOUBLE AS avg_price,
       round(avg(price)::DECIMAL(38, 10), 2)::DECIMAL(18, 2) AS avg_price_2dp
FROM product_catalog GROUP BY category
"""


def subcategory_breakdown(products: DataFrame) -> DataFrame:
    """Products per non-null subcategory."""
    return count_by(products, "subcategory", "subcategory", "products")


SUBCATEGORY_BREAKDOWN_SQL = """
SELECT subcategory, count(*)::BIGINT AS products FROM product_catalog
WHERE subcategory IS NOT NULL GROUP BY subcategory
"""


def price_distribution(products: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max
    of non-null prices.

    The moments come from one aggregation; the quartiles from the global
    positions of the distinct prices (see ``operators.ordering``), so no task
    holds all prices.
    """
    price = F.col("price")
    q25, q50, q75 = exact_quantiles(products, "price", [0.25, 0.5, 0.75])
    stats = products.filter(price.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg(price).alias("mean"),
        F.stddev_samp(price).alias("std"), F.min(price).alias("min"), F.max(price).alias("max"))
    return stats.select("n", "mean", "std", "min",
                        F.lit(q25).cast("double").alias("p25"),
                        F.lit(q50).cast("double").alias("p50"),
                        F.lit(q75).cast("double").alias("p75"), "max")


PRICE_DISTRIBUTION_SQL = """
SELECT count(price)::BIGINT AS n, avg(price)::DOUBLE AS mean, stddev_samp(price)::DOUBLE AS std,
       min(price)::DOUBLE AS min,
       quantile_cont(price, 0.25)::DOUBLE AS p25, quantile_cont(price, 0.5)::DOUBLE AS p50,
       quantile_cont(price, 0.75)::DOUBLE AS p75, max(price)::DOUBLE AS max
FROM product_catalog
"""


def high_value_products(products: DataFrame, above: float = 500.0,
                        n: int | None = None) -> DataFrame:
    """Products priced strictly above ``above``; with ``n``, the n most expensive
    (ties by product_id). Adds a '$1,234.50' label."""
    rows = products.filter(F.col("price") > F.lit(above)).select(
        "product_id", "name", "category", "price")
    if n is not None:
        rows = rows.orderBy(F.desc("price"), F.asc("product_id")).limit(n)
    return rows.withColumn("price_label", money_label("price"))


HIGH_VALUE_PRODUCTS_SQL = """
SELECT product_id, name, category, price,
       '$' || format('{:,.2f}', round(price::DECIMAL(38, 10), 2)) AS price_label
FROM product_catalog WHERE price > 500
"""


def top_brands(products: DataFrame, n: int = 10) -> DataFrame:
    """The n brands with the most products; ties by brand ascending."""
    counts = count_by(products, "brand", "brand", "products")
    return top_n(counts, n, [F.desc("products"), F.asc("brand")], ["brand", "products"])


TOP_BRANDS_SQL = """
SELECT row_number() OVER (ORDER BY products DESC, brand)::INTEGER AS rank, brand, products
FROM (SELECT brand, count(*)::BIGINT AS products FROM product_catalog
      WHERE brand IS NOT NULL GROUP BY brand)
ORDER BY products DESC, brand LIMIT 10
"""


def top_rated_products(products: DataFrame, n: int = 10) -> DataFrame:
    """The n best-rated products; ties by product_id ascending."""
    rated = products.filter(F.col("rating").isNotNull())
    return top_n(rated, n, [F.desc("rating"), F.asc("product_id")],
                 ["product_id", "name", "category", "rating", "price"])


TOP_RATED_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY rating DESC, product_id)::INTEGER AS rank,
       product_id, name, category, rating, price
FROM product_catalog WHERE rating IS NOT NULL
ORDER BY rating DESC, product_id LIMIT 10
"""


def run_product_summary(spark: SparkSession, root: str) -> DataFrame:
    return product_summary(tables.product_catalog(spark, root))


def run_category_counts(spark: SparkSession, root: str) -> DataFrame:
    return category_counts(tables.product_catalog(spark, root))


def run_category_summary(spark: SparkSession, root: str) -> DataFrame:
    return category_summary(tables.product_catalog(spark, root))


def run_subcategory_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return subcategory_breakdown(tables.product_catalog(spark, root))


def run_price_distribution(spark: SparkSession, root: str) -> DataFrame:
    return price_distribution(tables.product_catalog(spark, root))


def run_high_value_products(spark: SparkSession, root: str) -> DataFrame:
    return high_value_products(tables.product_catalog(spark, root))


def run_top_brands(spark: SparkSession, root: str) -> DataFrame:
    return top_brands(tables.product_catalog(spark, root))


def run_top_rated_products(spark: SparkSession, root: str) -> DataFrame:
    return top_rated_products(tables.product_catalog(spark, root))


def category_share(products: DataFrame) -> DataFrame:
    """Each non-null category's product count and percentage (pie chart)."""
    from tillroll.plans.events import share_of_total
    counts = count_by(products, "category", "category", "products")
    return share_of_total(counts, "products")


CATEGORY_SHARE_SQL = """
SELECT category, products, (products * 100.0 / sum(products) OVER ())::DOUBLE AS share
FROM (SELECT category, count(*)::BIGINT AS products FROM product_catalog
      WHERE category IS NOT NULL GROUP BY category)
"""


def run_category_share(spark: SparkSession, root: str) -> DataFrame:
    return category_share(tables.product_catalog(spark, root))
