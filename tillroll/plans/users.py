"""User catalog reports: headline figures, geography, ages and gender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.plans.common import count_by, top_n
from tillroll.sources import tables


def user_summary(users: DataFrame) -> DataFrame:
    """Total users, mean age and number of distinct countries (exact text)."""
    return users.agg(F.count(F.lit(1)).alias("total_users"),
                     F.avg("age").alias("avg_age"),
                     F.count_distinct("country").alias("countries"))


USER_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS total_users, avg(age)::DOUBLE AS avg_age,
       count(DISTINCT country)::BIGINT AS countries
FROM shop_users
"""


def users_by_country(users: DataFrame) -> DataFrame:
    """Users per non-null country."""
    return count_by(users, "country", "country", "users")


USERS_BY_COUNTRY_SQL = """
SELECT country, count(*)::BIGINT AS users FROM shop_users
WHERE country IS NOT NULL GROUP BY country
"""


def user_city_summary(users: DataFrame, country: str | None = None) -> DataFrame:
    """Users and mean age per (country, city), both non-null; optionally one country."""
    rows = users.filter(F.col("country").isNotNull() & F.col("city").isNotNull())
    if country is not None:
        rows = rows.filter(F.col("country") == F.lit(country))
    return rows.groupBy("country", "city").agg(F.count(F.lit(1)).alias("users"),
                                                F.avg("age").alias("avg_age"))


USER_CITY_SUMMARY_SQL = """
SELECT country, city, count(*)::BIGINT AS users, avg(age)::DOUBLE AS avg_age
FROM shop_users WHERE country IS NOT NULL AND city IS NOT NULL GROUP BY country, city
"""


def age_demographics(users: DataFrame, above: int | None = 18,
                     below: int | None = 65) -> DataFrame:
    """Users per age within the open interval (above, below); either bound may be None."""
    rows = users.filter(F.col("age").isNotNull())
    if above is not None:
        rows = rows.filter(F.col("age") > above)
    if below is not None:
        rows = rows.filter(F.col("age") < below)
    return rows.groupBy(F.col("age").cast(T.IntegerType()).alias("age")).agg(
        F.count(F.lit(1)).alias("users"))


AGE_DEMOGRAPHICS_SQL = """
SELECT age::INTEGER AS age, count(*)::BIGINT AS users FROM shop_users
WHERE age > 18 AND age < 65 GROUP BY age
"""


def gender_distribution(users: DataFrame) -> DataFrame:
    """Users per recorded sex value (exact text), reported as gender."""
    return count_by(users, "sex", "gender", "users")


GENDER_DISTRIBUTION_SQL = """
SELECT sex AS gender, count(*)::BIGINT AS users FROM shop_users
WHERE sex IS NOT NULL GROUP BY sex
"""


def users_in_country(users: DataFrame, country: str = "EG",
                     lookup: DataFrame | None = None) -> DataFrame:
    """Users of one country with city and age; a name that the lookup has stands
    for its code."""
    rows = users.select("country", "city", "user_id", "age")
    if lookup is None:
        return rows.filter(F.col("country") == F.lit(country))
    codes = [r["code"] for r in lookup.filter(F.col("name") == F.lit(country)).select("code").distinct().collect()]
    return rows.filter(F.col("country").isin(codes or [country]))


USERS_IN_COUNTRY_SQL = """
SELECT country, city, user_id, age FROM shop_users
WHERE country = 'EG' OR country IN (SELECT code FROM country_lookup WHERE name = 'EG')
"""


def top_user_countries(users: DataFrame, n: int = 10) -> DataFrame:
    """The n countries with the most users; ties by country ascending."""
    counts = users_by_country(users)
    return top_n(counts, n, [F.desc("users"), F.asc("country")], ["country", "users"])


TOP_USER_COUNTRIES_SQL = """
SELECT row_number() OVER (ORDER BY users DESC, country)::INTEGER AS rank, country, users
FROM (SELECT country, count(*)::BIGINT AS users FROM shop_users
      WHERE country IS NOT NULL GROUP BY country)
ORDER BY users DESC, country LIMIT 10
"""


def top_user_cities(users: DataFrame, n: int = 20) -> DataFrame:
    """The n (country, city) pairs with the most users; ties by country, city."""
    counts = (users.filter(F.col("country").isNotNull() & F.col("city").isNotNull())
              .groupBy("country", "city").agg(F.count(F.lit(1)).alias("users")))
    return top_n(counts, n, [F.desc("users"), F.asc("country"), F.asc("city")],
                 ["country", "city", "users"])


TOP_USER_CITIES_SQL = """
SELECT row_number() OVER (ORDER BY users DESC, country, city)::INTEGER AS rank,
       country, city, users
FROM (SELECT country, city, count(*)::BIGINT AS users FROM shop_users
      WHERE country IS NOT NULL AND city IS NOT NULL GROUP BY country, city)
ORDER BY users DESC, country, city LIMIT 20
"""


def run_user_summary(spark: SparkSession, root: str) -> DataFrame:
    return user_summary(tables.shop_users(spark, root))


def run_users_by_country(spark: SparkSession, root: str) -> DataFrame:
    return users_by_country(tables.shop_users(spark, root))


def run_user_city_summary(spark: SparkSession, root: str) -> DataFrame:
    return user_city_summary(tables.shop_users(spark, root))


def run_age_demographics(spark: SparkSession, root: str) -> DataFrame:
    return age_demographics(tables.shop_users(spark, root))


def run_gender_distribution(spark: SparkSession, root: str) -> DataFrame:
    return gender_distribution(tables.shop_users(spark, root))


def run_users_in_country(spark: SparkSession, root: str) -> DataFrame:
    return users_in_country(tables.shop_users(spark, root), "EG",
                            tables.country_lookup(spark, root))


def run_top_user_countries(spark: SparkSession, root: str) -> DataFrame:
    return top_user_countries(tables.shop_users(spark, root))


def run_top_user_cities(spark: SparkSession, root: str) -> DataFrame:
    return top_user_cities(tables.shop_users(spark, root))


def gender_share(users: DataFrame) -> DataFrame:
    """Each recorded sex value's count and percentage of users with one (pie chart)."""
    from tillroll.plans.events import share_of_total
    return share_of_total(gender_distribution(users), "users")


GENDER_SHARE_SQL = """
SELECT gender, users, (users * 100.0 / sum(users) OVER ())::DOUBLE AS share
FROM (SELECT sex AS gender, count(*)::BIGINT AS users FROM shop_users
      WHERE sex IS NOT NULL GROUP BY sex)
"""


def run_gender_share(spark: SparkSession, root: str) -> DataFrame:
    return gender_share(tables.shop_users(spark, root))
