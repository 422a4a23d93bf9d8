"""Geographic reports: events per country and city, the map and comparisons.

Country codes are matched exactly ('EG' and 'eg' differ). The country lookup
is a small fixed table (one row per country shown on the map), so it is
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.common import count_by, labelled_counts
from tillroll.sources import tables

DEFAULT_CITIES = ("Cairo", "Alexandria")
# Countries compared side by side on the map dashboard: (label, code).
DEFAULT_COMPARISON = (("Egypt", "EG"), ("Germany", "DE"), ("United States", "US"),
                      ("India", "IN"))

def _country():
    return F.col("geo_location.country")


def _city():
    return F.col("geo_location.city")


def events_by_country(events: DataFrame) -> DataFrame:
    """Events per country code, null (also a null geo_location) its own group."""
    return count_by(events, _country(), "country", "events", keep_null=True)


EVENTS_BY_COUNTRY_SQL = """
SELECT geo_location.country AS country, count(*)::BIGINT AS events
FROM landed_events GROUP BY 1
"""


def home_vs_international(events: DataFrame, home: str = "EG") -> DataFrame:
    """Events in the home country versus any other non-null country."""
    return events.agg(
        F.count_if(_country() == F.lit(home)).alias("home_events"),
        F.count_if(_country().isNotNull() & (_country() != F.lit(home))).alias("international_events"))


HOME_VS_INTERNATIONAL_SQL = """
SELECT count_if(geo_location.country = 'EG')::BIGINT AS home_events,
       count_if(geo_location.country IS NOT NULL AND geo_location.country <> 'EG')::BIGINT
         AS international_events
FROM landed_events
"""


def events_by_city(events: DataFrame, country: str | None = None,
                   exclude: str | None = None) -> DataFrame:
    """Events per (country, city), both non-null: all, one country or all but
    one; sorted by events descending, then country and city."""
    rows = events.select(_country().alias("country"), _city().alias("city")).filter(
        F.col("country").isNotNull() & F.col("city").isNotNull())
    if country is not None:
        rows = rows.filter(F.col("country") == F.lit(country))
    if exclude is not None:
        rows = rows.filter(F.col("country") != F.lit(exclude))
    return (rows.groupBy("country", "city").agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.desc("events"), "country", "city"))


EVENTS_BY_CITY_SQL = """
SELECT geo_location.country AS country, geo_location.city AS city, count(*)::BIGINT AS events
FROM landed_events
WHERE geo_location.country IS NOT NULL AND geo_location.city IS NOT NULL
GROUP BY 1, 2 ORDER BY events DESC, country, city
"""


def city_counts(events: DataFrame, cities: Sequence[str] = DEFAULT_CITIES) -> DataFrame:
    """Events per requested city (any country), zero when absent."""
    return labelled_counts(events, _city(), cities, "city", "events")


CITY_COUNTS_SQL = """
SELECT c.city, count(e.city)::BIGINT AS events
FROM (VALUES ('Cairo'), ('Alexandria')) AS c(city)
LEFT JOIN (SELECT geo_location.city AS city FROM landed_events) e ON e.city = c.city
GROUP BY c.city
"""


def compare_countries(events: DataFrame,
                      labels: Sequence[tuple[str, str]] = DEFAULT_COMPARISON) -> DataFrame:
    """One labelled event count per chosen country code, zero included."""
    counts = events.agg(*[F.count_if(_country() == F.lit(code)).alias(f"_c{i}")
                          for i, (_, code) in enumerate(labels)])
    rows = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(code).alias("code"),
                              F.col(f"_c{i}").alias("events"))
                     for i, (label, code) in enumerate(labels)])
    return counts.select(F.inline(rows))


COMPARE_COUNTRIES_SQL = """
SELECT c.label, c.code, count(e.country)::BIGINT AS events
FROM (VALUES ('Egypt', 'EG'), ('Germany', 'DE'), ('United States', 'US'), ('India', 'IN'))
     AS c(label, code)
LEFT JOIN (SELECT geo_location.country AS country FROM landed_events) e ON e.country = c.code
GROUP BY c.label, c.code
"""


def geo_activity(events: DataFrame, lookup: DataFrame,
                 countries: Sequence[str] | None = None) -> DataFrame:
    """Events per mapped country with its name and coordinates.

    Events are counted per country first (a partial aggregation), and only the
    per-country counts meet the broadcast lookup. Codes outside the lookup are
    dropped. With ``countries`` (codes or names), every requested lookup country
    gets a row, zero when it has no events.
    """
    counts = events.groupBy(_country().alias("code")).agg(F.count(F.lit(1)).alias("events"))
    places = lookup.select("code", "name", "latitude", "longitude")
    if countries is None:
        return counts.join(F.broadcast(places), "code", "inner").select(
            "code", "name", "latitude", "longitude", "events")
    wanted = places.filter(F.col("code").isin(*countries) | F.col("name").isin(*countries))
    return (counts.join(F.broadcast(wanted), "code", "right")
            .select("code", "name", "latitude", "longitude",
                    F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events")))


GEO_ACTIVITY_SQL = """
SELECT l.code, l.name, l.latitude, l.longitude, count(*)::BIGINT AS events
FROM landed_events e JOIN country_lookup l ON e.geo_location.country = l.code
GROUP BY l.code, l.name, l.latitude, l.longitude
"""


def run_events_by_country(spark: SparkSession, root: str) -> DataFrame:
    return events_by_country(tables.landed_events(spark, root))


def run_home_vs_international(spark: SparkSession, root: str) -> DataFrame:
    return home_vs_international(tables.landed_events(spark, root))


def run_events_by_city(spark: SparkSession, root: str) -> DataFrame:
    return events_by_city(tables.landed_events(spark, root))


def run_city_counts(spark: SparkSession, root: str) -> DataFrame:
    return city_counts(tables.landed_events(spark, root))


def run_compare_countries(spark: SparkSession, root: str) -> DataFrame:
    return compare_countries(tables.landed_events(spark, root))


def run_geo_activity(spark: SparkSession, root: str) -> DataFrame:
    return geo_activity(tables.landed_events(spark, root), tables.country_lookup(spark, root))


def country_share(events: DataFrame) -> DataFrame:
    """Each non-null country code's events and percentage (pie chart)."""
    from tillroll.plans.events import share_of_total
    return share_of_total(count_by(events, _country(), "country", "events"), "events")


COUNTRY_SHARE_SQL = """
SELECT country, events, (events * 100.0 / sum(events) OVER ())::DOUBLE AS share
FROM (SELECT geo_location.country AS country, count(*)::BIGINT AS events FROM landed_events
      WHERE geo_location.country IS NOT NULL GROUP BY 1)
"""


def run_country_share(spark: SparkSession, root: str) -> DataFrame:
    return country_share(tables.landed_events(spark, root))
