"""Data quality gates and threshold alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityCheckFailed(RuntimeError):
    """Raised when a gate fails; the load must not proceed."""


def check_not_null(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """One row: rows examined and rows where ``column`` is null."""
    return df.agg(F.lit(name or f"{column}_not_null").alias("check_name"),
                  F.count(F.lit(1)).alias("rows"),
                  F.count_if(F.col(column).isNull()).alias("failing_rows"))


def check_not_empty(df: DataFrame, name: str = "not_empty") -> DataFrame:
    """One row: the row count, failing when it is zero."""
    return df.agg(F.lit(name).alias("check_name"), F.count(F.lit(1)).alias("rows")).withColumn(
        "failing_rows", F.when(F.col("rows") == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint"))


def with_passed(checks: DataFrame) -> DataFrame:
    return checks.withColumn("passed", F.col("failing_rows") == 0)


def enforce(checks: DataFrame) -> DataFrame:
    """Stop with :class:`QualityCheckFailed` when any check failed.

    The check table is tiny (one row per check), so it is collected.
    """
    rows = checks.collect()
    failed = [r["check_name"] for r in rows if not r["passed"]]
    if failed:
        raise QualityCheckFailed("failed checks: " + ", ".join(failed))
    return checks


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys a unique index would reject, with their multiplicity; null keys excluded."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"),
                    "occurrences"))


def error_status(errors: Column, limit: int = 5) -> Column:
    """'Alert!' when errors exceed the limit, else 'Normal'."""
    return F.when(errors > limit, F.lit("Alert!")).otherwise(F.lit("Normal"))


def rate_status(rate: Column, limit: float = 15.0) -> Column:
    """'High' when the rate exceeds the limit (percent), else 'Normal' (also for null)."""
    return F.when(rate > limit, F.lit("High")).otherwise(F.lit("Normal"))


def volume_band(total: Column, low: int = 50, high: int = 100) -> Column:
    """'low' below ``low``, 'medium' below ``high``, else 'high'."""
    return (F.when(total < low, F.lit("low")).when(total < high, F.lit("medium"))
            .otherwise(F.lit("high")))


def share_of_range(low: float, high: float, share: float) -> float:
    """The value at a share of the way from ``low`` to ``high``."""
    return low + share * (high - low)


def colour_steps(value: Column, steps: dict[float, str]) -> Column:
    """The colour of the highest step that ``value`` reaches; below all steps, that
    of the lowest."""
    colour = F.lit(steps[min(steps)])
    for step in sorted(steps)[1:]:
        colour = F.when(value >= step, F.lit(steps[step])).otherwise(colour)
    return colour
