"""Small building blocks shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def count_by(df: DataFrame, column: Column | str, name: str, count_name: str,
             keep_null: bool = False) -> DataFrame:
    """Rows per value of ``column`` (exact text); null is its own group only
    when ``keep_null``."""
    col = F.col(column) if isinstance(column, str) else column
    keyed = df.select(col.alias(name))
    if not keep_null:
        keyed = keyed.filter(F.col(name).isNotNull())
    return keyed.groupBy(name).agg(F.count(F.lit(1)).alias(count_name))


def labelled_counts(df: DataFrame, column: Column | str, values: Sequence[str],
                    label: str, count_name: str, labels: Sequence[str] | None = None) -> DataFrame:
    """One row per requested value with its count, zero included, from one scan.

    Each value becomes a ``count_if`` in a single aggregation (partial per
    task, one row to merge), and the row is unpivoted into one row per value.
    """
    col = F.col(column) if isinstance(column, str) else column
    counts = [F.count_if(col == F.lit(v)).alias(f"_c{i}") for i, v in enumerate(values)]
    names = list(labels) if labels is not None else list(values)
    row = df.agg(*counts) if counts else None
    if row is None:
        schema = T.StructType([T.StructField(label, T.StringType()),
                               T.StructField(count_name, T.LongType())])
        return df.sparkSession.createDataFrame([], schema)
    pairs = F.array(*[F.struct(F.lit(n).alias(label), F.col(f"_c{i}").alias(count_name))
                      for i, n in enumerate(names)])
    return row.select(F.inline(pairs))


def top_n(df: DataFrame, n: int, order: list[Column], columns: list[str]) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a top-k (each task keeps n rows), and the
    rank is numbered over those n rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *columns)
