"""Global positions in a sort order, computed without a single-task step.

A global sort range-partitions the rows into balanced partitions. A row's
position is the number of rows (or the total weight) before it: the rows
before it in its own partition, from a window per partition, plus the totals
of all earlier partitions, from a window over one row per partition. The
partition of a row is the high bits of ``monotonically_increasing_id``, which
Spark assigns after the sort. That id depends on how the rows were split, so
the ranked rows are checkpointed to the shared folder once and every later
step reads the same assignment (this also survives lost executors).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir

_LOW_BITS = (1 << 33) - 1


def ranked_blocks(df: DataFrame, order: list[str | Column], block: str = "_part",
                  index: str = "_idx") -> DataFrame:
    """``df`` globally sorted by ``order`` with its sort partition (``block``)
    and the 0-based index of each row within it (``index``), checkpointed so
    that all later uses agree on both."""
    shared_dir(df.sparkSession)
    ids = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    marked = (ids.withColumn(block, F.shiftright("_id", 33))
              .withColumn(index, F.col("_id").bitwiseAND(F.lit(_LOW_BITS))).drop("_id"))
    return marked.checkpoint(eager=True)


def with_positions(df: DataFrame, order: list[str | Column], weight: str | None = None,
                   name: str = "position") -> DataFrame:
    """``df`` with ``name``: the 0-based position of each row in ``order``.

    With ``weight``, each row stands for that many rows and its position is the
    total weight before it. Ties in ``order`` are placed in an arbitrary but
    consistent order; include enough columns to make the order total.
    """
    w = F.col(weight) if weight else F.lit(1)
    ranked = ranked_blocks(df, order).withColumn("_w", w)
    within = Window.partitionBy("_part").orderBy("_idx").rowsBetween(Window.unboundedPreceding, -1)
    local = ranked.withColumn("_before", F.coalesce(F.sum("_w").over(within), F.lit(0)))
    totals = local.groupBy("_part").agg(F.sum("_w").alias("_total"))
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    # One row per sort partition: bounded by the partition count.
    placed = local.join(F.broadcast(offsets), "_part")
    return placed.withColumn(name, F.col("_offset") + F.col("_before")).drop(
        "_part", "_idx", "_w", "_before", "_offset")


def exact_quantiles(values: DataFrame, column: str, quantiles: list[float]) -> list[float | None]:
    """Exact quantiles of a column with linear interpolation between order
    statistics at position (n - 1) * q, computed without one task per column.

    Values are counted per distinct value (a partial aggregation), each value
    is given its range of positions, and only the order statistics needed
    (two per quantile) are brought to the driver.
    """
    counted = (values.filter(F.col(column).isNotNull()).groupBy(column)
               .agg(F.count(F.lit(1)).alias("_n")))
    placed = with_positions(counted, [column], weight="_n", name="_first")
    total = placed.agg(F.sum("_n")).first()[0]
    if not total:
        return [None for _ in quantiles]
    wanted = sorted({k for q in quantiles
                     for k in (int((total - 1) * q // 1), -int(-((total - 1) * q) // 1))})
    hits = placed.filter(F.exists(
        F.array(*[F.lit(k) for k in wanted]),
        lambda k: (k >= F.col("_first")) & (k < F.col("_first") + F.col("_n"))))
    covered = [(r["_first"], r["_n"], r[column]) for r in hits.collect()]

    def at(k: int) -> float:
        return next(v for first, n, v in covered if first <= k < first + n)

    out = []
    for q in quantiles:
        h = (total - 1) * q
        lo = int(h // 1)
        hi = -int(-h // 1)
        lo_v, hi_v = at(lo), at(hi)
        out.append(lo_v + (h - lo) * (hi_v - lo_v))
    return out
