"""A reproducible shuffle of all rows into shards.

Rows are numbered from 0 in the order of their ids. A Feistel network permutes
those numbers: it splits a number into two digits and adds to each in turn a
hash of the other, which any key makes reversible. Its domain is slightly
larger than the number of rows, so a result beyond the last row is permuted
again until it is within (cycle walking). The permuted number gives both the
shard (remainder) and the place in it (quotient), so any row's place can be
computed, and shard sizes differ by one row at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text import fresh_name
from tillroll.operators.ordering import ranked_blocks
from tillroll.session import work_dir
from tillroll.sources.storage import checkpoint_table

ROUNDS = 6


def permuted(number: Column, rows: int, key: int) -> Column:
    """One pass of the Feistel network over numbers from 0 up to its domain,
    the smallest product of two near-equal digits that covers ``rows``."""
    high_base, low_base = _bases(rows)

    def turn(digits: Column, i: Column) -> Column:
        high, low = digits["high"], digits["low"]
        added = F.xxhash64(F.when(i % 2 == 0, low).otherwise(high), i, F.lit(key))
        return F.struct(
            F.when(i % 2 == 0, F.pmod(high + F.pmod(added, F.lit(high_base)), F.lit(high_base))).otherwise(high).alias("high"),
            F.when(i % 2 == 1, F.pmod(low + F.pmod(added, F.lit(low_base)), F.lit(low_base))).otherwise(low).alias("low"))

    start = F.struct(F.floor(number / low_base).cast("long").alias("high"), (number % low_base).cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda d: d["high"] * low_base + d["low"])


def _bases(rows: int) -> tuple[int, int]:
    low = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    return max(1, -(-rows // low)), low


def shuffled_positions(df: DataFrame, order: list[str], key: int = 0, name: str = "position") -> DataFrame:
    """``df`` with ``name``: a permutation of 0 to n - 1 that depends only on the
    rows' order by ``order``, their number and ``key``. Rows equal in ``order``
    take their numbers in any order."""
    part, index = fresh_name(df, "part"), fresh_name(df, "index")
    ranked = ranked_blocks(df, order, part, index)
    # One row for each partition of the sort.
    sizes = ranked.groupBy(part).agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select(part, F.coalesce(F.sum("n").over(
        Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    before = before.withColumnRenamed("before", name)
    rows = ranked.count()
    out = ranked.join(F.broadcast(before), part).withColumn(name, F.col(name) + F.col(index)).drop(part, index)
    out = out.withColumn(name, permuted(F.col(name), rows, key))
    # With a domain this tight, few numbers fall outside, and fewer each time.
    while not out.filter(F.col(name) >= rows).isEmpty():
        out = out.withColumn(name, F.when(F.col(name) < rows, F.col(name)).otherwise(permuted(F.col(name), rows, key)))
    return out


def shard_documents(docs: DataFrame, shards: int = 16, key: int = 0, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard``, ``slot`` (gapless from 0 in each shard).

    A null text counts as an empty one. Rows without an id come first in the
    numbering; repeated rows are rows like any other. The texts are read once
    and don't travel: only ids, sizes and checksums are sorted.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    narrow = docs.select(F.col(id_column), (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"))
    narrow = checkpoint_table(narrow, f"{work_dir(docs.sparkSession, 'sharding')}/rows")
    placed = shuffled_positions(narrow, [id_column, "text_crc32", "size"], key, "position")
    return placed.select(id_column, "size", "text_crc32", (F.col("position") % shards).cast("int").alias("shard"),
                         F.floor(F.col("position") / shards).cast("long").alias("slot"))


def run_shard_documents(spark, tables_dir: str) -> DataFrame:
    """All documents dealt into 16 shards of equal row counts. Adding a shard
    deals every row anew, so there is no shard after growth to report."""
    placed = shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
