"""Mixing sources to target weights.

A mix of a given number of words is shared out among sources by weight, as water
runs into vessels of different width: a source that would be read more often than
allowed is full, and the rest of its share goes to the others by their weights,
until no further source is full.

A source's target is some whole repetitions of it and a part of one more. For
that part, its documents are put in a random order, which a seed fixes, and taken
from the front until their words reach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import with_positions
from tillroll.session import work_dir
from tillroll.sources.storage import checkpoint_table

EXACT = "decimal(38,9)"


def share_out(sources: DataFrame, total: float | Column, epochs: float) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with ``target``: its share of
    ``total`` words, at most ``epochs`` times its size. ``total`` may also be an
    aggregate of the sources.

    A null or negative weight counts as 0. What no source can take is left out.
    Sums are exact, so that they don't depend on the order of rows.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    most = F.col("source_size") * F.lit(float(epochs))
    wanted = sources.agg((total if isinstance(total, Column) else F.lit(total)).cast("double")).first()[0] or 0.0
    level, full = 0.0, -1
    while True:
        # One row: words in full sources, weight of the others, number of full ones.
        is_full = most <= weight * F.lit(level)
        row = sources.agg(F.sum(F.when(is_full, most).cast(EXACT)).alias("words"), F.count_if(is_full).alias("full"),
                          F.sum(F.when(~is_full, weight).cast(EXACT)).alias("weight")).first()
        if row["full"] == full:
            break
        full = row["full"]
        if not row["weight"]:
            level = float("inf")
            break
        level = max(level, (wanted - float(row["words"] or 0)) / float(row["weight"]))
    if level == float("inf"):
        return sources.withColumn("target", F.when(weight > 0, most).otherwise(0.0))
    return sources.withColumn("target", F.least(most, weight * F.lit(level)))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, epochs: float = 2.0, seed: int = 0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per document: its id, ``source``, ``size`` in words, ``source_size``,
    ``target`` (words the mix wants of its source) and ``taken`` (words it takes of
    the document, repeats counted).

    The mix has ``share`` times the words of all documents. ``weights`` has a
    ``weight`` for each ``source``, null being one too; a source without one gets
    nothing. No source is read more than ``epochs`` times over, and no document
    more often than that, rounded up. A source's taken words differ from its
    target by half a document at most. Null and empty texts have no words. Equal
    rows are documents of their own; those without an id are placed by their
    content. The same rows, weights and seed give the same mix. No rows give none.
    """
    words = F.coalesce(F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    narrow = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), words.alias("size"),
                         F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("place"))
    folder = work_dir(docs.sparkSession, "mixing")
    narrow = checkpoint_table(narrow, f"{folder}/sizes")
    placed = with_positions(narrow, ["source", "place", "id", "size"], weight="size", name="before")
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("before").alias("start"))
    weighted = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    known = sizes.join(weighted, sizes["source"].eqNullSafe(weighted["source"]), "left").select(sizes["*"], "weight")
    known = checkpoint_table(known, f"{folder}/sources")
    shared = share_out(known, F.sum("source_size") * F.lit(float(share)), epochs).select(
        F.col("source").alias("of"), "source_size", "start", "target")
    found = placed.join(shared, F.col("source").eqNullSafe(F.col("of")))
    # try_divide: a source without words has no target.
    times = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    rest = F.col("target") - times * F.col("source_size")
    again = F.col("before") - F.col("start") + F.col("size") / 2 < rest
    return found.select(F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size", "target",
                        (F.col("size") * (times + again.cast("int"))).cast("long").alias("taken"))
