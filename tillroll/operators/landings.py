"""Finding what has landed since the last run, without reading the archive again.

A run remembers each landed file and the landing time of its last line. The next run
looks at these two narrow columns only, learns from when to when the new lines have
landed, and reads whole lines within these bounds, which reach the scan. A file that
turns up late under an old time widens the bounds and is found like any other.

Whole lines are told apart by their landing time alone wherever it decides. Only where
files overlap in time do lines meet a list of files; it is stored first, so Spark knows
how short it is and needn't shuffle the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import work_dir
from tillroll.sources import storage


def _or_earliest(at: Column) -> Column:
    """Lines without a landing time count as landed at the start of time."""
    return F.coalesce(at, F.timestamp_micros(F.lit(0)))


def landed_files(landed: DataFrame) -> DataFrame:
    """One row per landed file: ``source_file`` and ``landed_until``, the landing
    time of its last line."""
    return landed.groupBy("source_file").agg(_or_earliest(F.max("landed_at")).alias("landed_until"))


def _stored(files: DataFrame) -> DataFrame:
    return storage.checkpoint_table(files, work_dir(files.sparkSession, "landed_files"))


def files_begun_before(landed: DataFrame, cut: Column) -> DataFrame:
    """All lines of the files whose first line landed before ``cut``."""
    at = F.col("landed_at")
    early = F.coalesce(at < cut, F.lit(False))
    begun = (landed.select("source_file", "landed_at").groupBy("source_file")
             .agg(F.max(early).alias("before"), F.max(~early).alias("after"))
             .filter("before AND after").select("source_file"))
    return landed.filter(early & F.col("source_file").isNotNull()).unionByName(
        landed.filter(~early).join(_stored(begun), "source_file", "left_semi"))


def unseen_lines(landed: DataFrame, seen: DataFrame | None, lookback: str | None = None) -> DataFrame | None:
    """The lines of ``landed`` that are in no file of ``seen`` (rows of
    :func:`landed_files`, repeats allowed) or landed in it later; None when there
    are none.

    ``lookback`` (such as '7 days') leaves files alone that landed longer ago than
    that before the newest known line: then even the narrow scan is bounded, for
    archives where no file turns up so late.
    """
    if seen is None:
        return landed
    seen = seen.groupBy(F.col("source_file").alias("_file")).agg(F.max("landed_until").alias("_until"))
    narrow = landed.select("source_file", "landed_at")
    if lookback:
        newest = seen.agg(F.unix_micros(F.max("_until"))).first()[0]
        if newest is not None:
            narrow = narrow.filter(F.col("landed_at") >= F.timestamp_micros(F.lit(newest)) - F.expr(f"INTERVAL {lookback}"))
    same_file = F.col("source_file").eqNullSafe(F.col("_file"))
    files = narrow.groupBy("source_file").agg(_or_earliest(F.min("landed_at")).alias("first"),
                                              _or_earliest(F.max("landed_at")).alias("last"))
    fresh = files.join(seen, same_file, "left").filter(F.col("_until").isNull() | (F.col("last") > F.col("_until")))
    low, high = fresh.agg(F.unix_micros(F.min(F.greatest("first", "_until"))), F.unix_micros(F.max("last"))).first()
    ended = seen.agg(F.unix_micros(F.max("_until"))).first()[0]
    if low is None:
        return None
    since, until = F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high))
    at = F.col("landed_at")
    recent = landed.filter(at.between(since, until) if low else at.isNull() | (at <= until))
    if ended is None or ended < low:
        return recent
    # Lines that landed after all known files are new. Of the others, those are new that
    # are in a new file or landed after the known end of theirs.
    end = F.timestamp_micros(F.lit(ended))
    late = _stored(fresh.filter(F.col("first") <= end).select(F.col("source_file").alias("_file"), "_until"))
    older = (recent.filter(at.isNull() | (at <= end)).join(late, same_file)
             .filter(F.col("_until").isNull() | (at > F.col("_until"))))
    return recent.filter(at > end).unionByName(older.select(*landed.columns))
