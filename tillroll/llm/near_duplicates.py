"""Near-duplicate documents by b-bit MinHash.

Each text becomes the set of its distinct word shingles. Minima of many hash
functions over the set are cut into bands; documents that agree in a band are
candidates. Of every minimum only ``BITS`` low bits are kept, packed into a few
integers, and the share of equal ones, corrected for chance agreement,
estimates the similarity of candidates. The pairs that pass are confirmed on
their full sets.

Texts with equal sets are one class with one representative. The documents of a
band are compared with one pivot: a document that shares bands with most others
and so lies in the middle of its group. Two documents that are
linked with each other, but not both with the pivot, must differ from the pivot
in the same shingles (see ``_differences``). Only documents that share enough
such differences are compared after that, and no link between components is lost.
A group of near copies costs a few comparisons per member; a crowd of documents
just too far from each other costs more, as many of its pairs share differences.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import components, joined
from tillroll.llm.text import (byte_table, flat_bytes, mix, per_text, slices, span_hashes,
                               split_words)
from tillroll.session import work_dir
from tillroll.sources.storage import checkpoint_table

#: 32 bands of 6 minima: two texts of similarity 0.8 agree in one with a
#: probability of 0.99994, two of similarity 0.1 with one of 0.00003.
BANDS, ROWS = 32, 6
HASHES = BANDS * ROWS
BITS = 2
#: Estimates this far below the threshold are still confirmed: nearly four
#: standard deviations, which one pair in ten thousand of just that similarity exceeds.
MARGIN = 0.13
#: A pivot serves documents whose similarity is up to so many percent below the threshold.
AROUND = 30

WORD_BYTES = byte_table(lambda b: b != 32 and not 9 <= b <= 13)
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW = np.uint64((1 << 48) - 1)


def shingle_sets(texts: pa.Array, width: int) -> np.ndarray:
    """The distinct ``width``-word shingles of all texts as sorted integers: the
    text's position in the upper 16 bits, 48 bits of hash below. A text with
    fewer words, but not none, has its whole word sequence as one shingle."""
    data, offsets = flat_bytes(texts)
    mapped, starts, ends = split_words(data, WORD_BYTES)
    words = span_hashes(mapped, starts, ends)
    first = per_text(starts, offsets)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    length = np.minimum(counts, width)
    left = np.repeat(first[1:], counts) - np.arange(len(words))  # words from here to the text's end
    here = np.flatnonzero(left >= np.repeat(length, counts))
    hashes = np.zeros(len(here), np.uint64)
    size = np.repeat(length, counts)[here]
    for k in range(width):
        inside = size > k
        at = np.minimum(here + k, len(words) - 1)
        hashes = np.where(inside, mix(hashes + words[at] + np.uint64(k + 1)), hashes)
    return np.unique((owner[here] << np.uint64(48)) | (hashes >> np.uint64(16)))


def _signer(width: int, schema: pa.Schema):
    def sign(batches):
        for batch in slices(batches):
            keys = shingle_sets(batch.column("text"), width)
            owner, hashes = (keys >> np.uint64(48)).astype(np.int64), keys & _LOW
            sizes = np.bincount(owner, minlength=batch.num_rows)
            full = np.flatnonzero(sizes)
            begin = np.cumsum(sizes[full]) - sizes[full]
            spread = mix(hashes + np.uint64(1))
            minima = np.zeros((len(full), HASHES), np.uint64)
            digest = np.zeros((2, batch.num_rows), np.uint64)
            if len(full):
                for k in range(HASHES):
                    minima[:, k] = np.minimum.reduceat(spread * _FACTORS[k], begin)
                digest[0, full] = np.add.reduceat(spread, begin)
                digest[1, full] = np.bitwise_xor.reduceat(mix(spread), begin)
            minima = mix(minima)
            bands = np.zeros((len(full), BANDS), np.uint64)
            for k in range(ROWS):
                bands = mix(bands + minima[:, k::ROWS] + np.arange(BANDS, dtype=np.uint64))
            planes = [np.packbits((minima >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
                      for b in range(BITS)]

            def lists(values: np.ndarray) -> pa.Array:
                ends = np.zeros(batch.num_rows + 1, np.int32)
                ends[1:] = np.cumsum((sizes > 0) * values.shape[1])
                return pa.ListArray.from_arrays(ends, pa.array(values.reshape(-1)))

            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("print"), pa.array(sizes), pa.array(digest[0].view(np.int64)),
                 pa.array(digest[1].view(np.int64)), lists(bands.view(np.int64)), lists(np.concatenate(planes, axis=1))],
                schema=schema)
    return sign


def _confirmer(width: int, percent: int):
    def confirm(batches):
        for batch in slices(batches, "text_a"):
            a, b = (shingle_sets(batch.column(c), width) for c in ("text_a", "text_b"))
            count = lambda keys: np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=batch.num_rows)
            shared = count(np.intersect1d(a, b, assume_unique=True))
            linked = 100 * shared >= percent * (count(a) + count(b) - shared)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked))
    return confirm


def _differences(width: int, percent: int):
    """Rows (pivot, id, component, apart, far, room, item, added): the shingles
    that only one of a document and its pivot has, and which of them has it.

    With t = ``percent`` / 100, let x lack R of the pivot's n shingles and have A
    others, and let s be the number of differences that x and y share. Counting
    intersection and union shows that x and y are linked if and only if
    (1 + t) s >= (R + t A of x) + (R + t A of y) - (1 - t) n. A hundred times
    R + t A is ``far``, and a hundred times (1 - t) n is ``room``.
    """
    names = ["pivot", "id", "component", "apart"]

    def differ(batches):
        for batch in slices(batches, "text_a"):
            own, pivots = (shingle_sets(batch.column(c), width) for c in ("text_a", "text_b"))
            missing, added = np.setdiff1d(pivots, own, assume_unique=True), np.setdiff1d(own, pivots, assume_unique=True)
            count = lambda keys: np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=batch.num_rows)
            n_missing, n_added = count(missing), count(added)
            far = 100 * n_missing + percent * n_added
            room = (100 - percent) * count(pivots)
            items = np.concatenate([missing, added])
            owner = (items >> np.uint64(48)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(owner)) for c in names),
                                              pa.array(far[owner]), pa.array(room[owner]), pa.array((items & _LOW).astype(np.int64)),
                                              pa.array((np.arange(len(items)) >= len(missing)).astype(np.int32))],
                                             [*names, "far", "room", "item", "added"])
    return differ


def _likely(a: Column, b: Column, percent: int) -> Column:
    """Whether two signatures may belong to linked sets: the sizes allow it, and
    so does the similarity by equal bits, less the matches by chance."""
    longs = HASHES // 64
    differ = lambda i: [a["planes"][p * longs + i].bitwiseXOR(b["planes"][p * longs + i]) for p in range(BITS)]
    unequal = sum((F.bit_count(functools.reduce(Column.bitwiseOR, differ(i))) for i in range(longs)), F.lit(0))
    chance = 0.5 ** BITS
    similarity = (1 - unequal / F.lit(float(HASHES)) - chance) / (1 - chance)
    sizes = 100 * F.least(a["n_shingles"], b["n_shingles"]) >= percent * F.greatest(a["n_shingles"], b["n_shingles"])
    return sizes & (similarity >= percent / 100 - MARGIN)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets overlap by ``percent`` or more
    (intersection over union); ``component_id`` is the smallest id reachable by
    links and ``kept`` marks the document that bears it. Null and empty texts
    have no shingles and are linked with nothing. Rows that share an id are
    compared each by its own text. A row without an id gets the component of its
    text too, which is null, and the row kept, if no linked text has an id.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                         F.xxhash64(text_column).alias("print"))
    fields = pa.schema([("id", pa.int64()), ("print", pa.int64()), ("n_shingles", pa.int64()), ("high", pa.int64()),
                        ("low", pa.int64()), ("bands", pa.list_(pa.int64())), ("planes", pa.list_(pa.int64()))])
    signed = checkpoint_table(source.mapInArrow(_signer(width, fields), "id long, print long, n_shingles long, high long, "
                                                "low long, bands array<long>, planes array<long>"), f"{folder}/signed")
    # Equal sets are one class, numbered once written; the row with the least id lends it its text.
    least = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "print"))
    classes = checkpoint_table(signed.filter("n_shingles > 0").groupBy("high", "low")
                               .agg(least.alias("row"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "planes")))
                               .withColumn("class", F.monotonically_increasing_id()), f"{folder}/classes")
    heads = classes.withColumn("id", F.col("class"))
    entries = heads.select("id", F.explode("bands").alias("band"))
    crowded = entries.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    entries = checkpoint_table(entries.join(crowded, "band").select("band", "id", "n"), f"{folder}/entries")
    members = entries.groupBy("id").agg(F.sum("n").alias("near"))
    planes = checkpoint_table(heads.select("id", F.struct("n_shingles", "planes").alias("signature")).join(members, "id", "left_semi"),
                              f"{folder}/planes")
    lending = heads.join(members, "id", "left_semi").select(F.col("id").alias("class"), F.col("row.id").alias("of"), F.col("row.print").alias("print"))
    texts = checkpoint_table(source.join(lending, source["id"].eqNullSafe(lending["of"]) & (source["print"] == lending["print"]))
                             .select(F.col("class").alias("id"), "text").dropDuplicates(["id"]), f"{folder}/texts")

    def likely(pairs: DataFrame, at_least: int) -> DataFrame:
        x, y = (planes.select(F.col("id").alias(k), F.col("signature").alias(f"of_{k}")) for k in ("a", "b"))
        return pairs.join(x, "a").join(y, "b").filter(_likely(F.col("of_a"), F.col("of_b"), at_least)).drop("of_a", "of_b")

    # The middle of a band, and then the middle of the group around that.
    middles = entries.join(members, "id").groupBy("band").agg(F.max(F.struct("near", "id")).alias("pivot"))
    reached = entries.join(middles, "band").select(F.col("id").alias("a"), F.col("pivot.id").alias("b"), "pivot").distinct()
    reached = likely(reached, percent - AROUND).groupBy(F.col("a").alias("id")).agg(F.max("pivot").alias("pivot"))
    pivots = checkpoint_table(entries.join(reached, "id").groupBy("band").agg(F.max("pivot").alias("pivot")), f"{folder}/pivots")
    met = checkpoint_table(entries.join(pivots, "band").filter("id <> pivot.id").select("id", "pivot").distinct(), f"{folder}/met")

    def with_texts(pairs: DataFrame, a: str, b: str) -> DataFrame:
        return (pairs.join(texts.select(F.col("id").alias(a), F.col("text").alias("text_a")), a)
                .join(texts.select(F.col("id").alias(b), F.col("text").alias("text_b")), b))

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        chosen = checkpoint_table(likely(pairs, percent), f"{folder}/likely-{name}")
        return checkpoint_table(with_texts(chosen, "a", "b").mapInArrow(_confirmer(width, percent), "a long, b long"),
                                f"{folder}/links-{name}")

    def placed(found: DataFrame) -> DataFrame:
        """Documents and pivots with the component of the document, and whether the pivot's is another."""
        of_id, of_pivot = (found.select(F.col("node").alias(k), F.col("component").alias(f"of_{k}")) for k in ("id", "pivot"))
        own = F.coalesce("of_id", "id")
        return (met.select("id", F.col("pivot.id").alias("pivot")).join(of_id, "id", "left").join(of_pivot, "pivot", "left")
                .select("pivot", "id", own.alias("component"), (own != F.coalesce("of_pivot", "pivot")).alias("apart")))

    # At first each document meets one pivot, then those of its other bands that are still apart.
    first = met.groupBy("id").agg(F.max("pivot").alias("pivot")).select(F.col("id").alias("a"), F.col("pivot.id").alias("b"))
    found = checkpoint_table(components(linked(first, "first")), f"{folder}/components-first")
    others = placed(found).filter("apart").select(F.col("id").alias("a"), F.col("pivot").alias("b"))
    found = checkpoint_table(joined(found, linked(others, "pivots")), f"{folder}/components-pivots")
    around = placed(found)
    unsettled = around.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"), F.max("apart").alias("any")).filter("n > 1 and any")
    around = checkpoint_table(around.join(unsettled.select("pivot"), "pivot"), f"{folder}/around")
    items = checkpoint_table(with_texts(around, "id", "pivot").mapInArrow(
        _differences(width, percent), "pivot long, id long, component long, apart boolean, far long, room long, item long, added int"),
        f"{folder}/differences")
    # In one order for all, from what most others share to what few do, the last difference that two share has all
    # others before it. Their numbers up to there must suffice for a link, so only rare differences bring documents together.
    beyond = F.col("far") - F.col("room")
    common = items.groupBy("pivot", "item").agg(F.count_if("apart").alias("n"), F.min(F.when(F.col("apart"), beyond)).alias("least_beyond"),
                                                F.min(F.when(~F.col("apart"), F.col("far"))).alias("least_far")).filter("n > 0")
    up_to = Window.partitionBy("pivot", "id").orderBy(F.desc("n"), "item").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (items.join(common, ["pivot", "item"]).withColumn("gains", F.sum("added").over(up_to))
              .withColumn("losses", F.count(F.lit(1)).over(up_to) - F.col("gains")))
    # What can't suffice even for the nearest document with this difference is left out before any two meet.
    reach = (100 + percent) * (F.col("gains") + F.col("losses"))
    ranked = checkpoint_table(ranked.filter((reach >= F.col("far") + F.col("least_beyond")) | (F.col("apart") & (reach >= beyond + F.col("least_far")))),
                              f"{folder}/ranked")
    x, y = (ranked.select("pivot", "item", "room", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "component", "apart", "far", "gains", "losses"))) for side in "xy")
    enough = (100 + percent) * (F.least("gains_x", "gains_y") + F.least("losses_x", "losses_y")) >= F.col("far_x") + F.col("far_y") - F.col("room")
    once = ~F.col("apart_x") | (F.col("id_x") < F.col("id_y"))
    sharing = (x.join(y.filter("apart_y").drop("room"), ["pivot", "item"]).filter(enough & once & (F.col("component_x") != F.col("component_y")))
               .select(F.greatest("id_x", "id_y").alias("a"), F.least("id_x", "id_y").alias("b")).distinct())
    found = checkpoint_table(joined(found, linked(sharing, "sharing")), f"{folder}/components")
    named = found.join(classes.select(F.col("class").alias("node"), F.col("row.id").alias("id")), "node")
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    found = found.join(least, "component").select(F.col("node").alias("class"), "component_id")
    classes = classes.join(found, "class", "left").select("high", "low", F.coalesce("component_id", "row.id").alias("component_id"))
    return (signed.select("id", "n_shingles", "high", "low").join(classes, ["high", "low"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))
            .select(F.col("id").alias(id_column), "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")))


def run_near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents by their two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=2)
