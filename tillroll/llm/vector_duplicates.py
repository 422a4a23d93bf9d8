"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by the reference vectors (pivots) nearest to it, in order.
Similar vectors have most of these in common, so an inverted list for every pair
of pivots retrieves as candidates all vectors that share at least two; their
cosine is then computed exactly. Lists of any length are compared in blocks.

Equal vectors with equal labels are one class and are compared once. A pair of
classes that meets in several lists counts only in that of the two smallest
pivots they share, so sums over the lists are exact and no pair is ever stored.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.components import components
from tillroll.session import work_dir
from tillroll.sources.storage import checkpoint_table

#: Reference vectors, and how many of the nearest describe a vector. Of pairs
#: with a cosine of 0.93, 99 % share two of them; of closer ones, more.
PIVOTS, NEAREST = 512, 8
#: The greatest cosine of two pivots.
APART = 0.7
#: Vectors compared at once in a task.
BLOCK = 2048


def _rows(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists of numbers as unit rows in double precision, filled up with zeros."""
    counts = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = width or int(counts.max(initial=1))
    out = np.zeros((len(counts), max(width, int(counts.max(initial=1)))))
    out[np.arange(out.shape[1]) < counts[:, None]] = flat
    out /= np.abs(out).max(axis=1, keepdims=True)  # keeps extreme values within range
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _apart(rows: np.ndarray) -> np.ndarray:
    """Up to PIVOTS of the rows, none close to another: the order of pivots that
    lie together would be chance."""
    close = rows @ rows.T > APART
    chosen: list[int] = []
    free = np.ones(len(rows), bool)
    for i in range(len(rows)):
        if free[i] and len(chosen) < PIVOTS:
            chosen.append(i)
            free &= ~close[i]
    return rows[chosen]


def _describer(pivots, names: list[str]):
    def describe(batches):
        reference = pivots.value
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _rows(batch.column("vector"), reference.shape[1])[:, :reference.shape[1]]
            k = min(NEAREST, len(reference))
            near = np.sort(np.argsort(-(rows @ reference.T), axis=1, kind="stable")[:, :k], axis=1)
            lists = pa.ListArray.from_arrays(np.arange(0, near.size + 1, k, dtype=np.int32), pa.array(near.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names)
    return describe


def _linked(group: dict[str, np.ndarray], same_block: bool, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the linked pairs that count in this list."""
    x, first = group["rows"], group["block"] == group["block"].min()
    a, b = (np.arange(len(x)),) * 2 if same_block else (np.flatnonzero(first), np.flatnonzero(~first))
    i, j = np.nonzero(x[a] @ x[b].T >= least)
    i, j = a[i], b[j]
    if same_block:
        i, j = i[i < j], j[i < j]
    p, q = group["pair"]
    near = group["near"]
    early = (near < q) & (near != p)
    keep = np.ones(len(i), bool)
    for start in range(0, len(i), 1 << 16):
        part = slice(start, start + (1 << 16))
        left, right = near[i[part]], near[j[part]]
        keep[part] = ~((left[:, :, None] == right[:, None, :]) & early[i[part]][:, :, None]).any(axis=(1, 2))
    return i[keep], j[keep]


def _comparer(least: float):
    columns = ["key", "low", "high"]

    def compare(batches):
        rest = None
        for batch in (*batches, None):
            if batch is None and rest is None:
                return
            table = rest if batch is None else pa.Table.from_batches([batch]) if rest is None else pa.concat_tables(
                [rest, pa.Table.from_batches([batch])])
            if not table.num_rows:
                continue
            ids = np.stack([table[c].to_numpy() for c in columns])
            edges = np.flatnonzero((np.diff(ids, axis=1) != 0).any(axis=0)) + 1
            edges = [0, *edges.tolist(), *([table.num_rows] if batch is None else [])]
            if len(edges) > 1:
                done = table.slice(0, edges[-1]).combine_chunks()
                if done.num_rows:
                    yield from _compared(done, edges, ids, least)
            rest = table.slice(edges[-1])
            if batch is None:
                return
    return compare


def _compared(table: pa.Table, edges: list[int], ids: np.ndarray, least: float):
    one = lambda name: table[name].combine_chunks() if table[name].num_chunks != 1 else table[name].chunk(0)
    cls, copies, block = (one(c).to_numpy() for c in ("class", "copies", "block"))
    near = one("near").flatten().to_numpy().reshape(table.num_rows, -1)
    vectors, pair = one("vector"), np.stack([one(c).to_numpy() for c in ("p", "q")], axis=1)
    out = []
    for a, b in zip(edges[:-1], edges[1:]):
        if b - a < 2 or (ids[1, a] != ids[2, a] and block[a:b].min() == block[a:b].max()):
            continue
        i, j = _linked({"rows": _rows(vectors.slice(a, b - a)), "block": block[a:b], "near": near[a:b], "pair": pair[a]},
                       ids[1, a] == ids[2, a], least)
        if not len(i):
            continue
        own, links = cls[a:b], np.zeros(b - a, np.int64)
        np.add.at(links, i, copies[a:b][j])
        np.add.at(links, j, copies[a:b][i])
        root, before = own.copy(), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, i, before[j])
            np.minimum.at(root, j, before[i])
        used = links > 0
        out.append((own[used], links[used], root[used]))
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["class", "links", "root"])


def vector_duplicates(vectors: DataFrame, least: float = 0.93, id_column: str = "vec_id",
                      vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors with the same label
    and a cosine of ``least`` or more), ``component_id`` (smallest id reachable
    by links) and ``kept`` (it is that one).

    Vectors that are null, empty, zero or hold nulls or infinite numbers, and
    those without a label or id, are linked with nothing; neither are vectors of
    different lengths. Of the links nearly all are found, and none that is not.
    Repeated rows count as vectors of their own.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "vector-duplicates")
    source = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = source.filter(fine & F.col("label").isNotNull() & F.col("id").isNotNull())
    classes = checkpoint_table(usable.groupBy("label", "vector").agg(F.min("id").cast("long").alias("class"),
                                                                    F.count(F.lit(1)).alias("copies")), f"{folder}/classes")
    # A bounded sample, picked by a hash, so that any cut of the rows gives the same.
    sample = classes.orderBy(F.xxhash64("class"), "class").limit(4 * PIVOTS).select("vector").toArrow()["vector"].combine_chunks()
    picked = _apart(_rows(sample)) if len(sample) else np.ones((1, 1))
    pivots = spark.sparkContext.broadcast(picked)
    schema = T.StructType([*classes.schema.fields, T.StructField("near", T.ArrayType(T.IntegerType()))])
    described = checkpoint_table(classes.mapInArrow(_describer(pivots, schema.fieldNames()), schema), f"{folder}/described")
    pairs = list(combinations(range(min(NEAREST, len(picked))), 2)) or [(0, 0)]
    lists = F.array(*[F.struct(F.col("near")[i].alias("p"), F.col("near")[j].alias("q")) for i, j in pairs])
    keyed = lambda df: df.withColumn("key", F.xxhash64("label", F.size("vector"), "p", "q"))
    sizes = (keyed(described.select("label", "vector", F.inline(lists))).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
             .filter("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n"))
    entries = (keyed(described.select("class", "label", "copies", "near", "vector", F.inline(lists))).join(sizes, "key")
               .withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                       "block", "class", "copies", "near", "vector", "p", "q"))
    compared = checkpoint_table(entries.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
                                .mapInArrow(_comparer(least), "class long, links long, root long"), f"{folder}/links")
    links = compared.groupBy("class").agg(F.sum("links").alias("links"))
    found = components(compared.select(F.col("class").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "class")
    classes = (classes.join(links, "class", "left").join(found, "class", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "class").alias("component_id")))
    linked = usable.join(classes, ["label", "vector"])
    alone = source.filter(~F.coalesce(fine & F.col("label").isNotNull() & F.col("id").isNotNull(), F.lit(False)))
    out = linked.select("id", "n_links", "component_id").unionByName(
        alone.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").cast("long").alias("component_id")))
    return out.select(F.col("id").alias(id_column), "n_links", "component_id",
                      F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def run_vector_duplicates(spark, tables_dir: str) -> DataFrame:
    """Groups of near-equal embeddings within each label."""
    return vector_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
