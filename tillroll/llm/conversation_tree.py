"""The tree of conversations that begin alike.

Each turn gets a fixed-width id, a hash of its role and text, and a conversation
is the row of its turns' ids as bytes. Sorted by these, conversations with equal
beginnings lie together, however many there are: they may fill any number of
tasks. A task puts a bounded run of them into an adaptive radix tree
(:mod:`tillroll.llm.radix_tree`) and reads off a node for each depth that is a
whole number of turns.

Only nodes on the way to a run's first or last conversation can also belong to
other runs. Their counts are added up afterwards; there are about as many of
them as runs times turns in a conversation, so one task can finish them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.radix_tree import RadixTree
from tillroll.session import work_dir

#: Bytes of a turn's id.
WIDTH = 16
#: Bytes of ids in one tree; a longer conversation has one for itself.
RUN_BYTES = 16 << 20

COUNTS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
#: What a run tells: whole nodes, its share of nodes on its edges, and the ids of
#: conversations that stop at such nodes.
WHOLE, EDGE, ENDS = 0, 1, 2
TOLD = f"kind int, {COUNTS}, tokens long, path binary, parent_path binary, ends string"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _paths(key: bytes) -> list[bytes]:
    """A name for each beginning of a key, from none of its turns to all."""
    names = [bytes(WIDTH)]
    for at in range(0, len(key), WIDTH):
        names.append(hashlib.blake2b(names[-1] + key[at:at + WIDTH], digest_size=WIDTH).digest())
    return names


def _runs(batches, most: int):
    """Consecutive rows with a bounded number of bytes of ids."""
    rows, size = [], 0
    for batch in batches:
        start = 0
        ends = np.cumsum(batch.column("codes").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) * WIDTH + 8)
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = int(np.searchsorted(ends, before + most - size, "right"))
            stop = max(stop, start + (not rows))
            if stop > start:
                rows.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1]) - before
            if stop < batch.num_rows:
                yield pa.Table.from_batches(rows).combine_chunks()
                rows, size = [], 0
            start = stop
    if rows:
        yield pa.Table.from_batches(rows).combine_chunks()


def _nodes(run: pa.Table) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """All nodes of a run of conversations, which are sorted by their turns' ids, and
    the ids of those that stop at the run's edges."""
    convs = run["conv"].to_numpy()
    codes, tokens = (run[c].combine_chunks() for c in ("codes", "tokens"))
    sizes = codes.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    at = np.concatenate([[0], np.cumsum(sizes)])
    data = b"".join(codes.flatten().to_pylist())
    read = np.concatenate([[0], np.cumsum(tokens.flatten().to_numpy(zero_copy_only=False), dtype=np.int64)])

    tree, firsts = RadixTree(), []
    for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        key = data[a * WIDTH:b * WIDTH]
        if not firsts or key != tree.keys[-1]:
            tree.insert(key)
            firsts.append(i)
    firsts = np.array([*firsts, len(convs)])
    last = len(firsts) - 2

    walked = list(tree.walk())
    n, parent = len(walked), np.array([p for _, p in walked])
    end = np.array([node.end for node, _ in walked])
    sample = np.array([node.sample for node, _ in walked])
    bottom = np.array([node.stop for node, _ in walked]) // WIDTH
    top = np.where(parent < 0, -1, bottom[parent])
    shown = bottom > top
    base = at[firsts[sample]]

    # Upwards: members, their least id, and what lies below.
    copies = np.where(end >= 0, firsts[end + 1] - firsts[end], 0).tolist()
    least = np.where(end >= 0, convs[firsts[np.maximum(end, 0)]], np.iinfo(np.int64).max).tolist()
    edge = ((end == 0) | (end == last)).tolist()
    words = (read[base + bottom] - read[base + np.maximum(top, 0)]).tolist()
    kids, leaves, saved = [0] * n, [0] * n, [0] * n
    up, visible = parent.tolist(), shown.tolist()
    leaf = [not node.kids for node, _ in walked]
    for x in range(n - 1, 0, -1):
        p = up[x]
        copies[p] += copies[x]
        least[p] = min(least[p], least[x])
        edge[p] = edge[p] or edge[x]
        if leaf[x] and not edge[x]:
            leaves[x] = 1
        if not visible[x]:
            kids[p] += kids[x]
            leaves[p] += leaves[x]
            saved[p] += saved[x]
        elif not edge[x]:
            kids[p] += 1
            leaves[p] += leaves[x]
            saved[p] += saved[x] + (copies[x] - 1) * words[x]
    # Downwards: the nearest node above that is shown.
    holder = [-1] * n
    for x in range(1, n):
        holder[x] = up[x] if visible[up[x]] else holder[up[x]]
    copies, least, kids, leaves, saved, edge, holder = map(np.array, (copies, least, kids, leaves, saved, edge, holder))

    # A node of the tree stands for all depths on its way.
    of = np.repeat(np.arange(n), bottom - top)
    depth = np.arange(len(of)) - np.repeat(np.cumsum(bottom - top) - (bottom - top), bottom - top) + top[of] + 1
    lowest, highest, on_edge = depth == bottom[of], depth == top[of] + 1, edge[of]
    whole = ~on_edge
    start = base[of]
    below = read[start + bottom[of]] - read[start + np.maximum(depth - 1, 0)]
    paths = {0: _paths(tree.keys[0]), last: _paths(tree.keys[last])}
    # Equal beginnings have equal names, so either key can name a shared node.
    with_first = _holds(0, end, parent)
    above = np.where(highest, holder[of], of)

    def names(wanted: np.ndarray, node: np.ndarray, depth: np.ndarray) -> np.ndarray:
        out = np.full(len(wanted), None, dtype=object)
        for i in np.flatnonzero(wanted).tolist():
            out[i] = paths[0 if with_first[node[i]] else last][depth[i]]
        return out

    ends = np.full(len(of), NO_ENDS, dtype=object)
    for i in np.flatnonzero(lowest & whole & (end[of] >= 0)).tolist():
        e = end[of[i]]
        ends[i] = hashlib.sha256(_joined(convs[firsts[e]:firsts[e + 1]])).hexdigest()
    ends[on_edge] = None
    columns = [
        np.where(on_edge, EDGE, WHOLE), least[of], depth, np.where(edge[above], 0, least[above]), copies[of],
        np.where(lowest, kids[of], whole), np.where(whole | lowest, leaves[of], 0),
        np.where(whole, saved[of] + (copies[of] - 1) * below, np.where(lowest, saved[of], 0)),
        np.where(depth > 0, read[start + depth] - read[start + np.maximum(depth - 1, 0)], 0),
        names(on_edge, of, depth), names(edge[above] & (depth > 0), above, depth - 1), ends]
    stops = np.flatnonzero(edge & (end >= 0))
    chunks = [(ENDS, int(convs[firsts[e]]), int(d), 0, 0, 0, 0, 0, 0, path, None, _joined(convs[firsts[e]:firsts[e + 1]]).decode())
              for e, d, path in zip(end[stops], bottom[stops], names(edge[stops], stops, bottom[stops]))]
    return _batch(columns), _batch(list(zip(*chunks)))


def _holds(key: int, end: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Which nodes are on the way to a key."""
    on = np.zeros(len(end), bool)
    x = int(np.flatnonzero(end == key)[0])
    while x >= 0:
        on[x] = True
        x = int(parent[x])
    return on


def _joined(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def _batch(columns: list) -> pa.RecordBatch:
    kinds = [pa.int32(), *[pa.int64()] * 8, pa.binary(), pa.binary(), pa.string()]
    names = [f.split()[0] for f in TOLD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)


def _teller(run_bytes: int):
    def tell(batches):
        for run in _runs(batches, run_bytes):
            if run.num_rows:
                yield from _nodes(run)
    return tell


def _digest(batches):
    """SHA-256 of each path's ids, which come in order and in pieces."""
    path, state = None, None
    for batch in batches:
        done = []
        for new, text in zip(batch.column("path").to_pylist(), batch.column("ends").to_pylist()):
            if new != path:
                if state:
                    done.append((path, state.hexdigest()))
                path, state = new, hashlib.sha256(text.encode())
            else:
                state.update(b"," + text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.binary()),
                                          pa.array([e for _, e in done], pa.string())], ["path", "ends"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([state.hexdigest()])], ["path", "ends"])


def _finish(batches):
    """Edge nodes with what lies below them added up, deepest first."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    at = {row["path"]: row for row in rows}
    rows.sort(key=lambda row: -row["depth"])
    for row in rows:
        row["n_leaves"] = row["n_leaves"] if row["n_children"] else 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["tokens"]
        above = at.get(row["parent_path"])
        row["parent_conv_id"] = above["conv_id"] if above else None
        if above:
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
    names = [f.split()[0] for f in COUNTS.split(", ")]
    yield pa.RecordBatch.from_arrays([pa.array([row[c] for row in rows], pa.int64()) for c in names]
                                     + [pa.array([row["path"] for row in rows], pa.binary())], [*names, "path"])


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, run_bytes: int = RUN_BYTES) -> DataFrame:
    """One row for each different beginning of conversations, given as rows of
    ``conv_id``, ``turn``, ``role`` and ``text``.

    A beginning is a number of first turns, by role and text; the root has none.
    Columns: ``conv_id``, the least id of the conversations that begin so;
    ``depth``, its turns; ``parent_conv_id``, that of the beginning one turn
    shorter (null for the root); ``n_convs``; ``n_children``, beginnings one turn
    longer; ``n_leaves``, longest beginnings that continue it, itself included;
    ``saved_tokens``, the words that a cache of beginnings needn't read again,
    here and further on; ``ends_sha256``, a checksum of the ids of conversations
    that stop here.

    Turns are ordered by ``turn``, null first, and equal ones by their content. A
    null role or text is an empty one. Repeated rows are turns of their own. Rows
    without a conversation id belong to no conversation. ``conversations`` may
    name ids without turns, which count at the root. No rows give no nodes. Other
    columns have no effect, nor has ``run_bytes``, which bounds a task's memory.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    code = F.unhex(F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text), 256), 1, 2 * WIDTH))
    coded = turns.select(F.col("conv_id").cast("long").alias("conv"), F.struct(
        "turn", code.alias("code"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("tokens")).alias("one"))
    if conversations is not None:
        coded = coded.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv")), allowMissingColumns=True)
    keyed = coded.filter("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list("one")).alias("all"))
    keyed = keyed.select("conv", F.col("all.code").alias("codes"), F.col("all.tokens").alias("tokens"))
    folder = f"{work_dir(spark, 'conversation-tree')}/nodes"
    (keyed.repartitionByRange("codes", "conv").sortWithinPartitions("codes", "conv")
     .mapInArrow(_teller(run_bytes), TOLD).write.parquet(folder))
    told = spark.read.parquet(folder)

    pieces = told.filter(F.col("kind") == ENDS).select("path", "conv_id", "ends")
    ends = pieces.repartition("path").sortWithinPartitions("path", "conv_id").select("path", "ends").mapInArrow(
        _digest, "path binary, ends string")
    shares = told.filter(F.col("kind") == EDGE).groupBy("path", "parent_path", "depth", "tokens").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    edges = shares.coalesce(1).mapInArrow(_finish, f"{COUNTS}, path binary").join(ends, "path", "left")
    above = edges.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent"))
    whole = told.filter(F.col("kind") == WHOLE).join(above, "parent_path", "left").withColumn(
        "parent_conv_id", F.coalesce("parent", "parent_conv_id"))
    names = [f.split()[0] for f in COUNTS.split(", ")]
    return whole.select(*names, F.col("ends").alias("ends_sha256")).unionByName(
        edges.select(*names, F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256")))
