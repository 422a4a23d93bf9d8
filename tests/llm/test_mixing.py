"""Mixing against a plain version of the same rule."""

import random

from pyspark.sql import functions as F

from tillroll.llm.mixing import mix_sources, share_out

DOCS = "doc_id long, source string, text string, target string, before int, place int"


def targets(sizes, weights, total, epochs):
    """Shares worked out source by source."""
    full = set()
    while True:
        free = sum(w for s, w in weights.items() if s not in full)
        left = total - sum(epochs * sizes[s] for s in full)
        over = {s for s, w in weights.items() if s not in full and epochs * sizes[s] <= w * left / free} if free else set()
        if not over:
            return {s: float(epochs * sizes[s]) if s in full else w * left / free for s, w in weights.items()}
        full |= over


def test_targets_and_words_taken(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), " ".join(["word"] * rng.choice([0, 1, 5, 30, 200])), "x", 1, 1) for i in range(900)]
    rows += [(i, "tiny", "one two\tthree", "x", 1, 1) for i in range(1000, 1004)] + [(2000, "none", None, "x", 1, 1)] * 2
    rows += [(None, "b", "no id", "x", 1, 1), (5, "c", "an id again", "x", 1, 1), (6, "unweighted", "left out", "x", 1, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = {"a": 3.0, "b": 1.0, "c": 2.0, "d": 0.5, None: 1.0, "tiny": 50.0, "none": 1.0}
    table = spark.createDataFrame([*weights.items()], "source string, weight double")
    found = mix_sources(docs.repartition(7), table, share=1.5, epochs=2).collect()
    assert len(found) == len(rows)
    sizes = {s: sum(len((r[2] or "").split()) for r in rows if r[1] == s) for s in {r[1] for r in rows}}
    want = targets(sizes, weights | {"unweighted": 0.0}, 1.5 * sum(sizes.values()), 2)
    assert want["tiny"] == 2 * sizes["tiny"]  # it is full, and others get more
    for source, size in sizes.items():
        own = [r for r in found if r["source"] == source]
        assert {r["source_size"] for r in own} == {size}
        assert all(abs(r["target"] - want[source]) < 1e-6 for r in own)
        assert abs(sum(r["taken"] for r in own) - want[source]) <= 100.5
        assert all(r["taken"] <= 2 * r["size"] and (not r["size"] or r["taken"] % r["size"] == 0) for r in own)
    again = mix_sources(docs.repartition(3), table, share=1.5, epochs=2).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, found), key=repr)
    other = mix_sources(docs, table, share=1.5, epochs=2, seed=1).collect()
    assert {(r["doc_id"], r["taken"]) for r in other} != {(r["doc_id"], r["taken"]) for r in found}


def test_more_wanted_than_there_is(spark):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 20, None), ("c", 5, -1.0)], "source string, source_size long, weight double")
    assert {r["source"]: r["target"] for r in share_out(sources, 1000, 3).collect()} == {"a": 30.0, "b": 0.0, "c": 0.0}
    assert share_out(sources.limit(0), F.sum("source_size"), 3).count() == 0


def test_no_documents(spark):
    empty = spark.createDataFrame([], DOCS)
    assert mix_sources(empty, spark.createDataFrame([], "source string, weight double")).count() == 0
