"""The tree of conversations against brute force. All chat turns here are made up
for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tillroll.llm import conversation_tree
from tillroll.llm.radix_tree import RadixTree

TURNS = "conv_id long, turn int, role string, text string, depth string, path int"


def brute_force(turns, ids):
    """Every node by its plain definition."""
    talks = {c: [] for c in ids}
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple((role, text) for _, _, role, text in sorted(rows)) for c, rows in talks.items()}
    members = defaultdict(list)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[talks[conv][:depth]].append(conv)
    kids = defaultdict(list)
    for path in members:
        if path:
            kids[path[:-1]].append(path)
    rows = {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        below = [rows[kid] for kid in kids[path]]
        ends = ",".join(str(c) for c in members[path] if len(talks[c]) == len(path))
        rows[path] = (members[path][0], len(path), members[path[:-1]][0] if path else None, len(members[path]), len(below),
                      sum(r[5] for r in below) or 1, sum(r[6] for r in below) + (len(members[path]) - 1) * words,
                      hashlib.sha256(ends.encode()).hexdigest())
    return sorted(rows.values(), key=repr)


def talk(rng, conv):
    """Few different turns, so that many conversations begin alike."""
    return [(conv, t, rng.choice(["user", "assistant"]), rng.choice(["hi", "hi there", "", "a\tb c"]), "x", 1)
            for t in range(rng.choice([1, 1, 2, 3, 6]))]


@pytest.mark.parametrize("run_bytes", [1, 700, 1 << 20])
def test_nodes_match_brute_force(spark, run_bytes):
    rng = random.Random(5)
    turns = [row for conv in range(0, 600, 3) for row in talk(rng, conv)]
    turns += [(c, t, "user", "the same", "x", 1) for c in range(1000, 1150) for t in range(4)]  # many copies
    turns += [(7, t, "user", f"turn {t}", "x", 1) for t in range(300)] + [(8, t, "user", f"turn {t}", "x", 1) for t in range(200)]
    turns += [(20000, None, None, None, None, None), (20000, None, None, None, None, None), (20001, 1, "user", None, None, None),
              (None, 1, "user", "of no conversation", "x", 1), (20002, 5, "user", "é " * 9000, "x", 1)]
    none = [3, 50000, 50001]
    df = spark.createDataFrame(turns, TURNS).repartition(5)
    found = conversation_tree.conversation_tree(df, spark.createDataFrame([(c,) for c in none], "conv_id long"), run_bytes)
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(turns, none)


def test_no_conversations_and_none_with_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    assert conversation_tree.conversation_tree(empty).count() == 0
    only = conversation_tree.conversation_tree(empty, spark.createDataFrame([(2,), (11,), (2,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,11").hexdigest())]


def test_radix_tree_grows_through_all_layouts():
    rng = random.Random(1)
    keys = {bytes(rng.choices(range(256), k=rng.choice([0, 1, 2, 3, 9]))) for _ in range(3000)}
    keys |= {b"long" * 500, b"long" * 499, b"long" * 499 + b"x"}
    tree = RadixTree()
    for key in sorted(keys, key=lambda k: rng.random()):
        tree.insert(key)
    ends = [node for node, _ in tree.walk() if node.end >= 0]
    assert {tree.keys[node.end] for node in ends} == keys and len(ends) == len(keys)
    for node in ends:
        key, at = tree.keys[node.end], tree.root
        while at.stop < len(key):
            at = at.child(key[at.stop])
        assert at is node
    assert tree.root.child(0) is not None and any(node.child(1) is None for node in ends)
