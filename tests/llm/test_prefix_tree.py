"""The tree of shared beginnings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from logmend.llm.prefix_tree import ordered_turns, prefix_tree, subtree_totals
from logmend.operators.running import SUM, running
from pyspark.sql import functions as F

TURNS = "conv_id long, turn long, role string, text string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return {(min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), *totals[n],
             hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n in members}


def tree_of(spark, rows):
    frame = spark.createDataFrame(rows, TURNS)
    return [tuple(r) for r in prefix_tree(ordered_turns(frame), frame).collect()]


def test_tree_equals_brute_force(spark):
    random.seed(5)
    # Made-up turns of few kinds, so that beginnings are shared at every depth.
    chats = {i: [(random.choice("ua"), random.choice(["", "é", "hello", "x" * 50])) for _ in range(random.choice((1, 2, 3, 9)))]
             for i in range(0, 300, 2)}
    long = [("u", str(i)) for i in range(90)]
    chats |= {1: long, 3: long[:60], 5: long[:60] + [("a", "other")], 7: long, 9: [("u", "hello")] * 5}
    rows = [(c, t, *turn) for c, turns in chats.items() for t, turn in enumerate(turns)]
    random.shuffle(rows)
    found = tree_of(spark, rows)
    assert len(found) == len(set(found)) and set(found) == expected(chats)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 2, "u", "b"), (1, 2, "u", "b"), (2, 5, "", ""), (None, 1, "u", "lost"), (3, 1, "u", "b"), (3, 1, "a", "c")]
    assert set(tree_of(spark, rows)) == expected({1: [("", ""), ("u", "b"), ("u", "b")], 2: [("", "")], 3: [("a", "c"), ("u", "b")]})
    assert tree_of(spark, []) == []


def test_conversations_without_turns_belong_to_the_root(spark):
    turns = ordered_turns(spark.createDataFrame([(4, 1, "u", "b")], TURNS))
    found = prefix_tree(turns, spark.createDataFrame([(4,), (2,), (9,), (None,)], "conv_id long")).collect()
    assert {tuple(r) for r in found} == expected({4: [("u", "b")], 2: [], 9: []})


@pytest.mark.parametrize("shape", ["chain", "star", "random", "comb"])
def test_contraction_of_uneven_trees(spark, shape):
    random.seed(1)
    up = {0: None}
    for i in range(1, 200):
        up[i] = {"chain": i - 1, "star": 0, "random": random.randrange(i), "comb": i - 1 if i % 2 else max(0, i - 2)}[shape]
    depth = {0: 0}
    for i in range(1, 200):
        depth[i] = depth[up[i]] + 1
    kids = [list(up.values()).count(i) for i in range(200)]
    frame = spark.createDataFrame([(i, p, depth[i], depth[i] - 1, kids[i], i, 1) for i, p in up.items()],
                                  "id long, parent long, depth long, parent_depth long, kids long, v long, n long")
    want = {i: [i, 1] for i in up}
    for i in reversed(range(1, 200)):
        want[up[i]] = [a + b for a, b in zip(want[up[i]], want[i])]
    assert {r.id: [r.v, r.n] for r in subtree_totals(frame, ["v", "n"]).collect()} == want


def test_running_totals_of_a_group_over_many_ranges(spark):
    rows = [("hot", i, i % 7) for i in range(3000)] + [(None, i, 1) for i in range(50)] + [("x", 4, 2)]
    frame = spark.createDataFrame(random.sample(rows, len(rows)), "g string, i long, v long")
    # Small ranges stay apart.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = running(frame, ["g"], ["i"], {"s": (SUM, F.col("v"))}).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want, total = {}, defaultdict(int)
    for g, i, v in rows:
        total[g] += v
        want[g, i] = total[g]
    assert {(r.g, r.i): r.s for r in found} == want and len(found) == len(rows)
