"""Source mixes against targets and sums worked out one by one."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

from logmend.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string"


def expected_targets(sizes: list[int], weights: list[int]) -> list[float]:
    """Deal out the budget by weight, cut what is too much and deal that out again."""
    target, spare = [0.0] * len(sizes), float(sum(sizes))
    while spare > 1e-6:
        open_ = [i for i, s in enumerate(sizes) if target[i] < 3 * s]
        share = spare / sum(weights[i] for i in open_)
        for i in open_:
            target[i] += share * weights[i]
        spare = sum(max(0.0, t - 3 * s) for t, s in zip(target, sizes))
        target = [min(t, 3.0 * s) for t, s in zip(target, sizes)]
    return target


def test_mix_meets_the_targets(spark):
    random.seed(4)
    sources = {"a": 300, "b": 4, "c": 60, "é": 1, "z": 40, None: 30}
    rows = [(i, s, " \t".join("w" * random.randint(1, 400)) or None) for i, s in enumerate(s for s, n in sources.items() for _ in range(n))]
    rows += [(5, "a", rows[5][2]), (9000, "a", None), (9001, "a", " \n"), (9002, "c", "x " * 5_000), (None, "z", "one two"), (9003, "0", "")]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found = mixing.mixed(frame).collect()
    assert sorted((r.doc_id or -1, r.source or "", r.size) for r in found) == sorted(
        (i or -1, s or "", len((t or "").split())) for i, s, t in rows)
    names = ["0", "a", "b", "c", "z", "é", None]
    sizes = [sum(len((t or "").split()) for _, s, t in rows if s == n) for n in names]
    for name, size, target in zip(names, sizes, expected_targets(sizes, [1, 2, 3, 1, 2, 3, 1])):
        own = [r for r in found if r.source == name]
        assert all(r.source_size == size and abs(r.target - target) < 1e-6 * sum(sizes) for r in own)
        assert all(0 <= r.copies <= 3 and (r.size or not r.copies) for r in own)
        assert abs(sum(r.size * r.copies for r in own) - target) <= 1
    assert sorted(map(str, mixing.mixed(frame.repartition(7)).collect())) == sorted(map(str, found))
    assert mixing.mixed(frame.limit(0)).count() == 0


def test_nearest_sums_by_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(300):
        sizes = np.unique(rng.integers(1, 40, 4))
        counts = rng.integers(0, 4, len(sizes))
        budget = int(rng.integers(0, 90))
        sums = [int((sizes * p).sum()) for p in product(*(range(c + 1) for c in counts))]
        taken = mixing.nearest_sum(sizes, counts, budget)
        assert (taken <= counts).all()
        assert abs(int((sizes * taken).sum()) - budget) == min(abs(s - budget) for s in sums if s <= 2 * budget)
        assert (mixing.fit(sizes, counts, budget) <= counts).all()
