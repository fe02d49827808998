"""Clusters of embeddings against plain k-means in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from logmend.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, label string"


def expected(vectors: list[tuple[int, list[int]]], k: int, rounds: int) -> list[tuple]:
    name = lambda v: hashlib.sha256(f"1:{v[0]}".encode()).hexdigest()
    centres = [v for _, v in sorted(vectors, key=lambda v: (name(v), v[1]))[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))
    for _ in range(rounds):
        own = [[] for _ in centres]
        for _, v in vectors:
            own[near(v)[1]].append(v)
        centres = [[sum(x) // len(o) for x in zip(*o)] if o else c for o, c in zip(own, centres)]
    found = [(i, *near(v)) for i, v in vectors]
    inertia = [sum(d for _, d, c in found if c == i) for i in range(len(centres))]
    return sorted((i, c, d, inertia[c], sum(inertia), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
                  for i, d, c in found)


def test_clusters_equal_brute_force(spark):
    random.seed(2)
    vector = lambda: [random.choice((-1.0, 0.0, 0.26, 1.5)) * random.random() for _ in range(64)]
    rows = [(i, vector()) for i in range(400)] + [(1000 + i, [0.5] * 64) for i in range(60)]
    rows += [(7, rows[7][1]), (2000, [1e6] * 64)]
    odd = [(3000, None), (3001, [0.0] * 63), (3002, [math.nan] * 64), (3003, [math.inf] * 64), (3004, [None] * 64), (3005, [])]
    frame = spark.createDataFrame([(i, v, "clash") for i, v in rows + odd], SCHEMA)
    found = centroids.clusters(centroids.whole_vectors(frame)).collect()
    whole = [(i, [math.floor(float(np.float32(x)) * 64) for x in v]) for i, v in rows]
    assert sorted(map(tuple, found)) == expected(whole, 16, 3)


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0] * 64, ""), (None, [2.0] * 64, "")], SCHEMA)
    assert {r.distance for r in centroids.clusters(centroids.whole_vectors(frame)).collect()} == {0}
    assert centroids.clusters(centroids.whole_vectors(frame.limit(0))).count() == 0


def test_search_keeps_ties_and_near_misses():
    rng = np.random.default_rng(3)
    for _ in range(200):
        c = rng.integers(-3, 4, (rng.integers(1, 12), 5))
        x = rng.integers(-3, 4, (50, 5))
        distances = ((x[:, None] - c[None]) ** 2).sum(2)
        found, best = centroids.nearest(x, c)
        assert (found == distances.argmin(1)).all() and (best == distances.min(1)).all()
