"""Centroid clustering against a full comparison, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from cohortlake.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def brute_force(rows, clusters, rounds, size):
    kept = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = [kept[i] for i in order[:clusters]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centres)) for i, p in kept.items()}

    for _ in range(rounds):
        nearest = assign()
        for k in range(len(centres)):
            mine = [kept[i] for i, (_, c) in nearest.items() if c == k]
            if mine:
                centres[k] = [sum(column) // len(mine) for column in zip(*mine)]
    return {i: (c, d) for i, (d, c) in assign().items()}, centres


@pytest.mark.parametrize("rounds", [0, 1, 5])
def test_clusters_equal_a_full_comparison(spark, rounds):
    rng = np.random.default_rng(rounds)
    middles = rng.normal(size=(6, 8))
    rows = [(i, (middles[i % 6] + rng.normal(size=8) * rng.choice([0.1, 0.6])).tolist()) for i in range(700)]
    rows += [(700 + i, rows[0][1]) for i in range(60)]  # copies
    rows += [(900, None), (901, []), (902, [1.0] * 7), (903, [float("nan")] * 8), (904, [None] * 8), (905, [float("-inf")] * 8), (906, [0.0] * 8)]
    got = centroids.cluster_vectors(spark.createDataFrame([(*r, "c", "d") for r in rows], SCHEMA), 7, rounds, size=8).collect()
    want, centres = brute_force(rows, 7, rounds, 8)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want and len(got) == len(want)
    total = sum(d for _, d in want.values())
    for r in got:
        assert r.inertia == total and r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.centroid == centres[r.cluster]
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_no_vector_gets_nearer_than_the_loosening():
    rng = np.random.default_rng(3)
    for _ in range(300):
        old = rng.normal(size=(4, 3)) * 3
        new = old + rng.normal(size=(4, 3)) * rng.choice([0.01, 0.5, 4])
        radius = rng.random() * 4
        most = centroids.loosening(old, new, np.full(4, radius))
        directions = rng.normal(size=(500, 3))
        inside = old[0] + directions / np.linalg.norm(directions, axis=1)[:, None] * radius * rng.random((500, 1)) ** 0.2
        nearer = np.linalg.norm(inside[:, None] - old[1:], axis=2) - np.linalg.norm(inside[:, None] - new[1:], axis=2)
        assert nearer.max() <= most[0] + 1e-9
        assert most[0] <= np.linalg.norm(new - old, axis=1)[1:].max() + 1e-9


def test_few_vectors_and_none(spark):
    rows = spark.createDataFrame([(i, [float(i), 0.0], "c", "d") for i in range(3)] + [(None, [9.0, 9.0], "c", "d")], SCHEMA)
    assert {(r.vec_id, r.distance) for r in centroids.cluster_vectors(rows, 5, size=2).collect()} == {(0, 0), (1, 0), (2, 0), (None, 0)}
    assert centroids.cluster_vectors(rows.limit(0), 5, size=2).collect() == []
    assert centroids.cluster_vectors(rows, 5, size=3).collect() == []
