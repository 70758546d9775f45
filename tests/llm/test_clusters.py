"""Clusters around centroids against a brute-force version. All vectors are made up for the tests."""

from hashlib import sha256

import numpy as np
import pytest

from quarry.llm.clusters import VantageTree, cluster_vectors, first_centroids, squared, whole_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string, v string"


def expected(rows, k, rounds):
    """Plain Lloyd rounds over Python integers."""
    first = sorted(rows, key=lambda r: (sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [r[1] for r in first[:k]]
    away = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c, strict=True))
    nearest = lambda v: min((away(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in rows:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    return sorted(((i, *reversed(nearest(v))) for i, v in rows), key=str), centroids


@pytest.mark.parametrize("k", [1, 5, 12, 400])
def test_clusters_equal_plain_rounds(spark, k):
    draw = np.random.default_rng(k)
    points = (draw.integers(-6, 7, (300, 3)) / 4).tolist()  # few places, so many ties and repeats
    rows = [(i, p, "a", "b") for i, p in enumerate(points)] + [(7, points[7], None, None), (None, [0.3, -0.3, 9.0], None, None)]
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 2.0]), (903, [1.0, float("nan"), 2.0]), (904, [float("inf")] * 3), (905, [])]
    table = spark.createDataFrame([*rows, *((*o, None, None) for o in odd)], SCHEMA).repartition(4)
    vectors = whole_vectors(table, 3, 16)
    found, centroids = cluster_vectors(vectors, first_centroids(vectors, k), rounds=4)
    whole = [(r[0], [int(np.floor(16 * x)) for x in r[1]]) for r in rows]
    wanted, places = expected(whole, k, 4)
    assert sorted(map(tuple, found.collect()), key=str) == wanted
    assert centroids.tolist() == places


def test_no_vectors_give_no_clusters(spark):
    vectors = whole_vectors(spark.createDataFrame([(1, None, None, None)], SCHEMA), 3, 16)
    found, centroids = cluster_vectors(vectors, first_centroids(vectors, 8))
    assert found.collect() == [] and len(centroids) == 0


def test_tree_finds_the_smallest_number_of_equally_near_centroids_at_any_size():
    draw = np.random.default_rng(3)
    for most in (3, 1 << 26):
        centroids, vectors = draw.integers(-most, most, (90, 5)), draw.integers(-most, most, (500, 5))
        centroids[60:80] = centroids[:20]
        number, distance = VantageTree(centroids).search(vectors)
        all_distances = squared(vectors, centroids)
        assert (number == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()
