"""Clusters by lookup tables against distances computed one by one."""

from __future__ import annotations

import hashlib
import random

import pytest

from gravtab.llm import centroid_clustering


def expected(rows: list[tuple], clusters: int, rounds: int) -> list[tuple]:
    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def nearest(vector):
        return min(range(len(centres)), key=lambda i: (distance(vector, centres[i]), i))

    hashed = sorted((hashlib.sha256(f"2:{key}".encode()).hexdigest(), vector) for key, vector in rows)
    centres = [vector for _, vector in hashed[:clusters]]
    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, vector in rows:
            members[nearest(vector)].append(vector)
        centres = [[sum(xs) // len(xs) for xs in zip(*own)] if own else centre
                   for own, centre in zip(members, centres)]
    return sorted((key, nearest(vector), distance(vector, centres[nearest(vector)]), centres[nearest(vector)])
                  for key, vector in rows)


@pytest.mark.parametrize("n, spread", [(300, 40), (60, 1), (3, 1000)])
def test_clusters_equal_direct_distances(spark, n, spread):
    """Ties (few distinct vectors), fewer rows than clusters, repeated rows."""
    chance = random.Random(n)
    rows = [(i, [chance.randint(-spread, spread) for _ in range(5)]) for i in range(n)]
    rows += rows[:2]
    vectors = spark.createDataFrame(rows, "item bigint, vector array<bigint>").repartition(3)
    found = centroid_clustering.cluster_vectors(vectors, "item", clusters=7, rounds=3).collect()
    assert sorted((r.item, r.cluster, r.distance, r.centroid) for r in found) == expected(rows, 7, 3)
    inertia = {}
    for r in found:
        inertia[r.cluster] = inertia.get(r.cluster, 0) + r.distance
    assert all(r.cluster_inertia == inertia[r.cluster] and r.inertia == sum(inertia.values()) for r in found)


def test_vectors_that_take_part(spark, tmp_path):
    good = [0.5] * 64
    rows = [(1, good, "a"), (2, None, "b"), (3, [], "c"), (4, good[:-1], "d"), (5, [None] + good[1:], "e"),
            (6, [float("nan")] + good[1:], None), (7, [float("-inf")] + good[1:], "g"), (8, [-0.001] * 64, "h"),
            (None, good, "i")]
    path = tmp_path / "embeddings.parquet"
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, cluster string").write.parquet(str(path))
    found = centroid_clustering.embedding_clusters(spark, str(tmp_path)).collect()
    assert {r.vec_id for r in found} == {1, 8, None}
    assert {r.centroid_sha256 for r in found} == {
        hashlib.sha256(",".join([str(x)] * 64).encode()).hexdigest() for x in (128, -1)}


def test_no_vectors(spark):
    vectors = spark.createDataFrame([], "item string, vector array<bigint>")
    assert centroid_clustering.cluster_vectors(vectors, "item").collect() == []


def test_components_out_of_range_are_an_error(spark):
    rows = spark.createDataFrame([([1e30],)], "embedding array<double>")
    with pytest.raises(Exception, match="larger than"):
        rows.select(centroid_clustering.whole_components("embedding")).collect()
