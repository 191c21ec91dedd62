"""Approximate nearest neighbours against all distances, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from farestream.llm import collisions, queries
from farestream.llm.tables import read

SCHEMA = "vec_id long, embedding array<float>, x int"


def all_nearest(rows: list[tuple], k: int, every: int) -> dict[int, list[tuple[int, float]]]:
    """By id of a query, ids and distances of its k nearest, for rows of one length."""
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)
    found = {}
    for i in np.flatnonzero(ids % every == 0):
        distances = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, distances)) if j != i][:k]
        found[int(ids[i])] = [(int(ids[j]), float(distances[j])) for j in order]
    return found


def by_query(df) -> dict[int, list[tuple[int, float]]]:
    found: dict = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def recall(found: dict, expected: dict) -> float:
    assert found.keys() == expected.keys()
    assert all(len(found[q]) == len(expected[q]) for q in expected)
    return sum(len({v for v, _ in found[q]} & {v for v, _ in expected[q]}) for q in expected) / sum(map(len, expected.values()))


@pytest.mark.parametrize("shard_components", [1 << 20, 16 * 500])
def test_most_of_the_nearest_are_found(spark, shard_components):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 16)) * 3
    x = (centres[draw.integers(0, 40, 3000)] + draw.normal(size=(3000, 16))).astype(np.float32)
    x[1000:2000] = x[7]  # one vector on a third of the rows
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    found = by_query(collisions.nearest(spark.createDataFrame(rows, SCHEMA), every=20, shard_components=shard_components))
    expected = all_nearest(rows, 10, 20)
    assert recall(found, expected) >= 0.95
    assert found[1000] == expected[1000] and found[1980] == expected[1980]
    distance = {(i, j): float(np.sqrt(((x[i].astype(float) - x[j].astype(float)) ** 2).sum())) for i in found for j, _ in found[i]}
    assert all(score == pytest.approx(distance[i, j], rel=1e-12) for i in found for j, score in found[i])


def test_unusable_vectors_take_no_part(spark):
    odd = [(0, None), (100, []), (200, [0.0, 0.0]), (300, [1.0, None]), (400, [float("nan"), 1.0]), (500, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    good = [(600, [1.0, 2.0]), (1, [1.0, 3.0]), (2, [2.0, 2.0]), (2, [2.0, 2.0]), (3, [9.0, 9.0]), (700, [1.0]), (4, [-0.0, 1.0])]
    found = by_query(collisions.nearest(spark.createDataFrame([(i, v, 0) for i, v in odd + good], SCHEMA)))
    assert {q: [v for v, _ in near] for q, near in found.items()} == {600: [1, 2, 4, 3]}


def test_no_vectors_no_rows(spark):
    assert collisions.nearest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_recall_on_the_embeddings_table(spark, sf01):
    rows = [(r.vec_id, r.embedding) for r in read(spark, sf01, "embeddings").collect()]
    assert recall(by_query(queries.near_vectors(spark, sf01)), all_nearest(rows, 10, 100)) >= 0.9
