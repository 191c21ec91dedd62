"""Approximate nearest neighbours by counting collisions on random lines.

Every vector is projected on ``LINES`` random lines, and each line keeps its projections
in a sorted array.  Around a query's own projection a window opens on every line, as wide
as a radius asks for; a vector collides with the query on the lines where it lies in the
window.  Vectors that collide on at least ``LEAST`` lines are verified by their distance.
While the k-th nearest verified vector is farther than the radius, the radius grows, and
the windows with it, over the same sorted arrays (virtual rehashing).

A vector at the distance of the radius lies in a window of one standard deviation with
probability 0.68, and in 36 of 64 windows with probability 0.98; nearer ones do more often.
Each of the k nearest is therefore found with that probability or a higher one.

Vectors are dealt to shards of bounded size, and queries are sent to all shards.  Equal
vectors are one query, and only those of them with the smallest ids can be answers, so a
vector that many rows share costs no more than others.

Rows without ``vec_id`` and vectors that are null, empty, all zero or hold a null or
non-finite component take no part.  Only vectors of equal length are compared.  Repeated
rows count once.  Rows with one id but different vectors are queries of their own, each with
ranks from 1, and never answer each other.  Ties go to the smaller ``vec_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farestream.llm.tables import stored

LINES, LEAST = 64, 36
GROWTH = 1.4
SHARD_COMPONENTS = 1 << 20


class Lines:
    """Sorted projections of the vectors ``x`` on random lines."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        self.ids, self.x = ids, x
        self.directions = np.random.default_rng(0).standard_normal((x.shape[1], LINES))
        at = (x @ self.directions).T
        self.order = np.argsort(at, axis=1)
        self.sorted = np.take_along_axis(at, self.order, axis=1)
        self.smallest = max(float(np.ptp(self.sorted, axis=1).max()), float(np.abs(at).max())) * 1e-6 or 1.0

    def near(self, q: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, or of all if there are fewer."""
        centre = q @ self.directions
        places = np.array([s.searchsorted(c) for s, c in zip(self.sorted, centre)])
        # Begin where a typical window holds some sixteenth of the vectors: narrower ones save little.
        n, lines = len(self.ids), np.arange(LINES)
        gaps = [np.abs(self.sorted[lines, np.clip(places + d, 0, n - 1)] - centre) for d in (-k - n // 32, k + n // 32)]
        radius = max(float(np.median(np.minimum(*gaps))), self.smallest)
        low, high, met = places.copy(), places.copy(), np.zeros(n, np.int64)
        rows, distances = np.zeros(0, np.int64), np.zeros(0)
        while True:
            fresh = []
            for line in range(LINES):
                s, order = self.sorted[line], self.order[line]
                a, b = s.searchsorted(centre[line] - radius), s.searchsorted(centre[line] + radius, side="right")
                fresh += [order[a : low[line]], order[high[line] : b]]
                low[line], high[line] = min(a, low[line]), max(b, high[line])
            before = met >= LEAST
            met += np.bincount(np.concatenate(fresh), minlength=n)
            new = np.flatnonzero((met >= LEAST) & ~before)
            rows = np.concatenate([rows, new])
            distances = np.concatenate([distances, np.sqrt(((self.x[new] - q) ** 2).sum(axis=1))])
            best = np.lexsort((self.ids[rows], distances))[:k]
            rows, distances = rows[best], distances[best]
            if len(rows) == min(k, n) and (distances[-1] <= radius or (low == 0).all() and (high == n).all()):
                return self.ids[rows], distances
            radius *= GROWTH
            if len(rows) == k:
                radius = min(radius, float(distances[-1]))


def _search(k: int):
    """Answers to the queries of each shard; its vectors come first, then the queries."""

    def matrix(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        x = np.concatenate([np.asarray(b["x"].flatten(), np.float64) for b in batches])
        ids = np.concatenate([np.asarray(b["vec_id"]) for b in batches])
        return ids, x.reshape(len(ids), -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, lines, of = [], None, None
        for batch in batches:
            keys = np.stack([np.asarray(batch[c], np.int64) for c in ("width", "shard", "asks")], axis=1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for a, b in zip(starts[:-1], starts[1:]):
                if a == b:
                    continue
                part, (*here, asks) = batch.slice(a, b - a), keys[a]
                if here != of:
                    held, lines, of = [], None, here
                if not asks:
                    held.append(part)
                elif held or lines:
                    if held:
                        lines, held = Lines(*matrix(held)), []
                    for query, x in zip(*matrix([part])):
                        ids, distances = lines.near(x, k)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(distances)], names=["asked", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, k: int = 10, every: int = 100, shard_components: int = SHARD_COMPONENTS) -> DataFrame:
    """The ``k`` nearest vectors found for every vector whose ``vec_id`` is divisible by
    ``every``: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance."""
    x = F.col("x")
    finite = F.forall(x, lambda v: F.coalesce((F.abs(v) < float("inf")) & ~F.isnan(v), F.lit(False)))
    usable = vectors.select("vec_id", F.col("embedding").alias("x")).where(F.col("vec_id").isNotNull() & finite & F.exists(x, lambda v: v != 0))
    # Of equal vectors, all but the k + 1 with the smallest ids are behind k others for every query.
    copies = Window.partitionBy("x").orderBy("vec_id")
    firsts = usable.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    points = stored(firsts.select("vec_id", "x", F.size("x").alias("width")), "points")
    shards = (points.agg(F.sum("width")).first()[0] or 0) // shard_components + 1

    queries = stored(usable.where(F.col("vec_id") % every == 0).distinct(), "queries")
    asked = queries.select("x").distinct()
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    visits = points.select("width", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.lit(0).alias("asks"), "vec_id", "x").unionByName(
        asked.select(F.size("x").alias("width"), everywhere.alias("shard"), F.lit(1).alias("asks"), F.xxhash64("x").alias("vec_id"), "x")
    )
    visits = visits.repartition(shards, "width", "shard").sortWithinPartitions("width", "shard", "asks")
    found = visits.mapInArrow(_search(k + 1), "asked long, vec_id long, score double")
    best = Window.partitionBy("asked").orderBy("score", "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)

    answers = queries.select(F.col("vec_id").alias("query_id"), F.xxhash64("x").alias("asked")).join(found, "asked").where("vec_id <> query_id")
    own = Window.partitionBy("query_id", "asked").orderBy("place")
    return answers.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
