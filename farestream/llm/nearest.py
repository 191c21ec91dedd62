"""Exact top-k search by inner product with a KD-tree for each shard of vectors.

Vectors are dealt to shards of bounded size.  Each shard is cut at medians into
leaves with tight bounding boxes.  For a query, a box bounds the inner product of
all vectors inside, so leaves are visited best bound first and the search ends
when no bound reaches the k-th best score so far.  Queries are first answered in
their own shard; the k-th score found there goes along to all other shards.

Components are taken times ``scale`` and rounded down, and scores are whole
numbers (exact below 2 ** 53).  Vectors that are null or empty, or hold a null or
non-finite component, take no part.  Only vectors of equal length are compared.
Ties go to the smaller ``vec_id``; rows that repeat a query's id are not its answers.

Equal rows count once, as queries and as answers.  Rows with one id but different
vectors are queries of their own, each with its own ranks from 1, and each may be an
answer to others.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farestream.llm.tables import stored

SHARD_ROWS, LEAF_ROWS = 16_384, 256
NONE = np.iinfo(np.int64).min


class Tree:
    """Leaves of a shard: ``x`` and ``ids`` ordered by leaf, ``starts`` and the boxes of each."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, leaf_rows: int = LEAF_ROWS):
        leaves, todo = [], [np.arange(len(x))]
        while todo:
            rows = todo.pop()
            widths = np.ptp(x[rows], axis=0)
            if len(rows) <= leaf_rows or not widths.any():
                leaves += np.split(rows, range(leaf_rows, len(rows), leaf_rows))
                continue
            half = len(rows) // 2
            cut = rows[np.argpartition(x[rows, widths.argmax()], half)]
            todo += [cut[:half], cut[half:]]
        order = np.concatenate(leaves)
        self.starts = np.concatenate([[0], np.cumsum([len(r) for r in leaves])])
        self.x, self.ids = x[order], ids[order]
        self.sorted_ids = np.sort(ids)
        self.low = np.minimum.reduceat(self.x, self.starts[:-1])
        self.high = np.maximum.reduceat(self.x, self.starts[:-1])

    def search(self, ids: np.ndarray, q: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers into ``sorted_ids`` and scores of the ``k`` best for each query, of those
        that reach the score ``least``; missing ones have score NONE."""
        bound = np.maximum(q, 0) @ self.high.T + np.minimum(q, 0) @ self.low.T
        visit, n = np.argsort(-bound, axis=1, kind="stable"), len(self.x)
        # One number holds score and rank of the id: larger is better, ties go to the smaller id.
        rank = n - 1 - np.searchsorted(self.sorted_ids, self.ids)
        best, reach = np.full((len(q), k), NONE), least.astype(np.float64)
        for turn in range(visit.shape[1]):
            leaf = visit[:, turn]
            active = np.flatnonzero(bound[np.arange(len(q)), leaf] >= reach)
            if not len(active):
                break
            for one in np.unique(leaf[active]):
                rows, own = active[leaf[active] == one], slice(self.starts[one], self.starts[one + 1])
                score = np.rint(q[rows] @ self.x[own].T).astype(np.int64)
                both = np.where(self.ids[own] == ids[rows, None], NONE, score * n + rank[own])
                both = np.concatenate([best[rows], both], axis=1)
                best[rows] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
                worst = best[rows].min(axis=1)
                reach[rows] = np.maximum(reach[rows], np.where(worst == NONE, -np.inf, worst // n))
        return n - 1 - best % n, np.where((best == NONE) | (best // n < least[:, None]), NONE, best // n)


def whole_components(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null for a vector that takes no part."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(v))
    return F.when(usable, F.transform(vector, lambda v: F.floor(v.cast("double") * scale).cast("double")))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return np.asarray(vectors.flatten()).reshape(-1, width)


def distinct_rows(ids: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows without repeats of both id and vector.  ``ids`` are sorted."""
    again = np.concatenate([[False], ids[1:] == ids[:-1]])
    keep, seen = np.ones(len(ids), bool), set()
    for row in np.flatnonzero(again | np.append(again[1:], False)):
        key = (ids[row], x[row].tobytes())
        keep[row] = key not in seen
        seen.add(key)
    return (ids, x) if keep.all() else (ids[keep], x[keep])


def _plant(k: int, every: int):
    """From vectors sorted by width and shard, the tree of each shard and its queries."""

    def rows(held: list[pa.RecordBatch], width: int, shard: int) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        ids, x = distinct_rows(table["vec_id"].to_numpy(), _matrix(table["x"].combine_chunks(), width))
        tree, asked = Tree(ids, x), ids % every == 0
        found = [(0, tree)]
        if asked.any():
            scores = tree.search(ids[asked], x[asked], k, np.full(asked.sum(), -np.inf))[1]
            least = np.where((scores == NONE).any(axis=1), -np.inf, scores.min(axis=1))
            # All rows of an id are in one shard, so their numbers tell its queries apart.
            variant = np.arange(asked.sum()) - np.searchsorted(ids[asked], ids[asked])
            found.append((1, (ids[asked], variant, x[asked], least)))
        for kind, what in found:
            yield pa.RecordBatch.from_pydict(
                {"width": [width], "shard": [shard], "home": [shard], "kind": [kind], "data": [pickle.dumps(what, protocol=5)]},
                schema=pa.schema([("width", pa.int32()), ("shard", pa.int64()), ("home", pa.int64()), ("kind", pa.int32()), ("data", pa.binary())]),
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, of = [], None
        for batch in batches:
            keys = np.stack([np.asarray(batch["width"]), np.asarray(batch["shard"])], axis=1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for a, b in zip(starts[:-1], starts[1:]):
                if a < b:
                    if held and of != tuple(keys[a]):
                        yield from rows(held, *map(int, of))
                        held = []
                    held.append(batch.slice(a, b - a))
                    of = tuple(keys[a])
        if held:
            yield from rows(held, *map(int, of))

    return run


def _search(k: int):
    """From rows sorted by width, shard and kind, the answers of each shard's tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, of = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                here, what = (batch["width"][row].as_py(), batch["shard"][row].as_py()), pickle.loads(batch["data"][row].as_py())
                if batch["kind"][row].as_py() == 0:
                    tree, of = what, here
                elif of == here:
                    ids, variant, q, least = what
                    at, score = tree.search(ids, q, k, least)
                    found = score != NONE
                    each = lambda values: pa.array(np.repeat(values, found.sum(axis=1)))
                    yield pa.RecordBatch.from_arrays(
                        [each(ids), each(np.full(len(ids), here[0], np.int32)), each(variant), pa.array(tree.sorted_ids[at[found]]), pa.array(score[found])],
                        names=["query_id", "width", "variant", "vec_id", "score"],
                    )

    return run


def top_k(vectors: DataFrame, k: int = 20, every: int = 20, scale: int = 64, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every vector whose ``vec_id`` is
    divisible by ``every``: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``."""
    usable = vectors.select("vec_id", whole_components(F.col("embedding"), scale).alias("x")).dropna()
    shards = usable.count() // shard_rows + 1
    dealt = usable.select("vec_id", "x", F.size("x").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"))
    dealt = dealt.repartition(shards, "width", "shard").sortWithinPartitions("width", "shard", "vec_id")
    planted = stored(dealt.mapInArrow(_plant(k, every), "width int, shard long, home long, kind int, data binary"), "trees")

    # A block of queries visits every shard; a task holds one tree and one block at a time.
    everywhere = planted.where("kind = 1").withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    visits = planted.where("kind = 0").unionByName(everywhere)
    visits = visits.repartition(shards, "width", "shard").sortWithinPartitions("width", "shard", "kind", "home")
    found = visits.mapInArrow(_search(k), "query_id long, width int, variant long, vec_id long, score long")
    best = Window.partitionBy("query_id", "width", "variant").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
