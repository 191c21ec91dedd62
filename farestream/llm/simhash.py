"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint of its word shingles.  Fingerprints that
differ in at most three bits are linked, and linked documents form groups.

The 64 bits are cut into six blocks.  Three differing bits touch at most three
blocks, so close fingerprints agree in three blocks at least (pigeonhole): they
are brought together on each choice of three blocks and then compared bit by
bit.  Equal fingerprints are one node from the start, and fingerprints that meet
in a block yield a spanning tree of their links rather than all pairs.  A meeting
place with more than ``CROWD`` fingerprints is split again on smaller blocks,
where at most 4096 different fingerprints can meet.

A null text, or one without a word, has fingerprint zero and is linked like any
other.  Rows that repeat a ``doc_id`` each get their own row in the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farestream.llm.tables import stored

BITS = 3
CROWD = 16_384


def simhash(text: str | None, width: int = 3) -> int:
    """Unsigned fingerprint: a bit is set if more than half of the shingles' XXH64 have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), 42) for s in shingles], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):  # bounded memory for very long texts
        part = hashes[i : i + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """The fingerprint's 64 bits as a signed long."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(x.as_py(), width) for x in texts], np.uint64).view(np.int64))

    return run(text)


def _masks(blocks: int, within: int = (1 << 64) - 1) -> list[int]:
    """Signed masks that each hide three of the ``blocks`` into which the bits of ``within`` are cut."""
    bits = [i for i in range(64) if within >> i & 1]
    cut = [sum(1 << i for i in bits[len(bits) * k // blocks : len(bits) * (k + 1) // blocks]) for k in range(blocks)]
    return [~sum(hidden) if sum(hidden) >> 63 == 0 else (1 << 64) - 1 - sum(hidden) for hidden in combinations(cut, BITS)]


# Three of six blocks are hidden.  Where that is not enough, the hidden bits are cut
# into eight blocks of four bits, so that at most 2 ** 12 fingerprints can meet.
COARSE = _masks(6)
FINE = [_masks(8, ~m & (1 << 64) - 1) for m in COARSE]
FINE_CROWD = 1 << 13


def _spanning_links(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever differences of at most BITS connect."""
    left, a, b = found, [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            close = np.bitwise_count(left ^ x) <= BITS
            if close.any():
                near, left = left[close], left[~close]
                a.append(np.full(len(near), x))
                b.append(near)
                queue.extend(near)
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def _starts(mask: np.ndarray, met: np.ndarray) -> np.ndarray:
    """Where each place begins in rows sorted by place."""
    return np.flatnonzero(np.append(True, (mask[1:] != mask[:-1]) | (met[1:] != met[:-1]))[: len(mask)])


def _links(mask: np.ndarray, met: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
    """Links between the fingerprints of each place."""
    found, starts = found.view(np.uint64), _starts(mask, met)
    sizes = np.diff(np.append(starts, len(found)))
    place = np.repeat(np.arange(len(sizes)), sizes)
    a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    few = np.flatnonzero(((sizes > 1) & (sizes <= 8))[place])
    for d in range(1, 8):
        i, j = few[:-d], few[d:]
        close = (place[i] == place[j]) & (np.bitwise_count(found[i] ^ found[j]) <= BITS)
        a.append(found[i[close]])
        b.append(found[j[close]])
    for k in np.flatnonzero(sizes > 8):
        x, y = _spanning_links(found[starts[k] : starts[k] + sizes[k]])
        a.append(x)
        b.append(y)
    return _rows(np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64))


def _rows(a: np.ndarray, b: np.ndarray | None = None, mask: np.ndarray | None = None) -> pa.RecordBatch:
    none = lambda kind: pa.nulls(len(a), kind)
    return pa.RecordBatch.from_arrays(
        [pa.array(a), none(pa.int64()) if b is None else pa.array(b), none(pa.int32()) if mask is None else pa.array(mask)],
        names=["a", "b", "mask"],
    )


def _meet(places: DataFrame, crowd: int) -> DataFrame:
    """Links between the fingerprints (``found``) that share a place (``mask``, ``met``).

    The fingerprints of a place with more than ``crowd`` of them are handed on
    unlinked: ``b`` is null and ``mask`` says where they met.  No more than a
    batch and ``crowd`` fingerprints are in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, crowded = [np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)], None
        for batch in batches:
            rows = [np.asarray(batch[c]) for c in ("mask", "met", "found")]
            if crowded:
                more = (rows[0] == crowded[0]) & (rows[1] == crowded[1])
                yield _rows(rows[2][more], mask=rows[0][more])
                rows = [x[~more] for x in rows]
            rows = [np.concatenate(x) for x in zip(rest, rows)]
            if not len(rows[0]):
                continue
            last = _starts(rows[0], rows[1])[-1]
            yield _links(*(x[:last] for x in rows))
            rest, crowded = [x[last:] for x in rows], None
            if len(rest[0]) > crowd:
                crowded = rest[0][0], rest[1][0]
                yield _rows(rest[2], mask=rest[0])
                rest = [x[:0] for x in rest]
        yield _links(*rest)

    return places.repartition("mask", "met").sortWithinPartitions("mask", "met").mapInArrow(run, "a long, b long, mask int")


def links(fingerprints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (``a`` > ``b``) that connect the distinct values of column ``fingerprint`` as
    all pairs with at most three differing bits would."""
    one = fingerprints.select(F.col("fingerprint").alias("found")).distinct()
    places = one.select("found", F.posexplode(F.transform(F.lit(COARSE), F.col("found").bitwiseAND)).alias("mask", "met"))
    first = stored(_meet(places, crowd), "links")

    # Crowded places again: the hidden half is cut into eight blocks of four bits.
    finer = F.lit(FINE)[F.col("mask")]
    again = first.where("b is null").select(
        F.col("a").alias("found"), "mask", F.posexplode(F.transform(finer, F.col("a").bitwiseAND)).alias("fine", "met")
    ).select("found", (F.col("mask") * len(FINE[0]) + F.col("fine")).alias("mask"), "met")
    both = first.where("b is not null").select("a", "b").unionByName(_meet(again, FINE_CROWD).select("a", "b"))
    return both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` of the links (``a`` > ``b``) can reach.

    Every round hangs larger neighbours, then smaller ones, on the smallest node
    next to them, until nothing changes; rounds grow with the logarithm of the
    size of a group.  Each round's links are kept on shared storage.
    """
    edges, before = stored(edges.select("a", "b"), "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a <> b").distinct(), "edges")


def _members(documents: DataFrame, width: int) -> DataFrame:
    """For each document the columns of ``groups``, the ``root`` that stands for its group and
    ``text_hash``, which tells apart rows that repeat a ``doc_id`` with another text."""
    own = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), width).alias("fingerprint"))
    docs = stored(own, "fingerprints")
    firsts = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = components(links(docs)).withColumnRenamed("node", "fingerprint")
    rooted = firsts.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = stored(rooted, "rooted")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return docs.join(rooted.join(smallest, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def groups(documents: DataFrame, width: int = 3) -> DataFrame:
    """For each document its ``fingerprint`` (signed long) and ``component_id``, the
    smallest ``doc_id`` of the documents it is linked to, directly or through others."""
    return _members(documents, width).select("doc_id", "fingerprint", "component_id")


def one_of_each(documents: DataFrame, width: int = 3) -> DataFrame:
    """``documents`` with their own columns, one row for each group: that of the smallest
    ``doc_id``, or of a null one where the group has no other."""
    firsts = _members(documents, width).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    firsts = firsts.groupBy("root", F.col("doc_id").alias("_first")).agg(F.min("text_hash").alias("_hash"))
    firsts = stored(firsts.select("_first", "_hash"), "firsts")
    text_hash = F.xxhash64(documents["text"])
    same = documents["doc_id"].eqNullSafe(firsts["_first"]) & (text_hash == firsts["_hash"])
    own = "_" * max(map(len, documents.columns)) + "hash"  # longer than any column of the documents
    found = documents.join(firsts, same, "left_semi").withColumn(own, F.xxhash64("text"))
    return found.dropDuplicates(["doc_id", own]).drop(own)
