"""Token ids of a corpus in a compact binary format.

A shard holds the ids of consecutive documents.  Its ids are cut into blocks of
``BLOCK``; each block is transposed into four byte planes (first the lowest byte
of every id, and so on), each plane is compressed with zstandard, and an index
says where every block's planes begin.  High planes are nearly constant and all
but vanish.  Any stretch of ids is read by unpacking only the blocks it touches.

Layout of a shard, all numbers little-endian unsigned 64-bit integers unless noted:

    b"TPL1" | planes of all blocks | index: 4 sizes in bytes for each block
    | lengths in ids of the documents | ids | documents | block size

Shards are rows of a Parquet table, since that is what executors can write to any
shared store.  They come in ascending ``doc_id`` order; no document is divided.
A null or empty text has only the end id.  Rows with equal ``doc_id`` follow each other.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farestream.llm.tables import stored
from farestream.llm.words import WordIds, pieces, spread, split_words

MAGIC, PLANES = b"TPL1", 4
BLOCK = 65_536
SHARD_IDS = 1 << 21
SHARDS = "part int, shard int, first_doc long, n_ids long, n_docs long, doc_ids array<long>, data binary"


def pack(ids: np.ndarray, lengths: np.ndarray, block: int = BLOCK) -> bytes:
    """A shard of ``ids``, whose documents have ``lengths``."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    ids, planes = ids.astype("<u4"), []
    for i in range(0, len(ids), block):
        bytes_of = ids[i : i + block].view(np.uint8).reshape(-1, PLANES)
        planes += [squeeze(np.ascontiguousarray(bytes_of[:, k])) for k in range(PLANES)]
    numbers = [*map(len, planes), *lengths, len(ids), len(lengths), block]
    return b"".join([MAGIC, *planes, np.array(numbers, "<u8").tobytes()])


class Shard:
    """Reads a packed shard without unpacking more than is asked for."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a shard of token planes")
        self.data = memoryview(data)
        self.n_ids, n_docs, self.block = map(int, np.frombuffer(self.data[-24:], "<u8"))
        blocks = -(-self.n_ids // self.block)
        numbers = np.frombuffer(self.data[len(data) - 24 - 8 * (n_docs + PLANES * blocks) : -24], "<u8").astype(np.int64)
        self.planes = 4 + np.concatenate([[0], np.cumsum(numbers[: PLANES * blocks])])
        self.lengths = numbers[PLANES * blocks :]

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        stop = self.n_ids if stop is None else min(stop, self.n_ids)
        if start >= stop:
            return np.zeros(0, np.uint32)
        found, expand = [], zstandard.ZstdDecompressor().decompress
        for b in range(start // self.block, -(-stop // self.block)):
            at = self.planes[PLANES * b : PLANES * (b + 1) + 1]
            planes = [np.frombuffer(expand(self.data[x:y]), np.uint8) for x, y in zip(at[:-1], at[1:])]
            found.append(np.stack(planes, axis=1).reshape(-1).view("<u4"))
        skip = start // self.block * self.block
        return np.concatenate(found)[start - skip : stop - skip]


# Letters that remain one letter each when texts are normalised.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN = re.compile(f"{_LETTER}+")


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """Ids of words under a vocabulary that drops white space between words."""
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Byte-level vocabularies write a byte that is no printable Latin-1 character as one from 256 on.
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    as_text = dict(zip((b for b in range(256) if b not in shown), range(256, 512)))

    def encode(words: list[str]) -> list[list[int]]:
        # A word of Latin-1 letters is one unit of the model once in lower case: no need to normalise and split it.
        plain = [bool(_PLAIN.fullmatch(w)) for w in words]
        words = [w.lower() if p else w for w, p in zip(words, plain)]
        rest = iter(tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        model = tokenizer.model.tokenize
        return [
            [t.id for t in model(w if w.isascii() else w.encode().decode("latin-1").translate(as_text))] if p else next(rest).ids
            for w, p in zip(words, plain)
        ]

    return WordIds(encode)


def encode(texts: pa.Array, vocabulary: str, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of pieces of ``texts``, each text closed by ``end_id``, and the texts' lengths."""
    for piece in pieces(texts):
        # A space between such a letter and a full stop or comma changes no token, and leaves fewer distinct words.
        words = split_words(pc.replace_substring_regex(piece, rf"({_LETTER})([.,])", r"\1 \2"))
        ids, at = spread(*word_ids(vocabulary).of(words.distinct), words.numbers)
        starts = at[words.starts]
        yield np.insert(ids, starts[1:], end_id).astype(np.uint32), np.diff(starts) + 1


def write(documents: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 2, shard_ids: int = SHARD_IDS) -> None:
    """Encode column ``text`` and write the shards to the Parquet table ``path``.

    ``vocabulary`` is a tokenizers file whose split pattern ends a token at white
    space and drops it.  A shard is closed once it holds ``shard_ids`` ids."""
    file = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, shard, held = TaskContext.get().partitionId(), 0, []

        def close() -> pa.RecordBatch:
            nonlocal shard, held
            docs, ids, lengths = (np.concatenate(x) for x in zip(*held))
            row = {"part": part, "shard": shard, "first_doc": int(docs[0]), "n_ids": len(ids), "n_docs": len(docs), "doc_ids": docs, "data": pack(ids, lengths)}
            shard, held = shard + 1, []
            return pa.RecordBatch.from_pydict({k: [v] for k, v in row.items()}, schema=KIND)

        for batch in batches:
            docs, done = np.asarray(pc.fill_null(batch["doc_id"], NO_DOC)), 0
            for ids, lengths in encode(batch["text"], file, end_id):
                held.append((docs[done : done + len(lengths)], ids, lengths))
                done += len(lengths)
                if sum(len(x[1]) for x in held) >= shard_ids:
                    yield close()
        if held:
            yield close()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SHARDS).write.parquet(path)


# Stands for a null doc_id, which sorts first.
NO_DOC = -(1 << 63)
KIND = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("first_doc", pa.int64()), ("n_ids", pa.int64()),
    ("n_docs", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("data", pa.binary()),
])


def read(spark: SparkSession, path: str) -> DataFrame:
    """For each document of the shards under ``path``: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and the unsigned ``ids_crc32`` of its ids."""
    shards = spark.read.schema(SHARDS).parquet(path)
    # Running totals over parts (one row for each writing task), then over the shards of a part.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    sizes = shards.select("part", "shard", "n_ids").join(parts, "part")
    earlier = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "shard", (F.col("before") + F.coalesce(F.sum("n_ids").over(earlier), F.lit(0))).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                shard = Shard(batch["data"][k].as_py())
                ends = np.cumsum(shard.lengths)
                ids, docs = shard.ids(), np.asarray(batch["doc_ids"][k].values)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - shard.lengths, ends)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs, mask=docs == NO_DOC), pa.array(ends - shard.lengths + batch["before"][k].as_py()),
                    pa.array(shard.lengths), pa.array(sums, pa.int64()),
                ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row for each shard of millions of ids: a hundred million rows would hold 10 ** 14 ids.
    placed = shards.select("part", "shard", "doc_ids", "data").join(stored(starts, "starts"), ["part", "shard"])
    return placed.select("doc_ids", "data", "before").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
