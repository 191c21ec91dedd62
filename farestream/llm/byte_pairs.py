"""Byte-level BPE encoding and decoding that splits long texts over tasks.

The vocabulary's split pattern cuts a text into pre-tokens, which are encoded one
by one.  Texts up to ``CHUNK`` characters are encoded whole.  A longer text is
cut into chunks that overlap, each chunk is pre-tokenised on its own, and the
text is divided where the boundaries found from both sides of an overlap agree.
The pieces between those places are encoded in parallel and their ids joined in
order.  Where an overlap holds no common boundary (one huge pre-token), the
chunks on both sides stay one piece.  The result equals encoding the whole text.

A null or empty text has no ids.  Repeated rows are encoded each on its own.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Split pattern the rank files belong to.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 65_536, 4_096


@lru_cache(maxsize=2)
def encoding(ranks: str):
    """The tokenizer of a rank file: a base64 token and its rank on each line."""
    import tiktoken

    with open(ranks, "rb") as lines:
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks), pat_str=PATTERN, mergeable_ranks=known, special_tokens={})


def ranks_file(ranks: str | None) -> str:
    return ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded(text: Column, ranks: str | None = None) -> Column:
    """Token ids of each text, encoded whole."""
    path = ranks_file(ranks)

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        encode = encoding(path).encode_ordinary
        ids = [np.array(encode(x.as_py() or ""), np.int32) for x in texts]
        starts = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    return run(text)


def decoded(ids: Column, ranks: str | None = None) -> Column:
    """The bytes that the ids stand for, one after another."""
    path = ranks_file(ranks)

    @F.arrow_udf("binary")
    def run(lists: pa.Array) -> pa.Array:
        decode = encoding(path).decode_bytes
        return pa.array([decode(x.values.to_pylist()) if x.is_valid else b"" for x in lists], pa.binary())

    return run(ids)


def boundaries(chunk: str) -> np.ndarray:
    """Where pre-tokens begin after something other than white space.  At those
    places a text can be divided without a change to the pre-tokens on either side."""
    return np.array([m.start() for m in regex.finditer(PATTERN, chunk) if m.start() and not chunk[m.start() - 1].isspace()], np.int64)


def _edges(text: Column, chunk: int, overlap: int) -> Column:
    """Boundaries within the first ``overlap`` characters of a chunk, and within those after
    its first ``chunk`` characters, both counted from the start of the stretch."""

    @F.arrow_udf("head array<int>, tail array<int>")
    def run(texts: pa.Array) -> pa.Array:
        found = [boundaries(x.as_py()) for x in texts]
        within = lambda a: pa.array([x[(x >= a) & (x < a + overlap)] - a for x in found], pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([within(0), within(chunk)], names=["head", "tail"])

    return run(text)


def divide(long_texts: DataFrame, keys: list[str], chunk: int, overlap: int) -> DataFrame:
    """Pieces (``row``, ``piece``, ``part``) of long texts that can be encoded apart."""
    rows = long_texts.select(*keys, "text", F.monotonically_increasing_id().alias("_row"))
    chunks = rows.select(
        *keys, "_row", "text", F.explode(F.sequence(F.lit(0), ((F.length("text") - 1) / chunk).cast("int"))).alias("_n")
    ).select(*keys, "_row", "_n", F.substring("text", F.col("_n") * chunk + 1, F.lit(chunk + overlap)).alias("_text"))
    # Spread the chunks of a text before the costly work.
    chunks = chunks.repartition("_row", "_n").withColumn("_e", _edges(F.col("_text"), chunk, overlap))
    order = Window.partitionBy("_row").orderBy("_n")
    common = F.array_min(F.array_intersect("_e.head", F.lag("_e.tail").over(order)))
    cut = chunks.withColumn("_cut", F.when(F.col("_n") == 0, 0).otherwise(common))
    cut = cut.withColumn("_next", F.lead("_cut").over(order)).withColumn("_piece", F.count("_cut").over(order))
    start = F.coalesce("_cut", F.lit(0))
    own = F.substring("_text", start + 1, chunk + F.coalesce("_next", F.lit(0)) - start)
    return cut.groupBy("_row", "_piece").agg(
        *[F.first(k).alias(k) for k in keys],
        F.concat_ws("", F.transform(F.array_sort(F.collect_list(F.struct("_n", own.alias("own")))), lambda x: x["own"])).alias("_text"),
    )


def encode(documents: DataFrame, keys: list[str], ranks: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """The columns ``keys`` of ``documents`` and ``ids``, the token ids of column ``text``."""
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = documents.where(~is_long).select(*keys, encoded(F.col("text"), ranks).alias("ids"))
    pieces = divide(documents.where(is_long), keys, chunk, overlap).withColumn("ids", encoded(F.col("_text"), ranks))
    joined = pieces.groupBy("_row").agg(
        *[F.first(k).alias(k) for k in keys],
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("_piece", "ids"))), lambda x: x["ids"])).alias("ids"),
    )
    return short.unionByName(joined.drop("_row"))
