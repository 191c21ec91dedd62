"""From raw documents to mixed, encoded training data.

``STAGES`` are applied in order.  Each takes the documents that its predecessor kept,
and the folder with the reviewers' labels; all but the last return documents with
their own columns.  ``run`` keeps every stage's result as a Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farestream.llm import byte_pairs, fertility, mixing, queries, simhash, toxicity
from farestream.llm.tables import read, stored, with_position


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic."""
    chain = queries.toxicity_chain(spark, data_dir)
    return docs.where(toxicity.probabilities(F.col("text"), chain)["toxic"] < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the basic rules and lie inside their script's tokenizer bands."""
    return docs.where(fertility.kept(fertility.measures(F.col("text"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest ``doc_id``."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents in the order of the mix."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and its ``place`` in the mix, which is the order the documents were stored in."""
    keys = ["doc_id", "lang", "source"]
    return byte_pairs.encode(with_position(docs.select(*keys, "text"), "place"), [*keys, "place"])


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
