"""The chain from documents to mixed, encoded training data."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from farestream.llm.tables import stored


def test_encoded_documents_keep_their_place_in_the_mix(spark, tmp_path):
    # Later files are larger, so they are read first; every 40th text is long enough to be encoded in pieces.
    rows = [(1000 - i, "ab " * (30_000 if i % 40 == 7 else 1 + i), "en", "s") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").orderBy("doc_id", ascending=False)
    mixed = stored(docs.repartitionByRange(5, -docs["doc_id"]).sortWithinPartitions("doc_id", ascending=False), "mixed")
    assert len(mixed.inputFiles()) == 5
    found = corpus_pipeline.encode(spark, mixed, str(tmp_path)).orderBy("place").collect()
    assert [(r.place, r.doc_id) for r in found] == [(i, 1000 - i) for i in range(120)]


def test_whole_chain_keeps_to_the_users_columns(spark, sf0001, tmp_path):
    clashing = ["place", "_measures", "_hash", "_file", "ids_"]
    for name in ("documents", "labels"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        extra = {c: F.lit(i) for i, c in enumerate(clashing)} if name == "documents" else {}
        table.withColumns(extra).write.parquet(f"{tmp_path}/full/{name}.parquet")
        table.withColumns(extra).limit(0).write.parquet(f"{tmp_path}/empty/{name}.parquet")
    docs = spark.read.parquet(f"{tmp_path}/full/documents.parquet")
    for stage in (corpus_pipeline.drop_low_quality, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources):
        assert stage(spark, docs, f"{tmp_path}/full").columns == docs.columns
    plain, found = corpus_pipeline.run(spark, sf0001), corpus_pipeline.run(spark, f"{tmp_path}/full")
    rows = lambda df: sorted((r.place, r.doc_id, len(r.ids)) for r in df.collect())
    assert rows(found) == rows(plain) and 0 < found.count() < docs.count()
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
