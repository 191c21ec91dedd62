"""The text, page and vector jobs over a folder of tables.

Each function takes ``(spark, data_dir)``, applies an operator to every row of its
table and returns one row for each document, page or answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farestream.llm import byte_pairs, collisions, fertility, mixing, nearest, periodic_runs, simhash, token_planes, toxicity, word_languages, wrappers
from farestream.llm.tables import read
from farestream.session import run_folder

# Reviewers' judgements, in the order in which the chain predicts them.
CATEGORIES = ["low_quality", "toxic"]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return wrappers.extract(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix that lifts small sources."""
    return mixing.mix(read(spark, data_dir, "documents"))


def toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.Chain:
    """The classifier chain fitted on the reviewed documents of a folder."""
    labels = read(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return toxicity.train(read(spark, data_dir, "documents"), labels, CATEGORIES)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category probabilities of every document, and whether it is toxic."""
    chain = toxicity_chain(spark, data_dir)
    scored = read(spark, data_dir, "documents").select("doc_id", toxicity.probabilities(F.col("text"), chain).alias("p"))
    return scored.select("doc_id", *[F.col(f"p.{c}").alias(f"p_{c}") for c in CATEGORIES], (F.col("p.toxic") >= 0.5).alias("toxic"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards of token ids, and read every document's ids back."""
    path = run_folder(spark, "token_planes") + "/shards"
    token_planes.write(read(spark, data_dir, "documents"), path)
    return token_planes.read(spark, path)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, line and tokenizer measures of every document, and whether it is kept."""
    m = F.col("m")
    measured = read(spark, data_dir, "documents").select("doc_id", fertility.measures(F.col("text")).alias("m"))
    return measured.select("doc_id", "m.*", fertility.base_failed(m).alias("base_failed"), fertility.kept(m).alias("kept"))


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text decoded from them."""
    encoded = byte_pairs.encode(read(spark, data_dir, "documents"), ["doc_id"])
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decoded(F.col("ids")), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.groups(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.  A quarter of the documents is held out of training."""
    documents = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    field = word_languages.train(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), word_languages.document_language(F.col("text"), field).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return nearest.top_k(read(spark, data_dir, "embeddings"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector among all others."""
    return collisions.nearest(read(spark, data_dir, "embeddings"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, the run that repeats most often, and digests
    of all runs and of the text collapsed to one period of each."""
    found = documents.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("f")).select("doc_id", "f.*")

    def better(best: Column, run: Column) -> Column:
        # length / period compared without rounding; the earlier run wins a tie.
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    most = F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), better)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("m"), listed.alias("listed"), "collapsed").select(
        "doc_id", "n_runs", "m.start", "m.length", "m.period",
        F.expr("1000 * m.length div m.period").alias("exponent_milli"),
        F.sha2(F.col("listed").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
