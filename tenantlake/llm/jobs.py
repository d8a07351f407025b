"""Ready-made corpus jobs: each takes a session and a data folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.llm import conversations, decontamination, line_dedup, near_duplicates, packing, repeats, secrets, toxicity, url_rules, vector_search

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
TOXIC_SCORE = 0.7


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 80 % alike."""
    return near_duplicates.near_duplicates(_read(spark, data_dir, "documents"), shingle=4, percent=80)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block."""
    return url_rules.judge_urls(_read(spark, data_dir, "pages"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def most_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return vector_search.nearest_vectors(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A third of all documents, whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, word for word or with other names and numbers."""
    return decontamination.find_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = packing.pack_texts(_read(spark, data_dir, "documents"), vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each known shape every document holds, and where all secrets lie."""
    found = secrets.scan_secrets(_read(spark, data_dir, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def training_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation in its longest logged version, as one text."""
    return conversations.format_conversations(_read(spark, data_dir, "conversations"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of 50 words from earlier ones, and a digest of what stays."""
    kept = repeats.remove_repeats(_read(spark, data_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document already stand in an earlier one, and a digest of what stays."""
    kept = line_dedup.remove_repeated_lines(_read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
