"""A training corpus from raw documents, in stages that each read what the stage before has written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantlake.llm import jobs
from tenantlake.llm.decontamination import without_leaks
from tenantlake.llm.near_duplicates import without_near_duplicates
from tenantlake.llm.packing import pack_texts
from tenantlake.llm.secrets import mask_secrets
from tenantlake.llm.toxicity import score_toxicity, train_toxicity
from tenantlake.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier does not reject; it learns from the labelled ones among them."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~jobs.held_out())
    scores = score_toxicity(docs, train_toxicity(docs, labels))
    return docs.join(scores.where(scores.score >= jobs.TOXIC_SCORE).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that is at least 80 % alike in five-word shingles."""
    return without_near_duplicates(docs, shingle=5, percent=80).select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials masked."""
    return mask_secrets(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens."""
    return pack_texts(docs, jobs.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked),
    ("secret scans", hide_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
