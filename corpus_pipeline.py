"""Turn raw documents into token sequences for training a language model.

The stages score quality, remove exact and near copies, remove documents that
contain benchmark passages and encode what is left.  Each stage takes the
session, the documents that the stages before it kept, and the folder of the
other input tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import benchmark_overlap, byte_bpe, exact_copies, near_copies, quality
from sluice.llm.jobs import default_rank_file
from sluice.llm.shared import store, without_ids
from sluice.plans.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text looks like the ones labelled as good."""
    scored = quality.score_quality(docs, read_table(spark, sf_dir, "labels"))
    return without_ids(docs, store(scored.where("not accepted").select("id"), "poor-quality"), "doc_id")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the newest of equal documents, which has the largest id."""
    return without_ids(docs, exact_copies.exact_copies(docs).where("not kept"), "doc_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return without_ids(docs, near_copies.near_copies(docs).where("not kept"), "doc_id")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without a passage of the benchmark."""
    found = benchmark_overlap.benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return without_ids(docs, store(found.where("size(hits) > 0").select("id"), "contaminated"), "doc_id")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and the hash of the bytes that they decode to."""
    ranks = default_rank_file()
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select(
        F.col("id").alias("doc_id"), F.size("tokens").alias("n_tokens"), "tokens",
        F.sha2("content", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
