"""The corpus operators applied to whole tables.

Each job takes a ``SparkSession`` and the folder of the input tables, and
returns one row per document (or conversation) with digests of the operator's
output, so that two runs can be compared without moving texts around.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (benchmark_overlap, byte_bpe, chat_format, exact_copies, language, license_notices, line_runs,
                        merkle_manifest, near_copies, quality, secret_scan, sharding, vector_codes)
from sluice.llm.shared import store
from sluice.plans.tables import read_table
from sluice.workspace import new_folder


def default_rank_file() -> str:
    """The multilingual rank file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def exact_document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which of several equal documents stays, with the hash of every normalised text."""
    found = exact_copies.exact_copies(read_table(spark, sf_dir, "documents"), hash_all=True)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.col("digest").alias("text_sha256"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents and decode the ids again; digests of both directions."""
    ranks = default_rank_file()
    tokens = byte_bpe.decode(byte_bpe.encode(read_table(spark, sf_dir, "documents"), ranks), ranks)
    return tokens.select(
        F.col("id").alias("doc_id"), F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("tokens"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = benchmark_overlap.benchmark_overlap(read_table(spark, sf_dir, "documents"),
                                                read_table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["n_words"])
    return found.select(
        F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def near_document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, and which document stays."""
    found = near_copies.near_copies(read_table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "class_size", "kept")


def held_out(parts: int, part: int) -> Column:
    """True for the documents whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    found = language.identify(docs, docs.where(~held_out(5, 0)))
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", F.coalesce(held_out(5, 0), F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of each document, learned from three quarters of the labels."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(4, 2))
    found = quality.score_quality(read_table(spark, sf_dir, "documents"), labels)
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", F.coalesce(held_out(4, 2), F.lit(False)).alias("held_out"), "score",
        F.col("accepted").cast("int").alias("predicted"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to shards in random order and report each one's place."""
    shards = sharding.write_shards(read_table(spark, sf_dir, "documents"), new_folder(spark, "corpus/shards"))
    text = F.coalesce("record.text", F.lit(""))
    return shards.select(
        "record.doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The credentials in each document, as counts and places, starting from an empty ledger."""
    found = secret_scan.scan_versions(read_table(spark, sf_dir, "documents"), new_folder(spark, "corpus/secret-ledger"))
    places = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    kinds = F.transform("findings", lambda f: f["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
              for rule in secret_scan.RULES]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(places, 256).alias("base_sha256"),
                        places.alias("spans"))


def document_line_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document when passages that occur earlier in the corpus are deleted."""
    cleaned = line_runs.without_repeated_runs(read_table(spark, sf_dir, "documents"))
    removed = F.aggregate("cuts", F.lit(0).cast("long"), lambda n, cut: n + cut["last_line"] - cut["first_line"] + 1)
    return cleaned.select(F.col("id").alias("doc_id"), removed.alias("lines_removed"), "cuts",
                          F.sha2("text", 256).alias("text_sha256"))


def formatted_conversations(records: DataFrame) -> DataFrame:
    """Format chat records and read turns and loss text back from the result; digests of both."""
    formatted = store(chat_format.format_chats(records, id_col="conv_id").withColumn(
        "content", F.col("formatted").cast("binary")), "formatted-chats")
    turns = F.transform(chat_format.read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(F.transform("loss_mask", lambda span: chat_format.unescaped(
        F.substring(F.col("content"), span["start"] + 1, span["bytes"]).cast("string"))), "")
    return formatted.select(
        F.col("id").alias("conv_id"), F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def verified_documents(copies: DataFrame) -> DataFrame:
    """Hash trees over all documents by language, and whether a received copy of each document is unchanged.

    ``copies`` has the columns of ``documents``, and in ``received`` the same
    columns as they arrived.
    """
    names = ("doc_id", "source", "lang", "n_chars", "text")
    rows = copies.select("doc_id", "lang", merkle_manifest.row_digest(*map(F.col, names)).alias("leaf"),
                         merkle_manifest.row_digest(*[F.col("received")[name] for name in names]).alias("arrived"))
    proved = merkle_manifest.prove(rows, "leaf", order_col="doc_id", group_col="lang")
    return proved.select(
        "record.doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(merkle_manifest.siblings(F.col("proof")), 256).alias("proof_sha256"),
        merkle_manifest.fold(F.col("record.arrived"), F.col("proof")).alias("folded_root")).withColumn(
            "verified", F.col("folded_root") == F.col("root"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License names in each document, and the labels of all its license notices."""
    found = license_notices.license_notices(read_table(spark, sf_dir, "documents"))
    names = list(license_notices.LICENSE_NAMES)
    exact = F.filter("notices", lambda place: (place["edits"] == 0) & place["notice"].isin(names))

    def labels(places: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")

    starts = F.transform("exact", lambda place: place["first_word"].cast("long"))
    likeness = F.transform("notices", lambda place: 1 - place["edits"] / F.length(place["notice"]))
    return found.withColumn("exact", exact).select(
        F.col("id").alias("doc_id"), "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("exact")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings as short codes, with what the codes lose for each vector and each label."""
    coded = vector_codes.add_label_error(vector_codes.compress(read_table(spark, sf_dir, "embeddings")))
    return coded.select(F.col("id").alias("vec_id"), "code", "error", "label_error", "codebooks_sha256")
