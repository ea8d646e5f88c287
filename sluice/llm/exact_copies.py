"""Exact copies of texts, found by progressive refinement.

Documents are first grouped by text length, then by a hash of a short prefix.
Only the groups that still have two or more members have their full content
hashed.  Texts are equal when they are identical after lower-casing A-Z.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import id_and_text, store

PREFIX_CHARS = 64
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def hash_texts(batches):
    """SHA-256 of each text with A-Z lower-cased; ``bytes.lower`` changes no other letters."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        digests = [hashlib.sha256(text.as_py().lower()).hexdigest() for text in texts]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(digests, pa.string())], ["id", "digest"])


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 hash_all: bool = False) -> DataFrame:
    """Say for every document which equal one stays: the one with the largest id.

    Returns one row per input row: ``id``, ``keep_id``, ``group_size``,
    ``kept`` and ``digest``, the SHA-256 of the normalised text.  The digest is
    null for documents that were told apart before their content was read;
    ``hash_all`` fills it for them too.

    A null text counts as empty.  A null id never wins over another id.  Rows
    that repeat an id with an equal text are all marked as kept.
    """
    texts = id_and_text(docs, id_col, text_col)
    id_type = texts.schema["id"].dataType.simpleString()
    marks = store(texts.select(
        "id", F.octet_length("text").alias("bytes"),
        F.xxhash64(F.translate(F.substring("text", 1, PREFIX_CHARS), UPPER, LOWER)).alias("prefix")), "copy-marks")

    lengths = store(marks.groupBy("bytes").count().where("count > 1").select("bytes"), "copy-lengths")
    same_length = marks.join(lengths, "bytes", "left_semi")
    prefixes = store(same_length.groupBy("bytes", "prefix").count().where("count > 1").drop("count"), "copy-prefixes")
    suspects = store(marks.join(prefixes, ["bytes", "prefix"], "left_semi").select("id"), "copy-suspects")

    suspect = F.col("id").eqNullSafe(F.col("suspect_id"))
    suspect_ids = suspects.select(F.col("id").alias("suspect_id"))
    to_read = texts if hash_all else texts.join(suspect_ids, suspect, "left_semi")
    digests = store(to_read.mapInArrow(hash_texts, f"id {id_type}, digest string"), "copy-digests")
    read_in_full = digests.join(suspect_ids, suspect, "left_semi") if hash_all else digests
    told_apart = (digests if hash_all else marks.withColumn("digest", F.lit(None).cast("string"))).join(
        suspect_ids, suspect, "left_anti")

    groups = store(read_in_full.groupBy("digest").agg(F.max("id").alias("keep_id"),
                                                      F.count(F.lit(1)).alias("group_size")), "copy-groups")
    copies = read_in_full.join(groups, "digest").select("id", "keep_id", "group_size", "digest")
    singles = told_apart.select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    return copies.unionByName(singles).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
