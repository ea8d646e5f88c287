"""Find credentials in every version of every document, scanning each content once.

Versions are addressed by the hash of their content.  A ledger keeps what was
found for each pair of content and rule version.  A run scans only the pairs
that the ledger lacks, adds them, and joins the findings back to all versions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice import fs
from sluice.llm.shared import id_and_text, store


class Rule(NamedTuple):
    """A pattern; a match counts when its group has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)

#: Adding to a list copies it, so the places of a text with very many matches are gathered in lists of this length,
#: each place packed into one number.
SPAN_BLOCK = 512

LEDGER_SCHEMA = "blob string, kind string, version int, spans array<struct<start:int,end:int>>"


def spans(text: Column, rule: Rule) -> Column:
    """Start and end, in characters, of the leftmost matches that do not overlap.

    The texts between the matches give their places: a match starts after
    everything that was cut before it.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none, no_blocks = F.array().cast("array<bigint>"), F.array().cast("array<array<bigint>>")

    def place(found, part):
        start = found["past"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span, full = F.array(F.shiftleft(start, 32) + end), F.size(found["block"]) >= SPAN_BLOCK
        counts = F.length(part["value"]) >= rule.least
        return F.struct(
            end.alias("past"),
            F.when(~counts, found["block"]).when(full, span).otherwise(F.concat(found["block"], span)).alias("block"),
            F.when(counts & full, F.concat(found["blocks"], F.array(found["block"]))).otherwise(found["blocks"]).alias("blocks"))

    walked = F.aggregate(F.filter(parts, lambda part: part["match"].isNotNull()),
                         F.struct(F.lit(0).cast("bigint").alias("past"), none.alias("block"), no_blocks.alias("blocks")), place,
                         lambda found: F.flatten(F.concat(found["blocks"], F.array(found["block"]))))
    return F.transform(F.when(F.size(matches) > 0, walked).otherwise(none), lambda span: F.struct(
        F.shiftright(span, 32).cast("int").alias("start"), span.bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("end")))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Return for every row ``id``, ``blob`` and ``findings``, and bring the ledger up to date.

    ``ledger`` is a folder; it is created when missing and only ever added to.
    Findings have ``start``, ``rule`` (the place of the rule in ``rules``),
    ``end`` and ``kind``, in this order.  A new version number of a rule has
    all contents scanned again for that rule.  Null texts count as empty.
    """
    spark = versions.sparkSession
    texts = id_and_text(versions, id_col, text_col).withColumn("blob", F.sha2("text", 256))
    held = store(texts.select("id", "blob"), "content-addresses")
    known = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger) if fs.exists(spark, ledger)
             else spark.createDataFrame([], LEDGER_SCHEMA))

    wanted = F.array(*[F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version")) for rule in rules])
    unseen = (held.groupBy("blob").agg(F.min("id").alias("holder"))
              .select("blob", "holder", F.explode(wanted).alias("rule")).select("blob", "holder", "rule.*")
              .join(known, ["blob", "kind", "version"], "left_anti")
              .groupBy("blob", "holder").agg(F.collect_set("kind").alias("kinds")))
    new = texts.join(unseen.withColumnRenamed("blob", "unseen_blob"),
                     (F.col("blob") == F.col("unseen_blob")) & F.col("id").eqNullSafe(F.col("holder")))
    scanned = new.select("blob", "kinds", F.array(*[
        F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
                 F.when(F.array_contains("kinds", rule.kind), spans(F.col("text"), rule)).alias("spans"))
        for rule in rules]).alias("found"))
    (scanned.select("blob", F.inline("found")).where("spans is not null").dropDuplicates(["blob", "kind"])
     .write.mode("append").parquet(ledger))

    ranks = F.create_map(*[F.lit(x) for rank, rule in enumerate(rules) for x in (f"{rule.kind} {rule.version}", rank)])
    current = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).withColumn(
        "rule", ranks[F.concat_ws(" ", "kind", "version")]).where("rule is not null and size(spans) > 0")
    by_blob = store(current.select("blob", "kind", "rule", F.explode("spans").alias("span")).groupBy("blob").agg(
        F.sort_array(F.collect_set(F.struct("span.start", "rule", "span.end", "kind"))).alias("findings")), "findings")
    nothing = F.array().cast(by_blob.schema["findings"].dataType)
    return held.join(by_blob, "blob", "left").select("id", "blob", F.coalesce("findings", nothing).alias("findings"))
