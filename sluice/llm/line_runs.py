"""Remove passages that repeat: runs of equal lines with 50 words or more.

A suffix starts at each line of each document.  Prefix doubling names the first
1, 2, 4, ... lines of every suffix, so that equal names mean equal lines.  Two
overlapping names tell any run apart.  Suffixes that agree in at least 50 words
form one interval of the suffix array.  The first of them in the corpus stays,
and the lines that the others share with it are deleted.

The intervals are found by grouping on the names, which needs no total order of
all suffixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.shared import id_and_text, store

#: A run needs this many words.
MIN_WORDS = 50


def repeated_runs(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return the later copies: ``id``, ``version`` and the first and last line of each run.

    ``texts`` has ``id``, ``version`` and ``text``.  Blank lines are skipped.
    Only the shortest runs with enough words are compared, from each first and
    to each last line; every longer repeated run is a union of those.
    """
    lines = texts.select("id", "version", F.posexplode(F.split("text", "\n")).alias("line", "content")).select(
        "id", "version", "line", F.regexp_count("content", F.lit(r"\S+")).alias("words"),
        F.xxhash64("content").alias("name0")).where("words > 0")
    lines = lines.repartition("id", "version").dropDuplicates(["id", "version", "line"])

    document = Window.partitionBy("id", "version").orderBy("line")
    lines = lines.withColumn("past", F.sum("words").over(document.rowsBetween(Window.unboundedPreceding, 0)))
    lines = lines.withColumn("before", F.col("past") - F.col("words"))
    levels = range(min_words.bit_length())
    for level in levels[1:]:
        half = F.col(f"name{level - 1}")
        lines = lines.withColumn(f"name{level}", F.xxhash64(half, F.lead(half, 2 ** (level - 1)).over(document)))
    starting = F.array(*[F.col(f"name{level}") for level in levels])
    ending = F.array(*[F.lag(f"name{level}", 2**level - 1).over(document) for level in levels])
    lines = lines.select("id", "version", "line", "past", "before", starting.alias("starting"), ending.alias("ending"))

    by_words = Window.partitionBy("id", "version")
    ahead = by_words.orderBy("before").rangeBetween(0, min_words - 1)
    behind = by_words.orderBy("past").rangeBetween(1 - min_words, 0)
    last = F.last(F.struct("line", "past", "ending")).over(ahead)
    first = F.first(F.struct("line", "before", "starting")).over(behind)
    lines = lines.select("*", last.alias("last"), F.count(F.lit(1)).over(ahead).alias("n_ahead"))
    lines = lines.select("*", first.alias("first"), F.count(F.lit(1)).over(behind).alias("n_behind"))
    here = F.struct(
        F.struct(F.col("line").alias("first_line"), F.col("last.line").alias("last_line"), F.col("n_ahead").alias("n"),
                 (F.col("last.past") - F.col("before")).alias("words"), "starting", F.col("last.ending")).alias("run"))
    there = F.struct(
        F.struct(F.col("first.line").alias("first_line"), F.col("line").alias("last_line"), F.col("n_behind").alias("n"),
                 (F.col("past") - F.col("first.before")).alias("words"), F.col("first.starting"), "ending").alias("run"))
    level = F.floor(F.log2("n")).cast("int")
    runs = store(lines.select("id", "version", F.inline(F.array(here, there))).select("id", "version", "run.*").where(
        F.col("words") >= min_words).select(
        "id", "version", "first_line", "last_line", "n", "words",
        F.get("starting", level).alias("head"), F.get("ending", level).alias("tail")), "line-runs")

    content = ["n", "words", "head", "tail"]
    place = F.struct("id", "version", "first_line")
    intervals = store(runs.groupBy(*content).agg(F.min(place).alias("kept"), F.max(place).alias("other")).where(
        "kept <> other").select(*content, "kept"), "repeated-runs")
    return runs.join(intervals, content).where(place != F.col("kept")).select("id", "version", "first_line", "last_line")


def merged(runs: DataFrame) -> DataFrame:
    """Join overlapping and adjacent runs; ``cuts`` are the sorted runs of each document."""
    document = Window.partitionBy("id", "version").orderBy("first_line", "last_line")
    reach = F.max("last_line").over(document.rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.withColumn("new", F.coalesce(F.col("first_line") > reach + 1, F.lit(True)).cast("int"))
    numbered = starts.withColumn("cut", F.sum("new").over(document.rowsBetween(Window.unboundedPreceding, 0)))
    cuts = numbered.groupBy("id", "version", "cut").agg(F.min("first_line").alias("first_line"),
                                                        F.max("last_line").alias("last_line"))
    return cuts.groupBy("id", "version").agg(F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias("cuts"))


def without_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``id``, ``text`` without later copies of runs, and ``cuts``, the deleted lines (from 0).

    Of equal runs the one with the smallest id, and there the first line,
    stays.  Shorter repeated lines stay everywhere.  Blank lines go only inside
    a deleted run.  Null texts count as empty.  Rows that repeat id and text
    are treated as one document, and rows without an id are left as they are.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("version", F.xxhash64("text"))
    cuts = store(merged(repeated_runs(texts.where("id is not null"), min_words)), "line-cuts")

    lines = F.split("text", "\n")
    n_cuts = F.size("cuts")
    kept = F.flatten(F.transform(F.sequence(F.lit(0), n_cuts), lambda n: F.slice(
        F.col("lines"), F.coalesce(F.get("cuts", n - 1)["last_line"] + 2, F.lit(1)),
        F.coalesce(F.get("cuts", n)["first_line"], F.size("lines")) - F.coalesce(F.get("cuts", n - 1)["last_line"] + 1, F.lit(0)))))
    # The cuts grow with the corpus, so this is a merge join at every size and never relies on a broadcast.
    cut = texts.join(cuts.hint("merge"), ["id", "version"], "left").withColumn("lines", F.when(F.col("cuts").isNotNull(), lines))
    return cut.select("id", F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
                      F.coalesce("cuts", F.array().cast(cuts.schema["cuts"].dataType)).alias("cuts"))
