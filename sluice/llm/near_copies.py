"""Near copies of texts: weighted similarity of five-word shingles of 0.8 or more.

Each text gets a BagMinHash signature, cut into bands.  Texts that agree in a
band are candidates, and the exact overlap of their shingle multisets decides.
Linked texts form one class.

Texts with equal shingles count as one text until the end.  Within a band, all
texts are compared with one leader, so a group of n near copies costs n pairs.
Where a band then still holds several classes, all pairs of different classes
that share a rare shingle are compared, so no link depends on the choice of
leaders.  A sketch of the signatures sorts out most unlike pairs before any
shingles are moved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm import bag_minhash
from sluice.llm.components import components
from sluice.llm.shared import id_and_text, store, store_by_key

SIMILARITY = 0.8

#: Registers in a band: two texts with similarity 0.8 miss all 32 bands once in 20 million times.
BAND_ROWS = 4

#: Pairs that agree in fewer registers than expected, by this many standard deviations, are not compared.
SKETCH_DEVIATIONS = 6

#: Texts are hashed together until they have this many characters.
BLOCK_CHARS = 1_000_000


def blocks(ids: pa.Array, texts: pa.Array, size: int = BLOCK_CHARS):
    """Cut a batch into runs of rows with about ``size`` characters of text."""
    start, chars, block = 0, 0, []
    for row, text in enumerate(texts):
        block.append(text.as_py())
        chars += len(block[-1])
        if chars >= size:
            yield ids[start:row + 1], block
            start, chars, block = row + 1, 0, []
    if block:
        yield ids[start:], block


def sign(batches):
    """A fingerprint of the shingle multiset, one hash for each band and one byte for each register.

    Texts without words have no bands.
    """
    for batch in batches:
        for ids, texts in blocks(batch.column("id"), batch.column("text")):
            text, shingles, counts = bag_minhash.shingle_counts(texts)
            registers = bag_minhash.signatures(len(texts), text, shingles, counts).view(np.uint64)
            bands = registers.reshape(len(texts), -1, BAND_ROWS)
            hashes = bag_minhash.mixed((bands * bag_minhash.MULTIPLIERS[:BAND_ROWS]).sum(axis=2)
                                       + np.arange(bands.shape[1], dtype=np.uint64))
            prints = []
            for salt in (1, 2):
                total = np.zeros(len(texts), np.uint64)
                np.add.at(total, text, bag_minhash.mixed(shingles ^ bag_minhash.mixed(counts.astype(np.uint64) * np.uint64(salt))))
                prints.append(pa.array(total.view(np.int64)))
            empty = np.bincount(text, minlength=len(texts)) == 0
            ends = np.concatenate([[0], np.cumsum(np.where(empty, 0, bands.shape[1]))])
            sketches = (bag_minhash.mixed(registers) & np.uint64(255)).astype(np.uint8).view(np.int8)
            yield pa.RecordBatch.from_arrays(
                [ids, *prints, pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                        pa.array(hashes[~empty].reshape(-1).view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * sketches.shape[1], pa.int32()),
                                          pa.array(sketches.reshape(-1)))],
                ["id", "print1", "print2", "bands", "sketch"])


def shingle_sets(batches):
    """The numbered shingles of each text, for the exact comparison."""
    for batch in batches:
        done = 0
        for ids, texts in blocks(batch.column("id"), batch.column("text")):
            text, shingles, counts = bag_minhash.shingle_counts(texts)
            sizes = np.bincount(text, counts, len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                               pa.array(bag_minhash.numbered(shingles, counts))),
                 batch.column("sketch").slice(done, len(ids))], ["id", "shingles", "sketch"])
            done += len(ids)


def led_pairs(members: DataFrame) -> DataFrame:
    """Pair the texts of each band with its leader.

    The leaders are the most central texts: an original agrees with its copies
    in more bands than they do with each other.
    """
    leaders = store(members.groupBy("band").agg(F.min(F.struct((-F.col("neighbours")).alias("order"), "id")).alias("leader"))
                    .select("band", F.col("leader.id").alias("leader_id")), "band-leaders")
    met = members.join(leaders, "band").where("id <> leader_id")
    pairs = met.groupBy(F.least("id", "leader_id").alias("low"), F.greatest("id", "leader_id").alias("high")).agg(
        F.min("leader_id").alias("leader"))
    return pairs.select(F.when(F.col("leader") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("member"), "leader")


def rare_shingles(classed: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The shingles by which texts find similar ones of other classes, where a band holds several classes.

    The shingles of each text are put in one common order: those of a single
    class first, as they lead to no pair, then those of the fewest texts.
    ``rest`` counts the shingles from this one on.  Two texts have no more in
    common than that from their first common shingle on, so only the shingles
    with a large enough rest are needed.
    """
    several = store(classed.groupBy("band").agg(F.min("class_id").alias("a"), F.max("class_id").alias("b"))
                    .where("a <> b").select("band"), "open-bands")
    undecided = store(classed.join(several, "band").select("id", "class_id").distinct(), "open-texts")
    own = sets.join(undecided, "id").select("id", "class_id", F.size("shingles").alias("length"),
                                            F.explode("shingles").alias("shingle"))
    shared = store(own.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"), F.min("class_id").alias("a"),
                                              F.max("class_id").alias("b"))
                   .where("a <> b").select("shingle", "texts"), "shared-shingles")
    ordered = own.join(shared, "shingle").groupBy("id", "class_id", "length").agg(
        F.array_sort(F.collect_list(F.struct("texts", "shingle")))["shingle"].alias("shared"))
    placed = ordered.select("id", "class_id", "length", F.size("shared").alias("n_shared"),
                            F.posexplode("shared").alias("place", "shingle"))
    return store(placed.select("id", "class_id", "length", "shingle", (F.col("n_shared") - F.col("place")).alias("rest"))
                 .where(F.col("rest") >= similarity * F.col("length")), "rare-shingles")


def crossing_pairs(rare: DataFrame, similarity: float) -> DataFrame:
    """All pairs of texts of different classes that can still be similar enough, by their rare shingles.

    The largest class of a shingle is only on one side, so it is never paired with itself.
    """
    classes = rare.groupBy("shingle", "class_id").count().groupBy("shingle").agg(
        F.max(F.struct("count", "class_id"))["class_id"].alias("largest"), F.count(F.lit(1)).alias("classes"))
    others = store(rare.join(store(classes.where("classes > 1"), "shingle-classes"), "shingle").where("class_id <> largest")
                   .select("shingle", F.col("id").alias("leader"), F.col("class_id").alias("leader_class"),
                           F.col("length").alias("leader_length"), F.col("rest").alias("leader_rest")), "smaller-classes")
    common = F.least("rest", "leader_rest")
    met = rare.join(others, "shingle").where("class_id <> leader_class").where(
        common >= similarity * (F.col("length") + F.col("leader_length") - common))
    return met.select(F.greatest("id", "leader").alias("member"), F.least("id", "leader").alias("leader")).distinct()


def with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Add a column of ``sets`` for the member and the leader of each pair.

    A leader may have a third of all texts as members, so its join shuffles
    both sides, which lets Spark split it.
    """
    leaders = sets.select("id", column).join(pairs.select(F.col("leader").alias("id")).distinct(), "id", "left_semi")
    return pairs.join(sets.select(F.col("id").alias("member"), F.col(column).alias("own")), "member").join(
        leaders.repartition("id").toDF("leader", "led"), "leader")


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose shingle multisets overlap enough, as ``low`` and ``high`` ids."""
    registers = bag_minhash.REGISTERS
    fewest = registers * similarity - SKETCH_DEVIATIONS * (registers * similarity * (1 - similarity)) ** 0.5
    same = F.zip_with("own", "led", lambda a, b: (a == b).cast("int"))
    alike = F.aggregate(same, F.lit(0), lambda total, one: total + one) >= fewest
    likely = store(with_both(store(pairs, "met-pairs"), sets, "sketch").where(alike).select("member", "leader"), "likely-pairs")
    common = F.size(F.array_intersect("own", "led"))
    return with_both(likely, sets, "shingles").where(common >= similarity * (F.size("own") + F.size("led") - common)).select(
        F.least("member", "leader").alias("low"), F.greatest("member", "leader").alias("high"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                similarity: float = SIMILARITY) -> DataFrame:
    """Return for every row ``id``, ``class_id``, ``class_size`` and ``kept``.

    The class id is the smallest id of the class, and that row is kept.  Words
    are compared without case and punctuation; a text of one to four words is
    one shingle.  Null texts and texts without words are like no other text.
    Ids must be integers or strings; rows without an id are not returned, and
    rows that repeat an id are kept or dropped together.
    """
    texts = id_and_text(docs, id_col, text_col).where("id is not null")
    id_type = texts.schema["id"].dataType.simpleString()
    signed = store(texts.mapInArrow(sign, f"id {id_type}, print1 long, print2 long, bands array<long>, sketch array<byte>"), "signatures")

    worded = signed.where("size(bands) > 0")
    equal = store(worded.groupBy("print1", "print2").agg(F.min("id").alias("first_id")), "equal-texts")
    different = worded.join(equal.select(F.col("first_id").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    banded = different.select("id", F.explode("bands").alias("band"))
    shared_bands = store(banded.groupBy("band").count().where("count > 1"), "shared-bands")
    in_bands = store(banded.join(shared_bands, "band"), "band-members")
    met = in_bands.groupBy("id").agg(F.sum("count").alias("neighbours"))
    members = store(in_bands.join(met, "id").select("id", "band", "neighbours"), "band-neighbours")

    sketches = different.join(met.select("id"), "id", "left_semi").select("id", "sketch")
    set_table = store_by_key(texts.join(sketches, "id").dropDuplicates(["id"]).mapInArrow(
        shingle_sets, f"id {id_type}, shingles array<long>, sketch array<byte>"), "id", "shingle_sets")
    sets = docs.sparkSession.table(set_table)

    links = store(verified(led_pairs(members), sets, similarity), "links")
    classes = store(components(links), "led-classes")
    classed = members.join(classes, "id", "left").select("id", "band", F.coalesce("class_id", "id").alias("class_id"))
    crossing = store(verified(crossing_pairs(rare_shingles(classed, sets, similarity), similarity), sets, similarity), "links")
    if not crossing.isEmpty():
        classes = components(links.unionByName(crossing))
    docs.sparkSession.sql(f"DROP TABLE {set_table}")

    first = signed.join(equal, ["print1", "print2"], "left").select(
        "id", F.when(F.size("bands") > 0, F.col("first_id")).otherwise(F.col("id")).alias("first_id"))
    first = first.join(classes.toDF("first_id", "class_id"), "first_id", "left")
    classified = store(first.select("id", F.coalesce("class_id", "first_id").alias("class_id")), "near-copy-classes")
    sizes = store(classified.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size")).where("class_size > 1"),
                  "near-copy-sizes")
    return classified.join(sizes, "class_id", "left").select(
        "id", "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.col("id") == F.col("class_id")).alias("kept"))
