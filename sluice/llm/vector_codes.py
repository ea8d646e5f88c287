"""Vectors as short codes: product quantisation in exact whole-number arithmetic.

A vector is cut into equal parts, and each part is replaced by the index of the
nearest entry of that part's codebook.  The components are scaled to integers,
so every machine and every order of rows gives the same codebooks.  Nearest
entries come from dot products: the integers are broken into limbs so small
that float64 matrix products of them are exact, and these are put together
again as 64-bit integers.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import named, store

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Integers as float64 digits to the base two to the power of ``bits``, lowest first; only the last has a sign."""
    digits = []
    while np.abs(values).max(initial=0) >> bits:
        digits.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*digits, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of all rows of ``a`` with all rows of ``b``, exact where they fit in 64 bits."""
    bits = (53 - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(limbs(b, bits)):
            total += (x @ y.T).astype(np.int64) << bits * (i + j)
    return total


def nearest(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part of each vector, the first nearest entry and the squared distance to it."""
    codes, distances = np.empty((2, *vectors.shape[:2]), np.int64)
    for part, entries in enumerate(codebooks):
        own = vectors[:, part]
        lengths = (entries ** 2).sum(axis=1) - 2 * exact_products(own, entries)
        codes[:, part] = lengths.argmin(axis=1)
        distances[:, part] = lengths.min(axis=1) + (own ** 2).sum(axis=1)
    return codes, distances


def to_integers(column: pa.ListArray, parts: int, scale: int) -> np.ndarray:
    """Vectors of one length as integers, by vector, part and place in the part.

    The last part is filled up with zeros.  Values are kept within the range
    in which the squared distance of two vectors fits in 64 bits.
    """
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    width = max(1, -(-vectors.shape[1] // parts))
    limit = math.isqrt(2 ** 61 // (parts * width)) // 2
    scaled = np.clip(np.floor(vectors * scale), -limit, limit).astype(np.int64)
    return np.pad(scaled, ((0, 0), (0, parts * width - scaled.shape[1]))).reshape(len(column), parts, width)


def entry_sums(vectors: DataFrame, codebooks: np.ndarray, scale: int) -> list:
    """Sum and count of the parts nearest to each entry; each task sends one row for each entry and component."""
    parts, entries, width = codebooks.shape

    def run(batches):
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            own = to_integers(batch.column("vector"), parts, scale)
            codes, _ = nearest(own, codebooks)
            np.add.at(sums, (np.arange(parts), codes), own)
            np.add.at(counts, (np.arange(parts), codes), 1)
        used = np.flatnonzero(np.repeat(counts.ravel(), width))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(sums.ravel()[used]), pa.array(counts.ravel()[used // width])], ["place", "total", "n"])

    partial = vectors.select("vector").mapInArrow(run, "place long, total long, n long")
    exact = [F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in ("total", "n")]
    return partial.groupBy("place").agg(*exact).collect()  # no more rows than the codebooks have components


def train(vectors: DataFrame, parts: int, entries: int, rounds: int, scale: int) -> np.ndarray | None:
    """Codebooks by part, entry and component; they start as the vectors with the smallest ids."""
    first = vectors.orderBy("id", "vector").select("vector").limit(entries).toArrow().column("vector").combine_chunks()
    if not len(first):
        return None
    codebooks = to_integers(first, parts, scale).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        for row in entry_sums(vectors, codebooks, scale):
            codebooks.flat[row["place"]] = int(row["total"]) // int(row["n"])
    return codebooks


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """Return ``id``, ``label``, ``code``, ``error`` and ``codebooks_sha256`` for each row with a usable vector.

    ``code`` has two hexadecimal digits for each part, so there may be up to
    256 ``entries``; ``error`` is the squared distance between the vector and
    what its code stands for, in scaled units.  Of equally near entries the
    first wins.

    Rows whose vector is null, or holds a null, NaN or infinite component, are
    left out.  The vector with the smallest id sets the length; vectors of
    another length get a null code and error.  Components too large for exact
    64-bit distances count as the largest possible ones.  With fewer vectors
    than entries the codebooks are smaller.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = rows.select(named(id_col).alias("id"), named(label_col).alias("label"), named(vector_col).alias("vector")).where(
        usable)
    first = kept.orderBy("id", "vector").select(F.size("vector")).first()
    fits = F.size("vector") == (first[0] if first else 0)
    vectors = kept.where(fits)
    codebooks = train(vectors, parts, entries, rounds, scale)

    def run(batches):
        for batch in batches:
            codes, distances = nearest(to_integers(batch.column("vector"), parts, scale), codebooks)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([bytes(code).hex() for code in codes.astype(np.uint8)], pa.string()),
                 pa.array(distances.sum(axis=1))], ["id", "label", "code", "error"])

    keys = ", ".join(f"{name} {kind}" for name, kind in kept.select("id", "label").dtypes)
    coded = vectors.mapInArrow(run, f"{keys}, code string, error long").withColumn(
        "codebooks_sha256", F.lit(None if codebooks is None else digest(codebooks)))
    others = kept.where(~fits).select("id", "label")
    return coded.unionByName(others, allowMissingColumns=True)


def add_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over the rows with an equal label; null labels are equal.

    A sum beyond 64 bits is null.
    """
    coded = store(coded, "vector-codes")
    sums = coded.groupBy(F.col("label").alias("own_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("own_label"))).drop("own_label")
