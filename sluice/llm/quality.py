"""Quality scores of texts from simple document statistics.

Random Fourier features approximate a Gaussian kernel over the statistics.
Each partition sums its share of the normal equations of a ridge regression,
and isotonic regression turns the raw scores into probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import id_and_text, named, store

#: A document is accepted from this probability on.
ACCEPTED = 0.7

#: Size of the feature map, width of the kernel (in standard deviations) and the ridge penalty per row.
FEATURES, KERNEL_WIDTH, PENALTY, SEED = 256, 4.0, 1e-4, 7

#: Labelled rows to learn from, at most; they are picked by a hash of the id.
TRAINING_ROWS, TRAINING_PARTS = 200_000, 8

#: The labelled rows are dealt into so many folds; each is calibrated by a model that learned from the others.
FOLDS = 5

GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\t\r\n", b".", b",", b"!?",
          b"'\"-:;()", b"#$%&*+/<=>@[\\]^_`{|}~", bytes(range(0x80, 0x100))]
GROUP_OF_BYTE = np.zeros(256, np.int64)
for _number, _group in enumerate(GROUPS, 1):
    GROUP_OF_BYTE[list(_group)] = _number


def statistics(text: str) -> list[float]:
    """Length, mix of characters, word and line habits of a whole text; zeros where it has none."""
    content = text.encode()
    counts = np.bincount(np.frombuffer(content, np.uint8), minlength=256)
    groups = np.bincount(GROUP_OF_BYTE, counts, len(GROUPS) + 1) / max(len(content), 1)
    present = counts[counts > 0] / max(len(content), 1)
    words, lines = text.split(), text.split("\n")
    word_count = max(len(words), 1)
    return [np.log1p(len(content)), *groups, -(present * np.log2(present)).sum(), sum(map(len, words)) / word_count,
            len(set(words)) / word_count, len(set(lines)) / len(lines), np.log1p(word_count / len(lines)),
            sum(map(str.isupper, words)) / word_count, sum(map(str.isalpha, words)) / word_count,
            sum(map(str.istitle, words)) / word_count]


def describe(batches):
    for batch in batches:
        rows = [statistics(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.list_(pa.float64()))], ["id", "stats"])


def stacked(stats) -> np.ndarray:
    return np.array([row.as_py() for row in stats], np.float64)


class FourierMap:
    """The random features of standardised statistics, with a constant in front."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        draw = np.random.default_rng(SEED)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1.0)
        self.weights = draw.normal(0, 1 / KERNEL_WIDTH, (len(mean), FEATURES))
        self.phases = draw.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.deviation, -8, 8)
        return np.hstack([np.ones((len(stats), 1)), np.cos(scaled @ self.weights + self.phases) * np.sqrt(2 / FEATURES)])


def fit_ridge(rows: DataFrame) -> tuple[FourierMap, np.ndarray]:
    """Weights from ``stats`` to ``label``: one column for each ``fold``, learned without it, and a last one from all rows.

    Each partition sends one sum of fixed size for each fold to the driver.
    """
    moments = rows.select(F.posexplode("stats")).groupBy("pos").agg(
        F.avg("col").alias("mean"), F.stddev_pop("col").alias("deviation")).orderBy("pos").collect()
    features = FourierMap(np.array([m.mean for m in moments]), np.array([m.deviation for m in moments]))

    def sums(batches):
        squares, targets = np.zeros((FOLDS, FEATURES + 1, FEATURES + 1)), np.zeros((FOLDS, FEATURES + 1))
        for batch in batches:
            x, y = features(stacked(batch.column("stats"))), np.array(batch.column("label"), np.float64)
            for fold in range(FOLDS):
                own = np.array(batch.column("fold")) == fold
                squares[fold] += x[own].T @ x[own]
                targets[fold] += x[own].T @ y[own]
        yield pa.RecordBatch.from_pydict({"squares": [squares.tobytes()], "targets": [targets.tobytes()]})

    parts = rows.repartition(TRAINING_PARTS).mapInArrow(sums, "squares binary, targets binary").collect()
    squares = sum(np.frombuffer(part.squares) for part in parts).reshape(FOLDS, FEATURES + 1, FEATURES + 1)
    targets = sum(np.frombuffer(part.targets) for part in parts).reshape(FOLDS, FEATURES + 1)
    n = squares[:, 0, 0].sum()  # the first feature is always 1
    penalty = np.diag([1e-9 * n, *[PENALTY * n] * FEATURES])
    left_out = [*range(FOLDS), FOLDS]
    return features, np.stack([np.linalg.solve(
        squares[np.arange(FOLDS) != fold].sum(axis=0) + penalty, targets[np.arange(FOLDS) != fold].sum(axis=0))
        for fold in left_out], axis=1)


def raw_scores(described: DataFrame, features: FourierMap, weights: np.ndarray, keep: str) -> DataFrame:
    """The column ``keep`` and ``raw``, the score by the weights of each row's ``fold``."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                scores = features(stacked(batch.column("stats"))) @ weights
                raw = scores[np.arange(batch.num_rows), np.array(batch.column("fold"))]
                yield pa.RecordBatch.from_arrays([batch.column(keep), pa.array(raw)], [keep, "raw"])

    kind = described.schema[keep].dataType.simpleString()
    return described.select(keep, "stats", "fold").mapInArrow(run, f"{keep} {kind}, raw double")


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Return ``id``, ``score`` and ``accepted`` for every row of ``docs``.

    ``labels`` names documents of ``docs`` by id, with 1 for good and 0 for
    poor ones; null labels are skipped.  Only the text is used for a score.
    Null texts count as empty and are scored like other texts.  When the labels
    of these documents are not of both kinds, every score is the share of good
    ones, or 1 without any label.
    """
    texts = id_and_text(docs, id_col, text_col)
    described = store(texts.mapInArrow(describe, f"id {texts.schema['id'].dataType.simpleString()}, stats array<double>"),
                      "text-statistics")
    known = labels.select(named(id_col).alias("id"), named(label_col).cast("double").alias("label")).dropna()
    known = store(described.join(known, "id"), "labelled-statistics")
    total, mean = known.agg(F.count(F.lit(1)), F.avg("label")).first()
    if not total or mean in (0.0, 1.0):
        return described.select("id", F.lit(1.0 if mean is None else mean).alias("score")).withColumn(
            "accepted", F.col("score") >= ACCEPTED)

    draw = F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(1_000_003)) / 1_000_003
    known = known.where(draw < training_rows / total).withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int"))
    features, weights = fit_ridge(known)
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(
        raw_scores(known, features, weights, "label"))
    calibrated = curve.transform(raw_scores(described.withColumn("fold", F.lit(FOLDS)), features, weights, "id"))
    return calibrated.select("id", "score", (F.col("score") >= ACCEPTED).alias("accepted"))
