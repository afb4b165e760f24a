"""Quality scores from document statistics.

Random Fourier features turn a few statistics of a text into an approximation of a Gaussian
kernel. Ridge regression on them is fitted from normal equations that the tasks sum up, and
isotonic regression turns its output into probabilities.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import cut_lineage, id_bucket, read_table, training_rows

KINDS = np.zeros(256, np.int64)
for _kind, _characters in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", b" ", b"\n", b"!?", b"#$%&*|<>{}=_/\\@^~+"), 1):
    KINDS[list(_characters)] = _kind
KINDS[128:] = 8
STATISTICS = 18
FEATURES = 256
WIDTH = 0.2
RIDGE = 0.1
FOLDS = 4


def text_statistics(text: bytes) -> np.ndarray:
    """``STATISTICS`` numbers that describe a text's length, characters, words and repetition; empty texts have zeros."""
    words = text.split()
    if not words:
        return np.zeros(STATISTICS)
    lines = [line for line in text.split(b"\n") if line]
    kinds = np.bincount(KINDS[np.frombuffer(text, np.uint8)], minlength=9)[1:9] / len(text)
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    again = sum(map(bytes.__eq__, words, words[1:])) / len(words)
    return np.array([
        np.log(len(words)), np.log(len(text) / len(words)), lengths.std() / lengths.mean(), *kinds,
        len(counts) / len(words) * np.log(len(words) + 1), max(counts.values()) / len(words), again,
        1 - len(set(lines)) / len(lines), np.log(len(words) / len(lines)),
        len(zlib.compress(text, 1)) / len(text), len(set(text.lower().split())) / len(words)])


def fourier_features(statistics: np.ndarray, mean: np.ndarray, spread: np.ndarray, seed: int = 11) -> np.ndarray:
    """Rows of random cosines of the scaled statistics, then the scaled statistics and a constant."""
    scaled = np.clip((statistics - mean) / spread, -6, 6)
    draw = np.random.default_rng(seed)
    turns = draw.normal(0, WIDTH, (STATISTICS, FEATURES))
    waves = np.cos(scaled @ turns + draw.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.hstack([waves, scaled / 10, np.ones((len(scaled), 1))])


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing function of the scores that fits the labels best (pool adjacent violators)."""
    order = np.argsort(scores, kind="stable")
    pools: list[list[float]] = []
    for score, label in zip(scores[order], labels[order]):
        pools.append([float(label), 1.0, score, score])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, count, _, high = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + count, pools[-1][2], high]
    return (np.array([x for p in pools for x in p[2:]]), np.repeat([p[0] / p[1] for p in pools], 2))


class QualityModel:
    """Weights of the features and the calibration of their sum."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, weights: np.ndarray, points: tuple[np.ndarray, np.ndarray]):
        self.mean, self.spread, self.weights, self.points = mean, spread, weights, points

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(fourier_features(statistics, self.mean, self.spread) @ self.weights, *self.points)


def statistics_of(texts: pa.Array) -> np.ndarray:
    return np.array([text_statistics((x.as_py() or "").encode()) for x in texts]).reshape(-1, STATISTICS)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 20_000) -> QualityModel:
    """Fit a model on about ``rows`` labelled documents; the held-out fifth of the ids is never read.

    Every task adds up the normal equations of its rows, apart for each fold. Scores of rows by
    weights that were fitted without their fold calibrate the model. Without any labelled
    document the model gives every text 0.5.
    """
    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array(list(statistics_of(texts)), pa.list_(pa.float64()))

    sample = cut_lineage(training_rows(docs, labels, label, rows).select(
        measure("text").alias("statistics"), F.col("label").cast("double").alias("label"),
        F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold"))).coalesce(8)
    parts = [F.col("statistics")[i] for i in range(STATISTICS)]
    moments = sample.agg(*map(F.avg, parts), *map(F.stddev_pop, parts)).first()
    if moments[0] is None:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + STATISTICS + 1), (np.zeros(2), np.full(2, 0.5)))
    mean, spread = np.array(moments[:STATISTICS]), np.array(moments[STATISTICS:]) + 1e-6

    def features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = np.array(batch["statistics"].to_pylist()).reshape(-1, STATISTICS)
        return fourier_features(rows, mean, spread), batch["label"].to_numpy(), batch["fold"].to_numpy()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = FEATURES + STATISTICS + 1
        sums = np.zeros((FOLDS, size, size + 1))
        for batch in batches:
            rows, label, fold = features(batch)
            for f in range(FOLDS):
                sums[f] += rows[fold == f].T @ np.column_stack([rows, label])[fold == f]
        yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()]})

    sums = sum(np.frombuffer(row["sums"]) for row in sample.mapInArrow(add_up, "sums binary").toLocalIterator())
    sums = sums.reshape(FOLDS, FEATURES + STATISTICS + 1, -1)

    def solve(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(equations[:, :-1] + RIDGE * np.eye(len(equations)), equations[:, -1])

    without = np.array([solve(sums.sum(axis=0) - sums[f]) for f in range(FOLDS)])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, label, fold = features(batch)
            yield pa.RecordBatch.from_pydict({"score": np.einsum("ij,ij->i", rows, without[fold]), "label": label})

    rated = np.array([tuple(x) for x in sample.mapInArrow(rate, "score double, label double").toLocalIterator()])
    return QualityModel(mean, spread, solve(sums.sum(axis=0)), isotonic(rated[:, 0], rated[:, 1]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability, 0 to 1, that a text is of good quality; a NULL text counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(statistics_of(texts)))

    return score(text)


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, location, "documents")
    model = fit_quality(docs, read_table(spark, location, "labels"))
    scored = docs.select("doc_id", (id_bucket("doc_id", 5) == 0).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
