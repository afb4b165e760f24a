"""Toxicity scores by a factorization machine over hashed terms.

Each distinct word of a text stands for itself and for its beginnings, so that inflected forms
share terms. Every hashed term is a feature; training leaves the weight of those that tell nothing
at 0. Each term with a weight also has a short vector, and the products of these weigh every pair
of them: two terms together can count for more than both alone, such as an insult and the name of
the group that it is aimed at.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import id_bucket, read_table, training_rows
from ledgerlens.llm.decontamination import words_of

SLOTS = 1 << 20
BEGINNINGS = (4, 5, 6, 8)
FACTORS = 4
SETTLED = 0.02
KNOWN_WORDS = 500_000


def terms(word: bytes) -> set[int]:
    """The hash slots of a word and of its beginnings."""
    return {zlib.crc32(word + b"$") % SLOTS, *(zlib.crc32(word[:n]) % SLOTS for n in BEGINNINGS if len(word) >= n)}


def distinct_words(text: str | None) -> set[bytes]:
    return {w for part in words_of((text or "").encode()) for w in part}


def text_terms(text: str | None) -> np.ndarray:
    """The hash slots of all words of a text, ascending."""
    found = set().union(*map(terms, distinct_words(text)))
    return np.sort(np.fromiter(found, np.int32, len(found)))


class ToxicityModel:
    """The hash slots of the terms that have a weight, their weights and their vectors."""

    def __init__(self, slots: list[int], bias: float, weights: np.ndarray, vectors: np.ndarray):
        self.places = {slot: i for i, slot in enumerate(slots)}
        self.bias, self.weights, self.vectors = bias, weights, vectors
        self.known: dict[bytes, tuple[int, ...]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def features(self, text: str | None) -> list[int]:
        """The places of the features that a text has."""
        found: set[int] = set()
        for word in distinct_words(text):
            places = self.known.get(word)
            if places is None:
                if len(self.known) > KNOWN_WORDS:
                    self.known.clear()
                places = self.known[word] = tuple(self.places[t] for t in terms(word) if t in self.places)
            if places:
                found.update(places)
        return sorted(found)

    def score(self, features: list[int]) -> float:
        """The probability that a text with these features is toxic."""
        vectors = self.vectors[features]
        pairs = ((vectors.sum(axis=0) ** 2).sum() - (vectors ** 2).sum()) / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[features].sum() + pairs, -30, 30))))


def train(rows: list[np.ndarray], labels: np.ndarray, rate: float = 0.2, penalty: float = 5.0, vector_rate: float = 0.05) -> ToxicityModel:
    """Fit a model to texts, given by their hash slots, and their labels.

    Weights follow the sum of their gradients (FTRL-Proximal) and stay at 0 until it exceeds
    ``penalty``, so that rare and meaningless terms add no noise. The second half of the passes also
    moves the vectors of terms that have a weight. The fewer rows there are, the more often each is
    visited; rows that the model already gets right to within ``SETTLED`` change nothing.
    """
    draw = np.random.default_rng(3)
    weights, sums, squares = np.zeros((3, SLOTS), np.float32)
    vectors, speeds = draw.normal(0, 0.05, (SLOTS, FACTORS)).astype(np.float32), np.full((SLOTS, FACTORS), 0.1, np.float32)
    bias = float(np.log((labels.sum() + 0.5) / (len(rows) - labels.sum() + 0.5))) if rows else -5.0
    passes = int(np.clip(60_000 / max(1, len(rows)), 4, 100))
    for number in range(passes):
        for i in draw.permutation(len(rows)):
            at = rows[i]
            weight = weights[at]
            paired = at[weight != 0] if 2 * number >= passes else at[:0]
            vector = vectors[paired]
            total = vector.sum(axis=0)
            score = bias + weight.sum() + (total @ total - (vector ** 2).sum()) / 2
            error = float(1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[i])
            if abs(error) < SETTLED:
                continue
            bias -= 0.3 * error
            before, after = np.sqrt(squares[at]), np.sqrt(squares[at] + error ** 2)
            pull = sums[at] + error - (after - before) / rate * weight
            sums[at], squares[at] = pull, after ** 2
            weights[at] = -np.sign(pull) * np.maximum(np.abs(pull) - penalty, 0) * rate / (1 + after)
            slope = error * (total - vector)
            speeds[paired] += slope ** 2
            vectors[paired] = vector - vector_rate * slope / np.sqrt(speeds[paired])
    slots = np.flatnonzero(weights)
    return ToxicityModel(slots.tolist(), bias, weights[slots].astype(float), vectors[slots].astype(float))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 20_000) -> ToxicityModel:
    """Fit a model on about ``rows`` labelled documents; the held-out fifth of the ids is never read.

    Tasks turn the texts into hash slots; only these, at most ``SLOTS`` numbers a text, and the labels
    go to the driver. Without any labelled document the model gives every text a score near 0.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_terms(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["place"], pa.array(found, pa.list_(pa.int32())), batch["label"]], ["place", "slots", "label"])

    found = training_rows(docs, labels, label, rows).select(F.xxhash64("text").alias("place"), "text", F.col("label").cast("long").alias("label")) \
        .mapInArrow(describe, "place long, slots array<int>, label long").toArrow()
    toxic = found["label"].to_numpy()
    order = np.lexsort((toxic, found["place"].to_numpy()))
    slots = [x.values.to_numpy() if len(x) else np.zeros(0, np.int32) for x in found["slots"]]
    return train([slots[i] for i in order], toxic[order])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability, 0 to 1, that a text is toxic; a NULL text counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(model.features(t.as_py())) for t in texts], pa.float64())

    return score(text)


def harmless_documents(docs: DataFrame, labels: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    return docs.where(toxicity_score(F.col(text), fit_toxicity(docs, labels)) < threshold)


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, location, "documents")
    model = fit_toxicity(docs, read_table(spark, location, "labels"))
    scored = docs.select("doc_id", (id_bucket("doc_id", 5) == 0).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
