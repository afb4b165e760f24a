"""Language identification by a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes. Filters of several widths slide over a window's
bytes; the largest response of each filter goes into a softmax over the languages. As the
input is one byte out of 256 at each place, a filter is a table that is added up, not
multiplied. A text gets the mean of its windows' probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import cut_lineage, id_bucket, read_table, training_rows

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
BATCH = 256
UNKNOWN = "und"
PLAIN_LETTER = re.compile(r"[A-Za-z]")


def windows_of(text: bytes) -> np.ndarray:
    """All windows of a text, lower-cased in ASCII; the last is filled up with zeros."""
    count = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.lower().ljust(count * WINDOW, b"\0"), np.uint8).reshape(count, WINDOW)


class ByteNetwork:
    """Filters of each width, as a table of bytes for every place, and a softmax layer."""

    def __init__(self, languages: list[str], seed: int = 1):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [draw.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.weights = draw.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, the responses of its filters by window, place and filter."""
        for table in self.filters:
            places = WINDOW - len(table) + 1
            total = table[0][windows[:, :places]]
            for step in range(1, len(table)):
                total += table[step][windows[:, step:step + places]]
            yield total

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """The languages' probabilities for each window."""
        return np.concatenate([self._softmax(np.hstack([r.max(axis=1) for r in self.responses(windows[i:i + BATCH])]))
                               for i in range(0, len(windows), BATCH)])

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        raised = np.maximum(pooled, 0) @ self.weights + self.bias
        raised = np.exp(raised - raised.max(axis=1, keepdims=True))
        return raised / raised.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.02) -> None:
        """Adam steps on random batches; only the place of a filter's largest response gets a gradient."""
        draw = np.random.default_rng(2)
        values = [*self.filters, self.weights, self.bias]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, steps + 1):
            chosen = draw.integers(0, len(windows), BATCH)
            batch = windows[chosen]
            found = list(self.responses(batch))
            at = [r.argmax(axis=1) for r in found]
            pooled = np.hstack([np.take_along_axis(r, a[:, None], axis=1)[:, 0] for r, a in zip(found, at)])
            error = self._softmax(pooled)
            error[np.arange(BATCH), labels[chosen]] -= 1
            error /= BATCH
            back = (error @ self.weights.T) * (pooled > 0)
            slopes = []
            for i, (table, place) in enumerate(zip(self.filters, at)):
                slope = np.zeros_like(table)
                for offset in range(len(table)):
                    np.add.at(slope[offset], (np.take_along_axis(batch, place + offset, axis=1), np.arange(FILTERS)),
                              back[:, i * FILTERS:(i + 1) * FILTERS])
                slopes.append(slope)
            slopes += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
            for value, slope, m, v in zip(values, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope ** 2 - v)
                value -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    def identify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language of every text and its probability; ``und`` with 0 for texts without letters."""
        out: list[tuple[str, float]] = []
        for text in texts:
            if not text or not self.languages or not (PLAIN_LETTER.search(text) or any(map(str.isalpha, text))):
                out.append((UNKNOWN, 0.0))
                continue
            mean = self.probabilities(windows_of(text.encode())).mean(axis=0)
            out.append((self.languages[int(mean.argmax())], min(1.0, float(mean.max()))))
        return out


def fit_languages(docs: DataFrame, label: str = "lang", rows: int = 4_000, windows: int = 4) -> ByteNetwork:
    """Fit a network on up to ``windows`` windows of each of about ``rows`` documents with a language.

    The held-out fifth of the ids is never read. Without any such document the network knows no
    language and answers ``und``.
    """
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, language in zip(*(c.to_pylist() for c in batch.columns)):
                found = windows_of((text or "").encode())
                found = found[np.linspace(0, len(found) - 1, min(windows, len(found))).astype(int)]
                yield pa.RecordBatch.from_pydict({"window": [w.tobytes() for w in found], "label": [language] * len(found)})

    sample = training_rows(docs, docs, label, rows).where(F.length("text") > 0).select("text", F.col("label"))
    found = cut_lineage(sample.mapInArrow(pick, "window binary, label string")).orderBy("label", "window").collect()
    network = ByteNetwork(sorted({x["label"] for x in found}))
    if found:
        network.train(np.frombuffer(b"".join(x["window"] for x in found), np.uint8).reshape(-1, WINDOW),
                      np.array([network.languages.index(x["label"]) for x in found]))
    return network


def language_of(text: Column, network: ByteNetwork) -> Column:
    """A struct column with a text's ``lang`` and ``score``."""
    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = network.identify(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                                          ["lang", "score"])

    return identify(text)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fifth."""
    docs = read_table(spark, location, "documents")
    found = docs.select("doc_id", (id_bucket("doc_id", 5) == 0).alias("held_out"),
                        language_of(F.col("text"), fit_languages(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
