"""Language identification with a small convolutional network over bytes.

Each byte has a learned vector.  Filters of several widths slide over a window
of fixed length, the strongest answer of each filter is kept, and a softmax
layer turns those into language probabilities.  The network is trained in
NumPy on one window from each of a bounded sample of labelled documents; a
whole text is judged by the average over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarescore.llm.tables import held_out, read_corpus

WINDOW = 96
UNKNOWN = "und"
# Windows pushed through the network at once; bounds a task's memory.
BLOCK = 128
# A-Z count as a-z.
FOLDED = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def windows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts cut into zero-padded windows, and how many windows each text has."""
    packed = [(t or "").encode() for t in texts]
    counts = np.array([max(1, -(-len(p) // WINDOW)) for p in packed], np.int64)
    flat = b"".join(p.ljust(int(n) * WINDOW, b"\0") for p, n in zip(packed, counts))
    return FOLDED[np.frombuffer(flat, np.uint8)].reshape(-1, WINDOW), counts


class ByteConvNet:
    """Multi-width convolution, max pooling and softmax over windows of bytes."""

    def __init__(self, classes: int, widths: tuple[int, ...] = (2, 3, 4), filters: int = 12, size: int = 8, seed: int = 7):
        random = np.random.default_rng(seed)
        self.widths, self.filters = widths, filters
        self.weights = {"bytes": random.normal(0, 0.5, (256, size))}
        for w in widths:
            self.weights[f"conv{w}"] = random.normal(0, (w * size) ** -0.5, (w * size, filters))
            self.weights[f"bias{w}"] = np.zeros(filters)
        self.weights["out"] = random.normal(0, 0.1, (len(widths) * filters, classes))
        self.weights["out_bias"] = np.zeros(classes)
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _answers(self, batch: np.ndarray) -> np.ndarray:
        """Answers of all filters at every place where the widest fits: (windows, places, filters)."""
        size, widest = self.weights["bytes"].shape[1], max(self.widths)
        stacked = np.zeros((widest * size, len(self.widths) * self.filters), np.float32)
        for k, w in enumerate(self.widths):
            stacked[: w * size, k * self.filters : (k + 1) * self.filters] = self.weights[f"conv{w}"]
        vectors = self.weights["bytes"][batch].reshape(len(batch), -1)
        spans = np.lib.stride_tricks.sliding_window_view(vectors, widest * size, axis=1)[:, ::size]
        answers = np.ascontiguousarray(spans).reshape(-1, widest * size) @ stacked
        return answers.reshape(len(batch), -1, stacked.shape[1])

    def _biases(self) -> np.ndarray:
        return np.concatenate([self.weights[f"bias{w}"] for w in self.widths])

    def _top(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights["out"] + self.weights["out_bias"]
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def probabilities(self, batch: np.ndarray) -> np.ndarray:
        """Class probabilities of each window."""
        out = []
        for start in range(0, len(batch), BLOCK):
            block = batch[start : start + BLOCK]
            out.append(self._top(np.maximum(self._answers(block).max(1) + self._biases(), 0)))
        return np.concatenate(out)

    def _gradients(self, batch: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        found = self._answers(batch)
        at, answers = found.argmax(1), found.max(1) + self._biases()
        pooled = np.maximum(answers, 0)
        error = self._top(pooled)
        error[np.arange(len(batch)), labels] -= 1
        error /= len(batch)
        grads = {"out": pooled.T @ error, "out_bias": error.sum(0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (error @ self.weights["out"].T) * (answers > 0)
        size = self.weights["bytes"].shape[1]
        for k, w in enumerate(self.widths):
            own = slice(k * self.filters, (k + 1) * self.filters)
            part = back[:, own]
            spans = batch[np.arange(len(batch))[:, None, None], at[:, own, None] + np.arange(w)]
            vectors = self.weights["bytes"][spans].reshape(len(batch), self.filters, w * size)
            grads[f"conv{w}"] = np.einsum("nf,nfd->df", part, vectors)
            grads[f"bias{w}"] = part.sum(0)
            to_bytes = part[:, :, None] * self.weights[f"conv{w}"].T[None]
            np.add.at(grads["bytes"], spans.reshape(-1), to_bytes.reshape(-1, size))
        return grads

    def fit(self, batch: np.ndarray, labels: np.ndarray, epochs: int = 12, step: float = 0.01, seed: int = 7, least_steps: int = 300) -> None:
        """Adam over shuffled mini-batches, with more epochs if the rows make fewer than ``least_steps``."""
        random = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps, batches = 0, max(1, len(batch) // 128)
        epochs = max(epochs, -(-least_steps // batches))
        for epoch in range(epochs):
            rate = step * (1 - epoch / epochs)
            for rows in np.array_split(random.permutation(len(batch)), batches):
                steps += 1
                for k, g in self._gradients(batch[rows], labels[rows]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    change = mean[k] / (1 - 0.9**steps) / (np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-7)
                    self.weights[k] = (self.weights[k] - rate * change).astype(np.float32)


def train_network(labelled: DataFrame, max_windows: int = 12_000) -> tuple[ByteConvNet | None, list[str]]:
    """A network and its languages, learned from ``labelled (doc_id, text, lang)``.

    At most ``max_windows`` documents are used, those with the smallest hashes,
    and one window of each, at a place that its hash picks.  Rows without a
    label or text teach nothing; without any row left there is no network.
    """
    spread = F.xxhash64("doc_id", "text")
    # Twice the rows wanted lie below this hash, so tasks send few others to be sorted.
    share = min(1.0, 2 * max_windows / max(1, labelled.where("lang is not null").count()))
    bound = min(2**63 - 1, int(share * 2**64) - 2**63)
    starts = F.pmod(F.xxhash64(spread), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    sample = (
        labelled.where(F.col("lang").isNotNull() & (spread <= bound) & F.col("text").rlike(r"\p{L}"))
        .select("lang", F.col("text").substr(starts.cast("int"), F.lit(WINDOW)).alias("window"), spread.alias("hash"))
        .orderBy("hash", "lang", "window")
        .limit(max_windows)
        .collect()
    )
    languages = sorted({row.lang for row in sample})
    if not languages:
        return None, []
    batch = np.concatenate([windows([row.window])[0][:1] for row in sample])
    network = ByteConvNet(len(languages))
    network.fit(batch, np.array([languages.index(row.lang) for row in sample]))
    return network, languages


def predict_languages(docs: DataFrame, network: ByteConvNet | None, languages: list[str], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the average probability of that language over the whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the network has learned no language.
    """
    kind = T.StructType.fromDDL("lang string, score double")

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            best, scores = [], []
            for start in range(0, len(texts), 256):
                cut, counts = windows(texts.slice(start, 256).to_pylist())
                sums = np.add.reduceat(network.probabilities(cut), np.cumsum(counts) - counts, axis=0)
                mean = sums / counts[:, None]
                best += [languages[i] for i in mean.argmax(1)]
                scores.append(mean.max(1).astype(np.float64))
            arrays = [pa.array(best, pa.string()), pa.array(np.clip(np.concatenate([*scores, np.empty(0)]), 0, 1))]
            yield pa.StructArray.from_arrays(arrays, names=kind.names)

    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if network is None:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    guess = F.arrow_udf(predict, kind)(F.col(text).cast("string"))
    guessed = docs.withColumn("__guess", guess).withColumn("__readable", readable)
    return (
        guessed.withColumn("lang_pred", F.when(F.col("__readable"), F.col("__guess.lang")).otherwise(UNKNOWN))
        .withColumn("score", F.when(F.col("__readable"), F.col("__guess.score")).otherwise(0.0))
        .drop("__guess", "__readable")
    )


def identify_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, learned from its own labelled rows that are not held out."""
    network, languages = train_network(docs.where(~held_out()))
    return predict_languages(docs, network, languages)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` of every document."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "lang")
    return identify_languages(docs).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
