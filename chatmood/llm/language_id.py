"""Language identification by a byte convolutional network, trained here in numpy.

Filters of several widths slide over the bytes of a fixed-length window, max
pooling keeps each filter's strongest answer, and a softmax over them gives
the languages. A text is cut into windows that cover all of it; its
prediction is the mean of theirs, weighted by length.

With one-hot bytes a filter is a table of weights per position and byte, so
applying it means adding table rows; the trained tables are a few hundred
kilobytes and travel with the task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Filters that read each byte offset: 8 each of width 4, 3 and 2, widest first.
FILTERS_AT = (24, 24, 16, 8)
WINDOW = 256
# Windows that go through the network together.
WINDOWS_AT_ONCE = 16
# Bounds of the training sample: documents per language, and characters of each.
DOCS_PER_LANGUAGE = 500
CHARS_PER_DOC = 1024
UNDETERMINED = "und"
# Documents less clear than this, from 0 (an even guess) to 1 (certain), have no clear language.
LEAST_CLEARNESS = 0.3


@dataclass
class ByteNetwork:
    """Trained weights: a (256, filters) table per byte offset, the filters' biases and the output layer."""
    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def answers(self, windows: np.ndarray) -> np.ndarray:
        """Every filter at every place of every window; bytes past the end count as zero."""
        count, size = windows.shape
        padded = np.zeros((count, size + len(self.tables) - 1), np.intp)
        padded[:, :size] = windows
        total = self.tables[0].take(padded[:, :size], axis=0, mode="clip")
        for k, table in enumerate(self.tables[1:], 1):
            total[:, :, :table.shape[1]] += table.take(padded[:, k:k + size], axis=0, mode="clip")
        return total

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.maximum(self.answers(windows).max(1) + self.bias, 0)
        return softmax(pooled @ self.out + self.out_bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def byte_windows(text: str, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Windows over the whole text, the last one padded with zero bytes, and their lengths."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    count = max(1, -(-len(data) // size))
    padded = np.zeros(count * size, np.uint8)
    padded[:len(data)] = data
    lengths = np.full(count, size)
    lengths[-1] = len(data) - size * (count - 1)
    return padded.reshape(count, size), lengths


def train_network(texts: list[str], labels: list[str], epochs: int = 5, rate: float = 0.01,
                  batch: int = 64, seed: int = 5) -> ByteNetwork:
    """Fit the network with Adam on the windows of labelled texts; the same input gives the same weights."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    cut = [byte_windows(t) for t in texts]
    x = np.concatenate([w for w, _ in cut])
    y = np.repeat([languages.index(v) for v in labels], [len(w) for w, _ in cut])
    # Short texts are mostly padding: half of the windows are also seen cut short.
    short = x[::2].copy()
    short[np.arange(WINDOW) >= rng.integers(8, 96, len(short))[:, None]] = 0
    x, y = np.concatenate((x, short)), np.concatenate((y, y[::2]))
    weights = [rng.normal(0, 0.1, (256, n)).astype(np.float32) for n in FILTERS_AT]
    weights += [np.zeros(FILTERS_AT[0], np.float32),
                rng.normal(0, 0.1, (FILTERS_AT[0], len(languages))).astype(np.float32),
                np.zeros(len(languages), np.float32)]
    net = ByteNetwork(languages, weights[:-3], *weights[-3:])
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            rows, step = order[at:at + batch], step + 1
            answers = net.answers(x[rows])
            place = answers.argmax(1)
            pooled = np.maximum(np.take_along_axis(answers, place[:, None], 1)[:, 0] + net.bias, 0)
            error = softmax(pooled @ net.out + net.out_bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = (error @ net.out.T) * (pooled > 0)
            padded = np.pad(x[rows], ((0, 0), (0, len(FILTERS_AT) - 1)))
            grads = []
            for k, n in enumerate(FILTERS_AT):
                seen = np.take_along_axis(padded, place[:, :n] + k, 1).astype(np.intp)
                spots = (seen * n + np.arange(n)).ravel()
                grads.append(np.bincount(spots, back[:, :n].ravel(), 256 * n).reshape(256, n).astype(np.float32))
            grads += [back.sum(0), pooled.T @ error, error.sum(0)]
            for w, g, m, v in zip(weights, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def training_sample(labelled: DataFrame, text: str, label: str) -> tuple[list[str], list[str]]:
    """A bounded sample: DOCS_PER_LANGUAGE different texts per label, CHARS_PER_DOC characters of each.

    The characters come from a random place. Texts are chosen by their hashes alone, so copies take one place and only chosen texts travel.
    """
    pick = F.xxhash64(F.col(text))
    start = F.pmod(pick, F.greatest(F.length(text) - CHARS_PER_DOC, F.lit(1))).cast("int") + 1
    parts = (labelled.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
             .select(F.col(label).alias("label"), pick.alias("pick"),
                     F.substring(F.col(text), start, F.lit(CHARS_PER_DOC)).alias("part")))
    chosen = (parts.select("label", "pick").distinct()
              .withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy("pick")))
              .where(F.col("place") <= DOCS_PER_LANGUAGE).drop("place"))
    rows = (parts.join(F.broadcast(chosen), ["label", "pick"], "left_semi").groupBy("label", "pick")
            .agg(F.min("part").alias("part")).orderBy("label", "pick").collect())
    return [r["part"] for r in rows], [r["label"] for r in rows]


def predict_text(net: ByteNetwork, text: str | None) -> tuple[str, float]:
    """The most likely language of a whole text and its score."""
    if text is None or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    windows, lengths = byte_windows(text)
    total = np.zeros(len(net.languages))
    for at in range(0, len(windows), WINDOWS_AT_ONCE):
        total += lengths[at:at + WINDOWS_AT_ONCE] @ net.probabilities(windows[at:at + WINDOWS_AT_ONCE])
    best = int(total.argmax())
    return net.languages[best], float(min(1.0, total[best] / lengths.sum()))


def clearness(score: float, languages: int) -> float:
    """How far a score lies from an even guess among the languages (0) towards certainty (1)."""
    return (score * languages - 1) / (languages - 1) if languages > 1 else score


def language_predictor(labelled: DataFrame, text: str = "text", label: str = "lang"):
    """Train on labelled documents; returns a function from a text column to struct (lang, score, clear).

    A null text and a text without letters are ``und`` with score 0. Without
    any labelled row every text is ``und``.
    """
    texts, labels = training_sample(labelled, text, label)
    net = train_network(texts, labels) if texts else None

    @F.pandas_udf("lang string, score double, clear double")
    def predicted(values: pd.Series) -> pd.DataFrame:
        rows = [predict_text(net, t) if net else (UNDETERMINED, 0.0) for t in values]
        rows = [(lang, score, clearness(score, len(net.languages)) if net else 0.0) for lang, score in rows]
        return pd.DataFrame(rows, columns=["lang", "score", "clear"])
    return predicted


def keep_clear_language(docs: DataFrame, predictor, text: str = "text", least: float = LEAST_CLEARNESS) -> DataFrame:
    """Documents whose text has a recognisable language, with their columns unchanged."""
    found: Column = predictor(F.col(text))
    return docs.where((found["lang"] != UNDETERMINED) & (found["clear"] >= least))
