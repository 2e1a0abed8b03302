"""Quality scores by compression.

Two zstandard dictionaries are trained, one on text labelled good and one on
text labelled bad. A text is compressed with either; the difference of the
compressed sizes, per byte of text, says which dictionary fits it better. A
logistic curve fitted on other labelled texts turns it into a probability.

Texts are compressed in blocks, so the dictionary counts throughout a long
text and not only at its start. A null or empty text has difference 0.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 512
LEVEL = 1
DICTIONARY_BYTES = 110 * 1024
# Bounds of the training sample: documents per label, and characters from a random place of each.
DOCS_PER_LABEL = 3000
CHARS_PER_DOC = 1200
GOOD_SCORE = 0.7


def dictionary_of(samples: list[bytes]) -> bytes:
    """Dictionary content that helps to compress texts like the samples."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        # Too little text to select from: all of it is the dictionary.
        return b"\n".join(samples)[:DICTIONARY_BYTES] or bytes(8)


class CompressionClassifier:
    """Dictionaries of good and bad text and the calibration of their difference."""

    def __init__(self, good: bytes, bad: bytes, slope: float = 0.0, shift: float = 0.0):
        self.good, self.bad, self.slope, self.shift = good, bad, slope, shift
        self.compressors: list[zstandard.ZstdCompressor] = []

    def __getstate__(self) -> dict:
        return {**self.__dict__, "compressors": []}

    def difference(self, text: str | None) -> float:
        """Bytes saved by the good dictionary over the bad one, per byte of text."""
        if not self.compressors:
            for content in (self.good, self.bad):
                words = zstandard.ZstdCompressionDict(content)
                words.precompute_compress(level=LEVEL)
                self.compressors.append(zstandard.ZstdCompressor(
                    dict_data=words, write_content_size=False, write_dict_id=False))
        data = (text or "").encode("utf-8", "replace")
        good, bad = (sum(len(c.compress(data[at:at + BLOCK])) for at in range(0, len(data), BLOCK))
                     for c in self.compressors)
        return (bad - good) / max(1, len(data))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.difference(text) + self.shift, -30, 30))))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and shift of a weighted logistic curve, by damped Newton steps."""
    design, beta = np.column_stack((x, np.ones_like(x))), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (weight * (y - p)) - ridge * beta)
        beta += step * min(1.0, 20 / np.abs(step).max()) if step.any() else step
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1])


def train_classifier(good: list[str], bad: list[str], good_share: float) -> CompressionClassifier:
    """Dictionaries from every other text, calibration on the rest.

    ``good_share`` is the share of good texts among all labelled ones, which
    the sample does not show. With one label only, every score is that share.
    """
    model = CompressionClassifier(*(dictionary_of([t.encode("utf-8", "replace") for t in texts[::2]])
                                    for texts in (good, bad)))
    held = [good[1::2], bad[1::2]]
    if all(held):
        x = np.array([model.difference(t) for texts in held for t in texts])
        y = np.repeat([1.0, 0.0], [len(t) for t in held])
        weight = np.where(y == 1, good_share / len(held[0]), (1 - good_share) / len(held[1])) * len(y)
        model.slope, model.shift = fit_logistic(x, y, weight)
    else:
        share = min(max(good_share, 0.01), 0.99)
        model.shift = float(np.log(share / (1 - share)))
    return model


def quality_scorer(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "quality"):
    """Train on the documents that ``labels`` (1 good, 0 bad) marks; returns a function from a text column to a score.

    At most DOCS_PER_LABEL documents of each label are chosen, by a hash of
    their ids, before any text is read. That bound also makes the chosen ids
    safe to broadcast. Rows with another label or without text are not
    learned from.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("__id"), F.col(label).alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    # Twice as many as needed lie below this bound of the hash, so few rows are ranked, however many have labels.
    pick = F.xxhash64("__id")
    bounds = {k: min(2 ** 63 - 1, int(2 ** 65 * DOCS_PER_LABEL / n) - 2 ** 63) for k, n in counts.items()}
    low = F.coalesce(*[F.when(F.col("label") == k, pick <= bound) for k, bound in bounds.items()], F.lit(False))
    order = Window.partitionBy("label").orderBy(pick, "__id")
    chosen = known.where(low).withColumn("place", F.row_number().over(order)).where(F.col("place") <= DOCS_PER_LABEL)
    start = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - CHARS_PER_DOC, F.lit(1))).cast("int") + 1
    rows = (docs.where(F.length(text) > 0).join(F.broadcast(chosen), F.col(doc_id) == F.col("__id"))
            .select("label", "place", F.substring(F.col(text), start, F.lit(CHARS_PER_DOC)).alias("part"))
            .orderBy("label", "place", "part").collect())
    parts = {k: [r["part"] for r in rows if r["label"] == k] for k in (0, 1)}
    model = train_classifier(parts[1], parts[0], counts.get(1, 0) / max(1, sum(counts.values())) if counts else 0.5)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")
    return scored
