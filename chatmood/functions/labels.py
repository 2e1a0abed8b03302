"""Label rules: score thresholds, fusion, agreement and signed points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatmood.functions.text import BLANK_CLASS

POSITIVE, NEGATIVE, NEUTRAL = "positive", "negative", "neutral"
LABELS = (POSITIVE, NEGATIVE, NEUTRAL)

# Valence labels: positive at or above this score, negative at or below
# its negation, neutral in between.
VALENCE_THRESHOLD = 0.05


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valence_label(score: Column | str, threshold: float | Column = VALENCE_THRESHOLD) -> Column:
    """positive when score >= t, negative when score <= -t, else neutral."""
    s = _col(score)
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return (F.when(s >= t, F.lit(POSITIVE))
            .when(s <= -t, F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)))


def sign_label(value: Column | str) -> Column:
    """positive above 0, negative below 0, neutral at exactly 0 (and null)."""
    v = _col(value)
    return (F.when(v > 0, F.lit(POSITIVE))
            .when(v < 0, F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)))


def sentiment_match(a: Column | str, b: Column | str) -> Column:
    """The string "True" when both labels are equal, else "False" (nulls too)."""
    return F.when(_col(a) == _col(b), F.lit("True")).otherwise(F.lit("False"))


def fuse_sentiment(a: Column | str, b: Column | str) -> Column:
    """Any negative wins, then any positive, else neutral; null acts as neutral."""
    a, b = _col(a), _col(b)
    return (F.when((a == NEGATIVE) | (b == NEGATIVE), F.lit(NEGATIVE))
            .when((a == POSITIVE) | (b == POSITIVE), F.lit(POSITIVE))
            .otherwise(F.lit(NEUTRAL)))


def signed_sentiment(label: Column | str) -> Column:
    """1 for positive, -1 for negative, 0 for anything else."""
    l = _col(label)
    return (F.when(l == POSITIVE, F.lit(1))
            .when(l == NEGATIVE, F.lit(-1))
            .otherwise(F.lit(0)))


def normalize_label(label: Column | str) -> Column:
    """A human label trimmed of white space and lower-cased, or null when it
    is not one of the three labels."""
    edge = "^[" + BLANK_CLASS + "]+|[" + BLANK_CLASS + "]+$"
    l = F.lower(F.regexp_replace(_col(label), edge, ""))
    return F.when(l.isin(*LABELS), l)
