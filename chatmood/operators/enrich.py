"""The enrichment: dedup, clean, score twice, fuse.

The same functions serve the batch backfill (dedup per video, first
arrival wins) and the streaming job's micro-batches (dedup by text across
all videos, done by the stream's state store).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatmood.operators.dedup import first_arrival
from chatmood.operators.scoring import (DEFAULT_RULES, ScoringRules, label_texts,
                                        score_texts, with_clean_text)

ENRICHED_COLUMNS = (
    "message", "partition", "offset", "video_id", "author", "published_at", "event_time",
    "valence_text", "polarity_text", "tokens", "content_tokens", "content_text",
    "valence_score", "valence_sentiment", "polarity_score", "polarity_sentiment",
    "sentiment_match", "final_sentiment",
)


def distinct_texts(valid: DataFrame) -> DataFrame:
    """Each distinct exact message once (partial-aggregated distinct)."""
    return valid.select("message").distinct()


def clean_chat_text(valid: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Both cleaned forms, tokens and content tokens of each distinct text."""
    return with_clean_text(distinct_texts(valid), "message", rules).select(
        "message", "valence_text", "polarity_text", "tokens", "content_tokens", "content_text")


def score_distinct_texts(valid: DataFrame, lexicon: DataFrame,
                         rules: ScoringRules = DEFAULT_RULES, scorers: tuple = ("valence", "polarity")) -> DataFrame:
    """Scores and labels of each distinct text; scoring reuses the
    partitioning of the distinct step, so it adds no shuffle."""
    return score_texts(distinct_texts(valid), lexicon, ["message"], rules, scorers=scorers)


def first_arrivals_by_video(valid: DataFrame) -> DataFrame:
    """Each (video_id, message) once: the earliest arrival by broker time,
    partition and offset."""
    return first_arrival(valid, ["video_id", "message"],
                         ["author", "published_at", "event_time"])


def enrich_by_video(valid: DataFrame, lexicon: DataFrame,
                    rules: ScoringRules = DEFAULT_RULES, extra: tuple = ()) -> DataFrame:
    """The stored rows: per-video first arrivals with every derived column.

    One shuffle in total: the dedup on (video_id, message). Scoring groups
    by a superset of those keys and so runs in the same stage.
    """
    survivors = first_arrivals_by_video(valid).drop("broker_ts")
    labeled = label_texts(survivors, lexicon, ["video_id", "message"], rules)
    return labeled.select(*ENRICHED_COLUMNS, *extra)


def distinct_messages(valid: DataFrame) -> DataFrame:
    """The first arrival of each exact text across all videos, with its copies."""
    return first_arrival(valid, ["message"], ["video_id", "author", "event_time"],
                         count_as="copies").select(
        "message", "partition", "offset", "video_id", "author", "event_time", "copies")
