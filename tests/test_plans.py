"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from chatmood.plans import dashboard, enrichment, gold, inputs, logs
from conftest import folder

SF = "sf0.01"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
                                dashboard.chat_history, dashboard.latest_messages,
                                dashboard.content_word_counts, dashboard.sentiment_trend])
def test_top_k_limits_each_group_before_the_shuffle(spark, fn):
    plan = plan_of(fn(spark, folder(SF)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("fn", [dashboard.sentiment_by_video, dashboard.fusion_confusion,
                                gold.model_accuracy,
                                logs.legacy_label_agreement])
def test_scoring_joins_a_broadcast_lexicon_without_python(spark, fn):
    plan = plan_of(fn(spark, folder(SF)))
    assert "BroadcastHashJoin" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_next_cursor_is_a_scalar_subquery_not_a_global_window(spark):
    plan = plan_of(dashboard.messages_since(spark, folder(SF)))
    assert "Subquery" in plan
    assert "Window [" not in plan


def test_rows_are_selected_before_they_are_scored(spark):
    """The lexicon join comes after the selection, and counting needs no lexicon at all."""
    plan = plan_of(dashboard.latest_messages(spark, folder(SF)))
    assert plan.index("BroadcastHashJoin") < plan.index("WindowGroupLimit")
    for fn in (dashboard.stored_count, dashboard.content_word_counts):
        assert "Join" not in plan_of(fn(spark, folder(SF)))


def test_each_scorer_runs_alone(spark):
    assert "polarity#" not in plan_of(enrichment.valence_scores(spark, folder(SF)))
    assert "valence#" not in plan_of(enrichment.polarity_scores(spark, folder(SF)))


def test_each_record_is_parsed_once(spark):
    for records in (inputs.valid_deliveries(spark, folder(SF)), inputs.valid(spark, folder(SF))):
        assert plan_of(records).count("from_json(") == 1


def test_only_words_of_the_lexicon_are_weighed(spark):
    """Other words are dropped right after the lexicon join, before the sums."""
    plan = plan_of(inputs.stored(spark, folder(SF)))
    assert "Filter (isnotnull(_w#" in plan[:plan.index("BroadcastHashJoin")]


def test_repeated_deliveries_are_dropped_by_the_first_arrival(spark):
    """Raw records are not shuffled: each exchange below the scoring moves decoded rows."""
    plan = plan_of(dashboard.stored_count(spark, folder(SF)))
    assert "hashpartitioning(partition#" not in plan
