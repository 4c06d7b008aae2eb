"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from cardwatch.plans import labelled, messages, stored


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_stays_in_the_jvm(spark, small):
    plan = _plan(labelled.validate(spark, small))
    assert "Python" not in plan
    assert "Exchange" not in plan


def test_stored_predictions_prune_columns_and_push_filters(spark, small):
    plan = _plan(stored.confusion_matrix(spark, small))
    assert "PushedFilters: [IsNotNull(Class)]" in plan
    assert "ReadSchema: struct<prediction:int,Class:double>" in plan


def test_hot_key_groups_are_pre_aggregated(spark, small):
    plan = _plan(messages.repeated_ids(spark, small))
    assert plan.count("HashAggregate") >= 2 or plan.count("ObjectHashAggregate") >= 2
    assert "Window" not in plan


def test_latest_prediction_uses_an_aggregate_not_a_window(spark, small):
    plan = _plan(stored.latest_prediction_per_transaction(spark, small))
    assert "Window" not in plan


def test_recent_predictions_is_a_top_k(spark, small):
    assert "TakeOrderedAndProject" in _plan(stored.recent_predictions(spark, small))
